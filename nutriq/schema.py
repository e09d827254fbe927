"""Column names, value domains and the declared schema of every table."""

# Nutrition per 100 g. Vectors, centres and scalers all follow this order.
FEATURES = (
    "energy_kcal_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
)
FEATURE_FIELDS = ", ".join(f"{feature} double" for feature in FEATURES)

# The export's standard header. Other layouts are accepted if they include the code and the seven feature columns.
EXPORT_COLUMNS = (
    "code",
    "product_name",
    "brands",
    "categories",
    "last_modified_t",
    "ingredients_text",
    "energy-kcal_100g",
    "fat_100g",
    "saturated-fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
)
HEADER = "\t".join(EXPORT_COLUMNS)

# Maximum string lengths that the tables accept, in Unicode code points.
MAX_CODE_LENGTH = 64
MAX_PATH_LENGTH = 500
MAX_ERROR_LENGTH = 1000

COMMANDS = ("train", "predict")
FINAL_STATUSES = ("SUCCESS", "FAILED")
STATUSES = ("RUNNING", *FINAL_STATUSES)

DEFAULT_SEED = 42

TABLES = {
    "export_lines": "line_id bigint, file_name string, line string",
    "staged_products": f"row_id bigint, code string, {FEATURE_FIELDS}, modified_at timestamp_ntz",
    "product_features": f"product_id bigint, code string, {FEATURE_FIELDS}",
    "feature_messages": "message_id bigint, received_at timestamp_ntz, body string",
    "model_runs": (
        "run_id bigint, command string, status string, started_at timestamp_ntz, finished_at timestamp_ntz, "
        "rows_in bigint, best_k int, best_silhouette double, params string, scaler_path string, "
        "error_message string"
    ),
    "run_requests": (
        "request_id bigint, run_id bigint, kind string, sent_at timestamp_ntz, command string, status string, "
        "rows_in bigint, best_k int, best_silhouette double, params string, scaler_path string, "
        "error_message string"
    ),
    "stored_predictions": "run_id bigint, code string, cluster_id int",
    "prediction_batches": (
        "batch_id bigint, run_id bigint, received_at timestamp_ntz, "
        "entries array<struct<code: string, cluster_id: int>>"
    ),
    "model_centres": f"model_path string, cluster_id int, {FEATURE_FIELDS}",
    "model_scalers": f"scaler_path string, {FEATURE_FIELDS}",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}
# Backups of the three main tables. `row_id` is the row's position in the backup; no constraints are enforced.
TABLES |= {
    "restored_features": f"row_id bigint, {TABLES['product_features']}",
    "restored_runs": f"row_id bigint, {TABLES['model_runs']}",
    "restored_predictions": f"row_id bigint, {TABLES['stored_predictions']}",
}

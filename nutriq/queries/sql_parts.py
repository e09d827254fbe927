"""DuckDB SQL fragments shared across queries. Nothing here runs on Spark."""

from nutriq.schema import EXPORT_COLUMNS, FEATURES, HEADER


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Substitute each feature name for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(feature) for feature in FEATURES)


def union_per_feature(template: str) -> str:
    """Build a UNION ALL of one SELECT per feature."""
    return format_per_feature(template, "\nUNION ALL ")


def squared_distance_sql(row: str, scaler: str, centre: str) -> str:
    """Build SQL for the squared Euclidean distance from `row`, scaled by `scaler`, to `centre` (all table aliases)."""
    return format_per_feature(
        f"pow(if({scaler}.{{0}} = 0, 0, {row}.{{0}} / {scaler}.{{0}}) - {centre}.{{0}}, 2)",
        " + ",
    )


def scored_sql(table: str, key_column: str) -> str:
    """Build the `scored` CTE, assigning each row to the latest model's nearest centre. Requires `LATEST_MODEL_CTE`."""
    return f"""scored AS (
    SELECT p.*, c.cluster_id, sqrt({squared_distance_sql("p", "s", "c")}) AS distance, l.run_id AS train_run_id
    FROM {table} p, latest l JOIN model_centres c USING (model_path) JOIN model_scalers s USING (scaler_path)
    QUALIFY row_number() OVER (PARTITION BY p.{key_column} ORDER BY distance, c.cluster_id) = 1)"""


def silhouettes_sql(members_query: str) -> str:
    """Build CTEs that compute silhouettes as `scores` from a SELECT of (grouping_id, point, cluster_id, vector)."""
    return f"""members AS ({members_query}),
axes AS (SELECT * EXCLUDE (vector), unnest(vector) AS x, generate_subscripts(vector, 1) AS axis FROM members),
clusters AS (
    SELECT grouping_id, cluster_id AS other, axis, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance
    FROM axes GROUP BY ALL),
gaps AS (
    SELECT grouping_id, point, cluster_id, other, n, round(sum(pow(x - mean, 2) + variance), 13) AS gap
    FROM axes JOIN clusters USING (grouping_id, axis) GROUP BY ALL),
sides AS (
    SELECT grouping_id, point, cluster_id, min(gap * n / nullif(n - 1, 0)) FILTER (other = cluster_id) AS a,
           min(gap) FILTER (other <> cluster_id) AS b,
           first(other ORDER BY gap, other) FILTER (other <> cluster_id) AS nearest_other
    FROM gaps GROUP BY ALL),
scores AS (
    SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a <> b THEN (b - a) / greatest(a, b) ELSE 0 END AS silhouette
    FROM sides)"""


FEATURE_COLUMNS = format_per_feature("{0}")
VALID_CODE = "code IS NOT NULL AND length(code) <= 64"
ALL_FINITE = format_per_feature("isfinite({0})", " AND ")
REJECT_REASON = f"""CASE WHEN {format_per_feature("{0} IS NULL OR isnan({0})", " OR ")} THEN 'nulls'
    WHEN least({FEATURE_COLUMNS}) < 0 THEN 'negative' WHEN greatest({FEATURE_COLUMNS}) <= 0 THEN 'zeros'
    WHEN sugars_100g > carbohydrates_100g THEN 'sugar_gt_carbs'
    WHEN (fat_100g + carbohydrates_100g) + proteins_100g > 100 THEN 'macro_sum' END"""
VALID_ROW = f"{VALID_CODE} AND {REJECT_REASON} IS NULL"
STEPS_CTE = """steps(step_no, step) AS (VALUES (0, 'raw'), (1, 'duplicates'), (2, 'nulls'), (3, 'negative'),
    (4, 'zeros'), (5, 'sugar_gt_carbs'), (6, 'macro_sum'))"""

DEDUPLICATED_CTE = f"""firsts AS (
    SELECT * FROM staged_products WHERE {VALID_CODE} QUALIFY row_id = min(row_id) OVER (PARTITION BY code))"""
CLEAN_CTE = (
    f"{DEDUPLICATED_CTE}, clean AS (SELECT * FROM firsts WHERE {REJECT_REASON} IS NULL)"
)
LATEST_PRODUCTS_CTE = f"""newest AS (
    SELECT * FROM staged_products WHERE {VALID_ROW}
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY modified_at DESC NULLS LAST, row_id DESC) = 1)"""
POINTS_CTE = f"""points AS (
    SELECT * FROM product_features WHERE {ALL_FINITE} QUALIFY product_id = min(product_id) OVER (PARTITION BY code))"""
SCALED_CTE = f"""{POINTS_CTE}, deviations AS (SELECT {format_per_feature("coalesce(stddev_samp({0}), 0) AS {0}")} FROM points),
scaled AS (SELECT code, {format_per_feature("if(d.{0} = 0, 0, p.{0} / d.{0}) AS {0}")} FROM points p, deviations d)"""

RUNS_CTE = """runs AS (
    SELECT *, if(json_type(params, '$.model_path') = 'VARCHAR', params ->> '$.model_path', NULL) AS model_path
    FROM model_runs)"""
TRAINING_RUNS_CTE = f"""{RUNS_CTE},
trainings AS (SELECT * FROM runs WHERE command = 'train' AND status = 'SUCCESS' AND model_path IS NOT NULL)"""
LATEST_MODEL_CTE = f"{TRAINING_RUNS_CTE}, latest AS (SELECT run_id, model_path, scaler_path FROM trainings ORDER BY run_id DESC LIMIT 1)"
USABLE_MODELS_CTE = f"""{TRAINING_RUNS_CTE}, usable AS (
    SELECT run_id, model_path, scaler_path FROM trainings
    WHERE model_path IN (SELECT model_path FROM model_centres)
      AND scaler_path IN (SELECT scaler_path FROM model_scalers))"""

INVALID_PARAMS_JSON = "params IS NOT NULL AND NOT if(json_valid(params), json_type(params) IN ('OBJECT', 'ARRAY'), false)"
REQUESTS_CTE = f"""requests AS (
    SELECT DISTINCT * FROM run_requests
    WHERE run_id IS NOT NULL AND NOT ({INVALID_PARAMS_JSON}) AND coalesce(length(scaler_path), 0) <= 500),
starts AS (
    SELECT * FROM requests WHERE kind = 'start' AND command IN ('train', 'predict') AND scaler_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY sent_at, request_id) = 1),
finishes AS (
    SELECT * REPLACE (last_value(params IGNORE NULLS) OVER so_far AS params,
                      last_value(scaler_path IGNORE NULLS) OVER so_far AS scaler_path)
    FROM requests WHERE kind = 'finish' AND status IN ('SUCCESS', 'FAILED')
    WINDOW so_far AS (PARTITION BY run_id ORDER BY sent_at, request_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY sent_at DESC, request_id DESC) = 1)"""

_COLUMN_POSITIONS = {
    name.replace("-", "_"): position
    for position, name in enumerate(EXPORT_COLUMNS, start=1)
}
_NUMBER_PATTERN = (
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?|inf|infinity)|nan"
)
_PARSE_NUMBER_TEMPLATE = (
    f"if(regexp_full_match(lower(trim(cell_{{0}}, ' ')), '{_NUMBER_PATTERN}'), "
    r"CAST(regexp_replace(lower(trim(cell_{0}, ' ')), '([0-9.])[df]$', '\1') AS DOUBLE), NULL) AS {0}"
)
RECORDS_CTE = rf"""split AS (
    SELECT *, list_transform(
        regexp_extract_all(chr(9) || line, '\t("[^"]*"?[^\t]*|[^\t]*)', 1),
        lambda cell: nullif(if(cell LIKE '"%', replace(cell, '"', ''), cell), '')) AS cells
    FROM export_lines WHERE line <> '{HEADER}' AND trim(line, ' ' || chr(9)) <> ''),
picked AS (
    SELECT *, cells[1] AS code, {", ".join(f"cells[{_COLUMN_POSITIONS[f]}] AS cell_{f}" for f in FEATURES)} FROM split),
typed AS (SELECT *, {format_per_feature(_PARSE_NUMBER_TEMPLATE)} FROM picked),
records AS (SELECT *, {format_per_feature("(cell_{0} IS NOT NULL AND {0} IS NULL)", " OR ")} AS bad FROM typed)"""

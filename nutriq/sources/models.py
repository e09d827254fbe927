"""Save and load models and scalers.

Each artifact is saved as a small Parquet folder using the `model_centres` or `model_scalers` schema. The loaders
also support artifacts supplied as source data in those two tables, and folders written by Spark ML's `KMeansModel`
and `StandardScalerModel`.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from nutriq.errors import NoModel, PreconditionError
from nutriq.model import Model, Scaler
from nutriq.runtime import run_concurrently, create_local_df
from nutriq.schema import FEATURES, TABLES
from nutriq.sources import files
from nutriq.sources.warehouse import MODEL_FOLDER, SCALER_FOLDER, Warehouse

_SAVED_SCALER = (
    TABLES["model_scalers"]
    + ", features array<string>, means array<double>, point_count bigint"
)


def artifact_paths(name: str) -> tuple[str, str]:
    """Return the warehouse-relative model and scaler paths for a name such as `run_7`."""
    return f"{MODEL_FOLDER}/{name}", f"{SCALER_FOLDER}/{name}"


def _scaler_row(warehouse: Warehouse, scaler: Scaler, path: str) -> DataFrame:
    row = (path, *scaler.divisors, FEATURES, scaler.means, scaler.point_count)
    return create_local_df(warehouse.spark, [row], _SAVED_SCALER)


def _centre_rows(warehouse: Warehouse, model: Model, path: str) -> DataFrame:
    rows = [
        (path, cluster_id, *centre)
        for cluster_id, centre in zip(model.cluster_ids, model.centres)
    ]
    return create_local_df(warehouse.spark, rows, TABLES["model_centres"]).coalesce(1)


def save_scaler(warehouse: Warehouse, scaler: Scaler, path: str) -> DataFrame:
    """Save a scaler and its feature order, overwriting any existing one, and return the stored row."""
    return files.overwrite(_scaler_row(warehouse, scaler, path), warehouse.path(path))


def save_model(warehouse: Warehouse, model: Model, name: str) -> tuple[str, str]:
    """Save a model and its scaler in folders called `name`, and return both paths."""
    model_path, scaler_path = artifact_paths(name)
    run_concurrently(
        warehouse.spark,
        lambda: files.overwrite(
            _centre_rows(warehouse, model, model_path), warehouse.path(model_path)
        ),
        lambda: save_scaler(warehouse, model.scaler, scaler_path),
    )
    return model_path, scaler_path


def save_for_spark_ml(
    warehouse: Warehouse, model: Model, training_df: DataFrame, name: str
) -> tuple[str, str]:
    """Save a model trained on `training_df` to new folders in `KMeansModel` and `StandardScalerModel` format.

    Spark ML models can only be created by fitting, so the scaler is refitted on the training data and k-means is
    fitted on the k centres, each forming its own cluster. The saved cluster IDs may therefore differ from the originals.
    """
    model_path, scaler_path = artifact_paths(name)
    vectors_df = training_df.select(array_to_vector(array(*FEATURES)).alias("features"))
    StandardScaler(inputCol="features", outputCol="scaled").fit(vectors_df).save(
        warehouse.path(scaler_path)
    )
    centres_df = create_local_df(
        warehouse.spark, [(centre,) for centre in model.centres], "centre array<double>"
    )
    estimator = KMeans(
        featuresCol="scaled",
        k=len(model.centres),
        initMode="random",
        maxIter=1,
        seed=0,
        solver="row",
    )
    estimator.fit(centres_df.select(array_to_vector("centre").alias("scaled"))).save(
        warehouse.path(model_path)
    )

    # Also write plain rows so that the model appears in the `model_centres` and `model_scalers` tables.
    saved_model = load_model(warehouse, model_path, scaler_path)
    files.overwrite(
        _centre_rows(warehouse, saved_model, model_path),
        warehouse.path(f"{model_path}/rows"),
    )
    files.overwrite(
        _scaler_row(warehouse, saved_model.scaler, scaler_path),
        warehouse.path(f"{scaler_path}/rows"),
    )
    return model_path, scaler_path


def load_scaler(warehouse: Warehouse, path: str) -> Scaler:
    """Load a scaler, raising `NoModel` if it is missing."""
    if folder := _find_artifact_folder(warehouse, path, "metadata"):
        scaler_model = StandardScalerModel.load(folder)
        if scaler_model.getWithMean() or not scaler_model.getWithStd():
            raise PreconditionError(
                f"the scaler {path} must divide by the standard deviation without centring"
            )
        return Scaler(tuple(scaler_model.std.toArray().tolist()))
    row = (
        _read_artifact_rows(warehouse, "model_scalers", "scaler_path", path)
        .select(*FEATURES)
        .first()
    )
    if row is None:
        raise NoModel(f"the scaler {path} is gone")
    return Scaler(tuple(row))


def load_model(warehouse: Warehouse, model_path: str, scaler_path: str) -> Model:
    """Load a model and its scaler, raising `NoModel` if either is missing."""
    scaler = load_scaler(warehouse, scaler_path)
    if folder := _find_artifact_folder(warehouse, model_path, "metadata"):
        return Model.of(scaler, KMeansModel.load(folder).clusterCenters())
    centres_df = _read_artifact_rows(
        warehouse, "model_centres", "model_path", model_path
    )
    centres = sorted(centres_df.select("cluster_id", *FEATURES).collect())
    if not centres:
        raise NoModel(f"the model {model_path} is gone")
    return Model.of(
        scaler, [row[1:] for row in centres], [row.cluster_id for row in centres]
    )


def _find_artifact_folder(warehouse: Warehouse, path: str, marker: str) -> str | None:
    """Resolve `path` in each warehouse layer and return the first folder that contains `marker`, or None."""
    folders = (layer.path(path) for layer in warehouse.layers())
    return next(
        (
            folder
            for folder in folders
            if files.exists(warehouse.spark, f"{folder}/{marker}")
        ),
        None,
    )


def _read_artifact_rows(
    warehouse: Warehouse, table: str, path_column: str, path: str
) -> DataFrame:
    if folder := _find_artifact_folder(warehouse, path, "_SUCCESS"):
        return warehouse.spark.read.schema(TABLES[table]).parquet(folder)
    return warehouse.read(table).filter(col(path_column) == path)

"""Start streaming jobs by name, storing checkpoints and results under `streams/<name>` in the warehouse."""

from nutriq.errors import PreconditionError
from nutriq.plans.predict import load_trained_model
from nutriq.sources.export import stream_export
from nutriq.sources.warehouse import Warehouse, stream_folder
from nutriq.streaming import models, products, runs
from nutriq.streaming.sinks import StreamJob

_PRODUCT_JOBS = {
    "clean": products.clean,
    "quality": products.monitor_quality,
    "newest": products.keep_newest,
    "statistics": models.track_statistics,
}
_MODEL_JOBS = {"score": models.score, "centres": models.adapt_centres}

JOB_NAMES = ("ingest", *_PRODUCT_JOBS, *_MODEL_JOBS, "run-states", "predictions")


def get_job_folder(warehouse: Warehouse, name: str) -> str:
    """Return the folder that holds the job's checkpoints and results."""
    return warehouse.path(f"streams/{name}")


def start(
    warehouse: Warehouse, name: str, input_path: str, every: str | None = None
) -> StreamJob:
    """Start or resume a job on the files in `input_path`. Jobs that need a model pin the latest one on first start."""
    spark = warehouse.spark
    folder = get_job_folder(warehouse, name)
    if name not in JOB_NAMES:
        raise PreconditionError(
            f"there is no stream {name}; choose from {', '.join(JOB_NAMES)}"
        )
    if name == "ingest":
        return products.stage_export(stream_export(spark, input_path), folder, every)
    if name == "run-states":
        return runs.track_states(
            stream_folder(spark, input_path, "run_requests"), folder, every
        )
    if name == "predictions":
        return runs.save_predictions(
            stream_folder(spark, input_path, "prediction_batches"),
            warehouse,
            folder,
            every,
        )
    staged = stream_folder(spark, input_path, "staged_products")
    if name in _MODEL_JOBS:
        return _MODEL_JOBS[name](
            staged, lambda: load_trained_model(warehouse).model, folder, every
        )
    return _PRODUCT_JOBS[name](staged, folder, every)

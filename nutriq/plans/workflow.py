"""End-to-end workflow that preprocesses export files, trains a model and exports cluster assignments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get_json_object, struct

from nutriq.operators.sampling import ResourceBudget
from nutriq.operators.training import K_MAX, K_MIN
from nutriq.plans.predict import predict
from nutriq.plans.preprocess import preprocess
from nutriq.plans.train import train
from nutriq.schema import DEFAULT_SEED, FEATURE_FIELDS
from nutriq.sources import files
from nutriq.sources.run_store import RunStore
from nutriq.sources.table import validate_label
from nutriq.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WorkflowResult:
    """A completed workflow's training and scoring run IDs, selected k and exported predictions."""

    train_run_id: int
    predict_run_id: int
    best_k: int
    exported: DataFrame


def create_tables(warehouse: Warehouse) -> None:
    """Create the feature, run and prediction tables if they do not exist."""
    for name in ("product_features", "model_runs", "stored_predictions"):
        warehouse.table(name).create()


def run_all(
    warehouse: Warehouse,
    name: str,
    export_path: str,
    output_path: str,
    budget: ResourceBudget = ResourceBudget(),
    store: RunStore | None = None,
    *,
    k_min: int = K_MIN,
    k_max: int = K_MAX,
    seed: int = DEFAULT_SEED,
) -> WorkflowResult:
    """Run preprocessing, training and scoring, each on the previous job's stored output. Stops at the first failure.

    Every clean product is published and scored unless a `budget` is given. `seed` is used for sampling and training.

    Calling again with the same `name` resumes at the first unfinished job; a new name starts over. Progress is
    determined from the preprocessing report and the runs tagged with that name in their params.
    """
    create_tables(warehouse)
    store = store or warehouse.run_store()
    tags = {"workflow": validate_label(name)}
    workflow_runs = store.runs().filter(get_json_object("params", "$.workflow") == name)
    latest_run_expr = F.max(struct("run_id", "status", "best_k"))
    latest_by_command = dict(
        workflow_runs.groupBy("command").agg(latest_run_expr).collect()
    )
    train_id, train_status, best_k = latest_by_command.get("train", (None, None, None))
    predict_id, predict_status, _ = latest_by_command.get("predict", (None, None, None))

    report_path = f"reports/preprocess_{name}.json"
    report = files.read_json(warehouse.spark, warehouse.path(report_path))
    if not (report and report["published_rows"]):
        preprocess(warehouse, export_path, budget, seed=seed, report_path=report_path)
    if train_status != "SUCCESS":
        train_result = train(
            warehouse, k_min, k_max, seed, store=store, tags=tags, resume=train_id
        )
        train_id = train_result.run_id
        best_k = train_result.best_k
    if predict_status != "SUCCESS":
        predict_id = predict(
            warehouse, output_path, train_id, store=store, tags=tags, resume=predict_id
        ).run_id

    exported_df = warehouse.spark.read.schema(
        f"code string, cluster_id int, {FEATURE_FIELDS}"
    ).parquet(output_path)
    return WorkflowResult(train_id, predict_id, best_k, exported_df)

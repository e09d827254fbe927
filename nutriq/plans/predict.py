"""Scoring jobs that apply a training run's model and are logged as separate runs."""

import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, count_if

from nutriq.errors import NoModel, PreconditionError
from nutriq.functions.rules import all_finite
from nutriq.model import Model
from nutriq.operators import features, predictions, run_log, scoring
from nutriq.plans.tracking import ActiveRun, logged_run
from nutriq.runtime import materialize, get_observed_metrics
from nutriq.schema import FEATURES
from nutriq.sources import files, models
from nutriq.sources.run_store import RunStore
from nutriq.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXAMPLE_ROWS = 5


@dataclass(frozen=True)
class TrainedModel:
    """A loaded model with its training run ID and artifact paths."""

    run_id: int
    model_path: str
    scaler_path: str
    model: Model


@dataclass(frozen=True)
class ScoringResult:
    """The result of a scoring job. `run_id` is None if there was nothing to score."""

    run_id: int | None
    train_run_id: int
    rows: DataFrame


def resolve_training_run(
    warehouse: Warehouse, train_run_id: int | None = None, store: RunStore | None = None
) -> Row:
    """Return the ID and artifact paths of a successful training run, by default the latest.

    Raises `NoModel` if there is no such run.
    """
    runs = store.runs() if store else warehouse.read("model_runs")
    training_run = run_log.get_training_run(runs, train_run_id).first()
    if training_run is None:
        raise NoModel("no successful training run has saved a model")
    return training_run


def load_trained_model(
    warehouse: Warehouse, train_run_id: int | None = None, store: RunStore | None = None
) -> TrainedModel:
    """Load the given or latest training run's model. Never falls back to an older model if it is missing."""
    training_run = resolve_training_run(warehouse, train_run_id, store)
    return TrainedModel(
        *training_run,
        models.load_model(warehouse, training_run.model_path, training_run.scaler_path),
    )


def scoring_run(
    store: RunStore,
    trained: TrainedModel,
    tags: dict | None = None,
    resume: int | None = None,
) -> AbstractContextManager[ActiveRun]:
    """Return a `logged_run` context that records the training run ID and model path in its params."""
    params = {
        "train_run_id": trained.run_id,
        "model_path": trained.model_path,
        **(tags or {}),
    }
    return logged_run(store, "predict", trained.scaler_path, params, resume)


def _require_columns(df: DataFrame, *columns: str) -> None:
    if missing := [column for column in columns if column not in df.columns]:
        raise PreconditionError(f"the rows to score lack {', '.join(missing)}")


def predict(
    warehouse: Warehouse,
    output_path: str,
    train_run_id: int | None = None,
    *,
    products: DataFrame | None = None,
    store: RunStore | None = None,
    tags: dict | None = None,
    resume: int | None = None,
) -> ScoringResult:
    """Assign each product to a cluster, save the predictions, and export them with their features as Parquet.

    Scores the feature table unless `products` is given, which must have unique codes. Cluster sizes and a few
    example rows are logged and written to a report. See `train` for the other options.
    """
    store = store or warehouse.run_store()
    use_feature_table = products is None
    if not use_feature_table:
        _require_columns(products, "code", *FEATURES)
    trained = load_trained_model(warehouse, train_run_id, store)
    with scoring_run(store, trained, tags, resume) as run:
        valid_df = (
            features.points(warehouse.read("product_features"))
            if use_feature_table
            else products.filter(all_finite())
        )
        points = materialize(valid_df.select("code", *FEATURES))
        run.save_predictions(
            scoring.assign(points, trained.model), deduplicated=use_feature_table
        )
        saved_df = store.predictions_of(run.id).join(points, "code")
        exported_df = _write_export(
            warehouse,
            run.id,
            saved_df.select("code", "cluster_id", *FEATURES),
            trained.model,
            output_path,
        )
        run.outcome["best_k"] = len(trained.model.centres)
    return ScoringResult(run.id, trained.run_id, exported_df)


def _write_export(
    warehouse: Warehouse, run_id: int, df: DataFrame, model: Model, path: str
) -> DataFrame:
    """Write the export, then a report with example rows and the cluster sizes observed during the write."""
    size_exprs = [
        count_if(col("cluster_id") == cluster_id).alias(str(cluster_id))
        for cluster_id in model.cluster_ids
    ]
    exported_df = files.overwrite(
        df.observe(observation := Observation(), *size_exprs), path
    )
    report = {
        "cluster_sizes": {
            cluster_id: size
            for cluster_id, size in get_observed_metrics(observation).items()
            if size
        },
        "examples": [row.asDict() for row in exported_df.take(EXAMPLE_ROWS)],
    }
    log.info("run %d: %s", run_id, report)
    files.write_json(
        warehouse.spark, warehouse.path(f"reports/predict_run_{run_id}.json"), report
    )
    return exported_df


def score_new(warehouse: Warehouse, store: RunStore | None = None) -> ScoringResult:
    """Score the products that no successful run has scored. If there are none, no run is logged."""
    store = store or warehouse.run_store()
    trained = load_trained_model(warehouse, store=store)
    points = features.points(warehouse.read("product_features"))
    unscored_df = predictions.find_unscored_points(
        points, store.predictions(), store.runs()
    )
    scored_df = materialize(
        scoring.assign(unscored_df, trained.model).select("code", "cluster_id")
    )
    if scored_df.isEmpty():
        return ScoringResult(None, trained.run_id, scored_df)
    with scoring_run(store, trained) as run:
        run.save_predictions(scored_df, deduplicated=True)
        run.outcome["best_k"] = len(trained.model.centres)
    return ScoringResult(run.id, trained.run_id, scored_df)


def score_rows(
    warehouse: Warehouse,
    df: DataFrame,
    output_path: str,
    quarantine_path: str,
    store: RunStore | None = None,
) -> ScoringResult:
    """Score caller-supplied rows and write them with an added `cluster_id` column.

    Rows with a missing or non-finite feature get a null `cluster_id` and are also written to `quarantine_path`.
    Codes may be duplicated or missing, so nothing is added to the prediction table.
    """
    store = store or warehouse.run_store()
    _require_columns(df, *FEATURES)
    trained = load_trained_model(warehouse, store=store)
    with scoring_run(store, trained, {"output_path": output_path}) as run:
        scored_df = files.overwrite(
            scoring.assign(df, trained.model).drop("distance"), output_path
        )
        files.quarantine(
            scored_df.filter("cluster_id IS NULL").drop("cluster_id"), quarantine_path
        )
        run.outcome.update(
            rows_in=scored_df.filter("cluster_id IS NOT NULL").count(),
            best_k=len(trained.model.centres),
        )
    return ScoringResult(run.id, trained.run_id, scored_df)

"""Incremental refresh between training runs: merge newly staged products and score only new or changed ones."""

import json
import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, get_json_object

from nutriq.model import Model
from nutriq.operators import cleaning, features, scoring
from nutriq.plans.predict import ScoringResult, load_trained_model, scoring_run
from nutriq.runtime import materialize
from nutriq.sources.run_store import RunStore
from nutriq.sources.warehouse import Warehouse


def _get_unfinished_refresh(store: RunStore) -> Row | None:
    """Return the latest refresh run, or None if it succeeded or there is none."""
    refresh_runs = store.runs().filter(
        get_json_object("params", "$.refresh").isNotNull()
    )
    latest_run = refresh_runs.orderBy(desc("run_id")).first()
    return latest_run if latest_run and latest_run.status != "SUCCESS" else None


def _with_clusters(changes_df: DataFrame, model: Model) -> DataFrame:
    before_df = scoring.assign(
        changes_df.select("code", "change_kind", "after", "before.*"), model
    )
    after_df = before_df.selectExpr(
        "code", "change_kind", "cluster_id AS previous_cluster_id", "after.*"
    )
    return scoring.assign(after_df, model).select(
        "code", "change_kind", "previous_cluster_id", "cluster_id"
    )


def refresh(
    warehouse: Warehouse, staged_df: DataFrame, store: RunStore | None = None
) -> ScoringResult:
    """Merge `staged_df` into the feature table and save the latest model's predictions for the affected products.

    The result lists the codes whose feature vector was added, changed or dropped, with their previous and new
    clusters. Nothing is written if there is no model.

    The merged table is written together with the replaced values, under a label stored in the run's params. After an
    interruption or failure, the next call resumes that run from that write, so every change is scored. Rows staged
    in the meantime are deferred to the following call.
    """
    store = store or warehouse.run_store()
    table = warehouse.table("product_features")
    unfinished_run = _get_unfinished_refresh(store)
    params = (
        json.loads(unfinished_run.params)
        if unfinished_run
        else {"refresh": f"refresh-{uuid.uuid4().hex}"}
    )
    trained = load_trained_model(warehouse, params.get("train_run_id"), store)
    with scoring_run(
        store, trained, params, unfinished_run and unfinished_run.run_id
    ) as run:
        merged_df = features.merge(
            table.read(), materialize(cleaning.latest_valid_per_code(staged_df))
        )
        written_df = table.replace(
            merged_df, params["refresh"], notes=["action", "replaced"]
        )
        changes_df = materialize(
            _with_clusters(features.changed_points(written_df), trained.model)
        )
        scored_df = changes_df.filter("cluster_id IS NOT NULL")
        run.outcome.update(rows_in=0, best_k=len(trained.model.centres))
        if not scored_df.isEmpty():
            run.save_predictions(scored_df, deduplicated=True)
    return ScoringResult(run.id, trained.run_id, changes_df)

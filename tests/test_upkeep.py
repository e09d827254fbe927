"""Jobs that rewrite tables are idempotent: retrying after an interruption between writes gives the same final state."""

from pathlib import Path

import pytest

from nutriq.errors import NotFoundError, PreconditionError
from nutriq.operators import constraints
from nutriq.plans import features, predictions, runs
from nutriq.plans.restore import QUARANTINE_FOLDER, restore
from nutriq.runtime import run_concurrently
from nutriq.sources.database import URL_SETTING
from nutriq.sources.table import Table
from nutriq.sources.warehouse import Warehouse
from tests.odd_tables import HOT_RUN, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    column,
    write_input_tables,
    make_dataframe,
    interrupted,
    product,
    settings,
)

# Job name -> (callable, number of table writes).
JOBS = {
    "apply_requests": (
        lambda warehouse: runs.apply_requests(
            warehouse, warehouse.read("run_requests"), "monday"
        ),
        2,
    ),
    "delete_expired": (runs.delete_expired, 2),
    "close_abandoned": (runs.close_abandoned, 2),
    "save_batches": (
        lambda warehouse: predictions.save_batches(
            warehouse, warehouse.read("prediction_batches"), "monday"
        ),
        2,
    ),
    "replace_runs": (
        lambda warehouse: predictions.replace_runs(
            warehouse, warehouse.read("prediction_batches")
        ),
        1,
    ),
    "publish": (
        lambda warehouse: features.publish(
            warehouse.read("staged_products"), warehouse.table("product_features")
        ),
        1,
    ),
    "upsert": (
        lambda warehouse: features.upsert(
            warehouse.read("staged_products"), warehouse.table("product_features")
        ),
        1,
    ),
}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("delivered")))
    write_input_tables(warehouse.root, **generate_edge_case_tables())
    return warehouse


def snapshot_warehouse(warehouse):
    main_tables = map(
        warehouse.table, ("product_features", "model_runs", "stored_predictions")
    )
    quarantine_tables = runs.ignored_requests(warehouse), predictions.refused_batches(
        warehouse
    )
    table_rows = run_concurrently(
        warehouse.spark,
        *[table.read().collect for table in (*main_tables, *quarantine_tables)],
    )
    return [sorted(map(repr, rows)) for rows in table_rows]


@pytest.mark.parametrize("name", JOBS)
def test_job_is_idempotent_after_interruption_before_last_write(delivered, name):
    job, write_count = JOBS[name]
    baseline = delivered.sandbox()
    retried = delivered.sandbox()
    job(baseline)
    with interrupted(Table, "_write", write_count - 1):
        job(retried)
    assert (
        retried.read("stored_predictions")
        .join(retried.read("model_runs"), "run_id", "left_anti")
        .isEmpty()
    )
    job(retried)
    job(retried)
    assert (
        snapshot_warehouse(retried)
        == snapshot_warehouse(baseline)
        != snapshot_warehouse(delivered)
    )


def test_ignored_requests_are_quarantined_once_with_their_reason(spark, warehouse):
    start = {"run_id": 1, "kind": "start", "command": "train", "scaler_path": "scalers"}
    finish = {"run_id": 1, "kind": "finish", "status": "SUCCESS"}
    requests_by_id = {
        1: finish,
        2: start | {"params": "{"},
        3: start,
        4: start,
        5: finish | {"run_id": 2},
    }
    sent_at = generate_edge_case_tables()["run_requests"][0]["sent_at"]
    requests = [
        request | {"request_id": request_id, "sent_at": sent_at}
        for request_id, request in requests_by_id.items()
    ]
    merged_df = runs.apply_requests(
        warehouse, make_dataframe(spark, "run_requests", requests * 2), "monday"
    )
    assert merged_df.select("run_id", "status").collect() == [(1, "SUCCESS")]
    reasons_df = runs.ignored_requests(warehouse).read().select("request_id", "reason")
    assert_same_rows(
        reasons_df.collect(), [(2, "bad_json"), (4, "repeated_run"), (5, "unknown_run")]
    )


def test_every_batch_is_either_stored_or_quarantined(delivered):
    sandbox = delivered.sandbox()
    incoming_df = delivered.read("prediction_batches")
    verdicts_df = predictions.save_batches(sandbox, incoming_df, "monday")
    inserted_df = sandbox.read("stored_predictions").exceptAll(
        delivered.read("stored_predictions")
    )
    accepted_df = incoming_df.join(
        verdicts_df.filter("verdict = 'saved'"), "batch_id", "left_semi"
    )
    assert_same_rows(
        inserted_df.collect(),
        [
            (row.run_id, *entry)
            for row in accepted_df.collect()
            for entry in row.entries
        ],
    )
    rejected_df = predictions.refused_batches(sandbox).read()
    assert sorted(
        column(rejected_df, "batch_id") + column(accepted_df, "batch_id")
    ) == column(incoming_df, "batch_id")
    assert "saved" not in column(
        predictions.save_batches(sandbox, incoming_df, "tuesday"), "verdict"
    )


def test_union_of_clean_and_rejected_rows_equals_staged_table(
    spark, delivered, tmp_path
):
    staged_df = delivered.read("staged_products")
    rejected_df = features.quarantine_rejects(
        staged_df, str(tmp_path / "clean"), str(tmp_path / "rejected")
    )
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert_same_rows(
        clean_df.union(rejected_df.select(clean_df.columns)).collect(),
        staged_df.select(clean_df.columns).collect(),
    )


def test_empty_publish_keeps_previous_table_version(spark, delivered):
    table = delivered.sandbox().table("product_features")
    assert features.publish(
        make_dataframe(spark, "staged_products", [product("a", row_id=1, fat=-1.0)]),
        table,
    ).isEmpty()
    assert table.read().count() == delivered.read("product_features").count()


def test_single_run_export_requires_matching_rows(delivered, tmp_path):
    tables = (delivered.read("stored_predictions"), delivered.read("product_features"))
    path = str(tmp_path / "export")
    with pytest.raises(NotFoundError):
        predictions.export(*tables, path, run_id=9999)
    assert not Path(path).exists()
    assert set(column(predictions.export(*tables, path, run_id=HOT_RUN), "run_id")) == {
        HOT_RUN
    }


def test_replaying_requests_under_new_name_is_idempotent(delivered):
    sandbox, snapshots = delivered.sandbox(), []
    for name in ("monday", "tuesday"):
        runs.apply_requests(sandbox, sandbox.read("run_requests"), name)
        snapshots.append(snapshot_warehouse(sandbox))
    assert snapshots[0] == snapshots[1]


def test_interrupted_restore_resumes_and_satisfies_constraints(spark, delivered):
    baseline = delivered.sandbox(empty=True)
    retried = delivered.sandbox(empty=True)
    outcomes_df = restore(baseline, delivered)
    with interrupted(Table, "_write", 2):
        restore(retried, delivered)
    assert retried.table("stored_predictions").read().isEmpty()
    assert_same_rows(restore(retried, delivered).collect(), outcomes_df.collect())
    assert snapshot_warehouse(retried) == snapshot_warehouse(baseline)

    restored_dfs = map(
        retried.read, ("product_features", "model_runs", "stored_predictions")
    )
    assert set(
        column(constraints.validate_stored_tables(*restored_dfs), "violation_count")
    ) == {0}
    backup_df = delivered.read("restored_runs")
    rejected_df = backup_df.join(
        outcomes_df.filter("table_name = 'restored_runs' AND outcome != 'loaded'"),
        "row_id",
    )
    quarantined_df = spark.read.parquet(
        retried.path(f"{QUARANTINE_FOLDER}/restored_runs")
    )
    assert_same_rows(quarantined_df.collect(), rejected_df.drop("table_name").collect())
    with pytest.raises(PreconditionError, match="not empty"):
        restore(delivered.sandbox(), delivered)


@pytest.mark.parametrize("job", [runs.close_abandoned, runs.delete_expired])
def test_maintenance_results_match_between_database_and_parquet(
    spark, delivered, database, job
):
    def snapshot_run_log(warehouse):
        tables = warehouse.read("model_runs").drop("best_silhouette"), warehouse.read(
            "stored_predictions"
        )
        return [sorted(map(repr, df.collect())) for df in tables]

    initial_snapshot = snapshot_run_log(delivered)
    parquet_warehouse = delivered.sandbox()
    job(parquet_warehouse)
    with settings(spark, {URL_SETTING: database.url}):
        job(delivered.sandbox())
        assert snapshot_run_log(delivered) == initial_snapshot
        job(delivered)
        database_snapshot = snapshot_run_log(delivered)
    assert database_snapshot == snapshot_run_log(parquet_warehouse) != initial_snapshot


def test_validate_stored_tables_counts_each_constraint_violation(spark):
    run = generate_edge_case_tables()["model_runs"][0]
    invalid_fields = {
        "command": "fit",
        "status": "DONE",
        "params": "{",
        "scaler_path": "s" * 501,
        "error_message": "e" * 1001,
    }
    prediction = {"run_id": HOT_RUN, "code": "a", "cluster_id": 0}
    report = constraints.validate_stored_tables(
        make_dataframe(
            spark,
            "product_features",
            [
                product("x" * 65, product_id=1),
                product(None, product_id=1),
                product("a"),
            ],
        ),
        make_dataframe(spark, "model_runs", [run, run | invalid_fields, {}]),
        make_dataframe(
            spark,
            "stored_predictions",
            [prediction, prediction, prediction | {"run_id": 5, "code": "x" * 65}, {}],
        ),
    )
    assert column(report, "violation_count") == [1] * 21

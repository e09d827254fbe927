"""Test the run store contract on both backends, plus database-specific guarantees. Uses an embedded database."""

import json
from functools import partial

import pytest

from nutriq.errors import AlreadySavedError, NoRows, NotFoundError, PreconditionError
from nutriq.runtime import run_concurrently
from nutriq.sources.database import URL_SETTING, Database
from nutriq.sources.database_run_store import DatabaseRunStore
from tests.odd_tables import EDGE_CASE_CODES
from tests.support import column, make_dataframe, settings


@pytest.fixture(params=["folder", "database"])
def store(request, warehouse, database):
    return (
        warehouse.run_store()
        if request.param == "folder"
        else DatabaseRunStore(database)
    )


@pytest.fixture
def first_write_is_repeated(monkeypatch):
    """Repeat the first write to simulate a task retry when an executor is lost just after committing."""
    original_write = Database.write

    def write_twice(self, df, table, empty_first=False):
        monkeypatch.undo()
        original_write(self, df, table, empty_first)
        original_write(self, df, table)

    monkeypatch.setattr(Database, "write", write_twice)


def scored(spark, *codes, cluster_id=0):
    return make_dataframe(
        spark,
        "code string, cluster_id int",
        [{"code": code, "cluster_id": cluster_id} for code in codes],
    )


def test_finish_overwrites_outcome_but_preserves_params_and_path(store):
    assert [
        store.start("train", "scalers", {"k_min": 2}),
        store.start("predict", "scalers/1"),
    ] == [1, 2]
    store.finish(
        1,
        "SUCCESS",
        rows_in=2**40,
        best_k=3,
        best_silhouette=0.5,
        scaler_path="scalers/1",
    )
    assert store.runs().filter("rows_in > 0").select(
        "rows_in", "best_k", "best_silhouette"
    ).first() == (2**40, 3, 0.5)

    store.finish(1, "FAILED", error_message="é" * 1200)
    failed, running = sorted(store.runs().collect())
    assert (failed.status, failed.rows_in, failed.best_k, failed.error_message) == (
        "FAILED",
        None,
        None,
        "é" * 1000,
    )
    assert (json.loads(failed.params), failed.scaler_path) == (
        {"k_min": 2},
        "scalers/1",
    )
    assert failed.started_at <= running.started_at <= failed.finished_at
    assert (running.status, running.finished_at, running.params) == (
        "RUNNING",
        None,
        None,
    )


def test_invalid_requests_are_rejected(store):
    run_id = store.start("train", "s" * 500)
    for args in (("Train", "scalers"), ("train", None), ("train", "s" * 501)):
        with pytest.raises(PreconditionError):
            store.start(*args)
    with pytest.raises(PreconditionError):
        store.finish(run_id, "RUNNING")
    with pytest.raises(NotFoundError):
        store.finish(run_id + 1, "SUCCESS")
    assert column(store.runs(), "status") == ["RUNNING"]


def test_predictions_are_saved_once_and_only_if_valid(spark, store):
    run_id = store.start("predict", "scalers")
    with pytest.raises(NoRows):
        store.save_predictions(run_id, scored(spark))
    with pytest.raises(NotFoundError):
        store.save_predictions(run_id + 1, scored(spark, "a"))
    for invalid_df in (
        scored(spark, "a", "a"),
        scored(spark, "x" * 65),
        scored(spark, "a", cluster_id=None),
    ):
        with pytest.raises(PreconditionError, match="valid code"):
            store.save_predictions(run_id, invalid_df)
    assert store.save_predictions(run_id, scored(spark, *EDGE_CASE_CODES)) == len(
        EDGE_CASE_CODES
    )
    with pytest.raises(AlreadySavedError):
        store.save_predictions(run_id, scored(spark, "late"))
    assert column(store.predictions_of(run_id), "code") == sorted(EDGE_CASE_CODES)


def test_concurrent_jobs_get_unique_run_ids(spark, database):
    run_ids = run_concurrently(
        spark, *[lambda: DatabaseRunStore(database).start("train", "scalers")] * 6
    )
    assert sorted(run_ids) == [1, 2, 3, 4, 5, 6]


def test_exactly_one_concurrent_writer_saves_a_run(spark, database):
    store = DatabaseRunStore(database)
    run_id = store.start("predict", "scalers")
    writer_dfs = [
        scored(spark, *EDGE_CASE_CODES, cluster_id=i).selectExpr(
            f"{run_id}L AS run_id", "*"
        )
        for i in range(3)
    ]
    saved_run_counts = run_concurrently(
        spark, *[partial(DatabaseRunStore(database).append, df) for df in writer_dfs]
    )
    assert sorted(saved_run_counts) == [0, 0, 1]
    assert column(store.predictions(), "cluster_id") == [
        saved_run_counts.index(1)
    ] * len(EDGE_CASE_CODES)

    store.delete(store.runs())
    assert not store.knows(run_id)
    assert database.execute("SELECT COUNT(*) FROM prediction_rows") == 0


def test_task_retry_does_not_duplicate_predictions(
    spark, database, first_write_is_repeated
):
    store = DatabaseRunStore(database)
    store.save_predictions(store.start("predict", "scalers"), scored(spark, "a", "b"))
    assert column(store.predictions(), "code") == ["a", "b"]


def test_embedded_database_is_rejected_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(
        PreconditionError, match="spark.nutriq.jdbc.url"
    ), Database.from_session(spark):
        pass


def test_deleting_an_archived_run_hides_its_predictions_and_frees_its_id(
    spark, warehouse, database
):
    parquet_store = warehouse.run_store()
    parquet_store.save_predictions(
        parquet_store.start("predict", "scalers"), scored(spark, "archived")
    )
    with settings(spark, {URL_SETTING: database.url}):
        assert column(warehouse.read("stored_predictions"), "code") == ["archived"]
        warehouse.run_store().delete(parquet_store.runs())
        store = warehouse.run_store()
        assert store.runs().isEmpty() and store.predictions().isEmpty()
        store.save_predictions(store.start("predict", "scalers"), scored(spark, "new"))
        assert store.predictions().collect() == [(1, "new", 0)]


def test_invalid_row_in_deduplicated_input_fails_entire_write(spark, store):
    run_id = store.start("predict", "scalers")
    with pytest.raises(Exception, match="valid code"):
        store.save_predictions(run_id, scored(spark, "a", "x" * 65), deduplicated=True)
    assert (
        store.save_predictions(run_id, scored(spark, "b"), deduplicated=True)
        == store.predictions().count()
        == 1
    )

"""Tests for the outputs, failure handling and recovery of the preprocessing, training and scoring jobs."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler

from nutriq import cli
from nutriq.errors import NoModel, NoRows, PreconditionError
from nutriq.operators import training
from nutriq.operators.sampling import ResourceBudget
from nutriq.plans import workflow
from nutriq.plans.predict import load_trained_model, predict, score_new, score_rows
from nutriq.plans.preprocess import REPORT_PATH, NoCleanRows, preprocess
from nutriq.plans.refresh import refresh
from nutriq.plans.retrain import retrain
from nutriq.plans.runs import delete_expired
from nutriq.plans.train import refit_and_save, train
from nutriq.schema import FEATURES
from nutriq.sources import files, models
from nutriq.sources.database import URL_SETTING
from nutriq.sources.run_store import RunStore
from nutriq.sources.table import Table
from nutriq.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    column,
    write_input_tables,
    make_export_line,
    make_dataframe,
    interrupted,
    add_row_numbers,
    product,
    settings,
    make_clustered_products,
    write_export,
)

PRODUCTS = make_clustered_products()


@pytest.fixture
def export(tmp_path):
    lines = [
        make_export_line(row["code"], *(row[feature] for feature in FEATURES))
        for row in PRODUCTS
    ]
    return write_export(
        tmp_path / "export.csv", *lines, lines[0], make_export_line("z", fat=-1)
    )


@pytest.fixture(scope="module")
def trained_once(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    write_input_tables(warehouse.root, product_features=PRODUCTS)
    train(warehouse, k_max=5)
    return warehouse


@pytest.fixture
def trained(trained_once):
    return trained_once.sandbox()


def read_model_runs(warehouse):
    return sorted(warehouse.read("model_runs").collect())


def test_preprocessing_publishes_deterministic_sample_with_sequential_ids(
    warehouse, export
):
    snapshots = []
    for _ in range(2):
        preprocess(warehouse, export, ResourceBudget(max_rows=10))
        snapshots.append(sorted(warehouse.read("product_features").collect()))
    assert snapshots[0] == snapshots[1]
    assert [row.product_id for row in snapshots[0]] == list(range(1, 11))

    report = json.loads(Path(warehouse.path(REPORT_PATH)).read_text())
    assert [step["rows"] for step in report["cleaning"]] == [26, 25, 25, 24, 24, 24, 24]
    assert report["sample"] == {
        "total_rows": 24,
        "target_rows": 10,
        "limited_by": "max_rows",
    }


def test_all_clean_products_are_published_and_scored_without_budget(
    warehouse, tmp_path
):
    lines = (make_export_line(i, energy=100 + 400 * (i % 2)) for i in range(500_001))
    export = write_export(tmp_path / "large.csv", *lines)
    result = workflow.run_all(
        warehouse, "monday", export, warehouse.path("export"), k_max=3, seed=7
    )
    report = files.read_json(
        warehouse.spark, warehouse.path("reports/preprocess_monday.json")
    )
    assert report["sample"] == {
        "total_rows": 500_001,
        "target_rows": 500_001,
        "limited_by": "all",
    }
    assert report["published_rows"] == result.exported.count() == 500_001
    assert (
        json.loads(read_model_runs(warehouse)[0].params).items()
        >= {"k_max": 3, "seed": 7}.items()
    )


def test_preprocessing_without_clean_rows_keeps_existing_table(warehouse, tmp_path):
    write_input_tables(warehouse.root, product_features=PRODUCTS)
    with pytest.raises(NoCleanRows) as exc_info:
        preprocess(
            warehouse,
            write_export(tmp_path / "export.csv", make_export_line("a", fat="")),
        )
    assert exc_info.value.report.rows_by_step["nulls"] == 0
    assert warehouse.read("product_features").count() == len(PRODUCTS)


def test_training_logs_run_and_saves_model(trained):
    [run] = read_model_runs(trained)
    params = json.loads(run.params)
    assert (run.run_id, run.command, run.status, run.rows_in, run.best_k) == (
        1,
        "train",
        "SUCCESS",
        24,
        3,
    )
    assert (params["model_path"], run.scaler_path) == (
        "models/kmeans/run_1",
        "models/scaler/run_1",
    )
    assert params["features"] == list(FEATURES)
    assert [trial["k"] for trial in params["silhouette_by_k"]] == [2, 3, 4]
    assert run.best_silhouette == max(
        trial["silhouette"] for trial in params["silhouette_by_k"]
    )
    assert column(trained.read("stored_predictions"), "code") == sorted(
        row["code"] for row in PRODUCTS
    )


@pytest.mark.parametrize(
    ("rows", "error"), [([], NoRows), ([product("a"), product("b")], PreconditionError)]
)
def test_training_on_insufficient_data_is_logged_as_failed(warehouse, rows, error):
    write_input_tables(
        warehouse.root, product_features=add_row_numbers("product_id", rows)
    )
    with pytest.raises(error) as exc_info:
        train(warehouse)
    [run] = read_model_runs(warehouse)
    assert run.status == "FAILED" and str(exc_info.value) in run.error_message


def test_scoring_reproduces_training_cluster_assignments(trained):
    result = predict(trained, trained.path("export"))
    training_predictions_df = (
        trained.read("stored_predictions").filter("run_id = 1").drop("run_id")
    )
    assert_same_rows(
        result.rows.select("code", "cluster_id").collect(),
        training_predictions_df.collect(),
    )

    run = read_model_runs(trained)[-1]
    assert (run.run_id, run.command, run.status, run.rows_in, run.best_k) == (
        2,
        "predict",
        "SUCCESS",
        24,
        3,
    )
    assert json.loads(run.params) == {
        "train_run_id": 1,
        "model_path": "models/kmeans/run_1",
    }
    report = files.read_json(trained.spark, trained.path("reports/predict_run_2.json"))
    assert (
        report["cluster_sizes"] == {"0": 8, "1": 8, "2": 8}
        and len(report["examples"]) == 5
    )


def test_scoring_uses_latest_model_unless_run_id_is_given(trained):
    train(trained, k_max=3)
    assert [
        len(load_trained_model(trained, run_id).model.centres) for run_id in (None, 1)
    ] == [2, 3]
    with pytest.raises(NoModel):
        predict(trained, trained.path("export"), train_run_id=7)
    assert len(read_model_runs(trained)) == 2


def test_scoring_resolves_columns_by_name_and_requires_unique_codes(spark, trained):
    products_df = make_dataframe(spark, "product_features", PRODUCTS[::8]).select(
        *reversed(FEATURES), "code"
    )
    assert column(
        predict(trained, trained.path("export"), products=products_df).rows,
        "cluster_id",
    ) == [0, 1, 2]
    with pytest.raises(PreconditionError, match="salt_100g"):
        predict(trained, trained.path("export"), products=products_df.drop("salt_100g"))
    with pytest.raises(PreconditionError, match="valid code"):
        predict(
            trained, trained.path("export"), products=products_df.union(products_df)
        )
    assert [run.status for run in read_model_runs(trained)] == [
        "SUCCESS",
        "SUCCESS",
        "FAILED",
    ]


def test_rows_with_null_features_are_quarantined(spark, trained):
    products_df = make_dataframe(
        spark, "product_features", [product(None), product("gap", fat=None)]
    )
    result = score_rows(
        trained, products_df, trained.path("scored"), trained.path("unscored")
    )
    assert {row.code: row.cluster_id is None for row in result.rows.collect()} == {
        None: False,
        "gap": True,
    }
    assert column(spark.read.parquet(trained.path("unscored")), "code") == ["gap"]
    assert read_model_runs(trained)[-1].rows_in == 1


def test_new_products_are_scored_once(spark, trained):
    trained.table("product_features").append(
        make_dataframe(spark, "product_features", [product("new", product_id=99)])
    )
    assert column(score_new(trained).rows, "code") == ["new"]
    assert score_new(trained).run_id is None
    assert len(read_model_runs(trained)) == 2


def test_refit_leaves_original_model_unchanged(spark, trained):
    original_model = load_trained_model(trained).model
    trained.table("product_features").append(
        make_dataframe(spark, "product_features", [product("new", product_id=99)])
    )
    refitted_model = refit_and_save(trained, original_model, "refined").model
    assert load_trained_model(trained).model == original_model != refitted_model
    assert (
        models.load_model(trained, *models.artifact_paths("refined")) == refitted_model
    )


def test_workflow_resumes_after_interruption_at_any_step(warehouse, export):
    def run_workflow():
        return workflow.run_all(warehouse, "monday", export, warehouse.path("export"))

    # Interrupt in turn before saving the report, the model and the training predictions, then before finishing each run.
    failure_points = [
        (files, "write_json"),
        (models, "save_model"),
        (RunStore, "save_predictions"),
        (RunStore, "finish"),
    ]
    for failure_point in [*failure_points, (RunStore, "finish", 1)]:
        with interrupted(*failure_point):
            run_workflow()
    for _ in range(2):
        assert run_workflow().exported.count() == 24
    assert [(run.command, run.status) for run in read_model_runs(warehouse)] == [
        ("train", "SUCCESS"),
        ("predict", "SUCCESS"),
    ]
    assert column(warehouse.read("stored_predictions"), "run_id") == [1] * 24 + [2] * 24


def test_resumed_training_reuses_own_model_but_not_model_of_deleted_run(warehouse):
    write_input_tables(warehouse.root, product_features=PRODUCTS)
    with interrupted(RunStore, "save_predictions", error=OSError):
        train(warehouse, k_max=3)
    delete_expired(warehouse)
    with interrupted(training, "sweep"):
        train(warehouse, k_max=5)
    with interrupted(RunStore, "finish"):
        train(warehouse, k_max=5, resume=1)
    with patch.object(training, "sweep", side_effect=AssertionError("swept again")):
        assert train(warehouse, k_max=5, resume=1).best_k == 3


def test_run_ids_continue_after_log_migrates_to_database(
    spark, trained_once, database, tmp_path
):
    with settings(spark, {URL_SETTING: database.url}):
        result = predict(trained_once, str(tmp_path / "export"))
        assert (result.train_run_id, result.run_id) == (1, 2)
        assert (
            column(trained_once.read("stored_predictions"), "run_id")
            == [1] * 24 + [2] * 24
        )


def test_refresh_resumes_after_interruption_and_rerun_finds_no_changes(spark, trained):
    incoming = [product("new"), PRODUCTS[0] | {"salt_100g": 0.01}, PRODUCTS[1]]
    staged_df = make_dataframe(
        spark, "staged_products", add_row_numbers("row_id", incoming)
    )
    for failure_point in [
        (Table, "replace"),
        (RunStore, "save_predictions", 0, OSError),
        (RunStore, "finish"),
    ]:
        with interrupted(*failure_point):
            refresh(trained, staged_df)
    result = refresh(trained, staged_df)
    assert dict(result.rows.select("code", "change_kind").collect()) == {
        "new": "new",
        "a0": "changed",
    }
    assert column(trained.read("stored_predictions").filter("run_id = 2"), "code") == [
        "a0",
        "new",
    ]
    assert trained.read("product_features").count() == 25
    assert refresh(trained, staged_df).rows.isEmpty()
    outcomes = [
        (run.status, run.rows_in, run.best_k) for run in read_model_runs(trained)[1:]
    ]
    assert outcomes == [("SUCCESS", 2, 3), ("SUCCESS", 0, 3)]


def test_retraining_promotes_only_better_models(spark, trained):
    train(trained, k_max=3)
    worse = retrain(trained, 4, 5, compare_with=1)
    better = retrain(trained, k_max=4)
    equal = retrain(trained, k_max=4)
    outcomes = [
        (result.run_id, result.candidate_k, result.promoted)
        for result in (worse, better, equal)
    ]
    assert outcomes == [(3, 4, False), (4, 3, True), (5, 3, False)]
    active_model = load_trained_model(trained)
    assert active_model.run_id == 4 and {
        run.status for run in read_model_runs(trained)
    } == {"SUCCESS"}
    assert (
        column(trained.read("model_centres"), "model_path").count(
            active_model.model_path
        )
        == 3
    )

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    scaler = StandardScalerModel.load(trained.path(active_model.scaler_path))
    pipeline_model = PipelineModel(
        [assembler, scaler, KMeansModel.load(trained.path(active_model.model_path))]
    )
    assert_same_rows(
        pipeline_model.transform(trained.read("product_features"))
        .select("code", "prediction")
        .collect(),
        trained.read("stored_predictions")
        .filter("run_id = 4")
        .drop("run_id")
        .collect(),
    )


def test_failed_job_skips_downstream_jobs(warehouse, tmp_path):
    single_product_export = write_export(tmp_path / "export.csv", make_export_line("a"))
    with pytest.raises(PreconditionError):
        workflow.run_all(
            warehouse, "monday", single_product_export, str(tmp_path / "out")
        )
    assert [(run.command, run.status) for run in read_model_runs(warehouse)] == [
        ("train", "FAILED")
    ]
    assert not (tmp_path / "out").exists()


def run_cli(capsys, *args):
    assert cli.main(args) == 0
    return json.loads(capsys.readouterr().out)


def test_cli_commands_process_pending_inputs(warehouse, export, capsys):
    write_input_tables(warehouse.root, **generate_edge_case_tables())
    initial_run_count = len(read_model_runs(warehouse))
    assert (
        run_cli(capsys, "apply-requests", warehouse.root, "--name", "monday")["runs"]
        > initial_run_count
    )
    assert (
        sum(
            run_cli(capsys, "save-batches", warehouse.root, "--name", "monday").values()
        )
        == 100
    )
    assert (
        run_cli(capsys, "stream", warehouse.root, "ingest", "--inbox", f"{export}*")[
            "rows"
        ]
        == 1
    )
    assert run_cli(capsys, "refresh", warehouse.root)["changes"]["changed"] > 0
    assert (
        run_cli(capsys, "retrain", warehouse.root, "--k-max", "3")["candidate_k"] == 2
    )
    assert (
        run_cli(capsys, "restore", warehouse.path("new"), "--backup", warehouse.root)[
            "loaded"
        ]
        > 0
    )

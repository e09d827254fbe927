"""Run one job on a warehouse and print a JSON summary of the result."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from nutriq.errors import PreconditionError
from nutriq.operators.sampling import ResourceBudget
from nutriq.operators.training import K_MAX, K_MIN
from nutriq.plans import (
    messages,
    predict,
    predictions,
    preprocess,
    runs,
    smoke,
    train,
    workflow,
)
from nutriq.plans.refresh import refresh
from nutriq.plans.restore import restore
from nutriq.plans.retrain import retrain
from nutriq.queries import catalogue
from nutriq.runtime import create_work_folder
from nutriq.schema import DEFAULT_SEED, TABLES
from nutriq.sources import files
from nutriq.sources.table import Table
from nutriq.sources.warehouse import Warehouse
from nutriq.streaming import launch

EXIT_PRECONDITION_FAILED = 2
EXPORT_PATH = "exports/predictions"


def _build_budget(options: Namespace) -> ResourceBudget:
    return ResourceBudget(options.cores, options.memory_mb, options.max_rows)


def _preprocess(warehouse: Warehouse, options: Namespace) -> dict:
    """Clean an export and publish it as the feature table, sampling if needed to fit the resource budget."""
    report = preprocess.preprocess(
        warehouse,
        options.input,
        _build_budget(options),
        seed=options.seed,
        strict=options.strict,
    )
    return report.as_document()


def _train(warehouse: Warehouse, options: Namespace) -> dict:
    """Fit k-means for a range of k and save the model with the best silhouette score."""
    result = train.train(warehouse, options.k_min, options.k_max, options.seed)
    return {
        "run_id": result.run_id,
        "best_k": result.best_k,
        "silhouette": result.silhouette,
    }


def _predict(warehouse: Warehouse, options: Namespace) -> dict:
    """Assign every product to a cluster and export the predictions."""
    output_path = warehouse.path(options.output)
    result = predict.predict(warehouse, output_path, options.run_id)
    return {
        "run_id": result.run_id,
        "train_run_id": result.train_run_id,
        "output": output_path,
    }


def _run_all(warehouse: Warehouse, options: Namespace) -> dict:
    """Run preprocess, train and predict in order. Rerunning with the same name resumes the workflow."""
    output_path = warehouse.path(options.output)
    sweep_params = {
        "k_min": options.k_min,
        "k_max": options.k_max,
        "seed": options.seed,
    }
    result = workflow.run_all(
        warehouse,
        options.name,
        options.input,
        output_path,
        _build_budget(options),
        **sweep_params,
    )
    return {
        "train_run_id": result.train_run_id,
        "predict_run_id": result.predict_run_id,
        "best_k": result.best_k,
    }


def _score_new(warehouse: Warehouse, _: Namespace) -> dict:
    """Score only the products that no successful run has scored."""
    result = predict.score_new(warehouse)
    return {
        "run_id": result.run_id,
        "train_run_id": result.train_run_id,
        "rows": result.rows.count(),
    }


def _refresh(warehouse: Warehouse, _: Namespace) -> dict:
    """Merge the staged products into the feature table, and score those that are new or changed."""
    result = refresh(warehouse, warehouse.read("staged_products"))
    change_counts = dict(result.rows.groupBy("change_kind").count().collect())
    return {
        "run_id": result.run_id,
        "train_run_id": result.train_run_id,
        "changes": change_counts,
    }


def _retrain(warehouse: Warehouse, options: Namespace) -> dict:
    """Train a new model and promote it for scoring only if it outperforms the current one."""
    result = retrain(
        warehouse,
        options.k_min,
        options.k_max,
        options.seed,
        compare_with=options.run_id,
    )
    return {name: value for name, value in vars(result).items() if name != "clusters"}


def _show_training(warehouse: Warehouse, options: Namespace) -> dict:
    """Look up the model and the scaler of a successful training run."""
    return predict.resolve_training_run(warehouse, options.run_id).asDict()


def _serve_features(warehouse: Warehouse, options: Namespace) -> dict:
    """Write the complete feature rows, up to an optional limit, as JSON Lines with a manifest."""
    output_path = warehouse.path(options.output)
    messages.write_feature_messages(
        warehouse.read("product_features"), output_path, options.limit
    )
    return {
        "output": output_path,
        **files.read_json(warehouse.spark, f"{output_path}/{messages.MANIFEST}"),
    }


def _serve_predictions(warehouse: Warehouse, options: Namespace) -> dict:
    """Write saved predictions with the products' current features as paginated JSON messages."""
    output_path = warehouse.path(options.output)
    predictions_df = warehouse.read("stored_predictions")
    features_df = warehouse.read("product_features")
    pages_df = messages.serve_predictions(
        predictions_df, features_df, output_path, options.run_id, options.compression
    )
    return {"output": output_path, "messages": pages_df.count()}


def _export(warehouse: Warehouse, options: Namespace) -> dict:
    """Export saved predictions with the products' current features."""
    output_path = warehouse.path(options.output)
    predictions_df = warehouse.read("stored_predictions")
    features_df = warehouse.read("product_features")
    return {
        "output": output_path,
        "rows": predictions.export(
            predictions_df, features_df, output_path, options.run_id
        ).count(),
    }


def _close_abandoned(warehouse: Warehouse, options: Namespace) -> dict:
    """Close runs left in the RUNNING state by a crash and delete their predictions."""
    return {
        "closed_runs": runs.close_abandoned(warehouse, options.after_seconds).count()
    }


def _delete_expired(warehouse: Warehouse, options: Namespace) -> dict:
    """Delete failed and expired runs along with their predictions."""
    runs.delete_expired(warehouse, options.retention_days)
    return {"remaining_runs": warehouse.read("model_runs").count()}


def _apply_requests(warehouse: Warehouse, options: Namespace) -> dict:
    """Merge the pending start and finish requests into the warehouse's run log."""
    return {
        "runs": runs.apply_requests(
            warehouse, warehouse.read("run_requests"), options.name
        ).count()
    }


def _save_batches(warehouse: Warehouse, options: Namespace) -> dict:
    """Append valid pending batches to the stored predictions and quarantine the rest."""
    validation_df = predictions.save_batches(
        warehouse, warehouse.read("prediction_batches"), options.name
    )
    return dict(validation_df.groupBy("verdict").count().collect())


def _restore(warehouse: Warehouse, options: Namespace) -> dict:
    """Restore a backup into an empty warehouse and quarantine rows that violate a constraint."""
    outcomes_df = restore(warehouse, Warehouse(warehouse.spark, options.backup))
    return dict(outcomes_df.groupBy("outcome").count().collect())


def _compact(warehouse: Warehouse, options: Namespace) -> dict:
    """Compact a table's small writes into one. No other job may write to the table concurrently."""
    name = options.table
    table = (
        warehouse.table(name)
        if name in TABLES
        else Table.appended_at(warehouse.spark, warehouse.path(name))
    )
    table.compact()
    return {"table": table.path, "rows": table.read().count()}


def _stream(warehouse: Warehouse, options: Namespace) -> dict:
    """Process files arriving in a directory, resuming from the stream's last checkpoint."""
    job = launch.start(warehouse, options.name, options.inbox, options.every)
    return {
        "folder": launch.get_job_folder(warehouse, options.name),
        "rows": job.wait().count(),
    }


def _smoke_test(warehouse: Warehouse, _: Namespace) -> dict:
    """Check that a new cluster can run a job and round-trip rows through shared storage. Needs no input data."""
    probe_df = warehouse.spark.range(smoke.PROBE_ROWS).selectExpr(
        "id AS row_id", "string(id) AS code"
    )
    report = smoke.check_cluster(
        probe_df, f"{create_work_folder(warehouse.spark)}/rows"
    ).first()
    if report.changed_rows:
        raise RuntimeError(f"shared storage lost or changed {report.changed_rows} rows")
    return report.asDict()


def _query(warehouse: Warehouse, options: Namespace) -> dict:
    """Write the result of a predefined query as Parquet."""
    output_path = warehouse.path(options.output or f"exports/{options.name}")
    result_df = catalogue()[options.name](warehouse.spark, warehouse.root)
    return {
        "output": output_path,
        "rows": files.overwrite(result_df, output_path).count(),
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="nutriq", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[[Warehouse, Namespace], dict], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument(
            "warehouse", help="the folder of tables, models and reports"
        )
        subparser.set_defaults(job=job)
        return subparser

    def build_output_args(default: str) -> ArgumentParser:
        output_args = ArgumentParser(add_help=False)
        output_args.add_argument(
            "--output",
            default=default,
            help="a folder to overwrite, absolute or in the warehouse",
        )
        return output_args

    input_args = ArgumentParser(add_help=False)
    input_args.add_argument(
        "--input",
        required=True,
        help="a tab-separated export file, or a folder of them",
    )
    input_args.add_argument(
        "--max-rows", type=int, help="the most products to publish; default: all"
    )
    input_args.add_argument(
        "--cores", type=int, help="the cores that training will have"
    )
    input_args.add_argument(
        "--memory-mb", type=int, help="the memory that training will have"
    )
    name_args = ArgumentParser(add_help=False)
    name_args.add_argument(
        "--name",
        required=True,
        help="such as a date; under the same name, no work is done twice",
    )
    seed_args = ArgumentParser(add_help=False)
    seed_args.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sweep_args = ArgumentParser(add_help=False, parents=[seed_args])
    sweep_args.add_argument(
        "--k-min", type=int, default=K_MIN, help="the smallest k to try"
    )
    sweep_args.add_argument(
        "--k-max", type=int, default=K_MAX, help="the first k that is not tried"
    )
    training_run_args = ArgumentParser(add_help=False)
    training_run_args.add_argument(
        "--run-id", type=int, help="a training run; default: the latest"
    )
    run_filter_args = ArgumentParser(add_help=False)
    run_filter_args.add_argument("--run-id", type=int, help="default: all runs")

    preprocess_parser = add_command("preprocess", _preprocess, input_args, seed_args)
    preprocess_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed number"
    )
    add_command("train", _train, sweep_args)
    add_command("predict", _predict, build_output_args(EXPORT_PATH), training_run_args)
    add_command(
        "run-all",
        _run_all,
        input_args,
        sweep_args,
        build_output_args(EXPORT_PATH),
        name_args,
    )
    add_command("score-new", _score_new)
    add_command("refresh", _refresh)
    add_command("retrain", _retrain, sweep_args, training_run_args)
    add_command("show-training", _show_training, training_run_args)
    features_parser = add_command(
        "serve-features", _serve_features, build_output_args("exports/feature_records")
    )
    features_parser.add_argument(
        "--limit", type=int, help="only this many, by product id"
    )
    predictions_parser = add_command(
        "serve-predictions",
        _serve_predictions,
        build_output_args("exports/prediction_messages"),
        run_filter_args,
    )
    predictions_parser.add_argument(
        "--compression", choices=["gzip", "none"], default=messages.DEFAULT_COMPRESSION
    )
    add_command("export", _export, build_output_args(EXPORT_PATH), run_filter_args)
    close_parser = add_command("close-abandoned", _close_abandoned)
    close_parser.add_argument(
        "--after-seconds", type=int, default=runs.ABANDONED_AFTER_SECONDS
    )
    add_command("delete-expired", _delete_expired).add_argument(
        "--retention-days", type=int, default=runs.RETENTION_DAYS
    )
    add_command("apply-requests", _apply_requests, name_args)
    add_command("save-batches", _save_batches, name_args)
    add_command("restore", _restore).add_argument(
        "--backup", required=True, help="the folder of the restored_* tables"
    )
    add_command("compact", _compact).add_argument(
        "table", help="a table's name, or its folder within the warehouse"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=launch.JOB_NAMES)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="the folder in which export or Parquet files arrive",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    add_command("smoke", _smoke_test)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(catalogue()), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--output",
        help="a folder to overwrite; default: exports/<name> in the warehouse",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or `EXIT_PRECONDITION_FAILED` if the job rejects its arguments or input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nutriq").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"nutriq {options.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        summary = options.job(Warehouse(spark, options.warehouse), options)
    except PreconditionError as error:
        print(f"nutriq {options.command}: {error}", file=sys.stderr)
        return EXIT_PRECONDITION_FAILED
    print(json.dumps(summary, indent=2))
    return 0

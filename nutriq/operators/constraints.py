"""Not-null, length, domain, primary key and foreign key constraints for the tables.

Parquet enforces none of them, so violations are counted by queries, and external rows are validated before loading.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from nutriq.functions.json_values import is_object_or_array
from nutriq.functions.rules import first_match
from nutriq.operators.predictions import join_by_run
from nutriq.operators.skew import skew_join
from nutriq.runtime import materialize
from nutriq.schema import (
    COMMANDS,
    MAX_CODE_LENGTH,
    MAX_ERROR_LENGTH,
    MAX_PATH_LENGTH,
    STATUSES,
)

_LONG_CODE = f"length(code) > {MAX_CODE_LENGTH}"


def _not_null(*columns: str) -> dict[str, str]:
    return {f"null_{column}": f"{column} IS NULL" for column in columns}


_FEATURE_CHECKS = _not_null("product_id", "code") | {"long_code": _LONG_CODE}
_PREDICTION_CHECKS = _not_null("run_id", "code", "cluster_id") | {
    "long_code": _LONG_CODE
}
_RUN_CHECKS = _not_null("run_id", "command", "status", "started_at", "scaler_path") | {
    "bad_command": f"command NOT IN {COMMANDS}",
    "bad_status": f"status NOT IN {STATUSES}",
    "bad_json": "params IS NOT NULL AND NOT well_formed",
    "long_scaler_path": f"length(scaler_path) > {MAX_PATH_LENGTH}",
    "long_error": f"length(error_message) > {MAX_ERROR_LENGTH}",
}
# Maps a check name prefix to the outcome of a row that fails the check. The first match takes precedence.
_OUTCOMES = {
    "null_": "null_value",
    "long_": "too_long",
    "bad_": "bad_value",
    "unknown_": "unknown_run",
}


def _count_violations_per_key(
    rows: DataFrame, key_columns: list[str], checks: Mapping[str, str]
) -> DataFrame:
    """For each key, count its rows, the violations of each check and the duplicates."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return rows.groupBy(*key_columns).agg(
        expr("count(*) AS checked"),
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in checks.items()
        ],
        expr(f"if({key_not_null}, count(*) - 1, 0) AS repeated_key"),
    )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *[expr(f"coalesce(sum({c}), 0) AS {c}") for c in counts.drop(*keys).columns]
    )


def _with_unknown_runs(per_key: DataFrame, runs: DataFrame) -> DataFrame:
    # Pre-aggregate to one row per run, so that a very large run does not skew the join.
    per_run = _sum_counts(per_key.drop("code"), "run_id")
    joined = per_run.join(
        runs.selectExpr("run_id", "true AS known").distinct(), "run_id", "left"
    )
    return joined.selectExpr(
        *per_run.columns[1:], "if(run_id IS NULL OR known, 0, checked) AS unknown_run"
    )


def _build_report(counts: DataFrame) -> DataFrame:
    unpivoted = _sum_counts(counts).unpivot(
        "checked", None, "check_name", "violation_count"
    )
    return unpivoted.selectExpr(
        "check_name", "violation_count", "checked AS checked_count"
    )


def validate_pending_predictions(
    pending: DataFrame, predictions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the `pending` rows that would violate each constraint if appended to `predictions` without validation."""
    per_key = _count_violations_per_key(pending, ["run_id", "code"], _PREDICTION_CHECKS)
    # Most stored runs have no pending rows, so filter them out before joining on code.
    existing = join_by_run(
        predictions, materialize(pending.select("run_id").distinct()), "left_semi"
    )
    joined = per_key.join(
        existing.selectExpr("run_id", "code", "true AS stored"),
        ["run_id", "code"],
        "left",
    )
    return _build_report(
        _with_unknown_runs(
            joined.selectExpr(*per_key.columns, "if(stored, checked, 0) stored_key"),
            runs,
        )
    )


def validate_stored_tables(
    features: DataFrame, runs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count the violations of each constraint in the feature, run and prediction tables."""
    flagged_runs = runs.withColumn("well_formed", is_object_or_array(col("params")))
    counts = {
        "product_features": _count_violations_per_key(
            features, ["product_id"], _FEATURE_CHECKS
        ).drop("product_id"),
        "model_runs": _count_violations_per_key(
            flagged_runs, ["run_id"], _RUN_CHECKS
        ).drop("run_id"),
        "stored_predictions": _with_unknown_runs(
            _count_violations_per_key(
                predictions, ["run_id", "code"], _PREDICTION_CHECKS
            ),
            runs,
        ),
    }
    reports = [
        _build_report(rows).select(lit(name).alias("table_name"), "*")
        for name, rows in counts.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _with_validation_outcome(
    rows: DataFrame, checks: Mapping[str, str], *key_columns: str
) -> DataFrame:
    """Add each row's `outcome`: its first violation, `repeated_key` if an earlier valid row has its key, or `loaded`.

    Duplicate keys are usually rare, so they are found with an aggregate and only those keys are joined back.
    """
    outcome_conditions = {
        outcome: " OR ".join(
            f"({condition})"
            for name, condition in checks.items()
            if name.startswith(prefix)
        )
        or "false"
        for prefix, outcome in _OUTCOMES.items()
    }
    # Only the last key column can be a string, so distinct keys cannot collide when concatenated.
    flagged = rows.withColumns(
        {"fault": first_match(outcome_conditions), "key": concat_ws(":", *key_columns)}
    )
    valid_by_key = flagged.filter("fault IS NULL").groupBy("key")
    duplicate_keys = materialize(
        valid_by_key.agg(
            F.min("row_id").alias("first"), count("*").alias("copies")
        ).filter("copies > 1")
    )
    outcome = expr(
        "coalesce(fault, if(row_id > first, 'repeated_key', 'loaded')) AS outcome"
    )
    return skew_join(flagged, duplicate_keys, "key", "left", spread_by="row_id").select(
        *rows.columns, outcome
    )


def judge_features(rows: DataFrame) -> DataFrame:
    """Validate feature rows, adding the `outcome` of loading them into an empty table in `row_id` order."""
    return _with_validation_outcome(rows, _FEATURE_CHECKS, "product_id")


def judge_runs(rows: DataFrame) -> DataFrame:
    """Validate run rows, adding an `outcome` as in `judge_features`."""
    flagged = rows.withColumn("well_formed", is_object_or_array(col("params")))
    return _with_validation_outcome(flagged, _RUN_CHECKS, "run_id").drop("well_formed")


def judge_predictions(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Validate prediction rows, adding an `outcome` as in `judge_features`. Each row must reference a run in `runs`."""
    flagged = skew_join(
        rows,
        runs.selectExpr("run_id", "true AS known"),
        "run_id",
        "left",
        spread_by="row_id",
    )
    return _with_validation_outcome(
        flagged, _PREDICTION_CHECKS | {"unknown_run": "known IS NULL"}, "run_id", "code"
    ).drop("known")

"""Run log queries: the current model, model lineage and run outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    desc,
    expr,
    inline,
    struct,
    transform,
    when,
)

from nutriq.errors import NoModel
from nutriq.functions.json_values import (
    as_list,
    as_number,
    as_string,
    get_field,
    get_top_level_field,
)
from nutriq.functions.rules import finite_or_null, first_match
from nutriq.functions.times import seconds_between
from nutriq.operators.ordering import number_rows, running_max
from nutriq.operators.skew import skew_join

_SUCCESSFUL_TRAINING = "command = 'train' AND status = 'SUCCESS'"

_MISMATCH_CHECKS = {
    "leftover": "status != 'SUCCESS' AND prediction_count > 0",
    "missing": "status = 'SUCCESS' AND prediction_count = 0",
    "miscounted": "status = 'SUCCESS' AND rows_in != prediction_count",
}


def with_model_path(runs: DataFrame) -> DataFrame:
    """Add `model_path` from the top level of `params`, or null if it is missing or not a string."""
    return runs.withColumn(
        "model_path", as_string(get_top_level_field(col("params"), "model_path"))
    )


def get_successful_trainings(runs: DataFrame) -> DataFrame:
    """Return the successful training runs that have a model path."""
    return with_model_path(runs.filter(_SUCCESSFUL_TRAINING)).filter(
        "model_path IS NOT NULL"
    )


def get_training_run(runs: DataFrame, run_id: int | None = None) -> DataFrame:
    """Return the id and paths of run `run_id`, defaulting to the latest successful training run with a model, if any.

    Raises `NoModel` if `run_id` is given but is not a successful training run with a model.
    """
    candidates = get_successful_trainings(runs).select(
        "run_id", "model_path", "scaler_path"
    )
    if run_id is None:
        return candidates.orderBy(desc("run_id")).limit(1)
    requested_run = candidates.filter(col("run_id") == run_id)
    if requested_run.isEmpty():
        raise NoModel(
            f"run {run_id} is not a successful training run with a saved model"
        )
    return requested_run


def flag_old_runs(runs: DataFrame, max_age_seconds: int) -> DataFrame:
    """Flag runs as `old` if they started more than `max_age_seconds` before `now`, the latest start time in the log."""
    runs_with_now = runs.withColumn("now", runs.agg(F.max("started_at")).scalar())
    return runs_with_now.withColumn(
        "old", seconds_between("started_at", "now") > max_age_seconds
    )


def with_prediction_count(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add each run's number of stored predictions."""
    joined_df = runs.join(predictions.groupBy("run_id").count(), "run_id", "left")
    return joined_df.selectExpr(*runs.columns, "coalesce(count, 0) AS prediction_count")


def find_prediction_mismatches(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return runs whose stored predictions do not match their status or row count, with the reason in `finding`."""
    run_counts = with_prediction_count(
        runs.select("run_id", "status", "rows_in"), predictions
    )
    return run_counts.withColumn("finding", first_match(_MISMATCH_CHECKS)).filter(
        "finding IS NOT NULL"
    )


def find_best_k_mismatches(runs: DataFrame) -> DataFrame:
    """Return successful training runs whose `best_k` is not the top-scoring k of the sweep in their `params`."""

    def parse_trial(element):
        k = as_number(get_field(element, "$.k"))
        loss = -as_number(get_field(element, "$.silhouette"))
        return struct(
            loss.alias("loss"),
            when(k == k.try_cast("int"), k.try_cast("int")).alias("k"),
        )

    trials = transform(
        as_list(get_top_level_field(col("params"), "silhouette_by_k")), parse_trial
    )
    best_trial = array_min(
        F.filter(trials, lambda t: t.loss.isNotNull() & t.k.isNotNull())
    )
    best_trials_df = runs.filter(_SUCCESSFUL_TRAINING).select(
        "run_id", "best_k", inline(array(best_trial))
    )
    mismatches_df = best_trials_df.filter("NOT coalesce(k = best_k, false)")
    return mismatches_df.selectExpr(
        "run_id", "best_k", "k AS winning_k", "-loss AS winning_silhouette"
    )


def with_training_run(
    scoring_runs: DataFrame, runs: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the id of the latest successful training run that saved the row's `model_path`, or null."""
    latest_trainings = (
        get_successful_trainings(runs)
        .groupBy("model_path")
        .agg(F.max("run_id").alias(output_col))
    )
    return skew_join(
        scoring_runs, latest_trainings, "model_path", "left", spread_by="run_id"
    )


def build_lineage(runs: DataFrame) -> DataFrame:
    """Link each scoring run to the training run whose model it used, and to the latest one finished when it started.

    Training finishes and scoring starts are merged into one timeline with a running maximum of the training run id.
    This avoids comparing every scoring run with every training run.
    """
    scoring_runs = with_model_path(runs.filter("command = 'predict'")).select(
        "run_id", "started_at", "model_path"
    )
    start_events = with_training_run(scoring_runs, runs, "used_run_id")
    finish_events = get_successful_trainings(runs).filter("finished_at IS NOT NULL")
    timeline = start_events.selectExpr(
        "started_at AS moment", "true AS scoring", "run_id", "used_run_id"
    ).unionByName(
        finish_events.selectExpr(
            "finished_at AS moment", "false AS scoring", "run_id", "run_id AS trained"
        ),
        allowMissingColumns=True,
    )
    lineage = running_max(
        timeline, ["moment", "scoring", "run_id"], "trained", "latest_run_id"
    ).filter("scoring")
    return lineage.selectExpr(
        "run_id",
        "used_run_id",
        "latest_run_id",
        "coalesce(used_run_id = latest_run_id, false) AS used_latest",
    )


def _exact_medians(
    df: DataFrame, keys: list[str], column: str, tie_breaker: str
) -> DataFrame:
    """Compute exact medians from global row numbers, since the built-in median holds a whole group in one task."""
    ranked = number_rows(df, [*keys, column, tie_breaker], "position")
    bound_sums = ranked.groupBy(*keys).agg(
        expr("min(position) + max(position) AS ends")
    )
    midpoints = bound_sums.selectExpr(
        "explode(array(ends DIV 2, (ends + 1) DIV 2)) AS position"
    )
    return (
        ranked.join(midpoints, "position", "left_semi")
        .groupBy(*keys)
        .agg(avg(column).alias(f"median_{column}"))
    )


def daily_outcomes(runs: DataFrame) -> DataFrame:
    """Summarize runs by start date and command.

    Returns run counts by status, and the total input rows, best silhouette and median duration of successful runs.
    """
    keys = ["run_day", "command"]
    enriched_runs = runs.withColumns(
        {
            "run_day": expr("date(started_at)"),
            "best_silhouette": finite_or_null("best_silhouette"),
            "seconds": seconds_between("started_at", "finished_at").cast("double"),
        }
    )
    totals = enriched_runs.groupBy(*keys).agg(
        expr("count_if(status = 'SUCCESS') AS succeeded"),
        expr("count_if(status = 'FAILED') AS failed"),
        expr("count_if(status = 'RUNNING') AS running"),
        expr("sum(rows_in) FILTER (WHERE status = 'SUCCESS') AS total_rows_in"),
        expr(
            "max(best_silhouette) FILTER (WHERE status = 'SUCCESS') AS top_silhouette"
        ),
    )
    durations = enriched_runs.filter(
        "status = 'SUCCESS' AND finished_at IS NOT NULL"
    ).select(*keys, "seconds", "run_id")
    return totals.join(
        _exact_medians(durations, keys, "seconds", "run_id"), keys, "left"
    )

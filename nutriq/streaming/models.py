"""Score streaming product rows and incrementally update scaler statistics and cluster centres."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriq.functions.rules import all_finite, is_valid_row, all_finite_non_negative
from nutriq.model import Model, Scaler
from nutriq.operators import scaling, scoring
from nutriq.runtime import create_local_df
from nutriq.schema import FEATURE_FIELDS
from nutriq.sources import files
from nutriq.sources.table import Table
from nutriq.streaming.sinks import StreamJob, append_to_files, for_each_batch

_CENTRES_SCHEMA = f"cluster_id int, row_count bigint, {FEATURE_FIELDS}"


def _get_pinned_model(
    spark: SparkSession, folder: str, choose: Callable[[], Model]
) -> Model:
    """Return the model pinned to the stream in `folder`. `choose` is called only on the first start."""
    path = f"{folder}/model.json"
    if saved_params := files.read_json(spark, path):
        return Model.of(
            Scaler(tuple(saved_params["divisors"])),
            saved_params["centres"],
            saved_params["cluster_ids"],
        )
    model = choose()
    model_params = {
        "divisors": model.scaler.divisors,
        "cluster_ids": model.cluster_ids,
        "centres": model.centres,
    }
    files.write_json(spark, path, model_params)
    return model


def score(
    staged: DataFrame,
    choose: Callable[[], Model],
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Append a cluster assignment for each valid, finite row. The model stays pinned, including across restarts."""
    scored_df = scoring.assign(
        staged.filter(is_valid_row() & all_finite()),
        _get_pinned_model(staged.sparkSession, folder, choose),
    )
    return append_to_files(
        scored_df.select("row_id", "code", "cluster_id"),
        folder,
        "scored_products",
        every,
    )


def track_statistics(
    staged: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each feature's running count, mean and standard deviation over all finite, non-negative rows."""
    stats_df = scaling.statistics(staged.filter(all_finite_non_negative())).filter(
        "row_count > 0"
    )
    table = Table(staged.sparkSession, f"{folder}/feature_statistics", stats_df.schema)
    query = for_each_batch(
        stats_df,
        lambda batch_df, _: table.replace(batch_df),
        folder,
        "statistics",
        every,
        "complete",
    )
    return StreamJob([query], table.read)


def adapt_centres(
    staged: DataFrame,
    choose: Callable[[], Model],
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Assign each finite, non-negative row to its nearest centre, and update each centre to its rows' running mean.

    The state consists only of the centres and their row counts. It is committed under each micro-batch's label, so
    a replayed batch is not double-counted.
    """
    spark = staged.sparkSession
    pinned_model = _get_pinned_model(spark, folder, choose)
    initial_rows = [
        (cluster_id, 0, *centre)
        for cluster_id, centre in zip(pinned_model.cluster_ids, pinned_model.centres)
    ]
    table = Table(
        spark,
        f"{folder}/centres",
        _CENTRES_SCHEMA,
        base=lambda: create_local_df(spark, initial_rows, _CENTRES_SCHEMA),
    )

    def update_centres(batch_df: DataFrame, label: str) -> None:
        state = {
            cluster_id: (count, centre)
            for cluster_id, count, *centre in sorted(table.read().collect())
        }
        current_model = Model.of(
            pinned_model.scaler, [centre for _, centre in state.values()], state
        )
        sum_exprs = [
            F.expr(f"sum({expr})")
            for expr in scaling.scaled_feature_exprs(pinned_model.scaler)
        ]
        batch_stats_df = (
            scoring.assign(batch_df, current_model)
            .groupBy("cluster_id")
            .agg(F.count("*"), *sum_exprs)
        )
        for cluster_id, batch_count, *totals in batch_stats_df.collect():
            count, centre = state[cluster_id]
            state[cluster_id] = (
                count + batch_count,
                [
                    (count * mean + total) / (count + batch_count)
                    for mean, total in zip(centre, totals)
                ],
            )
        rows = [
            (cluster_id, count, *centre)
            for cluster_id, (count, centre) in state.items()
        ]
        table.replace(create_local_df(spark, rows, _CENTRES_SCHEMA).coalesce(1), label)

    return StreamJob(
        [
            for_each_batch(
                staged.filter(all_finite_non_negative()),
                update_centres,
                folder,
                "centres",
                every,
            )
        ],
        table.read,
    )

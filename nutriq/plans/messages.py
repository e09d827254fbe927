"""Jobs that exchange feature rows and predictions with clients as JSON messages."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from nutriq.errors import NoRows, NotFoundError
from nutriq.operators import features, messages, predictions
from nutriq.runtime import get_observed_metrics
from nutriq.schema import FEATURES
from nutriq.sources import files

MANIFEST = "_manifest.json"
DEFAULT_COMPRESSION = "gzip"
# Each compressed file is read by a single task, so file size must stay bounded as the data grows.
MESSAGES_PER_FILE = 1000


def write_feature_messages(
    feature_rows: DataFrame, path: str, limit: int | None = None
) -> DataFrame:
    """Write the complete feature rows as JSON Lines, then a `MANIFEST` with the feature names and row count."""
    spark = feature_rows.sparkSession
    records = messages.to_json_records(features.complete_rows(feature_rows, limit))
    if records.isEmpty():
        raise NoRows("the feature table has no complete row; run preprocessing first")
    observation = Observation()
    files.safe_overwrite_writer(
        records.select("body").observe(observation, count("*").alias("rowCount")), path
    ).text(path)
    files.write_json(
        spark, f"{path}/{MANIFEST}", {"featureCols": FEATURES, **observation.get}
    )
    return records


def serve_predictions(
    prediction_rows: DataFrame,
    feature_rows: DataFrame,
    path: str,
    run_id: int | None = None,
    compression: str = DEFAULT_COMPRESSION,
) -> DataFrame:
    """Write predictions as paginated messages, one per line, for all runs or only `run_id`, which must yield rows.

    Messages consist mostly of repeated field names, so the files are compressed unless `compression` is "none".

    The output is then read back and decoded as a client would, to verify that the scored row count matches the
    number written. Returns the pages, each with its row count and product id range.
    """
    if run_id is not None:
        prediction_rows = prediction_rows.filter(col("run_id") == run_id)
    join_stats = predictions.compute_join_stats(prediction_rows, feature_rows)
    scored = predictions.with_features(prediction_rows, feature_rows, join_stats)
    pages = messages.encode_by_run(
        scored,
        run_sizes=predictions.run_size_bounds(
            prediction_rows, feature_rows, join_stats
        ),
    )
    if run_id is not None and pages.isEmpty():
        raise NotFoundError(
            f"run {run_id} has no predictions for products in the feature table"
        )
    observation = Observation()
    bodies = pages.observe(observation, F.sum("row_count").alias("rows")).select("body")
    files.safe_overwrite_writer(bodies, path).option(
        "maxRecordsPerFile", MESSAGES_PER_FILE
    ).text(path, compression=compression)
    expected_count = get_observed_metrics(observation).get("rows") or 0
    written = prediction_rows.sparkSession.read.text(path).selectExpr(
        "0 AS message_id", "value AS body"
    )
    decoded_count = (
        messages.decode(written, scored=True)
        .filter("run_id IS NOT NULL AND cluster_id IS NOT NULL")
        .count()
    )
    if decoded_count != expected_count:
        raise RuntimeError(
            f"the messages in {path} give back {decoded_count} of {expected_count} rows"
        )
    return pages


def validate_messages(raw_messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine feature messages with invalid envelopes, partitioned by `verdict`. Return each message's verdict."""
    invalid = messages.validate_envelopes(raw_messages).filter("verdict != 'ok'")
    quarantined = files.quarantine(invalid, quarantine_path, "verdict")
    # Any message that was not quarantined is valid, so the bodies do not need to be parsed again.
    results = raw_messages.select("message_id").join(quarantined, "message_id", "left")
    return results.selectExpr(
        "message_id", "coalesce(verdict, 'ok') AS verdict", "error_text"
    )

"""Encode and decode the JSON messages used to exchange feature rows with callers.

A message body is `{"status": "ok", "data": {"featureCols": [...], "rowCount": n, "rows": [{...}, ...]}}` or
`{"status": "error", "error": text}`. Messages of scored rows have `runId` as the first field of `data`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    when,
)

from nutriq.errors import PreconditionError
from nutriq.functions.json_values import (
    as_string,
    is_object,
    parse,
    parse_strict_object,
)
from nutriq.functions.reuse import compute_once
from nutriq.functions.rules import finite_or_null, first_match
from nutriq.operators.ordering import number_in_blocks, number_rows
from nutriq.runtime import materialize
from nutriq.schema import FEATURE_FIELDS, FEATURES

ROWS_PER_MESSAGE = 1000

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

_DATA_SCHEMA = "struct<runId bigint, featureCols array<string>, rowCount double, rows array<string>>"
_ENVELOPE_SCHEMA = f"status string, error variant, data {_DATA_SCHEMA}"
# Spark re-serializes array elements when parsing them as strings. A string containing a JSON object then looks like
# that object, and a number that overflows a double looks like the string "Infinity". Masking these characters in the
# body prevents strings from being mistaken for objects or numbers.
_AMBIGUOUS_CHARS_PATTERN = r'\\(?:"|\\|u0022|u0049|u004[eE])|[IN]'

_ENVELOPE_CHECKS = {
    "unreadable": "NOT readable",
    "error": "NOT status <=> 'ok'",
    "empty": "coalesce(array_size(data.rows), 0) = 0",
    "wrong_columns": f"NOT data.featureCols <=> array{FEATURES}",
    "miscounted": "NOT data.rowCount <=> array_size(data.rows)",
}


def _record_struct(df: DataFrame) -> Column:
    """Build a struct of `code`, `cluster_id` if present, and the features.

    Non-finite values become null because JSON has no NaN or infinity.
    """
    id_cols = [name for name in ("code", "cluster_id") if name in df.columns]
    return struct(*id_cols, *map(finite_or_null, FEATURES))


def to_json_records(df: DataFrame) -> DataFrame:
    """Replace the features of product rows, scored or not, with a single-line JSON object in `body`."""
    return df.withColumn("body", to_json(_record_struct(df), _KEEP_NULLS_OPTIONS)).drop(
        *FEATURES
    )


def _check_page_size(rows_per_message: int) -> None:
    if rows_per_message < 1:
        raise PreconditionError("a message must hold at least one row")


def _paginate(numbered_df: DataFrame, rows_per_message: int, *keys: str) -> DataFrame:
    """Group records into pages within `keys` by their zero-based `position`, collecting each page into `rows`."""
    page_no = expr(f"position DIV {rows_per_message} + 1 AS page_no")
    pages = numbered_df.withColumn("record", _record_struct(numbered_df)).groupBy(
        *keys, page_no
    )
    return pages.agg(
        count("*").alias("row_count"),
        F.min("product_id").alias("first_product_id"),
        F.max("product_id").alias("last_product_id"),
        expr("sort_array(collect_list(struct(position, record))).record AS rows"),
    )


def _with_bodies(pages: DataFrame) -> DataFrame:
    """Replace each page's `rows` with a JSON message in `body`, including `runId` if the pages have a `run_id`."""
    run_cols = [col("run_id").alias("runId")] if "run_id" in pages.columns else []
    data = struct(
        *run_cols,
        lit(list(FEATURES)).alias("featureCols"),
        col("row_count").alias("rowCount"),
        "rows",
    )
    body = to_json(
        struct(lit("ok").alias("status"), data.alias("data")), _KEEP_NULLS_OPTIONS
    )
    return pages.withColumn("body", body).drop("rows")


def encode(features: DataFrame, rows_per_message: int = ROWS_PER_MESSAGE) -> DataFrame:
    """Encode feature rows, in product id order, as numbered messages of at most `rows_per_message` rows."""
    _check_page_size(rows_per_message)
    pages = _paginate(
        number_rows(features, ["product_id"], "position", start=0), rows_per_message
    )
    return _with_bodies(pages).selectExpr(
        "page_no AS message_id", "int(row_count)", "body"
    )


def encode_by_run(
    scored: DataFrame,
    rows_per_message: int = ROWS_PER_MESSAGE,
    run_sizes: DataFrame | None = None,
) -> DataFrame:
    """Encode each run's scored rows, in product id order, as messages with the run id and a one-based `page_no`.

    Large runs are split at page boundaries, so a run of any size is paginated in parallel. Passing `run_sizes`, each
    run's estimated `size`, avoids a pass over `scored`. Pages are materialized to shared storage as typed rows, which
    are much smaller than their JSON, so the result can be reread without another shuffle.
    """
    _check_page_size(rows_per_message)
    numbered = number_in_blocks(
        scored.filter("run_id IS NOT NULL"),
        "run_id",
        "product_id",
        rows_per_message,
        run_sizes,
    )
    pages = _paginate(numbered, rows_per_message, "run_id", "block").drop("block")
    return _with_bodies(materialize(pages, compression="zstd"))


def _parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add a `readable` flag and the body's `status`, `error` and `data`. Elements of `data.rows` remain strings.

    Valid envelopes are parsed once. Only invalid ones are parsed again, to classify the failure.
    """
    body, strict = col("body"), col("sound")
    strict_df = messages.select(
        "*", compute_once(parse_strict_object(body, _ENVELOPE_SCHEMA).alias("sound"))
    )
    is_readable = strict.isNotNull() | is_object(body)
    envelope = coalesce(strict, parse(body, _ENVELOPE_SCHEMA))
    parsed_df = strict_df.select(
        "*", compute_once(is_readable.alias("readable"), envelope.alias("envelope"))
    )
    return parsed_df.select(*messages.columns, "readable", "envelope.*")


def _sanitized_elements() -> Column:
    """Reparse `data.rows` with `_AMBIGUOUS_CHARS_PATTERN` masked, or return an empty array if nothing is ambiguous."""
    body = col("body")
    has_escaped_quote = body.contains('\\"') | body.contains("\\u0022")
    has_infinity = exists("data.rows", lambda text: text.contains("Infinity"))
    sanitized_rows = parse(
        regexp_replace(body, _AMBIGUOUS_CHARS_PATTERN, "_"), _ENVELOPE_SCHEMA
    ).data.rows
    return when(has_escaped_quote | has_infinity, sanitized_rows).otherwise(array())


def decode(messages: DataFrame, scored: bool = False) -> DataFrame:
    """Decode readable `ok` messages into one typed row per element, with `run_id` and `cluster_id` if `scored`.

    Missing or wrongly typed fields become null, and numbers that overflow a double become infinite.
    """
    schema = (
        f"code variant, cluster_id int, {FEATURE_FIELDS}"
        if scored
        else f"code variant, {FEATURE_FIELDS}"
    )
    id_cols, numeric_cols = (
        (["message_id", "run_id"], ["cluster_id", *FEATURES])
        if scored
        else (["message_id"], FEATURES)
    )
    valid_df = (
        _parse_envelopes(messages)
        .filter("readable AND status = 'ok'")
        .withColumn("run_id", col("data.runId"))
    )
    elements = arrays_zip(
        col("data.rows").alias("text"), _sanitized_elements().alias("blanked")
    )
    exploded_df = valid_df.select(
        *id_cols, posexplode(elements).alias("row_no", "element")
    ).select("*", "element.*")
    is_ambiguous = col("blanked").isNotNull()
    row = when(is_ambiguous, parse("blanked", schema, infinities=True)).otherwise(
        parse("text", schema)
    )
    typed_df = exploded_df.select("*", compute_once(row.alias("row")))
    # The sanitized element shows whether `code` is a string, but only the original text has its unmasked value.
    code = as_string(col("row.code"))
    code = when(~is_ambiguous, code).when(
        ~code.isin("Infinity", "-Infinity"), parse("text", "code string").code
    )
    return typed_df.select(
        *id_cols,
        "row_no",
        code.alias("code"),
        *[f"row.{name}" for name in numeric_cols],
    )


def validate_envelopes(messages: DataFrame) -> DataFrame:
    """Add `verdict`, the first failed envelope check or `ok`, and the `error_text` of error messages."""
    checked_df = _parse_envelopes(messages).withColumn(
        "verdict", coalesce(first_match(_ENVELOPE_CHECKS), lit("ok"))
    )
    error_text = when(col("verdict") == "error", as_string(col("error")))
    return checked_df.select(
        *messages.columns, "verdict", error_text.alias("error_text")
    )

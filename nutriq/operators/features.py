"""Feature table operations: select usable rows, assign product ids, upsert products and diff versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from nutriq.errors import PreconditionError
from nutriq.functions.rules import all_finite, complete, first_match
from nutriq.operators.cleaning import first_per_code
from nutriq.operators.ordering import number_rows
from nutriq.operators.skew import skew_join
from nutriq.runtime import limit_partitions, materialize
from nutriq.schema import FEATURES

# Spark collects the result of a sort and limit in one task. Larger limits use distributed row numbering instead.
MAX_ROWS_IN_ONE_TASK = 20_000


def points(features: DataFrame) -> DataFrame:
    """Return the points used for training and scoring: for each code, the first row whose features are all finite."""
    return first_per_code(features.filter(all_finite()), "product_id")


def complete_rows(features: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the rows with no null features, optionally only the first `limit` by product id."""
    if limit is not None and limit < 1:
        raise PreconditionError("the limit must be at least 1")
    rows = features.filter(complete())
    if limit is None:
        return rows
    if limit <= MAX_ROWS_IN_ONE_TASK:
        return limit_partitions(rows).orderBy("product_id").limit(limit)
    return (
        number_rows(rows, ["product_id"], "place")
        .filter(col("place") <= limit)
        .drop("place")
    )


def with_product_ids(products: DataFrame, first_id: int = 1) -> DataFrame:
    """Build feature table rows with consecutive product ids in code order. Codes must be unique."""
    return number_rows(
        products.select("code", *FEATURES), ["code"], "product_id", first_id
    )


def merge(features: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per code) into the feature table and return the result with each row's `action`.

    Existing codes keep their product ids, and new ids continue from the current maximum. Updated rows also carry their
    previous features in the `replaced` struct.
    """
    incoming = updates.select("code", struct(*FEATURES).alias("incoming"))
    existing = skew_join(
        features, incoming, "code", "left", spread_by="product_id"
    ).selectExpr(
        "product_id",
        "code",
        *[f"if(incoming IS NULL, {f}, incoming.{f}) AS {f}" for f in FEATURES],
        "if(incoming IS NULL, 'kept', 'updated') AS action",
        f"if(incoming IS NULL, NULL, struct({', '.join(FEATURES)})) AS replaced",
    )
    max_id = features.agg(F.max("product_id")).first()[0] or 0
    new_products = updates.join(features.select("code").distinct(), "code", "left_anti")
    inserted = with_product_ids(new_products, max_id + 1).withColumn(
        "action", lit("inserted")
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def changed_points(merged: DataFrame) -> DataFrame:
    """Return the codes whose point is `new`, `changed` or `dropped` after a `merge`.

    `before` and `after` hold the old and new point, or null if there is none. A merge updates either all rows of a code
    or none, so rows with the action `kept` are skipped.
    """
    upserted = merged.filter("action != 'kept'")
    point = struct(*FEATURES)
    before = points(upserted.select("product_id", "code", "replaced.*")).select(
        "code", point.alias("before")
    )
    after = points(upserted).select("code", point.alias("after"))
    change_kind = first_match(
        {
            "new": "before IS NULL",
            "dropped": "after IS NULL",
            "changed": "before != after",
        }
    )
    return (
        before.join(after, "code", "full")
        .withColumn("change_kind", change_kind)
        .filter("change_kind IS NOT NULL")
    )


def diff_features(features: DataFrame, replacement: DataFrame) -> DataFrame:
    """Return the codes that `replacement` (one row per code) would add, remove or change in the feature table."""
    old = first_per_code(features, "product_id").select(
        "code", "product_id", struct(*FEATURES).alias("old")
    )
    new = replacement.select("code", struct(*FEATURES).alias("new"))
    changed_count = " + ".join(f"int(NOT old.{f} <=> new.{f})" for f in FEATURES)
    diff = old.join(new, "code", "full").selectExpr(
        "code",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "product_id",
        f"if(old IS NULL OR new IS NULL, NULL, {changed_count}) AS changed_features",
    )
    return diff.filter("NOT changed_features <=> 0")


def repeated_codes(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the duplicate codes in the feature table and the number of extra rows each adds to a join with `predictions`.

    Duplicate codes are usually rare, so they are found first and both tables are filtered to them before aggregating.
    """
    duplicate_codes = materialize(
        features.groupBy("code").count().filter("count > 1").select("code")
    )
    has_conflict = " OR ".join(
        f"NOT min({f}) <=> max({f}) OR count({f}) NOT IN (0, count(*))"
        for f in FEATURES
    )
    duplicates_by_code = skew_join(
        features, duplicate_codes, "code", "left_semi", spread_by="product_id"
    ).groupBy("code")
    per_code = duplicates_by_code.agg(
        count("*").alias("copies"),
        F.min("product_id").alias("first_product_id"),
        expr(f"{has_conflict} conflicting"),
    )
    prediction_counts = (
        skew_join(predictions, duplicate_codes, "code", "left_semi", spread_by="run_id")
        .groupBy("code")
        .count()
    )
    joined = per_code.join(prediction_counts, "code", "left")
    return joined.selectExpr(
        *per_code.columns, "(copies - 1) * coalesce(count, 0) AS surplus_rows"
    )

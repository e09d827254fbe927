"""Document conventions shared by all operators: word tokenization, and the keys used to join and sort rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    shiftright,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so documents are joined and sorted on these two non-null columns.
# Rows that match on both have the same id and text.
KEY_COLUMNS = ["doc_key", "text_key"]
KEY_FIELDS = "doc_key bigint, text_key bigint"

_NULL_ID_SORT_KEY = 2**63 - 1
# Maximum number of 64-bit words (one per row) in the bitmap that `filter_by_keys` broadcasts.
_BITMAP_WORDS = 1 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in the `text` column."""
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def key_columns() -> list[Column]:
    """Return the expressions for `KEY_COLUMNS`. They sort by ascending id with nulls last, then by text hash."""
    return [
        coalesce("doc_id", lit(_NULL_ID_SORT_KEY)).alias("doc_key"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, the `KEY_COLUMNS`, and `text` as UTF-8 bytes."""
    return docs.select(
        col("doc_id").cast("long"),
        *key_columns(),
        text_or_empty().cast("binary").alias("text")
    )


def filter_by_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `texts` that match a row of `keys` on `KEY_COLUMNS`.

    A fixed-size Bloom filter drops most non-matching rows before they are shuffled for the exact semi join. With tens
    of millions of keys it saturates and becomes less effective.
    """
    bit = pmod(xxhash64(*KEY_COLUMNS), lit(64 * _BITMAP_WORDS))
    word = shiftright(bit, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
    bitmap = keys.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    candidates = texts.join(
        broadcast(bitmap),
        (bitmap.word == word) & (bitmap.bits.bitwiseAND(mask) != 0),
        "left_semi",
    )
    return candidates.join(keys, KEY_COLUMNS, "left_semi")

"""Predefined corpus reports. Each takes a Spark session and the directory containing the corpus's Parquet tables.

A report runs one operator with its production settings on a whole table. It returns sizes and checksums instead of
texts and token ids, so that runs are easy to compare.

Where a report can be expressed in SQL, an adjacent constant holds a DuckDB reference query, which is not meant to
scale.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from nutriq.llm.jaccard_join import jaccard_components
from nutriq.llm.mixing import plan_mix
from nutriq.llm.packing import pack_sequences, unpack_sequences
from nutriq.llm.phrase_dedup import remove_repeated_phrases
from nutriq.llm.search import quantize, top_inner_products
from nutriq.llm.secret_scan import PATTERNS, scan_secrets
from nutriq.llm.suffix_dedup import remove_repeated_bytes
from nutriq.llm.token_files import read_token_files, write_token_files
from nutriq.llm.tokenizing import get_tokenizer_path
from nutriq.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity, train_toxicity
from nutriq.runtime import create_work_folder

# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
TOKEN_FILE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_END_ID = 2

_WORDS_OF = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _count_removed_units() -> Column:
    return expr(
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)"
    ).alias("n_removed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and how many words it contributes to the mix."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        total=1.0,
        max_copies=3,
    )
    return plan.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per pattern, a checksum of those spans, and all spans as `kind:start:end`.

    A span covers the pattern's whole match, so for an assignment it starts at the variable name.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[size(filter_secrets(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_secrets(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all occurrences of repeated 200-byte substrings."""
    result = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200, keep_first=False
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return result.select(
        "doc_id",
        "n_bytes",
        _count_removed_units(),
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing repeated 35-word phrases. The checksum normalizes whitespace."""
    result = remove_repeated_phrases(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    normalized = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return result.select(
        "doc_id",
        "n_words",
        _count_removed_units(),
        sha2(normalized, 256).alias("kept_sha256"),
    )


REPEATED_PHRASES_SQL = f"""
WITH listed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
    FROM (SELECT doc_id, {_WORDS_OF.format("text")} AS words FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content FROM listed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, place + 34 <= total AND count(*) OVER (PARTITION BY content) > 1 AS again FROM windows),
judged AS (
    SELECT doc_id, word, place, bool_or(again) OVER behind AS removed FROM counted
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in a temporary directory, and read back each document's offset and checksum."""
    output_dir = create_work_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(TOKEN_FILE_TOKENIZER), TOKEN_FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece after packing the corpus into 2048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = unpack_sequences(
        pack_sequences(
            docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, capacity=2048
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by quantized inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component, linking documents at Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), words_per_shingle=3, threshold=0.9
    )


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_WORDS_OF.format(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")} AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 2, 1)), lambda n: words[n + 1 : n + 3])) s
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (s) GROUP BY a.doc_id, b.doc_id
    HAVING 100 * count(*) >= 90 * (min(a.n_shingles + b.n_shingles) - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

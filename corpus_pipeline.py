"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is written as
Parquet to the shared checkpoint directory and read back for the next stage.

Every stage processes texts of any length without truncation and returns an empty result for empty input. All stages
except the last pass extra columns through, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from nutriq.llm.jaccard_join import drop_near_duplicates
from nutriq.llm.mixing import apply_mix_plan, plan_mix
from nutriq.llm.packing import pack_sequences
from nutriq.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_table,
    read_training_labels,
)
from nutriq.llm.scratch import lasting, scratch
from nutriq.llm.secret_scan import redact_secrets
from nutriq.llm.tokenizing import get_tokenizer_path
from nutriq.llm.toxicity import drop_toxic, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring 0.3 or higher.

    Null and empty texts score the base rate. Nothing is dropped if there are no labels. Duplicate rows are kept or
    dropped together.
    """
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents are linked by a Jaccard similarity of at least 0.8 on five-word shingles. Texts without words match
    nothing and are kept. Null ids rank last, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears up to three times, with its original id.

    Texts without words are dropped, null counts as a separate source, and duplicate rows are sampled equally often.
    """
    return apply_mix_plan(plan_mix(docs, SOURCE_WEIGHTS))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2048 token ids, returning one row per sequence with its pieces and `doc_ids`.

    Every row is packed in full, even with a null or duplicate id. A null or empty text yields only the end token.
    """
    sequences = pack_sequences(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return sequences.withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir` and return the packed sequences.

    Each checkpoint is deleted once the next is written, so at most two copies of the corpus are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as checkpoint_stack:
        for stage in intermediate_stages:
            with checkpoint_stack.pop_all():
                checkpoint = checkpoint_stack.enter_context(scratch(spark))
                docs = checkpoint(stage(spark, docs, sf_dir))
        return lasting(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.corpus).write.parquet(arguments.output)

"""Write a corpus as token id files, and read back documents or individual tokens.

    <folder>/shards/*.dac    whole documents in the `token_codes` format
    <folder>/manifest/       Parquet: each file's name, token count, and global start offset

Each task attempt writes to unique file names, and files are committed only by the manifest, which is written last.
A lost executor therefore leaves at most orphaned files. The folder can be on any file system that PyArrow supports.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from nutriq.errors import PreconditionError
from nutriq.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    changes,
    split_batches,
)
from nutriq.llm.documents import KEY_COLUMNS, to_keyed_bytes
from nutriq.llm.scratch import scratch
from nutriq.llm.token_codes import TokenFile, encode_file
from nutriq.llm.tokenizing import Encoder, SharedEncoder
from nutriq.operators.ordering import with_prefix_sums
from nutriq.runtime import shuffle_partitions
from nutriq.sources import files

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"
_TOKENS_PER_READ = 1 << 18
# Bucket size for the range join that maps token positions to files.
_POSITIONS_PER_BUCKET = 1 << 22


def _shard_folder(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", f"{uri}/shards"), safe=":/@")
    )


def _encode_file_batches(
    batches: Batches, encoder: Encoder, end_id: int, file_tokens: int
) -> Iterator[list[tuple]]:
    """Tokenize batches and yield one list of (document ids, token ids, lengths) tuples per output file."""
    buffer = []
    for batch in split_batches(batches):
        ids, offsets = encoder.encode(batch["text"], end_id)
        buffer.append((batch["doc_id"], ids, np.diff(offsets)))
        if sum(len(ids) for _, ids, _ in buffer) >= file_tokens:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _write_files(
    batches: Batches, uri: str, encoder: SharedEncoder, end_id: int, file_tokens: int
) -> Batches:
    fs, folder = _shard_folder(uri)
    partition_id = TaskContext.get().partitionId()
    for file_index, file_batches in enumerate(
        _encode_file_batches(batches, encoder.get(), end_id, file_tokens)
    ):
        doc_ids, ids, lengths = zip(*file_batches)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        name = f"{partition_id:08}-{file_index:06}-{uuid.uuid4().hex}.dac"
        with fs.open_output_stream(f"{folder}/{name}") as output:
            output.write(
                encode_file(pa.concat_arrays(doc_ids), np.concatenate(ids), offsets)
            )
        yield pa.record_batch({"file": [name], "n_tokens": offsets[-1:]})


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 21,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to `folder` in ascending `doc_id` order.

    Files roll over once they reach `file_tokens` tokens. Raises `PreconditionError` if `folder` already has a manifest.

    A null or empty text is encoded as just `end_id`. A very long text is encoded in full and stays in one file. Null
    ids sort last, different texts with the same id are ordered by hash, and duplicate rows are all written. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise PreconditionError(f"{folder} already holds token files")
    uri = files.qualify_path(spark, folder)
    encoder = SharedEncoder(spark, tokenizer_path)
    write_partition = partial(
        _write_files, uri=uri, encoder=encoder, end_id=end_id, file_tokens=file_tokens
    )
    files.make_folder(spark, f"{folder}/shards")
    sorted_docs = (
        to_keyed_bytes(docs)
        .repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
        .select("doc_id", "text")
    )
    with scratch(spark) as materialize:
        written_files = materialize(
            sorted_docs.mapInArrow(write_partition, "file string, n_tokens bigint")
        )
        files.overwrite(
            with_prefix_sums(written_files, ["file"], start="n_tokens"),
            f"{folder}/manifest",
        )


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _read_files(batches: Batches, uri: str) -> Batches:
    fs, folder = _shard_folder(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{entry['file']}") as source:
            shard = TokenFile(source.read_at)
            doc_ids, offsets = shard.documents()
            batch_starts = np.flatnonzero(
                changes(offsets[:-1] // _TOKENS_PER_READ)
            ).tolist()
            for first, stop in pairwise([*batch_starts, len(doc_ids)]):
                batch_offsets = offsets[first : stop + 1]
                ids = binary_array(
                    shard.tokens(int(batch_offsets[0]), int(batch_offsets[-1])),
                    batch_offsets - batch_offsets[0],
                )
                columns = [
                    doc_ids[first:stop],
                    entry["start"] + batch_offsets[:-1],
                    np.diff(batch_offsets),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document in `folder` as `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian 32-bit token ids.
    """
    entries = _manifest(spark, folder).repartition(shuffle_partitions(spark), "file")
    read_partition = partial(_read_files, uri=files.qualify_path(spark, folder))
    return entries.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_positions(batches: Batches, uri: str) -> Batches:
    fs, folder = _shard_folder(uri)
    for batch in batches:
        starts, positions = batch["start"].to_numpy(), batch["position"].to_numpy()
        for first, stop in pairwise(
            [*np.flatnonzero(changes(starts)).tolist(), len(batch)]
        ):
            with fs.open_input_file(f"{folder}/{batch['file'][first]}") as source:
                shard = TokenFile(source.read_at)
                ids = [
                    int(shard.tokens(pos, pos + 1)[0])
                    for pos in (positions[first:stop] - starts[first]).tolist()
                ]
            yield pa.record_batch({"position": positions[first:stop], "token": ids})


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token` at each corpus `position` without decoding other tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    buckets_expr = f"explode(sequence(start div {_POSITIONS_PER_BUCKET}, (start + n_tokens - 1) div {_POSITIONS_PER_BUCKET})) AS stretch"
    bucketed_positions = positions.selectExpr(
        "bigint(position)", f"position div {_POSITIONS_PER_BUCKET} AS stretch"
    )
    candidates = bucketed_positions.join(
        _manifest(spark, folder).selectExpr("*", buckets_expr), "stretch"
    )
    matched = candidates.filter(
        "position >= start AND position < start + n_tokens"
    ).sortWithinPartitions("position")
    read_partition = partial(_read_positions, uri=files.qualify_path(spark, folder))
    return matched.mapInArrow(read_partition, "position bigint, token bigint")

"""An exact Jaccard self-join on word shingles, using a token-group matrix.

Similar documents are grouped, and each group stores the union of its shingles. A document's overlap with that union is
an upper bound on its overlap with any member, so it is compared with the members only if that bound meets the
threshold (Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021).

The matrix is stored by group, and `linking` selects candidate groups by prefix filtering on the rarest tokens. Shingles
and shingle sets are represented by 64-bit hashes; identical sets are deduplicated before the join.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from nutriq.errors import PreconditionError
from nutriq.llm.arrays import (
    Batches,
    WordSequences,
    lengths_to_offsets,
    changes,
    ngram_hashes,
    split_batches,
    list_array,
)
from nutriq.llm.documents import (
    KEY_COLUMNS,
    KEY_FIELDS,
    key_columns,
    to_keyed_bytes,
    filter_by_keys,
)
from nutriq.llm.linking import (
    exact_threshold,
    with_canonical_document,
    find_similarity_components,
    build_postings,
    build_prefixes,
    ceil_size_fraction,
)
from nutriq.llm.scratch import Store, lasting, scratch

# Target number of sets and total shingles per group. Larger families of similar sets are split into several groups.
SETS_PER_GROUP = 256
TOKENS_PER_GROUP = 1 << 18

_COLUMNS_PER_PRODUCT = 1 << 13


def _shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordSequences(texts)
    ngrams = ngram_hashes(words.values, words_per_shingle)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= words_per_shingle:
            shingles = np.sort(ngrams[start : stop - words_per_shingle + 1])
            sets.append(shingles[changes(shingles)])
        else:
            sets.append(ngram_hashes(words.values[start:stop], max(1, stop - start)))
    return sets


def _shingle_batches(
    batches: Batches, words_per_shingle: int, share: Fraction
) -> Batches:
    """Yield each document's `set_id`, `size` and `tokens`: its shingles in the lowest `share` of the hash range."""
    max_hash = np.uint64(min(share, 1) * (2**64 - 1) // 1)
    for batch in split_batches(batches):
        lowercased = pa.array(
            [text.lower() for text in batch["text"].to_numpy(zero_copy_only=False)],
            pa.binary(),
        )
        sets = _shingle_sets(lowercased, words_per_shingle)
        tokens = [
            shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
        ]
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *KEY_COLUMNS)}
            | {
                "set_id": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, sets), np.uint64
                ).view(np.int64),
                "size": list(map(len, sets)),
                "tokens": list_array(
                    np.concatenate(tokens).view(np.int64),
                    lengths_to_offsets(list(map(len, tokens))),
                ),
            }
        )


def _shingle_documents(
    texts: DataFrame, words_per_shingle: int, share: Fraction
) -> DataFrame:
    shingle_fn = partial(
        _shingle_batches, words_per_shingle=words_per_shingle, share=share
    )
    return texts.mapInArrow(
        shingle_fn,
        f"doc_id bigint, {KEY_FIELDS}, set_id bigint, size bigint, tokens array<bigint>",
    )


def _find_candidate_keys(doc_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the key of one document for each set that could be similar to another.

    A set is pruned if too many of its shingles are unique to it. Counting unique shingles in a sample of the hash
    range, across all documents, safely rules out most sets at a fraction of the cost.
    """
    by_token = doc_sets.select("set_id", explode("tokens").alias("token")).groupBy(
        "token"
    )
    unshared_tokens = by_token.agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
    ).filter("set_id = last")
    distinct_sets = (
        doc_sets.filter("size > 0")
        .groupBy("set_id", "size")
        .agg(F.min(struct(*KEY_COLUMNS)).alias("key"))
    )
    unshared_counts = distinct_sets.join(
        unshared_tokens.groupBy("set_id").count(), "set_id", "left"
    )
    return unshared_counts.filter(
        expr("size - nvl(count, 0)") >= ceil_size_fraction(threshold)
    ).select("key.*")


def _assign_groups(sets: DataFrame, store: Store) -> DataFrame:
    """Add a `group_id`. Sets form families by the MinHash of their shared tokens, so similar sets usually collide."""
    sets = store(sets.withColumn("family", array_min("tokens")))
    groups_needed = greatest(
        count("*") / SETS_PER_GROUP, F.sum(size("tokens")) / TOKENS_PER_GROUP
    )
    large_families = store(
        sets.groupBy("family")
        .agg(ceil(groups_needed).alias("parts"))
        .filter("parts > 1")
    )
    group_id = xxhash64("family", pmod("set_id", coalesce("parts", lit(1))))
    return sets.join(large_families, "family", "left").withColumn("group_id", group_id)


def _build_matrix(batches: Batches) -> Batches:
    """Build each group's shingle `union` and its `bits` matrix, which marks the sets that contain each shingle."""
    for batch in batches:
        set_ids, sizes, token_lists = batch["sets"].flatten().flatten()
        set_offsets = lengths_to_offsets(batch["sets"].value_lengths().to_numpy())
        tokens = token_lists.flatten().to_numpy()
        set_indices = token_lists.value_parent_indices().to_numpy()
        token_offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        unions, bits = [], []
        for start, stop in pairwise(set_offsets.tolist()):
            token_slice = slice(token_offsets[start], token_offsets[stop])
            union, union_indices = np.unique(tokens[token_slice], return_inverse=True)
            membership = np.zeros((len(union), stop - start), bool)
            membership[union_indices, set_indices[token_slice] - start] = True
            unions.append(union.tobytes())
            bits.append(np.packbits(membership, axis=1).tobytes())
        columns = [
            batch["group_id"],
            list_array(set_ids, set_offsets),
            list_array(sizes, set_offsets),
            unions,
            bits,
        ]
        yield pa.record_batch(
            columns, ["group_id", "members", "sizes", "union", "bits"]
        )


class _MatrixGroup:
    """One group of the token-group matrix, deserialized within a task."""

    def __init__(self, record: dict):
        self.members = np.array(record["members"])
        self.sizes = np.array(record["sizes"])
        self.union = np.frombuffer(record["union"], np.int64)
        self._bits = np.frombuffer(record["bits"], np.uint8).reshape(
            len(self.union), -1
        )

    def holders(self, indices: np.ndarray) -> np.ndarray:
        """Return one row per shingle in `union[indices]`, with 1 for each member set that contains it."""
        return np.unpackbits(
            self._bits[indices], axis=1, count=len(self.members)
        ).astype(np.float32)


def _find_similar_pairs(
    left: _MatrixGroup, set_ids: list[int], right: _MatrixGroup, threshold: Fraction
) -> np.ndarray:
    """Return the similar pairs between the `set_ids` of `left` and all sets of `right`, as two rows of ids."""

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    right_indices = np.minimum(
        np.searchsorted(right.union, left.union), len(right.union) - 1
    )
    common_indices = np.flatnonzero(right.union[right_indices] == left.union)
    chunks = np.split(
        common_indices,
        range(_COLUMNS_PER_PRODUCT, len(common_indices), _COLUMNS_PER_PRODUCT),
    )
    queries = np.flatnonzero(np.isin(left.members, set_ids))

    max_overlap = sum(
        left.holders(chunk).sum(axis=0).astype(np.int64) for chunk in chunks
    )[queries]
    max_overlap = np.minimum(max_overlap, right.sizes.max())
    queries = queries[
        meets_threshold(
            max_overlap,
            left.sizes[queries] + np.maximum(max_overlap, right.sizes.min()),
        )
    ]
    if not len(queries):
        return np.empty((2, 0), np.int64)

    products = (
        left.holders(chunk)[:, queries].T @ right.holders(right_indices[chunk])
        for chunk in chunks
    )
    overlaps = sum(product.astype(np.int64) for product in products)
    rows, columns = np.nonzero(
        meets_threshold(overlaps, left.sizes[queries, None] + right.sizes)
    )
    return np.stack([left.members[queries[rows]], right.members[columns]])


def _spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce `pairs` to edges from each id to the smallest id in its connected component."""
    ids, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    roots = np.arange(len(ids))
    while ((labels := roots[endpoints])[0] != labels[1]).any():
        np.minimum.at(roots, endpoints.ravel(), labels[::-1].ravel())
        roots = roots[roots]
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]


def _compare_groups(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        edges = [
            _spanning_edges(
                _find_similar_pairs(
                    _MatrixGroup(left.as_py()),
                    set_ids.as_py(),
                    _MatrixGroup(right.as_py()),
                    threshold,
                )
            )
            for left, set_ids, right in zip(
                batch["home"], batch["set_ids"], batch["other"]
            )
        ]
        yield pa.record_batch(
            list(np.ascontiguousarray(np.concatenate(edges, axis=1))), ["node", "peer"]
        )


def _find_components(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    prefixes = _assign_groups(build_prefixes(sets, threshold, store), store)
    sets_by_group = prefixes.groupBy("group_id").agg(
        expr("collect_list(struct(set_id, size, tokens)) AS sets")
    )
    matrix_schema = "group_id bigint, members array<bigint>, sizes array<bigint>, union binary, bits binary"
    matrix = store(sets_by_group.mapInArrow(_build_matrix, matrix_schema))
    group_struct = struct("members", "sizes", "union", "bits")

    def compare(requests: DataFrame) -> DataFrame:
        return (
            requests.filter("group_id != other_group OR size(set_ids) > 1")
            .join(matrix.select("group_id", group_struct.alias("home")), "group_id")
            .join(
                matrix.select(
                    col("group_id").alias("other_group"), group_struct.alias("other")
                ),
                "other_group",
            )
            .mapInArrow(
                partial(_compare_groups, threshold=threshold),
                "node bigint, peer bigint",
            )
        )

    return find_similarity_components(
        build_postings(prefixes), threshold, compare, store
    )


def _similarity_join(
    docs: DataFrame, words_per_shingle: int, threshold: float
) -> DataFrame:
    if words_per_shingle < 1:
        raise PreconditionError(
            f"a shingle must hold at least one word, not {words_per_shingle}"
        )
    texts = to_keyed_bytes(docs)
    min_similarity = exact_threshold(threshold)
    with scratch(docs.sparkSession) as store:
        with scratch(docs.sparkSession) as store_sample:
            # At most 1 - threshold of a matching set's shingles can be unique to it. Sampling twice that fraction is
            # enough to detect most sets that exceed the limit.
            sampled = store_sample(
                _shingle_documents(texts, words_per_shingle, 2 * (1 - min_similarity))
            )
            doc_sets = store(sampled.drop("tokens"))
            candidate_keys = store(_find_candidate_keys(sampled, min_similarity))
        full_sets = _shingle_documents(
            filter_by_keys(texts, candidate_keys).dropDuplicates(KEY_COLUMNS),
            words_per_shingle,
            Fraction(1),
        )
        sets = store(full_sets.select("set_id", "size", "tokens"))
        return lasting(
            with_canonical_document(
                doc_sets, _find_components(sets, min_similarity, store), store
            )
        )


def jaccard_components(
    docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of documents, linking those whose shingle Jaccard similarity is at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. Returns one row per input row with `doc_id`, the
    shingle set size `n_shingles`, and `component_id`: the smallest id in its component, including its own.

    A text with fewer than `words_per_shingle` words forms one shingle. A null, empty or blank text has no shingles and
    matches nothing. Very long texts are not truncated, and the threshold is inclusive. Rows with null or duplicate ids
    are matched on their own texts; `component_id` is null only if all ids in the component are null. Other columns are
    ignored, and empty input gives an empty result.
    """
    joined = _similarity_join(docs, words_per_shingle, threshold)
    return joined.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each of the `jaccard_components`, preserving all its columns.

    Rows with the same id and text are deduplicated, even if the text is empty.
    """
    canonical_docs = _similarity_join(docs, words_per_shingle, threshold).filter(
        "first.doc_key = doc_key AND first.text_key = text_key"
    )
    keyed_docs = docs.select(struct("*").alias("document"), *key_columns())
    # Spark also applies the rank limit before the shuffle, so a heavily duplicated row does not skew a single task.
    rank = row_number().over(Window.partitionBy(KEY_COLUMNS).orderBy(KEY_COLUMNS))
    deduplicated = keyed_docs.withColumn("rank", rank).filter("rank = 1")
    return deduplicated.join(
        canonical_docs.select(KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
    ).select("document.*")

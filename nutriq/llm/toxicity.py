"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

A text's log-odds are the sum of a bias, a weight for each term it contains, and the inner product of the factors of
each pair of its terms. These pairwise interactions let an insult and a group name score higher together than alone.

Spark samples the labelled documents, hashes their terms and selects those that predict the label, either alone or
conditional on another informative term. The model is then fitted to the full resulting matrix and sent to the
executors to score every text.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    make_valid_utf8,
    pmod,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from nutriq.errors import PreconditionError
from nutriq.llm.arrays import (
    WordSequences,
    lengths_to_offsets,
    changes,
    list_array,
    chunk_slices,
)
from nutriq.llm.documents import text_or_empty
from nutriq.llm.scratch import Store, scratch
from nutriq.runtime import limit_partitions, create_local_df
from nutriq.schema import DEFAULT_SEED

DEFAULT_THRESHOLD = 0.3

# Texts that share 95% of their terms match on at least one sketch 99% of the time; those that share 15% almost never do.
_SKETCHES = 4
_TERMS_PER_SKETCH = 8
# Minimum relative risk of toxicity for an anchor term. Significance alone is not enough: given enough examples, even a
# common word that merely correlates with text length is significant.
_ANCHOR_RISK = 2
# Number of anchors whose (anchor, term) pairs are counted per batch, to bound disk usage.
_ANCHORS_PER_BATCH = 64
# A term present in this fraction of the training matrix's rows is cheaper to store as a dense column than a sparse one.
_COMMON_SHARE = 1 / 16
# Dense columns are multiplied in chunks of this many cells. Larger products start threads that mostly busy-wait.
_CELLS_PER_CHUNK = 40_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The number of examples bounds the training cost regardless of input size."""

    # Maximum number of labelled documents randomly sampled for training.
    max_examples: int = 100_000
    # Optional cap on the vocabulary size, strongest evidence first. None keeps every informative term.
    max_terms: int | None = None
    # Approximate number of training matrix cells per block. Every step still reads all blocks.
    max_cells: int = 500_000
    # Optional cap on the number of anchors, strongest evidence first. Every term is retested conditional on each anchor.
    max_anchors: int | None = None
    # Approximate number of examples sampled per anchor.
    examples_per_anchor: int = 1000
    factors: int = 4
    steps: int = 1000
    step_size: float = 0.1
    # L1 penalty on the weight of a term at the selection threshold. Stronger evidence lowers it.
    weight_penalty: float = 2.0
    # L2 penalty on the factors.
    factor_penalty: float = 1.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. `terms` holds the sorted vocabulary hashes; `weights` and each row of `factors` use that order."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def addends(self) -> np.ndarray:
        """Return each term's contribution to a text's log-odds (first row) and factor sums (remaining rows)."""
        return np.vstack(
            [self.weights - 0.5 * np.square(self.factors).sum(axis=0), self.factors]
        )

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        """Convert per-text sums of `addends` to probabilities."""
        log_odds = self.bias + sums[0] + 0.5 * np.square(sums[1:]).sum(axis=0)
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    def forward(
        self, rows: np.ndarray, features: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and factor sums of `num_texts` texts given as sparse (row, feature) indices."""
        sums = _sum_by_group(rows, self.addends(), features, num_texts)
        return self.probabilities(sums), sums[1:]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.forward(
            *_lookup_terms(self.terms, *_hash_terms(texts)), len(texts)
        )[0]


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, indices: np.ndarray, num_groups: int
) -> np.ndarray:
    """For each row of `values`, gather the entries at `indices` and sum them by `groups`."""
    return np.array(
        [np.bincount(groups, row[indices], num_groups) for row in values], float
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms as (row, 64-bit hash), sorted by row. Terms are lowercase alphanumeric tokens."""
    words = WordSequences(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " ")
    )
    hashes = np.zeros(words.codes.max(initial=0) + 1, np.int64)
    hashes[words.codes] = words.values.view(np.int64)
    flat_indices = np.sort(
        np.repeat(np.arange(len(texts)) * len(hashes), np.diff(words.bounds))
        + words.codes
    )
    rows, codes = np.divmod(flat_indices[changes(flat_indices)], len(hashes))
    return rows, hashes[codes]


def _lookup_terms(
    terms: np.ndarray, rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map (row, hash) entries to (row, index in `terms`), dropping out-of-vocabulary hashes."""
    indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    return rows[indices >= 0], indices[indices >= 0]


def _group_by_row(rows: np.ndarray, values: np.ndarray, num_rows: int) -> pa.Array:
    return list_array(values, lengths_to_offsets(np.bincount(rows, minlength=num_rows)))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _build_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample up to `max_examples` labelled documents and return their `doc_id`, `terms` and mean `label`."""

    @arrow_udf("array<bigint>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _group_by_row(*_hash_terms(texts[chunk]), len(texts[chunk]))
                for chunk in chunk_slices(texts)
            ]
        )

    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    mean_labels = limit_partitions(
        labels_by_doc.agg(avg(col("toxic").cast("boolean").cast("int")).alias("label"))
    )
    sampled = mean_labels.orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id").limit(
        config.max_examples
    )
    texts = docs.select("doc_id", _valid_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduplicated.select("doc_id", extract_terms("text").alias("terms"), "label")


def _deduplicate_examples(examples: DataFrame, store: Store) -> DataFrame:
    """Drop near-duplicates: examples that share a label and a MinHash sketch with an example that has a smaller id.

    Otherwise every rare word in a toxic text that was duplicated a dozen times would be learned as an insult.
    """

    def minhash_sketch(seed: int) -> Column:
        hashes = transform("terms", lambda term: xxhash64(lit(seed), term))
        return xxhash64("label", F.slice(sort_array(hashes), 1, _TERMS_PER_SKETCH))

    sketches = store(
        examples.select(
            "doc_id",
            explode(array(*map(minhash_sketch, range(_SKETCHES)))).alias("sketch"),
        )
    )
    first_ids = store(sketches.groupBy("sketch").agg(F.min("doc_id").alias("first")))
    duplicate_ids = (
        sketches.join(first_ids, "sketch")
        .filter("doc_id > first")
        .select("doc_id")
        .distinct()
    )
    return examples.join(broadcast(store(duplicate_ids)), "doc_id", "left_anti")


def _log_likelihood(count: Column, toxic: Column) -> Column:
    """Return the Bernoulli log-likelihood of `count` labels that sum to `toxic`, evaluated at their mean."""
    return sum(
        coalesce(n * log(try_divide(n, count)), lit(0.0))
        for n in (toxic, count - toxic)
    )


def _label_aggregates(prefix: str = "") -> tuple[Column, Column]:
    return F.count("*").alias(f"{prefix}count"), F.sum("label").alias(f"{prefix}toxic")


def _gain(all_count: Column, all_toxic: Column) -> Column:
    """Return the log-likelihood ratio of splitting the examples on a term, computed from `_label_aggregates`."""
    with_term = _log_likelihood(col("count"), col("toxic"))
    without_term = _log_likelihood(all_count - col("count"), all_toxic - col("toxic"))
    return with_term + without_term - _log_likelihood(all_count, all_toxic)


def _evidence_score(gain: Column, num_tests: int) -> Column:
    """Normalise a `_gain` by ln(`num_tests`), roughly the largest gain expected by chance. Scores >= 1 are significant."""
    return F.round(gain / math.log(max(2, num_tests)), 9)


def _top_terms(terms: DataFrame, limit: int | None) -> DataFrame:
    informative = terms.filter("evidence >= 1")
    return (
        informative
        if limit is None
        else limit_partitions(informative)
        .orderBy(desc("evidence"), "term")
        .limit(limit)
    )


def _conditional_gains(
    anchor_counts: list[tuple[int, int]],
    examples: DataFrame,
    config: TrainingConfig,
    store: Store,
) -> tuple[DataFrame, int]:
    """Return each term's maximum `gain` conditional on an anchor in `anchor_counts`, and the number of pairs tested."""
    matched_anchors = array_intersect(
        "terms", lit([anchor for anchor, _ in anchor_counts]).cast("array<bigint>")
    )
    doc_freqs = create_local_df(
        examples.sparkSession, anchor_counts, "anchor bigint, holders bigint"
    )
    anchor_examples = examples.withColumn("anchor", explode(matched_anchors)).join(
        broadcast(doc_freqs), "anchor"
    )
    sample_bucket = pmod(xxhash64(lit(config.seed), "anchor", "doc_id"), "holders")
    sampled = anchor_examples.filter(sample_bucket < config.examples_per_anchor)

    cooccurrences = sampled.select("anchor", explode("terms").alias("term"), "label")
    with scratch(examples.sparkSession) as batch_store:
        pairs = batch_store(
            cooccurrences.groupBy("anchor", "term")
            .agg(*_label_aggregates())
            .filter("count > 1")
        )
        with_totals = pairs.join(
            broadcast(sampled.groupBy("anchor").agg(*_label_aggregates("all_"))),
            "anchor",
        )
        max_gain = F.max(_gain(col("all_count"), col("all_toxic")))
        return (
            store(with_totals.groupBy("term").agg(max_gain.alias("gain"))),
            pairs.count(),
        )


def _with_conditional_evidence(
    terms: DataFrame, examples: DataFrame, config: TrainingConfig, store: Store
) -> DataFrame:
    """Raise each term's `evidence` to its best score among the examples that contain any one anchor.

    An anchor is an informative, `risky` term that is not always toxic. Conditioning on it finds the terms it interacts
    with, such as a group name that is equally common in non-toxic and toxic texts.
    """
    anchors = _top_terms(terms.filter("risky AND toxic < count"), config.max_anchors)
    if not (
        anchor_counts := sorted(map(tuple, anchors.select("term", "count").collect()))
    ):
        return terms
    batches = [
        anchor_counts[i : i + _ANCHORS_PER_BATCH]
        for i in range(0, len(anchor_counts), _ANCHORS_PER_BATCH)
    ]
    gains, test_counts = zip(
        *(_conditional_gains(batch, examples, config, store) for batch in batches)
    )
    max_evidence = _evidence_score(F.max("gain"), sum(test_counts))
    conditional = (
        reduce(DataFrame.unionByName, gains)
        .groupBy("term")
        .agg(max_evidence.alias("beside"))
        .filter("beside >= 1")
    )
    return (
        terms.join(conditional, "term", "left")
        .withColumn("evidence", greatest("evidence", "beside"))
        .drop("beside")
    )


def _select_informative_terms(
    examples: DataFrame, config: TrainingConfig, store: Store
) -> pa.Table:
    """Return each `term` that predicts the label, in sorted order, with its `share` of toxic texts and its `evidence`."""
    count, toxic = examples.agg(*_label_aggregates()).first()
    occurrences = examples.select(explode("terms").alias("term"), "label")
    terms = store(
        occurrences.groupBy("term").agg(*_label_aggregates()).filter("count > 1")
    )
    is_risky = col("toxic") * (count - col("count")) >= _ANCHOR_RISK * col("count") * (
        lit(toxic) - col("toxic")
    )
    evidence = _evidence_score(_gain(lit(count), lit(toxic)), terms.count())
    marginal = terms.withColumns({"evidence": evidence, "risky": is_risky})
    scored = _with_conditional_evidence(marginal, examples, config, store).withColumn(
        "share", expr("toxic / count")
    )
    return _top_terms(scored, config.max_terms).toArrow().sort_by("term")


def _build_training_matrix(examples: DataFrame, terms: np.ndarray) -> pa.Table:
    """Return one row per distinct set of `features`, with its example `count` and its label sum, `toxic`."""

    @arrow_udf("array<int>")
    def encode_features(term_lists: pa.Array) -> pa.Array:
        entries = (
            term_lists.value_parent_indices().to_numpy(),
            term_lists.flatten().to_numpy(),
        )
        return _group_by_row(*_lookup_terms(terms, *entries), len(term_lists))

    grouped = examples.select(
        sort_array(encode_features("terms")).alias("features"), "label"
    ).groupBy("features")
    return (
        grouped.agg(*_label_aggregates())
        .withColumn("order", xxhash64("features"))
        .toArrow()
        .sort_by("order")
    )


class _MatrixBlock:
    """A row block of the training matrix: dense columns for `common` features, sparse (row, feature) indices for the rest."""

    def __init__(self, block: pa.Table, common: np.ndarray):
        feature_lists = block["features"].combine_chunks()
        rows = feature_lists.value_parent_indices().to_numpy()
        features = feature_lists.flatten().to_numpy().astype(np.intp)
        is_dense = np.isin(features, common)
        dense = np.zeros((len(block), len(common)), np.uint8)
        dense[rows[is_dense], np.searchsorted(common, features[is_dense])] = 1
        chunk_rows = max(1, _CELLS_PER_CHUNK // max(1, len(common)))
        self.common, self.grid = common, dense
        self.slabs = [
            slice(i, i + chunk_rows) for i in range(0, len(dense), chunk_rows)
        ]
        self.rows = rows[~is_dense]
        self.features = features[~is_dense]
        self.counts = block["count"].to_numpy()
        self.toxic = block["toxic"].to_numpy()

    def gradient(self, model: FactorizationMachine) -> np.ndarray:
        """Return the gradient of this block's logistic loss with respect to the bias, weights and factors."""
        dense = self.grid.astype(float)
        addends = model.addends()
        sums = _sum_by_group(self.rows, addends, self.features, len(dense))
        dense_addends = addends[:, self.common]
        sums += np.hstack([dense_addends @ dense[chunk].T for chunk in self.slabs])
        errors = model.probabilities(sums) * self.counts - self.toxic
        sum_grads = np.vstack([errors, errors * sums[1:]])
        grads = _sum_by_group(self.features, sum_grads, self.rows, len(model.terms))
        grads[:, self.common] += sum(
            sum_grads[:, chunk] @ dense[chunk] for chunk in self.slabs
        )
        grads[1:] -= model.factors * grads[0]
        return np.append(errors.sum(), grads)


def _split_into_blocks(
    matrix: pa.Table, size: int, max_cells: int
) -> list[_MatrixBlock]:
    """Split a matrix with `size` features into row blocks of about `max_cells` cells."""
    feature_counts = np.zeros(size, np.int64)
    for feature_lists in matrix["features"].chunks:
        feature_counts += np.bincount(
            feature_lists.flatten().to_numpy(), minlength=size
        )
    is_common = feature_counts >= _COMMON_SHARE * len(matrix)
    num_cells = int(np.where(is_common, len(matrix), feature_counts).sum())
    block_rows = max(1, max_cells * len(matrix) // max(1, num_cells))
    return [
        _MatrixBlock(matrix[i : i + block_rows], np.flatnonzero(is_common))
        for i in range(0, len(matrix), block_rows)
    ]


def _fit(
    matrix: pa.Table, vocabulary: pa.Table, config: TrainingConfig
) -> FactorizationMachine:
    """Minimise the regularised logistic loss with Adam, using a proximal step for the L1 penalty.

    Each term also gets one pseudo-example containing only that term, labelled with its share of toxic texts. This
    matters only for terms that never occur alone in the real examples, such as an insult that always appears with others.
    """
    terms = vocabulary["term"].to_numpy()
    evidence = vocabulary["evidence"].to_numpy()
    size = len(vocabulary)
    singletons = list_array(np.arange(size), np.arange(size + 1))
    pseudo_examples = pa.table(
        {"features": singletons, "count": np.ones(size), "toxic": vocabulary["share"]}
    )
    blocks = [
        block
        for table in (matrix, pseudo_examples)
        for block in _split_into_blocks(table, size, config.max_cells)
    ]
    counts = np.append(matrix["count"], np.ones(size))
    toxic = np.append(matrix["toxic"], vocabulary["share"])

    def build_model(parameters: np.ndarray) -> FactorizationMachine:
        weights = parameters[1 : 1 + size]
        factors = parameters[1 + size :].reshape(config.factors, size)
        return FactorizationMachine(terms, float(parameters[0]), weights, factors)

    def compute_gradient(model: FactorizationMachine) -> np.ndarray:
        l2_grad = np.append(np.zeros(1 + size), config.factor_penalty * model.factors)
        return sum((block.gradient(model) for block in blocks), l2_grad)

    # Smooth with one pseudo-example labelled 0.1, so the initial bias is finite, and low when there are no labels.
    bias = math.log((toxic.sum() + 0.1) / (counts.sum() - toxic.sum() + 0.9))
    initial_factors = np.random.default_rng(config.seed).normal(
        0, 0.05, config.factors * size
    )
    parameters = np.concatenate([[bias], np.zeros(size), initial_factors])
    l1_penalties = np.concatenate(
        [[0], config.weight_penalty / evidence**2, np.zeros_like(initial_factors)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        grad = compute_gradient(build_model(parameters))
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        lr_decay = min(1.0, 2 * (1 - (step - 1) / config.steps))
        lr = (
            lr_decay
            * config.step_size
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        parameters = parameters - lr * first_moment / (1 - 0.9**step)
        parameters = np.sign(parameters) * np.maximum(
            np.abs(parameters) - lr * l1_penalties, 0
        )
    return build_model(parameters)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a model to the texts of `docs` whose `doc_id` has a `toxic` label, 0 or 1, in `labels`.

    Text is the only model input. Labels that are null or have a null id are skipped, and multiple labels for one id are
    averaged. If an id has several texts, the one that sorts last is used. Duplicates and near-duplicates count once.
    With no labelled documents, the model gives every text a score of 0.1.
    """
    if config.max_examples < 1:
        raise PreconditionError(
            f"max_examples must be positive, not {config.max_examples}"
        )
    with scratch(docs.sparkSession) as store:
        examples = _deduplicate_examples(
            store(_build_examples(docs, labels, config)), store
        )
        vocabulary = _select_informative_terms(examples, config, store)
        return _fit(
            _build_training_matrix(examples, vocabulary["term"].to_numpy()),
            vocabulary,
            config,
        )


def _score_column(model: FactorizationMachine) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.score(texts[chunk]) for chunk in chunk_slices(texts)])
        )

    return score(_valid_text())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add `toxicity`, the probability from 0 to 1 that the text is toxic, replacing any column of that name.

    Null and empty texts get the model's base rate, and long texts are not truncated. Identical texts get identical
    scores. Null ids, duplicate rows and other columns pass through unchanged; empty input gives an empty result.
    """
    return docs.withColumn("toxicity", _score_column(model))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` that `score_toxicity` scores below `threshold`. The schema is unchanged."""
    return docs.filter(_score_column(model) < threshold)

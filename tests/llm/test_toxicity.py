"""Tests for the toxicity model. The insults and group names are made-up nonsense words."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from nutriq.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    make_text,
    collect_sorted,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("snarfle", "grobbly")
GROUPS = ("zorbans", "quillites")


def make_posts(doc_ids):
    """Return (id, text, toxic) rows. A post is toxic only if it contains both an insult and its matching group."""
    rows = []
    for doc_id in doc_ids:
        insult_idx, group_idx = (
            random.Random(f"{doc_id}{suffix}").randrange(3) for suffix in "ab"
        )
        text = f"{make_text(15, doc_id)} {(*INSULTS, '')[insult_idx].upper()}! {make_text(15, -doc_id)} «{(*GROUPS, '')[group_idx]}»"
        rows.append((doc_id, text, int(insult_idx == group_idx < 2)))
    return rows


def train_on_rows(spark, rows, **config):
    docs_df = documents(spark, [row[:2] for row in rows])
    labels_df = documents(spark, [row[::2] for row in rows], LABEL_SCHEMA)
    return train_toxicity(docs_df, labels_df, TrainingConfig(**config))


@pytest.fixture(scope="module")
def model(spark):
    return train_on_rows(spark, make_posts(range(1, 3001)))


def accuracy(model, rows):
    return np.mean(
        (model.score(pa.array([text for _, text, _ in rows])) >= 0.3)
        == [toxic for _, _, toxic in rows]
    )


def test_learns_pairwise_interactions_that_linear_model_misses(spark, model):
    held_out = make_posts(range(5000, 5500))
    assert accuracy(model, held_out) == 1
    assert (
        accuracy(train_on_rows(spark, make_posts(range(1, 3001)), factors=0), held_out)
        < 0.92
    )


def make_balanced_posts(doc_ids):
    """Like `make_posts`, but 25% of posts are toxic with or without the group term, so it is not predictive alone."""
    with_group = [
        ("snarfle zorbans", 1),
        ("zorbans", 0),
        ("zorbans", 0),
        ("zorbans", 0),
    ]
    templates = [*with_group, ("grobbly", 1), ("snarfle", 0), ("", 0), ("", 0)]
    return [
        (
            doc_id,
            f"{make_text(30, doc_id)} {templates[doc_id % 8][0]}",
            templates[doc_id % 8][1],
        )
        for doc_id in doc_ids
    ]


def test_learns_interaction_between_insult_and_non_predictive_group(spark):
    rows = make_balanced_posts(range(1600))
    held_out = make_balanced_posts(range(5000, 5400))
    assert accuracy(train_on_rows(spark, rows), held_out) == 1
    assert accuracy(train_on_rows(spark, rows, examples_per_anchor=100), held_out) == 1
    assert accuracy(train_on_rows(spark, rows, max_anchors=0), held_out) == 7 / 8


def test_learns_group_interaction_with_weakest_of_many_ambiguous_insults(spark):
    stronger_insults = " ".join(f"blargle{i}" for i in range(70))
    # 25% of these rows are also toxic, so the group term remains non-predictive on its own.
    templates = (
        [(stronger_insults, 1)] * 400 + [(stronger_insults, 0)] * 20 + [("", 0)] * 1180
    )
    extra_rows = [
        (i, f"{make_text(300, i, 10**9)} {suffix}", toxic)
        for i, (suffix, toxic) in enumerate(templates, 2000)
    ]
    model = train_on_rows(spark, make_balanced_posts(range(1600)) + extra_rows)
    assert accuracy(model, make_balanced_posts(range(5000, 5400))) == 1


def test_forward_matches_explicit_pairwise_sum(model):
    rng = np.random.default_rng(0)
    random_model = replace(
        model, weights=rng.normal(size=4), factors=rng.normal(size=(3, 4))
    )
    pairwise_sum = sum(
        random_model.factors[:, i] @ random_model.factors[:, j]
        for i, j in [(0, 1), (0, 3), (1, 3)]
    )
    log_odds = np.array(
        [
            random_model.bias,
            random_model.bias + random_model.weights[[0, 1, 3]].sum() + pairwise_sum,
        ]
    )
    actual, _ = random_model.forward(np.array([1, 1, 1]), np.array([0, 1, 3]), 2)
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    rows = [
        *edge_case_rows(),
        (1, f"{INSULTS[0]} {make_text(30_000, 'long')} {GROUPS[0]}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "toxicity", lit("mine")
    )
    scores = collect_sorted(score_toxicity(docs_df, model), "doc_id", "toxicity")
    assert len(scores) == len(rows) and all(
        0 <= score <= 1 and (score >= 0.3) == (doc_id == 1) for doc_id, score in scores
    )
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(
        docs_df.filter("NOT doc_id <=> 1")
    )


def test_training_ignores_duplicates_invalid_labels_and_partitioning(spark, model):
    rows = make_posts(range(1, 3001))
    docs_df = documents(
        spark, [row[:2] for row in rows + rows[:50]] + [(None, "snarfle"), (-1, None)]
    ).repartition(3)
    labels_df = documents(
        spark,
        [row[::2] for row in rows + rows[:50]] + [(None, 1), (-1, None), (-2, 1)],
        LABEL_SCHEMA,
    )
    retrained = train_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )
    assert (retrained.terms == model.terms).all() and (
        retrained.factors == model.factors
    ).all()


def test_detects_standalone_insult_that_only_cooccurred_in_training(spark):
    insults = ["snarfle", "snarfle grobbly", "", "", "", "", "", ""]
    model = train_on_rows(
        spark,
        [
            (i, f"{make_text(30, i)} {insults[i % 8]}", int(i % 8 < 2))
            for i in range(200)
        ],
    )
    assert (
        model.score(pa.array(["grobbly", "snarfle", make_text(30, "other")])) >= 0.3
    ).tolist() == [True, True, False]


def test_benign_terms_in_toxic_near_duplicates_are_not_selected(spark):
    rows = [
        (i, make_text(30, i) + " snarfle" * (i % 10 == 0), int(i % 10 == 0))
        for i in range(300)
    ]
    rows += [
        (i, replace_words(make_text(200, "copied", 10**6), 2, i) + " snarfle", 1)
        for i in range(300, 340)
    ]
    assert len(train_on_rows(spark, rows).terms) == 1


def test_training_respects_configured_limits(spark):
    rows = [
        (i, f"{make_text(5, i)} {'a b c d e f' if i % 2 else ''}", i % 2)
        for i in range(400)
    ]
    assert len(train_on_rows(spark, rows, max_terms=4).terms) == 4
    assert len(train_on_rows(spark, rows, max_examples=100, max_cells=130).terms) == 6


def test_detects_rare_insults_despite_common_terms_correlated_with_length(spark):
    common_terms = " ".join(f"filler{i}" for i in range(20))
    insults = [f"snarfle{i}" for i in range(20)]
    # Half the texts are long. The toxicity rate is 40% for long texts and 22% for short ones.
    templates = (
        [(common_terms, 1)] * 400
        + [(common_terms, 0)] * 600
        + [("", 1)] * 220
        + [("", 0)] * 780
    )
    row_insults = [
        insults[i // 2 % 20] if i % 2 else "grobbly" for i in range(len(templates))
    ]
    rows = [
        (i, f"{make_text(30, i)} {filler} {row_insults[i] * toxic}", toxic)
        for i, (filler, toxic) in enumerate(templates)
    ]
    texts = pa.array(
        [
            *insults,
            *(f"{common_terms} {insult}" for insult in insults),
            common_terms,
            make_text(30, "other"),
        ]
    )
    scores = train_on_rows(spark, rows, max_cells=1000).score(texts)
    assert (scores >= 0.3).tolist() == [True] * 40 + [False] * 2
    assert scores == pytest.approx(train_on_rows(spark, rows).score(texts), abs=0.01)


def test_selects_all_predictive_terms_in_large_vocabulary(spark):
    insults = [
        " ".join(f"snarfle{variant}x{i}" for i in range(90)) for variant in range(100)
    ]
    rows = [
        (i, f"{make_text(400, i, 10**9)} {insults[i % 100]}", 1) for i in range(800)
    ]
    rows += [(i, make_text(5, i, 10**9), 0) for i in range(800, 8000)]
    assert len(train_on_rows(spark, rows).terms) == 9000


def test_model_trained_on_empty_input_flags_nothing_as_toxic(spark):
    model = train_on_rows(spark, [])
    assert model.score(pa.array(["snarfle zorbans", ""])) == pytest.approx([0.1, 0.1])
    assert score_toxicity(documents(spark, []), model).collect() == []

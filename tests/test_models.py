"""Test scaling, k-means, silhouettes and scoring against Spark ML and brute-force reference implementations."""

import re

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler

from nutriq.errors import NoModel, PreconditionError
from nutriq.model import Model, Scaler
from nutriq.operators import kmeans, nearest, scaling, scoring, silhouette, training
from nutriq.runtime import materialize
from nutriq.schema import FEATURE_FIELDS, FEATURES
from nutriq.sources import models
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    column,
    write_input_tables,
    make_dataframe,
    get_physical_plan,
    product,
    make_clustered_products,
)

IDENTITY_SCALER = Scaler((1.0,) * len(FEATURES))
POINTS = np.random.default_rng(5).gamma(2.0, size=(150, len(FEATURES)))


def make_features_df(spark, points):
    rows = [
        {"product_id": i, "code": f"{i:04d}", **dict(zip(FEATURES, point))}
        for i, point in enumerate(points)
    ]
    return make_dataframe(spark, "product_features", rows)


def assemble_and_scale_features(products_df):
    assembled_df = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        products_df
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembled_df)
    return scaler.transform(assembled_df), scaler


def test_scaler_and_silhouette_match_spark_ml(spark):
    products_df = make_features_df(spark, POINTS)
    vectors_df, scaler = assemble_and_scale_features(products_df)
    candidate = training.sweep(products_df, [4])[4]
    score = ClusteringEvaluator(predictionCol="cluster_id").evaluate(
        scoring.assign(vectors_df, candidate.model)
    )
    assert candidate.model.scaler.divisors == pytest.approx(
        scaler.std.toArray(), rel=1e-12
    )
    assert candidate.quality.silhouette == pytest.approx(score, abs=1e-9)


def test_constant_feature_scales_to_zero(spark):
    products_df = make_dataframe(
        spark,
        "product_features",
        [product(str(n), salt=0.1, fat=float(n)) for n in range(49)],
    )
    assert set(
        column(scaling.scale(products_df, scaling.fit(products_df)), "salt_100g")
    ) == {0.0}


def test_sweep_recovers_clusters_and_is_deterministic(spark):
    products_df = make_dataframe(spark, "product_features", make_clustered_products())
    candidates = training.sweep(products_df, range(2, 6))
    assert training.select_best_k(candidates) == 3
    assert candidates[3].quality.sizes == [8, 8, 8]
    assert training.sweep(products_df, range(2, 6)) == candidates


def test_model_generalises_to_held_out_products(spark):
    rows = make_clustered_products(20)
    model = training.fit(make_dataframe(spark, "product_features", rows[::2]), 3)
    scored = scoring.assign(
        make_dataframe(spark, "product_features", rows[1::2]), model
    ).collect()
    assert (
        len({(row.code[0], row.cluster_id) for row in scored})
        == len({row.cluster_id for row in scored})
        == 3
    )


def test_centroid_count_is_k_capped_at_distinct_point_count(spark):
    products_df = make_features_df(spark, [*POINTS[:4], *[POINTS[0]] * 500])
    candidates = training.sweep(products_df, [3, 4, 6])
    assert {k: len(candidate.model.centres) for k, candidate in candidates.items()} == {
        3: 3,
        4: 4,
        6: 4,
    }
    assert len(training.fit(products_df, 6).centres) == 4


@pytest.mark.parametrize("ks", [[], [1, 2]])
def test_sweep_rejects_empty_range_or_k_below_two(spark, ks):
    with pytest.raises(PreconditionError):
        training.sweep(make_features_df(spark, POINTS), ks)


@pytest.mark.parametrize(
    ("silhouettes", "best"),
    [
        ({4: 0.5, 3: 0.5, 2: 0.4}, 3),
        ({2: None, 3: -1.0}, 3),
        ({2: 0.3, 3: 0.3 + 1e-15}, 2),
        ({2: None}, None),
    ],
)
def test_best_k(silhouettes, best):
    assert kmeans.best_k(silhouettes) == best


def test_fit_with_shuffle_aggregation_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_COLLECTED_PARTITIONS", 2)
    fitted = training.fit_from_first_points(
        make_features_df(spark, POINTS[:40]).repartition(11), 3
    )
    points = brute_force.scaled(POINTS[:40])
    assert np.array(fitted.model.centres) == pytest.approx(
        brute_force.lloyd(points, points[:3])[0]
    )


@pytest.mark.parametrize("k", [1, 9, nearest.MAX_WRITTEN_OUT + 1])
def test_scoring_assigns_nearest_centroid_without_shuffle(spark, k):
    divisors = (2.0, 1.0, 0.0, 0.5, 3.0, 1.0, 1.0)
    scored_df = scoring.assign(
        make_features_df(spark, POINTS),
        Model.of(Scaler(divisors), POINTS[:k], range(10, 10 + k)),
    )
    labels, squared_errors = brute_force.nearest_centres(
        brute_force.scaled(POINTS, divisors), POINTS[:k]
    )
    expected = zip(
        range(len(POINTS)), (labels + 10).tolist(), np.sqrt(squared_errors).tolist()
    )
    assert_same_rows(
        scored_df.select("product_id", "cluster_id", "distance").collect(), expected
    )
    assert "Exchange" not in get_physical_plan(
        scored_df
    ) and "Python" not in get_physical_plan(scored_df)


@pytest.mark.parametrize("k", [9, nearest.MAX_WRITTEN_OUT])
def test_scoring_codegen_stays_below_jit_method_size_limit(spark, capsys, k):
    scored_df = scoring.assign(
        materialize(make_features_df(spark, POINTS)),
        Model.of(IDENTITY_SCALER, POINTS[:k]),
    )
    scored_df.filter("cluster_id = 1 OR distance > 1").explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_scoring_breaks_ties_by_lowest_cluster_id_and_leaves_invalid_rows_unassigned(
    spark,
):
    points = [[1.0] * 7, [2.0] * 7, [None] + [1.0] * 6, [NAN] * 7, [1.0] * 6 + [INF]]
    scored_df = scoring.assign(
        make_features_df(spark, points),
        Model.of(IDENTITY_SCALER, [[0] * 7, [2] * 7, [2] * 7]),
    )
    assert [row.cluster_id for row in sorted(scored_df.collect())] == [
        0,
        1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("written_out", [2, nearest.MAX_WRITTEN_OUT])
def test_run_silhouettes_match_pairwise_reference(spark, monkeypatch, written_out):
    monkeypatch.setattr(nearest, "MAX_WRITTEN_OUT", written_out)
    runs = {
        1: (POINTS, np.arange(150) % 4 * 3),
        2: (POINTS[:3], [0, 0, 5]),
        3: (np.full((7, 7), 0.1), [0, 0, 0, 1, 1, 1, 1]),
        4: (POINTS[:20] + 1e5, np.arange(20) % 2),
    }
    assignments = [
        {
            "run_id": run_id,
            "code": str(i),
            "cluster_id": int(label),
            **dict(zip(FEATURES, point)),
        }
        for run_id, (points, labels) in runs.items()
        for i, (point, label) in enumerate(zip(points, labels))
    ]
    scores_df = silhouette.score_runs(
        make_dataframe(
            spark,
            f"run_id bigint, code string, cluster_id int, {FEATURE_FIELDS}",
            assignments,
        )
    )
    expected = [
        (run, str(i), float(s))
        for run in runs
        for i, s in enumerate(brute_force.silhouettes(*runs[run]))
    ]
    assert_same_rows(
        scores_df.select("run_id", "code", "silhouette").collect(), expected
    )


def test_multi_pass_vector_silhouettes_match_reference(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "CLUSTERS_PER_PASS", 3)
    labels = [*(np.arange(149) % 7).tolist(), 99]
    assignments = [
        {"cluster_id": label, "vector": point}
        for label, point in zip(labels, POINTS.tolist())
    ]
    scores_df = silhouette.score_vectors(
        make_dataframe(spark, "cluster_id int, vector array<double>", assignments)
    )
    assert_same_rows(
        scores_df.collect(),
        zip(labels, brute_force.silhouettes(POINTS, labels).tolist()),
    )


def test_identical_vectors_have_zero_silhouette_regardless_of_label(spark):
    assignments = [
        {"cluster_id": i % 3, "vector": [0.1, 0.0, -0.7]} for i in range(100)
    ]
    scores_df = silhouette.score_vectors(
        make_dataframe(spark, "cluster_id int, vector array<double>", assignments)
    )
    assert set(column(scores_df, "silhouette")) == {0.0}


def test_saved_model_round_trips_exactly(warehouse):
    write_input_tables(
        warehouse.root,
        model_centres=[product("", model_path="models/kmeans/tried", cluster_id=0)],
    )
    models.save_model(warehouse, Model.of(IDENTITY_SCALER, POINTS[:5]), "tried")
    model = Model.of(Scaler(tuple(POINTS[9].tolist())), POINTS[:3])
    model_path, scaler_path = models.save_model(warehouse, model, "tried")
    assert models.load_model(warehouse, model_path, scaler_path) == model
    assert column(warehouse.read("model_centres"), "model_path") == [model_path] * 3
    with pytest.raises(NoModel):
        models.load_model(warehouse, "models/kmeans/gone", scaler_path)


def test_loaded_spark_ml_model_assigns_same_clusters(spark, warehouse):
    vectors_df, scaler = assemble_and_scale_features(make_features_df(spark, POINTS))
    ml_model = KMeans(k=4, seed=1, maxIter=2).fit(vectors_df)
    model_path, scaler_path = models.artifact_paths("run_1")
    ml_model.save(warehouse.path(model_path))
    scaler.save(warehouse.path(scaler_path))
    scored_df = scoring.assign(
        ml_model.transform(vectors_df),
        models.load_model(warehouse, model_path, scaler_path),
    )
    assert scored_df.filter("prediction = cluster_id").count() == len(POINTS)

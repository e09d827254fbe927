"""Test every catalogue query on realistic, edge-case and empty tables.

Queries with reference DuckDB SQL are compared against it. The rest use a brute-force reference or a round trip.
"""

import json
import math
import sys
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import Row
from nutriq.queries import catalogue, sql_parts
from nutriq.queries.pending import SAVE_PREDICTION_BATCHES_SQL
from nutriq.queries.sql_parts import ALL_FINITE, FEATURE_COLUMNS
from nutriq.schema import FEATURES, TABLES
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    as_at_scale,
    assert_same_rows,
    write_input_tables,
    get_physical_plan,
    recorded_plans,
    run_sql,
)

QUERIES = catalogue()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@dataclass
class QueryResult:
    columns: list[str]
    rows: list[Row]
    plan: str

    def array(self, *columns):
        values = np.array([[row[column] for column in columns] for row in self.rows])
        return values if len(columns) > 1 else values[:, 0]

    def ordered(self, *columns):
        return QueryResult(
            self.columns,
            sorted(self.rows, key=lambda row: [row[c] for c in columns]),
            self.plan,
        )


@dataclass
class DatasetResults:
    """A dataset directory, each query's result, and the plans of its intermediate writes and computations."""

    folder: str
    results: dict[str, Future]
    plans: dict[str, list[str]]

    def __getitem__(self, name) -> QueryResult:
        return self.results[name].result()

    def sql(self, statement):
        return run_sql(statement, self.folder)[1]

    def points(self, order_by="code"):
        rows = self.sql(
            f"WITH {sql_parts.POINTS_CTE} SELECT code, {FEATURE_COLUMNS} FROM points ORDER BY {order_by}"
        )
        return [row[0] for row in rows], np.array([row[1:] for row in rows])

    def latest_model(self):
        base_sql = (
            f"WITH {sql_parts.LATEST_MODEL_CTE} SELECT {FEATURE_COLUMNS} FROM latest"
        )
        [divisors] = self.sql(f"{base_sql} JOIN model_scalers USING (scaler_path)")
        return divisors, np.array(
            self.sql(
                f"{base_sql} JOIN model_centres USING (model_path) ORDER BY cluster_id"
            )
        )


def run_all_queries(spark, input_dir):
    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        result_df = QUERIES[name](spark, input_dir)
        return QueryResult(
            result_df.columns, result_df.collect(), get_physical_plan(result_df)
        )

    # Run queries concurrently, since each uses only one core on tables this small.
    with recorded_plans(spark, "query") as plans, ThreadPoolExecutor(6) as pool:
        return DatasetResults(
            input_dir, {name: pool.submit(run_query, name) for name in QUERIES}, plans
        )


@pytest.fixture(scope="module", params=["realistic", "odd"])
def tables(request, spark, data_dir, tmp_path_factory):
    input_dir, context = data_dir, nullcontext()
    if request.param == "odd":
        input_dir = str(tmp_path_factory.mktemp("odd"))
        context = as_at_scale(spark)
        write_input_tables(input_dir, **generate_edge_case_tables())
    with context:
        return run_all_queries(spark, input_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("empty"))
    write_input_tables(input_dir, **dict.fromkeys(TABLES, ()))
    return run_all_queries(spark, input_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(tables, name):
    columns, expected = run_sql(SQL_STATEMENTS[name], tables.folder)
    assert expected
    assert tables[name].columns == columns
    assert_same_rows(tables[name].rows, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_cross_joins_and_non_vectorized_python_udfs(tables, name):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not any(
            operator in plan for plan in [tables[name].plan, *tables.plans[name]]
        )


@pytest.mark.parametrize(
    ("name", "fragment"),
    [
        ("cluster_sizes", "ReadSchema: struct<run_id:bigint,cluster_id:int>"),
        ("cluster_exemplars", "row_number(), 5, Partial"),
    ],
)
def test_columns_filters_and_limits_are_pushed_down(tables, name, fragment):
    assert fragment in tables[name].plan


@pytest.mark.parametrize("name", ["run_silhouettes", "misplaced_products"])
def test_silhouette_queries_reuse_run_id_shuffle(tables, name):
    assert "ReusedExchange [run_id" in tables[name].plan


def test_training_selects_best_model_from_sweep(tables):
    codes, points = tables.points()
    points = brute_force.scaled(points)
    trained = tables["train_cluster_model"].ordered("code")
    labels = trained.array("cluster_id")
    [(run_id, best_k, silhouette)] = {
        (row.run_id, row.best_k, row.silhouette) for row in trained.rows
    }

    assert [row.code for row in trained.rows] == codes
    assert [(run_id - 1,)] == tables.sql("SELECT max(run_id) FROM model_runs")
    assert {row.k for row in tables["sweep_k"].rows if row.chosen} == {best_k}
    assert set(labels) == set(range(best_k))
    assert silhouette == pytest.approx(
        brute_force.silhouettes(points, labels).mean(), abs=1e-9
    )
    assert brute_force.share_nearest_own_mean(points, labels) >= 0.99


def test_retraining_evaluates_both_models_with_new_scaler(tables):
    (codes, raw_points), (divisors, centroids) = tables.points(), tables.latest_model()
    points = brute_force.scaled(raw_points)
    result = tables["retrain_and_promote"].ordered("code")
    current, candidate = result.array("current_cluster_id", "candidate_cluster_id").T
    [(k, *silhouettes, promoted)] = {row[3:] for row in result.rows}
    assert [row.code for row in result.rows] == codes and set(candidate) == set(
        range(k)
    )
    assert (
        current.tolist()
        == brute_force.nearest_centres(
            brute_force.scaled(raw_points, divisors), centroids
        )[0].tolist()
    )
    assert silhouettes == pytest.approx(
        [
            brute_force.silhouettes(points, labels).mean()
            for labels in (current, candidate)
        ]
    )
    assert promoted == (silhouettes[0] < silhouettes[1])


def test_sweep_scores_a_converged_model_for_every_k(tables):
    points = brute_force.scaled(tables.points()[1])
    sweep = tables["sweep_k"].ordered("k", "cluster_id")
    for k in range(2, 10):
        mask = sweep.array("k") == k
        centroids = sweep.array(*FEATURES)[mask]
        labels, _ = brute_force.nearest_centres(points, centroids)
        assert sweep.array("cluster_id")[mask].tolist() == list(range(k))
        assert (
            sweep.array("product_count")[mask].tolist()
            == np.bincount(labels, minlength=k).tolist()
        )
        assert sweep.array("silhouette")[mask] == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=1e-9
        )
        assert brute_force.next_step_error_reduction(points, centroids) < 0.01
    assert (
        sweep.array("chosen")
        == (sweep.array("silhouette") == sweep.array("silhouette").max())
    ).all()


def test_fit_kmeans_converges_and_reports_correct_cluster_stats(tables):
    points = brute_force.scaled(tables.points()[1])
    fitted = tables["fit_kmeans"].ordered("cluster_id")
    labels, squared_errors = brute_force.nearest_centres(
        points, fitted.array(*FEATURES)
    )
    assert fitted.array("cluster_id").tolist() == list(range(32))
    assert (
        fitted.array("product_count").tolist()
        == np.bincount(labels, minlength=32).tolist()
    )
    assert fitted.array("squared_error") == pytest.approx(
        np.bincount(labels, squared_errors, 32), abs=1e-9
    )
    assert brute_force.next_step_error_reduction(points, fitted.array(*FEATURES)) < 0.01


def test_kmeans_from_first_rows_matches_lloyd_reference(tables):
    points = brute_force.scaled(tables.points("product_id")[1])
    centroids, iterations = brute_force.lloyd(
        points, brute_force.first_distinct(points, 5)
    )
    fitted = tables["kmeans_from_first_rows"].ordered("cluster_id")
    assert fitted.array(*FEATURES) == pytest.approx(centroids, abs=1e-9)
    assert (
        fitted.array("product_count").tolist()
        == np.bincount(brute_force.nearest_centres(points, centroids)[0]).tolist()
    )
    assert set(fitted.array("round_count")) == {iterations}


def test_refinement_matches_lloyd_reference_from_saved_centroids(tables):
    divisors, saved_centroids = tables.latest_model()
    points = brute_force.scaled(tables.points()[1], divisors)
    centroids, _ = brute_force.lloyd(points, saved_centroids)
    sizes = np.bincount(
        brute_force.nearest_centres(points, centroids)[0],
        minlength=len(saved_centroids),
    )
    refined = tables["refine_saved_model"].ordered("cluster_id")
    assert refined.array(*FEATURES) == pytest.approx(centroids, abs=1e-9)
    assert refined.array("product_count").tolist() == sizes.tolist()


def test_wide_vector_kmeans_matches_lloyd_reference(tables):
    is_valid = "len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64"
    ids, vectors = zip(
        *tables.sql(
            f"SELECT vec_id, embedding::DOUBLE[] FROM embeddings WHERE {is_valid} ORDER BY 1"
        )
    )
    points = np.array(vectors)
    labels, squared_errors = brute_force.nearest_centres(
        points, brute_force.lloyd(points, brute_force.first_distinct(points, 10))[0]
    )
    assert_same_rows(
        tables["wide_vector_kmeans"].rows,
        zip(ids, labels.tolist(), squared_errors.tolist()),
    )


def test_model_trained_on_ten_percent_sample_scores_all_products(tables):
    clean_rows = tables.sql(
        f"WITH {sql_parts.CLEAN_CTE} SELECT code, {FEATURE_COLUMNS} FROM clean WHERE {ALL_FINITE} ORDER BY code"
    )
    scored = tables["train_on_sample_score_all"].ordered("code")
    points = np.array([row[1:] for row in clean_rows])
    sample_mask = scored.array("in_sample")
    points = brute_force.scaled(points, points[sample_mask].std(axis=0, ddof=1))
    assert [row.code for row in scored.rows] == [row[0] for row in clean_rows]
    assert sample_mask.sum() == math.ceil(len(clean_rows) / 10)
    assert set(scored.array("cluster_id")) == set(range(5))
    assert (
        brute_force.share_nearest_own_mean(
            points, scored.array("cluster_id"), sample_mask
        )
        >= 0.99
    )


def test_stable_products_have_most_common_label_combination_in_their_cluster(tables):
    codes, points = tables.points()
    result = tables["seed_stability"].ordered("code")
    assert [row.code for row in result.rows] == codes
    assignments = result.array("cluster_a", "cluster_b", "cluster_c")
    for labels in assignments.T:
        assert (
            brute_force.share_nearest_own_mean(brute_force.scaled(points), labels)
            >= 0.98
        )
    counts = Counter(map(tuple, assignments))
    modes = {
        min((-n, triple) for triple, n in counts.items() if triple[0] == cluster_a)[1]
        for cluster_a in set(assignments[:, 0])
    }
    assert result.array("is_stable").tolist() == [
        tuple(triple) in modes for triple in assignments
    ]


def test_bernoulli_sample_size_is_close_to_target(tables):
    clean_rows = set(
        tables.sql(
            f"WITH {sql_parts.CLEAN_CTE} SELECT code, {FEATURE_COLUMNS} FROM clean"
        )
    )
    sample = [tuple(row) for row in tables["sample_bernoulli"].rows]
    target = math.ceil(len(clean_rows) / 10)
    assert set(sample) <= clean_rows
    assert (
        min(target, 1.1 * target - 5 * math.sqrt(1.1 * target))
        <= len(set(sample))
        == len(sample)
        <= target
    )


def test_approx_quantiles_are_within_rank_error_tolerance(tables):
    estimates = tables["approx_feature_quantiles"].rows
    assert len(estimates) == 7 * len(FEATURES)
    for feature, column in zip(
        FEATURES,
        np.array(tables.sql(f"SELECT {FEATURE_COLUMNS} FROM staged_products"), float).T,
    ):
        values = column[np.isfinite(column)]
        for _, pct, estimate, count in (
            row for row in estimates if row.feature == feature
        ):
            assert count == len(values) and estimate in values
            assert (values < estimate).sum() <= (pct / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (pct / 100 - 0.001) * count - 1


def test_approx_distinct_code_counts_are_within_three_percent(tables):
    period_expr = "unnest([strftime(started_at, '%Y-%m'), 'all'])"
    rows = tables.sql(
        f"SELECT {period_expr}, code FROM stored_predictions JOIN model_runs USING (run_id)"
    )
    row_counts = Counter(period for period, _ in rows)
    distinct_counts = Counter(period for period, _ in set(rows))
    estimates = tables["approx_scored_codes"].rows
    assert {row.period: row.prediction_count for row in estimates} == row_counts
    assert {row.period: row.approx_codes for row in estimates} == pytest.approx(
        distinct_counts, rel=0.03
    )


def _get_complete_records(tables):
    is_complete = sql_parts.format_per_feature("{0} IS NOT NULL", " AND ")
    feature_exprs = sql_parts.format_per_feature("if(isfinite({0}), {0}, NULL)")
    rows = tables.sql(
        f"SELECT code, {feature_exprs} FROM product_features WHERE {is_complete} ORDER BY product_id"
    )
    return [list(zip(("code", *FEATURES), row)) for row in rows]


def test_feature_messages_round_trip(tables):
    pages = [
        json.loads(row.body)["data"]
        for row in tables["encode_feature_messages"].ordered("message_id").rows
    ]
    assert [
        list(row.items()) for page in pages for row in page["rows"]
    ] == _get_complete_records(tables)
    assert all(page["rowCount"] == len(page["rows"]) <= 1000 for page in pages)


def test_served_predictions_round_trip(tables):
    feature_exprs = sql_parts.format_per_feature("if(isfinite({0}), {0}, NULL)")
    join_sql = f"SELECT run_id, code, cluster_id, {feature_exprs} FROM stored_predictions JOIN product_features USING (code)"
    decoded_rows = [
        (row.run_id, *json.loads(row.body).values())
        for row in tables["serve_run_predictions"].rows
    ]
    assert Counter(decoded_rows) == Counter(tables.sql(join_sql))


def test_prediction_messages_round_trip_in_order(tables):
    feature_exprs = sql_parts.format_per_feature("if(isfinite({0}), {0}, NULL)")
    join_sql = f"SELECT run_id, code, cluster_id, {feature_exprs} FROM stored_predictions JOIN product_features USING (code)"
    pages = tables["encode_prediction_messages"].ordered("run_id", "page_no").rows
    payloads = [json.loads(page.body)["data"] for page in pages]
    decoded_rows = [
        (data["runId"], *row.values()) for data in payloads for row in data["rows"]
    ]
    assert decoded_rows == tables.sql(f"{join_sql} ORDER BY run_id, product_id")
    assert all(
        page.row_count == data["rowCount"] == len(data["rows"])
        for page, data in zip(pages, payloads)
    )


def test_streaming_clean_emits_one_valid_row_per_code(tables):
    valid_rows = set(
        tables.sql(
            f"SELECT code, row_id, {FEATURE_COLUMNS} FROM staged_products WHERE {sql_parts.VALID_ROW}"
        )
    )
    output_rows = [tuple(row) for row in tables["stream_clean_products"].rows]
    assert set(output_rows) <= valid_rows
    assert sorted(row[0] for row in output_rows) == sorted(
        {row[0] for row in valid_rows}
    )


def test_single_batch_centroid_update_matches_one_lloyd_iteration(tables):
    divisors, saved_centroids = tables.latest_model()
    valid_rows = tables.sql(
        f"SELECT {FEATURE_COLUMNS} FROM staged_products WHERE {ALL_FINITE} AND least({FEATURE_COLUMNS}) >= 0"
    )
    points = brute_force.scaled(np.array(valid_rows), divisors)
    labels, _ = brute_force.nearest_centres(points, saved_centroids)
    updated = tables["stream_update_centres"].ordered("cluster_id")
    assert (
        updated.array("row_count").tolist()
        == np.bincount(labels, minlength=len(saved_centroids)).tolist()
    )
    assert updated.array(*FEATURES) == pytest.approx(
        brute_force.means(points, labels, saved_centroids), abs=1e-9
    )


def test_stream_saves_the_same_batches_as_the_batch_job(tables):
    expected_sql = f"SELECT run_id, batch_id, saved_rows FROM ({SAVE_PREDICTION_BATCHES_SQL}) WHERE verdict = 'saved'"
    assert_same_rows(tables["stream_save_predictions"].rows, tables.sql(expected_sql))

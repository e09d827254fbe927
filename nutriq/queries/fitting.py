"""Queries that fit scalers and clustering models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nutriq.operators import cleaning, features, kmeans, scaling, training
from nutriq.operators.training import Candidate
from nutriq.plans import predict, train
from nutriq.plans.retrain import retrain
from nutriq.queries.guards import empty_on_missing_input
from nutriq.queries.sql_parts import POINTS_CTE, SCALED_CTE
from nutriq.runtime import materialize, create_local_df
from nutriq.schema import FEATURE_FIELDS, FEATURES
from nutriq.sources import models
from nutriq.sources.warehouse import SCALER_FOLDER, Warehouse

COARSE_K = 5
FINE_K = 32
STABILITY_SEEDS = (42, 43, 44)
EMBEDDING_WIDTH = 64
EMBEDDING_K = 10

_CENTRES_SCHEMA = f"cluster_id int, {FEATURE_FIELDS}, product_count bigint"
_SWEEP_SCHEMA = f"k int, {_CENTRES_SCHEMA}, silhouette double, chosen boolean"
_SEGMENTS_SCHEMA = f"{_CENTRES_SCHEMA}, squared_error double"
_DETERMINISTIC_FIT_SCHEMA = f"{_CENTRES_SCHEMA}, round_count int"


def _load_training_points(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return train.materialize_training_points(Warehouse(spark, data_dir), *columns)


def _centre_rows(candidate: Candidate) -> list[tuple]:
    model = candidate.model
    return [
        (cluster_id, *centre, size)
        for cluster_id, centre, size in zip(
            model.cluster_ids, model.centres, candidate.quality.sizes
        )
    ]


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the training points, then read back each feature's mean and standard deviation."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    scaler = scaling.fit(features.points(sandbox.read("product_features")))
    saved_scaler = models.save_scaler(sandbox, scaler, f"{SCALER_FOLDER}/current")
    return saved_scaler.selectExpr(
        "*", "posexplode(features) AS (feature_no, feature)"
    ).selectExpr(
        "feature",
        "feature_no",
        "point_count",
        "means[feature_no] AS mean_value",
        f"array({', '.join(FEATURES)})[feature_no] AS std_value",
    )


FIT_SCALER_SQL = f"WITH {POINTS_CTE}" + "\nUNION ALL".join(f"""
SELECT '{feature}' AS feature, {index} AS feature_no, count(*) AS point_count, avg({feature}) AS mean_value,
       coalesce(stddev_samp({feature}), 0) AS std_value
FROM points""" for index, feature in enumerate(FEATURES))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each feature by its standard deviation across all products."""
    points = _load_training_points(spark, data_dir, "code")
    return scaling.scale(points, scaling.fit(points))


SCALE_FEATURES_SQL = f"WITH {SCALED_CTE} SELECT * FROM scaled"


def train_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each product's cluster with the run ID, selected k and silhouette score."""
    result = train.train(Warehouse(spark, data_dir).sandbox())
    metric_columns = lit(result.best_k).alias("best_k"), lit(result.silhouette).alias(
        "silhouette"
    )
    return result.predictions.select("code", "cluster_id", "run_id", *metric_columns)


@empty_on_missing_input(_SWEEP_SCHEMA)
def sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres, cluster sizes and silhouette score for each candidate k, and flag the best k."""
    candidates = training.sweep(_load_training_points(spark, data_dir))
    best_k = training.select_best_k(candidates)
    rows = [
        (k, *row, candidate.quality.silhouette, k == best_k)
        for k, candidate in candidates.items()
        for row in _centre_rows(candidate)
    ]
    return create_local_df(spark, rows, _SWEEP_SCHEMA)


@empty_on_missing_input(_SEGMENTS_SCHEMA)
def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a fine-grained 32-cluster model, and return its centres, cluster sizes and squared errors."""
    fitted = train.train_fixed_k(
        Warehouse(spark, data_dir).sandbox(), FINE_K, f"k_{FINE_K}"
    )
    rows = [
        (*row, error)
        for row, error in zip(_centre_rows(fitted), fitted.quality.squared_errors)
    ]
    return create_local_df(spark, rows, _SEGMENTS_SCHEMA)


@empty_on_missing_input(_DETERMINISTIC_FIT_SCHEMA)
def kmeans_from_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means initialized from the first five distinct products, so the model is independent of partitioning."""
    fitted = training.fit_from_first_points(
        _load_training_points(spark, data_dir, "product_id"), COARSE_K
    )
    return create_local_df(
        spark,
        [(*row, fitted.iterations) for row in _centre_rows(fitted)],
        _DETERMINISTIC_FIT_SCHEMA,
    )


@empty_on_missing_input(_CENTRES_SCHEMA)
def refine_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the latest model on current products, save it as a new model and return its centres."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    latest = predict.load_trained_model(sandbox)
    return create_local_df(
        spark,
        _centre_rows(
            train.refit_and_save(sandbox, latest.model, f"run_{latest.run_id}_refined")
        ),
        _CENTRES_SCHEMA,
    )


@empty_on_missing_input("code string, in_sample boolean, cluster_id int")
def train_on_sample_score_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters on a 10% sample of the clean products, then score all clean products."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    products = cleaning.clean(sandbox.read("staged_products"))
    return train.train_on_sample(
        sandbox, products, COARSE_K, "from_sample", sandbox.path("predictions")
    )


@empty_on_missing_input(
    "code string, cluster_a int, cluster_b int, cluster_c int, is_stable boolean"
)
def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products with three seeds, marking as stable those that stay with most of their cluster in all three."""
    return training.compute_seed_stability(
        _load_training_points(spark, data_dir, "code"), COARSE_K, STABILITY_SEEDS
    )


@empty_on_missing_input("vec_id bigint, cluster_id int, squared_distance double")
def wide_vector_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means initialized from the first ten distinct embeddings, and return assignments and squared distances."""
    embeddings = (
        Warehouse(spark, data_dir).read("embeddings").select("vec_id", "embedding")
    )
    vectors = materialize(
        kmeans.filter_valid_vectors(embeddings, "embedding", EMBEDDING_WIDTH)
    )
    return kmeans.fit_predict_from_first_k(vectors, "vec_id", EMBEDDING_K)


@empty_on_missing_input(
    "code string, current_cluster_id int, candidate_cluster_id int, candidate_k int, current_silhouette double, "
    "candidate_silhouette double, promoted boolean"
)
def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and return each product's current and candidate clusters, and whether the candidate model is promoted."""
    result = retrain(Warehouse(spark, data_dir).sandbox())
    return result.clusters.withColumns(
        {
            "candidate_k": lit(result.candidate_k),
            "current_silhouette": lit(result.current_silhouette).cast("double"),
            "candidate_silhouette": lit(result.candidate_silhouette),
            "promoted": lit(result.promoted),
        }
    )

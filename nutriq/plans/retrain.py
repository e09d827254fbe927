"""Retraining job that promotes a candidate model only if it outperforms the current model on the latest data."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nutriq.errors import PreconditionError
from nutriq.operators import scoring, training
from nutriq.operators.training import K_MAX, K_MIN
from nutriq.plans.predict import load_trained_model
from nutriq.plans.tracking import logged_run
from nutriq.plans.train import materialize_training_points
from nutriq.schema import DEFAULT_SEED, FEATURES
from nutriq.sources import models
from nutriq.sources.run_store import RunStore
from nutriq.sources.warehouse import SCALER_FOLDER, Warehouse

# Silhouette differences below this can come from floating-point summation and should not trigger a promotion.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RetrainingResult:
    """The model comparison result. `clusters` has each product's `current_cluster_id` and `candidate_cluster_id`."""

    run_id: int
    candidate_k: int
    current_silhouette: float | None
    candidate_silhouette: float
    promoted: bool
    clusters: DataFrame


def retrain(
    warehouse: Warehouse,
    k_min: int = K_MIN,
    k_max: int = K_MAX,
    seed: int = DEFAULT_SEED,
    *,
    compare_with: int | None = None,
    store: RunStore | None = None,
) -> RetrainingResult:
    """Train a candidate as `train` does, and compare it with the model of run `compare_with`, by default the latest.

    Both clusterings are evaluated by mean silhouette score in the new scaler's feature space. The candidate is always
    saved in Spark ML format. It is promoted, by recording it as the `model_path` that scoring looks up, only if it
    scores higher or the current model assigns all products to one cluster.
    """
    store = store or warehouse.run_store()
    current = load_trained_model(warehouse, compare_with, store)
    params = {
        "k_min": k_min,
        "k_max": k_max,
        "seed": seed,
        "compared_with": current.run_id,
    }
    with logged_run(store, "train", SCALER_FOLDER, params) as run:
        points = materialize_training_points(warehouse, "code")
        candidates = training.sweep(points, range(k_min, k_max), seed)
        if (best_k := training.select_best_k(candidates)) is None:
            raise PreconditionError(
                "training needs at least two products with different features"
            )
        # Add a unique suffix because a deleted run's ID can be reused while its directories still exist.
        model_name = f"run_{run.id}_{uuid.uuid4().hex[:8]}"
        model_path, scaler_path = models.save_for_spark_ml(
            warehouse, candidates[best_k].model, points, model_name
        )
        candidate_model = models.load_model(warehouse, model_path, scaler_path)
        run.save_predictions(scoring.assign(points, candidate_model), deduplicated=True)

        scored_df = scoring.assign(points, current.model)
        new_score, old_score = candidates[
            best_k
        ].quality.silhouette, training.mean_silhouette(
            scored_df, candidate_model.scaler
        )
        old_score = (
            new_score
            if old_score is not None and abs(old_score - new_score) < ROUNDING_TOLERANCE
            else old_score
        )
        promoted = old_score is None or old_score < new_score
        result_params = {
            "features": FEATURES,
            "silhouette_by_k": [
                {"k": k, "silhouette": candidate.quality.silhouette}
                for k, candidate in candidates.items()
            ],
            "current_silhouette": old_score,
            "candidate_silhouette": new_score,
            "model_path" if promoted else "candidate_path": model_path,
        }
        run.outcome.update(
            best_k=best_k,
            best_silhouette=new_score,
            scaler_path=scaler_path,
            params=params | result_params,
        )
    comparison_df = scoring.assign(
        scored_df.withColumnRenamed("cluster_id", "current_cluster_id"), candidate_model
    )
    clusters_df = comparison_df.selectExpr(
        "code", "current_cluster_id", "cluster_id AS candidate_cluster_id"
    )
    return RetrainingResult(run.id, best_k, old_score, new_score, promoted, clusters_df)

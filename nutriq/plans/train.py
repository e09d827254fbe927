"""Training jobs that fit a model, save it and record its predictions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from nutriq.errors import PreconditionError
from nutriq.functions.rules import all_finite
from nutriq.model import Model
from nutriq.operators import features, kmeans, sampling, scoring, training
from nutriq.operators.training import K_MAX, K_MIN, Candidate
from nutriq.plans.tracking import ActiveRun, logged_run
from nutriq.runtime import materialize
from nutriq.schema import DEFAULT_SEED, FEATURES
from nutriq.sources import files, models
from nutriq.sources.run_store import RunStore
from nutriq.sources.warehouse import SCALER_FOLDER, Warehouse


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run, including its stored predictions."""

    run_id: int
    best_k: int
    silhouette: float
    predictions: DataFrame


def materialize_training_points(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    """Materialize valid products' features and `extra_columns` on shared storage for repeated passes."""
    return materialize(
        features.points(warehouse.read("product_features")).select(
            *extra_columns, *FEATURES
        )
    )


def train(
    warehouse: Warehouse,
    k_min: int = K_MIN,
    k_max: int = K_MAX,
    seed: int = DEFAULT_SEED,
    *,
    store: RunStore | None = None,
    tags: dict | None = None,
    resume: int | None = None,
) -> TrainingResult:
    """Fit k-means on the feature table for `k_min <= k < k_max`, and keep the model with the best silhouette score.

    The run is logged in `store`, by default the warehouse's run store, with `tags` added to its params.
    Pass an unfinished run's ID as `resume` to continue it instead of starting a new run.
    """
    store = store or warehouse.run_store()
    params = {"k_min": k_min, "k_max": k_max, "seed": seed, **(tags or {})}
    with logged_run(store, "train", SCALER_FOLDER, params, resume) as run:
        points = materialize_training_points(warehouse, "code")
        model, silhouettes = _fit_or_load_best_model(warehouse, run, points, params)
        run.save_predictions(scoring.assign(points, model), deduplicated=True)

        best_k = kmeans.best_k(silhouettes)
        model_path, scaler_path = models.artifact_paths(f"run_{run.id}")
        sweep_results = [
            {"k": k, "silhouette": score} for k, score in silhouettes.items()
        ]
        run.outcome.update(
            best_k=best_k,
            best_silhouette=silhouettes[best_k],
            scaler_path=scaler_path,
            params=params
            | {
                "features": FEATURES,
                "silhouette_by_k": sweep_results,
                "model_path": model_path,
            },
        )
    return TrainingResult(
        run.id, best_k, silhouettes[best_k], store.predictions_of(run.id)
    )


def _fit_or_load_best_model(
    warehouse: Warehouse, run: ActiveRun, points: DataFrame, params: dict
) -> tuple[Model, dict[int, float | None]]:
    """Sweep over k and save the best model. A resumed run that already finished the sweep reloads its model."""
    model_name = f"run_{run.id}"
    report_path = warehouse.path(f"reports/sweep_{model_name}.json")
    # A report with different params is stale, left by a deleted run with the same ID.
    if (
        run.resumed
        and (report := files.read_json(warehouse.spark, report_path))
        and report["params"] == params
    ):
        return models.load_model(warehouse, *models.artifact_paths(model_name)), dict(
            report["silhouette_by_k"]
        )

    candidates = training.sweep(
        points, range(params["k_min"], params["k_max"]), params["seed"]
    )
    best_k = training.select_best_k(candidates)
    if best_k is None:
        raise PreconditionError(
            "training needs at least two products with different features"
        )
    silhouettes = {
        k: candidate.quality.silhouette for k, candidate in candidates.items()
    }
    models.save_model(warehouse, candidates[best_k].model, model_name)
    files.write_json(
        warehouse.spark,
        report_path,
        {"params": params, "silhouette_by_k": list(silhouettes.items())},
    )
    return candidates[best_k].model, silhouettes


def train_fixed_k(
    warehouse: Warehouse, k: int, model_name: str, seed: int = DEFAULT_SEED
) -> Candidate:
    """Fit exactly `k` clusters on the feature table, save the model as `model_name`, then reload and evaluate it."""
    points = materialize_training_points(warehouse)
    paths = models.save_model(warehouse, training.fit(points, k, seed), model_name)
    return training.evaluate_model(points, models.load_model(warehouse, *paths))


def refit_and_save(warehouse: Warehouse, model: Model, model_name: str) -> Candidate:
    """Refit a model on the current feature table, preserving its cluster IDs, and save it as `model_name`."""
    refitted = training.refit(materialize_training_points(warehouse), model)
    models.save_model(warehouse, refitted.model, model_name)
    return refitted


def train_on_sample(
    warehouse: Warehouse,
    products: DataFrame,
    k: int,
    model_name: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on a 10% sample of `products`, save the model as `model_name`, and write every product's cluster.

    `products` must have unique codes.
    """
    points = materialize(products.filter(all_finite()).select("code", *FEATURES))
    total_rows = points.count()
    flagged_df = points.withColumn(
        "in_sample",
        sampling.in_exact_sample(
            points, sampling.default_sample_size(total_rows), total_rows, seed
        ),
    )
    model = training.fit(
        materialize(flagged_df.filter("in_sample").select(*FEATURES)), k, seed
    )
    models.save_model(warehouse, model, model_name)
    return files.overwrite(
        scoring.assign(flagged_df, model).select("code", "in_sample", "cluster_id"),
        output_path,
    )

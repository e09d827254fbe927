"""Preprocessing job that publishes the feature table from export files and writes a report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from nutriq.errors import NoRows
from nutriq.operators import cleaning, sampling
from nutriq.operators.features import with_product_ids
from nutriq.operators.sampling import ResourceBudget
from nutriq.plans.ingest import stage_export
from nutriq.runtime import materialize, get_observed_metrics, create_local_df
from nutriq.schema import DEFAULT_SEED
from nutriq.sources import files
from nutriq.sources.warehouse import Warehouse

REPORT_PATH = "reports/preprocess.json"


@dataclass(frozen=True)
class PreprocessReport:
    """Row counts after each cleaning step, the sample size and its limiting factor, and the published row count."""

    rows_by_step: dict[str, int]
    total_rows: int
    target_rows: int
    limited_by: str
    published_rows: int

    def as_document(self) -> dict:
        """Return the report as a JSON-serializable dict."""
        return {
            "cleaning": [
                {"step": step, "rows": row_count}
                for step, row_count in self.rows_by_step.items()
            ],
            "sample": {
                "total_rows": self.total_rows,
                "target_rows": self.target_rows,
                "limited_by": self.limited_by,
            },
            "published_rows": self.published_rows,
        }

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per step and the sampling summary repeated on each row."""
        summary = (self.target_rows, self.limited_by, self.published_rows)
        return create_local_df(
            spark,
            [
                (step_no, step, row_count, *summary)
                for step_no, (step, row_count) in enumerate(self.rows_by_step.items())
            ],
            "step_no int, step string, row_count bigint, target_rows bigint, limited_by string, published_rows bigint",
        )


class NoCleanRows(NoRows):
    """Raised when cleaning filters out every row. `report` shows which steps dropped them."""

    def __init__(self, export_path: str, report: PreprocessReport) -> None:
        super().__init__(
            f"no row of {export_path} is clean; the feature table is unchanged"
        )
        self.report = report


def preprocess(
    warehouse: Warehouse,
    export_path: str,
    budget: ResourceBudget = ResourceBudget(),
    *,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    report_path: str = REPORT_PATH,
) -> PreprocessReport:
    """Stage and clean the export, then overwrite the feature table, sampling if needed to fit `budget`.

    Deduplication, sampling and product ID assignment are deterministic for the same input values, so a rerun
    publishes the same table. Report metrics are collected during the writes, and the report is written last.
    """
    spark = warehouse.spark
    cleaning_observation = Observation()
    write_observation = Observation()
    staged = stage_export(spark, export_path, warehouse.path("staged_export"), strict)
    validated_df = cleaning.with_first_failed_step(cleaning.max_per_code(staged.rows))
    clean_df = materialize(
        validated_df.observe(
            cleaning_observation, cleaning.count_passing_rows()
        ).filter("fatal_step IS NULL")
    )
    pass_counts = get_observed_metrics(cleaning_observation).get("passed") or [0] * (
        len(cleaning.FUNNEL_STEPS) - 1
    )
    rows_by_step = dict(zip(cleaning.FUNNEL_STEPS, [staged.record_count, *pass_counts]))
    total_rows = pass_counts[-1]
    sample_size = sampling.sample_sizes(
        create_local_df(spark, [(total_rows,)], "total_rows bigint"), [budget]
    ).first()

    published_rows = 0
    if total_rows:
        sample_df = with_product_ids(
            clean_df.filter(
                sampling.in_exact_sample(
                    clean_df, sample_size.target_rows, total_rows, seed
                )
            )
        )
        warehouse.table("product_features").replace(
            sample_df.observe(write_observation, count("*").alias("rows"))
        )
        published_rows = write_observation.get["rows"]

    report = PreprocessReport(
        rows_by_step,
        total_rows,
        sample_size.target_rows,
        sample_size.limited_by,
        published_rows,
    )
    files.write_json(spark, warehouse.path(report_path), report.as_document())
    if not published_rows:
        raise NoCleanRows(export_path, report)
    return report

"""Tests that results are unchanged when executors lose their cached blocks and shuffle output mid-job."""

import numpy as np
import pytest

from nutriq.operators import features, kmeans, training
from nutriq.operators.ordering import number_rows
from tests.odd_tables import generate_edge_case_tables
from tests.support import as_at_scale, assert_same_rows, make_dataframe


def simulate_executor_loss(spark):
    """Evict all cached blocks and unregister all shuffle output. Return the number of cached bytes evicted."""
    sc = spark.sparkContext._jsc.sc()
    block_manager = sc.env().blockManager()
    memory_manager = sc.env().memoryManager()
    bytes_before = memory_manager.storageMemoryUsed()
    sc.env().mapOutputTracker().removeOutputsOnExecutor(block_manager.executorId())
    for rdd_id in sc.getPersistentRDDs().keys().mkString(" ").split():
        block_manager.removeRdd(int(rdd_id))
    return bytes_before - memory_manager.storageMemoryUsed()


def test_fit_recovers_from_executor_loss_before_every_pass(spark, monkeypatch):
    points = features.points(
        make_dataframe(
            spark, "product_features", generate_edge_case_tables()["product_features"]
        )
    )
    baseline = training.fit_from_first_points(points, 4)
    original_pass = kmeans._one_pass
    evicted_bytes = []

    def run_pass_after_executor_loss(*args):
        evicted_bytes.append(simulate_executor_loss(spark))
        return original_pass(*args)

    monkeypatch.setattr(kmeans, "_one_pass", run_pass_after_executor_loss)
    recovered = training.fit_from_first_points(points, 4)
    assert len(evicted_bytes) > 2 and min(evicted_bytes[1:]) > 0
    assert np.array(recovered.model.centres) == pytest.approx(
        np.array(baseline.model.centres)
    )
    assert recovered.quality.sizes == baseline.quality.sizes


def test_row_numbers_are_stable_after_executor_loss_between_counting_and_numbering(
    spark,
):
    with as_at_scale(spark):
        numbered_df = number_rows(
            spark.range(20_000).repartition(5), ["id"], "number", start=0
        )
        simulate_executor_loss(spark)
        assert_same_rows(numbered_df.collect(), enumerate(range(20_000)))

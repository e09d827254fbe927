"""Tests that results survive the loss of all shuffle output between steps and that scratch tables are cleaned up."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest

from nutriq.llm import queries
from nutriq.llm.scratch import scratch
from nutriq.sources import files
from tests.llm.corpus import sort_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "report", [queries.source_mix, queries.token_file_index, queries.packed_pieces]
)
def test_order_sensitive_reports_survive_executor_loss_after_each_write(
    spark, data_dir, report
):
    small_dir = os.path.join(os.path.dirname(data_dir), "sf0.001")
    original_overwrite = files.overwrite
    expected = sort_rows(report(spark, small_dir).collect())

    def overwrite_with_executor_loss(*args):
        written_df = original_overwrite(*args)
        simulate_executor_loss(spark)
        return written_df

    with patch.object(files, "overwrite", overwrite_with_executor_loss):
        result = report(spark, small_dir)
    for _ in range(2):
        assert sort_rows(result.collect()) == expected
        simulate_executor_loss(spark)


def test_scratch_tables_are_removed_even_after_a_failure(spark):
    with pytest.raises(OSError), scratch(spark) as materialize:
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
        raise OSError
    assert not scratch_file.parent.exists()

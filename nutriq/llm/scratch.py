"""Intermediate tables on shared storage that survive executor loss and are cleaned up as early as possible."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from nutriq.runtime import get_shared_folder, create_work_folder
from nutriq.sources import files

Store = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # Without this, shuffle files stay on executor disks until their query plan is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is held twice off-heap and once in Python, and is processed in smaller chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _write(rows: DataFrame, path: str) -> DataFrame:
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for key, value in _WRITE_CONF.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        return files.overwrite(rows, path)


def lasting(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table that is retained until the application ends, and return that table."""
    return _write(rows, f"{create_work_folder(rows.sparkSession)}/rows")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames like `lasting`. Its tables are deleted when the context exits."""
    with files.scratch_folder(spark, get_shared_folder(spark)) as temp_dir:
        table_ids = count()
        yield lambda rows: _write(rows, f"{temp_dir}/{next(table_ids)}")

"""What a query returns when the job behind it has nothing to work on."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from nutriq.errors import NoModel, NoRows
from nutriq.runtime import create_local_df

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def empty_on_missing_input(schema: str) -> Callable[[Query], Query]:
    """Where a job refuses to run for want of a model or of rows, its query logs that and has no rows."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except (NoModel, NoRows) as refusal:
                log.error("%s: %s", query.__name__, refusal)
                return create_local_df(spark, [], schema)

        return guarded

    return decorate

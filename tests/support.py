"""Test helpers for building small tables and comparing results."""

import json
import math
from collections import defaultdict
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nutriq.operators import skew
from nutriq.schema import FEATURES, HEADER, TABLES

NAN, INF = math.nan, math.inf

_FEATURE_ALIASES = dict(
    zip(("energy", "fat", "saturated", "carbs", "sugars", "proteins", "salt"), FEATURES)
)


def product(code, **changes):
    """Build a product row with valid defaults. `changes` overrides features by alias or adds columns by name."""
    row = {"code": code, **dict(zip(FEATURES, (200.0, 10.0, 2.0, 30.0, 5.0, 8.0, 1.0)))}
    return row | {
        _FEATURE_ALIASES.get(name, name): value for name, value in changes.items()
    }


def make_clustered_products(size=8):
    """Build feature rows with codes `a0`, `a1`, ..., `b0`, ...; each letter is a compact, well-separated cluster."""
    clusters = {
        "a": {"energy": 40.0, "carbs": 8.0, "salt": 0.0},
        "b": {"fat": 40.0, "saturated": 20.0},
        "c": {"sugars": 25.0, "proteins": 35.0},
    }
    rows = [
        product(f"{name}{i}", **values)
        for name, values in clusters.items()
        for i in range(size)
    ]
    return add_row_numbers(
        "product_id",
        [
            row | {"fat_100g": row["fat_100g"] + i % size / 50}
            for i, row in enumerate(rows)
        ],
    )


def make_export_line(
    code,
    energy=200,
    fat=10,
    saturated=2,
    carbs=30,
    sugars=5,
    proteins=8,
    salt=1,
    name="oat bar",
):
    """Build a tab-separated export line in the standard column order."""
    nutrition = (energy, fat, saturated, carbs, sugars, 3, proteins, salt)
    return "\t".join(
        map(str, (code, name, "brand", "snacks", 1700000000, "oats", *nutrition))
    )


def add_row_numbers(column, rows, start=1):
    return [{column: row_number} | row for row_number, row in enumerate(rows, start)]


def make_arrow_table(table_or_schema, rows):
    """Build an Arrow table from dicts, given a declared table name or a DDL schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(
            StructType.fromDDL(TABLES.get(table_or_schema, table_or_schema))
        ),
    )


def make_dataframe(spark, table_or_schema, rows):
    return spark.createDataFrame(
        make_arrow_table(table_or_schema, rows),
        TABLES.get(table_or_schema, table_or_schema),
    )


def write_parquet(path, table_or_schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_or_schema, rows), path)


def write_export(path, *lines, header=HEADER):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return str(path)


def write_input_tables(folder, **tables):
    """Write each table to the warehouse directory as an input Parquet file."""
    for name, rows in tables.items():
        write_parquet(f"{folder}/{name}.parquet", name, rows)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def as_at_scale(spark):
    """Force large-scale code paths on small inputs: salt hot keys, disable auto-broadcast and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), patch.multiple(
        skew, HOT_KEY_MIN_ROWS=2, PROBE_FRACTION=1.0
    ):
        yield


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException so that `except Exception` cleanup does not run."""


@contextmanager
def interrupted(owner, name, calls_before=0, error=SimulatedCrash):
    """Patch `owner.name` to raise `error` after `calls_before` calls, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) == calls_before:
            raise error
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure), pytest.raises(error):
        yield


def column(df, name):
    """Collect a DataFrame column as a sorted list."""
    return sorted(row[0] for row in df.select(name).collect())


def parse_strict_json(text):
    """Parse a JSON string, returning None if it is malformed or contains a NaN or Infinity literal."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def run_sql(statement, data_dir):
    """Run a statement in DuckDB over the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and treating NaNs as equal."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark, local_property):
    """Record the plan of every DataFrame written, collected or counted, keyed by the thread's `local_property`."""
    plans = defaultdict(list)
    dataframe_class = type(spark.range(0))

    def wrap_action(action):
        def record_plan(df):
            plans[spark.sparkContext.getLocalProperty(local_property)].append(
                get_physical_plan(df)
            )
            return action(df)

        return record_plan

    actions = {
        name: wrap_action(getattr(dataframe_class, name))
        for name in ("collect", "count", "isEmpty", "toArrow")
    }
    with patch.multiple(
        dataframe_class,
        write=property(wrap_action(dataframe_class.write.fget)),
        **actions,
    ):
        yield plans

"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def compute_once(*columns: Column | str) -> Column:
    """Select `columns` so that downstream operators reuse their values instead of re-evaluating them.

    Predicate pushdown inlines projected expressions into a filter, once per reference. Spark does not push filters
    on a generator's output below the generator, so a single-row generator acts as an optimization barrier.
    """
    return inline(array(struct(*columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it, even in loops."""
    return transform(array(value), lambda x: body(x))[0]

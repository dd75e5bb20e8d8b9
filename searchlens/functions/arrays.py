"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often ``func`` references it.

    Spark does no subexpression elimination inside filters and lambdas, so expensive expressions must be bound this way.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(
    values: Column,
    combine: Callable[[Column, Column], Column] = lambda left, right: left + right,
) -> Column:
    """Return the running sums or maxima of a non-empty array of non-negative numbers. Each pass doubles the stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step.cast("int"))
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(items)))), items, scan_step
        )

    return evaluate_once(values, scan)

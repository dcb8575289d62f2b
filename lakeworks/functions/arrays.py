"""Helpers for array expressions.

Spark 4.1 cannot plan a Python UDF whose argument contains a lambda that references an enclosing lambda's variable.
Expressions used as model inputs therefore align arrays with ``zip_with`` and ``shift_right`` instead of indexing them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Select ``value`` so that later filters and projections reuse it instead of inlining its expression."""
    return F.explode(F.array(value))


def shift_right(values: Column, offset: Column | int, fill_value: Column) -> Column:
    """Shift the array right by ``offset``, left-padding with ``fill_value`` and preserving its length."""
    return F.slice(
        F.concat(F.array_repeat(fill_value, offset), values), 1, F.size(values)
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in log2(n) passes, doubling the stride each pass."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.zip_with(
            sums,
            shift_right(sums, stride, F.lit(0)),
            lambda current, shifted: current + shifted,
        )

    def scan(items: Column) -> Column:
        last_pass = F.floor(F.log2(F.greatest(F.size(items) - 1, F.lit(1))))
        strides = F.transform(
            F.sequence(F.lit(0), last_pass), lambda n: F.pow(2, n).cast("int")
        )
        return F.aggregate(strides, items, add_shifted)

    return let(values, scan)


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum an array's elements, accumulating as ``data_type``."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)

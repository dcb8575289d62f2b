"""Sums that support retracting previously added amounts.

Subtracting doubles leaves rounding error, and a single NaN would corrupt the total permanently. An *accumulator*
therefore stores a sum as several columns that can be added and subtracted exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")
EXACT_DECIMAL_TYPE = "decimal(38,10)"
EXACT_AMOUNT_LIMIT = 1e16
ACCUMULATOR_FIELDS = ("values", "exact", "large", "above", "below")


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < INFINITY


def accumulator_columns(name: str) -> list[str]:
    """Return the column names of the accumulator ``name``."""
    return [f"{name}_{field}" for field in ACCUMULATOR_FIELDS]


def to_accumulator(name: str, amount: Column) -> list[Column]:
    """Convert an amount to the columns of accumulator ``name``. NaN counts as both infinities, which sum to NaN."""
    in_exact_range = F.abs(amount) < EXACT_AMOUNT_LIMIT
    exprs = (
        amount.isNotNull().cast("long"),
        F.when(in_exact_range, amount).otherwise(0.0).cast(EXACT_DECIMAL_TYPE),
        F.when(~in_exact_range & is_finite(amount), amount).otherwise(0.0),
        F.when(amount >= INFINITY, 1).otherwise(0).cast("long"),
        F.when(F.isnan(amount) | (amount == -INFINITY), 1).otherwise(0).cast("long"),
    )
    return [
        expr.alias(column) for expr, column in zip(exprs, accumulator_columns(name))
    ]


def accumulator_total(name: str) -> Column:
    """Return the accumulator's sum as a double, or null if it is empty."""
    count, exact_sum, large_sum, pos_inf_count, neg_inf_count = map(
        F.col, accumulator_columns(name)
    )
    inf_sum = F.when(pos_inf_count > 0, INFINITY).otherwise(0.0) - F.when(
        neg_inf_count > 0, INFINITY
    ).otherwise(0.0)
    return F.when(count > 0, exact_sum.cast("double") + large_sum + inf_sum)

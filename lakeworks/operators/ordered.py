"""Running totals and as-of joins that avoid processing a key's entire history in one task.

Rows are range-partitioned into *slices*, contiguous ranges of the sort order. A window function runs within each
slice, and the aggregate of the preceding slices is joined in from a table with one row per key and slice.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.sources.workspace import materialize

SLICE_COLUMN = "order_slice"


def assign_range_slices(df: DataFrame, *order: int | Column | str) -> DataFrame:
    """Range-partition by ``order`` into numbered slices of similar size, even if the values are skewed.

    A leading integer sets the slice count. Boundaries come from a random sample, so the result is materialized
    to keep them consistent across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def _running_aggregate(
    sliced_df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(aggregate(value).alias("subtotal"))
        .select(
            *keys,
            SLICE_COLUMN,
            aggregate(F.col("subtotal")).over(prefix_window).alias("carried")
        )
        .filter(F.col("carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.join(prefix_df, [*keys, SLICE_COLUMN], "left").select(
        *sliced_df.columns,
        merge(F.col("carried"), aggregate(value).over(running_window)).alias(name)
    )


def running_sum(
    sliced_df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a column ``name`` with the cumulative sum of ``value`` per key, including the current row.

    Within a key, slice numbers must be non-decreasing in ``order``. Keys and values must not be null.
    """
    return _running_aggregate(
        sliced_df,
        name,
        value,
        keys,
        order,
        F.sum,
        lambda prefix_sum, local_sum: F.coalesce(prefix_sum, F.lit(0)) + local_sum,
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_order: Sequence[str],
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same key. Unmatched rows get nulls.

    ``right_order`` is the right side's time column followed by tie-breakers. In that order, a backward join selects
    the last row at or before ``left_time``, and a forward join selects the first row at or after it.
    """
    sort, aggregate, merge = {
        "backward": (F.asc, F.max, F.greatest),
        "forward": (F.desc, F.min, F.least),
    }[direction]
    right_columns = [
        *right_order,
        *(name for name in right.columns if name not in (*keys, *right_order)),
    ]
    right_events = right.dropna(subset=[*keys, right_order[0]]).select(
        *keys,
        F.col(right_order[0]).alias("at"),
        F.struct(*right_columns).alias("offer")
    )
    left_events = left.select(
        *keys, F.col(left_time).alias("at"), F.struct(*left.columns).alias("ask")
    )
    # Right rows sort before left rows at equal timestamps. The hash acts as a salt, so a hot timestamp can span slices.
    order = [sort("at"), F.col("ask").isNotNull()]
    timeline_df = assign_range_slices(
        right_events.unionByName(left_events, allowMissingColumns=True),
        *keys,
        *order,
        F.hash("ask", "offer")
    )
    matched_df = _running_aggregate(
        timeline_df, "nearest", F.col("offer"), keys, order, aggregate, merge
    )
    result_df = matched_df.withColumn(
        "nearest", F.when(F.col("at").isNotNull(), F.col("nearest"))
    )
    return result_df.dropna(subset="ask").select("ask.*", "nearest.*")

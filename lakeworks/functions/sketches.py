"""Approximate aggregates backed by fixed-size sketches, which merge before the shuffle regardless of group size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 entries give a standard error of 0.8%, and exact counts below that many values.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values. Row order and duplicates do not affect the result."""
    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value_hash, DISTINCT_SKETCH_BITS))


def approx_quantile(value: Column, quantile: float | list[float]) -> Column:
    """Return a non-null input value close in rank to ``quantile``, or an array of them for a list of quantiles."""
    return F.percentile_approx(value, quantile, QUANTILE_ACCURACY)

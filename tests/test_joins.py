"""Test skew-safe joins and running totals against reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeworks.operators.joins import lookup_join, salted_join, tiled_skew_join
from lakeworks.operators.ordered import (
    SLICE_COLUMN,
    asof_join,
    running_sum,
    assign_range_slices,
)
from tests.support import assert_rows, collect_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_skew_join_matches_standard_join(spark, how):
    def create_keyed_df(value_col, keys):
        return spark.createDataFrame(
            [(key, n % 11) for n, key in enumerate(keys)],
            f"key string, {value_col} int",
        )

    parents_df = create_keyed_df(
        "p", ["hot", "hot", "hot", "warm", "only_a", "none", None]
    )
    first_df = create_keyed_df(
        "a", ["hot"] * 30 + ["warm"] * 5 + ["only_a"] * 40 + ["stray", None, None, None]
    )
    second_df = create_keyed_df("b", ["hot"] * 9 + ["warm"] * 3 + [None])
    joined_df = tiled_skew_join(
        [parents_df, first_df, second_df], "key", how, tile_rows=4
    )
    assert_rows(
        joined_df,
        collect_rows(parents_df.join(first_df, "key", how).join(second_df, "key", how)),
    )


def test_tiled_skew_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(200).select(F.lit("hot").alias("key"), F.col("id").alias(name))
        for name in "ab"
    )
    partition_counts = (
        tiled_skew_join([left_df, right_df], "key", tile_rows=20)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 40_000
    assert max(row["count"] for row in partition_counts) < 10_000


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_preserves_rows_and_distributes_hot_key(
    spark, many_slices, hot_key
):
    fact_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(hot_key))
    )
    dim_df = spark.range(2000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_rows = collect_rows(
        salted_join(fact_df, dim_df, ["key"], "left", per_task=50).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert max(Counter(row.pop("task") for row in joined_rows).values()) < 750
    assert_rows(joined_rows, collect_rows(fact_df.join(dim_df, "key", "left")))


@pytest.mark.parametrize(("limit", "shuffles"), [("100000", False), ("5000", True)])
def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, settings, capsys, limit, shuffles
):
    settings("spark.lakeworks.broadcastBytes", limit)
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    lookup_join(spark.range(10**9), lookup_df, ["id"]).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == shuffles


def test_range_slices_split_hot_key_and_running_sum_spans_slices(spark, many_slices):
    df = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id") % 50).alias("key")
    )
    sliced_df = assign_range_slices(df, "key", "id")
    assert sliced_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] < 750
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(
        running_sum(sliced_df, "total", F.col("id"), ["key"], ["id"]).drop(
            SLICE_COLUMN
        ),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_matches_brute_force(spark, many_slices, direction):
    rng = random.Random(1)
    left_rows, right_rows = (
        [
            (rng.choice(["a", "a", "a", "b", None]), rng.choice([*range(8), None]), n)
            for n in range(count)
        ]
        for count in (150, 25)
    )

    def find_asof_match(key, time):
        candidates = [
            (t, n) for k, t, n in right_rows if None not in (key, time, t) and k == key
        ]
        if direction == "backward":
            return max(
                (candidate for candidate in candidates if candidate[0] <= time),
                default=(None, None),
            )
        return min(
            (candidate for candidate in candidates if candidate[0] >= time),
            default=(None, None),
        )

    left_df = spark.createDataFrame(left_rows, "key string, asked int, ask_no int")
    right_df = spark.createDataFrame(
        right_rows, "key string, offered int, offer_no int"
    )
    joined_df = asof_join(
        left_df, right_df, ["key"], "asked", ["offered", "offer_no"], direction
    )
    assert_rows(
        joined_df,
        [(key, time, n, *find_asof_match(key, time)) for key, time, n in left_rows],
    )

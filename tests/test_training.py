"""Tests for tokenization, training examples, batching, loss and generation."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from lakeworks.operators import training_data
from lakeworks.plans import training
from tests import brute_force
from tests.support import assert_rows, collect_rows, scale_dir, read_table_rows


def test_explicit_splits_are_preserved_and_duplicates_get_same_split(spark):
    texts_df = spark.range(1000).select(
        (F.col("id") % 500).cast("string").alias("text")
    )
    assignments = collect_rows(training_data.assign_splits(texts_df).distinct())
    assert (
        len(assignments) == 500
        and 25 < sum(row["split"] == "validation" for row in assignments) < 75
    )
    explicit_df = training_data.assign_splits(
        training_data.union_splits({"train": texts_df, "test": texts_df.limit(3)})
    )
    assert_rows(explicit_df.groupBy("split").count(), [("train", 1000), ("test", 3)])


def test_batches_are_full_contiguous_and_reshuffled_each_epoch(spark):
    data_dir = scale_dir("sf0.1")
    rows = [
        row
        for row in read_table_rows(data_dir, "text_files")
        if row["text"] is not None
    ]
    train_ids = sorted(
        row["doc_id"] for row in rows if brute_force.assign_split(row) == "train"
    )
    assignments = collect_rows(training.assign_training_batches(spark, data_dir))
    assert sorted((row["epoch"], row["doc_id"]) for row in assignments) == [
        (epoch, doc_id) for epoch in range(3) for doc_id in train_ids
    ]

    slots_by_epoch_shard = defaultdict(list)
    batches = defaultdict(set)
    for row in assignments:
        slots_by_epoch_shard[row["epoch"], row["shard"]].append(
            (row["batch_no"], row["slot"])
        )
        batches[row["epoch"], row["shard"], row["batch_no"]].add(row["doc_id"])
    assert len(slots_by_epoch_shard) == 24
    for slots in slots_by_epoch_shard.values():
        assert (
            sorted(slots) == [divmod(n, 4) for n in range(len(slots))]
            and len(slots) <= len(train_ids) / 4
        )
    full_batches = [frozenset(batch) for batch in batches.values() if len(batch) == 4]
    sequential_batches = {
        frozenset(train_ids[n : n + 4]) for n in range(len(train_ids))
    }
    assert len(set(full_batches) - sequential_batches) > 0.95 * len(full_batches)


def test_batch_assignment_depends_on_seed_not_partitioning_or_row_order(
    spark, settings
):
    examples_df = spark.range(300).toDF("doc_id")
    assignments = collect_rows(training_data.assign_batches(examples_df, seed=5))
    settings("spark.sql.shuffle.partitions", "3")
    assert_rows(
        training_data.assign_batches(examples_df.orderBy(F.rand()), seed=5), assignments
    )
    with pytest.raises(AssertionError):
        assert_rows(training_data.assign_batches(examples_df, seed=6), assignments)

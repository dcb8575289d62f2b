"""Tests for column functions using hand-computed expected results."""

import time
from itertools import accumulate

import pytest
import regex
from pyspark.sql import functions as F

from lakeworks.functions import annotations, text, tokens, vectors
from lakeworks.functions.amounts import (
    accumulator_columns,
    to_accumulator,
    accumulator_total,
)
from lakeworks.functions.arrays import prefix_sums
from lakeworks.functions.sketches import approx_distinct
from lakeworks.models.patterns import candidate_phrases, pattern_entities
from tests.support import assert_rows

NAN = float("nan")


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_assert_rows_detects_mismatches():
    assert_rows(
        [{"a": 1, "b": [0.5]}, {"a": None, "b": None}], [(None, None), (1, [0.5])]
    )
    for mismatched_rows in (
        [],
        [(1, [0.6])],
        [(1, None)],
        [(1, [0.5])] * 2,
        [{"a": 1, "c": [0.5]}],
    ):
        with pytest.raises(AssertionError):
            assert_rows([{"a": 1, "b": [0.5]}], mismatched_rows)


def test_white_space_matches_unicode_property():
    assert sorted(text.WHITE_SPACE) == regex.findall(
        r"\p{White_Space}", "".join(map(chr, range(0x3100)))
    )


def test_prefix_sums_for_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(20)]
    result = spark.createDataFrame(
        [(a,) for a in [*arrays, None]], "a array<int>"
    ).select(prefix_sums(F.col("a")))
    assert [row[0] for row in result.collect()] == [
        *(list(accumulate(a)) for a in arrays),
        None,
    ]


@pytest.mark.parametrize(("length", "slices"), [(0, 0), (1024, 1), (1025, 2)])
def test_split_fixed_length_counts_code_points(spark, length, slices):
    assert (
        len(evaluate_column(spark, text.split_fixed_length(F.lit("🙂" * length))))
        == slices
    )


@pytest.mark.parametrize(
    ("function", "unit", "found"),
    [
        (pattern_entities, "x7", 300_000),
        (candidate_phrases, "word ", 1),
        (text.located_sentences, "é🙂. ", 300_000),
    ],
)
def test_long_texts_avoid_quadratic_time_and_deep_recursion(
    spark, function, unit, found
):
    long_text = spark.range(1).select(
        F.repeat(F.lit(unit), 300_000 + F.col("id").cast("int")).alias("text")
    )
    start_time = time.monotonic()
    assert long_text.select(F.size(function(F.col("text")))).first()[0] == found
    assert time.monotonic() - start_time < 30


def test_entities_by_label_preserves_text_order_and_duplicates(spark):
    mentions = [(9, "x", "ORG"), (4, "y", "PERSON"), (0, "z", "ORG"), (0, "x", "ORG")]
    df = spark.createDataFrame(
        [(mentions,)], "m array<struct<start_pos:int, text:string, label:string>>"
    )
    grouped = df.select(annotations.entities_by_label(F.col("m"))).first()[0]
    assert grouped == {"ORG": ["z", "x", "x"], "PERSON": ["y"]}


def test_squared_l2_distance_and_cosine_similarity(spark):
    pairs = [
        ([3.0, 4.0], [0.0, 0.0]),
        ([1.0, 0.0], [2.0, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([NAN, 0.0], [1.0, 0.0]),
    ]
    a, b = F.col("a"), F.col("b")
    df = spark.createDataFrame(pairs, "a array<float>, b array<float>")
    metrics = df.select(
        vectors.squared_l2_distance(a, b), vectors.cosine_similarity(a, b)
    )
    assert_rows(metrics, [(25.0, 0.0), (1.0, 1.0), (2.0, 0.0), (NAN, 0.0)])


@pytest.mark.parametrize(
    ("ids", "side", "padded", "mask", "labels_by_id", "labels_by_mask"),
    [
        (
            [1, 7, 2],
            "left",
            [2, 2, 1, 7, 2],
            [0, 0, 1, 1, 1],
            [-100, -100, 1, 7, -100],
            [-100, -100, 1, 7, 2],
        ),
        (
            [1, 7, 8],
            "right",
            [1, 7, 8, 2, 2],
            [1, 1, 1, 0, 0],
            [1, 7, 8, -100, -100],
            [1, 7, 8, -100, -100],
        ),
        (
            [1, 3, 4, 5, 6, 7],
            "left",
            [1, 3, 4, 5, 6],
            [1] * 5,
            [1, 3, 4, 5, 6],
            [1, 3, 4, 5, 6],
        ),
    ],
)
def test_padding_mask_and_labels(
    spark, ids, side, padded, mask, labels_by_id, labels_by_mask
):
    input_ids = tokens.pad_truncate(F.lit(ids), 2, 5, side)
    attention_mask = tokens.attention_mask(F.lit(ids), 5, side)
    actual = F.array(
        input_ids,
        attention_mask,
        tokens.causal_labels(input_ids, 2),
        tokens.causal_labels(input_ids, 2, attention_mask),
    )
    assert evaluate_column(spark, actual) == [
        padded,
        mask,
        labels_by_id,
        labels_by_mask,
    ]


@pytest.mark.parametrize(
    "passing", [NAN, float("inf"), float("-inf"), 1e300, 1e15, None]
)
def test_retracted_amount_does_not_affect_accumulator_total(spark, passing):
    deltas = spark.createDataFrame(
        [(passing, 1), (0.1, 1), (passing, -1)], "amount double, sign int"
    )
    accumulators = deltas.select("sign", *to_accumulator("x", F.col("amount")))
    sums = accumulators.agg(
        *(
            F.sum(F.col(name) * F.col("sign")).alias(name)
            for name in accumulator_columns("x")
        )
    )
    assert sums.select(accumulator_total("x")).first()[0] == 0.1


def test_approx_distinct_is_accurate_and_ignores_duplicates_and_order(spark):
    values = spark.range(200_000, numPartitions=1)
    estimates = {
        df.agg(approx_distinct(F.col("id"))).first()[0]
        for df in (values, values.union(values).repartition(7))
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(200_000, rel=0.05)

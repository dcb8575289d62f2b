"""Tests for per-source targets and weighted sampling."""

from pyspark.sql import functions as F

from lakeworks.llm.mixing import (
    cyclic_weights,
    mix_sources,
    prose_ratio,
    explode_copies,
)
from tests.llm.corpus import create_documents_df, build_edge_case_rows
from tests.support import assert_rows, collect_rows

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def summarize_by_source(mix_df):
    sampled_size = F.sum(F.col("copies") * F.col("size"))
    return mix_df.groupBy("source", "source_size", "target").agg(
        sampled_size, F.min("copies"), F.max("copies")
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "", source)
            for source in (None, "\U0001f600", "\uffff", "b", "B", "b", "")
        ],
        SOURCE_DOC_SCHEMA,
    )
    expected = [
        ("", 5),
        ("B", 2),
        ("b", 1),
        ("\uffff", 5),
        ("\U0001f600", 2),
        (None, 1),
    ]
    assert_rows(cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_mix_redistributes_budget_from_capped_sources_and_is_deterministic(
    spark, many_slices
):
    counts = {"a": 10, "b": 90, "c": 100, "d": 200, "unweighted": 20}
    rows = [
        (doc_id, "two words", source)
        for source, count in counts.items()
        for doc_id in range(count)
    ]
    docs_df = create_documents_df(spark, rows, SOURCE_DOC_SCHEMA)
    weights_df = weights(spark, a=10, b=4, c=2, d=1)
    mix_df = mix_sources(docs_df, weights_df, budget_share=1.0, max_epochs=2)
    expected = [
        ("a", 20, 40.0, 40, 2, 2),
        ("b", 180, 360.0, 360, 2, 2),
        ("unweighted", 40, 0.0, 0, 0, 0),
    ]
    assert_rows(
        summarize_by_source(mix_df),
        [*expected, ("c", 200, 880 / 3, 294, 1, 2), ("d", 400, 440 / 3, 146, 0, 1)],
    )
    rerun_df = mix_sources(
        docs_df.repartition(5), weights_df, budget_share=1.0, max_epochs=2
    )
    assert_rows(
        rerun_df.select("doc_id", "source", "copies"),
        collect_rows(mix_df.select("doc_id", "source", "copies")),
    )
    assert_rows(explode_copies(mix_df).groupBy("epoch").count(), [(0, 273), (1, 147)])


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = F.lit([3.0, 1.0, 0.0, None])[F.col("doc_id") % 4]
    mix_df = mix_sources(
        docs_df, weights(spark, a=1), budget_share=0.05, quality=quality, size=F.lit(1)
    )
    counts = dict(mix_df.groupBy(F.col("doc_id") % 4).sum("copies").collect())
    assert (
        sum(counts.values()) == 2000
        and 2.4 < counts[0] / counts[1] < 3.4
        and counts[2] == counts[3] == 0
    )


def test_mix_handles_edge_cases_without_broadcasts(spark, no_broadcasts):
    docs_df = create_documents_df(
        spark,
        [(*row, None if row[1] else "blank") for row in build_edge_case_rows()],
        SOURCE_DOC_SCHEMA,
    )
    mix_rows = collect_rows(
        mix_sources(
            docs_df,
            cyclic_weights(docs_df, (5, 2)),
            3.0,
            2,
            quality=prose_ratio("text"),
        )
    )
    expected = [
        (doc_id, len((text or "").encode().split()), 2 if text else 0, "extra")
        for doc_id, text in build_edge_case_rows()
    ]
    assert_rows(
        [(row["doc_id"], row["size"], row["copies"], row["draw"]) for row in mix_rows],
        expected,
    )


def test_prose_ratio(spark):
    expected_ratios = {
        "Plain words, here.": 1.0,
        "buy$$$ now NOW!! |": 0.25,
        "la la la la": 0.25,
        None: 0.0,
    }
    docs_df = create_documents_df(spark, [(1, text) for text in expected_ratios])
    assert_rows(
        docs_df.select("text", prose_ratio("text")), list(expected_ratios.items())
    )

"""Tests for the three deduplication operators against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakeworks.llm import jaccard_join, relations, repeated_bytes
from lakeworks.llm.components import connected_components
from lakeworks.llm.count_min import find_candidate_duplicates
from lakeworks.llm.jaccard_join import (
    count_near_duplicates,
    drop_near_duplicates,
    group_near_duplicates,
)
from lakeworks.llm.repeated_bytes import remove_repeated_bytes
from lakeworks.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    apply_random_edits,
)
from tests.support import assert_rows, collect_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width + 1, 1))
    } - {()}


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def expected_groups(rows, threshold, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    group_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), group_id, len(group))
        for row, shingle_set, group_id, group in zip(
            rows, shingle_sets, group_ids, groups
        )
    ]


def assert_groups(spark, rows, threshold=0.8, width=5):
    grouped_df = group_near_duplicates(
        create_documents_df(spark, rows), threshold, width
    ).filter("key = 'extra'")
    actual_df = grouped_df.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )
    assert_rows(actual_df, expected_groups(rows, threshold, width))


def assert_bytes_removed(spark, rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + window,
                    )
                )
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        expected.append(
            (
                doc_id,
                spans,
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
            )
        )
    cleaned_df = remove_repeated_bytes(create_documents_df(spark, rows), window).filter(
        "key = 'extra'"
    )
    assert_rows(cleaned_df.select("doc_id", "removed_spans", "kept_bytes"), expected)


def assert_passages_removed(spark, rows, width):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for pos in range(len(words) - width + 1):
            min_doc_ids.setdefault(words[pos : pos + width], doc_id)
    expected = []
    for doc_id, words in tokenized:
        starts = range(len(words) - width + 1) if doc_id is not None else []
        removed = {
            pos + offset
            for pos in starts
            if min_doc_ids[words[pos : pos + width]] < doc_id
            for offset in range(width)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for pos, word in enumerate(words) if pos not in removed],
            )
        )
    cleaned_rows = collect_rows(
        remove_repeated_passages(create_documents_df(spark, rows), width).filter(
            "key = 'extra'"
        )
    )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            row["kept_text"].encode().split(),
        )
        for row in cleaned_rows
    ]
    assert_rows(actual, expected)


@pytest.fixture
def eager_scouts(monkeypatch):
    """Raise the sampling fraction so that hot keys are detected in a small corpus."""
    for module in (relations, jaccard_join, repeated_bytes):
        monkeypatch.setattr(module, "SCOUTING_FRACTION", 0.4)


def test_connected_components_on_long_shuffled_chain(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (500, 501), (7, 7)], "first int, second int"
    )
    assert_rows(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 200)), (501, 500)],
    )


def test_grouping_handles_edge_cases_without_broadcasts(spark, no_broadcasts):
    assert_groups(spark, build_edge_case_rows())


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 20).split()
    rows = list(
        enumerate(map(" ".join, [words[:10], words[:9], words[10:19], words[10:18]]), 1)
    )
    grouped_df = group_near_duplicates(
        create_documents_df(spark, rows), threshold=0.9, shingle_words=1
    )
    assert_rows(
        grouped_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_tiling_skewed_groups_preserves_components(spark, monkeypatch, eager_scouts):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 16)
    base_text = generate_text(0, 120)
    edit_chain = [generate_text(1, 200)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    texts = [
        apply_random_edits(base_text, 1 + seed % 4, seed) for seed in range(150)
    ] + edit_chain
    texts += [
        f"{base_text} {generate_text(seed, seed % 40)}" for seed in range(200, 260)
    ] + [base_text] * 20
    assert_groups(
        spark, list(enumerate(random.Random(0).sample(texts, len(texts)))), 0.9, 3
    )


def test_counts_near_duplicates_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 8)
    rows = build_edge_case_rows() + [
        (seed, apply_random_edits(generate_text(0, 100), 1 + seed % 3, seed % 25))
        for seed in range(80)
    ]
    shingle_sets = [shingles(text, 5) for _, text in rows]
    link_counts = [
        max(
            sum(meets_jaccard_threshold(left, right, 0.8) for right in shingle_sets)
            - 1,
            0,
        )
        for left in shingle_sets
    ]
    counts_df = count_near_duplicates(create_documents_df(spark, rows)).select(
        "doc_id", "n_links"
    )
    assert_rows(
        counts_df, [(doc_id, count) for (doc_id, _), count in zip(rows, link_counts)]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, build_edge_case_rows())
    )
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, 7, None, None, -8, 9)],
    )


def test_byte_deduplication_handles_edge_cases_without_broadcasts(spark, no_broadcasts):
    assert_bytes_removed(spark, build_edge_case_rows(), 200)


def test_repeated_span_must_reach_min_length_within_one_document(spark):
    text = generate_text(0, 200).replace("é", "e")
    texts = [
        f"1{text[:199]}2",
        f"3{text[:199]}4",
        f"5{text[300:500]}6",
        f"7{text[300:500]}8",
        "a" * 200,
        "b" * 201,
    ]
    texts += [
        text[600:750],
        text[750:900],
        text[600:900],
        "xyz" * 67 + "x",
        "uvw" * 67 + "uv",
    ]
    assert_bytes_removed(spark, list(enumerate(texts)), 200)


@pytest.mark.parametrize("window", [5, 24])
def test_finds_repeated_bytes_across_hot_key_tiles(
    spark, monkeypatch, eager_scouts, window
):
    monkeypatch.setattr(repeated_bytes, "TILE_BYTES", 1)
    monkeypatch.setattr(repeated_bytes, "BLOCK_WINDOWS", 32)
    monkeypatch.setattr(repeated_bytes, "SLAB_BYTES", 500)
    rng = random.Random(window)

    def generate_noise(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, 50)))

    rows = [
        (
            i,
            generate_noise("abcdefg")
            + generate_text(i % 2, 6)
            + generate_noise("ab")
            + generate_noise("abcdefg"),
        )
        for i in range(200)
    ]
    assert_bytes_removed(spark, rows, window)


def test_kept_text_omits_partial_utf8_characters(spark):
    cleaned_df = remove_repeated_bytes(
        create_documents_df(spark, [(1, "a 0123456789é!"), (2, "b_0123456789è?")]), 10
    )
    assert_rows(
        cleaned_df.select("kept_bytes", "kept_text"),
        [(b"a \xa9!", "a !"), (b"b_\xa8?", "b_?")],
    )


def test_count_min_sketch_finds_all_duplicates_with_few_false_positives(spark):
    df = spark.range(0, 200_000, numPartitions=4).withColumn(
        "value", F.col("id") % 190_000
    )
    is_duplicate = F.col("value") < 10_000
    true_positives, false_positives = (
        find_candidate_duplicates(df, "value")
        .agg(F.count_if(is_duplicate), F.count_if(~is_duplicate))
        .first()
    )
    assert true_positives == 20_000 and false_positives < 0.04 * 180_000


def test_passage_deduplication_handles_edge_cases_without_broadcasts(
    spark, no_broadcasts
):
    words = generate_text(0, 120).split()
    texts = [
        " ".join(words),
        " ".join(words[:49]),
        "\n".join(words[60:110]) + " end",
        "la " * 200,
        "la " * 60 + "di",
    ]
    assert_passages_removed(spark, [*build_edge_case_rows(), *enumerate(texts, 20)], 50)


def test_passage_deduplication_with_small_vocabulary(spark, many_slices):
    rng = random.Random(0)
    rows = [
        (rng.randrange(150), " ".join(rng.choices("abC", k=rng.randint(0, 40))))
        for _ in range(200)
    ]
    assert_passages_removed(spark, rows, 8)


def test_passage_deduplication_preserves_whitespace(spark):
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, [(1, "b c d"), (2, " a\tb  c\nd e\n\nf ")]), 3
    )
    assert_rows(cleaned_df.select("kept_text"), [("b c d",), (" a\te\n\nf ",)])


def test_task_retries_do_not_change_results(spark, monkeypatch, settings):
    def fail_first_attempt(func):
        def wrapper(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            return func(*args)

        return wrapper

    settings("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(
        jaccard_join,
        "_spanning_links",
        fail_first_attempt(jaccard_join._spanning_links),
    )
    monkeypatch.setattr(
        repeated_bytes, "_marks", fail_first_attempt(repeated_bytes._marks)
    )
    rows = [
        (seed, apply_random_edits(generate_text(seed % 3, 100), 1, seed))
        for seed in range(12)
    ]
    assert_groups(spark, rows)
    assert_bytes_removed(spark, rows, 200)

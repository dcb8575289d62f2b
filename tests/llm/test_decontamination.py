"""Tests for benchmark leak detection, checked against a dynamic-programming edit distance."""

import subprocess
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from lakeworks.llm.decontamination import find_benchmark_leaks
from lakeworks.llm.edit_index import find_best_match, build_edit_index
from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    apply_random_edits,
)
from tests.support import assert_rows


def min_edit_distance(item, text):
    column = list(range(len(item) + 1))
    min_distance = column[-1]
    for word in text:
        previous_column, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    previous_column[i] + (item_word != word),
                    previous_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_vector_edit_distance_matches_reference(item, text):
    assert find_best_match(item, text)[0] == min_edit_distance(item, text)


@pytest.mark.parametrize("size", [3, 10, 16, 45, 64, 200, 1000])
def test_recall_meets_target_at_max_edit_distance(size):
    items = [generate_text(seed, size) for seed in range(min(300, 60_000 // size))]
    leaks = (
        apply_random_edits(item, size // 5, seed) for seed, item in enumerate(items)
    )
    texts = [
        f"{generate_text(1000 + n, n % 7)} {leak} {generate_text(2000 + n, n % 5)}"
        for n, leak in enumerate(leaks)
    ]
    index = build_edit_index(
        [item.encode() for item in items], edit_share=0.2, recall=0.99
    )
    results = index.search([text.encode() for text in texts])
    assert sum(map(bool, results)) >= 0.97 * len(items)
    for i, matches in list(enumerate(results))[:20]:
        expected_distance = min_edit_distance(items[i].split(), texts[i].split())
        assert [(match.item, match.edits) for match in matches] in (
            [],
            [(i, expected_distance)],
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_finds_leaks_among_edge_case_rows(spark, block_bytes):
    first_item = generate_text(50, 20)
    second_item = generate_text(51, 40)
    words = first_item.split()
    items = [
        (1, first_item),
        (9, first_item),
        (2, second_item),
        (3, None),
        (4, "?!"),
        (None, generate_text(52, 30)),
    ]
    leak_cases = [
        (20, first_item.upper().replace(" ", ",\n"), [(0, 1, 20)]),
        (
            21,
            f"{generate_text(53, 30_000)} {' '.join(words[:5] + words[6:])} {second_item}",
            [(0, 2, 30_059), (1, 1, 30_019)],
        ),
        (22, generate_text(52, 30), [(0, None, 30)]),
        (23, " ".join(words[:15]), []),
        (24, " ".join(words[15:]), []),
    ]
    documents_df = create_documents_df(
        spark, build_edge_case_rows() + [row[:2] for row in leak_cases]
    )
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_benchmark_leaks(
        documents_df, benchmark_df, block_bytes=block_bytes
    )
    assert result_df.columns == [*documents_df.columns, "leaks"]
    assert_rows(
        result_df.select("doc_id", "leaks"),
        [(row[0], []) for row in build_edge_case_rows()]
        + [row[::2] for row in leak_cases],
    )


def test_pickled_index_works_without_lakeworks_installed():
    pickled_index = cloudpickle.dumps(build_edit_index([b"one two"], 0.2, 0.99))
    script = "import pickle, sys; sys.modules['lakeworks'] = None; index = pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", f"{script}; assert index.search([b'one two'])[0]"],
        input=pickled_index,
        check=True,
    )

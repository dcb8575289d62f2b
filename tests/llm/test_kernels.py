"""Tests for the NumPy and Python kernels against naive reference implementations."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeworks.llm.capture_index import merge_sorted_runs
from lakeworks.llm.partenum import PartEnum
from lakeworks.llm.run_length_index import RunLengthIndex
from lakeworks.llm.suffix_automaton import SuffixAutomaton
from lakeworks.llm.words import TokenizedTexts

no_deadline_settings = settings(deadline=None, max_examples=150)


@no_deadline_settings
@given(st.lists(st.text("ab\0é \n\x0b\x1c", max_size=40).map(str.encode), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(texts)
    expected = [word for text in texts for word in text.split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_words_are_hashed_without_truncation():
    words = [
        b"x" * 500 + b"y" + b"x" * suffix_length for suffix_length in range(20)
    ] + [b"x" * 501]
    assert len(set(TokenizedTexts(words).hashes().tolist())) == len(words)


@no_deadline_settings
@given(st.lists(st.text("ab\0", max_size=25).map(str.encode), min_size=1, max_size=4))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    index = RunLengthIndex(strings)
    max_lengths = np.maximum(*index.matching_statistics())
    suffixes = {
        start + offset: string[offset:]
        for start, string in zip(index.starts, strings)
        for offset in range(len(string))
    }
    for pos, suffix in suffixes.items():
        other_suffixes = [
            other for other_pos, other in suffixes.items() if other_pos != pos
        ]
        match_lengths = [
            size
            for size in range(len(suffix) + 1)
            if any(other.startswith(suffix[:size]) for other in other_suffixes)
        ]
        assert max_lengths[pos] == max(match_lengths, default=0)


def test_bwt_of_repetitive_text_has_few_runs_and_is_invertible():
    text = b"the same line again. " * 200
    index = RunLengthIndex([text])
    assert len(index.run_lengths) < 30
    bwt = np.repeat(index.run_symbols, index.run_lengths)
    next_row = np.argsort(bwt, kind="stable")
    row = int(np.argmin(bwt))
    decoded = []
    for _ in text:
        row = next_row[row]
        decoded.append(bwt[row] - 1)
    assert bytes(decoded) == text


@no_deadline_settings
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=25))
def test_suffix_automaton_finds_longest_match_and_all_occurrences(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for stop, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            size
            for size in range(1, stop + 1)
            if any(text[stop - size : stop] in seq for seq in sequences)
        ]
        assert length == max(match_lengths, default=0)
        for size in match_lengths:
            suffix = text[stop - size : stop]
            ends = [
                (i, end)
                for i, seq in enumerate(sequences)
                for end in range(len(seq) + 1)
                if seq[:end].endswith(suffix)
            ]
            assert sorted(automaton.suffix_ends(state, size)) == ends


@no_deadline_settings
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.9", "1"])
@pytest.mark.parametrize("parts, omitted", [(3, 1), (4, 2)])
def test_sets_at_jaccard_threshold_meet_min_signature_overlap(
    threshold, parts, omitted
):
    scheme = PartEnum(Fraction(threshold), parts, omitted)
    rng = random.Random(0)
    for union_size in [*range(1, 120), *rng.sample(range(120, 3000), 60)]:
        elements = np.array([rng.getrandbits(64) for _ in range(union_size)], np.uint64)
        hamming_distance = int(union_size * (1 - scheme.threshold))
        left_only_count = rng.choice([0, hamming_distance // 2, hamming_distance])
        left, right = np.sort(
            elements[: union_size - hamming_distance + left_only_count]
        ), np.sort(elements[left_only_count:])
        assert any(
            len(np.intersect1d(left_signatures, right_signatures))
            >= max(left_min_overlap, right_min_overlap, 1)
            for left_min_overlap, left_signatures in scheme.signatures(left)
            for right_min_overlap, right_signatures in scheme.signatures(right)
        )

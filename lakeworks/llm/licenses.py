"""Detect license names and notices in text by streaming its words through a suffix automaton."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from lakeworks.llm.relations import pack_columns, unpack_columns
from lakeworks.llm.suffix_automaton import SuffixAutomaton
from lakeworks.llm.words import ALPHANUMERIC_BYTES, TokenizedTexts, map_texts

SPANS_TYPE = "array<struct<start int, stop int, label string, coverage double>>"
# Minimum match length, and maximum gap in the text between two chained matches, in words.
MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 12
# Templates shorter than this must match in full, since they may differ from each other by a single word.
MIN_PARTIAL_WORDS = 10
PREFILTER_BITS = 16


class LicenseSpan(NamedTuple):
    """A word range ``[start, stop)`` of a text, with the fraction of a license phrase or template it covers."""

    start: int
    stop: int
    label: str
    coverage: float


class _MatchChain(NamedTuple):
    covered: int
    start: int
    stop: int
    template_stop: int


def _chain_matches(matches: list[_MatchChain]) -> Iterator[_MatchChain]:
    """Yield the best chain ending at each match of one template. Chains must advance in both text and template."""
    active_chains: list[_MatchChain] = []
    for match in sorted(matches, key=lambda match: match.start):
        active_chains = [
            chain
            for chain in active_chains
            if match.start - chain.stop <= MAX_GAP_WORDS
        ]
        best = match
        for chain in active_chains:
            gain = min(
                match.covered,
                match.stop - chain.stop,
                match.template_stop - chain.template_stop,
            )
            if gain > 0:
                best = max(
                    best,
                    match._replace(covered=chain.covered + gain, start=chain.start),
                )
        active_chains.append(best)
        yield best


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts], ALPHANUMERIC_BYTES)


class LicenseScanner:
    """Matches license phrases and templates, given as ``(label, text)`` pairs, using a single suffix automaton."""

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]],
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
    ):
        self.labels = [label for label, _ in (*phrases, *templates)]
        self.phrase_count = len(phrases)
        self.min_coverage = min_coverage
        words = _tokenize([text.encode() for _, text in (*phrases, *templates)])
        self.sizes = words.counts.tolist()
        self.seed_sizes = sorted(
            {min(size, MIN_MATCH_WORDS) for size in self.sizes} - {0}
        )
        self.automaton = SuffixAutomaton(
            [tokens.tolist() for tokens in words.by_text(words.hashes())]
        )
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[words.hashes() >> (64 - PREFILTER_BITS)] = True

    def scan(
        self, texts: list[bytes]
    ) -> list[tuple[int, list[LicenseSpan], list[LicenseSpan]]]:
        """Return the word count, phrase mentions and license notices for each text."""
        words = _tokenize(texts)
        hashes = words.hashes()
        # An out-of-vocabulary word resets the automaton to its root, so only the first in a run needs processing.
        maybe_in_vocab = self.sieve[hashes >> (64 - PREFILTER_BITS)]
        scan_mask = maybe_in_vocab | np.roll(maybe_in_vocab, 1)
        return [
            (
                len(tokens),
                *self._spans(
                    self._matches(np.flatnonzero(mask).tolist(), tokens[mask].tolist())
                ),
            )
            for tokens, mask in zip(words.by_text(hashes), words.by_text(scan_mask))
        ]

    def _matches(
        self, positions: list[int], tokens: list[int]
    ) -> dict[int, list[_MatchChain]]:
        """Return the maximal matches that meet the minimum length, keyed by phrase or template index."""
        match_lengths: dict[tuple[int, int, int], int] = {}
        for position, (length, state) in zip(
            positions, self.automaton.matching_statistics(tokens)
        ):
            for seed_size in self.seed_sizes:
                if length < seed_size:
                    break
                for pattern_id, stop in self.automaton.suffix_ends(state, seed_size):
                    if seed_size == min(self.sizes[pattern_id], MIN_MATCH_WORDS):
                        match_lengths[pattern_id, position + 1, stop] = (
                            match_lengths.pop(
                                (pattern_id, position, stop - 1), seed_size - 1
                            )
                            + 1
                        )
        matches = defaultdict(list)
        for (pattern_id, stop, template_stop), length in match_lengths.items():
            matches[pattern_id].append(
                _MatchChain(length, stop - length, stop, template_stop)
            )
        return matches

    def _spans(
        self, matches: dict[int, list[_MatchChain]]
    ) -> tuple[list[LicenseSpan], list[LicenseSpan]]:
        mentions, candidates = [], []
        for pattern_id, pattern_matches in matches.items():
            label, size = self.labels[pattern_id], self.sizes[pattern_id]
            if pattern_id < self.phrase_count:
                mentions += [
                    LicenseSpan(match.start, match.stop, label, 1.0)
                    for match in pattern_matches
                    if match.covered == size
                ]
                continue
            min_covered = size * (self.min_coverage if size >= MIN_PARTIAL_WORDS else 1)
            for chain in _chain_matches(pattern_matches):
                if chain.covered >= min_covered:
                    span = LicenseSpan(
                        chain.start, chain.stop, label, chain.covered / size
                    )
                    candidates.append((-chain.covered, size, span))
        # Related licenses share most of their wording, so overlaps resolve to the template with the most matched words.
        notices, assigned_positions = [], set()
        for *_, span in sorted(candidates):
            if assigned_positions.isdisjoint(range(span.start, span.stop)):
                assigned_positions.update(range(span.start, span.stop))
                notices.append(span)
        return sorted(mentions), sorted(notices)


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add ``n_words``, plus ``mentions`` and ``notices`` as arrays of ``(start, stop, label, coverage)``.

    A mention is an exact match of a phrase's word sequence. A notice is a span whose matches of at least the minimum
    length cover ``min_coverage`` of a template in order, so edited and rewrapped notices are detected too. Words are
    zero-indexed runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. No shuffle is required.

    Null text is treated as empty. Texts are not truncated, and each row is scanned independently. Ties between
    templates are broken by shorter template, then by label order.
    """
    scanner = LicenseScanner(phrases, templates, min_coverage)
    scan_result = map_texts(
        scanner.scan,
        f"struct<n_words long, mentions {SPANS_TYPE}, notices {SPANS_TYPE}>",
        "text",
    )
    return unpack_columns(
        pack_columns(docs, found=scan_result),
        {name: F.col("found")[name] for name in ("n_words", "mentions", "notices")},
    )

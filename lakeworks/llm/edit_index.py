"""Approximate search for word sequences in much longer texts, using edit-distance LSH.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk that emits the current word at each
step, then advances or stays based on a random bit derived from the word and step. Walks over similar sequences
resynchronize after each edit, so a small edit distance maps to a small Hamming distance. Sampling a few steps of a
walk gives an LSH key.

Distortion grows with the number of edits, so long items are indexed in segments. At least one segment has no more
than its proportional share of the edits, and a hit on any segment is verified against the whole item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeworks.llm.hashing import (
    GOLDEN_GAMMA,
    combine,
    reduce_windows,
    concat_ranges,
    run_start_mask,
    mix64,
    sorted_unique,
)
from lakeworks.llm.words import ALPHANUMERIC_BYTES, TokenizedTexts

SAMPLED_STEPS = 4
KEYS_PER_WALK = 4
SEGMENT_WORDS = 64
WALK_COUNTS = (64, 512)
CALIBRATION_TRIALS = 2000
TRIALS_PER_BATCH = 100
# Approximate number of words per batch when embedding windows.
EMBEDDED_WORDS = 1 << 16


class Match(NamedTuple):
    """The best match of an item in a text. ``stop_word`` is the exclusive end offset, in words."""

    item: int
    edits: int
    stop_word: int


def tokenize_normalized(texts: Sequence[bytes]) -> TokenizedTexts:
    """Lowercase the texts and tokenize them into runs of ASCII letters, digits and non-ASCII characters."""
    decoded = pa.array(
        [text.decode(errors="replace") for text in texts], pa.large_string()
    )
    return TokenizedTexts(
        pc.utf8_lower(decoded).cast(pa.large_binary()).to_pylist(), ALPHANUMERIC_BYTES
    )


def lsh_keys(sequences: np.ndarray, num_walks: int) -> np.ndarray:
    """Compute LSH keys for equal-length sequences, indexed by sequence, walk and key. A word hash of 0 is padding."""
    num_sequences, size = sequences.shape
    # A walk advances with probability 1/2, so it needs about 2 * size steps to reach the end.
    num_steps = 2 * size
    walk_ids = np.arange(num_walks, dtype=np.uint64)
    multipliers = (
        mix64(
            combine(
                np.arange(1, num_steps + 1, dtype=np.uint64)[:, None].repeat(
                    num_walks, 1
                ),
                walk_ids,
            )
        )
        | 1
    )
    padded = np.pad(sequences, ((0, 0), (0, size))).ravel()
    positions = np.repeat(np.arange(num_sequences) * num_steps, num_walks).reshape(
        num_sequences, num_walks
    )
    embeddings = np.empty((num_steps, num_sequences, num_walks), np.uint64)
    for step in range(num_steps):
        padded.take(positions, out=embeddings[step])
        positions += (embeddings[step] * multipliers[step] >> 63).view(np.int64)

    seeds = mix64(
        np.arange(num_walks * KEYS_PER_WALK * SAMPLED_STEPS, dtype=np.uint64)
        * GOLDEN_GAMMA
        + np.uint64(size)
    )
    seeds = seeds.reshape(num_walks, KEYS_PER_WALK, SAMPLED_STEPS)
    keys = np.repeat(seeds[:, :, :1], num_sequences, axis=2)
    for sample in range(SAMPLED_STEPS):
        keys = combine(
            keys, embeddings[seeds[:, :, sample] % num_steps, :, walk_ids[:, None]]
        )
    return keys.transpose(2, 0, 1)


def _apply_random_edits(
    sequences: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions, truncating or padding to the original length."""
    num_sequences, size = sequences.shape
    columns = np.arange(size)
    for _ in range(edits):
        position = rng.integers(size, size=(num_sequences, 1))
        shift = rng.integers(-1, 2, size=(num_sequences, 1))
        extended = np.hstack(
            [sequences, rng.integers(1, 2**64, (num_sequences, 1), np.uint64)]
        )
        source_indices = np.where(
            (columns == position) & (shift < 1),
            size,
            columns + shift * (columns >= position),
        )
        sequences = np.take_along_axis(extended, source_indices, axis=1)
    return sequences


@cache
def walks_for_recall(size: int, edits: int, recall: float) -> int:
    """Estimate by simulation the number of walks needed to reach ``recall`` on copies with ``edits`` random edits."""
    if edits == 0:
        return 1
    for num_walks in WALK_COUNTS:
        rng = np.random.default_rng(size)
        walks_per_trial = []
        while len(walks_per_trial) < CALIBRATION_TRIALS:
            items = rng.integers(1, 2**64, (TRIALS_PER_BATCH, size), np.uint64)
            hits = (
                lsh_keys(items, num_walks)
                == lsh_keys(_apply_random_edits(items, edits, rng), num_walks)
            ).any(axis=2)
            walks_per_trial.extend(
                np.where(hits.any(axis=1), hits.argmax(axis=1), num_walks) + 1
            )
        if (
            required_walks := int(np.quantile(walks_per_trial, recall, method="higher"))
        ) <= num_walks:
            return required_walks
    raise ValueError(
        f"a recall of {recall} is out of reach with {edits} edits in {size} words"
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of ``text`` closest to ``pattern`` (Myers, 1999)."""
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for stop, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, stop))
    return best


def _size_bit(size: int) -> np.uint64:
    return np.uint64(1 << (size - 1))


def _candidate_starts(
    bigram_positions: np.ndarray, size: int, edits: int, num_words: int
) -> np.ndarray:
    """Return candidate start offsets for segments of ``size`` words, given the positions of matching bigrams.

    An edit breaks at most two of a segment's bigrams, so offsets followed by too few matches can be pruned.
    """
    min_bigrams = size - 1 - 2 * edits
    max_span = size + edits - 1
    if min_bigrams <= 0:
        return np.arange(num_words)
    last_positions = bigram_positions[min_bigrams - 1 :]
    stops = bigram_positions[: len(last_positions)] + 1
    return concat_ranges(
        np.maximum(last_positions - max_span + 1, np.append(0, stops)[:-1]).clip(
            max=stops
        ),
        stops,
    )


class _LshTable(NamedTuple):
    """Sorted LSH keys for all segments of one size, with the item index of each key."""

    edits: int
    walks: int
    keys: np.ndarray
    items: np.ndarray


def _build_lsh_table(
    item_ids: np.ndarray, segments: np.ndarray, edit_share: float, recall: float
) -> _LshTable:
    # Rounding the size up to a power of two is conservative and limits the number of calibration runs.
    rounded_size = 1 << (segments.shape[1] - 1).bit_length()
    edits = int(segments.shape[1] * edit_share)
    num_walks = walks_for_recall(
        rounded_size, math.ceil(rounded_size * edit_share) if edits else 0, recall
    )
    batches = np.array_split(segments, segments.size // EMBEDDED_WORDS + 1)
    keys = np.concatenate([lsh_keys(batch, num_walks).ravel() for batch in batches])
    order = np.argsort(keys)
    return _LshTable(
        edits,
        num_walks,
        keys[order],
        item_ids[order // (num_walks * KEYS_PER_WALK)].astype(np.int32),
    )


@dataclass(frozen=True)
class EditIndex:
    """An LSH index that matches each item within an edit distance of ``edit_share`` times its word count.

    ``pair_sizes`` maps each hashed word bigram to a bitmask of the sizes of the segments that contain it.
    """

    items: list[np.ndarray]
    edit_share: float
    pair_shift: int
    pair_sizes: np.ndarray
    tables: dict[int, _LshTable]

    def search(self, texts: Sequence[bytes]) -> list[list[Match]]:
        """Return the items found in each text. Every match is verified by its exact edit distance."""
        tokens = tokenize_normalized(texts)
        hashes = tokens.hashes()
        best_matches = [{} for _ in texts]
        size_masks = self.pair_sizes.take(
            (reduce_windows(hashes, 2) >> self.pair_shift).view(np.int64)
        )
        bigram_positions = np.flatnonzero(size_masks)
        size_masks = size_masks[bigram_positions]
        for size, table in self.tables.items():
            starts = _candidate_starts(
                bigram_positions[size_masks & _size_bit(size) != 0],
                size,
                table.edits,
                len(hashes),
            )
            for item_id, text_id, start, stop in self._candidates(
                tokens, hashes, starts, size
            ):
                edits, end = find_best_match(
                    self.items[item_id].tolist(), hashes[start:stop].tolist()
                )
                if edits <= len(self.items[item_id]) * self.edit_share:
                    match = Match(
                        item_id, edits, start + end - int(tokens.bounds[text_id])
                    )
                    best_matches[text_id][item_id] = min(
                        match, best_matches[text_id].get(item_id, match)
                    )
        return [sorted(matches.values()) for matches in best_matches]

    def _candidates(
        self,
        tokens: TokenizedTexts,
        hashes: np.ndarray,
        all_starts: np.ndarray,
        size: int,
    ) -> Iterator[list[int]]:
        """Yield ``(item_id, text_id, start, stop)`` for the spans around windows that share an LSH key with an item."""
        table = self.tables[size]
        batch_size = max(1, EMBEDDED_WORDS // size)
        for starts in (
            all_starts[offset : offset + batch_size]
            for offset in range(0, len(all_starts), batch_size)
        ):
            positions = starts[:, None] + np.arange(size)
            windows = hashes.take(positions, mode="clip") * (
                positions < tokens.bounds[tokens.owners[starts] + 1, None]
            )
            digests = mix64(windows + np.arange(size, dtype=np.uint64)).sum(axis=1)
            _, unique_indices, window_ids = np.unique(
                digests, return_index=True, return_inverse=True
            )
            keys = lsh_keys(windows[unique_indices], table.walks).ravel()
            bucket_starts = table.keys.searchsorted(keys)
            hits = np.flatnonzero(table.keys.take(bucket_starts, mode="clip") == keys)
            bucket_starts = bucket_starts[hits]
            bucket_stops = table.keys.searchsorted(keys[hits], "right")
            hit_window_ids = np.repeat(
                hits // (table.walks * KEYS_PER_WALK), bucket_stops - bucket_starts
            )
            hit_item_ids = table.items[concat_ranges(bucket_starts, bucket_stops)]
            for item_id in sorted_unique(hit_item_ids).tolist():
                hit_starts = starts[
                    np.isin(window_ids, hit_window_ids[hit_item_ids == item_id])
                ]
                margin = 2 * len(self.items[item_id])
                is_first = run_start_mask(tokens.owners[hit_starts]) | (
                    np.diff(hit_starts, prepend=0) > margin
                )
                first_hits, last_hits, text_ids = (
                    hit_starts[is_first],
                    hit_starts[np.roll(is_first, -1)],
                    tokens.owners[hit_starts[is_first]],
                )
                span_starts = np.maximum(first_hits - margin, tokens.bounds[text_ids])
                span_stops = np.minimum(last_hits + margin, tokens.bounds[text_ids + 1])
                yield from (
                    [item_id, *span]
                    for span in np.stack(
                        [text_ids, span_starts, span_stops], axis=1
                    ).tolist()
                )


def build_edit_index(
    texts: Sequence[bytes], edit_share: float, recall: float
) -> EditIndex:
    """Build an index with one item per text, calibrated to reach ``recall`` at the maximum allowed edit distance."""
    tokens = tokenize_normalized(texts)
    items = tokens.by_text(tokens.hashes())
    hash_bits = (4 * len(tokens.starts) + 1).bit_length()
    pair_sizes = np.zeros(1 << hash_bits, np.uint64)
    segments_by_size = defaultdict(list)
    for item_id in np.flatnonzero(tokens.counts).tolist():
        for segment in np.array_split(
            items[item_id], math.ceil(tokens.counts[item_id] / SEGMENT_WORDS)
        ):
            pair_sizes[reduce_windows(segment, 2) >> (64 - hash_bits)] |= _size_bit(
                len(segment)
            )
            segments_by_size[len(segment)].append((item_id, segment))
    tables = {
        size: _build_lsh_table(*map(np.array, zip(*entries)), edit_share, recall)
        for size, entries in segments_by_size.items()
    }
    return EditIndex(items, edit_share, 64 - hash_bits, pair_sizes, tables)

"""Word-shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import combinations

import numpy as np

from lakeworks.llm.hashing import reduce_windows, mix64, sorted_unique
from lakeworks.llm.words import TokenizedTexts

BAND_GROWTH = 1.6
# Multiplier on the minimum number of groups per band. The extra groups let a set skip its most frequent signatures.
GROUP_SURPLUS = 1.2


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Lowercases A-Z; a text under ``width`` words is one shingle."""
    words = TokenizedTexts([text.lower() for text in texts])
    hashes = words.hashes()
    shingles_by_text = words.by_text(reduce_windows(hashes, width))
    return [
        (
            sorted_unique(shingles[: len(tokens) - width + 1])
            if len(tokens) >= width
            else reduce_windows(tokens, len(tokens))
        )
        for tokens, shingles in zip(words.by_text(hashes), shingles_by_text)
    ]


@dataclass
class PartEnum:
    """Signature scheme in which any two sets with Jaccard similarity of at least ``threshold`` share a signature.

    Within a size band, the Hamming distance between similar sets is bounded. The hash range is partitioned into
    groups of ``parts`` parts, with enough groups that one contains at most ``omitted`` differing elements. Each group
    yields one signature for every way of excluding ``omitted`` of its parts, so at least one signature must match.
    """

    threshold: Fraction
    parts: int = 3
    omitted: int = 1
    _layouts: dict = field(default_factory=dict, init=False, repr=False)
    _plans: dict = field(default_factory=dict, init=False, repr=False)

    def is_similar(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return (
            intersection_size * self.threshold.denominator
            >= (total_size - intersection_size) * self.threshold.numerator
        )

    def signatures(self, elements: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each band of a sorted set, yield its minimum signature overlap with any similar set, and its signatures."""
        prefix_sums = np.zeros(len(elements) + 1, np.uint64)
        np.cumsum(mix64(elements), out=prefix_sums[1:])
        if len(elements) not in self._plans:
            self._plans[len(elements)] = list(self._bands(len(elements)))
        for band, min_overlap in self._plans[len(elements)]:
            boundaries, part_indices, salts = self._layout(band)
            boundary_sums = prefix_sums[elements.searchsorted(boundaries, "right")]
            yield min_overlap, (
                (boundary_sums[1:] - boundary_sums[:-1])[part_indices].sum(axis=0)
                + salts
            ).view(np.int64)

    def _groups(self, band: int) -> int:
        max_distance = math.floor(band * (1 - self.threshold) / self.threshold)
        return math.ceil(GROUP_SURPLUS * (max_distance + 1) / (self.omitted + 1)) + 1

    def _bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield ``(band, min_overlap)``. A band's id is its largest size; pairs are matched in the smaller set's band."""
        band = 0
        while band < size:
            band = max(band + 1, int(band * BAND_GROWTH))
            if band >= size * self.threshold:
                max_candidate_size = (
                    band if band < size else math.floor(size / self.threshold)
                )
                max_distance = math.floor(
                    (size + max_candidate_size)
                    * (1 - self.threshold)
                    / (1 + self.threshold)
                )
                yield band, self._least_overlap(self._groups(band), max_distance)

    def _least_overlap(self, num_groups: int, max_distance: int) -> int:
        """Return the worst-case signature overlap, which occurs when differences are spread evenly across groups."""

        def count_matching_signatures(num_diffs: int) -> int:
            return (
                math.comb(self.parts - num_diffs, self.omitted - num_diffs)
                if num_diffs <= self.omitted
                else 0
            )

        diffs_per_group, remainder = divmod(max_distance, num_groups)
        return remainder * count_matching_signatures(diffs_per_group + 1) + (
            num_groups - remainder
        ) * count_matching_signatures(diffs_per_group)

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a band's part boundaries, plus the part indices and distinguishing salt of each signature."""
        if band not in self._layouts:
            num_parts = self._groups(band) * self.parts
            boundaries = np.arange(num_parts + 1, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // num_parts
            )
            groups = np.arange(num_parts).reshape(-1, self.parts)
            subsets = combinations(range(self.parts), self.parts - self.omitted)
            part_indices = np.vstack([groups[:, subset] for subset in subsets])
            salts = mix64(
                np.arange(len(part_indices), dtype=np.uint64) + np.uint64(band << 32)
            )
            self._layouts[band] = boundaries, part_indices.T.copy(), salts
        return self._layouts[band]

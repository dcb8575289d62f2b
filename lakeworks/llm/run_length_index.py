"""An r-index: a run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

See Gagie, Navarro and Prezza (2018).
"""

from collections.abc import Sequence

import numpy as np

from lakeworks.llm.hashing import run_start_mask


def _sort_by(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``.

    Key-value pairs that fit in one int64 are packed and sorted directly, which is several times faster than argsort.
    """
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, along with each level's ranks of prefixes of length ``2 ** level``."""
    bits = max(len(symbols), int(symbols.max())).bit_length()
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks_by_level = [np.append(symbols, 0).astype(np.int32)]
    while len(tied):
        ranks = ranks_by_level[-1]
        prefix_length = 1 << (len(ranks_by_level) - 1)
        suffixes = suffix_array[tied]
        keys, suffixes = _sort_by(
            ranks[suffixes].astype(np.int64) << bits | ranks[prefix_length:][suffixes],
            suffixes,
            bits,
        )
        is_run_start = run_start_mask(keys)
        suffix_array[tied] = suffixes
        ranks_by_level.append(ranks.copy())
        ranks_by_level[-1][suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
    return suffix_array, ranks_by_level[:-1]


def _common_prefix_lengths(
    ranks_by_level: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lengths[ranks[left + lengths] == ranks[right + lengths]] += 1 << level
    return lengths


class RunLengthIndex:
    """A string index whose size scales with the number of BWT runs rather than the total text length.

    The strings are concatenated, each with a unique terminator, so matches never cross string boundaries.
    String ``i`` begins at offset ``starts[i]``. For each run, the index stores the symbol, the length, the positions
    of the first and last suffix, and the longest common prefix (LCP) length of the first suffix and its predecessor.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
        text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
            np.int32
        ) + len(strings)
        text[self.starts[1:] - 1] = np.arange(len(strings))
        suffix_array, ranks_by_level = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt))
        self.run_symbols = bwt[run_starts]
        self.run_lengths = np.diff(run_starts, append=len(text))
        self.first_samples, self.last_samples = (
            suffix_array[run_starts],
            suffix_array[run_starts + self.run_lengths - 1],
        )
        self.overlaps = _common_prefix_lengths(
            ranks_by_level, self.last_samples[:-1], self.first_samples[1:]
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest match length among lexicographically smaller suffixes and among larger ones.

        Within a run, adjacent suffixes extend to the left by the same symbol and remain adjacent. The match length
        therefore decreases by one per text position, and a longer match can only start at a sampled run boundary.
        """
        return self._stream(self.first_samples[1:]), self._stream(
            self.last_samples[:-1]
        )

    def _stream(self, samples: np.ndarray) -> np.ndarray:
        positions = np.arange(self.run_lengths.sum())
        match_ends = positions.copy()
        match_ends[samples] += self.overlaps
        return np.maximum.accumulate(match_ends) - positions

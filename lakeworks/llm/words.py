"""Vectorized word tokenization and helpers for applying batch functions to a text column."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeworks.llm.hashing import (
    LANE_BYTES,
    LANE_MASKS,
    byte_lanes,
    combine,
    concat_ranges,
    run_start_mask,
    mix64,
)

# Approximate bytes of text a task processes at a time, sized to keep its arrays in the CPU cache.
CHUNK_BYTES = 1 << 19

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
# Lookup tables that flag which byte values are part of a word.
NON_SPACE_BYTES = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_BYTES = bytes(
    value >= 0x80 or bytes([value]).isalnum() for value in range(256)
)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``, and ``owners`` maps each word to its text index.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NON_SPACE_BYTES):
        self.data = b" ".join([b"", *texts, b""])
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word in full, regardless of its length."""
        lanes = byte_lanes(self.data)
        salt = mix64(np.array([seed + 1], np.uint64))

        def hash_lanes(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = (
                lanes[starts] & LANE_MASKS[np.minimum(remaining_bytes, LANE_BYTES)]
            )
            return mix64(combine(content ^ salt, remaining_bytes.view(np.uint64)))

        hashes = hash_lanes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > LANE_BYTES)
        extra_lanes = (self.lengths[long_words] - 1) // LANE_BYTES
        word_indices = np.repeat(long_words, extra_lanes)
        offsets = LANE_BYTES * concat_ranges(np.ones_like(extra_lanes), extra_lanes + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_lanes(
                self.starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            ),
        )
        return hashes

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        bounds = self.bounds.tolist()
        return [values[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def share(self, values: np.ndarray) -> np.ndarray:
        """Average per-word flags or counts over each text, returning 0 for a text with no words."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return np.diff(prefix_sums[self.bounds]) / np.maximum(self.counts, 1)


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that divide an Arrow column into chunks of about ``chunk_bytes`` without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // chunk_bytes)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    func: Callable[..., Sequence],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF.

    ``func`` takes a list of UTF-8 texts plus one list per extra column, and returns one result per text.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk].to_pylist() for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return F.arrow_udf(apply, spark_type)(to_utf8(text), *extra_cols)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(lambda texts: TokenizedTexts(texts).counts, "bigint", text)

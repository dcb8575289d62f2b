"""Split documents into chunks, sentences and slices without a shuffle.

Each operator explodes the ``text`` column into one row per segment and preserves the other columns.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.pieces import batched_udf
from lakeworks.functions.text import (
    SLICE_LENGTH,
    WHITE_SPACE,
    split_fixed_length,
    located_sentences,
)

# Maximum chunk length and maximum overlap between chunks, in characters.
CHUNK_SIZE = 500
CHUNK_OVERLAP = 50
# Separators in order of preference. If none is found, the text is split at the character level.
SEPARATORS = ("\n\n", "\n", " ")

Span = tuple[int, int]


def _overlapping_spans(
    boundaries: Sequence[int], size: int, overlap: int
) -> Iterator[Span]:
    """Yield the longest spans between ``boundaries`` that fit in ``size`` and overlap by at most ``overlap``."""
    start = boundaries[0]
    while start < boundaries[-1]:
        end_idx = bisect_right(boundaries, start + size) - 1
        yield start, boundaries[end_idx]
        if end_idx == len(boundaries) - 1:
            return
        start = boundaries[
            bisect_left(
                boundaries,
                max(boundaries[end_idx] - overlap, boundaries[end_idx + 1] - size),
            )
        ]


def _spans(
    text: str, span: Span, separators: Sequence[re.Pattern], size: int, overlap: int
) -> Iterator[Span]:
    start, end = span
    if not separators:
        yield from _overlapping_spans(range(start, end + 1), size, overlap)
        return
    boundaries = [start]
    for boundary in [
        *(match.start() for match in separators[0].finditer(text, start, end)),
        end,
    ]:
        if boundary - boundaries[-1] >= size:
            yield from _overlapping_spans(boundaries, size, overlap)
            yield from _spans(
                text, (boundaries[-1], boundary), separators[1:], size, overlap
            )
            boundaries = [boundary]
        elif boundary > start:
            boundaries.append(boundary)
    yield from _overlapping_spans(boundaries, size, overlap)


def chunk_text(
    text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> list[tuple[int, str]]:
    """Split a string into stripped, non-empty chunks, returned as ``(offset, chunk)`` pairs."""
    separators = [re.compile(separator) for separator in SEPARATORS]
    chunks = []
    for start, end in _spans(text, (0, len(text)), separators, size, overlap):
        if chunk := text[start:end].lstrip(WHITE_SPACE):
            chunks.append((end - len(chunk), chunk.rstrip(WHITE_SPACE)))
    return chunks


def _non_text_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "text"]


def chunk_documents(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split documents at the highest-priority separator that fits, returning ``chunk_no``, ``start_pos`` and ``text``.

    Uses a UDF because each chunk's start depends on the previous chunk's end, which no built-in function can express.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"the overlap must be from 0 to below the size, not {overlap} with size {size}"
        )

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunk_type = pa.struct([("start_pos", pa.int32()), ("text", pa.string())])
        return pa.array(
            [chunk_text(text or "", size, overlap) for text in texts.to_pylist()],
            pa.list_(chunk_type),
        )

    chunks = batched_udf(chunk_texts, "array<struct<start_pos:int, text:string>>")(
        "text"
    )
    exploded = documents.select(
        *_non_text_columns(documents), F.posexplode(chunks).alias("chunk_no", "chunk")
    )
    return exploded.select(*_non_text_columns(documents), "chunk_no", "chunk.*")


def explode_sentences(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank sentence, with ``sentence_no``, ``start_pos`` and ``text``."""
    sentences = F.posexplode(located_sentences(F.col("text"))).alias(
        "sentence_no", "sentence"
    )
    return documents.select(*_non_text_columns(documents), sentences).select(
        *_non_text_columns(documents), "sentence_no", "sentence.*"
    )


def explode_slices(documents: DataFrame, length: int = SLICE_LENGTH) -> DataFrame:
    """Split each document's full text into consecutive fixed-length slices, with ``slice_no`` and ``text``."""
    slices = F.posexplode(split_fixed_length(F.col("text"), length)).alias(
        "slice_no", "text"
    )
    return documents.select(*_non_text_columns(documents), slices)

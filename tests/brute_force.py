"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import hashlib
import math

import numpy as np
import regex

WHITESPACE_PATTERN = r"\p{White_Space}"


def strip(text: str) -> str:
    return regex.sub(rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\Z", "", text)


def tokenize(text: str) -> list[str]:
    return [word.lower() for word in regex.findall(r"[\p{L}\p{Nd}]+", text)]


def split_sentences(text: str) -> list[str]:
    return [
        strip(match)
        for match in regex.findall(r"[^.!?\n]+[.!?]*", text)
        if strip(match)
    ]


def embed_text(text: str) -> np.ndarray:
    vector = np.zeros(384)
    for word in tokenize(text):
        word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
        vector[word_hash % 384] += -1 if word_hash // 384 % 2 else 1
    return vector / (np.linalg.norm(vector) or 1)


def assign_split(row: dict) -> str:
    bucket = int(hashlib.md5(row["text"].encode()).hexdigest()[:8], 16) % 100
    if row["split_name"] is not None:
        return row["split_name"]
    return "validation" if bucket < 10 else "train"


def is_valid(vector: list | None) -> bool:
    return (
        vector is not None
        and len(vector) == 384
        and all(v is not None and math.isfinite(v) for v in vector)
    )


def squared_distances(vector, candidates) -> np.ndarray:
    return np.square(
        np.array(candidates, dtype=float) - np.array(vector, dtype=float)
    ).sum(axis=1)


def chunks(text: str, size: int = 500, overlap: int = 50) -> list[tuple[int, str]]:
    """Split text recursively into ``(offset, chunk)`` pairs, using an explicit buffer of pieces."""
    emitted = []

    def emit(buffer):
        joined = "".join(piece for _, piece in buffer)
        if strip(joined):
            emitted.append((buffer[0][0] + joined.index(strip(joined)), strip(joined)))

    def count_chars(buffer):
        return sum(len(piece) for _, piece in buffer)

    def split(segment, offset, separators):
        level = next(
            n for n, separator in enumerate(separators) if separator in segment
        )
        separator = separators[level]
        first, *rest = segment.split(separator) if separator else segment
        buffer = []
        for piece in filter(None, [first, *(separator + piece for piece in rest)]):
            if len(piece) >= size:
                emit(buffer)
                buffer = []
                split(piece, offset, separators[level + 1 :])
            else:
                if count_chars(buffer) + len(piece) > size:
                    emit(buffer)
                    while (
                        count_chars(buffer) > overlap
                        or count_chars(buffer) + len(piece) > size
                    ):
                        buffer.pop(0)
                buffer.append((offset, piece))
            offset += len(piece)
        emit(buffer)

    if text:
        split(text, 0, ["\n\n", "\n", " ", ""])
    return emitted

"""The default text embedding: signed feature hashing of words (Weinberger et al., 2009).

An embedding model maps a text Column to a Column of vectors. This one captures lexical overlap, not semantics.
"""

import hashlib
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lakeworks.functions.pieces import batched_udf
from lakeworks.functions.text import split_words
from lakeworks.functions.vectors import VECTOR_DIM
from lakeworks.models.matrices import to_lists


def _word_hash(word: str) -> int:
    return int.from_bytes(
        hashlib.md5(word.encode(), usedforsecurity=False).digest()[:4]
    )


def hashed_embedding(
    text: Column,
    width: int = VECTOR_DIM,
    precision: Literal["float", "double"] = "float",
) -> Column:
    """Embed text as an L2-normalized vector, where each word contributes +1 or -1 to its hash bucket.

    A text with no words maps to the zero vector.
    """

    def embed_batch(word_lists: pa.Array) -> pa.Array:
        encoded_words = word_lists.flatten().dictionary_encode()
        hashes = np.array(
            [_word_hash(word) for word in encoded_words.dictionary.to_pylist()],
            dtype=np.int64,
        )
        quotients, buckets = np.divmod(hashes[encoded_words.indices.to_numpy()], width)
        flat_indices = pc.list_parent_indices(word_lists).to_numpy() * width + buckets
        vectors = np.bincount(
            flat_indices,
            weights=1 - 2 * (quotients % 2),
            minlength=len(word_lists) * width,
        ).reshape(-1, width)
        # The components are integers, so clamping the norm to at least 1 only affects the zero vector.
        vectors = vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1
        )
        return to_lists(
            vectors.astype(np.float32 if precision == "float" else np.float64),
            word_lists.is_null(),
        )

    return batched_udf(embed_batch, f"array<{precision}>")(split_words(text))

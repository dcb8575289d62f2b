"""Working through a task's Arrow batches in small pieces.

Spark hands Python up to 10,000 rows or 64 MB at once. As Python objects or intermediate matrices they take many times
that, in every worker of an executor. Piece by piece, the working memory is the same however full a batch is.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

MAX_BATCH_ROWS = 2048
# For values that become Python objects.
MAX_BATCH_BYTES = 256 << 10
# For vectors, which stay in matrices and are multiplied faster in larger blocks.
MAX_MATRIX_BYTES = 4 << 20


def split_batches(
    batches: Iterable[Rows], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[Rows]:
    """All rows in order, as non-empty slices within ``PIECE_ROWS`` and ``max_bytes``. A larger row comes alone."""
    for batch in filter(len, batches):
        if len(batch) == 1 or (
            len(batch) <= MAX_BATCH_ROWS and batch.nbytes <= max_bytes
        ):
            yield batch
        else:
            half = len(batch) // 2
            yield from split_batches([batch[:half], batch[half:]], max_bytes)


def batched_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """A Column function that applies ``function`` to one piece at a time and hands each result straight back."""

    def each_piece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, split_batches(batches, max_bytes))

    each_piece.__name__ = function.__name__
    return F.arrow_udf(each_piece, result_type)

"""A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table because its width scales with the input.

Each key has one counter in each of ``SKETCH_DEPTH`` rows, all within one *block* of ``SKETCH_WIDTH`` columns, so an
estimate needs a single lookup. Each partition builds its own sparse sketch, and the sketches are summed per shard.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.hashing import run_start_mask
from lakeworks.operators.joins import lookup_join

SKETCH_DEPTH = 3
SKETCH_WIDTH_BITS = 6
SKETCH_WIDTH = 1 << SKETCH_WIDTH_BITS
# At this load, about 2% of the keys that occur only once are overestimated.
KEYS_PER_BLOCK = 20
SHARD_BLOCKS = 1 << 12
SHARD_CELLS = SHARD_BLOCKS * SKETCH_DEPTH * SKETCH_WIDTH
KEYS_PER_SKETCH = 1 << 19


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= KEYS_PER_SKETCH:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero counters, as one row per shard for each coalesced batch."""
    rows = np.arange(SKETCH_DEPTH)[:, None]
    for keys in _coalesce_batches(batches):
        columns = (
            keys["columns"].to_numpy() >> (rows * SKETCH_WIDTH_BITS)
        ) % SKETCH_WIDTH
        cells, counts = np.unique(
            (keys["block"].to_numpy() * SKETCH_DEPTH + rows) * SKETCH_WIDTH + columns,
            return_counts=True,
        )
        shards, cells = np.divmod(cells, SHARD_CELLS)
        offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(cells))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (cells, counts)
        ]
        yield pa.record_batch(
            [shards[offsets[:-1]], *list_arrays], ["shard", "cells", "counts"]
        )


def _merge_shard(
    shard: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one shard across all sketches, reducing each counter to a bit that is set if the count exceeds 1."""
    counters = np.zeros(SHARD_CELLS, np.int64)
    for batch in sketches:
        np.add.at(
            counters,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy().astype(np.int64),
        )
    bits = (
        np.packbits(counters > 1, bitorder="little")
        .view("<i8")
        .reshape(SHARD_BLOCKS, SKETCH_DEPTH)
    )
    blocks = np.flatnonzero(bits.all(axis=1))
    bitmaps = pa.ListArray.from_arrays(
        np.arange(len(blocks) + 1) * SKETCH_DEPTH, bits[blocks].ravel()
    )
    yield pa.record_batch(
        {"block": blocks + shard[0].as_py() * SHARD_BLOCKS, "passed": bitmaps}
    )


def find_candidate_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` has an estimated count above 1. Every row with a duplicate key is included.

    ``df`` is scanned three times.
    """
    num_blocks = df.count() // KEYS_PER_BLOCK + 1
    hashed = df.withColumns(
        {"block": F.pmod(F.xxhash64(key), F.lit(num_blocks)), "columns": F.hash(key)}
    )
    sketches = hashed.select("block", "columns").mapInArrow(
        _sketch_partition, "shard long, cells array<int>, counts array<int>"
    )
    merged = sketches.groupBy("shard").applyInArrow(
        _merge_shard, "block long, passed array<long>"
    )
    bit_checks = (
        F.getbit(
            F.col("passed")[row],
            F.pmod(
                F.shiftright("columns", row * SKETCH_WIDTH_BITS), F.lit(SKETCH_WIDTH)
            ),
        )
        == 1
        for row in range(SKETCH_DEPTH)
    )
    return (
        lookup_join(hashed, merged, ["block"])
        .filter(reduce(and_, bit_checks))
        .select(*df.columns)
    )

"""Search a large table with a table of probes, without materializing the candidate pairs as rows.

A *matcher* takes an Arrow table of probes and an iterator of record batches, and yields only the hits.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.operators.joins import (
    assign_tiles,
    get_broadcast_limit,
    fits_broadcast,
    estimate_row_bytes,
    tile_count,
)
from lakeworks.sources.workspace import materialize

Matcher = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def probe(
    df: DataFrame, probes: DataFrame, matcher: Matcher, schema: StructType | str
) -> DataFrame:
    """Run ``matcher`` so that each probe is compared with every row in its cells exactly once.

    ``df`` has an integer ``cell`` from an index's small, fixed set, and ``probes`` has a ``cells`` array. If the
    probes are small enough to broadcast, ``df`` is scanned without a shuffle and unprobed cells are skipped.
    Otherwise both sides are partitioned into tiles of bounded size, spreading skewed cells across tasks.
    """
    if not fits_broadcast(probes):
        return _probe_in_tiles(materialize(df), materialize(probes), matcher, schema)
    probe_table = probes.toArrow()
    probed_cells = probe_table["cells"].combine_chunks().flatten().unique().to_pylist()
    broadcast_probes = df.sparkSession.sparkContext.broadcast(probe_table)
    candidates = df.filter(F.col("cell").isin(probed_cells))
    return candidates.mapInArrow(
        lambda batches: matcher(broadcast_probes.value, batches), schema
    )


def _probe_in_tiles(
    df: DataFrame, probes: DataFrame, matcher: Matcher, schema: StructType | str
) -> DataFrame:
    probes = probes.withColumn("cell", F.explode("cells")).withColumn(
        "cells", F.array("cell")
    )
    sides = {"probe_tile": probes, "row_tile": df}
    probe_tile_counts, row_tile_counts = (
        side.groupBy("cell").agg(
            tile_count(
                F.sum(estimate_row_bytes(side)), get_broadcast_limit(side)
            ).alias(axis)
        )
        for axis, side in sides.items()
    )
    grid = materialize(probe_tile_counts.join(row_tile_counts, "cell"))
    probe_tiles, row_tiles = (
        assign_tiles(
            side.join(F.broadcast(grid), "cell"), side.columns, axis, list(sides)
        ).groupBy("cell", *sides)
        for axis, side in sides.items()
    )
    empty_result = df.sparkSession.createDataFrame([], schema).limit(0).toArrow()

    def match_tile(tile_probes: pa.Table, tile_rows: pa.Table) -> pa.Table:
        hits = (
            list(matcher(tile_probes, iter(tile_rows.to_batches())))
            if len(tile_probes) and len(tile_rows)
            else []
        )
        return pa.Table.from_batches(hits) if hits else empty_result

    return probe_tiles.cogroup(row_tiles).applyInArrow(match_tile, schema)

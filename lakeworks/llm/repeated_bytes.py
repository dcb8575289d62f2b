"""Exact substring deduplication: remove every long byte string repeated in a corpus, using run-length indexes.

The corpus is too large for a single index, so it is sharded by content. A *window* is a substring of the minimum
length to remove, and its *anchor* (minimizer) is the smallest hash among its fixed-length substrings. Equal windows
have equal anchors, so only spans that share an anchor need to be indexed together. All anchors first seen in the
same block of a text map to the same shard (the ``home`` column), which keeps long repeats contiguous.

A shard too large for one index is split into tiles. Each tile emits one copy of each distinct window as input to
the next iteration, and this repeats until no shard needs splitting.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.hashing import (
    LANE_BYTES,
    LANE_MASKS,
    byte_lanes,
    reduce_windows,
    run_start_mask,
    find_true_runs,
)
from lakeworks.llm.relations import (
    SCOUTING_FRACTION,
    join_distinct_texts,
    merge_spans,
    text_key,
    unpack_columns,
    join_text_results,
    with_key_stats,
)
from lakeworks.llm.run_length_index import RunLengthIndex
from lakeworks.llm.words import iter_chunk_slices, map_texts, to_utf8
from lakeworks.operators.joins import lookup_join, tile_count
from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.workspace import materialize

SLAB_BYTES = 1 << 15
BLOCK_WINDOWS = 2048
# A tile must exceed twice the size of a block's windows stored separately, or splitting a shard would not shrink it.
TILE_BYTES = 1 << 20
INDEX_BYTES = 1 << 16

MARK_SCHEMA = pa.schema(
    {"key": pa.binary(), "start": pa.int32(), "stop": pa.int32(), "data": pa.binary()}
)


def _anchor_runs(
    data: bytes, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each slab's runs of windows sharing an anchor: start offsets, anchors, and whether each recurs in the slab."""
    lane_bytes = min(LANE_BYTES, anchor_length)
    hashes_per_window = window - anchor_length + 1
    for offset in range(0, len(data) - window + 1, SLAB_BYTES):
        lanes = (
            byte_lanes(data[offset : offset + SLAB_BYTES + window - 1])
            & LANE_MASKS[lane_bytes]
        )
        hashes = reduce_windows(
            lanes[: len(lanes) - lane_bytes + 1], anchor_length, covered=lane_bytes
        )
        anchors = reduce_windows(hashes, hashes_per_window, np.minimum)
        starts = np.flatnonzero(run_start_mask(anchors))
        # Check individual occurrences, since an anchor can repeat within a single run in text with a short period.
        occurrences = hashes[
            hashes
            == reduce_windows(
                np.pad(anchors, hashes_per_window - 1), hashes_per_window, np.maximum
            )
        ]
        yield starts + offset, anchors[starts], np.isin(
            anchors[starts], occurrences[~run_start_mask(occurrences)]
        )


def _extract_anchors(
    fragments: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the anchor and text span of each run of windows in ``fragments`` ``(key, start, data)``."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[chunk]
            for input_batch in batches
            for chunk in iter_chunk_slices(input_batch["data"])
        ):
            fragment_bytes = batch["data"].to_pylist()
            bounds = np.cumsum([0, *map(len, fragment_bytes)])
            run_starts, anchors, recurs = map(
                np.concatenate,
                zip(*_anchor_runs(b"".join(fragment_bytes), window, anchor_length)),
            )
            starts = np.union1d(run_starts, bounds[:-1])
            run_idx = run_starts.searchsorted(starts, "right") - 1
            row_idx = bounds.searchsorted(starts, "right") - 1
            stops = np.minimum(
                np.append(starts[1:], bounds[-1]), bounds[row_idx + 1] - window + 1
            )
            shift = batch["start"].to_numpy()[row_idx] - bounds[row_idx]
            runs = {
                "anchor": anchors[run_idx].view(np.int64),
                "key": batch["key"].take(row_idx),
                "start": (starts + shift).astype(np.int32),
                "windows": (stops - starts).astype(np.int32),
                "recurs": recurs[run_idx],
            }
            yield pa.record_batch(runs).filter(stops > starts)

    return fragments.mapInArrow(
        scan_partition,
        "anchor long, key binary, start int, windows int, recurs boolean",
    )


def _find_candidate_spans(
    fragments: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return ``(key, home, start, stop)`` for the ranges of window starts whose anchors also occur elsewhere."""
    extract_anchors = partial(
        _extract_anchors, window=window, anchor_length=anchor_length
    )
    # Give each text a pseudorandom, block-aligned offset so that every window has its own global position.
    global_position = F.pmod(
        F.xxhash64("key"), F.lit(2**62 // BLOCK_WINDOWS)
    ) * BLOCK_WINDOWS + F.col("start")
    anchor_stats = with_key_stats(
        extract_anchors(fragments),
        extract_anchors(fragments.sample(SCOUTING_FRACTION, 0)),
        "anchor",
        global_position,
    )
    candidates = anchor_stats.filter(F.col("shared") | F.col("recurs")).withColumns(
        {
            "home": F.col("leader") - F.pmod("leader", F.lit(BLOCK_WINDOWS)),
            "stop": F.col("start") + F.col("windows"),
        }
    )
    spans = merge_spans(candidates, "key", "home").select(
        "key", "home", F.inline(F.arrays_zip("starts", "stops"))
    )
    split_spans = spans.withColumn(
        "start",
        F.explode(F.sequence("starts", F.col("stops") - 1, F.lit(2 * BLOCK_WINDOWS))),
    )
    return split_spans.select(
        "key",
        "home",
        "start",
        F.least(F.col("start") + 2 * BLOCK_WINDOWS, "stops").alias("stop"),
    )


def _marks(stretches: list[dict], window: int) -> Iterator[dict]:
    """Yield the repeated spans, then the fragments (with ``data`` set) that split shards emit for the next iteration."""
    index = RunLengthIndex([span["data"] for span in stretches])
    prev_match_lengths, next_match_lengths = index.matching_statistics()
    in_split_shard = np.repeat(
        [span["tile"] is not None for span in stretches], np.diff(index.starts)
    )
    in_bounds = np.arange(len(prev_match_lengths)) + window < np.repeat(
        index.starts[1:], np.diff(index.starts)
    )
    is_repeated = np.maximum(prev_match_lengths, next_match_lengths) >= window
    is_first_occurrence = in_bounds & (prev_match_lengths < window)
    for carry_forward, mask in (
        (False, is_repeated),
        (True, in_split_shard & is_first_occurrence),
    ):
        starts, stops = find_true_runs(mask)
        row_indices = index.starts.searchsorted(starts, "right") - 1
        spans = (
            np.stack([starts, stops + window - 1], axis=1)
            - index.starts[row_indices, None]
        )
        for row_idx, (start, stop) in zip(row_indices.tolist(), spans.tolist()):
            key, offset, data = itemgetter("key", "start", "data")(stretches[row_idx])
            fragment = data[start:stop] if carry_forward else None
            yield {
                "key": key,
                "start": offset + start,
                "stop": offset + stop,
                "data": fragment,
            }


def _batch_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Buffer whole tiles until they reach ``INDEX_BYTES``, to amortize the cost of building an index."""
    buffer, buffered_bytes = [], 0
    for _, tile in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("home", "tile"),
    ):
        for span in tile:
            buffer.append(span)
            buffered_bytes += len(span["data"])
        if buffered_bytes >= INDEX_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _index_candidate_spans(
    docs: DataFrame, stretches: DataFrame, window: int
) -> DataFrame:
    """Fetch the bytes of the candidate spans, repartition them by shard and tile, and index them."""
    length = F.col("stop") - F.col("start") + window - 1
    tile_bytes = max(TILE_BYTES, 2 * window * BLOCK_WINDOWS)
    oversized_shards = (
        stretches.groupBy("home")
        .agg(tile_count(F.sum(length), tile_bytes).alias("tiles"))
        .filter("tiles > 1")
    )
    tile = F.pmod(F.hash("key", "start"), F.col("tiles"))
    requested_spans = F.collect_list(
        F.struct("home", tile.alias("tile"), "start", length.alias("length"))
    ).alias("wanted")
    requests = materialize(
        lookup_join(stretches, oversized_shards, ["home"], "left")
        .groupBy("key")
        .agg(requested_spans)
    )

    def slice_spans(
        texts: list[bytes], spans_by_text: list[list[dict]]
    ) -> list[list[bytes]]:
        return [
            [text[span["start"] : span["start"] + span["length"]] for span in spans]
            for text, spans in zip(texts, spans_by_text)
        ]

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batch in _batch_tiles(batches):
            yield pa.RecordBatch.from_pylist(
                list(_marks(tile_batch, window)), MARK_SCHEMA
            )

    spans_with_data = F.arrays_zip(
        "wanted",
        map_texts(slice_spans, "array<binary>", "data", "wanted").alias("data"),
    )
    span_rows = (
        join_distinct_texts(docs, requests)
        .select("key", F.inline(spans_with_data))
        .select("key", "wanted.*", "data")
    )
    partitioned = span_rows.repartition(
        get_shuffle_partitions(docs.sparkSession), "home", "tile"
    )
    return partitioned.sortWithinPartitions("home", "tile").mapInArrow(
        index_partition, "key binary, start int, stop int, data binary"
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``(key, starts, stops)`` with each text's maximal byte spans covered by repeated windows."""
    eligible_docs = docs.filter(F.octet_length("text") >= window)
    fragments = eligible_docs.select(
        text_key().alias("key"), F.lit(0).alias("start"), to_utf8("text").alias("data")
    )
    # Identical texts are indexed only once, so whole-text duplicates must be detected here.
    spans = (
        fragments.groupBy("key", "start", F.length("data").alias("stop"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    anchor_length = (window + 1) // 2
    while True:
        candidate_spans = materialize(
            _find_candidate_spans(fragments, window, anchor_length)
        )
        index_results = materialize(
            _index_candidate_spans(eligible_docs, candidate_spans, window)
        )
        spans = spans.unionByName(index_results.filter(F.isnull("data")).drop("data"))
        fragments = index_results.dropna(subset="data").drop("stop")
        anchor_length = window
        if fragments.count() == 0:
            return merge_spans(spans, "key")


def _segments_outside_spans(
    text: bytes, starts: list[int] | None, stops: list[int] | None
) -> list[bytes]:
    return [
        text[start:stop]
        for start, stop in zip([0, *(stops or [])], [*(starts or []), len(text)])
    ]


def _remove_spans_as_bytes(*columns: list) -> list[bytes]:
    return [b"".join(segments) for segments in map(_segments_outside_spans, *columns)]


def _remove_spans_as_text(*columns: list) -> list[str]:
    return [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in map(_segments_outside_spans, *columns)
    ]


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed_spans``, the maximal ``(start, stop)`` byte ranges; ``kept_bytes``, the remaining bytes; and
    ``kept_text``, those bytes decoded, dropping any character split by a span boundary. All occurrences are removed,
    including overlapping ones within a document. Repeats are detected on the original input only.

    Null text is treated as empty, and texts are not truncated. Duplicate rows count as repeats, regardless of id.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("stops").alias("stop"))
    is_unchanged = F.isnull("starts")
    text = to_utf8("row.text")
    udf_args = (F.when(~is_unchanged, text), "starts", "stops")
    new_columns = {
        "removed_spans": F.coalesce(spans, F.array()),
        "kept_bytes": F.when(is_unchanged, text).otherwise(
            map_texts(_remove_spans_as_bytes, "binary", *udf_args)
        ),
        "kept_text": F.when(is_unchanged, text.cast("string")).otherwise(
            map_texts(_remove_spans_as_text, "string", *udf_args)
        ),
    }
    return unpack_columns(
        join_text_results(docs, _find_repeated_spans(docs, min_bytes)), new_columns
    )

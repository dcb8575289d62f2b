"""Cross-document passage deduplication with a count-min sketch prefilter.

The first pass counts sliding word windows in a sketch. Each window is keyed by its minimizer (the ``anchor``
column), the minimum hash of its half-length subwindows, and consecutive windows that share a minimizer are counted
once. This can only overestimate a window's document frequency, and it makes the sketch about 12x smaller. The
second pass groups the candidate duplicate windows by 128-bit digests of their words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.count_min import find_candidate_duplicates
from lakeworks.llm.hashing import reduce_windows, concat_ranges, run_start_mask
from lakeworks.llm.relations import (
    join_distinct_texts,
    merge_spans,
    text_key,
    unpack_columns,
    join_text_results,
)
from lakeworks.llm.words import TokenizedTexts, iter_chunk_slices, map_texts
from lakeworks.sources.workspace import materialize

# Chunk size for the map-side combine, which limits skew: a hot window's digest is shuffled only once per chunk.
COMBINED_BYTES = 4 << 20


def _anchor_runs(texts: list[bytes], width: int) -> pa.Array:
    """Return each text's runs of consecutive windows that share a minimizer, as ``(anchor, start, stop)``."""
    words = TokenizedTexts(texts)
    subwindow_width = (width + 1) // 2
    windows = concat_ranges(
        words.bounds[:-1], np.maximum(words.bounds[1:] - width + 1, words.bounds[:-1])
    )
    anchors = reduce_windows(
        reduce_windows(words.hashes(), subwindow_width),
        width - subwindow_width + 1,
        np.minimum,
    )[windows]
    run_starts = np.flatnonzero(run_start_mask(anchors, words.owners[windows]))
    text_indices = words.owners[windows[run_starts]]
    starts = windows[run_starts] - words.bounds[text_indices]
    columns = [
        anchors[run_starts].view(np.int64),
        starts,
        starts + np.diff(run_starts, append=len(windows)),
    ]
    runs = pa.StructArray.from_arrays(columns, ["anchor", "start", "stop"])
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(np.arange(len(texts) + 1)), runs
    )


def _hash_windows(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Compute two independent 64-bit hashes for each window."""
    return [reduce_windows(words.hashes(seed), width).view(np.int64) for seed in (1, 2)]


def _hash_candidate_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and first offset of each distinct candidate window in each text.

    A window that also occurs under a smaller id in the same chunk is a known duplicate. It needs no digest and is
    marked with a null ``high``.
    """
    for batch in (
        full_batch[chunk]
        for full_batch in batches
        for chunk in iter_chunk_slices(full_batch["data"], COMBINED_BYTES)
    ):
        words = TokenizedTexts(batch["data"].to_pylist())
        offsets = np.repeat(
            words.bounds[:-1], batch["starts"].value_lengths().to_numpy()
        )
        windows = concat_ranges(
            batch["starts"].flatten().to_numpy() + offsets,
            batch["stops"].flatten().to_numpy() + offsets,
        )
        high, low = _hash_windows(words, width)
        windows = windows[np.argsort(high[windows], kind="stable")]
        windows = windows[
            run_start_mask(high[windows], low[windows], words.owners[windows])
        ]
        ids = batch["doc_id"].to_numpy()[words.owners]
        is_run_start = run_start_mask(high[windows], low[windows])
        is_duplicate = np.zeros(len(ids), bool)
        is_duplicate[windows] = (
            ids[windows]
            > np.minimum.reduceat(ids[windows], np.flatnonzero(is_run_start))[
                is_run_start.cumsum() - 1
            ]
        )
        windows.sort()
        yield pa.record_batch(
            {
                "high": pa.array(high[windows], mask=is_duplicate[windows]),
                "low": np.where(is_duplicate[windows], ids[windows], low[windows]),
                "key": batch["key"].take(words.owners[windows]),
                "doc_id": ids[windows],
                "start": (windows - words.bounds[words.owners[windows]]).astype(
                    np.int32
                ),
            }
        )


def _find_duplicate_windows(docs: DataFrame, width: int) -> DataFrame:
    """Find, per text ``key``, the windows that also occur in a document with an id below the text's minimum id.

    If the text appears under several ids, that minimum is returned as ``first_id``.
    """
    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    runs = map_texts(
        partial(_anchor_runs, width=width),
        "array<struct<anchor long, start int, stop int>>",
        "text",
    )
    doc_runs = materialize(
        valid_docs.select(text_key().alias("key"), "doc_id", runs.alias("runs"))
    )
    candidates = find_candidate_duplicates(
        doc_runs.select("key", "doc_id", F.inline("runs")), "anchor"
    )
    windows = join_distinct_texts(
        valid_docs, materialize(merge_spans(candidates, "key"))
    ).mapInArrow(
        partial(_hash_candidate_windows, width=width),
        "high long, low long, key binary, doc_id long, start int",
    )
    with_min_id = windows.withColumn(
        "earliest", F.min("doc_id").over(Window.partitionBy("high", "low"))
    )
    duplicate_windows = with_min_id.filter(
        F.isnull("high") | (F.col("earliest") < F.col("doc_id"))
    )
    id_ranges = doc_runs.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_texts = id_ranges.filter(F.col("first_id") < F.col("last_id")).drop(
        "last_id"
    )
    return merge_spans(
        duplicate_windows.withColumn("stop", F.col("start") + 1), "key"
    ).join(duplicate_texts, "key", "full")


def _remove_windows(
    text: bytes, starts: list[int], stops: list[int], width: int
) -> tuple[int, bytes]:
    """Remove every occurrence of the given windows and return the removed word count and the remaining text.

    Each word is removed together with its trailing whitespace.
    """
    words = TokenizedTexts([text])
    high, low = _hash_windows(words, width)
    targets = concat_ranges(np.array(starts), np.array(stops))
    match_cumsum = np.cumsum(
        np.pad(
            np.isin(high, high[targets]) & np.isin(low, low[targets]),
            (width, width - 1),
        )
    )
    is_removed = match_cumsum[width:] > match_cumsum[:-width]
    span_lengths = np.diff(
        words.starts, prepend=words.text_starts[0], append=words.text_starts[1] - 1
    )
    return (
        int(is_removed.sum()),
        np.frombuffer(text, np.uint8)[
            np.repeat(np.append(True, ~is_removed), span_lengths)
        ].tobytes(),
    )


def _apply(
    texts: list[bytes], starts: list, stops: list, is_copy: list[bool], width: int
) -> list[tuple]:
    results = []
    for text, n_words, span_starts, span_stops, is_duplicate in zip(
        texts, TokenizedTexts(texts).counts.tolist(), starts, stops, is_copy
    ):
        if is_duplicate and n_words >= width:
            results.append((n_words, n_words, b""))
        else:
            results.append(
                (n_words, *_remove_windows(text, span_starts, span_stops, width))
                if span_starts
                else (n_words, 0, text)
            )
    return results


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input. Adds ``n_words``, ``n_removed`` and ``kept_text``, which preserves the spacing of the remaining words.

    A null text has no words. Texts are not truncated. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. A row with a null id is left unchanged and does not affect other rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    result = map_texts(
        partial(_apply, width=window_words),
        "struct<n_words long, n_removed long, kept binary>",
        "row.text",
        F.when(F.isnotnull("doc_id"), F.col("starts")),
        "stops",
        F.col("doc_id") > F.col("first_id"),
    )
    deduplicated = join_text_results(
        docs, _find_duplicate_windows(docs, window_words)
    ).withColumn("result", result)
    new_columns = {
        "n_words": F.col("result.n_words"),
        "n_removed": F.col("result.n_removed"),
        "kept_text": F.col("result.kept").cast("string"),
    }
    return unpack_columns(deduplicated, new_columns)

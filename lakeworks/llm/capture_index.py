"""Build a global capture index, ordered by URL key and time, by merging the sorted runs of many archives."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.llm.hashing import run_start_mask
from lakeworks.llm.relations import pack_columns, unpack_columns
from lakeworks.llm.url_filters import url_host
from lakeworks.operators.joins import lookup_join
from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.workspace import materialize

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """A key that sorts a site's pages together: ``https://www.A.example.org/p?q#f`` gives ``org,example,a)/p?q``."""
    host_labels = F.split(
        F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|:(80|443)$", ""), r"\."
    )
    path_and_query = F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://[^/?#]*/?([^#]*)", 1
    )
    return F.concat(
        F.array_join(F.reverse(host_labels), ","), F.lit(")/"), path_and_query
    )


def merge_sorted_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree (Knuth, 1973), using one comparison per tree level for each item."""
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def has_smaller_head(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    # Run `r` maps to leaf `num_runs + r`. Each internal node stores the run that lost the comparison at that node.
    losers: list[int | None] = [None] * num_runs

    def sift_up(run: int) -> int | None:
        node = (num_runs + run) // 2
        while node and run is not None:
            if losers[node] is None or has_smaller_head(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = None
    for run in range(num_runs):
        winner = sift_up(run)
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        winner = sift_up(winner)


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in one range partition and assign each capture a partition-local row number."""
    if not (buffered := list(batches)):
        return
    table = pa.Table.from_batches(buffered)
    urls, archives = (
        np.array(table[name].to_pylist(), object) for name in ("url_key", "run")
    )
    entries = list(zip(urls, table["time"].to_pylist(), archives, range(len(table))))
    starts = np.flatnonzero(run_start_mask(archives)).tolist()
    order = [
        entry[-1]
        for entry in merge_sorted_runs(
            [entries[a:b] for a, b in zip(starts, [*starts[1:], len(table)])]
        )
    ]
    indices = np.arange(len(table))
    url_starts = np.maximum.accumulate(indices * run_start_mask(urls[order]))
    yield from table.take(order).append_column("place", [indices]).append_column(
        "url_start", [url_starts]
    ).to_batches()


def build_capture_history(captures: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Add ``url_key`` and two zero-based row numbers: ``capture_no`` by key and time, and ``visit_no`` within each key.

    The captures of each ``archive`` form one sorted run. They are range-partitioned into about ``range_rows`` rows
    per partition, so a frequently captured URL may span partitions. Each task merges the runs in its partition.

    Ties on key and time are broken by archive and ``offset``, and duplicate rows get consecutive numbers.
    A null URL gets the same key as an empty one, and a null timestamp is treated as the Unix epoch.
    """
    entries = materialize(
        pack_columns(
            captures,
            url_key=url_key(F.col("url")),
            time=F.coalesce(F.unix_micros("fetched_at"), F.lit(0)),
            run=F.coalesce("archive", F.lit("")),
        )
    )
    num_partitions = max(
        get_shuffle_partitions(captures.sparkSession), entries.count() // range_rows + 1
    )
    partitioned = entries.repartitionByRange(
        num_partitions, "url_key", "time", "run", "row.offset"
    )
    runs = partitioned.sortWithinPartitions("run", "url_key", "time", "row.offset")
    merged_schema = (
        StructType([*runs.schema]).add("place", "long").add("url_start", "long")
    )
    merged = materialize(
        runs.mapInArrow(_merge_range, merged_schema).withColumn(
            "range", F.spark_partition_id()
        )
    )

    # For each partition, compute the number of preceding captures and the position where its last URL key starts.
    bounds = merged.groupBy("range").agg(
        F.max(F.struct("place", "url_key", "url_start")).alias("last")
    )
    row_count = F.col("last.place") + 1
    bounds = materialize(
        bounds.withColumn(
            "before", F.sum(row_count).over(Window.orderBy("range")) - row_count
        )
    )
    url_starts = bounds.groupBy("last.url_key").agg(
        F.min(F.col("before") + F.col("last.url_start")).alias("began")
    )
    joined = lookup_join(
        lookup_join(merged, bounds.select("range", "before"), ["range"]),
        url_starts,
        ["url_key"],
        "left",
    )
    capture_no = F.col("before") + F.col("place")
    visit_no = capture_no - F.coalesce("began", F.col("before") + F.col("url_start"))
    return unpack_columns(
        joined,
        {"url_key": F.col("url_key"), "capture_no": capture_no, "visit_no": visit_no},
    )

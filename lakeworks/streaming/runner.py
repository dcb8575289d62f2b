"""Shared streaming helpers for replaying a table and applying each micro-batch to a stored table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeworks.session import is_local
from lakeworks.sources import filesystem
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.stored_table import StoredTable
from lakeworks.sources.tables import SUCCESS_FILE, write_parquet

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Keep state on executor disks rather than on the heap, and upload only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def replay_as_stream(
    spark: SparkSession,
    path: str,
    landing_path: str,
    schema: str | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Read a Parquet table as a stream of several micro-batches, to backfill a job that later reads live files.

    A table with at least ``num_batches`` files is read in place. Otherwise it is first split into smaller files under
    ``landing_path``, which are reused on restart. If ``schema`` is omitted, it is inferred from the files.
    """
    source_df = spark.read.parquet(path)
    num_files = len(source_df.inputFiles())
    if num_files < num_batches or filesystem.exists(spark, landing_path):
        if not filesystem.exists(spark, join_path(landing_path, SUCCESS_FILE)):
            target_num_files = num_batches * max(source_df.rdd.getNumPartitions(), 1)
            write_parquet(
                source_df,
                landing_path,
                rows_per_file=ceil(source_df.count() / target_num_files),
            )
        path = landing_path
        num_files = len(
            spark.read.schema(source_df.schema).parquet(landing_path).inputFiles()
        )
    files_per_batch = min(max(num_files // num_batches, 1), MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(schema or source_df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the session config when it starts."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each partition has its own state store, and the default 200 partitions overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a tag that is stable across replays.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs indefinitely. Without one it stops after
    processing all available data. Progress is saved under ``checkpoint``.
    """

    def process_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_with_tag)
        .trigger(**trigger)
    )
    with _apply_state_defaults(stream_df.sparkSession):
        return writer.option("checkpointLocation", checkpoint).start()


def start_merge_stream(
    stream_df: DataFrame,
    table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into ``table`` using the table's ``combine`` function."""

    def merge_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if table.holds(batch_tag):
            # A stateful query commits state only when the batch is consumed, so a replayed batch must still be read.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_df, batch_tag)

    return start_foreach_batch(stream_df, merge_batch, checkpoint, interval)

"""Each streaming job matches its batch result, even when interrupted during a micro-batch."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from lakeworks.operators.vector_store import VectorIndex
from lakeworks.plans import streams, streams_sql
from lakeworks.sources.stored_table import AppendedTable, StoredTable
from lakeworks.streaming.telemetry import HourlyUtilization
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    collect_rows,
    scale_dir,
    read_table_rows,
)

REFERENCE_SQL_BY_STREAM = {
    streams.upsert_quotes: streams_sql.CURRENT_QUOTES,
    streams.stage_report: streams_sql.ROUNDED_STAGE_REPORT,
    streams.resource_register: streams_sql.RESOURCE_REGISTRY,
    streams.hourly_load: streams_sql.HOURLY_LOAD,
    streams.device_states: streams_sql.DEVICE_STATES,
    streams.daily_metrics: streams_sql.DAILY_VALUES,
    streams.retrieve: streams_sql.RETRIEVED_CONTEXTS,
}


def run_with_restarts(job, spark, data_dir, output_dir, monkeypatch, fail_after_writes):
    """Fail the job after each given table write (1-based), before the micro-batch commits, and restart it."""
    original_add_methods = {cls: cls.add for cls in (StoredTable, AppendedTable)}
    write_counter = count(1)

    def add_then_fail(table, df, tag=None):
        original_add_methods[type(table)](table, df, tag)
        if next(write_counter) in fail_after_writes:
            raise InterruptedError("stopped by the test")

    for cls in original_add_methods:
        monkeypatch.setattr(cls, "add", add_then_fail)
    for _ in fail_after_writes:
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, output_dir)
    result_df = job(spark, data_dir, output_dir)
    assert len(list(output_dir.glob("progress/commits/[0-9]"))) >= 3
    return result_df


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_STREAM)
def test_stream_matches_batch_result(spark, job):
    data_dir = scale_dir("sf0.001")
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_STREAM[job])


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_STREAM)
def test_stream_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    # The stage report writes three tables per micro-batch, so inject a failure after each write.
    fail_after_writes = (4, 5, 6) if job is streams.stage_report else (2,)
    result_df = run_with_restarts(
        job, spark, awkward_dir, tmp_path, monkeypatch, fail_after_writes
    )
    assert_matches_sql(result_df, awkward_dir, REFERENCE_SQL_BY_STREAM[job])


def test_stage_report_handles_batches_too_large_to_broadcast(
    spark, awkward_dir, no_broadcasts
):
    assert_matches_sql(
        streams.stage_report(spark, awkward_dir),
        awkward_dir,
        streams_sql.ROUNDED_STAGE_REPORT,
    )


def test_multi_file_table_streams_in_any_order_without_staging(
    spark, awkward_dir, tmp_path
):
    quotes_df = spark.read.parquet(f"{awkward_dir}/crm_quotes.parquet")
    quotes_df.repartition(5, "record_no").write.parquet(
        str(tmp_path / "crm_quotes.parquet")
    )
    merged_df = streams.upsert_quotes(spark, str(tmp_path), tmp_path / "out")
    assert_matches_sql(merged_df, awkward_dir, streams_sql.CURRENT_QUOTES)
    assert not (tmp_path / "out" / "landing").exists()


def test_completed_stream_rerun_is_idempotent_without_success_markers(
    spark, awkward_dir, tmp_path, settings
):
    settings("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    streams.daily_metrics(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        streams.daily_metrics(spark, awkward_dir, tmp_path),
        awkward_dir,
        streams_sql.DAILY_VALUES,
    )


def test_restarted_indexing_stores_each_chunk_once_in_nearest_cell(
    spark, awkward_dir, tmp_path, monkeypatch
):
    indexed_df = run_with_restarts(
        streams.index_documents, spark, awkward_dir, tmp_path, monkeypatch, (1, 2)
    )
    expected = [
        (row["doc_id"], chunk_no, text, brute_force.embed_text(text).tolist())
        for row in read_table_rows(awkward_dir, "text_files")
        for chunk_no, (_, text) in enumerate(brute_force.chunks(row["text"]))
    ]
    assert_rows(indexed_df.drop("pk", "cell"), expected, tolerance=1e-6)
    rows = collect_rows(indexed_df)
    centroids = VectorIndex(spark, str(tmp_path / "table")).centroids()
    assert len({row["pk"] for row in rows}) == len(rows)
    assert all(
        row["cell"]
        == brute_force.squared_distances(row["embedding"], centroids).argmin()
        for row in rows
    )


@pytest.mark.parametrize(
    ("max_delay", "polls_of_first_hour"), [(None, 2), ("1 day", 1)]
)
def test_late_polls_are_counted_unless_dropped_by_watermark(
    spark, tmp_path, max_delay, polls_of_first_hour
):
    schema = (
        "poll_id long, host string, polled_at timestamp, exit_code int, raw_text string"
    )
    landing_dir = str(tmp_path / "landing")
    utilization = HourlyUtilization(spark, str(tmp_path / "table"))
    for batch in ([(1, at(1)), (2, at(9))], [(2, at(9)), (3, at(1, 0, 5))]):
        polls_df = spark.createDataFrame(
            [(poll_id, "h", ts, 0, "1, 2, 3") for poll_id, ts in batch], schema
        )
        polls_df.coalesce(1).write.mode("append").parquet(landing_dir)
        stream_df = spark.readStream.schema(schema).parquet(landing_dir)
        utilization.follow(
            stream_df, str(tmp_path / "progress"), max_delay=max_delay
        ).awaitTermination()
    assert_rows(
        utilization.read().select("hour_start", "polls"),
        [(at(1), polls_of_first_hour), (at(9), 1)],
    )


def run_hourly_utilization_stream(spark, base_dir, *batches):
    """Restart the stream for each batch of polls and return the hourly metrics and the last query progress."""
    schema = (
        "poll_id long, host string, polled_at timestamp, exit_code int, raw_text string"
    )
    landing_dir = str(base_dir / "landing")
    utilization = HourlyUtilization(spark, str(base_dir / "table"))
    for polls in batches:
        spark.createDataFrame(polls, schema).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        query = utilization.follow(
            spark.readStream.schema(schema).parquet(landing_dir),
            str(base_dir / "progress"),
        )
        query.awaitTermination()
    return utilization.read(), query.lastProgress


def test_state_store_is_read_once_per_poll_and_once_per_hour(spark, tmp_path):
    polls = [(poll_id, "h", at(1, poll_id % 5), 0, "1, 2, 3") for poll_id in range(40)]
    _, progress = run_hourly_utilization_stream(spark, tmp_path, polls)
    assert sorted(
        operator.customMetrics["rocksdbGetCount"]
        for operator in progress.stateOperators
    ) == [5, 40]


def test_hourly_utilization_handles_null_empty_and_duplicate_polls(spark, tmp_path):
    # The malformed monitor output is synthetic.
    polls = [
        (1, "h", at(1), 0, "10, 5, 9\n\n[N/A], 7"),
        (2, None, at(1), 0, "80, 1, 9"),
        (3, "h", None, 0, "1, 1, 9"),
        (4, "h", at(1), 0, None),
        (5, "h", at(2), 0, " \n"),
        (6, "h", at(2), None, "1, 1, 9"),
    ]
    metrics_df, _ = run_hourly_utilization_stream(
        spark, tmp_path, polls * 2, [], [*polls, (7, "h", at(1, 0, 30), 0, "60, , 9")]
    )
    assert_rows(
        metrics_df, [("h", at(1), 2, 4, 1, 35.0, 7), (None, at(1), 1, 1, 0, 80.0, 1)]
    )

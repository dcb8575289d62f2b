"""Parse and aggregate device telemetry from a GPU fleet.

A *poll* is one run of a host's device monitor: ``(poll_id, host, polled_at, exit_code, raw_text)``, with one
``utilization, memory_used, memory_total`` line per device. Rows with the same ``poll_id`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.sketches import approx_quantile
from lakeworks.functions.text import is_non_blank, strip
from lakeworks.operators.keyed import latest_per_key
from lakeworks.operators.ordered import SLICE_COLUMN, running_sum, assign_range_slices
from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.workspace import materialize

# A device is idle below this utilization, in percent.
IDLE_THRESHOLD = 50
READING_FIELDS = ("utilization", "memory_used", "memory_total")
POLL_COLUMNS = ("poll_id", "host", "polled_at", "exit_code", "raw_text")
POLL_ORDER = ("polled_at", "poll_id")


def _has_readings() -> Column:
    return (F.col("exit_code") == 0) & is_non_blank(F.col("raw_text"))


def device_lines() -> Column:
    """Split a poll's output into one line per device. Failed or blank polls return an empty array."""
    return F.when(_has_readings(), F.split(strip(F.col("raw_text")), "\n")).otherwise(
        F.array()
    )


def _parse_int(field: Column) -> Column:
    # The cast already ignores ASCII whitespace, so trying it first is cheaper than stripping every field.
    value = F.coalesce(field.try_cast("int"), strip(field).try_cast("int"))
    return F.when(field.rlike(r"(?U)\A\s*+[0-9]{1,9}+\s*+\z"), value)


def idle_flags(idle_threshold: int = IDLE_THRESHOLD) -> Column:
    """Return an idle flag for each device in a poll. A device with unparseable utilization is not idle."""
    utilizations = F.transform(
        device_lines(), lambda line: _parse_int(F.substring_index(line, ",", 1))
    )
    return F.transform(
        utilizations,
        lambda utilization: (utilization < idle_threshold).eqNullSafe(True),
    )


def idle_device_numbers(idle_threshold: int = IDLE_THRESHOLD) -> Column:
    """Return the indices of a poll's idle devices in ascending order."""
    return F.array_compact(
        F.transform(
            idle_flags(idle_threshold), lambda is_idle, device: F.when(is_idle, device)
        )
    )


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Remove duplicate polls."""
    return polls.select(*POLL_COLUMNS).distinct()


def get_latest_polls(polls: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest poll per host and ``group_by`` columns, even if it has no readings."""
    return latest_per_key(
        polls.select(*POLL_COLUMNS, *group_by), ["host", *group_by], POLL_ORDER
    )


def parse_readings(polls: DataFrame) -> DataFrame:
    """Parse each poll into one typed row per device. Malformed fields become null without affecting other fields."""
    lines = polls.select("*", F.posexplode(device_lines()).alias("device", "line"))
    fields = {
        name: _parse_int(F.get("fields", position))
        for position, name in enumerate(READING_FIELDS)
    }
    readings = lines.withColumn("fields", F.split("line", ",")).withColumns(fields)
    readings = readings.drop("line", "fields", "raw_text", "exit_code")
    return readings.withColumn(
        "available_memory", F.col("memory_total") - F.col("memory_used")
    )


def failed_polls(polls: DataFrame) -> DataFrame:
    """Return the distinct polls that produced no readings, with the failure reason."""
    reason = F.when(F.col("exit_code") != 0, "monitor_failed").otherwise("no_output")
    return deduplicate_polls(polls.filter(~_has_readings())).withColumn(
        "reason", reason
    )


def find_idle_devices(
    polls: DataFrame, idle_threshold: int = IDLE_THRESHOLD
) -> DataFrame:
    """Return the devices that are idle in their host's latest poll. Only the latest polls are parsed."""
    idle_df = parse_readings(get_latest_polls(polls)).filter(
        F.col("utilization") < idle_threshold
    )
    return idle_df.select(
        "host", "device", "polled_at", "utilization", "available_memory"
    )


def _find_run_boundaries(sliced_df: DataFrame) -> DataFrame:
    """Return the first and last reading of each run with the same idle flag, per device and slice.

    Summing ``readings`` over a run gives its length. Duplicate polls share a dense rank (``place``) and count once.
    """
    window = Window.partitionBy("host", SLICE_COLUMN).orderBy(*POLL_ORDER, "flags")
    polls = sliced_df.select(
        "*",
        F.dense_rank().over(window).alias("place"),
        F.lag("flags").over(window).alias("before"),
        F.lead("flags").over(window).alias("after"),
    )
    is_start, is_end = (
        ~F.get(neighbor, "device").eqNullSafe(F.col("idle"))
        for neighbor in ("before", "after")
    )
    length_delta = F.when(is_end, F.col("place") + 1).otherwise(0) - F.when(
        is_start, F.col("place")
    ).otherwise(0)
    readings = polls.select("*", F.posexplode("flags").alias("device", "idle"))
    return readings.filter(is_start | is_end).withColumn("readings", length_delta)


def _merge_segments(segments: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate segments into one row per host, device and ``keys``."""
    return segments.groupBy("host", "device", *keys).agg(
        F.min("first").alias("first"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
    )


def _runs_within_slices(boundaries: DataFrame) -> DataFrame:
    """Return one row per idle run for each device and slice, plus one for the first non-idle reading, if any.

    A run is ``enclosed`` if its slice has non-idle readings on both sides, so it cannot extend into another slice.
    """
    window = Window.partitionBy("host", "device", SLICE_COLUMN).orderBy("place")
    non_idle_count = F.count_if(~F.col("idle"))
    counts_df = boundaries.select(
        "*",
        non_idle_count.over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(
            "so_far"
        ),
        non_idle_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("total"),
    )
    segments = counts_df.filter(F.col("idle") | (F.col("so_far") == 1))
    segments = segments.withColumns(
        {"first": F.struct(*POLL_ORDER, "place"), "ended_at": F.col("polled_at")}
    )
    is_enclosed = (
        F.col("idle") & (F.col("so_far") > 0) & (F.col("so_far") < F.col("total"))
    )
    return _merge_segments(
        segments, SLICE_COLUMN, "idle", "so_far", is_enclosed.alias("enclosed")
    )


def find_idle_periods(
    polls: DataFrame, idle_threshold: int = IDLE_THRESHOLD
) -> DataFrame:
    """Find every run of consecutive idle readings for each device (gaps and islands).

    Runs are detected within slices of each host's history, and only those at slice boundaries are shuffled again.
    Segments of the same run have the same number of later interruptions, which is zero for an ongoing run.
    """
    # Range partitioning scans its input twice, so materialize first to parse the raw text only once.
    flagged_df = materialize(
        polls.select("host", *POLL_ORDER, idle_flags(idle_threshold).alias("flags"))
    )
    # Polls are exploded to one row per device only after the shuffle, so use more partitions than Spark would choose.
    num_slices = 2 * get_shuffle_partitions(polls.sparkSession)
    sliced_df = assign_range_slices(
        flagged_df.filter(F.size("flags") > 0),
        num_slices,
        "host",
        *map(F.desc, POLL_ORDER)
    )
    runs = materialize(
        _runs_within_slices(
            _find_run_boundaries(sliced_df.repartitionById(num_slices, SLICE_COLUMN))
        )
    )
    # Wrap the key in a struct so it is non-null even when the host is null.
    boundary_runs = runs.filter(~F.col("enclosed")).withColumn(
        "key", F.struct("host", "device")
    )
    counts_df = running_sum(
        boundary_runs,
        "later_interruptions",
        (~F.col("idle")).cast("int"),
        ["key"],
        [F.desc("first")],
    )
    merged_runs = _merge_segments(counts_df.filter("idle"), "later_interruptions")
    columns = [
        "host",
        "device",
        F.col("first.poll_id").alias("first_poll_id"),
        F.col("first.polled_at").alias("started_at"),
        "ended_at",
        "readings",
    ]
    enclosed_runs = runs.filter("enclosed").select(
        *columns, F.lit(False).alias("ongoing")
    )
    return enclosed_runs.union(
        merged_runs.select(
            *columns, (F.col("later_interruptions") == 0).alias("ongoing")
        )
    )


def compute_load_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p50 and p95 utilization and p05 available memory per host using quantile sketches."""
    host_stats = readings.groupBy("host").agg(
        F.count("*").alias("readings"),
        approx_quantile(F.col("utilization"), [0.5, 0.95]).alias("utilization"),
        approx_quantile(F.col("available_memory"), 0.05).alias("available_p05"),
    )
    return host_stats.select(
        "host",
        "readings",
        F.col("utilization")[0].alias("utilization_p50"),
        F.col("utilization")[1].alias("utilization_p95"),
        "available_p05",
    )


def compute_hourly_load(
    readings: DataFrame, idle_threshold: int = IDLE_THRESHOLD
) -> DataFrame:
    """Aggregate utilization metrics per host and UTC hour from batch or streaming readings."""
    hourly_stats = readings.groupBy(
        "host", F.window("polled_at", "1 hour").alias("hour")
    ).agg(
        # Every poll with readings has exactly one reading for device 0.
        F.count_if(F.col("device") == 0).alias("polls"),
        F.count("*").alias("readings"),
        F.count_if(F.col("utilization") < idle_threshold).alias("idle_readings"),
        F.avg("utilization").alias("avg_utilization"),
        F.max("memory_used").alias("max_memory_used"),
    )
    return hourly_stats.select(
        "host", F.col("hour.start").alias("hour_start"), *hourly_stats.columns[2:]
    )

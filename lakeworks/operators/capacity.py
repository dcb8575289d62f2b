"""Capacity reports that compare GPU requests with the fleet's idle devices.

A *job* is ``(job_id, host, submitted_at, priority, gpu_count)``; rows with the same ``job_id`` are duplicates.
These operators only report: each job is evaluated independently, no devices are reserved and no commands are run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.times import seconds_between, utc_hour
from lakeworks.operators.joins import lookup_join
from lakeworks.operators.ordered import asof_join, running_sum, assign_range_slices
from lakeworks.operators.telemetry import (
    IDLE_THRESHOLD,
    POLL_ORDER,
    device_lines,
    idle_device_numbers,
    get_latest_polls,
)


def _select_gpu_requests(jobs: DataFrame, *columns: str) -> DataFrame:
    return jobs.select(
        "job_id", F.coalesce("gpu_count", F.lit(1)).alias("gpu_count"), *columns
    ).distinct()


def _explode_request_sizes(idle_count: Column) -> Column:
    """Generate one row per request size from 1 to ``idle_count``, turning an inequality join into an equi-join."""
    return F.explode(F.when(idle_count > 0, F.sequence(F.lit(1), idle_count))).alias(
        "gpu_count"
    )


def place_jobs(
    jobs: DataFrame, polls: DataFrame, idle_threshold: int = IDLE_THRESHOLD
) -> DataFrame:
    """Assign each job the lowest-numbered idle devices on its host as of submission, or report why it got none."""
    requests = _select_gpu_requests(jobs, "host", "submitted_at")
    capacity = polls.select(
        "host", *POLL_ORDER, idle_device_numbers(idle_threshold).alias("idle")
    )
    matched = asof_join(
        requests, capacity.distinct(), ["host"], "submitted_at", POLL_ORDER
    )
    status = (
        F.when(F.col("gpu_count") < 1, "invalid")
        .when(F.col("poll_id").isNull(), "no_poll")
        .when(F.size("idle") >= F.col("gpu_count"), "placed")
        .otherwise("requeued")
    )
    placements = matched.withColumn("status", status)
    devices = F.array_join(
        F.slice("idle", 1, F.col("gpu_count")).cast("array<string>"), ","
    )
    return placements.select(
        "job_id",
        "host",
        "poll_id",
        "status",
        F.when(F.col("status") == "placed", devices).alias("devices"),
    )


def find_first_capacity(
    jobs: DataFrame, polls: DataFrame, idle_threshold: int = IDLE_THRESHOLD
) -> DataFrame:
    """For each job, find the first poll at or after submission in which its host had enough idle devices."""
    idle_counts = polls.select(
        "host", *POLL_ORDER, F.size(idle_device_numbers(idle_threshold)).alias("idle")
    ).distinct()
    capacity = idle_counts.select(
        "host", *POLL_ORDER, _explode_request_sizes(F.col("idle"))
    )
    requests = _select_gpu_requests(jobs, "host", "submitted_at")
    matched = asof_join(
        requests, capacity, ["host", "gpu_count"], "submitted_at", POLL_ORDER, "forward"
    )
    wait_seconds = seconds_between(F.col("submitted_at"), F.col("polled_at"))
    return matched.select(
        "job_id",
        "poll_id",
        F.col("polled_at").alias("fit_at"),
        wait_seconds.alias("wait_seconds"),
    )


def find_eligible_hosts(
    jobs: DataFrame, polls: DataFrame, idle_threshold: int = IDLE_THRESHOLD
) -> DataFrame:
    """For each job, count the hosts that currently have enough idle devices and return the first by name.

    The result depends only on ``gpu_count``, so it is computed once per request size.
    """
    capacity = (
        get_latest_polls(polls)
        .select("host", idle_device_numbers(idle_threshold).alias("idle"))
        .select("*", _explode_request_sizes(F.size("idle")))
        .groupBy("gpu_count")
        .agg(
            F.count("*").alias("fitting_hosts"),
            F.min("host").alias("first_host"),
            F.min_by(F.slice("idle", 1, F.col("gpu_count")), "host").alias("devices"),
        )
    )
    matched = lookup_join(_select_gpu_requests(jobs), capacity, ["gpu_count"], "left")
    return matched.select("job_id", "fitting_hosts", "first_host", "devices").fillna(
        0, "fitting_hosts"
    )


def rank_backlog(jobs: DataFrame) -> DataFrame:
    """Rank jobs across the fleet and within each host's queue, by ascending ``priority`` and then ``job_id``."""
    sort_keys = [F.asc_nulls_last("priority"), "job_id"]
    # A constant partition key lets the fleet be ranked as one more queue that contains every job.
    distinct_jobs = (
        jobs.select("job_id", "host", "priority")
        .distinct()
        .withColumn("fleet", F.lit(0))
    )
    ranked = assign_range_slices(distinct_jobs, *sort_keys)
    ranked = running_sum(ranked, "fleet_position", F.lit(1), ["fleet"], sort_keys)
    ranked = running_sum(ranked, "host_position", F.lit(1), ["host"], sort_keys)
    return ranked.select(
        "job_id", "host", "priority", "fleet_position", "host_position"
    )


def hourly_demand_and_supply(
    jobs: DataFrame, polls: DataFrame, idle_threshold: int = IDLE_THRESHOLD
) -> DataFrame:
    """Aggregate requested and idle devices by hour, using each host's last poll of the hour."""
    last_polls = get_latest_polls(
        polls.withColumn("hour_start", utc_hour(F.col("polled_at"))), ["hour_start"]
    )
    supply = last_polls.select(
        "hour_start",
        F.lit(1).alias("hosts"),
        F.size(device_lines()).alias("devices"),
        F.size(idle_device_numbers(idle_threshold)).alias("idle_devices"),
    )
    demand = _select_gpu_requests(jobs, "submitted_at").select(
        utc_hour(F.col("submitted_at")).alias("hour_start"),
        (F.col("gpu_count") >= 1).cast("int").alias("jobs"),
        F.greatest("gpu_count", F.lit(0)).alias("requested_devices"),
    )
    combined = supply.unionByName(demand, allowMissingColumns=True).fillna(0)
    return combined.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )

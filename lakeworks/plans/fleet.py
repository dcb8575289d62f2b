"""GPU fleet jobs: device telemetry and capacity analysis."""

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators import capacity, telemetry
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import read_table, repartition_small_scan, write_parquet
from lakeworks.sources.workspace import resolve_output_dir


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gpu_polls")


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gpu_jobs")


def parse_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one typed reading per poll and device. Polls with no readings are written to ``failed_polls``."""
    polls = _read_polls(spark, data_dir)
    write_parquet(
        telemetry.failed_polls(polls),
        join_path(resolve_output_dir(spark, output_dir), "failed_polls"),
    )
    readings = telemetry.parse_readings(telemetry.deduplicate_polls(polls))
    return readings.select(
        "poll_id",
        "device",
        "host",
        "polled_at",
        *telemetry.READING_FIELDS,
        "available_memory"
    )


def idle_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices that are currently idle."""
    return telemetry.find_idle_devices(_read_polls(spark, data_dir))


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the idle periods of each device."""
    return telemetry.find_idle_periods(
        repartition_small_scan(_read_polls(spark, data_dir))
    )


def load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load quantiles for each host."""
    return telemetry.compute_load_quantiles(
        telemetry.parse_readings(
            telemetry.deduplicate_polls(_read_polls(spark, data_dir))
        )
    )


def job_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices each job would be allocated on its host at submission time."""
    return capacity.place_jobs(
        _read_jobs(spark, data_dir), _read_polls(spark, data_dir)
    )


def wait_for_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's wait time until its host has enough idle devices."""
    return capacity.find_first_capacity(
        _read_jobs(spark, data_dir),
        repartition_small_scan(_read_polls(spark, data_dir)),
    )


def fleet_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts that currently have capacity for each job."""
    return capacity.find_eligible_hosts(
        _read_jobs(spark, data_dir), _read_polls(spark, data_dir)
    )


def backlog_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all jobs by priority."""
    return capacity.rank_backlog(_read_jobs(spark, data_dir))


def demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested and idle device counts per hour."""
    return capacity.hourly_demand_and_supply(
        _read_jobs(spark, data_dir), _read_polls(spark, data_dir)
    )

"""Cloud inventory jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import inventory
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import (
    read_table,
    repartition_small_scan,
    write_json,
    write_parquet,
)
from lakeworks.sources.workspace import materialize, resolve_output_dir


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "cloud_responses"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.parse_responses(_read_responses(spark, data_dir))


def resource_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every scan's resources partitioned by service, and write failed API calls to ``errors``."""
    output_path = resolve_output_dir(spark, output_dir)
    pages = materialize(inventory.deduplicate_pages(_read_pages(spark, data_dir)))
    write_parquet(inventory.find_failed_calls(pages), join_path(output_path, "errors"))
    return write_parquet(
        inventory.build_inventory(pages),
        join_path(output_path, "resources"),
        ["service"],
    )


def json_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the resources as JSON partitioned by service, using service-specific field names."""
    resources = inventory.build_inventory(_read_pages(spark, data_dir))
    report = resources.select(
        *inventory.RESOURCE_KEY, inventory.named_attributes().alias("document")
    )
    written = write_json(
        report, join_path(resolve_output_dir(spark, output_dir), "report"), ["service"]
    )
    return written.withColumn("document", F.to_json("document"))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each expected API call per scan: ok, empty, error or missing."""
    return inventory.compute_scan_coverage(_read_pages(spark, data_dir))


def usage_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resource counts and regions by account, scan and service."""
    return inventory.usage_by_service(_read_pages(spark, data_dir))


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources in each account's latest scan by service, region, kind and state."""
    pages = inventory.parse_responses(
        inventory.filter_latest_scans(_read_responses(spark, data_dir))
    )
    return inventory.count_by_state(inventory.build_inventory(pages))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources added, removed or changed between consecutive scans."""
    return inventory.detect_changes(_read_pages(spark, data_dir))

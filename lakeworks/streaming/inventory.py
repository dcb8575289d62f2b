"""An inventory of every cloud resource ever observed, updated incrementally from API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.operators.inventory import (
    find_failed_calls,
    explode_listings,
    parse_responses,
)
from lakeworks.session import run_concurrently
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.stored_table import StoredTable
from lakeworks.sources.tables import repartition_small_scan
from lakeworks.sources.workspace import materialize
from lakeworks.streaming.runner import start_foreach_batch

RESOURCE_KEY = ("cloud_account", "service", "region", "resource_id")


def _extract_observations(pages_df: DataFrame) -> DataFrame:
    return explode_listings(pages_df).select(
        *RESOURCE_KEY,
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.struct("scan_no", "response_id", "position", "kind", "state").alias("latest"),
    )


def _merge_observations(sightings: DataFrame) -> DataFrame:
    """Aggregate per resource using only min and max, so duplicates and arrival order do not affect the result."""
    return sightings.groupBy(*RESOURCE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("latest").alias("latest"),
    )


class ResourceInventory:
    """The resource inventory and failed API calls, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.sightings = StoredTable(
            spark, join_path(path, "register"), _merge_observations, RESOURCE_KEY
        )
        self.errors = StoredTable(
            spark, join_path(path, "errors"), keys=["response_id"]
        )

    def follow(
        self, responses_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that merges a stream of responses into the inventory."""
        return start_foreach_batch(responses_df, self._apply, checkpoint, interval)

    def _apply(self, responses_df: DataFrame, batch_tag: str) -> None:
        pages_df = materialize(parse_responses(repartition_small_scan(responses_df)))
        outputs = {
            self.sightings: _extract_observations(pages_df),
            self.errors: find_failed_calls(pages_df),
        }
        pending_tables = [table for table in outputs if not table.holds(batch_tag)]
        run_concurrently(
            pages_df.sparkSession,
            lambda table: table.add(outputs[table], batch_tag),
            pending_tables,
        )

    def read(self) -> DataFrame:
        """Return each resource with its first and last seen times, and the kind and state from its latest scan."""
        last_scan_no = F.col("latest.scan_no").alias("last_scan_no")
        return self.sightings.read().select(
            *RESOURCE_KEY,
            "first_seen",
            "last_seen",
            last_scan_no,
            "latest.kind",
            "latest.state",
        )

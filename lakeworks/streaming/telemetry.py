"""Fleet metrics updated incrementally from a stream of polls, which may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.operators.keyed import latest_per_key
from lakeworks.operators.telemetry import (
    IDLE_THRESHOLD,
    POLL_COLUMNS,
    POLL_ORDER,
    compute_hourly_load,
    parse_readings,
)
from lakeworks.sources.stored_table import StoredTable
from lakeworks.streaming.runner import start_merge_stream


class HourlyUtilization:
    """Utilization per host and hour, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        keys = ["host", "hour_start"]
        # An hour's reading count only increases, so the row with the highest count is the latest.
        self.table = StoredTable(
            spark, path, lambda df: latest_per_key(df, keys, ["readings"]), keys
        )

    def follow(
        self,
        polls_df: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        max_delay: str | None = None,
    ) -> StreamingQuery:
        """Start a query that deduplicates polls and aggregates them by host and hour.

        By default there is no watermark, so late polls are counted and state keeps one key per poll indefinitely.
        A ``max_delay`` such as ``"3 days"`` bounds the state, but polls that arrive later than that are dropped.
        """
        polls_df = polls_df.select(*POLL_COLUMNS)
        if max_delay:
            polls_df = polls_df.withWatermark("polled_at", max_delay)
        hourly_load_df = compute_hourly_load(
            parse_readings(polls_df.dropDuplicates(list(POLL_ORDER)))
        )
        return start_merge_stream(hourly_load_df, self.table, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the current hourly utilization metrics."""
        return self.table.read()


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("host", "device").agg(
        F.max("latest").alias("latest"), F.max("last_busy_at").alias("last_busy_at")
    )


class DeviceStates:
    """Each device's latest reading and last busy time, stored at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, idle_below: int = IDLE_THRESHOLD
    ):
        self.table = StoredTable(spark, path, _merge_states, ["host", "device"])
        self.idle_below = idle_below

    def follow(
        self, polls_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that merges polls. Both values use max, so duplicate and late polls need no special handling."""
        states_df = parse_readings(polls_df).select(
            "host",
            "device",
            F.struct(*POLL_ORDER, "utilization", "available_memory").alias("latest"),
            F.when(F.col("utilization") >= self.idle_below, F.col("polled_at")).alias(
                "last_busy_at"
            ),
        )
        return start_merge_stream(states_df, self.table, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the current state of each device."""
        is_idle = F.coalesce(
            F.col("latest.utilization") < self.idle_below, F.lit(False)
        ).alias("idle")
        return self.table.read().select(
            "host",
            "device",
            "latest.polled_at",
            "latest.utilization",
            "latest.available_memory",
            is_idle,
            "last_busy_at",
        )

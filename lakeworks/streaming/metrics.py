"""Daily aggregates for a metric request, updated incrementally as events arrive."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeworks.operators.keyed import latest_per_key
from lakeworks.operators.metrics import GROUP_BY, Dataset, MetricRequest, answer_request
from lakeworks.sources.stored_table import StoredTable
from lakeworks.streaming.runner import start_merge_stream


class IncrementalMetricReport:
    """Daily aggregates for a request, stored at ``path``. The results always include ``row_count``."""

    def __init__(self, spark: SparkSession, path: str, request: MetricRequest):
        self.request = replace(request, metrics=["count", *request.metrics])
        keys = [
            "day",
            *(name for name, value in request.dimensions.items() if value == GROUP_BY),
        ]
        # A group's row count only increases, so the result with the highest count is the latest.
        self.table = StoredTable(
            spark, path, lambda df: latest_per_key(df, keys, ["row_count"]), keys
        )

    def follow(
        self,
        datasets: Mapping[str, Dataset],
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that aggregates a streaming dataset. Late events are never dropped."""
        return start_merge_stream(
            answer_request(self.request, datasets, per_day=True),
            self.table,
            checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the current daily aggregates."""
        return self.table.read()

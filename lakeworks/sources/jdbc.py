"""Parallel reads of a warehouse table over JDBC, as a source for migration."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession

FETCH_ROWS = 10_000


def _range_partition_options(
    column: str, lower: object, upper: object, row_count: int, rows_per_task: int
) -> dict[str, str]:
    """Build JDBC options for range partitions of about ``rows_per_task`` rows. Empty if ``column`` has no values."""
    if lower is None:
        return {}
    num_partitions = ceil(row_count / rows_per_task)
    return {
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
    }


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    options: Mapping[str, str] | None = None,
    rows_per_task: int = 5_000_000,
) -> DataFrame:
    """Read ``table``, range-partitioned on a numeric, date or timestamp column, ideally its primary key.

    The bounds query is pushed down to the warehouse. Rows with a null in that column go to the first partition.
    """

    def create_reader():
        return (
            spark.read.format("jdbc")
            .options(url=url, fetchsize=FETCH_ROWS)
            .options(**(options or {}))
        )

    bounds_query = f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi, count(*) AS n FROM {table}"
    lower, upper, row_count = (
        create_reader().option("query", bounds_query).load().first()
    )
    return (
        create_reader()
        .options(
            dbtable=table,
            **_range_partition_options(
                partition_column, lower, upper, row_count, rows_per_task
            ),
        )
        .load()
    )

"""Read input tables and write unversioned output directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeworks.sources.filesystem import join_path
from lakeworks.sources.workspace import materialize

# Spark writes this marker when a write commits. Restarts rely on it, so every Parquet write enables it.
SUCCESS_FILE = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame, reread: bool = False) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Set ``reread`` to checkpoint the result for reuse. A scan with more partitions than cores is returned
    unchanged, so large inputs are neither shuffled nor checkpointed.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism:
        return df
    return (
        materialize(df.repartition(parallelism))
        if reread
        else df.repartition(parallelism)
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rows_per_file: int = 0
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and read the result back. ``rows_per_file=0`` means no limit."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=rows_per_file
    )
    writer.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_json(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as JSON Lines and read the result back."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **JSON_OPTIONS
    )
    writer.partitionBy(*partition_by).json(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**JSON_OPTIONS)
        .json(path)
        .select(*rows.columns)
    )

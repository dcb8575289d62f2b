"""Migrate warehouse tables to a catalog through staged Parquet files and validate the result."""

import logging
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import run_concurrently
from lakeworks.sources.files import list_data_files
from lakeworks.sources.filesystem import join_path, remove, safe_name
from lakeworks.sources.tables import write_parquet

log = logging.getLogger(__name__)

MAX_FILE_BYTES = 100 * 1024 * 1024
# Target this fraction of the size limit, because file size can only be controlled indirectly through row count.
TARGET_FILL_RATIO = 0.7
SIZE_SAMPLE_ROWS = 1_000
FILES_PER_SPLIT = 10_000
REPORT_SCHEMA = (
    "table_name string, source_rows bigint, target_rows bigint, matched boolean, "
    "target_columns array<string>, data_files bigint, error string"
)


def _estimate_compressed_row_bytes(df: DataFrame) -> float:
    lines = [
        line for (line,) in df.select(F.to_json(F.struct("*"))).take(SIZE_SAMPLE_ROWS)
    ]
    return len(zlib.compress("".join(lines).encode(), 1)) / max(len(lines), 1)


def export_table(
    df: DataFrame, output_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Overwrite ``output_dir`` with ``df`` as Parquet files of at most ``max_file_bytes``, and read them back.

    The source is exported once, using an estimated row count per file. Only oversized files are reread and
    split into smaller ones.
    """
    spark = df.sparkSession
    write_parquet(
        df,
        output_dir,
        rows_per_file=max(
            int(
                TARGET_FILL_RATIO * max_file_bytes / _estimate_compressed_row_bytes(df)
            ),
            1,
        ),
    )
    while (
        oversized := list_data_files(spark, output_dir)
        .filter(F.col("bytes") > max_file_bytes)
        .take(FILES_PER_SPLIT)
    ):
        _split_files(
            spark, [unquote(file.uri) for file in oversized], output_dir, max_file_bytes
        )
    return spark.read.schema(df.schema).parquet(output_dir)


def _split_files(
    spark: SparkSession,
    oversized_paths: list[str],
    output_dir: str,
    max_file_bytes: int,
) -> None:
    df = spark.read.parquet(*oversized_paths)
    file_stats = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    min_rows, row_bytes = file_stats.agg(
        F.min("count"), F.max(F.col("file_size") / F.col("count"))
    ).first()
    if (min_rows or 1) == 1:
        raise ValueError(
            f"a file with one row is over the cap of {max_file_bytes} bytes"
        )
    df.write.option(
        "maxRecordsPerFile", max(int(TARGET_FILL_RATIO * max_file_bytes / row_bytes), 1)
    ).parquet(output_dir, "append")
    for path in oversized_paths:
        remove(spark, path)


def distribute_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance partitions by ``columns``, splitting skewed keys across tasks."""
    return df.hint("rebalance", *columns) if columns else df


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace whose tables are stored under ``path``, in any format the session can write."""

    spark: SparkSession
    namespace: str
    path: str
    table_format: str = "parquet"

    def location(self, name: str) -> str:
        """Return the table's data directory."""
        return join_path(self.path, safe_name(name))

    def create_namespace(self) -> None:
        """Create the namespace if it does not exist."""
        statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path"
        self.spark.sql(statement, args={"name": self.namespace, "path": self.path})

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace the catalog table from ``df``."""
        self.create_namespace()
        writer = (
            df.write.format(self.table_format)
            .mode("overwrite")
            .option("path", self.location(name))
        )
        writer.saveAsTable(f"{self.namespace}.{name}")

    def read(self, name: str) -> DataFrame:
        """Read the catalog table."""
        return self.spark.table(f"{self.namespace}.{name}")


def load_staged(
    warehouse: Warehouse,
    name: str,
    staged_path: str,
    renames: Mapping[str, str] | None = None,
    distribution: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a catalog table from staged files and return it. Renames of missing columns are ignored."""
    staged_df = warehouse.spark.read.parquet(staged_path).withColumnsRenamed(
        dict(renames or {})
    )
    warehouse.replace(name, distribute_by(staged_df, distribution))
    return warehouse.read(name)


def compare_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return the source and target row counts for each named pair, and whether they match."""

    def count_rows(name: str, df: DataFrame, side: str) -> DataFrame:
        return df.agg(F.count("*").alias(side)).withColumn("table_name", F.lit(name))

    sides = ("source_rows", "target_rows")
    counts = (
        count_rows(name, df, side)
        for name, pair in pairs.items()
        for df, side in zip(pair, sides)
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts)
        .groupBy("table_name")
        .agg(*(F.max(side).alias(side) for side in sides))
        .withColumn("missing_rows", F.col("source_rows") - F.col("target_rows"))
        .withColumn("matched", F.col("missing_rows") == 0)
    )


def compare_contents(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare checksums for each column and for whole rows (reported as ``*``), without a join or sort.

    Each side is aggregated to hash sums in one scan. Columns are matched by position, so renames do not matter.
    """
    if (
        source.schema.simpleString()
        != target.toDF(*source.columns).schema.simpleString()
    ):
        raise ValueError(
            f"the types differ: {source.schema.simpleString()} and {target.schema.simpleString()}"
        )

    def compute_checksums(df: DataFrame, side: str) -> DataFrame:
        columns = [df[position] for position in range(len(df.columns))]
        # xxhash64 skips nulls, so include each column's null flag in the row hash.
        row_struct = F.struct(*columns, *(column.isNull() for column in columns))
        summaries = (
            F.struct(
                F.count(column).alias("values"),
                F.sum(F.xxhash64(column).cast("decimal(38)")).alias("checksum"),
            )
            for column in (*columns, row_struct)
        )
        summary_map = F.map_from_arrays(
            F.lit([*target.columns, "*"]), F.array(*summaries)
        )
        return df.agg(summary_map.alias("digests")).select(
            F.explode("digests").alias("column_name", side)
        )

    checksums = compute_checksums(source, "source").unionByName(
        compute_checksums(target, "target"), allowMissingColumns=True
    )
    comparison_df = checksums.groupBy("column_name").agg(
        F.max("source").alias("source"), F.max("target").alias("target")
    )
    return comparison_df.select(
        "column_name",
        F.col("source.values").alias("source_values"),
        F.col("target.values").alias("target_values"),
        (F.col("source") == F.col("target")).alias("matched"),
    )


def compute_file_stats(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Compute row, file and byte counts for every Parquet directory under a warehouse, recursively.

    ``table_name`` is the top-level directory and ``subfolder`` the remaining path. Row counts come from file footers.
    """
    footers = (
        spark.read.schema("unread int")
        .option("recursiveFileLookup", True)
        .parquet(warehouse_path)
    )
    row_counts = footers.groupBy(F.col("_metadata.file_path").alias("uri")).count()
    folders = F.col("folders")
    return (
        list_data_files(spark, warehouse_path)
        .join(row_counts, "uri", "left")
        .groupBy(
            F.get(folders, 0).alias("table_name"),
            F.array_join(F.slice(folders, 2, F.size(folders)), "/").alias("subfolder"),
        )
        .agg(
            F.sum(F.coalesce("count", F.lit(0))).alias("n_rows"),
            F.count("*").alias("data_files"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )


@dataclass(frozen=True)
class TableMigration:
    """A table to migrate. ``source`` opens it lazily, so an unreadable source fails only this migration."""

    name: str
    source: Callable[[], DataFrame]
    renames: Mapping[str, str] = field(default_factory=dict)
    distribution: Sequence[str] = ()


def migrate(
    migrations: Sequence[TableMigration],
    staging_path: str,
    warehouse: Warehouse,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Export, load and validate each table, and return a report with one row per table.

    A failure or row count mismatch sets ``matched`` to false and records an ``error`` without stopping other
    tables. Every step overwrites its output, so an interrupted migration can be completed by rerunning it.
    """

    def migrate_table(migration: TableMigration) -> dict:
        report = {"table_name": migration.name, "matched": False}
        try:
            source = migration.source()
            staged_path = join_path(staging_path, safe_name(migration.name))
            export_table(source, staged_path, max_file_bytes)
            target = load_staged(
                warehouse,
                migration.name,
                staged_path,
                migration.renames,
                migration.distribution,
            )
            report |= (
                compare_counts({migration.name: (source, target)})
                .drop("missing_rows")
                .first()
                .asDict()
            )
            report["target_columns"] = target.columns
            report["data_files"] = list_data_files(
                warehouse.spark, warehouse.location(migration.name)
            ).count()
            report["error"] = None if report["matched"] else "the row counts differ"
        except Exception as exc:
            report |= {"matched": False, "error": f"{type(exc).__name__}: {exc}"}
        if report["error"]:
            log.error("migration of %s failed: %s", migration.name, report["error"])
        return report

    return warehouse.spark.createDataFrame(
        run_concurrently(warehouse.spark, migrate_table, migrations), REPORT_SCHEMA
    )

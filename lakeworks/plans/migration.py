"""Migration jobs: exports with a file size limit, catalog loads and validation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.migration import (
    MAX_FILE_BYTES,
    TableMigration,
    Warehouse,
    compare_contents,
    export_table,
    load_staged,
    migrate,
)
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import read_table, table_path
from lakeworks.sources.workspace import resolve_output_dir

NAMESPACE = "lakehouse"
# Tables to migrate, mapped to their distribution keys.
SALES_TABLES = {
    "customer": "c_nationkey",
    "orders": "o_orderstatus",
    "lineitem": "l_orderkey",
}
SALES_RENAMES = {"o_totalprice": "total_price"}
ORDER_RENAMES = {"total_amount": "order_total", "legacy_code": "source_code"}


def _build_sales_migrations(
    spark: SparkSession, data_dir: str
) -> Sequence[TableMigration]:
    return [
        TableMigration(
            name,
            partial(read_table, spark, data_dir, name),
            SALES_RENAMES,
            [distribution_key],
        )
        for name, distribution_key in SALES_TABLES.items()
    ]


def migrate_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the sales tables to the catalog and report on each. Failures are logged and reported as unmatched."""
    output_path = resolve_output_dir(spark, output_dir)
    warehouse = Warehouse(spark, NAMESPACE, join_path(output_path, "warehouse"))
    return migrate(
        _build_sales_migrations(spark, data_dir),
        join_path(output_path, "staging"),
        warehouse,
    ).drop("error")


def verify_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the sales tables, then reconcile every column, since equal row counts do not guarantee equal values."""
    report = migrate_tables(spark, data_dir, output_dir).take(len(SALES_TABLES))
    if failed_tables := [row["table_name"] for row in report if not row["matched"]]:
        raise RuntimeError(f"the migration of {failed_tables} failed")

    def reconcile_table(name: str) -> DataFrame:
        comparison = compare_contents(
            read_table(spark, data_dir, name), spark.table(f"{NAMESPACE}.{name}")
        )
        return comparison.select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(reconcile_table, SALES_TABLES))


def export_polls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    runs: int = 2,
) -> DataFrame:
    """Export the polls to size-limited files and return each exported row with its file name and size.

    Multiple ``runs`` simulate a retry: the directory must end up containing only the last export.
    """
    polls = read_table(spark, data_dir, "gpu_polls")
    export_path = join_path(resolve_output_dir(spark, output_dir), "gpu_polls")
    *_, exported = (
        export_table(polls, export_path, max_file_bytes) for _ in range(runs)
    )
    metadata = F.col("_metadata")
    return exported.withColumns(
        {"export_file": metadata["file_name"], "file_bytes": metadata["file_size"]}
    )


def load_staged_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Overwrite the catalog's order table with the staged orders, renaming columns and distributing by account.

    Multiple ``runs`` simulate a retry, which must not duplicate any rows.
    """
    warehouse = Warehouse(
        spark, NAMESPACE, join_path(resolve_output_dir(spark, output_dir), "warehouse")
    )
    for _ in range(runs):
        load_staged(
            warehouse,
            "crm_orders",
            table_path(data_dir, "crm_orders"),
            ORDER_RENAMES,
            ["account_id"],
        )
    return warehouse.read("crm_orders")

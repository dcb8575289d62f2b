"""Test size-limited exports, catalog loads and migration validation."""

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.migration import (
    TableMigration,
    Warehouse,
    compare_contents,
    compare_counts,
    distribute_by,
    export_table,
    compute_file_stats,
    migrate,
)
from lakeworks.plans import migration, migration_sql
from tests.support import assert_matches_sql, assert_rows, collect_rows, scale_dir


def test_migration_is_idempotent(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    migration.migrate_tables(spark, data_dir, tmp_path)
    report_df = migration.migrate_tables(spark, data_dir, tmp_path)
    assert_matches_sql(
        report_df.drop("target_columns", "data_files"),
        data_dir,
        migration_sql.MIGRATED_ROW_COUNTS,
    )
    assert_matches_sql(
        spark.table("lakehouse.orders"),
        data_dir,
        "SELECT * RENAME (o_totalprice AS total_price) FROM orders",
    )
    for row in collect_rows(report_df):
        assert (
            row["target_columns"]
            == spark.table(f"lakehouse.{row['table_name']}").columns
        )
        assert row["data_files"] == len(
            list((tmp_path / "warehouse" / row["table_name"]).glob("*.parquet"))
        )


def test_migration_reports_failed_table_and_continues(spark, tmp_path):
    migrations = [
        TableMigration("absent", lambda: spark.read.parquet(str(tmp_path / "nowhere"))),
        TableMigration("empty", lambda: spark.range(0)),
    ]
    absent_result, empty_result = collect_rows(
        migrate(
            migrations,
            str(tmp_path / "staging"),
            Warehouse(spark, "trial", str(tmp_path / "tables")),
        )
    )
    assert not absent_result["matched"] and "PATH_NOT_FOUND" in absent_result["error"]
    assert (
        empty_result["source_rows"],
        empty_result["target_rows"],
        empty_result["matched"],
        empty_result["error"],
    ) == (0, 0, True, None)


def test_export_overwrites_previous_output_and_respects_max_file_size(spark, tmp_path):
    data_dir = scale_dir("sf0.01")
    migration.export_polls(spark, data_dir, tmp_path)
    exported_df = migration.export_polls(
        spark, data_dir, tmp_path, max_file_bytes=40_000
    )
    assert_matches_sql(
        exported_df.drop("export_file", "file_bytes"),
        data_dir,
        migration_sql.EXPORTED_POLLS,
    )
    file_sizes = [
        (path.name, path.stat().st_size)
        for path in (tmp_path / "gpu_polls").glob("*.parquet")
    ]
    assert_rows(exported_df.select("export_file", "file_bytes").distinct(), file_sizes)
    assert len(file_sizes) > 1 and max(size for _, size in file_sizes) <= 40_000


def test_export_respects_max_file_size_when_leading_rows_are_small(spark, tmp_path):
    df = spark.range(4000, numPartitions=1).select(
        F.when(F.col("id") > 2000, F.sha2(F.col("id").cast("string"), 512)).alias("x")
    )
    assert export_table(df, str(tmp_path), 50_000).count() == 4000
    assert max(path.stat().st_size for path in tmp_path.glob("*.parquet")) <= 50_000
    with pytest.raises(ValueError, match="one row"):
        export_table(spark.range(1), str(tmp_path), 10)


def test_skewed_key_is_distributed_across_partitions(spark, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k")
    df = spark.range(200_000, numPartitions=8).withColumn(
        "account", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    distributed_df = distribute_by(df, ["account"]).select(
        "account", "id", F.spark_partition_id().alias("task")
    )
    assert (
        len(
            {
                row["task"]
                for row in collect_rows(distributed_df)
                if row["account"] is None
            }
        )
        > 2
    )


def test_compare_counts_detects_missing_row(spark):
    table_pairs = {
        "whole": (spark.range(3), spark.range(3)),
        "short": (spark.range(3), spark.range(2)),
    }
    assert_rows(
        compare_counts(table_pairs),
        [("whole", 3, 3, 0, True), ("short", 3, 2, 1, False)],
    )


@pytest.mark.parametrize(
    ("copied", "mismatched"),
    [
        ([(None, "x"), ("a", "b"), ("x", None), ("a", "b")], []),
        ([("a", "b"), ("a", "B"), ("x", None), (None, "x")], ["*", "renamed"]),
        ([("a", "b"), ("a", "b"), ("x", "x"), (None, None)], ["*"]),
        ([("x", None), (None, "x")], ["*", "left", "renamed"]),
    ],
)
def test_compare_contents_detects_modified_swapped_and_missing_values(
    spark, copied, mismatched
):
    source_df = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("x", None), (None, "x")], "left string, right string"
    )
    checks = collect_rows(
        compare_contents(
            source_df, spark.createDataFrame(copied, "left string, renamed string")
        )
    )
    assert (
        len(checks) == 3
        and sorted(row["column_name"] for row in checks if not row["matched"])
        == mismatched
    )


def test_migrated_tables_pass_content_validation(spark):
    checks = collect_rows(migration.verify_migration(spark, scale_dir("sf0.001")))
    assert all(row["matched"] and row["source_values"] for row in checks)
    assert ("orders", "total_price") in {
        (row["table_name"], row["column_name"]) for row in checks
    }


def test_file_stats_match_files_on_disk(spark, tmp_path):
    root = tmp_path / "ware house"
    df = spark.range(10, numPartitions=2).withColumn("odd", F.col("id") % 2)
    df.write.partitionBy("odd").parquet(str(root / "split"))
    spark.range(0).write.parquet(str(root / "empty"))

    def get_expected_stats(table, partition_dir, row_count):
        sizes = [
            path.stat().st_size
            for path in (root / table / partition_dir).glob("*.parquet")
        ]
        return table, partition_dir, row_count, len(sizes), sum(sizes), max(sizes)

    partitions = [("split", "odd=0", 5), ("split", "odd=1", 5), ("empty", "", 0)]
    assert_rows(
        compute_file_stats(spark, str(root)),
        [get_expected_stats(*partition) for partition in partitions],
    )


def test_export_writes_source_once_when_leading_rows_are_unrepresentative(
    spark, tmp_path, stored_plans
):
    high_entropy_text = F.concat(
        *(F.sha2(F.concat_ws("-", "id", F.lit(salt)), 512) for salt in range(4))
    )
    df = spark.range(0, 6000, 1, 3).withColumn(
        "text", F.when(F.col("id") >= 4000, high_entropy_text)
    )
    exported_df = export_table(df, str(tmp_path / "an export"), max_file_bytes=100_000)
    assert_rows(exported_df, collect_rows(df))
    assert max(path.stat().st_size for path in tmp_path.rglob("*.parquet")) <= 100_000
    assert (
        len(stored_plans) > 1
        and ["Range (" in plan for plan in stored_plans].count(True) == 1
    )

"""Test stored tables, file I/O and other sources and sinks."""

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeworks.operators.crm_ingest import select_fields, explode_pages
from lakeworks.operators.keyed import latest_per_key
from lakeworks.sources.files import list_data_files, read_text_files, write_files
from lakeworks.sources.jdbc import read_jdbc_table
from lakeworks.sources.paged_api import fetch_pages
from lakeworks.sources.stored_table import AppendedTable, StoredTable
from lakeworks.sources.tables import repartition_small_scan, write_json, write_parquet
from lakeworks.sources.workspace import resolve_output_dir, get_shared_dir
from tests.support import assert_rows, at


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert_rows(table.read(), [(0,), (1,), (2,)])
    table.replace(table.read().filter("id > 0"))
    assert_rows(table.read(), [(1,), (2,)])
    assert len(table.obsolete_folders()) == 2


def test_external_readers_see_one_row_per_key_after_each_upsert(
    spark, tmp_path, stored_plans
):
    deduplicate = partial(latest_per_key, keys=["id"], order=["version"])
    table = StoredTable(
        spark, str(tmp_path / "it's here"), deduplicate, ["id"], name="merged_versions"
    )
    for version, (start, stop) in [
        (0, (0, 50_000)),
        (2, (0, 4)),
        (1, (3, 5)),
        (3, (2, 3)),
    ]:
        batch_df = spark.range(start, stop).select(
            F.nullif("id", F.lit(0)).alias("id"), F.lit(version).alias("version")
        )
        table.add(batch_df, f"batch-{version}")
        assert table.holds(f"batch-{version}")
        assert (
            spark.table("merged_versions").count()
            == spark.read.parquet(table.location()).count()
            == 50_000
        )
    assert_rows(
        table.read().filter("version > 0"), [(None, 2), (1, 2), (2, 3), (3, 2), (4, 1)]
    )
    assert "LeftAnti" in stored_plans[-1]

    location = table.location()
    table.add(table.read().limit(0))
    assert table.location() == location


def test_table_instance_deletes_only_its_own_old_versions(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1), "earlier-run")
    table = StoredTable(spark, str(tmp_path), file_format="orc")
    for tag in "abcd":
        table.replace(spark.range(2), tag)
    assert [path.name.split(".")[1] for path in sorted(tmp_path.iterdir())] == [
        "earlier-run",
        "c",
        "d",
    ]
    assert spark.read.orc(table.location()).count() == 2


def test_appended_batches_are_readable_as_partitioned_parquet(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path), cluster_by="cell", max_batches=3)
    batch_df = spark.range(4).withColumn("cell", (F.col("id") % 2).cast("int"))
    table.replace(batch_df.limit(0))
    with pytest.raises(PySparkException):
        table.add(batch_df.filter(F.assert_true(F.col("id") < 3).isNull()))
    assert table.read().count() == 0
    for batch_no in range(1, 5):
        table.add(batch_df, f"batch-{batch_no}")
        assert (
            table.holds(f"batch-{batch_no}")
            and spark.read.parquet(table.location()).count() == 4 * batch_no
        )
    assert_rows(table.read().filter("cell = 1"), [(1, 1), (3, 1)] * 4)
    assert len(table.obsolete_folders()) == 1


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    assert resolve_output_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert resolve_output_dir(spark) != resolve_output_dir(spark)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_small_scan(large_df) is large_df
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize("write", [write_parquet, write_json])
def test_write_overwrites_all_existing_partitions(spark, tmp_path, settings, write):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    timestamp = at(1).replace(microsecond=123_456)
    for partition in ("old", "007"):
        written_df = write(
            spark.createDataFrame(
                [(partition, timestamp)], "part string, time timestamp"
            ),
            str(tmp_path),
            ["part"],
        )
    assert_rows(written_df, [("007", timestamp)])


def test_read_text_files_preserves_full_contents(spark, tmp_path):
    contents = {
        "a b+%20.txt": "﻿ é\r\nline two \n",
        "blank.txt": " ",
        "empty.txt": "",
        "c.TXT": "x",
        "d.txt.bak": "x",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    # Synthetic test file containing invalid UTF-8.
    (tmp_path / "latin.txt").write_bytes(b"caf\xe9")
    expected = [
        (name, contents[name], len(contents[name].encode()))
        for name in ("a b+%20.txt", "blank.txt")
    ]
    assert_rows(
        read_text_files(spark, str(tmp_path)),
        [*expected, ("latin.txt", "caf\N{REPLACEMENT CHARACTER}", 4)],
    )


def test_write_files_prevents_path_traversal(spark, tmp_path):
    output_dir = tmp_path / "out put"
    names_df = spark.createDataFrame(
        [("..",), ("../up",), ("/root",), ("",), ("x" * 400,), ("plain.gz",)],
        "name string",
    )
    for _ in range(2):
        write_files(
            names_df, str(output_dir), [F.lit("sub"), F.col("name")], F.lit(b"bytes")
        )
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert [(path.parent, path.read_bytes()) for path in files] == [
        (output_dir / "sub", b"bytes")
    ] * 6
    assert Path(output_dir, "sub", "plain.gz") in files
    assert {
        tuple(row["folders"])
        for row in list_data_files(spark, str(output_dir)).collect()
    } == {("sub",)}


def test_fetches_all_pages_and_records_failed_requests(spark):
    def connect():
        def fetch(object_name, page):
            if page == 2:
                raise TimeoutError("slow")
            return json.dumps({"records": [{"Id": f"{object_name}-{page}"}]})

        return fetch

    pages_df = fetch_pages(spark, connect, {"Lead": 3, "Quote": 1}, connections=2)
    assert pages_df.select("response_id").distinct().count() == 4
    assert_rows(
        select_fields(explode_pages(pages_df)).select("id"),
        [("Lead-0",), ("Lead-1",), ("Quote-0",)],
    )
    assert_rows(
        pages_df.filter("body IS NULL").select("error"), [("TimeoutError: slow",)]
    )


@pytest.mark.parametrize(
    ("bounds", "ranges"),
    [
        ((None, None, 0), {}),
        (
            (5, 90, 21),
            {
                "partitionColumn": "id",
                "lowerBound": "5",
                "upperBound": "90",
                "numPartitions": "3",
            },
        ),
    ],
)
def test_jdbc_read_is_partitioned_based_on_row_count(bounds, ranges):
    reader = Mock()
    reader.format.return_value = reader.option.return_value = (
        reader.options.return_value
    ) = reader
    reader.load().first.return_value = bounds
    read_jdbc_table(Mock(read=reader), "jdbc:example", "orders", "id", rows_per_task=10)
    reader.options.assert_called_with(dbtable="orders", **ranges)

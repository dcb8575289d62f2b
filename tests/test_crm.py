"""Tests for merges, the object store and the stage report using hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from lakeworks.operators.crm_reports import build_stage_report
from lakeworks.operators.crm_store import ObjectStore
from lakeworks.operators.keyed import (
    apply_in_arrival_order,
    merge_into,
    filter_modified_since,
    upsert,
)
from lakeworks.plans import crm, crm_sql
from tests.support import assert_matches_sql, assert_rows, at, collect_rows

SCHEMA = "id string, value int, note string, version int"


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        [("a", 1, "x", 5), ("b", 2, "y", 5), ("c", 3, "z", 5)], SCHEMA
    )


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, table):
    changes = spark.createDataFrame(
        [("b", None, None, 1), ("b", None, None, 1), ("B", 4, "w", 1)], SCHEMA
    )
    merged = upsert(table, changes, ["id"])
    assert_rows(
        merged,
        [("a", 1, "x", 5), ("b", None, None, 1), ("c", 3, "z", 5), ("B", 4, "w", 1)],
    )
    assert_rows(upsert(merged, changes, ["id"]), collect_rows(merged))


def test_upsert_by_sequence_ignores_stale_changes_and_preserves_other_columns(
    spark, table
):
    changes = [("a", 7, 4), ("b", 8, 2), ("b", 9, 2), ("b", None, 5), ("d", 6, 0)]
    partial_updates = spark.createDataFrame(
        changes, "id string, value int, version int"
    )
    assert_rows(
        upsert(table, partial_updates, ["id"], ["version"], ["value"], "action"),
        [
            ("a", 1, "x", 5, "stale"),
            ("b", None, "y", 5, "updated"),
            ("c", 3, "z", 5, "untouched"),
            ("d", 6, None, 0, "inserted"),
        ],
    )


@pytest.mark.parametrize("sequence_by", [[], ["version"]])
def test_conflicting_changes_fail_merge_and_leave_table_unchanged(
    spark, table, tmp_path, sequence_by
):
    store = ObjectStore(spark, str(tmp_path))
    store.load({"Thing": table})
    with pytest.raises(PySparkException, match="several different changes"):
        store.merge(
            "Thing",
            spark.createDataFrame([("a", 1, None, 6), ("a", 2, None, 6)], SCHEMA),
            sequence_by,
        )
    assert_rows(store.read("Thing"), collect_rows(table))


def test_upsert_rejects_unknown_update_column(table):
    with pytest.raises(ValueError, match="colour"):
        upsert(table, table, ["id"], update_columns=["colour"])


def test_merge_into_resolves_but_requires_transactional_format(spark, table):
    table.write.mode("overwrite").saveAsTable("plain_things")
    with pytest.raises(PySparkException, match="does not support MERGE INTO"):
        merge_into(table, "plain_things", ["id"], ["version"])


def test_modified_since_filter_excludes_cutoff_and_is_pushed_down(
    spark, awkward_dir, capsys
):
    df = spark.createDataFrame([(at(3),), (at(3, 0, 1),)], "last_modified timestamp")
    assert_rows(filter_modified_since(df, 7, at(10)), [(at(3, 0, 1),)])
    with pytest.raises(ValueError, match="time zone"):
        filter_modified_since(df, 7, datetime(2024, 3, 10))
    crm.recent_changes(spark, awkward_dir).explain("formatted")
    assert capsys.readouterr().out.count("GreaterThan(last_modified") == 3


def test_conflicting_changes_in_one_fetch_are_rejected_and_previous_row_is_kept(spark):
    changes = [
        ("a", 1, "n1", 1),
        ("a", 1, "n2", 1),
        ("a", 2, "n3", 2),
        ("a", None, "n4", 2),
    ]
    merged, rejected = apply_in_arrival_order(
        spark.createDataFrame(changes, SCHEMA), ["id"], "version", ignore=["note"]
    )
    assert_rows(merged, [("a", 1, 1)])
    assert_rows(rejected, changes[2:])


@pytest.mark.parametrize(
    ("net", "sums"), [(False, (600.0, 90.0, 14.0)), (True, (100.0, 30.0, 7.0))]
)
def test_join_fanout_inflates_gross_but_not_net_amounts(spark, net, sums):
    opportunities = spark.createDataFrame(
        [("a", "Won", 100.0), ("b", None, None)],
        "id string, stage_name string, amount double",
    )
    quotes = spark.createDataFrame(
        [("a", 10.0), ("a", 20.0), ("gone", 5.0)],
        "opportunity_id string, total_price double",
    )
    orders = spark.createDataFrame(
        [("a", 3.0), ("a", 4.0), ("a", None)],
        "opportunity_id string, total_amount double",
    )
    expected = [
        ("Won", 1, sums[0], 2, sums[1], 3, sums[2]),
        (None, 1, None, 0, None, 0, None),
    ]
    assert_rows(build_stage_report(opportunities, quotes, orders, net), expected)


def test_sync_is_idempotent(spark, awkward_dir, tmp_path):
    crm.sync_and_report(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        crm.sync_and_report(spark, awkward_dir, tmp_path),
        awkward_dir,
        crm_sql.SYNCED_STAGE_REPORT,
    )


def test_ingest_stores_undeclared_objects_and_quarantines_invalid_records(
    spark, awkward_dir, tmp_path
):
    store = ObjectStore(spark, str(tmp_path / "store"))
    crm.ingest_objects(spark, awkward_dir, store.base_path)
    assert_matches_sql(
        store.quarantine("pages").read().drop("record"),
        awkward_dir,
        crm_sql.REJECTED_RECORDS,
    )
    assert store.read("Contact").columns == [
        "id",
        "first_name",
        "last_name",
        "email",
        "account_id",
    ]
    leads = store.read("Lead").select("Id", "id_", "n", "x", "flag", "mixed", "nested")
    expected = [
        ("l", None, 1, 1.0, True, "1", None),
        (None, "l", -(2**63), 1.0, None, "1", '{"a":1}'),
        (None,) * 7,
    ]
    assert_rows(leads, expected)
    assert store.read("../Odd name").count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["store"]

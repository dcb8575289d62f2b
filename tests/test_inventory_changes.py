"""Tests for change detection between synthetic scans, with a service compared in one task or partitioned across many."""

import pytest

from lakeworks.operators import inventory
from lakeworks.plans import inventory_sql
from lakeworks.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows

SCHEMA = (
    "response_id long, cloud_account string, scan_no int, service string, region string, region_name string, "
    "entries array<struct<resource_id: string, kind: string, state: string>>"
)


def page(response_id, account, scan_no, states, region="east", region_name="east"):
    entries = (
        None
        if states is None
        else [(name, None, state) for name, state in states.items()]
    )
    return response_id, account, scan_no, "service", region, region_name, entries


EDGE_CASE_PAGES = 2 * [
    # Null keys are never compared.
    *(page(scan_no, None, scan_no, {"r": str(scan_no)}) for scan_no in (1, 2)),
    *(
        page(scan_no, "no region", scan_no, {"r": str(scan_no)}, None, None)
        for scan_no in (1, 2)
    ),
    *(page(3, "no scan", scan_no, {"r": str(scan_no)}) for scan_no in (None, 1)),
    # The east region is missing from the middle scan.
    *(
        page(4, "gap", scan_no, {"r": str(scan_no)}, "west" if scan_no == 2 else "east")
        for scan_no in (1, 2, 3)
    ),
    # A single unreadable page makes its scan incomplete.
    *(page(5, "spoiled", scan_no, {"r": str(scan_no)}) for scan_no in (1, 2, 3)),
    page(6, "spoiled", 2, None),
    # A global service needs only one complete region; entries from the other regions are still included.
    page(7, "global", 1, {}, "global", None),
    page(8, "global", 5, {"a": None}, "global", "east"),
    page(9, "global", 5, {"b": None}, "global", "west"),
    page(10, "global", 5, None, "global", "west"),
    # Resources are deduplicated to their latest entry, and an empty page counts as complete.
    page(11, "relisted", 1, {"r": "off"}),
    page(12, "relisted", 1, {"r": "on"}),
    page(13, "relisted", 2, {"r": None}),
    page(14, "relisted", 3, {}),
]
EDGE_CASE_CHANGES = [
    ("global", 5, "service", "global", "a", "added", None, None, None, None),
    ("global", 5, "service", "global", "b", "added", None, None, None, None),
    ("relisted", 2, "service", "east", "r", "changed", None, "on", None, None),
    ("relisted", 3, "service", "east", "r", "removed", None, None, None, None),
]


def test_null_keys_duplicates_and_incomplete_scans(spark):
    assert_rows(
        inventory.detect_changes(spark.createDataFrame(EDGE_CASE_PAGES, SCHEMA)),
        EDGE_CASE_CHANGES,
    )


def test_large_service_path_handles_edge_cases(spark):
    assert_rows(
        inventory.detect_changes(
            spark.createDataFrame(EDGE_CASE_PAGES, SCHEMA), large_service=0
        ),
        EDGE_CASE_CHANGES,
    )


def test_empty_input_returns_no_changes(spark):
    assert_rows(inventory.detect_changes(spark.createDataFrame([], SCHEMA)), [])


def test_mixed_large_and_small_services_match_reference_sql(
    spark, awkward_dir, no_broadcasts
):
    pages = inventory.parse_responses(read_table(spark, awkward_dir, "cloud_responses"))
    assert_matches_sql(
        inventory.detect_changes(pages, large_service=30),
        awkward_dir,
        inventory_sql.CHANGES,
    )


def test_shuffles_pages_once_instead_of_exploded_entries(spark, shuffled_rows):
    states = {f"r{i}": "on" for i in range(10)}
    pages = [page(i, "a", i % 3, states, f"region {i // 3}") for i in range(600)]
    assert_rows(
        inventory.detect_changes(spark.createDataFrame(pages, SCHEMA)).checkpoint(), []
    )
    assert len(pages) <= sum(shuffled_rows) < 1.5 * len(pages)

"""Tests for jobs on small synthetic datasets using hand-computed expected results."""

import json

from lakeworks.plans import crm, fleet, inventory, retrieval
from tests.support import assert_rows, at, write_tables

CRM_TABLES = {
    "crm_opportunities": [
        (1, "a", None, 10.0, "Open", None, "acme", at(1), 0),
        (2, "b", None, 5.0, "Open", None, "acme", at(3), 0),
        (3, "a", None, 20.0, "Won", None, "acme", at(4), 1),
        (4, "a", None, 15.0, "Open", None, "acme", at(2), 1),
        (5, "b", None, 99.0, "Lost", None, "acme", at(2), 1),
        (6, "a", None, 20.0, "Won", None, "acme", at(4), 2),
        (7, "c", None, None, None, None, "unknown", at(5), 2),
    ],
    "crm_quotes": [],
    "crm_orders": [(1, "o", None, "acme", "a", 7.0, None, None, at(1), 0)],
}
GPU_TABLES = {
    "gpu_polls": [
        (1, "a", at(1), at(1), 0, "10, 1, 2\n90, 1, 2"),
        (2, "a", at(2), at(2), 1, "99, 1, 2\n99, 1, 2"),
        (3, "a", at(3), at(3), 0, "49, 1, 2\n0, 1, 2"),
        (4, "a", at(4), at(4), 0, "50, 1, 2\n0, 1, 2"),
        (5, "b", at(1), at(1), 0, "0, 1, 2\n[N/A], 1, 2\n0, 1, 2"),
    ],
    "gpu_jobs": [
        (job_id, "x", at(1), 0, gpu_count, None, None)
        for job_id, gpu_count in enumerate([None, 2, 3, 0])
    ],
}


def make_alarms_response(response_id, scan_no, region, **states):
    payload = json.dumps(
        {
            "MetricAlarms": [
                {"AlarmName": name, "StateValue": state}
                for name, state in states.items()
            ]
        }
    )
    return (
        response_id,
        "acct",
        scan_no,
        "CloudWatch",
        region,
        at(scan_no),
        payload,
        None,
    )


CLOUD_SCAN_TABLES = {
    "cloud_responses": [
        make_alarms_response(1, 1, "east", same="OK", flips="OK", leaves="OK"),
        make_alarms_response(2, 1, "west", unseen="OK"),
        make_alarms_response(3, 2, "east", same="OK", flips="ALARM", comes=None),
        (4, "acct", 2, "CloudWatch", "west", at(2), None, "denied"),
        (5, "acct", 2, "EKS", "west", at(2), '{"clusters":[]}', None),
    ]
}


def test_merge_audit(spark, tmp_path):
    expected = [
        ("Opportunity", 0, 2, 2, 0, 0, 0, 0, 2),
        ("Opportunity", 1, 3, 0, 1, 0, 1, 1, 2),
        ("Opportunity", 2, 2, 1, 0, 1, 0, 0, 3),
        ("Order", 0, 1, 1, 0, 0, 0, 0, 1),
    ]
    assert_rows(crm.merge_audit(spark, write_tables(tmp_path, CRM_TABLES)), expected)


def test_stage_history(spark, tmp_path):
    later_fetch_rows = [
        (fetch_no, *stage)
        for fetch_no in (1, 2)
        for stage in (("Open", 1, 5.0), ("Won", 1, 20.0))
    ]
    expected = [(0, "Open", 2, 15.0), *later_fetch_rows, (2, None, 1, None)]
    assert_rows(crm.stage_history(spark, write_tables(tmp_path, CRM_TABLES)), expected)


def test_account_summary(spark, tmp_path):
    accounts = [
        {"Id": "acme", "Name": "Acme"},
        {"Id": "idle", "Industry": "Mining"},
        {"Id": "x", "AnnualRevenue": "?"},
    ]
    contacts = [{"Id": "p", "AccountId": "idle"}, {"Id": "p", "AccountId": "acme"}]
    records_by_object = {"Account": accounts, "Contact": contacts}
    pages = [
        (i, name, at(1), json.dumps({"records": records_by_object[name]}))
        for i, name in enumerate(records_by_object)
    ]
    summary = crm.account_summary(
        spark, write_tables(tmp_path, CRM_TABLES | {"crm_responses": pages})
    )
    assert_rows(
        summary,
        [
            ("acme", "Acme", None, 1, 2, 25.0, 1, 7.0),
            ("idle", None, "Mining", 0, 0, None, 0, None),
        ],
    )


def test_inventory_changes(spark, tmp_path):
    changes = inventory.changes(spark, write_tables(tmp_path, CLOUD_SCAN_TABLES))
    expected = [
        ("flips", "changed", "OK", "ALARM"),
        ("leaves", "removed", "OK", None),
        ("comes", "added", None, None),
    ]
    assert_rows(
        changes.select("resource_id", "change", "old_state", "new_state"), expected
    )


def test_inventory_coverage(spark, tmp_path):
    coverage = (
        inventory.coverage(spark, write_tables(tmp_path, CLOUD_SCAN_TABLES))
        .drop("cloud_account")
        .checkpoint()
    )
    expected = [
        (1, "CloudWatch", "east", 1, 0, 3, "ok"),
        (1, "CloudWatch", "west", 1, 0, 1, "ok"),
        (2, "CloudWatch", "east", 1, 0, 3, "ok"),
        (2, "CloudWatch", "west", 1, 1, 0, "error"),
        (2, "EKS", "west", 1, 0, 0, "empty"),
    ]
    assert_rows(coverage.filter("status != 'missing'"), expected)
    assert coverage.count() == 2 * 8 * 2


def test_idle_spells(spark, tmp_path):
    expected = [("a", 0, 1, at(1), at(3), 2, False), ("a", 1, 3, at(3), at(4), 2, True)]
    expected += [("b", device, 5, at(1), at(1), 1, True) for device in (0, 2)]
    assert_rows(fleet.idle_spells(spark, write_tables(tmp_path, GPU_TABLES)), expected)


def test_fleet_fit(spark, tmp_path):
    expected = [
        (0, 2, "a", [1]),
        (1, 1, "b", [0, 2]),
        (2, 0, None, None),
        (3, 0, None, None),
    ]
    assert_rows(fleet.fleet_fit(spark, write_tables(tmp_path, GPU_TABLES)), expected)


def test_recall_by_probes(spark, tmp_path):
    # The centroids are at 0 and 10. The query at 4.6 has nearest neighbors 4, 6 and 7, but only 4 is in its cell.
    tables = {
        "passage_vectors": [
            (pk, "", [coord] + [0.0] * 383)
            for pk, coord in enumerate([0.0, 10.0, 4.0, 6.0, 7.0])
        ],
        "questions": [(1, at(1), None, "", [4.6] + [0.0] * 383)],
    }
    recall = retrieval.recall_by_probes(
        spark, write_tables(tmp_path, tables), settings=(1, 2)
    )
    assert_rows(recall, [(1, 1, 2, 3, 1, 1 / 3), (2, 1, 5, 3, 3, 1.0)])

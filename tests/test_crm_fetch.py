"""Tests for fetching pages from a fake CRM service and merging them into catalog tables."""

import json
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from lakeworks.operators import crm_store
from lakeworks.operators.crm_fetch import fetch_and_merge
from lakeworks.operators.crm_store import ObjectStore
from lakeworks.sources.paged_api import paged_source
from tests.support import assert_rows, at

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTRACT_RECORDS = [
    {
        "Id": "a",
        "Name": "old",
        "Amount": 1.5,
        "CloseDate": "2024-03-09",
        "LastModifiedDate": at(1),
    },
    {
        "Id": "b",
        "Name": "newer than its change",
        "Amount": 2,
        "LastModifiedDate": at(29),
    },
]
CHANGED_RECORDS = [
    {"Id": "c", "Name": "at the cutoff", "LastModifiedDate": at(24)},
    {"Id": "a", "Name": "first", "Amount": 99, "LastModifiedDate": at(26)},
    {"Id": "a", "Name": None, "Amount": 99, "LastModifiedDate": at(26)},
    {"Id": "b", "Name": "late", "LastModifiedDate": at(25)},
    {"Id": "A", "Name": "new", "Amount": 99, "LastModifiedDate": at(27)},
]


class FakeCrmService:
    """Serves one record per page, with the requested fields only."""

    def records(self, request):
        if request.modified_after is None:
            return EXTRACT_RECORDS
        assert list(request.fields) == ["Id", "Name", "LastModifiedDate"]
        return [
            record
            for record in CHANGED_RECORDS
            if record["LastModifiedDate"] > request.modified_after
        ]

    def page_count(self, request):
        return len(self.records(request))

    def page(self, request, page_number):
        record = self.records(request)[page_number]
        return json.dumps(
            {"records": [{field: record.get(field) for field in request.fields}]},
            default=str,
        )


class FailingCrmService(FakeCrmService):
    def page(self, request, page_number):
        return super().page(request, page_number)[
            : -1 if request.modified_after and page_number == 1 else None
        ]


def test_merges_selected_fields_of_recent_changes(spark, tmp_path):
    store = ObjectStore(spark, str(tmp_path), table_format="orc", namespace="fetched")

    def run_sync(service, day):
        fetch_and_merge(
            paged_source(spark, service, connections=2),
            store,
            {"Opportunity": ["Name"]},
            7,
            at(day),
        )

    def read_opportunities():
        return spark.table("fetched.opportunity").select(
            "id", "name", "amount", "close_date", "last_modified"
        )

    unchanged_row = ("b", "newer than its change", 2.0, None, at(29))
    with pytest.raises(PySparkException, match="page 1 of Opportunity is unreadable"):
        run_sync(FailingCrmService, 31)
    assert_rows(read_opportunities(), [("a", "old", 1.5, at(9), at(1)), unchanged_row])
    for _ in range(2):
        run_sync(FakeCrmService, 31)
        assert_rows(
            read_opportunities(),
            [
                ("a", None, 1.5, at(9), at(26)),
                unchanged_row,
                ("A", "new", None, None, at(27)),
            ],
        )

    files_before = set(tmp_path.rglob("*"))
    fetch_and_merge(
        paged_source(spark, FakeCrmService), store, {"Opportunity": ["Name"]}, 1, at(31)
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_transactional_format_is_merged_in_place(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame(
        [("a", "x", 1.0, 1)], "id string, name string, amount double, version int"
    )
    ObjectStore(spark, str(tmp_path), namespace="in_place").replace("Quote", df)
    monkeypatch.setattr(crm_store, "merge_into", mock_merge := Mock())
    ObjectStore(spark, str(tmp_path), "delta", "in_place").merge(
        "Quote", df, ["version"], ["name"]
    )
    changes, *other_args = mock_merge.call_args.args
    assert changes.columns == ["id", "name", "version"] and other_args == [
        "in_place.Quote",
        ("id",),
        ["version"],
    ]

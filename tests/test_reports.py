"""Test metric, inventory and fleet job behavior that SQL cannot verify: approximations, rejections and side outputs."""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from lakeworks.operators.metrics import MetricRequest
from lakeworks.plans import (
    fleet,
    fleet_sql,
    inventory,
    inventory_sql,
    metrics,
    metrics_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
    scale_dir,
    run_duckdb_query,
)


def is_near_quantile(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.01 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_metrics_are_within_error_bounds(spark):
    data_dir = scale_dir("sf0.1")
    exact_sql = """SELECT count(*) AS n, count(DISTINCT user_id) AS users, list(value ORDER BY value) AS ordered
               FROM events WHERE ts >= '2024-01-01' AND ts < '2024-02-01' GROUP BY event_type ORDER BY event_type"""
    estimates = collect_rows(
        metrics.approx_event_metrics(spark, data_dir).orderBy("event_type")
    )
    for estimate, expected in zip(
        estimates, run_duckdb_query(data_dir, exact_sql), strict=True
    ):
        assert estimate["row_count"] == expected["n"] and estimate[
            "users"
        ] == pytest.approx(expected["users"], rel=0.05)
        assert is_near_quantile(estimate["value_p50"], expected["ordered"], 0.5)
        assert is_near_quantile(estimate["value_p95"], expected["ordered"], 0.95)


def test_load_quantiles_are_within_error_bounds(spark):
    data_dir = scale_dir("sf0.01")
    exact_sql = f"""SELECT count(*) AS n, list(utilization ORDER BY utilization) FILTER (utilization IS NOT NULL) AS load,
                       list(available_memory ORDER BY available_memory) FILTER (available_memory IS NOT NULL) AS memory
                FROM ({fleet_sql.PARSED_READINGS}) GROUP BY host ORDER BY host"""
    estimates = collect_rows(fleet.load_quantiles(spark, data_dir).orderBy("host"))
    for estimate, expected in zip(
        estimates, run_duckdb_query(data_dir, exact_sql), strict=True
    ):
        assert estimate["readings"] == expected["n"]
        assert is_near_quantile(estimate["utilization_p50"], expected["load"], 0.5)
        assert is_near_quantile(estimate["utilization_p95"], expected["load"], 0.95)
        assert is_near_quantile(estimate["available_p05"], expected["memory"], 0.05)


@pytest.mark.parametrize(
    "asked",
    [
        MetricRequest("clicks", ["count"]),
        MetricRequest("events", ["mode"]),
        MetricRequest("events", []),
        MetricRequest("events", ["count"], {"colour": "*"}),
        MetricRequest("events", ["count"], time_range="last week"),
        MetricRequest("events", ["count"], time_range="2024-01-02/2024-01-01"),
    ],
)
def test_invalid_request_is_rejected(spark, awkward_dir, asked):
    with pytest.raises(ValueError):
        metrics.event_metrics(spark, awkward_dir, asked)


def test_request_filters_are_pushed_down_to_scan(spark, awkward_dir, capsys):
    metric_request = MetricRequest(
        "events",
        ["count"],
        {"event_type": "buy"},
        "2024-01-08T01:00:00+01:00/2024-01-09",
    )
    result_df = metrics.event_metrics(spark, awkward_dir, metric_request)
    count_sql = "SELECT count(*) AS row_count FROM events WHERE event_type = 'buy' AND ts = '2024-01-08'"
    assert_matches_sql(result_df, awkward_dir, count_sql)
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts," in plan and "EqualTo(event_type,buy)" in plan


def test_every_request_gets_one_response(spark, data_dir):
    started_at = datetime.now(UTC)
    responses_df = metrics.write_responses(spark, data_dir)
    assert_matches_sql(
        responses_df.select("request_no", "status"),
        data_dir,
        metrics_sql.REQUEST_STATUSES,
    )
    results_by_request = defaultdict(list)
    for row in collect_rows(responses_df):
        for group, values in json.loads(row["results"]).items():
            results_by_request[row["request_no"]] += [
                (row["request_no"], group, *value) for value in values.items()
            ]
        assert row["n_results"] == len(results_by_request[row["request_no"]])
        assert started_at <= row["processed_at"] <= datetime.now(UTC)
    expected = [
        tuple(row.values())
        for row in run_duckdb_query(data_dir, metrics_sql.SERVED_RESULTS)
    ]
    assert_rows(
        [result for results in results_by_request.values() for result in results],
        expected,
    )
    assert len(
        {uuid.UUID(row["request_id"]) for row in collect_rows(responses_df)}
    ) == len(results_by_request)


def test_invalid_requests_are_quarantined(spark, awkward_dir, tmp_path):
    metrics.serve_requests(spark, awkward_dir, tmp_path)
    rejected_df = spark.read.parquet(str(tmp_path / "refused")).select(
        "request_no", "status"
    )
    assert_matches_sql(
        rejected_df, awkward_dir, f"{metrics_sql.REQUEST_STATUSES} WHERE status <> 'ok'"
    )


def test_unparseable_responses_are_quarantined(spark, awkward_dir, tmp_path):
    inventory.resource_inventory(spark, awkward_dir, tmp_path)
    errors_df = spark.read.parquet(str(tmp_path / "errors")).select(
        "response_id", "service", "region_name"
    )
    unparseable_sql = (
        "SELECT response_id, service, region_name FROM page WHERE entries IS NULL"
    )
    assert_matches_sql(
        errors_df, awkward_dir, f"WITH {inventory_sql.LISTINGS} {unparseable_sql}"
    )
    services = {
        path.name.removeprefix("service=")
        for path in tmp_path.glob("resources/service=*")
    }
    assert services == {"EC2", "S3", "EKS", "CloudWatch"}


def test_polls_without_readings_are_quarantined(spark, awkward_dir, tmp_path):
    fleet.parse_readings(spark, awkward_dir, tmp_path)
    failed_polls_sql = f"SELECT poll_id FROM gpu_polls EXCEPT SELECT poll_id FROM ({fleet_sql.PARSED_READINGS})"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "failed_polls")).select("poll_id"),
        awkward_dir,
        failed_polls_sql,
    )


def test_requests_push_down_time_range_and_aggregate_only_requested_cells(spark):
    plan = get_physical_plan(metrics.serve_requests(spark, scale_dir("sf0.001")))
    assert "GreaterThanOrEqual(submitted_at" in plan and "LessThan(submitted_at" in plan
    assert plan.count("LeftSemi") == 2


def test_pagination_returns_each_result_once_in_order(spark, data_dir, many_slices):
    results_by_request = defaultdict(list)
    pages_by_request = defaultdict(list)
    for row in run_duckdb_query(data_dir, metrics_sql.SERVED_RESULTS):
        results_by_request[row.pop("request_no")].append(row)
    for page in collect_rows(
        metrics.write_response_pages(spark, data_dir, page_groups=2).orderBy("page_no")
    ):
        pages_by_request[page["request_no"]].append(page)
    assert len({pages[0]["request_id"] for pages in pages_by_request.values()}) == len(
        run_duckdb_query(data_dir, "FROM metric_requests")
    )
    for request_no, pages in pages_by_request.items():
        sorted_results = sorted(
            results_by_request[request_no],
            key=lambda row: (row["group_key"], row["metric"]),
        )
        group_keys = list(dict.fromkeys(row["group_key"] for row in sorted_results))
        keys_by_page = [
            group_keys[offset : offset + 2]
            for offset in range(0, len(group_keys) or 1, 2)
        ]
        common_fields = pages[0] | {
            "n_pages": len(keys_by_page),
            "n_groups": len(group_keys),
        }
        page_results = (
            [row for row in sorted_results if row["group_key"] in page_keys]
            for page_keys in keys_by_page
        )
        assert_rows(
            pages,
            [
                common_fields | {"page_no": page_no, "results": rows}
                for page_no, rows in enumerate(page_results)
            ],
        )

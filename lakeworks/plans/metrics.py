"""Metric jobs: single requests over the events, and a table of requests over jobs and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.crm_store import current_rows
from lakeworks.operators.metric_requests import (
    GROUPS_PER_PAGE,
    answer_requests,
    build_response_envelopes,
    paginate_responses,
    validate_requests,
)
from lakeworks.operators.metrics import GROUP_BY, Dataset, MetricRequest, answer_request
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import read_table, write_json, write_parquet
from lakeworks.sources.workspace import resolve_output_dir

BY_EVENT_TYPE = {"event_type": GROUP_BY}
WEEKLY_VALUES = MetricRequest(
    "events",
    ["count", "sum", "avg", "min", "max"],
    BY_EVENT_TYPE,
    "2024-01-08/2024-01-15",
)
MONTHLY_APPROX_METRICS = MetricRequest(
    "events",
    ["count", "approx_users", "approx_p50", "approx_p95"],
    BY_EVENT_TYPE,
    "2024-01-01/2024-02-01",
)


def event_datasets(events: DataFrame) -> dict[str, Dataset]:
    """Wrap a batch or streaming DataFrame of events as a named dataset for metric requests."""
    return {
        "events": Dataset(
            events,
            time="ts",
            measure="value",
            dimensions=["event_type"],
            user="user_id",
        )
    }


def _load_datasets(spark: SparkSession, data_dir: str) -> dict[str, Dataset]:
    jobs = read_table(spark, data_dir, "gpu_jobs").drop("host", "command").distinct()
    order_feed = read_table(spark, data_dir, "crm_orders")
    orders = current_rows(
        order_feed, "effective_date", "total_amount", "status", "account_id"
    )
    return {
        "gpu_jobs": Dataset(
            jobs, "submitted_at", "gpu_count", dimensions=["team", "priority"]
        ),
        "crm_orders": Dataset(
            orders,
            "effective_date",
            "total_amount",
            dimensions=["status", "account_id"],
        ),
    }


def event_metrics(
    spark: SparkSession, data_dir: str, request: MetricRequest = WEEKLY_VALUES
) -> DataFrame:
    """Evaluate a metric request over the events. The default aggregates one week of values by event type."""
    return answer_request(
        request, event_datasets(read_table(spark, data_dir, "events"))
    )


def approx_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate one month's distinct users and value percentiles per event type using sketches."""
    return event_metrics(spark, data_dir, MONTHLY_APPROX_METRICS)


def serve_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the table of requests. Invalid requests are written to ``refused`` with their status."""
    datasets = _load_datasets(spark, data_dir)
    requests = validate_requests(
        read_table(spark, data_dir, "metric_requests"), datasets
    )
    write_parquet(
        requests.filter(F.col("status") != "ok"),
        join_path(resolve_output_dir(spark, output_dir), "refused"),
    )
    return answer_requests(requests, datasets)


def write_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON response per request, valid or not."""
    datasets = _load_datasets(spark, data_dir)
    requests = validate_requests(
        read_table(spark, data_dir, "metric_requests"), datasets
    )
    responses = build_response_envelopes(requests, answer_requests(requests, datasets))
    return write_json(
        responses, join_path(resolve_output_dir(spark, output_dir), "responses")
    )


def write_response_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_groups: int = GROUPS_PER_PAGE,
) -> DataFrame:
    """Write each response as paginated JSON, with at most ``page_groups`` groups per page."""
    datasets = _load_datasets(spark, data_dir)
    requests = validate_requests(
        read_table(spark, data_dir, "metric_requests"), datasets
    )
    pages = paginate_responses(
        requests, answer_requests(requests, datasets), page_groups
    )
    return write_json(pages, join_path(resolve_output_dir(spark, output_dir), "pages"))

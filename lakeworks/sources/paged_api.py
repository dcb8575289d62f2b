"""Fetch paginated CRM extracts in parallel on the executors."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.workspace import materialize

# Takes an object name and a zero-based page number, and returns the response body.
FetchPage = Callable[[str, int], str]

PAGE_SCHEMA = "response_id bigint, object_name string, fetched_at timestamp, body string, error string"


class RecordRequest(NamedTuple):
    """A request for an object's fields: incremental if ``modified_after`` is set, otherwise a full extract."""

    object_name: str
    fields: Sequence[str]
    modified_after: datetime | None = None


# Returns all pages for a request as ``(response_id, object_name, body)``. The IDs define the page order.
RecordSource = Callable[[RecordRequest], DataFrame]


class PagedClient(Protocol):
    """A client for an API that paginates by page number."""

    def page_count(self, request: RecordRequest) -> int:
        """Return the number of pages in the response."""

    def page(self, request: RecordRequest, page_number: int) -> str:
        """Return the response body for a zero-based page number."""


def paged_source(
    spark: SparkSession, connect: Callable[[], PagedClient], connections: int = 8
) -> RecordSource:
    """Create a source that fetches each request's pages on the executors."""

    def execute_request(request: RecordRequest) -> DataFrame:
        def connect_for_request() -> FetchPage:
            client = connect()
            return lambda _, page_number: client.page(request, page_number)

        page_counts = {request.object_name: connect().page_count(request)}
        return fetch_pages(spark, connect_for_request, page_counts, connections)

    return execute_request


def fetch_pages(
    spark: SparkSession,
    connect: Callable[[], FetchPage],
    page_counts: Mapping[str, int],
    connections: int = 8,
) -> DataFrame:
    """Fetch all pages of each object across ``connections`` tasks, calling ``connect`` once per task.

    A failed request produces a row with a null body and an ``error``, which is quarantined during ingestion.
    The result is checkpointed so that downstream steps do not call the API again.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_page = connect()
        for request in (row for batch in batches for row in batch.to_pylist()):
            body = error = None
            try:
                body = fetch_page(request["object_name"], request["page"])
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            yield pa.record_batch(
                {
                    "response_id": [request["response_id"]],
                    "object_name": [request["object_name"]],
                    "fetched_at": [datetime.now(UTC)],
                    "body": pa.array([body], pa.string()),
                    "error": pa.array([error], pa.string()),
                }
            )

    request_dfs = (
        spark.range(page_count).select(
            (F.col("id") * len(page_counts) + object_index).alias("response_id"),
            F.lit(object_name).alias("object_name"),
            F.col("id").alias("page"),
        )
        for object_index, (object_name, page_count) in enumerate(page_counts.items())
    )
    return materialize(
        reduce(DataFrame.union, request_dfs)
        .repartition(connections)
        .mapInArrow(fetch_partition, PAGE_SCHEMA)
    )

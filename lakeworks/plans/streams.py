"""Streaming jobs that replay a table and stop once all available data is processed.

When rerun with the same ``output_dir``, each job resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.crm_store import feed_schema
from lakeworks.operators.metrics import MetricRequest
from lakeworks.operators.vector_store import VectorIndex
from lakeworks.plans.crm import FEED_TABLES
from lakeworks.plans.metrics import BY_EVENT_TYPE, event_datasets
from lakeworks.session import run_concurrently
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.stored_table import AppendedTable
from lakeworks.sources.tables import read_table, table_path
from lakeworks.sources.workspace import resolve_output_dir
from lakeworks.streaming.crm import IncrementalStageReport, open_latest_records_table
from lakeworks.streaming.inventory import ResourceInventory
from lakeworks.streaming.metrics import IncrementalMetricReport
from lakeworks.streaming.retrieval import start_indexing_stream, start_retrieval_stream
from lakeworks.streaming.runner import start_merge_stream, replay_as_stream
from lakeworks.streaming.telemetry import DeviceStates, HourlyUtilization

DAILY_VALUES = MetricRequest("events", ["count", "sum"], BY_EVENT_TYPE)


class _StreamingRun:
    """Input, output and checkpoint paths for one streaming job."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = resolve_output_dir(spark, output_dir)
        self.table, self.checkpoint = join_path(self.folder, "table"), join_path(
            self.folder, "progress"
        )

    def stream(self, name: str, schema: str | None = None) -> DataFrame:
        """Replay an input table as a stream."""
        return replay_as_stream(
            self.spark,
            table_path(self.data_dir, name),
            join_path(self.folder, "landing", name),
            schema,
        )


def upsert_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str | None = "current_quotes",
) -> DataFrame:
    """Upsert quotes from their change stream and register the table in the catalog as ``table_name``."""
    run = _StreamingRun(spark, data_dir, output_dir)
    quotes = open_latest_records_table(spark, run.table, table_name)
    start_merge_stream(
        run.stream("crm_quotes", feed_schema("Quote")), quotes, run.checkpoint
    ).awaitTermination()
    quotes.publish()
    return quotes.read()


def stage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the net stage report from the three change streams."""
    run = _StreamingRun(spark, data_dir, output_dir)
    report = IncrementalStageReport(spark, run.table)
    report.follow(
        *run_concurrently(spark, run.stream, FEED_TABLES.values()), run.checkpoint
    ).awaitTermination()
    return report.read()


def resource_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an inventory of every cloud resource ever seen in the response stream."""
    run = _StreamingRun(spark, data_dir, output_dir)
    inventory = ResourceInventory(spark, run.table)
    inventory.follow(run.stream("cloud_responses"), run.checkpoint).awaitTermination()
    return inventory.read()


def hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly utilization per host from the poll stream."""
    run = _StreamingRun(spark, data_dir, output_dir)
    utilization = HourlyUtilization(spark, run.table)
    utilization.follow(run.stream("gpu_polls"), run.checkpoint).awaitTermination()
    return utilization.read()


def device_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each device's latest state from the poll stream."""
    run = _StreamingRun(spark, data_dir, output_dir)
    states = DeviceStates(spark, run.table)
    states.follow(run.stream("gpu_polls"), run.checkpoint).awaitTermination()
    return states.read()


def daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request: MetricRequest = DAILY_VALUES,
) -> DataFrame:
    """Incrementally compute the requested metrics per day from the event stream."""
    run = _StreamingRun(spark, data_dir, output_dir)
    report = IncrementalMetricReport(spark, run.table, request)
    report.follow(
        event_datasets(run.stream("events")), run.checkpoint
    ).awaitTermination()
    return report.read()


def index_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Chunk a stream of documents and add the chunks to a vector index."""
    run = _StreamingRun(spark, data_dir, output_dir)
    index = VectorIndex(spark, run.table, identity=["doc_id", "chunk_no"])
    documents = run.stream("text_files").select("doc_id", "text")
    start_indexing_stream(documents, index, run.checkpoint).awaitTermination()
    return index.read().select("doc_id", "chunk_no", "pk", "text", "embedding", "cell")


def retrieve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrieve the nearest passages for each question in a stream."""
    run = _StreamingRun(spark, data_dir, output_dir)
    results = AppendedTable(spark, run.table)
    passages = read_table(spark, data_dir, "passage_vectors")
    start_retrieval_stream(
        run.stream("questions"), passages, results, run.checkpoint
    ).awaitTermination()
    return results.read()

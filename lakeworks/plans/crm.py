"""CRM jobs: typed ingestion, upserts and sales reports."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import crm_ingest, crm_reports
from lakeworks.operators.crm_store import (
    KEY_COLUMNS,
    ObjectStore,
    filter_incremental_changes,
    current_rows,
    feed_schema,
    filter_full_extract,
)
from lakeworks.operators.keyed import apply_in_arrival_order, filter_modified_since
from lakeworks.sources.tables import read_table, repartition_small_scan
from lakeworks.sources.workspace import resolve_output_dir

FEED_TABLES = {
    "Opportunity": "crm_opportunities",
    "Quote": "crm_quotes",
    "Order": "crm_orders",
}
AS_OF = datetime(2024, 3, 31, tzinfo=UTC)

# Common schema for unions across objects: column name -> (data type, candidate source columns).
SHARED_COLUMNS = {
    "name": ("string", ("name", "quote_number", "order_number", "last_name")),
    "account_id": ("string", ("account_id",)),
    "opportunity_id": ("string", ("opportunity_id",)),
    "amount": ("double", ("amount", "total_price", "total_amount", "annual_revenue")),
    "status": ("string", ("stage_name", "status")),
    "record_date": ("timestamp", ("close_date", "expiration_date", "effective_date")),
    "is_syncing": ("boolean", ("is_syncing",)),
}


def select_shared_column(rows: DataFrame, name: str) -> Column:
    """Cast and alias an object's source column to the shared column ``name``, or return null if it has none."""
    data_type, candidates = SHARED_COLUMNS[name]
    source_column = next(
        (F.col(column) for column in candidates if column in rows.columns), F.lit(None)
    )
    return source_column.cast(data_type).alias(name)


def _read_feed(spark: SparkSession, data_dir: str, object_name: str) -> DataFrame:
    return read_table(
        spark,
        data_dir,
        FEED_TABLES[object_name],
        f"{feed_schema(object_name)}, fetch_no int",
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _read_feed(spark, data_dir, name) for name in FEED_TABLES}


def _read_current_deals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    opportunities, quotes, orders = _read_feeds(spark, data_dir).values()
    return (
        current_rows(opportunities, "stage_name", "amount"),
        current_rows(quotes, "opportunity_id", "total_price"),
        current_rows(orders, "opportunity_id", "total_amount"),
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "crm_responses"))


def record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and name of every record in the response pages, without validation."""
    return crm_ingest.select_fields(
        crm_ingest.explode_pages(_read_pages(spark, data_dir))
    )


def ingest_objects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest response pages into one typed table per object and return the records that have a declared schema."""
    store = ObjectStore(spark, resolve_output_dir(spark, output_dir))
    store.ingest(_read_pages(spark, data_dir))
    tables = {name: store.read(name) for name in crm_ingest.OBJECT_SCHEMAS}
    output_columns = [column for column in SHARED_COLUMNS if column != "status"]
    return crm_reports.union_objects(
        {
            name: df.select(
                "id", *(select_shared_column(df, column) for column in output_columns)
            )
            for name, df in tables.items()
        }
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and records rejected during ingestion, with the reason and the invalid field."""
    return crm_ingest.get_rejected_records(
        crm_ingest.explode_pages(_read_pages(spark, data_dir))
    ).drop("record")


def infer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer fields and types for objects without a declared schema, using all their records."""
    pages = _read_pages(spark, data_dir).filter(
        ~F.col("object_name").isin(*crm_ingest.OBJECT_SCHEMAS)
    )
    return crm_ingest.infer_field_types(crm_ingest.explode_pages(pages))


def snapshot_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the current quotes, then overwrite the table with the full extract."""
    quotes = _read_feed(spark, data_dir, "Quote")
    store = ObjectStore(spark, resolve_output_dir(spark, output_dir))
    store.load({"Quote": current_rows(quotes)})
    store.load({"Quote": filter_full_extract(quotes)})
    return store.read("Quote").drop("record_no", "fetch_no")


def recent_changes(
    spark: SparkSession, data_dir: str, days: float = 7, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every received version of an opportunity, quote or order modified in the last ``days`` days."""

    def select_recent_changes(feed: DataFrame) -> DataFrame:
        name = select_shared_column(feed, "name")
        return filter_modified_since(feed, days, as_of).select(
            "record_no", "id", name, "last_modified"
        )

    return crm_reports.union_objects(
        {
            name: select_recent_changes(feed)
            for name, feed in _read_feeds(spark, data_dir).items()
        }
    )


def upsert_by_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert opportunities in fetch order, quarantine conflicting changes and return the resulting table."""
    feed = _read_feed(spark, data_dir, "Opportunity")
    store = ObjectStore(spark, resolve_output_dir(spark, output_dir))
    merged, rejected = apply_in_arrival_order(
        feed, KEY_COLUMNS, "fetch_no", ignore=["record_no"]
    )
    store.quarantine("Opportunity").replace(rejected)
    store.load({"Opportunity": merged})
    return store.read("Opportunity")


def upsert_by_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert orders, skipping changes older than the stored row, and return the table with each row's merge action."""
    feed = _read_feed(spark, data_dir, "Order")
    store = ObjectStore(spark, resolve_output_dir(spark, output_dir))
    store.load({"Order": filter_full_extract(feed).drop("record_no", "fetch_no")})
    store.merge(
        "Order",
        current_rows(filter_incremental_changes(feed)),
        ["last_modified"],
        action_column="action",
    )
    return store.read("Order")


def upsert_some_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: tuple[str, ...] = ("name",),
) -> DataFrame:
    """Upsert only the given ``columns`` of changed opportunities and return the resulting table."""
    feed = _read_feed(spark, data_dir, "Opportunity")
    store = ObjectStore(spark, resolve_output_dir(spark, output_dir))
    store.load({"Opportunity": filter_full_extract(feed).drop("record_no", "fetch_no")})
    store.merge(
        "Opportunity",
        current_rows(filter_incremental_changes(feed)),
        ["last_modified"],
        update_columns=columns,
    )
    return store.read("Opportunity")


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merge outcomes per object and fetch."""
    return crm_reports.merge_audit(_read_feeds(spark, data_dir))


def sync_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: float = 30,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load and merge opportunities, quotes and orders, then build the gross stage report from the stored tables."""
    return crm_reports.sync_and_report(
        spark,
        _read_feeds(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        days,
        as_of,
    )


def stage_report_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per sales stage with join fan-out: amounts repeat for each of an opportunity's quote-order pairs."""
    return crm_reports.build_stage_report(
        *_read_current_deals(spark, data_dir), net=False
    )


def stage_report_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per sales stage, counting each record once."""
    return crm_reports.build_stage_report(*_read_current_deals(spark, data_dir))


def opportunity_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined detail rows that the gross stage report aggregates."""
    return crm_reports.opportunity_detail(*_read_current_deals(spark, data_dir))


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes and orders with no matching opportunity, which the stage reports exclude."""
    return crm_reports.find_orphan_records(*_read_current_deals(spark, data_dir))


def stage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opportunities and accounts that have been in each stage."""
    return crm_reports.approx_distinct_by_stage(
        _read_feed(spark, data_dir, "Opportunity")
    )


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's opportunity count and total amount as of every fetch."""
    return crm_reports.compute_stage_history(_read_feed(spark, data_dir, "Opportunity"))


def account_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load accounts, contacts, opportunities and orders into the store, then aggregate them per account in SQL."""
    records = crm_ingest.explode_pages(_read_pages(spark, data_dir))
    store = ObjectStore(spark, resolve_output_dir(spark, output_dir))
    store.load(
        {
            "Account": crm_ingest.parse_declared_records(records, "Account"),
            "Contact": crm_ingest.parse_declared_records(records, "Contact"),
            "Opportunity": current_rows(_read_feed(spark, data_dir, "Opportunity")),
            "Order": current_rows(_read_feed(spark, data_dir, "Order")),
        }
    )
    return crm_reports.summarize_accounts(store)

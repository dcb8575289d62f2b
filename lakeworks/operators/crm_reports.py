"""Reports over CRM opportunities, quotes and orders.

Arguments named after a CRM object hold one row per id. A *feed* is a change feed with every version received.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.amounts import (
    accumulator_columns,
    to_accumulator,
    accumulator_total,
)
from lakeworks.functions.sketches import approx_distinct
from lakeworks.operators.crm_store import VERSION_ORDER, ObjectStore
from lakeworks.operators.joins import lookup_join, tiled_skew_join
from lakeworks.session import run_concurrently
from lakeworks.sources.workspace import materialize

ACCOUNT_VIEWS = {
    "Account": "stored_accounts",
    "Contact": "stored_contacts",
    "Opportunity": "stored_opportunities",
    "Order": "stored_orders",
}

# Pre-aggregate each child table by account so that a very large account cannot skew the joins.
ACCOUNT_SUMMARY_SQL = """
SELECT account_id, name, industry, coalesce(contacts, 0) AS contacts,
       coalesce(opportunities, 0) AS opportunities, opportunity_amount,
       coalesce(orders, 0) AS orders, order_revenue
FROM (SELECT id AS account_id, name, industry FROM stored_accounts)
LEFT JOIN (SELECT account_id, count(*) AS contacts FROM stored_contacts GROUP BY account_id) USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS opportunities, sum(amount) AS opportunity_amount
           FROM stored_opportunities GROUP BY account_id) USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS orders, sum(total_amount) AS order_revenue
           FROM stored_orders GROUP BY account_id) USING (account_id)
"""


def union_objects(objects: Mapping[str, DataFrame]) -> DataFrame:
    """Union objects that share the same columns, adding a leading ``object_name`` column."""
    labeled = (
        df.select(F.lit(name).alias("object_name"), "*") for name, df in objects.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def _aggregate_by_opportunity(
    children: DataFrame, amount_column: str, count_column: str
) -> DataFrame:
    totals = children.groupBy("opportunity_id").agg(
        F.count("*").alias(count_column), F.sum(amount_column).alias(amount_column)
    )
    return totals.withColumnRenamed("opportunity_id", "id")


def build_stage_report(
    opportunities: DataFrame, quotes: DataFrame, orders: DataFrame, net: bool = True
) -> DataFrame:
    """Aggregate opportunity, quote and order counts and amounts by sales stage.

    The net report counts every amount once. The gross report matches a sum over ``opportunity_detail``,
    where join fan-out repeats amounts. It multiplies each amount by its fan-out factor instead of building
    those rows.
    """
    joined = opportunities.join(
        _aggregate_by_opportunity(quotes, "total_price", "quotes"), "id", "left"
    ).join(_aggregate_by_opportunity(orders, "total_amount", "orders"), "id", "left")
    quote_fanout, order_fanout = (
        F.lit(1) if net else F.coalesce(column, F.lit(1))
        for column in ("quotes", "orders")
    )
    return joined.groupBy("stage_name").agg(
        F.count("*").alias("total_opportunities"),
        F.sum(F.col("amount") * quote_fanout * order_fanout).alias(
            "total_opportunity_amount"
        ),
        F.sum(F.coalesce("quotes", F.lit(0))).alias("total_quotes"),
        F.sum(F.col("total_price") * order_fanout).alias("total_quote_value"),
        F.sum(F.coalesce("orders", F.lit(0))).alias("total_orders"),
        F.sum(F.col("total_amount") * quote_fanout).alias("total_order_revenue"),
    )


def sync_and_report(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    base_path: str,
    lookback_days: float,
    as_of: datetime,
) -> DataFrame:
    """Sync each object's feed to a table under ``base_path``, then build the gross stage report from those tables."""
    store = ObjectStore(spark, base_path)
    store.sync(feeds, lookback_days, as_of)
    return build_stage_report(
        store.read("Opportunity"), store.read("Quote"), store.read("Order"), net=False
    )


def opportunity_detail(
    opportunities: DataFrame, quotes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Left join opportunities to their quotes and orders, returning one row per combination."""
    join_inputs = [
        opportunities.select(
            F.col("id").alias("opportunity_id"), "stage_name", "amount"
        ),
        quotes.select(F.col("id").alias("quote_id"), "opportunity_id", "total_price"),
        orders.select(F.col("id").alias("order_id"), "opportunity_id", "total_amount"),
    ]
    detail = tiled_skew_join(
        run_concurrently(opportunities.sparkSession, materialize, join_inputs),
        "opportunity_id",
        "left",
    )
    return detail.select(
        "opportunity_id",
        "quote_id",
        "order_id",
        "stage_name",
        "amount",
        "total_price",
        "total_amount",
    )


def find_orphan_records(
    opportunities: DataFrame, quotes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return quotes and orders with a null or unmatched ``opportunity_id``, which the stage report excludes."""
    quotes = quotes.select("id", "opportunity_id", F.col("total_price").alias("amount"))
    orders = orders.select(
        "id", "opportunity_id", F.col("total_amount").alias("amount")
    )
    children = materialize(union_objects({"Quote": quotes, "Order": orders}))
    parents = opportunities.select(F.col("id").alias("opportunity_id"))
    unmatched_keys = (
        children.select("opportunity_id")
        .distinct()
        .join(parents, "opportunity_id", "left_anti")
    )
    flagged = lookup_join(
        children,
        unmatched_keys.withColumn("reason", F.lit("unknown_parent")),
        ["opportunity_id"],
        "left",
    )
    reason = F.when(F.col("opportunity_id").isNull(), "no_reference").otherwise(
        F.col("reason")
    )
    return flagged.select(*children.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def summarize_accounts(store: ObjectStore) -> DataFrame:
    """Return contact, opportunity and order counts and amount totals for each stored account."""
    store.create_views(ACCOUNT_VIEWS)
    return store.spark.sql(ACCOUNT_SUMMARY_SQL)


def approx_distinct_by_stage(feed: DataFrame) -> DataFrame:
    """Estimate the number of distinct opportunities and accounts that have ever been in each stage."""
    return feed.groupBy("stage_name").agg(
        F.count("*").alias("deliveries"),
        approx_distinct(F.col("id")).alias("opportunities"),
        approx_distinct(F.col("account_id")).alias("accounts"),
    )


def compute_stage_history(feed: DataFrame) -> DataFrame:
    """Compute the opportunity count and total amount per stage as of each fetch.

    Each new current version emits a positive delta for its stage and a negative delta for the version it
    replaces. A running sum of the deltas takes one pass over the feed, instead of one pass per fetch snapshot.
    """
    version = F.struct(*VERSION_ORDER, "stage_name", "amount")
    prior_fetches_window = (
        Window.partitionBy("id")
        .orderBy("fetch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_changes = (
        feed.groupBy("id", "fetch_no")
        .agg(F.max(version).alias("new"))
        .withColumn("old", F.max("new").over(prior_fetches_window))
        .filter(F.col("old").isNull() | (F.col("new") > F.col("old")))
    )
    addition = F.col("new").withField("sign", F.lit(1))
    retraction = F.col("old").withField("sign", F.lit(-1))
    deltas = F.array_compact(F.array(addition, retraction))
    metrics = ["total_opportunities", *accumulator_columns("amount")]
    stage_deltas = (
        version_changes.select("fetch_no", F.inline(deltas))
        .select(
            "*",
            F.lit(1).alias("total_opportunities"),
            *to_accumulator("amount", F.col("amount")),
        )
        .groupBy("stage_name", "fetch_no")
        .agg(
            *(
                F.sum(
                    F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name))
                ).alias(name)
                for name in metrics
            )
        )
    )
    stage_window = Window.partitionBy("stage_name").orderBy("fetch_no")
    running_totals = stage_deltas.select(
        "stage_name",
        F.col("fetch_no").alias("since"),
        F.lead("fetch_no").over(stage_window).alias("until"),
        # This set stays small: one value per sync, regardless of the record count.
        feed.agg(F.collect_set("fetch_no")).scalar().alias("fetches"),
        *(F.sum(name).over(stage_window).alias(name) for name in metrics),
    )

    def is_effective_at(fetch_no: Column) -> Column:
        return (fetch_no >= F.col("since")) & (
            F.col("until").isNull() | (fetch_no < F.col("until"))
        )

    return running_totals.filter(F.col("total_opportunities") > 0).select(
        F.explode(F.filter("fetches", is_effective_at)).alias("fetch_no"),
        "stage_name",
        "total_opportunities",
        F.round(accumulator_total("amount"), 2).alias("total_opportunity_amount"),
    )


def merge_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute merge metrics per object and fetch, including inserted, updated, replayed and stale record counts."""
    versions = union_objects(
        {
            name: feed.select("id", "fetch_no", "last_modified")
            for name, feed in feeds.items()
        }
    )
    prior_fetches_window = (
        Window.partitionBy("object_name", "id")
        .orderBy("fetch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    incoming_ts = F.col("offered")
    stored_ts = F.col("stored")
    return (
        versions.groupBy("object_name", "id", "fetch_no")
        .agg(F.count("*").alias("versions"), F.max("last_modified").alias("offered"))
        .withColumn("stored", F.max(incoming_ts).over(prior_fetches_window))
        .groupBy("object_name", "fetch_no")
        .agg(
            F.sum("versions").alias("received"),
            F.count_if(stored_ts.isNull()).alias("inserted"),
            F.count_if(incoming_ts > stored_ts).alias("updated"),
            F.count_if(incoming_ts == stored_ts).alias("replayed"),
            F.count_if(incoming_ts < stored_ts).alias("stale"),
            F.sum(F.col("versions") - 1).alias("superseded"),
        )
        .withColumn(
            "rows_after",
            F.sum("inserted").over(
                Window.partitionBy("object_name").orderBy("fetch_no")
            ),
        )
    )

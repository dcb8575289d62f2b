"""CRM tables and the stage report, updated incrementally from change feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.amounts import (
    accumulator_columns,
    to_accumulator,
    accumulator_total,
)
from lakeworks.operators.crm_reports import union_objects
from lakeworks.operators.crm_store import KEY_COLUMNS, VERSION_ORDER, current_rows
from lakeworks.operators.joins import fits_broadcast
from lakeworks.operators.keyed import latest_per_key
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.stored_table import StoredTable
from lakeworks.sources.workspace import materialize
from lakeworks.streaming.runner import start_foreach_batch

RECORD_KEY = ("object_name", "id")
# An opportunity has at most three totals: its own, which includes its stage, and one each for its quotes and orders.
OPPORTUNITY_TOTALS_KEY = ("opportunity_id", "object_name", "stage_name")
# Maps each object to its (count column, value column) in the report.
REPORT_COLUMNS_BY_OBJECT = {
    "Opportunity": ("total_opportunities", "total_opportunity_amount"),
    "Quote": ("total_quotes", "total_quote_value"),
    "Order": ("total_orders", "total_order_revenue"),
}
MEASURE_COLUMNS = ("records", *accumulator_columns("amount"))


def open_latest_records_table(
    spark: SparkSession, path: str, name: str | None = None
) -> StoredTable:
    """Open a table that keeps the latest version of each id, so late changes never overwrite newer ones."""
    return StoredTable(spark, path, current_rows, KEY_COLUMNS, name)


def _make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def combine(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
        )
        return totals_df.filter(" OR ".join(f"{name} <> 0" for name in MEASURE_COLUMNS))

    return combine


def _get_before_and_after_states(
    table: StoredTable, incoming_df: DataFrame, keys: Sequence[str], can_broadcast: bool
) -> DataFrame:
    """Return the rows for the affected keys before and after applying ``incoming_df``, flagged by ``after``.

    Matching stored rows appear in both states; incoming rows appear only in the after state.
    """
    after_df = incoming_df.withColumn("after", F.lit(True))
    if not table.exists():
        return after_df
    affected_keys_df = incoming_df.select(*keys)
    stored_df = table.read().join(
        F.broadcast(affected_keys_df) if can_broadcast else affected_keys_df,
        list(keys),
        "left_semi",
    )
    return after_df.unionByName(
        stored_df.withColumn("after", F.explode(F.lit([False, True])))
    )


def _compute_deltas(states_df: DataFrame) -> DataFrame:
    """Negate the before-state measures so that summing the rows gives the net change."""
    return states_df.withColumns(
        {name: F.expr(f"if(after, {name}, -{name})") for name in MEASURE_COLUMNS}
    ).drop("after")


def _compute_opportunity_deltas(record_states_df: DataFrame) -> DataFrame:
    latest_df = latest_per_key(
        record_states_df, [*RECORD_KEY, "after"], VERSION_ORDER
    ).dropna(subset="opportunity_id")
    amount_columns = to_accumulator("amount", F.col("amount"))
    return _compute_deltas(
        latest_df.select(
            *OPPORTUNITY_TOTALS_KEY, "after", F.lit(1).alias("records"), *amount_columns
        )
    )


def _compute_stage_deltas(totals_df: DataFrame) -> DataFrame:
    opportunity_stage = F.when(
        (F.col("object_name") == "Opportunity") & (F.col("records") > 0),
        F.struct("stage_name"),
    )
    parent_stage = F.max(opportunity_stage).over(
        Window.partitionBy("opportunity_id", "after")
    )
    with_stage_df = _make_sum_combiner(*OPPORTUNITY_TOTALS_KEY, "after")(
        totals_df.repartition("opportunity_id")
    ).withColumn("parent", parent_stage)
    return _compute_deltas(
        with_stage_df.dropna(subset="parent").select(
            "parent.stage_name", "object_name", "after", *MEASURE_COLUMNS
        )
    )


class IncrementalStageReport:
    """The net stage report, updated incrementally from each micro-batch's deltas.

    Three tables are stored under ``path``: the latest version of each record, totals per opportunity and object,
    and totals per stage and object. Each batch looks up only the affected records and opportunities, subtracts
    their old values and adds the new ones. The stored tables are scanned and rewritten, but not shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = StoredTable(
            spark,
            join_path(path, "records"),
            lambda df: latest_per_key(df, RECORD_KEY, VERSION_ORDER),
            RECORD_KEY,
        )
        self.deals = StoredTable(
            spark,
            join_path(path, "deals"),
            _make_sum_combiner(*OPPORTUNITY_TOTALS_KEY),
            OPPORTUNITY_TOTALS_KEY,
        )
        self.stages = StoredTable(
            spark,
            join_path(path, "stages"),
            _make_sum_combiner("stage_name", "object_name"),
        )

    def follow(
        self,
        opportunities_df: DataFrame,
        quotes_df: DataFrame,
        orders_df: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that applies the opportunity, quote and order change streams."""
        common_columns = ["id", *VERSION_ORDER]
        null_stage = F.lit(None).cast("string").alias("stage_name")
        opportunity_id = F.col("id").alias("opportunity_id")
        changes_df = union_objects(
            {
                "Opportunity": opportunities_df.select(
                    *common_columns, opportunity_id, "stage_name", "amount"
                ),
                "Quote": quotes_df.select(
                    *common_columns,
                    "opportunity_id",
                    null_stage,
                    F.col("total_price").alias("amount"),
                ),
                "Order": orders_df.select(
                    *common_columns,
                    "opportunity_id",
                    null_stage,
                    F.col("total_amount").alias("amount"),
                ),
            }
        )
        return start_foreach_batch(changes_df, self.apply, checkpoint, interval)

    def apply(self, changes_df: DataFrame, batch_tag: str) -> None:
        """Apply a batch of changes idempotently, skipping tables that have already committed it."""
        if self.records.holds(batch_tag):
            return
        changes_df = materialize(self.records.combine(changes_df))
        # A change affects at most two opportunities, so one size check bounds both sets of join keys.
        can_broadcast = fits_broadcast(changes_df)
        record_states_df = _get_before_and_after_states(
            self.records, changes_df, RECORD_KEY, can_broadcast
        )
        deltas_df = materialize(
            self.deals.combine(_compute_opportunity_deltas(record_states_df))
        )

        # Write downstream tables first, so a replay still sees the previous state of their upstream tables.
        if not self.deals.holds(batch_tag):
            if not self.stages.holds(batch_tag):
                self.stages.add(
                    _compute_stage_deltas(
                        _get_before_and_after_states(
                            self.deals, deltas_df, ["opportunity_id"], can_broadcast
                        )
                    ),
                    batch_tag,
                )
            self.deals.add(deltas_df, batch_tag)
        self.records.add(changes_df, batch_tag)

    def read(self) -> DataFrame:
        """Return the current report, with one row per stage that has opportunities."""
        aggregations = []
        for object_name, (
            count_column,
            value_column,
        ) in REPORT_COLUMNS_BY_OBJECT.items():
            matches_object = F.col("object_name") == object_name
            aggregations.append(
                F.sum(F.when(matches_object, F.col("records")).otherwise(0)).alias(
                    count_column
                )
            )
            aggregations.append(
                F.max(
                    F.when(matches_object, F.round(accumulator_total("amount"), 2))
                ).alias(value_column)
            )
        return (
            self.stages.read()
            .groupBy("stage_name")
            .agg(*aggregations)
            .filter(F.col("total_opportunities") > 0)
        )

"""Deduplicate versioned records by key and upsert changes into a table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.joins import lookup_join, outer_join_changes
from lakeworks.sources.workspace import materialize


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order`` columns.

    Uses an aggregation so that a hot key's versions are partially aggregated before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*rows.columns)


def filter_modified_since(
    rows: DataFrame, days: float, as_of: datetime, column: str = "last_modified"
) -> DataFrame:
    """Return rows modified strictly after ``as_of`` minus ``days``. The predicate is pushed down to the scan."""
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    return rows.filter(F.col(column) > F.lit(as_of - timedelta(days=days)))


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, flagging keys with conflicting rows as ``ambiguous``."""
    row_struct = F.struct(*rows.columns)
    min_max = rows.groupBy(*keys).agg(
        F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest")
    )
    output_columns = (
        F.col(name) if name in keys else F.col("least")[name].alias(name)
        for name in rows.columns
    )
    return min_max.select(
        *output_columns, (F.col("least") != F.col("greatest")).alias("ambiguous")
    )


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], sequence_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each key. The job fails if conflicting changes tie for latest."""
    latest = deduplicate_by_key(changes, [*keys, *sequence_by])
    if sequence_by:
        latest = latest_per_key(latest, keys, sequence_by)
    error_message = F.concat(
        F.lit("several different changes for the key "), F.to_json(F.struct(*keys))
    )
    return latest.filter(
        F.assert_true(~F.col("ambiguous"), error_message).isNull()
    ).drop("ambiguous")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str] = (),
    update_columns: Sequence[str] | None = None,
    action_column: str | None = None,
) -> DataFrame:
    """Return ``target`` merged with ``changes``, overwriting existing keys (even with nulls) and inserting new ones.

    With ``sequence_by``, a change older than the existing row is ignored; on a tie the change is applied.
    With ``update_columns``, only those and the sequence columns are set, and an inserted row's other value columns
    are null. ``action_column`` records ``inserted``, ``updated``, ``stale`` or ``untouched`` for each row.
    """
    columns = [name for name in target.columns if name != action_column]
    value_columns = [name for name in columns if name not in keys]
    merge_columns = (
        value_columns
        if update_columns is None
        else list(dict.fromkeys([*update_columns, *sequence_by]))
    )
    if unknown := set(merge_columns) - set(value_columns):
        raise ValueError(
            f"cannot update {sorted(unknown)}; the table's value columns are {value_columns}"
        )

    latest_changes = get_latest_changes(
        changes.select(*keys, *merge_columns), keys, sequence_by
    )
    joined = outer_join_changes(
        target.select(*columns, F.lit(True).alias("_stored")),
        latest_changes.select(*keys, F.struct(*merge_columns).alias("_change")),
        keys,
    )
    change = F.col("_change")
    is_stale = F.lit(False)
    if sequence_by:
        is_stale = F.struct(
            *(change[name].alias(name) for name in sequence_by)
        ) < F.struct(*sequence_by)
    action = (
        F.when(change.isNull(), "untouched")
        .when(F.col("_stored").isNull(), "inserted")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    should_apply = F.col("_action").isin("inserted", "updated")
    merged = joined.withColumn("_action", action).withColumns(
        {
            name: F.when(should_apply, change[name]).otherwise(F.col(name))
            for name in merge_columns
        }
    )
    audit_columns = [F.col("_action").alias(action_column)] if action_column else []
    return merged.select(*columns, *audit_columns)


def merge_into(
    changes: DataFrame,
    table_name: str,
    keys: Sequence[str],
    sequence_by: Sequence[str] = (),
) -> None:
    """Upsert in place into a catalog table whose format supports ``MERGE INTO``. Only the given columns are set."""
    source = get_latest_changes(changes, keys, sequence_by).alias("change")
    assignments = {name: F.col(f"change.{name}") for name in changes.columns}
    merge_condition = F.lit(True)
    for name in keys:
        merge_condition &= F.col(f"{table_name}.{name}") == assignments[name]
    update_condition = F.lit(True)
    if sequence_by:
        target_sequence = F.struct(*(f"{table_name}.{name}" for name in sequence_by))
        update_condition = (
            F.struct(*(assignments[name] for name in sequence_by)) >= target_sequence
        )
    merge = source.mergeInto(table_name, merge_condition)
    merge.whenMatched(update_condition).update(assignments).whenNotMatched().insert(
        assignments
    ).merge()


def apply_in_arrival_order(
    changes: DataFrame,
    keys: Sequence[str],
    batch_column: str,
    ignore: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Apply numbered batches of changes in order and return the resulting table and the rejected changes.

    A batch's rows for a key are rejected if they conflict on any column not listed in ``ignore``.
    Changes replace whole rows, so only a key's latest accepted change matters and all batches are applied at once.
    """
    per_batch = materialize(
        deduplicate_by_key(changes.drop(*ignore), [*keys, batch_column])
    )
    snapshot = latest_per_key(
        per_batch.filter(~F.col("ambiguous")).drop("ambiguous"), keys, [batch_column]
    )
    rejected = lookup_join(
        changes,
        per_batch.filter("ambiguous").select(*keys, batch_column),
        [*keys, batch_column],
    )
    return snapshot, rejected.select(*changes.columns)

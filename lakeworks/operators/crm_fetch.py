"""Incremental sync of stored CRM objects, fetching selected fields of recently modified records."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.parsing import parse_day
from lakeworks.operators.crm_ingest import (
    COLUMN_TYPES,
    OBJECT_SCHEMAS,
    ID_FIELD,
    PAGE_ERROR_POSITION,
    ObjectSchemas,
    Field,
    field_text,
    explode_pages,
)
from lakeworks.operators.crm_store import KEY_COLUMNS, VERSION_ORDER, ObjectStore
from lakeworks.operators.keyed import latest_per_key
from lakeworks.session import run_concurrently
from lakeworks.sources.paged_api import RecordRequest, RecordSource
from lakeworks.sources.workspace import materialize

LAST_MODIFIED = Field("LastModifiedDate", "last_modified", "date")


def _parse_field(field: Field) -> Column:
    text = field_text(field.source)
    value = text.cast(COLUMN_TYPES[field.kind])
    return (
        F.coalesce(parse_day(text), value) if field.kind == "date" else value
    ).alias(field.column)


def fetch_records(
    source: RecordSource,
    object_name: str,
    fields: Sequence[Field],
    modified_after: datetime | None = None,
) -> DataFrame:
    """Fetch all pages and return the latest version of each record, with typed id, ``fields`` and timestamp.

    Timestamp ties are broken by the ``sequence`` in the record's ``attributes`` (returned as ``record_no``),
    then by page and position. An unparseable page or value fails the fetch, because skipping it would
    permanently lose a change.
    """
    requested_fields = list(dict.fromkeys([ID_FIELD, *fields, LAST_MODIFIED]))
    pages = source(
        RecordRequest(
            object_name, [field.source for field in requested_fields], modified_after
        )
    )
    error_message = F.format_string(
        "page %d of %s is unreadable", "response_id", "object_name"
    )
    records = explode_pages(pages).filter(
        F.assert_true(F.col("position") != PAGE_ERROR_POSITION, error_message).isNull()
    )
    record_no = (
        F.get_json_object(field_text("attributes"), "$.sequence")
        .cast("long")
        .alias("record_no")
    )
    versions = records.select(
        *map(_parse_field, requested_fields), record_no, "response_id", "position"
    )
    arrival_order = ["response_id", "position"]
    return materialize(
        latest_per_key(versions, KEY_COLUMNS, [*VERSION_ORDER, *arrival_order]).drop(
            *arrival_order
        )
    )


def fetch_and_merge(
    source: RecordSource,
    store: ObjectStore,
    changed_fields: Mapping[str, Sequence[str]],
    lookback_days: float,
    as_of: datetime,
    schemas: ObjectSchemas = OBJECT_SCHEMAS,
) -> None:
    """Upsert the ``changed_fields`` of records modified within the lookback window into each object's table.

    An object without a table gets a full load first. Other fields keep their stored values, older versions
    never overwrite newer ones, and no rows are deleted. Safe to rerun after an interruption.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")

    def sync_object(name: str) -> None:
        fields_by_source = {field.source: field for field in schemas[name]}
        selected_fields = [
            fields_by_source[field]
            for field in changed_fields[name]
            if field not in (ID_FIELD.source, LAST_MODIFIED.source)
        ]
        if not store.open(name):
            store.replace(name, fetch_records(source, name, schemas[name]))
        changes = fetch_records(
            source, name, selected_fields, as_of - timedelta(days=lookback_days)
        )
        store.merge(
            name, changes, update_columns=[field.column for field in selected_fields]
        )

    run_concurrently(store.spark, sync_object, changed_fields)

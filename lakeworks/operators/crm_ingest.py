"""Parse raw CRM response pages into typed, validated records.

A page is a row of ``(response_id, object_name, body)``, whose body is a JSON object with a ``records`` list.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.arrays import evaluate_once
from lakeworks.functions.json_documents import RawJsonNumber, json_list, json_text
from lakeworks.functions.parsing import parse_day, parse_flag, parse_number
from lakeworks.operators.joins import lookup_join
from lakeworks.operators.keyed import latest_per_key
from lakeworks.sources.workspace import materialize

# Parser order determines which validation error is reported for a record.
PARSERS = {"number": parse_number, "date": parse_day, "flag": parse_flag}
COLUMN_TYPES = {
    "text": "string",
    "number": "double",
    "date": "timestamp",
    "flag": "boolean",
}
PAGE_ERROR_POSITION = -1
RECORD_TYPE = "map<string, struct<kind:string, text:string>>"
VALUE_KINDS = {str: "string", bool: "boolean", dict: "struct", list: "array"}


@dataclass(frozen=True)
class Field:
    """A schema field with its source name, target column name and logical type."""

    source: str
    column: str
    kind: Literal["text", "number", "date", "flag"] = "text"

    def value(self) -> Column:
        """Return the field's typed value from the ``record`` column, or null if it is missing or invalid."""
        text = field_text(self.source)
        return text if self.kind == "text" else PARSERS[self.kind](text)


ObjectSchemas = Mapping[str, Sequence[Field]]

ID_FIELD = Field("Id", "id")

# Schemas of the standard CRM objects.
OBJECT_SCHEMAS: ObjectSchemas = {
    "Opportunity": (
        ID_FIELD,
        Field("Name", "name"),
        Field("Amount", "amount", "number"),
        Field("StageName", "stage_name"),
        Field("CloseDate", "close_date", "date"),
        Field("AccountId", "account_id"),
    ),
    "Quote": (
        ID_FIELD,
        Field("QuoteNumber", "quote_number"),
        Field("OpportunityId", "opportunity_id"),
        Field("TotalPrice", "total_price", "number"),
        Field("Status", "status"),
        Field("ExpirationDate", "expiration_date", "date"),
        Field("IsSyncing", "is_syncing", "flag"),
    ),
    "Order": (
        ID_FIELD,
        Field("OrderNumber", "order_number"),
        Field("AccountId", "account_id"),
        Field("OpportunityId", "opportunity_id"),
        Field("TotalAmount", "total_amount", "number"),
        Field("Status", "status"),
        Field("EffectiveDate", "effective_date", "date"),
    ),
    "Account": (
        ID_FIELD,
        Field("Name", "name"),
        Field("Industry", "industry"),
        Field("Type", "type"),
        Field("AnnualRevenue", "annual_revenue", "number"),
    ),
    "Contact": (
        ID_FIELD,
        Field("FirstName", "first_name"),
        Field("LastName", "last_name"),
        Field("Email", "email"),
        Field("AccountId", "account_id"),
    ),
}


def field_text(name: str) -> Column:
    """Return a field of the ``record`` column as a string, regardless of its JSON type. Names are case-sensitive."""
    return F.col("record")[name]["text"]


def _infer_value_kind(value: object) -> str | None:
    if not isinstance(value, RawJsonNumber):
        return VALUE_KINDS.get(type(value))
    is_short_integer = value.lstrip("-").isdigit() and len(value) <= len(str(-(2**63)))
    return "bigint" if is_short_integer and -(2**63) <= int(value) < 2**63 else "double"


def _encode_record(entry: object) -> list[tuple] | None:
    if not isinstance(entry, dict):
        return None
    return [
        (json_text(name), (_infer_value_kind(value), json_text(value)))
        for name, value in entry.items()
    ]


def _field_texts() -> Column:
    return F.transform_values("record", lambda _, value: value["text"])


def explode_pages(pages: DataFrame) -> DataFrame:
    """Return one row per record with its ``position``. A malformed page yields one row at ``PAGE_ERROR_POSITION``."""
    records = json_list(F.col("body"), "records", RECORD_TYPE, _encode_record)
    exploded = pages.select(
        "response_id", "object_name", evaluate_once(records).alias("records")
    ).select(
        "response_id",
        "object_name",
        F.col("records").isNull().alias("unreadable"),
        F.posexplode_outer("records").alias("position", "record"),
    )
    position = F.when(F.col("unreadable"), PAGE_ERROR_POSITION).otherwise(
        F.col("position")
    )
    return exploded.select(
        "response_id", position.alias("position"), "object_name", "record"
    ).dropna(subset="position")


def select_fields(
    records: DataFrame, fields: Sequence[Field] = (ID_FIELD, Field("Name", "name"))
) -> DataFrame:
    """Select the given fields from every record, without validation."""
    columns = (field.value().alias(field.column) for field in fields)
    return records.filter(F.col("position") != PAGE_ERROR_POSITION).select(
        "response_id", "position", "object_name", *columns
    )


def _validation_error(field: str | None, reason: str) -> Column:
    return F.struct(
        F.lit(field).cast("string").alias("field"), F.lit(reason).alias("reason")
    )


def _record_id() -> Column:
    return F.nullif(ID_FIELD.value(), F.lit(""))


def _first_validation_error(fields: Sequence[Field]) -> Column:
    error = F.when(
        _record_id().isNull(), _validation_error(ID_FIELD.source, "missing_id")
    )
    for kind in PARSERS:
        for field in fields:
            if field.kind == kind:
                is_invalid = (
                    field_text(field.source).isNotNull() & field.value().isNull()
                )
                error = error.when(
                    is_invalid, _validation_error(field.source, f"bad_{kind}")
                )
    return error


def get_rejected_records(
    records: DataFrame, schemas: ObjectSchemas = OBJECT_SCHEMAS
) -> DataFrame:
    """Return malformed pages and records that fail schema validation, each with its first error."""
    error = F.when(
        F.col("position") == PAGE_ERROR_POSITION, _validation_error(None, "bad_page")
    )
    for name, fields in schemas.items():
        error = error.when(
            F.col("object_name") == name, _first_validation_error(fields)
        )
    rejected = records.withColumn("fault", evaluate_once(error)).dropna(subset="fault")
    return rejected.select(
        "response_id",
        "position",
        "object_name",
        _record_id().alias("id"),
        "fault.*",
        F.to_json(_field_texts()).alias("record"),
    )


def _filter_by_object(records: DataFrame, object_name: str) -> DataFrame:
    return records.filter(
        (F.col("object_name") == object_name)
        & (F.col("position") != PAGE_ERROR_POSITION)
    )


def parse_declared_records(
    records: DataFrame, object_name: str, schemas: ObjectSchemas = OBJECT_SCHEMAS
) -> DataFrame:
    """Parse an object's valid records with its declared schema. Deduplicate by id, keeping the last received."""
    fields = schemas[object_name]
    valid_records = _filter_by_object(records, object_name).filter(
        _first_validation_error(fields).isNull()
    )
    parsed = valid_records.select(
        *(field.value().alias(field.column) for field in fields),
        "response_id",
        "position",
    )
    return latest_per_key(parsed, [ID_FIELD.column], ["response_id", "position"]).drop(
        "response_id", "position"
    )


def infer_field_types(
    records: DataFrame, schemas: ObjectSchemas = OBJECT_SCHEMAS
) -> DataFrame:
    """Infer the narrowest common type and count non-null values for each field of objects not in ``schemas``."""
    undeclared = records.filter(
        ~F.col("object_name").isin(*schemas)
        & (F.col("position") != PAGE_ERROR_POSITION)
    )
    # Count each record under its first field (or a null field if it is empty) to get record totals in the same pass.
    field_stats = materialize(
        undeclared.select(
            "object_name", F.posexplode_outer("record").alias("place", "field", "value")
        )
        .groupBy("object_name", "field", "value.kind")
        .agg(
            F.count("*").alias("values"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("opened"),
        )
        .groupBy("object_name", "field")
        .agg(
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.sum(
                F.when(F.col("kind").isNotNull(), F.col("values")).otherwise(0)
            ).alias("filled"),
            F.sum("opened").alias("opened"),
        )
    )
    record_counts = field_stats.groupBy("object_name").agg(
        F.sum("opened").alias("records")
    )
    data_type = (
        F.when(F.size("kinds") == 1, F.col("kinds")[0])
        .when(F.col("kinds") == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    joined = lookup_join(
        field_stats.dropna(subset="field"), record_counts, ["object_name"]
    )
    return joined.select(
        "object_name", "field", data_type.alias("data_type"), "filled", "records"
    )


def parse_inferred_records(
    records: DataFrame, object_name: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse an object's records with its inferred schema. Nested objects and arrays remain JSON strings.

    Column names are case-insensitive, and collisions are resolved by appending underscores.
    If ``field_types`` is empty, all fields are returned as strings in the ``fields`` map column.
    """
    columns = {"response_id": F.col("response_id"), "position": F.col("position")}
    for field, data_type in sorted(field_types.items()):
        name = field or "_"
        while name.lower() in columns:
            name += "_"
        value = field_text(field)
        columns[name.lower()] = (
            value if data_type in ("struct", "array") else value.try_cast(data_type)
        ).alias(name)
    if not field_types:
        columns["fields"] = _field_texts().alias("fields")
    return _filter_by_object(records, object_name).select(*columns.values())

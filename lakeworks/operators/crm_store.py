"""Storage for CRM objects: full loads, incremental merges, and catalog and view registration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import crm_ingest
from lakeworks.operators.keyed import (
    latest_per_key,
    merge_into,
    filter_modified_since,
    upsert,
)
from lakeworks.operators.migration import Warehouse
from lakeworks.session import run_concurrently
from lakeworks.sources.filesystem import join_path, remove, safe_name
from lakeworks.sources.stored_table import StoredTable
from lakeworks.sources.tables import write_parquet
from lakeworks.sources.workspace import resolve_output_dir

KEY_COLUMNS = ("id",)
VERSION_ORDER = ("last_modified", "record_no")
FULL_EXTRACT_FETCH_NO = 0
# Inferred schemas wider than this (e.g. objects with dynamic keys) fall back to a single map column.
MAX_INFERRED_COLUMNS = 1_000
NUM_STAGING_BUCKETS = 256
# These formats cannot merge in place. All others are assumed to support MERGE INTO, like Delta Lake and Iceberg.
FILE_FORMATS = ("parquet", "orc", "avro")


def feed_schema(object_name: str) -> str:
    """Return the DDL schema of an object's change feed: its declared fields, then the version ordering columns."""
    fields = crm_ingest.OBJECT_SCHEMAS[object_name]
    columns = (
        f"{field.column} {crm_ingest.COLUMN_TYPES[field.kind]}" for field in fields
    )
    return ", ".join([*columns, "last_modified timestamp", "record_no bigint"])


def current_rows(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each record. Pass ``columns`` to prune the others before the shuffle."""
    if not columns:
        return latest_per_key(feed, KEY_COLUMNS, VERSION_ORDER)
    return latest_per_key(
        feed.select(*KEY_COLUMNS, *VERSION_ORDER, *columns), KEY_COLUMNS, VERSION_ORDER
    ).select(*KEY_COLUMNS, *columns)


def filter_full_extract(feed: DataFrame) -> DataFrame:
    """Return the deduplicated records of a feed's initial full extract."""
    return current_rows(feed.filter(F.col("fetch_no") == FULL_EXTRACT_FETCH_NO))


def filter_incremental_changes(feed: DataFrame) -> DataFrame:
    """Return all rows of a feed except the full extract."""
    return feed.filter(F.col("fetch_no") != FULL_EXTRACT_FETCH_NO)


@dataclass(frozen=True)
class ObjectStore:
    """One table per CRM object at ``base_path/<object name>``, registered in the catalog if ``namespace`` is set.

    File formats are written as full snapshots, of which ``keep_versions`` are retained. Transactional formats
    require a namespace and are merged in place.
    """

    spark: SparkSession
    base_path: str
    table_format: str = "parquet"
    namespace: str | None = None
    keep_versions: int = 2
    _tables: dict[str, StoredTable] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        if self.namespace:
            self._warehouse().create_namespace()
        elif self._merges_in_place():
            raise ValueError(
                f"tables in the format {self.table_format} need a namespace"
            )

    def table(self, object_name: str) -> StoredTable:
        """Return the table for an object stored in a file format."""
        table = StoredTable(
            self.spark,
            join_path(self.base_path, safe_name(object_name)),
            name=self.namespace and self.catalog_name(object_name),
            file_format=self.table_format,
            keep_versions=self.keep_versions,
        )
        return self._tables.setdefault(object_name, table)

    def catalog_name(self, object_name: str) -> str:
        """Return the qualified catalog name of an object's table."""
        return f"{self.namespace}.{object_name}"

    def quarantine(self, name: str) -> StoredTable:
        """Return a table for rejected input. Escaped object names never contain ``+``, so paths cannot collide."""
        return StoredTable(
            self.spark, join_path(self.base_path, f"quarantine+{safe_name(name)}")
        )

    def open(self, object_name: str) -> bool:
        """Return whether an object's table exists, refreshing its catalog entry in case a failed run left it stale."""
        if self._merges_in_place():
            return self.spark.catalog.tableExists(self.catalog_name(object_name))
        if exists := self.table(object_name).exists():
            self.table(object_name).publish()
        return exists

    def read(self, object_name: str) -> DataFrame:
        """Read an object's table."""
        return (
            self._warehouse().read(object_name)
            if self._merges_in_place()
            else self.table(object_name).read()
        )

    def replace(self, object_name: str, records: DataFrame) -> None:
        """Overwrite an object's table with ``records``."""
        if self._merges_in_place():
            self._warehouse().replace(object_name, records)
        else:
            self.table(object_name).replace(records)

    def load(self, objects: Mapping[str, DataFrame]) -> None:
        """Replace each object's table with the given records."""
        run_concurrently(
            self.spark, lambda name: self.replace(name, objects[name]), objects
        )

    def merge(
        self,
        object_name: str,
        changes: DataFrame,
        sequence_by: Sequence[str] = VERSION_ORDER,
        update_columns: Sequence[str] | None = None,
        action_column: str | None = None,
    ) -> None:
        """Upsert ``changes`` by id. The previous table version stays readable until the merge completes.

        The write is skipped if ``changes`` is empty, unless ``action_column`` is set, which labels every row.
        """
        if action_column is None and changes.isEmpty():
            return
        target = self.read(object_name)
        if action_column is None and self._merges_in_place():
            merge_columns = (
                target.columns
                if update_columns is None
                else dict.fromkeys([*KEY_COLUMNS, *update_columns, *sequence_by])
            )
            merge_into(
                changes.select(*merge_columns),
                self.catalog_name(object_name),
                KEY_COLUMNS,
                sequence_by,
            )
        else:
            self.replace(
                object_name,
                upsert(
                    target,
                    changes,
                    KEY_COLUMNS,
                    sequence_by,
                    update_columns,
                    action_column,
                ),
            )

    def sync(
        self, feeds: Mapping[str, DataFrame], lookback_days: float, as_of: datetime
    ) -> None:
        """Load each feed's full extract, then merge its changes from the ``lookback_days`` before ``as_of``."""

        def sync_object(name: str) -> None:
            self.replace(name, filter_full_extract(feeds[name]))
            self.merge(
                name,
                current_rows(
                    filter_modified_since(
                        filter_incremental_changes(feeds[name]), lookback_days, as_of
                    )
                ),
            )

        run_concurrently(self.spark, sync_object, feeds)

    def ingest(
        self,
        pages: DataFrame,
        schemas: crm_ingest.ObjectSchemas = crm_ingest.OBJECT_SCHEMAS,
    ) -> None:
        """Load response pages into one typed table per object. Rejected input goes to the ``pages`` quarantine."""
        # Parse once and partition by object name hash, so that each table scans mostly its own records.
        parsed = crm_ingest.explode_pages(pages).withColumn(
            "folder", _staging_bucket(F.col("object_name"))
        )
        staging_dir = resolve_output_dir(self.spark)
        records = write_parquet(parsed, staging_dir, ["folder"])

        def read_partition(name: str) -> DataFrame:
            return records.filter(F.col("folder") == _staging_bucket(F.lit(name)))

        def load_inferred_objects() -> None:
            inferred_schemas = _infer_schemas(records, schemas)
            self.load(
                {
                    name: crm_ingest.parse_inferred_records(
                        read_partition(name), name, inferred_schemas[name]
                    )
                    for name in inferred_schemas
                }
            )

        writes = [
            lambda: self.load(
                {
                    name: crm_ingest.parse_declared_records(
                        read_partition(name), name, schemas
                    )
                    for name in schemas
                }
            ),
            lambda: self.quarantine("pages").replace(
                crm_ingest.get_rejected_records(records, schemas)
            ),
            load_inferred_objects,
        ]
        run_concurrently(self.spark, lambda write: write(), writes)
        remove(self.spark, staging_dir)

    def create_views(self, views: Mapping[str, str]) -> None:
        """Register stored objects as temporary views; ``views`` maps object names to view names."""
        for object_name, view in views.items():
            self.read(object_name).createOrReplaceTempView(view)

    def _merges_in_place(self) -> bool:
        return self.table_format not in FILE_FORMATS

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.namespace, self.base_path, self.table_format)


def _staging_bucket(object_name: Column) -> Column:
    return F.pmod(F.hash(object_name), F.lit(NUM_STAGING_BUCKETS))


def _infer_schemas(
    records: DataFrame, declared_schemas: crm_ingest.ObjectSchemas
) -> dict[str, dict[str, str]]:
    """Infer field types for each undeclared object. Objects wider than ``MAX_INFERRED_COLUMNS`` get an empty schema."""
    fields = crm_ingest.infer_field_types(records, declared_schemas)
    field_counts = dict(fields.groupBy("object_name").count().collect())
    schemas: dict[str, dict[str, str]] = {name: {} for name in field_counts}
    objects_within_limit = [
        name for name, count in field_counts.items() if count <= MAX_INFERRED_COLUMNS
    ]
    for row in fields.filter(F.col("object_name").isin(objects_within_limit)).collect():
        schemas[row["object_name"]][row["field"]] = row["data_type"]
    return schemas

"""Versioned file-based tables that remain readable during rewrites."""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.operators.joins import get_broadcast_limit, estimate_total_bytes
from lakeworks.sources import filesystem
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import SUCCESS_MARKER_OPTIONS, SUCCESS_FILE
from lakeworks.sources.workspace import materialize

NUMBERED_NAME = re.compile(r"(?:batch=)?(?P<number>\d{10})\.(?P<tag>.+)")
SCHEMA_FILE = "_schema.json"


@dataclass(eq=False)
class _VersionedTable:
    """A single-writer table stored as numbered version directories. The latest committed version is current.

    Each version is a plain directory that any reader can open. A version is committed only once its success
    marker exists, so an interrupted write leaves the previous version intact. The last ``keep_versions``
    versions written by this instance are retained; versions from other runs are never deleted.
    """

    spark: SparkSession
    path: str
    file_format: str = field(default="parquet", kw_only=True)
    keep_versions: int = field(default=2, kw_only=True)
    _written: list[str] = field(default_factory=list, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self._current() is not None

    def location(self) -> str:
        """Return the directory of the current version."""
        if (current_dir := self._current()) is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return current_dir

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        version_dir = self.location()
        schema = StructType.fromJson(
            json.loads(
                filesystem.read_text(self.spark, join_path(version_dir, SCHEMA_FILE))
            )
        )
        return self.spark.read.load(version_dir, self.file_format, schema).to(schema)

    def holds(self, tag: str) -> bool:
        """Return whether the latest write has this tag. Streaming jobs use this to detect replayed batches."""
        return self.exists() and self._latest_write().endswith(f".{tag}")

    def obsolete_folders(self) -> list[str]:
        """List directories older than the current version, for cleanup by the owner's retention policy."""
        current_dir = self._current() or ""
        return [
            version_dir
            for _, version_dir in self._numbered(self.path)
            if version_dir < current_dir
        ]

    def _numbered(self, parent: str) -> Iterator[tuple[int, str]]:
        matches = filter(
            None,
            map(
                NUMBERED_NAME.fullmatch,
                filesystem.list_names_descending(self.spark, parent),
            ),
        )
        return (
            (int(match["number"]), join_path(parent, match.string)) for match in matches
        )

    def _next_name(self, parent: str, tag: str | None) -> str:
        latest_number, _ = next(self._numbered(parent), (0, None))
        return f"{latest_number + 1:010d}.{tag or uuid.uuid4().hex}"

    def _current(self) -> str | None:
        version_dirs = (path for _, path in self._numbered(self.path))
        return next(
            (
                path
                for path in version_dirs
                if filesystem.exists(self.spark, join_path(path, SUCCESS_FILE))
            ),
            None,
        )

    def _latest_write(self) -> str:
        return self.location()

    def _begin_version(self, schema: StructType, tag: str | None) -> str:
        version_dir = join_path(self.path, self._next_name(self.path, tag))
        filesystem.write_text(
            self.spark, join_path(version_dir, SCHEMA_FILE), schema.toNullable().json()
        )
        return version_dir

    def _retire_versions_before(self, version_dir: str) -> None:
        self._written.append(version_dir)
        while len(self._written) > max(self.keep_versions, 1):
            filesystem.remove(self.spark, self._written.pop(0))


@dataclass(eq=False)
class StoredTable(_VersionedTable):
    """A table with one row per record, fully rewritten on every change.

    ``combine`` merges rows for the same record into one. It must preserve the schema, return the same result
    regardless of batching, and only merge rows with equal ``keys``. If ``name`` is set, that catalog table is
    updated to point to each new version.
    """

    combine: Callable[[DataFrame], DataFrame] = DataFrame.distinct
    keys: Sequence[str] = ()
    name: str | None = None

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        version_dir = self._begin_version(df.schema, tag)
        df.write.options(**SUCCESS_MARKER_OPTIONS).save(
            version_dir, self.file_format, "append"
        )
        self.publish()
        self._retire_versions_before(version_dir)

    def add(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert ``df`` into the table. Empty updates are skipped, and small ones shuffle only the affected records."""
        if not self.exists():
            self.replace(self.combine(df), tag)
            return
        # Joining on a hash is null-safe, and a collision only sends an extra record through ``combine``.
        key_hash = F.xxhash64(F.struct(*self.keys))
        hashed_df = materialize(self.combine(df).withColumn("_key_hash", key_hash))
        if not (update_bytes := estimate_total_bytes(hashed_df)):
            return
        existing_df = self.read()
        updates_df = hashed_df.drop("_key_hash")
        if self.keys and update_bytes <= min(
            get_broadcast_limit(updates_df),
            filesystem.get_folder_size(self.spark, self.location()),
        ):
            update_keys_df = F.broadcast(hashed_df.select("_key_hash"))
            join_condition = key_hash == F.col("_key_hash")
            merged_df = self.combine(
                existing_df.join(
                    update_keys_df, join_condition, "left_semi"
                ).unionByName(updates_df)
            )
            self.replace(
                existing_df.join(
                    update_keys_df, join_condition, "left_anti"
                ).unionByName(merged_df),
                tag,
            )
        else:
            self.replace(self.combine(existing_df.unionByName(updates_df)), tag)

    def publish(self) -> None:
        """Point the catalog table, if configured, to the current version. Its columns must not have changed."""
        if self.name is None:
            return
        catalog = self.spark.catalog
        location = filesystem.qualify_path(self.spark, self.location())
        if not catalog.tableExists(self.name):
            catalog.createTable(
                self.name, location, self.file_format, self.read().schema
            )
        elif [
            column.name for column in catalog.listColumns(self.name)
        ] != self.read().columns:
            raise ValueError(
                f"the catalog table {self.name} has other columns than {location}"
            )
        else:
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_location}'",
                args={"name": self.name},
            )


@dataclass(eq=False)
class AppendedTable(_VersionedTable):
    """A table that stores each batch as a separate partition, so appends do not rewrite existing data.

    ``cluster_by`` names a column to partition by for partition pruning. Beyond ``max_batches``, all batches are
    compacted into one. Batches are committed by directory rename, so the file system must support atomic renames.
    """

    cluster_by: str | None = None
    max_batches: int = 256

    def read_last_write(self) -> DataFrame:
        """Read the rows from the latest write."""
        return self.spark.read.load(
            self._latest_write(), self.file_format, self.read().schema
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        version_dir = self._begin_version(df.schema, tag)
        self._write_batch(df, version_dir, tag)
        filesystem.write_text(self.spark, join_path(version_dir, SUCCESS_FILE), "")
        self._retire_versions_before(version_dir)

    def add(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.exists():
            self.replace(df, tag)
        elif next(self._numbered(self.location()))[0] >= self.max_batches:
            self.replace(self.read().unionByName(df), tag)
        else:
            self._write_batch(df, self.location(), tag)

    def _latest_write(self) -> str:
        return next(self._numbered(self.location()))[1]

    def _write_batch(self, df: DataFrame, version_dir: str, tag: str | None) -> None:
        partition_columns = [self.cluster_by] if self.cluster_by else []
        # Rebalancing splits skewed partitions across multiple tasks.
        output_df = (
            df.hint("rebalance", *partition_columns) if partition_columns else df
        )
        # Readers ignore names that start with an underscore.
        staging_dir = join_path(version_dir, f"_{uuid.uuid4().hex}")
        output_df.write.save(
            staging_dir, self.file_format, partitionBy=partition_columns
        )
        filesystem.rename(
            self.spark,
            staging_dir,
            join_path(version_dir, f"batch={self._next_name(version_dir, tag)}"),
        )

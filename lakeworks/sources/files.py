"""Whole-file readers and writers, with one row per file.

Spark's file scans skip empty files and names that start with ``_`` or ``.``.
"""

from collections.abc import Iterator
from posixpath import dirname
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.pieces import split_batches
from lakeworks.sources.filesystem import (
    get_folder_size,
    join_path,
    qualify_path,
    safe_name,
)

BYTES_PER_TASK = 16 << 20
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _file_name() -> Column:
    return F.substring_index("path", "/", -1).alias("file_name")


def read_binary_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Return ``(file_name, content, n_bytes)`` for each file in ``directory`` matching the glob ``pattern``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    # Spark assumes a 4 MB open cost per file, which would create a task for every few dozen small files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_folder_size(spark, directory) // BYTES_PER_TASK,
    )
    return files_df.select(
        _file_name(), "content", F.col("length").alias("n_bytes")
    ).coalesce(num_partitions)


def read_text_files(
    spark: SparkSession, directory: str, pattern: str = "*.txt"
) -> DataFrame:
    """Read each matching file as one ``(file_name, text, n_bytes)`` row. Invalid UTF-8 is replaced with U+FFFD."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return read_binary_files(spark, directory, pattern).select(
        "file_name", text.alias("text"), "n_bytes"
    )


def list_data_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list each file's ``uri``, relative parent ``folders`` and size in ``bytes`` without opening it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    segments = F.split(
        F.substr("path", F.lit(len(qualify_path(spark, directory)) + 2)), "/"
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.slice(segments, 1, F.size(segments) - 1).alias("folders"),
        F.col("length").alias("bytes"),
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Arrow file systems can resolve on the executors."""
    uri_parts = urlsplit(quote(qualify_path(spark, path), safe="/:@"))
    return uri_parts._replace(
        scheme=ARROW_SCHEMES.get(uri_parts.scheme, uri_parts.scheme)
    ).geturl()


def write_files(
    df: DataFrame, directory: str, segments: list[Column], content: Column
) -> None:
    """Write each row's ``content`` to a file under ``directory``, at the path built from ``segments``.

    Tasks write the files directly. Task retries and reruns overwrite the same files.
    """
    uri = to_arrow_uri(df.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in split_batches(batches):
            for row in batch.to_pylist():
                path = join_path(root, *map(safe_name, row["segments"]))
                filesystem.create_dir(dirname(path))
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(row["content"])
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = df.select(F.array(*segments).alias("segments"), content.alias("content"))
    files_df.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()

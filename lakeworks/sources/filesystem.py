"""Directory listing and small metadata file I/O for any file system accessible to the session."""

from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

from pyspark.sql import SparkSession

MAX_NAME_LENGTH = 255


def join_path(base_path: str, *segments: str) -> str:
    """Join path or URI segments."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def safe_name(name: str) -> str:
    """Escape an untrusted name as a single path segment to prevent path traversal."""
    escaped = quote(name, safe=" ")
    if len(escaped) > MAX_NAME_LENGTH:
        digest = sha256(name.encode()).hexdigest()
        return escaped[: MAX_NAME_LENGTH - len(digest)] + digest
    return escaped if escaped.strip(".") else "%" + escaped


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark reports it."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of the files under ``directory``."""
    filesystem, hadoop_path = _resolve(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names directly under ``directory`` in descending order, or nothing if it does not exist."""
    filesystem, pattern = _resolve(spark, join_path(directory, "*"))
    statuses = filesystem.globStatus(pattern)
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if it already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller wrote in the current run."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.delete(hadoop_path, True)

"""The shared directory for checkpoints and default outputs. Its contents survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeworks.session import is_local
from lakeworks.sources.filesystem import join_path


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lakeworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else join_path(get_shared_dir(spark), f"lakeworks-{uuid.uuid4().hex}")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory and return the checkpointed DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()

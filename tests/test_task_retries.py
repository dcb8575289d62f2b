"""Jobs with side effects are idempotent when their tasks fail once and are retried."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from lakeworks.models.batch import batch_model
from lakeworks.operators.retrieval import index_documents
from lakeworks.operators.vector_store import VectorTable
from lakeworks.sources.files import write_files
from tests.support import assert_rows


def make_fail_once_model(result, result_type):
    """Create a model that returns ``result`` for every row but fails on the third row of a task's first attempt."""

    def load_model():
        seen_rows = []

        def predict(rows):
            seen_rows.extend(rows)
            if len(seen_rows) > 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost")
            return [result] * len(rows)

        return predict

    return batch_model(load_model, result_type, batch_size=1)


def test_retried_indexing_stores_each_chunk_once_with_unique_key(
    spark, tmp_path, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    table = VectorTable(spark, str(tmp_path), ["doc_id", "chunk_no"], width=1)
    documents_df = spark.range(40, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.lit("words").alias("text")
    )
    index_documents(documents_df, table, make_fail_once_model([1.0], "array<float>"))
    assert_rows(
        table.read().agg(
            F.count("*"), F.count_distinct("doc_id"), F.count_distinct("pk")
        ),
        [(40, 40, 40)],
    )


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    content = make_fail_once_model(b"whole", "binary")(F.col("id"))
    write_files(
        spark.range(20, numPartitions=2),
        str(tmp_path),
        [F.col("id").cast("string")],
        content,
    )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        str(n): b"whole" for n in range(20)
    }

"""Streaming document indexing and passage retrieval."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeworks.models.batch import ColumnModel
from lakeworks.models.embedding import hashed_embedding
from lakeworks.operators.chunking import chunk_documents
from lakeworks.operators.clustering import random_unit_centroids
from lakeworks.operators.neighbors import TOP_K
from lakeworks.operators.retrieval import (
    find_nearest_passages,
    filter_valid_vectors,
    with_context,
    with_embedding,
)
from lakeworks.operators.vector_store import VectorIndex, VectorTable
from lakeworks.sources.stored_table import AppendedTable
from lakeworks.sources.tables import repartition_small_scan
from lakeworks.sources.workspace import materialize
from lakeworks.streaming.runner import start_foreach_batch

DEFAULT_NUM_CELLS = 64


def start_indexing_stream(
    documents_df: DataFrame,
    table: VectorTable,
    checkpoint: str,
    interval: str | None = None,
    embedding_model: ColumnModel = hashed_embedding,
    num_cells: int = DEFAULT_NUM_CELLS,
) -> StreamingQuery:
    """Start a query that chunks and embeds new documents and appends the chunks to a vector table.

    Index centroids are fixed while the stream runs, so they are not trained on the first batch, which may be tiny.
    Set trained centroids with ``set_centroids`` beforehand; otherwise ``num_cells`` random unit vectors are used.
    """
    if isinstance(table, VectorIndex) and not len(table.centroids()):
        table.set_centroids(random_unit_centroids(num_cells, table.width))

    def index_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if not table.passages.holds(batch_tag):
            table.append_new(
                with_embedding(
                    chunk_documents(repartition_small_scan(batch_df)), embedding_model
                ),
                batch_tag,
            )

    return start_foreach_batch(documents_df, index_batch, checkpoint, interval)


def start_retrieval_stream(
    questions_df: DataFrame,
    passages_df: DataFrame,
    results_table: AppendedTable,
    checkpoint: str,
    interval: str | None = None,
    k: int = TOP_K,
) -> StreamingQuery:
    """Start a query that appends each question's ``k`` nearest passages and their context to ``results_table``."""

    def retrieve_passages(batch_df: DataFrame, batch_tag: str) -> None:
        if not results_table.holds(batch_tag):
            batch_questions_df = materialize(batch_df)
            hits_df = find_nearest_passages(batch_questions_df, passages_df, k)
            results_table.add(
                with_context(batch_questions_df.select("question_id"), hits_df),
                batch_tag,
            )

    return start_foreach_batch(
        filter_valid_vectors(questions_df).select("question_id", "embedding"),
        retrieve_passages,
        checkpoint,
        interval,
    )

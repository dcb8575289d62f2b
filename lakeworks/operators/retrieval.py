"""Retrieval-augmented generation (RAG): index documents in a vector table, build prompts and generate answers."""

from collections.abc import Sequence
from string import Formatter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.arrays import evaluate_once
from lakeworks.functions.vectors import is_valid_vector, is_zero
from lakeworks.models.batch import ColumnModel
from lakeworks.models.embedding import hashed_embedding
from lakeworks.models.generation import GeneratorLoader
from lakeworks.operators.chunking import chunk_documents
from lakeworks.operators.clustering import assign_cells
from lakeworks.operators.generation import generate
from lakeworks.operators.neighbors import (
    TOP_K,
    nearest_cells,
    search_exact,
    with_details,
)
from lakeworks.operators.vector_store import PROBED_CELLS, VectorIndex, VectorTable
from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.files import read_text_files
from lakeworks.sources.workspace import materialize

# Default prompt template, with the retrieved context before the question, and the token limit for answers.
PROMPT_TEMPLATE = "Context: {context}\n\nQuestion: {question}\n\nBased on the context, provide a detailed and accurate response:"
MAX_ANSWER_TOKENS = 1024
# Sample size and target recall for probe tuning. The target leaves a margin so unsampled questions still reach 0.9.
TUNING_QUESTIONS = 256
TUNING_RECALL = 0.95


def with_embedding(
    df: DataFrame, embed: ColumnModel = hashed_embedding, column: str = "text"
) -> DataFrame:
    """Add the ``embedding`` of a text column. Chunks and questions must use the same model."""
    return df.withColumn("embedding", embed(F.col(column)))


def with_usable_embedding(
    df: DataFrame, embed: ColumnModel = hashed_embedding, column: str = "text"
) -> DataFrame:
    """Add the ``embedding`` and drop rows where it is null or zero, since those have no meaningful similarity."""
    return df.withColumn("embedding", evaluate_once(embed(F.col(column)))).filter(
        ~is_zero(F.col("embedding"))
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the rows whose ``embedding`` is valid for search."""
    return df.filter(is_valid_vector(F.col("embedding")))


def index_documents(
    documents: DataFrame, table: VectorTable, embed: ColumnModel = hashed_embedding
) -> None:
    """Chunk, embed and store documents. Chunks that are already stored are not embedded again."""
    table.append_new(with_embedding(table.missing(chunk_documents(documents)), embed))
    if isinstance(table, VectorIndex):
        table.retrain_if_outgrown()


def index_directory(
    spark: SparkSession,
    directory: str,
    place: str,
    embed: ColumnModel = hashed_embedding,
    reset: bool = False,
) -> VectorIndex:
    """Add a directory's ``*.txt`` files to the index at ``place``, creating it if needed. ``reset`` clears it first."""
    index = VectorIndex(spark, place, identity=["file_name", "chunk_no"])
    if reset:
        index.reset(
            "file_name string, chunk_no int, start_pos int, text string, embedding array<float>, pk bigint"
        )
    index_documents(
        read_text_files(spark, directory).select("file_name", "text"), index, embed
    )
    return index


def reindex_documents(
    updated_docs: DataFrame,
    table: VectorTable,
    key: str = "file_name",
    embed: ColumnModel = hashed_embedding,
) -> None:
    """Replace all stored chunks of ``updated_docs``. Other documents keep their embeddings."""
    table.replace_documents(
        updated_docs.select(key), with_embedding(chunk_documents(updated_docs), embed)
    )


def find_nearest_passages(
    questions: DataFrame, passages: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each question's exact ``k`` nearest passages and their text, from valid ``(pk, text, embedding)`` rows."""
    hits = search_exact(
        questions, filter_valid_vectors(passages).select("pk", "embedding"), k
    )
    return with_details(hits, passages.select("pk", "text"))


def with_context(
    questions: DataFrame,
    hits: DataFrame,
    hit_columns: Sequence[str] = ("pk",),
    query_key: str = "question_id",
) -> DataFrame:
    """Add each question's ``nearest_distance`` and ``context``, the text of its hits concatenated in rank order.

    Each column in ``hit_columns`` is collected into an array in the same order, named with an ``s`` suffix.
    """
    sorted_hits = F.sort_array(
        F.collect_list(
            F.struct(*dict.fromkeys(["rank", "distance", "text", *hit_columns]))
        )
    )
    joined_df = questions.join(
        hits.groupBy(query_key).agg(sorted_hits.alias("hits")), query_key, "left"
    )
    return joined_df.select(
        *questions.columns,
        *(
            F.coalesce(F.col("hits")[name], F.array()).alias(f"{name}s")
            for name in hit_columns
        ),
        F.get("hits.distance", 0).alias("nearest_distance"),
        F.concat_ws(" ", "hits.text").alias("context"),
    )


def fill_template(template: str = PROMPT_TEMPLATE) -> Column:
    """Render the template, replacing each ``{column}`` placeholder with that column's text verbatim."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts += [F.lit(literal), F.col(column)] if column else [F.lit(literal)]
    return F.concat(*parts)


def _generate_answers(
    contexts: DataFrame, load_generator: GeneratorLoader, template: str, max_tokens: int
) -> DataFrame:
    # Prompts are small but expensive to process, so balance partitions by row count rather than by size.
    prompts = contexts.repartition(
        get_shuffle_partitions(contexts.sparkSession), "question_id"
    )
    return generate(
        prompts.withColumn("prompt", fill_template(template)),
        load_generator,
        max_tokens,
    )


def tune_probe_count(
    questions: DataFrame,
    index: VectorIndex,
    recall: float = TUNING_RECALL,
    sample_size: int = TUNING_QUESTIONS,
) -> int:
    """Return the number of cells to probe to reach the target ``recall``, with a minimum of ``PROBED_CELLS``.

    A true neighbour is found if and only if its cell is probed, so one exact search is enough. It runs on
    ``sample_size`` of the ``(question_id, embedding)`` rows, sampled by ID hash.
    """
    centroids = index.centroids()
    if len(centroids) <= PROBED_CELLS:
        return PROBED_CELLS
    sampled_questions = (
        filter_valid_vectors(questions)
        .orderBy(F.xxhash64("question_id"))
        .limit(sample_size)
    )
    ranked_cells = nearest_cells(F.col("embedding"), centroids, len(centroids))
    sample_df = materialize(
        sampled_questions.select(
            "question_id", "embedding", ranked_cells.alias("in_order")
        )
    )
    exact_hits = search_exact(
        sample_df, index.read().select("pk", "embedding", F.col("cell").alias("home"))
    )
    joined_df = exact_hits.join(F.broadcast(sample_df.drop("embedding")), "question_id")
    required_probes = [
        rank
        for (rank,) in joined_df.select(
            F.array_position("in_order", F.col("home"))
        ).collect()
    ]
    return max(
        PROBED_CELLS,
        int(np.quantile(required_probes or [0], recall, method="inverted_cdf")),
    )


def answer_from_index(
    questions: DataFrame,
    index: VectorIndex,
    load_generator: GeneratorLoader,
    template: str = PROMPT_TEMPLATE,
    max_tokens: int = MAX_ANSWER_TOKENS,
    probed_cells: int = PROBED_CELLS,
) -> DataFrame:
    """Return the context, ``prompt`` and ``response`` or ``error`` for each ``(question_id, question, embedding)``."""
    hits = index.search(questions, probed_cells=probed_cells, columns=["text"])
    contexts = with_context(questions.drop("embedding"), hits)
    return _generate_answers(contexts, load_generator, template, max_tokens)


def answer_from_directory_index(
    questions: DataFrame,
    place: str,
    load_generator: GeneratorLoader,
    embed: ColumnModel = hashed_embedding,
    k: int = TOP_K,
    probed_cells: int = PROBED_CELLS,
    template: str = PROMPT_TEMPLATE,
    max_tokens: int = MAX_ANSWER_TOKENS,
) -> DataFrame:
    """Answer ``(question_id, question)`` rows, with sources, from the index built by ``index_directory`` at ``place``.

    The index is not modified, and a missing index raises an error. Each question gets the ``file_names``,
    ``chunk_nos`` and ``distances`` of its hits, its ``context`` and ``prompt``, and a ``response`` or ``error``.
    """
    index = VectorIndex(questions.sparkSession, place)
    valid_questions = questions.select("question_id", "question").dropna()
    source_columns = ["file_name", "chunk_no"]
    hits = index.search(
        with_embedding(valid_questions, embed, "question"),
        k,
        probed_cells,
        [*source_columns, "text"],
        match_zero=False,
    )
    contexts = with_context(valid_questions, hits, [*source_columns, "distance"]).drop(
        "nearest_distance"
    )
    return _generate_answers(contexts, load_generator, template, max_tokens)


def recall_by_probes(
    queries: DataFrame,
    vectors: DataFrame,
    centroids: np.ndarray,
    settings: Sequence[int],
    k: int = TOP_K,
) -> DataFrame:
    """Compute recall@k and the number of passages scanned for each probe count in ``settings``.

    Distances within a cell are exact, so a true neighbour is found if and only if its cell is probed. One
    exact search is therefore enough to evaluate every setting.
    """
    assigned_vectors = assign_cells(
        vectors.select("pk", "embedding"), centroids
    ).withColumnRenamed("cell", "home")
    ranked_cells = nearest_cells(F.col("embedding"), centroids, max(settings))
    probes = materialize(
        queries.select("question_id", "embedding", ranked_cells.alias("probed"))
    )
    neighbor_cells = (
        search_exact(probes, assigned_vectors, k)
        .groupBy("question_id")
        .agg(F.collect_list("home").alias("homes"))
    )
    # The map has at most one entry per centroid, regardless of the number of passages.
    cell_sizes = (
        assigned_vectors.groupBy("home")
        .count()
        .agg(F.map_from_entries(F.collect_list(F.struct("home", "count"))))
    )

    scanned_cells = F.slice("probed", 1, F.col("nprobe"))
    candidate_count = F.aggregate(
        scanned_cells,
        F.lit(0).cast("long"),
        lambda acc, cell: acc + F.coalesce(F.col("sizes")[cell], F.lit(0)),
    )
    nprobe = F.explode(F.lit(list(settings))).alias("nprobe")
    question_metrics = (
        probes.join(neighbor_cells, "question_id", "left")
        .withColumn("sizes", cell_sizes.scalar())
        .select("*", nprobe)
        .select(
            "nprobe",
            F.lit(1).alias("questions"),
            candidate_count.alias("candidates"),
            F.array_size("homes").alias("wanted"),
            F.array_size(
                F.filter("homes", lambda cell: F.array_contains(scanned_cells, cell))
            ).alias("found"),
        )
    )
    settings_df = queries.sparkSession.range(1).select(nprobe)
    return (
        question_metrics.unionByName(settings_df, allowMissingColumns=True)
        .fillna(0)
        .groupBy("nprobe")
        .agg(*(F.sum(name).alias(name) for name in question_metrics.columns[1:]))
        .withColumn("recall", F.try_divide("found", "wanted"))
    )

"""Retrieval jobs: chunking, embedding, vector tables, search and prompts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import WORD
from lakeworks.functions.vectors import squared_l2_distance, squared_norm
from lakeworks.models.batch import ColumnModel
from lakeworks.models.embedding import hashed_embedding
from lakeworks.models.generation import GeneratorLoader, ExtractiveGenerator
from lakeworks.operators import clustering, retrieval
from lakeworks.operators.chunking import chunk_documents
from lakeworks.operators.neighbors import TOP_K, search_exact, with_details
from lakeworks.operators.retrieval import PROMPT_TEMPLATE, filter_valid_vectors
from lakeworks.operators.vector_store import PROBED_CELLS, VectorIndex, VectorTable
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import read_table, repartition_small_scan, write_parquet
from lakeworks.sources.workspace import materialize, resolve_output_dir

DISTANCE_DECIMALS = 6


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "text_files")
        .select("doc_id", "text")
        .filter("text IS NOT NULL")
    )


def _read_passages(
    spark: SparkSession, data_dir: str, reread: bool = False
) -> DataFrame:
    return filter_valid_vectors(
        repartition_small_scan(read_table(spark, data_dir, "passage_vectors"), reread)
    )


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(read_table(spark, data_dir, "questions")).select(
        "question_id", "question", "embedding"
    )


def _embed_questions(
    spark: SparkSession, data_dir: str, embed: ColumnModel
) -> DataFrame:
    questions = (
        read_table(spark, data_dir, "questions")
        .filter(F.col("file_id").isNull())
        .select("question_id", "question")
    )
    return materialize(retrieval.with_usable_embedding(questions, embed, "question"))


def chunk_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into overlapping chunks of at most 500 characters."""
    return chunk_documents(_read_texts(spark, data_dir))


def embed_texts(
    spark: SparkSession, data_dir: str, embed: ColumnModel = hashed_embedding
) -> DataFrame:
    """Compute each document's word count and embedding."""
    n_words = F.regexp_count("text", F.lit(WORD)).alias("n_words")
    return retrieval.with_embedding(_read_texts(spark, data_dir), embed).select(
        "doc_id", n_words, "embedding"
    )


def load_passages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, appends: int = 2
) -> DataFrame:
    """Reset the vector table, load the input passages and report the load status of each.

    Multiple ``appends`` simulate redelivery, which must not create duplicates.
    """
    table = VectorTable(spark, resolve_output_dir(spark, output_dir))
    table.reset()
    for _ in range(appends):
        table.append(read_table(spark, data_dir, "passage_vectors"))
    stored = (
        table.read()
        .groupBy("pk")
        .agg(
            F.lit("stored").alias("status"),
            F.count("*").alias("stored_rows"),
            F.max(squared_norm(F.col("embedding"))).alias("squared_norm"),
        )
    )
    if not table.refused.exists():
        return stored
    rejected = table.refused.read().select(
        "pk", F.col("reason").alias("status"), F.lit(0).alias("stored_rows")
    )
    return stored.unionByName(rejected, allowMissingColumns=True)


def reindex_edited_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index each text file's first version, then replace the chunks of the files edited since."""
    version = F.struct("modified_at", "doc_id", "text")
    versions = read_table(spark, data_dir, "text_files").filter(
        F.col("file_name").endswith(".txt")
    )
    first_and_last = versions.groupBy("file_name").agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    files = materialize(first_and_last.withColumn("last", F.nullif("last", "first")))

    def select_documents(version_col: str) -> DataFrame:
        replaced = F.lit(version_col == "last").alias("replaced")
        return files.dropna(subset=version_col).select(
            "file_name", f"{version_col}.doc_id", f"{version_col}.text", replaced
        )

    table = VectorTable(
        spark, resolve_output_dir(spark, output_dir), identity=["file_name", "chunk_no"]
    )
    retrieval.index_documents(select_documents("first"), table)
    retrieval.reindex_documents(select_documents("last"), table)
    return table.read().select(
        "file_name", "chunk_no", "doc_id", "text", "embedding", "replaced"
    )


def exact_neighbors(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Find each question's ``k`` nearest passages by exact search."""
    return search_exact(
        _read_questions(spark, data_dir),
        _read_passages(spark, data_dir).drop("text"),
        k,
    )


def train_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and store the index centroids, and return each cell's centroid, passage count and squared error."""
    passages = _read_passages(spark, data_dir, reread=True)
    index = VectorIndex(spark, resolve_output_dir(spark, output_dir))
    centroids = clustering.train_centroids(passages)
    index.set_centroids(centroids)
    cells = index.centroid_table.read().join(
        clustering.cell_statistics(passages, centroids), "cell", "left"
    )
    return cells.select(
        "cell", "centroid", F.col("members").alias("n_passages"), "squared_error"
    ).fillna(0)


def assign_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an index with the lowest-key passages as centroids, and return each passage's cell and squared distance."""
    passages = _read_passages(spark, data_dir, reread=True)
    index = VectorIndex(spark, resolve_output_dir(spark, output_dir))
    index.build(passages, clustering.lowest_key_centroids(passages))
    assignments = index.read().join(F.broadcast(index.centroid_table.read()), "cell")
    return assignments.select(
        "pk",
        "cell",
        squared_l2_distance(F.col("embedding"), F.col("centroid")).alias("distance"),
    )


def search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    probed_cells: int = PROBED_CELLS,
) -> DataFrame:
    """Index the passages and find each question's ``k`` approximate nearest neighbors by probing the nearest cells."""
    index = VectorIndex(spark, resolve_output_dir(spark, output_dir))
    index.build(_read_passages(spark, data_dir, reread=True))
    return index.search(_read_questions(spark, data_dir), k, probed_cells)


def recall_by_probes(
    spark: SparkSession, data_dir: str, settings: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Measure recall and the number of candidates scanned for each probe count in ``settings``."""
    passages = _read_passages(spark, data_dir, reread=True)
    centroids = clustering.lowest_key_centroids(passages)
    return retrieval.recall_by_probes(
        _read_questions(spark, data_dir), passages, centroids, settings
    )


def build_prompts(
    spark: SparkSession, data_dir: str, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Build a prompt for each question, using its exact nearest passages as context."""
    questions = _read_questions(spark, data_dir).filter("question IS NOT NULL")
    passages = repartition_small_scan(
        read_table(spark, data_dir, "passage_vectors"), reread=True
    )
    contexts = retrieval.with_context(
        questions, retrieval.find_nearest_passages(questions, passages)
    )
    prompt = retrieval.fill_template(template).alias("prompt")
    return contexts.select(
        "question_id", F.size("pks").alias("n_hits"), "context", prompt
    )


def retrieve_and_answer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_generator: GeneratorLoader | None = None,
) -> DataFrame:
    """Index the passages and answer every question from them. The ``answers`` output also records any errors."""
    output_path = resolve_output_dir(spark, output_dir)
    index = VectorIndex(spark, join_path(output_path, "index"))
    index.build(_read_passages(spark, data_dir, reread=True))
    questions = _read_questions(spark, data_dir).filter("question IS NOT NULL")
    answers = retrieval.answer_from_index(
        questions, index, load_generator or ExtractiveGenerator()
    )
    stored = write_parquet(answers, join_path(output_path, "answers"))
    return stored.select(
        "question_id", "question", "pks", "context", "prompt", "response"
    )


def retrieve_from_text(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Retrieve the ``k`` nearest chunks of the raw documents for each corpus-wide question."""
    embed = partial(hashed_embedding, precision="double")
    queries = _embed_questions(spark, data_dir, embed)
    keys = ["doc_id", "chunk_no"]
    chunks = retrieval.with_usable_embedding(
        chunk_texts(spark, data_dir), embed
    ).select(*keys, "embedding")
    hits = materialize(
        search_exact(queries, chunks, k, keys=keys, decimals=DISTANCE_DECIMALS)
    )
    # To recover the chunk text, re-chunk only the documents with a top-k hit.
    matched_docs = with_details(
        hits.select("doc_id").distinct(), _read_texts(spark, data_dir), ["doc_id"]
    )
    hits_with_text = with_details(
        hits, chunk_documents(matched_docs).select(*keys, "text"), keys
    )
    return hits_with_text.select("question_id", "rank", *keys, "text", "distance")


def index_and_answer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embed: ColumnModel = hashed_embedding,
    load_generator: GeneratorLoader | None = None,
) -> DataFrame:
    """Run the RAG pipeline end to end: chunk and index the raw documents, then answer each corpus-wide question.

    The probe count is tuned on recall against exact search, so more cells are probed in a larger corpus.
    """
    index = VectorIndex(
        spark, resolve_output_dir(spark, output_dir), identity=["doc_id", "chunk_no"]
    )
    retrieval.index_documents(_read_texts(spark, data_dir), index, embed)
    questions = _embed_questions(spark, data_dir, embed)
    probed_cells = retrieval.tune_probe_count(questions, index)
    answers = retrieval.answer_from_index(
        questions,
        index,
        load_generator or ExtractiveGenerator(),
        probed_cells=probed_cells,
    )
    return answers.select("question_id", "question", "context", "response", "error")

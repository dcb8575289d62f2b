"""Question answering and similarity search within individual documents.

Questions are ``(question_id, file_id, question)`` and documents are ``(file_id, text)``. They are joined once at the
document level, so the text is shuffled at most once and never as individual tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.arrays import let, evaluate_once
from lakeworks.functions.text import is_non_blank, split_sentences
from lakeworks.functions.vectors import cosine_similarity
from lakeworks.functions.word_counts import word_count_cosine, word_counts
from lakeworks.models.answers import select_best_sentence, tokenize_sentences
from lakeworks.models.batch import ColumnModel
from lakeworks.operators.joins import JoinType, fits_broadcast, salted_join
from lakeworks.sources.workspace import materialize

SIMILARITY_THRESHOLD = 0.5
SIMILARITY_DECIMALS = 6
# Target number of questions per task for a document of typical size. Larger documents get fewer.
QUESTIONS_PER_TASK = 500
TYPICAL_DOCUMENT_BYTES = 20_000


def prune_unreferenced_files(files: DataFrame, questions: DataFrame) -> DataFrame:
    """Drop files that no question references before parsing, but only if a broadcast join can avoid the shuffle."""
    file_ids = questions.select("file_id")
    return (
        files.join(F.broadcast(file_ids), "file_id", "left_semi")
        if fits_broadcast(file_ids)
        else files
    )


def _materialize_texts(documents: DataFrame) -> DataFrame:
    """Materialize the document texts so that computing their sizes does not parse the files again."""
    return materialize(documents.select("file_id", "text"))


def _join_documents(
    questions: DataFrame,
    texts: DataFrame,
    document: Column,
    how: JoinType,
    per_task: int,
) -> DataFrame:
    """Join each question to its ``document``, salting large or heavily queried files to reduce skew."""
    cost = F.octet_length("text") / TYPICAL_DOCUMENT_BYTES
    documents = texts.select("file_id", document.alias("document"), cost.alias("cost"))
    return salted_join(
        questions, documents, ["file_id"], how, per_task, cost="cost"
    ).drop("cost")


def answer_questions(
    questions: DataFrame,
    documents: DataFrame,
    model: ColumnModel | None = None,
    per_task: int = QUESTIONS_PER_TASK,
) -> DataFrame:
    """Answer each question from its document, with a ``status`` of ``ok``, ``no_answer`` or ``no_document``.

    ``model`` takes the question and document text and returns an ``ANSWER_TYPE`` or null. By default, the answer
    is the first sentence containing the largest fraction of the question's words; that fraction is its confidence.
    """
    valid_questions = questions.select("question_id", "file_id", "question").filter(
        "file_id IS NOT NULL"
    )
    question = F.col("question")
    text = F.col("text")
    document = F.col("document")
    if model:
        joined = _join_documents(
            valid_questions,
            _materialize_texts(documents),
            F.when(is_non_blank(text), text),
            "left",
            per_task,
        )
        answer = model(F.when(is_non_blank(question), question), document)
        has_document = document.isNotNull()
    else:
        joined = _join_documents(
            valid_questions,
            _materialize_texts(documents),
            tokenize_sentences(text),
            "left",
            per_task,
        )
        answer = select_best_sentence(question, document)
        has_document = F.array_size(document) > 0
    status = (
        F.when(F.col("found").isNotNull(), "ok")
        .when(has_document, "no_answer")
        .otherwise("no_document")
    )
    return joined.withColumn("found", evaluate_once(answer)).select(
        "question_id", "file_id", status.alias("status"), "found.*"
    )


def _word_count_vectors(texts: Column) -> Column:
    return F.transform(texts, lambda text: word_counts(text))


def search_documents(
    questions: DataFrame,
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    embed: ColumnModel | None = None,
    per_task: int = QUESTIONS_PER_TASK,
) -> DataFrame:
    """Return the sentences in each query's document with cosine similarity above ``threshold``, ranked highest first.

    ``embed`` maps an array of texts to an array of embeddings. Word count vectors are used by default.
    """
    vectorize, similarity_fn = (
        (embed, cosine_similarity)
        if embed
        else (_word_count_vectors, word_count_cosine)
    )

    def to_sort_key(hit: Column) -> Column:
        return F.struct(
            (-F.round(hit["cosine"], SIMILARITY_DECIMALS)).alias("sort_key"),
            hit["at"].alias("at"),
        )

    def rank_hits(query_vector: Column) -> Column:
        def score_sentence(vector: Column, position: Column) -> Column:
            return F.struct(
                similarity_fn(query_vector, vector).alias("cosine"),
                position.alias("at"),
            )

        # Rounding is slow, so first filter to the sentences that could still exceed the threshold.
        lower_bound = threshold - 10.0**-SIMILARITY_DECIMALS
        candidates = F.filter(
            F.transform("document.vectors", score_sentence),
            lambda hit: hit["cosine"] > lower_bound,
        )
        return F.sort_array(
            F.filter(
                F.transform(candidates, to_sort_key),
                lambda hit: -hit["sort_key"] > threshold,
            )
        )

    valid_questions = questions.select("question_id", "file_id", "question").dropna()
    with_sentences = _materialize_texts(documents).withColumn(
        "texts", split_sentences(F.col("text"))
    )
    document = F.struct("texts", vectorize(F.col("texts")).alias("vectors"))
    joined = _join_documents(
        valid_questions, with_sentences, document, "inner", per_task
    )
    hits = F.transform(
        let(vectorize(F.array("question"))[0], rank_hits),
        lambda hit: hit.withField("text", F.col("document.texts")[hit["at"]]),
    )
    return joined.select(
        "question_id", "file_id", F.posexplode(hits).alias("place", "hit")
    ).select(
        "question_id",
        F.col("hit.at").alias("sentence_no"),
        "file_id",
        "hit.text",
        (-F.col("hit.sort_key")).alias("similarity"),
        (F.col("place") + 1).alias("rank"),
    )

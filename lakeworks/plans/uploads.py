"""Jobs for uploaded documents: page and image extraction, text analysis and question answering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.annotations import key_phrases
from lakeworks.models.batch import ColumnModel
from lakeworks.models.paged_json import page_images, page_texts, trailing_text
from lakeworks.operators import document_questions, documents, images
from lakeworks.operators.document_questions import SIMILARITY_THRESHOLD
from lakeworks.plans.corpus import (
    train_entity_tagger,
    train_role_tagger,
    train_sentiment,
)
from lakeworks.session import run_concurrently
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import (
    read_table,
    repartition_small_scan,
    write_json,
    write_parquet,
)
from lakeworks.sources.workspace import materialize, resolve_output_dir


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "paged_files").select("file_id", "content")
    )


def load_files(
    spark: SparkSession, data_dir: str, extractor: ColumnModel = page_texts
) -> DataFrame:
    """Return the text or load error for each file."""
    return documents.load_documents(_read_files(spark, data_dir), extractor)


def extract_pages(
    spark: SparkSession, data_dir: str, extractor: ColumnModel = page_texts
) -> DataFrame:
    """Extract the text of each page."""
    return documents.page_rows(_read_files(spark, data_dir), extractor)


def analyze_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: ColumnModel = page_texts,
    sentiment: ColumnModel | None = None,
    **models: ColumnModel,
) -> DataFrame:
    """Write one nested JSON analysis per file with text, and list the other files under ``skipped``.

    ``models`` can override ``entities``, ``phrases`` and ``summarizer``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    documents_df = materialize(load_files(spark, data_dir, extractor))
    write_parquet(
        documents.find_unanalyzable_files(documents_df),
        join_path(output_path, "skipped"),
    )
    texts_df = documents_df.filter("has_text").select("file_id", "text")
    analyses_df = documents.analyze(
        texts_df, sentiment or train_sentiment(spark, data_dir), **models
    )
    return write_json(analyses_df, join_path(output_path, "analyses")).select(
        "file_id",
        "entities",
        "key_phrases",
        F.col("sentiment.label").alias("sentiment_label"),
        F.col("sentiment.score").alias("sentiment_score"),
        "summary",
    )


def analyze_files_with_taggers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``analyze_files`` with trained taggers for named entities and key phrases (subjects and objects)."""
    trainers = (train_sentiment, train_entity_tagger, train_role_tagger)
    sentiment, entity_tagger, role_tagger = run_concurrently(
        spark, lambda train: train(spark, data_dir), trainers
    )

    def extract_phrases(text: Column) -> Column:
        return key_phrases(role_tagger(text), "label")["text"]

    return analyze_files(
        spark,
        data_dir,
        output_dir,
        sentiment=sentiment,
        entities=entity_tagger,
        phrases=extract_phrases,
    )


def _load_questions_and_documents(
    spark: SparkSession, data_dir: str, extractor: ColumnModel
) -> tuple[DataFrame, DataFrame]:
    questions_df = read_table(spark, data_dir, "questions")
    files_df = document_questions.prune_unreferenced_files(
        _read_files(spark, data_dir), questions_df
    )
    return questions_df, documents.load_documents(files_df, extractor)


def ask_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: ColumnModel = page_texts,
    model: ColumnModel | None = None,
) -> DataFrame:
    """Answer each question from the file it references, and write the answers as JSON."""
    answers_df = document_questions.answer_questions(
        *_load_questions_and_documents(spark, data_dir, extractor), model
    )
    return write_json(
        answers_df, join_path(resolve_output_dir(spark, output_dir), "answers")
    )


def search_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: ColumnModel = page_texts,
    threshold: float = SIMILARITY_THRESHOLD,
    embed: ColumnModel | None = None,
) -> DataFrame:
    """Find sentences similar to each question in the file it references, and write the hits as JSON."""
    hits_df = document_questions.search_documents(
        *_load_questions_and_documents(spark, data_dir, extractor), threshold, embed
    )
    return write_json(hits_df, join_path(resolve_output_dir(spark, output_dir), "hits"))


def image_counts(
    spark: SparkSession, data_dir: str, extractor: ColumnModel = page_images
) -> DataFrame:
    """Count the images in each file."""
    return images.count_images(
        images.extract_images(_read_files(spark, data_dir), extractor)
    ).drop("error")


def read_distinct_images(
    spark: SparkSession,
    data_dir: str,
    extractor: ColumnModel = page_images,
    reader: ColumnModel = trailing_text,
) -> DataFrame:
    """Return the OCR text and usage counts for each distinct image."""
    return images.ocr_distinct_images(
        images.extract_images(_read_files(spark, data_dir), extractor), reader
    ).drop("error")


def harvest_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extractor: ColumnModel = page_images,
    reader: ColumnModel = trailing_text,
) -> DataFrame:
    """Export each image to a separate file and return a manifest that includes any OCR text."""
    return images.export_images(
        _read_files(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        extractor,
        reader,
    )

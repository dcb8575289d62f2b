"""Text extraction and analysis for uploaded documents. All operations are row-wise and require no shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.annotations import entities_by_label
from lakeworks.functions.arrays import evaluate_once
from lakeworks.functions.text import split_fixed_length, is_non_blank
from lakeworks.models.batch import ColumnModel
from lakeworks.models.paged_json import page_texts
from lakeworks.models.patterns import candidate_phrases, pattern_entities
from lakeworks.models.sentiment import document_prefix
from lakeworks.models.summaries import summarize_slices
from lakeworks.sources.files import read_binary_files


def extract_pages(files: DataFrame, extractor: ColumnModel = page_texts) -> DataFrame:
    """Apply ``extractor`` to each file's ``content``, adding ``pages`` and ``error`` columns."""
    extracted = files.withColumn("opened", evaluate_once(extractor(F.col("content"))))
    error = F.when(F.col("content").isNull(), "the file has no content").otherwise(
        F.coalesce(
            "opened.error",
            F.when(F.col("opened.value").isNull(), "the extractor returned nothing"),
        )
    )
    return extracted.withColumns({"pages": F.col("opened.value"), "error": error}).drop(
        "opened"
    )


def check_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.pdf",
    extractor: ColumnModel = page_texts,
) -> DataFrame:
    """Return the size, SHA-256 checksum and read status of each matching file in a folder."""
    return extract_pages(read_binary_files(spark, folder, pattern), extractor).select(
        "file_name",
        "n_bytes",
        F.sha2("content", 256).alias("sha256"),
        F.col("error").isNull().alias("readable"),
        "error",
    )


def load_documents(files: DataFrame, extractor: ColumnModel = page_texts) -> DataFrame:
    """Return one row per file with its concatenated page text or its load error."""
    text = F.array_join("pages", "")
    return extract_pages(files, extractor).select(
        "file_id",
        F.col("error").isNull().alias("loaded"),
        F.array_size("pages").alias("n_pages"),
        text.alias("text"),
        is_non_blank(text).alias("has_text"),
        "error",
    )


def page_rows(files: DataFrame, extractor: ColumnModel = page_texts) -> DataFrame:
    """Return one row per page, numbered from 1. An unreadable file yields a single row with page 0."""
    pages = extract_pages(files, extractor).select(
        "file_id",
        F.col("error").isNull().alias("ok"),
        F.posexplode_outer("pages").alias("position", "text"),
    )
    return pages.filter(F.col("position").isNotNull() | ~F.col("ok")).select(
        "file_id",
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("page"),
        F.when(F.col("ok"), F.coalesce("text", F.lit(""))).alias("text"),
        "ok",
    )


def slice_summaries(text: Column, summarizer: ColumnModel = summarize_slices) -> Column:
    """Summarize text in fixed-length chunks to bound the model's input size."""
    return summarizer(split_fixed_length(text))


def summarize(
    documents: DataFrame, summarizer: ColumnModel = summarize_slices
) -> DataFrame:
    """Replace ``text`` with its chunk summaries and their concatenated ``summary``, dropping blank documents."""
    text, summaries = F.col("text"), F.col("each")
    summarized = documents.filter(is_non_blank(text)).withColumn(
        "each", slice_summaries(text, summarizer)
    )
    return summarized.withColumns(
        {
            "n_slices": F.size(summaries),
            "slice_summaries": summaries,
            "summary": F.array_join(summaries, " "),
        }
    ).drop("text", "each")


def analyze(
    documents: DataFrame,
    sentiment: ColumnModel,
    entities: ColumnModel = pattern_entities,
    phrases: ColumnModel = candidate_phrases,
    summarizer: ColumnModel = summarize_slices,
) -> DataFrame:
    """Replace ``text`` with its entities grouped by label, key phrases, sentiment and summary."""
    text = F.col("text")
    return documents.withColumns(
        {
            "entities": entities_by_label(entities(text)),
            "key_phrases": phrases(text),
            "sentiment": sentiment(document_prefix(text)),
            "summary": F.array_join(slice_summaries(text, summarizer), " "),
        }
    ).drop("text")


def find_unanalyzable_files(documents: DataFrame) -> DataFrame:
    """Return the files from ``load_documents`` that are unreadable or have no text, with the reason."""
    reason = F.when(F.col("loaded"), "no_text").otherwise("unreadable")
    return documents.filter(~F.col("has_text")).select(
        "file_id", reason.alias("reason"), "error"
    )

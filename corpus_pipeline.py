"""Five-stage pipeline that builds a training mix from raw documents. Each stage reads the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.arrays import evaluate_once
from lakeworks.llm.decontamination import find_benchmark_leaks
from lakeworks.llm.jaccard_join import drop_near_duplicates
from lakeworks.llm.jobs import plan_source_mix, score_documents, read_documents
from lakeworks.llm.mixing import explode_copies
from lakeworks.llm.repeated_bytes import remove_repeated_bytes
from lakeworks.llm.words import NON_SPACE
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import read_table, write_parquet
from lakeworks.sources.workspace import resolve_output_dir

# Every stage returns these columns and drops any other input columns.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return (
        score_documents(docs, read_table(spark, sf_dir, "labels"))
        .filter("keep")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping one row with the smallest id per group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), threshold=0.8, shingle_words=5
    )


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and drop documents left with no words as a result."""
    deduped = remove_repeated_bytes(docs, min_bytes=200)
    is_unchanged = F.size("removed_spans") == 0
    cleaned = deduped.withColumn(
        "text",
        evaluate_once(
            F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
        ),
    )
    with_length = cleaned.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    )
    return with_length.filter(is_unchanged | F.col("text").rlike(NON_SPACE)).select(
        DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    with_leaks = find_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return with_leaks.filter(F.size("leaks") == 0).select(DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build the training mix, with one row for each ``epoch`` in which a document is sampled."""
    return explode_copies(plan_source_mix(docs)).select(*DOCUMENT_COLUMNS, "epoch")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written under its stage name and read back."""
    docs = read_documents(spark, sf_dir)
    output_root = resolve_output_dir(spark, output_dir)
    for name, stage in PIPELINE_STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), join_path(output_root, name))
    return docs

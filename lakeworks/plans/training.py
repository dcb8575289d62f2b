"""Language model jobs: tokenization, training data preparation, batching, evaluation and generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.models.batch import ColumnModel
from lakeworks.models.generation import BigramGenerator, GeneratorLoader
from lakeworks.models.tokenizer import Tokenizer
from lakeworks.operators import training_data
from lakeworks.operators.generation import generate
from lakeworks.operators.training_data import TRAIN, assign_splits
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import read_table, repartition_small_scan, write_parquet
from lakeworks.sources.workspace import resolve_output_dir


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files").select(
        "doc_id", "split_name", "text"
    )


def dataset_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dataset split and whether it was assigned automatically."""
    is_auto_assigned = F.col("split_name").isNull().alias("drawn")
    return assign_splits(_read_corpus(spark, data_dir)).select(
        "doc_id", "split", is_auto_assigned
    )


def tokenize_corpus(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the token IDs of each document, without truncation."""
    token_ids = Tokenizer.from_file(vocabulary).encode(F.col("text")).alias("token_ids")
    corpus_df = repartition_small_scan(_read_corpus(spark, data_dir)).filter(
        "text IS NOT NULL"
    )
    return corpus_df.select("doc_id", token_ids).withColumn(
        "n_tokens", F.size("token_ids")
    )


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write the corpus as sequences of 512 token IDs with attention masks and labels, partitioned by split."""
    training_df = training_data.build_training_rows(
        assign_splits(repartition_small_scan(_read_corpus(spark, data_dir))),
        Tokenizer.from_file(vocabulary),
    )
    written_df = write_parquet(
        training_df,
        join_path(resolve_output_dir(spark, output_dir), "training_set"),
        ["split"],
    )
    # Empty partition values are read back as null, so restore the empty split name.
    return written_df.fillna("", "split")


def assign_training_batches(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Assign each training example to a batch for each epoch."""
    return training_data.assign_batches(
        assign_splits(_read_corpus(spark, data_dir)).filter(F.col("split") == TRAIN),
        seed=seed,
    )


def heldout_loss(
    spark: SparkSession,
    data_dir: str,
    model: ColumnModel | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Compute a model's mean loss and perplexity on the validation split."""
    examples_df = assign_splits(repartition_small_scan(_read_corpus(spark, data_dir)))
    return training_data.validation_loss(
        examples_df, Tokenizer.from_file(vocabulary), model
    )


def complete_questions(
    spark: SparkSession, data_dir: str, load_generator: GeneratorLoader | None = None
) -> DataFrame:
    """Return a completion or an error for each question. Defaults to a bigram model fitted on the questions."""
    prompts_df = repartition_small_scan(
        read_table(spark, data_dir, "questions").select(
            "question_id", F.col("question").alias("prompt")
        )
    )
    return generate(
        prompts_df,
        load_generator
        or BigramGenerator.fit(prompts_df, Tokenizer.from_file(), "prompt"),
    )

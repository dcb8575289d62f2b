"""Build training rows, assign batches and compute validation loss for language-model fine-tuning."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.arrays import evaluate_once
from lakeworks.functions.tokens import (
    SEQUENCE_LENGTH,
    PaddingSide,
    attention_mask,
    causal_labels,
    pad_truncate,
)
from lakeworks.models.batch import ColumnModel
from lakeworks.models.tokenizer import Tokenizer
from lakeworks.operators.ordered import SLICE_COLUMN, running_sum
from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.workspace import materialize

TRAIN, VALIDATION = "train", "validation"
VALIDATION_PERCENT = 10
BATCH_SIZE = 4
EPOCHS = 3
NUM_DEVICES = 8


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-split DataFrames into one corpus, tagging each row with its ``split_name``."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("split_name", F.lit(name)) for name, df in splits.items()),
    )


def assign_splits(
    corpus: DataFrame, validation_percent: int = VALIDATION_PERCENT
) -> DataFrame:
    """Drop rows with null text and add ``split``, using ``split_name`` if set and a hash of the text otherwise.

    Hashing the text keeps duplicates in the same split, which prevents leakage from training into validation.
    """
    hash_bucket = F.conv(F.substring(F.md5("text"), 1, 8), 16, 10).cast("long") % 100
    hash_split = F.when(hash_bucket < validation_percent, VALIDATION).otherwise(TRAIN)
    split = (
        F.coalesce("split_name", hash_split)
        if "split_name" in corpus.columns
        else hash_split
    )
    return corpus.filter("text IS NOT NULL").withColumn("split", split)


def build_training_rows(
    examples: DataFrame,
    tokenizer: Tokenizer,
    length: int = SEQUENCE_LENGTH,
    side: PaddingSide = "left",
) -> DataFrame:
    """Tokenize each text into ``input_ids``, ``attention_mask`` and ``labels``, padded or truncated to ``length``."""
    encoded = examples.select(
        "doc_id", "split", tokenizer.encode(F.col("text")).alias("ids")
    )
    padded = encoded.select(
        "doc_id",
        "split",
        pad_truncate(F.col("ids"), tokenizer.pad_id, length, side).alias("input_ids"),
        attention_mask(F.col("ids"), length, side).alias("attention_mask"),
    )
    return padded.withColumn(
        "labels", causal_labels(F.col("input_ids"), tokenizer.pad_id)
    )


def decode_rows(
    df: DataFrame, tokenizer: Tokenizer, column: str = "input_ids"
) -> DataFrame:
    """Decode padded token ids, adding the ``decoded`` text and its content token count, ``n_tokens``."""
    ids = F.col(column)
    return df.withColumns(
        {
            "decoded": tokenizer.decode(ids),
            "n_tokens": F.size(tokenizer.content_ids(ids)),
        }
    )


def shuffle_key(seed: int, epoch: Column) -> Column:
    """Return a uniform 64-bit sort key that reshuffles the examples each epoch, independent of input order."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def assign_batches(
    examples: DataFrame,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    num_devices: int = NUM_DEVICES,
    seed: int = 0,
) -> DataFrame:
    """Assign each example a device ``shard``, a per-shard ``batch_no`` and a batch ``slot`` for every ``epoch``."""
    # The key is uniform, so its leading bits split a shard into balanced ranges without sampling the data.
    slice_bits = get_shuffle_partitions(examples.sparkSession).bit_length()
    sharded = (
        materialize(examples.select("doc_id"))
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), "doc_id"
        )
        .withColumn("key", shuffle_key(seed, F.col("epoch")))
        .withColumns(
            {
                "shard": F.pmod("key", F.lit(num_devices)).cast("int"),
                SLICE_COLUMN: F.shiftright("key", 64 - slice_bits),
            }
        )
    )
    numbered = running_sum(
        sharded, "dealt", F.lit(1), ["epoch", "shard"], ["key", "doc_id"]
    )
    row_index = F.col("dealt") - 1
    batch_no = F.floor(row_index / batch_size)
    slot = (row_index % batch_size).cast("int")
    return numbered.select(
        "epoch", "doc_id", "shard", batch_no.alias("batch_no"), slot.alias("slot")
    )


def validation_loss(
    examples: DataFrame,
    tokenizer: Tokenizer,
    model: ColumnModel | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return one row with the mean per-token validation loss and perplexity, truncating texts to fit a training row.

    ``model`` takes a validation row's token ids, excluding start and padding tokens, and returns their total negative
    log-likelihood. The default is a unigram model with add-one smoothing, fitted on the train split.
    """
    ids = F.slice(tokenizer.encode(F.col("text")), 2, length - 1)
    is_validation = F.col("split") == VALIDATION
    encoded = examples.filter(F.col("split").isin(TRAIN, VALIDATION)).select(
        "split", evaluate_once(ids).alias("ids")
    )
    if model:
        partial_stats = encoded.select(
            F.when(~is_validation, F.size("ids")).alias("train_tokens"),
            is_validation.cast("int").alias("validation_rows"),
            F.when(is_validation, F.size("ids")).alias("validation_tokens"),
            F.when(is_validation, model(F.when(is_validation, F.col("ids")))).alias(
                "loss"
            ),
        )
        log_normalizer = F.lit(0.0)
    else:
        # The loss is log(total) - log(count + 1) for every token, so one count per id and split is enough.
        partial_stats = (
            encoded.select("split", F.posexplode_outer("ids").alias("position", "id"))
            .groupBy("id")
            .agg(
                F.count(F.when(~is_validation, F.col("id"))).alias("train_tokens"),
                F.count_if(
                    is_validation & (F.coalesce("position", F.lit(0)) == 0)
                ).alias("validation_rows"),
                F.count(F.when(is_validation, F.col("id"))).alias("validation_tokens"),
            )
            .withColumn("loss", -F.col("validation_tokens") * F.log1p("train_tokens"))
        )
        log_normalizer = F.log(F.col("train_tokens") + tokenizer.size)
    count_columns = ["train_tokens", "validation_rows", "validation_tokens"]
    totals = partial_stats.agg(
        *(F.sum(name).alias(name) for name in [*count_columns, "loss"])
    ).fillna(0, count_columns)
    mean_loss = F.try_divide("loss", "validation_tokens") + log_normalizer
    return totals.select(
        *count_columns,
        mean_loss.alias("mean_loss"),
        F.exp(mean_loss).alias("perplexity")
    )

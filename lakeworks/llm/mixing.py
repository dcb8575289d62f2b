"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit in its target. To fill the remainder, each document gets
an exponential sampling key divided by its quality weight, and documents are selected in key order until their
cumulative size reaches the target.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.hashing import run_start_mask
from lakeworks.llm.relations import pack_columns, unpack_columns
from lakeworks.llm.words import TokenizedTexts, map_texts, word_count
from lakeworks.operators.joins import lookup_join
from lakeworks.operators.ordered import running_sum, assign_range_slices
from lakeworks.sources.workspace import materialize

MIN_QUALITY = 1e-6
MANTISSA_BITS = 52
# Lookup table of the byte values that can end a word in prose.
PROSE_ENDINGS = np.array(
    [
        value >= 0x80 or chr(value).islower() or chr(value) in ".,;:?"
        for value in range(256)
    ]
)


def prose_ratio(text: Column | str) -> Column:
    """Return a label-free quality weight: the fraction of words that end like prose and differ from the previous word."""

    def compute_ratios(texts: list[bytes]) -> np.ndarray:
        words = TokenizedTexts(texts)
        last_bytes = np.frombuffer(words.data, np.uint8)[
            words.starts + words.lengths - 1
        ]
        return words.share(
            PROSE_ENDINGS[last_bytes] & run_start_mask(words.hashes(), words.owners)
        )

    return map_texts(compute_ratios, "double", text)


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    order_by = [F.asc_nulls_last("source")]
    ranked = running_sum(
        assign_range_slices(docs.select("source").distinct(), *order_by),
        "rank",
        F.lit(1),
        [],
        order_by,
    )
    return ranked.select(
        "source",
        F.lit(list(weights))[(F.col("rank") - 1) % len(weights)].alias("weight"),
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> Column:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap (water-filling)."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        remaining_budget = F.sum(
            F.col("source_size") * float(budget_share)
            - F.when(is_capped, cap).otherwise(0)
        )
        budget_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        next_level, num_capped = sources.agg(
            budget_per_weight, F.count_if(is_capped)
        ).first()
        if next_level is None or num_capped == prev_num_capped:
            return F.least(cap, weight * level)
        level = max(level, next_level)
        prev_num_capped = num_capped


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``budget_share`` times the corpus size is split across sources by ``weights`` ``(source, weight)``,
    with each source capped at ``max_epochs`` times its own size. Documents are never split, so a source misses its
    target by at most half a document. ``size`` defaults to the word count and ``quality`` to 1. Only sizes and
    sampling keys are sorted; each source's cutoff key is then joined back. Keys are hash-based, so results are
    deterministic.

    Null is treated as a regular source, and sources without a weight get no budget. Null text has size 0, and texts
    are not truncated. Documents with null, zero or negative quality are sampled last. Rows with the same id, text
    and quality tie, and are included or excluded together.
    """
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - MANTISSA_BITS
    )
    uniform = (random_bits + 0.5) / 2.0**MANTISSA_BITS
    rate = F.greatest(
        F.nanvl(F.lit(1.0) if quality is None else quality, F.lit(0.0)),
        F.lit(MIN_QUALITY),
    )
    # Wrap the source in a struct to get a null-safe join key.
    packed = pack_columns(
        docs,
        origin=F.struct("source"),
        size=F.coalesce(word_count("text") if size is None else size, F.lit(0)).cast(
            "long"
        ),
        draw=-F.log(uniform) / rate,
        doc_id=F.col("doc_id"),
    )
    sampling_keys = materialize(packed.select("origin", "draw", "size"))
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = sampling_keys.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    sources = sources.withColumn(
        "target", _allocate_budget(sources, budget_share, max_epochs)
    )
    sources = sources.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )

    sizes_by_key = sampling_keys.groupBy("origin", "draw").agg(
        F.sum("size").alias("size")
    )
    cumulative_sizes = running_sum(
        assign_range_slices(sizes_by_key, "origin", "draw"),
        "so_far",
        F.col("size"),
        ["origin"],
        ["draw"],
    )
    within_target = F.col("so_far") - F.col("size") / 2 < F.col("target") - F.col(
        "epochs"
    ) * F.col("source_size")
    cutoffs = (
        lookup_join(cumulative_sizes, sources, ["origin"])
        .filter(within_target)
        .groupBy("origin")
        .agg(F.max("draw").alias("last"))
    )
    joined = lookup_join(
        packed, sources.join(cutoffs, "origin", "left"), ["origin"], identity=["doc_id"]
    )
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last"), 1).otherwise(0)
    return unpack_columns(
        joined,
        {
            **{name: F.col(name) for name in ("size", "source_size", "target")},
            "copies": copies,
        },
    )


def explode_copies(mix: DataFrame) -> DataFrame:
    """Explode each document into one row per copy, numbered by a zero-based ``epoch``."""
    return mix.withColumn(
        "epoch",
        F.explode(
            F.slice(F.sequence(F.lit(0), "copies"), 1, F.col("copies").cast("int"))
        ),
    )

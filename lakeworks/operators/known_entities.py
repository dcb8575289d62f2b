"""Count mentions of known entities in a corpus, for a name list of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import WORD, WORD_CHARACTER, find_all
from lakeworks.operators.joins import lookup_join

NAME_LABELS = ("PERSON", "ORG", "GPE")


def _tokenize(text: Column) -> Column:
    """Split text into words and single non-word characters. A mention is always a contiguous span of tokens."""
    return find_all(text, f"(?s){WORD}|.")


def extract_entity_names(
    documents: DataFrame, labels: Sequence[str] = NAME_LABELS
) -> DataFrame:
    """Return the distinct ``(label, name)`` pairs in the documents' ``mentions`` for the given labels."""
    mentions = documents.select(F.inline("mentions")).filter(
        F.col("label").isin(*labels) & (F.col("text") != "")
    )
    return mentions.select("label", F.col("text").alias("name")).distinct()


def count_mentions(documents: DataFrame, names: DataFrame) -> DataFrame:
    """Add mention and document counts to each ``name``, excluding matches adjacent to a letter or digit.

    Only positions matching a name's first token are considered. The n-grams starting there are aggregated
    before the join with ``names``, so a very frequent name contributes only one row to that join.
    """
    first_tokens = (
        names.select(_tokenize(F.col("name")).alias("atoms"))
        .groupBy(F.get("atoms", 0).alias("atom"))
        .agg(F.collect_set(F.size("atoms")).alias("lengths"))
    )
    # Initials are bounded by the alphabet, so they are safe to collect. They prune most positions before any shuffle.
    max_tokens, initials = names.agg(
        F.max(F.size(_tokenize(F.col("name")))), F.collect_set(F.left("name", F.lit(1)))
    ).first()

    position, length = F.col("at"), F.col("length")
    previous_token = F.get("atoms", position - 1)
    token_span = F.slice("atoms", position + 1, (max_tokens or 0) + 1)
    candidates = (
        documents.select("doc_id", _tokenize(F.col("text")).alias("atoms"))
        .select("doc_id", "atoms", F.posexplode_outer("atoms").alias("at", "atom"))
        .filter(F.left("atom", F.lit(1)).isin(initials))
        .select(
            "doc_id", "atom", previous_token.alias("before"), token_span.alias("run")
        )
    )
    adjacent_tokens = F.concat_ws("", "before", F.get("run", length))
    ngram_counts = (
        lookup_join(candidates, first_tokens, ["atom"])
        .withColumn("length", F.explode("lengths"))
        .filter((length <= F.size("run")) & ~adjacent_tokens.rlike(WORD_CHARACTER))
        .groupBy(F.array_join(F.slice("run", 1, length), "").alias("name"))
        .agg(
            F.count("*").alias("n_mentions"),
            F.count_distinct("doc_id").alias("n_documents"),
        )
    )
    name_counts = names.join(ngram_counts, "name", "left").select(
        *names.columns, "n_mentions", "n_documents"
    )
    return name_counts.fillna(0, ["n_mentions", "n_documents"])

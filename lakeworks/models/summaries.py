"""The default summarizer, which extracts each slice's most significant sentences (Luhn, 1958).

A summarizer takes an array Column of slices and returns an array of their summaries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.arrays import let, prefix_sums
from lakeworks.functions.text import split_sentences, split_words
from lakeworks.models.patterns import STOP_WORDS

# Minimum and maximum summary length per slice.
MIN_WORDS = 30
MAX_WORDS = 130


def _repeated_words(words: Column) -> Column:
    def find_duplicates(sorted_words: Column) -> Column:
        return F.filter(
            sorted_words, lambda word, i: word == F.get(sorted_words, i + 1)
        )

    return F.array_except(
        let(F.sort_array(words), find_duplicates), F.lit(list(STOP_WORDS))
    )


def _rank_sentences(text: Column) -> Column:
    """Sort sentences by descending keyword density. Keywords are the non-stop words that repeat in the text."""

    def tokenize(sentence: Column) -> Column:
        return F.struct(sentence.alias("text"), split_words(sentence).alias("words"))

    def sort_by_score(sentences: Column, keywords: Column) -> Column:
        def score_sentence(sentence: Column, position: Column) -> Column:
            keyword_count = F.size(F.array_intersect(sentence["words"], keywords))
            return F.struct(
                (-F.pow(keyword_count, 2) / (F.size(sentence["words"]) + 1)).alias(
                    "sort_key"
                ),
                position.alias("position"),
                sentence["text"].alias("text"),
                F.regexp_count(sentence["text"], F.lit(r"(?U)\S+")).alias("length"),
            )

        return F.sort_array(F.transform(sentences, score_sentence))

    return let(
        F.transform(split_sentences(text), tokenize),
        lambda parsed: let(
            _repeated_words(F.flatten(parsed["words"])),
            lambda keywords: sort_by_score(parsed, keywords),
        ),
    )


def extractive_summary(
    text: Column, min_words: int = MIN_WORDS, max_words: int = MAX_WORDS
) -> Column:
    """Join enough top-ranked sentences to reach ``min_words``, in their original order, truncated to ``max_words``."""

    def build_summary(ranked: Column) -> Column:
        totals_below_min = F.filter(
            prefix_sums(ranked["length"]), lambda total: total < min_words
        )
        top_sentences = F.slice(ranked, 1, F.size(totals_below_min) + 1)
        selected = F.transform(
            top_sentences, lambda sentence: sentence.dropFields("sort_key")
        )
        return F.array_join(F.sort_array(selected)["text"], " ")

    prefix_pattern = rf"(?U)\A\S++(?:\s++\S++){{0,{max_words - 1}}}+"
    return F.regexp_extract(
        let(_rank_sentences(text), build_summary), prefix_pattern, 0
    )


def summarize_slices(slices: Column) -> Column:
    """Return an extractive summary of each slice."""
    return F.transform(slices, lambda text: extractive_summary(text))

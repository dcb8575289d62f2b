"""Sparse bag-of-words vectors for text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.arrays import array_sum, let, shift_right
from lakeworks.functions.text import split_words


def _sum_of_squared_counts(sorted_words: Column) -> Column:
    run_ends = F.array_compact(
        F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )
    )
    squares = let(
        run_ends,
        lambda ends: F.zip_with(
            ends, shift_right(ends, 1, F.lit(-1)), lambda a, b: F.pow(a - b, 2)
        ),
    )
    return array_sum(squares)


def word_counts(text: Column) -> Column:
    """Return a struct of the sorted ``words``, including duplicates, and the ``squared_norm`` of their counts."""
    return let(
        F.sort_array(split_words(text)),
        lambda words: F.struct(
            words.alias("words"), _sum_of_squared_counts(words).alias("squared_norm")
        ),
    )


def word_count_cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two ``word_counts`` vectors. Return 0 if either has no words."""

    def count_word(vector: Column, word: Column) -> Column:
        return (
            F.size(vector["words"]) - F.size(F.array_remove(vector["words"], word))
        ).cast("double")

    shared_words = F.array_intersect(left["words"], right["words"])
    dot = F.aggregate(
        shared_words,
        F.lit(0.0),
        lambda acc, word: acc + count_word(left, word) * count_word(right, word),
    )
    return dot / F.sqrt(
        F.greatest(left["squared_norm"] * right["squared_norm"], F.lit(1.0))
    )

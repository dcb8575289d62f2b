"""Checks and measures on vectors held as arrays. Arithmetic is in double precision."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.amounts import INFINITY
from lakeworks.functions.arrays import array_sum

VECTOR_DIM = 384


def has_dimension(vector: Column, width: int = VECTOR_DIM) -> Column:
    """Whether the vector has exactly ``width`` values; false for null."""
    return F.size(vector).eqNullSafe(width)


def all_finite(vector: Column) -> Column:
    """Whether no value is null, NaN or infinite.

    Written without a lambda so that it is compiled: ``array_contains`` gives null when it meets a null
    value, and NaN is the greatest of all values.
    """
    lowest = F.lit(-INFINITY).cast("float")
    return F.coalesce(
        ~F.array_contains(vector, lowest) & (F.array_max(vector) < INFINITY),
        F.lit(False),
    )


def is_valid_vector(vector: Column, width: int = VECTOR_DIM) -> Column:
    """Whether the vector can take part in a search."""
    return has_dimension(vector, width) & all_finite(vector)


def is_zero(vector: Column) -> Column:
    """Whether every value is zero."""
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def dot(left: Column, right: Column) -> Column:
    """The dot product."""
    return array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def squared_norm(vector: Column) -> Column:
    """The sum of squares."""
    return F.aggregate(
        vector, F.lit(0.0), lambda total, value: total + value.cast("double") * value
    )


def squared_l2_distance(left: Column, right: Column) -> Column:
    """The squared Euclidean distance."""
    return squared_norm(F.zip_with(left, right, lambda a, b: a.cast("double") - b))


def cosine_similarity(left: Column, right: Column) -> Column:
    """The cosine of the angle between two vectors; 0 if either is zero, missing or not a number."""
    cosine = F.try_divide(
        dot(left, right), F.sqrt(squared_norm(left) * squared_norm(right))
    )
    return F.coalesce(F.nanvl(cosine, F.lit(0.0)), F.lit(0.0))


def sum_vectors(vector: Column) -> Column:
    """An aggregate: the element-wise sum of a group's equally long vectors."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))

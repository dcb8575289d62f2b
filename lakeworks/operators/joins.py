"""Join strategies for large inputs and skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import mul
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.lakeworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# Maximum number of hot keys to split. Any remaining key accounts for at most 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000

JoinType = Literal["inner", "left"]


def _estimate_field_bytes(field: StructField) -> Column:
    column = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(column)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(column) * 8
    elif isinstance(data_type, ArrayType | MapType | StructType):
        payload_bytes = F.octet_length(F.to_json(column)) * 2
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return sum(map(_estimate_field_bytes, df.schema), F.lit(16))


def get_broadcast_limit(df: DataFrame) -> int:
    """How many bytes may be sent to every executor; the setting ``spark.lakeworks.broadcastBytes``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_total_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes. The result is 0 only if it is empty."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit."""
    return estimate_total_bytes(df) <= get_broadcast_limit(df)


def outer_join_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a full outer join, avoiding a shuffle of ``target`` when ``changes`` can be broadcast."""
    keys, changes = list(keys), materialize(changes)
    if not fits_broadcast(changes):
        return target.join(changes, keys, "full")
    matched_keys = target.select(*keys).join(F.broadcast(changes), keys, "left_semi")
    joined = target.join(F.broadcast(changes), keys, "left")
    return joined.unionByName(
        changes.join(matched_keys, keys, "left_anti"), allowMissingColumns=True
    )


def tile_count(row_count: Column, tile_rows: Column | int) -> Column:
    """Return the number of tiles needed for ``row_count`` rows at about ``tile_rows`` rows per tile."""
    return F.greatest(F.ceil(row_count / tile_rows), F.lit(1)).cast("int")


def _capped_tile_count(
    row_count: Column, tile_rows: int, spark: SparkSession
) -> Column:
    """Cap the tile count at a small multiple of the shuffle partition count; more tiles only add replication."""
    return F.least(
        tile_count(row_count, tile_rows), F.lit(4 * get_shuffle_partitions(spark))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    per_task: int = 100_000,
    identity: Sequence[str] = (),
    cost: str | None = None,
) -> DataFrame:
    """Perform a salted many-to-one join, replicating a hot key's lookup row for every ``per_task`` matching rows.

    Rows of ``df`` are salted by a hash of their ``identity`` columns, or of all columns by default. If ``cost``
    names a column of ``lookup``, each row of ``df`` is weighted by its key's cost, and ``lookup`` is read
    twice.
    """
    key_counts = df.groupBy(*keys).count()
    load = F.col("count")
    if cost:
        key_counts = key_counts.join(lookup.select(*keys, cost), list(keys), "left")
        load = load * F.greatest(cost, F.lit(1))
    salt_count = F.least(
        _capped_tile_count(load, per_task, df.sparkSession), "count"
    ).cast("int")
    hot_keys = (
        key_counts.filter(load > per_task)
        .orderBy(load.desc(), *keys)
        .limit(MAX_HOT_KEYS)
        .select(F.struct(*keys).alias("hot_key"), salt_count.alias("salt"))
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        # Struct equality treats null fields as equal, so null keys are salted like any other.
        joined = side.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("hot_key"), "left"
        )
        return joined.drop("hot_key").fillna(1, "salt")

    salted = with_salt_count(df).withColumn(
        "salt", F.pmod(F.hash(*(identity or df.columns)), F.col("salt"))
    )
    replicated = with_salt_count(lookup).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salt") - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    identity: Sequence[str] = (),
) -> DataFrame:
    """Perform a many-to-one join, broadcasting ``lookup`` if it fits and falling back to a salted join."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, identity=identity)


def assign_tiles(
    df: DataFrame, identity: Sequence[str], side_axis: str, axes: Sequence[str]
) -> DataFrame:
    """Assign one join side to a grid with an axis per side, so that matching rows share exactly one tile.

    The ``axes`` columns hold the tile count per axis and are replaced by tile coordinates: each row is hashed to
    one position on ``side_axis`` and replicated along the other axes.
    """
    for axis in axes:
        position = F.pmod(F.xxhash64(*identity), F.col(axis)).cast("int")
        all_positions = F.explode(F.sequence(F.lit(0), F.col(axis) - 1))
        df = df.withColumn(axis, position if axis == side_axis else all_positions)
    return df


def tiled_skew_join(
    sides: Sequence[DataFrame],
    key: str,
    how: JoinType = "inner",
    tile_rows: int = 2_000,
) -> DataFrame:
    """Perform a many-to-many join of the first side with all others, splitting the most skewed keys into tiles.

    Adaptive query execution cannot handle this skew because it sees a join's input size, not each key's
    output fan-out. Each side is read twice.
    """
    spark = sides[0].sparkSession
    axes = [f"tile_{i}" for i in range(len(sides))]
    keys = reduce(
        DataFrame.union,
        (
            side.select(key, F.lit(axis).alias("axis"))
            for side, axis in zip(sides, axes)
        ),
    )
    key_counts = keys.groupBy(key).agg(
        *(F.count_if(F.col("axis") == axis).alias(axis) for axis in axes)
    )
    output_rows = reduce(mul, (F.greatest(axis, F.lit(1.0)) for axis in axes))
    hot_keys = (
        key_counts.filter(F.greatest(*axes) > tile_rows)
        .orderBy(output_rows.desc(), key)
        .limit(MAX_HOT_KEYS)
    )
    tile_counts = {
        axis: _capped_tile_count(F.col(axis), tile_rows, spark) for axis in axes
    }

    def tile_side(side: DataFrame, side_axis: str) -> DataFrame:
        keyed = side if side_axis == axes[0] else side.dropna(subset=key)
        with_sizes = keyed.join(F.broadcast(hot_keys), key, "left").withColumn(
            f"{side_axis}_sizes", F.struct(*axes)
        )
        tiled = assign_tiles(
            with_sizes.withColumns(tile_counts), side.columns, side_axis, axes
        )
        # An explicit partition count stops AQE from coalescing tiles based on their small input size.
        return tiled.repartition(get_shuffle_partitions(spark), key, *axes)

    joined = reduce(
        lambda acc, side: acc.join(side, [key, *axes], how), map(tile_side, sides, axes)
    )
    for axis in axes[1:]:
        # Drop unmatched rows caused by an empty tile when the key has matches in other tiles.
        joined = joined.filter(
            F.col(f"{axis}_sizes").isNotNull()
            | (F.coalesce(f"tile_0_sizes.{axis}", F.lit(0)) == 0)
        )
    return joined.drop(*axes, *(f"{axis}_sizes" for axis in axes))

"""DataFrame helpers shared by the corpus operators.

Results are keyed by content hash rather than document id, so duplicate texts are processed once, and null or
duplicate ids cannot attach results to the wrong document.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.arrays import shift_right
from lakeworks.llm.words import to_utf8
from lakeworks.operators.joins import MAX_HOT_KEYS, lookup_join
from lakeworks.sources.workspace import materialize

# Fraction of texts sampled to detect hot keys. This affects partitioning, never which rows are processed.
SCOUTING_FRACTION = 0.01
HOT_KEY_THRESHOLD = 5


def text_key(text: Column | str = "text") -> Column:
    """Return a text's content hash: the first 128 bits of its SHA-256."""
    return F.unhex(F.substring(F.sha2(to_utf8(text), 256), 1, 32))


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``temp_columns`` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_columns(packed: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the input columns and append ``new_columns``, replacing any with the same name."""
    retained_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack the documents and left join ``results`` on the content hash ``key``."""
    packed = pack_columns(docs, key=text_key(), doc_id=F.col("doc_id"))
    return lookup_join(packed, results, ["key"], "left", identity=["doc_id"])


def join_distinct_texts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to its text's ``data`` and minimum ``doc_id``. ``requests`` must be unique by ``key``."""
    texts = docs.select(
        text_key().alias("key"), "doc_id", to_utf8("text").alias("data")
    )
    requested_texts = lookup_join(
        texts, requests.select("key"), ["key"], identity=["doc_id"]
    )
    distinct_texts = requested_texts.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("data").alias("data")
    )
    return distinct_texts.join(requests, "key")


def with_key_stats(
    rows: DataFrame, sampled_rows: DataFrame, key: str, member_id: Column | str
) -> DataFrame:
    """Add per-``key`` statistics: ``leader`` (the minimum ``member_id``), ``shared`` (whether the key has more than
    one distinct ``member_id``), and ``popularity`` (the row count).

    Requires one shuffle. Hot keys are detected in ``sampled_rows``, the rows from ``SCOUTING_FRACTION`` of the texts,
    and salted across all tasks. They are always marked as shared, and their leader and estimated popularity come
    from the sample.
    """
    hot_keys = materialize(
        sampled_rows.groupBy(key)
        .agg(F.min(member_id).alias("hot_leader"), F.count("*").alias("sightings"))
        .filter(F.col("sightings") >= HOT_KEY_THRESHOLD)
        .orderBy(F.desc("sightings"), key)
        .limit(MAX_HOT_KEYS)
    )
    salted = rows.join(F.broadcast(hot_keys), key, "left").select(
        *rows.columns,
        F.when(F.col("sightings").isNotNull(), F.spark_partition_id()).alias("salt"),
    )
    key_window = Window.partitionBy(key, "salt")
    with_stats = salted.withColumns(
        {
            "leader": F.min(member_id).over(key_window),
            "shared": F.min(member_id).over(key_window)
            != F.max(member_id).over(key_window),
            "popularity": F.count("*").over(key_window),
        }
    )
    return with_stats.join(F.broadcast(hot_keys), key, "left").select(
        *rows.columns,
        F.coalesce("hot_leader", "leader").alias("leader"),
        (F.col("salt").isNotNull() | F.col("shared")).alias("shared"),
        F.coalesce(
            (F.col("sightings") / SCOUTING_FRACTION).cast("long"), "popularity"
        ).alias("popularity"),
    )


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's half-open spans ``(start, stop)`` into the sorted arrays ``starts`` and ``stops``.

    Each key refers to a single text, so the text's length bounds the number of distinct spans collected.
    """
    collected = spans.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    starts = F.sort_array("spans.start")
    stops = F.sort_array("spans.stop")
    # With starts and stops sorted independently, the union has a gap wherever a start exceeds the previous stop.
    candidate_gaps = F.arrays_zip(
        starts.alias("start"), shift_right(stops, 1, F.lit(-1)).alias("stop")
    )
    gaps = collected.select(
        *keys,
        F.filter(candidate_gaps, lambda pair: pair["start"] > pair["stop"]).alias(
            "gaps"
        ),
        F.array_max("spans.stop").alias("end"),
    )
    merged_stops = F.array_append(F.slice("gaps.stop", 2, F.size("gaps")), F.col("end"))
    return gaps.select(
        *keys, F.col("gaps.start").alias("starts"), merged_stops.alias("stops")
    )

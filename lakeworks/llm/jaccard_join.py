"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

Sets that share a PartEnum signature form a *candidate group*, identified by its smallest member. Candidate pairs are
never materialized as rows. Each set is first compared with its most central candidate, which connects most of a
cluster of any size in linear time. Candidate groups that still span several components are then compared
exhaustively, in tiles, so no connection is missed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lakeworks.functions.arrays import array_sum
from lakeworks.llm.components import connected_components
from lakeworks.llm.hashing import sorted_unique
from lakeworks.llm.partenum import PartEnum, shingle_sets
from lakeworks.llm.relations import (
    SCOUTING_FRACTION,
    join_distinct_texts,
    text_key,
    unpack_columns,
    join_text_results,
    with_key_stats,
)
from lakeworks.llm.words import NON_SPACE, map_texts, to_utf8
from lakeworks.operators.joins import lookup_join, tile_count
from lakeworks.sources.workspace import materialize

# Approximate limits for each side of a tile, in bytes of text and in number of texts.
TILE_BYTES = 4 << 20
TILE_TEXTS = 1024
MIN_TILE_BYTES = TILE_BYTES // 16
MATRIX_CELLS = 1 << 22


def _build_candidate_groups(
    texts: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return ``(group, label, centrality)`` rows such that any two similar texts share a group."""

    def compute_signatures(batch: list[bytes]) -> list[list]:
        return [
            list(scheme.signatures(shingles)) for shingles in shingle_sets(batch, width)
        ]

    def explode_signatures(df: DataFrame) -> DataFrame:
        bands_df = df.select(
            "label",
            F.inline(
                map_texts(
                    compute_signatures,
                    "array<struct<overlap int, all array<long>>>",
                    "data",
                )
            ),
        )
        return bands_df.select(F.explode("all").alias("signature"), "label", "overlap")

    signatures_df = with_key_stats(
        explode_signatures(texts),
        explode_signatures(texts.sample(SCOUTING_FRACTION, 0)),
        "signature",
        "label",
    )
    sorted_by_frequency = F.sort_array(
        F.collect_set(F.struct("popularity", "leader", "signature"))
    )
    signature_sets_df = (
        signatures_df.filter("shared")
        .groupBy("label", "overlap")
        .agg(sorted_by_frequency.alias("held"))
    )
    # Prefix filter: similar texts share at least `overlap` signatures, so the rarest shared one is not among the last
    # `overlap - 1` of either text. This avoids comparing texts that only share boilerplate.
    prefix = F.slice(
        "held.leader", 1, F.greatest(F.size("held") - F.col("overlap") + 1, F.lit(0))
    )
    prefixes_df = signature_sets_df.select(
        "label",
        prefix.alias("leaders"),
        array_sum(F.col("held.popularity")).alias("centrality"),
    )
    return prefixes_df.select(
        F.explode(F.array_distinct("leaders")).alias("group"), "label", "centrality"
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the elements common to both sides."""
    common = np.intersect1d(
        sorted_unique(np.concatenate(left)),
        sorted_unique(np.concatenate(right)),
        assume_unique=True,
    )

    def build_incidence_matrix(
        sets: list[np.ndarray], columns: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((len(sets), len(columns)), np.float32)
        for row, elements in zip(matrix, sets):
            in_range = elements[
                elements.searchsorted(columns[0]) : elements.searchsorted(
                    columns[-1], "right"
                )
            ]
            positions = columns.searchsorted(in_range)
            row[positions[columns[positions] == in_range]] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = MATRIX_CELLS // max(len(left), len(right))
    for columns in (
        common[start : start + chunk_size]
        for start in range(0, len(common), chunk_size)
    ):
        sizes += (
            build_incidence_matrix(left, columns)
            @ build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return sizes


def _spanning_links(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a similarity matrix to at most one edge per node, preserving connectivity. Column ids follow row ids."""
    nodes = np.arange(sum(similar.shape))
    labels, num_rows = nodes, len(similar)
    while True:
        row_labels = np.where(similar, labels[num_rows:], len(nodes)).min(
            axis=1, initial=len(nodes)
        )
        column_labels = np.where(similar, labels[:num_rows, None], len(nodes)).min(
            axis=0, initial=len(nodes)
        )
        new_labels = np.minimum(labels, np.concatenate([row_labels, column_labels]))
        if (new_labels == labels).all():
            return nodes[labels != nodes], labels[labels != nodes]
        labels = new_labels[new_labels]


def _build_tiles(
    probes_df: DataFrame, members_df: DataFrame, texts: DataFrame
) -> GroupedData:
    """Join in the texts and split each ``group`` into bounded-size tiles that cover every probe-member pair once."""
    combined_df = probes_df.withColumn("is_probe", F.lit(True)).unionByName(
        members_df.withColumn("is_probe", F.lit(False))
    )
    combined_df = materialize(combined_df)
    is_probe = F.col("is_probe")
    effective_bytes = F.greatest("n_bytes", F.lit(TILE_BYTES // TILE_TEXTS))
    bytes_by_axis = {
        "rows": F.sum(F.when(is_probe, effective_bytes)),
        "columns": F.sum(F.when(~is_probe, effective_bytes)),
    }
    # Capping tiles at the smaller side's size spreads a skewed group over many tiles and at most doubles its bytes.
    tile_size = F.greatest(
        F.least(*bytes_by_axis.values(), F.lit(TILE_BYTES)), F.lit(MIN_TILE_BYTES)
    )
    tile_counts_df = combined_df.groupBy("group").agg(
        *(
            tile_count(total, tile_size).alias(axis)
            for axis, total in bytes_by_axis.items()
        )
    )
    with_counts_df = lookup_join(
        combined_df,
        tile_counts_df.filter(F.greatest("rows", "columns") > 1),
        ["group"],
        "left",
    )
    tiled_df = with_counts_df.fillna(1, ["rows", "columns"]).join(
        texts.select("key", "data"), "key"
    )
    for axis, is_partition_axis in (("rows", is_probe), ("columns", ~is_probe)):
        hash_bucket = F.array(F.pmod(F.hash("key"), F.col(axis)))
        all_buckets = F.sequence(F.lit(0), F.col(axis) - 1)
        tiled_df = tiled_df.withColumn(
            axis,
            F.explode(F.when(is_partition_axis, hash_bucket).otherwise(all_buckets)),
        )
    return tiled_df.drop("key", "n_bytes").groupBy("group", "rows", "columns")


def _compare_tile(
    tile: pa.Table, scheme: PartEnum, width: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the tile sorted with probes first, and its boolean probe-by-member similarity matrix."""
    tile = tile.sort_by([("is_probe", "descending")])
    num_probes = sum(tile["is_probe"].to_pylist())
    if num_probes in (0, len(tile)):
        return tile, np.zeros((num_probes, len(tile) - num_probes), bool)
    sets = shingle_sets(tile["data"].to_pylist(), width)
    sizes = np.array([len(shingles) for shingles in sets])
    intersection_sizes = _intersection_sizes(sets[:num_probes], sets[num_probes:])
    return tile, scheme.is_similar(
        intersection_sizes, sizes[:num_probes, None] + sizes[num_probes:]
    )


def _find_similarity_edges(
    tiles: GroupedData, scheme: PartEnum, width: int
) -> DataFrame:
    """Return edges between the ``node`` values of texts that are connected within a tile."""

    def find_tile_edges(unsorted_tile: pa.Table) -> pa.Table:
        tile, similar = _compare_tile(unsorted_tile, scheme, width)
        src, dst = _spanning_links(similar)
        return pa.table(
            {"first": tile["node"].take(src), "second": tile["node"].take(dst)}
        )

    return tiles.applyInArrow(find_tile_edges, "first binary, second binary")


def _cluster_similar_texts(
    docs_df: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return ``(key, component)`` for each distinct text that is connected to one with a smaller key."""
    # The 64-bit label is only used to find candidates, so a hash collision adds work but never drops an edge.
    labeled_df = docs_df.select("doc_id", to_utf8("text").alias("data")).withColumn(
        "label", F.xxhash64("data")
    )
    candidate_groups_df = materialize(
        _build_candidate_groups(labeled_df, scheme, width)
    )
    candidates_df = lookup_join(
        labeled_df,
        candidate_groups_df.select("label").distinct(),
        ["label"],
        identity=["doc_id"],
    )
    texts = materialize(
        candidates_df.select(
            text_key("data").alias("key"), "label", "data"
        ).dropDuplicates(["key"])
    )
    members_df = materialize(
        candidate_groups_df.join(
            texts.select("label", "key", F.length("data").alias("n_bytes")), "label"
        )
    )

    centers_df = members_df.groupBy("group").agg(
        F.max(F.struct("centrality", "key", "n_bytes")).alias("center")
    )
    best_centers_df = (
        lookup_join(members_df, centers_df, ["group"])
        .groupBy("key", "n_bytes")
        .agg(F.max("center").alias("center"))
    )
    assignments_df = best_centers_df.filter(
        F.col("key") != F.col("center.key")
    ).withColumn("group", F.col("center.key"))
    center_probes_df = assignments_df.select(
        "group", "center.key", "center.n_bytes", F.col("group").alias("node")
    ).distinct()
    assigned_members_df = assignments_df.select(
        "group", "key", "n_bytes", F.col("key").alias("node")
    )
    initial_components_df = connected_components(
        _find_similarity_edges(
            _build_tiles(center_probes_df, assigned_members_df, texts), scheme, width
        )
    ).toDF("key", "component")

    clustered_df = lookup_join(
        members_df, initial_components_df, ["key"], "left"
    ).withColumn("node", F.coalesce("component", "key"))
    group_stats_df = clustered_df.groupBy("group").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("main"),
        (F.min("node") != F.max("node")).alias("divided"),
    )
    # Texts in a large cluster share many candidate groups. Merge groups with the same main component so that each
    # text is shuffled once for all of them.
    merged_df = lookup_join(
        clustered_df, group_stats_df.filter("divided"), ["group"]
    ).withColumn("group", F.col("main"))
    unresolved_df = merged_df.select(*assigned_members_df.columns).distinct()
    remaining_edges_df = _find_similarity_edges(
        _build_tiles(
            unresolved_df.filter(F.col("node") != F.col("group")), unresolved_df, texts
        ),
        scheme,
        width,
    )
    return connected_components(remaining_edges_df.union(initial_components_df)).toDF(
        "key", "component"
    )


def _make_signature_scheme(threshold: float, width: int) -> PartEnum:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a shingle must have a word"
        )
    return PartEnum(Fraction(threshold).limit_denominator(10**6))


def _assign_components(docs_df: DataFrame, scheme: PartEnum, width: int) -> DataFrame:
    """Return ``key``, smallest ``doc_id``, number of ``copies`` and ``component`` for each distinct non-blank text."""
    components_df = _cluster_similar_texts(docs_df, scheme, width)
    non_blank_by_key = docs_df.filter(F.col("text").rlike(NON_SPACE)).groupBy(
        text_key().alias("key")
    )
    texts = non_blank_by_key.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    ).join(components_df, "key", "left")
    return materialize(texts.withColumn("component", F.coalesce("component", "key")))


def _select_representatives(texts: DataFrame) -> DataFrame:
    """Return the component's representative (``head``) and ``size`` for each ``key`` in a multi-row component."""
    components_df = texts.groupBy("component").agg(
        F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "copies")
        ).alias("head"),
        F.sum("copies").alias("size"),
    )
    representatives_df = lookup_join(
        texts.select("key", "component"),
        components_df.filter(F.col("size") > 1),
        ["component"],
    )
    return representatives_df.select("key", "head", "size")


def _count_neighbors_by_key(
    docs_df: DataFrame, texts: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return ``(key, n_links)`` for each of the clustered ``texts`` whose rows have at least one near duplicate."""

    def count_tile_matches(unsorted_tile: pa.Table) -> pa.Table:
        tile, similar = _compare_tile(unsorted_tile, scheme, width)
        probes = tile[: len(similar)]
        members = tile[len(similar) :]
        return pa.table(
            {"key": probes["node"], "copies": similar @ members["copies"].to_numpy()}
        )

    clustered_df = texts.select("key", "copies", F.col("component").alias("group"))
    with_counts_df = lookup_join(
        clustered_df,
        clustered_df.groupBy("group").count().filter("count > 1"),
        ["group"],
        "left",
    )
    connected_texts_df = materialize(
        join_distinct_texts(docs_df, with_counts_df.dropna(subset="count"))
    )
    members_df = connected_texts_df.select(
        "group",
        "key",
        F.col("key").alias("node"),
        "copies",
        F.length("data").alias("n_bytes"),
    )
    match_counts_df = _build_tiles(
        members_df, members_df, connected_texts_df
    ).applyInArrow(count_tile_matches, "key binary, copies long")
    matches_by_key = match_counts_df.union(
        with_counts_df.filter(F.isnull("count")).select("key", "copies")
    ).groupBy("key")
    return matches_by_key.agg((F.sum("copies") - 1).alias("n_links")).filter(
        F.col("n_links") > 0
    )


def group_near_duplicates(
    docs_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    with_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` to each document.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are linked when the Jaccard similarity of
    their shingle sets is at least ``threshold``; ``component_id`` is the smallest id in the connected component.
    ``with_links`` also adds ``n_links`` as in ``count_near_duplicates``, without clustering the documents again.

    A text shorter than a shingle forms a single shingle. Null and blank texts match nothing. Texts are not truncated,
    and every row is counted, including duplicates. ``component_id`` is null only if all ids in the component are null.
    """

    def count_shingles(batch: list[bytes]) -> list[int]:
        return [len(shingles) for shingles in shingle_sets(batch, shingle_words)]

    scheme = _make_signature_scheme(threshold, shingle_words)
    texts = _assign_components(docs_df, scheme, shingle_words)
    results_df = _select_representatives(texts)
    new_columns = {
        "n_shingles": map_texts(count_shingles, "long", "row.text"),
        "component_id": F.coalesce("head.doc_id", "doc_id"),
        "component_size": F.coalesce("size", F.lit(1)),
    }
    if with_links:
        results_df = results_df.join(
            _count_neighbors_by_key(docs_df, texts, scheme, shingle_words),
            "key",
            "left",
        )
        new_columns["n_links"] = F.coalesce("n_links", F.lit(0))
    return unpack_columns(join_text_results(docs_df, results_df), new_columns)


def drop_near_duplicates(
    docs_df: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per component of ``group_near_duplicates``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text.
    """
    clustered_df = join_text_results(
        docs_df,
        _select_representatives(
            _assign_components(
                docs_df, _make_signature_scheme(threshold, shingle_words), shingle_words
            )
        ),
    )
    is_representative = (F.col("key") == F.col("head.key")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("head.doc_id"))
    unique_df = clustered_df.filter(
        F.isnull("head") | (is_representative & (F.col("head.copies") == 1))
    )
    deduplicated_df = clustered_df.filter(
        is_representative & (F.col("head.copies") > 1)
    ).dropDuplicates(["key"])
    return unpack_columns(unique_df.unionByName(deduplicated_df), {})


def count_near_duplicates(
    docs_df: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Add ``n_links``, the number of other rows directly linked to each document (see ``group_near_duplicates``).

    Pairs are never materialized as rows, but all distinct texts in a component are compared, which clustering avoids.
    """
    scheme = _make_signature_scheme(threshold, shingle_words)
    counts_df = _count_neighbors_by_key(
        docs_df,
        _assign_components(docs_df, scheme, shingle_words),
        scheme,
        shingle_words,
    )
    return unpack_columns(
        join_text_results(docs_df, counts_df),
        {"n_links": F.coalesce("n_links", F.lit(0))},
    )

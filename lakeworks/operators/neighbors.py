"""Nearest-neighbour search by squared Euclidean distance."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.functions.pieces import MAX_MATRIX_BYTES, split_batches, batched_udf
from lakeworks.models.matrices import positions_in_runs, to_lists, to_matrix
from lakeworks.operators.joins import lookup_join
from lakeworks.operators.probing import probe

TOP_K = 3
# Number of distance matrix entries a task holds in memory at once.
BLOCK_CELLS = 1 << 20
# Number of vector pairs per batch when computing exact distances.
PAIRS_PER_STEP = 256
# Squared norms up to this limit cannot overflow float32.
MAX_FLOAT32_NORM = 1e30


def _first_k_occurrences(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each distinct vector's first ``k`` occurrences. Later duplicates never reach the top k."""
    vector_bytes = pa.Array.from_buffers(
        pa.binary(vectors[0].nbytes), len(vectors), [None, pa.py_buffer(vectors)]
    )
    codes = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return np.sort(order[positions_in_runs(codes[order]) < k])


def _iter_candidate_pairs(
    points: np.ndarray, targets: np.ndarray, k: int, margin: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of point and target indices covering all targets within ``margin`` of a point's ``k`` nearest.

    Candidates are selected by a fast matrix product, with a tolerance for its worst-case rounding error.
    """
    point_norms, target_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (points, targets)
    )
    dtype = (
        np.float32
        if max(point_norms.max(), target_norms.max()) < MAX_FLOAT32_NORM
        else np.float64
    )
    relative_error = (points.shape[1] + 4) * float(np.finfo(dtype).eps)
    factors = (-2 * targets).astype(dtype).T
    offsets = target_norms.astype(dtype)
    step = max(BLOCK_CELLS // len(targets), 1)
    for start in range(0, len(points), step):
        scores = points[start : start + step].astype(dtype) @ factors
        scores += offsets
        kth = (
            scores.min(axis=1)
            if k == 1
            else np.partition(scores, k - 1, axis=1)[:, k - 1]
        )
        tolerance = (
            relative_error * (10 * point_norms[start : start + step] + 2 * np.abs(kth))
            + 1 / MAX_FLOAT32_NORM
        )
        thresholds = (kth + tolerance + margin).astype(dtype)
        point_idx, target_idx = np.divmod(
            np.flatnonzero(scores <= thresholds[:, None]), len(targets)
        )
        yield point_idx + start, target_idx


def find_k_nearest(
    points: np.ndarray, targets: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest targets as arrays of point indices, target indices and distances.

    Distances are computed directly in double precision, so identical vectors tie regardless of their position.
    Ties are broken by the lowest target index.
    """
    candidates = _first_k_occurrences(targets, k)
    results = []
    margin = 0 if decimals is None else 10.0**-decimals
    for point_idx, candidate_idx in _iter_candidate_pairs(
        points, targets[candidates], min(k, len(targets)), margin
    ):
        target_idx = candidates[candidate_idx]
        batches = np.array_split(
            np.arange(len(point_idx)), 1 + len(point_idx) // PAIRS_PER_STEP
        )
        distances = np.concatenate(
            [
                np.square(points[point_idx[batch]] - targets[target_idx[batch]]).sum(
                    axis=1
                )
                for batch in batches
            ]
        )
        if decimals is not None:
            distances = distances.round(decimals)
        order = np.lexsort((target_idx, distances, point_idx))
        order = order[positions_in_runs(point_idx[order]) < k]
        results.append((point_idx[order], target_idx[order], distances[order]))
    point_idx, target_idx, distances = map(np.concatenate, zip(*results))
    return point_idx, target_idx, distances


def nearest_cells(embedding: Column, centroids: np.ndarray, num_cells: int) -> Column:
    """Return the indices of the ``num_cells`` centroids nearest to a valid vector, nearest first."""

    def find_cells(vectors: pa.Array) -> pa.Array:
        if not len(centroids):
            return pa.array([[]] * len(vectors), pa.list_(pa.int32()))
        _, cells, _ = find_k_nearest(to_matrix(vectors), centroids, num_cells)
        return to_lists(cells.astype(np.int32).reshape(len(vectors), -1))

    return batched_udf(find_cells, "array<int>", MAX_MATRIX_BYTES)(embedding)


@dataclass(frozen=True)
class _TopKMatcher:
    """A matcher that keeps the top ``k`` hits per query across all rows read by its task."""

    query_key: str
    keys: Sequence[str]
    kept: Sequence[str]
    k: int
    decimals: int | None

    def __call__(
        self, queries: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        top_hits = query_vectors = None
        cells = queries["cells"].combine_chunks()
        probe_query_idx = pc.list_parent_indices(cells).to_numpy()
        probe_cells = cells.flatten().to_numpy()
        for batch in split_batches(batches, MAX_MATRIX_BYTES):
            query_vectors = (
                to_matrix(queries["embedding"])
                if query_vectors is None
                else query_vectors
            )
            table = pa.Table.from_batches([batch]).sort_by(
                [(name, "ascending") for name in self.keys]
            )
            vectors = to_matrix(table["embedding"])
            row_cells = table["cell"].to_numpy()
            results = []
            for cell in np.unique(row_cells):
                cell_query_idx = probe_query_idx[probe_cells == cell]
                cell_row_idx = np.flatnonzero(row_cells == cell)
                point_idx, target_idx, distances = find_k_nearest(
                    query_vectors[cell_query_idx],
                    vectors[cell_row_idx],
                    self.k,
                    self.decimals,
                )
                results.append(
                    (cell_query_idx[point_idx], cell_row_idx[target_idx], distances)
                )
            query_idx, row_idx, distances = map(np.concatenate, zip(*results))
            hits = table.select(self.kept).take(row_idx)
            hits = hits.append_column("distance", [distances]).append_column(
                "query", [query_idx]
            )
            top_hits = self._first_k(
                hits if top_hits is None else pa.concat_tables([top_hits, hits])
            )
        if top_hits is not None:
            query_keys = queries[self.query_key].take(top_hits["query"])
            yield from top_hits.drop_columns("query").add_column(
                0, self.query_key, query_keys
            ).to_batches()

    def _first_k(self, hits: pa.Table) -> pa.Table:
        ranked = hits.sort_by(
            [(name, "ascending") for name in ("query", "distance", *self.keys)]
        )
        return ranked.filter(positions_in_runs(ranked["query"].to_numpy()) < self.k)


def top_k_per_query(
    hits: DataFrame, query_key: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` hits per query with a 1-based ``rank``. Spark limits each partition before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*query_key).orderBy(*order))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def search_cells(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    query_key: str = "question_id",
    keys: Sequence[str] = ("pk",),
    decimals: int | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest vectors among those whose ``cell`` is in the query's ``cells``.

    Both inputs must have valid vectors in ``embedding``. Each hit contains the query key, ``rank``, the vector's
    other columns and ``distance``, rounded to ``decimals`` if given. Ties are broken by ascending ``keys``.
    """
    output_columns = [name for name in vectors.columns if name != "embedding"]
    schema = StructType(
        [queries.schema[query_key], *vectors.select(*output_columns).schema]
    ).add("distance", "double")
    matcher = _TopKMatcher(query_key, keys, output_columns, k, decimals)
    hits = probe(
        vectors, queries.select(query_key, "embedding", "cells"), matcher, schema
    )
    return top_k_per_query(hits, [query_key], ["distance", *keys], k).select(
        query_key, "rank", *output_columns, "distance"
    )


def search_exact(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    query_key: str = "question_id",
    keys: Sequence[str] = ("pk",),
    decimals: int | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest vectors by brute force. See ``search_cells`` for the output columns."""
    single_cell_queries = queries.withColumn("cells", F.array(F.lit(0)))
    return search_cells(
        single_cell_queries,
        vectors.withColumn("cell", F.lit(0)),
        k,
        query_key,
        keys,
        decimals,
    ).drop("cell")


def with_details(
    hits: DataFrame, details: DataFrame, keys: Sequence[str] = ("pk",)
) -> DataFrame:
    """Join detail columns such as passage text after the search, so they are transferred only for the final hits."""
    detail_columns = [name for name in details.columns if name not in keys]
    return lookup_join(details, hits, keys, identity=keys).select(
        *hits.columns, *detail_columns
    )

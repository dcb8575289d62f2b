"""Centroids that partition vectors into the cells of an inverted-file (IVF) index (Jégou et al., 2011)."""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.pieces import MAX_MATRIX_BYTES, split_batches, batched_udf
from lakeworks.functions.vectors import sum_vectors
from lakeworks.models.matrices import to_lists, to_matrix
from lakeworks.operators.neighbors import find_k_nearest, nearest_cells

MAX_CELLS = 1024
OVERSAMPLING = 2
MIN_FILL_RATIO = 0.9


def choose_num_cells(num_vectors: int, max_cells: int = MAX_CELLS) -> int:
    """Return the square root of ``num_vectors``, capped at ``max_cells``, to balance cell count against cell size."""
    return min(max_cells, isqrt(num_vectors))


def centroids_to_matrix(centroids: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of centroids, ordered by cell, to a matrix."""
    return to_matrix(centroids) if len(centroids) else np.empty((0, 0))


def centroids_to_dataframe(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    """Convert a centroid matrix to ``(cell, centroid)`` rows. The count is capped because every task gets a copy."""
    if len(centroids) > MAX_CELLS:
        raise ValueError(f"an index has at most {MAX_CELLS} cells")
    columns = {
        "cell": np.arange(len(centroids), dtype=np.int32),
        "centroid": to_lists(centroids.astype(np.float32)),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def lowest_key_centroids(vectors: DataFrame, key: str = "pk") -> np.ndarray:
    """Select the vectors with the lowest keys as centroids, without training.

    The minimum keys per hash bucket give an upper bound on the keys needed. Without that filter, every task would
    send a full set of candidate vectors to the task that computes the global top-k.
    """
    bucket = F.pmod(F.hash(key), F.lit(8 * MAX_CELLS))
    bucket_stats = (
        vectors.groupBy(bucket)
        .agg(F.min(key).alias("lowest"), F.count("*").alias("size"))
        .toArrow()
    )
    num_cells = choose_num_cells(sum(bucket_stats["size"].to_pylist()))
    if 0 < num_cells <= len(bucket_stats):
        vectors = vectors.filter(
            F.col(key) <= sorted(bucket_stats["lowest"].to_pylist())[num_cells - 1]
        )
    return centroids_to_matrix(
        vectors.select(key, "embedding")
        .orderBy(key)
        .limit(num_cells)
        .toArrow()["embedding"]
    )


def random_unit_centroids(num_cells: int, width: int) -> np.ndarray:
    """Generate random unit vectors as data-independent centroids that partition embeddings by direction."""
    directions = np.random.default_rng(0).standard_normal((num_cells, width))
    return (directions / np.linalg.norm(directions, axis=1, keepdims=True)).astype(
        np.float32
    )


def assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each vector's nearest ``cell``, breaking ties by the lowest cell ID."""
    return vectors.withColumn(
        "cell", nearest_cells(F.col("embedding"), centroids, 1)[0]
    )


def _cell_sums(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point count, squared error and vector sum for each cell."""
    _, cells, distances = find_k_nearest(points, centroids, 1)
    order = np.argsort(cells)
    nonempty_cells, starts = np.unique(cells[order], return_index=True)
    totals = np.zeros_like(centroids)
    totals[nonempty_cells] = [
        members.sum(axis=0) for members in np.split(points[order], starts[1:])
    ]
    return (
        np.bincount(cells, minlength=len(centroids)),
        np.bincount(cells, distances, len(centroids)),
        totals,
    )


def cell_statistics(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Compute the count (``members``), ``squared_error`` and vector sum (``total``) of each non-empty cell.

    Each task pre-aggregates its partition, so only one row per cell and task is shuffled.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in split_batches(batches, MAX_MATRIX_BYTES):
            batch_sums = _cell_sums(to_matrix(batch["embedding"]), centroids)
            sums = batch_sums if sums is None else list(map(np.add, sums, batch_sums))
        if sums is not None:
            counts, errors, totals = sums
            columns = [
                np.arange(len(centroids), dtype=np.int32),
                counts,
                errors,
                to_lists(totals),
            ]
            yield pa.record_batch(
                columns, ["cell", "members", "squared_error", "total"]
            ).filter(counts > 0)

    schema = "cell int, members bigint, squared_error double, total array<double>"
    return (
        vectors.select("embedding")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("cell")
        .agg(
            F.sum("members").alias("members"),
            F.sum("squared_error").alias("squared_error"),
            sum_vectors(F.col("total")).alias("total"),
        )
    )


def _sample_uniform(vectors: DataFrame, num_vectors: int, count: int) -> np.ndarray:
    """Sample ``count`` distinct vectors by hash, or all of them if there are fewer."""
    fingerprint = F.xxhash64("embedding")
    modulus = max(num_vectors // (2 * count), 1)
    while True:
        sample = (
            vectors.filter(F.pmod(fingerprint, F.lit(modulus)) == 0)
            .distinct()
            .orderBy(fingerprint)
            .limit(count)
        )
        candidates = sample.toArrow()["embedding"]
        if modulus == 1 or len(candidates) == count:
            return to_matrix(candidates)
        modulus = max(modulus // 16, 1)


def _sample_by_distance(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Sample up to ``count`` distinct vectors, one per hash bucket, weighted by squared distance to the centroids."""

    def min_squared_distances(embeddings: pa.Array) -> pa.Array:
        return pa.array(find_k_nearest(to_matrix(embeddings), centroids, 1)[2])

    fingerprint = F.xxhash64("embedding")
    exponential = -F.log((F.shiftrightunsigned(fingerprint, 32) + 0.5) / 2.0**32)
    priority = (
        batched_udf(min_squared_distances, "double", MAX_MATRIX_BYTES)("embedding")
        / exponential
    )
    buckets = vectors.withColumn("claim", priority).groupBy(
        F.pmod(fingerprint, F.lit(count)).alias("bucket")
    )
    top_per_bucket = buckets.agg(
        F.max(F.struct("claim", "embedding")).alias("winner")
    ).filter("winner.claim > 0")
    sample = (
        top_per_bucket.select("bucket", "winner.embedding").toArrow().sort_by("bucket")
    )
    return centroids_to_matrix(sample["embedding"]).reshape(-1, centroids.shape[1])


def _seed_candidates(
    vectors: DataFrame, num_vectors: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a few candidate centroids per cell and the number of vectors each represents.

    Runs one k-means|| oversampling step (Bahmani et al., 2012) after a uniform sample, so that a distant
    cluster gets a candidate even if it is very small.
    """
    uniform_sample = _sample_uniform(vectors, num_vectors, num_cells)
    candidates = np.vstack(
        [
            uniform_sample,
            _sample_by_distance(vectors, uniform_sample, OVERSAMPLING * num_cells),
        ]
    )
    stats = cell_statistics(vectors, candidates).toArrow().sort_by("cell")
    counts = stats["members"].to_numpy()
    return (to_matrix(stats["total"]) / counts[:, None]).astype(np.float32).astype(
        float
    ), counts


def _spread_seeds(
    candidates: np.ndarray, weights: np.ndarray, num_cells: int
) -> np.ndarray:
    """Select initial centroids from the candidates using weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)
    sq_norms = np.einsum("ij,ij->i", candidates, candidates)
    selected = [weights.argmax()]
    min_sq_distances = np.full(len(candidates), np.inf)
    while len(selected) < min(num_cells, len(candidates)):
        sq_distances = (
            sq_norms
            - 2 * (candidates @ candidates[selected[-1]])
            + sq_norms[selected[-1]]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.maximum(sq_distances, np.finfo(float).tiny)
        )
        min_sq_distances[selected[-1]] = 0
        selected.append(
            rng.choice(
                len(candidates),
                p=weights * min_sq_distances / (weights @ min_sq_distances),
            )
        )
    return candidates[selected]


def train_centroids(
    vectors: DataFrame,
    max_cells: int = MAX_CELLS,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> np.ndarray:
    """Train centroids with k-means over all valid vectors in ``embedding``.

    Training converges when nearly all cells are non-empty and updating each centroid to its cell's mean would
    reduce the total squared error by at most the fraction ``tolerance``. Empty cells are reseeded from vectors
    far from their centroid. Raises ``RuntimeError`` if training does not converge within ``max_passes``.
    Each pass rescans ``vectors``, so materialize them first.
    """
    vectors = vectors.select("embedding")
    num_vectors = vectors.count()
    if not num_vectors:
        return np.empty((0, 0))
    num_cells = choose_num_cells(num_vectors, max_cells)
    centroids = _spread_seeds(
        *_seed_candidates(vectors, num_vectors, num_cells), num_cells
    )
    for _ in range(max_passes):
        stats = cell_statistics(vectors, centroids).toArrow()
        nonempty_cells = stats["cell"].to_numpy()
        counts = stats["members"].to_numpy()
        # Centroids are stored as float32, so round during training to avoid losing precision on write.
        means = (to_matrix(stats["total"]) / counts[:, None]).astype(np.float32)
        error_reduction = counts @ np.square(means - centroids[nonempty_cells]).sum(
            axis=1
        )
        if len(nonempty_cells) < MIN_FILL_RATIO * len(centroids):
            retained = means[np.argsort(nonempty_cells)].astype(float)
            centroids = np.vstack(
                [
                    retained,
                    _sample_by_distance(vectors, retained, num_cells - len(retained)),
                ]
            )
        elif error_reduction <= tolerance * stats["squared_error"].to_numpy().sum():
            return centroids
        else:
            centroids[nonempty_cells] = means
    raise RuntimeError(f"the centroids have not settled after {max_passes} passes")

"""Persistent vector tables and indexes for passages and their embeddings."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.arrays import evaluate_once
from lakeworks.functions.vectors import (
    VECTOR_DIM,
    all_finite,
    has_dimension,
    is_valid_vector,
    is_zero,
)
from lakeworks.operators.clustering import (
    assign_cells,
    choose_num_cells,
    centroids_to_matrix,
    centroids_to_dataframe,
    train_centroids,
)
from lakeworks.operators.neighbors import (
    TOP_K,
    nearest_cells,
    search_cells,
    with_details,
)
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.stored_table import AppendedTable, StoredTable
from lakeworks.sources.workspace import materialize

# Maximum length of a stored passage, in characters.
MAX_TEXT_LENGTH = 65_535
PROBED_CELLS = 10
PASSAGE_SCHEMA = "pk bigint, text string, embedding array<float>"


class VectorTable:
    """A table of passages ``(pk, text, embedding, ...)`` under ``path``, with a quarantine table for rejected rows.

    ``identity`` lists the columns that uniquely identify a passage. Supply ``pk`` for all passages or for none;
    if omitted, a surrogate key is generated.
    """

    cluster_by: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        identity: Sequence[str] = ("pk",),
        width: int = VECTOR_DIM,
    ):
        self.spark = spark
        self.identity = list(identity)
        self.width = width
        self.passages = AppendedTable(
            spark, join_path(path, "passages"), self.cluster_by
        )
        self.refused = StoredTable(
            spark,
            join_path(path, "refused"),
            lambda df: df.dropDuplicates(self.identity),
        )

    def reset(self, schema: str = PASSAGE_SCHEMA) -> None:
        """Reset to an empty table and clear the quarantine."""
        self.passages.replace(
            self._arranged(self.spark.createDataFrame([], schema).limit(0))
        )
        if self.refused.exists():
            self.refused.replace(self.refused.read().limit(0))

    def read(self) -> DataFrame:
        """Read the stored passages."""
        return self.passages.read()

    def refusal(self) -> Column:
        """Return the rejection reason for the first check a passage fails, or null if it is valid."""
        return (
            F.when(F.col("text").isNull(), "no_text")
            .when(F.length("text") > MAX_TEXT_LENGTH, "text_too_long")
            .when(~has_dimension(F.col("embedding"), self.width), "bad_length")
            .when(~all_finite(F.col("embedding")), "bad_value")
        )

    def missing(self, passages: DataFrame) -> DataFrame:
        """Return the passages that are not stored yet."""
        return (
            passages.join(self.read(), self.identity, "left_anti")
            if self.passages.exists()
            else passages
        )

    def append(self, passages: DataFrame) -> None:
        """Append passages idempotently, skipping those that are already stored."""
        self.append_new(self.missing(passages))

    def append_new(self, passages: DataFrame, tag: str | None = None) -> None:
        """Append passages that are known to be new, without deduplicating against the table."""
        valid, valid_count = self._admit(passages)
        if valid_count or not self.passages.exists():
            self.passages.add(self._arranged(valid), tag)

    def replace_documents(self, documents: DataFrame, passages: DataFrame) -> None:
        """Delete the passages that match a row of ``documents`` and insert ``passages`` in a single write.

        If nothing matches, the stored passages are not rewritten.
        """
        if self.read().join(documents, documents.columns, "left_semi").isEmpty():
            self.append_new(passages)
            return
        valid, _ = self._admit(passages)
        unchanged = self.read().join(documents, documents.columns, "left_anti")
        self.passages.replace(unchanged.unionByName(self._arranged(valid)))

    def _admit(self, passages: DataFrame) -> tuple[DataFrame, int]:
        """Quarantine invalid passages and return the valid ones with their count."""
        if "pk" not in passages.columns:
            passages = passages.withColumn(
                "pk", self._next_key() + F.monotonically_increasing_id()
            )
        # Materialize the batch so the embedding model runs only once and generated keys are stable across retries.
        typed = passages.withColumn(
            "embedding", F.col("embedding").cast("array<float>")
        )
        checked = materialize(typed.withColumn("reason", self.refusal()))
        total_count, rejected_count = checked.agg(
            F.count("*"), F.count("reason")
        ).first()
        if rejected_count:
            self.refused.add(checked.dropna(subset="reason"))
        return (
            checked.filter(F.col("reason").isNull()).drop("reason"),
            total_count - rejected_count,
        )

    def _next_key(self) -> int:
        """Return the next surrogate key. Generated keys increase across writes, so only the latest write is scanned."""
        max_key = (
            self.passages.read_last_write().agg(F.max("pk")).first()[0]
            if self.passages.exists()
            else None
        )
        return 0 if max_key is None else max_key + 1

    def _arranged(self, passages: DataFrame) -> DataFrame:
        return passages


class VectorIndex(VectorTable):
    """An inverted file (IVF) index, clustered by ``cell`` (the nearest centroid) so searches scan only a few cells.

    Unless provided, centroids are trained on the first passages stored. Appends do not update them;
    ``retrain_if_outgrown`` retrains them as the table grows.
    """

    cluster_by = "cell"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        identity: Sequence[str] = ("pk",),
        width: int = VECTOR_DIM,
    ):
        super().__init__(spark, path, identity, width)
        self.centroid_table = StoredTable(spark, join_path(path, "centroids"))

    def centroids(self) -> np.ndarray:
        """Return the stored centroids in cell order, or an empty matrix if there are none yet."""
        if not self.centroid_table.exists():
            return np.empty((0, 0))
        return centroids_to_matrix(
            self.centroid_table.read().toArrow().sort_by("cell")["centroid"]
        )

    def reset(self, schema: str = PASSAGE_SCHEMA) -> None:
        """Reset to an empty table and clear the centroids."""
        super().reset(schema)
        self._store_centroids(np.empty((0, 0)))

    def set_centroids(self, centroids: np.ndarray) -> None:
        """Set the centroids for later appends and searches, reassigning stored passages to their new cells."""
        if self.passages.exists():
            self.build(self.read().drop("cell"), centroids)
        else:
            self._store_centroids(centroids)

    def build(self, vectors: DataFrame, centroids: np.ndarray | None = None) -> None:
        """Rebuild the index from valid ``vectors`` without validating their text. Rerun if interrupted."""
        centroids = train_centroids(vectors) if centroids is None else centroids
        centroids_df = centroids_to_dataframe(self.spark, centroids)
        self.passages.replace(assign_cells(vectors, centroids))
        self.centroid_table.replace(centroids_df)

    def retrain_if_outgrown(self) -> None:
        """Retrain the centroids when the target cell count doubles, i.e. each time the passage count quadruples."""
        if choose_num_cells(self.read().count()) >= 2 * max(len(self.centroids()), 1):
            self.build(self.read().drop("cell"))

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        probed_cells: int = PROBED_CELLS,
        columns: Sequence[str] = (),
        query_key: str = "question_id",
        match_zero: bool = True,
    ) -> DataFrame:
        """Return each query's ``k`` nearest passages in its ``probed_cells`` nearest cells, with their ``columns``.

        A query without a valid ``embedding`` has no hits. If ``match_zero`` is false, zero vectors are excluded from
        both queries and passages. The search reads only keys and vectors; ``columns`` are fetched for the top-k hits.
        """
        embedding = F.col("embedding")
        stored = self.read()
        is_searchable = F.lit(True) if match_zero else ~is_zero(embedding)
        embedded = queries.select(
            query_key, evaluate_once(embedding).alias("embedding")
        )
        valid = embedded.filter(is_valid_vector(embedding, self.width) & is_searchable)
        probes = materialize(
            valid.withColumn(
                "cells", nearest_cells(embedding, self.centroids(), probed_cells)
            )
        )
        hits = search_cells(
            probes,
            stored.select("pk", "cell", "embedding").filter(is_searchable),
            k,
            query_key,
        )
        if columns:
            hits = materialize(hits)
            hit_cells = [cell for (cell,) in hits.select("cell").distinct().collect()]
            hits = with_details(
                hits,
                stored.filter(F.col("cell").isin(hit_cells)).select("pk", *columns),
            )
        return hits.drop("cell")

    def _arranged(self, passages: DataFrame) -> DataFrame:
        centroids = self.centroids()
        if not len(centroids):
            centroids = train_centroids(passages)
            self._store_centroids(centroids)
        return assign_cells(passages, centroids)

    def _store_centroids(self, centroids: np.ndarray) -> None:
        self.centroid_table.replace(centroids_to_dataframe(self.spark, centroids))

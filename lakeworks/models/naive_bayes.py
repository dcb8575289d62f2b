"""Naive Bayes over hashed features (McCallum and Nigam, 1998).

Training is a single Spark aggregation. Feature hashing bounds the model size per class regardless of vocabulary size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BUCKETS = 1 << 18
# Every example is also counted in this sentinel bucket, so class counts are computed in the same pass.
EXAMPLE_BUCKET = -1


@dataclass(frozen=True)
class NaiveBayes:
    """A classifier with per-class log weights for the buckets seen in training. Unseen buckets have zero weight."""

    classes: Sequence[str]
    log_priors: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, feature_counts: DataFrame, classes: Sequence[str], smoothing: float = 1.0
    ) -> "NaiveBayes":
        """Fit the model by aggregating ``(bucket, label, count)`` rows.

        Each bucket's counts are smoothed towards the overall class proportions using ``smoothing``
        pseudo-observations. Unlike add-one smoothing, this does not favor rare classes on rare features.
        """
        table = (
            feature_counts.groupBy("bucket", "label")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        table = table.append_column(
            "class", pc.index_in(table["label"], pa.array(classes, pa.string()))
        ).drop_null()
        buckets, row_indices = np.unique(
            table["bucket"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((len(buckets), len(classes)))
        counts[row_indices, table["class"].to_numpy()] = table["count"].to_numpy()
        class_counts = counts[:1].sum(axis=0) + 1.0
        counts = counts[1:]
        class_proportions = (counts.sum(axis=0) + 1.0) / (counts.sum() + len(classes))
        weights = np.log1p(counts / (smoothing * class_proportions)).astype(np.float32)
        return cls(
            tuple(classes),
            np.log(class_counts / class_counts.sum()),
            buckets[1:],
            weights,
        )

    def evidence(self) -> np.ndarray:
        """Return the dense weight matrix. An example's log odds are the sum of its buckets' rows and ``log_priors``."""
        dense_weights = np.zeros((FEATURE_BUCKETS, len(self.classes)), np.float32)
        dense_weights[self.buckets] = self.weights
        return dense_weights

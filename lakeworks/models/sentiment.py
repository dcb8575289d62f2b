"""The default sentiment model. A sentiment model takes a text Column and returns ``struct<label, score>``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import text_prefix, split_words
from lakeworks.models.naive_bayes import EXAMPLE_BUCKET, FEATURE_BUCKETS, NaiveBayes

SENTIMENTS = ("POSITIVE", "NEGATIVE")
SENTIMENT_TYPE = "struct<label:string, score:double>"
# Only a document's prefix is classified, matching the input limit of typical pretrained classifiers.
PREFIX_LENGTH = 512


def document_prefix(text: Column) -> Column:
    """Truncate a document to the prefix used for sentiment classification."""
    return text_prefix(text, PREFIX_LENGTH)


def _word_buckets(text: Column) -> Column:
    return F.transform(
        split_words(text), lambda word: F.pmod(F.hash(word), F.lit(FEATURE_BUCKETS))
    )


@dataclass(frozen=True)
class SentimentModel:
    """A bag-of-words Naive Bayes classifier. As is typical of Naive Bayes, its probabilities are overconfident."""

    classifier: NaiveBayes

    @classmethod
    def fit(cls, documents: DataFrame, smoothing: float = 10.0) -> "SentimentModel":
        """Train on the prefixes of documents that have a valid ``sentiment`` label."""
        buckets = F.array_append(
            _word_buckets(document_prefix(F.col("text"))), EXAMPLE_BUCKET
        )
        feature_counts = documents.filter(F.col("sentiment").isin(*SENTIMENTS)).select(
            F.explode(buckets).alias("bucket"),
            F.col("sentiment").alias("label"),
            F.lit(1).alias("count"),
        )
        return cls(NaiveBayes.fit(feature_counts, SENTIMENTS, smoothing))

    def __call__(self, text: Column) -> Column:
        """Return the predicted label and its probability."""

        def classify(buckets: pa.Array) -> pa.Array:
            positive_weights, negative_weights = self.classifier.evidence()[
                buckets.flatten().to_numpy()
            ].T
            log_odds = np.bincount(
                pc.list_parent_indices(buckets),
                positive_weights - negative_weights,
                len(buckets),
            )
            log_odds = log_odds - np.diff(self.classifier.log_priors)
            labels = pa.array(
                np.where(log_odds >= 0, *self.classifier.classes), pa.string()
            )
            return pa.StructArray.from_arrays(
                [labels, 1 / (1 + np.exp(-np.abs(log_odds)))], ["label", "score"]
            )

        return F.arrow_udf(classify, SENTIMENT_TYPE)(_word_buckets(text))

"""A classifier that separates prose from low-quality text using surface features, for any space-delimited language."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.hashing import run_start_mask
from lakeworks.llm.words import NON_SPACE, TokenizedTexts, map_texts

BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
NUM_FEATURES = len(BYTE_CLASSES) + 7
# Each feature's effect is piecewise linear, with knots at these quantiles.
KNOT_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.98)
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 50


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per full text: byte class ratios, plus word and line length and repetition statistics."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_sizes = np.diff(words.text_starts)
    class_table = bytes(
        next((n for n, chars in enumerate(BYTE_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    )
    class_ids = np.frombuffer(words.data.translate(class_table), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    byte_ratios = [
        np.diff(
            positions[class_ids[positions] == class_id].searchsorted(words.text_starts)
        )
        / text_sizes
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    ]
    # Pack the text index into the high bits so a single sort orders the words within each text.
    is_first_occurrence = run_start_mask(
        np.sort(words.owners.view(np.uint64) << 40 | hashes >> 24)
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts,
        words.owners[is_first_occurrence],
        np.diff(np.flatnonzero(is_first_occurrence), append=len(hashes)),
    )
    return np.column_stack(
        [
            *byte_ratios,
            np.log1p(words.counts),
            np.log1p(words.share(words.lengths)),
            words.share(words.lengths <= 3),
            words.share(is_first_occurrence),
            words.share(~run_start_mask(hashes, words.owners)),
            (top_word_counts - 1) / np.maximum(words.counts, 1),
            [len(set(lines := text.split(b"\n"))) / len(lines) for text in texts],
        ]
    )


def _fit_logistic(design: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _build_design_matrix(
    features: np.ndarray, knots: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Build a linear spline basis with an intercept. Feature effects are constant beyond the outermost knots."""
    basis = [
        (features.clip(low, high) - low) / scale for low, high in zip(knots, knots[1:])
    ]
    return np.hstack([np.ones((len(features), 1)), *basis])


@dataclass(frozen=True)
class QualityModel:
    """An additive logistic model, with the base rate of good documents in its training set."""

    knots: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> "QualityModel":
        """Train on at most ``max_examples`` of the labels ``(doc_id, quality)``, sampled by a hash of the id.

        Null labels and blank texts are dropped, and multiple labels for the same id are averaged. With no training
        examples, the model always predicts a probability of 0.5.
        """
        mean_labels = (
            labels.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("target"))
        )
        sampling_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(mean_labels.count(), 1)))
        sampled_labels = (
            mean_labels.filter(sampling_key < max_examples)
            .orderBy(sampling_key, "doc_id")
            .limit(max_examples)
        )
        features_col = map_texts(
            lambda texts: list(extract_text_features(texts)), "array<double>", "text"
        )
        labeled_docs = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .filter(F.col("text").rlike(NON_SPACE))
        )
        examples = labeled_docs.withColumn("features", features_col).groupBy(
            "doc_id", "target"
        )
        table = examples.agg(F.min("features").alias("row")).toArrow().sort_by("doc_id")
        features = (
            table["row"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
        )
        targets = table["target"].to_numpy()
        features_or_zeros = features if len(features) else np.zeros((1, NUM_FEATURES))
        knots = np.quantile(features_or_zeros, (0, *KNOT_QUANTILES, 1), axis=0)
        scale = features_or_zeros.std(axis=0) + 1e-9
        weights = _fit_logistic(_build_design_matrix(features, knots, scale), targets)
        return cls(knots, scale, weights, float(targets.sum() + 1) / (len(targets) + 2))

    def log_odds(self, text: Column | str) -> Column:
        """Return the predicted log odds that a text is high quality."""

        def score_batch(texts: list[bytes]) -> np.ndarray:
            return (
                _build_design_matrix(
                    extract_text_features(texts), self.knots, self.scale
                )
                @ self.weights
            )

        return map_texts(score_batch, "double", text)

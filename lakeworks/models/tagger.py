"""A trainable span tagger for entities and for noun phrases with their roles.

Uses BIO tagging (Ramshaw and Marcus, 1995): each token begins a labelled span, continues one, or is outside any
span. Spark tokenizes the text and aggregates the training counts. Features are hashed with NumPy, once per
distinct token in a batch, which is about ten times faster than Spark's higher-order array functions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import WHITE_SPACE, find_all
from lakeworks.models.naive_bayes import EXAMPLE_BUCKET, FEATURE_BUCKETS, NaiveBayes

# Matches a token with its leading whitespace, so cumulative match lengths give character offsets.
SPACED_TOKEN = r"(?U)\G[\s&&[^\n]]*+(?:[\p{L}\p{M}\p{Nd}]++(?:[-'@.][\p{L}\p{M}\p{Nd}]++)*+|\n++|\S)"
SPANS_TYPE = "array<struct<start_pos:int, text:string, label:string>>"
OUTSIDE, CONTINUES, BEGINS = "O", "I", "B-"
DOCUMENTS_PER_BATCH = 1024

WORD, SHAPE, ENDING = range(3)
# Each template lists the (offset, attribute) pairs of one feature. Offsets are relative to the current token.
FEATURE_TEMPLATES = (
    [(0, WORD)],
    [(0, SHAPE), (0, ENDING)],
    [(-1, WORD), (0, SHAPE)],
    [(-1, ENDING), (-1, SHAPE), (0, SHAPE)],
    [(-1, SHAPE), (0, SHAPE), (1, SHAPE)],
    [(0, SHAPE), (1, SHAPE), (1, ENDING)],
    [(0, SHAPE), (1, WORD)],
    [(-2, WORD), (-1, SHAPE), (0, SHAPE)],
)


def _hash_token_attributes(token: str) -> list[int]:
    first_char = token[0]
    shape = (
        "a"
        if first_char.islower()
        else (
            "A" if first_char.isalpha() else "0" if first_char.isdigit() else first_char
        )
    )
    return [crc32(value.encode()) for value in (token.lower(), shape, token[-3:])]


class _TokenBatch:
    """The flattened tokens of a document batch, with each token's document index, offsets and feature buckets."""

    def __init__(self, documents: pa.Array):
        raw_tokens = documents.flatten()
        tokens = pc.utf8_ltrim(raw_tokens, WHITE_SPACE.replace("\n", ""))
        self.document = pc.list_parent_indices(documents).to_numpy()
        self.bounds = np.searchsorted(self.document, np.arange(len(documents) + 1))
        char_offsets = np.append(0, pc.utf8_length(raw_tokens).to_numpy().cumsum())
        self.ends = char_offsets[1:] - char_offsets[self.bounds[self.document]]
        self.starts = self.ends - pc.utf8_length(tokens).to_numpy()

        encoded = tokens.dictionary_encode()
        vocab_hashes = np.array(
            [_hash_token_attributes(token) for token in encoded.dictionary.to_pylist()],
            np.uint32,
        ).reshape(-1, 3)
        # Pad with two slots between documents so context windows never cross a document boundary.
        positions = np.arange(len(tokens)) + 2 * (self.document + 1)
        padded = np.zeros((3, len(tokens) + 2 * len(documents) + 2), np.uint32)
        padded[:, positions] = vocab_hashes[encoded.indices.to_numpy()].T
        self.features = []
        for template_id, template in enumerate(FEATURE_TEMPLATES):
            feature_hashes = np.full(len(tokens), template_id, np.uint32)
            for offset, attribute in template:
                feature_hashes = (
                    feature_hashes * np.uint32(1_000_003)
                    + padded[attribute, positions + offset]
                )
            self.features.append((feature_hashes % FEATURE_BUCKETS).astype(np.int64))

    def classes_under(
        self, spans: list[list[dict]], classes: Sequence[str]
    ) -> np.ndarray:
        """Encode each document's labelled spans as per-token BIO class IDs."""
        class_ids = np.full(len(self.starts), classes.index(OUTSIDE))
        for doc_start, doc_end, doc_spans in zip(self.bounds, self.bounds[1:], spans):
            for start, end, label in (span.values() for span in doc_spans):
                start_idx, end_idx = doc_start + np.searchsorted(
                    self.starts[doc_start:doc_end], (start, end)
                )
                class_ids[start_idx:end_idx] = classes.index(BEGINS + label)
                class_ids[start_idx + 1 : end_idx] = classes.index(CONTINUES)
        return class_ids

    def spans_under(
        self, class_ids: np.ndarray, classes: Sequence[str], texts: list[str]
    ) -> list[list[tuple]]:
        """Decode per-token BIO class IDs into each document's labelled spans."""
        is_continuation = (class_ids == classes.index(CONTINUES)) & (
            np.diff(self.document, prepend=-1) == 0
        )
        run_bounds = np.append(np.flatnonzero(~is_continuation), len(class_ids))
        is_span = class_ids[run_bounds[:-1]] > classes.index(CONTINUES)
        first_idx = run_bounds[:-1][is_span]
        last_idx = run_bounds[1:][is_span] - 1
        spans = [[] for _ in texts]
        columns = (
            self.document[first_idx],
            self.starts[first_idx],
            self.ends[last_idx],
            class_ids[first_idx],
        )
        for doc_idx, start, end, class_id in zip(
            *(column.tolist() for column in columns)
        ):
            spans[doc_idx].append(
                (
                    start,
                    texts[doc_idx][start:end],
                    classes[class_id].removeprefix(BEGINS),
                )
            )
        return spans


@dataclass(frozen=True)
class SpanTagger:
    """A model that extracts ordered, non-overlapping labelled spans from a text Column."""

    classifier: NaiveBayes

    @classmethod
    def fit(
        cls, documents: DataFrame, spans_col: str, label_field: str = "label"
    ) -> "SpanTagger":
        """Train on documents whose ``spans_col`` column lists ``start_pos``, ``text`` and a label for each span."""

        def to_offset_span(span: Column) -> Column:
            start = span["start_pos"].cast("long")
            label = span[label_field]
            end = start + F.length(span["text"])
            return F.when(
                end.isNotNull() & label.isNotNull(),
                F.struct(start, end, label.alias("label")),
            )

        training_df = documents.dropna(subset=["text", spans_col]).select(
            find_all(F.col("text"), SPACED_TOKEN).alias("tokens"),
            F.array_compact(F.transform(spans_col, to_offset_span)).alias("spans"),
        )
        labels = training_df.select(F.explode("spans.label")).distinct().collect()
        classes = [OUTSIDE, CONTINUES, *sorted(BEGINS + label for (label,) in labels)]

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sub_batches = (
                pa.Table.from_batches([batch]).to_batches(DOCUMENTS_PER_BATCH)
                for batch in batches
            )
            for batch in chain.from_iterable(sub_batches):
                tokens = _TokenBatch(batch["tokens"])
                class_ids = tokens.classes_under(batch["spans"].to_pylist(), classes)
                for buckets in (EXAMPLE_BUCKET, *tokens.features):
                    pair_keys, counts = np.unique(
                        buckets * len(classes) + class_ids, return_counts=True
                    )
                    bucket, class_id = np.divmod(pair_keys, len(classes))
                    yield pa.record_batch(
                        {
                            "bucket": bucket,
                            "label": pa.array(classes).take(class_id),
                            "count": counts,
                        }
                    )

        feature_counts = training_df.mapInArrow(
            count_features, "bucket long, label string, count long"
        )
        return cls(NaiveBayes.fit(feature_counts, classes))

    def __call__(self, text: Column) -> Column:
        """Return the predicted spans as an array of ``struct<start_pos, text, label>``."""

        def tag(documents: pa.Array, texts: pa.Array) -> pa.Array:
            weights, spans = self.classifier.evidence(), []
            for batch_start in range(0, len(documents), DOCUMENTS_PER_BATCH):
                rows = slice(batch_start, batch_start + DOCUMENTS_PER_BATCH)
                tokens = _TokenBatch(documents[rows])
                scores = (
                    sum(weights.take(buckets, axis=0) for buckets in tokens.features)
                    + self.classifier.log_priors
                )
                spans += tokens.spans_under(
                    scores.argmax(axis=1),
                    self.classifier.classes,
                    texts[rows].to_pylist(),
                )
            span_type = pa.struct(
                [
                    ("start_pos", pa.int32()),
                    ("text", pa.string()),
                    ("label", pa.string()),
                ]
            )
            return pa.array(spans, pa.list_(span_type))

        return F.arrow_udf(tag, SPANS_TYPE)(find_all(text, SPACED_TOKEN), text)

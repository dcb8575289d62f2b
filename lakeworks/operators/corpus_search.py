"""Corpus-wide similarity search that finds every sentence similar to each query.

Stop words are not removed, so most query-sentence pairs share a word and a join on words would approach a cross
join. Instead, the corpus is scanned against an inverted index of the queries and is never shuffled by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import split_sentences, split_words
from lakeworks.models.matrices import positions_in_runs
from lakeworks.operators.document_questions import (
    SIMILARITY_DECIMALS,
    SIMILARITY_THRESHOLD,
)
from lakeworks.operators.probing import probe

HIT_SCHEMA = (
    "question_id bigint, doc_id bigint, sentence_no int, similarity double, rank int"
)
# Number of cosine similarities a task holds in memory at a time.
BLOCK_CELLS = 1 << 18
# The most frequent query terms use dense matrix multiplication, as their posting lists would cover most queries.
COMMON_WORDS = 64
DOCUMENTS_PER_BATCH = 256
# When the product of two norms is below this limit, the exact integer dot product is recoverable from a float32 cosine.
FLOAT32_NORM_LIMIT = 1_000


def _count_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Count terms in tokenized texts. Return text indices (sorted), term indices, counts and the vocabulary."""
    encoded = texts.flatten().dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    pair_keys = (
        pc.list_parent_indices(texts).to_numpy() * vocab_size
        + encoded.indices.to_numpy()
    )
    unique_keys, counts = np.unique(pair_keys, return_counts=True)
    return (
        unique_keys // vocab_size,
        unique_keys % vocab_size,
        counts.astype(np.float64),
        encoded.dictionary,
    )


class _QueryIndex:
    """An inverted index from terms to the queries that contain them."""

    def __init__(self, queries: pa.Array):
        query_idx, term_idx, counts, self.vocabulary = _count_terms(queries)
        self.norms = np.sqrt(np.bincount(query_idx, counts**2, len(queries)))
        common_terms = np.argsort(-np.bincount(term_idx))[:COMMON_WORDS]
        self.common_row = np.full(len(self.vocabulary), -1)
        self.common_row[common_terms] = np.arange(len(common_terms))
        is_common = self.common_row[term_idx] >= 0
        weights = counts / self.norms[query_idx]
        self.common = np.zeros((len(common_terms), len(queries)))
        self.common[self.common_row[term_idx[is_common]], query_idx[is_common]] = (
            weights[is_common]
        )
        postings = np.flatnonzero(~is_common)[np.argsort(term_idx[~is_common])]
        self.posting_queries = query_idx[postings]
        self.posting_weights = weights[postings]
        self.posting_starts = np.searchsorted(
            term_idx[postings], np.arange(len(self.vocabulary) + 1)
        )

    def _cosines(
        self,
        common_weights: np.ndarray,
        num_texts: int,
        text_idx: np.ndarray,
        term_idx: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the flattened text-by-query cosine matrix for a block of texts, in the dtype of ``common_weights``."""
        is_common = self.common_row[term_idx] >= 0
        dense = np.zeros((num_texts, len(common_weights)), common_weights.dtype)
        dense[text_idx[is_common], self.common_row[term_idx[is_common]]] = weights[
            is_common
        ]
        cosines = (dense @ common_weights).ravel()
        entries = np.repeat(
            np.arange(len(term_idx)),
            self.posting_starts[term_idx + 1] - self.posting_starts[term_idx],
        )
        postings = self.posting_starts[term_idx[entries]] + positions_in_runs(entries)
        flat_idx = text_idx[entries] * len(self.norms) + self.posting_queries[postings]
        np.add.at(
            cosines,
            flat_idx,
            (weights[entries] * self.posting_weights[postings]).astype(
                common_weights.dtype
            ),
        )
        return cosines

    def similar(
        self, texts: pa.Array, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, query indices and rounded cosine similarities for the pairs above ``threshold``."""
        text_idx, term_idx, counts, vocabulary = _count_terms(texts)
        norms = np.sqrt(np.bincount(text_idx, counts**2, len(texts)))
        term_idx = (
            pc.index_in(vocabulary, self.vocabulary).fill_null(-1).to_numpy()[term_idx]
        )
        text_idx, weights, term_idx = (
            text_idx[term_idx >= 0],
            (counts / norms[text_idx])[term_idx >= 0],
            term_idx[term_idx >= 0],
        )
        use_float32 = norms.max(initial=0) * self.norms.max() < FLOAT32_NORM_LIMIT
        common_weights = self.common.astype(np.float32 if use_float32 else np.float64)
        block_size = max(BLOCK_CELLS // len(self.norms), 1)
        for start in range(0, len(texts), block_size):
            block = slice(*np.searchsorted(text_idx, [start, start + block_size]))
            approx_cosines = self._cosines(
                common_weights,
                min(block_size, len(texts) - start),
                text_idx[block] - start,
                term_idx[block],
                weights[block],
            )
            candidates = np.flatnonzero(approx_cosines > 0.999 * threshold)
            row_idx = candidates // len(self.norms) + start
            query_idx = candidates % len(self.norms)
            norm_products = norms[row_idx] * self.norms[query_idx]
            cosines = (
                np.rint(approx_cosines[candidates] * norm_products) / norm_products
            ).round(SIMILARITY_DECIMALS)
            is_hit = cosines > threshold
            yield row_idx[is_hit], query_idx[is_hit], cosines[is_hit]


@dataclass(frozen=True)
class _SentenceRanker:
    """A matcher that processes whole documents, so hits can be ranked per document without a shuffle."""

    threshold: float

    def __call__(
        self, queries: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        index = _QueryIndex(queries["words"].combine_chunks())
        for batch in batches:
            for documents in pa.Table.from_batches([batch]).to_batches(
                DOCUMENTS_PER_BATCH
            ):
                hits = list(
                    index.similar(documents["sentences"].flatten(), self.threshold)
                )
                if hits:
                    yield self._ranked(
                        queries, documents, *map(np.concatenate, zip(*hits))
                    )

    @staticmethod
    def _ranked(
        queries: pa.Table,
        documents: pa.RecordBatch,
        sentence_idx: np.ndarray,
        query_idx: np.ndarray,
        cosines: np.ndarray,
    ) -> pa.RecordBatch:
        doc_idx = pc.list_parent_indices(documents["sentences"]).to_numpy()
        group_keys = doc_idx[sentence_idx] * len(queries) + query_idx
        order = np.lexsort((sentence_idx, -cosines, group_keys))
        return pa.record_batch(
            {
                "question_id": queries["question_id"].to_numpy()[query_idx[order]],
                "doc_id": documents["doc_id"].take(doc_idx[sentence_idx[order]]),
                "sentence_no": positions_in_runs(doc_idx)[sentence_idx[order]].astype(
                    np.int32
                ),
                "similarity": cosines[order],
                "rank": (positions_in_runs(group_keys[order]) + 1).astype(np.int32),
            }
        )


def search_corpus(
    questions: DataFrame, documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find every sentence whose term-frequency cosine similarity to a question exceeds ``threshold``.

    Hits are ranked per question and document. Each task looks up its sentences' terms in an inverted index of
    the questions and emits rows only for hits.
    """
    if threshold < 0:
        raise ValueError("the threshold must not be negative")
    queries = questions.filter("question IS NOT NULL").select(
        F.col("question_id").cast("long"),
        split_words(F.col("question")).alias("words"),
        F.array(F.lit(0)).alias("cells"),
    )
    tokenized_documents = documents.filter("text IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.transform(
            split_sentences(F.col("text")), lambda sentence: split_words(sentence)
        ).alias("sentences"),
        F.lit(0).alias("cell"),
    )
    return probe(tokenized_documents, queries, _SentenceRanker(threshold), HIT_SCHEMA)

"""Test optimized operations against reference implementations on random inputs. All text is synthetic."""

import math
import random
import re
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
import regex
from pyspark.sql import functions as F

from lakeworks.functions.text import located_sentences
from lakeworks.models.patterns import (
    STOP_WORDS,
    candidate_phrases,
    located_candidate_phrases,
    pattern_entities,
)
from lakeworks.operators.corpus_search import search_corpus
from lakeworks.operators.metric_requests import answer_requests, validate_requests
from lakeworks.operators.metrics import Dataset
from tests import brute_force
from tests.support import assert_rows, at

REFERENCE_ENTITY_PATTERN = re.compile(
    r"(?P<EMAIL>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<IP>[0-9]{1,3}(?:\.[0-9]{1,3}){3})"
    r"|(?P<NUMBER>[0-9]+(?:\.[0-9]+)?)"
)


def random_texts(fragments, count=4000, max_fragments=25):
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def assert_matches_reference(spark, column_fn, texts, reference_fn):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    assert_rows(
        df.select("number", column_fn(F.col("text"))),
        [(n, reference_fn(text)) for n, text in enumerate(texts)],
    )


def test_pattern_entities(spark):
    texts = random_texts(
        ["a", "1", "1234", ".", ".", "1.", "@", "@b.c", "-", "_", "+", " ", "🙂", "\n"]
    )
    assert_matches_reference(
        spark,
        pattern_entities,
        texts,
        lambda text: [
            (m.start(), m[0], m.lastgroup)
            for m in REFERENCE_ENTITY_PATTERN.finditer(text)
        ],
    )


def test_sentences(spark):
    def get_expected_sentences(text):
        matches = (
            (match, brute_force.strip(match[0]))
            for match in re.finditer(r"[^.!?\n]+[.!?]*", text)
        )
        return [
            (match.start() + match[0].index(sentence), sentence)
            for match, sentence in matches
            if sentence
        ]

    fragments = [
        "a",
        "🙂",
        ".",
        "!",
        "?",
        "\n",
        "\r",
        " ",
        "\x1f",
        "\x85",
        "\N{LINE SEPARATOR}",
        "\N{ZERO WIDTH SPACE}",
    ]
    assert_matches_reference(
        spark, located_sentences, random_texts(fragments), get_expected_sentences
    )


def test_candidate_phrases(spark):
    def get_expected_phrases(text):
        spans = []
        for word in regex.finditer(r"[\p{L}\p{Nd}]+", text):
            if word[0].lower() not in STOP_WORDS:
                continues_phrase = spans and text[spans[-1][1] : word.start()] == " "
                spans.append(
                    (spans.pop()[0] if continues_phrase else word.start(), word.end())
                )
        return [(start, text[start:end]) for start, end in spans]

    texts = random_texts(
        [
            "a",
            "n",
            "THE",
            "İn",
            "iſ",
            "𝒜",
            "7",
            "²",
            "_",
            " ",
            " ",
            " ",
            ",",
            "🙂",
            "\n",
        ]
    )
    assert_matches_reference(
        spark, located_candidate_phrases, texts, get_expected_phrases
    )
    assert_matches_reference(
        spark,
        candidate_phrases,
        texts,
        lambda text: [phrase for _, phrase in get_expected_phrases(text)],
    )


@pytest.mark.parametrize("repeats", [1, 3000])
def test_corpus_search_with_common_rare_and_repeated_terms(spark, repeats):
    fragments = [
        *["the " * repeats, "a "] * 15,
        *(f"w{number} " for number in range(90)),
    ]
    questions = random_texts(fragments, 150, 6)
    documents = random_texts([*fragments, *["."] * 25], 40, 30)

    def vectorize(text):
        term_counts = Counter(brute_force.tokenize(text))
        return {
            term: count / math.hypot(*term_counts.values())
            for term, count in term_counts.items()
        }

    vectors_by_doc = [
        [vectorize(sentence) for sentence in brute_force.split_sentences(document)]
        for document in documents
    ]
    scored_sentences = sorted(
        (
            q,
            d,
            -round(
                sum(
                    weight * sentence_vector.get(term, 0)
                    for term, weight in query_vector.items()
                ),
                6,
            ),
            sentence_no,
        )
        for q, query_vector in enumerate(map(vectorize, questions))
        for d, sentence_vectors in enumerate(vectors_by_doc)
        for sentence_no, sentence_vector in enumerate(sentence_vectors)
    )
    expected = [
        (q, d, sentence_no, -neg_score, rank)
        for _, hits in groupby(scored_sentences, lambda hit: hit[:2])
        for rank, (q, d, neg_score, sentence_no) in enumerate(hits, 1)
        if -neg_score > 0.5
    ]
    results_df = search_corpus(
        spark.createDataFrame(
            list(enumerate(questions)), "question_id long, question string"
        ),
        spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string"),
    )
    assert len(expected) > 100
    assert_rows(results_df, expected)


def test_time_buckets_cover_arbitrary_ranges_exactly(spark):
    rng = random.Random(3)
    epoch = at(1).replace(year=1970, month=1)
    boundaries = [
        epoch
        + timedelta(
            seconds=rng.randint(-9, 9) * rng.choice([1, 59, 3600, 86_399, 10**7])
        )
        for _ in range(300)
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0)
    ]
    ranges = [
        sorted(pair) for pair in zip(boundaries, boundaries[1:]) if pair[0] != pair[1]
    ]
    requests_df = spark.createDataFrame(
        [
            (
                n,
                "ticks",
                ["count"],
                None,
                "/".join(f"{t:%Y-%m-%dT%H:%M:%SZ}" for t in endpoints),
            )
            for n, endpoints in enumerate(ranges)
        ],
        "request_no long, dataset_id string, metrics array<string>, "
        "dimensions array<struct<name:string, value:string>>, time_range string",
    )
    ticks_df = spark.createDataFrame(
        [(time, 1.0) for time in timestamps], "time timestamp, value double"
    )
    datasets = {"ticks": Dataset(ticks_df, "time", "value", dimensions=[])}
    counts_df = answer_requests(
        validate_requests(requests_df, datasets), datasets
    ).select("request_no", "value")
    assert_rows(
        counts_df,
        [
            (n, float(sum(start <= t < end for t in timestamps)))
            for n, (start, end) in enumerate(ranges)
        ],
    )

"""Tests for the quality, URL and license filters."""

import random
import re
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakeworks.llm.jobs import SITE_RULES
from lakeworks.llm.license_texts import LICENSE_TEMPLATES
from lakeworks.llm.licenses import scan_licenses
from lakeworks.llm.quality import score_quality
from lakeworks.llm.quality_model import QualityModel
from lakeworks.llm.url_filters import classify_urls, mine_url_rules
from lakeworks.sources.tables import read_table
from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows, scale_dir

URL_DOC_SCHEMA = "doc_id long, text string, host string, path string"


@dataclass
class StubLogOddsModel:
    """Stub model that casts the text to a double and uses it as the log odds."""

    base_rate: float = 0.5

    def log_odds(self, text_col):
        return F.col(text_col).try_cast("double")


def run_judge_quality(docs_df, model):
    return score_quality(docs_df, model, F.col("host"), F.col("path"))


def test_accuracy_on_held_out_labels(spark):
    docs_df, labels_df = (
        read_table(spark, scale_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1500
    )
    validation_df = labels_df.filter("doc_id % 2 = 1").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    scored_df = score_quality(docs_df, model, F.col("source"), F.col("lang")).join(
        validation_df, "doc_id"
    )
    recall_by_label = dict(
        scored_df.groupBy("good")
        .agg(F.avg((F.col("keep") == F.col("good")).cast("int")))
        .collect()
    )
    assert recall_by_label[True] > 0.99 and recall_by_label[False] > 0.9


def test_site_prior_shifts_borderline_scores_by_evidence_strength(spark):
    rows = []
    for i in range(12):
        rows += [(0, "4", f"good{i}", "/")] * 30 + [(0, "-4", f"bad{i}", "/")] * 30
        rows += [(0, "4", f"mixed{i}", "/news")] * 20 + [
            (0, "-4", f"mixed{i}", "/ads")
        ] * 20
    rows.append((0, "-4", "sparse", "/"))
    sites = [
        ("good0", "/"),
        ("mixed0", "/news"),
        (None, None),
        ("sparse", "/"),
        ("mixed0", "/ads"),
        ("bad0", "/"),
    ]
    rows += [(doc_id, "0", *site) for doc_id, site in enumerate(sites, 1)] + [
        (7, "9", "bad1", "/")
    ]
    quality = dict(
        run_judge_quality(
            create_documents_df(spark, rows, URL_DOC_SCHEMA), StubLogOddsModel()
        )
        .select("doc_id", "quality")
        .collect()
    )
    assert quality[1] > quality[2] > 0.9 and quality[3] == pytest.approx(0.5, abs=0.01)
    assert 0.5 > quality[4] > 0.1 > quality[5] > quality[6]
    assert quality[7] > 0.9


def test_sites_differing_only_by_noise_shrink_to_corpus_prior(spark):
    rows = [
        (i, "-4" if i % 5 == 0 else "4", f"host{i % 7}", f"/{i % 3}")
        for i in range(400)
    ]
    prior_range_df = run_judge_quality(
        create_documents_df(spark, rows, URL_DOC_SCHEMA), StubLogOddsModel()
    ).agg(F.max("path_prior") - F.min("path_prior"))
    assert prior_range_df.first()[0] < 0.001


@pytest.mark.parametrize(
    "labels", [[], [(7, 1), (7, 1), (9, None), (None, 0), (1, 0), (404, 0), (10, 1)]]
)
def test_rejects_only_blank_texts_without_negative_examples(
    spark, no_broadcasts, labels
):
    docs_df = create_documents_df(
        spark, [(*row, None, None) for row in build_edge_case_rows()], URL_DOC_SCHEMA
    )
    scored_df = run_judge_quality(
        docs_df,
        QualityModel.fit(
            docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
        ),
    )
    expected = [
        (doc_id, bool((text or "").strip()), "extra")
        for doc_id, text in build_edge_case_rows()
    ]
    assert_rows(scored_df.select("doc_id", "keep", "site"), expected)


@pytest.fixture(scope="module")
def mined(spark):
    # Synthetic sites where only the combination of "free" and "bets" is blocked.
    verdicts = {"free-bets": "block", "free-books": "allow", "bets-science": "allow"}
    rows = [
        (f"https://{name}.test/{page}", verdict)
        for name, verdict in verdicts.items()
        for page in range(20)
    ]
    rows += [("https://rare.test/1", "block")] * 50 + [
        (None, "block"),
        ("https://free-bets.test/1", None),
    ]
    return mine_url_rules(
        spark.createDataFrame(rows, "url string, verdict string")
    ).checkpoint()


def test_mining_keeps_minimal_rules_meeting_confidence_and_support(mined):
    expected = [
        (["host:bets", "host:free"], "block"),
        (["host:books"], "allow"),
        (["host:science"], "allow"),
    ]
    assert_rows(mined.drop("index_token"), [(*rule, 1.0, 20 / 61) for rule in expected])


def test_mining_avoids_combinatorial_explosion_on_long_repeated_urls(spark):
    rows = [
        (f"http://a.test/{generate_text(0, 300).replace(' ', '/')}/{page}", "block")
        for page in range(10)
    ]
    tokens = {
        "host:a",
        "host:test",
        *(f"path:{word}" for word in generate_text(0, 300).split()),
    }
    rules_df = mine_url_rules(spark.createDataFrame(rows, "url string, verdict string"))
    assert_rows(rules_df, [([token], "block", 1.0, 1.0, token) for token in tokens])


def brute_force_rules(rows):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in rows:
        parts = zip(("host", "path"), url.split("/", 3)[2:])
        tokens = sorted(
            {
                f"{tag}:{word}"
                for tag, part in parts
                for word in re.findall("[a-z]+", part)
            }
        )
        itemsets = [
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    rules = []
    for (tokens, verdict), count in rule_counts.items():
        confidence = count / itemset_counts[tokens]
        subset_confidences = (
            rule_counts[subset, verdict] / itemset_counts[subset]
            for subset in combinations(tokens, len(tokens) - 1)
            if subset
        )
        if (
            count >= max(0.005 * len(rows), 5)
            and confidence >= 0.9
            and all(confidence > other for other in subset_confidences)
        ):
            rarest_token = min(tokens, key=lambda token: itemset_counts[(token,)])
            rules.append(
                (list(tokens), verdict, confidence, count / len(rows), rarest_token)
            )
    return rules


def test_mining_counts_all_tokens_of_long_urls(spark):
    # Synthetic sites: a frequent host with templated paths, and "shop" in a few short blocked URLs and many long allowed ones.
    rows = [
        (f"http://hot.test/a/b/c/d/e/f/g/h/i/j/{page}", "block") for page in range(20)
    ]
    rows += [
        (f"http://hot.test/k/l/m/n/o/p/q/r/s/t/{page}", "block") for page in range(20)
    ]
    rows += [(f"http://shop.test/{page}", "block") for page in range(5)]
    rows += [
        (f"http://shop.test/aa/bb/cc/dd/ee/ff/gg/hh/ii/jj/{page}", "allow")
        for page in range(45)
    ]
    rules_df = mine_url_rules(spark.createDataFrame(rows, "url string, verdict string"))
    pages_df = spark.createDataFrame(
        [(1, "http://hot.test/new"), (2, "http://shop.test/new")],
        "page_id long, url string",
    )
    verdicts_df = classify_urls(pages_df, [], rules_df).select(
        "verdict", "mined_rule", "confidence"
    )
    assert_rows(verdicts_df, [("block", "host:hot", 1.0), ("allow", "host:shop", 0.9)])
    assert_rows(rules_df, brute_force_rules(rows))


def test_rule_length_is_not_capped(spark):
    # Synthetic URLs that are blocked only when all twelve words are present.
    words = "abcdefghijkl"
    rows = [(f"http://test/{'/'.join(words)}/{page}", "block") for page in range(5)]
    rows += [
        (f"http://test/{'/'.join(words.replace(word, ''))}", "allow") for word in words
    ]
    rules_df = mine_url_rules(spark.createDataFrame(rows, "url string, verdict string"))
    assert_rows(
        rules_df, [([f"path:{word}" for word in words], "block", 1.0, 5 / 17, "path:a")]
    )


def test_rules_from_noisy_labels_match_brute_force(spark, no_broadcasts):
    # Synthetic URLs that are blocked if they contain both "a" and "b", with some label noise.
    rng = random.Random(0)
    rows = [("http://10.0.0.1/", "allow")]
    for page in range(300):
        words = rng.sample("abcdefg", rng.randint(1, 4))
        is_blocked = ({"a", "b"} <= set(words)) != (rng.random() < 0.08)
        rows.append(
            (
                f"http://test/{'/'.join(words)}/{page}",
                "block" if is_blocked else "allow",
            )
        )
    assert_rows(
        mine_url_rules(spark.createDataFrame(rows, "url string, verdict string")),
        brute_force_rules(rows),
    )


def test_site_rules_take_precedence_over_mined_rules(spark, mined, no_broadcasts):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/x", "example.net", "", None, "allow"),
        ("http://É.planet/a://b.net/\nc", "É.planet", "/a://b.net/\nc", None, "allow"),
        (
            "https://bets.for.free.org/fr/",
            "bets.for.free.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        (
            "https://bets.for.free.org/" + "a/" * 20_000,
            "bets.for.free.org",
            "/" + "a/" * 20_000,
            None,
            "block",
        ),
        ("https://free.org/bets", "free.org", "/bets", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/de/")],
    ]
    pages_df = create_documents_df(
        spark,
        [(None, case[0], "old") for case in cases],
        "page_id long, url string, Verdict string",
    )
    assert_rows(
        classify_urls(pages_df, SITE_RULES, mined).select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )


def test_detects_license_mentions_and_edited_notices(spark):
    templates = dict(LICENSE_TEMPLATES)
    edited_notice = (
        templates["bsd"].upper().replace("PROVIDED THAT", "IF,\n * AND ONLY IF,")
    )
    texts = [
        "Cc-by CC_BY; the MIT\nlicense, not the apache licenses",
        f"(c) Somebody. {edited_notice}",
        templates["lgpl"],
    ]
    texts += [
        templates["bsd"][:90],
        f"{generate_text(0, 50_000)} GNU general public license",
        "apache",
        "license",
    ]
    scanned_rows = collect_rows(
        scan_licenses(create_documents_df(spark, list(enumerate(texts)))).orderBy(
            "doc_id"
        )
    )
    mentions = [
        [tuple(span.values()) for span in row["mentions"]] for row in scanned_rows
    ]
    notices = [
        [tuple(span.values()) for span in row["notices"]] for row in scanned_rows
    ]
    assert mentions[0] == [
        (0, 2, "cc-by", 1.0),
        (2, 4, "cc-by", 1.0),
        (5, 7, "mit", 1.0),
    ]
    assert mentions[1:] == [[], [], [], [(50_000, 50_004, "gpl", 1.0)], [], []]
    assert notices == [
        [],
        [(2, 43, "bsd", 37 / 39)],
        [(0, 43, "lgpl", 1.0)],
        [],
        [],
        [],
        [],
    ]


def test_license_scan_handles_edge_cases(spark):
    docs_df = create_documents_df(spark, build_edge_case_rows())
    scanned_df = scan_licenses(docs_df)
    assert scanned_df.columns == [*docs_df.columns, "n_words", "mentions", "notices"]
    expected = [
        (doc_id, bool((text or "").strip()), [], [])
        for doc_id, text in build_edge_case_rows()
    ]
    assert_rows(
        scanned_df.select("doc_id", F.col("n_words") > 0, "mentions", "notices"),
        expected,
    )

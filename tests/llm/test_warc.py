"""Tests for WARC archives and the merged capture index."""

import gzip
import random
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakeworks.llm.capture_index import build_capture_history, url_key
from lakeworks.llm.warc import read_archives, write_archives
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows, at, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def uri_to_path(uri):
    return Path(unquote(urlsplit(uri).path))


def test_round_trip_of_edge_case_pages(spark, tmp_path, no_broadcasts):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, "http://a/", FAKE_WARC_HEADER),
        (5, "http://b/ é\r\nX: y", FAKE_WARC_HEADER),
        (None, "http://c/", FAKE_WARC_HEADER),
    ]
    rows += [
        (2, None, None),
        (3, "", ""),
        (4, "http://d/", long_text),
        (4, "http://d/", long_text),
    ]
    pages_df = create_documents_df(spark, rows, PAGE_SCHEMA)
    manifest_df = write_archives(
        pages_df, str(tmp_path / "a b"), F.lit(at(2, 23, 30)), archive_bytes=600
    )
    captures_df = read_archives(manifest_df).checkpoint()
    payload_size = len(FAKE_WARC_HEADER.encode())
    assert_rows(
        captures_df.select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
        ),
        [
            (1, "http://a/", "revisit", 5, payload_size, None),
            (
                5,
                "http://b/%20%C3%A9%0D%0AX:%20y",
                "response",
                None,
                payload_size,
                FAKE_WARC_HEADER.encode(),
            ),
            (None, "http://c/", "revisit", 5, payload_size, None),
            (2, "about:blank", "revisit", 3, 0, None),
            (3, "about:blank", "response", None, 0, b""),
            *[
                (
                    4,
                    "http://d/",
                    "response",
                    None,
                    len(long_text.encode()),
                    long_text.encode(),
                )
            ]
            * 2,
        ],
    )
    headers_by_page = {}
    for capture in collect_rows(captures_df):
        assert capture["fetched_at"] == at(2, 23, 30)
        gzip_member = uri_to_path(capture["archive"]).read_bytes()[capture["offset"] :][
            : capture["length"]
        ]
        version, *header_lines = (
            gzip.decompress(gzip_member).split(b"\r\n\r\n")[0].decode().split("\r\n")
        )
        assert version == "WARC/1.1"
        headers_by_page[capture["page_id"]] = dict(
            line.split(": ") for line in header_lines
        )
    assert headers_by_page[1]["WARC-Refers-To"] == headers_by_page[5]["WARC-Record-ID"]
    assert (
        headers_by_page[2]["WARC-Payload-Digest"]
        == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, "http://a/", html)
        for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    manifest_df = write_archives(
        create_documents_df(spark, rows, PAGE_SCHEMA),
        str(tmp_path),
        F.lit(at(1)),
        min_revisit_bytes=3,
    )
    assert_rows(
        read_archives(manifest_df).select("page_id", "refers_to"),
        [(0, None), (1, None), (2, 3), (3, None)],
    )


def test_task_retry_does_not_duplicate_records(spark, tmp_path, settings):
    def fail_first_attempt_after_write(batches):
        for batch in batches:
            yield batch
        if TaskContext.get().attemptNumber() == 0 and any(tmp_path.iterdir()):
            raise OSError("made-up loss of an executor")

    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    pages_df = spark.range(0, 300, 1, 2).selectExpr(
        "id AS page_id", "'http://a/' AS url", "string(id) AS html"
    )
    manifest_df = write_archives(
        pages_df.mapInArrow(fail_first_attempt_after_write, PAGE_SCHEMA),
        str(tmp_path),
        F.lit(at(1)),
    )
    assert_rows(
        read_archives(manifest_df).select("page_id"),
        [(page_id,) for page_id in range(300)],
    )


def test_truncated_archive_fails_the_job(spark, tmp_path):
    manifest_df = write_archives(
        create_documents_df(spark, [(1, "http://a/", "text")], PAGE_SCHEMA),
        str(tmp_path),
        F.lit(at(1)),
    )
    archive_path = uri_to_path(manifest_df.first().archive)
    archive_path.write_bytes(archive_path.read_bytes()[:-10])
    with pytest.raises(Exception, match="cut off"):
        read_archives(manifest_df).collect()


def test_url_keys(spark):
    expected_keys = {
        "https://www.A.example.org:443/p?q#f": "org,example,a)/p?q",
        "http://me@example.org": "org,example)/",
        None: ")/",
    }
    keyed_df = spark.createDataFrame(
        [(url,) for url in expected_keys], "url string"
    ).withColumn("key", url_key(F.col("url")))
    assert_rows(keyed_df, list(expected_keys.items()))


def test_capture_history_is_globally_sorted_when_url_spans_range_partitions(spark):
    rng = random.Random(0)
    urls = (
        ["http://hot.test/"] * 20 + [f"http://é{n}.test/" for n in range(20)] + [None]
    )
    rows = [
        (rng.choice(urls), at(rng.randint(1, 9)), f"file{rng.randrange(7)}", offset)
        for offset in range(500)
    ]
    captures_df = create_documents_df(
        spark, rows, "url string, fetched_at timestamp, archive string, offset long"
    )
    history = collect_rows(
        build_capture_history(captures_df, range_rows=40).orderBy("capture_no")
    )
    sort_keys = [
        (row["url_key"], row["fetched_at"], row["archive"], row["offset"])
        for row in history
    ]
    assert sort_keys == sorted(sort_keys) and [
        row["capture_no"] for row in history
    ] == list(range(500))
    url_keys = [row["url_key"] for row in history]
    assert [row["visit_no"] for row in history] == [
        pos - url_keys.index(key) for pos, key in enumerate(url_keys)
    ]

"""Tests for the report jobs and the corpus pipeline on generated, hand-built and empty tables."""

import hashlib
from base64 import b32encode
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeworks.llm import jobs, jobs_sql
from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    scale_dir,
    run_duckdb_query,
    read_table_rows,
    write_tables,
)

REPORT_JOBS = [
    jobs.benchmark_leaks,
    jobs.document_quality,
    jobs.url_verdicts,
    jobs.shingle_components,
    jobs.license_report,
    jobs.repeated_byte_report,
    jobs.archive_pages,
    jobs.source_mix,
    jobs.repeated_passage_report,
]


@pytest.fixture(scope="module")
def tables():
    return scale_dir("sf0.01")


@pytest.mark.parametrize(
    "job", [*REPORT_JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, {name: [] for name in ("documents", "pages", "labels", "benchmark")}
    )
    assert collect_rows(job(spark, data_dir)) == []


@pytest.mark.parametrize(
    "job, sql, open_columns",
    [
        (jobs.shingle_components, jobs_sql.SHINGLE_COMPONENTS, []),
        (jobs.repeated_passage_report, jobs_sql.REPEATED_PASSAGES, []),
        (jobs.license_report, jobs_sql.LICENSE_MENTIONS, ["labels", "score"]),
        (
            jobs.url_verdicts,
            jobs_sql.MATCHING_SITE_RULES,
            ["verdict", "mined_rule", "confidence"],
        ),
    ],
    ids=["components", "passages", "licenses", "urls"],
)
def test_job_matches_reference_sql(spark, tables, job, sql, open_columns):
    assert_matches_sql(job(spark, tables).drop(*open_columns), tables, sql)


def test_components_include_direct_link_count_per_document(spark, tmp_path):
    # Synthetic texts: a chain whose ends are too dissimilar to link, two duplicates, a singleton and two blanks.
    words = generate_text(0, 110).split()
    texts = [" ".join(words[start : start + 100]) for start in (0, 4, 4, 8)] + [
        "twin",
        "twin",
        "alone",
        "",
        None,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, {"documents": rows})
    actual = sorted(
        collect_rows(jobs.shingle_components(spark, data_dir)),
        key=lambda row: row["doc_id"],
    )
    assert [row["component_size"] for row in actual] == [4, 4, 4, 4, 2, 2, 1, 1, 1]
    assert [row["n_links"] for row in actual] == [2, 3, 3, 2, 1, 1, 0, 0, 0]
    assert_rows(actual, run_duckdb_query(data_dir, jobs_sql.SHINGLE_COMPONENTS))


def test_contaminated_documents_match_verbatim_leaks(spark, tables):
    leaks_df = (
        jobs.benchmark_leaks(spark, tables).filter("contaminated").select("doc_id")
    )
    assert_rows(leaks_df, run_duckdb_query(tables, jobs_sql.VERBATIM_LEAKS))


def test_repeated_byte_report(spark):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(scale_dir("sf0.001"), "documents")
    }
    counts = Counter(
        text[pos : pos + 200]
        for text in texts.values()
        for pos in range(len(text) - 199)
    )
    expected = []
    for doc_id, text in texts.items():
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - 199):
            if counts[text[pos : pos + 200]] > 1:
                removed_mask[pos : pos + 200] = b"\1" * 200
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(removed_mask),
                (b"\0" + removed_mask).count(b"\0\1"),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(jobs.repeated_byte_report(spark, scale_dir("sf0.001")), expected)


def test_archiving_preserves_payload_digests(spark, tables):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_table_rows(tables, "pages")
    }
    expected = [
        (page_id, len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        for page_id, payload in payloads.items()
    ]
    assert_rows(
        jobs.archive_pages(spark, tables).select(
            "page_id", "payload_bytes", "payload_digest"
        ),
        expected,
    )


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, tables):
    by_source = jobs.source_mix(spark, tables).groupBy(
        "source", "source_size", "target"
    )
    source_stats = by_source.agg(
        F.sum("taken"), F.max("size"), F.max("copies")
    ).collect()
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(row.source_size for row in source_stats)
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2 and max_copies <= 2
        for *_, target, sampled_size, max_size, max_copies in source_stats
    )


def test_each_stage_removes_its_injected_defect(spark, tables, tmp_path):
    docs, labels, benchmark_items = (
        read_table_rows(tables, name) for name in ("documents", "labels", "benchmark")
    )
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    # Reverse the words of high-quality documents to get synthetic prose that occurs nowhere else.
    source_texts = dict.fromkeys(
        row["text"]
        for row in docs
        if row["doc_id"] in high_quality_ids and 2000 < row["n_chars"] < 4000
    )
    unique_texts = [" ".join(reversed(text.split(" "))) for text in source_texts]
    passage = unique_texts[0][:500]
    question = unique_texts[1][:150].rpartition(" ")[0]
    injected_texts = {
        2000: unique_texts[2],
        2001: unique_texts[3].replace(" ", "$$$ "),
        2002: unique_texts[2],
        2003: unique_texts[2] + " And more.",
        2004: f"{unique_texts[4]} {passage}",
        2005: f"{unique_texts[5]}\n{passage}",
        2006: f"{unique_texts[6]} {question}",
    }
    injected_rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_texts.items()
    ]
    inputs = {
        "documents": [tuple(row.values()) for row in docs] + injected_rows,
        "labels": [tuple(row.values()) for row in labels],
        "benchmark": [tuple(row.values()) for row in benchmark_items]
        + [(1000, question)],
    }
    mix_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, inputs), str(tmp_path / "out")
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    texts_by_stage = [
        {row.doc_id: row.text for row in stage_df.filter("doc_id >= 2000").collect()}
        for stage_df in stage_dfs
    ]
    assert [
        sorted(set(injected_texts) - set(stage_texts))
        for stage_texts in texts_by_stage[:4]
    ] == [
        [2001],
        [2001, 2002, 2003],
        [2001, 2002, 2003],
        [2001, 2002, 2003, 2006],
    ]
    assert texts_by_stage[4] == {
        2000: unique_texts[2],
        2004: unique_texts[4] + " ",
        2005: unique_texts[5] + "\n",
    }
    assert mix_df.filter("n_chars != length(text) OR epoch > 1").count() == 0


@pytest.mark.parametrize(
    "stage, kept",
    [
        (
            corpus_pipeline.keep_one_of_each_group,
            [1, 2, 3, 4, 6, 7, 7, None, None, -8, 9],
        ),
        (corpus_pipeline.cut_repeated_strings, [1, 2, 3, 4, 5, 6, 7, None, None, -8]),
        (
            corpus_pipeline.drop_contaminated,
            [doc_id for doc_id, _ in build_edge_case_rows()],
        ),
        (
            corpus_pipeline.keep_good_documents,
            [doc_id for doc_id, text in build_edge_case_rows() if (text or "").strip()],
        ),
        (
            corpus_pipeline.mix_to_target_weights,
            [doc_id for doc_id, _ in build_edge_case_rows()],
        ),
    ],
    ids=["near_duplicates", "repeats", "leaks", "quality", "mix"],
)
def test_stage_handles_edge_cases(spark, tmp_path, stage, kept):
    schema = "doc_id long, text string, lang string, source string, n_chars long, keep int, leaks int, epoch int"
    docs_df = create_documents_df(
        spark, [(*row, *[None] * 6) for row in build_edge_case_rows()], schema
    )
    result_df = stage(
        spark,
        docs_df,
        write_tables(tmp_path, {"labels": [(7, 1, None)], "benchmark": [(None, None)]}),
    )
    assert result_df.columns[:5] == corpus_pipeline.DOCUMENT_COLUMNS
    assert_rows(
        [(row["doc_id"],) for row in collect_rows(result_df) if not row.get("epoch")],
        [(doc_id,) for doc_id in kept],
    )

"""Tests for document analysis, covering default model quality and custom model overrides."""

import hashlib
import json
from base64 import b64encode

import pytest
import regex
from pyspark.sql import functions as F

from lakeworks.models.answers import ANSWER_TYPE
from lakeworks.models.batch import batch_model, elementwise_model, fault_tolerant_model
from lakeworks.models.paged_json import PAGE_IMAGES_TYPE, PAGE_TEXTS_TYPE
from lakeworks.models.sentiment import SENTIMENT_TYPE
from lakeworks.models.summaries import extractive_summary
from lakeworks.models.tagger import SpanTagger
from lakeworks.operators import document_questions, documents
from lakeworks.operators.document_folder import DocumentModels, process_folder
from lakeworks.plans import corpus, uploads, uploads_sql
from lakeworks.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
    scale_dir,
    read_table_rows,
    write_tables,
)


def test_every_file_is_loaded_or_has_an_error(spark, data_dir):
    loaded = uploads.load_files(spark, data_dir)
    assert_matches_sql(loaded.drop("error"), data_dir, uploads_sql.LOADED_FILES)
    assert all(row["loaded"] == (not row["error"]) for row in collect_rows(loaded))


def test_extractor_errors_are_isolated_per_file(spark):
    # The second file is synthetic test data that is deliberately corrupt.
    line_extractor = fault_tolerant_model(
        lambda: lambda contents: [
            content.decode().splitlines() for content in contents
        ],
        PAGE_TEXTS_TYPE,
    )
    files = spark.createDataFrame(
        [(1, b"ab\n\nc"), (2, b"\xff"), (3, None), (4, b"")],
        "file_id long, content binary",
    ).coalesce(1)
    loaded = documents.load_documents(files, line_extractor).select(
        "n_pages", "text", F.substring_index("error", ":", 1)
    )
    expected = [
        (3, "abc", None),
        (None, None, "UnicodeDecodeError"),
        (None, None, "the file has no content"),
        (0, "", None),
    ]
    assert_rows(loaded, expected)


def test_batch_model_raises_on_row_count_mismatch(spark):
    row_dropping_model = batch_model(lambda: lambda values: values[1:], "long")
    with pytest.raises(Exception, match="2 results for 3 rows"):
        spark.range(3, numPartitions=1).select(
            row_dropping_model(F.col("id"))
        ).collect()


def test_check_folder_validates_each_file(spark, tmp_path):
    # The corrupt file is synthetic test data.
    contents = {"good.pdf": b'{"pages": []}', "bad.pdf": b"\xff", "notes.txt": b"x"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (n, len(c), hashlib.sha256(c).hexdigest(), n == "good.pdf")
        for n, c in contents.items()
        if n != "notes.txt"
    ]
    assert_rows(documents.check_folder(spark, str(tmp_path)).drop("error"), expected)


def test_image_export_is_idempotent_and_reports_failures(spark, awkward_dir, tmp_path):
    uploads.harvest_images(spark, awkward_dir, tmp_path)
    images = collect_rows(uploads.harvest_images(spark, awkward_dir, tmp_path))
    saved = [
        (int(path.parent.name), hashlib.sha256(path.read_bytes()).hexdigest())
        for path in tmp_path.glob("images/*/*")
    ]
    assert sorted(saved) == sorted(
        (image["file_id"], image["sha256"]) for image in images
    )
    assert (tmp_path / "images" / "1" / "image_0.bin").read_bytes() == b"no zero"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "files")).drop("error"),
        awkward_dir,
        uploads_sql.IMAGE_COUNTS,
    )
    assert (
        spark.read.parquet(str(tmp_path / "texts"))
        .filter("status = 'failed' AND error IS NOT NULL")
        .count()
        == 1
    )


def test_custom_ocr_model_runs_once_per_distinct_image(spark, awkward_dir):
    images_processed = spark.sparkContext.accumulator(0)

    def fake_ocr(images):
        images_processed.add(len(images))
        return ["read"] * len(images)

    extractor = fault_tolerant_model(
        lambda: lambda contents: [[[("png", b"logo")]] * 2 for _ in contents],
        PAGE_IMAGES_TYPE,
    )
    texts = uploads.read_distinct_images(
        spark, awkward_dir, extractor, fault_tolerant_model(lambda: fake_ocr, "string")
    )
    assert_rows(texts.drop("sha256"), [(20, 10, "text", "read")])
    assert images_processed.value == 1


def test_replicating_skewed_file_does_not_change_results(spark, awkward_dir):
    questions = read_table(spark, awkward_dir, "questions")
    texts = uploads.load_files(spark, awkward_dir)
    answers = document_questions.answer_questions(questions, texts, per_task=1)
    assert_matches_sql(answers, awkward_dir, uploads_sql.BEST_ANSWERS)
    hits = document_questions.search_documents(questions, texts, per_task=1)
    assert_matches_sql(hits, awkward_dir, uploads_sql.SIMILAR_SENTENCES)


@pytest.fixture
def one_document(spark):
    questions = spark.createDataFrame(
        [(1, 1, "aab"), (2, 1, None), (3, 2, "b")],
        "question_id long, file_id long, question string",
    )
    return questions, spark.createDataFrame(
        [(1, "b. ab! aab? ab. 1")], "file_id long, text string"
    )


def test_answer_questions_accepts_custom_model(one_document):
    def find_exact_matches(questions, texts):
        return [
            (q, 1.0, text.index(q), text.index(q) + len(q))
            for q, text in zip(questions, texts)
        ]

    answers = document_questions.answer_questions(
        *one_document, batch_model(lambda: find_exact_matches, ANSWER_TYPE)
    )
    assert_rows(
        answers.select("status", "start_pos"),
        [("ok", 7), ("no_answer", None), ("no_document", None)],
    )


def test_search_accepts_custom_embeddings_and_breaks_ties_in_document_order(
    one_document,
):
    embed_letter_counts = elementwise_model(
        lambda: lambda texts: [[t.count("a"), t.count("b")] for t in texts],
        "array<float>",
    )
    hits = document_questions.search_documents(
        *one_document, threshold=0.447214, embed=embed_letter_counts
    )
    assert_rows(
        hits.select("rank", "sentence_no", "similarity"),
        [(1, 2, 1.0), (2, 1, 0.948683), (3, 3, 0.948683)],
    )


def test_summary_prefers_sentences_with_frequent_words(spark):
    text = F.lit(
        "Rain fell. Solar panels cut power bills. It was late. Solar power is cheap. The end."
    )
    summary = (
        spark.range(1)
        .select(extractive_summary(text, min_words=6, max_words=8))
        .first()[0]
    )
    assert summary == "Solar panels cut power bills. Solar power is"


def is_summary_of(summary, text):
    sentences = brute_force.split_sentences(text)
    word_count = len(summary.split())
    if word_count < 30:
        return summary == " ".join(sentences)
    unmatched_suffixes = {summary + " "}
    for sentence in sentences:
        if word_count == 130 and any(
            suffix and sentence.startswith(suffix) for suffix in unmatched_suffixes
        ):
            return True
        unmatched_suffixes |= {
            suffix.removeprefix(sentence + " ") for suffix in unmatched_suffixes
        }
    return word_count <= 130 and "" in unmatched_suffixes


def test_chunk_summaries_use_only_sentences_from_their_chunk(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(data_dir, "text_files")
        if brute_force.strip(row["text"] or "")
    }
    summaries = collect_rows(corpus.summarize_texts(spark, data_dir))
    assert sorted(row["doc_id"] for row in summaries) == sorted(texts)
    for row in summaries:
        chunks = regex.findall(r"(?s).{1,1024}", texts[row["doc_id"]])
        assert row["n_slices"] == len(chunks) and row["summary"] == " ".join(
            row["slice_summaries"]
        )
        assert all(
            is_summary_of(*pair)
            for pair in zip(row["slice_summaries"], chunks, strict=True)
        )


def test_analysis_is_written_for_each_file_with_text(spark, awkward_dir, tmp_path):
    analyses = {
        row["file_id"]: row
        for row in uploads.analyze_files(spark, awkward_dir, tmp_path).collect()
    }
    assert sorted(analyses) == [0, 3, 10]
    assert analyses[10]["entities"] == {
        "EMAIL": ["a@b.example"],
        "IP": ["10.0.0.1"],
        "NUMBER": ["3"],
    }
    assert analyses[0]["key_phrases"] == ["red fox jumps", "red fox", "red red hen"]
    assert (
        analyses[3]["entities"],
        analyses[3]["key_phrases"],
        analyses[3]["summary"],
    ) == ({}, [], "")
    written = [
        json.loads(line)
        for path in tmp_path.glob("analyses/*.json")
        for line in path.read_text().splitlines()
    ]
    assert [set(analysis["sentiment"]) for analysis in written] == [
        {"label", "score"}
    ] * 3
    skipped = spark.read.parquet(str(tmp_path / "skipped")).groupBy("reason").count()
    assert_rows(skipped, [("no_text", 2), ("unreadable", 6)])


def test_all_analysis_models_can_be_overridden(spark, awkward_dir):
    training_rows = [("The red fox. A hen.", [(4, "red fox", "ANIMAL")])] * 20
    training_df = spark.createDataFrame(
        training_rows,
        "text string, m array<struct<start_pos:int, text:string, label:string>>",
    )
    analyses = uploads.analyze_files(
        spark,
        awkward_dir,
        extractor=fault_tolerant_model(
            lambda: lambda contents: [["The red fox."]] * len(contents), PAGE_TEXTS_TYPE
        ),
        sentiment=batch_model(
            lambda: lambda texts: [("MIXED", 0.5)] * len(texts), SENTIMENT_TYPE
        ),
        entities=SpanTagger.fit(training_df, "m"),
        phrases=lambda text: F.split(text, " "),
        summarizer=elementwise_model(
            lambda: lambda chunks: [text.upper() for text in chunks], "string"
        ),
    )
    expected = (
        [("ANIMAL", ["red fox"])],
        ["The", "red", "fox."],
        "MIXED",
        0.5,
        "THE RED FOX.",
    )
    assert_rows(analyses.drop("file_id"), [expected] * 10)


def test_analysis_with_trained_taggers_extracts_entities_and_subject_phrases(
    spark, tmp_path
):
    rows = read_table_rows(scale_dir("sf0.01"), "text_files")
    held_out_doc = next(
        row for row in rows if row["split_name"] == "validation" and row["mentions"]
    )
    upload = (
        1,
        "unseen.pdf",
        json.dumps({"pages": [{"text": held_out_doc["text"]}]}).encode(),
    )
    data_dir = write_tables(
        tmp_path,
        {"text_files": [tuple(row.values()) for row in rows], "paged_files": [upload]},
    )
    analysis = uploads.analyze_files_with_taggers(spark, data_dir).first()
    assert all(
        mention["text"] in analysis["entities"][mention["label"]]
        for mention in held_out_doc["mentions"]
    )
    subjects = {
        phrase["text"]
        for phrase in held_out_doc["noun_phrases"]
        if phrase["role"] == "nsubj"
    }
    assert subjects <= set(analysis["key_phrases"])


def get_validation_labels(label_col):
    rows = read_table_rows(scale_dir("sf0.1"), "text_files")
    return {
        row["doc_id"]: row[label_col]
        for row in rows
        if row["split_name"] == "validation" and row[label_col] is not None
    }


def test_sentiment_is_accurate_on_held_out_documents(spark):
    ground_truth = get_validation_labels("sentiment")
    predictions = collect_rows(corpus.classify_sentiment(spark, scale_dir("sf0.1")))
    assert all(0.5 <= row["score"] <= 1 for row in predictions)
    is_correct = [
        row["label"] == ground_truth[row["doc_id"]]
        for row in predictions
        if row["doc_id"] in ground_truth
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.85 * len(is_correct)


def test_sentiment_uses_only_first_512_characters(spark, awkward_dir):
    texts = spark.createDataFrame(
        [("no ".ljust(512) + suffix,) for suffix in ("", "good vendor " * 50)],
        "text string",
    )
    first, second = documents.analyze(
        texts, corpus.train_sentiment(spark, awkward_dir)
    ).collect()
    assert first["sentiment"] == second["sentiment"]


def f1(tagged_df, ground_truth):
    predicted = {
        (row["doc_id"], *span.values())
        for row in collect_rows(tagged_df)
        if row["doc_id"] in ground_truth
        for span in row["found"]
    }
    expected = {
        (doc_id, *span) for doc_id, spans in ground_truth.items() for span in spans
    }
    return 2 * len(predicted & expected) / (len(predicted) + len(expected))


def test_entity_f1_on_held_out_documents(spark):
    ground_truth = {
        doc_id: [span.values() for span in spans]
        for doc_id, spans in get_validation_labels("mentions").items()
    }
    assert f1(corpus.tag_entities(spark, scale_dir("sf0.1")), ground_truth) >= 0.95


def test_key_phrase_f1_on_held_out_documents(spark):
    ground_truth = {
        doc_id: [
            (span["start_pos"], span["text"])
            for span in spans
            if span["role"] in ("nsubj", "dobj", "pobj")
        ]
        for doc_id, spans in get_validation_labels("noun_phrases").items()
    }
    assert f1(corpus.tag_key_phrases(spark, scale_dir("sf0.1")), ground_truth) >= 0.95


@pytest.mark.parametrize("job", [corpus.tag_entities, corpus.tag_key_phrases])
def test_tagged_spans_are_ordered_non_overlapping_substrings(spark, awkward_dir, job):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(awkward_dir, "text_files")
        if row["text"] is not None
    }
    spans_by_doc = {
        row["doc_id"]: row["found"] for row in collect_rows(job(spark, awkward_dir))
    }
    assert (
        sorted(spans_by_doc) == sorted(texts)
        and spans_by_doc[0] == spans_by_doc[2] != []
    )
    for doc_id, spans in spans_by_doc.items():
        prev_end = 0
        for span in spans:
            assert span["text"] and span["start_pos"] >= prev_end
            assert texts[doc_id].startswith(span["text"], span["start_pos"])
            prev_end = span["start_pos"] + len(span["text"])


def test_tagger_supports_100_labels(spark):
    rows = [
        (f"we saw Name{n} today", [(7, f"Name{n}", f"L{n}")]) for n in range(100)
    ] * 3
    training_df = spark.createDataFrame(
        rows,
        "text string, spans array<struct<start_pos:int, text:string, label:string>>",
    )
    tagger = SpanTagger.fit(training_df, "spans")
    assert (
        training_df.coalesce(1).filter(tagger(F.col("text")) != F.col("spans")).count()
        == 0
    )


def test_image_bytes_are_scanned_only_for_export_and_ocr(
    spark, awkward_dir, stored_plans
):
    listing_plan = get_physical_plan(uploads.harvest_images(spark, awkward_dir))
    assert [
        "contents:array<binary>" in plan for plan in (listing_plan, *stored_plans)
    ].count(True) == 2
    assert "contents" not in listing_plan


def test_few_questions_on_large_file_are_distributed_across_partitions(
    spark, many_slices
):
    texts = spark.createDataFrame(
        [(1, "One two three. " * 20_000)], "file_id long, text string"
    )
    questions = spark.range(8).selectExpr(
        "id AS question_id", "1L AS file_id", "'two' AS question"
    )
    answers = document_questions.answer_questions(questions, texts, per_task=10)
    assert (
        len(
            {
                row["task"]
                for row in collect_rows(
                    answers.withColumn("task", F.spark_partition_id())
                )
            }
        )
        > 1
    )


def test_process_folder_end_to_end(spark, tmp_path):
    logo = {"ext": "png", "data": b64encode(b"\x89\0ACME").decode()}
    pages = [
        {"text": "Cats sleep. Dogs bark. ", "images": [logo, {"data": "AQID"}]},
        {"text": "Mail a@b.example"},
    ]
    # The truncated file is synthetic test data.
    files = {
        "pets.pdf": json.dumps({"pages": pages}),
        "cut.pdf": '{"pages":[',
        "idle.pdf": '{"pages":[]}',
        "x": "x",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    question_rows = [
        (1, "pets.pdf", "dogs bark"),
        (2, "pets.pdf", "zebra"),
        (3, "cut.pdf", "dogs"),
        (4, "gone.pdf", "dogs"),
    ]
    questions = spark.createDataFrame(
        [*question_rows, (5, None, "all")],
        "question_id long, file_id string, question string",
    )
    models = DocumentModels({"sentiment": lambda _: F.lit("neutral")})

    overview = process_folder(str(tmp_path), questions, str(tmp_path / "out"), models)
    empty_answer = (None, None, None, None, [])
    counts = (1, 5, 2, 1)
    zero_counts = (0, 0, 0, 0)
    expected = [
        ("pets.pdf", 1, True, 2, "ok", "Dogs bark.", 1.0, 12, 22, [1], *counts),
        ("pets.pdf", 2, True, 2, "no_answer", *empty_answer, *counts),
        ("cut.pdf", 3, False, None, "no_document", *empty_answer, *zero_counts),
        ("gone.pdf", 4, False, None, "no_document", *empty_answer, *zero_counts),
        ("idle.pdf", None, True, 0, *[None] * 6, *zero_counts),
    ]
    assert_rows(overview, expected)
    assert (
        tmp_path / "out" / "images" / "pets.pdf" / "image_0.png"
    ).read_bytes() == b"\x89\0ACME"
    search_results = process_folder(
        str(tmp_path),
        questions,
        str(tmp_path / "again"),
        DocumentModels(),
        steps=["search"],
    )
    assert search_results.columns == [
        "file_id",
        "question_id",
        "loaded",
        "n_pages",
        "hits",
    ]

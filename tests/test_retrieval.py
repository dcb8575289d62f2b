"""Test chunking, vector tables, indexing and question answering against brute-force references."""

from functools import partial
from math import isqrt

import hypothesis
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeworks.models.batch import batch_model
from lakeworks.models.generation import ExtractiveGenerator
from lakeworks.operators import clustering
from lakeworks.operators.chunking import chunk_text
from lakeworks.operators.clustering import train_centroids
from lakeworks.operators.neighbors import find_k_nearest
from lakeworks.operators.retrieval import (
    answer_from_directory_index,
    index_directory,
    index_documents,
    reindex_documents,
)
from lakeworks.operators.vector_store import PASSAGE_SCHEMA, VectorIndex, VectorTable
from lakeworks.plans import retrieval, retrieval_sql
from lakeworks.sources.tables import read_table
from lakeworks.streaming.retrieval import start_indexing_stream
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    scale_dir,
    run_duckdb_query,
    read_table_rows,
)

CHUNK_KEY = ["file_name", "chunk_no"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("aa bb cc dd ee ff", ["aa bb cc", "cc dd ee", "ee ff"]),
        ("aaa bbb\n\nccc ddd", ["aaa bbb", "ccc ddd"]),
        ("abcdefghijkl", ["abcdefghij", "ghijkl"]),
        ("", []),
        (" \n\n ", []),
    ],
)
def test_chunk_text_returns_expected_chunks(text, expected):
    assert [chunk for _, chunk in chunk_text(text, 10, 4)] == expected


@hypothesis.settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["a", "bcd", "🙂" * 9, " ", "\n", "\n\n", "\t"]), max_size=60
    ),
    st.integers(2, 20),
    st.data(),
)
def test_chunk_text_matches_buffer_based_reference(fragments, chunk_size, data):
    text = "".join(fragments)
    overlap = data.draw(st.integers(0, chunk_size - 1))
    assert chunk_text(text, chunk_size, overlap) == brute_force.chunks(
        text, chunk_size, overlap
    )


def expected_chunks(rows):
    return [
        (row, chunk_no, *chunk)
        for row in rows
        for chunk_no, chunk in enumerate(brute_force.chunks(row["text"]))
    ]


def test_chunking_covers_entire_corpus(spark, data_dir):
    expected = [
        (row["doc_id"], *chunk)
        for row, *chunk in expected_chunks(read_table_rows(data_dir, "text_files"))
    ]
    assert_rows(retrieval.chunk_texts(spark, data_dir), expected)


def small_matrices():
    values = st.sampled_from([0.0, 1.0, -1.0, 0.1, 1e6, 1e6 + 0.125, 1e30])
    return arrays(float, st.tuples(st.integers(1, 12), st.just(3)), elements=values)


@hypothesis.settings(max_examples=300, deadline=None, database=None)
@given(small_matrices(), small_matrices(), st.integers(1, 4))
def test_find_k_nearest_matches_brute_force(points, targets, k):
    point_indices, target_indices, _ = find_k_nearest(points, targets, k)
    for i, vector in enumerate(points):
        expected = np.argsort(
            brute_force.squared_distances(vector, targets), kind="stable"
        )[:k]
        assert target_indices[point_indices == i].tolist() == expected.tolist()


def test_retrieval_from_raw_text_matches_brute_force(spark, data_dir):
    chunks = [
        (row["doc_id"], chunk_no, text, brute_force.embed_text(text))
        for row, chunk_no, _, text in expected_chunks(
            read_table_rows(data_dir, "text_files")
        )
    ]
    expected = []
    for question in read_table_rows(data_dir, "questions"):
        query_vector = brute_force.embed_text(question["question"] or "")
        if question["file_id"] is None and query_vector.any():
            hits = sorted(
                (round(float(np.square(query_vector - v).sum()), 6), *chunk)
                for *chunk, v in chunks
                if v.any()
            )
            expected += [
                (question["question_id"], rank, *chunk, d)
                for rank, (d, *chunk) in enumerate(hits[:3], 1)
            ]
    assert_rows(retrieval.retrieve_from_text(spark, data_dir), expected)


def test_reindexing_matches_full_rebuild_from_latest_versions(spark, data_dir):
    latest_by_file = {}
    for row in sorted(
        read_table_rows(data_dir, "text_files"),
        key=lambda row: (row["modified_at"], row["doc_id"]),
    ):
        if row["file_name"].endswith(".txt"):
            latest_by_file[row["file_name"]] = row | {
                "replaced": row["file_name"] in latest_by_file
            }
    expected = [
        (
            row["file_name"],
            chunk_no,
            row["doc_id"],
            text,
            brute_force.embed_text(text).tolist(),
            row["replaced"],
        )
        for row, chunk_no, _, text in expected_chunks(latest_by_file.values())
    ]
    assert_rows(
        retrieval.reindex_edited_files(spark, data_dir), expected, tolerance=1e-6
    )


def make_constant_model(value, width=384):
    return batch_model(
        lambda: lambda texts: [[value] * width for _ in texts], "array<float>"
    )


def test_reindexing_embeds_only_edited_files_and_preserves_table_on_failure(
    spark, tmp_path
):
    table = VectorTable(spark, str(tmp_path), CHUNK_KEY)
    documents_df = spark.createDataFrame(
        [("a", "x " * 400), ("b", "kept"), ("c", "emptied")],
        "file_name string, text string",
    )
    edited_df = spark.createDataFrame(
        [("a", "short"), ("c", None)], documents_df.schema
    )
    index_documents(documents_df, table, make_constant_model(1.0))
    with pytest.raises(PySparkException):
        reindex_documents(edited_df, table, embed=make_constant_model("not a number"))
    assert table.read().count() == 4
    reindex_documents(edited_df, table, embed=make_constant_model(2.0))
    assert_rows(
        table.read().select("text", F.col("embedding")[0]),
        [("short", 2.0), ("kept", 1.0)],
    )


def test_directory_indexing_is_incremental(spark, tmp_path):
    directory = tmp_path / "texts"
    run_indexing = partial(
        index_directory, spark, str(directory), str(tmp_path / "index")
    )
    directory.mkdir()
    for number in range(5):
        (directory / f"{number}.txt").write_text(f"document {number}")
    index = run_indexing()
    centroids = index.centroids()
    (directory / "new.txt").write_text("one more")
    run_indexing(make_constant_model(9.0))
    run_indexing(make_constant_model(7.0))
    stored_rows = collect_rows(index.read())
    assert len({row["pk"] for row in stored_rows}) == len(stored_rows) == 6
    assert [row["file_name"] for row in stored_rows if row["embedding"][0] > 1] == [
        "new.txt"
    ]
    assert len(centroids) == 2 and (index.centroids() == centroids).all()
    assert all(
        row["cell"]
        == brute_force.squared_distances(row["embedding"], centroids).argmin()
        for row in stored_rows
    )

    run_indexing(make_constant_model(1.0, width=3), reset=True)
    assert index.read().count() == 0
    assert_rows(index.refused.read().select("reason"), [("bad_length",)] * 6)


def test_load_passages_overwrites_existing_table(spark, awkward_dir, tmp_path):
    retrieval.load_passages(spark, scale_dir("sf0.01"), tmp_path, appends=1)
    assert_matches_sql(
        retrieval.load_passages(spark, awkward_dir, tmp_path),
        awkward_dir,
        retrieval_sql.LOADED_PASSAGES,
    )


def test_centroid_training_converges(spark):
    data_dir = scale_dir("sf0.01")
    points = np.array(
        [
            r["embedding"]
            for r in read_table_rows(data_dir, "passage_vectors")
            if brute_force.is_valid(r["embedding"])
        ]
    )
    cells = collect_rows(retrieval.train_index(spark, data_dir).orderBy("cell"))
    assert [cell["cell"] for cell in cells] == list(range(isqrt(len(points))))
    distances = np.array(
        [brute_force.squared_distances(cell["centroid"], points) for cell in cells]
    )
    cell_masks = [distances.argmin(axis=0) == cell_id for cell_id in range(len(cells))]
    assert [cell["n_passages"] for cell in cells] == [mask.sum() for mask in cell_masks]
    assert [cell["squared_error"] for cell in cells] == pytest.approx(
        [distances.min(axis=0)[mask].sum() for mask in cell_masks]
    )
    assert sum(mask.any() for mask in cell_masks) >= 0.8 * len(cells)
    recentered_inertia = sum(
        np.square(points[mask] - points[mask].mean(axis=0)).sum()
        for mask in cell_masks
        if mask.any()
    )
    assert recentered_inertia >= 0.98 * distances.min(axis=0).sum()


def test_set_centroids_reassigns_stored_passages(spark, tmp_path):
    index = VectorIndex(spark, str(tmp_path), width=1)
    index.append(
        spark.createDataFrame([(1, "a", [0.0]), (2, "b", [9.0])], PASSAGE_SCHEMA)
    )
    index.set_centroids(np.array([[8.0], [1.0]]))
    assert_rows(index.read().select("pk", "cell"), [(1, 1), (2, 0)])
    with pytest.raises(ValueError, match="at most"):
        index.set_centroids(np.zeros((1025, 1)))


def test_centroid_count_is_capped_by_distinct_vector_count(spark):
    duplicates_df = spark.range(50_000).select(
        F.array(F.least("id", F.lit(4)).cast("float")).alias("embedding")
    )
    assert sorted(train_centroids(duplicates_df).ravel()) == [0, 1, 2, 3, 4]


def test_outlier_clusters_get_their_own_centroids(spark):
    value = F.when(F.col("id") < 3, (F.col("id") + 1) * 1e4).otherwise(
        F.col("id") / 50_000
    )
    points_df = spark.range(50_000).select(
        F.array(value.cast("float")).alias("embedding")
    )
    assert sorted(train_centroids(points_df, max_cells=32).ravel())[-3:] == [
        1e4,
        2e4,
        3e4,
    ]


def test_replace_documents_appends_new_documents(spark, tmp_path):
    table = VectorTable(spark, str(tmp_path), width=1)
    schema = f"{PASSAGE_SCHEMA}, name string"

    def upsert(*rows):
        passages_df = spark.createDataFrame(list(rows), schema)
        table.replace_documents(passages_df.select("name"), passages_df)

    table.reset(schema)
    initial_location = table.passages.location()
    upsert((1, "old", [0.0], "a"), (2, "other", [1.0], "b"))
    upsert()
    assert table.passages.location() == initial_location
    upsert((3, "new", [2.0], "a"))
    assert_rows(table.read().select("pk", "text"), [(2, "other"), (3, "new")])


def test_index_search_has_high_recall_and_is_exact_when_probing_all_cells(
    spark, tmp_path, settings, capsys
):
    data_dir = scale_dir("sf0.01")
    exact_neighbors = run_duckdb_query(data_dir, retrieval_sql.EXACT_NEIGHBORS)
    results_df = retrieval.search_index(spark, data_dir, tmp_path)
    retrieved_pairs = {
        (hit["question_id"], hit["pk"]) for hit in collect_rows(results_df)
    }
    assert sum(
        (hit["question_id"], hit["pk"]) in retrieved_pairs for hit in exact_neighbors
    ) >= 0.85 * len(exact_neighbors)
    results_df.explain("formatted")
    assert "PartitionFilters: [cell#" in capsys.readouterr().out

    index = VectorIndex(spark, str(tmp_path))
    questions_df = read_table(spark, data_dir, "questions")
    assert_rows(index.search(questions_df, probed_cells=1024), exact_neighbors)
    settings("spark.lakeworks.broadcastBytes", "20000")
    assert_rows(index.search(questions_df), collect_rows(results_df))


def test_generation_error_is_isolated_to_failing_question(spark, awkward_dir, tmp_path):
    def load_generator():
        return lambda prompts, max_tokens: [
            str(max_tokens // ("vendor" in prompt)) for prompt in prompts
        ]

    answers_df = retrieval.retrieve_and_answer(
        spark, awkward_dir, tmp_path, load_generator
    )
    prompts_df = answers_df.select(
        "question_id", F.size("pks").alias("n_hits"), "context", "prompt"
    )
    assert_matches_sql(prompts_df, awkward_dir, retrieval_sql.PROMPTS)
    stored_df = spark.read.parquet(str(tmp_path / "answers")).select(
        "response", F.substring_index("error", ":", 1)
    )
    assert_rows(stored_df, [("1024", None)] * 5 + [(None, "ZeroDivisionError")])


def test_raw_documents_are_indexed_and_quoted_in_answers(spark, awkward_dir):
    answers = collect_rows(retrieval.index_and_answer(spark, awkward_dir))
    assert not any(row["error"] for row in answers)
    assert {row["response"] for row in answers if "vendor" in row["question"]} == {
        "Was the good vendor paid?"
    }


def test_context_recall_from_raw_documents_is_at_least_90_percent(spark, tmp_path):
    answers = collect_rows(
        retrieval.index_and_answer(spark, scale_dir("sf0.1"), tmp_path)
    )
    chunks = collect_rows(VectorIndex(spark, str(tmp_path)).read().orderBy("pk"))
    vectors = np.array([chunk["embedding"] for chunk in chunks])
    hit_flags = []
    for answer in answers:
        distances = brute_force.squared_distances(
            brute_force.embed_text(answer["question"]), vectors
        )
        hit_flags += [
            chunks[i]["text"] in answer["context"]
            for i in np.argsort(distances, kind="stable")[:3]
        ]
    assert np.mean(hit_flags) >= 0.9


def test_build_prompts_accepts_custom_template(spark, awkward_dir):
    for row in collect_rows(
        retrieval.build_prompts(spark, awkward_dir, "{{{context}}} 5%")
    ):
        assert row["prompt"] == "{" + row["context"] + "} 5%"


def test_long_answer_is_truncated_by_tokens_not_bytes():
    sentence = "information " * 170 + "ends."
    load_generator = ExtractiveGenerator()
    prompts = [f"Context: {sentence}\n\nQuestion: information"]
    assert load_generator()(prompts, 1024) == [sentence] and len(sentence) > 2000
    assert load_generator()(prompts, 2) == ["information information"]


def test_training_reseeds_empty_cells_and_raises_if_not_converged(spark, monkeypatch):
    points_df = spark.range(0, 100, 1, 2).select(
        F.array(F.col("id").cast("float")).alias("embedding")
    )
    monkeypatch.setattr(
        clustering,
        "_spread_seeds",
        lambda candidates, weights, cells: 1e3 + np.arange(cells)[:, None],
    )
    assert (
        clustering.cell_statistics(
            points_df, train_centroids(points_df, max_cells=4)
        ).count()
        == 4
    )
    with pytest.raises(RuntimeError, match="not settled"):
        train_centroids(points_df, max_passes=1)


@pytest.mark.parametrize("streamed", [False, True])
def test_small_first_batch_does_not_skew_index_cells(spark, tmp_path, streamed):
    texts_df = read_table(spark, scale_dir("sf0.01"), "text_files").select(
        "doc_id", "text"
    )
    index = VectorIndex(spark, str(tmp_path / "index"), identity=["doc_id", "chunk_no"])
    for batch_df in (
        spark.createDataFrame([(-1, "One short note.")], texts_df.schema),
        texts_df,
    ):
        if streamed:
            batch_df.write.mode("append").parquet(str(tmp_path / "landing"))
            stream_df = spark.readStream.schema(texts_df.schema).parquet(
                str(tmp_path / "landing")
            )
            start_indexing_stream(
                stream_df, index, str(tmp_path / "progress")
            ).awaitTermination()
        else:
            index_documents(batch_df, index)
    cell_sizes = [
        row["count"] for row in index.read().groupBy("cell").count().collect()
    ]
    assert len(cell_sizes) >= 25 and max(cell_sizes) < sum(cell_sizes) / 3


@pytest.mark.parametrize(
    "job",
    [
        retrieval.build_prompts,
        retrieval.retrieve_and_answer,
        retrieval.retrieve_from_text,
    ],
)
def test_passage_text_is_pruned_before_vector_search(
    spark, awkward_dir, stored_plans, job
):
    job(spark, awkward_dir)
    search_nodes = [
        line
        for plan in stored_plans
        for line in plan.splitlines()
        if "MapInArrow <lambda>" in line
    ]
    assert search_nodes and not any("text#" in line for line in search_nodes)


def test_answers_questions_from_stored_index_without_modifying_it(spark, tmp_path):
    texts = {
        "cats.txt": "Cats sleep all day.",
        "dogs.txt": "Dogs bark.",
        "marks.txt": "?!",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    questions_df = spark.createDataFrame(
        [(1, "dogs BARK"), (2, "..."), (3, None)], "question_id long, question string"
    )
    index_dir = tmp_path / "index"
    with pytest.raises(FileNotFoundError):
        answer_from_directory_index(questions_df, str(index_dir), ExtractiveGenerator())
    assert not index_dir.exists()

    index_directory(spark, str(tmp_path), str(index_dir))
    paths_before = set(index_dir.rglob("*"))
    answers_df = answer_from_directory_index(
        questions_df, str(index_dir), ExtractiveGenerator()
    )
    assert_rows(
        answers_df.select(
            "question_id",
            "file_names",
            "chunk_nos",
            F.get("distances", 0),
            "context",
            "response",
        ),
        [
            (
                1,
                ["dogs.txt", "cats.txt"],
                [0, 0],
                0.0,
                "Dogs bark. Cats sleep all day.",
                "Dogs bark.",
            ),
            (2, [], [], None, "", ""),
        ],
    )
    assert set(index_dir.rglob("*")) == paths_before

"""Tasks process a full Arrow batch correctly with bounded memory. All texts, pages and vectors are synthetic."""

import json
import random
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeworks.functions.pieces import (
    MAX_BATCH_BYTES,
    MAX_BATCH_ROWS,
    split_batches,
    batched_udf,
)
from lakeworks.models.batch import batch_model
from lakeworks.models.embedding import hashed_embedding
from lakeworks.models.matrices import to_lists
from lakeworks.operators.chunking import chunk_documents
from lakeworks.operators.clustering import cell_statistics
from lakeworks.operators.crm_fetch import fetch_records
from lakeworks.operators.crm_ingest import explode_pages
from lakeworks.operators.neighbors import nearest_cells, search_exact
from lakeworks.operators.training_data import validation_loss
from lakeworks.sources.cloud_services import SERVICES
from lakeworks.sources.paged_api import PAGE_SCHEMA
from tests import brute_force
from tests.support import assert_rows

MB = 1 << 20
FULL_BATCH_ROWS = 10_000


@pytest.fixture
def run_last_task(spark, monkeypatch):
    """Provide a runner that applies the last planned Arrow function to a batch and returns its rows and peak memory."""
    task_functions = []
    dataframe_cls = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = dataframe_cls.mapInArrow

    def capture_arrow_udf(function, result_type):
        udf = arrow_udf(function, result_type)
        task_functions.append(
            partial(map, function)
            if udf.evalType == F.ArrowUDFType.SCALAR
            else function
        )
        return udf

    def capture_map_in_arrow(df, function, schema):
        task_functions.append(function)
        return map_in_arrow(df, function, schema)

    def run(batch):
        tracemalloc.start()
        try:
            # Spark streams results out as they are produced. Mimic that by copying them to untraced Arrow memory.
            results = [
                result.take(np.arange(len(result)))
                for result in task_functions[-1](iter([batch]))
            ]
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        return [row for result in results for row in result.to_pylist()], peak_bytes

    monkeypatch.setattr(F, "arrow_udf", capture_arrow_udf)
    monkeypatch.setattr(dataframe_cls, "mapInArrow", capture_map_in_arrow)
    return run


@pytest.fixture
def vectors():
    return (
        np.random.default_rng(0)
        .integers(-8, 8, (FULL_BATCH_ROWS, 384))
        .astype(np.float32)
    )


@pytest.mark.parametrize(
    "wrap", [lambda text: text, lambda text: [text], lambda text: {"texts": [text]}]
)
def test_split_batches_respects_size_limits_and_preserves_rows_in_order(wrap):
    rows = [
        *[None] * 5000,
        wrap("x" * 3 * MAX_BATCH_BYTES),
        *(wrap("y" * length) for length in range(2000)),
    ]
    batch = pa.array(rows)
    sub_batches = list(split_batches([batch[:0], batch]))
    assert [row for sub_batch in sub_batches for row in sub_batch.to_pylist()] == rows
    assert all(0 < len(sub_batch) <= MAX_BATCH_ROWS for sub_batch in sub_batches)
    assert [
        len(sub_batch)
        for sub_batch in sub_batches
        if sub_batch.nbytes > MAX_BATCH_BYTES
    ] == [1]


def test_batched_udf_handles_empty_and_null_nested_arrays(spark):
    df = spark.createDataFrame(
        [([],), (None,), ([],)], "lists array<array<array<string>>>"
    ).coalesce(1)
    length_udf = batched_udf(lambda lists: lists.value_lengths(), "int")
    assert_rows(df.select(length_udf("lists")), [(0,), (None,), (0,)])


def test_cell_assignment_uses_bounded_memory(run_last_task, vectors):
    centroids = vectors[:8].astype(float)
    nearest_cells(F.col("embedding"), centroids, 1)
    cells, peak_bytes = run_last_task(to_lists(vectors))
    distances = np.array(
        [brute_force.squared_distances(centroid, vectors) for centroid in centroids]
    )
    assert cells == distances.argmin(axis=0)[:, None].tolist()
    assert peak_bytes < 16 * MB


def test_exact_search_uses_bounded_memory_and_breaks_ties_across_sub_batches(
    spark, run_last_task, vectors
):
    vectors[::2000] = vectors[1]
    keys = np.arange(FULL_BATCH_ROWS)[::-1]
    batch = pa.record_batch(
        {
            "pk": keys,
            "embedding": to_lists(vectors),
            "cell": np.zeros(FULL_BATCH_ROWS, np.int32),
        }
    )
    queries_df = spark.createDataFrame(
        pa.table({"question_id": range(5), "embedding": to_lists(vectors[:5])})
    )
    search_exact(
        queries_df, spark.createDataFrame([], "pk bigint, embedding array<float>")
    )
    hits, peak_bytes = run_last_task(batch)
    expected = [
        (question_id, pk, 0, distance)
        for question_id, query in enumerate(vectors[:5])
        for distance, pk in sorted(
            zip(brute_force.squared_distances(query, vectors).tolist(), keys.tolist())
        )[:3]
    ]
    assert_rows(hits, expected)
    assert peak_bytes < 32 * MB


def test_parsing_many_small_pages_uses_bounded_memory(spark, run_last_task):
    pages = [
        [f"{page}-{index}" for index in range(8)] if page % 100 else None
        for page in range(FULL_BATCH_ROWS)
    ]
    bodies = [
        json.dumps({"records": [{"Id": key} for key in keys]}) if keys else "{"
        for keys in pages
    ]
    explode_pages(spark.createDataFrame([], PAGE_SCHEMA))
    records, peak_bytes = run_last_task(pa.array(bodies, pa.binary()))
    assert records == [
        keys and [[("Id", {"kind": "string", "text": key})] for key in keys]
        for keys in pages
    ]
    assert peak_bytes < 8 * MB


def test_parsing_cloud_payloads_uses_bounded_memory(run_last_task):
    pages = [
        [f"cluster-{page}-{index}" for index in range(20)]
        for page in range(FULL_BATCH_ROWS)
    ]
    SERVICES["EKS"].entries(F.col("payload"))
    entries, peak_bytes = run_last_task(
        pa.array([json.dumps({"clusters": names}) for names in pages], pa.binary())
    )
    assert entries == pages
    assert peak_bytes < 4 * MB


def test_parsing_large_fetched_pages_uses_bounded_memory(spark, run_last_task):
    pages = [[f"{page}-{index}" for index in range(2000)] for page in range(60)]
    bodies = [json.dumps({"records": [{"Id": key} for key in keys]}) for keys in pages]
    fetch_records(
        lambda _: spark.createDataFrame([], PAGE_SCHEMA).limit(0), "Quote", []
    )
    records, peak_bytes = run_last_task(pa.array(bodies, pa.binary()))
    assert records == [
        [[("Id", {"kind": "string", "text": key})] for key in keys] for keys in pages
    ]
    assert peak_bytes < 8 * MB


def test_document_chunking_uses_bounded_memory(spark, run_last_task):
    paragraphs = [f"{index:0400d}" for index in range(FULL_BATCH_ROWS)]
    chunk_documents(spark.createDataFrame([], "text string"))
    chunks, peak_bytes = run_last_task(
        pa.array([None, *(f"{text}\n\n{text}" for text in paragraphs)])
    )
    assert chunks == [
        [],
        *(
            [{"start_pos": start, "text": text} for start in (0, 402)]
            for text in paragraphs
        ),
    ]
    assert peak_bytes < 4 * MB


def test_text_embedding_uses_bounded_memory(run_last_task):
    texts = [
        [f"w{word_id}" for word_id in range(n, n + n % 7)] if n % 100 else None
        for n in range(FULL_BATCH_ROWS)
    ]
    hashed_embedding(F.col("text"), precision="double")
    embeddings, peak_bytes = run_last_task(pa.array(texts))
    for words, vector in zip(texts, embeddings, strict=True):
        assert (
            vector is None
            if words is None
            else np.allclose(vector, brute_force.embed_text(" ".join(words)))
        )
    assert peak_bytes < 16 * MB


def test_model_receives_full_batches_across_sub_batch_boundaries(run_last_task):
    rows = [
        {
            "number": n if n % 3 else None,
            "text": "x" * (MAX_BATCH_BYTES // 2) if n % 5 else None,
        }
        for n in range(30)
    ]
    model = batch_model(
        lambda: lambda numbers, _: [[n, len(numbers)] for n in numbers],
        "array<int>",
        batch_size=8,
    )
    model(F.col("number"), F.col("text"))
    results, _ = run_last_task(pa.array(rows))
    assert results == [[n, 8] if n % 3 and n % 5 else None for n in range(30)]


def test_cell_statistics_uses_bounded_memory(spark, run_last_task, vectors):
    centroids = vectors[:8].astype(float)
    cell_statistics(spark.createDataFrame([], "embedding array<float>"), centroids)
    cell_stats, peak_bytes = run_last_task(
        pa.record_batch({"embedding": to_lists(vectors)})
    )
    distances = np.array(
        [brute_force.squared_distances(centroid, vectors) for centroid in centroids]
    )
    cell_masks = [distances.argmin(axis=0) == cell for cell in range(len(centroids))]
    assert [tuple(row.values()) for row in cell_stats] == [
        (
            cell,
            mask.sum(),
            distances[cell, mask].sum(),
            vectors[mask].sum(axis=0).tolist(),
        )
        for cell, mask in enumerate(cell_masks)
    ]
    assert peak_bytes < 16 * MB

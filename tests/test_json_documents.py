"""Test JSON parsing and validation for uploads, CRM pages and cloud payloads. All documents are synthetic."""

import json
from base64 import b64encode

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeworks.operators import crm_ingest, documents, images, inventory
from lakeworks.operators.crm_store import ObjectStore
from tests.support import assert_rows

LONG_STRING_LENGTH = 21_000_000
VALIDITY_BY_SUFFIX = {
    "}": True,
    "} \r\n": True,
    ',"x":1,"x":2}': True,
    '},"x":1': False,
    '}},{"x":1': False,
    "} {}": False,
    ',"x":NaN}': False,
    ",}": False,
    "": False,
}


def uploads(texts):
    return documents.page_rows(
        texts.withColumnsRenamed({"number": "file_id", "text": "content"})
    ).filter("ok")


def to_crm_pages(texts, object_name="Opportunity"):
    return texts.toDF("response_id", "body").withColumn(
        "object_name", F.lit(object_name)
    )


def crm_records(texts):
    return crm_ingest.select_fields(crm_ingest.explode_pages(to_crm_pages(texts)))


def cloud_resources(texts):
    responses_df = texts.toDF("response_id", "payload").withColumns(
        {"service": F.lit("EKS"), "region_name": F.lit("r")}
    )
    return inventory.explode_listings(inventory.parse_responses(responses_df))


def create_numbered_texts_df(spark, texts):
    return spark.createDataFrame(pa.table({"number": range(len(texts)), "text": texts}))


@pytest.mark.parametrize(
    ("read", "opening"),
    [
        (uploads, '{"pages":[{"text":"a"}]'),
        (crm_records, '{"records":[{"Id":"c"}]'),
        (cloud_resources, '{"clusters":["b"]'),
    ],
)
def test_parses_only_valid_documents_regardless_of_size(spark, read, opening):
    validity_by_suffix = VALIDITY_BY_SUFFIX | {
        f',"note":"{"x" * LONG_STRING_LENGTH}"}}': True
    }
    parsed_df = read(
        create_numbered_texts_df(
            spark, [opening + suffix for suffix in validity_by_suffix]
        )
    )
    assert_rows(
        parsed_df.select(parsed_df.columns[0]),
        [(n,) for n, is_valid in enumerate(validity_by_suffix.values()) if is_valid],
    )


def test_extracts_text_and_large_image_from_file(spark):
    page = {
        "text": "cover",
        "images": [{"ext": "png", "data": b64encode(bytes(16 << 20)).decode()}],
    }
    files_df = create_numbered_texts_df(
        spark, [json.dumps({"pages": [page]}).encode()]
    ).toDF("file_id", "content")
    assert_rows(documents.load_documents(files_df).select("text"), [("cover",)])
    assert_rows(
        images.count_images(images.extract_images(files_df)).select("image_bytes"),
        [(16 << 20,)],
    )


def test_values_preserve_original_json_representation(spark):
    expected_names = {
        "1.50": "1.50",
        "1e3": "1e3",
        "true": "true",
        '[1.0,"é"]': '[1.0,"é"]',
        '"\\ud800"': "?",
        "null": None,
    }
    texts_df = create_numbered_texts_df(
        spark,
        [
            f'{{"records":[{{"Id":"a","Amount":1e400,"Name":0,"Name":{name}}}]}}'
            for name in expected_names
        ],
    )
    assert_rows(
        crm_records(texts_df).select("name"),
        [(name,) for name in expected_names.values()],
    )
    assert (
        crm_ingest.get_rejected_records(
            crm_ingest.explode_pages(to_crm_pages(texts_df))
        ).count()
        == 0
    )


def test_object_with_dynamic_keys_is_stored_as_map_alongside_declared_objects(
    spark, tmp_path
):
    dynamic_keys_df = create_numbered_texts_df(
        spark, [json.dumps({"records": [{f"key{n}": n} for n in range(1500)]})]
    )
    store = ObjectStore(spark, str(tmp_path))
    store.ingest(
        to_crm_pages(dynamic_keys_df, "Event").union(
            to_crm_pages(create_numbered_texts_df(spark, ['{"records":[{"Id":"a"}]}']))
        )
    )
    assert_rows(store.read("Opportunity").select("id"), [("a",)])
    assert_rows(
        store.read("Event").select(F.explode("fields")),
        [(f"key{n}", str(n)) for n in range(1500)],
    )

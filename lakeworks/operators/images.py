"""Extract, OCR and export the images embedded in uploaded documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.arrays import array_sum, let, evaluate_once
from lakeworks.functions.text import is_non_blank
from lakeworks.models.batch import ColumnModel
from lakeworks.models.paged_json import page_images, trailing_text
from lakeworks.operators.documents import extract_pages
from lakeworks.operators.joins import lookup_join
from lakeworks.session import run_concurrently
from lakeworks.sources.files import write_files
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import write_parquet


def extract_images(files: DataFrame, extractor: ColumnModel = page_images) -> DataFrame:
    """Return one row per file with its non-empty ``images`` in order, a ``skipped`` count and any ``error``.

    Image bytes go in a separate ``contents`` column so that listing and counting queries can prune them.
    """

    def with_positions(images: Column, page_index: Column) -> Column:
        return F.transform(
            F.coalesce(images, F.array()),
            lambda image, index: image.withField("page", page_index + 1).withField(
                "image_index", index
            ),
        )

    def to_metadata(image: Column) -> Column:
        data = image["data"]
        return (
            image.withField("n_bytes", F.length(data))
            .withField("sha256", F.sha2(data, 256))
            .dropFields("data")
        )

    all_images = F.flatten(F.transform("pages", with_positions)).alias("all")
    entries = extract_pages(files, extractor).select("file_id", "error", all_images)
    non_empty_images = F.coalesce(
        F.filter("all", lambda image: F.length(image["data"]) > 0), F.array()
    )
    return entries.withColumn("kept", non_empty_images).select(
        "file_id",
        "error",
        F.transform("kept", to_metadata).alias("images"),
        F.col("kept.data").alias("contents"),
        F.coalesce(F.array_size("all") - F.size("kept"), F.lit(0)).alias("skipped"),
    )


def count_images(extracted: DataFrame) -> DataFrame:
    """Return image counts and total bytes per file, with zeros for files that have no images."""
    return extracted.select(
        "file_id",
        F.col("error").isNull().alias("readable"),
        F.size("images").alias("n_images"),
        F.size(F.array_distinct("images.sha256")).alias("distinct_images"),
        array_sum(F.col("images.n_bytes"), "long").alias("image_bytes"),
        "skipped",
        "error",
    )


def explode_images(extracted: DataFrame) -> DataFrame:
    """Return one row per image, with a zero-based index within its file and a name derived from that index."""
    images = extracted.select(
        "file_id", "contents", F.posexplode("images").alias("image_no", "image")
    )
    return images.select(
        "file_id",
        "image_no",
        "image.page",
        "image.image_index",
        F.format_string(
            "image_%d.%s", "image_no", F.coalesce("image.ext", F.lit("bin"))
        ).alias("image_name"),
        "image.n_bytes",
        "image.sha256",
        F.get("contents", "image_no").alias("data"),
    )


def ocr_distinct_images(
    extracted: DataFrame, ocr_model: ColumnModel = trailing_text
) -> DataFrame:
    """Deduplicate images across files, run OCR once on each, and count its occurrences."""

    def flag_first_occurrences(ordered: Column) -> Column:
        return F.transform(
            ordered,
            lambda img, i: img.withField(
                "first", ~img.eqNullSafe(F.get(ordered, i - 1))
            ),
        )

    by_digest = F.sort_array(F.arrays_zip("images.sha256", "contents"))
    images = extracted.select(F.inline(let(by_digest, flag_first_occurrences))).toDF(
        "sha256", "data", "first_in_file"
    )
    # Avoid a distinct count so each task shuffles one copy per image, keeping frequent images such as logos cheap.
    distinct_images = images.groupBy("sha256").agg(
        F.count("*").alias("uses"),
        F.count_if("first_in_file").alias("files"),
        F.first("data").alias("data"),
    )
    text = F.col("read.value")
    error = F.col("read.error")
    return distinct_images.withColumn(
        "read", evaluate_once(ocr_model(F.col("data")))
    ).select(
        "sha256",
        "uses",
        "files",
        F.when(error.isNotNull(), "failed")
        .when(is_non_blank(text), "text")
        .otherwise("no_text")
        .alias("status"),
        F.when(is_non_blank(text), text).alias("text"),
        error.alias("error"),
    )


def export_images(
    files: DataFrame,
    output_dir: str,
    extractor: ColumnModel = page_images,
    ocr_model: ColumnModel = trailing_text,
) -> DataFrame:
    """Write each image to ``images/<file_id>/<image_name>`` and return one row per image with any OCR text.

    Also writes ``files`` (image count or error per file) and ``texts`` (OCR text or error per distinct image).
    Each input file is opened once, and only the image export and OCR steps reread the image bytes.
    """
    extracted = write_parquet(
        extract_images(files, extractor), join_path(output_dir, "extracted")
    )
    images = explode_images(extracted)
    path_parts = [F.col("file_id").cast("string"), F.col("image_name")]
    write_jobs = [
        lambda: write_parquet(
            ocr_distinct_images(extracted, ocr_model), join_path(output_dir, "texts")
        ),
        lambda: write_parquet(count_images(extracted), join_path(output_dir, "files")),
        lambda: write_files(
            images, join_path(output_dir, "images"), path_parts, F.col("data")
        ),
    ]
    ocr_results, *_ = run_concurrently(
        files.sparkSession, lambda job: job(), write_jobs
    )
    metadata = images.drop("data")
    ocr_texts = ocr_results.select("sha256", "text").dropna()
    return lookup_join(metadata, ocr_texts, ["sha256"], "left").select(
        *metadata.columns, "text"
    )

"""Report jobs. Each runs one operator with its production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.arrays import array_sum
from lakeworks.llm.capture_index import build_capture_history
from lakeworks.llm.decontamination import find_benchmark_leaks
from lakeworks.llm.jaccard_join import group_near_duplicates
from lakeworks.llm.licenses import scan_licenses
from lakeworks.llm.mixing import cyclic_weights, mix_sources, prose_ratio
from lakeworks.llm.quality import score_quality
from lakeworks.llm.quality_model import QualityModel
from lakeworks.llm.repeated_bytes import remove_repeated_bytes
from lakeworks.llm.repeated_passages import remove_repeated_passages
from lakeworks.llm.url_filters import (
    SiteRule,
    classify_urls,
    mine_url_rules,
    site_verdict,
    url_path,
)
from lakeworks.llm.warc import read_archives, write_archives
from lakeworks.llm.words import SPACE, to_utf8
from lakeworks.operators.joins import lookup_join
from lakeworks.sources.tables import read_table, repartition_small_scan
from lakeworks.sources.workspace import resolve_output_dir

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), reread=True)


def score_documents(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit the quality model and score the documents. They have no URL, so source and language act as host and path."""
    return score_quality(
        docs_df,
        QualityModel.fit(docs_df, labels_df),
        host=F.col("source"),
        path=F.col("lang"),
    )


def plan_source_mix(docs_df: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with cyclic source weights of 5, 2, 1 and at most two epochs per source."""
    weights = cyclic_weights(docs_df, SOURCE_WEIGHTS)
    return mix_sources(
        docs_df, weights, budget_share=1.5, max_epochs=2, quality=prose_ratio("text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark item count, and closest item with its word edit distance."""
    leaks_df = find_benchmark_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    closest_match = F.get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["edits"].alias("edits"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's keep flag and posterior quality, with the underlying text score and priors."""
    scored_df = score_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored_df.select(
        "doc_id", "keep", "quality", "text_quality", "host_prior", "path_prior"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, and which site rule or mined rule matched.

    Rules are mined from URLs that match a site rule and URLs whose path contains the id of a labeled document. The
    latter are labeled as blocked if the document is low quality or toxic.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    url = F.col("url")
    should_block = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    labels_df = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(should_block.alias("unwanted"))
    )
    with_doc_id_df = pages_df.withColumn(
        "doc_id", F.regexp_extract(url_path(url), "/([0-9]+)", 1).try_cast("long")
    )
    label_verdict = F.when(F.col("unwanted"), "block").when(~F.col("unwanted"), "allow")
    examples_df = lookup_join(with_doc_id_df, labels_df, ["doc_id"], "left").withColumn(
        "verdict", F.coalesce(site_verdict(url, SITE_RULES), label_verdict)
    )
    return classify_urls(pages_df, SITE_RULES, mine_url_rules(examples_df)).drop("url")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's component and near-duplicate count, at 0.9 Jaccard similarity on three-word shingles."""
    clustered_df = group_near_duplicates(
        read_documents(spark, data_dir), threshold=0.9, shingle_words=3, with_links=True
    )
    return clustered_df.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions, licenses mentioned or quoted, and best template coverage."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    mentions = F.col("mentions")
    all_matches = F.concat("mentions", "notices")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).cast("long").alias("first_word"),
        F.array_max(mentions["start"]).cast("long").alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["coverage"]), F.lit(0.0)).alias("score"),
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the number of bytes in repeated 200-byte substrings and a hash of the remaining bytes."""
    removed_byte_count = array_sum(
        F.transform("removed_spans", lambda span: span["stop"] - span["start"]), "long"
    )
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        F.length(to_utf8("text")).cast("long").alias("n_bytes"),
        removed_byte_count.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and report each capture's position in the merged index.

    The table has no fetch timestamp, so all records use the placeholder date for an unknown time.
    """
    pages_df = read_table(spark, data_dir, "pages")
    null_timestamp = F.lit(None).cast("timestamp")
    manifest = write_archives(
        pages_df, resolve_output_dir(spark, output_dir), fetched_at=null_timestamp
    )
    return build_capture_history(read_archives(manifest, with_payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "visit_no",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's source target and the number of words it contributes to the training mix."""
    mix_df = plan_source_mix(read_documents(spark, data_dir)).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the word count in 50-word passages seen in earlier documents and a hash of the rest."""
    normalized_text = F.trim(F.regexp_replace("kept_text", f"{SPACE}+", " "))
    return remove_repeated_passages(
        read_documents(spark, data_dir), window_words=50
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )

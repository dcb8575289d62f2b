"""Build an inventory of cloud resources from landed API responses.

A response is one page of one API call: ``(response_id, cloud_account, scan_no, service, region_name, fetched_at,
payload, error_text)``. Rows with the same ``response_id`` are duplicates. A *page* is a parsed response, and a
*scope* is a combination of account, service and region.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.arrays import evaluate_once
from lakeworks.operators.joins import lookup_join, tiled_skew_join
from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.cloud_services import SERVICES, Services
from lakeworks.sources.workspace import materialize

GLOBAL_REGION = "global"
SCAN_KEY = ("cloud_account", "scan_no")
RESOURCE_KEY = (*SCAN_KEY, "service", "region", "resource_id")
SCOPE_KEY = ("cloud_account", "service", "region")
# Above this many pages plus entries across all scans, an account's service is too large to diff in one task.
LARGE_SERVICE_THRESHOLD = 100_000


def _case_by_service(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("service") == name, value) for name, value in values.items())
    )


def parse_responses(responses: DataFrame, services: Services = SERVICES) -> DataFrame:
    """Replace each payload with its parsed ``entries`` (null if unparseable), dropping entries without an id.

    ``region`` is the region that was called, or ``GLOBAL_REGION`` for global services.
    """
    payloads = {
        name: F.when(F.col("service") == name, F.col("payload")) for name in services
    }
    parsed_entries = F.coalesce(
        *(service.entries(payloads[name]) for name, service in services.items())
    )
    entries = F.filter(parsed_entries, lambda entry: entry["resource_id"].isNotNull())
    is_global = F.col("service").isin(
        [name for name, service in services.items() if service.is_global]
    )
    region = F.when(is_global, GLOBAL_REGION).otherwise(F.col("region_name"))
    return (
        responses.withColumn("region", region)
        .withColumn("entries", evaluate_once(entries))
        .drop("payload")
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``response_id``. Only reports that count listings need this shuffle."""
    return pages.dropDuplicates(["response_id"])


def explode_listings(pages: DataFrame) -> DataFrame:
    """Return one row per entry, with its ``position`` in the page."""
    entries = pages.select("*", F.posexplode("entries").alias("position", "entry"))
    return entries.select("*", "entry.*").drop("entries", "entry")


def find_failed_calls(pages: DataFrame) -> DataFrame:
    """Return the API calls that failed or whose payload could not be parsed."""
    failed = F.col("error_text").isNotNull()
    reason = F.when(failed, "call_failed").otherwise("unreadable_payload")
    return pages.filter(failed | F.col("entries").isNull()).select(
        "response_id",
        *SCAN_KEY,
        "service",
        "region_name",
        reason.alias("reason"),
        "error_text",
    )


def _listing_struct() -> Column:
    """Build a listing struct whose field order makes ``max`` select a resource's latest listing."""
    return F.struct("response_id", "position", "kind", "state")


def build_inventory(pages: DataFrame) -> DataFrame:
    """Return the latest listing per resource and scan. ``times_listed`` is only accurate for deduplicated pages."""
    latest = (
        explode_listings(pages)
        .groupBy(*RESOURCE_KEY)
        .agg(F.max(_listing_struct()).alias("last"), F.count("*").alias("times_listed"))
    )
    return latest.select(*RESOURCE_KEY, "last.kind", "last.state", "times_listed")


def named_attributes(services: Services = SERVICES) -> Column:
    """Return a resource's id, kind and state as a map keyed by its service's field names, omitting nulls."""
    attributes = _case_by_service(
        {name: service.attributes() for name, service in services.items()}
    )
    return F.map_filter(attributes, lambda _, value: value.isNotNull())


def usage_by_service(pages: DataFrame) -> DataFrame:
    """Return listing counts, resource counts and regions per scan for each service that has resources."""
    listing_counts = (
        explode_listings(deduplicate_pages(pages)).groupBy(*RESOURCE_KEY).count()
    )
    return listing_counts.groupBy(*SCAN_KEY, "service").agg(
        F.sum("count").alias("listed"),
        F.count("*").alias("resources"),
        F.sort_array(F.collect_set("region")).alias("regions"),
    )


def filter_latest_scans(responses: DataFrame) -> DataFrame:
    """Return the responses from each account's most recent scan."""
    latest_scans = responses.groupBy("cloud_account").agg(
        F.max("scan_no").alias("scan_no")
    )
    return lookup_join(responses, latest_scans, SCAN_KEY)


def count_by_state(inventory: DataFrame) -> DataFrame:
    """Count resources and distinct accounts by service, region, kind and state."""
    return inventory.groupBy("service", "region", "kind", "state").agg(
        F.count("*").alias("resources"),
        F.count_distinct("cloud_account").alias("accounts"),
    )


def compute_scan_coverage(pages: DataFrame, services: Services = SERVICES) -> DataFrame:
    """Return the status of each scan's expected calls: every service in every region seen in any scan."""
    call_key = [*SCAN_KEY, "service", "region_name"]
    page_sizes = deduplicate_pages(
        pages.select("response_id", *call_key, F.array_size("entries").alias("entries"))
    )
    actual = materialize(
        page_sizes.groupBy(*call_key).agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("entries").isNull()).alias("bad_pages"),
            F.sum("entries").alias("entries"),
        )
    )
    service_column = F.explode(F.lit(list(services))).alias("service")
    scans = actual.select(*SCAN_KEY).distinct().select("*", service_column)
    regions = actual.select("region_name").distinct().select("*", service_column)
    expected = tiled_skew_join([scans, regions], "service")
    status = (
        F.when(F.col("pages") == 0, "missing")
        .when(F.col("bad_pages") > 0, "error")
        .when(F.col("entries") == 0, "empty")
        .otherwise("ok")
    )
    return (
        expected.join(actual, call_key, "left")
        .fillna(0, ["pages", "bad_pages", "entries"])
        .withColumn("status", status)
    )


def _pair_consecutive_scans(pages: DataFrame) -> DataFrame:
    """Pair each scan with the same account's previous scan, as ``earlier_scan_no``."""
    account_window = Window.partitionBy("cloud_account").orderBy("scan_no")
    return (
        pages.select(*SCAN_KEY)
        .distinct()
        .withColumn("earlier_scan_no", F.lag("scan_no").over(account_window))
    )


def _filter_complete_scans(calls: DataFrame) -> DataFrame:
    """Keep the rows of each scope's complete scans: those where all calls to at least one region are ``readable``.

    ``previous_scan_no`` and ``next_scan_no`` hold the scope's adjacent scans if those are also complete.
    """
    is_complete = F.every("readable").over(
        Window.partitionBy(*SCOPE_KEY, "scan_no", "region_name")
    )
    scan_rank = F.dense_rank().over(Window.partitionBy(*SCOPE_KEY).orderBy("scan_no"))
    ranked = calls.withColumn("complete", is_complete).withColumn("step", scan_rank)
    window = Window.partitionBy(*SCOPE_KEY).orderBy("step")
    complete_scan = F.when(F.col("complete"), F.col("scan_no"))
    offsets = {"previous_scan_no": -1, "own_scan_no": 0, "next_scan_no": 1}
    scans = {
        name: F.max(complete_scan).over(window.rangeBetween(offset, offset))
        for name, offset in offsets.items()
    }
    return (
        ranked.withColumns(scans)
        .dropna(subset="own_scan_no")
        .drop("complete", "step", "own_scan_no")
    )


def _diff_scans(pages: DataFrame) -> DataFrame:
    """Return the resources that differ between ``earlier_scan_no`` and ``scan_no``."""

    def build_diff_side(earlier: str, later: str, is_new: bool) -> Column:
        scans = F.col(earlier).alias("earlier_scan_no"), F.col(later).alias(
            "compared_in"
        )
        return F.struct(*scans, F.lit(is_new).alias("is_new"))

    # Each page is the new side of its own scan's diff and the old side of the next scan's diff.
    sides = F.array(
        build_diff_side("previous_scan_no", "scan_no", True),
        build_diff_side("scan_no", "next_scan_no", False),
    )
    tagged_pages = (
        pages.select("*", F.inline(sides))
        .dropna(subset=["earlier_scan_no", "compared_in"])
        .withColumn("scan_no", F.col("compared_in"))
    )
    versions = (
        explode_listings(tagged_pages)
        .groupBy(*RESOURCE_KEY, "earlier_scan_no")
        .agg(
            F.max(F.when(~F.col("is_new"), _listing_struct())).alias("old"),
            F.max(F.when(F.col("is_new"), _listing_struct())).alias("new"),
        )
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(
            F.struct("old.kind", "old.state") != F.struct("new.kind", "new.state"),
            "changed",
        )
    )
    details = (
        F.col(side)[field].alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("kind", "state")
    )
    return versions.select(
        *RESOURCE_KEY, "earlier_scan_no", change.alias("change"), *details
    ).dropna(subset="change")


def _diff_by_scope(pages: DataFrame) -> DataFrame:
    """Diff each scope's full history in one task, shuffling its pages only once."""
    # Use extra partitions: pages explode to up to two rows per entry after the shuffle, which Spark cannot anticipate.
    partitioned = pages.repartition(
        2 * get_shuffle_partitions(pages.sparkSession), *SCOPE_KEY
    )
    # This sort order satisfies both the call and scan windows, which would otherwise each need their own sort.
    return _diff_scans(
        _filter_complete_scans(
            partitioned.sortWithinPartitions(*SCOPE_KEY, "scan_no", "region_name")
        )
    )


def _diff_by_resource(pages: DataFrame) -> DataFrame:
    """Diff scopes of any size by distributing their resources across all tasks."""
    calls = pages.select(*SCOPE_KEY, "scan_no", "region_name", "readable").distinct()
    complete_scans = (
        _filter_complete_scans(calls).drop("region_name", "readable").distinct()
    )
    return _diff_scans(lookup_join(pages, complete_scans, [*SCOPE_KEY, "scan_no"]))


def detect_changes(
    pages: DataFrame, large_service: int = LARGE_SERVICE_THRESHOLD
) -> DataFrame:
    """Return the resources added, removed or changed between consecutive scans of an account.

    A service and region are compared only if both scans read them completely, so a failed call is never
    mistaken for a deletion. The ``large_service`` threshold affects only partitioning, not the result.
    """
    pages = materialize(
        pages.select(
            "response_id", *SCAN_KEY, "service", "region", "region_name", "entries"
        )
    )
    service_key = ["cloud_account", "service"]
    sizes = pages.groupBy(*service_key).agg(
        F.sum(1 + F.coalesce(F.array_size("entries"), F.lit(0))).alias("size")
    )
    scoped_pages = pages.dropna(subset=[*SCOPE_KEY, "scan_no"]).withColumn(
        "readable", F.col("entries").isNotNull()
    )
    with_size = lookup_join(
        scoped_pages, sizes.filter(F.col("size") > large_service), service_key, "left"
    )
    small = with_size.filter(F.col("size").isNull())
    large = with_size.filter(F.col("size").isNotNull())
    changes = materialize(_diff_by_scope(small).unionByName(_diff_by_resource(large)))
    # A scope's adjacent scans are not consecutive for the account if a scan between them skipped the scope.
    return lookup_join(
        changes, _pair_consecutive_scans(pages), [*SCAN_KEY, "earlier_scan_no"]
    ).drop("earlier_scan_no")

"""Evaluate a table of metric requests in a single pass over each dataset.

A request is ``(request_no, dataset_id, metrics, dimensions, time_range)``. Its range is split into aligned time
blocks. A *cell* is a time block combined with the group-by dimensions and filter values. Each dataset is rolled
up once into the cells that the requests need, and requests look up their cells with an equi-join. The cost of
scanning a dataset therefore does not grow with the number of requests.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.parsing import parse_timestamp
from lakeworks.operators.joins import fits_broadcast, lookup_join
from lakeworks.operators.metrics import GROUP_BY, Dataset
from lakeworks.operators.ordered import running_sum, assign_range_slices
from lakeworks.session import run_concurrently
from lakeworks.sources.workspace import materialize

# Time block sizes in seconds. Each evenly divides the next.
GRAINS = (1, 60, 3_600, 86_400, 86_400 * 256)
EXACT_METRICS = ("count", "sum", "avg", "min", "max")
SHAPE_COLUMNS = ["grain", "grouped", "filtered"]
CELL_KEY = [*SHAPE_COLUMNS, "block", "filters"]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
GROUPS_PER_PAGE = 100


def validate_requests(
    requests: DataFrame, datasets: Mapping[str, Dataset]
) -> DataFrame:
    """Add each request's ``status`` (``ok`` or its first validation error) and its range in epoch seconds."""
    bounds = F.split("time_range", "/")
    parsed = requests.withColumns(
        {
            "start": F.unix_seconds(parse_timestamp(F.get(bounds, 0))),
            "end": F.when(
                F.size(bounds) == 2, F.unix_seconds(parse_timestamp(F.get(bounds, 1)))
            ),
            "dimensions": F.coalesce("dimensions", F.array()),
        }
    )
    allowed_dimensions = F.coalesce(
        *(
            F.when(F.col("dataset_id") == name, F.lit(list(dataset.dimensions)))
            for name, dataset in datasets.items()
        )
    ).cast("array<string>")
    checks = {
        "bad_dataset": allowed_dimensions.isNotNull(),
        "bad_metric": (F.size("metrics") > 0)
        & F.forall("metrics", lambda name: name.isin(*EXACT_METRICS)),
        "bad_dimension": F.forall(
            "dimensions",
            lambda dim: F.array_contains(allowed_dimensions, dim["name"])
            & dim["value"].isNotNull(),
        ),
        "bad_range": F.col("start") < F.col("end"),
    }
    errors = (
        F.when(~passed.eqNullSafe(True), error_code)
        for error_code, passed in checks.items()
    )
    return materialize(parsed.withColumn("status", F.coalesce(*errors, F.lit("ok"))))


def _split_into_time_blocks(requests: DataFrame) -> DataFrame:
    """Split each range into the coarsest aligned blocks that fit inside it, one row per ``(grain, block)``."""
    grain, next_grain, start, end = map(F.col, ("grain", "longer", "start", "end"))
    levels = F.arrays_zip(
        F.lit(list(GRAINS)).alias("grain"), F.lit([*GRAINS[1:], None]).alias("longer")
    )
    first = F.ceil(start / grain)
    stop = F.floor(end / grain)
    ratio = (next_grain / grain).cast("long")
    # ``next_grain`` is null at the coarsest grain. least and greatest skip nulls, so the head covers the remainder.
    head_stop = F.least(F.ceil(start / next_grain) * ratio, stop)
    tail_first = F.greatest(F.floor(end / next_grain) * ratio, head_stop)

    def build_range(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array())

    blocks = F.concat(build_range(first, head_stop), build_range(tail_first, stop))
    return requests.select("*", F.inline(levels)).select(
        "*", F.explode(blocks).alias("block")
    )


def _with_request_shape(requests: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add each request's group-by flag and filter values for every dimension."""

    def get_dimension_values(name: str) -> Column:
        return F.filter("dimensions", lambda dim: dim["name"] == name)["value"]

    dimension_values = F.array(*map(get_dimension_values, dimensions)).cast(
        "array<array<string>>"
    )
    return requests.withColumns(
        {
            "grouped": F.transform(
                dimension_values, lambda values: F.array_contains(values, GROUP_BY)
            ),
            "demanded": F.transform(
                dimension_values,
                lambda values: F.array_except(values, F.lit([GROUP_BY])),
            ),
        }
    )


def _rollup(
    dataset: Dataset, dimensions: list[str], cells: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Aggregate the dataset by group for the requested ``cells``. May include extra cells unless ``can_broadcast``."""
    bounds = cells.agg(
        F.min(F.col("block") * F.col("grain")),
        F.max((F.col("block") + 1) * F.col("grain")),
    ).first()
    time_filter = dataset.between(
        *(EPOCH + timedelta(seconds=bound or 0) for bound in bounds)
    )
    shapes = cells.groupBy(*SHAPE_COLUMNS).agg(
        F.min("block").alias("first_block"), F.max("block").alias("last_block")
    )
    dimension_values = [F.col(name).cast("string") for name in dimensions]
    facts = dataset.rows.filter(time_filter).select(
        F.unix_seconds(dataset.instant()).alias("second"),
        F.col(dataset.measure).cast("double").alias("measure"),
        F.array(*dimension_values).cast("array<string>").alias("texts"),
        # There are at most len(GRAINS) * 4 ** len(dimensions) shapes, regardless of the number of requests.
        shapes.agg(F.collect_list(F.struct(*shapes.columns))).scalar().alias("shapes"),
    )
    filters = [
        F.when(F.col("filtered")[i], F.col("texts")[i]) for i in range(len(dimensions))
    ]
    labels = [
        F.when(F.col("grouped")[i], F.concat_ws("=", F.lit(name), F.col("texts")[i]))
        for i, name in enumerate(dimensions)
    ]
    cell_facts = (
        facts.select("second", "measure", "texts", F.inline("shapes"))
        .withColumn("block", F.floor(F.col("second") / F.col("grain")))
        .filter(F.col("block").between(F.col("first_block"), F.col("last_block")))
        .withColumn("filters", F.array(*filters).cast("array<string>"))
    )
    if can_broadcast:
        cell_facts = cell_facts.join(F.broadcast(cells), CELL_KEY, "left_semi")
    return cell_facts.groupBy(
        *CELL_KEY, F.concat_ws(",", *labels).alias("group_key")
    ).agg(
        F.count("*").alias("count"),
        F.count("measure").alias("measured"),
        F.sum("measure").alias("sum"),
        F.min("measure").alias("min"),
        F.max("measure").alias("max"),
    )


def _compute_partial_aggregates(requests: DataFrame, dataset: Dataset) -> DataFrame:
    """Return partial aggregates of ``dataset`` per request, group and time block."""
    dimensions = sorted(dataset.dimensions)
    with_shape = _with_request_shape(requests, dimensions)
    satisfiable = with_shape.filter(
        F.forall("demanded", lambda values: F.size(values) <= 1)
    )
    lookups = _split_into_time_blocks(satisfiable).select(
        "request_no",
        "metrics",
        "grain",
        "grouped",
        F.transform("demanded", lambda values: F.size(values) == 1).alias("filtered"),
        "block",
        F.transform("demanded", lambda values: F.get(values, 0)).alias("filters"),
    )
    lookups = materialize(lookups)
    # Measure the size explicitly: Spark's estimate misses that each request explodes into many blocks.
    can_broadcast = fits_broadcast(lookups)
    totals = _rollup(dataset, dimensions, lookups.select(*CELL_KEY), can_broadcast)
    return (
        lookups.hint("broadcast" if can_broadcast else "merge")
        .join(totals, CELL_KEY)
        .drop(*CELL_KEY)
    )


def answer_requests(validated: DataFrame, datasets: Mapping[str, Dataset]) -> DataFrame:
    """Compute the requested metrics, returning one row per valid request, group and metric.

    ``group_key`` concatenates ``name=value`` for the group-by dimensions, using only the name for a null value.
    A request with no group-by dimensions has the single group ``''``, even if no rows match.
    """
    valid = validated.filter(F.col("status") == "ok")
    ungrouped = valid.filter(~F.array_contains(F.col("dimensions.value"), GROUP_BY))
    partials = [
        ungrouped.select(
            "request_no",
            "metrics",
            F.lit("").alias("group_key"),
            F.lit(0).alias("count"),
        )
    ]
    by_dataset = {name: valid.filter(F.col("dataset_id") == name) for name in datasets}
    partials += run_concurrently(
        validated.sparkSession,
        lambda name: _compute_partial_aggregates(by_dataset[name], datasets[name]),
        by_dataset,
    )
    totals = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partials)
        .groupBy("request_no", "metrics", "group_key")
        .agg(
            F.sum("count").cast("double").alias("count"),
            F.sum("sum").alias("sum"),
            F.try_divide(F.sum("sum"), F.sum("measured")).alias("avg"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )
    metric_values = F.map_from_arrays(
        F.lit(list(EXACT_METRICS)), F.array(*EXACT_METRICS)
    )
    per_metric = totals.withColumn("metric", F.explode(F.array_distinct("metrics")))
    return per_metric.select(
        "request_no",
        "group_key",
        "metric",
        metric_values[F.col("metric")].alias("value"),
    )


def build_response_envelopes(validated: DataFrame, results: DataFrame) -> DataFrame:
    """Build one response per request with its status, results as a JSON object, a UUID and a timestamp.

    Each response is a single value and must fit in memory. For requests that group by a dimension with
    millions of values, use ``paginate_responses`` instead.
    """

    def collect_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    bodies = (
        results.groupBy("request_no", "group_key")
        .agg(collect_map("metric", "value").alias("values"))
        .groupBy("request_no")
        .agg(
            F.sum(F.size("values")).alias("n_results"),
            F.to_json(collect_map("group_key", "values")).alias("results"),
        )
    )
    return (
        validated.select("request_no", "status")
        .join(bodies, "request_no", "left")
        .fillna({"n_results": 0, "results": "{}"})
        .withColumns(
            {"request_id": F.expr("uuid()"), "processed_at": F.current_timestamp()}
        )
    )


def paginate_responses(
    validated: DataFrame, results: DataFrame, page_size: int = GROUPS_PER_PAGE
) -> DataFrame:
    """Split each request's response into pages of ``page_size`` groups, ordered by group key.

    A request with no results gets one empty page. All pages of a request share its status, page and group
    counts, UUID and timestamp. No task has to hold more than one slice of a request's groups.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one group")
    metrics = F.collect_list(F.struct("group_key", "metric", "value")).alias("results")
    groups = assign_range_slices(
        results.groupBy("request_no", "group_key").agg(metrics),
        "request_no",
        "group_key",
    )
    ranked = running_sum(groups, "rank", F.lit(1), ["request_no"], ["group_key"])
    page_no = F.floor((F.col("rank") - 1) / page_size).cast("int").alias("page_no")
    first_pages = validated.select("request_no", F.lit(0).alias("page_no"))
    pages = (
        ranked.select("request_no", page_no, "results")
        .unionByName(first_pages, allowMissingColumns=True)
        .groupBy("request_no", "page_no")
        .agg(F.sort_array(F.flatten(F.collect_list("results"))).alias("results"))
    )
    n_groups = F.coalesce("count", F.lit(0))
    headers = validated.join(
        groups.groupBy("request_no").count(), "request_no", "left"
    ).select(
        "request_no",
        "status",
        F.greatest(F.ceil(n_groups / page_size), F.lit(1)).cast("int").alias("n_pages"),
        n_groups.alias("n_groups"),
        F.expr("uuid()").alias("request_id"),
        F.current_timestamp().alias("processed_at"),
    )
    return lookup_join(pages, headers, ["request_no"], identity=["page_no"]).select(
        "request_no",
        "page_no",
        "status",
        "n_pages",
        "n_groups",
        "results",
        "request_id",
        "processed_at",
    )

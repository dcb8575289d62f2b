"""Metric requests: named aggregates of a dataset, by dimensions, over a time range."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from lakeworks.functions.amounts import is_finite
from lakeworks.functions.sketches import approx_distinct, approx_quantile
from lakeworks.functions.times import utc_day

# Wildcard value that groups by a dimension. Any other value is an equality filter on it.
GROUP_BY = "*"


@dataclass(frozen=True)
class Dataset:
    """A table or stream that metric requests can query. Timestamps without a time zone are treated as UTC."""

    rows: DataFrame
    time: str
    measure: str
    dimensions: Sequence[str]
    user: str | None = None

    def value(self) -> Column:
        """Return the measure as a double, or null if it is not finite."""
        measure = F.col(self.measure).cast("double")
        return F.when(is_finite(measure), measure)

    def users(self) -> Column:
        """Return the user identifier column."""
        if self.user is None:
            raise ValueError("the dataset has no user column")
        return F.col(self.user)

    def instant(self) -> Column:
        """Return the time column, converting ``timestamp_ntz`` values to UTC instants."""
        timestamp = F.col(self.time)
        return (
            F.make_timestamp(*_datetime_fields(timestamp), F.lit("UTC"))
            if self._is_zoneless()
            else timestamp
        )

    def between(self, start: datetime, end: datetime) -> Column:
        """Build a filter for ``[start, end)`` in the time column's own type to allow predicate pushdown."""

        def to_literal(dt: datetime) -> Column:
            ntz_literal = F.lit(dt.replace(tzinfo=None).isoformat()).cast(
                "timestamp_ntz"
            )
            return ntz_literal if self._is_zoneless() else F.lit(dt)

        return (F.col(self.time) >= to_literal(start)) & (
            F.col(self.time) < to_literal(end)
        )

    def _is_zoneless(self) -> bool:
        return isinstance(self.rows.schema[self.time].dataType, TimestampNTZType)


def _datetime_fields(timestamp: Column) -> list[Column]:
    return [
        F.extract(F.lit(unit), timestamp)
        for unit in ("year", "month", "day", "hour", "minute", "second")
    ]


METRICS: Mapping[str, Callable[[Dataset], Column]] = {
    "count": lambda _: F.count("*").alias("row_count"),
    "sum": lambda dataset: F.sum(dataset.value()).alias(f"{dataset.measure}_sum"),
    "avg": lambda dataset: F.avg(dataset.value()).alias(f"{dataset.measure}_avg"),
    "min": lambda dataset: F.min(dataset.value()).alias(f"{dataset.measure}_min"),
    "max": lambda dataset: F.max(dataset.value()).alias(f"{dataset.measure}_max"),
    "approx_users": lambda dataset: approx_distinct(dataset.users()).alias("users"),
    "approx_p50": lambda dataset: approx_quantile(dataset.value(), 0.5).alias(
        f"{dataset.measure}_p50"
    ),
    "approx_p95": lambda dataset: approx_quantile(dataset.value(), 0.95).alias(
        f"{dataset.measure}_p95"
    ),
}


@dataclass(frozen=True)
class MetricRequest:
    """A metric query. ``time_range`` is an end-exclusive ISO 8601 ``start/end`` interval, or None for all time."""

    dataset: str
    metrics: Sequence[str]
    dimensions: Mapping[str, str] = field(default_factory=dict)
    time_range: str | None = None


def _parse_range(time_range: str) -> tuple[datetime, datetime]:
    timestamps = [datetime.fromisoformat(text) for text in time_range.split("/")]
    bounds = [
        dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC) for dt in timestamps
    ]
    if len(bounds) != 2 or bounds[0] >= bounds[1]:
        raise ValueError(
            f"the time range must be 'start/end' and increase, not {time_range!r}"
        )
    return bounds[0], bounds[1]


def _require_known(kind: str, names: Sequence[str], allowed: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise ValueError(f"unknown {kind} {unknown}; choose from {sorted(allowed)}")


def answer_request(
    request: MetricRequest, datasets: Mapping[str, Dataset], per_day: bool = False
) -> DataFrame:
    """Return one row per group (and UTC ``day`` if ``per_day``) with a column per metric. Raise on unknown names."""
    _require_known("dataset", [request.dataset], list(datasets))
    dataset = datasets[request.dataset]
    _require_known("metric", request.metrics, list(METRICS))
    _require_known("dimension", list(request.dimensions), dataset.dimensions)
    if not request.metrics:
        raise ValueError("the request names no metric")

    df = dataset.rows.filter(F.col(dataset.time).isNotNull())
    if request.time_range is not None:
        df = df.filter(dataset.between(*_parse_range(request.time_range)))
    group_columns = [utc_day(dataset.instant()).alias("day")] if per_day else []
    for name, value in request.dimensions.items():
        if value == GROUP_BY:
            group_columns.append(F.col(name))
        else:
            df = df.filter(F.col(name).cast("string") == value)
    return df.groupBy(*group_columns).agg(
        *(METRICS[name](dataset) for name in dict.fromkeys(request.metrics))
    )

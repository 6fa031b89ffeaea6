"""Grouped health reports over a request table.

Every report is one ``groupBy(keys).agg(...)``: Spark aggregates partially in
each task (map-side), shuffles only one buffer per group and task, then
merges.  A hot group (say one service with a third of all rows) therefore
costs no more shuffle than a cold one.  Approximate percentiles share one
sketch per group for all requested ranks; with ``exact=True`` they are
selected by distributed counting (:mod:`svcpulse.operators.ranks`) and joined
onto the other measures of the group.

Inputs are expected to be valid rows (see
:func:`svcpulse.functions.is_valid_request`); null keys form their own group
and sort first.  Rates and means are exact and rounded half up
(:mod:`svcpulse.functions.rounding`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.functions.flags import client_error, server_error
from svcpulse.functions.percentiles import DEFAULT_ACCURACY, approx_percentiles
from svcpulse.functions.rounding import exact_mean, pct
from svcpulse.functions.timebuckets import utc_day, utc_hour
from svcpulse.operators import ranks

LATENCY_PS = (0.50, 0.95, 0.99)


def rows() -> Column:
    """Row count, including rows whose measures are null."""
    return F.count(F.lit(1))


def failures(success: str = "is_success") -> Column:
    """Rows whose success flag is false; a null flag is not a failure."""
    return F.count_if(F.col(success) == F.lit(False))


def order_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def _pct_label(p: float) -> str:
    return f"p{round(p * 100):d}"


def with_hour(df: DataFrame, ts: str = "timestamp", name: str = "hour") -> DataFrame:
    """Add the start of the UTC hour of ``ts``."""
    return df.withColumn(name, utc_hour(ts))


def with_day(df: DataFrame, ts: str = "timestamp", name: str = "day") -> DataFrame:
    """Add the UTC date of ``ts``."""
    return df.withColumn(name, utc_day(ts))


def latency_overall(
    df: DataFrame,
    keys: Sequence[str] = (),
    exact: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Count, exact mean, P50/P95/P99, min and max of latency.

    Without keys the result is exactly one row, also on empty input (count 0,
    the rest null)."""
    keys = list(keys)
    names = [f"{_pct_label(p)}_latency_ms" for p in LATENCY_PS]
    g = df.groupBy(*keys) if keys else df.groupBy()
    stats = [
        rows().alias("total_records"),
        exact_mean("latency_ms", 2).alias("mean_latency_ms"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    ]
    if exact:
        out = ranks.attach(g.agg(*stats), ranks.nearest_rank_percentiles(df, keys, "latency_ms", LATENCY_PS, names), keys)
    else:
        out = g.agg(*stats, approx_percentiles("latency_ms", LATENCY_PS, accuracy).alias("_p")).select(
            "*", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
        )
    out = out.select(*keys, "total_records", "mean_latency_ms", *names, "min_latency_ms", "max_latency_ms")
    return out.orderBy(*order_keys(keys)) if keys else out


def latency_by(
    df: DataFrame,
    keys: Sequence[str],
    exact: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
    ps: Sequence[float] = LATENCY_PS,
) -> DataFrame:
    """Per group: record_count, exact mean latency and latency percentiles."""
    keys = list(keys)
    names = [f"{_pct_label(p)}_latency_ms" for p in ps]
    stats = [rows().alias("record_count"), exact_mean("latency_ms", 2).alias("mean_latency_ms")]
    if exact:
        out = ranks.attach(
            df.groupBy(*keys).agg(*stats), ranks.nearest_rank_percentiles(df, keys, "latency_ms", ps, names), keys
        )
    else:
        out = df.groupBy(*keys).agg(*stats, approx_percentiles("latency_ms", ps, accuracy).alias("_p")).select(
            "*", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
        )
    return out.select(*keys, "record_count", "mean_latency_ms", *names).orderBy(*order_keys(keys))


def failure_by(df: DataFrame, keys: Sequence[str], worst_first: bool = False) -> DataFrame:
    """Per group: total_requests, failed_requests and failure_rate_pct.

    ``worst_first`` orders by the rounded rate descending, then the keys; the
    default orders by the keys only."""
    keys = list(keys)
    out = (
        df.groupBy(*keys)
        .agg(rows().alias("total_requests"), failures().alias("failed_requests"))
        .withColumn("failure_rate_pct", pct(F.col("failed_requests"), F.col("total_requests")))
    )
    if worst_first:
        return out.orderBy(F.col("failure_rate_pct").desc(), *order_keys(keys))
    return out.orderBy(*order_keys(keys))


def relevance_by(
    df: DataFrame, keys: Sequence[str], exact: bool = False, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per group: relevance mean, median, sample stddev, min and max (4 decimals)."""
    keys = list(keys)
    stats = [
        exact_mean("relevance_score", 4).alias("mean_relevance"),
        F.round(F.stddev_samp("relevance_score"), 4).alias("stddev_relevance"),
        F.min("relevance_score").alias("min_relevance"),
        F.max("relevance_score").alias("max_relevance"),
    ]
    if exact:
        out = ranks.attach(
            df.groupBy(*keys).agg(*stats),
            ranks.nearest_rank_percentiles(df, keys, "relevance_score", [0.5], ["median_relevance"]),
            keys,
        )
    else:
        out = df.groupBy(*keys).agg(
            *stats, approx_percentiles("relevance_score", [0.5], accuracy)[0].alias("median_relevance")
        )
    cols = ["mean_relevance", "median_relevance", "stddev_relevance", "min_relevance", "max_relevance"]
    return out.select(*keys, *cols).orderBy(*order_keys(keys))


def health_by(
    df: DataFrame,
    keys: Sequence[str],
    exact: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: request_count, mean and P95 latency, failure rate, mean relevance."""
    keys = list(keys)
    stats = [
        rows().alias("request_count"),
        exact_mean("latency_ms", 2).alias("mean_latency_ms"),
        pct(failures(), rows()).alias("failure_rate_pct"),
        exact_mean("relevance_score", 4).alias("mean_relevance"),
    ]
    if exact:
        out = ranks.attach(
            df.groupBy(*keys).agg(*stats),
            ranks.nearest_rank_percentiles(df, keys, "latency_ms", [0.95], ["p95_latency_ms"]),
            keys,
        )
    else:
        out = df.groupBy(*keys).agg(
            *stats, approx_percentiles("latency_ms", [0.95], accuracy)[0].alias("p95_latency_ms")
        )
    cols = ["request_count", "mean_latency_ms", "p95_latency_ms", "failure_rate_pct", "mean_relevance"]
    return out.select(*keys, *cols).orderBy(*order_keys(keys))


def health_by_hour(df: DataFrame, keys: Sequence[str] = (), **kw) -> DataFrame:
    """Hourly health series (UTC hours with rows; null timestamp is its own hour)."""
    return health_by(with_hour(df), [*keys, "hour"], **kw)


def health_by_day(df: DataFrame, keys: Sequence[str] = (), **kw) -> DataFrame:
    """Daily health series by UTC date."""
    return health_by(with_day(df), [*keys, "day"], **kw)


def health_by_region(
    df: DataFrame,
    keys: Sequence[str] = (),
    exact: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per region: request_count, mean, P95 and P99 latency, failure rate."""
    keys = [*keys, "region"]
    names = ["p95_latency_ms", "p99_latency_ms"]
    stats = [
        rows().alias("request_count"),
        exact_mean("latency_ms", 2).alias("mean_latency_ms"),
        pct(failures(), rows()).alias("failure_rate_pct"),
    ]
    if exact:
        out = ranks.attach(
            df.groupBy(*keys).agg(*stats),
            ranks.nearest_rank_percentiles(df, keys, "latency_ms", [0.95, 0.99], names),
            keys,
        )
    else:
        out = df.groupBy(*keys).agg(*stats, approx_percentiles("latency_ms", [0.95, 0.99], accuracy).alias("_p")).select(
            "*", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
        )
    return out.select(*keys, "request_count", "mean_latency_ms", *names, "failure_rate_pct").orderBy(
        *order_keys(keys)
    )


def status_classes_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: client (4xx) and server (5xx) error counts and shares."""
    keys = list(keys)
    out = df.groupBy(*keys).agg(
        rows().alias("total_requests"),
        F.count_if(client_error()).alias("client_errors"),
        F.count_if(server_error()).alias("server_errors"),
    )
    return out.select(
        *keys,
        "total_requests",
        "client_errors",
        "server_errors",
        pct(F.col("client_errors"), F.col("total_requests")).alias("client_error_pct"),
        pct(F.col("server_errors"), F.col("total_requests")).alias("server_error_pct"),
    ).orderBy(*order_keys(keys))


def status_code_counts(df: DataFrame, keys: Sequence[str] = ("service_name",)) -> DataFrame:
    """Rows per (keys, status_code) and their share of the keys' rows.

    The share's denominator is summed over the already aggregated counts, so
    the window only sees one row per status code of a group."""
    keys = list(keys)
    counts = df.groupBy(*keys, "status_code").agg(rows().alias("request_count"))
    w = Window.partitionBy(*keys)
    return counts.select(
        *keys,
        "status_code",
        "request_count",
        pct(F.col("request_count"), F.sum("request_count").over(w)).alias("share_pct"),
    ).orderBy(*order_keys(keys), F.col("status_code").asc_nulls_first())


# Named measures for :func:`summarize`: simple aggregates, and percentiles
# given as (column, p), which share one sketch per column.
_SIMPLE_MEASURES = {
    "request_count": lambda: rows(),
    "failed_requests": lambda: failures(),
    "failure_rate_pct": lambda: pct(failures(), rows()),
    "mean_latency_ms": lambda: exact_mean("latency_ms", 2),
    "min_latency_ms": lambda: F.min("latency_ms"),
    "max_latency_ms": lambda: F.max("latency_ms"),
    "mean_relevance": lambda: exact_mean("relevance_score", 4),
    "stddev_relevance": lambda: F.round(F.stddev_samp("relevance_score"), 4),
    "min_relevance": lambda: F.min("relevance_score"),
    "max_relevance": lambda: F.max("relevance_score"),
    "client_errors": lambda: F.count_if(client_error()),
    "server_errors": lambda: F.count_if(server_error()),
    "client_error_pct": lambda: pct(F.count_if(client_error()), rows()),
    "server_error_pct": lambda: pct(F.count_if(server_error()), rows()),
    "distinct_users": lambda: F.count_distinct("user_id"),
}
_PERCENTILE_MEASURES = {
    "p50_latency_ms": ("latency_ms", 0.50),
    "p95_latency_ms": ("latency_ms", 0.95),
    "p99_latency_ms": ("latency_ms", 0.99),
    "median_relevance": ("relevance_score", 0.50),
}
MEASURES = [*_SIMPLE_MEASURES, *_PERCENTILE_MEASURES]


def summarize(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One grouped summary with any of the named ``MEASURES``, ordered by ``by``.

    The fixed reports are presets of this: e.g. failure by endpoint is
    ``summarize(df, ["service_name", "endpoint"], ["request_count",
    "failed_requests", "failure_rate_pct"])``.  All percentile measures of a
    column come from one shared sketch."""
    by = list(by)
    unknown = [m for m in measures if m not in _SIMPLE_MEASURES and m not in _PERCENTILE_MEASURES]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; choose from {MEASURES}")
    aggs = [_SIMPLE_MEASURES[m]().alias(m) for m in measures if m in _SIMPLE_MEASURES]
    sketches: dict[str, list[float]] = {}
    for m in measures:
        if m in _PERCENTILE_MEASURES:
            col, p = _PERCENTILE_MEASURES[m]
            sketches.setdefault(col, []).append(p)
    aggs += [approx_percentiles(col, ps, accuracy).alias(f"_p_{col}") for col, ps in sketches.items()]
    g = df.groupBy(*by) if by else df.groupBy()
    out = g.agg(*aggs)
    cols = []
    for m in measures:
        if m in _PERCENTILE_MEASURES:
            col, p = _PERCENTILE_MEASURES[m]
            cols.append(F.col(f"_p_{col}")[sketches[col].index(p)].alias(m))
        else:
            cols.append(F.col(m))
    out = out.select(*by, *cols)
    return out.orderBy(*order_keys(by)) if by else out

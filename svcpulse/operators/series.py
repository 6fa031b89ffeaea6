"""Time series on a fixed grid of UTC hours.

The grid is generated, not joined: one row per hour (or per service and
hour) comes from ``explode(sequence(start, end))``, and counts aggregated from
the data are left-joined onto it by equal keys.  The grid's size is set by
the span (336 hours for two weeks), not by the data.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcpulse.functions.rounding import exact_mean, pct
from svcpulse.functions.timebuckets import utc_hour
from svcpulse.operators.health import failures, rows


def _ts(v: dt.datetime) -> F.Column:
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(v.timestamp() * 1_000_000)))


def _hours(start: dt.datetime, end: dt.datetime) -> F.Column:
    """Array of hour starts in [start, end)."""
    last = _ts(end - dt.timedelta(hours=1))
    return F.sequence(_ts(start), last, F.expr("INTERVAL 1 HOUR"))


def _in_span(start: dt.datetime, end: dt.datetime) -> F.Column:
    ts = F.col("timestamp")
    return (ts >= _ts(start)) & (ts < _ts(end))


def hourly_counts_dense(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Request and failure counts for every UTC hour in [start, end), zero-filled."""
    spark: SparkSession = df.sparkSession
    counts = (
        df.where(_in_span(start, end))
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(rows().alias("_n"), failures().alias("_f"))
    )
    grid = spark.range(1).select(F.explode(_hours(start, end)).alias("hour"))
    out = grid.join(counts, on="hour", how="left").select(
        "hour",
        F.coalesce("_n", F.lit(0)).alias("request_count"),
        F.coalesce("_f", F.lit(0)).alias("failed_requests"),
    )
    return out.withColumn(
        "failure_rate_pct", pct(F.col("failed_requests"), F.col("request_count"))
    ).orderBy("hour")


def rolling_failure_rate(
    df: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    key: str = "service_name",
    window_hours: int = 24,
) -> DataFrame:
    """Trailing ``window_hours`` failure rate per ``key`` for every hour of the span.

    Counts are aggregated per (key, hour) first.  A key's hours, as many as the
    span has at most, are gathered into a map and read out for every hour, and
    the trailing window is a row frame over that dense grid."""
    hourly = (
        df.where(_in_span(start, end) & F.col(key).isNotNull())
        .groupBy(key, utc_hour("timestamp").alias("hour"))
        .agg(rows().alias("_n"), failures().alias("_f"))
    )
    by_hour = hourly.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("_n", "_f")))).alias("_m"))
    dense = by_hour.select(key, "_m", F.explode(_hours(start, end)).alias("hour"))
    dense = dense.select(key, "hour", F.try_element_at("_m", F.col("hour")).alias("_v")).select(key, "hour", "_v.*")
    w = Window.partitionBy(key).orderBy("hour").rowsBetween(-(window_hours - 1), 0)
    out = dense.select(
        key,
        "hour",
        F.sum(F.coalesce("_n", F.lit(0))).over(w).cast("long").alias("window_requests"),
        F.sum(F.coalesce("_f", F.lit(0))).over(w).cast("long").alias("window_failures"),
    )
    return out.withColumn(
        "window_failure_pct", pct(F.col("window_failures"), F.col("window_requests"))
    ).orderBy(key, "hour")


def failure_rollup(df: DataFrame, levels: tuple[str, ...] = ("region", "service_name", "endpoint")) -> DataFrame:
    """Failure counts rolled up over ``levels`` (grand total, then each prefix).

    ``level`` is how many of the keys are grouped (0 = grand total); a null in
    a grouped key is a real value, told apart from a rolled-up one by level.
    Rows are counted once at the finest level; only those counts are rolled up."""
    finest = df.groupBy(*levels).agg(rows().alias("_n"), failures().alias("_f"))
    g = finest.rollup(*levels).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_requests"),
        F.coalesce(F.sum("_f"), F.lit(0)).alias("failed_requests"),
        F.grouping_id().alias("_gid"),
    )
    level = F.lit(len(levels)) - F.bit_count(F.col("_gid"))
    out = g.select(
        level.cast("int").alias("level"),
        *levels,
        "total_requests",
        "failed_requests",
        pct(F.col("failed_requests"), F.col("total_requests")).alias("failure_rate_pct"),
    )
    return out.orderBy("level", *[F.col(k).asc_nulls_first() for k in levels])


def week_over_week(df: DataFrame, start: dt.datetime, key: str = "service_name") -> DataFrame:
    """Traffic, failure rate and mean latency of every ``key`` and hour of the week
    from ``start``, beside those of the same hour one week earlier.

    Rows of the earlier week are counted under the hour a week later, so one
    aggregation gives both sides.  A key's hours, 168 at most, are then gathered
    into a map and read out for every hour of the week."""
    week = dt.timedelta(days=7)
    ts = F.col("timestamp")
    latest = ts >= _ts(start)
    shifted = F.timestamp_micros(F.unix_micros(ts) + F.lit(int(week.total_seconds()) * 1_000_000))

    def measures(side: F.Column, prefix: str) -> list[F.Column]:
        return [
            F.count_if(side).alias(f"{prefix}request_count"),
            pct(F.count_if(side & ~F.col("is_success")), F.count_if(side)).alias(f"{prefix}failure_rate_pct"),
            exact_mean(F.when(side, F.col("latency_ms")), 2).alias(f"{prefix}mean_latency_ms"),
        ]

    both = [*measures(F.col("_latest"), ""), *measures(~F.col("_latest"), "prior_")]
    hourly = (
        df.where(_in_span(start - week, start + week))
        .select(key, "is_success", "latency_ms", latest.alias("_latest"), utc_hour(F.when(latest, ts).otherwise(shifted)).alias("hour"))
        .groupBy(key, "hour")
        .agg(*both)
    )
    values = F.struct(*[c for c in hourly.columns if c not in (key, "hour")])
    by_hour = hourly.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("hour", values))).alias("_m"))
    dense = by_hour.select(key, "_m", F.explode(_hours(start, start + week)).alias("hour"))
    dense = dense.select(key, "hour", F.try_element_at("_m", F.col("hour")).alias("_v"))
    columns = []
    for name in ("request_count", "failure_rate_pct", "mean_latency_ms"):
        now, prior = F.col(f"_v.{name}"), F.col(f"_v.prior_{name}")
        if name == "request_count":
            now, prior = F.coalesce(now, F.lit(0)), F.coalesce(prior, F.lit(0))
        change = now - prior if name == "request_count" else F.round(now - prior, 2)
        columns += [now.alias(name), prior.alias(f"prior_{name}"), change.alias(f"change_{name}")]
    return dense.select(key, "hour", *columns).orderBy(F.col(key).asc_nulls_first(), "hour")

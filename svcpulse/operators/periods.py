"""Health over any range of days, from one stored summary per service and day.

A summary holds what adds up: rows, failures, the exact latency sum and a mergeable quantile
sketch.  Distinct callers don't add up, as one may come on several days.  So a summary counts
the day's callers by the last day on which the service had seen them before.  In a period, the
callers of a day that were last seen before the period's first day are new to it, and these
counts do add up, exactly.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.functions.rounding import mean_from_parts, pct, sum_micro
from svcpulse.functions.timebuckets import utc_day
from svcpulse.operators.health import LATENCY_PS, failures, order_keys, rows

# Size of a latency sketch: exact up to about as many rows, then within 0.01% of the rank.
SKETCH_K = 65_535


def daily_summaries(df: DataFrame, sketch_k: int = SKETCH_K) -> DataFrame:
    """One row per ``service_name`` and UTC ``day``.

    ``callers`` lists how many of the day's callers were last seen on which earlier day
    (null: never)."""
    df = df.withColumn("day", utc_day("timestamp")).where("day IS NOT NULL")
    measures = df.groupBy("service_name", "day").agg(
        rows().alias("request_count"),
        failures().alias("failed_requests"),
        sum_micro("latency_ms").alias("latency_micros"),
        F.kll_sketch_agg_double("latency_ms", F.lit(sketch_k)).alias("latency_sketch"),
    )
    # a caller counts once a day, so one with most of the requests has a few rows here
    seen = df.where("user_id IS NOT NULL").select("service_name", "user_id", "day").distinct()
    seen = seen.withColumn("before", F.lag("day").over(Window.partitionBy("service_name", "user_id").orderBy("day")))
    counted = seen.groupBy("service_name", "day", "before").agg(rows().alias("n"))
    callers = counted.groupBy(F.col("service_name").alias("_service"), F.col("day").alias("_day")).agg(F.collect_list(F.struct("before", "n")).alias("callers"))
    same = F.col("service_name").eqNullSafe(F.col("_service")) & (F.col("day") == F.col("_day"))
    return measures.join(callers, same, "left").drop("_service", "_day")


def health_by_period(summaries: DataFrame, first: dt.date, last: dt.date, sketch_k: int = SKETCH_K) -> DataFrame:
    """Health of every service in each run of days between ``first`` and ``last`` in which it has rows."""
    begins = F.explode(F.sequence(F.lit(first), "day")).alias("first_day")
    in_periods = (
        summaries.where(F.col("day").between(first, last))
        .select("*", begins)
        .select("*", F.explode(F.sequence("day", F.lit(last))).alias("last_day"))
    )
    new = F.expr("aggregate(filter(callers, c -> c.before IS NULL OR c.before < first_day), 0L, (total, c) -> total + c.n)")
    merged = in_periods.groupBy("service_name", "first_day", "last_day").agg(
        F.sum("request_count").alias("request_count"),
        F.coalesce(F.sum(new), F.lit(0)).alias("distinct_users"),
        F.sum("failed_requests").alias("_failed"),
        F.sum("latency_micros").alias("_micros"),
        F.kll_merge_agg_double("latency_sketch", F.lit(sketch_k)).alias("_sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_double("_sketch", F.array(*map(F.lit, LATENCY_PS)))
    return (
        merged.withColumn("_q", quantiles)
        .select(
            "service_name",
            "first_day",
            "last_day",
            "request_count",
            "distinct_users",
            pct(F.col("_failed"), F.col("request_count")).alias("failure_rate_pct"),
            mean_from_parts(F.col("_micros"), F.col("request_count"), 2).alias("mean_latency_ms"),
            *[F.col("_q")[i].alias(f"p{round(p * 100)}_latency_ms") for i, p in enumerate(LATENCY_PS)],
        )
        .orderBy(*order_keys(["service_name", "first_day", "last_day"]))
    )

"""When and how a service's behaviour shifted: failure levels, and distributions of its measures."""

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.functions.rounding import pct
from svcpulse.functions.timebuckets import utc_hour
from svcpulse.operators.health import failures, order_keys, rows
from svcpulse.operators.ranks import COARSE, value_cell
from svcpulse.operators.series import _in_span, _ts

# What another level has to explain; higher values give fewer shifts.
PENALTY = 10.0
# Critical value of the two-sample Kolmogorov-Smirnov test at the 1% level.
CRITICAL = 1.628


def segments(requests: np.ndarray, failed: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First positions of the segments that explain the failures of consecutive hours at least cost.

    A segment costs twice its negative log likelihood at its own failure rate, and each
    cut costs ``penalty``.  The best last cut is found for every hour in turn; beginnings
    that can't be part of a later optimum are given up."""
    n, f = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (requests, failed))

    def cost(begin: np.ndarray, end: int) -> np.ndarray:
        total, bad = n[end] - n[begin], f[end] - f[begin]
        parts = [x * np.log(np.where(x > 0, x / total, 1)) for x in (bad, total - bad)]
        return -2 * (parts[0] + parts[1])

    best, cut = np.full(len(n), -penalty), np.zeros(len(n), int)
    begins = np.array([0])
    for end in range(1, len(n)):
        without = best[begins] + cost(begins, end)
        at = int(np.argmin(without))
        best[end], cut[end] = without[at] + penalty, begins[at]
        begins = np.append(begins[without <= best[end] + 1e-6], end)
    found, end = [], len(n) - 1
    while end > 0:
        end = int(cut[end])
        found.append(end)
    return found[::-1]


def failure_segments(df: DataFrame, start: dt.datetime, end: dt.datetime, penalty: float = PENALTY) -> DataFrame:
    """Each service's stretches of hours with a steady failure rate; one without a shift has one.

    Rows are counted by hour first, so the search over a service sees its hours only."""
    hourly = (
        df.where(_in_span(start, end) & F.col("service_name").isNotNull())
        .groupBy("service_name", F.unix_seconds(utc_hour("timestamp")).alias("hour"))
        .agg(rows().alias("n"), failures().alias("f"))
    )

    def split(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour", ignore_index=True)
        first = segments(hours["n"].to_numpy(), hours["f"].to_numpy(), penalty)
        each = hours.groupby(np.searchsorted(first, hours.index, "right"))
        return each.agg(service_name=("service_name", "first"), first=("hour", "min"), last=("hour", "max"), n=("n", "sum"), f=("f", "sum"))

    found = hourly.groupBy("service_name").applyInPandas(split, "service_name string, first long, last long, n long, f long")
    return found.select(
        "service_name",
        F.timestamp_seconds("first").alias("segment_start"),
        F.timestamp_seconds(F.col("last") + 3600).alias("segment_end"),
        F.col("n").alias("request_count"),
        F.col("f").alias("failed_requests"),
        pct(F.col("f"), F.col("n")).alias("failure_rate_pct"),
    ).orderBy("service_name", "segment_start")


def distribution_drift(df: DataFrame, latest: dt.datetime, metrics: Sequence[str] = ("latency_ms", "relevance_score")) -> DataFrame:
    """Whether a service's ``metrics`` are distributed differently in the week from ``latest`` than in the week before.

    Compares the shares of rows up to each value (Kolmogorov-Smirnov).  Rows are counted by
    value; running counts start from those of coarse value cells, so the values of a busy
    service are spread over its cells."""
    week = dt.timedelta(days=7)
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m")
    both = df.where(_in_span(latest - week, latest + week)).select("service_name", (F.col("timestamp") >= _ts(latest)).alias("late"), each)
    key = ["service_name", "metric"]
    counts = (
        both.groupBy("service_name", "m.metric", "m.value")
        .agg(F.count_if(~F.col("late")).alias("a"), F.count_if("late").alias("b"))
        .withColumn("cell", value_cell(F.col("value"), COARSE))
    )
    group = Window.partitionBy(*key)
    lower = group.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.groupBy(*key, "cell").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    cells = cells.select(
        F.col("service_name").alias("_service"),
        F.col("metric").alias("_metric"),
        F.col("cell").alias("_cell"),
        *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_lower") for c in "ab"],
        *[F.sum(c).over(group).alias(f"{c}_all") for c in "ab"],
    ).where("a_all > 0 AND b_all > 0")
    same = F.col("service_name").eqNullSafe(F.col("_service")) & (F.col("metric") == F.col("_metric")) & (F.col("cell") == F.col("_cell"))
    upto = Window.partitionBy(*key, "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: (F.col(f"{c}_lower") + F.sum(c).over(upto)) / F.col(f"{c}_all") for c in "ab"}
    shares = counts.join(cells, same).select(*key, "a_all", "b_all", (share["a"] - share["b"]).alias("gap"))
    found = shares.groupBy(*key, F.col("a_all").alias("prior_count"), F.col("b_all").alias("latest_count")).agg(
        F.greatest(F.max("gap"), F.lit(0.0)).alias("rise"), F.greatest(-F.min("gap"), F.lit(0.0)).alias("fall")
    )
    a, b = F.col("prior_count").cast("double"), F.col("latest_count").cast("double")
    changed = F.greatest("rise", "fall") > CRITICAL * F.sqrt((a + b) / (a * b))
    return found.withColumn("changed", changed).orderBy(*order_keys(key))

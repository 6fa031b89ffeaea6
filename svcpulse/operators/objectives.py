"""Latency objectives: how much of a service's traffic is slower than promised, and when.

``objectives`` has one row per service (service_name, latency_objective_ms).  It is
broadcast if few rows, so the requests are counted where they lie.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.functions.rounding import pct
from svcpulse.operators.health import order_keys, rows, with_hour
from svcpulse.operators.joins import broadcast_if_small

HOUR_SECONDS = 3_600


def breaches_by_hour(df: DataFrame, objectives: DataFrame) -> DataFrame:
    """Per service and UTC hour: requests, and how many and what share exceed the objective.

    A service without an objective keeps its rows, with nulls in the columns about it."""
    goals = broadcast_if_small(objectives.select("service_name", "latency_objective_ms"))
    counted = (
        with_hour(df)
        .join(goals, on="service_name", how="left")
        .groupBy("service_name", "hour", "latency_objective_ms")
        .agg(rows().alias("request_count"), F.count_if(F.col("latency_ms") > F.col("latency_objective_ms")).alias("_slow"))
    )
    slow = F.when(F.col("latency_objective_ms").isNotNull(), F.col("_slow"))
    return counted.select(
        "service_name",
        "hour",
        "latency_objective_ms",
        "request_count",
        slow.alias("slow_requests"),
        pct(slow, F.col("request_count")).alias("slow_pct"),
    ).orderBy(*order_keys(["service_name", "hour"]))


def slow_episodes(df: DataFrame, objectives: DataFrame, allowed_pct: int = 1) -> DataFrame:
    """Longest runs of consecutive hours in which more than ``allowed_pct`` percent of a service's requests were slow.

    With one percent allowed, these are the hours whose P99 latency exceeds the
    objective.  Missed hours in a row share the difference between the hour and
    their position, which tells the runs apart; only hourly counts are ordered."""
    missed = breaches_by_hour(df, objectives).where(
        F.col("hour").isNotNull() & (F.col("slow_requests") * 100 > F.col("request_count") * allowed_pct)
    )
    position = F.row_number().over(Window.partitionBy("service_name").orderBy("hour"))
    return (
        missed.withColumn("_run", F.unix_seconds("hour") - position * HOUR_SECONDS)
        .groupBy("service_name", "_run")
        .agg(
            F.min("hour").alias("episode_start"),
            F.timestamp_seconds(F.unix_seconds(F.max("hour")) + HOUR_SECONDS).alias("episode_end"),
            rows().alias("missed_hours"),
            F.sum("request_count").alias("request_count"),
            F.sum("slow_requests").alias("slow_requests"),
            F.max("slow_pct").alias("worst_slow_pct"),
        )
        .drop("_run")
        .orderBy("service_name", "episode_start")
    )

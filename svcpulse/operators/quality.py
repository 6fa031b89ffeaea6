"""Cleaning and auditing of request tables.

Validity is a row-local rule, so keeping and quarantining rows are narrow
filters with no shuffle; the audit is one global aggregate whose partial
counts are combined from every task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.flags import success_from_status
from svcpulse.functions.rounding import pct
from svcpulse.functions.timebuckets import utc_hour
from svcpulse.functions.validity import (
    bad_latency,
    bad_relevance,
    is_valid_request,
    missing_status,
)
from svcpulse.operators.joins import broadcast_if_small


def keep_valid(df: DataFrame) -> DataFrame:
    """Rows passing the validity rule, unchanged; repeats kept.  Idempotent."""
    return df.where(is_valid_request())


def quarantine(df: DataFrame) -> DataFrame:
    """Rows failing the validity rule, with one never-null flag per check.

    Together with :func:`keep_valid` this splits the input exactly (as a
    multiset): a row is valid iff none of the three flags is set."""
    flagged = df.select(
        "*",
        bad_latency().alias("bad_latency"),
        bad_relevance().alias("bad_relevance"),
        missing_status().alias("missing_status"),
    )
    return flagged.where(F.col("bad_latency") | F.col("bad_relevance") | F.col("missing_status"))


def with_success_flag(df: DataFrame) -> DataFrame:
    """request_id, status_code and is_success recomputed from the status code."""
    return df.select("request_id", "status_code", success_from_status().alias("is_success"))


def with_hour_bucket(df: DataFrame) -> DataFrame:
    """request_id, timestamp and the start of its UTC hour."""
    return df.select("request_id", "timestamp", utc_hour("timestamp").alias("hour"))


def audit(df: DataFrame, known_status: DataFrame) -> DataFrame:
    """One-row data-quality audit (exactly one row, also for empty input).

    ``known_status`` lists the allowed codes in a ``status_code`` column; it is
    joined on the code (broadcast when its size is checked to be small)."""
    codes = known_status.select("status_code").where(F.col("status_code").isNotNull()).distinct()
    codes = broadcast_if_small(codes.withColumn("_known", F.lit(True)))
    tagged = df.join(codes, on="status_code", how="left")
    lat, rel, st = F.col("latency_ms"), F.col("relevance_score"), F.col("status_code")
    ok = F.col("is_success")
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("service_name").isNull()).alias("null_service_name"),
        F.count_if(F.col("endpoint").isNull()).alias("null_endpoint"),
        F.count_if(lat.isNull()).alias("null_latency"),
        F.count_if(st.isNull()).alias("null_status"),
        F.count_if(ok.isNull()).alias("null_success"),
        F.count_if(lat.isNotNull() & bad_latency(lat)).alias("bad_latency"),
        F.count_if(rel.isNotNull() & bad_relevance(rel)).alias("bad_relevance"),
        F.count_if(st.isNotNull() & F.col("_known").isNull()).alias("unknown_status"),
        F.count_if(ok.isNotNull() & st.isNotNull() & (ok != (st < 400))).alias("flag_mismatch"),
        F.count_distinct("service_name").alias("distinct_services"),
    )


def late_arrivals_by_hour(df: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC event hour: rows, rows received more than ``late_after_seconds``
    after their event time, their share, and the largest delay in seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    out = (
        df.where(F.col("timestamp").isNotNull())
        .select(utc_hour("timestamp").alias("hour"), delay_us.alias("_d"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("_d") > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
            F.max("_d").alias("_max_d"),
        )
    )
    return out.select(
        "hour",
        "total_rows",
        "late_rows",
        pct(F.col("late_rows"), F.col("total_rows")).alias("late_pct"),
        (F.col("_max_d") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    ).orderBy("hour")

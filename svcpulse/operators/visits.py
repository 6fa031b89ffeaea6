"""What callers went through: visits, and how long before a failure they were last served.

A monitoring probe or a bot may make a large part of all requests, so a caller's rows never
meet in one task.  They are handled in slots of time first, a caller's slot by itself, and
only one summary per slot is put in the caller's order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.operators.health import failures, rows

MICROS_PER_MINUTE = 60_000_000
# A caller's rows of so many minutes are ordered in one task.
SLOT_MINUTES = 60


def _slot(minutes: int) -> Column:
    return F.floor(F.col("_at") / F.lit(minutes * MICROS_PER_MINUTE))


def _with_time(df: DataFrame) -> DataFrame:
    """Rows that have a caller and a time, with that time in microseconds as ``_at``."""
    return df.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn("_at", F.unix_micros("timestamp"))


def sessions(df: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """One row per visit: a caller's requests without a pause of more than ``quiet_minutes``.

    Requests in one slot of that length always belong together, so they are counted
    where they lie, and only slots are compared with the one before."""
    failed = F.coalesce(~F.col("is_success"), F.lit(False))
    slots = (
        _with_time(df)
        .groupBy("user_id", _slot(quiet_minutes).alias("_slot"))
        .agg(
            F.min("_at").alias("_first"),
            # the latest time, with a failure if there is one at that time
            F.max(F.struct("_at", failed.alias("failed"))).alias("_last"),
            rows().alias("_n"),
            failures().alias("_f"),
            F.collect_set("service_name").alias("_services"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("_slot")
    pause = F.col("_first") - F.lag("_last._at").over(in_order)
    begins = F.when(pause <= quiet_minutes * MICROS_PER_MINUTE, 0).otherwise(1)
    visit = F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        slots.withColumn("_begins", begins)
        .withColumn("_visit", visit)
        .groupBy("user_id", "_visit")
        .agg(
            F.timestamp_micros(F.min("_first")).alias("session_start"),
            F.max("_last").alias("_last"),
            F.sum("_n").alias("request_count"),
            F.sum("_f").alias("failed_requests"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_services")))).cast("long").alias("service_count"),
        )
        .select(
            "user_id",
            "session_start",
            F.timestamp_micros("_last._at").alias("session_end"),
            "request_count",
            "failed_requests",
            "service_count",
            F.col("_last.failed").alias("ended_in_failure"),
        )
    )


def last_success_before_failure(df: DataFrame) -> DataFrame:
    """Every failed request with its caller's latest success before it, on any service.

    Within a slot, successes and failures are put in order.  What a caller brings along
    from earlier slots, the latest success and the failures since, comes from one summary
    per slot."""
    known = _with_time(df).where(F.col("is_success").isNotNull())
    known = known.select("request_id", "user_id", "_at", "is_success", _slot(SLOT_MINUTES).alias("_slot"))
    in_slot = Window.partitionBy("user_id", "_slot").orderBy("_at")
    failed_upto = F.count_if(~F.col("is_success")).over(in_slot.rangeBetween(Window.unboundedPreceding, 0))
    success = F.when(F.col("is_success"), F.struct("_at", F.col("_failed").alias("failed")))
    placed = known.withColumn("_failed", failed_upto).withColumn("_success", success)
    before = F.max("_success").over(in_slot.rangeBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("_before", before)

    slots = placed.groupBy("user_id", "_slot").agg(F.max("_success").alias("_success"), failures().alias("_f"))
    earlier = Window.partitionBy("user_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_f_earlier", F.coalesce(F.sum("_f").over(earlier), F.lit(0)))
    # failures up to the slot's last success, counted from the caller's first row
    total = F.when(F.col("_success").isNotNull(), F.struct("_success._at", (F.col("_f_earlier") + F.col("_success.failed")).alias("failed")))
    slots = slots.withColumn("_total", total).withColumn("_carried", F.max("_total").over(earlier))
    slots = slots.select("user_id", "_slot", "_f_earlier", "_carried")

    found = placed.where(~F.col("is_success")).join(slots, ["user_id", "_slot"])
    at = F.coalesce("_before._at", "_carried._at")
    since = F.when(F.col("_before").isNotNull(), F.col("_failed") - F.col("_before.failed")).otherwise(
        F.col("_f_earlier") + F.col("_failed") - F.coalesce("_carried.failed", F.lit(0))
    )
    return found.select(
        "request_id",
        "user_id",
        F.timestamp_micros("_at").alias("failed_at"),
        F.timestamp_micros(at).alias("last_success_at"),
        ((F.col("_at") - at) / F.lit(1_000_000.0)).alias("seconds_since_success"),
        since.alias("failures_since_success"),
    )

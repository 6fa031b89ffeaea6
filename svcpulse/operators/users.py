"""Caller and tail-latency reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.rounding import pct
from svcpulse.operators.health import failures, order_keys, rows


def distinct_users(df: DataFrame, keys=("service_name",)) -> DataFrame:
    """Rows and exact distinct non-null callers per group.

    Spark plans the distinct count in two aggregation levels (by group and
    user, then by group), each with map-side combining."""
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(rows().alias("request_count"), F.count_distinct("user_id").alias("distinct_users"))
        .orderBy(*order_keys(keys))
    )


def approx_distinct_users(df: DataFrame, keys=("service_name",), lg_k: int = 14) -> DataFrame:
    """Rows and an HLL sketch estimate of distinct non-null callers per group.

    Uses Spark's DataSketches HLL aggregate (``hll_sketch_agg``): a compact
    binary sketch per group, merged across tasks, and mergeable across tables
    or periods too.  With ``lg_k`` 14 the relative standard error is about
    0.8%, so a 5% miss is about six standard errors away.  The estimate is
    capped at the group's non-null caller rows, which it can never exceed."""
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(
            rows().alias("request_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("_u"),
            F.count("user_id").alias("_nn"),
        )
        .select(*keys, "request_count", F.least("_u", "_nn").cast("long").alias("approx_users"))
        .orderBy(*order_keys(keys))
    )


def top_users(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` callers with the most rows (ties by user id), with their
    failures and share of all rows that have a caller.

    The share's denominator is a scalar subquery (a global count), so no
    window over the whole table and no join is needed."""
    callers = df.where(F.col("user_id").isNotNull())
    # The denominator is a global count: a narrow scan and no shuffle.
    total = callers.select(F.count(F.lit(1))).scalar()
    per_user = callers.groupBy("user_id").agg(rows().alias("request_count"), failures().alias("failed_requests"))
    top = per_user.orderBy(F.col("request_count").desc(), F.col("user_id").asc()).limit(n)
    return top.select(
        "user_id",
        "request_count",
        "failed_requests",
        pct(F.col("request_count"), total).alias("share_pct"),
    ).orderBy(F.col("request_count").desc(), F.col("user_id").asc())


def shared_users(df: DataFrame) -> DataFrame:
    """Callers that two services have in common, for every pair with any.

    Callers are first counted by the set of services they use.  There are few such sets,
    so pairs are made from them and never from callers or requests."""
    known = df.where("user_id IS NOT NULL AND service_name IS NOT NULL")
    used = known.groupBy("user_id").agg(F.sort_array(F.collect_set("service_name")).alias("services"))
    sets = used.groupBy("services").agg(rows().alias("n"))
    one = sets.select("services", "n", F.explode("services").alias("service_name"))
    pairs = one.select("service_name", F.explode("services").alias("other_service"), "n").where("service_name < other_service")
    shared = pairs.groupBy("service_name", "other_service").agg(F.sum("n").alias("shared_users"))
    total = one.groupBy("service_name").agg(F.sum("n").alias("users"))
    other = total.select(F.col("service_name").alias("other_service"), F.col("users").alias("other_users"))
    return (
        shared.join(total, "service_name")
        .join(other, "other_service")
        .select(
            "service_name",
            "other_service",
            "shared_users",
            pct(F.col("shared_users"), F.col("users")).alias("share_pct"),
            pct(F.col("shared_users"), F.col("other_users")).alias("other_share_pct"),
        )
        .orderBy("service_name", "other_service")
    )


def slowest_requests(df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` request ids with the largest latency, each counted once.

    Each task folds its rows of a request into the slowest one before the
    shuffle; the top ``n`` are then taken per task and merged.  Of rows tied on
    latency the largest (service, endpoint, time) stays, non-null first."""
    order = [F.col("latency_ms").desc(), F.col("request_id").asc()]
    slowest = F.max(F.struct("latency_ms", "service_name", "endpoint", "timestamp")).alias("_r")
    return df.groupBy("request_id").agg(slowest).select("request_id", "_r.*").orderBy(*order).limit(n)


def latency_histogram(df: DataFrame, keys=("service_name",)) -> DataFrame:
    """Rows per group and power-of-two latency bucket [2^k, 2^(k+1)) ms.

    Counts per bucket are additive, so histograms of different tables or
    periods merge by summing.  ``k`` is floor(log2(latency)), corrected by one
    where floating-point log lands on the wrong side of a power of two."""
    keys = list(keys)
    lat = F.col("latency_ms")
    k0 = F.floor(F.log2(lat)).cast("int")
    k1 = F.when(F.pow(F.lit(2.0), k0) > lat, k0 - 1).when(F.pow(F.lit(2.0), k0 + 1) <= lat, k0 + 1).otherwise(k0)
    out = (
        df.select(*keys, k1.alias("_k"))
        .groupBy(*keys, "_k")
        .agg(rows().alias("request_count"))
        .select(
            *keys,
            F.pow(F.lit(2.0), F.col("_k")).alias("bucket_lower_ms"),
            F.pow(F.lit(2.0), F.col("_k") + 1).alias("bucket_upper_ms"),
            "request_count",
        )
    )
    return out.orderBy(*order_keys(keys), "bucket_lower_ms")


def merge_histograms(*histograms: DataFrame, keys=("service_name",)) -> DataFrame:
    """Sum latency histograms (of different tables or periods) bucket by bucket.

    Power-of-two buckets are the same everywhere, so merging is a union and
    one aggregation of the (small) bucket rows."""
    keys = list(keys)
    stacked = histograms[0]
    for h in histograms[1:]:
        stacked = stacked.unionByName(h)
    return (
        stacked.groupBy(*keys, "bucket_lower_ms", "bucket_upper_ms")
        .agg(F.sum("request_count").cast("long").alias("request_count"))
        .orderBy(*order_keys(keys), "bucket_lower_ms")
    )

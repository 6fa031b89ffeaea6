"""Synthesise reproducible request tables from traffic profiles.

Inputs are small profile tables (per-service traffic weight, latency and
relevance parameters, endpoints; status-code weights; region weights) and a
table of runs (run_id, num_records, seed, span_hours, end_time).  Every
generated value is a keyed draw (:mod:`svcpulse.functions.draws`) on
(seed, run_id, id), so output does not depend on partitioning.

Row ids are made without the driver and without one task per run: a run is
first split into chunks of ``chunk_rows`` ids, the chunk rows are spread over
a fixed number of partitions (an explicit count, which adaptive execution
does not coalesce), and each task expands its chunks with ``sequence``.

A weighted pick is an equi-join, not a range join: the [0, 1) interval of
each label (its cumulative weight range) is cut into ``BUCKETS`` equal buckets,
a row joins the few labels sharing its draw's bucket, and the interval test
keeps exactly one.  The bucket table has about ``BUCKETS`` + labels rows and
is broadcast after a size check.
"""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcpulse.functions import beta_sampler, draws
from svcpulse.functions.flags import success_from_status
from svcpulse.operators import default_traffic
from svcpulse.operators.fit import category_counts, latency_profiles, relevance_beta
from svcpulse.operators.joins import MAX_BROADCAST_ROWS, maybe_broadcast, row_counts
from svcpulse.session import settle

BUCKETS = 1024
# Ids are expanded in chunks of at most CHUNK_ROWS and at least MIN_CHUNK_ROWS;
# in between, a run is cut into about one chunk per partition.
CHUNK_ROWS = 1_000_000
MIN_CHUNK_ROWS = 4_096
# Chunks that one task expands, at most.
CHUNKS_PER_TASK = 4
# Latency and relevance parameters used for a service missing from the profiles.
DEFAULT_LATENCY_MU, DEFAULT_LATENCY_SIGMA = 3.5, 0.8
DEFAULT_RELEVANCE_A, DEFAULT_RELEVANCE_B = 2.0, 5.0
UNKNOWN_ENDPOINT = "/unknown"
USER_ID_RANGE = 2**31
# Smallest latency a generated row can carry, so every row passes the validity rule.
MIN_LATENCY_MS = 0.01

RUN_COLUMNS = ["run_id", "num_records", "seed", "span_hours", "end_time"]
SYNTH_COLUMNS = [
    "run_id",
    "request_id",
    "timestamp",
    "service_name",
    "endpoint",
    "latency_ms",
    "status_code",
    "is_success",
    "relevance_score",
    "region",
    "user_id",
]


def row_ids(runs: DataFrame, partitions: int | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per (run, id) with id in 0 .. num_records - 1, carrying the run's columns.

    Chunk rows are dealt round-robin over ``partitions``, an explicit count
    that adaptive execution keeps, so the expansion runs in parallel even for a
    single run.  By default it is the cluster's parallelism, or more where a
    task would get over ``CHUNKS_PER_TASK`` chunks."""
    parts = partitions
    if not parts:
        asked = runs.agg(F.sum(F.col("num_records").cast("long"))).first()[0] or 0
        parts = max(runs.sparkSession.sparkContext.defaultParallelism, math.ceil(asked / (CHUNKS_PER_TASK * chunk_rows)))
    n = F.col("num_records").cast("long")
    size = F.least(F.greatest(F.ceil(n / F.lit(parts)), F.lit(MIN_CHUNK_ROWS)), F.lit(chunk_rows)).cast("long")
    last_chunk = F.floor((n - 1) / size).cast("long")
    chunks = runs.select(
        "*",
        size.alias("_size"),
        F.explode(F.when(n > 0, F.sequence(F.lit(0).cast("long"), last_chunk))).alias("_chunk"),
    ).repartition(parts)
    lo = F.col("_chunk") * F.col("_size")
    hi = F.least(n, lo + F.col("_size")) - 1
    return chunks.select("*", F.explode(F.sequence(lo, hi)).alias("id")).drop("_chunk", "_size")


def _keys() -> tuple[Column, Column]:
    return F.col("run_id"), F.col("id")


def _u(tag: str) -> Column:
    return draws.uniform(F.col("seed"), tag, *_keys())


def label_buckets(weights: DataFrame, label: str, weight: str, buckets: int = BUCKETS, within: Sequence[str] = ()) -> DataFrame:
    """(bucket, label, lo, hi) rows covering [0, 1) by normalised cumulative weight,
    once per combination of the columns ``within``.

    The weight table is small (a lookup table); its cumulative sum is a window
    ordered by label."""
    group = Window.partitionBy(*within)
    w = group.orderBy(label)
    cum = weights.select(
        *within,
        F.col(label).alias("_label"),
        (F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, 0)) / F.sum(weight).over(group)).alias("_upto"),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(group).alias("_n"),
    )
    bounds = cum.select(
        *within,
        "_label",
        # the previous label's upper bound, so that no draw falls between two labels
        F.coalesce(F.lag("_upto").over(group.orderBy("_label")), F.lit(0.0)).alias("_lo"),
        F.when(F.col("_rn") == F.col("_n"), F.lit(2.0)).otherwise(F.col("_upto")).alias("_hi"),
    ).where(F.col("_hi") > F.col("_lo"))
    b_lo = F.floor(F.col("_lo") * buckets).cast("int")
    b_hi = F.least(F.floor(F.col("_hi") * buckets).cast("int"), F.lit(buckets - 1))
    return bounds.select(*within, "_label", "_lo", "_hi", F.explode(F.sequence(b_lo, b_hi)).alias("_bucket"))


def pick_weighted(
    df: DataFrame,
    u: Column,
    weights: DataFrame,
    label: str,
    weight: str,
    out: str,
    buckets: int = BUCKETS,
    small: bool | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: a label of ``weights`` drawn with probability weight / total,
    among those with the row's own values of ``within``.

    The bucket table has at most ``buckets`` rows per combination of ``within``,
    plus the labels; ``small`` says whether its size was already checked
    (otherwise it is checked here)."""
    table = label_buckets(weights, label, weight, buckets, within)
    if small is None:
        small = row_counts(table)[0] <= MAX_BROADCAST_ROWS
    table = maybe_broadcast(table, small)
    staged = df.select("*", u.alias("_u")).withColumn("_bucket", F.floor(F.col("_u") * buckets).cast("int"))
    joined = staged.join(table, on=["_bucket", *within], how="inner").where(
        (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    )
    return joined.withColumnRenamed("_label", out).drop("_bucket", "_u", "_lo", "_hi")


def _label_cap() -> int:
    return MAX_BROADCAST_ROWS - BUCKETS


def with_service(df: DataFrame, profiles: DataFrame, small: bool | None = None) -> DataFrame:
    return pick_weighted(
        df, _u("service"), profiles, "service_name", "traffic_weight", "service_name", small=small
    )


def with_profile(df: DataFrame, profiles: DataFrame, small: bool | None = None) -> DataFrame:
    """Attach the service's profile columns (null for a service not profiled)."""
    cols = ["service_name", "latency_mu", "latency_sigma", "relevance_a", "relevance_b", "endpoints"]
    if small is None:
        small = row_counts(profiles, cap=_label_cap())[0] <= _label_cap()
    p = maybe_broadcast(profiles.select(*cols).withColumnsRenamed({c: f"_{c}" for c in cols[1:]}), small)
    return df.join(p, on="service_name", how="left")


def with_endpoint(df: DataFrame) -> DataFrame:
    """Uniform pick among the service's endpoints; ``/unknown`` when none."""
    eps = F.col("_endpoints")
    idx = (F.floor(_u("endpoint") * F.size(eps)) + 1).cast("int")
    pick = F.when(F.size(eps) > 0, F.element_at(eps, idx))
    return df.withColumn("endpoint", F.coalesce(pick, F.lit(UNKNOWN_ENDPOINT)))


def with_latency(df: DataFrame) -> DataFrame:
    """Log-normal latency exp(mu + sigma Z) in ms, 2 decimals."""
    mu = F.coalesce(F.col("_latency_mu"), F.lit(DEFAULT_LATENCY_MU))
    sigma = F.coalesce(F.col("_latency_sigma"), F.lit(DEFAULT_LATENCY_SIGMA))
    z = draws.normal(F.col("seed"), "latency", *_keys())
    lat = F.greatest(F.round(F.exp(mu + sigma * z), 2), F.lit(MIN_LATENCY_MS))
    return df.withColumn("latency_ms", lat)


def with_relevance(df: DataFrame) -> DataFrame:
    """Beta(a, b) relevance, clamped to [0, 1], 4 decimals."""
    a = F.coalesce(F.col("_relevance_a"), F.lit(DEFAULT_RELEVANCE_A))
    b = F.coalesce(F.col("_relevance_b"), F.lit(DEFAULT_RELEVANCE_B))
    x = beta_sampler.beta(a, b, F.col("seed"), *_keys())
    return df.withColumn("relevance_score", F.round(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)), 4))


def with_status(df: DataFrame, status_weights: DataFrame, small: bool | None = None) -> DataFrame:
    out = pick_weighted(df, _u("status"), status_weights, "status_code", "weight", "status_code", small=small)
    return out.withColumn("is_success", success_from_status("status_code"))


def with_region(df: DataFrame, region_weights: DataFrame, small: bool | None = None) -> DataFrame:
    return pick_weighted(df, _u("region"), region_weights, "region", "weight", "region", small=small)


def with_timestamp(df: DataFrame) -> DataFrame:
    """Uniform whole second in [end_time - span_hours, end_time)."""
    span = F.col("span_hours").cast("long") * F.lit(3600)
    start = F.unix_seconds(F.col("end_time")) - span
    offset = F.floor(_u("timestamp") * span).cast("long")
    return df.withColumn("timestamp", F.timestamp_seconds(start + offset))


def with_user_id(df: DataFrame) -> DataFrame:
    """``user_`` + a uniform integer in [0, 2^31)."""
    n = F.floor(_u("user") * F.lit(float(USER_ID_RANGE))).cast("long")
    return df.withColumn("user_id", F.concat(F.lit("user_"), n.cast("string")))


def with_request_id(df: DataFrame) -> DataFrame:
    return df.withColumn("request_id", draws.uuid4(F.col("seed"), "request", *_keys()))


def synthetic_requests(
    runs: DataFrame,
    service_profiles: DataFrame,
    status_weights: DataFrame,
    region_weights: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """A request table per run: ``num_records`` rows drawn from the profiles."""
    ids = row_ids(runs.select(*RUN_COLUMNS), partitions)
    cap = _label_cap()
    sizes = row_counts(service_profiles, status_weights, region_weights, cap=cap)
    svc_small, status_small, region_small = (n <= cap for n in sizes)
    df = with_profile(with_service(ids, service_profiles, svc_small), service_profiles, svc_small)
    df = with_endpoint(df)
    df = with_latency(df)
    df = with_relevance(df)
    df = with_status(df, status_weights, status_small)
    df = with_region(df, region_weights, region_small)
    df = with_timestamp(df)
    df = with_user_id(df)
    df = with_request_id(df)
    return df.select(*SYNTH_COLUMNS)


def generate_requests(
    spark: SparkSession,
    num_records: int = 1_000_000,
    seed: int = 42,
    span_hours: int = 168,
    end_time: dt.datetime | None = None,
    run_id: int = 0,
    service_profiles: DataFrame | None = None,
    status_weights: DataFrame | None = None,
    region_weights: DataFrame | None = None,
) -> DataFrame:
    """A request table in one call, drawn from the default traffic unless profiles are given.

    The rows cover the ``span_hours`` before ``end_time``, by default the current hour."""
    end = end_time or dt.datetime.now(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
    run = spark.createDataFrame(
        [(run_id, num_records, seed, span_hours, end)], "run_id long, num_records long, seed long, span_hours int, end_time timestamp"
    )
    return synthetic_requests(
        run,
        service_profiles or default_traffic.service_profiles(spark),
        status_weights or default_traffic.status_weights(spark),
        region_weights or default_traffic.region_weights(spark),
    )


def twin(df: DataFrame, end_time: dt.datetime, span_hours: int, seed: int = 42) -> DataFrame:
    """As many new requests as ``df`` has, drawn from profiles fitted to it.

    Services and regions follow their observed shares; endpoints and status codes
    their shares within the service; latency and relevance the service's log-normal
    and Beta fits, or the defaults where a fit has a null.  Nulls count in no share,
    so without any service name there is nothing to draw from and no row comes out.
    Fitted parameters are kept to 6 decimals, so that the order in which
    observations were summed does not show in the rows."""
    counts = settle(df.groupBy("service_name", "endpoint", "status_code", "region").agg(F.count(F.lit(1)).alias("n")))

    def fitted(first: str, second: str) -> list[Column]:
        known = F.col(first).isNotNull() & F.col(second).isNotNull()
        return [F.when(known, F.round(c, 6)).alias(c) for c in (first, second)]

    profiles = settle(
        latency_profiles(df)
        .join(relevance_beta(df).drop("sample_count"), on="service_name", how="left")
        .select(
            "service_name",
            F.col("sample_count").alias("traffic_weight"),
            *fitted("latency_mu", "latency_sigma"),
            *fitted("relevance_a", "relevance_b"),
            F.lit(None).cast("array<string>").alias("endpoints"),
        )
    )
    named = F.col("endpoint").isNotNull()
    known = F.sum(F.when(named, F.col("n"))).over(Window.partitionBy("service_name"))
    endpoints = (
        counts.groupBy("service_name", "endpoint").agg(F.sum("n").alias("n")).withColumn("_known", known)
        .where(named | F.col("_known").isNull())
        .withColumn("endpoint", F.coalesce("endpoint", F.lit(UNKNOWN_ENDPOINT)))
    )
    statuses = counts.groupBy("service_name", "status_code").agg(F.sum("n").alias("n"))
    # without any region, all rows have none
    placed = F.max(F.col("region").isNotNull()).over(Window.partitionBy(F.lit(0)))
    regions = counts.groupBy("region").agg(F.sum("n").alias("n")).withColumn("_placed", placed)
    regions = regions.where(F.col("region").isNotNull() | ~F.col("_placed")).drop("_placed")

    end = F.timestamp_seconds(F.lit(int(end_time.timestamp())))
    run = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("num_records")).select(
        F.lit(0).alias("run_id"), "num_records", F.lit(seed).cast("long").alias("seed"), F.lit(span_hours).alias("span_hours"), end.alias("end_time")
    )
    out = with_latency(with_profile(with_service(row_ids(run), profiles), profiles))
    out = with_relevance(out)
    out = pick_weighted(out, _u("endpoint"), endpoints, "endpoint", "n", "endpoint", within=["service_name"])
    out = pick_weighted(out, _u("status"), statuses, "status_code", "n", "status_code", within=["service_name"])
    out = out.withColumn("is_success", success_from_status("status_code"))
    out = pick_weighted(out, _u("region"), regions, "region", "n", "region")
    return with_request_id(with_user_id(with_timestamp(out))).select(*SYNTH_COLUMNS[1:])


def weight_shares(weights: DataFrame, attribute: str, label: str, weight: str) -> DataFrame:
    """(attribute, label, expected_share) of a weight table, labels as text."""
    tot = F.sum(weight).over(Window.partitionBy())
    return weights.select(
        F.lit(attribute).alias("attribute"),
        F.col(label).cast("string").alias("label"),
        (F.col(weight) / tot).alias("expected_share"),
    )


def fidelity(
    synthetic: DataFrame,
    runs: DataFrame,
    service_profiles: DataFrame,
    status_weights: DataFrame,
    region_weights: DataFrame,
) -> DataFrame:
    """Observed against expected category shares per run, with a z score.

    Every listed label appears for every run: each run is repeated once per
    hash bucket, and the labels of a bucket join it there.  The generated rows
    are counted once for all attributes."""
    expected = (
        weight_shares(service_profiles, "service_name", "service_name", "traffic_weight")
        .unionByName(weight_shares(status_weights, "status_code", "status_code", "weight"))
        .unionByName(weight_shares(region_weights, "region", "region", "weight"))
    )
    labels = expected.withColumn("_b", F.pmod(F.xxhash64("attribute", "label"), F.lit(BUCKETS)))
    slots = runs.select("run_id", F.col("num_records").cast("long").alias("n"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BUCKETS - 1).cast("long"))).alias("_b"))
    grid = slots.join(labels, on="_b").drop("_b")
    observed = category_counts(synthetic, ["service_name", "status_code", "region"], ["run_id"]).withColumnRenamed("rows", "_k")
    joined = grid.join(observed, on=["run_id", "attribute", "label"], how="left")
    obs = F.coalesce(F.col("_k"), F.lit(0)).cast("double") / F.col("n")
    e = F.col("expected_share")
    return joined.select(
        "run_id",
        "attribute",
        "label",
        "expected_share",
        obs.alias("observed_share"),
        F.when((e > 0) & (e < 1), (obs - e) / F.sqrt(e * (F.lit(1.0) - e) / F.col("n"))).alias("z"),
    ).orderBy("run_id", "attribute", "label")

"""Repeated deliveries of the same request.

All three operators aggregate by ``request_id`` with Spark's partial
(map-side) aggregation instead of a window over the key: each task folds its
rows of a request into one buffer before the shuffle, so a request id that
holds a large share of the rows costs no more than any other.

Choosing "the first-received row" is done with ``min`` over a struct whose
first field is ``received_at`` and whose other fields are the remaining
columns, which picks one row deterministically (ties on ``received_at`` are
broken by the other columns), so reruns give the same row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.validity import is_valid_request
from svcpulse.operators.health import failure_by
from svcpulse.sources.tables import REQUEST_COLUMNS


def _others(key: str, order: str) -> list[str]:
    return [c for c in REQUEST_COLUMNS if c not in (key, order)]


def first_delivery(df: DataFrame, key: str = "request_id", order: str = "received_at", ties: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: a row with the earliest ``order`` value (then the smallest ``ties``), unchanged."""
    others = _others(key, order)
    picked = df.groupBy(key).agg(F.min(F.struct(order, *ties, *others)).alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.{c}") for c in REQUEST_COLUMNS])


def latest_delivery(df: DataFrame, key: str = "request_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: a row with the latest ``order`` value, unchanged."""
    others = _others(key, order)
    picked = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.{c}") for c in REQUEST_COLUMNS])


def repeated_ids(df: DataFrame) -> DataFrame:
    """Request ids carried by more than one row: how many rows, how many
    distinct versions (all columns compared; nulls and NaNs equal), and the
    first and last arrival.

    Two aggregation levels: first by the whole row (collapsing exact copies,
    with a hot id spread over its distinct versions), then by request id."""
    per_version = df.groupBy(*REQUEST_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
    )
    out = per_version.groupBy("request_id").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return out.where(F.col("row_count") > 1).orderBy(
        F.col("row_count").desc(), F.col("request_id").asc()
    )


def deduped_requests(df: DataFrame) -> DataFrame:
    """One row per request counted once: its earliest deliveries must agree on
    service_name and is_success and at least one must be valid; requests whose
    earliest deliveries disagree are left out.

    One pass per request id: ``min(struct(t, s, x))`` and
    ``max(struct(-t, s, x))`` give the smallest and largest (s, x) among the
    rows with the earliest arrival t; they are equal iff those rows agree."""
    t = F.unix_micros("received_at")
    sx = [F.col("service_name").alias("s"), F.col("is_success").alias("x")]
    agg = df.groupBy("request_id").agg(
        F.min(F.struct(t.alias("t"), *sx)).alias("lo"),
        F.max(F.struct((-t).alias("nt"), *sx)).alias("hi"),
        F.max(F.struct((-t).alias("nt"), is_valid_request().alias("v"))).alias("val"),
    )
    agree = F.col("lo.s").eqNullSafe(F.col("hi.s")) & F.col("lo.x").eqNullSafe(F.col("hi.x"))
    return agg.where(agree & F.col("val.v")).select(
        "request_id",
        F.col("lo.s").alias("service_name"),
        F.col("lo.x").alias("is_success"),
    )


def failure_by_service_deduped(df: DataFrame) -> DataFrame:
    """Failure rate per service counting each request once (see
    :func:`deduped_requests`), worst first."""
    return failure_by(deduped_requests(df), ["service_name"], worst_first=True)

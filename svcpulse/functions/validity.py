"""The validity rule applied before any health report.

A request row is usable when its latency is a finite positive number, its
relevance score is a number in [0, 1] and its status code is present.  Spark
orders NaN above every other double (so ``NaN > 0`` is true), which is why NaN
and infinity are rejected explicitly rather than through the comparisons.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def bad_latency(latency: str | Column = "latency_ms") -> Column:
    """True when latency is null, NaN, infinite or not above zero; never null."""
    x = F.col(latency) if isinstance(latency, str) else latency
    return F.coalesce(F.isnan(x) | (x <= 0) | (x >= _INF), F.lit(True))


def bad_relevance(relevance: str | Column = "relevance_score") -> Column:
    """True when relevance is null, NaN or outside [0, 1]; never null."""
    x = F.col(relevance) if isinstance(relevance, str) else relevance
    return F.coalesce(F.isnan(x) | (x < 0) | (x > 1), F.lit(True))


def missing_status(status: str | Column = "status_code") -> Column:
    """True when the status code is absent."""
    x = F.col(status) if isinstance(status, str) else status
    return x.isNull()


def is_valid_request(
    latency: str = "latency_ms",
    relevance: str = "relevance_score",
    status: str = "status_code",
) -> Column:
    """Predicate of the validity rule, written so Parquet can take the
    null and range tests as pushed filters."""
    lat = F.col(latency)
    rel = F.col(relevance)
    return (
        lat.isNotNull()
        & (lat > 0)
        & (lat < _INF)
        & ~F.isnan(lat)
        & rel.isNotNull()
        & (rel >= 0)
        & (rel <= 1)
        & ~F.isnan(rel)
        & F.col(status).isNotNull()
    )

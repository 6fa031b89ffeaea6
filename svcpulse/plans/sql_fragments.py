"""Shared pieces of the DuckDB check SQL used to test the jobs.

Each job module keeps its full DuckDB query as a top-level constant built
from these fragments; tests register the Parquet tables as views under their
names, run the query and compare it with the Spark job.
"""

# Valid request rows: finite positive latency, relevance in [0, 1], status present.
VALID_REQUESTS_CTE = """valid AS (
  SELECT * FROM requests
  WHERE latency_ms IS NOT NULL AND isfinite(latency_ms) AND latency_ms > 0
    AND relevance_score IS NOT NULL AND NOT isnan(relevance_score)
    AND relevance_score >= 0 AND relevance_score <= 1
    AND status_code IS NOT NULL
)"""


def rate(part: str, whole: str, digits: int = 2) -> str:
    """``part * 100 / whole`` rounded half up with integer arithmetic."""
    s = 10**digits
    return (
        f"CAST((2 * CAST({part} AS HUGEINT) * 100 * {s} + {whole}) // (2 * CAST({whole} AS HUGEINT)) "
        f"AS DOUBLE) / {s}"
    )


def mean(col: str, digits: int) -> str:
    """Exact mean of a non-negative column rounded half up (micro-unit sums)."""
    s = 10**digits
    return (
        f"CASE WHEN count({col}) > 0 THEN CAST((2 * sum(CAST(round({col} * 1000000) AS HUGEINT)) * {s}"
        f" + CAST(count({col}) AS HUGEINT) * 1000000) // (2 * CAST(count({col}) AS HUGEINT) * 1000000)"
        f" AS DOUBLE) / {s} END"
    )


def utc_hour(col: str = '"timestamp"') -> str:
    """Start of the UTC hour as a naive UTC TIMESTAMP."""
    return f"make_timestamp(CAST(floor(epoch_us({col}) / 3600000000.0) AS BIGINT) * 3600000000)"


def utc_day(col: str = '"timestamp"') -> str:
    return f"CAST({utc_hour(col)} AS DATE)"


FAILED = "count_if(coalesce(is_success = false, false))"

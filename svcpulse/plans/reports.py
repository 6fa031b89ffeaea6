"""Health report jobs over the request table of a folder.

Every report reads the valid rows of ``requests`` (the validity rule is a
pushed-down filter on the Parquet scan) and prunes the scan to the columns it
uses.  Reference SQL for DuckDB sits beside each job whose result SQL can state
exactly; approximate-percentile reports are tested against rank bounds instead.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.operators import health
from svcpulse.operators.quality import late_arrivals_by_hour as _late_arrivals
from svcpulse.plans.sql_fragments import (
    FAILED,
    VALID_REQUESTS_CTE,
    mean,
    rate,
    utc_day,
    utc_hour,
)
from svcpulse.sources.tables import read_requests, read_valid_requests


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return read_valid_requests(spark, folder)


# ---------------------------------------------------------------- latency


def latency_overall(spark: SparkSession, folder: str) -> DataFrame:
    """One-row latency summary of all valid requests (approximate percentiles)."""
    return health.latency_overall(_valid(spark, folder))


def latency_overall_exact(spark: SparkSession, folder: str) -> DataFrame:
    """One-row latency summary with exact nearest-rank percentiles."""
    return health.latency_overall(_valid(spark, folder), exact=True)


LATENCY_OVERALL_EXACT_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT CAST(count(*) AS BIGINT) AS total_records,
       {mean('latency_ms', 2)} AS mean_latency_ms,
       quantile_disc(latency_ms, 0.5) AS p50_latency_ms,
       quantile_disc(latency_ms, 0.95) AS p95_latency_ms,
       quantile_disc(latency_ms, 0.99) AS p99_latency_ms,
       min(latency_ms) AS min_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM valid
"""


def latency_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: count, exact mean and approximate P50/P95/P99 latency."""
    return health.latency_by(_valid(spark, folder), ["service_name"])


def latency_by_service_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: count, exact mean and exact nearest-rank P50/P95/P99 latency."""
    return health.latency_by(_valid(spark, folder), ["service_name"], exact=True)


LATENCY_BY_SERVICE_EXACT_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT service_name, CAST(count(*) AS BIGINT) AS record_count,
       {mean('latency_ms', 2)} AS mean_latency_ms,
       quantile_disc(latency_ms, 0.5) AS p50_latency_ms,
       quantile_disc(latency_ms, 0.95) AS p95_latency_ms,
       quantile_disc(latency_ms, 0.99) AS p99_latency_ms
FROM valid GROUP BY service_name ORDER BY service_name NULLS FIRST
"""


def latency_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Per (service, endpoint): count, exact mean and approximate percentiles."""
    return health.latency_by(_valid(spark, folder), ["service_name", "endpoint"])


def latency_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: count, exact mean and approximate P50/P95/P99 latency."""
    return health.latency_by(_valid(spark, folder), ["region"])


# ---------------------------------------------------------------- failures


def failure_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts and rate per service, worst first."""
    return health.failure_by(_valid(spark, folder), ["service_name"], worst_first=True)


FAILURE_BY_SERVICE_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT service_name, CAST(count(*) AS BIGINT) AS total_requests,
       CAST({FAILED} AS BIGINT) AS failed_requests,
       {rate(FAILED, 'count(*)')} AS failure_rate_pct
FROM valid GROUP BY service_name
ORDER BY failure_rate_pct DESC, service_name NULLS FIRST
"""


def worst_services(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` services with the highest failure rate (dashboard view)."""
    return failure_by_service(spark, folder).limit(n)


WORST_SERVICES_SQL = FAILURE_BY_SERVICE_SQL + "LIMIT 20\n"


def failure_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts and rate per (service, endpoint)."""
    return health.failure_by(_valid(spark, folder), ["service_name", "endpoint"])


FAILURE_BY_ENDPOINT_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT service_name, endpoint, CAST(count(*) AS BIGINT) AS total_requests,
       CAST({FAILED} AS BIGINT) AS failed_requests,
       {rate(FAILED, 'count(*)')} AS failure_rate_pct
FROM valid GROUP BY service_name, endpoint
ORDER BY service_name NULLS FIRST, endpoint NULLS FIRST
"""


def first_50_endpoints(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the endpoint failure report (dashboard view)."""
    return failure_by_endpoint(spark, folder).limit(n)


FIRST_50_ENDPOINTS_SQL = FAILURE_BY_ENDPOINT_SQL + "LIMIT 50\n"


def failure_by_service_region(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts and rate for every (service, region) with rows."""
    return health.failure_by(_valid(spark, folder), ["service_name", "region"])


FAILURE_BY_SERVICE_REGION_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT service_name, region, CAST(count(*) AS BIGINT) AS total_requests,
       CAST({FAILED} AS BIGINT) AS failed_requests,
       {rate(FAILED, 'count(*)')} AS failure_rate_pct
FROM valid GROUP BY service_name, region
ORDER BY service_name NULLS FIRST, region NULLS FIRST
"""


def failure_by_service_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily (UTC) failure counts and rate per service."""
    return health.failure_by(health.with_day(_valid(spark, folder)), ["service_name", "day"])


FAILURE_BY_SERVICE_DAY_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT service_name, {utc_day()} AS day, CAST(count(*) AS BIGINT) AS total_requests,
       CAST({FAILED} AS BIGINT) AS failed_requests,
       {rate(FAILED, 'count(*)')} AS failure_rate_pct
FROM valid GROUP BY ALL
ORDER BY service_name NULLS FIRST, day NULLS FIRST
"""


# ---------------------------------------------------------------- status classes


def status_classes_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Client (4xx) and server (5xx) error counts and shares per service."""
    return health.status_classes_by(_valid(spark, folder), ["service_name"])


def _status_classes_sql(key_sql: str, key: str) -> str:
    c4 = "count_if(status_code BETWEEN 400 AND 499)"
    c5 = "count_if(status_code BETWEEN 500 AND 599)"
    return f"""
WITH {VALID_REQUESTS_CTE}
SELECT {key_sql} AS {key}, CAST(count(*) AS BIGINT) AS total_requests,
       CAST({c4} AS BIGINT) AS client_errors, CAST({c5} AS BIGINT) AS server_errors,
       {rate(c4, 'count(*)')} AS client_error_pct, {rate(c5, 'count(*)')} AS server_error_pct
FROM valid GROUP BY ALL ORDER BY {key} NULLS FIRST
"""


STATUS_CLASSES_BY_SERVICE_SQL = _status_classes_sql("service_name", "service_name")


def status_classes_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly (UTC) client and server error counts and shares."""
    return health.status_classes_by(health.with_hour(_valid(spark, folder)), ["hour"])


STATUS_CLASSES_BY_HOUR_SQL = _status_classes_sql(utc_hour(), "hour")


def status_classes_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Client (4xx) and server (5xx) error counts and shares per region."""
    return health.status_classes_by(_valid(spark, folder), ["region"])


STATUS_CLASSES_BY_REGION_SQL = _status_classes_sql("region", "region")


def status_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (service, status code) and the code's share of the service."""
    return health.status_code_counts(_valid(spark, folder))


STATUS_CODE_COUNTS_SQL = f"""
WITH {VALID_REQUESTS_CTE},
c AS (SELECT service_name, status_code, count(*) AS n FROM valid GROUP BY ALL)
SELECT service_name, status_code, CAST(n AS BIGINT) AS request_count,
       {rate('n', 'sum(n) OVER (PARTITION BY service_name)')} AS share_pct
FROM c ORDER BY service_name NULLS FIRST, status_code
"""


# ---------------------------------------------------------------- relevance and health


def relevance_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Relevance mean, approximate median, stddev, min and max per service."""
    return health.relevance_by(_valid(spark, folder), ["service_name"])


def health_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly (UTC) health series; hours without rows are absent."""
    return health.health_by_hour(_valid(spark, folder))


def first_24_hours(spark: SparkSession, folder: str, n: int = 24) -> DataFrame:
    """The earliest ``n`` rows of the hourly health series (dashboard view)."""
    return health_by_hour(spark, folder).limit(n)


def daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily (UTC) health series."""
    return health.health_by_day(_valid(spark, folder))


def health_by_service_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly health per service."""
    return health.health_by_hour(_valid(spark, folder), keys=["service_name"])


def health_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per-region count, mean, P95/P99 latency and failure rate."""
    return health.health_by_region(_valid(spark, folder))


def health_by_region_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly (UTC) health per region, to place an incident in space and time."""
    return health.health_by_hour(_valid(spark, folder), keys=["region"])


# ---------------------------------------------------------------- arrival


def late_arrivals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per event hour: rows received more than an hour after being served."""
    return _late_arrivals(read_requests(spark, folder))


LATE_ARRIVALS_BY_HOUR_SQL = f"""
SELECT {utc_hour()} AS hour, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(epoch_us(received_at) - epoch_us("timestamp") > 3600000000) AS BIGINT) AS late_rows,
       {rate('count_if(epoch_us(received_at) - epoch_us("timestamp") > 3600000000)', 'count(*)')} AS late_pct,
       max(epoch_us(received_at) - epoch_us("timestamp")) / 1000000.0 AS max_delay_seconds
FROM requests WHERE "timestamp" IS NOT NULL
GROUP BY ALL ORDER BY hour
"""


def report_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row checking that the grouped reports' totals agree.

    The report totals are stacked as (name, value) rows and pivoted by one
    global aggregate, so no join is needed; each report is read once."""
    v = _valid(spark, folder)
    none = F.lit(None).cast("long")
    service, endpoint = health.failure_by(v, ["service_name"]), health.failure_by(v, ["service_name", "endpoint"])
    parts = [
        health.latency_overall(v).select(F.lit("overall").alias("k"), F.col("total_records").alias("total"), none.alias("failures")),
        service.select(F.lit("service"), "total_requests", "failed_requests"),
        endpoint.select(F.lit("endpoint"), "total_requests", "failed_requests"),
        health.health_by_hour(v).select(F.lit("hour"), "request_count", none),
        health.health_by_region(v).select(F.lit("region"), "request_count", none),
    ]
    stacked = reduce(DataFrame.unionAll, parts)
    names = ["overall_total", "service_total", "endpoint_total", "hour_total", "region_total",
             "service_failures", "endpoint_failures"]
    cells = [(n, *n.split("_")) for n in names]
    out = stacked.agg(
        *[F.coalesce(F.sum(F.when(F.col("k") == k, F.col(x))), F.lit(0)).cast("long").alias(n) for n, k, x in cells]
    )
    totals = [F.col(n) for n in names[:5]]
    same = totals[0] == totals[1]
    for t in totals[2:]:
        same = same & (totals[0] == t)
    return out.withColumn("consistent", same & (F.col("service_failures") == F.col("endpoint_failures")))

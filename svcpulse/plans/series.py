"""Fixed-span time series and roll-ups over the request table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from svcpulse.operators import series
from svcpulse.plans.sql_fragments import FAILED, VALID_REQUESTS_CTE, mean, rate, utc_hour
from svcpulse.sources.tables import read_valid_requests

# The span the request tables cover: two weeks of UTC hours.
SPAN_START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
SPAN_END = dt.datetime(2025, 6, 16, tzinfo=dt.timezone.utc)
LATEST_WEEK = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)


def hourly_series_dense(
    spark: SparkSession, folder: str, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END
) -> DataFrame:
    """Gap-free hourly request and failure counts over [start, end)."""
    return series.hourly_counts_dense(read_valid_requests(spark, folder), start, end)


_SPAN_SQL = "\"timestamp\" >= TIMESTAMPTZ '2025-06-02 00:00:00+00' AND \"timestamp\" < TIMESTAMPTZ '2025-06-16 00:00:00+00'"
_GRID_SQL = ("SELECT unnest(generate_series(TIMESTAMP '2025-06-02 00:00:00', TIMESTAMP '2025-06-15 23:00:00', "
             "INTERVAL 1 HOUR)) AS hour")

HOURLY_SERIES_DENSE_SQL = f"""
WITH {VALID_REQUESTS_CTE},
c AS (SELECT {utc_hour()} AS hour, count(*) AS n, {FAILED} AS f FROM valid WHERE {_SPAN_SQL} GROUP BY ALL),
g AS ({_GRID_SQL})
SELECT g.hour, CAST(coalesce(n, 0) AS BIGINT) AS request_count, CAST(coalesce(f, 0) AS BIGINT) AS failed_requests,
       CASE WHEN coalesce(n, 0) > 0 THEN {rate('f', 'n')} END AS failure_rate_pct
FROM g LEFT JOIN c USING (hour) ORDER BY g.hour
"""


def rolling_24h_failure_by_service(
    spark: SparkSession, folder: str, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END
) -> DataFrame:
    """Trailing 24-hour failure rate per service for every hour of the span."""
    return series.rolling_failure_rate(read_valid_requests(spark, folder), start, end)


ROLLING_24H_FAILURE_BY_SERVICE_SQL = f"""
WITH {VALID_REQUESTS_CTE},
c AS (SELECT service_name, {utc_hour()} AS hour, count(*) AS n, {FAILED} AS f
      FROM valid WHERE {_SPAN_SQL} AND service_name IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT service_name FROM c),
g AS ({_GRID_SQL}),
d AS (SELECT s.service_name, g.hour, coalesce(c.n, 0) AS n, coalesce(c.f, 0) AS f
      FROM s CROSS JOIN g LEFT JOIN c ON c.service_name = s.service_name AND c.hour = g.hour),
w AS (SELECT service_name, hour,
        sum(n) OVER (PARTITION BY service_name ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS wn,
        sum(f) OVER (PARTITION BY service_name ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS wf
      FROM d)
SELECT service_name, hour, CAST(wn AS BIGINT) AS window_requests, CAST(wf AS BIGINT) AS window_failures,
       CASE WHEN wn > 0 THEN {rate('wf', 'wn')} END AS window_failure_pct
FROM w ORDER BY service_name, hour
"""


def failure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts and rates rolled up region > service > endpoint."""
    return series.failure_rollup(read_valid_requests(spark, folder))


FAILURE_ROLLUP_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT CAST(3 - bit_count(GROUPING(region, service_name, endpoint)) AS INTEGER) AS level,
       region, service_name, endpoint, CAST(count(*) AS BIGINT) AS total_requests,
       CAST({FAILED} AS BIGINT) AS failed_requests, {rate(FAILED, 'count(*)')} AS failure_rate_pct
FROM valid GROUP BY ROLLUP (region, service_name, endpoint)
ORDER BY level, region NULLS FIRST, service_name NULLS FIRST, endpoint NULLS FIRST
"""


def health_week_over_week(spark: SparkSession, folder: str, start: dt.datetime = LATEST_WEEK) -> DataFrame:
    """Every service's hours of the week from ``start`` against the same hours one week earlier."""
    return series.week_over_week(read_valid_requests(spark, folder), start)


HEALTH_WEEK_OVER_WEEK_SQL = f"""
WITH {VALID_REQUESTS_CTE},
c AS (SELECT service_name, {utc_hour()} AS hour, count(*) AS n, {rate(FAILED, 'count(*)')} AS f, {mean('latency_ms', 2)} AS m
      FROM valid WHERE {_SPAN_SQL} GROUP BY ALL),
s AS (SELECT DISTINCT service_name FROM c),
g AS (SELECT hour FROM ({_GRID_SQL}) WHERE hour >= TIMESTAMP '2025-06-09 00:00:00')
SELECT s.service_name, g.hour,
       coalesce(a.n, 0) AS request_count, coalesce(b.n, 0) AS prior_request_count, coalesce(a.n, 0) - coalesce(b.n, 0) AS change_request_count,
       a.f AS failure_rate_pct, b.f AS prior_failure_rate_pct, round(a.f - b.f, 2) AS change_failure_rate_pct,
       a.m AS mean_latency_ms, b.m AS prior_mean_latency_ms, round(a.m - b.m, 2) AS change_mean_latency_ms
FROM s CROSS JOIN g
LEFT JOIN c a ON a.service_name IS NOT DISTINCT FROM s.service_name AND a.hour = g.hour
LEFT JOIN c b ON b.service_name IS NOT DISTINCT FROM s.service_name AND b.hour = g.hour - INTERVAL 7 DAY
ORDER BY s.service_name NULLS FIRST, g.hour
"""

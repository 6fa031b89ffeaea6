"""Jobs that compare a service with itself over time."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from svcpulse.operators import drivers, forecast, periods, shifts
from svcpulse.plans.series import _SPAN_SQL, LATEST_WEEK, SPAN_END, SPAN_START
from svcpulse.plans.sql_fragments import FAILED, VALID_REQUESTS_CTE, mean, rate, utc_day
from svcpulse.session import job_dir
from svcpulse.sources.tables import read_valid_requests


def store_daily_summaries(spark: SparkSession, folder: str, out_dir: str | None = None) -> str:
    """Write one summary per service and UTC day (replaced on rerun) and return the table's path."""
    path = f"{job_dir(spark, 'daily_summaries', folder, out_dir)}/summaries"
    periods.daily_summaries(read_valid_requests(spark, folder)).write.mode("overwrite").parquet(path)
    return path


def health_by_period(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every service's health in each run of days of the span, answered from stored daily summaries."""
    summaries = spark.read.parquet(store_daily_summaries(spark, folder, out_dir))
    return periods.health_by_period(summaries, SPAN_START.date(), SPAN_END.date() - dt.timedelta(days=1))


HEALTH_BY_PERIOD_SQL = f"""
WITH {VALID_REQUESTS_CTE},
d AS (SELECT unnest(range(14)) AS i),
p AS (SELECT DATE '2025-06-02' + CAST(a.i AS INTEGER) AS first_day, DATE '2025-06-02' + CAST(b.i AS INTEGER) AS last_day FROM d a JOIN d b ON a.i <= b.i),
r AS (SELECT *, {utc_day()} AS day FROM valid WHERE {_SPAN_SQL})
SELECT service_name, first_day, last_day, count(*) AS request_count, count(DISTINCT user_id) AS distinct_users,
       {rate(FAILED, 'count(*)')} AS failure_rate_pct, {mean('latency_ms', 2)} AS mean_latency_ms,
       quantile_disc(latency_ms, 0.5), quantile_disc(latency_ms, 0.95), quantile_disc(latency_ms, 0.99)
FROM r JOIN p ON r.day BETWEEN first_day AND last_day
GROUP BY ALL ORDER BY service_name NULLS FIRST, first_day, last_day
"""


def failure_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each service's failure rate moved to another level and stayed there."""
    return shifts.failure_segments(read_valid_requests(spark, folder), SPAN_START, SPAN_END)


def quality_drift_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Whether latencies or relevance scores are distributed differently than a week earlier, even at equal means."""
    return shifts.distribution_drift(read_valid_requests(spark, folder), LATEST_WEEK)


QUALITY_DRIFT_BY_SERVICE_SQL = f"""
WITH {VALID_REQUESTS_CTE},
r AS (SELECT service_name, "timestamp" >= TIMESTAMPTZ '2025-06-09 00:00:00+00' AS late, latency_ms, relevance_score FROM valid WHERE {_SPAN_SQL}),
m AS (SELECT service_name, late, 'latency_ms' AS metric, latency_ms AS value FROM r UNION ALL SELECT service_name, late, 'relevance_score', relevance_score FROM r),
c AS (SELECT service_name, metric, value, count_if(NOT late) AS a, count_if(late) AS b FROM m GROUP BY ALL),
s AS (SELECT *, sum(a) OVER (g ORDER BY value) AS a_upto, sum(b) OVER (g ORDER BY value) AS b_upto, sum(a) OVER g AS a_all, sum(b) OVER g AS b_all
      FROM c WINDOW g AS (PARTITION BY service_name, metric)),
k AS (SELECT service_name, metric, CAST(a_all AS BIGINT) AS a, CAST(b_all AS BIGINT) AS b, max(a_upto / a_all - b_upto / b_all) AS rise, max(b_upto / b_all - a_upto / a_all) AS fall
      FROM s WHERE a_all > 0 AND b_all > 0 GROUP BY ALL)
SELECT *, greatest(rise, fall) > 1.628 * sqrt((a + b) / (a * b)) AS changed FROM k ORDER BY service_name NULLS FIRST, metric
"""


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every service's expected requests per hour of the coming week, and of the latest week beside its counts."""
    return forecast.hourly_forecast(read_valid_requests(spark, folder), SPAN_START, LATEST_WEEK)


def failure_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Services, endpoints, regions, callers and combinations of them that fail at least twice as often as the rest."""
    return drivers.failure_drivers(read_valid_requests(spark, folder))


_SET = "(service_name IS NOT NULL)::INT + (endpoint IS NOT NULL)::INT + (region IS NOT NULL)::INT + (user_id IS NOT NULL)::INT"
_PART = " AND ".join(f"(b.{c} IS NULL OR b.{c} = s.{c})" for c in drivers.ATTRIBUTES)
_KNOWN = " AND ".join(f"({c} IS NOT NULL OR grouping({c}) = 1)" for c in drivers.ATTRIBUTES)

FAILURE_DRIVERS_SQL = f"""
WITH {VALID_REQUESTS_CTE},
t AS (SELECT count(*) AS total, {FAILED} AS failed FROM valid),
p AS (SELECT service_name, endpoint, region, user_id, count(*) AS n, {FAILED} AS f
      FROM valid GROUP BY CUBE (service_name, endpoint, region, user_id) HAVING {_KNOWN}),
s AS (SELECT p.*, total - n AS others, failed - f AS others_failed, {_SET} AS size FROM p, t
      WHERE f > 0 AND f * 100 >= failed AND total > n AND f * (total - n) >= 2 * (failed - f) * n)
SELECT service_name, endpoint, region, user_id, n AS request_count, CAST(f AS BIGINT) AS failed_requests, {rate('f', 'n')} AS failure_rate_pct,
       CASE WHEN others_failed > 0 THEN (f / n) / (others_failed / others) END AS risk_ratio
FROM s WHERE size > 0 AND NOT EXISTS (SELECT 1 FROM s b WHERE b.size > 0 AND b.size < s.size AND {_PART})
"""

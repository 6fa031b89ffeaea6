"""Jobs that hold the valid requests against each service's latency objective (table ``service_objectives``)."""

from pyspark.sql import DataFrame, SparkSession

from svcpulse.operators import objectives
from svcpulse.plans.sql_fragments import VALID_REQUESTS_CTE, rate, utc_hour
from svcpulse.sources.tables import read_table, read_valid_requests


def slo_breaches_by_service_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests slower than the objective per service and hour, for error-budget tracking."""
    return objectives.breaches_by_hour(read_valid_requests(spark, folder), read_table(spark, folder, "service_objectives"))


_SLOW = "count_if(latency_ms > latency_objective_ms)"

SLO_BREACHES_BY_SERVICE_HOUR_SQL = f"""
WITH {VALID_REQUESTS_CTE},
h AS (SELECT service_name, {utc_hour()} AS hour, latency_objective_ms, count(*) AS n, {_SLOW} AS s
      FROM valid LEFT JOIN service_objectives USING (service_name) GROUP BY ALL)
SELECT service_name, hour, latency_objective_ms, CAST(n AS BIGINT) AS request_count,
       CASE WHEN latency_objective_ms IS NOT NULL THEN CAST(s AS BIGINT) END AS slow_requests,
       CASE WHEN latency_objective_ms IS NOT NULL THEN {rate('s', 'n')} END AS slow_pct
FROM h ORDER BY service_name NULLS FIRST, hour NULLS FIRST
"""


def slow_episodes_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of consecutive hours whose P99 latency missed the objective, for incident review."""
    return objectives.slow_episodes(read_valid_requests(spark, folder), read_table(spark, folder, "service_objectives"))


SLOW_EPISODES_BY_SERVICE_SQL = f"""
WITH {VALID_REQUESTS_CTE},
h AS (SELECT service_name, {utc_hour()} AS hour, count(*) AS n, {_SLOW} AS s
      FROM valid JOIN service_objectives USING (service_name) WHERE "timestamp" IS NOT NULL GROUP BY ALL),
m AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY service_name ORDER BY hour)) AS run FROM h WHERE s * 100 > n)
SELECT service_name, min(hour) AS episode_start, max(hour) + INTERVAL 1 HOUR AS episode_end,
       CAST(count(*) AS BIGINT) AS missed_hours, CAST(sum(n) AS BIGINT) AS request_count,
       CAST(sum(s) AS BIGINT) AS slow_requests, max({rate('s', 'n')}) AS worst_slow_pct
FROM m GROUP BY service_name, run ORDER BY service_name, episode_start
"""

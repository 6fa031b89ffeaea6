"""Caller, tail-latency and histogram jobs over the valid request rows."""

from pyspark.sql import DataFrame, SparkSession

from svcpulse.operators import users, visits
from svcpulse.plans.ingest import LINES_CTE, read_request_lines
from svcpulse.plans.sql_fragments import FAILED, VALID_REQUESTS_CTE, rate
from svcpulse.sources.request_lines import accepted_requests, parse_request_lines
from svcpulse.sources.tables import read_valid_requests


def distinct_users_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct callers per service."""
    return users.distinct_users(read_valid_requests(spark, folder))


DISTINCT_USERS_BY_SERVICE_SQL = f"""
WITH {VALID_REQUESTS_CTE}
SELECT service_name, CAST(count(*) AS BIGINT) AS request_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users
FROM valid GROUP BY service_name ORDER BY service_name NULLS FIRST
"""


def approx_distinct_users_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct callers (HLL sketches) per service."""
    return users.approx_distinct_users(read_valid_requests(spark, folder))


def top_users(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` callers with the most valid requests."""
    return users.top_users(read_valid_requests(spark, folder), n)


TOP_USERS_SQL = f"""
WITH {VALID_REQUESTS_CTE},
u AS (SELECT user_id, count(*) AS n, {FAILED} AS f FROM valid WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT sum(n) AS total FROM u)
SELECT user_id, CAST(n AS BIGINT) AS request_count, CAST(f AS BIGINT) AS failed_requests,
       {rate('n', 'total')} AS share_pct
FROM u, t ORDER BY n DESC, user_id LIMIT 20
"""


def users_shared_by_services(spark: SparkSession, folder: str) -> DataFrame:
    """How many callers each pair of services has in common: whom an outage of one also keeps from the other."""
    return users.shared_users(read_valid_requests(spark, folder))


USERS_SHARED_BY_SERVICES_SQL = f"""
WITH {VALID_REQUESTS_CTE},
u AS (SELECT DISTINCT user_id, service_name FROM valid WHERE user_id IS NOT NULL AND service_name IS NOT NULL),
t AS (SELECT service_name, count(*) AS n FROM u GROUP BY ALL),
p AS (SELECT a.service_name AS one, b.service_name AS other, count(*) AS n
      FROM u a JOIN u b ON a.user_id = b.user_id AND a.service_name < b.service_name GROUP BY ALL)
SELECT one AS service_name, other AS other_service, p.n AS shared_users,
       {rate('p.n', 'x.n')} AS share_pct, {rate('p.n', 'y.n')} AS other_share_pct
FROM p JOIN t x ON x.service_name = one JOIN t y ON y.service_name = other ORDER BY one, other
"""


def slowest_requests(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` slowest distinct requests."""
    return users.slowest_requests(read_valid_requests(spark, folder), n)


SLOWEST_REQUESTS_SQL = f"""
WITH {VALID_REQUESTS_CTE},
top AS (
  SELECT request_id, latency_ms, service_name, endpoint, "timestamp" FROM valid
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY latency_ms DESC,
      service_name DESC NULLS LAST, endpoint DESC NULLS LAST, "timestamp" DESC NULLS LAST) = 1)
SELECT * FROM top ORDER BY latency_ms DESC, request_id LIMIT 100
"""


def latency_histogram_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Power-of-two latency histogram per service."""
    return users.latency_histogram(read_valid_requests(spark, folder))


def _histogram_sql(tables: str, source: str) -> str:
    return f"""
WITH {tables},
k0 AS (SELECT service_name, latency_ms, CAST(floor(log2(latency_ms)) AS INTEGER) AS k FROM ({source})),
k1 AS (SELECT service_name,
         CASE WHEN pow(2.0, k) > latency_ms THEN k - 1 WHEN pow(2.0, k + 1) <= latency_ms THEN k + 1 ELSE k END AS k
       FROM k0)
SELECT service_name, pow(2.0, k) AS bucket_lower_ms, pow(2.0, k + 1) AS bucket_upper_ms,
       CAST(count(*) AS BIGINT) AS request_count
FROM k1 GROUP BY service_name, k ORDER BY service_name NULLS FIRST, bucket_lower_ms
"""


LATENCY_HISTOGRAM_BY_SERVICE_SQL = _histogram_sql(VALID_REQUESTS_CTE, "SELECT * FROM valid")


def latency_histogram_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One latency histogram per service over both request sources: the landed requests and the raw collector lines."""
    lines = accepted_requests(parse_request_lines(read_request_lines(spark, folder)))
    return users.merge_histograms(latency_histogram_by_service(spark, folder), users.latency_histogram(lines))


LATENCY_HISTOGRAM_MERGE_SQL = _histogram_sql(
    f"{VALID_REQUESTS_CTE}, {LINES_CTE}",
    "SELECT service_name, latency_ms FROM valid UNION ALL SELECT service_name, latency_ms FROM r WHERE outcome = 'accepted'",
)


def caller_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each caller's visits: requests without a pause of more than 30 minutes, and whether they ended in a failure."""
    return visits.sessions(read_valid_requests(spark, folder))


CALLER_SESSIONS_SQL = f"""
WITH {VALID_REQUESTS_CTE},
r AS (SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY user_id ORDER BY "timestamp") > 1800000000 AS pause
      FROM valid WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT *, count_if(coalesce(pause, true)) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit FROM r),
e AS (SELECT *, max("timestamp") OVER (PARTITION BY user_id, visit) AS ends FROM s)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS request_count,
       CAST({FAILED} AS BIGINT) AS failed_requests, count(DISTINCT service_name) AS service_count,
       bool_or("timestamp" = ends AND coalesce(NOT is_success, false)) AS ended_in_failure
FROM e GROUP BY user_id, visit
"""


def last_success_before_failure(spark: SparkSession, folder: str) -> DataFrame:
    """For every failed request, when its caller was last served, and how many failures the caller has had since."""
    return visits.last_success_before_failure(read_valid_requests(spark, folder))


LAST_SUCCESS_BEFORE_FAILURE_SQL = f"""
WITH {VALID_REQUESTS_CTE},
r AS (SELECT request_id, user_id, "timestamp" AS ts, is_success FROM valid
      WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND is_success IS NOT NULL),
f AS (SELECT *, max(CASE WHEN is_success THEN ts END) OVER (PARTITION BY user_id ORDER BY ts
          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS served,
        count_if(NOT is_success) OVER (PARTITION BY user_id ORDER BY ts) AS failed FROM r),
upto AS (SELECT DISTINCT user_id, ts, failed FROM f WHERE is_success)
SELECT f.request_id, f.user_id, f.ts AS failed_at, f.served AS last_success_at,
       (epoch_us(f.ts) - epoch_us(f.served)) / 1000000.0 AS seconds_since_success,
       CAST(f.failed - coalesce(upto.failed, 0) AS BIGINT) AS failures_since_success
FROM f LEFT JOIN upto ON upto.user_id = f.user_id AND upto.ts = f.served WHERE NOT f.is_success
"""

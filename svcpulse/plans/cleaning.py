"""Cleaning, auditing and de-duplication jobs over the request table."""

from pyspark.sql import DataFrame, SparkSession

from svcpulse.operators import dedupe, quality
from svcpulse.plans.sql_fragments import VALID_REQUESTS_CTE, rate, utc_hour
from svcpulse.session import job_dir
from svcpulse.sources.tables import read_requests, read_table

_ALL = ('request_id, "timestamp", service_name, endpoint, latency_ms, status_code, is_success, '
        "relevance_score, region, user_id, received_at")

_VALID_EXPR = """(latency_ms IS NOT NULL AND isfinite(latency_ms) AND latency_ms > 0
    AND relevance_score IS NOT NULL AND NOT isnan(relevance_score)
    AND relevance_score >= 0 AND relevance_score <= 1 AND status_code IS NOT NULL)"""


def valid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request rows passing the validity rule, unchanged, repeats kept."""
    return quality.keep_valid(read_requests(spark, folder))


VALID_REQUESTS_SQL = f"WITH {VALID_REQUESTS_CTE} SELECT {_ALL} FROM valid"


def quarantine_invalid_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write rows failing the validity rule, flagged by check, to a quarantine
    table (replaced on rerun) and return that table."""
    path = job_dir(spark, "quarantine_invalid_requests", folder, out_dir)
    quality.quarantine(read_requests(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


QUARANTINE_INVALID_REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT {_ALL},
    coalesce(latency_ms IS NULL OR isnan(latency_ms) OR latency_ms <= 0 OR isinf(latency_ms), true) AS bad_latency,
    coalesce(relevance_score IS NULL OR isnan(relevance_score) OR relevance_score < 0 OR relevance_score > 1, true) AS bad_relevance,
    status_code IS NULL AS missing_status
  FROM requests)
WHERE bad_latency OR bad_relevance OR missing_status
"""


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data-quality audit of the request table against the known status codes."""
    return quality.audit(read_requests(spark, folder), read_table(spark, folder, "status_weights"))


QUALITY_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count_if(service_name IS NULL) AS BIGINT) AS null_service_name,
  CAST(count_if(endpoint IS NULL) AS BIGINT) AS null_endpoint,
  CAST(count_if(latency_ms IS NULL) AS BIGINT) AS null_latency,
  CAST(count_if(status_code IS NULL) AS BIGINT) AS null_status,
  CAST(count_if(is_success IS NULL) AS BIGINT) AS null_success,
  CAST(count_if(latency_ms IS NOT NULL AND (isnan(latency_ms) OR latency_ms <= 0 OR isinf(latency_ms))) AS BIGINT) AS bad_latency,
  CAST(count_if(relevance_score IS NOT NULL AND (isnan(relevance_score) OR relevance_score < 0 OR relevance_score > 1)) AS BIGINT) AS bad_relevance,
  CAST(count_if(status_code IS NOT NULL AND status_code NOT IN (SELECT status_code FROM status_weights)) AS BIGINT) AS unknown_status,
  CAST(count_if(is_success IS NOT NULL AND status_code IS NOT NULL AND is_success <> (status_code < 400)) AS BIGINT) AS flag_mismatch,
  CAST(count(DISTINCT service_name) AS BIGINT) AS distinct_services
FROM requests
"""


def success_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's success flag recomputed from its status code."""
    return quality.with_success_flag(read_requests(spark, folder))


SUCCESS_FLAG_SQL = "SELECT request_id, status_code, status_code < 400 AS is_success FROM requests"


def hour_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the start of the UTC hour it was served in."""
    return quality.with_hour_bucket(read_requests(spark, folder))


HOUR_BUCKET_SQL = f'SELECT request_id, "timestamp", {utc_hour()} AS hour FROM requests'


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request id: its first-received delivery."""
    return dedupe.first_delivery(read_requests(spark, folder))


# Ties on the earliest received_at are broken by the other columns in order,
# nulls first, as the job's struct minimum does.
_TIE_BREAK = ", ".join(
    f"{c} NULLS FIRST"
    for c in ['"timestamp"', "service_name", "endpoint", "latency_ms", "status_code", "is_success",
              "relevance_score", "region", "user_id"]
)

DEDUPE_REQUESTS_SQL = f"""
SELECT {_ALL} FROM requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, {_TIE_BREAK}) = 1
"""


def repeated_request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids delivered more than once, with versions and arrival window."""
    return dedupe.repeated_ids(read_requests(spark, folder))


REPEATED_REQUEST_IDS_SQL = f"""
WITH v AS (SELECT {_ALL}, count(*) AS n FROM requests GROUP BY ALL)
SELECT request_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM v GROUP BY request_id HAVING sum(n) > 1
ORDER BY row_count DESC, request_id
"""


def failure_by_service_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per service counting each request once after dedupe."""
    return dedupe.failure_by_service_deduped(read_requests(spark, folder))


FAILURE_BY_SERVICE_DEDUPED_SQL = f"""
WITH e AS (
  SELECT *, {_VALID_EXPR} AS ok FROM requests
  QUALIFY received_at = min(received_at) OVER (PARTITION BY request_id)),
r AS (
  SELECT request_id, count(DISTINCT (service_name, is_success)) AS k, bool_or(ok) AS v,
         any_value(service_name) AS service_name, any_value(is_success) AS is_success
  FROM e GROUP BY request_id)
SELECT service_name, CAST(count(*) AS BIGINT) AS total_requests,
       CAST(count_if(coalesce(is_success = false, false)) AS BIGINT) AS failed_requests,
       {rate('count_if(coalesce(is_success = false, false))', 'count(*)')} AS failure_rate_pct
FROM r WHERE k = 1 AND v GROUP BY service_name
ORDER BY failure_rate_pct DESC, service_name NULLS FIRST
"""

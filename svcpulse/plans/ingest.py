"""Jobs that bring other tables into the request schema: events and raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from svcpulse.operators.health import failure_by
from svcpulse.operators.quality import keep_valid
from svcpulse.operators.templates import line_templates
from svcpulse.plans.sql_fragments import FAILED, rate
from svcpulse.session import job_dir
from svcpulse.sources import events as ev
from svcpulse.sources import request_lines as rl
from svcpulse.sources.tables import read_table, table_path

# Declared schema of the raw line table, so no schema inference is needed.
REQUEST_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REQUEST_LINES_SCHEMA).parquet(table_path(folder, "request_lines"))


# ---------------------------------------------------------------- events


def conform_events_to_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The event table mapped onto the request schema, one row per event."""
    return ev.conform_events(read_table(spark, folder, "events"))


_EVENTS_SQL = """e AS (
  SELECT event_id, ts, user_id, event_type, value,
         TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS k FROM events),
c AS (
  SELECT CAST(event_id AS VARCHAR) AS request_id,
         ts AS "timestamp",
         'svc-' || CAST(((user_id % 10) + 10) % 10 AS VARCHAR) AS service_name,
         '/ep-' || CAST(((k % 4) + 4) % 4 AS VARCHAR) AS endpoint,
         CAST(value AS DOUBLE) AS latency_ms,
         CAST(CASE WHEN event_type = 'error' THEN [400, 404, 500, 502, 503][CAST(((k % 5) + 5) % 5 AS INTEGER) + 1]
              WHEN event_type = 'signup' THEN 201 ELSE 200 END AS INTEGER) AS status_code,
         CAST(k AS DOUBLE) / 100 AS relevance_score,
         'region-' || CAST(((event_id % 5) + 5) % 5 AS VARCHAR) AS region,
         'user_' || CAST(user_id AS VARCHAR) AS user_id
  FROM e)"""

CONFORM_EVENTS_TO_REQUESTS_SQL = f"""
WITH {_EVENTS_SQL}
SELECT request_id, "timestamp", service_name, endpoint, latency_ms, status_code,
       status_code < 400 AS is_success, relevance_score, region, user_id
FROM c
"""


def failure_by_service_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per service over the conformed, valid event rows."""
    conformed = keep_valid(conform_events_to_requests(spark, folder))
    return failure_by(conformed, ["service_name"], worst_first=True)


FAILURE_BY_SERVICE_FROM_EVENTS_SQL = f"""
WITH {_EVENTS_SQL},
valid AS (SELECT *, status_code < 400 AS is_success FROM c
  WHERE latency_ms IS NOT NULL AND isfinite(latency_ms) AND latency_ms > 0
    AND relevance_score IS NOT NULL AND NOT isnan(relevance_score)
    AND relevance_score >= 0 AND relevance_score <= 1 AND status_code IS NOT NULL)
SELECT service_name, CAST(count(*) AS BIGINT) AS total_requests, CAST({FAILED} AS BIGINT) AS failed_requests,
       {rate(FAILED, 'count(*)')} AS failure_rate_pct
FROM valid GROUP BY service_name ORDER BY failure_rate_pct DESC, service_name NULLS FIRST
"""


# ---------------------------------------------------------------- raw lines


def ingest_request_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw collector lines in one pass and land them partitioned by
    outcome: ``lines/outcome=accepted`` is the request table, the other
    outcome partitions are the quarantine (line_id, text, reason).  Returns
    the landed request table; a rerun replaces everything.

    One scan, one parse and one write, with no cached intermediate: every
    task writes each of its lines straight into its outcome's folder."""
    base = job_dir(spark, "ingest_request_lines", folder, out_dir)
    parsed = rl.parse_request_lines(read_request_lines(spark, folder))
    rl.landed_lines(parsed).write.mode("overwrite").partitionBy("outcome").parquet(f"{base}/lines")
    return read_landed_requests(spark, base)


def _landed(spark: SparkSession, base: str) -> DataFrame:
    # Read with the declared shape: a run over no lines leaves no data files.
    schema = rl.landed_lines(rl.parse_request_lines(spark.createDataFrame([], REQUEST_LINES_SCHEMA))).schema
    return spark.read.schema(schema).parquet(f"{base}/lines")


def read_landed_requests(spark: SparkSession, base: str) -> DataFrame:
    """The request table landed by :func:`ingest_request_lines` under ``base``."""
    return rl.accepted_requests(_landed(spark, base))


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The rejected lines landed by :func:`ingest_request_lines` under ``base``."""
    return rl.rejected_lines(_landed(spark, base))


def malformed_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector: lines accepted and rejected by kind of rejection."""
    return rl.outcome_counts(rl.parse_request_lines(read_request_lines(spark, folder)))


# Every line with its parsed fields and outcome, as table ``r``.
LINES_CTE = r"""t AS (SELECT line_id, collector, received_at, trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS s
      FROM request_lines),
o AS (SELECT *, coalesce(json_valid(s), false) AND s LIKE '%}' AS obj FROM t),
o2 AS (SELECT *, obj AND json_type(CASE WHEN obj THEN s ELSE '0' END) = 'OBJECT' AS isobj FROM o),
f AS (SELECT line_id, collector, received_at, isobj,
        CASE WHEN isobj THEN s END AS j FROM o2),
p AS (SELECT line_id, collector, received_at, isobj,
        json_extract_string(j, '$.request_id') AS request_id,
        json_extract_string(j, '$.timestamp') AS ts_text,
        json_extract_string(j, '$.service_name') AS service_name,
        json_extract_string(j, '$.endpoint') AS endpoint,
        TRY_CAST(json_extract_string(j, '$.latency_ms') AS DOUBLE) AS latency_ms,
        TRY_CAST(json_extract_string(j, '$.status_code') AS INTEGER) AS status_code,
        TRY_CAST(json_extract_string(j, '$.is_success') AS BOOLEAN) AS is_success,
        TRY_CAST(json_extract_string(j, '$.relevance_score') AS DOUBLE) AS relevance_score,
        json_extract_string(j, '$.region') AS region,
        json_extract_string(j, '$.user_id') AS user_id
      FROM f),
q AS (SELECT *,
        CASE WHEN regexp_matches(ts_text, '^-?[0-9]+$') THEN CAST(epoch_ms(TRY_CAST(ts_text AS BIGINT)) AS TIMESTAMPTZ)
             WHEN regexp_matches(ts_text, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS ts
      FROM p),
r AS (SELECT *,
        CASE WHEN NOT isobj THEN 'not_json'
             WHEN request_id IS NULL OR ts IS NULL THEN 'missing_key'
             WHEN NOT (latency_ms IS NOT NULL AND isfinite(latency_ms) AND latency_ms > 0
                       AND relevance_score IS NOT NULL AND NOT isnan(relevance_score)
                       AND relevance_score >= 0 AND relevance_score <= 1 AND status_code IS NOT NULL)
               THEN 'invalid_value'
             ELSE 'accepted' END AS outcome
      FROM q)"""

INGEST_REQUEST_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, request_id, ts AS "timestamp", service_name, endpoint, latency_ms, status_code, is_success,
       relevance_score, region, user_id, received_at
FROM r WHERE outcome = 'accepted'
"""

MALFORMED_LINES_REPORT_SQL = f"""
WITH {LINES_CTE}
SELECT collector, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count_if(outcome = 'accepted') AS BIGINT) AS accepted,
       CAST(count_if(outcome = 'not_json') AS BIGINT) AS not_json,
       CAST(count_if(outcome = 'missing_key') AS BIGINT) AS missing_key,
       CAST(count_if(outcome = 'invalid_value') AS BIGINT) AS invalid_value
FROM r GROUP BY collector ORDER BY collector NULLS FIRST
"""


def rejected_line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected collector lines by common template, with the collectors that ship them, most lines first."""
    return line_templates(rl.rejected_lines(rl.parse_request_lines(read_request_lines(spark, folder))))

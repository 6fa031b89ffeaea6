"""The full run over real traffic: from raw collector lines to reports and a scorecard."""

from pyspark.sql import DataFrame, SparkSession

from svcpulse.operators.bundle import report_bundle, shared_input, write_bundle
from svcpulse.operators.dedupe import first_delivery
from svcpulse.operators.health import summarize
from svcpulse.plans.ingest import LINES_CTE, ingest_request_lines
from svcpulse.plans.sql_fragments import FAILED, mean, rate
from svcpulse.session import job_dir


def report_run_from_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None, persist: bool = False, partition: bool = False
) -> DataFrame:
    """Ingest the collector lines, count each request once, write the seven health
    reports, and return a scorecard per service.

    Below the output folder, ``ingest`` holds the accepted and the rejected lines
    (see :func:`svcpulse.plans.ingest.read_quarantine`), ``requests`` the first
    delivery of every request and ``reports`` the reports; a rerun replaces them.
    ``persist`` caches the requests while the reports are made, and ``partition``
    deals them out by service and region first."""
    base = job_dir(spark, "report_run_from_lines", folder, out_dir)
    accepted = ingest_request_lines(spark, folder, out_dir=f"{base}/ingest")
    requests = first_delivery(accepted, ties=["line_id"])
    requests.write.mode("overwrite").parquet(f"{base}/requests")
    kept = spark.read.schema(requests.schema).parquet(f"{base}/requests")
    with shared_input(kept, persist=persist, partition_by=["service_name", "region"] if partition else ()) as shared:
        write_bundle(report_bundle(shared), f"{base}/reports")
    measures = ["request_count", "failed_requests", "failure_rate_pct", "mean_latency_ms", "p95_latency_ms", "mean_relevance"]
    return summarize(kept, ["service_name"], measures).withColumnRenamed("request_count", "total_requests")


# P95 is exact here; the job's own may lie one rank off in groups of up to 10,000 rows.
REPORT_RUN_FROM_LINES_SQL = f"""
WITH {LINES_CTE},
once AS (SELECT * FROM r WHERE outcome = 'accepted'
         QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, line_id) = 1)
SELECT service_name, CAST(count(*) AS BIGINT) AS total_requests, CAST({FAILED} AS BIGINT) AS failed_requests,
       {rate(FAILED, 'count(*)')} AS failure_rate_pct, {mean('latency_ms', 2)} AS mean_latency_ms,
       quantile_disc(latency_ms, 0.95) AS p95_latency_ms, {mean('relevance_score', 4)} AS mean_relevance
FROM once GROUP BY service_name ORDER BY service_name NULLS FIRST
"""

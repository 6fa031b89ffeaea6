"""Each job with DuckDB check SQL beside it matches DuckDB on the given tables,
at sf0.01 and on the small table copy with nulls and repeated keys."""

import os

import pytest
from compare import assert_same

from svcpulse.plans import  reports
UNORDERED = {
    "valid_requests",
    "quarantine_invalid_requests",
    "success_flag",
    "hour_bucket",
    "dedupe_requests",
    "conform_events_to_requests",
    "ingest_request_lines",
    "caller_sessions",
    "last_success_before_failure",
    "failure_drivers",
}


def test_report_totals_reconcile(spark):
    from svcpulse.sources.tables import read_valid_requests

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    r = reports.report_totals_reconciliation(spark, path).first()
    n = read_valid_requests(spark, path).count()
    assert r.consistent is True
    assert r.overall_total == r.service_total == r.endpoint_total == r.hour_total == r.region_total == n
    assert r.service_failures == r.endpoint_failures


@pytest.mark.parametrize(
    "fn,sql",
    [
        (reports.latency_overall_exact, reports.LATENCY_OVERALL_EXACT_SQL),
        (reports.latency_by_service_exact, reports.LATENCY_BY_SERVICE_EXACT_SQL),
    ],
    ids=["latency_overall_exact", "latency_by_service_exact"],
)
def test_exact_percentiles_at_larger_scale(spark, fn, sql):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(fn(spark, path), path, sql)

"""Physical plans: pushed filters, pruned scans, no Python in reports, one sketch per column."""

import io
import os
import re
from contextlib import redirect_stdout

from svcpulse.plans import reports, synthesis


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_plan_shape(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(reports.latency_by_service(spark, folder))
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(latency_ms), GreaterThan(latency_ms,0.0)" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "request_id" not in schema and "user_id" not in schema and "received_at" not in schema
    # The three latency percentiles come from one sketch.
    assert len(re.findall(r"partial_percentile_approx\(latency_ms", plan)) == 1
    # One hash exchange on the group key (plus the range exchange of the final order).
    assert len(re.findall(r"Exchange\b.*\n.*hashpartitioning", plan)) <= 1


def test_failure_report_uses_hash_aggregation(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(reports.failure_by_service(spark, folder))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "EvalPython" not in plan


def test_synthesis_moves_no_data_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(synthesis.synth_region(spark, folder))
    # Only chunk rows are dealt round-robin; lookups are broadcast.
    assert "RoundRobinPartitioning" in plan
    assert "hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan


def test_exact_percentiles_join_on_equal_keys(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for job in (reports.latency_overall_exact, reports.latency_by_service_exact, synthesis.synthetic_health_by_region):
        plan = _plan(job(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

"""Grouped health reports against DuckDB: counts, means and rates exactly, percentiles by their rank."""

import os

import numpy as np
import pytest
from compare import _close, duck_rows, spark_rows
from test_percentiles import _rank_ok

from svcpulse.plans import reports
from svcpulse.plans.sql_fragments import FAILED, VALID_REQUESTS_CTE, mean, rate, utc_day, utc_hour

HEALTH = {
    "request_count": "count(*)",
    "mean_latency_ms": mean("latency_ms", 2),
    "failure_rate_pct": rate(FAILED, "count(*)"),
    "mean_relevance": mean("relevance_score", 4),
}
LATENCY = {"record_count": "count(*)", "mean_latency_ms": mean("latency_ms", 2)}
PERCENTILES = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
CASES = [
    (reports.daily_health, {"day": utc_day()}, HEALTH, None),
    (reports.first_24_hours, {"hour": utc_hour()}, HEALTH, 24),
    (reports.health_by_service_hour, {"service_name": "service_name", "hour": utc_hour()}, HEALTH, None),
    (reports.health_by_region_hour, {"region": "region", "hour": utc_hour()}, HEALTH, None),
    (reports.latency_by_endpoint, {"service_name": "service_name", "endpoint": "endpoint"}, LATENCY, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,keys,measures,limit", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_values(spark, job, keys, measures, limit, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {**keys, **measures}
    columns = ", ".join(f"{sql} AS {name}" for name, sql in exact.items())
    order = ", ".join(f"{k} NULLS FIRST" for k in keys)
    sql = f"WITH {VALID_REQUESTS_CTE}, g AS (SELECT {columns}, list(latency_ms) AS all_latencies FROM valid GROUP BY {', '.join(keys.values())}) SELECT * FROM g ORDER BY {order}"
    want = duck_rows(path, sql)[:limit]
    df = job(spark, path)
    got = spark_rows(df)
    assert len(got) == len(want) > 0
    for row, expected in zip(got, want):
        named = dict(zip(df.columns, row))
        assert all(_close(named[c], v) for c, v in zip(exact, expected)), (named, expected[:-1])
        for column, p in PERCENTILES.items():
            assert column not in named or _rank_ok(np.array(expected[-1]), named[column], p), (named, column)

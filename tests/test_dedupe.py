"""Repeated deliveries: first and latest delivery, repeated ids, deduped failures."""

import datetime as dt
import math

from fixtures import REQUEST_SCHEMA

from svcpulse.operators import dedupe

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def t(s):
    return T0 + dt.timedelta(seconds=s)


def row(rid, rec, svc="s", ok=True, lat=10.0):
    return (rid, T0, svc, "/x", lat, 200 if ok else 500, ok, 0.5, "r", "u", t(rec))


def test_first_and_latest(spark):
    df = spark.createDataFrame(
        [row("a", 5), row("a", 1, lat=11.0), row("a", 9, lat=12.0), row("b", 3), row("b", 3)], REQUEST_SCHEMA
    )
    first = {r.request_id: r.latency_ms for r in dedupe.first_delivery(df).collect()}
    latest = {r.request_id: r.latency_ms for r in dedupe.latest_delivery(df).collect()}
    assert first == {"a": 11.0, "b": 10.0} and latest == {"a": 12.0, "b": 10.0}


def test_repeated_ids_versions_with_nan(spark):
    df = spark.createDataFrame(
        [row("a", 1, lat=math.nan), row("a", 1, lat=math.nan), row("a", 2), row("b", 1), row("c", 1, svc=None), row("c", 1, svc=None)],
        REQUEST_SCHEMA,
    )
    got = [(r.request_id, r.row_count, r.versions) for r in dedupe.repeated_ids(df).collect()]
    assert got == [("a", 3, 2), ("c", 2, 1)]


def test_deduped_failures(spark):
    df = spark.createDataFrame(
        [
            row("a", 1, ok=False), row("a", 2, ok=True),          # earliest is a failure
            row("b", 1, ok=True), row("b", 1, ok=False),          # earliest rows disagree: left out
            row("c", 1, lat=-1.0), row("c", 1, lat=5.0),          # one valid earliest row is enough
            row("d", 1, lat=-1.0), row("d", 2, lat=5.0),          # earliest is invalid: left out
        ],
        REQUEST_SCHEMA,
    )
    got = [tuple(r) for r in dedupe.failure_by_service_deduped(df).collect()]
    assert got == [("s", 2, 1, 50.0)]


def test_histograms_merge_like_the_union(spark):
    from svcpulse.operators.users import latency_histogram, merge_histograms

    a = spark.createDataFrame([("s", 1.0), ("s", 3.0), ("s", 0.3), (None, 8.0)], "service_name string, latency_ms double")
    b = spark.createDataFrame([("s", 2.0), ("t", 1024.0), (None, 15.99)], "service_name string, latency_ms double")
    merged = [tuple(r) for r in merge_histograms(latency_histogram(a), latency_histogram(b)).collect()]
    whole = [tuple(r) for r in latency_histogram(a.unionByName(b)).collect()]
    assert merged == whole
    assert (None, 8.0, 16.0, 2) in whole and ("s", 0.25, 0.5, 1) in whole and ("s", 2.0, 4.0, 2) in whole


def test_approx_distinct_users_within_five_percent(spark):
    import os

    from svcpulse.plans import callers

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {r.service_name: (r.request_count, r.distinct_users) for r in callers.distinct_users_by_service(spark, folder).collect()}
    approx = callers.approx_distinct_users_by_service(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        n, d = exact[r.service_name]
        assert r.request_count == n
        assert abs(r.approx_users - d) <= 0.05 * d and r.approx_users <= n

"""Validity rule, quarantine, audit and row-wise flags on odd rows."""

import math

from fixtures import TRAFFIC, at, requests_df
from pyspark.sql import functions as F

from svcpulse.operators import quality


def test_validity_boundaries(spark):
    base = list(TRAFFIC[0])

    def row(i, lat, rel, status):
        r = list(base)
        r[0], r[4], r[7], r[5] = f"r{i}", lat, rel, status
        return tuple(r)

    data = [
        row(1, 0.0, 0.5, 200),
        row(2, None, 0.5, 200),
        row(3, math.nan, 0.5, 200),
        row(4, math.inf, 0.5, 200),
        row(5, -1.0, 0.5, 200),
        row(6, 1.0, 0.0, 200),
        row(7, 1.0, 1.0, 200),
        row(8, 1.0, 1.0001, 200),
        row(9, 1.0, math.nan, 200),
        row(10, 1.0, 0.5, None),
        row(11, 1.0, -0.1, 200),
    ]
    df = requests_df(spark, data)
    assert sorted(r.request_id for r in quality.keep_valid(df).collect()) == ["r6", "r7"]
    q = {r.request_id: (r.bad_latency, r.bad_relevance, r.missing_status) for r in quality.quarantine(df).collect()}
    assert q["r1"] == (True, False, False)
    assert q["r3"] == (True, False, False)
    assert q["r9"] == (False, True, False)
    assert q["r10"] == (False, False, True)
    assert len(q) == 9
    # Valid rows and quarantined rows split the input exactly.
    assert quality.keep_valid(df).count() + quality.quarantine(df).count() == df.count()
    # Keeping valid rows twice is the same as once.
    assert quality.keep_valid(quality.keep_valid(df)).count() == 2


def test_success_flag_boundaries(spark):
    df = spark.createDataFrame([("a", 399), ("b", 400), ("c", 0), ("d", 999), ("e", None)], "request_id string, status_code int")
    got = {r.request_id: r.is_success for r in quality.with_success_flag(df).collect()}
    assert got == {"a": True, "b": False, "c": True, "d": False, "e": None}


def test_hour_bucket_law(spark):
    df = requests_df(spark, TRAFFIC).where("timestamp IS NOT NULL").withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 59 MINUTES 59.5 SECONDS"))
    for r in quality.with_hour_bucket(df).collect():
        assert r.hour <= r.timestamp
        assert (r.timestamp - r.hour).total_seconds() < 3600
        assert r.hour.minute == 0 and r.hour.second == 0


def test_audit_counts_odd_rows(spark):
    data = list(TRAFFIC) + [
        ("x1", at(3), None, None, None, None, None, 1.5, "r", "u"),
        ("x2", at(3), "maps", "/tiles", -1.0, 999, True, math.nan, "r", "u"),
        ("x3", at(3), "maps ", "/tiles", 1.0, 200, False, 0.5, "r", "u"),
    ]
    df = requests_df(spark, data)
    known = spark.createDataFrame([(c,) for c in (200, 201, 404, 429, 503)], "status_code int")
    r = quality.audit(df, known).collect()[0].asDict()
    assert r == {
        "total_rows": 10,
        "null_service_name": 2,
        "null_endpoint": 2,
        "null_latency": 1,
        "null_status": 1,
        "null_success": 2,
        "bad_latency": 1,
        "bad_relevance": 2,
        "unknown_status": 1,
        "flag_mismatch": 2,
        "distinct_services": 4,
    }
    empty = quality.audit(df.limit(0), known).collect()
    assert len(empty) == 1 and empty[0].total_rows == 0 and empty[0].distinct_services == 0

"""Approximate percentiles stay within ceil(n / 10000) ranks of the nearest rank."""

import math
import os

import numpy as np
import pytest

from svcpulse.functions.timebuckets import utc_hour
from svcpulse.plans import reports
from svcpulse.sources.tables import read_valid_requests


def _rank_ok(values: np.ndarray, got: float, p: float) -> bool:
    v = np.sort(values)
    n = len(v)
    target = math.ceil(p * n)
    slack = math.ceil(n / 10000)
    lo, hi = max(target - slack, 1), min(target + slack, n)
    return bool(v[lo - 1] <= got <= v[hi - 1])


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_overall_and_service_percentiles(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    valid = read_valid_requests(spark, folder).select("service_name", "latency_ms").toPandas()
    o = reports.latency_overall(spark, folder).collect()[0]
    lat = valid.latency_ms.to_numpy()
    for p, col in [(0.5, "p50_latency_ms"), (0.95, "p95_latency_ms"), (0.99, "p99_latency_ms")]:
        assert _rank_ok(lat, o[col], p), (p, o[col])
    for r in reports.latency_by_service(spark, folder).collect():
        group = valid[valid.service_name.isna()] if r.service_name is None else valid[valid.service_name == r.service_name]
        for p, col in [(0.5, "p50_latency_ms"), (0.95, "p95_latency_ms"), (0.99, "p99_latency_ms")]:
            assert _rank_ok(group.latency_ms.to_numpy(), r[col], p), (r.service_name, p)


def test_hourly_p95(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    valid = read_valid_requests(spark, folder).select(utc_hour("timestamp").alias("hour"), "latency_ms").toPandas()
    for r in reports.health_by_hour(spark, folder).collect():
        if r.hour is None:
            group = valid[valid.hour.isna()]
        else:
            group = valid[valid.hour == np.datetime64(r.hour.replace(tzinfo=None))]
        assert len(group) == r.request_count
        assert _rank_ok(group.latency_ms.to_numpy(), r.p95_latency_ms, 0.95)


def test_nearest_rank_selection_brute_force(spark):
    from svcpulse.operators.ranks import nearest_rank_percentiles

    rng = np.random.default_rng(7)
    rows = []
    sizes = {"hot": 5000, "tiny": 1, "two": 2, None: 37, "ties": 400, "signed": 300}
    for g, n in sizes.items():
        if g == "ties":
            vals = rng.integers(0, 5, n).astype(float)
        elif g == "signed":
            vals = np.round(rng.normal(0, 50, n), 3)
            vals[:20] = 0.0
        else:
            vals = np.round(rng.lognormal(3, 1.5, n), 2)
        rows += [(g, float(v)) for v in vals]
    rows += [("hot", float("nan")), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = [0.01, 0.07, 0.5, 0.95, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(ps))]
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", ps, names).collect()}
    assert set(got) == set(sizes)
    for g in sizes:
        vals = np.sort([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        n = len(vals)
        for i, p in enumerate(ps):
            from decimal import Decimal

            r = max(1, math.ceil(Decimal(repr(p)) * n))
            assert got[g][names[i]] == vals[r - 1], (g, p)


def test_nearest_rank_without_keys_and_with_infinities(spark):
    from svcpulse.operators.ranks import nearest_rank_percentiles

    vals = [float("-inf"), -3.0, 0.0, 0.0, 1e-300, 2.5, 7.0, float("inf"), float("inf")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = nearest_rank_percentiles(df, [], "v", [0.1, 0.5, 0.9, 1.0], ["a", "b", "c", "d"]).first()
    assert (r.a, r.b, r.c, r.d) == (float("-inf"), 1e-300, float("inf"), float("inf"))

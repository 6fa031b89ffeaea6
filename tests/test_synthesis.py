"""Synthesis: exact counts, deterministic draws, and distributions within
five standard errors, on run and profile tables built here (including odd
runs of 0 and 1 rows and a service without a profile)."""

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from svcpulse.functions import beta_sampler
from svcpulse.operators import synth

END = dt.datetime(2025, 6, 16, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    runs = spark.createDataFrame(
        [(1, 40000, 42, 24, END), (2, 0, 7, 24, END), (3, 1, 7, 168, END), (4, 5000, 9, 2, END)],
        "run_id long, num_records long, seed long, span_hours int, end_time timestamp",
    )
    profiles = spark.createDataFrame(
        [
            ("alpha", 0.6, 3.0, 0.5, 2.0, 5.0, ["/a1", "/a2"]),
            ("beta", 0.3, 4.5, 1.2, 1.5, 4.5, ["/b1", "/b2", "/b3"]),
            ("gamma", 0.1, 2.0, 0.4, 0.7, 0.9, ["/g1"]),
        ],
        "service_name string, traffic_weight double, latency_mu double, latency_sigma double, "
        "relevance_a double, relevance_b double, endpoints array<string>",
    )
    status = spark.createDataFrame([(200, 0.9), (404, 0.06), (500, 0.04), (302, 0.0)], "status_code int, weight double")
    regions = spark.createDataFrame([("r1", 2.0), ("r2", 1.0), ("r3", 1.0)], "region string, weight double")
    gen = synth.synthetic_requests(runs, profiles, status, regions).cache()
    yield runs, profiles, status, regions, gen
    gen.unpersist()


def _within(count, n, w, k=5.0):
    return abs(count / n - w) <= k * math.sqrt(w * (1 - w) / n) + 1e-12


def test_row_ids_exact(spark, tables):
    runs = tables[0]
    ids = synth.row_ids(runs, partitions=5)
    got = {r["run_id"]: (r["n"], r["lo"], r["hi"], r["d"]) for r in ids.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"), F.count_distinct("id").alias("d")
    ).collect()}
    assert got == {1: (40000, 0, 39999, 40000), 3: (1, 0, 0, 1), 4: (5000, 0, 4999, 5000)}


def test_fidelity_lists_every_label(tables):
    runs, profiles, status, regions, gen = tables
    runs = runs.where("num_records > 1000")
    found = synth.fidelity(gen, runs, profiles, status, regions).toPandas()
    assert len(found) == 2 * (3 + 4 + 3) and (found.z.abs().dropna() < 5).all()
    assert found.groupby(["run_id", "attribute"])[["expected_share", "observed_share"]].sum().sub(1).abs().max().max() < 1e-9
    first = found[(found.run_id == 1) & (found.label == "r1")].iloc[0]
    assert first.expected_share == 0.5 and first.observed_share == gen.where("run_id = 1 AND region = 'r1'").count() / 40000
    unused = found[found.label == "302"]
    assert (unused.observed_share == 0).all() and unused.z.isna().all()


def test_large_runs_get_more_tasks(spark, tables):
    ids = synth.row_ids(tables[0], chunk_rows=100)
    assert ids.rdd.getNumPartitions() == math.ceil(45001 / (synth.CHUNKS_PER_TASK * 100))
    assert ids.select("run_id", "id").distinct().count() == 45001


def test_full_run_reports_accepted_runs(spark, tables, tmp_path):
    from svcpulse.operators.bundle import REPORT_NAMES
    from svcpulse.plans import synthesis

    _, profiles, status, regions, _ = tables
    asked = {1: 2500, 2: synthesis.MIN_RUN_RECORDS - 1, 3: synthesis.MIN_RUN_RECORDS}
    runs = spark.createDataFrame(
        [(i, n, 5, 24, END) for i, n in asked.items()], "run_id long, num_records long, seed long, span_hours int, end_time timestamp"
    )
    for name, table in {"synth_runs": runs, "service_profiles": profiles, "status_weights": status, "region_weights": regions}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    result = synthesis.report_run_synthetic(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in result] == [(1, True, 2500), (2, False, None), (3, True, 1000)]
    counts = {"overall_latency": "total_records", "per_service_latency": "record_count", "failure_rates_by_service": "total_requests",
              "failure_rates_by_endpoint": "total_requests", "hourly_metrics": "request_count", "region_metrics": "request_count"}
    for name in REPORT_NAMES:
        report = spark.read.parquet(f"{tmp_path}/out/reports/{name}")
        assert {r.run_id for r in report.select("run_id").distinct().collect()} == {1, 3}, name
        if name in counts:
            totals = report.groupBy("run_id").agg(F.sum(counts[name]).alias("n")).collect()
            assert {r.run_id: r.n for r in totals} == {1: 2500, 3: 1000}, name


def test_rows_are_valid_and_counted(tables):
    gen = tables[4]
    assert {r.run_id: r["count"] for r in gen.groupBy("run_id").count().collect()} == {1: 40000, 3: 1, 4: 5000}
    bad = gen.where(
        ~((F.col("latency_ms") > 0) & F.col("relevance_score").between(0, 1) & F.col("status_code").isNotNull())
    )
    assert bad.count() == 0


def test_same_rows_under_other_partitioning(spark, tables):
    runs, profiles, status, regions, gen = tables
    other = synth.synthetic_requests(runs, profiles, status, regions, partitions=3)
    assert gen.exceptAll(other).count() == 0 and other.exceptAll(gen).count() == 0


def test_category_shares(tables):
    gen = tables[4].where("run_id = 1")
    n = 40000
    for attr, weights in [
        ("service_name", {"alpha": 0.6, "beta": 0.3, "gamma": 0.1}),
        ("status_code", {200: 0.9, 404: 0.06, 500: 0.04, 302: 0.0}),
        ("region", {"r1": 0.5, "r2": 0.25, "r3": 0.25}),
    ]:
        counts = {r[attr]: r["count"] for r in gen.groupBy(attr).count().collect()}
        assert set(counts) <= set(weights)
        for label, w in weights.items():
            assert _within(counts.get(label, 0), n, w), (attr, label)


def test_endpoints_latency_relevance(tables):
    gen = tables[4].where("run_id = 1").toPandas()
    eps = {"alpha": ["/a1", "/a2"], "beta": ["/b1", "/b2", "/b3"], "gamma": ["/g1"]}
    params = {"alpha": (3.0, 0.5, 2.0, 5.0), "beta": (4.5, 1.2, 1.5, 4.5), "gamma": (2.0, 0.4, 0.7, 0.9)}
    for svc, g in gen.groupby("service_name"):
        m = len(g)
        assert set(g.endpoint) <= set(eps[svc])
        for e in eps[svc]:
            assert _within((g.endpoint == e).sum(), m, 1 / len(eps[svc]))
        mu, sigma, a, b = params[svc]
        ln = g.latency_ms.map(math.log)
        assert abs(ln.mean() - mu) <= 5 * sigma / math.sqrt(m) + 0.01
        assert _within((g.latency_ms < math.exp(mu)).sum(), m, 0.5)
        s = math.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
        assert abs(g.relevance_score.mean() - a / (a + b)) <= 5 * s / math.sqrt(m)


def test_timestamps_users_and_ids(tables):
    gen = tables[4]
    r1 = gen.where("run_id = 1").toPandas()
    end = END.replace(tzinfo=None)
    ts = r1.timestamp.dt.tz_localize(None) if r1.timestamp.dt.tz is not None else r1.timestamp
    assert (ts < end).all() and (ts >= end - dt.timedelta(hours=24)).all()
    assert (ts.dt.microsecond == 0).all()
    hours = ts.dt.floor("h").value_counts()
    assert len(hours) == 24 and all(_within(c, 40000, 1 / 24) for c in hours)
    assert r1.user_id.str.fullmatch(r"user_(0|[1-9][0-9]*)").all()
    assert r1.user_id.map(lambda u: int(u[5:]) < 2**31).all()
    assert r1.user_id.nunique() >= 40000 - 5 * 40000**2 / 2**32 - 5
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    ids = gen.select("request_id").toPandas().request_id
    assert ids.map(lambda s: bool(pat.match(s))).all()
    assert ids.nunique() == len(ids)


def test_unprofiled_service_uses_defaults(spark):
    rows = spark.createDataFrame([(1, i, 5, "nowhere") for i in range(2000)], "run_id long, id long, seed long, service_name string")
    profiles = spark.createDataFrame(
        [("alpha", 1.0, 3.0, 0.5, 2.0, 5.0, ["/a1"])],
        "service_name string, traffic_weight double, latency_mu double, latency_sigma double, "
        "relevance_a double, relevance_b double, endpoints array<string>",
    )
    df = synth.with_relevance(synth.with_latency(synth.with_endpoint(synth.with_profile(rows, profiles)))).toPandas()
    assert (df.endpoint == "/unknown").all()
    assert abs(df.latency_ms.map(math.log).mean() - 3.5) <= 5 * 0.8 / math.sqrt(2000) + 0.01
    assert abs(df.relevance_score.mean() - 2 / 7) <= 5 * 0.1597 / math.sqrt(2000)


def test_gamma_small_shape_mean():
    import numpy as np

    n = 200000
    seed, run, rid = np.full(n, 3), np.zeros(n, dtype=np.int64), np.arange(n)
    for k in (0.5, 1.0, 2.5):
        x = beta_sampler.keyed_gamma(np.full(n, k), seed, run, rid, stream=9)
        assert abs(x.mean() - k) <= 5 * math.sqrt(k / n)


def _one_run(spark, n, seed):
    return spark.createDataFrame(
        [(1, n, seed, 168, END)], "run_id long, num_records long, seed long, span_hours int, end_time timestamp"
    )


def test_generated_table_invariants(spark, tables):
    _, profiles, status, regions, _ = tables
    gen = synth.synthetic_requests(_one_run(spark, 10000, 42), profiles, status, regions)
    assert gen.columns == synth.SYNTH_COLUMNS
    pdf = gen.toPandas()
    assert len(pdf) == 10000 and not pdf.isna().any().any()
    assert set(pdf.status_code) <= {200, 404, 500, 302}
    assert (pdf.is_success == (pdf.status_code < 400)).all()
    assert pdf.service_name.nunique() == 3 and pdf.region.nunique() == 3
    assert (pdf.latency_ms > 0).all() and pdf.relevance_score.between(0, 1).all()
    again = synth.synthetic_requests(_one_run(spark, 10000, 42), profiles, status, regions)
    assert gen.exceptAll(again).count() == 0
    other_seed = synth.synthetic_requests(_one_run(spark, 10000, 43), profiles, status, regions)
    assert gen.select("request_id").intersect(other_seed.select("request_id")).count() == 0
    a = synth.with_latency(synth.with_profile(synth.with_service(synth.row_ids(_one_run(spark, 2000, 42)), profiles), profiles))
    b = synth.with_latency(synth.with_profile(synth.with_service(synth.row_ids(_one_run(spark, 2000, 43)), profiles), profiles))
    same = a.alias("a").join(b.alias("b"), ["run_id", "id"]).where("a.latency_ms = b.latency_ms").count()
    assert same < 100


def test_small_run_fills_every_report(spark, tables):
    from svcpulse.operators.bundle import report_bundle

    _, profiles, status, regions, _ = tables
    gen = synth.synthetic_requests(_one_run(spark, 100, 7), profiles, status, regions)
    for name, df in report_bundle(gen).items():
        assert df.count() > 0, name


def test_one_call_equals_the_job(spark):
    from svcpulse.plans import synthesis

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = spark.read.parquet(f"{folder}/synth_runs.parquet").orderBy("num_records").first()
    one = synth.generate_requests(spark, run.num_records, run.seed, run.span_hours, run.end_time.replace(tzinfo=dt.timezone.utc), run.run_id)
    job = synthesis.generate_requests(spark, folder).where(F.col("run_id") == run.run_id)
    assert one.count() == run.num_records
    assert one.exceptAll(job).count() == 0 and job.exceptAll(one).count() == 0


def test_twin_follows_the_observed_shares(spark):
    """Invented traffic: one service without an endpoint, one with a single request, and rows without a service."""
    rows = [("a", "/x" if i % 4 else "/y", 500 if i % 10 == 0 else 200, "r1" if i % 5 else None, 10.0 + i % 7, 0.2 + (i % 5) / 10) for i in range(6000)]
    rows += [("b", None, 404, "r2", 5.0 + i % 3, 0.5 + (i % 3) / 10) for i in range(3000)]
    rows += [("c", "/z", 200, "r1", 8.0, 0.5), *[(None, "/z", 200, "r1", 8.0, 0.5)] * 999]
    df = spark.createDataFrame(rows, "service_name string, endpoint string, status_code int, region string, latency_ms double, relevance_score double")
    end = dt.datetime(2025, 6, 16, tzinfo=dt.timezone.utc)
    out = synth.twin(df, end, 24).toPandas()
    assert len(out) == len(rows) and out.request_id.is_unique and not out.isna().any().any()
    assert abs((out.service_name == "a").mean() - 6000 / 9001) < 0.025
    a, b = out[out.service_name == "a"], out[out.service_name == "b"]
    assert abs((a.endpoint == "/y").mean() - 0.25) < 0.03 and abs((a.status_code == 500).mean() - 0.1) < 0.02
    assert set(b.endpoint) == {"/unknown"} and set(b.status_code) == {404} and not b.is_success.any()
    again = synth.twin(df.repartition(5), end, 24).toPandas()
    assert out.sort_values("request_id", ignore_index=True).equals(again.sort_values("request_id", ignore_index=True))


def test_twin_without_any_region(spark, sf0001):
    observed = spark.read.parquet(os.path.join(sf0001, "requests.parquet")).where("service_name IS NOT NULL").limit(100).withColumn("region", F.lit(None).cast("string"))
    rows = synth.twin(observed, dt.datetime(2025, 6, 16, tzinfo=dt.timezone.utc), 336).collect()
    assert len(rows) == 100 and {r["region"] for r in rows} == {None}

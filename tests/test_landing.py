"""Jobs that land tables: resume and rerun leave results unchanged."""

import datetime as dt

import pytest
from fixtures import REQUEST_SCHEMA

from svcpulse.operators import health
from svcpulse.operators.dedupe import latest_delivery
from svcpulse.plans import landing
from svcpulse.sources.tables import read_requests

T0 = dt.datetime(2025, 6, 2, 10, tzinfo=dt.timezone.utc)


def _rows():
    out = []
    for i in range(60):
        served = T0 + dt.timedelta(hours=i)
        late = dt.timedelta(hours=30 if i % 7 == 0 else 0, seconds=2)
        ok = i % 5 != 0
        out.append((f"q{i % 45}", served, f"s{i % 3}", "/x", 10.0 + i, 200 if ok else 503, ok, 0.5, "r", "u", served + late))
    out.append(("null-ts", None, "s0", "/x", 3.0, 200, True, 0.2, "r", "u", T0))
    return out


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame(_rows(), REQUEST_SCHEMA).write.parquet(str(tmp_path / "in" / "requests.parquet"))
    return str(tmp_path / "in")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_incremental_hourly_equals_batch(spark, folder, tmp_path):
    out = str(tmp_path / "hourly")
    got = _sorted(landing.hourly_health_incremental(spark, folder, out))
    want = _sorted(health.health_by_hour(read_requests(spark, folder)))
    assert got == want
    assert _sorted(landing.hourly_health_incremental(spark, folder, out)) == want


def test_write_by_day_replaces_only_written_days(spark, folder, tmp_path):
    out = str(tmp_path / "byday")
    first = {r.day: r.row_count for r in landing.write_requests_by_day(spark, folder, out).collect()}
    assert sum(first.values()) == 61 and None in first
    # Rewrite from a folder holding only the first day's rows: other days stay.
    one_day = tmp_path / "one"
    src = read_requests(spark, folder)
    src.where("timestamp < '2025-06-03'").write.parquet(str(one_day / "requests.parquet"))
    again = {r.day: r.row_count for r in landing.write_requests_by_day(spark, str(one_day), out).collect()}
    assert set(again) == {dt.date(2025, 6, 2)}
    back = spark.read.parquet(out)
    assert back.count() == 61
    assert back.drop("day").exceptAll(src).count() == 0


def test_default_folders_are_per_input(spark, folder, tmp_path):
    other = tmp_path / "other"
    src = read_requests(spark, folder)
    src.where("request_id < 'q2'").write.parquet(str(other / "requests.parquet"))
    a = _sorted(landing.upsert_requests_by_arrival(spark, folder))
    b = _sorted(landing.upsert_requests_by_arrival(spark, str(other)))
    assert a == _sorted(latest_delivery(src))
    assert b == _sorted(latest_delivery(read_requests(spark, str(other))))
    assert len(b) < len(a)


def test_jobs_on_empty_inputs(spark, tmp_path):
    from svcpulse.plans import ingest, synthesis

    empty = tmp_path / "empty"
    spark.createDataFrame([], REQUEST_SCHEMA).write.parquet(str(empty / "requests.parquet"))
    spark.createDataFrame([], "line_id long, collector string, received_at timestamp, line string").write.parquet(
        str(empty / "request_lines.parquet")
    )
    spark.createDataFrame(
        [(1, 10, 5, 24, T0)], "run_id long, num_records long, seed long, span_hours int, end_time timestamp"
    ).write.parquet(str(empty / "synth_runs.parquet"))
    for name, schema in [
        ("service_profiles", "service_name string, traffic_weight double, latency_mu double, latency_sigma double, relevance_a double, relevance_b double, endpoints array<string>"),
        ("status_weights", "status_code int, weight double, reason string"),
        ("region_weights", "region string, weight double"),
    ]:
        spark.createDataFrame([], schema).write.parquet(str(empty / f"{name}.parquet"))
    folder = str(empty)
    assert landing.write_requests_by_day(spark, folder, str(tmp_path / "d")).count() == 0
    assert ingest.ingest_request_lines(spark, folder, str(tmp_path / "i")).count() == 0
    assert ingest.read_quarantine(spark, str(tmp_path / "i")).count() == 0
    assert [tuple(r) for r in synthesis.report_run_synthetic(spark, folder, str(tmp_path / "s")).collect()] == [(1, False, None)]
    assert landing.upsert_requests_by_arrival(spark, folder, str(tmp_path / "u")).count() == 0
    assert landing.hourly_health_incremental(spark, folder, str(tmp_path / "h")).count() == 0
    counts = {r.report_name: r.row_count for r in landing.report_bundle(spark, folder, str(tmp_path / "b")).collect()}
    assert counts == {
        "overall_latency": 1,
        "per_service_latency": 0,
        "failure_rates_by_service": 0,
        "failure_rates_by_endpoint": 0,
        "relevance_by_service": 0,
        "hourly_metrics": 0,
        "region_metrics": 0,
    }


def test_rows_added_to_a_committed_day(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/requests.parquet")
    folder = str(tmp_path / "in")
    source.where("crc32(request_id) % 2 = 0").write.parquet(f"{folder}/requests.parquet")
    for job in (landing.upsert_requests_by_arrival, landing.hourly_health_incremental):
        job(spark, folder, str(tmp_path / job.__name__)).collect()
    source.where("crc32(request_id) % 2 = 1").write.mode("append").parquet(f"{folder}/requests.parquet")
    for job in (landing.upsert_requests_by_arrival, landing.hourly_health_incremental):
        again = _sorted(job(spark, folder, str(tmp_path / job.__name__)))
        assert again == _sorted(job(spark, sf0001, str(tmp_path / f"{job.__name__}_new")))

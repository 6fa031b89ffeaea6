"""Event-to-request mapping, including negative keys and missing props."""

import datetime as dt

from svcpulse.sources.events import conform_events


def test_mapping(spark):
    rows = [
        (7, dt.datetime(2024, 1, 1, 0, 0, 7, 500000), -13, "error", 1.5, '{"k": -1}'),
        (8, dt.datetime(2024, 1, 1, 1, 0, 0), 12, "signup", 0.0, '{"k": 17}'),
        (9, dt.datetime(2024, 1, 1, 2, 0, 0), 3, "error", 2.0, None),
        (10, dt.datetime(2024, 1, 1, 2, 0, 0), 4, "view", 2.0, '{"k": 40}'),
    ]
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    got = {r.request_id: r for r in conform_events(ev).collect()}
    a = got["7"]
    assert (a.service_name, a.endpoint, a.status_code, a.is_success, a.region, a.user_id) == (
        "svc-7", "/ep-3", 503, False, "region-2", "user_-13"
    )
    assert a.relevance_score == -0.01
    assert a.timestamp.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 1, 1, 0, 0, 7, 500000, tzinfo=dt.timezone.utc)
    assert got["8"].status_code == 201 and got["8"].endpoint == "/ep-1"
    assert got["9"].status_code is None and got["9"].endpoint is None and got["9"].relevance_score is None
    assert got["10"].status_code == 200 and got["10"].is_success is True


def test_conform_any_table(spark):
    from pyspark.sql import functions as F

    from svcpulse.sources import conform

    raw = spark.createDataFrame(
        [("x1", "checkout", 12, 503, "extra")], "id string, svc string, ms int, status_code int, junk string"
    )
    out = conform(raw, {"request_id": "id", "service_name": F.upper("svc"), "latency_ms": "ms"})
    assert out.columns == [
        "request_id", "timestamp", "service_name", "endpoint", "latency_ms", "status_code",
        "is_success", "relevance_score", "region", "user_id",
    ]
    r = out.first()
    assert (r.request_id, r.service_name, r.latency_ms, r.status_code, r.region) == ("x1", "CHECKOUT", 12.0, 503, None)
    assert dict(out.dtypes)["latency_ms"] == "double" and dict(out.dtypes)["timestamp"] == "timestamp"

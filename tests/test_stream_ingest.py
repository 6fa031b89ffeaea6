"""Streaming line ingest lands each line once across a restart."""

import datetime as dt

from svcpulse.streaming import start_line_ingest

SCHEMA = "line_id long, collector string, received_at timestamp, line string"
RECV = dt.datetime(2025, 6, 2, 2, tzinfo=dt.timezone.utc)


def _line(i: int) -> str:
    # Made-up collector lines for the test; every fifth one is not JSON.
    if i % 5 == 0:
        return f"GET /x{i} 200 3ms"
    return (
        f'{{"request_id": "q{i}", "timestamp": "2025-06-02T01:00:{i % 60:02d}Z", "service_name": "s",'
        f' "endpoint": "/x", "latency_ms": {i + 1}.5, "status_code": 200, "is_success": true,'
        f' "relevance_score": 0.5, "region": "r", "user_id": "u"}}'
    )


def test_ingest_stream_restart(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    batches = [range(0, 30), range(30, 50), range(50, 75)]
    for k, ids in enumerate(batches[:2]):
        spark.createDataFrame([(i, "c1", RECV, _line(i)) for i in ids], SCHEMA).coalesce(1).write.parquet(f"{landing}/{k:03d}")
    start_line_ingest(spark, f"{landing}/*/*.parquet", out, ckpt).awaitTermination()
    spark.createDataFrame([(i, "c1", RECV, _line(i)) for i in batches[2]], SCHEMA).coalesce(1).write.parquet(f"{landing}/002")
    start_line_ingest(spark, f"{landing}/*/*.parquet", out, ckpt).awaitTermination()
    start_line_ingest(spark, f"{landing}/*/*.parquet", out, ckpt).awaitTermination()
    accepted = sorted(r.line_id for r in spark.read.parquet(f"{out}/requests").collect())
    rejected = sorted(r.line_id for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert accepted == [i for i in range(75) if i % 5]
    assert rejected == [i for i in range(75) if i % 5 == 0]

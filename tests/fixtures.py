"""Small request tables built by the tests, including odd rows."""

import datetime as dt

from pyspark.sql import SparkSession

REQUEST_SCHEMA = (
    "request_id string, timestamp timestamp, service_name string, endpoint string, latency_ms double, "
    "status_code int, is_success boolean, relevance_score double, region string, user_id string, "
    "received_at timestamp"
)

UTC = dt.timezone.utc


def at(h: int, m: int = 0, day: int = 3) -> dt.datetime:
    return dt.datetime(2025, 6, day, h, m, tzinfo=UTC)


# Invented requests with a null in every group column, a null success flag, a
# service name with a trailing space, and latencies that differ in the last cent.
TRAFFIC = [
    ("q-01", at(5, 59), "billing", "/invoices", 12.25, 200, True, 0.5, "north", "ana"),
    ("q-02", at(6, 0), "billing", "/invoices", 12.26, 200, True, 0.25, "north", "ana"),
    ("q-03", at(6, 30), "billing", "/refunds", 80.0, 503, False, 0.75, "south", "bo"),
    ("q-04", at(6, 45), "billing ", "/invoices", 7.5, 404, False, 1.0, "north", None),
    ("q-05", at(7, 15), None, "/invoices", 40.0, 201, True, 0.0, None, "cy"),
    ("q-06", None, "maps", None, 1.5, 429, False, 0.125, "south", "bo"),
    ("q-07", at(7, 59), "maps", "/tiles", 3.0, 200, None, 0.375, "south", "di"),
]


def requests_df(spark: SparkSession, rows, received_after_s: int = 1):
    """Request rows (10 fields) plus a received_at shortly after the timestamp."""
    full = []
    for r in rows:
        ts = r[1]
        rec = (ts or at(0)) + dt.timedelta(seconds=received_after_s)
        full.append(tuple(r) + (rec,))
    return spark.createDataFrame(full, REQUEST_SCHEMA)

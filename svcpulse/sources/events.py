"""Map a generic event table onto the request schema.

The event table (event_id, ts, user_id, event_type, value, props) has no
service or status of its own; this mapping derives them so the health
reports run unchanged on it:

* service_name  ``svc-`` + user_id mod 10
* endpoint      ``/ep-`` + k mod 4, where k is the integer ``k`` in props
* status_code   errors 400, 404, 500, 502, 503 for k mod 5 = 0..4;
                signup 201; any other event 200
* relevance     k / 100; region ``region-`` + event_id mod 5

All moduli are non-negative and nulls propagate; no row is dropped.  The map
is row-local, so it adds no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svcpulse.functions.flags import success_from_status
from svcpulse.functions.timebuckets import ntz_as_utc

# Status codes of error events, indexed by k mod 5.
ERROR_CODES = [400, 404, 500, 502, 503]


def conform_events(events: DataFrame) -> DataFrame:
    """The ten request columns derived from an event table."""
    k = F.get_json_object("props", "$.k").try_cast("long")
    ts = events.schema["ts"].dataType
    timestamp = ntz_as_utc("ts") if isinstance(ts, T.TimestampNTZType) else F.col("ts").cast("timestamp")
    m = F.pmod(k, F.lit(len(ERROR_CODES)))
    error_code = F.when(m == 0, F.lit(ERROR_CODES[0]))
    for i, code in enumerate(ERROR_CODES[1:], start=1):
        error_code = error_code.when(m == i, F.lit(code))
    status = (
        F.when(F.col("event_type") == "error", error_code)
        .when(F.col("event_type") == "signup", F.lit(201))
        .otherwise(F.lit(200))
        .cast("int")
    )
    with_k = events.select("*", k.alias("_k"), status.alias("_status"))
    k = F.col("_k")
    return with_k.select(
        F.col("event_id").cast("string").alias("request_id"),
        timestamp.alias("timestamp"),
        F.concat(F.lit("svc-"), F.pmod("user_id", F.lit(10)).cast("string")).alias("service_name"),
        F.concat(F.lit("/ep-"), F.pmod(k, F.lit(4)).cast("string")).alias("endpoint"),
        F.col("value").cast("double").alias("latency_ms"),
        F.col("_status").alias("status_code"),
        success_from_status("_status").alias("is_success"),
        (k.cast("double") / F.lit(100.0)).alias("relevance_score"),
        F.concat(F.lit("region-"), F.pmod("event_id", F.lit(5)).cast("string")).alias("region"),
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("user_id"),
    )

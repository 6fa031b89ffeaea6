"""Column-level building blocks shared by all reports."""

from svcpulse.functions.validity import (
    bad_latency,
    bad_relevance,
    is_valid_request,
    missing_status,
)
from svcpulse.functions.flags import success_from_status, client_error, server_error
from svcpulse.functions.timebuckets import utc_hour, utc_day, ntz_as_utc
from svcpulse.functions.rounding import (
    half_up_ratio,
    pct,
    sum_micro,
    mean_from_parts,
    exact_mean,
    micro_units,
)
from svcpulse.functions.percentiles import DEFAULT_ACCURACY, approx_percentiles

__all__ = [
    "bad_latency",
    "bad_relevance",
    "is_valid_request",
    "missing_status",
    "success_from_status",
    "client_error",
    "server_error",
    "utc_hour",
    "utc_day",
    "ntz_as_utc",
    "half_up_ratio",
    "pct",
    "sum_micro",
    "mean_from_parts",
    "exact_mean",
    "micro_units",
    "DEFAULT_ACCURACY",
    "approx_percentiles",
]

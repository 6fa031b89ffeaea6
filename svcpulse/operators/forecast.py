"""Expected requests per service and hour, from the weeks before."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.timebuckets import utc_hour
from svcpulse.operators.health import rows
from svcpulse.operators.series import _hours, _in_span, _ts

# Requests that a service's own hour of the day needs to weigh as much as the fleet's rhythm.
PRIOR_REQUESTS = 100.0


def _kind_of_hour(hour: str) -> list[Column]:
    """Weekend or not, and hour of the day, in UTC."""
    seconds = F.unix_seconds(hour)
    # 1970-01-01 was a Thursday
    weekend = F.pmod(F.floor(seconds / 86_400) + 3, F.lit(7)) >= 5
    return [weekend.alias("weekend"), F.floor(F.pmod(seconds, F.lit(86_400)) / 3_600).alias("of_day")]


def hourly_forecast(df: DataFrame, start: dt.datetime, latest: dt.datetime) -> DataFrame:
    """Requests of every service in each hour of the week from ``latest`` and the week after, with forecasts.

    A week's forecast knows only the rows from ``start`` up to that week.  It is the mean of
    the service's own hours of the same kind (weekday or weekend, hour of the day), drawn to
    the fleet's rhythm at the service's share where the service has few requests."""
    week = dt.timedelta(days=7)
    coming = latest + week
    hourly = df.where(_in_span(start, coming) & F.col("service_name").isNotNull()).groupBy("service_name", utc_hour("timestamp").alias("hour")).agg(rows().alias("n"))
    kind = ["weekend", "of_day"]

    # an hour before the latest week is known to both forecasts
    known_to = F.explode(F.when(F.col("hour") < _ts(latest), F.array(_ts(latest), _ts(coming))).otherwise(F.array(_ts(coming)))).alias("week")
    past = hourly.select("service_name", "n", *_kind_of_hour("hour"), known_to)
    own = past.groupBy("week", "service_name", *kind).agg(F.sum("n").alias("own"))
    fleet = own.groupBy("week", *kind).agg(F.sum("own").alias("fleet"))
    share = own.groupBy("week", "service_name").agg(F.sum("own").alias("service"))
    total = share.groupBy("week").agg(F.sum("service").alias("all"))

    each = F.explode(_hours(latest, coming + week)).alias("hour")
    grid = hourly.select("service_name").distinct().select("service_name", each)
    grid = grid.select("*", *_kind_of_hour("hour"), F.when(F.col("hour") < _ts(coming), _ts(latest)).otherwise(_ts(coming)).alias("week"))
    grid = grid.join(hourly, ["service_name", "hour"], "left").join(own, ["week", "service_name", *kind], "left")
    grid = grid.join(fleet, ["week", *kind], "left").join(share, ["week", "service_name"], "left").join(total, "week", "left")

    weeks = F.datediff(F.to_date("week"), F.to_date(_ts(start))) / 7
    days = weeks * F.when(F.col("weekend"), 2).otherwise(5)
    count = F.coalesce("own", F.lit(0))
    by_fleet = F.coalesce(F.col("fleet") * F.col("service") / F.col("all"), F.lit(0.0))
    weight = count / (count + PRIOR_REQUESTS)
    return grid.select(
        "service_name",
        "hour",
        F.when(F.col("hour") < _ts(coming), F.coalesce("n", F.lit(0))).alias("request_count"),
        ((weight * count + (1 - weight) * by_fleet) / days).alias("forecast_requests"),
    ).orderBy("service_name", "hour")

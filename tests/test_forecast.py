"""Forecasts beat last week's counts and know nothing of the week they are for."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from svcpulse.operators import forecast
from svcpulse.plans.series import LATEST_WEEK, SPAN_START
from svcpulse.plans.trends import traffic_forecast
from svcpulse.sources import read_valid_requests


@pytest.fixture(scope="module")
def found(spark, sf001):
    return traffic_forecast(spark, sf001).toPandas()


def test_every_hour_has_a_forecast(found):
    services = found.service_name.nunique()
    assert len(found) == 336 * services and (found.forecast_requests >= 0).all()
    latest, coming = found[found.request_count.notna()], found[found.request_count.isna()]
    assert len(latest) == len(coming) == 168 * services


def test_errors_are_smaller_than_last_weeks(spark, sf001, found):
    hours = read_valid_requests(spark, sf001).where("service_name IS NOT NULL").groupBy("service_name", F.date_trunc("hour", "timestamp").alias("hour")).count().toPandas()
    count = {(s, h): n for s, h, n in hours.itertuples(index=False)}
    latest = found[found.request_count.notna()]
    prior = [count.get((s, h - pd.Timedelta(days=7)), 0) for s, h in zip(latest.service_name, latest.hour)]
    assert ((latest.forecast_requests - latest.request_count) ** 2).sum() < 0.8 * ((latest.request_count - prior) ** 2).sum()


def test_latest_week_is_not_known(spark, sf001, found):
    valid = read_valid_requests(spark, sf001)
    other = valid.unionAll(valid.where(F.col("timestamp") >= F.lit(LATEST_WEEK)))
    again = forecast.hourly_forecast(other, SPAN_START, LATEST_WEEK).toPandas()
    known = found.request_count.notna()
    assert again[known].forecast_requests.tolist() == pytest.approx(found[known].forecast_requests.tolist())

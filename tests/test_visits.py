"""Visits and last successes on small made-up traffic, slot borders included."""

import datetime as dt
import random

import pytest
from fixtures import at, requests_df

from svcpulse.operators import visits


def _request(i, when, user, ok, service="billing"):
    return (f"q-{i}", when, service, "/x", 5.0, 200 if ok else 500, ok, 0.5, "north", user)


def test_pauses_and_failures_at_the_end(spark):
    rows = [
        _request(1, at(5, 10), "ana", True), _request(2, at(5, 40), "ana", False, "maps"),
        _request(3, at(6, 10) + dt.timedelta(microseconds=1), "ana", True), _request(4, at(6, 20), "ana", True, None),
        _request(5, at(6, 20), "ana", False), _request(6, at(6, 20), "bo", None), _request(7, None, "bo", True), _request(8, at(6), None, True),
    ]
    got = sorted(tuple(r)[0:1] + tuple(r)[3:] for r in visits.sessions(requests_df(spark, rows)).collect())
    assert got == [("ana", 2, 1, 2, True), ("ana", 3, 1, 1, True), ("bo", 1, 0, 1, False)]


@pytest.mark.parametrize("slot", [1, 60, 100_000])
def test_last_success_equals_a_plain_search(spark, slot, monkeypatch):
    monkeypatch.setattr(visits, "SLOT_MINUTES", slot)
    draw = random.Random(slot)
    rows = [_request(i, at(5) + dt.timedelta(minutes=draw.randrange(240)), draw.choice("ab"), draw.choice([True, False, False, None])) for i in range(150)]
    want = []
    for r in rows:
        if r[6] is False:
            same = [x for x in rows if x[9] == r[9]]
            served = max((x[1] for x in same if x[6] and x[1] < r[1]), default=None)
            since = sum(x[6] is False and x[1] <= r[1] and (served is None or x[1] > served) for x in same)
            want.append((r[0], served and (r[1] - served).total_seconds(), since))
    got = visits.last_success_before_failure(requests_df(spark, rows)).select("request_id", "seconds_since_success", "failures_since_success")
    assert sorted(map(tuple, got.collect())) == sorted(want)

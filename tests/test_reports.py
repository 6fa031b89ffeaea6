"""Every cell of the health reports on the table of invented requests, plus edge cases."""

import datetime as dt

import pytest
from fixtures import TRAFFIC, at, requests_df

from svcpulse.operators import health
from svcpulse.operators.bundle import REPORT_NAMES, report_bundle


def rows(df):
    return [tuple(r) for r in df.collect()]


def naive(t: dt.datetime) -> dt.datetime:
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def traffic(spark):
    return requests_df(spark, TRAFFIC)


def test_latency_overall(traffic):
    want = [(7, 22.36, 12.25, 80.0, 80.0, 1.5, 80.0)]
    assert rows(health.latency_overall(traffic)) == want
    assert rows(health.latency_overall(traffic, exact=True)) == want


def test_latency_by_service(traffic):
    want = [
        (None, 1, 40.0, 40.0, 40.0, 40.0),
        ("billing", 3, 34.84, 12.26, 80.0, 80.0),
        ("billing ", 1, 7.5, 7.5, 7.5, 7.5),
        ("maps", 2, 2.25, 1.5, 3.0, 3.0),
    ]
    assert rows(health.latency_by(traffic, ["service_name"])) == want
    assert rows(health.latency_by(traffic, ["service_name"], exact=True)) == want


def test_failure_by_service_worst_first(traffic):
    assert rows(health.failure_by(traffic, ["service_name"], worst_first=True)) == [
        ("billing ", 1, 1, 100.0),
        ("maps", 2, 1, 50.0),
        ("billing", 3, 1, 33.33),
        (None, 1, 0, 0.0),
    ]


def test_failure_by_endpoint(traffic):
    assert rows(health.failure_by(traffic, ["service_name", "endpoint"])) == [
        (None, "/invoices", 1, 0, 0.0),
        ("billing", "/invoices", 2, 0, 0.0),
        ("billing", "/refunds", 1, 1, 100.0),
        ("billing ", "/invoices", 1, 1, 100.0),
        ("maps", None, 1, 1, 100.0),
        ("maps", "/tiles", 1, 0, 0.0),
    ]


def test_relevance_by_service(traffic):
    assert rows(health.relevance_by(traffic, ["service_name"])) == [
        (None, 0.0, 0.0, None, 0.0, 0.0),
        ("billing", 0.5, 0.5, 0.25, 0.25, 0.75),
        ("billing ", 1.0, 1.0, None, 1.0, 1.0),
        ("maps", 0.25, 0.125, 0.1768, 0.125, 0.375),
    ]


def test_health_by_hour(traffic):
    got = rows(health.health_by_hour(traffic))
    assert [r[0] and naive(r[0]) if r[0] is None or r[0].tzinfo else r[0] for r in got] == [
        None,
        *[dt.datetime(2025, 6, 3, h) for h in (5, 6, 7)],
    ]
    assert [r[1:] for r in got] == [
        (1, 1.5, 1.5, 100.0, 0.125),
        (1, 12.25, 12.25, 0.0, 0.5),
        (3, 33.25, 80.0, 66.67, 0.6667),
        (2, 21.5, 40.0, 0.0, 0.1875),
    ]


def test_health_by_region(traffic):
    want = [
        (None, 1, 40.0, 40.0, 40.0, 0.0),
        ("north", 3, 10.67, 12.26, 12.26, 33.33),
        ("south", 3, 28.17, 80.0, 80.0, 66.67),
    ]
    assert rows(health.health_by_region(traffic)) == want
    assert rows(health.health_by_region(traffic, exact=True)) == want


def test_status_classes_by_service(traffic):
    assert rows(health.status_classes_by(traffic, ["service_name"])) == [
        (None, 1, 0, 0, 0.0, 0.0),
        ("billing", 3, 0, 1, 0.0, 33.33),
        ("billing ", 1, 1, 0, 100.0, 0.0),
        ("maps", 2, 1, 0, 50.0, 0.0),
    ]


def test_latency_by_region(traffic):
    assert rows(health.latency_by(traffic, ["region"])) == [
        (None, 1, 40.0, 40.0, 40.0, 40.0),
        ("north", 3, 10.67, 12.25, 12.26, 12.26),
        ("south", 3, 28.17, 3.0, 80.0, 80.0),
    ]


def test_bundle_has_seven_reports(traffic):
    b = report_bundle(traffic)
    assert list(b) == REPORT_NAMES
    assert [b[n].count() for n in REPORT_NAMES] == [1, 4, 4, 6, 4, 4, 3]


def _two(spark, svc, a, b):
    """Two requests of one service, each given as (latency, status, success, relevance)."""
    return requests_df(spark, [(f"t{i}", at(9), svc, "/x", *given, "east", f"u{i}") for i, given in enumerate((a, b))])


def test_rate_at_both_ends(spark):
    redirects = _two(spark, "links", (3.5, 204, True, 0.3), (4.5, 302, True, 0.1))
    refusals = _two(spark, "gate", (0.5, 418, False, 0.6), (61.0, 599, False, 0.9))
    assert rows(health.failure_by(redirects.unionByName(refusals), ["service_name"], worst_first=True)) == [
        ("gate", 2, 2, 100.0),
        ("links", 2, 0, 0.0),
    ]


def test_empty_input(spark, traffic):
    empty = traffic.limit(0)
    assert rows(health.latency_overall(empty)) == [(0, None, None, None, None, None, None)]
    assert rows(health.latency_by(empty, ["service_name"])) == []
    assert rows(health.health_by_hour(empty)) == []


def test_null_flag_is_not_a_failure(spark):
    df = _two(spark, "links", (10.0, 500, False, 0.5), (10.0, 200, None, 0.5))
    assert rows(health.failure_by(df, ["service_name"])) == [("links", 2, 1, 50.0)]


def test_null_measure_is_skipped_by_the_mean(spark):
    df = _two(spark, "links", (10.0, 200, True, 0.5), (None, 200, True, 0.5))
    assert rows(health.latency_by(df, ["service_name"]))[0][:3] == ("links", 2, 10.0)


def test_null_key_sorts_first_and_ties_sort_by_name(spark):
    df = requests_df(
        spark,
        [
            ("r1", at(0), "b", "/x", 1.0, 500, False, 0.5, "r", "u"),
            ("r2", at(0), "a", "/x", 1.0, 500, False, 0.5, "r", "u"),
            ("r3", at(0), None, "/x", 1.0, 200, True, 0.5, "r", "u"),
        ],
    )
    assert [r[0] for r in rows(health.failure_by(df, ["service_name"]))] == [None, "a", "b"]
    assert [r[0] for r in rows(health.failure_by(df, ["service_name"], worst_first=True))] == ["a", "b", None]


def test_one_row_group_has_null_stddev(spark):
    df = requests_df(spark, [TRAFFIC[0]])
    assert rows(health.relevance_by(df, ["service_name"]))[0][3] is None


def test_rounding_tie_is_half_up(spark):
    data = [("r%d" % i, at(0), "s", "/x", 1.0, 500 if i < 23 else 200, i >= 23, 0.5, "r", "u") for i in range(160)]
    df = requests_df(spark, data)
    assert rows(health.failure_by(df, ["service_name"])) == [("s", 160, 23, 14.38)]


def test_mean_tie_is_half_up(spark):
    df = _two(spark, "s", (10.01, 200, True, 0.0001), (10.0, 200, True, 0.0))
    r = rows(health.health_by(df, ["service_name"]))[0]
    assert r[2] == 10.01 and r[5] == 0.0001


def test_bundle_with_shared_input(traffic):
    from svcpulse.operators.bundle import shared_input

    with shared_input(traffic, persist=True, partition_by=["service_name"], partitions=3) as df:
        b = report_bundle(df)
        assert [tuple(r) for r in b["failure_rates_by_service"].collect()] == [
            ("billing ", 1, 1, 100.0),
            ("maps", 2, 1, 50.0),
            ("billing", 3, 1, 33.33),
            (None, 1, 0, 0.0),
        ]
    assert not df.is_cached


def test_summarize_matches_presets(traffic):
    from svcpulse.operators.health import MEASURES, summarize

    got = summarize(traffic, ["service_name", "endpoint"], ["request_count", "failed_requests", "failure_rate_pct"])
    assert rows(got) == rows(health.failure_by(traffic, ["service_name", "endpoint"]))
    reg = summarize(traffic, ["region"], ["request_count", "mean_latency_ms", "p50_latency_ms", "p95_latency_ms", "p99_latency_ms"])
    assert rows(reg) == rows(health.latency_by(traffic, ["region"]))
    one = summarize(traffic, [], ["request_count", "median_relevance", "distinct_users", "client_errors", "server_error_pct"])
    assert rows(one) == [(7, 0.375, 4, 2, 14.29)]
    assert "p99_latency_ms" in MEASURES
    with pytest.raises(ValueError):
        summarize(traffic, [], ["nonsense"])

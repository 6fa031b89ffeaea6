"""Raw-line parsing: every kind of line gets exactly one outcome."""

import datetime as dt

from svcpulse.sources import request_lines as rl

# Made-up collector lines for the test, one per odd case.
FULL = (
    '{"request_id": "a1", "timestamp": "2025-06-02T01:00:00.500Z", "service_name": "Svc ", "endpoint": "/x",'
    ' "latency_ms": 12.5, "status_code": 200, "is_success": true, "relevance_score": 0.5, "region": "r",'
    ' "user_id": "user_1"}'
)
LINES = [
    (1, "c1", FULL),
    (2, "c1", '  ' + FULL.replace('"a1"', '"a2"').replace("12.5", '"12.50"').replace("200,", '"201",') + " \n"),
    (3, "c1", FULL.replace('"a1"', '"a3"').replace('"2025-06-02T01:00:00.500Z"', "1748826000500")),
    (4, "c2", FULL.replace('"a1"', '"a4"').replace("00.500Z", "00.500+02:00")),
    (5, "c2", FULL.replace('"a1"', '"a5"').replace('"region": "r"', '"region": "r\\u00e9", "agent": "x"')),
    (6, "c2", ""),
    (7, "c2", FULL[:60]),
    (8, "c2", "GET /x 200 12ms"),
    (9, "c3", FULL.replace('"request_id": "a1", ', "")),
    (10, "c3", FULL.replace('"2025-06-02T01:00:00.500Z"', '"not a time"')),
    (11, "c3", FULL.replace("12.5", "-3")),
    (12, "c3", FULL.replace("0.5,", "1.5,")),
    (13, "c3", FULL.replace('"status_code": 200, ', "")),
    (14, "c3", FULL.replace("12.5", "null")),
    (15, "c3", "[1, 2]"),
]
SCHEMA = "line_id long, collector string, received_at timestamp, line string"
RECV = dt.datetime(2025, 6, 2, 2, tzinfo=dt.timezone.utc)


def _parsed(spark):
    lines = spark.createDataFrame([(i, c, RECV, t) for i, c, t in LINES], SCHEMA)
    return rl.parse_request_lines(lines)


def test_outcomes(spark):
    got = {r.line_id: r.outcome for r in _parsed(spark).collect()}
    assert got == {
        1: "accepted", 2: "accepted", 3: "accepted", 4: "accepted", 5: "accepted",
        6: "not_json", 7: "not_json", 8: "not_json", 15: "not_json",
        9: "missing_key", 10: "missing_key",
        11: "invalid_value", 12: "invalid_value", 13: "invalid_value", 14: "invalid_value",
    }


def test_typed_values(spark):
    acc = {r.line_id: r for r in rl.accepted_requests(_parsed(spark)).collect()}
    utc = dt.timezone.utc
    assert acc[1].service_name == "Svc " and acc[1].latency_ms == 12.5 and acc[1].is_success is True
    assert acc[2].latency_ms == 12.5 and acc[2].status_code == 201
    want = dt.datetime(2025, 6, 2, 1, 0, 0, 500000, tzinfo=utc)
    for i in (1, 3):
        assert acc[i].timestamp.replace(tzinfo=utc) == want
    assert acc[4].timestamp.replace(tzinfo=utc) == want - dt.timedelta(hours=2)
    assert acc[5].region == "ré"


def test_counts_add_up(spark):
    parsed = _parsed(spark)
    rows = {r.collector: r.asDict() for r in rl.outcome_counts(parsed).collect()}
    for r in rows.values():
        assert r["total_lines"] == r["accepted"] + r["not_json"] + r["missing_key"] + r["invalid_value"]
    assert sum(r["total_lines"] for r in rows.values()) == len(LINES)
    assert rl.accepted_requests(parsed).count() + rl.rejected_lines(parsed).count() == len(LINES)


def test_landing_splits_lines(spark, tmp_path):
    from svcpulse.plans import ingest

    folder = tmp_path / "in"
    spark.createDataFrame([(i, c, RECV, t) for i, c, t in LINES], SCHEMA).write.parquet(str(folder / "request_lines.parquet"))
    out = str(tmp_path / "out")
    landed = ingest.ingest_request_lines(spark, str(folder), out)
    quarantine = ingest.read_quarantine(spark, out)
    assert sorted(r.line_id for r in landed.collect()) == [1, 2, 3, 4, 5]
    reasons = {r.line_id: r.reason for r in quarantine.collect()}
    assert reasons[6] == "not_json" and reasons[9] == "missing_key" and reasons[11] == "invalid_value"
    assert landed.count() + quarantine.count() == len(LINES)
    assert {r.line_id: r.line for r in quarantine.collect()}[8] == "GET /x 200 12ms"


def test_strict_lines(spark):
    # lines made up for the test, each with the outcome that the parsing rules give it
    ok = '{"request_id": "a", "timestamp": %s, "latency_ms": %s, "status_code": %s, "relevance_score": 0.5, "is_success": %s}'
    moment = '"2025-06-02T01:00:00Z"'
    cases = [
        (ok % (moment, "12.5", "200", "true"), "accepted", True),
        (ok % (moment, "12.5", "200.0", '"yes"'), "accepted", None),
        (ok % ("1.7488260005E12", '"12.5"', "200", "false"), "accepted", False),
        (ok % (moment, '"12.5d"', "200", "true"), "invalid_value", True),
        (ok % ('"2025-06-02"', "12.5", "200", "true"), "missing_key", True),
        (ok % ("1748826000500000000", "12.5", "200", "true"), "missing_key", True),
        ((ok % (moment, "12.5", "200", "true")).replace('"', "'"), "not_json", None),
        (ok % (moment, "12.5", "200", "true") + " " + ok % (moment, "1", "200", "true"), "not_json", None),
        (ok % (moment, "12.5", "200", "true") + ", " + ok % (moment, "1", "200", "true"), "not_json", None),
        (ok % (moment, "12.5", "200", "true") + " tail}", "not_json", None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "line_id long, line string")
    got = {r["line_id"]: (r["outcome"], r["is_success"]) for r in rl.parse_request_lines(df).collect()}
    for i, (line, outcome, flag) in enumerate(cases):
        assert got[i][0] == outcome, line
        if outcome != "not_json":
            assert got[i][1] == flag, line


def test_lines_that_imitate_their_surroundings(spark):
    """Made-up lines that close the parser's array, or hide a real flag inside another value."""
    end, text_flag = FULL + '],"z":[{"a":1}', FULL.replace("true", '"true"')
    cases = {
        end: ("not_json", None),
        FULL[:-1] + ', "list": [{"a": 1}], "b": 2}': ("accepted", True),
        text_flag: ("accepted", None),
        text_flag[:-1] + ', "inner": {"is_success": true}}': ("accepted", None),
        FULL[:-1] + ', "inner": {"is_success": "no"}}': ("accepted", True),
    }
    lines = spark.createDataFrame([(i, "c", RECV, t) for i, t in enumerate(cases)], SCHEMA)
    rows = sorted(rl.parse_request_lines(lines).collect(), key=lambda r: r.line_id)
    assert [(r.outcome, r.is_success) for r in rows] == list(cases.values())

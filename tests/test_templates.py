"""Templates of rejected lines, made up for the test."""

import datetime as dt

from svcpulse.operators.templates import line_templates

WHEN = dt.datetime(2025, 6, 3, tzinfo=dt.timezone.utc)


def test_lines_meet_under_their_template(spark):
    cut = '{"id": "a b", "name": "x", "size": 12, "last": "z'
    lines = [("c1", cut[:n], "not_json") for n in (20, 23, 30, 38, 49)] * 3
    lines += [("c2", f"GET /a/{i} 200 {i}ms", "not_json") for i in range(9)] + [("c3", "", "not_json")] * 2
    lines += [("c1", f'{{"b": {i / 4}, "a": null}}', "missing_key") for i in range(5)] + [("c2", '{"a": null,"b":7}', "missing_key")]
    rejected = spark.createDataFrame([(c, WHEN, t, r) for c, t, r in lines], "collector string, received_at timestamp, line string, reason string")
    rows = {(r["reason"], r["template"]): (r["line_count"], r["collectors"], r["main_collector"]) for r in line_templates(rejected, 20).collect()}
    assert rows["not_json", "GET <path> <number> <number>"] == (9, 1, "c2")
    assert rows["missing_key", "OBJECT<a: VOID, b: NUMBER>"] == (6, 2, "c1")
    assert sum(n for (_, t), (n, *_) in rows.items() if t.startswith('{ "id": <text>')) == 15
    assert sum(n for n, *_ in rows.values()) == len(lines)
    assert line_templates(rejected.limit(0)).count() == 0

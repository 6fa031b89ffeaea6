"""The training mix: targets from a plain search, and the shares of every stretch of the order."""

import re
from collections import Counter

import pytest

from svcpulse.llm import mixing


def _targets(sizes, weights, passes=3):
    """Raise all sources by weight until the words are spent, stopping each at its limit."""
    total, got, left = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while left:
        share = (total - sum(got[i] for i in range(len(sizes)) if i not in left)) / sum(weights[i] for i in left)
        full = {i for i in left if share * weights[i] > passes * sizes[i]}
        if not full:
            for i in left:
                got[i] = share * weights[i]
            break
        for i in full:
            got[i] = passes * sizes[i]
        left -= full
    return got


def test_targets_equal_a_plain_search(spark, docs):
    rows = mixing.curriculum(docs).select("doc_id", "source_size", "target").distinct().collect()
    size = Counter()
    for r in docs.collect():
        size[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    names = sorted(size, key=lambda s: (s is None, s))
    weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
    want = sorted(zip([size[n] for n in names], _targets([size[n] for n in names], weights)))
    got = sorted({(r["source_size"], round(r["target"], 6)) for r in rows})
    assert got == [(a, pytest.approx(b, abs=1e-5)) for a, b in want]


@pytest.mark.parametrize("tilts", [(0.0,), (-0.5, 0.0, 0.5)])
def test_every_tenth_has_the_shares_of_its_time(spark, tilts):
    sizes = {"a": 3000, "b": 600, "c": 2400}
    rows = [(f"{s}{i}", s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "text string, source string").selectExpr("monotonically_increasing_id() AS doc_id", "concat(text, ' one two') AS text", "source")
    order = [r["source"] for r in mixing.mixed(docs, tilts=tilts).select("source").collect()]
    want = dict(zip("abc", _targets([3 * n for n in sizes.values()], (5, 2, 1))))
    total = sum(want.values())
    for k in range(10):
        part = Counter(order[k * len(order) // 10 : (k + 1) * len(order) // 10])
        for i, (name, target) in enumerate(want.items()):
            if len(tilts) == 1:
                assert part[name] / sum(part.values()) == pytest.approx(target / total, abs=0.02)
    if len(tilts) > 1:
        early, late = Counter(order[: len(order) // 4]), Counter(order[-len(order) // 4 :])
        assert early["a"] > late["a"] and early["c"] < late["c"]

"""Failure levels against every possible way to cut the hours."""

import datetime as dt
import itertools

import numpy as np
import pytest
from fixtures import at, requests_df

from svcpulse.operators import shifts


def _cost(n, f, cuts):
    edges, total = [0, *cuts, len(n)], 10.0 * len(cuts)
    for i, j in zip(edges, edges[1:]):
        a, b = n[i:j].sum(), f[i:j].sum()
        total -= 2 * sum(x * np.log(x / a) for x in (b, a - b) if x)
    return total


@pytest.mark.parametrize("seed", range(8))
def test_cuts_cost_least(seed):
    draw = np.random.default_rng(seed)
    n = draw.integers(1, 60, 11)
    f = draw.binomial(n, np.where(np.arange(11) < draw.integers(2, 9), 0.05, draw.choice([0.05, 0.4, 1.0])))
    every = [c for k in range(4) for c in itertools.combinations(range(1, 11), k)]
    found = shifts.segments(n, f)
    assert found[0] == 0 and _cost(n, f, found[1:]) <= min(_cost(n, f, c) for c in every) + 1e-9


def test_a_shift_is_found(spark):
    rows = []
    for h in range(10):
        for i in range(30):
            bad = i < (20 if h >= 6 else 1)
            rows.append((f"q-{h}-{i}", at(h), "billing" if i % 2 else None, "/x", 5.0, 500 if bad else 200, not bad, 0.5, "r", "u"))
    found = shifts.failure_segments(requests_df(spark, rows), at(0), at(0) + dt.timedelta(days=1)).collect()
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert [(utc(r[1]), utc(r[2]), r[3], r[4], r[5]) for r in found] == [(at(0), at(6), 90, 0, 0.0), (at(6), at(10), 60, 40, 66.67)]
    assert shifts.failure_segments(requests_df(spark, rows), at(20), at(21)).count() == 0

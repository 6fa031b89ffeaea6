"""Exact half-up rounding against Python's exact arithmetic."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from svcpulse.functions.rounding import exact_mean, half_up_ratio, pct


def _half_up(fr: Fraction, digits: int) -> float:
    scaled = fr * 10**digits
    units = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return float(Fraction(units, 10**digits))


def test_ratios_match_exact_arithmetic(spark):
    rng = np.random.default_rng(11)
    den = rng.integers(1, 10**12, 3000)
    num = (den * rng.random(3000)).astype(np.int64)
    pairs = [(int(a), int(b)) for a, b in zip(num, den)] + [(23, 160), (1, 8), (5, 1000), (0, 7), (7, 7), (1, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n", "d", half_up_ratio(F.col("n"), F.col("d"), 4).alias("r4"), pct(F.col("n"), F.col("d")).alias("p2")
    ).collect()
    for r in got:
        assert r.r4 == _half_up(Fraction(r.n, r.d), 4)
        assert r.p2 == _half_up(Fraction(100 * r.n, r.d), 2)
    assert df.select(half_up_ratio(F.lit(1), F.lit(0), 2)).first()[0] is None


def test_means_match_decimal_arithmetic(spark):
    rng = np.random.default_rng(5)
    groups = []
    for g in range(40):
        k = int(rng.integers(1, 60))
        vals = [float(Decimal(int(x)) / 100) for x in rng.integers(1, 10**7, k)]
        groups += [(g, v) for v in vals]
    groups += [(99, 10.01), (99, 10.0), (98, 0.125), (98, 0.0)]
    df = spark.createDataFrame(groups, "g int, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("v", 2).alias("m")).collect()}
    for g in got:
        vals = [Decimal(repr(v)) for k, v in groups if k == g]
        want = (sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[g] == float(want), g
    assert got[99] == 10.01 and got[98] == 0.06

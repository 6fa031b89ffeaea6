"""Exact half-up rounding of rates and means.

Reports round to a fixed number of decimals, half up.  Doing that on a double
quotient gets ties wrong (23 of 160 is exactly 14.375, but its double rounds
to 14.37), and ``round(avg(x))`` moves with summation order, i.e. with
partitioning.  Here every ratio is formed from integers and rounded with exact
integer division, so the answer is exact and independent of partitioning:

    round_half_up(N / D, d) = ((2 * N * 10^d + D) div (2 * D)) / 10^d

Means are sums of values scaled to integer micro-units, which represents any
input with up to six decimals exactly (latency has two, relevance four).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000
# Below this magnitude a value is scaled with fast double arithmetic; above it
# with an exact decimal cast (its micro-units would not fit in a long).
_FAST_LIMIT = 1e12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def micro_units(x: str | Column) -> Column:
    """``x`` in integer millionths as DECIMAL(38, 0), the addend of an exact sum."""
    c = _col(x)
    fast = _dec(F.rint(c * F.lit(float(MICRO))).cast("long"))
    slow = _dec(F.round(c.try_cast("decimal(38,6)") * F.lit(MICRO), 0))
    return F.when(F.abs(c) < F.lit(_FAST_LIMIT), fast).otherwise(slow)


def half_up_ratio(numer: Column, denom: Column, digits: int) -> Column:
    """``numer / denom`` rounded half up to ``digits`` decimals, as a double.

    Both arguments are non-negative integers (long or DECIMAL with scale 0).
    A zero or null denominator gives null.
    """
    n, d = _dec(numer), _dec(denom)
    scale = F.lit(10**digits).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    top = _dec(two * n * scale + d)
    units = F.call_function("div", top, _dec(two * d))
    return F.when(d > 0, units.cast("double") / F.lit(float(10**digits)))


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part * 100 / whole`` computed exactly and rounded half up."""
    return half_up_ratio(_dec(part) * F.lit(100).cast("decimal(38,0)"), whole, digits)


def sum_micro(x: str | Column) -> Column:
    """Aggregate: exact sum of ``x`` in micro-units (nulls skipped)."""
    return F.sum(micro_units(x))


def mean_from_parts(sum_micros: Column, count: Column, digits: int) -> Column:
    """Exact mean rounded half up, from :func:`sum_micro` and a non-null count.

    Valid only for non-negative values (latency, relevance)."""
    return half_up_ratio(sum_micros, _dec(count) * F.lit(MICRO).cast("decimal(38,0)"), digits)


def exact_mean(x: str | Column, digits: int) -> Column:
    """Aggregate: exact mean of a non-negative column, rounded half up."""
    c = _col(x)
    return mean_from_parts(sum_micro(c), F.count(c), digits)

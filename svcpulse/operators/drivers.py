"""Which values, alone or together, mark requests that fail far more often than the rest."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.rounding import pct
from svcpulse.operators.health import failures, rows

ATTRIBUTES = ("service_name", "endpoint", "region", "user_id")


def _same(left: Sequence[str], right: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(x).eqNullSafe(F.col(y)) for x, y in zip(left, right)])


def failure_drivers(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, min_share_pct: int = 1, times: int = 2) -> DataFrame:
    """Patterns of ``attributes`` with at least ``min_share_pct`` percent of all failures and a
    failure rate of at least ``times`` that of the other rows.

    A pattern is left out if some of its values alone stand out already.  A value with too
    few failures is in no pattern, so at most ``100 / min_share_pct`` values of an attribute
    remain.  Rows are counted once by these, and only the counts are combined."""
    attributes = list(attributes)
    total, failed = df.agg(rows(), failures()).first()
    bad = df.where(~F.col("is_success"))
    reduced = []
    for name in attributes:
        often = bad.where(F.col(name).isNotNull()).groupBy(name).agg(rows().alias("n")).where(F.col("n") * 100 >= failed * min_share_pct)
        reduced.append(F.when(F.col(name).isin([r[0] for r in often.select(name).collect()]), F.col(name)).alias(name))
    counted = df.select(*reduced, "is_success").groupBy(*attributes).agg(rows().alias("n"), failures().alias("f"))
    patterns = counted.cube(*attributes).agg(F.sum("n").alias("n"), F.sum("f").alias("f"), *[F.grouping(a).alias(f"_any_{a}") for a in attributes])
    filled = sum((F.col(a).isNotNull().cast("int") for a in attributes), F.lit(0))
    known = reduce(lambda a, b: a & b, [F.col(a).isNotNull() | (F.col(f"_any_{a}") == 1) for a in attributes])
    exact = lambda c: c.cast("decimal(19,0)")
    others, others_failed = F.lit(total) - F.col("n"), F.lit(failed) - F.col("f")
    stands_out = (
        (F.col("f") > 0)
        & (F.col("f") * 100 >= failed * min_share_pct)
        & (others > 0)
        & (exact(F.col("f")) * exact(others) >= exact(others_failed * times) * exact(F.col("n")))
    )
    found = patterns.where(known & (filled > 0) & stands_out).select(*attributes, "n", "f", filled.alias("_filled"))

    # every pattern with some of its values taken away, looked up among those that stand out
    parts = found.select("*", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(attributes) - 2))).alias("_mask"))
    part = [f"_part_{a}" for a in attributes]
    parts = parts.withColumns({p: F.when(F.col("_mask").bitwiseAND(1 << i) != 0, F.col(a)) for i, (p, a) in enumerate(zip(part, attributes))})
    fewer = sum((F.col(p).isNotNull().cast("int") for p in part), F.lit(0)) < F.col("_filled")
    own = [f"_own_{a}" for a in attributes]
    simpler = found.select(*[F.col(a).alias(o) for a, o in zip(attributes, own)])
    explained = parts.where(fewer).join(simpler, _same(part, own), "left_semi").select(*[F.col(a).alias(o) for a, o in zip(attributes, own)])
    rate = (F.col("f") / F.col("n")) / F.nullif(others_failed / others, F.lit(0.0))
    return found.join(explained, _same(attributes, own), "left_anti").select(
        *attributes,
        F.col("n").alias("request_count"),
        F.col("f").alias("failed_requests"),
        pct(F.col("f"), F.col("n")).alias("failure_rate_pct"),
        rate.alias("risk_ratio"),
    )

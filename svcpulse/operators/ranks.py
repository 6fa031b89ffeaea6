"""Exact nearest-rank percentiles without holding a group in one task.

The P-th percentile of a group of n values is the value at ascending rank
r = ceil(P/100 * n), computed in decimal arithmetic so the rank is exact.
Finding it never gathers a group's values in one place.  Values are counted in
cells that never decrease as the value grows, in three steps:

1. coarse cells (64 per power of two) of all rows;
2. fine cells (4,096 per coarse cell) of the rows in a wanted coarse cell;
3. distinct values of the rows in a wanted fine cell.

After each step a running count over a group's cells finds the one holding each
wanted rank, and the rank inside it.  Rows meet the wanted cells by an equi-join
on group and cell, so a group holding a third of all rows is spread over its
cells.  The wanted cells number one per group and percentile; they are written
once, counted, and broadcast if few.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcpulse.operators.joins import broadcast_if_small
from svcpulse.session import settle

COARSE = 64
FINE = 64 * 4096
_INF = float("inf")


def value_cell(v: Column, per_octave: int) -> Column:
    """A cell number that never decreases as ``v`` grows, ``per_octave`` cells to a power of two.

    ``log2`` keeps the order of its inputs, and so does floor.  Doubles span
    exponents -1074 to 1024, so the offset keeps both signs apart; infinities
    get cells of their own at either end."""
    offset = F.lit(2_000 * per_octave)
    return (
        F.when(v == _INF, 2 * offset)
        .when(v == -_INF, -2 * offset)
        .when(v > 0, offset + F.floor(F.log2(v) * per_octave))
        .when(v < 0, -offset - F.floor(F.log2(-v) * per_octave))
        .otherwise(F.lit(0))
        .cast("long")
    )


def _at_rank(counts: DataFrame, group: Sequence[str], cell: str, rank: str) -> DataFrame:
    """Of each group's ordered cells with ``_c`` rows, the one holding ``rank``, which becomes the rank inside it."""
    w = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, 0)
    upto = counts.withColumn("_upto", F.sum("_c").over(w))
    below = F.col("_upto") - F.col("_c")
    return upto.where((below < F.col(rank)) & (F.col(rank) <= F.col("_upto"))).select(
        *group, cell, (F.col(rank) - below).alias("_rank")
    )


def _within(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], cell: str, finer: str) -> DataFrame:
    """Rows in a wanted cell, counted by the next finer cell."""
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in keys]
    on = reduce(lambda a, b: a & b, same, F.col(f"r.{cell}") == F.col(f"t.{cell}"))
    return (
        rows.alias("r")
        .join(broadcast_if_small(wanted).alias("t"), on)
        .select(*[F.col(f"r.{k}").alias(k) for k in keys], "t._i", "t._rank", f"r.{finer}")
        .groupBy(*keys, "_i", "_rank", finer)
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """One row per group with rows: ``keys`` and one exact percentile column
    per ``ps`` (named by ``names``).  Null and NaN values are ignored; null
    keys form their own group."""
    keys = list(keys)
    v = F.col(value)
    rows = df.where(v.isNotNull() & ~F.isnan(v)).select(
        *keys, v.alias("_v"), value_cell(v, COARSE).alias("_coarse"), value_cell(v, FINE).alias("_fine")
    )
    counts = rows.groupBy(*keys, "_coarse").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    percentiles = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(Decimal(repr(p))).alias("p")) for i, p in enumerate(ps)])
    counts = counts.select("*", F.explode(percentiles).alias("_t")).select(
        *keys,
        "_coarse",
        "_c",
        F.col("_t.i").alias("_i"),
        F.greatest(F.ceil(F.col("_t.p") * F.col("_n").cast("decimal(38,0)")), F.lit(1)).cast("long").alias("_r"),
    )
    group = [*keys, "_i"]
    coarse = settle(_at_rank(counts, group, "_coarse", "_r"))
    fine = settle(_at_rank(_within(rows, coarse, keys, "_coarse", "_fine"), group, "_fine", "_rank"))
    found = _at_rank(_within(rows, fine, keys, "_fine", "_v"), group, "_v", "_rank")
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(name) for i, name in enumerate(names)])


def attach(stats: DataFrame, pcts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-group statistics with the percentiles of the same group.

    Both have one row per group at most, so stacking them and keeping each
    column's only value joins them, null keys and no keys included."""
    keys = list(keys)
    stacked = stats.unionByName(pcts, allowMissingColumns=True)
    values = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])

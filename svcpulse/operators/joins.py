"""Join helpers: broadcast only what is proven small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task; above it the
# join is left to the planner (sort-merge or shuffled hash join).
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after counting that it has at most ``max_rows``.

    The count is a cheap action on a lookup table; a table that turns out
    larger is returned unmarked, so the join falls back to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def row_counts(*dfs: DataFrame, cap: int = MAX_BROADCAST_ROWS) -> list[int]:
    """Row counts of several lookup tables in one job (each counted up to ``cap + 1``)."""
    parts = [d.limit(cap + 1).select(F.lit(i).alias("_t")) for i, d in enumerate(dfs)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionAll(p)
    found = {r["_t"]: r["n"] for r in stacked.groupBy("_t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(i, 0) for i in range(len(dfs))]


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when its size was checked to be small, else ``df``."""
    return F.broadcast(df) if small else df

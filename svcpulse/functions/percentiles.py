"""Approximate percentile aggregate.

Percentiles here return input values and never interpolate: the P-th
percentile of n values is the value at ascending rank ceil(P/100 * n)
(nearest rank), so the median of an even count is the lower middle value.

:func:`approx_percentiles` uses Spark's mergeable quantile sketch, with
bounded memory per group; at accuracy A the returned rank is within n / A of
the nearest rank.  One array-valued call computes all requested percentiles
from one sketch.  Exact nearest-rank percentiles are computed by
:func:`svcpulse.operators.ranks.nearest_rank_percentiles`, which selects the
value by distributed counting instead of holding a group in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def approx_percentiles(
    col: str, ps: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> Column:
    """Aggregate returning an array with one approximate percentile per ``ps``."""
    return F.percentile_approx(F.col(col), list(ps), accuracy)

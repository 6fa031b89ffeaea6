"""Keyed Beta draws, vectorised with numpy inside an Arrow-batched UDF.

Beta(a, b) is drawn as X / (X + Y) with X ~ Gamma(a) and Y ~ Gamma(b), each
by Marsaglia and Tsang's rejection method.  Rejection needs a data-dependent
loop, which column expressions can only unroll eagerly (every attempt for
every row); here a batch draws one attempt for all rows, then retries only
the few rejected rows, so a row costs little more than one attempt and the
result is exact (no cap on attempts).

Every uniform comes from a counter-based hash of (seed, run, id, stream,
attempt) -- splitmix64 finalisers over 64-bit integers -- so a row's value
does not depend on its batch, task or partitioning.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser (a bijection on 64-bit integers)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def keyed_uniform(seed, run, rid, stream: int, attempt: int) -> np.ndarray:
    """Uniform in (0, 1) for each (seed, run, id) under (stream, attempt)."""
    with np.errstate(over="ignore"):
        h = _mix(seed.astype(np.uint64) * _GOLDEN + np.uint64(stream * 1_000_003 + attempt))
        h = _mix(h ^ run.astype(np.uint64))
        h = _mix(h ^ (rid.astype(np.uint64) * _GOLDEN))
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(2**53)


def keyed_gamma(shape: np.ndarray, seed, run, rid, stream: int) -> np.ndarray:
    """Gamma(shape, 1) draws, one per row, by Marsaglia and Tsang."""
    shape = np.asarray(shape, dtype=np.float64)
    a = np.where(shape < 1, shape + 1, shape)
    d = a - 1.0 / 3.0
    c = 1.0 / np.sqrt(9.0 * d)
    out = np.empty(len(shape))
    todo = np.arange(len(shape))
    attempt = 0
    while todo.size:
        s, r, i = seed[todo], run[todo], rid[todo]
        u1 = keyed_uniform(s, r, i, stream, 4 * attempt)
        u2 = keyed_uniform(s, r, i, stream, 4 * attempt + 1)
        u = keyed_uniform(s, r, i, stream, 4 * attempt + 2)
        z = np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)
        t = 1.0 + c[todo] * z
        v = t * t * t
        with np.errstate(invalid="ignore", divide="ignore"):
            ok = (t > 0) & (np.log(u) < 0.5 * z * z + d[todo] - d[todo] * v + d[todo] * np.log(v))
        out[todo[ok]] = d[todo[ok]] * v[ok]
        todo = todo[~ok]
        attempt += 1
    small = shape < 1
    if small.any():
        ub = keyed_uniform(seed[small], run[small], rid[small], stream, 10**6)
        out[small] *= ub ** (1.0 / shape[small])
    return out


def keyed_beta(a, b, seed, run, rid) -> np.ndarray:
    """Beta(a, b) draws as X / (X + Y)."""
    x = keyed_gamma(a, seed, run, rid, stream=1)
    y = keyed_gamma(b, seed, run, rid, stream=2)
    return x / (x + y)


def _beta_batch(a: pd.Series, b: pd.Series, seed: pd.Series, run: pd.Series, rid: pd.Series) -> pd.Series:
    return pd.Series(
        keyed_beta(a.to_numpy(), b.to_numpy(), seed.to_numpy(), run.to_numpy(), rid.to_numpy())
    )


_UDF = {}


def beta(a: Column, b: Column, seed: Column, run: Column, rid: Column) -> Column:
    """Column of Beta(a, b) draws keyed by (seed, run, id)."""
    if "beta" not in _UDF:
        # Ship this module's code with the function, so executors need not
        # have the package installed.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        _UDF["beta"] = F.pandas_udf(_beta_batch, "double")
    return _UDF["beta"](
        a.cast("double"), b.cast("double"), seed.cast("long"), run.cast("long"), rid.cast("long")
    )

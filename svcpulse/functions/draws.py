"""Reproducible random draws keyed by row identity.

A draw is a pure function of (seed, tag, key columns): the 64-bit
``xxhash64`` of those values, cut to 53 bits and centred, is a uniform number
strictly inside (0, 1).  Because no draw depends on task order or partition
index (as ``rand(seed)`` does), a row gets the same values however the table
is partitioned, rerun or recomputed after an executor loss, and different
tags give independent streams.  Everything stays a built-in expression, so
generation runs in whole-stage generated code with no Python.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: Column, tag: str, *keys: Column) -> Column:
    """Uniform draw in (0, 1) for (seed, tag, keys)."""
    h = F.xxhash64(seed, F.lit(tag), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: Column, tag: str, *keys: Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, f"{tag}/r", *keys)
    u2 = uniform(seed, f"{tag}/a", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def uuid4(seed: Column, tag: str, *keys: Column) -> Column:
    """Version-4 UUID text (8-4-4-4-12 lower-case hex) from two keyed hashes."""
    hi = F.lpad(F.lower(F.hex(F.xxhash64(seed, F.lit(f"{tag}/hi"), *keys))), 16, "0")
    lo = F.lpad(F.lower(F.hex(F.xxhash64(seed, F.lit(f"{tag}/lo"), *keys))), 16, "0")
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(lo, 1, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(hi, 1, 8),
        F.substring(hi, 9, 4),
        F.concat(F.lit("4"), F.substring(hi, 14, 3)),
        F.concat(variant, F.substring(lo, 2, 3)),
        F.substring(lo, 5, 12),
    )

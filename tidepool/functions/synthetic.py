"""Seeded, partition-independent synthetic values.

Each value is a hash of (seed, salt, row id), so the same row always gets
the same value however the rows are partitioned or retried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1 << 30


def unit_uniform(row_id: Column, seed: int, salt: str) -> Column:
    """A value in [0, 1) fixed by seed, salt and row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), row_id), F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))


def uniform_int(lo: int | Column, hi: int | Column, row_id: Column, seed: int, salt: str) -> Column:
    """``UNIFORM(lo, hi, ...)``: an integer from lo to hi inclusive."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(unit_uniform(row_id, seed, salt) * (hi_c - lo_c + 1))).cast("bigint")

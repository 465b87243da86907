"""Deterministic pseudo-random values.

Each value is a hash of a seed and the row key. Unlike ``rand()``, it does not depend on row order
or partitioning, so a task retried after an executor loss produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def seeded_hash(seed: object, *key_cols: str | Column) -> Column:
    """Return a uniform 64-bit hash per key. Different seeds give independent values."""
    return F.xxhash64(F.lit(str(seed)), *key_cols)


def hash_to_fraction(hash_col: Column) -> Column:
    """Map a hash to a double in the range [0, 1)."""
    return F.shiftrightunsigned(hash_col, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def hash_to_integer(hash_col: Column, low: int, high: int | Column) -> Column:
    """Map a hash to an integer between ``low`` and ``high``, inclusive."""
    return (F.pmod(hash_col, F.lit(high) - low + 1) + low).cast("int")

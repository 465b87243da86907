"""Lossless packing and unpacking of wide rows to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = "_packed_flags"


@dataclass(frozen=True, eq=False)
class ShufflePacking:
    """Specification of the columns to encode compactly for a shuffle."""

    # Columns that usually equal an expression over other, unpacked columns. A value is stored
    # only when it differs from that expression.
    derived: Mapping[str, Column]
    # Up to 63 non-null boolean columns, packed into a single bitmask.
    flags: Sequence[str] = ()

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace derivable values with nulls and encode the flags as a bitmask."""
        # Wrap values in a struct to distinguish an explicit null from an omitted value.
        packed = {
            name: F.when(
                ~F.col(name).eqNullSafe(default), F.struct(F.col(name).alias("value"))
            )
            for name, default in self.derived.items()
        }
        if self.flags:
            bits = (
                F.shiftleft(F.col(flag).cast("bigint"), n)
                for n, flag in enumerate(self.flags)
            )
            packed[_BITS] = sum(bits)
        return df.withColumns(packed).drop(*self.flags)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the original values, appending the flags as the last columns."""
        values = {
            name: F.when(F.isnull(name), default).otherwise(F.col(name)["value"])
            for name, default in self.derived.items()
        }
        flags = {
            flag: F.bit_get(_BITS, F.lit(n)) == 1 for n, flag in enumerate(self.flags)
        }
        return df.withColumns(values | flags).drop(_BITS)

"""Column helpers for rules: null-safe conditions, lookup maps and decimal literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: str | Column) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_as_false(condition: str | Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[str | Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, map(column, conditions))


def all_not_null(*col_names: str) -> Column:
    """Check whether all of the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, col_names))


def null_as_zero(value: str | Column) -> Column:
    """Coalesce a null value to 0."""
    return F.coalesce(value, F.lit(0))


def widen_to_decimal(quantity: str | Column) -> Column:
    """Cast an integer to decimal so negation and sums cannot overflow; see ``narrow_to_bigint``."""
    return column(quantity).cast("decimal(28,0)")


def narrow_to_bigint(quantity: str | Column) -> Column:
    """Cast a result of ``widen_to_decimal`` arithmetic to ``bigint``; null on overflow."""
    return column(quantity).try_cast("bigint")


def decimal_literal(number: float) -> Column:
    """Build a decimal literal from the number's string form, for exact arithmetic."""
    return F.lit(Decimal(str(number)))


def decode(
    key: str | Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up ``key`` in ``mapping``, returning ``default`` if the key is null or missing."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def sort_prefix(*keys: str | Column) -> Column:
    """Return a hash to prepend to the keys of a window or sort aggregate to speed up the sort.

    Spark compares the first eight bytes of the first key before it compares whole rows. Most ids
    share that prefix, whereas a hash resolves nearly every comparison between groups at that step.
    """
    return F.xxhash64(*keys).alias("_sort_prefix")


def labels_where(conditions: Mapping[str, Column] | Mapping[int, Column]) -> Column:
    """Return an array of the labels whose condition is true, in order. None may be empty or 0."""
    # Removing a sentinel value supports whole-stage codegen; removing nulls does not.
    sentinel = type(next(iter(conditions)))()
    elements = (
        F.when(condition, label).otherwise(sentinel)
        for label, condition in conditions.items()
    )
    return F.array_remove(F.array(*elements), sentinel)

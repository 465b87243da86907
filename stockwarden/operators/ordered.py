"""Skew-resistant window calculations that stay parallel regardless of group size.

A standard window processes each group in a single task. ``scan`` does that for non-hot keys only.
Rows with hot keys are range-partitioned into task-sized slices. Each slice is windowed separately,
then adjusted by a carry computed from the other slices' aggregates, as in a parallel prefix sum.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwarden.functions.logic import column, null_as_zero, sort_prefix
from stockwarden.operators.skew import find_hot_keys, is_hot_key, get_shuffle_partitions
from stockwarden.sources.scratch import materialize
from stockwarden.sources.sizes import repartition_by_keys, estimate_partition_count

Order = Sequence[str | Column]

# Helper columns for sliced rows: slice ID, monotonically increasing row ID and cross-slice carry.
SLICE = "_slice"
ROW_POSITION = "_place"
CARRY = "_carry"

_BROADCAST_CARRIES_PER_SLICE = 8


class Measure(ABC):
    """A window calculation evaluated for each row over its group."""

    # Additional partition columns that apply to this measure only.
    by: Sequence[str] = ()

    @abstractmethod
    def over(self, keys: Sequence[str], order: Order) -> Column:
        """Return the window expression for groups that fit in a single task."""

    @abstractmethod
    def carries(self, slices: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per slice and group, with the carry from the group's other slices."""

    @abstractmethod
    def carried(self, keys: Sequence[str], carry: Column) -> Column:
        """Return the measure for a sliced row by combining its slice-local result and carry."""


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *steps: Mapping[str, Measure],
    hot: Sequence[int] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add window measures partitioned by ``keys`` and sorted by ``order`` ascending, nulls last.

    Null keys are treated as equal. Each step maps column names to measures, which may reference
    columns from earlier steps. All steps share one shuffle. Pass ``hot`` if there is a cheaper way
    to find the hot keys than reading ``rows``. Set ``stored`` if reading the input twice is cheaper
    than materializing it.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return _scan_whole_groups(rows, keys, order, steps)
    row_id = F.monotonically_increasing_id()
    if stored:
        non_hot_rows = rows.filter(~is_hot_key(keys, hot))
        hot_rows = materialize(
            rows.filter(is_hot_key(keys, hot)).withColumn(ROW_POSITION, row_id)
        )
    else:
        # Compute the input once; partition pruning lets each branch read only its own files.
        helper_columns = {
            ROW_POSITION: F.when(is_hot_key(keys, hot), row_id),
            "_hot": is_hot_key(keys, hot),
        }
        materialized = materialize(
            rows.withColumns(helper_columns), partition_by=["_hot"]
        )
        non_hot_rows = materialized.filter("NOT _hot").drop("_hot", ROW_POSITION)
        hot_rows = materialized.filter("_hot").drop("_hot")
    num_partitions = max(
        get_shuffle_partitions(hot_rows), estimate_partition_count(hot_rows)
    )
    hot_result = _scan_slices(
        _split_into_slices(hot_rows, keys, order, num_partitions),
        keys,
        steps,
        num_partitions,
    )
    return _scan_whole_groups(non_hot_rows, keys, order, steps).unionByName(hot_result)


def _scan_whole_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    steps: Sequence[Mapping[str, Measure]],
) -> DataFrame:
    rows = repartition_by_keys(rows, *keys).select(
        "*", sort_prefix(*keys).alias("_prefix")
    )
    for step in steps:
        rows = rows.withColumns(
            {n: m.over(["_prefix", *keys], order) for n, m in step.items()}
        )
    return rows.drop("_prefix")


def _split_into_slices(
    rows: DataFrame, keys: Sequence[str], order: Order, num_partitions: int
) -> DataFrame:
    """Range-partition, number and materialize rows so later passes see the same slice boundaries.

    A row ID breaks ties, allowing identical rows to span slices. That ID is materialized before
    it is used as a shuffle key, because a retried task could assign different IDs. The partition
    count is explicit: identical rows compress so well that Spark's size-based coalescing would
    otherwise merge their slices again.
    """
    sort_columns = [F.asc_nulls_last(key) for key in (*keys, *order, ROW_POSITION)]
    return materialize(
        rows.repartitionByRange(num_partitions, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {
                SLICE: F.spark_partition_id(),
                ROW_POSITION: F.monotonically_increasing_id(),
            }
        )
    )


def _scan_slices(
    slices: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Mapping[str, Measure]],
    num_partitions: int,
) -> DataFrame:
    rows = _repartition_by_slice(slices, num_partitions)
    for step in steps:
        for name, measure in step.items():
            rows = _with_carry(
                rows,
                measure.carries(slices, keys),
                keys,
                measure.by,
                name,
                num_partitions,
            )
        # Replace the carry held in each measure's column with the final value.
        slices = rows = rows.withColumns(
            {n: m.carried(keys, F.col(n)) for n, m in step.items()}
        )
    return rows.drop(SLICE, ROW_POSITION)


def _with_carry(
    rows: DataFrame,
    carries: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    name: str,
    num_partitions: int,
) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(SLICE, *keys, *by).alias("_piece")
    carries = carries.filter(F.isnotnull(CARRY)).select(
        join_key, F.col(CARRY).alias(name)
    )
    # Without ``by`` there is at most one carry per slice plus one per hot key. With ``by``, the
    # table is small unless many subgroups span slices, so count it before broadcasting.
    if by:
        carries = materialize(carries)
    if by and carries.count() > _BROADCAST_CARRIES_PER_SLICE * num_partitions:
        joined = _repartition_by_slice(
            rows.select("*", join_key).join(carries, "_piece", "left"), num_partitions
        )
    else:
        joined = rows.select("*", join_key).join(F.broadcast(carries), "_piece", "left")
    return joined.drop("_piece")


def _repartition_by_slice(slices: DataFrame, num_partitions: int) -> DataFrame:
    """Partition directly by slice ID; hash collisions would overload some tasks and idle others."""
    return slices.repartitionById(num_partitions, SLICE)


def group_window(
    keys: Sequence[str], order: Order, backwards: bool = False
) -> WindowSpec:
    """Return a window with the sort order of ``scan``, or its exact reverse if ``backwards``."""
    direction = F.desc_nulls_first if backwards else F.asc_nulls_last
    return Window.partitionBy(*keys).orderBy(*map(direction, order))


def unbounded_window(keys: Sequence[str], order: Order) -> WindowSpec:
    """Return a window over the whole group. If ordered, it shares a pass with ordered frames."""
    frame = Window.unboundedPreceding, Window.unboundedFollowing
    return group_window(keys, order).rowsBetween(*frame)


@dataclass(frozen=True, eq=False)
class _RunningAggregate(Measure):
    """A cumulative aggregate from the start of the group, or from its end if ``backwards``."""

    value: Column
    aggregate: Callable[[Column], Column]
    # Combines the slice-local result with the carry from the preceding slices.
    combine: Callable[[Column, Column], Column]
    # Per-slice aggregate expression, needed when the aggregate depends on row order.
    summary: Column | None = None
    by: Sequence[str] = ()
    backwards: bool = False

    def _window(self, keys: Sequence[str], order: Order) -> WindowSpec:
        return group_window([*keys, *self.by], order, self.backwards)

    def over(self, keys: Sequence[str], order: Order) -> Column:
        running_window = self._window(keys, order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return self.aggregate(self.value).over(running_window)

    def carries(self, slices: DataFrame, keys: Sequence[str]) -> DataFrame:
        summary = self.aggregate(self.value) if self.summary is None else self.summary
        preceding_window = self._window(keys, [SLICE]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        summaries = slices.groupBy(SLICE, *keys, *self.by).agg(
            summary.alias("_summary")
        )
        return summaries.withColumn(
            CARRY, self.aggregate(F.col("_summary")).over(preceding_window)
        )

    def carried(self, keys: Sequence[str], carry: Column) -> Column:
        return self.combine(self.over([SLICE, *keys], [ROW_POSITION]), carry)


@dataclass(frozen=True, eq=False)
class _PreviousValue(Measure):
    value: Column

    def over(self, keys: Sequence[str], order: Order) -> Column:
        return F.lag(self.value).over(group_window(keys, order))

    def carries(self, slices: DataFrame, keys: Sequence[str]) -> DataFrame:
        last_values = slices.groupBy(SLICE, *keys).agg(
            F.max_by(self.value, ROW_POSITION).alias("_last")
        )
        return last_values.withColumn(
            CARRY, F.lag("_last").over(group_window(keys, [SLICE]))
        )

    def carried(self, keys: Sequence[str], carry: Column) -> Column:
        is_first_in_slice = (
            F.lag(ROW_POSITION)
            .over(group_window([SLICE, *keys], [ROW_POSITION]))
            .isNull()
        )
        return F.when(is_first_in_slice, carry).otherwise(
            self.over([SLICE, *keys], [ROW_POSITION])
        )


@dataclass(frozen=True, eq=False)
class _GroupTotal(Measure):
    value: Column
    by: Sequence[str] = ()

    def over(self, keys: Sequence[str], order: Order) -> Column:
        return F.sum(self.value).over(
            unbounded_window([*keys, *self.by], () if self.by else order)
        )

    def carries(self, slices: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys, *self.by)
        slice_sums = slices.groupBy(SLICE, *keys, *self.by).agg(
            F.sum(self.value).alias("_sum")
        )
        spans_slices = F.count("*").over(window) > 1
        return slice_sums.withColumn(
            CARRY, F.when(spans_slices, F.sum("_sum").over(window))
        )

    def carried(self, keys: Sequence[str], carry: Column) -> Column:
        return F.coalesce(carry, self.over([SLICE, *keys], [ROW_POSITION]))


def previous(value: str | Column) -> Measure:
    """Return the previous row's value (lag), or null for the first row."""
    return _PreviousValue(column(value))


def running_sum(value: str | Column, by: Sequence[str] = ()) -> Measure:
    """Return the sum through the current row within each ``by`` subgroup, treating nulls as 0."""
    return _RunningAggregate(
        null_as_zero(value),
        F.sum,
        lambda local_sum, carry: local_sum + null_as_zero(carry),
        by=by,
    )


def position(by: Sequence[str] = ()) -> Measure:
    """Return the 1-based row number within each ``by`` subgroup, as a ``bigint``."""
    return running_sum(F.lit(1), by)


def running_min(value: str | Column, backwards: bool = False) -> Measure:
    """Return the non-null minimum through the current row, or from it onward if ``backwards``."""
    return _RunningAggregate(column(value), F.min, F.least, backwards=backwards)


def running_max(value: str | Column) -> Measure:
    """Return the non-null maximum through the current row."""
    return _RunningAggregate(column(value), F.max, F.greatest)


def last_known(value: str | Column) -> Measure:
    """Return the last non-null value at or before the current row (forward fill)."""
    value = column(value)
    last_in_slice = F.max_by(value, F.when(value.isNotNull(), F.col(ROW_POSITION)))
    return _RunningAggregate(
        value, partial(F.last, ignorenulls=True), F.coalesce, summary=last_in_slice
    )


def total(value: str | Column, by: Sequence[str] = ()) -> Measure:
    """Return the sum over the whole group, or over each ``by`` subgroup."""
    return _GroupTotal(null_as_zero(value), by)

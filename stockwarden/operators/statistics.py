"""Exact quantiles and ranks that avoid collecting all of a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.logic import column
from stockwarden.operators.ingest import filter_not_null
from stockwarden.operators.ordered import (
    CARRY,
    SLICE,
    Measure,
    Order,
    running_sum,
    scan,
    total,
    unbounded_window,
)
from stockwarden.operators.skew import find_hot_keys, join_lookup
from stockwarden.sources.scratch import materialize


def compute_frequencies(
    df: DataFrame, keys: Sequence[str], value: str | Column
) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per group, in a ``times`` column."""
    non_null_df = filter_not_null(
        df.select(*keys, column(value).alias("value")), "value"
    )
    return non_null_df.groupBy(*keys, "value").agg(F.count("*").alias("times"))


def compute_quantiles(
    frequencies_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles from ``compute_frequencies`` output.

    ``probabilities`` maps each output column name to its quantile probability.
    """
    measures = {"through": running_sum("times"), "size": total("times")}
    cumulative_df = scan(frequencies_df, keys, ["value"], measures, hot=hot)

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("through") > index, F.col("value").cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        index = (F.col("size") - 1) * probability
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        weight = F.max(index - F.floor(index))
        return F.when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    return cumulative_df.groupBy(*keys).agg(
        *(interpolate_quantile(q).alias(name) for name, q in probabilities.items())
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: str | Column, output_col: str
) -> DataFrame:
    """Compute the exact median per group, ignoring nulls and omitting all-null groups."""
    frequencies_df = compute_frequencies(df, keys, value)
    if not find_hot_keys(df, keys):
        return compute_quantiles(frequencies_df, keys, {output_col: 0.5}, hot=[])
    # A hot key often has few distinct values, so rerun skew detection on the frequencies.
    return compute_quantiles(materialize(frequencies_df), keys, {output_col: 0.5})


def sample_stddev(count: Column, sum_values: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from a count, a sum and a sum of squares.

    The result is null for a single value. Subtract the minimum before computing both sums to avoid
    catastrophic cancellation when values are large and close together.
    """
    numerator = F.greatest(count * sum_squares - sum_values * sum_values, F.lit(0.0))
    return F.sqrt(F.try_divide(numerator, count.cast("double") * (count - 1)))


def compute_moments(frequencies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute min, count, mean, sample stddev and max per group of ``compute_frequencies``."""
    min_df = frequencies_df.groupBy(*keys).agg(F.min("value").alias("minimum"))
    value = F.col("value").cast("double")
    frequency = F.col("times")
    count = F.sum(frequency)
    shifted = value - F.col("minimum")
    stddev = sample_stddev(
        count, F.sum(shifted * frequency), F.sum(shifted * shifted * frequency)
    )
    return (
        join_lookup(frequencies_df, min_df, keys)
        .groupBy(*keys, "minimum")
        .agg(
            count.alias("value_count"),
            (F.sum(value * frequency) / count).alias("mean"),
            stddev.alias("stddev"),
            F.max("value").alias("maximum"),
        )
    )


@dataclass(frozen=True, eq=False)
class Median(Measure):
    """Window measure for the exact median of non-null values, reusing the ``scan`` shuffle."""

    value: Column

    def over(self, keys: Sequence[str], order: Order) -> Column:
        return F.percentile(self.value, 0.5).over(unbounded_window(keys, order))

    def carries(self, slices: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Wrap the keys in a struct to make the join null-safe.
        join_key = F.struct(*keys).alias("_group")
        medians_df = compute_medians(slices, keys, self.value, CARRY).select(
            join_key, CARRY
        )
        return (
            slices.select(SLICE, *keys)
            .distinct()
            .select("*", join_key)
            .join(medians_df, "_group")
        )

    def carried(self, keys: Sequence[str], carry: Column) -> Column:
        return carry


def with_dense_rank(
    df: DataFrame, count_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a dense rank ordered by ``count_col`` descending.

    Ranks are partitioned by the ``by`` columns, which must not be null. Only the distinct counts
    are ranked in a single task. Counts that sum to n events have at most sqrt(2n) + 1 distinct
    values, regardless of the number of rows.
    """
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(count_col)))
    ranks_df = df.select(*by, count_col).distinct().withColumn(output_col, rank)
    return df.join(ranks_df, [*by, count_col]).select(*df.columns, output_col)

"""Baseline forecast of each store's sales count on a normal day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import date_range
from stockwarden.functions.logic import decode, null_as_zero
from stockwarden.operators.demand import (
    count_daily_sales,
    classify_day,
    masked_spike_days,
    get_spike_dates,
)
from stockwarden.operators.network import filter_stores
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize


def _quartiles(value: Column) -> Column:
    return F.percentile(value, [0.25, 0.5, 0.75])


def _trimean(quartiles: Column) -> Column:
    return (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4


def baseline_demand_model(
    events: DataFrame,
    nodes: DataFrame,
    calendar: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast each store's daily sales in the window's last month from the preceding months.

    The forecast is the store's baseline level times a day-type factor. Factors are pooled across
    all stores, since a single store has too few weekends and paydays to estimate them. Blackouts
    and masked spikes reflect feed issues rather than demand, so they are excluded from training.
    Levels and factors use trimeans, which are robust to days inflated by bursts of duplicates.
    """
    day = F.col("event_date")
    forecast_start = policy.window_end.replace(day=1)
    daily_sales = materialize(count_daily_sales(events, "node_id"))

    daily_totals = (
        daily_sales.filter(day < forecast_start)
        .groupBy(day)
        .agg(F.sum("sales").alias("sales"))
    )
    masked_spikes = masked_spike_days(
        daily_totals, get_spike_dates(calendar), policy
    ).filter("masked")
    masked_dates = masked_spikes.agg(F.collect_list("spike_date")).scalar()
    training = (
        daily_sales.filter((day >= policy.window_start) & (day < forecast_start))
        .filter(~F.array_contains(masked_dates, day))
        .join(filter_stores(nodes), "node_id", "left_semi")
    )

    # At this point each store has at most one row per day of the business window.
    training = materialize(training.withColumn("kind", classify_day("event_date")))
    quartiles = _quartiles(F.col("sales"))
    with_store_trimean = training.withColumn(
        "usual", _trimean(quartiles.over(Window.partitionBy("node_id")))
    )
    day_type_trimeans = with_store_trimean.groupBy("node_id", "usual", "kind").agg(
        _trimean(quartiles).alias("own")
    )
    # Round so that floating-point summation order across tasks does not affect reproducibility.
    pooled_factors = day_type_trimeans.groupBy("kind").agg(
        F.round(F.sum("own") / F.sum("usual"), 6)
    )
    factor = decode("kind", dict(pooled_factors.collect()), 1.0)
    store_levels = training.groupBy("node_id").agg(
        _trimean(_quartiles(F.col("sales") / factor)).alias("level"),
        F.avg("sales").alias("training_mean"),
    )
    forecast_dates = date_range(F.lit(forecast_start), F.lit(policy.window_end))
    return (
        store_levels.withColumn("event_date", F.explode(forecast_dates))
        .withColumn("kind", classify_day("event_date"))
        .join(
            daily_sales.filter(day >= forecast_start), ["node_id", "event_date"], "left"
        )
        .select(
            "node_id",
            day.alias("forecast_date"),
            null_as_zero("sales").alias("actual_sales"),
            "training_mean",
            (F.col("level") * factor).alias("predicted_sales"),
        )
    )

"""Data quality profiling of feeds before cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import is_after_window, before_window, event_date
from stockwarden.functions.events import is_type
from stockwarden.functions.logic import null_as_zero
from stockwarden.functions.parsing import is_number, parse_time
from stockwarden.operators import flags
from stockwarden.operators.ingest import filter_timestamped
from stockwarden.operators.ordered import position, scan
from stockwarden.operators.statistics import (
    compute_frequencies,
    compute_moments,
    compute_quantiles,
)
from stockwarden.operators.stock_checks import is_oversold
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.csv_files import cast_to_schema
from stockwarden.sources.schemas import EVENTS, Schema
from stockwarden.sources.scratch import materialize
from stockwarden.sources.tables import create_literal_table
from stockwarden.vocabulary import DELIVERY, RETURN, SALE, SHELF_KEYS

LABEL_COLUMNS = ("event_type", "node_id", "device_id", "product_id", "rto_reason")
NUMERIC_COLUMNS = (
    "units_sold",
    "units_rto",
    "units_transferred",
    "stock_on_hand",
    "processing_lag_hours",
)

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15
# Approximate quantiles have a rank error of at most 1 / 10,000 of the row count.
_QUANTILE_ACCURACY = 10_000


def profile_loaded_table(
    table_name: str, df: DataFrame, source_schema: Schema
) -> DataFrame:
    """Count rows, nulls and characters per column to reconcile a table loaded as strings.

    Characters are counted only for source string columns, as other types have many text formats.
    """

    def profile_column(name: str) -> Column:
        char_count = (
            null_as_zero(F.sum(F.length(name)))
            if source_schema[name] == "string"
            else F.lit(None)
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            char_count.cast("bigint").alias("char_count"),
        )

    return df.agg(F.array(*map(profile_column, source_schema)).alias("lines")).select(
        F.inline("lines")
    )


def null_profile(
    raw: DataFrame, time_columns: Sequence[str] = ("event_timestamp",)
) -> DataFrame:
    """Rank columns with missing values by descending null count.

    Empty strings and unparseable timestamps count as missing.
    """

    def is_missing(name: str, dtype: str) -> Column:
        if dtype != "string":
            return F.isnull(name)
        if name in time_columns:
            return parse_time(F.col(name)).isNull()
        return F.isnull(name) | (F.col(name) == "")

    counts = raw.agg(
        F.count("*").cast("decimal(16,0)").alias("_rows"),
        *(
            F.count_if(is_missing(name, dtype)).alias(name)
            for name, dtype in raw.dtypes
        ),
    )
    null_pct = F.col("null_count").cast("decimal(16,0)") * 100 / F.col("_rows")
    rank = F.row_number().over(Window.orderBy(F.desc("null_count"), "column_name"))
    return (
        counts.unpivot("_rows", raw.columns, "column_name", "null_count")
        .filter(F.col("null_count") > 0)
        .withColumns({"null_pct": null_pct.cast("decimal(5,2)"), "null_rank": rank})
        .drop("_rows")
    )


def value_counts(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Count each non-null value per column and rank the values by descending frequency."""
    counts = (
        df.unpivot([], list(columns), "column_name", "column_value")
        .filter(F.isnotnull("column_value"))
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("row_count"))
    )
    frequency_desc = [-F.col("row_count"), "column_value"]
    return scan(
        materialize(counts), ["column_name"], frequency_desc, {"value_rank": position()}
    )


def busiest_nodes(events: DataFrame, limit: int = 5, offset: int = 0) -> DataFrame:
    """Return the top nodes by descending event count, skipping the first ``offset``."""
    counts = events.groupBy("node_id").agg(F.count("*").alias("events"))
    ranked = counts.filter(F.isnotnull("node_id")).orderBy(F.desc("events"), "node_id")
    return ranked.offset(offset).limit(limit)


def non_numeric_profile(
    raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, max_samples: int = 10
) -> DataFrame:
    """Count the non-numeric raw values in each numeric column and collect examples."""
    text = F.col("text")
    # All valid numbers collapse into one group, so only malformed values are shuffled.
    counts = materialize(
        raw.unpivot([], list(columns), "column_name", "text")
        .filter(text != "")
        .groupBy("column_name", F.when(~is_number(text), text).alias("odd"))
        .count()
    )
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("odd"))
    examples = (
        counts.filter(F.isnotnull("odd"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_samples)
        .select("column_name", F.col("odd").alias("example"))
    )

    def count_where(condition: Column) -> Column:
        return null_as_zero(F.sum(F.when(condition, F.col("count"))))

    return (
        create_literal_table(
            raw.sparkSession, ["column_name"], [[name] for name in columns]
        )
        .unionByName(counts, allowMissingColumns=True)
        .unionByName(examples, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            null_as_zero(F.sum("count")).alias("present"),
            count_where(F.isnotnull("odd")).alias("non_numeric"),
            count_where(F.col("odd").rlike("(?i) units")).alias("with_units_suffix"),
            F.sort_array(F.collect_list("example")).alias("samples"),
        )
    )


def feed_health(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarize a feed's time range, coverage, stock values, return reasons and lag in one row."""
    time_faults = {
        "null_time": F.isnull("event_timestamp"),
        "before_window": before_window("event_timestamp", policy),
        "after_window": is_after_window("event_timestamp", policy),
    }
    value_faults = {
        "null_stock": F.isnull("stock_on_hand"),
        "negative_stock": flags.flag_negative_stock(policy),
        "returns_without_reason": is_type(RETURN) & F.isnull("rto_reason"),
        "null_lag": F.isnull("processing_lag_hours"),
        "extreme_lag": flags.flag_extreme_lag(policy),
        "smeared_lag": flags.flag_lag_smear(policy),
    }
    # Pre-aggregate by node and day: two distinct counts would expand each event into three rows.
    per_node_day = events.groupBy("node_id", event_date().alias("day")).agg(
        F.count("*").alias("total_rows"),
        F.min("event_timestamp").alias("earliest"),
        F.max("event_timestamp").alias("latest"),
        *(
            F.count_if(fault).alias(name)
            for name, fault in (time_faults | value_faults).items()
        ),
    )
    return per_node_day.agg(
        _sum_or_zero("total_rows"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        *map(_sum_or_zero, time_faults),
        F.count_distinct("day").alias("distinct_dates"),
        F.count_distinct("node_id").alias("distinct_nodes"),
        *map(_sum_or_zero, value_faults),
    )


def _sum_or_zero(count: str) -> Column:
    return null_as_zero(F.sum(count)).alias(count)


def visible_faults(feed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row counting the faults detectable in a string or typed feed before cleaning."""
    string_columns = {name for name, dtype in feed.dtypes if dtype == "string"}
    with_raw_units = feed.withColumn(
        "units_sold_raw", F.col("units_sold").cast("string")
    )
    events = cast_to_schema(
        with_raw_units,
        {name: EVENTS[name] for name in EVENTS if name in string_columns},
    )
    faults = {
        "oversold": is_oversold(),
        "negative_stock": flags.flag_negative_stock(policy),
        "missing_reason": is_type(RETURN) & F.isnull("rto_reason"),
        "unit_suffix": F.col("units_sold_raw").contains(" units"),
        "future_time": flags.flag_future_timestamp(policy),
        "extreme_lag": flags.flag_extreme_lag(policy),
        "old_sku": flags.flag_sku_migration(policy),
    }
    per_dedup_key = events.groupBy(
        *SHELF_KEYS, "event_timestamp", "units_sold_raw"
    ).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(fault).alias(name) for name, fault in faults.items()),
        (F.count("*") - 1).alias("surplus_copies"),
    )
    return per_dedup_key.agg(
        *map(_sum_or_zero, ("total_rows", *faults, "surplus_copies"))
    )


def feed_comparison(
    dirty: DataFrame,
    clean: DataFrame,
    labels: tuple[str, str] = ("raw_events", "clean_events"),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return ``visible_faults`` for a dirty and a clean feed, with their row count delta."""
    row_delta = F.col("total_rows") - clean.agg(F.count("*")).scalar()

    def profile_feed(feed: DataFrame, label: str) -> DataFrame:
        counts = visible_faults(feed, policy)
        row_count_column, *fault_columns = counts.columns
        return counts.select(
            F.lit(label).alias("feed"),
            row_count_column,
            row_delta.alias("row_delta"),
            *fault_columns,
        )

    return profile_feed(dirty, labels[0]).unionByName(profile_feed(clean, labels[1]))


def hourly_profile(events: DataFrame) -> DataFrame:
    """Count events and sales per hour of the day. Faulty clocks show up as spikes."""
    return (
        filter_timestamped(events)
        .groupBy(F.hour("event_timestamp").alias("event_hour"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_type(SALE)).alias("fulfillments"),
        )
    )


def lag_histogram(
    events: DataFrame, bins: int = 80, cap_hours: float = 200.0
) -> DataFrame:
    """Build an equal-width histogram of capped lags. The last bin includes its upper edge."""
    lag = F.col("processing_lag_hours")
    frequencies = materialize(
        compute_frequencies(
            events, [], F.when(lag > cap_hours, cap_hours).otherwise(lag)
        )
    )
    start, end = frequencies.agg(F.min("value"), F.max("value")).first()
    bin_count = bins if start is not None else 0
    if start == end:
        start, end = (start or 0.0) - 0.5, (end or 0.0) + 0.5
    width = (end - start) / bins

    def lower_edge(bin_number: Column) -> Column:
        return (bin_number - 1) * width + start

    # Floating-point division can select an adjacent bin, so check against the reported edges.
    value, bin_number = F.col("value"), F.col("bin")
    estimated_bin = F.floor(F.try_divide(value - start, F.lit(width))) + 1
    correction = F.when(value < lower_edge(estimated_bin), -1).when(
        value >= lower_edge(estimated_bin + 1), 1
    )
    assigned_bin = F.least(estimated_bin + null_as_zero(correction), F.lit(bins))
    all_bins = events.sparkSession.range(1, bin_count + 1, numPartitions=1).toDF("bin")
    return (
        frequencies.select(assigned_bin.alias("bin"), "times")
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy(bin_number.cast("int").alias("bin"))
        .agg(null_as_zero(F.sum("times")).alias("events"))
        .select(
            "bin",
            lower_edge(bin_number).alias("lower_edge"),
            F.when(bin_number < bins, lower_edge(bin_number + 1))
            .otherwise(end)
            .alias("upper_edge"),
            "events",
        )
    )


def quantity_profile(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute exact statistics and upper-tail outlier counts for sale and delivery quantities."""
    is_sale = is_type(SALE)
    quantities = events.filter(is_type(SALE, DELIVERY)).select(
        F.when(is_sale, "units_sold").otherwise("units_transferred").alias("measure"),
        F.when(is_sale, F.col("units_sold"))
        .otherwise(F.col("units_transferred"))
        .alias("units"),
    )
    frequencies = materialize(compute_frequencies(quantities, ["measure"], "units"))
    upper_limit = F.col("mean") + policy.outlier_deviations * F.col("stddev")
    stats = compute_moments(frequencies, ["measure"]).withColumn(
        "upper_limit", upper_limit
    )
    quantile_levels = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99, "p999": 0.999}
    outlier_frequency = F.when(F.col("value") > F.col("upper_limit"), F.col("times"))
    # The statistics are safe to broadcast: there is only one row per measure.
    with_outlier_counts = (
        frequencies.join(F.broadcast(stats), "measure")
        .groupBy(*stats.columns)
        .agg(F.sum(outlier_frequency).alias("above_limit"))
    )
    stat_columns = (
        "value_count",
        "mean",
        "stddev",
        "minimum",
        *quantile_levels,
        "maximum",
        "upper_limit",
    )
    return (
        create_literal_table(
            events.sparkSession, ["measure"], [["units_sold"], ["units_transferred"]]
        )
        .join(with_outlier_counts, "measure", "left")
        .join(
            compute_quantiles(frequencies, ["measure"], quantile_levels),
            "measure",
            "left",
        )
        .fillna(0, subset=["value_count", "above_limit"])
        .select("measure", *stat_columns, "above_limit")
    )


def approximate_feed_profile(events: DataFrame) -> DataFrame:
    """Estimate distinct ID counts and lag quantiles per event type, shuffling only sketches."""

    def estimate_distinct_count(name: str) -> Column:
        # Hash the values first: the sketch skips empty strings, which must be counted here.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    quantile_levels = {"lag_p50": 0.5, "lag_p99": 0.99, "lag_p999": 0.999}
    lag_quantiles = F.percentile_approx(
        "processing_lag_hours", list(quantile_levels.values()), _QUANTILE_ACCURACY
    )
    return events.groupBy(
        F.coalesce("event_type", F.lit("unknown")).alias("event_type")
    ).agg(
        F.count("*").alias("events"),
        estimate_distinct_count("event_id").alias("distinct_event_ids"),
        estimate_distinct_count("session_id").alias("distinct_sessions"),
        estimate_distinct_count("device_id").alias("distinct_devices"),
        *(
            lag_quantiles[index].alias(name)
            for index, name in enumerate(quantile_levels)
        ),
    )

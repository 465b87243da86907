"""Outlier detection for implausibly large quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.events import is_type
from stockwarden.functions.logic import (
    decimal_literal,
    null_as_false,
    null_as_zero,
    all_not_null,
)
from stockwarden.operators.ordered import (
    position,
    running_min,
    running_sum,
    scan,
    total,
)
from stockwarden.operators.products import with_category
from stockwarden.operators.skew import join_lookup
from stockwarden.operators.statistics import (
    compute_frequencies,
    compute_quantiles,
    sample_stddev,
)
from stockwarden.operators.traits import with_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import RETURN, SALE, SHELF_KEYS

# Maximum number of a product's distinct quantities collected into a single row.
QUANTITIES_PER_PAGE = 10_000


def return_outliers(
    events: DataFrame, low_stock_threshold: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find returns that exceed three standard deviations of all returns and leave stock low."""
    returns = events.filter(is_type(RETURN))
    threshold = returns.agg(
        policy.outlier_deviations * F.stddev_samp("units_rto")
    ).scalar()
    return (
        returns.select(
            "event_id", *SHELF_KEYS, "event_timestamp", "units_rto", "stock_on_hand"
        )
        .withColumn("threshold", threshold)
        .filter(
            (F.col("units_rto") > F.col("threshold"))
            & (F.col("stock_on_hand") < low_stock_threshold)
        )
    )


def grouped_outliers(
    events: DataFrame,
    nodes: DataFrame,
    products: DataFrame,
    z_threshold: float = 4.0,
    capacity_share: float = 0.03,
) -> DataFrame:
    """Find outlier sales by z-score within store and category, or by share of store capacity."""
    group_keys = ["node_id", "category"]
    units = F.col("units_sold")
    sales_with_units = events.filter(is_type(SALE) & units.isNotNull()).select(
        "event_id", *SHELF_KEYS, units
    )
    sales = with_category(sales_with_units, products).filter(all_not_null(*group_keys))
    has_variance = F.min(units) < F.max(units)
    group_stats = sales.groupBy(*group_keys).agg(
        F.avg(units).alias("mean"),
        F.when(has_variance, F.stddev_samp(units)).alias("stddev"),
    )
    group_stats = group_stats.join(nodes.select("node_id", "capacity_units"), "node_id")
    z_score = F.try_divide(units - F.col("mean"), "stddev")
    return (
        join_lookup(sales, group_stats, group_keys)
        .select(
            "event_id",
            *SHELF_KEYS,
            "category",
            units,
            z_score.alias("z_score"),
            null_as_false(z_score > z_threshold).alias("by_z_score"),
            null_as_false(
                units > F.col("capacity_units") * decimal_literal(capacity_share)
            ).alias("by_capacity"),
        )
        .filter(F.col("by_z_score") | F.col("by_capacity"))
    )


def iterative_outlier_limits(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a per-product sales limit that is robust to data entry errors (sigma clipping).

    Sales above the mean plus three standard deviations are excluded and the limit is recomputed
    until it converges. The retained sales are always those up to some cutoff quantity, so limits
    are precomputed for every quantity and clipping traverses them in descending order. The list
    is processed one page at a time until convergence, which nearly always takes a single page.
    """
    sales = events.filter(is_type(SALE) & F.isnotnull("product_id"))
    pages = materialize(
        _compute_paged_limits(
            materialize(compute_frequencies(sales, ["product_id"], "units_sold")),
            policy,
        )
    )

    def update_cutoff(state: Column, candidate: Column) -> Column:
        is_next_cutoff = _exceeds_upper_limit(state["top"]) & (
            candidate["value"] <= state["top"]["upper_limit"]
        )
        next_state = F.struct(
            (state["rounds"] + 1).alias("rounds"), candidate.alias("top")
        )
        return F.when(is_next_cutoff, next_state).otherwise(state)

    def clip_page(state: Column) -> Column:
        return F.coalesce(F.aggregate("tops", state, update_cutoff), state).alias(
            "state"
        )

    max_cutoff, page = F.col("tops")[0], 0
    initial_state = F.struct(F.lit(0).alias("rounds"), max_cutoff.alias("top"))
    first_page = pages.filter(F.col("page") == page)
    clipped = first_page.select(
        "product_id", max_cutoff["kept"].alias("sales"), clip_page(initial_state)
    )
    while not clipped.filter(_exceeds_upper_limit(F.col("state.top"))).isEmpty():
        page += 1
        with_next_page = clipped.join(
            pages.filter(F.col("page") == page), "product_id", "left"
        )
        clipped = materialize(
            with_next_page.select("product_id", "sales", clip_page(F.col("state")))
        )

    return clipped.select(
        "product_id",
        "state.rounds",
        "state.top.kept",
        (F.col("sales") - F.col("state.top.kept")).alias("dropped"),
        "state.top.mean",
        "state.top.upper_limit",
    )


def _exceeds_upper_limit(cutoff: Column) -> Column:
    return cutoff["value"] > cutoff["upper_limit"]


def _compute_paged_limits(frequencies: DataFrame, policy: Policy) -> DataFrame:
    """Collect each quantity's cumulative sales count, mean and limit per product and ``page``."""
    shifted_value = F.col("value").cast("double") - F.col("minimum")
    frequency = F.col("times")
    running_stats = scan(
        frequencies,
        ["product_id"],
        ["value"],
        {
            "minimum": running_min("value"),
            "number": position(),
            "quantities": total(F.lit(1)),
        },
        {
            "kept": running_sum(frequency),
            "linear": running_sum(shifted_value * frequency),
            "squares": running_sum(shifted_value * shifted_value * frequency),
        },
    )
    mean = F.col("minimum") + F.col("linear") / F.col("kept")
    stddev = sample_stddev(F.col("kept"), F.col("linear"), F.col("squares"))
    upper_limit = mean + policy.outlier_deviations * stddev
    cutoff = F.struct(
        "value", "kept", mean.alias("mean"), upper_limit.alias("upper_limit")
    )
    page = F.floor((F.col("quantities") - F.col("number")) / QUANTITIES_PER_PAGE)
    cutoffs_desc = F.sort_array(F.collect_list(cutoff), asc=False)
    return running_stats.groupBy("product_id", page.alias("page")).agg(
        cutoffs_desc.alias("tops")
    )


def cohort_median_ratio(events: DataFrame, formats: DataFrame) -> DataFrame:
    """Return one row comparing median units sold for XML suppliers' products and all others."""
    sales = with_traits(events.filter(is_type(SALE)), formats)
    frequencies = materialize(compute_frequencies(sales, ["sftp_xml"], "units_sold"))
    cohort_medians = compute_quantiles(frequencies, ["sftp_xml"], {"median": 0.5})
    in_cohort = F.col("sftp_xml")
    return (
        cohort_medians.unionByName(frequencies, allowMissingColumns=True)
        .agg(
            null_as_zero(F.sum(F.when(in_cohort, F.col("times")))).alias("xml_sales"),
            null_as_zero(F.sum(F.when(~in_cohort, F.col("times")))).alias(
                "other_sales"
            ),
            F.max(F.when(in_cohort, F.col("median"))).alias("xml_median"),
            F.max(F.when(~in_cohort, F.col("median"))).alias("other_median"),
        )
        .withColumn("ratio", F.try_divide("xml_median", "other_median"))
    )

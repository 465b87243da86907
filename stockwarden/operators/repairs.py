"""Column-level data quality repairs.

Each repair preserves all input rows, retains the earliest value in an ``_original``-suffixed column
and flags the rows it changed, so repairs can be chained and audited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.events import canonical_product, is_type
from stockwarden.functions.logic import decimal_literal, null_as_false, all_not_null
from stockwarden.operators import flags
from stockwarden.operators.products import with_category
from stockwarden.operators.skew import join_lookup
from stockwarden.operators.traits import FORMAT_COHORTS, with_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import RETURN, SALE

UNKNOWN_REASON = "unknown"


def _apply_repair(
    df: DataFrame, col_name: str, flag_col: str, condition: Column, value: Column
) -> DataFrame:
    original_col = f"{col_name}_original"
    backup_cols = {} if original_col in df.columns else {original_col: F.col(col_name)}
    flagged_df = df.withColumns({**backup_cols, flag_col: null_as_false(condition)})
    return flagged_df.withColumn(
        col_name, F.when(F.col(flag_col), value).otherwise(F.col(col_name))
    )


def canonicalize_sku(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replace retired product IDs with current IDs and set ``sku_migrated``."""
    is_retired = flags.flag_sku_migration(policy)
    return _apply_repair(
        events, "product_id", "sku_migrated", is_retired, canonical_product(policy)
    )


def cases_to_units(
    events: DataFrame,
    product_traits: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Convert delivery quantities from cases to units and set ``cases_converted``."""
    units = F.col("units_transferred").cast("bigint") * policy.case_size
    enriched_df = with_traits(events, product_traits, hot=hot)
    is_in_cases = flags.flag_uom_mismatch(policy)
    repaired_df = _apply_repair(
        enriched_df, "units_transferred", "cases_converted", is_in_cases, units
    )
    return repaired_df.drop(*FORMAT_COHORTS)


def floor_stock(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clamp negative stock to zero and set ``stock_adjustment_error``. Nulls are preserved."""
    is_negative = flags.flag_negative_stock(policy)
    return _apply_repair(
        events, "stock_on_hand", "stock_adjustment_error", is_negative, F.lit(0)
    )


def repair_values(
    events: DataFrame,
    product_traits: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Apply the row-level SKU, unit-of-measure and negative stock repairs.

    Product IDs are canonicalized first because they determine the supplier. ``hot`` accepts
    precomputed hot key hashes, which must be based on the canonical product IDs.
    """
    converted_df = cases_to_units(
        canonicalize_sku(events, policy), product_traits, policy, hot
    )
    return floor_stock(converted_df, policy)


def remove_gst(
    events: DataFrame, product_traits: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Remove GST from tax-inflated sales quantities and set ``gst_removed``."""
    enriched_df = flags.with_tax_medians(with_traits(events, product_traits))
    net_units = F.round(F.col("units_sold") / decimal_literal(policy.tax_factor)).cast(
        "bigint"
    )
    repaired_df = _apply_repair(
        enriched_df,
        "units_sold",
        "gst_removed",
        flags.flag_gst_drift(policy),
        net_units,
    )
    return repaired_df.drop(*FORMAT_COHORTS, "median_units_sold")


def cap_outliers(
    events: DataFrame, policy: Policy = DEFAULT_POLICY, trusted: Column | None = None
) -> DataFrame:
    """Cap outlier sales quantities and set ``fat_finger_anomaly``.

    The upper bound is the mean plus ``policy.outlier_deviations`` standard deviations of all sales.
    Outliers inflate this bound, so pass a ``trusted`` predicate to compute it from a subset.
    """
    units = F.col("units_sold")
    baseline_df = events.filter(
        is_type(SALE) if trusted is None else is_type(SALE) & trusted
    )
    upper_bound = baseline_df.agg(
        F.avg(units) + policy.outlier_deviations * F.stddev_samp(units)
    ).scalar()
    is_outlier = is_type(SALE) & (units > F.col("_limit"))
    with_limit_df = events.withColumn("_limit", upper_bound)
    capped_df = _apply_repair(
        with_limit_df, "units_sold", "fat_finger_anomaly", is_outlier, F.floor("_limit")
    )
    return capped_df.drop("_limit")


def impute_return_reasons(
    events: DataFrame,
    products: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Impute missing return reasons and set ``imputed``.

    If ``products`` is provided, add ``category`` and use the most frequent reason per store and
    category. Fall back to ``unknown`` if it is omitted or the group has no known reason.
    """
    is_missing = flags.flag_null_rto_reason(policy)
    reason = F.lit(UNKNOWN_REASON)
    if products is not None:
        group_keys = ["node_id", "category"]
        events = with_category(events, products)
        mode_df = (
            events.filter(is_type(RETURN) & all_not_null(*group_keys, "rto_reason"))
            .groupBy(*group_keys, "rto_reason")
            .agg((-F.count("*")).alias("rarity"))
            .groupBy(*group_keys)
            .agg(
                F.min(F.struct("rarity", "rto_reason"))["rto_reason"].alias(
                    "_commonest"
                )
            )
        )
        events = join_lookup(events, materialize(mode_df), group_keys, only=is_missing)
        reason = F.coalesce("_commonest", reason)
    return _apply_repair(events, "rto_reason", "imputed", is_missing, reason).drop(
        "_commonest"
    )


def round_precision(df: DataFrame, col_name: str, scale: int = 2) -> DataFrame:
    """Round a double column to remove floating-point noise and set ``precision_rounded``."""
    rounded = F.round(col_name, scale)
    return _apply_repair(
        df, col_name, "precision_rounded", rounded != F.col(col_name), rounded
    )

"""Billed price normalization and detection of prices that incorrectly include tax."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.logic import (
    decimal_literal,
    null_as_false,
    null_as_zero,
    all_not_null,
)
from stockwarden.functions.parsing import (
    normalize_decimal_commas,
    exceeds_decimals,
    is_number,
    parse_decimal,
)
from stockwarden.operators.skew import join_lookup
from stockwarden.policy import DEFAULT_POLICY, Policy

_PRICE_PLACES = 2


def normalize_prices(lines: DataFrame) -> DataFrame:
    """Deduplicate revenue lines, round prices to two decimal places and flag format issues."""
    raw_price = F.col("unit_price_raw")
    price_text = normalize_decimal_commas(raw_price)
    has_excess_precision = null_as_false(
        F.isnotnull("unit_price") & exceeds_decimals(price_text, _PRICE_PLACES)
    )
    return (
        lines.select(
            "line_id", "product_id", F.col("unit_price").alias("unit_price_raw")
        )
        .distinct()
        .withColumn("unit_price", parse_decimal(price_text, 18, _PRICE_PLACES))
        .withColumns(
            {
                "had_comma": null_as_false(raw_price.contains(",")),
                "excess_precision": has_excess_precision,
            }
        )
    )


def _get_base_prices(products: DataFrame) -> DataFrame:
    is_valid = (F.col("base_price") > 0) & (F.col("base_price") < math.inf)
    return products.filter(is_valid).select("product_id", "base_price")


def _without_tax(price: Column, policy: Policy) -> Column:
    return F.round(price / decimal_literal(policy.tax_factor), _PRICE_PLACES).cast(
        "decimal(18,2)"
    )


def remove_price_tax(
    lines: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return deduplicated revenue lines with a normalized price, ``net_price`` and ``tax_removed``.

    A price is treated as tax-inclusive if it exceeds the base price times the policy's
    ``tax_suspicion_factor`` and the net price does not. If the net price also exceeds that
    threshold, the error has another cause and the price is left unchanged.
    """
    billed_price = F.col("unit_price")
    net_price = _without_tax(billed_price, policy)
    threshold = F.col("base_price").try_cast("decimal(30,12)") * decimal_literal(
        policy.tax_suspicion_factor
    )
    includes_tax = null_as_false((billed_price > threshold) & (net_price <= threshold))
    return join_lookup(
        normalize_prices(lines), _get_base_prices(products), ["product_id"]
    ).select(
        "line_id",
        "product_id",
        billed_price,
        F.when(includes_tax, net_price).otherwise(billed_price).alias("net_price"),
        includes_tax.alias("tax_removed"),
    )


def revenue_without_tax(
    lines: DataFrame,
    products: DataFrame,
    formats: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate revenue lines and split revenue into net and tax amounts using exact decimals.

    Only XML suppliers' systems add tax, so a price is treated as tax-inclusive if it comes from an
    XML supplier and exceeds the base price times the policy's ``tax_suspicion_factor``. Each line
    is evaluated independently, including credits. Unlike ``remove_price_tax``, this checks the
    supplier and does not check whether the net price is plausible.
    """
    xml_products = _get_base_prices(products).join(
        formats.filter("sftp_xml"), "product_id", "semi"
    )
    line_columns = ("line_id", "sale_date", "node_id", "product_id", "units")
    parsed_price = parse_decimal(
        normalize_decimal_commas(F.col("unit_price")), 18, _PRICE_PLACES
    )
    parsed_lines = (
        lines.select(*line_columns, "unit_price")
        .distinct()
        .select(*line_columns, parsed_price.alias("billed_price"))
    )

    units = F.col("units")
    billed_price = F.col("billed_price")
    net_price = F.col("net_price")
    threshold = F.col("base_price").try_cast("decimal(24,6)") * decimal_literal(
        policy.tax_suspicion_factor
    )
    includes_tax = null_as_false(billed_price > threshold)
    return (
        join_lookup(parsed_lines, xml_products, ["product_id"])
        .withColumn("tax_removed", includes_tax)
        .withColumn(
            "net_price",
            F.when(includes_tax, _without_tax(billed_price, policy)).otherwise(
                billed_price
            ),
        )
        .withColumn("net_revenue", (units * net_price).cast("decimal(38,2)"))
        .withColumn(
            "tax_amount", (units * (billed_price - net_price)).cast("decimal(38,2)")
        )
        .drop("base_price")
    )


def _split_decimal_and_residual(
    decimal_value: Column, double_value: Column
) -> tuple[Column, Column]:
    """Split an amount into a decimal that can be summed exactly and a residual double.

    The residual is 0 for typical prices. It holds digits beyond the decimal's scale, or the entire
    amount if the decimal overflows.
    """
    decimal_part = decimal_value.try_cast("decimal(25,10)")
    residual = F.when(
        decimal_part != 0, (decimal_value - decimal_part).cast("double")
    ).otherwise(double_value)
    return null_as_zero(decimal_part), residual


def unit_price_step(
    lines: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the date from which each product's revenue per unit stays well above its base price.

    Products that were always high, or are back to normal on their last day, are omitted. Prices of
    any magnitude are included, and a day at exactly the policy's factor counts as normal.
    """
    price_text = normalize_decimal_commas(F.col("unit_price"))
    factor = policy.tax_suspicion_factor
    units = F.col("units")
    base_price = F.col("base_price")
    price_parts = _split_decimal_and_residual(F.col("decimal"), F.col("double"))
    threshold_parts = _split_decimal_and_residual(
        base_price.try_cast("decimal(34,19)") * decimal_literal(factor),
        base_price * factor,
    )
    revenue = F.sum(units * F.col("double"))
    decimal_excess, residual_excess = (
        F.try_sum(units * (price - threshold))
        for price, threshold in zip(price_parts, threshold_parts)
    )
    excess = F.coalesce(
        decimal_excess + residual_excess, revenue - F.sum(units) * base_price * factor
    )
    valid_lines = (
        lines.filter(
            all_not_null("product_id", "sale_date")
            & (units > 0)
            & is_number(price_text)
        )
        .select("line_id", "product_id", "sale_date", "units", "unit_price")
        .distinct()
        .withColumns(
            {
                "decimal": parse_decimal(price_text, 37, 22),
                "double": price_text.try_cast("double"),
            }
        )
    )
    daily_sales = (
        join_lookup(valid_lines, _get_base_prices(products), ["product_id"])
        .filter(base_price.isNotNull())
        .groupBy("product_id", base_price, "sale_date")
        .agg(
            revenue.alias("revenue"),
            F.sum(units).alias("units"),
            (excess <= 0).alias("normal"),
        )
    )

    def compute_price_ratio(day_filter: Column) -> Column:
        return (
            F.sum(F.when(day_filter, F.col("revenue")))
            / F.sum(F.when(day_filter, units))
            / base_price
        )

    sale_date = F.col("sale_date")
    is_after_step = F.col("stepped")
    # Window partitions stay small: each product is already aggregated to one row per day.
    last_normal_day = F.max(F.when(F.col("normal"), sale_date)).over(
        Window.partitionBy("product_id")
    )
    return (
        daily_sales.withColumn("stepped", sale_date > last_normal_day)
        .groupBy("product_id", base_price)
        .agg(
            F.min(F.when(is_after_step, sale_date)).alias("step_date"),
            F.count_if(is_after_step).alias("high_days"),
            compute_price_ratio(~is_after_step).alias("ratio_before"),
            compute_price_ratio(is_after_step).alias("ratio_after"),
        )
        .filter(F.isnotnull("step_date"))
        .drop("base_price")
    )

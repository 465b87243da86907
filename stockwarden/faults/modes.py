"""Injection rules for the 25 fault modes: eligible rows, sample sizes and applied changes.

Modes are applied in numeric order, each to the output of the earlier ones.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.faults.drill import (
    FaultInjector,
    update_fault,
    drop_fault,
    duplicate_fault,
)
from stockwarden.faults.sampling import FixedSizeSample, FullSample, FractionSample
from stockwarden.faults.swaps import swap_timestamps
from stockwarden.functions.clock import LAST_SECOND, UTC_OFFSET, event_date, midnight
from stockwarden.functions.draws import hash_to_integer, seeded_hash
from stockwarden.functions.events import is_type
from stockwarden.functions.logic import decode, decimal_literal, null_as_false
from stockwarden.operators.coverage import observed_dates
from stockwarden.operators.profiles import busiest_nodes
from stockwarden.operators.traits import scanner_conditions, with_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.vocabulary import DELIVERY, LATERAL, RETURN, SALE, SNAPSHOT

# Dates of the simulated incidents.
BLACKOUT = (date(2025, 12, 11), date(2025, 12, 14))
RENAMED_ON = date(2026, 3, 10)
THROTTLED_DAYS = (date(2025, 12, 31), date(2026, 3, 14), date(2026, 4, 14))

# Synthetic city values that simulate garbled input from a cracked touchscreen.
JUNK_CITIES = ("Dock 7 📦", "###", "Gate\t42", "?? Ring Road //")


def temporal_faults(
    injector: FaultInjector, policy: Policy = DEFAULT_POLICY
) -> FaultInjector:
    """Inject modes 1 to 6: clock errors and a constant lag. Requires device traits."""
    timestamp = F.col("event_timestamp")
    dead_rtc = F.col("dead_rtc")
    old_firmware = F.col("old_firmware")
    injector = injector.apply(
        update_fault(1, dead_rtc, FullSample(), event_timestamp=timestamp - UTC_OFFSET),
        update_fault(
            2,
            old_firmware & ~dead_rtc,
            FractionSample(0.02),
            event_timestamp=timestamp + 2 * UTC_OFFSET,
        ),
    )

    dates = observed_dates(injector.live).orderBy(
        seeded_hash((injector.seed, 3), "event_date")
    )
    outage_sample = FullSample(event_date().isin([day for (day,) in dates.take(3)]))
    end_of_day = midnight(timestamp) + LAST_SECOND
    injector = injector.apply(
        update_fault(3, F.col("slow"), outage_sample, event_timestamp=end_of_day)
    )

    days_ahead = F.make_dt_interval(days=injector.roll(4, 2, 45))
    injector = injector.apply(
        update_fault(
            4,
            old_firmware,
            FractionSample(0.02),
            event_timestamp=timestamp + days_ahead,
        )
    )
    return injector.apply(
        update_fault(
            5, old_firmware, FractionSample(0.05), event_timestamp=midnight(timestamp)
        ),
        update_fault(
            6,
            F.col("degraded"),
            FractionSample(0.02),
            processing_lag_hours=policy.smeared_lag_hours,
        ),
    )


def structural_faults(
    injector: FaultInjector, policy: Policy = DEFAULT_POLICY
) -> FaultInjector:
    """Inject modes 7, 8, 10 and 11: malformed fields. Requires device and product traits."""
    is_manual_email = F.col("email_manual")
    has_units_sold = F.col("units_sold") > 0
    at_returns_desk = is_type(RETURN) & (F.col("units_rto") > 0) & F.col("returns_zone")
    case_count = F.greatest(
        F.floor(F.col("units_transferred") / policy.case_size), F.lit(1)
    )
    return injector.apply(
        update_fault(
            7, is_manual_email & has_units_sold, FixedSizeSample(50), unit_suffix=True
        ),
        update_fault(
            8,
            F.col("sftp_xml") & has_units_sold,
            FractionSample(0.03),
            decimal_comma=True,
        ),
        update_fault(10, at_returns_desk, FixedSizeSample(20), rto_reason=None),
        update_fault(
            11,
            is_manual_email & is_type(DELIVERY),
            FixedSizeSample(5),
            units_transferred=case_count.cast("int"),
        ),
    )


def corrupt_cities(
    nodes: DataFrame, scanners: DataFrame, seed: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Inject mode 9: corrupt the city of three nodes that have a failure-prone scanner.

    Returns all nodes, with ``prone`` marking eligible nodes and ``corrupted`` the affected ones.
    """
    eligible_nodes = scanners.filter(scanner_conditions(policy)["high_failure"]).select(
        F.col("assigned_node_id").alias("node_id"), F.lit(True).alias("prone")
    )
    flagged_nodes = with_traits(nodes, eligible_nodes.distinct())
    is_sampled = FixedSizeSample(3).chosen(
        flagged_nodes.filter("prone"), F.col("node_id"), (seed, 9)
    )
    is_corrupted = F.col("prone") & is_sampled
    city_index = hash_to_integer(
        seeded_hash((seed, 9, "city"), "node_id"), 1, len(JUNK_CITIES)
    )
    junk_city = F.element_at(F.lit(list(JUNK_CITIES)), city_index)
    return flagged_nodes.withColumns(
        {
            "corrupted": is_corrupted,
            "city": F.when(is_corrupted, junk_city).otherwise(F.col("city")),
        }
    )


def log_city_faults(injector: FaultInjector, cities: DataFrame) -> FaultInjector:
    """Record the result of ``corrupt_cities`` in the injection log."""
    return injector.tally(9, cities.filter("prone"), F.col("corrupted"))


def operational_faults(
    injector: FaultInjector, policy: Policy = DEFAULT_POLICY
) -> FaultInjector:
    """Inject modes 12 to 17: invalid, duplicate or missing events. Requires device traits."""
    oversold_units = F.col("stock_on_hand").cast("bigint") + injector.roll(12, 50, 500)
    is_positive_sale = is_type(SALE) & (F.col("units_sold") > 0)
    at_checkout = is_type(SALE) & F.col("outbound_zone")
    retried_at = F.col("event_timestamp") + injector.roll(14, 1, 999) * timedelta(
        milliseconds=1
    )
    injector = injector.apply(
        update_fault(
            12,
            is_positive_sale,
            FixedSizeSample(20),
            units_sold=oversold_units,
            unit_suffix=False,
        ),
        duplicate_fault(13, at_checkout, FixedSizeSample(100)),
        duplicate_fault(
            14, at_checkout, FixedSizeSample(50), event_timestamp=retried_at
        ),
    )

    is_offline = F.col("node_id").isin(
        _get_busiest_node_ids(injector, 1, offset=5)
    ) & event_date().between(*BLACKOUT)
    is_positive_return = is_type(RETURN) & (F.col("units_rto") > 0)
    is_store_transfer = is_type(LATERAL) & F.col("source_node").startswith("DS_")
    return injector.apply(drop_fault(15, is_offline, FullSample())).apply(
        update_fault(
            16,
            is_positive_return,
            FixedSizeSample(15),
            units_rto=policy.void_return_units,
            stock_on_hand=2,
        ),
        update_fault(
            17, is_store_transfer, FixedSizeSample(5), source_node=policy.missing_source
        ),
    )


def market_faults(
    injector: FaultInjector, nodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> FaultInjector:
    """Inject modes 18 to 23: semantic drift in values. Requires device and product traits."""
    is_sale = is_type(SALE)
    units = F.col("units_sold")
    # The supplier's system treats a quantity with a unit suffix as text and does not apply tax.
    taxed_units = F.when(F.col("unit_suffix"), units).otherwise(
        units * decimal_literal(policy.tax_factor)
    )
    retired_ids = {
        current: retired for retired, current in policy.product_aliases.items()
    }
    is_pre_migration = F.col("product_id").isin(list(retired_ids)) & (
        event_date() < RENAMED_ON
    )
    fat_finger_changes = {"units_sold": policy.fat_finger_units, "unit_suffix": False}
    noisy_lag = F.round(
        F.col("processing_lag_hours") + injector.roll(21, -49_999, 49_999) / 1e6, 6
    )
    noise_changes = {"processing_lag_hours": noisy_lag, "decimal_comma": False}
    is_throttled = F.col("node_id").isin(
        _get_busiest_node_ids(injector, 5)
    ) & event_date().isin(*THROTTLED_DAYS)

    tiers = nodes.select(
        "node_id", null_as_false(F.col("tier") == "metropolitan").alias("metropolitan")
    )
    is_metro_snapshot = is_type(SNAPSHOT) & F.col("metropolitan")
    return replace(
        injector, rows=with_traits(injector.rows, tiers, only=is_type(SNAPSHOT))
    ).apply(
        update_fault(
            18,
            is_sale & F.col("sftp_xml"),
            FractionSample(0.15),
            units_sold=taxed_units.cast("bigint"),
        ),
        update_fault(
            19,
            is_pre_migration,
            FullSample(),
            product_id=decode("product_id", retired_ids),
        ),
        update_fault(
            20,
            is_sale & F.col("high_failure"),
            FixedSizeSample(2),
            **fat_finger_changes,
        ),
        update_fault(
            21, is_sale & F.col("sftp_csv"), FractionSample(0.08), **noise_changes
        ),
        update_fault(
            22,
            is_metro_snapshot,
            FixedSizeSample(10),
            stock_on_hand=injector.roll(22, -200, -5),
        ),
        drop_fault(23, is_sale & is_throttled, FractionSample(0.5)),
    )


def late_faults(
    injector: FaultInjector, policy: Policy = DEFAULT_POLICY
) -> FaultInjector:
    """Inject modes 24 and 25: late-arriving and out-of-order events."""
    lag_range_hundredths = (
        round(policy.late_lag_hours * 100),
        round(policy.longest_buffer_hours * 100),
    )
    late_changes = {
        "processing_lag_hours": injector.roll(24, *lag_range_hundredths) / 100,
        "decimal_comma": False,
    }
    injector = injector.apply(
        update_fault(
            24, is_type(SALE) & F.col("degraded"), FractionSample(0.03), **late_changes
        )
    )
    return swap_timestamps(
        injector, 25, pairs=10, reach=timedelta(hours=24), policy=policy
    )


def all_faults(
    injector: FaultInjector,
    nodes: DataFrame,
    cities: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> FaultInjector:
    """Inject all modes in order. ``cities`` is the ``corrupt_cities`` output, used for logging."""
    # Without materializing, Spark would fuse all 25 faults into one method too large for the JVM
    # to compile, and every sampling pass would recompute the preceding faults.
    injector = temporal_faults(injector, policy).saved()
    injector = log_city_faults(structural_faults(injector, policy), cities)
    injector = market_faults(
        operational_faults(injector, policy), nodes, policy
    ).saved()
    return late_faults(injector, policy)


def _get_busiest_node_ids(
    injector: FaultInjector, limit: int, offset: int = 0
) -> list[str]:
    return [
        row.node_id for row in busiest_nodes(injector.live, limit, offset).collect()
    ]

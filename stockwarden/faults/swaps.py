"""Fault injection that swaps delivery and sale timestamps for the same node and product."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockwarden.faults.drill import FaultInjector, update_fault, row_key
from stockwarden.faults.sampling import FullSample
from stockwarden.functions.draws import seeded_hash
from stockwarden.functions.events import canonical_product, is_type
from stockwarden.functions.logic import decode
from stockwarden.operators.ordered import running_max, running_min, scan
from stockwarden.policy import Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import DELIVERY, SALE


def swap_timestamps(
    injector: FaultInjector, mode: int, pairs: int, reach: timedelta, policy: Policy
) -> FaultInjector:
    """Swap the timestamps of up to ``pairs`` delivery/sale pairs at most ``reach`` apart.

    Each row is in at most one pair, and ``swapped_with`` holds its partner's event id. Each
    delivery is matched to an adjacent sale, and each sale keeps one delivery. If a small log
    yields too few pairs, matching repeats on the unpaired rows until no more can be formed.
    """
    partner_by_key: dict[str, Row] = {}
    eligible_df = materialize(_find_swap_candidates(injector.live, reach, policy))
    while (remaining := pairs - len(partner_by_key) // 2) > 0:
        unpaired_df = injector.live.filter(~row_key().isin(list(partner_by_key)))
        candidates_df = (
            _find_swap_candidates(unpaired_df, reach, policy)
            if partner_by_key
            else eligible_df
        )
        sort_key = F.struct(
            seeded_hash((injector.seed, mode), "delivery.key").alias("drawn"),
            "delivery",
        )
        matched_df = candidates_df.groupBy("sale").agg(F.min(sort_key).alias("ticket"))
        new_pairs = matched_df.orderBy("ticket").take(remaining)
        if not new_pairs:
            break
        for sale, (_, delivery) in new_pairs:
            partner_by_key |= {sale.key: delivery, delivery.key: sale}

    partner_times = {
        key: partner.time.isoformat() for key, partner in partner_by_key.items()
    }
    partner_ids = {key: partner.event_id for key, partner in partner_by_key.items()}
    swap_fault = update_fault(
        mode,
        row_key().isin(list(partner_by_key)),
        FullSample(),
        event_timestamp=decode(row_key(), partner_times).cast("timestamp_ntz"),
        swapped_with=decode(row_key(), partner_ids),
    )
    injector = replace(
        injector,
        rows=injector.rows.withColumn("swapped_with", F.lit(None).cast("string")),
    )
    return injector.apply(swap_fault).tally(
        mode, eligible_df, F.col("delivery.key").isin(list(partner_by_key))
    )


def _find_swap_candidates(df: DataFrame, reach: timedelta, policy: Policy) -> DataFrame:
    """Pair each ``delivery`` with the next ``sale``, or else the previous one, within ``reach``."""
    event_time = F.col("event.time")
    event = F.struct(
        F.col("event_timestamp").alias("time"), row_key().alias("key"), "event_id"
    )
    candidates_df = df.filter(
        is_type(DELIVERY, SALE) & F.isnotnull("product_id")
    ).select(
        "node_id",
        canonical_product(policy).alias("product"),
        "event_type",
        event.alias("event"),
    )
    sale = F.when(is_type(SALE), F.col("event"))
    adjacent_sales = {
        "before": running_max(sale),
        "after": running_min(sale, backwards=True),
    }
    neighbours_df = scan(
        candidates_df, ["node_id", "product"], ["event"], adjacent_sales
    )

    def sale_in_range(side: str) -> Column:
        return F.when(
            F.col(f"{side}.time").between(event_time - reach, event_time + reach),
            F.col(side),
        )

    matched_sale = F.coalesce(sale_in_range("after"), sale_in_range("before"))
    return (
        neighbours_df.filter(is_type(DELIVERY))
        .select(F.col("event").alias("delivery"), matched_sale.alias("sale"))
        .filter(F.isnotnull("sale"))
    )

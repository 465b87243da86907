"""The detectors with the least obvious algorithms, against loops over all rows or pairs."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest

from stockwarden.operators import outliers, stock_checks, transfers
from stockwarden.vocabulary import DELIVERY, LATERAL, SALE, SNAPSHOT
from tests.support import assert_same_rows, parse_datetime, events


def reference_sigma_clipping(quantities):
    kept, rounds = quantities, 0
    while True:
        mean = statistics.fmean(kept)
        limit = mean + 3 * statistics.stdev(kept) if len(kept) > 1 else None
        if limit is None or max(kept) <= limit:
            return rounds, len(kept), len(quantities) - len(kept), mean, limit
        kept, rounds = [units for units in kept if units <= limit], rounds + 1


@pytest.mark.parametrize("page_size", [7, outliers.QUANTITIES_PER_PAGE])
def test_sigma_clipping_goes_on_for_as_long_as_it_takes(spark, monkeypatch, page_size):
    monkeypatch.setattr(outliers, "QUANTITIES_PER_PAGE", page_size)
    sales = {
        "staircase": [1, 2, 3] * 10 + [4**power for power in range(2, 30)],
        "one low value": [-500] + [10] * 20 + [90],
        "large and close": [10**12 + offset for offset in [0, 1] * 20 + [9]],
        "constant": [5] * 4,
        "single": [7],
    }
    rows = [
        {"product_id": name, "units_sold": n}
        for name, sold in sales.items()
        for n in sold
    ]
    limits = outliers.iterative_outlier_limits(
        events(spark, *rows, {"units_sold": None})
    ).collect()
    assert max(row.rounds for row in limits) > 20
    assert_same_rows(
        limits,
        [(name, *reference_sigma_clipping(sold)) for name, sold in sales.items()],
    )


@pytest.mark.parametrize("within_days", [1, 2])
def test_pairing_agrees_with_a_search_of_all_pairs(spark, within_days):
    rng = random.Random(within_days)
    # Times on a six-hour grid around the epoch land exactly on band edges and block boundaries.
    start = parse_datetime("1969-12-12")
    rows = [
        {
            "event_id": f"E{number:03}",
            "event_type": rng.choice((DELIVERY, DELIVERY, SALE)),
            "event_timestamp": start + timedelta(hours=6 * rng.randrange(160)),
            "arrived_at": start + timedelta(days=rng.randrange(5)),
        }
        for number in range(150)
    ]
    expected = []
    for delivery in (row for row in rows if row["event_type"] == DELIVERY):
        candidates = [
            (sale["arrived_at"], sale["event_timestamp"], sale["event_id"])
            for sale in rows
            if sale["event_type"] == SALE
            and abs(sale["event_timestamp"] - delivery["event_timestamp"])
            <= timedelta(within_days)
        ]
        if candidates:
            expected.append((delivery["event_id"], min(candidates)[-1]))
    pairs = transfers.pair_transfers_with_sales(events(spark, *rows), within_days)
    assert_same_rows(
        pairs.select("transfer_event_id", "sale_event_id").collect(), expected
    )


def test_a_delivery_is_phantom_only_if_the_whole_store_is_short_by_as_much(spark):
    def event(clock, event_type, **values):
        return {
            "event_timestamp": parse_datetime(f"2026-01-05 {clock}"),
            "event_type": event_type,
            **values,
        }

    day = events(
        spark,
        event("04:00", DELIVERY, units_transferred=5),
        event("06:00", SNAPSHOT, stock_on_hand=100),
        event("07:00", DELIVERY, units_transferred=40),
        event("08:00", SALE, units_sold=10),
        event(
            "09:00",
            LATERAL,
            node_id="DS_B",
            destination_node="DS_A",
            units_transferred=20,
        ),
        event("13:00", DELIVERY, units_transferred=41),
        event("13:00", SNAPSHOT, stock_on_hand=151),
        event("13:00", SNAPSHOT, stock_on_hand=3),
    )
    (found,) = stock_checks.phantom_replenishment(day).collect()
    assert (found.event_id, found.net_flow, found.shortfall) == ("E2", 91, 40)

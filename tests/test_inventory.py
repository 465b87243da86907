"""Tests for book stock, allocation against a sequential reference, and holdout forecasts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from stockwarden.operators import forecast, ledger, replenishment
from stockwarden.plans import inventory
from stockwarden.sources.schemas import TABLES
from tests.support import assert_matches_sql, assert_same_rows, events, create_df

NODE_TYPES = {"DS": "darkstore", "RH": "regional_hub", "MH": "mother_hub"}


def run_allocation(spark, parents, stock, needs):
    nodes = [
        {"node_id": node, "node_type": NODE_TYPES[node[:2]], "parent_node_id": parent}
        for node, parent in parents.items()
    ]

    def create_quantity_df(column, quantities):
        schema = {"node_id": "string", "product_id": "string", column: "bigint"}
        return create_df(
            spark,
            schema,
            [dict(zip(schema, (*key, qty))) for key, qty in quantities.items()],
        )

    return replenishment.allocate_replenishment(
        create_quantity_df("need", needs),
        create_quantity_df("stock", stock),
        create_df(spark, TABLES["dim_node"], nodes),
    )


def test_mother_hub_skips_request_it_cannot_fill_completely(spark):
    parents = {"MH": None, "RH": "MH", **{f"DS{i}": "RH" for i in range(4)}}
    needs = {(f"DS{i}", "P"): need for i, need in enumerate((6, 6, 7, 4))}
    result = run_allocation(spark, parents, {("RH", "P"): 10, ("MH", "P"): 5}, needs)
    allocations = [
        (row.source_node, row.allocated) for row in result.orderBy("node_id").collect()
    ]
    assert allocations == [("RH", 6), ("RH", 4), (None, 0), ("MH", 4)]


def test_allocation_matches_sequential_reference(either_spark):
    rng = random.Random(11)
    hubs = {"MH0": None, "MH1": None, "RH0": "MH0", "RH1": "MH0", "RH2": "MH1"}
    parents = ["RH0", "RH0", "RH1", "RH2", "MH0", None]
    stores = {f"DS{i:03}": rng.choice(parents) for i in range(200)}
    stock = {
        (hub, product): rng.choice([-5, 300, 1500, 4000])
        for hub in hubs
        for product in "PQ"
    }
    needs = {
        (store, product): rng.randint(1, 150) for store in stores for product in "PQR"
    }

    remaining, expected = dict(stock), []
    for (store, product), need in sorted(needs.items()):
        regional_hub = stores[store]
        mother_hub = hubs.get(regional_hub)
        source, allocated = None, 0
        if mother_hub and remaining.get((regional_hub, product), 0) > 0:
            source = regional_hub
            allocated = min(need, remaining[regional_hub, product])
        elif mother_hub and remaining.get((mother_hub, product), 0) >= need:
            source, allocated = mother_hub, need
        if source:
            remaining[source, product] -= allocated
        expected.append((store, product, need, source, allocated))

    assert_same_rows(
        run_allocation(either_spark, hubs | stores, stock, needs).collect(), expected
    )


@pytest.mark.parametrize("stock", [1000, 40_000])
def test_allocates_alternating_requests_in_logarithmic_passes(
    spark, monkeypatch, stock
):
    quantities = [need for large_need in range(1000, 0, -1) for need in (1, large_need)]
    needs = {(f"DS{i:04}", "P"): need for i, need in enumerate(quantities)}
    remaining, expected = stock, []
    for key, need in needs.items():
        allocated = need if need <= remaining else 0
        remaining -= allocated
        expected.append((*key, need, "MH" if allocated else None, allocated))

    scan_calls, original_scan = [], replenishment.scan
    monkeypatch.setattr(
        replenishment,
        "scan",
        lambda *args: scan_calls.append(args) or original_scan(*args),
    )
    parents = {"MH": None, "RH": "MH", **{store: "RH" for store, _ in needs}}
    assert_same_rows(
        run_allocation(spark, parents, {("MH", "P"): stock}, needs).collect(), expected
    )
    assert (
        sum("mother_hub_id" in keys for _, keys, *_ in scan_calls) <= stock.bit_length()
    )


def test_transfers_conserve_stock_and_orphan_transfers_are_ignored(spark):
    transfer = {"units_transferred": 30, "destination_node": "DS_A"}
    transfers_df = events(
        spark,
        {**transfer, "event_type": "inbound_transfer", "source_node": "RH_A"},
        {**transfer, "event_type": "lateral_transfer", "source_node": "DS_B"},
        {**transfer, "event_type": "lateral_transfer", "source_node": "MISSING_SOURCE"},
    )
    totals_df = (
        ledger.build_stock_legs(transfers_df)
        .groupBy("node_id")
        .agg(F.sum("stock_change"))
    )
    assert dict(totals_df.collect()) == {"DS_A": 60, "RH_A": -30, "DS_B": -30}


def test_forecast_outperforms_training_mean_on_holdout_month(spark, medium_dir):
    result = inventory.baseline_demand_model(spark, medium_dir)
    assert_matches_sql(result, "baseline_demand_model", medium_dir)
    rows_with_sales = result.filter("actual_sales > 0").collect()

    def compute_mae(column):
        return fmean(abs(row[column] - row.actual_sales) for row in rows_with_sales)

    assert len(rows_with_sales) >= 300 and compute_mae("predicted_sales") < compute_mae(
        "training_mean"
    )


def test_forecast_is_robust_to_single_day_duplicate_spike(spark):
    days = [datetime(2026, 3, 1) + timedelta(days=offset) for offset in range(90)]
    rows = [{"event_timestamp": day} for day in days * 2 + days[10:11] * 5000]
    nodes_df = create_df(
        spark, TABLES["dim_node"], [{"node_id": "DS_A", "node_type": "darkstore"}]
    )
    empty_calendar_df = create_df(spark, TABLES["demand_calendar"], [])
    result = forecast.baseline_demand_model(
        events(spark, *rows), nodes_df, empty_calendar_df
    ).collect()
    assert all(
        row.training_mean > 50 and 1.9 < row.predicted_sales < 2.2 for row in result
    )


def test_forecast_training_excludes_masked_days_and_forecast_month(spark):
    days = [datetime(2026, 5, 4) + timedelta(days=offset) for offset in range(14)]
    sales = {day: 8 if day.weekday() >= 5 else 4 for day in days}
    sales |= {datetime(2026, 5, 20): 1, datetime(2026, 6, 10): 50}
    rows = [
        {"event_timestamp": day} for day, count in sales.items() for _ in range(count)
    ]
    nodes_df = create_df(
        spark, TABLES["dim_node"], [{"node_id": "DS_A", "node_type": "darkstore"}]
    )
    calendar_df = create_df(
        spark, TABLES["demand_calendar"], [{"start_date": date(2026, 5, 20)}]
    )
    result = forecast.baseline_demand_model(events(spark, *rows), nodes_df, calendar_df)
    predicted = {
        row.forecast_date.day: round(row.predicted_sales, 3) for row in result.collect()
    }
    assert (predicted[10], predicted[13]) == (4, 8)

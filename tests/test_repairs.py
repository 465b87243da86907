"""Tests for data repair invariants and the repair audit trail."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockwarden.operators import clocks, duplicates, repairs
from stockwarden.plans import repair
from stockwarden.plans.inputs import Inputs
from stockwarden.plans.sql import statement
from stockwarden.sources.warehouse import REPORTS, Warehouse
from tests.support import parse_datetime, events, query_records, values


def test_deduplication_keeps_first_row_of_retry_chain(spark):
    seconds = ("00", "00", "00.6", "01.2", "02.2")
    rows = [
        {"event_timestamp": parse_datetime(f"2026-01-05 12:00:{second}")}
        for second in seconds
    ]
    marked_df = duplicates.mark_duplicates(
        events(spark, *rows, *[{"event_timestamp": None}] * 2)
    )
    assert values(marked_df, "duplicate") == [
        None,
        "exact",
        "near",
        "near",
        None,
        None,
        None,
    ]
    assert duplicates.drop_marked_duplicates(marked_df, kinds=["exact"]).count() == 6


def test_deduplication_keeps_earliest_arrival(spark):
    events_df = events(
        spark,
        {"arrived_at": parse_datetime("2026-01-09")},
        {"arrived_at": parse_datetime("2026-01-06")},
    )
    assert values(
        duplicates.drop_marked_duplicates(duplicates.mark_duplicates(events_df)),
        "event_id",
    ) == ["E1"]


def test_deduplication_reports_counts_and_is_idempotent(spark, awkward_dir, tmp_path):
    deduplicated_df = repair.deduplicate_events(spark, awkward_dir, str(tmp_path))
    report = Warehouse(spark, str(tmp_path)).read(REPORTS, "dropped_copies").first()
    input_rows = query_records(awkward_dir, statement("cast_events"))
    key_columns = ("node_id", "product_id", "units_sold", "event_timestamp")
    dedup_keys = [
        tuple(row[name] for name in key_columns)
        for row in input_rows
        if row["event_timestamp"]
    ]
    assert report.exact_copies == len(dedup_keys) - len(set(dedup_keys))
    assert (
        report.kept
        == deduplicated_df.count()
        == len(input_rows) - report.exact_copies - report.near_copies
    )
    assert (
        duplicates.mark_duplicates(deduplicated_df)
        .filter("duplicate IS NOT NULL")
        .isEmpty()
    )


def test_cap_outliers_excludes_untrusted_values_from_threshold(spark):
    sales_df = events(spark, *({"units_sold": units} for units in (9, 10, 11, 999_999)))
    assert values(repairs.cap_outliers(sales_df), "units_sold") == [9, 10, 11, 999_999]
    capped_df = repairs.cap_outliers(sales_df, trusted=F.col("units_sold") < 999_999)
    assert values(capped_df, "units_sold") == [9, 10, 11, 13]


def test_missing_return_reasons_default_to_unknown_without_catalog(spark):
    returns = ({"event_type": "rto_return", "units_rto": units} for units in (2, 0))
    repaired_df = repairs.impute_return_reasons(events(spark, *returns, {}))
    assert values(repaired_df, "rto_reason") == ["unknown", None, None]


def test_daily_sales_as_of_respects_cutoff(spark):
    sales_df = events(
        spark,
        {"units_sold": 2},
        {"units_sold": 5, "arrived_at": parse_datetime("2026-01-08")},
    )
    assert clocks.as_known_at(sales_df).first().restated_units == 5
    cutoff = F.lit("2026-01-08 00:00:00").cast("timestamp_ntz")
    assert clocks.as_known_at(sales_df, cutoff).first().restated_units == 0


def test_healed_events_audit_trail_covers_every_change(spark, awkward_dir, tmp_path):
    repair.silver_healed_events(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    healed = warehouse.read("silver", "healed_events").collect()
    report = {row.repair: row for row in warehouse.read(REPORTS, "repairs").collect()}
    observed = [row for row in healed if row.source == "observed"]

    flags_by_column = {
        "product_id": ["sku_migrated"],
        "units_transferred": ["cases_converted"],
        "stock_on_hand": ["stock_adjustment_error"],
        "units_sold": ["gst_removed", "fat_finger_anomaly"],
        "rto_reason": ["imputed"],
    }
    for column, flags in flags_by_column.items():
        changed = [row for row in observed if row[column] != row[f"{column}_original"]]
        assert changed and all(any(row[flag] for flag in flags) for row in changed)
    for row in observed:
        assert row.clock_repaired == (row.event_timestamp != row.event_timestamp_raw)
    shifts = query_records(awkward_dir, statement("clock_shifts"))
    shifted_count = sum(
        row["shift"] != 0 for row in shifts if row["rejection_reason"] is None
    )
    assert report["repair_device_clocks"].changed == shifted_count > 0

    net_change = sum(row.added - row.dropped for row in report.values())
    assert len(healed) == Inputs(spark, awkward_dir).accepted.count() + net_change
    assert report["fill_blackouts"].added == len(healed) - len(observed)

"""Test that each fault injection drill makes only the expected changes and logs them."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockwarden import Policy
from stockwarden.faults import accuracy, modes
from stockwarden.faults.drill import FaultInjector
from stockwarden.faults.swaps import swap_timestamps
from stockwarden.operators.clocks import repair_device_clocks
from stockwarden.plans import drills
from stockwarden.plans.inputs import Inputs
from stockwarden.plans.sql import statement
from stockwarden.sources.csv_files import read_raw
from stockwarden.sources.schemas import EVENTS, NODES, SCANNERS
from stockwarden.sources.warehouse import REPORTS, Warehouse
from stockwarden.vocabulary import DELIVERY, LATERAL, RETURN, SALE, SNAPSHOT
from tests.support import (
    parse_datetime,
    events,
    create_df,
    query_records,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def clean(medium_dir):
    """Return clean events keyed by ID, enriched with scanner, supplier and node attributes."""
    query = f"""
        SELECT * FROM clean_events
        LEFT JOIN ({statement("device_traits")}) USING (device_id)
        LEFT JOIN ({statement("product_formats")}) USING (product_id)
        LEFT JOIN (SELECT node_id, tier FROM dim_node) USING (node_id)
        LEFT JOIN (SELECT device_id, list(scanner_zone) AS zones FROM dim_scanner GROUP BY ALL)
            USING (device_id)
    """
    rows = query_records(medium_dir, query)
    return {row["event_id"]: {**row, "zones": row["zones"] or []} for row in rows}


class DrillResult:
    """The output of a fault injection job, with its injection log and the original events."""

    def __init__(self, spark, name, data_dir, clean_events, output_dir):
        job = getattr(drills, f"inject_{name}_faults")
        self.rows = job(spark, data_dir, str(output_dir)).collect()
        self.store = Warehouse(spark, str(output_dir))
        log_df = self.store.read(REPORTS, f"{name}_injection_log")
        self.log = {entry.mode: entry for entry in log_df.collect()}
        self.clean = clean_events

    def hits(self, mode, is_eligible, count=None, share=None):
        """Check a mode's affected rows for eligibility and count. Return (row, original) pairs."""
        eligible_ids = {
            event_id for event_id, event in self.clean.items() if is_eligible(event)
        }
        affected = [
            (row, self.clean[row.event_id]) for row in self.rows if mode in row.modes
        ]
        affected_ids = {row.event_id for row, _ in affected}
        assert affected_ids and affected_ids <= eligible_ids
        if share:
            assert (
                abs(len(affected_ids) - share * len(eligible_ids))
                <= 4 * math.sqrt(share * len(eligible_ids)) + 1
            )
        else:
            assert len(affected_ids) == min(
                len(eligible_ids), count or len(eligible_ids)
            )
        return affected

    def assert_only_changes(self, fields_by_mode):
        for row in self.rows:
            assert row.modes == sorted(set(row.modes))
            original = self.clean[row.event_id]
            allowed_fields = {
                field for mode in row.modes for field in fields_by_mode[mode].split()
            }
            preserved_fields = (set(row.asDict()) & set(EVENTS)) - allowed_fields
            assert all(
                row[name] in (original[name], str(original[name]))
                for name in preserved_fields
            )


def make_event_predicate(event_type, condition=lambda event: True):
    return lambda event: event["event_type"] == event_type and condition(event)


def test_temporal_faults(spark, medium_dir, clean, tmp_path):
    drill = DrillResult(spark, "temporal", medium_dir, clean, tmp_path)
    timestamp_modes = dict.fromkeys(range(1, 6), "event_timestamp")
    drill.assert_only_changes(timestamp_modes | {6: "processing_lag_hours"})
    drill.hits(1, lambda event: event["dead_rtc"])
    drill.hits(
        2, lambda event: event["old_firmware"] and not event["dead_rtc"], share=0.02
    )
    drill.hits(4, lambda event: event["old_firmware"], share=0.02)
    drill.hits(5, lambda event: event["old_firmware"], share=0.05)
    smeared = drill.hits(6, lambda event: event["degraded"], share=0.02)
    assert {row.processing_lag_hours for row, _ in smeared} == {155.5}

    dates_by_batched = {True: set(), False: set()}
    for row in drill.rows:
        offset = timedelta(hours=-5.5 * (1 in row.modes) + 11 * (2 in row.modes))
        expected = clean[row.event_id]["event_timestamp"] + offset
        if clean[row.event_id]["slow"]:
            dates_by_batched[3 in row.modes].add(expected.date())
        for mode, time_of_day in ((3, time(23, 59, 59)), (5, time())):
            expected = (
                datetime.combine(expected.date(), time_of_day)
                if mode in row.modes
                else expected
            )
        days_ahead = (row.event_timestamp - expected) / timedelta(days=1)
        assert days_ahead in (range(2, 46) if 4 in row.modes else [0])
    assert (
        1 <= len(dates_by_batched[True]) <= 3
        and not dates_by_batched[True] & dates_by_batched[False]
    )
    affected_counts = Counter(mode for row in drill.rows for mode in row.modes)
    assert {
        mode: entry.rows_affected for mode, entry in drill.log.items()
    } == affected_counts


def test_repair_device_clocks_reverses_drift(spark, medium_dir, clean):
    inputs = Inputs(spark, medium_dir)
    injector = modes.temporal_faults(
        FaultInjector.start(inputs["clean_events"], 1, inputs.devices)
    )
    drifted_df = injector.annotated().filter("modes = array(1)").select(*EVENTS)
    repaired = repair_device_clocks(drifted_df, inputs.devices).collect()
    assert repaired
    assert all(
        row.event_timestamp == clean[row.event_id]["event_timestamp"]
        for row in repaired
    )


def test_structural_faults(spark, medium_dir, clean, tmp_path):
    drill = DrillResult(spark, "structural", medium_dir, clean, tmp_path)
    drill.assert_only_changes(
        {
            7: "units_sold",
            8: "processing_lag_hours",
            10: "rto_reason",
            11: "units_transferred",
        }
    )
    for row, original in drill.hits(
        7, lambda e: e["edi"] == "email_manual" and e["units_sold"] > 0, 50
    ):
        assert row.units_sold == f"{original['units_sold']} units"
    for row, original in drill.hits(
        8, lambda e: e["edi"] == "sftp_xml" and e["units_sold"], share=0.03
    ):
        assert row.processing_lag_hours == str(
            original["processing_lag_hours"]
        ).replace(".", ",")
    is_returns_zone_return = make_event_predicate(
        RETURN, lambda event: event["units_rto"] > 0 and "returns" in event["zones"]
    )
    assert {
        row.rto_reason for row, _ in drill.hits(10, is_returns_zone_return, 20)
    } == {None}
    for row, original in drill.hits(
        11,
        make_event_predicate(DELIVERY, lambda event: event["edi"] == "email_manual"),
        5,
    ):
        assert row.units_transferred == max(1, original["units_transferred"] // 24)

    cities = {
        row["node_id"]: row["city"]
        for row in query_records(medium_dir, "FROM dim_node")
    }
    failing_scanners = query_records(
        medium_dir, "FROM dim_scanner WHERE failure_count_30d > 5"
    )
    eligible_ids = cities.keys() & {
        scanner["assigned_node_id"] for scanner in failing_scanners
    }
    output_nodes = drill.store.read("drills", "structural_nodes").collect()
    corrupted_ids = {
        node.node_id for node in output_nodes if node.city != cities[node.node_id]
    }
    assert len(output_nodes) == len(cities) and corrupted_ids <= eligible_ids
    assert len(corrupted_ids) == drill.log[9].rows_affected == min(3, len(eligible_ids))


def test_corrupt_cities_changes_exactly_three_eligible_nodes(spark):
    node_ids = [f"DS_{index}" for index in range(12)]
    nodes_df = create_df(
        spark, NODES, [{"node_id": node_id, "city": "Alpha"} for node_id in node_ids]
    )
    scanners = [
        {"assigned_node_id": node_id, "failure_count_30d": n}
        for n, node_id in enumerate(node_ids)
    ]
    output_nodes = modes.corrupt_cities(
        nodes_df, create_df(spark, SCANNERS, scanners * 2), seed=1
    ).collect()
    corrupted_ids = {node.node_id for node in output_nodes if node.city != "Alpha"}
    assert (
        len(output_nodes) == 12
        and len(corrupted_ids) == 3
        and corrupted_ids <= set(node_ids[6:])
    )


def test_operational_faults(spark, medium_dir, clean, tmp_path):
    drill = DrillResult(spark, "operational", medium_dir, clean, tmp_path)
    drill.assert_only_changes(
        {12: "units_sold", 13: "", 14: "event_timestamp", 16: "units_rto stock_on_hand"}
        | {17: "source_node"}
    )
    dropped = [
        clean[event_id]
        for event_id in clean.keys() - {row.event_id for row in drill.rows}
    ]
    (outage_node,) = {event["node_id"] for event in dropped}
    outage_dates = {date(2025, 12, day) for day in range(11, 15)}
    assert {event["event_timestamp"].date() for event in dropped} <= outage_dates
    active_dates = {
        row.event_timestamp.date() for row in drill.rows if row.node_id == outage_node
    }
    assert not active_dates & outage_dates

    for row in drill.rows:
        original = clean[row.event_id]
        if 12 in row.modes:
            assert (
                row.event_type == SALE
                and 50 <= row.units_sold - row.stock_on_hand <= 500
            )
        if {13, 14} & set(row.modes):
            assert row.event_type == SALE and "outbound" in original["zones"]
        if 14 in row.modes:
            delay_ms = (row.event_timestamp - original["event_timestamp"]) / timedelta(
                milliseconds=1
            )
            assert delay_ms in range(1, 1000) and 13 not in row.modes
    voided = drill.hits(
        16, make_event_predicate(RETURN, lambda event: event["units_rto"] > 0), 15
    )
    assert {(row.units_rto, row.stock_on_hand) for row, _ in voided} == {(100, 2)}
    assert {
        row.source_node for row, _ in drill.hits(17, make_event_predicate(LATERAL), 5)
    } == {"MISSING_SOURCE"}

    assert [drill.log[mode].rows_affected for mode in (12, 13, 14)] == [20, 100, 50]
    assert len(drill.rows) == len(clean) + 150 - drill.log[15].rows_affected
    assert len(drill.rows) == drill.log[17].rows_after


def test_duplicates_inherit_ghost_inventory_quantity(spark):
    sales_df = events(spark, *[{}] * 5).withColumn("outbound_zone", F.lit(True))
    rows = (
        modes.operational_faults(FaultInjector.start(sales_df, seed=1))
        .annotated()
        .collect()
    )
    assert Counter(tuple(row.modes) for row in rows) == {
        (12,): 5,
        (12, 13): 5,
        (12, 14): 5,
    }
    assert len({(row.event_id, row.units_sold) for row in rows}) == 5


def test_market_faults(spark, medium_dir, clean, tmp_path):
    drill = DrillResult(spark, "market", medium_dir, clean, tmp_path)
    drill.assert_only_changes(
        {
            18: "units_sold",
            19: "product_id",
            20: "units_sold",
            21: "processing_lag_hours",
        }
        | {22: "stock_on_hand", 23: ""}
    )
    for row, original in drill.hits(
        18, make_event_predicate(SALE, lambda e: e["edi"] == "sftp_xml"), share=0.15
    ):
        assert 20 in row.modes or row.units_sold == original["units_sold"] * 118 // 100
    renamed = drill.hits(
        19,
        lambda e: e["product_id"] == "PROD_001"
        and e["event_timestamp"] < parse_datetime("2026-03-10"),
    )
    assert {row.product_id for row, _ in renamed} == {"PROD_001_OLD_SKU"}
    mistyped = drill.hits(
        20, make_event_predicate(SALE, lambda event: event["high_failure"]), 2
    )
    assert {row.units_sold for row, _ in mistyped} == {999_999}
    for row, original in drill.hits(
        21, make_event_predicate(SALE, lambda e: e["edi"] == "sftp_csv"), share=0.08
    ):
        lag = row.processing_lag_hours
        assert abs(lag - original["processing_lag_hours"]) <= 0.05 and lag == round(
            lag, 6
        )
    negative_stock = drill.hits(
        22,
        make_event_predicate(SNAPSHOT, lambda event: event["tier"] == "metropolitan"),
        10,
    )
    assert all(-200 <= row.stock_on_hand <= -5 for row, _ in negative_stock)

    event_counts = Counter(event["node_id"] for event in clean.values())
    busiest_nodes = sorted(event_counts, key=lambda node: (-event_counts[node], node))[
        :5
    ]

    def is_peak_event(event):
        on_peak_day = event["event_timestamp"].date() in modes.THROTTLED_DAYS
        return on_peak_day and event["node_id"] in busiest_nodes

    throttled = drill.hits(23, make_event_predicate(SALE, is_peak_event), share=0.5)
    assert all(row.dropped == (23 in row.modes) for row in drill.rows)
    assert drill.store.read("drills", "market_events").count() == len(clean) - len(
        throttled
    )


def test_late_faults(spark, medium_dir, clean, tmp_path):
    drill = DrillResult(spark, "late", medium_dir, clean, tmp_path)
    drill.assert_only_changes({24: "processing_lag_hours", 25: "event_timestamp"})
    for row, _ in drill.hits(
        24, make_event_predicate(SALE, lambda event: event["degraded"]), share=0.03
    ):
        assert (
            48 <= row.processing_lag_hours == round(row.processing_lag_hours, 2) <= 72
        )

    swapped = {row.event_id: row for row in drill.rows if row.swapped_with}
    assert len(swapped) == 20 and drill.log[25].rows_affected == 10
    assert {row.event_id for row in drill.rows if 25 in row.modes} == set(swapped)
    for row in swapped.values():
        paired_row = swapped[row.swapped_with]
        assert paired_row.swapped_with == row.event_id
        assert {row.event_type, paired_row.event_type} == {SALE, DELIVERY}
        assert (row.node_id, row.product_id) == (
            paired_row.node_id,
            paired_row.product_id,
        )
        assert row.event_timestamp == clean[paired_row.event_id]["event_timestamp"]
        assert abs(row.event_timestamp - paired_row.event_timestamp) <= timedelta(
            hours=24
        )


def test_swap_timestamps_exhausts_eligible_pairs(spark):
    event_type_by_hour = {
        1: DELIVERY,
        2: DELIVERY,
        3: DELIVERY,
        4: SALE,
        5: SALE,
        60: SALE,
    }
    start = parse_datetime("2026-01-05")
    rows = (
        {"event_type": event_type, "event_timestamp": start + timedelta(hours=hour)}
        for hour, event_type in event_type_by_hour.items()
    )
    injector = FaultInjector.start(events(spark, *rows), seed=1)
    injector = swap_timestamps(
        injector, 25, pairs=10, reach=timedelta(hours=24), policy=Policy()
    )
    paired_ids = values(injector.rows, "swapped_with")
    assert set(paired_ids[:3]) == {"E3", "E4", None} and paired_ids[5] is None
    assert [
        (entry.eligible, entry.rows_affected) for entry in injector.log().collect()
    ] == [(3, 2)]


def read_data_lines(csv_dir: Path) -> list[str]:
    files = csv_dir.glob("*/*.csv")
    return sorted(line for file in files for line in file.read_text().splitlines()[1:])


def test_inject_all_faults_reconciles_row_counts_and_is_deterministic(
    spark, spark_at_scale, medium_dir, clean, tmp_path
):
    log = sorted(
        drills.inject_all_faults(spark, medium_dir, str(tmp_path / "one")).collect()
    )
    assert [entry.mode for entry in log] == list(range(1, 26))
    fixed_counts = {7: 50, 9: 3, 10: 20, 11: 5, 12: 20, 13: 100, 14: 50}
    fixed_counts |= {16: 15, 17: 5, 20: 2, 22: 10, 25: 10}
    row_count = len(clean)
    for entry in log:
        row_count += {13: 1, 14: 1, 15: -1, 23: -1}.get(
            entry.mode, 0
        ) * entry.rows_affected
        assert entry.rows_after == row_count and entry.rows_affected <= entry.eligible
        if entry.mode in fixed_counts:
            assert entry.rows_affected == min(fixed_counts[entry.mode], entry.eligible)

    warehouse = Warehouse(spark, str(tmp_path / "one"))
    totals = warehouse.read(REPORTS, "injection_totals").first()
    assert totals.rows_touched == sum(entry.rows_affected for entry in log)
    assert totals.net_row_change == row_count - len(clean)
    fault_counts = warehouse.read(REPORTS, "visible_faults").first()
    assert (fault_counts.total_rows, fault_counts.negative_stock) == (row_count, 10)

    drills.inject_all_faults(spark_at_scale, medium_dir, str(tmp_path / "two"))
    for name in ("corrupted_events.csv", "corrupted_nodes.csv"):
        first, second = (
            read_data_lines(tmp_path / run / "drills" / name) for run in ("one", "two")
        )
        assert first and first == second


def test_recall_distinguishes_full_from_partial_detection(spark, medium_dir):
    scores = {
        row.mode: row for row in drills.detection_recall(spark, medium_dir).collect()
    }
    assert sorted(scores) == list(range(1, 26))
    assert all(row.injected == row.caught + row.missed > 0 for row in scores.values())
    # Each of these faults has a unique signature that no later mode overwrites.
    for mode in (9, 10, 16, 17, 19, 20, 22):
        assert (scores[mode].recall, scores[mode].precision) == (1, 1)
    assert scores[15].recall == 1
    assert scores[12].recall == 1
    # Clock drift is only detectable at the start of the date window.
    assert scores[1].recall < 0.5
    assert scores[18].false_alarms > 0


def test_low_volume_non_peak_day_is_masking_false_positive(spark, tmp_path):
    days = [5] * 200 + [6] * 200 + [7]
    sales = [
        {
            "event_id": f"E{n}",
            "event_type": SALE,
            "event_timestamp": datetime(2026, 1, day, 12),
        }
        for n, day in enumerate(days)
    ]
    scores_df = drills.detection_recall(
        spark, write_tables(tmp_path, {"clean_events": sales})
    )
    (masking_score,) = scores_df.filter("mode = 23").collect()
    assert (masking_score.injected, masking_score.false_alarms) == (0, 1)


def test_phantom_deliveries_change_only_snapshots_and_are_detected(
    spark, medium_dir, clean, tmp_path
):
    outcomes = drills.phantom_delivery_drill(spark, medium_dir, str(tmp_path)).collect()
    injected = [row for row in outcomes if row.injected]
    assert len(injected) == 10 and sum(row.outcome == "caught" for row in injected) > 5
    warehouse = Warehouse(spark, str(tmp_path))
    stored = warehouse.read("drills", "phantom_events").collect()
    changed = [
        row
        for row in stored
        if any(row[column] != clean[row.event_id][column] for column in EVENTS)
    ]
    assert len(stored) == len(clean) and {row.event_type for row in changed} == {
        SNAPSHOT
    }
    shortfall = sum(
        clean[row.event_id]["stock_on_hand"] - row.stock_on_hand for row in changed
    )
    assert shortfall == sum(row.units_transferred for row in injected)

    counts = Counter(row.outcome for row in outcomes)
    expected_score = (
        10,
        counts["caught"],
        counts["missed"],
        counts["false_alarm"],
        counts["caught"] / 10,
    )
    assert tuple(warehouse.read(REPORTS, "phantom_score").first()) == expected_score


def test_phantom_deliveries_depend_on_seed_not_query_plan(
    spark, spark_at_scale, small_dir
):
    def collect_outcomes(session, seed):
        return set(
            drills.phantom_delivery_drill(session, small_dir, seed=seed).collect()
        )

    assert (
        collect_outcomes(spark_at_scale, 1)
        == collect_outcomes(spark, 1)
        != collect_outcomes(spark, 2)
    )


def test_evaluate_healing_classifies_each_outcome(spark):
    ground_truth_df = events(spark, *[{}] * 6)
    injected_modes = [
        ("E0", []),
        ("E1", [20, 1]),
        ("E1", [1, 13]),
        ("E2", [15]),
        ("E4", [14]),
        ("E5", [10]),
    ]
    healed_df = events(
        spark,
        {"event_id": "E0"},
        {"event_id": "E1"},
        {"event_id": "E3", "units_sold": 2, "stock_on_hand": None},
        {"event_id": "E4"},
        {
            "event_id": "E4",
            "event_timestamp": parse_datetime("2026-01-05 12:00:01"),
            "units_sold": 0,
        },
        {"event_id": "E5", "rto_reason": ""},
    )
    injected_df = spark.createDataFrame(
        injected_modes, "event_id string, modes array<int>"
    )
    evaluated_df = accuracy.evaluate_healing(
        ground_truth_df, injected_df, healed_df
    ).orderBy("event_id")
    actual_df = evaluated_df.select(
        "modes", "healed_rows", "units_sold", "wrong_fields", "outcome"
    )
    assert list(map(tuple, actual_df.collect())) == [
        ([], 1, 1, [], "intact"),
        ([1, 13, 20], 1, 1, [], "restored"),
        ([15], 0, None, [], "lost"),
        ([], 1, 2, ["stock_on_hand", "units_sold"], "harmed"),
        ([14], 2, 1, [], "unrepaired"),
        ([10], 1, 1, ["rto_reason"], "unrepaired"),
    ]


def test_healing_accuracy_uses_same_faults_as_inject_all_faults(
    spark, medium_dir, clean, tmp_path
):
    rows = drills.healing_accuracy(spark, medium_dir, str(tmp_path)).collect()
    assert sorted(row.event_id for row in rows) == sorted(clean)

    warehouse = Warehouse(spark, str(tmp_path))
    log = drills.inject_all_faults(spark, medium_dir, warehouse.root).collect()
    corrupted_df = read_raw(
        spark, warehouse.current("drills", "corrupted_events.csv"), EVENTS
    )
    assert Counter(corrupted_df.collect()) == Counter(
        warehouse.read("drills", "unhealed_events").collect()
    )
    # The log counts nodes for mode 9 and event pairs for mode 25, and counts duplicates separately.
    events_per_logged_row = {9: 0, 25: 2}
    for entry in log:
        affected = [row for row in rows if entry.mode in row.modes]
        duplicate_count = sum(
            mode in row.modes
            for row in affected
            for mode in (13, 14)
            if mode < entry.mode
        )
        logged_count = entry.rows_affected * events_per_logged_row.get(entry.mode, 1)
        assert len(affected) <= logged_count <= len(affected) + duplicate_count, entry

    drifted = [row for row in rows if row.modes == [1] and row.healed_rows]
    assert drifted
    assert all(
        row.event_timestamp == clean[row.event_id]["event_timestamp"] for row in drifted
    )
    assert {row.outcome for row in rows if 15 in row.modes} == {"lost"}

    report = warehouse.read(REPORTS, "healing_outcomes").collect()
    expected_counts = Counter(
        (mode, row.outcome) for row in rows for mode in (None, *row.modes)
    )
    assert {(row.mode, row.outcome): row.events for row in report} == expected_counts

"""Test that approximate and randomized results stay within bounds and are reproducible."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockwarden.faults.sampling import FixedSizeSample, FractionSample, pick_rows
from stockwarden.plans import drills, master_data, profiling
from stockwarden.plans.sql import statement
from stockwarden.vocabulary import SCANNER_ZONE_BY_EVENT_TYPE
from tests.support import assert_same_rows, query_records


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_counts_and_quantiles_are_within_tolerance(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    events_by_type = defaultdict(list)
    for event in query_records(data_dir, statement("cast_events")):
        events_by_type[
            "unknown" if event["event_type"] is None else event["event_type"]
        ].append(event)
    profile = profiling.approximate_feed_profile(spark, data_dir).collect()
    expected_counts = {
        event_type: len(rows) for event_type, rows in events_by_type.items()
    }
    assert {row.event_type: row.events for row in profile} == expected_counts

    column_by_metric = {
        "event_ids": "event_id",
        "sessions": "session_id",
        "devices": "device_id",
    }
    for row in profile:
        rows = events_by_type[row.event_type]
        for metric, column in column_by_metric.items():
            exact_count = len({event[column] for event in rows} - {None})
            assert abs(row[f"distinct_{metric}"] - exact_count) <= max(
                2, 0.05 * exact_count
            )
        lags = sorted(
            lag for event in rows if (lag := event["processing_lag_hours"]) is not None
        )
        for column, quantile in {
            "lag_p50": 0.5,
            "lag_p99": 0.99,
            "lag_p999": 0.999,
        }.items():
            min_rank = bisect_left(lags, row[column]) + 1
            max_rank = bisect_right(lags, row[column])
            tolerance = 0.0005 * len(lags) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )


def test_geocoding_adds_jitter_to_stores_but_not_hubs(spark, awkward_dir):
    nodes = master_data.geocode_nodes(spark, awkward_dir).collect()
    assert {node.matched_by for node in nodes} == {"zone", "city", "none"}
    offsets = []
    for node in nodes:
        if node.matched_by == "none":
            assert node.lat is None and node.lon is None
        elif node.node_id.startswith("DS"):
            offsets += [node.lat - node.place_lat, node.lon - node.place_lon]
        else:
            assert (node.lat, node.lon) == (
                round(node.place_lat, 6),
                round(node.place_lon, 6),
            )
    assert len(set(offsets)) == len(offsets) and max(map(abs, offsets)) <= 0.008
    assert_same_rows(master_data.geocode_nodes(spark, awkward_dir).collect(), nodes)


def test_device_attribution_selects_eligible_scanner(
    spark, spark_at_scale, awkward_dir
):
    scanners = query_records(awkward_dir, "SELECT * FROM dim_scanner")
    zone_by_scanner = {
        (row["assigned_node_id"], row["device_id"]): row["scanner_zone"]
        for row in scanners
    }
    attributed_rows = master_data.attribute_device(spark, awkward_dir).collect()
    assert {row.basis for row in attributed_rows} == {
        "none",
        "recorded",
        "zone",
        "any",
        "fallback",
    }
    for row in attributed_rows:
        device_id = row.attributed_device_id
        fallback_id = f"SCAN_FALLBACK_{row.node_id}"
        expected_by_basis = {
            "none": None,
            "recorded": row.device_id,
            "fallback": fallback_id,
        }
        if row.basis in expected_by_basis:
            assert device_id == expected_by_basis[row.basis]
        elif row.basis == "zone":
            assert (
                zone_by_scanner[row.node_id, device_id]
                == SCANNER_ZONE_BY_EVENT_TYPE[row.event_type]
            )
        else:
            assert (row.node_id, device_id) in zone_by_scanner
    rerun_df = master_data.attribute_device(spark_at_scale, awkward_dir)
    assert_same_rows(rerun_df.collect(), attributed_rows)


def test_samples_have_expected_sizes_and_only_eligible_rows(spark, medium_dir):
    query = (
        "SELECT event_id FROM clean_events WHERE event_type = 'customer_fulfillment'"
    )
    eligible_ids = {row["event_id"] for row in query_records(medium_dir, query)}
    sampled_rows = drills.pick_rows(spark, medium_dir).collect()
    sizes = Counter(row.sample for row in set(sampled_rows))
    expected = 0.02 * len(eligible_ids)
    assert (
        sizes["count"] == 100
        and abs(sizes["share"] - expected) <= 4 * math.sqrt(expected) + 1
    )
    assert {row.event_id for row in sampled_rows} <= eligible_ids


@pytest.mark.parametrize("amount", [FixedSizeSample(2000), FractionSample(0.1)])
def test_samples_are_uniform_and_depend_only_on_seed(spark, amount):
    population_df = spark.range(20_000)

    def sample_ids(df, seed):
        return {row.id for row in pick_rows(df, amount, seed, key="id").collect()}

    selected_ids = sample_ids(population_df, 1)
    assert selected_ids == sample_ids(
        population_df.repartition(5).sortWithinPartitions(F.desc("id")), 1
    )
    assert len(selected_ids & sample_ids(population_df, 2)) < 300
    assert all(
        140 <= size <= 260 for size in Counter(n // 2000 for n in selected_ids).values()
    )


@pytest.mark.parametrize("available", [0, 3])
def test_fixed_size_sample_returns_all_rows_when_input_is_smaller(spark, available):
    assert (
        pick_rows(spark.range(available), FixedSizeSample(5), 1, key="id").count()
        == available
    )

"""Tests that per-task data stays bounded as the feed grows and on-disk output stays small."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockwarden.operators import ordered, skew
from stockwarden.operators.healing import heal_events
from stockwarden.operators.stock_checks import sequence_silver
from stockwarden.plans import get_all_jobs
from stockwarden.plans.inputs import Inputs
from stockwarden.sources import parquet_files, sizes
from stockwarden.sources.incremental import MergeTable
from stockwarden.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_datetime,
    get_physical_plan,
    write_tables,
)

STORE_COUNT = 2000


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    """Write a synthetic feed: per store, a transfer and a duplicated sale between two snapshots."""
    event_specs = [
        ("snapshot", 6, {}),
        ("inbound_transfer", 7, {"units_transferred": "40"}),
        *[("customer_fulfillment", 8, {"units_sold": "1"})] * 2,
        ("snapshot", 9, {"stock_on_hand": "48", "processing_lag_hours": "60"}),
    ]
    rows = [
        {
            "event_id": f"E{store}_{hour}",
            "event_type": event_type,
            "event_timestamp": f"2026-01-05 {hour:02}:00:00",
            "node_id": f"DS_{store}",
            "device_id": f"SCAN_{store}",
            "product_id": "PROD_002",
            "stock_on_hand": "50",
            "processing_lag_hours": "0.5",
            "session_id": f"SES_{store}",
            "arrived_at": parse_datetime("2026-01-05 13:00"),
            **overrides,
        }
        for store in range(STORE_COUNT)
        for event_type, hour, overrides in event_specs
    ]
    return write_tables(tmp_path_factory.mktemp("feed"), {"raw_events": rows})


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session that targets 1/40 of the synthetic feed per task."""
    session = spark.newSession()
    session.conf.set("spark.stockwarden.shuffle.rowsPerTask", "250")
    return session


def assert_distributed_and_correct(session, job_name, data_dir):
    result = get_all_jobs()[job_name](session, data_dir)
    partition_sizes = Counter(
        row[0] for row in result.select(F.spark_partition_id(), "*").collect()
    )
    assert max(partition_sizes.values()) <= 0.06 * partition_sizes.total()
    assert assert_matches_sql(result, job_name, data_dir) == STORE_COUNT


def test_phantom_replenishment_scales_partitions_with_row_count(small_tasks, feed_dir):
    assert_distributed_and_correct(small_tasks, "phantom_replenishment", feed_dir)


def test_store_with_ten_percent_of_large_feed_is_hot_key(spark):
    node_id = F.when(F.col("id") % 10 == 0, -1).otherwise(F.col("id") % 5000)
    feed_df = spark.range(20_000_000).select(node_id.alias("node_id"))
    assert len(skew.find_hot_keys(feed_df, ["node_id"])) == 1


@pytest.mark.parametrize("count", [10**3, 10**7, 10**8, 10**10])
def test_rows_per_partition_are_bounded_at_any_size(spark, count):
    assert count / sizes.estimate_partition_count(spark.range(count)) <= 1_500_000


def test_estimates_row_count_from_sampled_files(spark, tmp_path):
    spark.range(0, 70_000, numPartitions=70).write.parquet(f"{tmp_path}/numbers")
    stored_df = spark.read.parquet(f"{tmp_path}/numbers")
    assert sizes.estimate_row_count(stored_df) == pytest.approx(70_000, rel=0.05)


def test_landing_and_silver_files_are_compressed(spark, feed_dir, tmp_path):
    catalog_df = get_all_jobs()["sql_warehouse"](spark, feed_dir, str(tmp_path))
    assert (
        catalog_df.filter("table_name = 'silver_events'").first().row_count
        == 5 * STORE_COUNT
    )
    (landing_file,) = tmp_path.glob("landing/raw_events.csv/*/part-*")
    csv_bytes = gzip.decompress(landing_file.read_bytes())
    assert (
        csv_bytes.startswith(b'"event_id",')
        and csv_bytes.count(b"\n") == 5 * STORE_COUNT + 1
    )
    assert landing_file.stat().st_size < len(csv_bytes) / 4
    footers = map(pq.read_metadata, tmp_path.glob("silver/**/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the DataFrame shuffled by each subsequent window scan."""
    captured_dfs = []
    original_scan = ordered._scan_whole_groups

    def spy_scan(df, *args):
        captured_dfs.append(df)
        return original_scan(df, *args)

    monkeypatch.setattr(ordered, "_scan_whole_groups", spy_scan)
    return captured_dfs


def test_sequencing_shuffles_only_non_derivable_values_and_is_lossless(
    spark, feed_dir, shuffled
):
    overrides = {
        "row_hash": F.lit("edited"),
        "event_timestamp_raw": None,
        "processing_lag_hours": 7.0,
    }
    override_exprs = {
        n: F.when(F.col("event_id") == "E1_6", v).otherwise(F.col(n))
        for n, v in overrides.items()
    }
    silver_df = get_all_jobs()["silver_events"](spark, feed_dir).withColumns(
        override_exprs
    )
    assert_same_rows(
        sequence_silver(silver_df).drop("event_seq").collect(), silver_df.collect()
    )
    assert tuple(shuffled[-1].agg(*map(F.count, overrides)).first()) == (1, 1, 1)
    assert "flag_utc_drift" not in shuffled[-1].columns


@pytest.fixture
def writing_memory(spark, monkeypatch):
    """Return a lookup for the peak execution memory (sorts and joins) of a table's write stage."""
    sc = spark.sparkContext
    original_write = DataFrameWriter.parquet
    job_groups = {}

    def write_in_job_group(self, path, *args, **kwargs):
        previous_group = sc.getLocalProperty("spark.jobGroup.id")
        sc.setLocalProperty(
            "spark.jobGroup.id", job_groups.setdefault(path, uuid4().hex)
        )
        original_write(self, path, *args, **kwargs)
        sc.setLocalProperty("spark.jobGroup.id", previous_group)

    def get_peak_memory(table):
        (group,) = (group for path, group in job_groups.items() if f"/{table}" in path)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        stage_id = max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(group))).stageIds
        )
        return (
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).peakExecutionMemory()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_in_job_group)
    return get_peak_memory


def test_writes_month_partitions_without_sorting(spark, tmp_path, writing_memory):
    warehouse = Warehouse(spark, str(tmp_path))
    stored_df = warehouse.replace(
        "silver", "numbers", spark.range(1000), month=F.col("id") % 12
    )
    assert sorted(row.id for row in stored_df.collect()) == list(range(1000))
    assert len(list(tmp_path.glob("silver/numbers/*/month=*"))) == 12
    assert writing_memory("silver/numbers") == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_writer_limit_is_restored_only_after_last_overlapping_write(spark):
    first_write, second_write = (
        parquet_files._enable_concurrent_writers(spark) for _ in range(2)
    )
    first_write.__enter__()
    with second_write:
        first_write.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "64"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_partition_count_can_exceed_concurrent_writer_limit(spark, tmp_path):
    numbers_df = spark.range(0, 1000, numPartitions=1)
    stored_df = Warehouse(spark, str(tmp_path)).replace(
        "gold", "n", numbers_df, day=F.col("id") % 80
    )
    assert sorted(row.id for row in stored_df.collect()) == list(range(1000))


def test_run_layers_shuffles_each_lag_once_and_skips_unneeded_medians(
    spark, feed_dir, shuffled
):
    summary_df = get_all_jobs()["run_layers"](spark, feed_dir)
    assert assert_matches_sql(summary_df, "run_layers", feed_dir) == 6
    (comparison_df,) = (df for df in shuffled if "processing_lag_hours" in df.columns)
    assert comparison_df.filter("processing_lag_hours IS NOT NULL").isEmpty()
    (lag_frequencies_df,) = (df for df in shuffled if "times" in df.columns)
    assert lag_frequencies_df.isEmpty()


def test_stream_bronze_routes_batch_without_sorting(spark, feed_dir, writing_memory):
    routed_df = get_all_jobs()["stream_bronze"](spark, feed_dir)
    assert assert_matches_sql(routed_df, "stream_bronze", feed_dir) == 5 * STORE_COUNT
    assert writing_memory("live/routed_events") == 0


def test_session_duplicates_scales_partitions_with_row_count(small_tasks, feed_dir):
    assert_distributed_and_correct(small_tasks, "session_duplicates", feed_dir)


def test_pairing_scales_partitions_with_row_count_and_shuffles_once(
    small_tasks, feed_dir
):
    assert_distributed_and_correct(small_tasks, "pair_transfers_with_sales", feed_dir)
    paired_df = get_all_jobs()["pair_transfers_with_sales"](small_tasks, feed_dir)
    assert get_physical_plan(paired_df).count("Exchange") == 1


def test_heal_events_scales_deduplication_partitions_with_row_count(
    small_tasks, feed_dir
):
    inputs = Inputs(small_tasks, feed_dir)
    dimensions = (inputs["dim_product"], inputs["dim_node"])
    healed = heal_events(inputs.accepted, inputs.devices, inputs.formats, *dimensions)
    assert len(healed.dropped.inputFiles()) >= 40
    assert (healed.events.count(), healed.dropped.count()) == (
        4 * STORE_COUNT,
        STORE_COUNT,
    )


def test_splits_late_events_without_sorting(spark, feed_dir, writing_memory):
    stored_df = get_all_jobs()["split_late_events"](spark, feed_dir)
    assert dict(stored_df.groupBy("is_late").count().collect()) == {
        True: STORE_COUNT,
        False: 4 * STORE_COUNT,
    }
    assert writing_memory("gold/events_by_lateness") == 0


def test_merge_reaggregates_only_updated_keys_unless_over_limit(
    either_spark, spark, tmp_path
):
    input_counts = []

    def sum_copies(df):
        input_counts.append(df.count())
        return df.groupBy("id").agg(F.sum("copies").alias("copies"))

    schema = {"id": "bigint", "copies": "bigint"}
    table = MergeTable(either_spark, str(tmp_path), schema, sum_copies, keys=["id"])
    for batch_id in range(6):
        key = F.when(F.col("id") % 100 > 0, F.col("id")).alias("id")
        batch_df = either_spark.range(100 * batch_id, 100 * batch_id + 100)
        table.merge_batch(batch_df.select(key, F.lit(1).alias("copies")), batch_id)
    assert_same_rows(
        table.read().collect(), [(None, 6), *((n, 1) for n in range(600) if n % 100)]
    )
    assert table.superseded()
    assert max(input_counts) == (100 if either_spark is spark else 596)


def test_timestamp_bursts_scales_partitions_with_row_count(
    small_tasks, spark_at_scale, tmp_path
):
    def make_burst(device_id, count):
        row = {"device_id": device_id, "event_timestamp": "2026-01-05 23:59:59"}
        return [{**row, "node_id": [None, "DS_A", "DS_B"][n % 3]} for n in range(count)]

    rows = [
        row for device in range(STORE_COUNT) for row in make_burst(f"SCAN_{device}", 11)
    ]
    uniform_dir = write_tables(
        tmp_path / "even", {"raw_events": rows + make_burst("QUIET", 10)}
    )
    assert_distributed_and_correct(small_tasks, "timestamp_bursts", uniform_dir)
    skewed_dir = write_tables(
        tmp_path / "stormy", {"raw_events": rows[:50] + make_burst("STORM", 900)}
    )
    result = get_all_jobs()["timestamp_bursts"](spark_at_scale, skewed_dir)
    assert assert_matches_sql(result, "timestamp_bursts", skewed_dir) == 5


@pytest.fixture(scope="module")
def small_groups(spark):
    """Return a session like `small_tasks` that also splits hot keys of a few hundred rows."""
    session = spark.newSession()
    session.conf.set(sizes.ROWS_PER_TASK_CONF, "250")
    session.conf.set(skew.MIN_GROUP_ROWS_CONF, "50")
    return session


def test_retry_storm_keeps_other_sales_evenly_partitioned(small_groups, tmp_path):
    def make_sales(store, count):
        sale = {
            "event_type": "customer_fulfillment",
            "node_id": f"DS_{store}",
            "product_id": "PROD_002",
            "session_id": f"SES_{store}",
            "units_sold": "1",
        }
        timestamps = [
            "2026-01-05 08:00:00",
            "2026-01-05 08:00:00.4",
            None,
            "2026-01-05 09:00:00",
        ]
        return [{**sale, "event_timestamp": timestamps[n % 4]} for n in range(count)]

    # Synthetic skew: one store sends its sale thousands of times, every other store twice.
    rows = [
        row
        for store in range(STORE_COUNT)
        for row in make_sales(store, 2 if store else 6000)
    ]
    skewed_dir = write_tables(tmp_path, {"raw_events": rows})
    assert_distributed_and_correct(small_groups, "session_duplicates", skewed_dir)


@pytest.mark.parametrize("count", [6000, 12_000])
def test_larger_hot_key_is_split_into_more_partitions(small_groups, count):
    df = small_groups.range(count).withColumn("node_id", F.lit("DS_1"))
    scanned_df = ordered.scan(
        df, ["node_id"], ["id"], {"before": ordered.previous("id")}
    )
    rows = scanned_df.select(
        "id", "before", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, n - 1 if n else None) for n in range(count)
    ]
    assert max(Counter(row.task for row in rows).values()) <= 500


def test_pairing_distributes_hot_key_without_losing_sales(small_tasks, tmp_path):
    # Synthetic transfers, each with sales on and just outside both bounds of its match window.
    # The arrival order rotates from one transfer to the next.
    day = timedelta(days=1)
    outside_window = timedelta(days=1, seconds=1)
    sales = [
        ("customer_fulfillment", offset)
        for offset in (-outside_window, -day, outside_window, day)
    ]
    rows = [
        {
            "event_id": f"E{transfer_idx}_{n}",
            "event_type": event_type,
            "event_timestamp": str(
                parse_datetime("2010-01-01 00:00") + transfer_idx * 3.25 * day + offset
            ),
            "node_id": "DS_1",
            "product_id": "PROD_002",
            "arrived_at": parse_datetime("2030-01-01 00:00")
            + (transfer_idx + n) % 5 * day,
        }
        for transfer_idx in range(STORE_COUNT)
        for n, (event_type, offset) in enumerate(
            [*sales, ("inbound_transfer", timedelta())]
        )
    ]
    skewed_dir = write_tables(tmp_path, {"raw_events": rows})
    assert_distributed_and_correct(small_tasks, "pair_transfers_with_sales", skewed_dir)

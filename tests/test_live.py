"""Tests that streaming tables match their batch SQL regardless of batching, restarts or replays."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockwarden.plans import live
from stockwarden.plans.inputs import Inputs
from stockwarden.plans.sql import statement
from stockwarden.sources.incremental import MergeTable
from stockwarden.sources.schemas import TABLES
from stockwarden.sources.warehouse import Warehouse
from stockwarden.streaming import sinks
from stockwarden.streaming.feed import read_event_stream
from stockwarden.streaming.increments import MergedEvents
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    parse_datetime,
    query_records,
    write_tables,
)

SINK_BY_JOB = {
    "stream_bronze": sinks.BronzeSink,
    "stream_dedup": sinks.DedupSink,
    "stream_daily_totals": sinks.DailyTotalsSink,
    "stream_latest_stock": sinks.LatestStockSink,
}


@pytest.mark.parametrize("name", SINK_BY_JOB)
def test_stream_is_exactly_once_after_failure_between_write_and_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = getattr(live, name)
    original_write_batch = SINK_BY_JOB[name].write_batch
    batch_ids = []

    def write_then_fail_once(sink, batch_df, batch_id):
        original_write_batch(sink, batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise OSError("stopped")

    monkeypatch.setattr(SINK_BY_JOB[name], "write_batch", write_then_fail_once)
    with pytest.raises(StreamingQueryException):
        job(spark, awkward_dir, str(tmp_path), files_per_batch=1)
    result = job(spark, awkward_dir, str(tmp_path), files_per_batch=2)
    assert batch_ids == [0, 1, 1, 2]
    assert_matches_sql(result, name, awkward_dir)


def make_sale_event(event_id: str, event_time: str, arrived_at: str) -> dict:
    defaults = {
        "event_type": "customer_fulfillment",
        "node_id": "DS_A",
        "product_id": "P",
    }
    return {
        **defaults,
        "event_id": event_id,
        "event_timestamp": event_time,
        "arrived_at": parse_datetime(arrived_at),
    }


def test_resumed_stream_keeps_dedup_state_and_is_unaffected_by_future_events(
    spark, tmp_path
):
    first_batch = [
        make_sale_event("original", "2026-01-31 23:00:00", "2026-01-31 23:30"),
        make_sale_event("from the future", "2026-03-15 10:00:00", "2026-01-31 23:40"),
    ]
    second_batch = [
        make_sale_event("copy", "2026-01-31 23:00:00", "2026-02-03 10:00"),
        make_sale_event("just in time", "2026-01-31 04:30:00", "2026-02-03 10:00"),
        make_sale_event("too late", "2026-01-31 04:29:59", "2026-02-03 10:00"),
    ]
    data_dir = write_tables(tmp_path / "in", {"raw_events": first_batch})
    warehouse_dir = str(tmp_path / "out")
    assert live.stream_dedup(spark, data_dir, warehouse_dir).count() == 1

    new_file = Path(data_dir, "raw_events.parquet", "later.parquet")
    pq.write_table(create_arrow_table(TABLES["raw_events"], second_batch), new_file)
    deduplicated = live.stream_dedup(spark, data_dir, warehouse_dir).collect()
    assert sorted(row.event_id for row in deduplicated) == ["just in time", "original"]
    quarantined = (
        sinks.DedupSink(Warehouse(spark, warehouse_dir)).quarantined().collect()
    )
    assert sorted(row.event_id for row in quarantined) == [
        "from the future",
        "too late",
    ]


def test_running_stream_ingests_new_files(spark, tmp_path):
    def make_stock_event(event_id, event_time, stock):
        return {
            **make_sale_event(event_id, event_time, "2026-01-09"),
            "stock_on_hand": stock,
        }

    data_dir = write_tables(
        tmp_path / "in", {"raw_events": [make_stock_event("first", "2026-01-05", "7")]}
    )
    sink = sinks.LatestStockSink(Warehouse(spark, str(tmp_path / "out")))
    query = sink.start(read_event_stream(spark, data_dir), every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert sink.read().first().stock_on_hand == 7
        new_rows = [
            make_stock_event("newer", "2026-01-06", "4"),
            make_stock_event("late", "2026-01-04", "9"),
        ]
        pq.write_table(
            create_arrow_table(TABLES["raw_events"], new_rows),
            tmp_path / "later.parquet",
        )
        (tmp_path / "later.parquet").rename(
            Path(data_dir, "raw_events.parquet", "later.parquet")
        )
        query.processAllAvailable()
        assert sink.read().first().stock_on_hand == 4
    finally:
        query.stop()


def test_every_event_is_either_aggregated_or_quarantined(spark, awkward_dir, tmp_path):
    totals_df = live.stream_daily_totals(spark, awkward_dir, str(tmp_path))
    quarantined_df = sinks.DailyTotalsSink(
        Warehouse(spark, str(tmp_path))
    ).quarantined()
    aggregated_count = sum(row.events for row in totals_df.collect())
    assert (
        aggregated_count + quarantined_df.count()
        == Inputs(spark, awkward_dir)["raw_events"].count()
    )


def test_incremental_merge_handles_interleaved_files_failure_and_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "in", {}, files=0)
    warehouse_dir = str(tmp_path / "out")
    # Each file holds every fourth row, so arrival times interleave across files.
    files = sorted(Path(awkward_dir, "raw_events.parquet").iterdir())

    def ingest_files(*new_files):
        for file in new_files:
            shutil.copy(file, Path(data_dir, "raw_events.parquet"))
        return live.incremental_event_merge(spark, data_dir, warehouse_dir)

    original_merge = MergeTable.merge

    def fail_on_march_merge(table, changes, progress):
        if list(progress) == ["202603"]:
            raise OSError("stopped")
        original_merge(table, changes, progress)

    ingest_files(files[2])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(MergeTable, "merge", fail_on_march_merge)
        ingest_files(files[0], files[3])
    stored_files = ingest_files(files[1]).inputFiles()

    result = ingest_files()
    assert sorted(result.inputFiles()) == sorted(stored_files)
    assert_matches_sql(result, "incremental_event_merge", awkward_dir)
    rejected = query_records(awkward_dir, statement("bronze_rejected_events"))
    invalid_type_count = sum(
        row["rejection_reason"] == "invalid_event_type" for row in rejected
    )
    assert (
        MergedEvents(Warehouse(spark, warehouse_dir)).quarantine.read().count()
        == invalid_type_count
        > 0
    )


def test_incremental_merge_loads_new_files_regardless_of_arrival_time(spark, tmp_path):
    def make_rows(arrived_at, units):
        invalid_event = {"arrived_at": parse_datetime(arrived_at)}
        return [
            {**make_sale_event("E1", "2026-01-05", arrived_at), "units_sold": units},
            invalid_event,
        ]

    data_dir = write_tables(
        tmp_path / "in", {"raw_events": make_rows("2026-03-06 12:00", "7")}
    )
    warehouse_dir = str(tmp_path / "out")
    new_file = Path(data_dir, "raw_events.parquet", "later.parquet")
    live.incremental_event_merge(spark, data_dir, warehouse_dir)
    new_rows = (
        make_rows("2026-01-06", "5")
        + make_rows("2026-03-06 11:59", "9")
        + make_rows("2026-03-06 12:00", "6")
    )
    pq.write_table(create_arrow_table(TABLES["raw_events"], new_rows), new_file)

    (event,) = live.incremental_event_merge(spark, data_dir, warehouse_dir).collect()
    assert (event.units_sold, event.copies, event.first_arrived_at) == (
        7,
        4,
        parse_datetime("2026-01-06"),
    )
    assert MergedEvents(Warehouse(spark, warehouse_dir)).quarantine.read().count() == 4

    pq.write_table(
        create_arrow_table(
            TABLES["raw_events"], new_rows + make_rows("2026-04-01", "1")
        ),
        new_file,
    )
    with pytest.raises(ValueError, match="changed after it was loaded"):
        live.incremental_event_merge(spark, data_dir, warehouse_dir)


@pytest.mark.parametrize(
    "sink", [sinks.DedupSink, sinks.DailyTotalsSink, sinks.LatestStockSink]
)
def test_stream_reads_source_once(spark, awkward_dir, tmp_path, sink):
    stream_df = read_event_stream(spark, awkward_dir, files_per_batch=2)
    query = sink(Warehouse(spark, str(tmp_path))).start(stream_df)
    query.awaitTermination()
    input_row_count = sum(progress.numInputRows for progress in query.recentProgress)
    assert 0 < input_row_count <= Inputs(spark, awkward_dir)["raw_events"].count()

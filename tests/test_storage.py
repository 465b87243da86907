"""Tests for CSV round trips, scratch storage and warehouse tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwarden.plans import layers
from stockwarden.sources import scratch
from stockwarden.sources.csv_files import read_raw, read_typed, write_csv
from stockwarden.sources.files import Folder
from stockwarden.sources.incremental import AppendTable, MergeTable
from stockwarden.sources.tables import read_table
from stockwarden.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_same_rows, create_df

# Generate text from characters that CSV dialects often mishandle.
SPECIAL_CHAR_TEXT = st.none() | st.text(
    alphabet='a ,"\\\n\r\t#\x00\ufeffé🙂', max_size=6
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=60, max_size=120
    )
)
@example(
    rows=[
        ("x" * 100_000, "\r\n"),
        (None, None),
        ('""', '"'),
        ("null", "\\N"),
        ("a", "b"),
    ]
)
def test_csv_round_trip_preserves_text_except_empty_becomes_null(
    spark, tmp_path_factory, rows
):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    schema = {"a": "string", "b": "string"}
    write_csv(create_df(spark, schema, [{"a": a, "b": b} for a, b in rows]), path)
    expected = [(a or None, b or None) for a, b in rows]
    assert_same_rows(read_raw(spark, path, schema).collect(), expected)


def test_unparseable_csv_values_become_null(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        "n,day,ok\n7,2026-01-05,True\nseven,2026-13-01,perhaps\n"
    )
    df = read_typed(spark, str(tmp_path), {"n": "int", "day": "date", "ok": "boolean"})
    assert [tuple(map(str, row)) for row in df.collect()] == [
        ("7", "2026-01-05", "True"),
        ("None", "None", "None"),
    ]


def test_read_raw_rejects_mismatched_csv_header(spark, tmp_path):
    (tmp_path / "table.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw(spark, str(tmp_path), ["a", "b"]).collect()


def test_read_table_handles_crlf_and_aligns_csv_columns_to_schema(spark, tmp_path):
    (tmp_path / "opening_stock.csv").write_bytes(
        b"stock,remark,node_id\r\n7,fine,DS_A\r\n"
    )
    assert read_table(spark, str(tmp_path), "opening_stock").collect() == [
        ("DS_A", None, 7)
    ]


def test_job_output_matches_for_csv_and_parquet_inputs(spark, small_dir, tmp_path):
    for name in layers.RAW_TABLES:
        write_csv(read_table(spark, small_dir, name), str(tmp_path / f"{name}.csv"))
    result_df = layers.firmware_discrepancies(spark, str(tmp_path))
    assert assert_matches_sql(result_df, "firmware_discrepancies", small_dir) > 0


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_CONF)
    stored_df = scratch.materialize(spark.range(3))
    assert stored_df.inputFiles() and all(
        checkpoint_dir in file for file in stored_df.inputFiles()
    )


def test_run_cleans_up_only_its_own_checkpoints(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.clearing_stashes(spark):
        (file,) = scratch.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
        stored_df = Warehouse(spark).replace("gold", "numbers", existing_df)
    assert not Path(urlparse(file).path).parent.exists()
    assert existing_df.count() == stored_df.count() == 3


def mock_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_shared_folder(mock_session_without_shared_dir(master))


def test_local_session_falls_back_to_local_checkpoint_dir():
    checkpoint_dir = scratch.get_shared_folder(
        mock_session_without_shared_dir("local[2]")
    )
    assert Path(checkpoint_dir.removeprefix("file:")).is_dir()


def test_replacing_table_drops_old_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    numbers_df = spark.range(4).withColumn("odd", F.col("id") % 2 == 1)
    assert not warehouse.has("gold", "numbers")
    warehouse.replace("gold", "numbers", numbers_df, odd=F.col("odd"))
    stored_df = warehouse.replace(
        "gold", "numbers", numbers_df.filter("odd"), odd=F.col("odd")
    )
    assert_same_rows(stored_df.collect(), [(1, True), (3, True)])


@pytest.mark.parametrize(
    "write, name", [("replace", "numbers"), ("export", "numbers.csv")]
)
def test_failed_overwrite_preserves_last_committed_version(
    spark, tmp_path, write, name
):
    warehouse = Warehouse(spark, str(tmp_path))
    getattr(warehouse, write)("gold", "numbers", spark.range(3))
    committed_path = warehouse.current("gold", name)
    file_contents = {file: file.read_bytes() for file in Path(committed_path).iterdir()}
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        getattr(warehouse, write)(
            "gold", "numbers", spark.range(3).selectExpr("1 DIV id AS id")
        )
    assert (
        warehouse.current("gold", name) == committed_path
        and warehouse.superseded("gold", name) == []
    )
    assert {
        file: file.read_bytes() for file in Path(committed_path).iterdir()
    } == file_contents

    getattr(warehouse, write)("gold", "numbers", spark.range(5))
    assert warehouse.superseded("gold", name) == [committed_path]


def test_write_csv_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match=f"{target.name} exists"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_replayed_batch_overwrites_only_its_own_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), {"id": "bigint"})
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read().collect(), [(0, 0), (1, 1)])


@pytest.fixture
def counters(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    schema = {"id": "bigint", "n": "bigint"}
    return MergeTable(spark, str(tmp_path), schema, sum_by_id)


def create_ones_df(spark, num_rows):
    return spark.range(num_rows).withColumn("n", F.lit(1))


def test_small_batch_merges_preserve_existing_files_and_ignore_replays(spark, counters):
    counters.merge_batch(create_ones_df(spark, 50_000), 0)
    base_files = set(counters.read().inputFiles())
    for batch_id in (1, 1, 2, 3, 4, 5, 6):
        counters.merge_batch(create_ones_df(spark, 100), batch_id)
    assert base_files < set(counters.read().inputFiles())
    assert dict(counters.read().groupBy("n").count().collect()) == {7: 100, 1: 49_900}
    # The first four small parts were compacted with the fifth.
    assert len(counters.superseded()) == 4


def test_merge_failure_before_manifest_commit_leaves_table_unchanged(
    spark, counters, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("stopped")

    counters.merge_batch(create_ones_df(spark, 2), 0)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "publish_text", simulate_crash)
        counters.merge_batch(create_ones_df(spark, 2), 1)
    assert_same_rows(counters.read().collect(), [(0, 1), (1, 1)])
    counters.merge_batch(create_ones_df(spark, 2), 1)
    assert_same_rows(counters.read().collect(), [(0, 2), (1, 2)])

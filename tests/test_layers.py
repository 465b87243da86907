"""Tests for layer runs, failure recovery, and the side outputs of jobs that write tables."""

from __future__ import annotations

import logging
import re
from datetime import date
from pathlib import Path

import pytest

from stockwarden import Policy, cli
from stockwarden.operators import root_cause, silver
from stockwarden.plans import get_all_jobs, layers, master_data, profiling, repair
from stockwarden.sources.csv_files import read_raw
from stockwarden.sources.warehouse import REPORTS, Warehouse
from stockwarden.vocabulary import RETURN
from tests.examples import make_event, make_input_tables, make_scanner
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    write_tables,
)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_failed_run_preserves_bronze_and_resumes_from_silver(
    spark, small_dir, tmp_path, monkeypatch, caplog
):
    def raise_disk_full(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patched:
        patched.setattr(silver, "silver_events", raise_disk_full)
        patched.setattr(cli, "build_session", lambda master: spark)
        assert (
            cli.main(["layers", "--data", small_dir, "--warehouse", str(tmp_path)]) == 1
        )
    assert "bronze_nodes done" in caplog.text and "silver_events failed" in caplog.text
    assert not (tmp_path / "gold").exists()

    bronze_files = list_parquet_files(tmp_path / "bronze")
    summary_df = layers.run_layers(
        spark, small_dir, str(tmp_path), layers=["silver", "gold"]
    )
    assert list_parquet_files(tmp_path / "bronze") == bronze_files
    assert_matches_sql(summary_df, "run_layers", small_dir)

    assert_matches_sql(
        layers.run_layers(spark, small_dir, str(tmp_path)), "run_layers", small_dir
    )
    warehouse = Warehouse(spark, str(tmp_path))
    for table_dir in (tmp_path / "bronze").iterdir():
        assert (
            not list_parquet_files(Path(warehouse.current("bronze", table_dir.name)))
            & bronze_files
        )

    for report in ("node_quality", "correction_counts", "quarantine_summary"):
        assert_matches_sql(warehouse.read(REPORTS, report), report, small_dir)
    assert_matches_sql(
        warehouse.read(REPORTS, "corrupt_cities"), "corrupt_city_report", small_dir
    )
    audit_df = warehouse.read("bronze", "bronze_ingestion_log")
    assert_matches_sql(audit_df, "bronze_ingestion_log", small_dir)
    assert (
        audit_df.first().run_timestamp
        == warehouse.read("bronze", "bronze_nodes").first().ingested_at
    )


def test_layers_run_from_raw_prune_partitions_for_gold_and_support_sql(
    spark, small_dir, tmp_path, monkeypatch
):
    plans = []
    original_discrepancies = root_cause.firmware_discrepancies

    def spy_discrepancies(bronze_df, *args):
        plans.append(get_physical_plan(bronze_df))
        return original_discrepancies(bronze_df, *args)

    monkeypatch.setattr(root_cause, "firmware_discrepancies", spy_discrepancies)
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "answer")
    layers.load_raw_layer(spark, small_dir, warehouse_dir)
    layers.run_layers(spark, f"{warehouse_dir}/raw", warehouse_dir)
    assert re.search(r"PartitionFilters: \[[^]]*event_month#\d+ = 202606", plans[0])
    gold_df = Warehouse(spark, warehouse_dir).read("gold", "firmware_discrepancies")
    assert assert_matches_sql(gold_df, "firmware_discrepancies", small_dir) > 0

    query = """
        SELECT firmware_version, node_id, count(*) AS discrepancies
        FROM bronze_events JOIN raw_dim_scanner USING (device_id)
        WHERE node_id = assigned_node_id AND event_month = 202606 AND any_flag
            AND firmware_version IS NOT NULL
        GROUP BY ALL
    """
    monkeypatch.setattr(cli, "build_session", lambda master: spark.newSession())
    assert (
        cli.main(["sql", query, "--warehouse", warehouse_dir, "--output", output_dir])
        == 0
    )
    result = spark.read.parquet(output_dir)
    assert_same_rows(result.collect(), gold_df.select(*result.columns).collect())


def test_unknown_layer_is_skipped_with_warning(spark, small_dir, caplog):
    with caplog.at_level(logging.WARNING):
        assert layers.run_layers(spark, small_dir, layers=["platinum"]).isEmpty()
    assert "platinum" in caplog.text


def test_layer_fails_when_upstream_table_is_missing(spark, small_dir):
    with pytest.raises(FileNotFoundError, match="bronze_events"):
        layers.run_layers(spark, small_dir, layers=["silver"])


def test_publish_master_data_exports_tables_and_reports_violations(
    spark, awkward_dir, tmp_path
):
    hierarchy_df = master_data.publish_master_data(spark, awkward_dir, str(tmp_path))
    assert len(list((tmp_path / "master").glob("dim_*.csv"))) == 5
    warehouse = Warehouse(spark, str(tmp_path))
    exported_df = read_raw(
        spark,
        warehouse.current("master", "dim_hub_hierarchy.csv"),
        hierarchy_df.columns,
    )
    assert_matches_sql(exported_df.fillna(""), "publish_master_data", awkward_dir)
    for report, statement in {
        "supplier_violations": "check_suppliers",
        "product_violations": "check_products",
        "scanner_violations": "check_scanners",
        "broken_chains": "check_hierarchy",
    }.items():
        assert_matches_sql(warehouse.read(REPORTS, report), statement, awkward_dir)
    assert not warehouse.read(REPORTS, "node_violations").isEmpty()


def test_anomaly_report_is_single_csv_with_header_and_fix_per_mode(
    spark, small_dir, tmp_path
):
    report = profiling.anomaly_report(spark, small_dir, str(tmp_path)).collect()
    assert [row.mode for row in report] == list(range(1, 26))
    assert all(row.name and row.silver_fix for row in report)
    (csv_file,) = (tmp_path / REPORTS / "anomaly_report.csv").glob("*/*.csv")
    assert csv_file.read_text().startswith('"mode","category","name"')


def test_late_events_are_written_to_separate_partition(spark, awkward_dir, tmp_path):
    stored_df = repair.split_late_events(spark, awkward_dir, str(tmp_path))
    table_dir = Warehouse(spark, str(tmp_path)).current("gold", "events_by_lateness")
    late_df = spark.read.parquet(f"{table_dir}/is_late=true")
    assert 0 < late_df.count() == stored_df.filter("processing_lag_hours > 48").count()


def test_cli_lists_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_documented_job_list_is_up_to_date():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    for name, job in get_all_jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in jobs_doc


def test_cli_runs_job_with_policy_file(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    policy_file = tmp_path / "policy.toml"
    output_dir = str(tmp_path / "result")
    policy_file.write_text("window_start = 2030-01-01\nwindow_end = 2030-01-31\n")
    args = ["--data", small_dir, "--policy", str(policy_file), "--output", output_dir]
    assert cli.main(["run", "feed_health", *args]) == 0
    health = spark.read.parquet(output_dir).first()
    assert health.before_window == health.total_rows - health.null_time


def test_cli_rejects_unsupported_job_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "null_profile", "--data", small_dir, "--seed", "1"])
    assert "takes no seed" in capsys.readouterr().err


def test_cli_requires_warehouse_for_job_that_writes_tables(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "stream_dedup", "--data", small_dir])
    assert "needs --warehouse" in capsys.readouterr().err


@pytest.mark.parametrize(
    "contradiction",
    [
        {"window_end": date(2020, 1, 1)},
        {"longest_buffer_hours": 1},
        {"outlier_deviations": -1},
        {"product_aliases": {"A": "B", "B": "C"}},
    ],
)
def test_policy_rejects_invalid_settings(contradiction):
    with pytest.raises(ValueError):
        Policy(**contradiction)


def test_sql_warehouse_registers_views_and_overwrites_on_rerun(
    spark, small_dir, tmp_path
):
    session = spark.newSession()
    warehouse_dir = str(tmp_path / "warehouse")
    tables = layers.sql_warehouse(session, small_dir, warehouse_dir).collect()
    view_by_table = {row.table_name: row.sql_name for row in tables}
    assert [row.layer for row in tables] == ["raw"] * 6 + ["bronze"] * 4 + [
        "silver",
        "gold",
    ]
    gold_df = session.table(view_by_table["firmware_discrepancies"])
    assert assert_matches_sql(gold_df, "firmware_discrepancies", small_dir) > 0
    ranking_df = session.sql(layers.FIRMWARE_RANKING, {"month": date(2026, 6, 30)})
    assert re.search(
        r"PartitionFilters: \[[^]]*= 202606", get_physical_plan(ranking_df)
    )

    # CSV converts empty strings to null, so these synthetic returns lose their reason and node ID.
    return_without_reason = make_event("E1", RETURN, rto=1, rto_reason="", device="D")
    input_tables = make_input_tables(
        return_without_reason,
        make_event("E2", RETURN, node=""),
        dim_scanner=[make_scanner("D")],
    )
    tables = layers.sql_warehouse(
        session, write_tables(tmp_path / "in", input_tables), warehouse_dir
    )
    counts_by_table = {
        row.table_name: (row.row_count, row.flagged_rows) for row in tables.collect()
    }
    assert counts_by_table == dict.fromkeys(view_by_table, (0, None)) | {
        "raw_events": (2, None),
        "dim_scanner": (1, None),
        "bronze_events": (2, 1),
        "bronze_ingestion_log": (1, None),
        "bronze_nodes": (0, 0),
        "silver_events": (2, 1),
        "firmware_discrepancies": (1, 1),
    }
    result = session.sql(
        f"SELECT * FROM {view_by_table['firmware_discrepancies']}"
    ).collect()
    assert list(map(tuple, result)) == [("v2.0.1", "DS_A", 1, 1, 1, 1)]

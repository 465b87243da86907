"""Heavy jobs scan the raw events once, even with broadcast joins disabled and skewed keys."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from stockwarden.plans import get_all_jobs
from tests.support import get_physical_plan


@pytest.fixture
def executed_plans(spark_at_scale, monkeypatch):
    """Capture the physical plan of every subsequent collect and Parquet or CSV write."""
    plans = []

    def patch_action(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(type(spark_at_scale.range(0)), "collect", lambda df: df)
    for method_name in ("parquet", "csv"):
        patch_action(DataFrameWriter, method_name, lambda writer: writer._df)
    spark_at_scale.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return plans


@pytest.mark.parametrize(
    "job",
    [
        "bronze_events",
        "silver_events",
        "silver_healed_events",
        "attribute_device",
        "anomaly_report",
    ],
)
def test_raw_events_are_scanned_once_and_sampled_at_most_once(
    spark_at_scale, awkward_dir, executed_plans, job
):
    get_all_jobs()[job](spark_at_scale, awkward_dir).collect()
    scan_counts = {True: 0, False: 0}
    for plan in executed_plans:
        scan_counts["Sample" in plan] += len(
            re.findall(r"FileScan .*raw_events\.parquet", plan)
        )
    assert scan_counts[False] == 1 and scan_counts[True] <= 1

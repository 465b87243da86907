"""Test each job against hand-computed expected results, independently of its SQL statement."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockwarden.plans import get_all_jobs
from tests.examples import EXAMPLES, Example
from tests.support import assert_same_rows, write_tables

# Jobs that use randomness, approximation or model fitting, or register views, are tested separately.
CHECKED_ELSEWHERE = {
    *("geocode_nodes", "attribute_device", "approximate_feed_profile", "pick_rows"),
    *("iterative_outlier_limits", "baseline_demand_model", "detection_recall"),
    *(
        "healing_accuracy",
        *(name for name in get_all_jobs() if name.startswith("inject_")),
    ),
    "sql_warehouse",
}


def run_and_compare(spark: SparkSession, example: Example, folder: Path) -> None:
    result_df = get_all_jobs()[example.job](spark, write_tables(folder, example.tables))
    actual_df = spark.sql(
        f"SELECT {example.shown} FROM {{rows}} WHERE {example.where}", rows=result_df
    )
    normalized_rows = [
        [str(x) if isinstance(x, date | Decimal) else x for x in row]
        for row in actual_df.collect()
    ]
    assert_same_rows(normalized_rows, example.expected)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[int, Future]]:
    """Run the selected examples concurrently, since a single example leaves most cores idle."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    indices = [
        item.callspec.params["number"]
        for item in module_items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        i: pool.submit(
            run_and_compare, spark, EXAMPLES[i], tmp_path_factory.mktemp("example")
        )
        for i in indices
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=[example.job for example in EXAMPLES]
)
def test_job_returns_expected_rows(number, outcomes):
    outcomes[number].result()


def test_every_job_has_an_example_or_dedicated_test():
    assert {example.job for example in EXAMPLES} | CHECKED_ELSEWHERE == set(
        get_all_jobs()
    )

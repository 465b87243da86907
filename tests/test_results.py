"""Tests every job against its SQL on realistic, edge-case and empty data, and at simulated scale."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from stockwarden.plans import get_all_jobs
from stockwarden.plans.sql import has_statement
from tests.support import assert_matches_sql, get_physical_plan

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]

# Together, these jobs cover every window and join that has a separate code path for hot keys.
JOBS_SPLIT_AT_SCALE = (
    *(
        "silver_events",
        "firmware_discrepancies",
        "gold_daily_sales",
        "silver_healed_events",
    ),
    *("duplicate_flags", "market_flags", "attribute_device", "publish_master_data"),
    *("value_counts", "quantity_profile", "subsecond_echoes", "session_duplicates"),
    *(
        "ghost_sales",
        "return_balance_breaks",
        "phantom_replenishment",
        "out_of_order_events",
    ),
    *("unmatched_transfers", "pair_transfers_with_sales", "grouped_outliers"),
    *(
        "iterative_outlier_limits",
        "peer_demand_divergence",
        "resequence_events",
        "stock_ledger",
    ),
    *(
        "stock_divergence",
        "allocate_replenishment",
        "rebalance_laterally",
        "stream_bronze",
    ),
    *("silver_sequenced_events", "scanner_repair_list"),
    *("recover_event_times", "revenue_without_tax"),
)


class Case(NamedTuple):
    job: str
    folder: str
    session: str = "spark"


CASES = [
    *(Case(name, "awkward_dir") for name in JOBS_WITH_SQL),
    *(Case(name, "small_dir") for name in JOBS_WITH_SQL),
    *(Case(name, "awkward_dir", "spark_at_scale") for name in JOBS_SPLIT_AT_SCALE),
    *(Case(name, "empty_dir") for name in JOBS),
]


def run_and_compare(name: str, spark: SparkSession, data_dir: str) -> int:
    result = JOBS[name](spark, data_dir)
    plan = get_physical_plan(result)
    assert not [
        slow_op
        for slow_op in ("Cartesian", "NestedLoop", "Python", "Pandas")
        if slow_op in plan
    ]
    return (
        assert_matches_sql(result, name, data_dir)
        if name in JOBS_WITH_SQL
        else len(result.collect())
    )


@pytest.fixture(scope="module")
def outcomes(request: pytest.FixtureRequest) -> Iterator[dict[Case, Future]]:
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""
    items = (item for item in request.session.items if item.module is request.module)
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case: pool.submit(
            run_and_compare,
            case.job,
            get_fixture(case.session),
            get_fixture(case.folder),
        )
        for case in (item.callspec.params["case"] for item in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(case, outcomes):
    row_count = outcomes[case].result()
    if case.folder == "awkward_dir":
        assert row_count > 0, "the awkward tables must give every job something to find"

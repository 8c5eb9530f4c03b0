"""Tests that the reports' physical plans scale to a large cluster."""

import re

import pytest

from tableferry.jobs import (
    catalog,
    offsets,
    partitioning,
    profiling,
    reconciliation,
    runs,
    snapshots,
)
from tableferry.jobs.cli import get_all_jobs
from tests.helpers import settings_of

REPORT_MODULES = [
    catalog,
    offsets,
    partitioning,
    profiling,
    reconciliation,
    runs,
    snapshots,
]
REPORT_JOBS = [
    job
    for job in get_all_jobs().values()
    if job.__module__ in {m.__name__ for m in REPORT_MODULES}
]

# Per report: the maximum shuffle count and the exact columns to scan (None skips the column check).
PLAN_BUDGETS = {
    partitioning.convert_mixed_keys: (0, None),
    partitioning.misfiled_rows: (0, {"ticket_id", "period_key", "opened_at"}),
    partitioning.key_profile: (10, set(partitioning.PARTITION_KEYS.values())),
    partitioning.granularity_options: (
        4,
        {"usage_id", "write_id", "stmt_id", "op", "used_at"},
    ),
    profiling.approx_hot_keys: (1, {"account_id"}),
    reconciliation.reconcile_partition_totals: (1, {"month_key", "amount"}),
    reconciliation.reconcile_rows: (1, None),
    runs.run_attempts: (1, None),
    snapshots.latest_snapshot: (1, None),
    snapshots.net_changes_between_snapshots: (1, None),
}


@pytest.fixture
def plan_of(spark, data_root):
    """Return a function that gets a job's physical plan with auto-broadcast joins disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 9_999,
    }

    def get_plan(job):
        with settings_of(spark, conf):
            df = job(spark, str(data_root / "sf0.001"))
            return df._jdf.queryExecution().executedPlan().toString()

    return get_plan


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_reports_avoid_cross_joins_forced_broadcasts_and_python_udfs(plan_of, job):
    assert not re.findall(
        "Cartesian|NestedLoop|BroadcastExchange|Python|InPandas", plan_of(job)
    )


@pytest.mark.parametrize("job", PLAN_BUDGETS, ids=lambda job: job.__name__)
def test_shuffles_and_columns_stay_within_budget(plan_of, job):
    plan, (max_shuffles, expected_columns) = plan_of(job), PLAN_BUDGETS[job]
    assert plan.count("Exchange ") <= max_shuffles
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert expected_columns is None or scanned_columns == expected_columns


def test_snapshot_timestamp_filter_is_pushed_down(plan_of):
    assert "LessThanOrEqual(committed_at" in plan_of(snapshots.snapshot_as_of)

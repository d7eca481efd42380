"""Physical plans of the fact-heavy jobs: no Python UDF, no Cartesian product, no single-partition window."""

from __future__ import annotations

import re

import pytest

from plancraft import jobs
from plancraft.operators.integrity import flag_violations
from plancraft.sources.tables import load_tables

FACT_JOBS = [
    "budget_variance",
    "consolidation_summary",
    "budget_detail",
    "budget_totals",
    "rollup_subtotals",
    "hierarchy_report",
    "cost_center_share_of_budget",
    "unchanged_lines_between_versions",
    "fingerprint_lines",
    "eliminate_by_reference",
    "baseline_stats",
    "moving_averages",
    "period_changes",
    "percentile_bands",
    "approx_percentile_bands",
    "match_intercompany_lines",
    "allocation_sources",
    "check_foreign_keys",
    "rejected_import_sample",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_fact_plan_stays_distributed(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A window without partition keys sends every row to one task.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"{name}: window without partition keys"
    assert "SinglePartition" not in plan


def test_fact_scan_prunes_columns(spark, small_dir):
    plan = _plan(jobs.budget_variance(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    fact_scans = [s for s in scans if "original_amount" in s]
    assert fact_scans
    for cols in fact_scans:
        names = {c.split("#")[0] for c in cols.split(",")}
        assert names <= {"budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id", "original_amount", "adjusted_amount"}


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for large tables: nothing is broadcast unless the code asks for it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_checked_rows_are_not_shuffled(spark, small_dir, no_small_tables):
    plan = _plan(flag_violations(load_tables(spark, small_dir), "budget_line_item"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_labels_go_to_the_summed_cells(spark, small_dir, no_small_tables):
    assert "SortMergeJoin" not in _plan(jobs.consolidation_summary(spark, small_dir))

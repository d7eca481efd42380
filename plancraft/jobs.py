"""Ready-to-run jobs: each takes a session and the folder of planning tables.

Every function reads the tables it needs from ``root`` and returns the result
DataFrame with the documented default parameters; the operators they call
take the parameters explicitly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancraft.operators import allocation as A
from plancraft.operators import close as CL
from plancraft.operators import consolidation as C
from plancraft.operators import forecast as FC
from plancraft.operators import hierarchy as H
from plancraft.operators import imports as I
from plancraft.operators import integrity as G
from plancraft.operators import reconciliation as X
from plancraft.operators import reporting as R
from plancraft.plans import allocation as allocation_plan
from plancraft.plans import close as close_plan
from plancraft.plans import consolidation as consolidation_plan
from plancraft.plans import forecast as forecast_plan
from plancraft.plans import imports as import_plan
from plancraft.plans import journals as journal_plan
from plancraft.plans import maintenance as maintenance_plan
from plancraft.plans import reconciliation as reconciliation_plan
from plancraft.plans.run import Run
from plancraft.session import scratch_path
from plancraft.sources.tables import PlanningTables, load_tables, stream_path
from plancraft.sources.tables import table_counts as _table_counts
from plancraft.sql_surface import SUBTREE_SHARES, keep_driver_totals
from plancraft.sql_surface import register_sql_surface as _register
from plancraft.streaming import imports as import_stream
from plancraft.streaming import summary as summary_stream

# The period the close and lock jobs act on: October 2026.
CLOSE_PERIOD_ID = 62


def _t(spark: SparkSession, root: str) -> PlanningTables:
    return load_tables(spark, root)


def _run(root: str, job: str) -> Run:
    """A run whose id is derived from the job and its input, so a rerun repeats exactly."""
    return Run(run_id=str(uuid.uuid5(uuid.NAMESPACE_URL, f"{root}|{job}")))


def _out(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, job)


# -- hierarchy ---------------------------------------------------------------

def explode_hierarchy(spark, root):
    return H.explode_hierarchy(_t(spark, root).cost_center)


def hierarchy_paths(spark, root):
    return H.hierarchy_paths(_t(spark, root).cost_center)


def hierarchy_defects(spark, root):
    return H.hierarchy_defects(_t(spark, root).cost_center)


def rollup_subtotals(spark, root):
    t = _t(spark, root)
    return H.rollup_subtotals(t.budget_line_item, t.cost_center)


def cost_centers_effective_on(spark, root):
    return H.cost_centers_effective_on(_t(spark, root).cost_center)


def cost_centers_as_of(spark, root):
    t = _t(spark, root)
    return H.cost_centers_as_of(t.cost_center, t.cost_center_history)


def version_cost_centers(spark, root):
    return maintenance_plan.version_cost_centers(_t(spark, root), _out(spark, "version_cost_centers"))


def restore_cost_centers(spark, root):
    """Cost centers taken back to the end of 2021, as new versions."""
    out = _out(spark, "restore_cost_centers")
    return maintenance_plan.restore_cost_centers(_t(spark, root), out, dt.datetime(2021, 12, 31), dt.datetime(2027, 1, 8)).select(
        "cost_center_id", "valid_from", "valid_to", "cost_center_code", "cost_center_name", "parent_cost_center_id",
        "is_active", "allocation_weight", "is_current", "change",
    )


# -- reporting ---------------------------------------------------------------

def budget_variance(spark, root):
    t = _t(spark, root)
    return R.budget_variance(t.budget_header, t.budget_line_item, t.gl_account, t.cost_center, t.fiscal_period)


def consolidation_summary(spark, root):
    t = _t(spark, root)
    return R.consolidation_summary(t.budget_line_item, t.budget_header, t.gl_account, t.cost_center, t.fiscal_period)


def budget_detail(spark, root):
    t = _t(spark, root)
    return R.budget_detail(t.budget_line_item, t.gl_account, t.cost_center, t.fiscal_period)


def budget_totals(spark, root):
    return R.budget_totals(_t(spark, root).budget_line_item)


def hierarchy_report(spark, root):
    t = _t(spark, root)
    return R.hierarchy_report(t.budget_line_item, t.cost_center)


def cost_center_share_of_budget(spark, root):
    t = _t(spark, root)
    return R.cost_center_share_of_budget(t.budget_line_item, t.gl_account)


def budget_entities(spark, root):
    t = _t(spark, root)
    return R.budget_entities(t.budget_line_item, t.cost_center)


def budget_version_lineage(spark, root):
    return R.budget_version_lineage(_t(spark, root).budget_header)


def fingerprint_lines(spark, root):
    return R.fingerprint_lines(_t(spark, root).budget_line_item)


def unchanged_lines_between_versions(spark, root):
    t = _t(spark, root)
    return R.unchanged_lines_between_versions(t.budget_header, t.budget_line_item)


def trial_balance(spark, root):
    t = _t(spark, root)
    return R.trial_balance(t.budget_line_item, t.consolidation_journal, t.consolidation_journal_line, t.gl_account)


# -- integrity ---------------------------------------------------------------

def conform_line_items(spark, root):
    t = _t(spark, root)
    return G.conform_line_items(t.budget_line_item, t.budget_header)


def check_constraints(spark, root):
    return G.check_constraints(_t(spark, root))


def check_unique_keys(spark, root):
    return G.check_unique_keys(_t(spark, root))


def check_foreign_keys(spark, root):
    return G.check_foreign_keys(_t(spark, root))


def table_counts(spark, root):
    return _table_counts(_t(spark, root))


def purge_budgets(spark, root):
    return maintenance_plan.purge_budgets(_t(spark, root), _out(spark, "purge_budgets")).report


def journal_balance_check(spark, root):
    t = _t(spark, root)
    return G.journal_balance_check(t.consolidation_journal, t.consolidation_journal_line)


def late_journal_postings(spark, root):
    t = _t(spark, root)
    return G.late_journal_postings(t.consolidation_journal, t.fiscal_period)


def load_planning_tables(spark, root):
    return maintenance_plan.load_planning_tables(_t(spark, root), _out(spark, "load_planning_tables"))


# -- consolidation -----------------------------------------------------------

def consolidated_headers(spark, root):
    return C.consolidated_headers(_t(spark, root).budget_header)


def eliminate_by_reference(spark, root):
    t = _t(spark, root)
    return C.eliminate_by_reference(t.budget_line_item, t.gl_account)


def eliminate_adjacent(spark, root):
    t = _t(spark, root)
    return C.eliminate_adjacent(t.budget_line_item, t.gl_account)


def consolidate_budgets(spark, root):
    return consolidation_plan.consolidate(_t(spark, root), _out(spark, "consolidate_budgets"), _run(root, "consolidate")).cells


def consolidate_into_group_budget(spark, root):
    """The cells of one group budget per fiscal year and scenario."""
    out = _out(spark, "consolidate_into_group_budget")
    return consolidation_plan.consolidate_groups(_t(spark, root), out, _run(root, "group")).cells.select(
        "fiscal_year", "scenario_type", *C.CELL, "amount", "source_count"
    )


# -- allocation --------------------------------------------------------------

def rule_targets(spark, root):
    t = _t(spark, root)
    return A.rule_targets(t.allocation_rule, t.cost_center)


def allocation_factors(spark, root):
    t = _t(spark, root)
    return A.allocation_factors(t.allocation_rule, t.cost_center, t.budget_line_item, t.budget_header, t.gl_account)


def rule_dependencies(spark, root):
    return A.rule_dependencies(_t(spark, root).allocation_rule)


def allocation_sources(spark, root):
    t = _t(spark, root)
    return A.allocation_sources(t.budget_header, t.budget_line_item, t.allocation_rule, t.cost_center, t.gl_account).select(
        "budget_header_id", "allocation_rule_id", "budget_line_item_id", "source_amount"
    )


def eligible_rules(spark, root):
    t = _t(spark, root)
    cand = A.allocation_candidates(t.budget_header, t.budget_line_item, t.allocation_rule, t.cost_center, t.gl_account)
    return A.eligible_rules(t.budget_header, t.allocation_rule, cand)


def run_cost_allocation(spark, root):
    """The allocated rows of every approved budget (the close writes them as lines through plans.allocation)."""
    t = _t(spark, root)
    return A.run_cost_allocation(t.budget_header, t.budget_line_item, t.allocation_rule, t.cost_center, t.gl_account)


def allocate_and_write(spark, root):
    """Every allocated row of the approved budgets, and whether it became a budget line."""
    r = allocation_plan.run_allocation(_t(spark, root), _out(spark, "allocate_and_write"), _run(root, "allocate"))
    return r.actions.select(
        "allocation_rule_id",
        F.col("source_budget_line_item_id").alias("budget_line_item_id"),
        "target_position",
        "budget_header_id",
        F.col("target_gl_account_id").alias("gl_account_id"),
        F.col("target_cost_center_id").alias("cost_center_id"),
        "fiscal_period_id",
        "share",
        "allocated_amount",
        "action",
    )


def allocation_totals(spark, root):
    return A.allocation_totals(run_cost_allocation(spark, root))


# -- forecast ----------------------------------------------------------------

def _history(t: PlanningTables) -> DataFrame:
    return FC.forecast_history(t.budget_header, t.budget_line_item, t.fiscal_period)


def baseline_stats(spark, root):
    return FC.baseline_stats(_history(_t(spark, root)))


def moving_averages(spark, root):
    return FC.moving_averages(_history(_t(spark, root)))


def period_changes(spark, root):
    return FC.period_changes(_history(_t(spark, root)))


def percentile_bands(spark, root):
    return FC.percentile_bands(_history(_t(spark, root)))


def approx_percentile_bands(spark, root):
    t = _t(spark, root)
    return FC.approx_percentile_bands(t.budget_header, t.budget_line_item)


def forecast_linear_trend(spark, root):
    t = _t(spark, root)
    return FC.forecast_linear_trend(_history(t), t.fiscal_period)


def forecast_exponential(spark, root):
    t = _t(spark, root)
    return FC.forecast_exponential(_history(t), t.fiscal_period)


def forecast_seasonal(spark, root):
    t = _t(spark, root)
    return FC.forecast_seasonal(_history(t), t.fiscal_period)


def forecast_backtest(spark, root):
    return FC.forecast_backtest(_history(_t(spark, root)))


def rolling_forecast(spark, root):
    return forecast_plan.rolling_forecast(_t(spark, root), _out(spark, "rolling_forecast"), _run(root, "forecast")).forecast


def forecast_pivot(spark, root):
    t = _t(spark, root)
    return FC.forecast_pivot(FC.rolling_forecast(_history(t), t.fiscal_period), t.fiscal_period)


def forecast_summary(spark, root):
    t = _t(spark, root)
    return FC.forecast_summary(FC.rolling_forecast(_history(t), t.fiscal_period), t.gl_account, t.fiscal_period)


def forecast_metrics(spark, root):
    t = _t(spark, root)
    h = _history(t)
    return FC.forecast_metrics(h, FC.rolling_forecast(h, t.fiscal_period))


# -- reconciliation ----------------------------------------------------------

def _pairs(t: PlanningTables) -> DataFrame:
    return X.reconcile_intercompany(t.budget_header, t.budget_line_item, t.cost_center, t.gl_account)


def reconcile_intercompany(spark, root):
    return reconciliation_plan.reconcile(_t(spark, root), _out(spark, "reconcile_intercompany"), _run(root, "reconcile")).pairs


def match_intercompany_lines(spark, root):
    t = _t(spark, root)
    return X.match_intercompany_lines(t.budget_header, t.budget_line_item, t.cost_center, t.gl_account)


def adjustment_journal(spark, root):
    t = _t(spark, root)
    r = reconciliation_plan.reconcile(t, _out(spark, "adjustment_journal"), _run(root, "reconcile"))
    return X.adjustment_journal_lines(r.pairs, t.cost_center)


def reconciliation_stats(spark, root):
    return X.reconciliation_stats(_pairs(_t(spark, root)))


def entity_summary(spark, root):
    t = _t(spark, root)
    return X.entity_summary(_pairs(t), R.budget_entities(t.budget_line_item, t.cost_center), t.budget_header)


def reverse_journals(spark, root):
    """The due reversals of auto-reversing journals, posted or held by a closed period."""
    lines = journal_plan.reverse_journals(_t(spark, root), _out(spark, "reverse_journals"), _run(root, "reverse")).lines
    return lines.select(
        "journal_line_id", "journal_id", F.col("reversal_period_id").alias("fiscal_period_id"), "gl_account_id", "cost_center_id",
        "debit_amount", "credit_amount", "local_currency_amount", "action",
    )


# -- imports -----------------------------------------------------------------

def _verdicts(t: PlanningTables) -> DataFrame:
    return I.import_verdicts(t.budget_import, t.import_batch, t.gl_account, t.cost_center, t.fiscal_period, t.budget_line_item)


def stage_import_rows(spark, root):
    return I.stage_import_rows(_t(spark, root).budget_import)


def resolve_import_keys(spark, root):
    t = _t(spark, root)
    return I.resolve_import_keys(t.budget_import, t.gl_account, t.cost_center, t.fiscal_period)


def import_budget_batches(spark, root):
    r = import_plan.import_budgets(_t(spark, root), _out(spark, "import_budget_batches"), _run(root, "import"))
    return I.import_budget_batches(r.verdicts)


def import_budget_stream(spark, root):
    """Import batches as their rows arrive on a file stream; the verdicts of every applied row."""
    return import_stream.import_stream(
        _t(spark, root), stream_path(root, "budget_import"), _out(spark, "import_budget_stream"), _run(root, "import")
    )


def refresh_consolidation_summary(spark, root):
    """The consolidation summary maintained from a stream of budget line versions."""
    t = _t(spark, root)
    dims = {n: t.table(n) for n in ("budget_header", "gl_account", "cost_center", "fiscal_period")}
    return summary_stream.refresh_consolidation_summary(
        spark, stream_path(root, "budget_line_item"), _out(spark, "refresh_consolidation_summary"), dims
    )


def import_batch_summary(spark, root):
    t = _t(spark, root)
    return I.import_batch_summary(_verdicts(t), t.import_batch)


def import_error_summary(spark, root):
    return I.import_error_summary(_verdicts(_t(spark, root)))


def rejected_import_sample(spark, root):
    return I.rejected_import_sample(_verdicts(_t(spark, root)))


# -- close -------------------------------------------------------------------

def close_checks(spark, root):
    t = _t(spark, root)
    return CL.close_checks(t.fiscal_period, t.consolidation_journal)


def active_budgets(spark, root):
    t = _t(spark, root)
    return CL.active_budgets(t.fiscal_period, t.budget_header)


def lock_period(spark, root):
    return maintenance_plan.lock_period(_t(spark, root), _out(spark, "lock_period"), CLOSE_PERIOD_ID, _run(root, "lock")).changes


def close_period(spark, root):
    """Soft close of October 2026: the step log of validation, consolidation, allocation, reconciliation and lock."""
    return close_plan.close_period(_t(spark, root), _out(spark, "close_period"), CLOSE_PERIOD_ID, _run(root, "close")).log.orderBy(
        "step_number"
    )


def close_budgets(spark, root):
    """The consolidated and allocated cells of every approved or locked budget after the closing chain."""
    return close_plan.closed_cells(close_plan.close_budgets(_t(spark, root), _out(spark, "close_budgets"), _run(root, "close")))


def close_report(spark, root):
    """The report of a hard close of October 2026 (blocked while earlier months of 2026 are open)."""
    return close_plan.close_period(
        _t(spark, root), _out(spark, "close_report"), CLOSE_PERIOD_ID, _run(root, "close"), close_type="HARD"
    ).report


def register_sql_surface(spark, root):
    """Register tables, views and functions, then compare every budget with its base through SQL alone."""
    _register(spark, _t(spark, root))
    return spark.sql(
        "SELECT v.*, p.path AS cost_center_path "
        "FROM budget_header h JOIN budget_header b ON b.budget_header_id = h.base_budget_header_id, "
        "LATERAL budget_variance(h.budget_header_id, h.base_budget_header_id, 100) v "
        "LEFT JOIN cost_center_paths p ON p.cost_center_id = v.cost_center_id"
    )


def subtree_driver_shares(spark, root):
    """Through SQL alone: each cost center below the group root with its share of its parent's drivers over all budgets."""
    _register(spark, _t(spark, root))
    keep_driver_totals(spark)
    return spark.sql(SUBTREE_SHARES)

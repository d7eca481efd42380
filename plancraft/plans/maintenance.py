"""Table maintenance runs: typed loads with quarantine, purges, period locks and cost-center versions."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancraft.operators import close as CL
from plancraft.operators import hierarchy as H
from plancraft.operators import integrity as G
from plancraft.plans.run import Run, save
from plancraft.sources.tables import PlanningTables


def load_planning_tables(tables: PlanningTables, out_dir: str, names=G.CHECKED_TABLES) -> DataFrame:
    """Write each table typed with its derived columns; violating rows go to ``quarantine/<table>``.

    A row is quarantined when it breaks a column check, holds a key value that
    another row also holds, or references a missing parent; it carries the
    names of the rules it breaks. Returns rows read, rejected and written per
    table, counted from the written tables.
    """
    counts = []
    for name in names:
        flagged = G.flag_violations(tables, name)
        good = G.derive_columns(flagged.filter(F.size("violations") == 0).drop("violations"), name)
        bad = flagged.filter(F.size("violations") > 0)
        part = ["budget_header_id"] if name == "budget_line_item" else None
        written = save(good, out_dir, name, part)
        rejected = save(bad, out_dir, f"quarantine/{name}")
        counts.append((name, written.count(), rejected.count()))
    rows = [(n, w + r, r, w) for n, w, r in counts]
    return save(
        tables.spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_rejected bigint, rows_written bigint"),
        out_dir,
        "load_counts",
    )


@dataclass
class Purge:
    report: DataFrame
    headers: DataFrame
    lines: DataFrame


def purge_budgets(tables: PlanningTables, out_dir: str, statuses=("REJECTED", "ARCHIVED")) -> Purge:
    """Write ``budget_header`` and ``budget_line_item`` without budgets in ``statuses`` and their lines."""
    report, headers, lines = G.purge_budgets(tables.budget_header, tables.budget_line_item, statuses)
    report = save(report, out_dir, "purged")
    return Purge(report, save(headers, out_dir, "budget_header"), save(lines, out_dir, "budget_line_item", ["budget_header_id"]))


@dataclass
class Lock:
    changes: DataFrame
    periods: DataFrame
    headers: DataFrame


def lock_period(tables: PlanningTables, out_dir: str, period_id: int, run: Run) -> Lock:
    """Close ``period_id`` and lock every approved budget covering it; write both tables."""
    changes = save(CL.lock_changes(tables.fiscal_period, tables.budget_header, period_id), out_dir, "changes")
    periods, headers = CL.apply_lock(tables.fiscal_period, tables.budget_header, period_id, run.user_id, run.timestamp)
    return Lock(changes, save(periods, out_dir, "fiscal_period"), save(headers, out_dir, "budget_header"))


def version_cost_centers(tables: PlanningTables, out_dir: str) -> DataFrame:
    """Write the merged system-time version table of cost centers."""
    return save(H.version_cost_centers(tables.cost_center, tables.cost_center_history), out_dir, "cost_center_versions", ["is_current"])


def restore_cost_centers(tables: PlanningTables, out_dir: str, restore_at: dt.datetime, change_time: dt.datetime) -> DataFrame:
    """Write the version table after all cost centers that existed at ``restore_at`` went back to their values of then."""
    columns = tables.cost_center.columns
    versions = H.version_cost_centers(tables.cost_center, tables.cost_center_history, columns)
    return save(H.apply_changes(versions, H.past_state(versions, restore_at), change_time), out_dir, "cost_center_versions")

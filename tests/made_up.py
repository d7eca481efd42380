"""Planning tables from a few rows made up for a test; columns that a row leaves out are null."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plancraft.schemas import PLANNING_TABLES, SCHEMAS
from plancraft.sources.tables import PlanningTables

DEFAULTS = {
    "cost_center": {"is_active": True, "effective_from_date": dt.date(2020, 1, 1), "allocation_weight": Decimal(1), "cost_center_name": "n"}
    | {"valid_from": dt.datetime(2020, 1, 1), "valid_to": dt.datetime(9999, 12, 31)},
    "gl_account": {"is_active": True, "is_budgetable": True, "intercompany_flag": False},
    "budget_line_item": {"adjusted_amount": Decimal(0), "is_allocated": False, "last_modified_date_time": dt.datetime(2026, 1, 1)},
    "allocation_rule": {"is_active": True, "effective_from_date": dt.date(2020, 1, 1), "rounding_method": "NEAREST", "rounding_precision": 2},
    "budget_header": {"status_code": "APPROVED", "version_number": 1, "fiscal_year": 2026, "start_period_id": 1, "end_period_id": 12}
    | {"budget_name": "b", "scenario_type": "BASE", "budget_type": "ANNUAL"},
    "consolidation_journal": {"status_code": "POSTED", "is_auto_reverse": False, "is_reversed": False},
    "fiscal_period": {"is_closed": False, "is_adjustment_period": False},
}


def planning_tables(spark, **tables: list[dict]) -> PlanningTables:
    """Tables with the given rows; all others are empty."""
    frames = {}
    for name in PLANNING_TABLES:
        columns = SCHEMAS[name].fieldNames()
        rows = [DEFAULTS.get(name, {}) | row for row in tables.get(name, [])]
        assert all(set(r) <= set(columns) for r in rows)
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name]).select(*map(F.col, columns))
    return PlanningTables(spark, "made-up", frames)

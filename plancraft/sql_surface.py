"""SQL access to the planning tables, the two standing views and the four planning functions.

After ``register_sql_surface`` a SQL user can query every planning table by
name, the views ``budget_consolidation_summary`` and ``allocation_rule_targets``
(plus ``cost_center_hierarchy`` and ``cost_center_paths``), and call

- ``budget_variance(comparison_id, base_id, threshold_pct)``: table function,
  cell-by-cell variance of any two budgets;
- ``explode_cost_center_hierarchy(root_id, max_depth, include_inactive, as_of)``:
  table function, the tree below a root or all of them; every parameter has a default;
- ``allocation_factor(source_id, target_id, basis, budget_id, period_id)``:
  scalar factor of any two cost centers, over all budgets where ``budget_id`` is
  NULL, and 0 where it is undefined;
- ``cost_center_path(cost_center_id)``: scalar name path of a cost center.

Views are lazy DataFrame plans; the functions are SQL functions over them, so
every call is planned by Catalyst like any other query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from plancraft.functions.money import final_amount
from plancraft.operators import allocation as A
from plancraft.operators import hierarchy as H
from plancraft.operators import reporting as R
from plancraft.schemas import PLANNING_TABLES
from plancraft.session import cut_lineage
from plancraft.sources.tables import PlanningTables

VARIANCE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION budget_variance(comparison_id BIGINT, base_id BIGINT, threshold_pct DOUBLE)
RETURNS TABLE (
    comparison_budget_id BIGINT, base_budget_id BIGINT, gl_account_id BIGINT, account_number STRING, account_type STRING,
    cost_center_id BIGINT, cost_center_code STRING, fiscal_period_id BIGINT, fiscal_year INT, fiscal_month INT,
    base_amount DECIMAL(19,4), comparison_amount DECIMAL(19,4), variance DECIMAL(19,4), variance_pct DECIMAL(18,2),
    status STRING, is_flagged BOOLEAN)
RETURN
SELECT comparison_id, base_id, c.gl_account_id, a.account_number, a.account_type, c.cost_center_id, cc.cost_center_code,
       c.fiscal_period_id, p.fiscal_year, p.fiscal_month, c.base_amount, c.comparison_amount,
       CAST(c.comparison_amount - c.base_amount AS DECIMAL(19,4)),
       CAST(round(try_divide((c.comparison_amount - c.base_amount) * 100, nullif(c.base_amount, 0)), 2) AS DECIMAL(18,2)),
       CASE WHEN c.comparison_amount > c.base_amount THEN 'FAVORABLE'
            WHEN c.comparison_amount < c.base_amount THEN 'UNFAVORABLE' ELSE 'ON_TARGET' END,
       coalesce(abs(try_divide((c.comparison_amount - c.base_amount) * 100, nullif(c.base_amount, 0))) > threshold_pct, false)
FROM (
    SELECT gl_account_id, cost_center_id, fiscal_period_id,
           CAST(sum(b) AS DECIMAL(19,4)) AS base_amount, CAST(sum(m) AS DECIMAL(19,4)) AS comparison_amount
    FROM (
        SELECT gl_account_id, cost_center_id, fiscal_period_id,
               CASE WHEN budget_header_id = base_id THEN final_amount ELSE 0 END AS b,
               CASE WHEN budget_header_id = comparison_id THEN final_amount ELSE 0 END AS m
        FROM budget_cells
        WHERE budget_header_id IN (comparison_id, base_id)
    ) s
    GROUP BY gl_account_id, cost_center_id, fiscal_period_id
) c
LEFT JOIN gl_account a ON a.gl_account_id = c.gl_account_id
LEFT JOIN cost_center cc ON cc.cost_center_id = c.cost_center_id
LEFT JOIN fiscal_period p ON p.fiscal_period_id = c.fiscal_period_id
"""

# Spark ends a recursion after spark.sql.cteRecursionRowLimit rows (a million); raise it for larger trees.
HIERARCHY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION explode_cost_center_hierarchy(
    root_id BIGINT DEFAULT NULL, max_depth INT DEFAULT 10, include_inactive BOOLEAN DEFAULT false, as_of DATE DEFAULT DATE'2026-12-31')
RETURNS TABLE (cost_center_id BIGINT, parent_cost_center_id BIGINT, level INT, name_path STRING, sort_path STRING,
               cumulative_weight DOUBLE, is_leaf BOOLEAN, child_count BIGINT)
RETURN
WITH RECURSIVE nodes AS (
    SELECT cost_center_id AS id, parent_cost_center_id AS parent, cost_center_name AS name, CAST(allocation_weight AS DOUBLE) AS weight,
           lpad(cost_center_id, greatest(10, length(cost_center_id)), '0') AS sort_id
    FROM cost_center
    WHERE (is_active OR explode_cost_center_hierarchy.include_inactive)
      AND effective_from_date <= explode_cost_center_hierarchy.as_of
      AND (effective_to_date IS NULL OR effective_to_date >= explode_cost_center_hierarchy.as_of)
),
walk MAX RECURSION LEVEL 10000 AS (
    SELECT id, CAST(NULL AS BIGINT) AS parent, 0 AS level, name AS name_path, sort_id AS sort_path, weight AS cumulative, array(id) AS seen
    FROM nodes
    WHERE id = explode_cost_center_hierarchy.root_id OR (explode_cost_center_hierarchy.root_id IS NULL AND parent IS NULL)
    UNION ALL
    SELECT n.id, n.parent, w.level + 1, concat(w.name_path, ' > ', n.name), concat(w.sort_path, '/', n.sort_id), w.cumulative * n.weight,
           array_append(w.seen, n.id)
    FROM walk w JOIN nodes n ON n.parent = w.id
    WHERE w.level < explode_cost_center_hierarchy.max_depth AND NOT array_contains(w.seen, n.id)
)
SELECT w.id, w.parent, w.level, w.name_path, w.sort_path, w.cumulative, c.parent IS NULL, coalesce(e.n, 0)
FROM walk w
LEFT JOIN (SELECT DISTINCT parent FROM nodes) c ON c.parent = w.id
LEFT JOIN (SELECT parent, count(*) AS n FROM walk GROUP BY parent) e ON e.parent = w.id
"""

FACTOR_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION allocation_factor(source_id BIGINT, target_id BIGINT, basis STRING, budget_id BIGINT, period_id BIGINT)
RETURNS DECIMAL(18,10)
RETURN coalesce(TRY_CAST(round(CASE upper(basis)
    WHEN 'HEADCOUNT' THEN
        (SELECT max(allocation_weight) FROM cost_center WHERE cost_center_id = target_id AND is_active)
        / (SELECT nullif(max(weight), 0) FROM active_children WHERE parent_id = source_id)
    WHEN 'REVENUE' THEN
        (SELECT max(rev) FROM driver_totals WHERE cost_center_id = target_id AND fiscal_period_id = period_id AND budget = coalesce(budget_id, -1))
        / (SELECT nullif(max(rev), 0) FROM family_driver_totals WHERE parent_id = source_id AND fiscal_period_id = period_id AND budget = coalesce(budget_id, -1))
    WHEN 'EXPENSE' THEN
        (SELECT max(exp) FROM driver_totals WHERE cost_center_id = target_id AND fiscal_period_id = period_id AND budget = coalesce(budget_id, -1))
        / (SELECT nullif(max(exp), 0) FROM family_driver_totals WHERE parent_id = source_id AND fiscal_period_id = period_id AND budget = coalesce(budget_id, -1))
    WHEN 'EQUAL' THEN 1 / (SELECT nullif(CAST(max(n) AS DECIMAL(20,0)), 0) FROM active_children WHERE parent_id = source_id)
    END, 10) AS DECIMAL(18,10)), 0)
"""

#: Views that ``allocation_factor`` reads. Budget -1 stands for all budgets together.
DRIVER_VIEWS = {
    "active_children": """
        SELECT parent_cost_center_id AS parent_id, sum(allocation_weight) AS weight, count(*) AS n
        FROM cost_center WHERE is_active AND parent_cost_center_id IS NOT NULL GROUP BY parent_cost_center_id""",
    "driver_totals": """
        SELECT coalesce(l.budget_header_id, -1) AS budget, fiscal_period_id, cost_center_id,
               CAST(sum(CASE WHEN account_type = 'R' THEN final_amount END) AS DECIMAL(19,4)) AS rev,
               CAST(sum(CASE WHEN account_type = 'X' THEN final_amount END) AS DECIMAL(19,4)) AS exp
        FROM budget_cells l JOIN gl_account a ON a.gl_account_id = l.gl_account_id AND a.account_type IN ('R', 'X')
        GROUP BY GROUPING SETS ((l.budget_header_id, fiscal_period_id, cost_center_id), (fiscal_period_id, cost_center_id))""",
    "family_driver_totals": """
        SELECT budget, fiscal_period_id, parent_id, CAST(sum(rev) AS DECIMAL(19,4)) AS rev, CAST(sum(exp) AS DECIMAL(19,4)) AS exp
        FROM (SELECT cost_center_id AS parent_id, cost_center_id FROM cost_center
              UNION ALL SELECT parent_cost_center_id, cost_center_id FROM cost_center WHERE parent_cost_center_id IS NOT NULL) f
        JOIN driver_totals USING (cost_center_id) GROUP BY budget, fiscal_period_id, parent_id""",
}

#: Each cost center below a root with its share of its parent's drivers over all budgets, per fiscal period.
SUBTREE_SHARES = """
SELECT h.cost_center_id, p.fiscal_period_id, h.parent_cost_center_id, h.level,
       allocation_factor(h.parent_cost_center_id, h.cost_center_id, 'HEADCOUNT', NULL, p.fiscal_period_id) AS headcount_factor,
       allocation_factor(h.parent_cost_center_id, h.cost_center_id, 'REVENUE', NULL, p.fiscal_period_id) AS revenue_factor,
       allocation_factor(h.parent_cost_center_id, h.cost_center_id, 'EXPENSE', NULL, p.fiscal_period_id) AS expense_factor,
       allocation_factor(h.parent_cost_center_id, h.cost_center_id, 'EQUAL', NULL, p.fiscal_period_id) AS equal_factor
FROM explode_cost_center_hierarchy(root_id => 1, include_inactive => true, as_of => DATE'2025-12-31') h CROSS JOIN fiscal_period p
WHERE h.level > 0
"""

PATH_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION cost_center_path(id BIGINT)
RETURNS STRING
RETURN SELECT max(path) FROM cost_center_paths WHERE cost_center_id = id
"""


def keep_driver_totals(spark: SparkSession) -> None:
    """Compute the totals behind ``allocation_factor`` once, for queries that call it for many pairs.

    Otherwise every call in a query sums the budget lines again. Lines that
    arrive later count only after the surface is registered anew.
    """
    for name in ("driver_totals", "family_driver_totals"):
        cut_lineage(spark.sql(DRIVER_VIEWS[name])).createOrReplaceTempView(name)


def register_sql_surface(spark: SparkSession, tables: PlanningTables) -> list[str]:
    """Register tables, views and functions in the session; returns the registered names."""
    for name in PLANNING_TABLES:
        tables.table(name).createOrReplaceTempView(name)
    views = {
        "budget_consolidation_summary": R.consolidation_summary(
            tables.budget_line_item, tables.budget_header, tables.gl_account, tables.cost_center, tables.fiscal_period
        ),
        "allocation_rule_targets": A.rule_targets(tables.allocation_rule, tables.cost_center),
        "cost_center_hierarchy": H.explode_hierarchy(tables.cost_center),
        "cost_center_paths": H.hierarchy_paths(tables.cost_center),
        "budget_cells": tables.budget_line_item.select(
            "budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id", final_amount().alias("final_amount")
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, query in DRIVER_VIEWS.items():
        spark.sql(query).createOrReplaceTempView(name)
    for ddl in (VARIANCE_FUNCTION, HIERARCHY_FUNCTION, FACTOR_FUNCTION, PATH_FUNCTION):
        spark.sql(ddl)
    return [*PLANNING_TABLES, *views, *DRIVER_VIEWS, "budget_variance", "explode_cost_center_hierarchy", "allocation_factor", "cost_center_path"]

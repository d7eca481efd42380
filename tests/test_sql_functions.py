"""SQL functions with parameters against the operators they stand for."""

from __future__ import annotations

import datetime as dt

from plancraft.operators.hierarchy import explode_hierarchy
from plancraft.sources.tables import load_tables
from plancraft.sql_surface import register_sql_surface
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir


def test_hierarchy_function_takes_all_parameters(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    register_sql_surface(spark, t)
    day = dt.date(2024, 6, 30)
    for call, options in (
        ("", {}),
        ("root_id => 2, max_depth => 1", {"root_id": 2, "max_depth": 1}),
        ("include_inactive => true, as_of => DATE'2024-06-30'", {"include_inactive": True, "as_of": day}),
    ):
        expected = rows_of_spark(explode_hierarchy(t.cost_center, **options))
        got = rows_of_spark(spark.sql(f"SELECT * FROM explode_cost_center_hierarchy({call})"))
        assert got == expected, diff(expected, got)


def test_factor_of_one_budget_and_of_pairs_without_any(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    register_sql_surface(spark, t)
    from plancraft import jobs

    row = jobs.allocation_factors(spark, data_dir("sf0.1")).filter("revenue_factor > 0 and revenue_factor < 1").first()
    ids = ", ".join(str(row[c]) for c in ("source_cost_center_id", "target_cost_center_id"))
    budget, period = row["budget_header_id"], row["fiscal_period_id"]
    got = spark.sql(
        f"SELECT allocation_factor({ids}, 'revenue', {budget}, {period}), allocation_factor(-1, -2, 'EQUAL', NULL, {period}), allocation_factor({ids}, 'AREA', {budget}, {period})"
    ).first()
    assert tuple(got) == (row["revenue_factor"], 0, 0)

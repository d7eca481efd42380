"""Numbers that must differ, text that must not parse, and trees whose root lies in a ring, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from plancraft.functions.codes import parse_amount_text, parse_int_text
from plancraft.operators.consolidation import consolidated_headers
from plancraft.operators.hierarchy import explode_hierarchy
from tests.made_up import planning_tables


def test_versions_of_consolidated_headers_differ(spark):
    headers = [{"budget_header_id": i, "budget_code": "A", "version_number": v} for i, v in ((5, 2), (6, 1), (7, 3))]
    headers += [{"budget_header_id": 8, "budget_code": "A_CONSOL_20270108", "version_number": 4, "status_code": "DRAFT"}]
    t = planning_tables(spark, budget_header=headers)
    got = {r["source_budget_header_id"]: r["version_number"] for r in consolidated_headers(t.budget_header).collect()}
    assert got == {6: 5, 5: 6, 7: 7}


def test_numbers_end_with_their_last_digit(spark):
    texts = spark.createDataFrame([("2026\n",), ("2026",), ("-5",), ("1.25\n",)], "t string")
    got = [tuple(r) for r in texts.select(parse_int_text("t"), parse_amount_text("t").cast("double")).collect()]
    assert got == [(None, None), (2026, 2026.0), (-5, -5.0), (None, None)]


def test_tree_from_a_root_inside_a_ring(spark):
    # 1 -> 2 -> ... -> 6 -> 1, with 7 below 4 and 8 below itself.
    parents = {i: (i - 2) % 6 + 1 for i in range(1, 7)} | {7: 4, 8: 8}
    t = planning_tables(spark, cost_center=[{"cost_center_id": i, "cost_center_code": str(i), "parent_cost_center_id": p} for i, p in parents.items()])
    for root in (1, 3, 8):
        level, at = {root: 0}, [root]
        while at:
            at = [c for p in at for c, q in parents.items() if q == p and c not in level and not level.update({c: level[p] + 1})]
        got = {r["cost_center_id"]: r["level"] for r in explode_hierarchy(t.cost_center, root_id=root).collect()}
        assert got == level
    assert explode_hierarchy(t.cost_center).filter(F.lit(True)).isEmpty()

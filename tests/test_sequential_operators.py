"""Set-based rewrites of sequential logic checked against plain sequential code on the real tables."""

from __future__ import annotations

from collections import defaultdict

from plancraft import jobs
from plancraft.operators import consolidation as C
from plancraft.operators import hierarchy as H
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir


def _final(r):
    return (r["original_amount"] or 0) + (r["adjusted_amount"] or 0)


def test_adjacent_elimination_matches_sequential_scan(spark):
    folder = data_dir("odd")
    t = load_tables(spark, folder)
    ic = {r["gl_account_id"] for r in t.gl_account.filter("intercompany_flag").collect()}
    per_budget = defaultdict(list)
    for r in t.budget_line_item.collect():
        if r["gl_account_id"] in ic:
            per_budget[r["budget_header_id"]].append(r)
    expected = {}
    for budget, rows in per_budget.items():
        rows.sort(key=lambda r: (r["gl_account_id"], r["cost_center_id"], r["fiscal_period_id"], r["budget_line_item_id"]))
        i, pair = 0, 0
        while i < len(rows) - 1:
            a, b = _final(rows[i]), _final(rows[i + 1])
            if a != 0 and a + b == 0:
                pair += 1
                expected[rows[i]["budget_line_item_id"]] = (budget, pair, a)
                expected[rows[i + 1]["budget_line_item_id"]] = (budget, pair, b)
                i += 2
            else:
                i += 1
    got = {
        r["budget_line_item_id"]: (r["budget_header_id"], r["pair_number"], r["elimination_amount"])
        for r in jobs.eliminate_adjacent(spark, folder).collect()
    }
    assert got == expected


def test_reference_elimination_matches_pairwise_definition(spark, small_dir):
    t = load_tables(spark, small_dir)
    ic = {r["gl_account_id"] for r in t.gl_account.filter("intercompany_flag").collect()}
    rows = [r for r in t.budget_line_item.collect() if r["gl_account_id"] in ic and r["source_reference"] is not None]
    keys = {(r["budget_header_id"], r["fiscal_period_id"], r["source_reference"], _final(r)) for r in rows}
    expected = {
        r["budget_line_item_id"]
        for r in rows
        if (r["budget_header_id"], r["fiscal_period_id"], r["source_reference"], -_final(r)) in keys
    }
    got = {r["budget_line_item_id"] for r in C.eliminate_by_reference(t.budget_line_item, t.gl_account).collect()}
    assert got == expected


def _walk_reason(node, nodes, ok, max_depth):
    seen, cur, depth, excluded = set(), node, 0, False
    while True:
        if cur not in nodes:
            return "ORPHAN"
        if cur in seen:
            return "CYCLE"
        seen.add(cur)
        excluded = excluded or not ok[cur]
        parent = nodes[cur]
        if parent is None:
            if excluded:
                return "EXCLUDED"
            return "TOO_DEEP" if depth > max_depth else None
        cur, depth = parent, depth + 1


def test_hierarchy_defects_match_walk_up(spark):
    import datetime as dt

    for scale in ("sf0.01", "odd"):
        t = load_tables(spark, data_dir(scale))
        rows = t.cost_center.collect()
        as_of = dt.date(2026, 12, 31)
        nodes = {r["cost_center_id"]: r["parent_cost_center_id"] for r in rows}
        ok = {
            r["cost_center_id"]: bool(
                r["is_active"] and r["effective_from_date"] <= as_of and (r["effective_to_date"] is None or r["effective_to_date"] >= as_of)
            )
            for r in rows
        }
        expected = {}
        for r in rows:
            reason = _walk_reason(r["cost_center_id"], nodes, ok, 10)
            if reason:
                expected[r["cost_center_id"]] = reason
        got = {r["cost_center_id"]: r["reason"] for r in H.hierarchy_defects(t.cost_center).collect()}
        reached = {r["cost_center_id"] for r in H.explode_hierarchy(t.cost_center).collect()}
        assert got == expected
        assert reached.isdisjoint(got) and reached | set(got) == set(nodes)


def test_rule_dependencies_match_walk(spark, small_dir):
    import datetime as dt

    for scale in ("sf0.1", "odd"):
        t = load_tables(spark, data_dir(scale))
        rules = {r["allocation_rule_id"]: r for r in t.allocation_rule.collect()}
        as_of = dt.date(2026, 12, 31)
        expected = {}
        for rid, r in rules.items():
            if not (r["is_active"] and r["effective_from_date"] <= as_of and (r["effective_to_date"] is None or r["effective_to_date"] >= as_of)):
                continue
            visited, cur = [rid], rid
            for d in range(1, 11):
                nxt = rules[cur]["depends_on_rule_id"]
                if nxt is None or nxt not in rules:
                    break
                if nxt in visited:
                    if nxt == rid:
                        expected.setdefault((rid, rid), d)
                    break
                expected.setdefault((rid, nxt), d)
                visited.append(nxt)
                cur = nxt
        got = {(r[0], r[1]): r[2] for r in jobs.rule_dependencies(spark, data_dir(scale)).collect()}
        assert got == expected

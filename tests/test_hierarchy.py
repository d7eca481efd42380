"""Tree walks against plain recursive Python over the same cost centers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from plancraft import jobs
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir

AS_OF = dt.date(2026, 12, 31)


def _qualifies(r):
    return bool(r["is_active"] and r["effective_from_date"] <= AS_OF and (r["effective_to_date"] is None or r["effective_to_date"] >= AS_OF))


def _tree(rows, max_depth=10):
    children = defaultdict(list)
    for r in rows:
        if r["parent_cost_center_id"] is not None:
            children[r["parent_cost_center_id"]].append(r)
    out = {}

    def visit(r, level, names, ids, weight):
        names, ids = names + [r["cost_center_name"]], ids + [r["cost_center_id"]]
        weight = weight * float(r["allocation_weight"])
        out[r["cost_center_id"]] = {
            "parent": r["parent_cost_center_id"], "level": level, "names": " > ".join(names),
            "sort": "/".join(str(i).zfill(10) for i in ids), "weight": weight,
            "leaf": not any(_qualifies(c) for c in children[r["cost_center_id"]]),
        }
        if level < max_depth:
            for c in children[r["cost_center_id"]]:
                if _qualifies(c):
                    visit(c, level + 1, names, ids, weight)

    for r in rows:
        if r["parent_cost_center_id"] is None and _qualifies(r):
            visit(r, 0, [], [], 1.0)
    counts = defaultdict(int)
    for node in out.values():
        if node["parent"] is not None:
            counts[node["parent"]] += 1
    return out, counts


def test_explode_hierarchy_matches_recursive_walk(spark):
    for scale in ("sf0.1", "odd"):
        rows = load_tables(spark, data_dir(scale)).cost_center.collect()
        expected, counts = _tree(rows)
        got = {r["cost_center_id"]: r for r in jobs.explode_hierarchy(spark, data_dir(scale)).collect()}
        assert set(got) == set(expected)
        for cid, e in expected.items():
            g = got[cid]
            assert (g["parent_cost_center_id"], g["level"], g["name_path"], g["sort_path"], g["is_leaf"], g["child_count"]) == (
                e["parent"], e["level"], e["names"], e["sort"], e["leaf"], counts[cid]
            )
            assert abs(g["cumulative_weight"] - e["weight"]) <= 1e-12


def test_hierarchy_paths_follow_parents(spark):
    rows = load_tables(spark, data_dir("odd")).cost_center.collect()
    by_id = {r["cost_center_id"]: r for r in rows}
    got = {r["cost_center_id"]: (r["path"], r["depth"]) for r in jobs.hierarchy_paths(spark, data_dir("odd")).collect()}
    for r in rows:
        names, cur = [r["cost_center_name"]], r
        while len(names) < 20 and cur["parent_cost_center_id"] in by_id:
            cur = by_id[cur["parent_cost_center_id"]]
            names.append(cur["cost_center_name"])
        assert got[r["cost_center_id"]] == (" > ".join(reversed(names)), len(names))


def test_rollup_subtotals_sum_descendants(spark):
    folder = data_dir("sf0.01")
    t = load_tables(spark, folder)
    tree, _ = _tree(t.cost_center.collect())
    ancestors = {cid: [int(x) for x in node["sort"].split("/")] for cid, node in tree.items()}
    own, sub, count = defaultdict(Decimal), defaultdict(Decimal), defaultdict(int)
    for r in t.budget_line_item.select("budget_header_id", "cost_center_id", "original_amount", "adjusted_amount").collect():
        if r[1] not in ancestors:
            continue
        f = r[2] + r[3]
        own[(r[0], r[1])] += f
        for a in ancestors[r[1]]:
            sub[(r[0], a)] += f
            count[(r[0], a)] += 1
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.rollup_subtotals(spark, folder).collect()}
    assert got == {k: (own.get(k, Decimal(0)), sub[k], count[k]) for k in count}

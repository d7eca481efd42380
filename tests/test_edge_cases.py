"""Edge cases on small made-up tables: every defect reason, zero and NULL-reference eliminations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plancraft.operators import consolidation as C
from plancraft.operators import hierarchy as H
from plancraft.schemas import SCHEMAS

D0 = dt.date(2020, 1, 1)


def _cc(spark, rows):
    full = []
    for cid, parent, active, weight in rows:
        full.append({f.name: None for f in SCHEMAS["cost_center"].fields} | {
            "cost_center_id": cid, "cost_center_code": f"E{cid:02d}-{cid}", "cost_center_name": f"node {cid}",
            "parent_cost_center_id": parent, "is_active": active, "effective_from_date": D0,
            "allocation_weight": Decimal(weight),
        })
    return spark.createDataFrame(full, SCHEMAS["cost_center"])


def test_defect_reasons(spark):
    # Made-up forest: a clean chain 1-2-3, an inactive node 4 with child 5, an orphan 6 (parent 99),
    # a two-node cycle 7<->8 with child 9, a chain 10..22 deeper than ten below root 10,
    # and an inactive node 23 whose parent is the orphan 6 (the walk ends at no row).
    rows = [(1, None, True, "1"), (2, 1, True, "0.5"), (3, 2, True, "0.5"), (4, 1, False, "1"), (5, 4, True, "1"),
            (6, 99, True, "1"), (7, 8, True, "1"), (8, 7, True, "1"), (9, 7, True, "1"), (10, None, True, "1")]
    rows += [(i, i - 1, True, "1") for i in range(11, 23)]
    rows += [(23, 6, False, "1")]
    cc = _cc(spark, rows)
    got = {r["cost_center_id"]: r["reason"] for r in H.hierarchy_defects(cc).collect()}
    assert got == {4: "EXCLUDED", 5: "EXCLUDED", 6: "ORPHAN", 7: "CYCLE", 8: "CYCLE", 9: "CYCLE", 21: "TOO_DEEP", 22: "TOO_DEEP", 23: "ORPHAN"}
    tree = {r["cost_center_id"]: r for r in H.explode_hierarchy(cc).collect()}
    assert set(tree) == {1, 2, 3} | set(range(10, 21))
    assert tree[3]["cumulative_weight"] == 0.25 and tree[3]["level"] == 2 and tree[3]["is_leaf"]
    assert tree[1]["child_count"] == 1 and not tree[1]["is_leaf"]
    below = {r["cost_center_id"]: r["level"] for r in H.explode_hierarchy(cc, root_id=11, max_depth=4).collect()}
    assert below == {11 + i: i for i in range(5)}
    assert tree[20]["level"] == 10 and not tree[20]["is_leaf"] and tree[20]["child_count"] == 0


def test_reference_elimination_edges(spark):
    accounts = spark.createDataFrame([(1, True), (2, False)], "gl_account_id bigint, intercompany_flag boolean")
    schema = (
        "budget_line_item_id bigint, budget_header_id bigint, gl_account_id bigint, cost_center_id bigint, "
        "fiscal_period_id bigint, original_amount decimal(19,4), adjusted_amount decimal(19,4), source_reference string"
    )
    rows = [
        (1, 1, 1, 10, 5, Decimal("100"), Decimal("0"), "R1"),     # +a
        (2, 1, 1, 11, 5, Decimal("-100"), Decimal("0"), "R1"),    # -a
        (3, 1, 1, 12, 5, Decimal("60"), Decimal("40"), "R1"),     # +a again (final 100): eliminated as well
        (4, 1, 1, 13, 5, Decimal("0"), Decimal("0"), "R2"),       # zero matches itself
        (5, 1, 1, 14, 5, Decimal("50"), Decimal("0"), None),      # no reference never matches
        (6, 1, 1, 15, 5, Decimal("-50"), Decimal("0"), None),
        (7, 1, 1, 16, 6, Decimal("-100"), Decimal("0"), "R1"),    # another period
        (8, 1, 2, 17, 5, Decimal("-100"), Decimal("0"), "R1"),    # not an intercompany account
        (9, 2, 1, 18, 5, Decimal("-100"), Decimal("0"), "R1"),    # another budget
        (10, 1, 1, 19, 5, Decimal("-100"), Decimal("0"), "r1"),   # references are case-sensitive
    ]
    lines = spark.createDataFrame(rows, schema)
    got = {r["budget_line_item_id"]: r["elimination_amount"] for r in C.eliminate_by_reference(lines, accounts).collect()}
    assert got == {1: Decimal("100.0000"), 2: Decimal("-100.0000"), 3: Decimal("100.0000"), 4: Decimal("0.0000")}


def _walk_dependencies(deps, active):
    expected = {}
    for rid in active:
        visited, cur = [rid], rid
        for d in range(1, 11):
            nxt = deps.get(cur)
            if nxt is None or nxt not in deps:
                break
            if nxt in visited:
                if nxt == rid:
                    expected.setdefault((rid, rid), d)
                break
            expected.setdefault((rid, nxt), d)
            visited.append(nxt)
            cur = nxt
    return expected


def test_version_lineage_long_chains_and_loops(spark):
    from plancraft.operators.reporting import budget_version_lineage

    # Made-up versions: a chain of 40 (k based on k - 1), a loop 100 -> 101 -> 102 -> 100 with 103 based on 101,
    # a budget based on itself (200) and one based on a missing budget (300).
    bases = {1: None} | {k: k - 1 for k in range(2, 41)} | {100: 101, 101: 102, 102: 100, 103: 101, 200: 200, 300: 999}
    headers = spark.createDataFrame(list(bases.items()), "budget_header_id bigint, base_budget_header_id bigint")
    expected = {}
    for b in bases:
        chain, cur = [b], bases[b]
        while cur is not None and cur in bases and cur not in chain:
            chain.append(cur)
            cur = bases[cur]
        expected[b] = (chain[-1], len(chain) - 1, ">".join(map(str, chain)))
    got = {r[0]: (r[1], r[2], r[3]) for r in budget_version_lineage(headers).collect()}
    assert got == expected
    assert got[40][:2] == (1, 39) and got[103] == (100, 3, "103>101>102>100")

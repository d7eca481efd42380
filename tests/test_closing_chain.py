"""Allocation, alone and behind a consolidation, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_UP, Decimal

import pytest

from plancraft import jobs
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir

AS_OF = dt.date(2026, 12, 31)


def like(pattern, text):
    return pattern is None or re.fullmatch("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern), text, re.S) is not None


def ratio(part, whole):
    return (part / whole).quantize(Decimal("1e-10"), ROUND_HALF_UP) if part is not None and whole else Decimal(0)


def allocated(spark, folder, lines):
    """{(rule, line, target position): (cell, share, amount, action)} for lines {id: (budget, account, center, period, amount, open)}."""
    t = load_tables(spark, folder)
    centers = {r["cost_center_id"]: r for r in t.cost_center.collect()}
    accounts = {r["gl_account_id"]: r for r in t.gl_account.collect()}
    rules = {r["allocation_rule_id"]: r for r in t.allocation_rule.collect()}
    targets = defaultdict(list)
    for r in jobs.rule_targets(spark, folder).collect():
        center = centers.get(r["resolved_cost_center_id"])
        if center is not None and center["is_active"]:
            targets[r["allocation_rule_id"]].append((r["target_position"], center["cost_center_id"], r["allocation_percentage"]))
    children, sums = defaultdict(list), defaultdict(Decimal)
    for r in centers.values():
        children[r["parent_cost_center_id"]].append(r)
    for budget, account, center, period, amount, _ in lines.values():
        if account in accounts:
            sums[budget, period, center, accounts[account]["account_type"]] += amount

    def factor(basis, budget, period, source, target):
        active = [c for c in children[source] if c["is_active"]]
        if basis == "HEADCOUNT":
            return ratio(centers[target]["allocation_weight"], sum(c["allocation_weight"] for c in active))
        if basis == "EQUAL":
            return ratio(Decimal(1), len(active))
        if basis in ("REVENUE", "EXPENSE"):
            kind = "R" if basis == "REVENUE" else "X"
            family = {source} | {c["cost_center_id"] for c in children[source]}
            return ratio(sums.get((budget, period, target, kind)), sum(sums.get((budget, period, c, kind), 0) for c in family))
        return Decimal(0)

    rows = defaultdict(list)
    for i, rule in rules.items():
        if not (rule["is_active"] and rule["effective_from_date"] <= AS_OF and (rule["effective_to_date"] or AS_OF) >= AS_OF):
            continue
        sources = {
            c for c, r in centers.items()
            if rule["source_cost_center_id"] in (None, c) and like(rule["source_cost_center_pattern"], r["cost_center_code"])
        }
        spent = {a for a, r in accounts.items() if like(rule["source_account_pattern"], r["account_number"])}
        for line, (budget, account, center, period, amount, is_open) in lines.items():
            if amount and is_open and center in sources and account in spent:
                for position, target, share in targets[i]:
                    share = factor(rule["allocation_basis"], budget, period, center, target) if share is None else share
                    digits = 4 if rule["rounding_method"] == "NONE" else min(rule["rounding_precision"], 4)
                    mode = {"UP": ROUND_CEILING, "DOWN": ROUND_FLOOR}.get(rule["rounding_method"], ROUND_HALF_UP)
                    rows[budget, i].append((line, position, (budget, account, target, period), share, (amount * share).quantize(Decimal(1).scaleb(-digits), mode)))

    def runs(budget, i, seen=()):
        needed = rules[i]["depends_on_rule_id"]
        return bool(rows.get((budget, i))) and i not in seen and (needed is None or (needed in rules and runs(budget, needed, (*seen, i))))

    ordered = sorted((rules[i]["execution_sequence"], i, *row) for (budget, i), some in list(rows.items()) if runs(budget, i) for row in some)
    taken, result = {line[:4] for line in lines.values()}, {}
    for _, i, line, position, cell, share, amount in ordered:
        result[i, line, position] = (cell, share, amount, "DROPPED" if cell in taken else "INSERTED")
        taken.add(cell)
    return result


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_allocate_and_write(spark, scale):
    t = load_tables(spark, data_dir(scale))
    approved = t.budget_line_item.join(t.budget_header.filter("status_code = 'APPROVED'"), "budget_header_id", "left_semi")
    lines = {
        r["budget_line_item_id"]: (r["budget_header_id"], r["gl_account_id"], r["cost_center_id"], r["fiscal_period_id"], r["original_amount"] + r["adjusted_amount"], not r["is_allocated"])
        for r in approved.collect()
    }
    got = {tuple(r[:3]): (tuple(r[3:7]), *r[7:]) for r in jobs.allocate_and_write(spark, data_dir(scale)).collect()}
    assert {k: (c[0], *c[1:]) for k, c in got.items()} == {(i, line, p): v for (i, line, p), v in allocated(spark, data_dir(scale), lines).items()}

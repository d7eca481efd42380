"""Rule targets and factors against direct parsing and arithmetic in Python."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from plancraft import jobs
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir

FIELDS = ("CostCenterID", "CostCenterCode", "AllocationPercentage", "Priority", "AccountFilter", "ExcludePattern")


def _targets(spec):
    """(position, fields, has_conditions) per target; None for unparsable text."""
    if spec is None:
        return None
    if spec.lstrip().startswith("<"):
        try:
            root = ET.fromstring(spec)
        except ET.ParseError:
            return None
        out = []
        for i, t in enumerate(root.findall("Target"), 1):
            f = {k: t.get(k) for k in FIELDS[:4]}
            f.update({k: t.findtext(k) for k in FIELDS[4:]})
            out.append((i, f, t.find("Conditions") is not None))
        return out
    try:
        doc = json.loads(spec)
    except json.JSONDecodeError:
        return None
    items = ((doc.get("AllocationTargets") or {}).get("Target")) or []
    return [(i, {k: (None if t.get(k) is None else str(t.get(k))) for k in FIELDS}, "Conditions" in t) for i, t in enumerate(items, 1)] or []


def _num(v, kind):
    if v is None:
        return None
    try:
        return int(v.strip()) if kind == "int" else Decimal(v.strip())
    except (ValueError, InvalidOperation):
        return None


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_rule_targets_match_parsed_documents(spark, scale):
    t = load_tables(spark, data_dir(scale))
    ids = {r["cost_center_id"] for r in t.cost_center.collect()}
    codes = {r["cost_center_code"]: r["cost_center_id"] for r in t.cost_center.collect()}
    expected = {}
    for r in t.allocation_rule.collect():
        spec = r["target_specification"]
        parsed = _targets(spec)
        is_xml = spec is not None and spec.lstrip().startswith("<")
        if parsed is None or (not parsed and not is_xml):
            expected[(r["allocation_rule_id"], 0)] = (None, None, None, None, None, None, None, None)
            continue
        for pos, f, cond in parsed:
            cid = _num(f["CostCenterID"], "int")
            resolved = cid if cid in ids else codes.get(f["CostCenterCode"])
            pct = _num(f["AllocationPercentage"], "dec")
            expected[(r["allocation_rule_id"], pos)] = (
                cid, f["CostCenterCode"], None if pct is None else pct.quantize(Decimal("0.000001")), _num(f["Priority"], "int"),
                f["AccountFilter"], f["ExcludePattern"], cond, resolved,
            )
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.rule_targets(spark, data_dir(scale)).collect()}
    assert got == expected


def test_allocation_factors_match_python(spark):
    folder = data_dir("sf0.1")
    t = load_tables(spark, folder)
    cc = {r["cost_center_id"]: r for r in t.cost_center.collect()}
    children = defaultdict(list)
    for r in cc.values():
        if r["parent_cost_center_id"] is not None:
            children[r["parent_cost_center_id"]].append(r)
    acc_type = {r["gl_account_id"]: r["account_type"] for r in t.gl_account.collect()}
    sums = defaultdict(Decimal)
    for r in t.budget_line_item.collect():
        kind = acc_type.get(r["gl_account_id"])
        if kind in ("R", "X"):
            sums[(r["budget_header_id"], r["fiscal_period_id"], r["cost_center_id"], kind)] += r["original_amount"] + r["adjusted_amount"]
    q = Decimal("0.0000000001")

    def ratio(a, b):
        if a is None or b is None or b == 0:
            return Decimal(0).quantize(q)
        return (Decimal(a) / Decimal(b)).quantize(q, rounding=ROUND_HALF_UP)

    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.allocation_factors(spark, folder).collect()}
    assert got
    for (budget, period, source, target), (head, rev, exp, eq) in got.items():
        active = [c for c in children[source] if c["is_active"]]
        tgt = cc.get(target)
        wsum = sum((c["allocation_weight"] for c in active), Decimal(0)) if active else None
        want_head = ratio(tgt["allocation_weight"], wsum) if tgt is not None and tgt["is_active"] else Decimal(0).quantize(q)
        family = [source] + [c["cost_center_id"] for c in children[source]]

        def typed(kind):
            num = sums.get((budget, period, target, kind))
            present = [sums[(budget, period, m, kind)] for m in family if (budget, period, m, kind) in sums]
            return ratio(num, sum(present, Decimal(0)) if present else None)

        assert (head, rev, exp, eq) == (want_head, typed("R"), typed("X"), ratio(1, len(active) if active else None))

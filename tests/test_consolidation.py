"""Consolidated cells against a plain Python consolidation of the same tables."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from plancraft import jobs
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir
from tests.test_hierarchy import _tree


def _options(text):
    if text is None:
        return None, None
    try:
        if text.lstrip().startswith("<"):
            opts = ET.fromstring(text).find("Options")
            if opts is None:
                return None, None
            inc, prec = opts.findtext("IncludeZeroBalances"), opts.findtext("RoundingPrecision")
        else:
            doc = json.loads(text)
            inc, prec = doc.get("IncludeZeroBalances"), doc.get("RoundingPrecision")
    except (ET.ParseError, json.JSONDecodeError):
        return None, None
    include = {"true": True, "1": True, "false": False, "0": False}.get(str(inc).strip().lower()) if inc is not None else None
    precision = int(str(prec).strip()) if prec is not None else None
    return include, precision


def test_consolidation_matches_python(spark):
    folder = data_dir("sf0.1")
    t = load_tables(spark, folder)
    tree, _ = _tree(t.cost_center.collect())
    ic = {r["gl_account_id"] for r in t.gl_account.filter("intercompany_flag").collect()}
    sources = {r["budget_header_id"]: _options(r["extended_properties"]) for r in t.budget_header.collect() if r["status_code"] in ("APPROVED", "LOCKED")}
    lines = [r for r in t.budget_line_item.collect() if r["budget_header_id"] in sources]
    keys = {
        (r["budget_header_id"], r["fiscal_period_id"], r["source_reference"], r["original_amount"] + r["adjusted_amount"])
        for r in lines if r["gl_account_id"] in ic and r["source_reference"] is not None
    }
    cons, elim, count = defaultdict(Decimal), defaultdict(Decimal), defaultdict(int)
    for r in lines:
        if r["cost_center_id"] not in tree:
            continue
        cell = (r["budget_header_id"], r["gl_account_id"], r["cost_center_id"], r["fiscal_period_id"])
        f = r["original_amount"] + r["adjusted_amount"]
        cons[cell] += f
        count[cell] += 1
        if r["gl_account_id"] in ic and r["source_reference"] is not None and (r["budget_header_id"], r["fiscal_period_id"], r["source_reference"], -f) in keys:
            elim[cell] += f
    expected = {}
    for cell, c in cons.items():
        include, precision = sources[cell[0]]
        e = elim.get(cell, Decimal(0))
        final = c - e
        if precision is not None:
            final = final.quantize(Decimal(1).scaleb(-precision), rounding=ROUND_HALF_UP)
        keep = final != 0 if include is False else (c != 0 or e != 0)
        if keep:
            expected[cell] = (c, e, final, count[cell])
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.consolidate_budgets(spark, folder).collect()}
    assert set(got) == set(expected)
    bad = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not bad, list(bad.items())[:3]


def test_consolidated_headers(spark):
    folder = data_dir("sf0.1")
    t = load_tables(spark, folder)
    headers = t.budget_header.collect()
    versions = defaultdict(int)
    for h in headers:
        versions[(h["budget_code"], h["fiscal_year"])] = max(versions[(h["budget_code"], h["fiscal_year"])], h["version_number"])
    expected = {}
    # Versions of one code and year go on from the highest existing one, in the order of the sources.
    for h in sorted(headers, key=lambda h: (h["version_number"], h["budget_header_id"])):
        if h["status_code"] in ("APPROVED", "LOCKED"):
            code = h["budget_code"] + "_CONSOL_20270108"
            versions[(code, h["fiscal_year"])] += 1
            expected[h["budget_header_id"]] = (
                code, h["budget_name"] + " - Consolidated", "CONSOLIDATED", h["scenario_type"], "DRAFT", h["fiscal_year"],
                h["start_period_id"], h["end_period_id"], versions[(code, h["fiscal_year"])],
            )
    got = {r[0]: tuple(r[1:10]) for r in jobs.consolidated_headers(spark, folder).collect()}
    assert got == expected

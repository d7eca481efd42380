"""Import verdicts against a sequential simulation: batches applied one by one in received order."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

import pytest

from plancraft import jobs
from plancraft.plans.imports import import_budgets, import_corrections
from plancraft.plans.run import Run
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
AMOUNT_TEXT = re.compile(r"^-?[0-9]+(\.[0-9]{1,4})?$")


def _clean(v):
    if v is None:
        return None
    t = v.strip(" ")
    return t or None


def _int(v):
    t = _clean(v)
    if t is None or not INT_TEXT.match(t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def _amount(v):
    t = _clean(v)
    if t is None or not AMOUNT_TEXT.match(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 15 else None


def simulate(t, again=None, given=None):
    """Verdicts and findings of all batches; then, if asked, of the rows ``again`` with the cost centers ``given`` by id."""
    accounts = {r["account_number"]: r for r in t.gl_account.collect()}
    centers = {r["cost_center_code"]: r for r in t.cost_center.collect()}
    periods = {(r["fiscal_year"], r["fiscal_month"]): r for r in t.fiscal_period.collect()}
    cells = set()
    for r in t.budget_line_item.select("budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id").collect():
        cells.add(tuple(r))
    rows = {}
    for r in t.budget_import.collect():
        rows.setdefault((r["batch_id"], r["line_no"]), r)
    first = load(t, rows, {}, accounts, centers, periods, cells)
    if again is None:
        return first
    chosen = again(first[0])
    return load(t, {k: rows[k] for k in chosen}, {k: given(k) for k in chosen}, accounts, centers, periods, cells)


def load(t, rows, given, accounts, centers, periods, cells):
    center_ids = {r["cost_center_id"]: r for r in centers.values()}
    by_batch = {}
    for (b, ln), r in rows.items():
        by_batch.setdefault(b, []).append(r)
    out, findings = {}, []
    batches = sorted(t.import_batch.collect(), key=lambda b: (b["received_date_time"], b["batch_id"]))
    for batch in batches:
        strict = batch["validation_mode"] == "STRICT"
        key_sev = "ERROR" if strict else "WARNING"
        target = batch["target_budget_header_id"]
        seen, inserted = set(), []
        for r in sorted(by_batch.get(batch["batch_id"], []), key=lambda r: r["line_no"]):
            acc = accounts.get(_clean(r["account_number"]))
            key = (r["batch_id"], r["line_no"])
            cc = center_ids.get(given[key]) if key in given else centers.get(_clean(r["cost_center_code"]))
            per = periods.get((_int(r["fiscal_year"]), _int(r["fiscal_month"])))
            amount = _amount(r["original_amount"])
            resolved = acc is not None and cc is not None and per is not None
            cell = (target, acc["gl_account_id"], cc["cost_center_id"], per["fiscal_period_id"]) if resolved else None
            dup = resolved and cell in seen
            if resolved:
                seen.add(cell)
            exists = resolved and cell in cells
            f = []
            if batch["validation_mode"] != "NONE":
                if acc is None:
                    f.append(("MISSING_ACCOUNT", key_sev))
                if cc is None:
                    f.append(("MISSING_COSTCENTER", key_sev))
                if per is None:
                    f.append(("MISSING_PERIOD", key_sev))
                if amount is None:
                    f.append(("INVALID_AMOUNT", "ERROR"))
                if acc is not None and acc["is_budgetable"] is False:
                    f.append(("NON_BUDGETABLE", "WARNING"))
                if cc is not None and cc["is_active"] is False:
                    f.append(("INACTIVE_CC", key_sev))
                if per is not None and per["is_closed"]:
                    f.append(("CLOSED_PERIOD", "ERROR"))
                if dup:
                    f.append(("DUPLICATE_IN_BATCH", "WARNING"))
                if exists:
                    f.append(("ALREADY_EXISTS", "ERROR" if batch["duplicate_handling"] == "REJECT" else "WARNING"))
            valid = resolved and amount is not None and not any(s == "ERROR" for _, s in f)
            policy = batch["duplicate_handling"]
            if not valid:
                action = "REJECTED"
            elif dup or (exists and policy == "SKIP"):
                action = "SKIPPED"
            elif exists and policy == "UPDATE":
                action = "UPDATED"
            else:
                action = "INSERTED"
            if action == "INSERTED":
                inserted.append(cell)
            out[(batch["batch_id"], r["line_no"])] = (valid, action, "; ".join(c for c, _ in f) or None)
            findings.extend((batch["batch_id"], c, sev) for c, sev in f)
        cells.update(inserted)
    return out, findings


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verdicts_match_sequential_application(spark, scale):
    folder = data_dir(scale)
    expected, _ = simulate(load_tables(spark, folder))
    got = {(r["batch_id"], r["line_no"]): (r["is_valid"], r["action"], r["error_codes"]) for r in jobs.import_budget_batches(spark, folder).collect()}
    assert set(got) == set(expected)
    wrong = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not wrong, list(wrong.items())[:5]


def test_error_summary_counts_findings(spark):
    folder = data_dir("odd")
    _, findings = simulate(load_tables(spark, folder))
    expected = {}
    for batch, code, sev in findings:
        n, worst = expected.get((batch, code), (0, "WARNING"))
        expected[(batch, code)] = (n + 1, "ERROR" if sev == "ERROR" else worst)
    got = {(r["batch_id"], r["error_code"]): (r["finding_count"], r["max_severity"]) for r in jobs.import_error_summary(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrected_rows_are_judged_after_the_first_load(spark, scratch_dir, scale):
    t = load_tables(spark, data_dir(scale))
    first = import_budgets(t, f"{scratch_dir}/first", Run("first-import"))
    wrong = first.verdicts.filter("action = 'REJECTED' and (error_codes like '%MISSING_COSTCENTER%' or error_codes like '%INACTIVE_CC%')")
    # Every fifth line gets an id that names no cost center, although its code may resolve.
    corrections = wrong.selectExpr("batch_id", "line_no", "if(line_no % 5 = 0, -7, 2) as cost_center_id")
    again = import_corrections(t, first, corrections, f"{scratch_dir}/second", Run("second-import"))

    def chosen(verdicts):
        return [k for k, (_, action, codes) in verdicts.items() if action == "REJECTED" and re.search("MISSING_COSTCENTER|INACTIVE_CC", codes or "")]

    expected, _ = simulate(t, chosen, lambda key: -7 if key[1] % 5 == 0 else 2)
    got = {(r["batch_id"], r["line_no"]): (r["is_valid"], r["action"], r["error_codes"]) for r in again.verdicts.collect()}
    assert expected and got == expected
    assert {r["cost_center_id"] for r in again.verdicts.select("cost_center_id").distinct().collect()} <= {2, None}
    assert again.inserted.join(first.inserted, "budget_line_item_id").isEmpty()
    assert again.quarantine.count() == sum(action == "REJECTED" for _, action, _ in expected.values())

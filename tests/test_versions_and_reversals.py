"""Restored cost centers and reversed journals against plain Python; a second run over the result changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from plancraft import jobs
from plancraft.operators.hierarchy import apply_changes, past_state
from plancraft.plans.journals import reverse_journals
from plancraft.plans.maintenance import restore_cost_centers
from plancraft.plans.run import Run
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir

PAST, CHANGE = dt.datetime(2021, 12, 31), dt.datetime(2027, 1, 8)
STORED = ("valid_from", "valid_to", "hierarchy_path", "hierarchy_level")


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_restored_cost_centers(spark, scratch_dir, scale):
    t = load_tables(spark, data_dir(scale))
    versions = defaultdict(dict)
    for r in t.cost_center_history.collect() + t.cost_center.collect():
        versions[r["cost_center_id"]][r["valid_from"]] = r.asDict()
    expected = {}
    for i, own in versions.items():
        rows = [own[k] for k in sorted(own)]
        for row, after in zip(rows, rows[1:]):
            row["valid_to"] = after["valid_from"]
        past = next((r for r in rows if r["valid_from"] <= PAST < r["valid_to"]), None)
        last = rows[-1]
        for r in rows:
            expected[i, r["valid_from"]] = (r["valid_to"], r["cost_center_name"], r["parent_cost_center_id"], r is last, "UNCHANGED")
        if past and last["valid_from"] < CHANGE < last["valid_to"] and any(past[c] != last[c] for c in last if c not in STORED):
            expected[i, last["valid_from"]] = (CHANGE, last["cost_center_name"], last["parent_cost_center_id"], False, "CLOSED")
            expected[i, CHANGE] = (last["valid_to"], past["cost_center_name"], past["parent_cost_center_id"], True, "OPENED")
    after = restore_cost_centers(t, scratch_dir, PAST, CHANGE)
    columns = ("valid_to", "cost_center_name", "parent_cost_center_id", "is_current", "change")
    assert {(r["cost_center_id"], r["valid_from"]): tuple(r[c] for c in columns) for r in after.collect()} == expected
    assert any(v[-1] == "OPENED" for v in expected.values())

    again = apply_changes(after, past_state(after, PAST), CHANGE)
    assert again.filter("change <> 'UNCHANGED'").isEmpty() and again.drop("change").exceptAll(after.drop("change")).isEmpty()


def test_reversed_journals(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.1"))
    run = reverse_journals(t, f"{scratch_dir}/first", Run("reversal-run"))
    new = {r["reversed_from_journal_id"]: r for r in run.journals.join(t.consolidation_journal, "journal_id", "left_anti").collect()}
    lines = defaultdict(list)
    for r in run.lines.filter("action = 'POSTED'").collect():
        lines[r["journal_id"]].append(r)
    assert lines and set(new) == set(lines)
    for i, journal in new.items():
        assert (journal["status_code"], journal["fiscal_period_id"]) == ("POSTED", lines[i][0]["reversal_period_id"])
        assert journal["total_debits"] == sum(r["debit_amount"] for r in lines[i])
        assert journal["total_credits"] == sum(r["credit_amount"] for r in lines[i])
    numbers = [r["journal_number"] for r in run.journals.collect()]
    assert len(numbers) == len(set(numbers)) == t.consolidation_journal.count() + len(new)
    marked = {r["journal_id"] for r in run.journals.filter("is_reversed").collect()} - {r["journal_id"] for r in t.consolidation_journal.filter("is_reversed").collect()}
    assert marked == set(new)
    # Original and reversal cancel out per account and cost center.
    pairs = run.journals.filter("reversed_from_journal_id is not null").selectExpr("journal_id", "reversed_from_journal_id as of")
    pairs = pairs.filter(pairs["of"].isin(*new)).unionByName(pairs.selectExpr("of as journal_id", "of").filter(pairs["of"].isin(*new)))
    net = run.journal_lines.join(pairs, "journal_id").groupBy("of", "gl_account_id", "cost_center_id").agg({"*": "count"}).count()
    open_net = run.journal_lines.join(pairs, "journal_id").selectExpr("of", "gl_account_id", "cost_center_id", "debit_amount - credit_amount as n")
    assert net and open_net.groupBy("of", "gl_account_id", "cost_center_id").agg({"n": "sum"}).filter("`sum(n)` <> 0").isEmpty()

    later = t.replace(consolidation_journal=run.journals, consolidation_journal_line=run.journal_lines)
    assert reverse_journals(later, f"{scratch_dir}/second", Run("reversal-run")).lines.filter("action = 'POSTED'").isEmpty()


def test_balance_of_accounts_in_a_ring(spark):
    from decimal import Decimal

    from plancraft.operators.reporting import trial_balance
    from tests.made_up import planning_tables

    # Accounts 1, 2 and 3 are each other's parents; 4 lies below 2, 5 stands alone below a missing one.
    parents = {1: 2, 2: 3, 3: 1, 4: 2, 5: 99}
    t = planning_tables(
        spark,
        gl_account=[{"gl_account_id": i, "account_number": str(i), "parent_account_id": p} for i, p in parents.items()],
        budget_line_item=[
            {"budget_line_item_id": i, "budget_header_id": 1, "gl_account_id": i, "cost_center_id": 1, "fiscal_period_id": 1, "original_amount": Decimal(10**i)}
            for i in (1, 2, 4, 5, 6)
        ],
    )
    rows = trial_balance(t.budget_line_item, t.consolidation_journal, t.consolidation_journal_line, t.gl_account).collect()
    assert {r["gl_account_id"]: int(r["budget_amount"]) for r in rows} == {1: 10110, 2: 10110, 3: 10110, 4: 10000, 5: 100000}

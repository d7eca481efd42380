"""Typed load counts against the three check jobs, which are verified by reference SQL."""

from __future__ import annotations

import pytest

from plancraft import jobs
from plancraft.operators.integrity import CHECKED_TABLES, UNIQUE_KEYS
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_rejects_exactly_the_reported_rows(spark, scale):
    folder = data_dir(scale)
    t = load_tables(spark, folder)
    flagged_ids = {(r["table_name"], r["row_id"]) for r in jobs.check_constraints(spark, folder).collect()}
    flagged_ids |= {(r["table_name"], r["row_id"]) for r in jobs.check_foreign_keys(spark, folder).collect()}
    dup_keys = {(r["table_name"], r["key_name"], r["key_value"]) for r in jobs.check_unique_keys(spark, folder).collect()}
    expected = {}
    for name in CHECKED_TABLES:
        rows = t.table(name).collect()
        rejected = 0
        for r in rows:
            bad = (name, None if r[0] is None else str(r[0])) in flagged_ids
            for cols in UNIQUE_KEYS.get(name, []):
                values = [r[c] for c in cols]
                if all(v is not None for v in values):
                    bad = bad or (name, ",".join(cols), "|".join(str(v) for v in values)) in dup_keys
            rejected += bad
        expected[name] = (len(rows), rejected, len(rows) - rejected)
    got = {r["table_name"]: (r["rows_read"], r["rows_rejected"], r["rows_written"]) for r in jobs.load_planning_tables(spark, folder).collect()}
    assert got == expected

"""Import reports against plain Python over the same verdicts."""

from __future__ import annotations

from collections import defaultdict

from plancraft import jobs
from tests.conftest import data_dir


def test_rejected_sample_is_first_hundred_per_batch(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        rejected = defaultdict(list)
        for r in jobs.import_budget_batches(spark, folder).collect():
            if r["action"] == "REJECTED":
                rejected[r["batch_id"]].append(r["line_no"])
        expected = {(b, ln) for b, lines in rejected.items() for ln in sorted(lines)[:100]}
        got = {(r["batch_id"], r["line_no"]) for r in jobs.rejected_import_sample(spark, folder).collect()}
        assert got == expected


def test_batch_summary_counts_verdicts(spark):
    folder = data_dir("odd")
    counts = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in jobs.import_budget_batches(spark, folder).collect():
        c = counts[r["batch_id"]]
        c[0] += 1
        c[1 if r["is_valid"] else 2] += 1
        c[3] += r["action"] in ("INSERTED", "UPDATED")
        c[4] += r["action"] == "REJECTED"
    got = {r["batch_id"]: list(r[1:]) for r in jobs.import_batch_summary(spark, folder).collect()}
    for batch, c in counts.items():
        assert got[batch] == c
    assert all(v == [0, 0, 0, 0, 0] for b, v in got.items() if b not in counts)


def test_approx_percentiles_within_rank_error(spark):
    import math

    folder = data_dir("sf0.01")
    from plancraft.sources.tables import load_tables

    t = load_tables(spark, folder)
    values = defaultdict(list)
    for r in t.budget_line_item.select("budget_header_id", "gl_account_id", "original_amount", "adjusted_amount").collect():
        values[(r[0], r[1])].append(r[2] + r[3])
    for r in jobs.approx_percentile_bands(spark, folder).collect():
        vals = sorted(values[(r["budget_header_id"], r["gl_account_id"])])
        n = len(vals)
        assert r["line_count"] == n
        for q, got in ((0.5, r["median"]), (0.95, r["upper_quantile"]), (0.05, r["lower_quantile"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1

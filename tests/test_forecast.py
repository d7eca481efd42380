"""Forecast metrics against the per-series and per-point jobs they summarize."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

from plancraft import jobs
from tests.conftest import data_dir


def test_forecast_metrics_summarize_history_and_forecast(spark):
    folder = data_dir("sf0.01")
    stats = jobs.baseline_stats(spark, folder).collect()
    ma = jobs.moving_averages(spark, folder).collect()
    fc = jobs.rolling_forecast(spark, folder).collect()
    series, points = defaultdict(int), defaultdict(int)
    for r in stats:
        series[r["budget_header_id"]] += 1
        points[r["budget_header_id"]] += r["points"]
    resid = defaultdict(list)
    for r in ma:
        resid[r["budget_header_id"]].append(abs(r["residual"]))
    rows, nulls = defaultdict(int), defaultdict(int)
    for r in fc:
        rows[r["budget_header_id"]] += 1
        nulls[r["budget_header_id"]] += r["forecast_amount"] is None
    finals = defaultdict(list)
    for r in ma:
        # final = residual + 12-point mean
        finals[r["budget_header_id"]].append(r["residual"] + r["ma12"])
    for r in jobs.forecast_metrics(spark, folder).collect():
        b = r["budget_header_id"]
        assert (r["series"], r["history_points"], r["forecast_rows"], r["null_forecasts"]) == (series[b], points[b], rows[b], nulls[b])
        assert math.isclose(r["mean_abs_residual"], sum(resid[b]) / len(resid[b]), rel_tol=1e-9)
        assert math.isclose(r["std_dev"], statistics.stdev(finals[b]), rel_tol=1e-6)


def test_forecast_summary_totals_forecast_rows(spark):
    from decimal import Decimal

    from plancraft.sources.tables import load_tables

    folder = data_dir("sf0.01")
    t = load_tables(spark, folder)
    kind = {r["gl_account_id"]: r["account_type"] for r in t.gl_account.collect()}
    period = {r["fiscal_period_id"]: (r["fiscal_year"], r["fiscal_quarter"]) for r in t.fiscal_period.collect()}
    sums = defaultdict(lambda: [None, None, None, 0])

    def add(a, b):
        return b if a is None else (a if b is None else a + b)

    for r in jobs.rolling_forecast(spark, folder).collect():
        key = (r["budget_header_id"], kind[r["gl_account_id"]], *period[r["fiscal_period_id"]])
        s = sums[key]
        s[0], s[1], s[2] = add(s[0], r["forecast_amount"]), add(s[1], r["lower_bound"]), add(s[2], r["upper_bound"])
        s[3] += 1
    def money(v):
        # A total outside decimal(19,4) has no value of the column type.
        return None if v is None or abs(v) >= Decimal(10) ** 15 else v

    got = {tuple(r[:4]): list(r[4:]) for r in jobs.forecast_summary(spark, folder).collect()}
    assert got == {k: [money(v[0]), money(v[1]), money(v[2]), v[3]] for k, v in sums.items()}
    assert all(isinstance(v[0], (Decimal, type(None))) for v in got.values())

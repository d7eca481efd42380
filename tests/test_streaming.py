"""Streaming jobs give the batch result and survive restarts without double counting."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from plancraft import jobs
from plancraft.plans.run import Run
from plancraft.sources.tables import load_tables, stream_path
from plancraft.streaming import imports as import_stream
from tests.compare import rows_of_spark


def test_streamed_import_equals_batch_import(spark, small_dir):
    streamed = rows_of_spark(jobs.import_budget_stream(spark, small_dir))
    batch = rows_of_spark(jobs.import_budget_batches(spark, small_dir))
    assert streamed == batch


def test_import_resolves_delivered_rows_once(spark, small_dir):
    plan = jobs.import_error_summary(spark, small_dir)._jdf.queryExecution().toString()
    assert "budget_import.parquet" not in plan


def test_verdicts_of_a_batch_lie_in_one_file(spark, scratch_dir):
    rows = spark.range(0, 400, 1, 8).selectExpr("string(id % 5) as batch_id", "id as line_no")
    import_stream._overwrite_batches(rows, scratch_dir)
    files = spark.read.parquet(scratch_dir).selectExpr("batch_id", "input_file_name() as file").distinct()
    assert files.count() == 5


def test_import_restart_applies_nothing_twice(spark, small_dir, scratch_dir):
    tables = load_tables(spark, small_dir)
    run = Run("restart-test")
    first = rows_of_spark(import_stream.import_stream(tables, stream_path(small_dir, "budget_import"), scratch_dir, run))
    again = rows_of_spark(import_stream.import_stream(tables, stream_path(small_dir, "budget_import"), scratch_dir, run))
    assert first == again
    assert import_stream.apply_arrived_batches(tables, scratch_dir, run) == []


def test_late_rows_of_a_batch_are_not_lost(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from plancraft.sources.tables import read_table

    tables = load_tables(spark, small_dir)
    raw = read_table(spark, small_dir, "budget_import")
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    run = Run("late-rows")
    # First delivery: every batch's first half of lines; second delivery: the rest.
    cut = raw.groupBy("batch_id").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY line_no)").alias("_cut"))
    parts = raw.join(cut, "batch_id")
    parts.filter("line_no <= _cut").drop("_cut").coalesce(1).write.parquet(os.path.join(landing, "d1"))
    first = rows_of_spark(import_stream.import_stream(tables, landing + "/*", out, run))
    parts.filter("line_no > _cut").drop("_cut").coalesce(1).write.parquet(os.path.join(landing, "d2"))
    final = rows_of_spark(import_stream.import_stream(tables, landing + "/*", out, run))
    again = rows_of_spark(import_stream.import_stream(tables, landing + "/*", out, run))
    batch = rows_of_spark(jobs.import_budget_batches(spark, small_dir))
    assert sum(first.values()) < sum(final.values())
    assert final == batch == again
    summary = {r["batch_id"]: tuple(r[1:]) for r in spark.read.parquet(os.path.join(out, "report_summary")).collect()}
    expected = {r["batch_id"]: tuple(r[1:]) for r in jobs.import_batch_summary(spark, small_dir).collect()}
    assert summary == expected


def _line(line_id, budget, account, cc, period, original, adjusted, minute):
    return {
        "budget_line_item_id": line_id, "budget_header_id": budget, "gl_account_id": account, "cost_center_id": cc,
        "fiscal_period_id": period, "original_amount": Decimal(original), "adjusted_amount": Decimal(adjusted),
        "is_allocated": False, "last_modified_date_time": dt.datetime(2026, 1, 1, 0, minute),
    }

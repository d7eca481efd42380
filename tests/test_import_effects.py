"""What imports write: which rows change lines, and streamed batches that arrive out of order.

The batches below are made up from codes of the planning tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plancraft.plans.imports import import_budgets, import_corrections
from plancraft.plans.run import Run
from plancraft.schemas import SCHEMAS
from plancraft.sources.tables import load_tables
from plancraft.streaming.imports import import_stream

RUN = Run("effects")


def _batch(i, budget, mode, duplicates):
    received = dt.datetime(2026, 12, int(i))
    return {"batch_id": i, "target_budget_header_id": budget, "received_date_time": received, "validation_mode": mode, "duplicate_handling": duplicates}


def _frame(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[table])


def _open_tables(spark, folder):
    t = load_tables(spark, folder)
    return t.replace(fiscal_period=t.fiscal_period.withColumn("is_closed", F.lit(False)))


def _cells(t):
    """A line with its codes, and an account that its budget lacks."""
    period = t.fiscal_period.select("fiscal_period_id", "fiscal_year", "fiscal_month")
    account = t.gl_account.filter("is_budgetable and is_active").select("gl_account_id", "account_number")
    center = t.cost_center.filter("is_active").select("cost_center_id", "cost_center_code")
    line = t.budget_line_item.join(period, "fiscal_period_id").join(account, "gl_account_id").join(center, "cost_center_id").orderBy("budget_line_item_id").first()
    used = t.budget_line_item.filter(F.col("budget_header_id") == line["budget_header_id"]).select("gl_account_id").distinct()
    free = account.join(used, "gl_account_id", "left_anti").orderBy("gl_account_id").first()
    return line, free["account_number"]


def _row(batch, line_no, line, account, amount):
    return {
        "batch_id": batch, "line_no": line_no, "account_number": account, "cost_center_code": line["cost_center_code"],
        "fiscal_year": str(line["fiscal_year"]), "fiscal_month": str(line["fiscal_month"]), "original_amount": amount,
    }


def test_only_updates_change_existing_lines(spark, small_dir, scratch_dir):
    t = _open_tables(spark, small_dir)
    line, _ = _cells(t)
    batches = [_batch("1", line["budget_header_id"], "NONE", "REJECT"), _batch("2", line["budget_header_id"], "LENIENT", "UPDATE")]
    for chosen, changed in ((batches[:1], []), (batches, [777])):
        raw = [_row(b["batch_id"], 2, line, line["account_number"], a) for b, a in zip(chosen, ("555", "777"))]
        done = import_budgets(t, f"{scratch_dir}/{len(chosen)}", RUN, _frame(spark, "budget_import", raw), _frame(spark, "import_batch", chosen))
        assert [int(r["original_amount"]) for r in done.updated.collect()] == changed
        assert done.inserted.isEmpty()
        assert [r["batch_id"] for r in done.refused.collect()] == ["1"]


def test_late_earlier_batch_clears_what_a_later_one_wrote(spark, small_dir, scratch_dir):
    t = _open_tables(spark, small_dir)
    line, account = _cells(t)
    batches = [_batch(i, line["budget_header_id"], "LENIENT", "REJECT") for i in ("007", "008")]
    t = t.replace(import_batch=_frame(spark, "import_batch", batches))
    arrived, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for batch, amount in (("008", "8"), ("007", "7")):
        _frame(spark, "budget_import", [_row(batch, 2, line, account, amount)]).write.mode("append").parquet(arrived)
        verdicts = {r["batch_id"]: r["action"] for r in import_stream(t, arrived, out, RUN).collect()}
    assert verdicts == {"007": "INSERTED", "008": "REJECTED"}
    changes = spark.read.parquet(f"{out}/line_changes").collect()
    assert [(r["batch_id"], int(r["original_amount"])) for r in changes] == [("007", 7)]
    assert {r["batch_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"008"}


def test_a_second_load_reads_the_lines_no_more_often_than_the_first(spark, small_dir, scratch_dir):
    t = load_tables(spark, small_dir)
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    lines = t.budget_line_item.filter(counted("budget_line_item_id"))
    n, read.value = t.budget_line_item.count(), 0
    first = import_budgets(t.replace(budget_line_item=lines), f"{scratch_dir}/first", RUN)
    # Once for the lines in delivered cells and once for the largest id.
    assert 0 < read.value <= 2 * n
    read.value = 0
    rejected = first.verdicts.filter("action = 'REJECTED'").selectExpr("batch_id", "line_no", "2L as cost_center_id")
    import_corrections(t.replace(budget_line_item=lines), first, rejected, f"{scratch_dir}/second", RUN)
    assert 0 < read.value <= 2 * n

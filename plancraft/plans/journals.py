"""Reversal of consolidation journals in their reversal periods."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancraft.operators.joins import broadcast_if_small
from plancraft.operators.positions import assign_ids
from plancraft.plans.reconciliation import with_free_numbers
from plancraft.plans.run import Run, conform_to, max_id, save
from plancraft.schemas import SCHEMAS
from plancraft.sources.tables import PlanningTables


@dataclass
class Reversals:
    """``lines``: every line of a due journal as reversed, POSTED or HELD; the two tables as the run leaves them."""

    lines: DataFrame
    journals: DataFrame
    journal_lines: DataFrame


def due_reversals(journals: DataFrame, periods: DataFrame) -> DataFrame:
    """Posted auto-reversing journals that nothing has reversed yet; POSTED where their reversal period is open, else HELD."""
    done = journals.select(F.col("reversed_from_journal_id").alias("journal_id")).filter("journal_id is not null")
    due = journals.filter(
        (F.col("status_code") == "POSTED") & F.col("is_auto_reverse") & ~F.col("is_reversed") & F.col("reversal_period_id").isNotNull()
    ).join(done, "journal_id", "left_anti")
    open_periods = F.broadcast(periods.filter(~F.col("is_closed")).select(F.col("fiscal_period_id").alias("reversal_period_id"), F.lit("POSTED").alias("action")))
    return due.join(open_periods, "reversal_period_id", "left").withColumn("action", F.coalesce("action", F.lit("HELD")))


def reverse_journals(tables: PlanningTables, out_dir: str, run: Run) -> Reversals:
    """Post the due reversals: debits and credits change places, local amounts their sign.

    Writes ``reversed_lines`` and the tables ``consolidation_journal`` (with one new
    POSTED journal per reversal, and its original marked as reversed) and
    ``consolidation_journal_line``. Journals held by a closed period, and those
    without lines, stay due. A second run over the written tables posts nothing.
    """
    due = due_reversals(tables.consolidation_journal, tables.fiscal_period)
    swapped = {
        "debit_amount": F.col("credit_amount"),
        "credit_amount": F.col("debit_amount"),
        "local_currency_amount": (-F.col("local_currency_amount")).cast("decimal(19,4)"),
    }
    lines = tables.consolidation_journal_line.join(due.select("journal_id", "reversal_period_id", "action"), "journal_id").withColumns(swapped)
    lines = save(lines, out_dir, "reversed_lines")
    posted = lines.filter(F.col("action") == "POSTED")
    totals = posted.groupBy("journal_id").agg(F.sum("debit_amount").alias("_debits"), F.sum("credit_amount").alias("_credits"))

    original = due.join(totals, "journal_id").withColumn("journal_number", F.concat("journal_number", F.lit("-REV")))
    changes = {
        "reversed_from_journal_id": F.col("journal_id"),
        "fiscal_period_id": F.col("reversal_period_id"),
        "reversal_period_id": F.lit(None),
        "posting_date": F.lit(run.run_date),
        "is_auto_reverse": F.lit(False),
        "total_debits": F.col("_debits"),
        "total_credits": F.col("_credits"),
        "posted_by_user_id": F.lit(run.user_id),
        "posted_date_time": run.ts(),
    }
    new = with_free_numbers(original, tables.consolidation_journal).withColumns(changes).drop("journal_id")
    new = assign_ids(new, ["reversed_from_journal_id"], max_id(tables.consolidation_journal, "journal_id"), "journal_id")
    new = save(conform_to(new, SCHEMAS["consolidation_journal"]), out_dir, "new_journals")
    ids = broadcast_if_small(new.select("journal_id", F.col("reversed_from_journal_id").alias("_from")))

    before = tables.consolidation_journal.join(ids.select("_from"), F.col("journal_id") == F.col("_from"), "left")
    before = before.withColumn("is_reversed", F.col("is_reversed") | F.col("_from").isNotNull()).drop("_from")
    journals = save(conform_to(before, SCHEMAS["consolidation_journal"]).unionByName(new), out_dir, "consolidation_journal")

    rows = posted.withColumnRenamed("journal_id", "_from").drop("journal_line_id").join(ids, "_from").withColumn("created_date_time", run.ts())
    rows = assign_ids(rows, ["journal_id", "line_number"], max_id(tables.consolidation_journal_line, "journal_line_id"), "journal_line_id")
    both = tables.consolidation_journal_line.unionByName(conform_to(rows, SCHEMAS["consolidation_journal_line"]))
    return Reversals(lines, journals, save(both, out_dir, "consolidation_journal_line"))

"""Period close: blocking findings, active budgets and the period lock.

The calendar is a fixed dimension, so every check runs for all periods and
close types at once; journals are counted per period before they meet it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLOSE_TYPES = ("SOFT", "HARD", "FINAL")
ACTIVE_STATUSES = ("APPROVED", "LOCKED")
PENDING_JOURNAL_STATUSES = ("DRAFT", "SUBMITTED")


def close_checks(periods: DataFrame, journals: DataFrame, force: bool = False, period_ids=None) -> DataFrame:
    """Findings per period and close type.

    ALREADY_CLOSED (unless ``force``); PRIOR_OPEN for HARD and FINAL when an
    earlier open non-adjustment month of the same fiscal year exists;
    PENDING_JOURNALS for FINAL when draft or submitted journals exist. All
    block; ``item_count`` says how many.
    """
    p = periods if period_ids is None else periods.filter(F.col("fiscal_period_id").isin(*period_ids))
    open_month = (~F.coalesce(F.col("is_closed"), F.lit(False)) & ~F.coalesce(F.col("is_adjustment_period"), F.lit(False))).cast("int")
    w = Window.partitionBy("fiscal_year").orderBy("fiscal_month").rowsBetween(Window.unboundedPreceding, -1)
    prior = periods.select("fiscal_period_id", F.coalesce(F.sum(open_month).over(w), F.lit(0)).alias("_prior_open"))
    pending = (
        journals.filter(F.col("status_code").isin(*PENDING_JOURNAL_STATUSES))
        .groupBy("fiscal_period_id")
        .agg(F.count(F.lit(1)).alias("_pending"))
    )
    base = p.select("fiscal_period_id", "is_closed").join(prior, "fiscal_period_id", "left").join(pending, "fiscal_period_id", "left")
    types = F.explode(F.array(*[F.lit(t) for t in CLOSE_TYPES])).alias("close_type")
    grid = base.select("*", types)
    ct = F.col("close_type")
    findings = F.array_compact(
        F.array(
            F.when(F.lit(not force) & F.coalesce("is_closed", F.lit(False)), F.struct(F.lit("ALREADY_CLOSED").alias("code"), F.lit(1).cast("bigint").alias("n"))),
            F.when(ct.isin("HARD", "FINAL") & (F.col("_prior_open") > 0), F.struct(F.lit("PRIOR_OPEN").alias("code"), F.col("_prior_open").cast("bigint").alias("n"))),
            F.when((ct == "FINAL") & (F.coalesce("_pending", F.lit(0)) > 0), F.struct(F.lit("PENDING_JOURNALS").alias("code"), F.col("_pending").cast("bigint").alias("n"))),
        )
    )
    return grid.select("fiscal_period_id", "close_type", F.explode(findings).alias("f")).select(
        "fiscal_period_id", "close_type", F.col("f.code").alias("finding_code"), F.col("f.n").alias("item_count")
    )


def active_budgets(periods: DataFrame, headers: DataFrame) -> DataFrame:
    """Per period, the highest-version approved or locked budget covering it (ties: highest id)."""
    cands = headers.filter(F.col("status_code").isin(*ACTIVE_STATUSES)).select(
        "budget_header_id", "version_number", "start_period_id", "end_period_id"
    )
    per = F.broadcast(periods.select("fiscal_period_id"))
    j = cands.join(per, (per["fiscal_period_id"] >= cands["start_period_id"]) & (per["fiscal_period_id"] <= cands["end_period_id"]))
    best = j.groupBy("fiscal_period_id").agg(F.max(F.struct("version_number", "budget_header_id")).alias("b"))
    return best.select(
        "fiscal_period_id", F.col("b.budget_header_id").alias("budget_header_id"), F.col("b.version_number").alias("version_number")
    )


def lock_changes(periods: DataFrame, headers: DataFrame, period_id: int = 62) -> DataFrame:
    """Records a close of ``period_id`` changes: the period (CLOSED) and covering APPROVED budgets (LOCKED)."""
    per = periods.filter(F.col("fiscal_period_id") == period_id).select(
        F.lit("PERIOD").alias("record_type"), F.col("fiscal_period_id").alias("record_id"), F.lit("CLOSED").alias("new_status")
    )
    bud = headers.filter(
        (F.col("status_code") == "APPROVED") & (F.col("start_period_id") <= period_id) & (F.col("end_period_id") >= period_id)
    ).select(F.lit("BUDGET").alias("record_type"), F.col("budget_header_id").alias("record_id"), F.lit("LOCKED").alias("new_status"))
    return per.unionByName(bud)


def apply_lock(periods: DataFrame, headers: DataFrame, period_id: int, user_id: int, at: dt.datetime):
    """The period and budget tables after the lock: closed flag, user, time and version stamp; locked budgets."""
    ts = F.lit(at).cast("timestamp_ntz")
    is_p = F.col("fiscal_period_id") == period_id
    new_periods = periods.select(
        *[
            F.when(is_p, v).otherwise(F.col(c)).alias(c) if (v := {
                "is_closed": F.lit(True),
                "closed_by_user_id": F.lit(user_id).cast("bigint"),
                "closed_date_time": ts,
                "modified_date_time": ts,
                "row_version_stamp": F.col("row_version_stamp") + 1,
            }.get(c)) is not None else F.col(c)
            for c in periods.columns
        ]
    )
    covers = (F.col("status_code") == "APPROVED") & (F.col("start_period_id") <= period_id) & (F.col("end_period_id") >= period_id)
    changes = {"status_code": F.lit("LOCKED"), "locked_date_time": ts, "modified_date_time": ts}
    new_headers = headers.select(
        *[F.when(covers, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in headers.columns]
    )
    return new_periods, new_headers

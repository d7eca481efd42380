"""Budget reports: variance between versions, summaries, detail and hierarchy views.

Fact rows are aggregated to the report grain first; only then are the
dimension labels joined, so the wide dimension columns never travel through
the fact shuffle. The calendar and chart of accounts have a fixed size and are
broadcast; the growing dimensions are left to adaptive execution, which turns a
join into a broadcast only once it has measured the side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancraft.functions.codes import entity_code
from plancraft.functions.money import final_amount, money_sum, money_sum0
from plancraft.operators.hierarchy import DEFAULT_AS_OF, explode_hierarchy
from plancraft.operators.joins import broadcast_if_small
from plancraft.operators.positions import number_rows
from plancraft.session import cut_lineage

CELL = ["gl_account_id", "cost_center_id", "fiscal_period_id"]


def version_pairs(headers: DataFrame) -> DataFrame:
    """(budget_header_id, base_budget_header_id) for budgets whose base exists."""
    base = headers.select(F.col("budget_header_id").alias("_base"))
    return (
        headers.filter(F.col("base_budget_header_id").isNotNull())
        .join(base, F.col("base_budget_header_id") == F.col("_base"))
        .select("budget_header_id", "base_budget_header_id")
    )


def _pair_sides(lines: DataFrame, pairs: DataFrame, value) -> DataFrame:
    """Each line tagged once per role it plays: comparison side of its own pair, base side of every pair based on it.

    The roles table has two rows per version pair (a dimension-sized table), so
    the fact is scanned once and joined to it without a shuffle of the fact.
    """
    roles = pairs.select(
        F.col("budget_header_id").alias("_role_budget"),
        F.col("budget_header_id").alias("comparison_budget_id"),
        F.col("base_budget_header_id").alias("base_budget_id"),
        F.lit("C").alias("side"),
    ).unionByName(
        pairs.select(
            F.col("base_budget_header_id").alias("_role_budget"),
            F.col("budget_header_id").alias("comparison_budget_id"),
            F.col("base_budget_header_id").alias("base_budget_id"),
            F.lit("B").alias("side"),
        )
    )
    return lines.join(roles, lines["budget_header_id"] == roles["_role_budget"]).select(
        "comparison_budget_id", "base_budget_id", *CELL, "side", value.alias("value")
    )


def budget_variance(
    headers: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    cost_centers: DataFrame,
    periods: DataFrame,
    threshold_pct: float = 100,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Cell-by-cell variance of every budget against its base version.

    The full outer join of the two versions is one ``groupBy(cell)`` over both
    sides with a missing side as 0. Percent = variance / base x 100 (2 decimals,
    half away from zero; NULL on a zero base). Status follows the sign for all
    account types; the flag tests the unrounded percent against the threshold.
    """
    pairs = version_pairs(headers) if pairs is None else pairs
    sides = _pair_sides(lines, pairs, final_amount())
    cells = sides.groupBy("comparison_budget_id", "base_budget_id", *CELL).agg(
        F.sum(F.when(F.col("side") == "B", F.col("value")).otherwise(F.lit(0))).cast("decimal(19,4)").alias("base_amount"),
        F.sum(F.when(F.col("side") == "C", F.col("value")).otherwise(F.lit(0))).cast("decimal(19,4)").alias("comparison_amount"),
    )
    variance = (F.col("comparison_amount") - F.col("base_amount")).cast("decimal(19,4)")
    raw_pct = F.try_divide(F.col("variance") * F.lit(100), F.col("base_amount"))
    acc = F.broadcast(accounts.select("gl_account_id", "account_number", "account_type"))
    per = F.broadcast(periods.select("fiscal_period_id", "fiscal_year", "fiscal_month"))
    cc = cost_centers.select("cost_center_id", "cost_center_code")
    out = (
        cells.withColumn("variance", variance)
        .withColumn("_pct", F.when(F.col("base_amount") != 0, raw_pct))
        .join(acc, "gl_account_id", "left")
        .join(cc, "cost_center_id", "left")
        .join(per, "fiscal_period_id", "left")
    )
    return out.select(
        "comparison_budget_id",
        "base_budget_id",
        "gl_account_id",
        "account_number",
        "account_type",
        "cost_center_id",
        "cost_center_code",
        "fiscal_period_id",
        "fiscal_year",
        "fiscal_month",
        "base_amount",
        "comparison_amount",
        "variance",
        F.round("_pct", 2).try_cast("decimal(18,2)").alias("variance_pct"),
        F.when(F.col("variance") > 0, "FAVORABLE").when(F.col("variance") < 0, "UNFAVORABLE").otherwise("ON_TARGET").alias("status"),
        F.coalesce(F.abs("_pct") > F.lit(threshold_pct), F.lit(False)).alias("is_flagged"),
    )


def consolidation_summary(
    lines: DataFrame, headers: DataFrame, accounts: DataFrame, cost_centers: DataFrame, periods: DataFrame
) -> DataFrame:
    """Sums per (budget, account, cost center, period) with labels; lines missing a dimension drop out."""
    sums = lines.groupBy("budget_header_id", *CELL).agg(
        money_sum0("original_amount").alias("original_amount"),
        money_sum0("adjusted_amount").alias("adjusted_amount"),
        money_sum0(final_amount()).alias("final_amount"),
        money_sum0("local_currency_amount").alias("local_currency_amount"),
        money_sum0("reporting_currency_amount").alias("reporting_currency_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )
    # One cost center may hold a large share of the cells, so labels go to the cells, not cells to their labels.
    return (
        sums.join(broadcast_if_small(headers.select("budget_header_id", "budget_code")), "budget_header_id")
        .join(F.broadcast(accounts.select("gl_account_id", "account_number", "account_type")), "gl_account_id")
        .join(broadcast_if_small(cost_centers.select("cost_center_id", "cost_center_code")), "cost_center_id")
        .join(F.broadcast(periods.select("fiscal_period_id", "fiscal_year", "fiscal_month")), "fiscal_period_id")
        .select(
            "budget_header_id",
            "budget_code",
            "gl_account_id",
            "account_number",
            "account_type",
            "cost_center_id",
            "cost_center_code",
            "fiscal_period_id",
            "fiscal_year",
            "fiscal_month",
            "original_amount",
            "adjusted_amount",
            "final_amount",
            "local_currency_amount",
            "reporting_currency_amount",
            F.col("line_count").cast("bigint"),
        )
    )


def budget_detail(lines: DataFrame, accounts: DataFrame, cost_centers: DataFrame, periods: DataFrame) -> DataFrame:
    """Labelled lines numbered per budget by year, month, cost-center code, account number and line id."""
    labelled = (
        lines.select("budget_header_id", "budget_line_item_id", *CELL, final_amount().alias("final_amount"))
        .join(F.broadcast(accounts.select("gl_account_id", "account_number", "account_name")), "gl_account_id")
        .join(cost_centers.select("cost_center_id", "cost_center_code", "cost_center_name"), "cost_center_id")
        .join(F.broadcast(periods.select("fiscal_period_id", "fiscal_year", "fiscal_month")), "fiscal_period_id")
    )
    numbered = number_rows(
        labelled,
        ["budget_header_id"],
        ["fiscal_year", "fiscal_month", "cost_center_code", "account_number", "budget_line_item_id"],
        "row_order",
    )
    return numbered.select(
        "budget_header_id",
        "budget_line_item_id",
        "row_order",
        "fiscal_year",
        "fiscal_month",
        "cost_center_code",
        "cost_center_name",
        "account_number",
        "account_name",
        "final_amount",
    )


def budget_totals(lines: DataFrame) -> DataFrame:
    """Count, total, minimum and maximum final amount per (budget, cost center) and per budget."""
    fin = lines.select("budget_header_id", "cost_center_id", final_amount().alias("f"))
    agg = fin.rollup("budget_header_id", "cost_center_id").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum("f").alias("total_amount"),
        F.min("f").alias("min_amount"),
        F.max("f").alias("max_amount"),
    )
    return agg.filter(F.col("_g") < 2).select(
        "budget_header_id",
        F.when(F.col("_g") == 0, F.col("cost_center_id")).alias("cost_center_id"),
        F.col("line_count").cast("bigint"),
        "total_amount",
        "min_amount",
        "max_amount",
    )


def hierarchy_report(lines: DataFrame, cost_centers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Amounts per budget, tree node and account in tree order, not rolled up."""
    tree = explode_hierarchy(cost_centers, as_of).select("cost_center_id", "level", "sort_path")
    sums = lines.groupBy("budget_header_id", "cost_center_id", "gl_account_id").agg(
        money_sum(final_amount()).alias("amount"), F.count(F.lit(1)).alias("line_count")
    )
    joined = sums.join(tree, "cost_center_id")
    numbered = number_rows(joined, ["budget_header_id"], ["sort_path", "gl_account_id", "cost_center_id"], "row_order")
    return numbered.select(
        "budget_header_id",
        "cost_center_id",
        "gl_account_id",
        "level",
        "sort_path",
        "amount",
        F.col("line_count").cast("bigint"),
        "row_order",
    )


def cost_center_share_of_budget(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each cost center's share of its budget's total per account type."""
    acc = F.broadcast(accounts.select("gl_account_id", "account_type"))
    per_acct = lines.groupBy("budget_header_id", "gl_account_id", "cost_center_id").agg(
        F.sum(final_amount()).alias("a"), F.count(F.lit(1)).alias("n")
    )
    sums = (
        per_acct.join(acc, "gl_account_id")
        .groupBy("budget_header_id", "account_type", "cost_center_id")
        .agg(F.sum("a").cast("decimal(19,4)").alias("amount"), F.sum("n").cast("bigint").alias("line_count"))
    )
    # The total runs over the aggregate (one row per cost center of a budget and type), so the
    # fact is scanned once and no window ever holds line rows.
    total = F.sum("amount").over(Window.partitionBy("budget_header_id", "account_type"))
    return sums.select(
        "budget_header_id",
        "account_type",
        "cost_center_id",
        "amount",
        "line_count",
        F.when(total != 0, F.col("amount").cast("double") / total.cast("double")).alias("share"),
    )


def budget_entities(lines: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Legal entities (cost-center code before the first '-') present in each budget, with line counts."""
    per_cc = lines.groupBy("budget_header_id", "cost_center_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_cc.join(cost_centers.select("cost_center_id", entity_code().alias("entity_code")), "cost_center_id")
        .groupBy("budget_header_id", "entity_code")
        .agg(F.sum("n").cast("bigint").alias("line_count"))
    )


def budget_version_lineage(headers: DataFrame, max_passes: int = 64) -> DataFrame:
    """Each budget's chain of base versions back to its original.

    The walk follows ``base_budget_header_id`` while it names an existing budget
    not yet visited. It is built by pointer jumping: each pass appends the walk
    of the budget where an open walk stops, cut before the first budget already
    visited, so chains double per pass; the lineage is cut after each pass and
    the loop ends when no walk is open.
    """
    known = headers.select(F.col("budget_header_id").alias("_known"))
    base = F.col("base_budget_header_id")
    state = headers.select("budget_header_id", "base_budget_header_id").join(
        known, base == F.col("_known"), "left"
    ).select(
        "budget_header_id",
        F.array("budget_header_id").alias("chain"),
        F.when(F.col("_known").isNotNull() & (base != F.col("budget_header_id")), base).alias("tip"),
    )
    for _ in range(max_passes):
        if state.filter(F.col("tip").isNotNull()).limit(1).count() == 0:
            break
        other = state.select(F.col("budget_header_id").alias("_t"), F.col("chain").alias("_tchain"), F.col("tip").alias("_ttip"))
        j = state.join(other, state["tip"] == other["_t"], "left")
        j = j.withColumn(
            "_hit", F.array_position(F.transform("_tchain", lambda x: F.array_contains("chain", x)), F.lit(True)).cast("int")
        )
        open_ = F.col("tip").isNotNull() & F.col("_t").isNotNull()
        appended = F.when(F.col("_hit") == 0, F.concat("chain", "_tchain")).otherwise(
            F.concat("chain", F.slice("_tchain", 1, F.col("_hit") - 1))
        )
        state = cut_lineage(
            j.select(
                "budget_header_id",
                F.when(open_, appended).otherwise(F.col("chain")).alias("chain"),
                F.when(open_ & (F.col("_hit") == 0), F.col("_ttip")).alias("tip"),
            )
        )
    return state.select(
        "budget_header_id",
        F.element_at("chain", -1).alias("origin_budget_id"),
        (F.size("chain") - 1).cast("int").alias("depth"),
        F.array_join(F.transform("chain", lambda x: x.cast("string")), ">").alias("chain"),
    )


def line_fingerprint() -> F.Column:
    """SHA-256 of 'account|cost center|period|final' with the final written to four decimals."""
    return F.sha2(
        F.concat_ws(
            "|",
            F.col("gl_account_id").cast("string"),
            F.col("cost_center_id").cast("string"),
            F.col("fiscal_period_id").cast("string"),
            final_amount().cast("string"),
        ),
        256,
    )


def fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Content hash per line, comparable across budget versions (the budget is not hashed)."""
    return lines.select("budget_line_item_id", line_fingerprint().alias("row_hash"))


def unchanged_lines_between_versions(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines carried over unchanged, changed, added and removed between each budget and its base."""
    pairs = version_pairs(headers)
    sides = _pair_sides(lines, pairs, line_fingerprint())
    cells = sides.groupBy("comparison_budget_id", "base_budget_id", *CELL).agg(
        F.max(F.when(F.col("side") == "C", F.col("value"))).alias("h_new"),
        F.max(F.when(F.col("side") == "B", F.col("value"))).alias("h_old"),
    )
    counts = cells.groupBy("comparison_budget_id", "base_budget_id").agg(
        F.count_if(F.col("h_new").isNotNull() & (F.col("h_new") == F.col("h_old"))).alias("unchanged"),
        F.count_if(F.col("h_new").isNotNull() & F.col("h_old").isNotNull() & (F.col("h_new") != F.col("h_old"))).alias("changed"),
        F.count_if(F.col("h_old").isNull()).alias("added"),
        F.count_if(F.col("h_new").isNull()).alias("removed"),
    )
    return pairs.join(
        counts,
        (pairs["budget_header_id"] == counts["comparison_budget_id"]) & (pairs["base_budget_header_id"] == counts["base_budget_id"]),
        "left",
    ).select(
        "budget_header_id",
        "base_budget_header_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("unchanged", "changed", "added", "removed")],
    )


def account_closure(accounts: DataFrame) -> DataFrame:
    """(gl_account_id, ancestor_id) for every account and all accounts above it, itself included, each pair once.

    Pairs are joined with themselves until none is new, so parents that form a
    ring all hold one another. The chart of accounts has a fixed size.
    """
    own = accounts.select("gl_account_id", F.col("gl_account_id").alias("ancestor_id"))
    up = accounts.select("gl_account_id", F.col("parent_account_id").alias("ancestor_id"))
    known = accounts.select(F.col("gl_account_id").alias("ancestor_id"))
    pairs, n = cut_lineage(own.unionByName(up.join(known, "ancestor_id", "left_semi")).distinct()), 0
    while (size := pairs.count()) > n:
        n = size
        above = pairs.select(F.col("gl_account_id").alias("ancestor_id"), F.col("ancestor_id").alias("_top"))
        pairs = cut_lineage(pairs.join(above, "ancestor_id").select("gl_account_id", F.col("_top").alias("ancestor_id")).distinct())
    return pairs


def trial_balance(lines: DataFrame, journals: DataFrame, journal_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Budget amounts and posted journal amounts per budget, period and account, accounts below included.

    Lines are summed per account first; only these sums meet the accounts above.
    """
    cell = ["budget_header_id", "fiscal_period_id", "gl_account_id"]
    zero = F.lit(0).cast("decimal(19,4)")
    budget = lines.groupBy(*cell).agg(money_sum(final_amount()).alias("budget_amount"))
    budget = budget.withColumns({"debit_amount": zero, "credit_amount": zero})
    posted = journals.filter(F.col("status_code") == "POSTED").select("journal_id", "budget_header_id", "fiscal_period_id")
    booked = journal_lines.join(posted, "journal_id").groupBy(*cell).agg(
        money_sum("debit_amount").alias("debit_amount"), money_sum("credit_amount").alias("credit_amount")
    )
    figures = ["budget_amount", "debit_amount", "credit_amount"]
    rows = budget.unionByName(booked.withColumn("budget_amount", zero)).join(F.broadcast(account_closure(accounts)), "gl_account_id")
    totals = rows.groupBy("budget_header_id", "fiscal_period_id", F.col("ancestor_id").alias("gl_account_id")).agg(
        *[money_sum0(c).alias(c) for c in figures]
    )
    return totals.join(F.broadcast(accounts.select("gl_account_id", "account_number")), "gl_account_id").select(
        *cell, "account_number", *figures, (F.col("debit_amount") - F.col("credit_amount")).cast("decimal(19,4)").alias("net_journal_amount")
    )

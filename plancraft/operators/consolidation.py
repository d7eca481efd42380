"""Consolidation: draft consolidated headers, intercompany eliminations and final cells.

Eliminations are set-based. Matching by reference is a semi-join of the
intercompany lines on (budget, period, reference, negated amount). Matching by
adjacency, a sequential scan in its original form, is rebuilt from dense
positions: a line is *marked* when it is non-zero and its successor is its
opposite; consecutive marked positions form runs (gaps and islands), and in a
run the 1st, 3rd, 5th... marked positions start a pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancraft.functions.documents import budget_options
from plancraft.functions.money import final_amount, money_sum, round_half_away
from plancraft.operators.hierarchy import DEFAULT_AS_OF, explode_hierarchy
from plancraft.operators.joins import broadcast_if_small
from plancraft.operators.positions import number_rows
from plancraft.session import cut_lineage

SOURCE_STATUSES = ("APPROVED", "LOCKED")
CELL = ["gl_account_id", "cost_center_id", "fiscal_period_id"]
DEFAULT_RUN_DATE = dt.date(2027, 1, 8)


def source_budgets(headers: DataFrame, statuses=SOURCE_STATUSES) -> DataFrame:
    return headers.filter(F.col("status_code").isin(*statuses))


def consolidated_headers(
    headers: DataFrame, run_date=DEFAULT_RUN_DATE, run_id: str = "", run_ts=None, existing: DataFrame | None = None
) -> DataFrame:
    """Draft consolidated header per approved or locked source budget.

    Code = source code + ``_CONSOL_yyyyMMdd``; versions go on from the highest one
    of that code and year among ``existing`` headers (default: ``headers``), in the
    order of the sources' versions and ids. ``extended_properties`` wraps run
    lineage around the source's own properties as JSON.
    """
    rd = F.lit(run_date).cast("date")
    src = source_budgets(headers).withColumn("_code", F.concat("budget_code", F.lit("_CONSOL_"), F.date_format(rd, "yyyyMMdd")))
    place = F.row_number().over(Window.partitionBy("_code", "fiscal_year").orderBy("version_number", "budget_header_id"))
    src = src.withColumn("_place", place)
    existing = (headers if existing is None else existing).groupBy(F.col("budget_code").alias("_ecode"), F.col("fiscal_year").alias("_eyear")).agg(
        F.max("version_number").alias("_maxv")
    )
    joined = src.join(existing, (src["_code"] == existing["_ecode"]) & (src["fiscal_year"] == existing["_eyear"]), "left")
    ts = F.lit(run_ts if run_ts is not None else dt.datetime.combine(run_date, dt.time())).cast("timestamp_ntz")
    lineage = F.to_json(
        F.struct(
            F.struct(
                F.lit(run_id).alias("RunID"),
                F.col("budget_header_id").alias("SourceID"),
                F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss").alias("Timestamp"),
            ).alias("ConsolidationRun"),
            F.col("extended_properties").alias("OriginalProperties"),
        )
    )
    return joined.select(
        F.col("budget_header_id").alias("source_budget_header_id"),
        F.col("_code").alias("budget_code"),
        F.concat("budget_name", F.lit(" - Consolidated")).alias("budget_name"),
        F.lit("CONSOLIDATED").alias("budget_type"),
        "scenario_type",
        F.lit("DRAFT").alias("status_code"),
        "fiscal_year",
        "start_period_id",
        "end_period_id",
        (F.coalesce("_maxv", F.lit(0)) + F.col("_place")).cast("int").alias("version_number"),
        lineage.alias("extended_properties"),
    )


def intercompany_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    ic = F.broadcast(accounts.filter(F.col("intercompany_flag")).select("gl_account_id"))
    return lines.join(ic, "gl_account_id", "left_semi")


def eliminate_by_reference(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Intercompany lines cancelled in full by an opposite line with the same reference and period.

    Not one-to-one: +a, -a, +a eliminates all three; a zero line matches
    itself; a NULL reference never matches.
    """
    ic = intercompany_lines(lines, accounts).filter(F.col("source_reference").isNotNull()).select(
        "budget_header_id", "budget_line_item_id", *CELL, "source_reference", final_amount().alias("f")
    )
    opposite = ic.select(
        F.col("budget_header_id").alias("_b"),
        F.col("fiscal_period_id").alias("_p"),
        F.col("source_reference").alias("_r"),
        (-F.col("f")).cast("decimal(19,4)").alias("_neg"),
    ).distinct()
    cond = (
        (ic["budget_header_id"] == opposite["_b"])
        & (ic["fiscal_period_id"] == opposite["_p"])
        & (ic["source_reference"] == opposite["_r"])
        & (ic["f"] == opposite["_neg"])
    )
    return ic.join(opposite, cond, "left_semi").select(
        "budget_header_id", "budget_line_item_id", *CELL, F.col("f").alias("elimination_amount")
    )


def eliminate_adjacent(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pairwise elimination of adjacent opposite intercompany lines.

    Per budget the lines are ordered by account, cost center, period and line
    id; a non-zero line not yet consumed pairs with the next line when their
    finals sum to 0. Each consumed line is eliminated in its own cell.
    """
    ic = intercompany_lines(lines, accounts).select(
        "budget_header_id", "budget_line_item_id", *CELL, final_amount().alias("f")
    )
    # Positions are read three times below; materialize them once.
    pos = cut_lineage(number_rows(ic, ["budget_header_id"], [*CELL, "budget_line_item_id"], "pos"))
    nxt = pos.select(
        F.col("budget_header_id").alias("_b"), (F.col("pos") - 1).alias("_pos"), F.col("f").alias("_nf")
    )
    marked = (
        pos.join(nxt, (pos["budget_header_id"] == nxt["_b"]) & (pos["pos"] == nxt["_pos"]), "left")
        .filter((F.col("f") != 0) & ((F.col("f") + F.col("_nf")) == 0))
        .select("budget_header_id", "pos")
    )
    ranked = cut_lineage(number_rows(marked, ["budget_header_id"], ["pos"], "_mrank"))
    islands = ranked.withColumn("_island", F.col("pos") - F.col("_mrank"))
    starts = islands.groupBy("budget_header_id", "_island").agg(F.min("pos").alias("_run_start"))
    pair_starts = (
        islands.join(starts, ["budget_header_id", "_island"])
        .filter(((F.col("pos") - F.col("_run_start")) % 2) == 0)
        .select("budget_header_id", "pos")
    )
    numbered = number_rows(pair_starts, ["budget_header_id"], ["pos"], "pair_number")
    members = numbered.select("budget_header_id", "pos", "pair_number").unionByName(
        numbered.select("budget_header_id", (F.col("pos") + 1).alias("pos"), "pair_number")
    )
    return members.join(pos, ["budget_header_id", "pos"]).select(
        "budget_header_id", "budget_line_item_id", "pair_number", F.col("f").alias("elimination_amount")
    )


def consolidate_cells(
    headers: DataFrame,
    lines: DataFrame,
    cost_centers: DataFrame,
    accounts: DataFrame,
    as_of=DEFAULT_AS_OF,
    eliminations: str = "reference",
) -> DataFrame:
    """Consolidated, eliminated and final amounts per source budget and cell.

    Only lines of approved or locked budgets on cost centers in the active tree
    count. Options come from the source's ``extended_properties``:
    ``RoundingPrecision`` rounds the final half away from zero;
    ``IncludeZeroBalances`` false drops cells whose final is 0; otherwise a cell
    is kept when its consolidated or eliminated amount is non-zero.
    """
    sources = source_budgets(headers).select(
        "budget_header_id", budget_options().alias("opts")
    )
    # The tree's node ids are a small dimension result used twice below: materialize them once
    # and ship them to the tasks when their count is within the broadcast bound.
    tree = broadcast_if_small(cut_lineage(explode_hierarchy(cost_centers, as_of).select("cost_center_id")))
    source_lines = lines.join(sources.select("budget_header_id"), "budget_header_id", "left_semi")
    counted = source_lines.join(tree, "cost_center_id", "left_semi")
    # A line's opposite may sit anywhere in the budget; only lines of counted cells are eliminated.
    if eliminations == "reference":
        elim = eliminate_by_reference(source_lines, accounts)
    elif eliminations == "adjacent":
        elim = eliminate_adjacent(source_lines, accounts).join(
            source_lines.select("budget_line_item_id", "budget_header_id", *CELL), ["budget_header_id", "budget_line_item_id"]
        )
    else:
        raise ValueError(f"unknown elimination method {eliminations!r}")
    elim = elim.join(tree, "cost_center_id", "left_semi")
    parts = counted.select(
        "budget_header_id", *CELL, final_amount().alias("c"), F.lit(0).cast("decimal(19,4)").alias("e"), F.lit(1).alias("n")
    ).unionByName(
        elim.select("budget_header_id", *CELL, F.lit(0).cast("decimal(19,4)").alias("c"), F.col("elimination_amount").alias("e"), F.lit(0).alias("n"))
    )
    cells = parts.groupBy("budget_header_id", *CELL).agg(
        money_sum("c").alias("consolidated_amount"), money_sum("e").alias("elimination_amount"), F.sum("n").alias("line_count")
    )
    cells = cells.join(sources, "budget_header_id")
    raw = (F.col("consolidated_amount") - F.col("elimination_amount")).cast("decimal(19,4)")
    prec = F.col("opts.rounding_precision")
    final = F.when(prec.isNull(), raw).otherwise(round_half_away(raw, prec)).cast("decimal(19,4)")
    cells = cells.withColumn("final_amount", final)
    keep = F.when(
        F.col("opts.include_zero_balances") == F.lit(False), F.col("final_amount") != 0
    ).otherwise((F.col("consolidated_amount") != 0) | (F.col("elimination_amount") != 0))
    return cells.filter(keep).select(
        F.col("budget_header_id").alias("source_budget_header_id"),
        *CELL,
        "consolidated_amount",
        "elimination_amount",
        "final_amount",
        F.col("line_count").cast("bigint"),
    )

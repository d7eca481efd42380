"""Table integrity: declared checks, keys and references as violation tables.

Parquet enforces no defaults, keys or checks, so each declaration becomes a
query that lists the rows breaking it. Every check is evaluated row by row in
one scan; keys are grouped once; references are anti-joins against the
distinct parent keys, never against the full parent rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancraft.functions.money import final_amount, money_sum0
from plancraft.operators.joins import broadcast_if_small
from plancraft.schemas import FIXED_TABLES
from plancraft.session import cut_lineage

# Declared column checks per table: (check name, condition that marks a violation).
# Range checks let NULL pass; enumeration checks do not.


def _enum_break(col: str, values: tuple[str, ...]) -> Column:
    return F.col(col).isNull() | ~F.col(col).isin(*values)


def _range_break(col: str, lo, hi) -> Column:
    return F.coalesce((F.col(col) < lo) | (F.col(col) > hi), F.lit(False))


ACCOUNT_TYPES = ("A", "L", "E", "R", "X")
NORMAL_BALANCES = ("D", "C")
BUDGET_STATUSES = ("DRAFT", "SUBMITTED", "APPROVED", "REJECTED", "LOCKED", "ARCHIVED")
RULE_TYPES = ("DIRECT", "STEP_DOWN", "RECIPROCAL", "ACTIVITY_BASED")
ROUNDING_METHODS = ("NEAREST", "UP", "DOWN", "NONE")


def column_checks() -> dict[str, list[tuple[str, Column]]]:
    return {
        "fiscal_period": [
            ("quarter", _range_break("fiscal_quarter", 1, 4)),
            ("month", _range_break("fiscal_month", 1, 13)),
            ("dates", F.coalesce(F.col("period_end_date") < F.col("period_start_date"), F.lit(False))),
        ],
        "cost_center": [("weight", _range_break("allocation_weight", 0, 1))],
        "gl_account": [
            ("type", _enum_break("account_type", ACCOUNT_TYPES)),
            ("balance", _enum_break("normal_balance", NORMAL_BALANCES)),
        ],
        "budget_header": [("status", _enum_break("status_code", BUDGET_STATUSES))],
        "allocation_rule": [
            ("type", _enum_break("rule_type", RULE_TYPES)),
            ("rounding", _enum_break("rounding_method", ROUNDING_METHODS)),
        ],
        "consolidation_journal_line": [
            ("debit", F.coalesce(F.col("debit_amount") < 0, F.lit(False))),
            ("credit", F.coalesce(F.col("credit_amount") < 0, F.lit(False))),
            ("sides", F.coalesce((F.col("debit_amount") > 0) & (F.col("credit_amount") > 0), F.lit(False))),
        ],
    }


UNIQUE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "fiscal_period": [("fiscal_period_id",), ("fiscal_year", "fiscal_month")],
    "cost_center": [("cost_center_id",), ("cost_center_code",)],
    "gl_account": [("gl_account_id",), ("account_number",)],
    "budget_header": [("budget_header_id",), ("budget_code", "fiscal_year", "version_number")],
    "allocation_rule": [("allocation_rule_id",), ("rule_code",)],
    "consolidation_journal": [("journal_id",), ("journal_number",)],
    "consolidation_journal_line": [("journal_line_id",), ("journal_id", "line_number")],
    "budget_line_item": [
        ("budget_line_item_id",),
        ("budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id"),
    ],
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("budget_line_item", "budget_header_id", "budget_header", "budget_header_id"),
    ("budget_line_item", "gl_account_id", "gl_account", "gl_account_id"),
    ("budget_line_item", "cost_center_id", "cost_center", "cost_center_id"),
    ("budget_line_item", "fiscal_period_id", "fiscal_period", "fiscal_period_id"),
    ("budget_line_item", "allocation_source_line_id", "budget_line_item", "budget_line_item_id"),
    ("budget_header", "start_period_id", "fiscal_period", "fiscal_period_id"),
    ("budget_header", "end_period_id", "fiscal_period", "fiscal_period_id"),
    ("budget_header", "base_budget_header_id", "budget_header", "budget_header_id"),
    ("consolidation_journal", "budget_header_id", "budget_header", "budget_header_id"),
    ("consolidation_journal", "fiscal_period_id", "fiscal_period", "fiscal_period_id"),
    ("consolidation_journal", "reversal_period_id", "fiscal_period", "fiscal_period_id"),
    ("consolidation_journal", "reversed_from_journal_id", "consolidation_journal", "journal_id"),
    ("consolidation_journal_line", "journal_id", "consolidation_journal", "journal_id"),
    ("consolidation_journal_line", "gl_account_id", "gl_account", "gl_account_id"),
    ("consolidation_journal_line", "cost_center_id", "cost_center", "cost_center_id"),
    ("consolidation_journal_line", "partner_account_id", "gl_account", "gl_account_id"),
    ("consolidation_journal_line", "allocation_rule_id", "allocation_rule", "allocation_rule_id"),
    ("allocation_rule", "source_cost_center_id", "cost_center", "cost_center_id"),
    ("allocation_rule", "depends_on_rule_id", "allocation_rule", "allocation_rule_id"),
    ("cost_center", "parent_cost_center_id", "cost_center", "cost_center_id"),
    ("gl_account", "parent_account_id", "gl_account", "gl_account_id"),
    ("gl_account", "consolidation_account_id", "gl_account", "gl_account_id"),
]

CHECKED_TABLES = (
    "fiscal_period",
    "gl_account",
    "cost_center",
    "budget_header",
    "budget_line_item",
    "allocation_rule",
    "consolidation_journal",
    "consolidation_journal_line",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_id(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string")


def check_constraints(tables) -> DataFrame:
    """One row per (table, row, broken check); checks are named ``table.check``."""
    parts = []
    for name, checks in column_checks().items():
        df = tables.table(name)
        flags = F.array_compact(F.array(*[F.when(cond, F.lit(f"{name}.{check}")) for check, cond in checks]))
        parts.append(
            df.select(F.lit(name).alias("table_name"), _row_id(df).alias("row_id"), F.explode(flags).alias("check_name"))
        )
    return _union(parts).distinct()


def _key_text(cols: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Key values held by two or more rows (rows with a NULL key column are ignored)."""
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.filter(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")


def check_unique_keys(tables) -> DataFrame:
    parts = []
    for name, keys in UNIQUE_KEYS.items():
        df = tables.table(name)
        for cols in keys:
            parts.append(
                duplicate_keys(df, cols).select(
                    F.lit(name).alias("table_name"),
                    F.lit(",".join(cols)).alias("key_name"),
                    _key_text(cols).alias("key_value"),
                    F.col("row_count").cast("bigint"),
                )
            )
    return _union(parts)


def _parent_keys(tables, parent: str, key: str) -> DataFrame:
    """Distinct non-null key values of a parent table; fixed-size parents are broadcast."""
    keys = tables.table(parent).select(F.col(key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    return F.broadcast(keys) if parent in FIXED_TABLES else keys


def _spread(reference: Column, row_id: Column) -> Column:
    """A reference as join key; NULL ones, often most rows, get negative keys of their own instead of one task."""
    return F.coalesce(reference, -1 - F.abs(F.hash(row_id).cast("bigint")))


def check_foreign_keys(tables) -> DataFrame:
    """One row per (child row, broken reference); NULL references are fine.

    Each child table is scanned once: its reference columns meet every parent's
    key set through a chain of left joins (fixed-size parents broadcast), and
    the broken references of a row are exploded from one array.
    """
    parts = []
    children = list(dict.fromkeys(fk[0] for fk in FOREIGN_KEYS))
    for child in children:
        fks = [fk for fk in FOREIGN_KEYS if fk[0] == child]
        df = tables.table(child)
        base = df.select(
            _row_id(df).alias("row_id"), *[F.col(col).cast("bigint").alias(f"_v{j}") for j, (_, col, _, _) in enumerate(fks)]
        )
        broken = []
        for j, (_, col, parent, key) in enumerate(fks):
            pk = _parent_keys(tables, parent, key).select(F.col("_pk").alias(f"_k{j}"))
            base = base.join(pk, _spread(base[f"_v{j}"], base["row_id"]) == pk[f"_k{j}"], "left")
            broken.append(
                F.when(
                    F.col(f"_v{j}").isNotNull() & F.col(f"_k{j}").isNull(),
                    F.struct(F.lit(col).alias("column_name"), F.col(f"_v{j}").alias("missing_value")),
                )
            )
        parts.append(
            base.select(F.lit(child).alias("table_name"), "row_id", F.explode(F.array_compact(F.array(*broken))).alias("b")).select(
                "table_name", F.col("b.column_name").alias("column_name"), "row_id", F.col("b.missing_value").alias("missing_value")
            )
        )
    return _union(parts).distinct()


def flag_violations(tables, name: str) -> DataFrame:
    """The table's rows with ``violations``: the names of every check, key and reference each row breaks.

    Repeated keys and missing parents are found on the key columns alone. They
    are few, so they go to the rows, and the whole rows are not shuffled.
    """
    df = tables.table(name)
    names: list[Column] = [F.when(cond, F.lit(f"{name}.{check}")) for check, cond in column_checks().get(name, [])]
    for i, cols in enumerate(UNIQUE_KEYS.get(name, [])):
        dup = duplicate_keys(df, cols).select(*[F.col(c).alias(f"_u{i}_{c}") for c in cols], F.lit(True).alias(f"_u{i}"))
        dup = broadcast_if_small(cut_lineage(dup))
        cond = reduce(lambda a, b: a & b, [df[c] == dup[f"_u{i}_{c}"] for c in cols])
        df = df.join(dup, cond, "left").drop(*[f"_u{i}_{c}" for c in cols])
        names.append(F.when(F.col(f"_u{i}"), F.lit(f"{name}.unique({','.join(cols)})")))
    for j, (child, col, parent, key) in enumerate(fk for fk in FOREIGN_KEYS if fk[0] == name):
        used = tables.table(name).select(F.col(col).cast("bigint").alias(f"_f{j}")).filter(F.col(f"_f{j}").isNotNull()).distinct()
        missing = used.join(_parent_keys(tables, parent, key), F.col(f"_f{j}") == F.col("_pk"), "left_anti")
        df = df.join(broadcast_if_small(cut_lineage(missing)), F.col(col).cast("bigint") == F.col(f"_f{j}"), "left")
        names.append(F.when(F.col(f"_f{j}").isNotNull(), F.lit(f"{name}.{col}->{parent}")))
    helper = [c for c in df.columns if c.startswith("_u") or c.startswith("_f")]
    return df.withColumn("violations", F.array_compact(F.array(*names))).drop(*helper)


def derive_columns(df: DataFrame, name: str, headers: DataFrame | None = None) -> DataFrame:
    """Fill the computed columns the source database maintains."""
    if name == "budget_line_item":
        return df.withColumn("final_amount", final_amount())
    if name == "consolidation_journal_line":
        return df.withColumn(
            "net_amount", (F.coalesce("debit_amount", F.lit(0)) - F.coalesce("credit_amount", F.lit(0))).cast("decimal(19,4)")
        )
    if name == "consolidation_journal":
        return df.withColumn("is_balanced", F.col("total_debits") == F.col("total_credits"))
    if name == "budget_header":
        return df.withColumn("is_locked", F.col("locked_date_time").isNotNull())
    if name == "cost_center":
        ids = F.filter(F.split("hierarchy_path", "/"), lambda x: x != "")
        return df.withColumn("hierarchy_level", F.when(F.col("hierarchy_path").isNotNull(), F.size(ids) - 1).cast("int"))
    return df


def load_counts(tables, names=CHECKED_TABLES) -> DataFrame:
    """Rows read, rejected (breaking any check, key or reference) and written per table."""
    parts = []
    for name in names:
        flagged = flag_violations(tables, name)
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("rows_read"), F.count_if(F.size("violations") > 0).alias("rows_rejected")
            ).select(
                F.lit(name).alias("table_name"),
                F.col("rows_read").cast("bigint"),
                F.col("rows_rejected").cast("bigint"),
                (F.col("rows_read") - F.col("rows_rejected")).cast("bigint").alias("rows_written"),
            )
        )
    return _union(parts)


def conform_line_items(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Final amount and locked-budget flag of every line."""
    locked = headers.select("budget_header_id", F.col("locked_date_time").isNotNull().alias("_locked"))
    return lines.join(locked, "budget_header_id", "left").select(
        "budget_line_item_id", final_amount().alias("final_amount"), F.coalesce("_locked", F.lit(False)).alias("budget_is_locked")
    )


def purge_budgets(headers: DataFrame, lines: DataFrame, statuses=("REJECTED", "ARCHIVED")):
    """Budgets to delete with their line counts, and the headers and lines that remain."""
    doomed = headers.filter(F.col("status_code").isin(*statuses)).select("budget_header_id")
    counts = lines.groupBy("budget_header_id").agg(F.count(F.lit(1)).alias("n"))
    report = doomed.join(counts, "budget_header_id", "left").select(
        "budget_header_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("lines_deleted")
    )
    kept_headers = headers.join(doomed, "budget_header_id", "left_anti")
    kept_lines = lines.join(doomed, "budget_header_id", "left_anti")
    return report, kept_headers, kept_lines


def journal_balance_check(journals: DataFrame, journal_lines: DataFrame) -> DataFrame:
    """Recomputed debit and credit totals per journal, balance and stale-total flags."""
    sums = journal_lines.groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum0("debit_amount").alias("debits"),
        money_sum0("credit_amount").alias("credits"),
        F.count_if(
            (F.col("debit_amount") < 0) | (F.col("credit_amount") < 0) | ((F.col("debit_amount") > 0) & (F.col("credit_amount") > 0))
        ).alias("invalid_lines"),
    )
    j = journals.select("journal_id", "total_debits", "total_credits").join(sums, "journal_id", "left")
    debits = F.coalesce("debits", F.lit(0)).cast("decimal(19,4)")
    credits = F.coalesce("credits", F.lit(0)).cast("decimal(19,4)")
    return j.select(
        "journal_id",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        debits.alias("debits"),
        credits.alias("credits"),
        (debits - credits).cast("decimal(19,4)").alias("net"),
        (debits == credits).alias("is_balanced"),
        F.coalesce((F.col("total_debits") == debits) & (F.col("total_credits") == credits), F.lit(False)).alias("totals_match"),
        F.coalesce("invalid_lines", F.lit(0)).cast("bigint").alias("invalid_lines"),
    )


def late_journal_postings(journals: DataFrame, periods: DataFrame) -> DataFrame:
    """Journals posted after their period ended or after the period was closed."""
    per = F.broadcast(periods.select("fiscal_period_id", "period_end_date", "closed_date_time"))
    j = journals.join(per, "fiscal_period_id")
    after_end = F.coalesce(F.col("posting_date") > F.col("period_end_date"), F.lit(False))
    after_close = F.coalesce(F.col("posted_date_time") > F.col("closed_date_time"), F.lit(False))
    return j.filter(after_end | after_close).select(
        "journal_id",
        "fiscal_period_id",
        "status_code",
        F.datediff("posting_date", "period_end_date").cast("int").alias("days_late"),
        after_close.alias("after_close"),
    )


NATURAL_KEY = ["budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id"]


def append_new(lines: DataFrame, new: DataFrame, order: tuple[str, ...] = ("budget_line_item_id",)) -> tuple[DataFrame, DataFrame]:
    """Lines to insert and lines refused: a new line whose natural key is taken is refused.

    A key is taken when ``lines`` already hold it or an earlier row of ``new``
    (in ``order``) does, so inserting the first result never breaks the key.
    """
    w = Window.partitionBy(*NATURAL_KEY).orderBy(*order)
    ranked = new.withColumn("_rank", F.row_number().over(w))
    taken = lines.select(*NATURAL_KEY).join(new.select(*NATURAL_KEY).distinct(), NATURAL_KEY, "left_semi").distinct()
    first = ranked.filter(F.col("_rank") == 1).drop("_rank")
    accepted = first.join(taken, NATURAL_KEY, "left_anti")
    refused = ranked.filter(F.col("_rank") > 1).drop("_rank").unionByName(first.join(taken, NATURAL_KEY, "left_semi"))
    return accepted, refused


def delete_journals(journals: DataFrame, journal_lines: DataFrame, journal_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Journals and journal lines that remain after deleting ``journal_ids`` (a one-column DataFrame) with their lines."""
    doomed = journal_ids.select(F.col(journal_ids.columns[0]).alias("journal_id")).distinct()
    return journals.join(doomed, "journal_id", "left_anti"), journal_lines.join(doomed, "journal_id", "left_anti")

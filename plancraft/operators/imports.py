"""Budget import: staging, key resolution, validation, verdicts and reports.

Every delivered batch is validated in one set-based pass. Batches apply in
(received time, batch id) order, and a cell counts as existing for a batch
when the target budget already holds it or an earlier batch carries a valid
first row for it; that is a grouped minimum over batch order, not a loop over
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancraft.functions.codes import clean_text, parse_amount_text, parse_int_text
from plancraft.operators.joins import broadcast_if_small
from plancraft.operators.positions import assign_ids, top_n_per_group
from plancraft.session import stored

FINDING_ORDER = (
    "MISSING_ACCOUNT",
    "MISSING_COSTCENTER",
    "MISSING_PERIOD",
    "INVALID_AMOUNT",
    "NON_BUDGETABLE",
    "INACTIVE_CC",
    "CLOSED_PERIOD",
    "DUPLICATE_IN_BATCH",
    "ALREADY_EXISTS",
)

# Messages of each finding, as the import report states them.
FINDING_MESSAGES = {
    "MISSING_ACCOUNT": "GL Account not found or not specified",
    "MISSING_COSTCENTER": "Cost Center not found or not specified",
    "MISSING_PERIOD": "Fiscal Period not found or not specified",
    "INVALID_AMOUNT": "Amount is NULL",
    "NON_BUDGETABLE": "Account is not marked as budgetable",
    "INACTIVE_CC": "Cost Center is inactive",
    "CLOSED_PERIOD": "Fiscal period is closed",
    "DUPLICATE_IN_BATCH": "Duplicate entry within import batch",
    "ALREADY_EXISTS": "Record already exists in target budget",
}

RAW_TEXT = ["account_number", "cost_center_code", "fiscal_year", "fiscal_month", "original_amount", "adjusted_amount", "spread_method_code", "notes"]
CELL = ["gl_account_id", "cost_center_id", "fiscal_period_id"]


def stage_import_rows(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed staging rows, one per (batch_id, line_no); re-delivered identical rows count once.

    Text is trimmed and empty becomes NULL. Years and months must be an
    optional sign and digits; amounts an optional '-' and digits with at most
    four decimals that fit decimal(19,4). Anything else is NULL. Table ids that a
    delivery supplies (``gl_account_id``, ``cost_center_id``, ``fiscal_period_id``)
    are kept as ``given_<name>``.
    """
    dedup = raw.dropDuplicates(["batch_id", "line_no"])
    cols = [
        "batch_id",
        F.col("line_no").cast("bigint").alias("line_no"),
        clean_text("account_number").alias("account_number"),
        clean_text("cost_center_code").alias("cost_center_code"),
        parse_int_text("fiscal_year").alias("fiscal_year"),
        parse_int_text("fiscal_month").alias("fiscal_month"),
        parse_amount_text("original_amount").alias("original_amount"),
        parse_amount_text("adjusted_amount").alias("adjusted_amount"),
        clean_text("spread_method_code").alias("spread_method_code"),
        clean_text("notes").alias("notes"),
        *[F.col(c).cast("bigint").alias(f"given_{c}") for c in CELL if c in raw.columns],
    ]
    if keep_raw:
        cols += [clean_text(c).alias(f"raw_{c}") for c in ("fiscal_year", "fiscal_month", "original_amount", "adjusted_amount")]
    return dedup.select(*cols)


def staging_bad_records(raw: DataFrame) -> DataFrame:
    """Staged rows with a field whose text did not parse, with the names of those fields."""
    staged = stage_import_rows(raw, keep_raw=True)
    bad = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(c))
                for c in ("fiscal_year", "fiscal_month", "original_amount", "adjusted_amount")
            ]
        )
    )
    return staged.withColumn("bad_fields", bad).filter(F.size("bad_fields") > 0)


def _dim_keys(accounts: DataFrame, cost_centers: DataFrame, periods: DataFrame):
    acc = F.broadcast(
        accounts.groupBy("account_number").agg(
            F.min_by("gl_account_id", "gl_account_id").alias("gl_account_id"),
            F.min_by("is_budgetable", "gl_account_id").alias("_budgetable"),
        )
    )
    cc = cost_centers.groupBy("cost_center_code").agg(
        F.min_by("cost_center_id", "cost_center_id").alias("cost_center_id"),
        F.min_by("is_active", "cost_center_id").alias("_cc_active"),
    )
    per = F.broadcast(
        periods.groupBy("fiscal_year", "fiscal_month").agg(
            F.min_by("fiscal_period_id", "fiscal_period_id").alias("fiscal_period_id"),
            F.min_by("is_closed", "fiscal_period_id").alias("_closed"),
        )
    )
    return acc, cc, per


def _prefer_given(rows: DataFrame, table: DataFrame, key: str, source: str, flag: str) -> DataFrame:
    """Rows with a supplied id take it, and its flag, whatever their code resolves to; an unknown id counts as missing."""
    given = f"given_{key}"
    if given not in rows.columns:
        return rows
    known = broadcast_if_small(table.select(F.col(key).alias(given), F.col(key).alias("_id"), F.col(source).alias("_value")))
    supplied = F.col(given).isNotNull()
    chosen = {key: F.when(supplied, F.col("_id")).otherwise(F.col(key)), flag: F.when(supplied, F.col("_value")).otherwise(F.col(flag))}
    return rows.join(known, given, "left").withColumns(chosen).drop(given, "_id", "_value")


def resolve_keys(staged: DataFrame, accounts: DataFrame, cost_centers: DataFrame, periods: DataFrame) -> DataFrame:
    """Add account, cost-center and period ids plus their flags: supplied ids first, else exact, case-sensitive matches."""
    acc, cc, per = _dim_keys(accounts, cost_centers, periods)
    # Rows without a code find nothing; keys of their own keep them from meeting in one task.
    code = F.coalesce("cost_center_code", F.concat(F.lit("\0"), F.hash("batch_id", "line_no").cast("string")))
    rows = (
        staged.join(acc, "account_number", "left")
        .withColumn("_code", code)
        .join(cc.withColumnRenamed("cost_center_code", "_code"), "_code", "left")
        .drop("_code")
        .join(per, ["fiscal_year", "fiscal_month"], "left")
    )
    rows = _prefer_given(rows, accounts, "gl_account_id", "is_budgetable", "_budgetable")
    rows = _prefer_given(rows, cost_centers, "cost_center_id", "is_active", "_cc_active")
    return _prefer_given(rows, periods, "fiscal_period_id", "is_closed", "_closed")


def resolve_import_keys(raw: DataFrame, accounts: DataFrame, cost_centers: DataFrame, periods: DataFrame) -> DataFrame:
    return resolve_keys(stage_import_rows(raw), accounts, cost_centers, periods).select("batch_id", "line_no", *CELL)


def batch_order(batches: DataFrame) -> DataFrame:
    """Batches with their apply order (1, 2, ...): received time, then batch id."""
    return assign_ids(batches, ["received_date_time", "batch_id"], 0, "batch_order")


def named_lines(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``lines`` whose (target budget, cell) the staged ``rows`` name.

    The staged cells are normally the small side: when their count is under the
    broadcast bound the fact is filtered against them map-side, before anything
    of the fact is shuffled, so the cost grows with the delivered rows.
    """
    named = rows.filter(F.col("gl_account_id").isNotNull() & F.col("cost_center_id").isNotNull() & F.col("fiscal_period_id").isNotNull())
    wanted = named.select(F.col("target_budget_header_id").alias("budget_header_id"), *CELL).distinct()
    return lines.join(broadcast_if_small(wanted), ["budget_header_id", *CELL], "left_semi").select(*lines.columns)


def existing_cells(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct (target budget, cell) of ``lines`` among the cells the staged ``rows`` name."""
    cells = lines.select("budget_header_id", *CELL)
    return named_lines(cells, rows).withColumnRenamed("budget_header_id", "target_budget_header_id").distinct()


def _finding(code: str, cond, severity) -> F.Column:
    return F.when(cond, F.struct(F.lit(code).alias("code"), severity.alias("severity")))


def resolved_rows(raw: DataFrame, batches: DataFrame, accounts: DataFrame, cost_centers: DataFrame, periods: DataFrame) -> DataFrame:
    """Staged rows with their ids and what their batch demands, written once.

    Every later check reads them again, and parsing and resolving them costs most.
    """
    ordered = batch_order(batches).select(
        "batch_id", "batch_order", "target_budget_header_id", "validation_mode", "duplicate_handling", "received_date_time"
    )
    rows = resolve_keys(stage_import_rows(raw, keep_raw=True), accounts, cost_centers, periods).join(broadcast_if_small(ordered), "batch_id")
    resolved = F.col("gl_account_id").isNotNull() & F.col("cost_center_id").isNotNull() & F.col("fiscal_period_id").isNotNull()
    return stored(rows.withColumn("_resolved", resolved), "import_rows")


def import_verdicts(
    raw: DataFrame,
    batches: DataFrame,
    accounts: DataFrame,
    cost_centers: DataFrame,
    periods: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """The verdict of every delivered row, see ``row_verdicts``."""
    return row_verdicts(resolved_rows(raw, batches, accounts, cost_centers, periods), lines)


def row_verdicts(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per staged row: findings, validity and action, with the resolved keys and typed fields.

    Findings run in a fixed order; a STRICT batch makes missing keys and
    inactive cost centers errors, a NONE batch records nothing. A row is valid
    without errors and with all keys and an amount. Action: REJECTED when
    invalid; SKIPPED for a later row of a cell already in the batch and, under
    SKIP, for existing cells; UPDATED for existing cells under UPDATE; else
    INSERTED.
    """
    existing = existing_cells(lines, rows).withColumn("_in_budget", F.lit(True))
    strict = F.col("validation_mode") == "STRICT"
    key_sev = F.when(strict, F.lit("ERROR")).otherwise(F.lit("WARNING"))
    # Cell logic runs on resolved rows only: unresolved rows all have NULL cells and, keyed
    # together, would put every unresolved row of a batch into one task. The first line of a
    # cell is a grouped minimum (combined map-side), not a window over the cell.
    first_line = (
        rows.filter(F.col("_resolved")).groupBy("batch_id", *CELL).agg(F.min("line_no").alias("_first_line"))
    )
    keyed = rows.filter(F.col("_resolved")).join(first_line, ["batch_id", *CELL]).withColumn(
        "_dup", F.col("line_no") > F.col("_first_line")
    ).drop("_first_line")
    rows = keyed.unionByName(rows.filter(~F.col("_resolved")).withColumn("_dup", F.lit(False)))
    checking = F.col("validation_mode") != "NONE"
    pre = F.array_compact(
        F.array(
            _finding("MISSING_ACCOUNT", F.col("gl_account_id").isNull(), key_sev),
            _finding("MISSING_COSTCENTER", F.col("cost_center_id").isNull(), key_sev),
            _finding("MISSING_PERIOD", F.col("fiscal_period_id").isNull(), key_sev),
            _finding("INVALID_AMOUNT", F.col("original_amount").isNull(), F.lit("ERROR")),
            _finding("NON_BUDGETABLE", F.col("gl_account_id").isNotNull() & ~F.coalesce("_budgetable", F.lit(True)), F.lit("WARNING")),
            _finding("INACTIVE_CC", F.col("cost_center_id").isNotNull() & ~F.coalesce("_cc_active", F.lit(True)), key_sev),
            _finding("CLOSED_PERIOD", F.col("fiscal_period_id").isNotNull() & F.coalesce("_closed", F.lit(False)), F.lit("ERROR")),
            _finding("DUPLICATE_IN_BATCH", F.col("_dup"), F.lit("WARNING")),
        )
    )
    rows = rows.withColumn("_pre", F.when(checking, pre).otherwise(F.array().cast("array<struct<code:string,severity:string>>")))
    storable = F.col("_resolved") & F.col("original_amount").isNotNull()
    rows = rows.withColumn("_pre_ok", storable & ~F.exists("_pre", lambda f: f["severity"] == "ERROR"))

    # First batch (in apply order) that brings a valid first row for each target cell.
    first_new = (
        rows.filter(F.col("_pre_ok") & ~F.col("_dup"))
        .groupBy("target_budget_header_id", *CELL)
        .agg(F.min("batch_order").alias("_first_order"))
    )
    resolved_rows = rows.filter(F.col("_resolved")).join(first_new, ["target_budget_header_id", *CELL], "left").join(
        existing, ["target_budget_header_id", *CELL], "left"
    )
    rows = resolved_rows.unionByName(
        rows.filter(~F.col("_resolved"))
        .withColumn("_first_order", F.lit(None).cast("bigint"))
        .withColumn("_in_budget", F.lit(None).cast("boolean")),
        allowMissingColumns=False,
    )
    exists = F.col("_resolved") & (
        F.coalesce("_in_budget", F.lit(False)) | F.coalesce(F.col("_first_order") < F.col("batch_order"), F.lit(False))
    )
    rows = rows.withColumn("_exists", exists)
    policy = F.col("duplicate_handling")
    exists_finding = _finding(
        "ALREADY_EXISTS", F.col("_exists"), F.when(policy == "REJECT", F.lit("ERROR")).otherwise(F.lit("WARNING"))
    )
    findings = F.when(checking, F.array_compact(F.concat("_pre", F.array(exists_finding)))).otherwise(F.col("_pre"))
    rows = rows.withColumn("findings", findings)
    valid = storable & ~F.exists("findings", lambda f: f["severity"] == "ERROR")
    action = (
        F.when(~valid, "REJECTED")
        .when(F.col("_dup"), "SKIPPED")
        .when(F.col("_exists") & (policy == "SKIP"), "SKIPPED")
        .when(F.col("_exists") & (policy == "UPDATE"), "UPDATED")
        .otherwise("INSERTED")
    )
    codes = F.transform("findings", lambda f: f["code"])
    return rows.select(
        "batch_id",
        "line_no",
        valid.alias("is_valid"),
        action.alias("action"),
        F.when(F.size(codes) > 0, F.array_join(codes, "; ")).alias("error_codes"),
        "findings",
        "batch_order",
        "target_budget_header_id",
        "received_date_time",
        *CELL,
        "account_number",
        "cost_center_code",
        "raw_fiscal_year",
        "raw_fiscal_month",
        "raw_original_amount",
        "original_amount",
        "adjusted_amount",
        "spread_method_code",
        "notes",
    )


def split_applied(verdicts: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The INSERTED and UPDATED rows that change lines, and the INSERTED rows refused because their cell is taken.

    Batches that check nothing or reject duplicates may name a cell that a line
    of the budget, or an earlier inserted row, already holds. Only an UPDATED
    row may change such a line.
    """
    key = ["target_budget_header_id", *CELL]
    applied = verdicts.filter(F.col("action").isin("INSERTED", "UPDATED"))
    place = F.struct("batch_order", "line_no")
    first = applied.filter(F.col("action") == "INSERTED").groupBy(*key).agg(F.min(place).alias("_first"))
    held = existing_cells(lines, applied).withColumn("_held", F.lit(True))
    marked = applied.join(first, key, "left").join(held, key, "left")
    taken = (F.col("action") == "INSERTED") & (F.coalesce("_held", F.lit(False)) | (place > F.col("_first")))
    return marked.filter(~taken).drop("_first", "_held"), marked.filter(taken).drop("_first", "_held")


def import_budget_batches(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("batch_id", "line_no", "is_valid", "action", "error_codes")


def import_batch_summary(verdicts: DataFrame, batches: DataFrame) -> DataFrame:
    """Total, valid, invalid, imported and rejected rows per batch (zeros for an empty batch)."""
    counts = verdicts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("is_valid").alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        F.count_if(F.col("action").isin("INSERTED", "UPDATED")).alias("imported_rows"),
        F.count_if(F.col("action") == "REJECTED").alias("rejected_rows"),
    )
    cols = ["total_rows", "valid_rows", "invalid_rows", "imported_rows", "rejected_rows"]
    return batches.select("batch_id").distinct().join(counts, "batch_id", "left").select(
        "batch_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def import_error_summary(verdicts: DataFrame) -> DataFrame:
    """Findings per batch and code with the most severe level seen (ERROR above WARNING)."""
    f = verdicts.select("batch_id", F.explode("findings").alias("f"))
    return f.groupBy("batch_id", F.col("f.code").alias("error_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("finding_count"),
        F.when(F.max(F.when(F.col("f.severity") == "ERROR", 1).otherwise(0)) == 1, "ERROR").otherwise("WARNING").alias("max_severity"),
    )


def rejected_import_sample(verdicts: DataFrame, n: int = 100) -> DataFrame:
    """Per batch, the ``n`` rejected rows with the lowest line numbers, with their raw text fields."""
    rej = top_n_per_group(verdicts.filter(F.col("action") == "REJECTED"), ["batch_id"], ["line_no"], n, "_rn")
    return rej.select(
        "batch_id",
        "line_no",
        "account_number",
        "cost_center_code",
        F.col("raw_fiscal_year").alias("fiscal_year"),
        F.col("raw_fiscal_month").alias("fiscal_month"),
        F.col("raw_original_amount").alias("original_amount"),
        "error_codes",
    )


def finding_messages(verdicts: DataFrame) -> DataFrame:
    """Rejected rows with their 'CODE: message' texts joined by '; ', for the quarantine."""
    msgs = F.create_map(*[x for code, msg in FINDING_MESSAGES.items() for x in (F.lit(code), F.lit(msg))])
    text = F.array_join(F.transform("findings", lambda f: F.concat(f["code"], F.lit(": "), msgs[f["code"]])), "; ")
    return verdicts.filter(F.col("action") == "REJECTED").withColumn("messages", text)

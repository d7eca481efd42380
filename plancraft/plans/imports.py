"""Budget import run: staged rows, verdicts, written lines, quarantine and batch reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancraft.operators import imports as I
from plancraft.operators.positions import assign_ids
from plancraft.plans.run import Run, conform_to, max_id, save
from plancraft.schemas import SCHEMAS
from plancraft.session import stored
from plancraft.sources.tables import PlanningTables

CELL = I.CELL


@dataclass
class ImportRun:
    verdicts: DataFrame
    inserted: DataFrame
    updated: DataFrame
    refused: DataFrame
    quarantine: DataFrame
    summary: DataFrame
    errors: DataFrame
    rejected_sample: DataFrame
    report: DataFrame


def import_budgets(
    tables: PlanningTables,
    out_dir: str,
    run: Run,
    raw: DataFrame | None = None,
    batches: DataFrame | None = None,
    earlier: ImportRun | None = None,
) -> ImportRun:
    """Validate and load delivered import batches into their target budgets.

    ``raw`` and ``batches`` default to the ``budget_import`` and
    ``import_batch`` tables. ``earlier`` is a load whose changes the budget
    lines don't show yet; they are then taken as it left them.

    Writes ``verdicts`` (one per staged row, in batch apply order and line
    number), ``inserted`` (new BULK_IMPORT lines carrying their batch id),
    ``updated`` (existing lines with the imported amounts and spread method;
    the last batch in apply order wins), ``refused`` (INSERTED rows whose cell
    is taken, which change nothing), ``quarantine``
    (rejected rows with 'CODE: message' texts) and the three batch reports.
    """
    raw = tables.budget_import if raw is None else raw
    batches = tables.import_batch if batches is None else batches
    rows = I.resolved_rows(raw, batches, tables.gl_account, tables.cost_center, tables.fiscal_period)
    # The import concerns only the lines in delivered cells: one pass over all lines finds them.
    lines = I.named_lines(tables.budget_line_item, rows)
    last_id = max_id(tables.budget_line_item, "budget_line_item_id")
    if earlier:
        unchanged = lines.join(earlier.updated.select("budget_line_item_id"), "budget_line_item_id", "left_anti").select(*lines.columns)
        lines = unchanged.unionByName(I.named_lines(earlier.updated.unionByName(earlier.inserted), rows))
        last_id = max(last_id, max_id(earlier.inserted, "budget_line_item_id"))
    lines = stored(lines, "named_lines")
    # Written in apply order (batch order, then file line), a stable row order for every reader.
    verdicts = save(I.row_verdicts(rows, lines).orderBy("batch_order", "line_no"), out_dir, "verdicts")
    applied, taken = I.split_applied(verdicts, lines)
    refused = save(taken.select("batch_id", "line_no", "target_budget_header_id", *CELL), out_dir, "refused")
    # Per target cell: the first applying batch creates the line, the last one sets its amounts.
    w_last = Window.partitionBy("target_budget_header_id", *CELL).orderBy(F.col("batch_order").desc(), F.col("line_no").desc())
    latest = applied.withColumn("_rn", F.row_number().over(w_last)).filter("_rn = 1").drop("_rn")
    wanted = latest.select("target_budget_header_id", *CELL)
    existing = lines.select(
        F.col("budget_header_id").alias("target_budget_header_id"), *CELL, "budget_line_item_id"
    ).join(wanted, ["target_budget_header_id", *CELL], "left_semi")
    first_batch = (
        applied.filter(F.col("action") == "INSERTED")
        .groupBy("target_budget_header_id", *CELL)
        .agg(F.min_by("batch_id", "batch_order").alias("_first_batch"))
    )
    new_cells = latest.join(existing, ["target_budget_header_id", *CELL], "left_anti").join(
        first_batch, ["target_budget_header_id", *CELL], "left"
    )
    inserted_rows = new_cells.select(
        F.col("target_budget_header_id").alias("budget_header_id"),
        *CELL,
        "original_amount",
        F.coalesce("adjusted_amount", F.lit(0)).cast("decimal(19,4)").alias("adjusted_amount"),
        "spread_method_code",
        F.lit("BULK_IMPORT").alias("source_system"),
        F.coalesce("_first_batch", "batch_id").alias("import_batch_id"),
        F.lit(False).alias("is_allocated"),
        F.lit(run.user_id).cast("bigint").alias("last_modified_by_user_id"),
        run.ts().alias("last_modified_date_time"),
    )
    inserted_rows = assign_ids(inserted_rows, ["budget_header_id", *CELL], last_id, "budget_line_item_id")
    inserted = save(conform_to(inserted_rows, SCHEMAS["budget_line_item"]), out_dir, "inserted", ["budget_header_id"])
    changes = latest.join(existing, ["target_budget_header_id", *CELL]).select(
        "budget_line_item_id",
        F.col("original_amount").alias("_o"),
        F.coalesce("adjusted_amount", F.lit(0)).cast("decimal(19,4)").alias("_a"),
        F.col("spread_method_code").alias("_s"),
        F.col("batch_id").alias("_batch"),
    )
    updated_rows = lines.join(changes, "budget_line_item_id").select(
        *[
            {
                "original_amount": F.col("_o").alias("original_amount"),
                "adjusted_amount": F.col("_a").alias("adjusted_amount"),
                "spread_method_code": F.col("_s").alias("spread_method_code"),
                "import_batch_id": F.col("_batch").alias("import_batch_id"),
                "last_modified_by_user_id": F.lit(run.user_id).cast("bigint").alias("last_modified_by_user_id"),
                "last_modified_date_time": run.ts().alias("last_modified_date_time"),
            }.get(c, F.col(c))
            for c in SCHEMAS["budget_line_item"].fieldNames()
        ]
    )
    updated = save(updated_rows, out_dir, "updated", ["budget_header_id"])
    quarantine = save(
        I.finding_messages(verdicts).select(
            "batch_id", "line_no", "account_number", "cost_center_code", "raw_fiscal_year", "raw_fiscal_month",
            "raw_original_amount", "error_codes", "messages",
        ),
        out_dir,
        "quarantine",
    )
    summary = save(I.import_batch_summary(verdicts, batches), out_dir, "report_summary")
    errors = save(I.import_error_summary(verdicts), out_dir, "report_errors")
    sample = save(I.rejected_import_sample(verdicts), out_dir, "report_rejected_sample")
    # One JSON document per batch; its arrays are bounded by the nine codes and the hundred-row sample.
    err_docs = errors.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct("error_code", "finding_count", "max_severity"))).alias("errors")
    )
    sample_docs = sample.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "account_number", "cost_center_code", "error_codes"))).alias("_sample")
    )
    report = save(
        summary.join(err_docs, "batch_id", "left")
        .join(sample_docs, "batch_id", "left")
        .select(
            "batch_id",
            F.to_json(
                F.struct(
                    "batch_id",
                    F.struct("total_rows", "valid_rows", "invalid_rows", "imported_rows", "rejected_rows").alias("summary"),
                    F.coalesce("errors", F.array()).alias("errors"),
                    F.coalesce("_sample", F.array()).alias("rejected_sample"),
                )
            ).alias("report"),
        ),
        out_dir,
        "report",
    )
    return ImportRun(verdicts, inserted, updated, refused, quarantine, summary, errors, sample, report)


def import_corrections(tables: PlanningTables, first: ImportRun, corrections: DataFrame, out_dir: str, run: Run) -> ImportRun:
    """Import delivered rows again with corrected keys, after the ``first`` load of their batches.

    ``corrections`` (batch_id, line_no and any of gl_account_id, cost_center_id,
    fiscal_period_id) names the rows and the ids that win over their codes; all
    other fields come from the delivered row. The corrected rows of a batch are
    judged as one new delivery of it, against the budgets as the first load left
    them, and written like any import.
    """
    rows = tables.budget_import.join(corrections, ["batch_id", "line_no"])
    return import_budgets(tables, out_dir, run, raw=rows, earlier=first)

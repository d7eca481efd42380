"""Incremental budget import from a stream of delivered rows.

Rows arrive through a file stream. Each micro-batch is staged under
``staging/epoch=<id>``, overwritten on replay, so staging is exactly-once
given the stream checkpoint. After the stream has consumed everything that
has arrived, the results are brought up to date: batches that received rows
since the last applied epoch, and every batch after the earliest of them in
(received time, batch id) order, are computed again from all staged rows and
their verdicts replace the earlier ones folder by folder (one folder per batch
id); line changes, quarantine and reports are rewritten from all verdicts.
``progress`` records the last applied epoch and is written last.

So rows of a batch that arrive late are never lost, a replayed or restarted
run rewrites the same folders with the same content, and a batch delivered
twice counts once (rows are unique per batch id and line number). Verdicts
always come from every staged row against the lines present before the first
batch, which is what a single load of all batches computes, so the streamed
result equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from plancraft.operators import imports as I
from plancraft.plans.run import Run, out_path
from plancraft.schemas import SCHEMAS
from plancraft.sources.tables import PlanningTables


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stage_stream(spark: SparkSession, source_path: str, out_dir: str) -> None:
    """Consume every row that has arrived at ``source_path`` into the staging folder, then stop."""
    staging = out_path(out_dir, "staging")

    def stage(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staging}/epoch={epoch_id}")

    query = (
        spark.readStream.schema(SCHEMAS["budget_import"])
        .parquet(source_path)
        .writeStream.foreachBatch(stage)
        .option("checkpointLocation", out_path(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def apply_arrived_batches(tables: PlanningTables, out_dir: str, run: Run) -> list[str]:
    """Bring the results up to date with the staged rows; returns the ids of the batches written."""
    spark = tables.spark
    staged_schema = StructType([*SCHEMAS["budget_import"].fields, StructField("epoch", LongType())])
    staged = _read_or_empty(spark, out_path(out_dir, "staging"), staged_schema)
    progress = _read_or_empty(spark, out_path(out_dir, "progress"), "epoch bigint")
    last = progress.agg(F.max("epoch")).first()[0]
    last = -1 if last is None else int(last)
    newest = staged.agg(F.max("epoch")).first()[0]
    if newest is None or int(newest) <= last:
        return []
    arrived = staged.select("batch_id").distinct()
    ordered = I.batch_order(tables.import_batch.join(arrived, "batch_id", "left_semi")).select("batch_id", "batch_order")
    dirty = staged.filter(F.col("epoch") > last).select("batch_id").distinct()
    first_dirty = ordered.join(dirty, "batch_id", "left_semi").agg(F.min("batch_order")).first()[0]
    if first_dirty is None:
        affected_ids = []
    else:
        affected_ids = [r[0] for r in ordered.filter(F.col("batch_order") >= first_dirty).select("batch_id").collect()]
    if affected_ids:
        rows = staged.drop("epoch")
        batches = tables.import_batch.join(arrived, "batch_id", "left_semi")
        affected = spark.createDataFrame([(b,) for b in affected_ids], "batch_id string")
        verdicts = I.import_verdicts(
            rows, batches, tables.gl_account, tables.cost_center, tables.fiscal_period, tables.budget_line_item
        ).join(F.broadcast(affected), "batch_id", "left_semi")
        _overwrite_batches(verdicts, out_path(out_dir, "verdicts"))
        # Line changes, quarantine and reports follow from the verdicts of all batches and are
        # rewritten whole, so nothing stays of a batch whose rows got another verdict.
        applied = spark.read.schema(verdicts.schema).parquet(out_path(out_dir, "verdicts"))
        changes = I.split_applied(applied, tables.budget_line_item)[0].select(
            "batch_id",
            F.col("target_budget_header_id").alias("budget_header_id"),
            *I.CELL,
            "original_amount",
            F.coalesce("adjusted_amount", F.lit(0)).cast("decimal(19,4)").alias("adjusted_amount"),
            "spread_method_code",
            F.lit("BULK_IMPORT").alias("source_system"),
            "action",
            "batch_order",
            "line_no",
            run.ts().alias("last_modified_date_time"),
        )
        _rewrite(changes, out_path(out_dir, "line_changes"))
        _rewrite(I.finding_messages(applied).select("batch_id", "line_no", "error_codes", "messages"), out_path(out_dir, "quarantine"))
        _rewrite(I.import_batch_summary(applied, batches), out_path(out_dir, "report_summary"))
        _rewrite(I.import_error_summary(applied), out_path(out_dir, "report_errors"))
        _rewrite(I.rejected_import_sample(applied), out_path(out_dir, "report_rejected_sample"))
    spark.createDataFrame([(int(newest),)], "epoch bigint").write.mode("append").parquet(out_path(out_dir, "progress"))
    return affected_ids


def _rewrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _overwrite_batches(df: DataFrame, path: str) -> None:
    """Replace the folders of the batches present in ``df``, leaving other batches as they are.

    Rows are first brought together by batch, so that a folder gets few files however many tasks there are.
    """
    df.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").option("partitionOverwriteMode", "dynamic").parquet(path)


def import_stream(tables: PlanningTables, source_path: str, out_dir: str, run: Run) -> DataFrame:
    """Stage what has arrived, apply the complete batches, and return the verdict of every applied row.

    Calling it again after a stop, or after more rows arrive, resumes from the
    stream checkpoint and the progress table.
    """
    stage_stream(tables.spark, source_path, out_dir)
    apply_arrived_batches(tables, out_dir, run)
    verdicts = _read_or_empty(
        tables.spark, out_path(out_dir, "verdicts"), "batch_id string, line_no bigint, is_valid boolean, action string, error_codes string"
    )
    return verdicts.select("batch_id", "line_no", "is_valid", "action", "error_codes")

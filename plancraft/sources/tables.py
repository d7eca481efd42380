"""Typed scans and sinks of the planning tables (one Parquet dataset per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancraft.schemas import PLANNING_TABLES, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A file-stream source path for a table stored as one Parquet file or as a folder of parts.

    A file stream needs a glob or a folder; the one-character class matches the
    table's own name either way.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one planning table with its declared schema; nothing is inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite", in_order: bool = False) -> None:
    """Write a result table as Parquet, optionally partitioned (budget lines by budget).

    A partitioned write is first range-partitioned on the partition columns and
    a row hash: each task then holds one or a few partition values, so the
    folder gets few files per value, while a value holding a large share of the
    rows is still spread over many tasks. Rows ``in_order`` of the partition
    columns already lie that way.
    """
    if partition_by and not in_order:
        df = df.repartitionByRange(*[F.col(c) for c in partition_by], F.xxhash64(*[F.col(c) for c in df.columns]))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class PlanningTables:
    """Lazily scanned planning tables under one folder.

    Each attribute is a DataFrame over ``<root>/<table>.parquet``; a table is
    only scanned when a plan uses it, and Catalyst prunes its columns.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.root, name)

    def replace(self, **frames: DataFrame) -> "PlanningTables":
        """A view of the same tables with some replaced, e.g. by a job's output."""
        return PlanningTables(self.spark, self.root, {**self._overrides, **frames})

    @cached_property
    def fiscal_period(self) -> DataFrame:
        return self.table("fiscal_period")

    @cached_property
    def gl_account(self) -> DataFrame:
        return self.table("gl_account")

    @cached_property
    def cost_center(self) -> DataFrame:
        return self.table("cost_center")

    @cached_property
    def cost_center_history(self) -> DataFrame:
        return self.table("cost_center_history")

    @cached_property
    def budget_header(self) -> DataFrame:
        return self.table("budget_header")

    @cached_property
    def budget_line_item(self) -> DataFrame:
        return self.table("budget_line_item")

    @cached_property
    def import_batch(self) -> DataFrame:
        return self.table("import_batch")

    @cached_property
    def budget_import(self) -> DataFrame:
        return self.table("budget_import")

    @cached_property
    def allocation_rule(self) -> DataFrame:
        return self.table("allocation_rule")

    @cached_property
    def consolidation_journal(self) -> DataFrame:
        return self.table("consolidation_journal")

    @cached_property
    def consolidation_journal_line(self) -> DataFrame:
        return self.table("consolidation_journal_line")


def load_tables(spark: SparkSession, root: str) -> PlanningTables:
    return PlanningTables(spark, root)


def table_counts(tables: PlanningTables, names=PLANNING_TABLES) -> DataFrame:
    """Row count of each planning table, repeated rows included."""
    parts = [tables.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

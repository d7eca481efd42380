"""Run context and output helpers shared by the pipelines."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancraft.sources.tables import write_table


@dataclass(frozen=True)
class Run:
    """Identity and clock of one pipeline run, fixed by the caller so reruns repeat exactly."""

    run_id: str
    run_date: dt.date = dt.date(2027, 1, 8)
    user_id: int = 1
    now: dt.datetime = field(default=None)

    @property
    def timestamp(self) -> dt.datetime:
        return self.now if self.now is not None else dt.datetime.combine(self.run_date, dt.time())

    def ts(self):
        return F.lit(self.timestamp).cast("timestamp_ntz")


def out_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def save(df: DataFrame, out_dir: str, name: str, partition_by: list[str] | None = None, in_order: bool = False, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as ``<out_dir>/<name>``, or append it to that table, and return the table.

    Rows ``in_order`` of the partition columns, as ``assign_ids`` gives them, are written without another shuffle.
    """
    path = out_path(out_dir, name)
    write_table(df, path, partition_by, mode, in_order)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def max_id(df: DataFrame, col: str) -> int:
    """Largest id in use (0 for an empty table): one small aggregate collected as a gate value."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def step_log(spark: SparkSession, steps: list[tuple]) -> DataFrame:
    """A step log: (step_number, step_name, status, rows_processed, message)."""
    rows = [(i + 1, name, status, int(rows), msg) for i, (name, status, rows, msg) in enumerate(steps)]
    return spark.createDataFrame(rows, "step_number int, step_name string, status string, rows_processed bigint, message string")


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in order, filling absent ones with NULL of the declared type."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_free_versions(new: DataFrame, headers: DataFrame, order: str) -> DataFrame:
    """New budget headers with the next free version numbers of their code and year, in ``order``."""
    key = ["budget_code", "fiscal_year"]
    last = headers.groupBy(*key).agg(F.max("version_number").alias("_last"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(order))
    version = (F.coalesce("_last", F.lit(0)) + F.col("_place")).cast("int")
    return new.withColumn("_place", place).join(last, key, "left").withColumn("version_number", version).drop("_place", "_last")

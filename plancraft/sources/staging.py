"""Staging sources for budget imports beyond the delivered-row table.

``stage_fixed_width``: text files whose records follow a caller-supplied column
layout, as a bulk loader with a format file reads them. The first line of
each file is a header and is skipped. A record that is too short for the
layout, or whose year, month or amount text does not parse, is a bad record:
it is returned in a second DataFrame with its file, line and reason instead
of being dropped, and more than ``max_errors`` of them abort the load.

``stage_csv``: delimited files with one header row and the eight import
columns by position; values are trimmed, empty is NULL, and a line with the
wrong number of fields is kept with the fields it has.

``stage_query``: rows keyed by business code from a query against a remote
database over JDBC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancraft.operators.imports import RAW_TEXT, stage_import_rows
from plancraft.operators.positions import assign_ids


@dataclass(frozen=True)
class Field:
    """One fixed-width column: 1-based start position and width in characters."""

    name: str
    start: int
    width: int


@dataclass
class StagedFile:
    rows: DataFrame
    bad_records: DataFrame


class TooManyBadRecords(RuntimeError):
    pass


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file with their 1-based line number in that file.

    Rows of a file split keep file order inside their scan task; the split's
    start offset orders the splits of a file, so a small table of split sizes
    gives each split its first line number.
    """
    text = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value"),
    )
    w = Window.partitionBy("file", "split").orderBy("_seq")
    local = text.withColumn("_n", F.row_number().over(w))
    sizes = local.groupBy("file", "split").agg(F.max("_n").alias("_size"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", "split", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), ["file", "split"]).select(
        "file", (F.col("_off") + F.col("_n")).cast("bigint").alias("line_no"), "value"
    )


def stage_fixed_width(
    spark: SparkSession,
    path: str,
    layout: list[Field],
    batch_id: str | None = None,
    first_row: int = 2,
    max_errors: int = 1000,
    error_path: str | None = None,
    batch_id_pattern: str = r"([^/]+)$",
) -> StagedFile:
    """Typed staging rows from fixed-width files, and the bad records.

    ``layout`` names the import columns (account_number, cost_center_code,
    fiscal_year, fiscal_month, original_amount, adjusted_amount,
    spread_method_code, notes); a column it omits is NULL. The batch id is
    ``batch_id`` or, without one, the first group of ``batch_id_pattern`` in
    the file path (by default the file name). Parsing then follows the
    delivered-row staging: text trimmed, empty as NULL, plain numbers only.
    A file with more than ``max_errors`` bad records stops the load; otherwise
    they are added to ``error_path`` when that is given.
    """
    lines = _numbered_lines(spark, path).filter(F.col("line_no") >= first_row)
    record_end = max(f.start + f.width - 1 for f in layout)
    by_name = {f.name: f for f in layout}
    raw = lines.select(
        (F.lit(batch_id) if batch_id is not None else F.regexp_extract("file", batch_id_pattern, 1)).alias("batch_id"),
        "line_no",
        "file",
        F.length("value").alias("_len"),
        *[
            (F.substring("value", by_name[c].start, by_name[c].width) if c in by_name else F.lit(None).cast("string")).alias(c)
            for c in RAW_TEXT
        ],
    )
    staged = stage_import_rows(raw, keep_raw=True).join(
        raw.select("batch_id", "line_no", "file", "_len"), ["batch_id", "line_no"]
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_len") < record_end, F.lit("short record")),
            *[
                F.when(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"unparsable {c}"))
                for c in ("fiscal_year", "fiscal_month", "original_amount", "adjusted_amount")
            ],
        )
    )
    flagged = staged.withColumn("reasons", reasons)
    bad = flagged.filter(F.size("reasons") > 0).select("file", "batch_id", "line_no", F.array_join("reasons", "; ").alias("reason"))
    worst = bad.groupBy("file").count().orderBy(F.desc("count")).first()
    if worst and worst["count"] > max_errors:
        raise TooManyBadRecords(f"{worst['count']} bad records in {worst['file']} exceed the limit of {max_errors} per file")
    if error_path:
        bad.write.mode("append").parquet(error_path)
    rows = flagged.filter(F.size("reasons") == 0).select(
        "batch_id", "line_no", *[c for c in RAW_TEXT]
    )
    return StagedFile(rows, bad)


CSV_COLUMNS = RAW_TEXT


def stage_csv(spark: SparkSession, path: str, batch_id: str | None = None, batch_id_pattern: str = r"([^/]+)$") -> StagedFile:
    """Typed staging rows from CSV files (UTF-8, header row, optional double quotes), and the bad records.

    All eight fields are read as text and parsed like delivered rows; a line
    whose year, month or amount text does not parse is a bad record, returned
    with its reason rather than dropped. Line numbers count the header as line 1.
    """
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    text = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    numbered = text.select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("_seq"),
        *CSV_COLUMNS,
    )
    w = Window.partitionBy("file", "split").orderBy("_seq")
    local = numbered.withColumn("_n", F.row_number().over(w))
    sizes = local.groupBy("file", "split").agg(F.max("_n").alias("_size"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", "split", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    raw = local.join(F.broadcast(offsets), ["file", "split"]).select(
        (F.lit(batch_id) if batch_id is not None else F.regexp_extract("file", batch_id_pattern, 1)).alias("batch_id"),
        # The header is line 1 of the file, so data lines start at 2.
        (F.col("_off") + F.col("_n") + 1).cast("bigint").alias("line_no"),
        "file",
        *CSV_COLUMNS,
    )
    staged = stage_import_rows(raw, keep_raw=True).join(raw.select("batch_id", "line_no", "file"), ["batch_id", "line_no"])
    reasons = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"unparsable {c}"))
                for c in ("fiscal_year", "fiscal_month", "original_amount", "adjusted_amount")
            ]
        )
    )
    flagged = staged.withColumn("reasons", reasons)
    bad = flagged.filter(F.size("reasons") > 0).select("file", "batch_id", "line_no", F.array_join("reasons", "; ").alias("reason"))
    rows = flagged.filter(F.size("reasons") == 0).select("batch_id", "line_no", *CSV_COLUMNS)
    return StagedFile(rows, bad)


def stage_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None, batch_id: str = "REMOTE") -> DataFrame:
    """Staging rows from a remote query returning the seven business-code columns (no spread method).

    The query result is read in parallel by the JDBC source when ``properties``
    name a partition column and bounds; rows are numbered in the source's key
    order (account, cost center, year, month) to give a stable line order.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    remote = reader.load()
    cols = ["account_number", "cost_center_code", "fiscal_year", "fiscal_month", "original_amount", "adjusted_amount", "notes"]
    text = remote.select(*[F.col(c).cast("string").alias(c) for c in cols])
    numbered = assign_ids(
        text, ["account_number", "cost_center_code", "fiscal_year", "fiscal_month", "original_amount", "adjusted_amount", "notes"], 1, "line_no"
    ).select(F.lit(batch_id).alias("batch_id"), "line_no", *cols, F.lit(None).cast("string").alias("spread_method_code"))
    return stage_import_rows(numbered)


def stage_frame(rows: DataFrame, batch_id: str = "FRAME") -> DataFrame:
    """Staging rows from a DataFrame that already carries table ids (gl_account_id, cost_center_id, fiscal_period_id).

    Given to an import as its raw rows, these ids win over the codes; a ``line_no`` column, when
    present, keeps the caller's row order, otherwise rows are numbered by their ids.
    """
    cols = set(rows.columns)
    keyed = rows.select(
        *[
            (F.col(c) if c in cols else F.lit(None)).cast(t).alias(c)
            for c, t in (
                ("gl_account_id", "bigint"), ("cost_center_id", "bigint"), ("fiscal_period_id", "bigint"),
                ("account_number", "string"), ("cost_center_code", "string"), ("fiscal_year", "int"), ("fiscal_month", "int"),
                ("original_amount", "decimal(19,4)"), ("adjusted_amount", "decimal(19,4)"), ("spread_method_code", "string"),
                ("notes", "string"),
            )
        ],
        *([F.col("line_no").cast("bigint").alias("line_no")] if "line_no" in cols else []),
    )
    if "line_no" not in cols:
        keyed = assign_ids(keyed, ["gl_account_id", "cost_center_id", "fiscal_period_id", "account_number", "cost_center_code"], 1, "line_no")
    return keyed.withColumn("batch_id", F.lit(batch_id))


def stage_table(spark: SparkSession, name: str, batch_id: str | None = None) -> DataFrame:
    """Staging rows from a named table of text rows keyed by business codes (the delivered-row layout)."""
    table = spark.table(name)
    if "batch_id" not in table.columns:
        table = table.withColumn("batch_id", F.lit(batch_id or name))
    elif batch_id is not None:
        table = table.withColumn("batch_id", F.lit(batch_id))
    return stage_import_rows(table)

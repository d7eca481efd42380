"""Exact deduplication that stays even when one text fills a large share of the table.

Copies meet in three steps, each grouping on the whole text next to its digest:
inside every map task (Spark's partial aggregation), then per digest and salt,
then per digest. A text with a billion copies thus reaches the last step as a
handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancraft.llm.texts import lookup, without_ids

SALTS = 16


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        text.alias("text"),
        F.sha2(text, 256).alias("digest"),
        F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int").alias("salt"),
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that occurs more than once: digest, keep_id (largest id) and group_size."""
    salted = _keyed(docs, id_col, text_col).groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return (
        salted.groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .filter("group_size > 1")
        .drop("text")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The copy group of every row: keep_id, group_size, kept and the text's SHA-256.

    A null text counts as empty. The row with the largest id stays; a null id is
    below all others, and a group in which every id is null keeps null. Rows that
    repeat an id and its text are counted each and share one verdict.
    """
    rows = _keyed(docs, id_col, text_col).select("doc_id", "digest")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return lookup(rows, copy_groups(docs, id_col, text_col), "digest", "doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text also stands under a larger id, with all columns.

    Ids are taken to be unique; a row that repeats both id and text stays.
    """
    report = exact_duplicates(docs, id_col, text_col)
    return without_ids(docs, report.filter(~F.col("kept")).select("doc_id"), id_col)

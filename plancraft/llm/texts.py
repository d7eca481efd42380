"""Text helpers shared by the operators.

A word is a run of characters other than the six ASCII white-space characters.
That is what ``bytes.split()`` gives on UTF-8, so Python code splits bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from plancraft.operators.joins import shuffled

WHITE_SPACE = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    """Consecutive runs of texts of at most ``max_bytes`` each (a longer text stands alone)."""
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > max_bytes:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def struct_type(fields: dict[str, pa.DataType]) -> T.StructType:
    """The Spark type of an Arrow function that returns ``fields``."""
    return T.StructType([T.StructField(name, from_arrow_type(kind)) for name, kind in fields.items()])


def struct_array(columns, fields: dict[str, pa.DataType]) -> pa.Array:
    """The columns, in the order of ``fields``, as one Arrow array of structs."""
    arrays = [pa.array(c, kind) for c, kind in zip(columns, fields.values(), strict=True)]
    return pa.StructArray.from_arrays(arrays, list(fields))


def lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, salts: int = 16) -> DataFrame:
    """Left join of ``rows`` with a ``table`` of one row per ``key``, where a few keys may hold most rows.

    The table is repeated once per salt, and the rows of a key spread over the
    salts by another column, so no key meets in a single task.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")
    repeated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt).join(shuffled(repeated), [key, "_salt"], "left").drop("_salt")


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in the one column of ``dropped``; rows without an id stay."""
    ids = dropped.toDF("_dropped_id")
    return docs.join(ids, docs[id_col] == ids["_dropped_id"], "left_anti")

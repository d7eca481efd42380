"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow key table (a few ids) that are safe to ship to every task: about 64 MB.
BROADCAST_ROW_LIMIT = 2_000_000


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked for a merge join, for tables that grow with the input.

    The planner takes the size of a Parquet file, or of a table before its rows
    are repeated, for the size in memory. That may be a hundredth of it, and the
    broadcast that follows has to fit the driver.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else for a merge join.

    The count is one small job over ``df``, so the broadcast size is always checked.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else shuffled(df)

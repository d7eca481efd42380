"""Decimal money expressions.

Amounts stay decimal(19,4); sums are cast back to (19,4) so later divisions
keep their scale. ``round`` on decimals rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancraft.schemas import MONEY


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    return col_(c).cast(MONEY)


def final_amount(original="original_amount", adjusted="adjusted_amount") -> Column:
    """Final amount of a budget line: original plus adjustment, exact, a NULL part counted as 0."""
    return (F.coalesce(col_(original), F.lit(0)) + F.coalesce(col_(adjusted), F.lit(0))).cast(MONEY)


def with_final(lines: DataFrame, name: str = "final_amount") -> DataFrame:
    return lines.withColumn(name, final_amount())


def money_sum(c) -> Column:
    """Sum of a money column, back in decimal(19,4)."""
    return F.sum(col_(c)).cast(MONEY)


def money_sum0(c) -> Column:
    """Sum with NULL counted as 0 and an empty group giving 0."""
    return F.coalesce(F.sum(F.coalesce(col_(c), F.lit(0))), F.lit(0)).cast(MONEY)


def round_half_away(c, scale_col, lo: int = -15, hi: int = 8) -> Column:
    """Round to a per-row number of decimals; ``round`` needs a literal scale, so branch on it.

    The branches cover every digit of the money type; a higher scale changes nothing.
    """
    c = col_(c)
    s = col_(scale_col)
    expr = c
    for k in range(hi, lo - 1, -1):
        expr = F.when(s == k, F.round(c, k)).otherwise(expr)
    return expr


def decimal_or_null(c, dtype: str = MONEY) -> Column:
    """Cast a double to decimal, giving NULL for values outside the type or not finite."""
    c = col_(c)
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c.try_cast(dtype))

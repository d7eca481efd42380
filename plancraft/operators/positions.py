"""Dense row numbers within a group, without sending a whole group to one task.

``row_number()`` over ``Window.partitionBy(budget)`` puts every line of a budget
in one task, which breaks on a budget holding a large share of the data.
Instead the rows are range-partitioned on (group, order) and sorted inside each
partition, so a row's place in its partition already numbers it: no second
shuffle. A small table, one row per group and partition that it reaches into,
turns places into numbers. Range bounds come from sampling, which can differ
between two evaluations of the same input, so the sorted rows are written
once and both the table and the final join read that copy.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancraft.operators.joins import broadcast_if_small
from plancraft.session import cut_lineage, stored

#: ``monotonically_increasing_id`` holds the partition above these bits and the place in it below.
_PLACE_BITS = 33


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def number_rows(
    df: DataFrame,
    by: list[str],
    order: list[Column | str],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by`` group in ``order`` (which must be a total order)."""
    local = _placed(df, [*[F.col(b) for b in by], *[F.col(o) if isinstance(o, str) else o for o in order]], num_partitions)
    parts = local.groupBy("_pid", *by).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    prior = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("_pid", *by, (F.coalesce(F.sum("_cnt").over(prior), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # Written once, so that checking its size doesn't read all rows again.
    out = _null_safe_join(local, broadcast_if_small(cut_lineage(shifts)), ["_pid", *by])
    return out.withColumn(name, (F.col("_place") + F.col("_shift")).cast("bigint")).drop("_pid", "_place", "_shift")


def _placed(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` sorted over all its partitions, with each row's partition ``_pid`` and place in it ``_place`` (from 0)."""
    slices = [num_partitions] if num_partitions else []
    at = df.repartitionByRange(*slices, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = at.withColumn("_pid", F.shiftright("_at", _PLACE_BITS).cast("int")).withColumn("_place", F.col("_at").bitwiseAND(2**_PLACE_BITS - 1))
    return stored(placed.drop("_at"), "placed")


def assign_ids(df: DataFrame, order: list[Column | str], start: Column | int, name: str) -> DataFrame:
    """Surrogate keys ``start + 1, start + 2, ...`` in ``order`` over the whole DataFrame."""
    placed = _placed(df, [F.col(o) if isinstance(o, str) else o for o in order])
    # One number per partition, small enough to add up here.
    counts = sorted(placed.groupBy("_pid").count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    offsets = df.sparkSession.createDataFrame([(pid, n) for (pid, _), n in zip(counts, before)], "_pid int, _before bigint")
    shifted = placed.join(F.broadcast(offsets), "_pid")
    base = start if isinstance(start, Column) else F.lit(start)
    return shifted.withColumn(name, (base + F.col("_before") + F.col("_place") + 1).cast("bigint")).drop("_pid", "_place", "_before")


def top_n_per_group(df: DataFrame, by: list[str], order: list[Column | str], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``by`` group in ``order`` (a total order), numbered from 1.

    Each input partition first keeps its own first ``n`` per group, so the final
    ranking sees at most ``n`` rows per group and input partition, however
    large one group is.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    local = (
        df.withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(Window.partitionBy("_part", *by).orderBy(*order_cols)))
        .filter(F.col("_local") <= n)
        .drop("_part", "_local")
    )
    ranked = local.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order_cols)))
    return ranked.filter(F.col(name) <= n)

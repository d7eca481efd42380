"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target in words, so a document should appear
``target / source size`` times: a whole number of copies plus a fraction.
Fractions are settled in pairs. Words move from one document's fraction to the
other's, in a random direction that keeps both expectations, until one of the
two is 0 or 1. What a source takes therefore stays within one document of its
target. Groups of bounded size settle their pairs in parallel, and what each
group leaves over, one document at most, meets in the next level of a tree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancraft.llm.texts import word_count
from plancraft.operators.positions import number_rows
from plancraft.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEAT = 2.0

GROUP_ROWS = 5_000
FAN_IN = 64


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeat: float = MAX_REPEAT
) -> DataFrame:
    """``sources`` (source, source_size) with their target in words.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words by them. A target stops at ``max_repeat`` times its
    source's size, and the others divide the excess by weight until none is above.
    """
    ranked = number_rows(sources.withColumn("_all", F.lit(0)), ["_all"], [F.col("source").asc_nulls_last()], "_rank")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = stored(
        ranked.select("*", turn.alias("weight"), (max_repeat * F.col("source_size")).alias("most")).drop("_rank"),
        "source_weights",
    )
    total = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # ``level``: words per unit of weight for the sources that are not full yet
        above = F.col("weight") * level >= F.col("most")
        taken, free, n = table.agg(
            F.sum(F.when(above, F.col("most")).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight"))), F.count_if(above)
        ).first()
        if n == full or not free:
            break
        full, level = n, (total - taken) / free
    target = F.when(above, F.col("most")).otherwise(F.col("weight") * level) if free else F.col("most")
    return table.withColumn("target", target).drop("weight", "most")


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Settles the fractions of one group in pairs; at most one row stays open.

    Columns: size, fraction, luck (a number from 0 to 1, fixed for the row),
    copies and open. Long documents are paired first, so that a short one is
    left; the fixed order also makes a rerun give the same result.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=False, kind="stable", ignore_index=True)
    size, fraction, copies = rows["size"].to_list(), rows["fraction"].to_list(), rows["copies"].to_list()
    luck, still = rows["luck"].to_list(), [False] * len(rows)
    held = None
    for i in range(len(rows)):
        if held is None:
            held = i
            continue
        a, b = fraction[held] * size[held], fraction[i] * size[i]
        to_a, to_b = min(size[held] - a, b), min(a, size[i] - b)
        if luck[i] * (to_a + to_b) < to_b:
            a, b, a_done, b_done = a + to_a, b - to_a, to_a == size[held] - a, to_a == b
            a_copy, b_copy = 1, 0
        else:
            a, b, a_done, b_done = a - to_b, b + to_b, to_b == a, to_b == size[i] - b
            a_copy, b_copy = 0, 1
        fraction[held], fraction[i] = a / size[held], b / size[i]
        if b_done:
            copies[i] += b_copy
        if a_done:
            copies[held] += a_copy
            held = None if b_done else i
    if held is not None:
        still[held] = True
    return rows.assign(fraction=fraction, copies=copies, open=still)


def _luck(seed: int) -> Column:
    """A number from 0 to 1 that depends on the row and the seed only."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) / float(1 << 52)


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0, **options) -> DataFrame:
    """How often the mix takes every row of ``docs``.

    Columns: doc_id, size (words), source_size, target (of its source), taken
    (words, repeats counted) and copies. Texts without words, null ones included,
    are never taken. A null source is a source of its own. Repeated rows count
    and are settled each. ``options`` go to ``source_targets``.
    """
    sized = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "document_sizes",
    )
    groups = F.ceil(F.count(F.lit(1)) / GROUP_ROWS)
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), groups.alias("groups")), "sources")
    most_groups = sources.agg(F.max("groups")).first()[0] or 1
    targets = source_targets(sources, **options).withColumnRenamed("source", "_source")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (
        sized.join(targets, sized["source"].eqNullSafe(targets["_source"]))
        .drop("_source")
        .withColumn("copies", F.floor(rate))
        .withColumn("fraction", rate - F.floor(rate))
        .withColumn("luck", _luck(seed))
        .withColumn("open", F.col("fraction") > 0)
        .withColumn("group", F.pmod(F.xxhash64("doc_id"), F.col("groups")))
    )
    settled = state.filter(~F.col("open"))
    rest = state.filter("open")
    while True:
        seed += 1
        level = stored(rest.groupBy("source", "group").applyInPandas(settle, state.schema), "mix_level")
        settled = settled.unionByName(level.filter(~F.col("open")))
        rest = level.filter("open").withColumn("luck", _luck(seed))
        if most_groups == 1:
            break
        most_groups = -(-most_groups // FAN_IN)
        rest = rest.withColumn("groups", F.ceil(F.col("groups") / FAN_IN)).withColumn("group", F.pmod("group", "groups"))
    # one document per source may be left; chance decides on it
    last = rest.withColumn("copies", F.col("copies") + (F.col("luck") < F.col("fraction")).cast("long"))
    return settled.unionByName(last).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as planned, with all its columns.

    Rows that share an id are each taken as often as the most taken of them.
    """
    plan = mix_plan(docs, id_col, **options).groupBy(F.col("doc_id").alias("_mix_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(plan.filter("_copies > 0"), docs[id_col].eqNullSafe(plan["_mix_id"]))
    repeats = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_repeat")
    return taken.select(*[docs[c] for c in docs.columns], repeats).drop("_repeat")

"""Cost-center hierarchy: tree walks, name paths, subtotals and time-versioned views.

The cost-center table is a forest stored as an adjacency list. Every walk up
the tree uses pointer jumping: each pass joins the table of walks to itself and
appends to each open walk the walk of the node where it stops, so walks double
per pass. Depth-limited walks (the tree, name paths) need ``log2`` of the limit
in joins; unbounded ones (defect classification) at most ``log2(nodes)`` passes,
with the lineage cut after each pass. The number of joins never depends on the
number of nodes.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancraft.functions.codes import effective_on
from plancraft.functions.money import final_amount
from plancraft.operators.joins import broadcast_if_small
from plancraft.session import cut_lineage

DEFAULT_AS_OF = dt.date(2026, 12, 31)


def _qualifies(as_of, include_inactive: bool):
    cond = effective_on(as_of)
    if not include_inactive:
        cond = cond & F.col("is_active")
    return F.coalesce(cond, F.lit(False))


def _chain_ids(chain):
    return F.transform(chain, lambda x: x["id"])


def _walk_up(cost_center: DataFrame, steps: int, ok_col) -> DataFrame:
    """Per node, the chain of itself and up to ``steps`` ancestors, nearest first.

    Pointer jumping: every pass appends to each open chain the chain of the
    node where it stops, so chains double in length and ``log2(steps + 1)``
    self-joins cover the depth limit. Columns: cost_center_id,
    parent_cost_center_id, chain (array of id, name, weight, ok), end (ROOT
    when a NULL parent was reached, ORPHAN for a missing parent, CYCLE when a
    node repeats, DEEP when the chain is longer than ``steps + 1``).
    """
    cap = steps + 1
    nodes = cost_center.select(
        "cost_center_id",
        "parent_cost_center_id",
        F.struct(
            F.col("cost_center_id").alias("id"),
            F.col("cost_center_name").alias("name"),
            F.col("allocation_weight").cast("double").alias("weight"),
            ok_col.alias("ok"),
        ).alias("node"),
    )
    ids = broadcast_if_small(cost_center.select(F.col("cost_center_id").alias("_known")))
    state = nodes.join(ids, F.col("parent_cost_center_id") == F.col("_known"), "left").select(
        "cost_center_id",
        "parent_cost_center_id",
        F.array("node").alias("chain"),
        F.when(F.col("_known").isNotNull(), F.col("parent_cost_center_id")).alias("tip"),
        F.when(F.col("parent_cost_center_id").isNull(), F.lit("ROOT"))
        .when(F.col("_known").isNull(), F.lit("ORPHAN"))
        .alias("end"),
    )
    for _ in range(max(1, math.ceil(math.log2(cap)))):
        other = state.select(
            F.col("cost_center_id").alias("_t"),
            F.col("chain").alias("_tchain"),
            F.col("tip").alias("_ttip"),
            F.col("end").alias("_tend"),
        )
        j = state.join(other, state["tip"] == other["_t"], "left").withColumn("_ids", _chain_ids(F.col("chain")))
        open_ = F.col("end").isNull() & F.col("_t").isNotNull()
        # In a ring the appended chain ends before the first node already on this one.
        seen = F.transform("_tchain", lambda x: F.array_contains("_ids", x["id"]))
        first_seen = F.array_position(seen, F.lit(True)).cast("int")
        repeat = first_seen > 0
        joined = F.concat("chain", F.when(repeat, F.slice("_tchain", 1, first_seen - 1)).otherwise(F.col("_tchain")))
        too_long = F.size(joined) > cap
        state = j.select(
            "cost_center_id",
            "parent_cost_center_id",
            F.when(open_, F.slice(joined, 1, cap + 1)).otherwise(F.col("chain")).alias("chain"),
            F.when(open_ & ~repeat & ~too_long, F.col("_ttip")).alias("tip"),
            F.when(~open_, F.col("end"))
            .when(repeat, F.lit("CYCLE"))
            .when(too_long, F.lit("DEEP"))
            .otherwise(F.col("_tend"))
            .alias("end"),
        )
    return state


def _pad_id(c):
    s = c.cast("string")
    return F.when(F.length(s) >= 10, s).otherwise(F.lpad(s, 10, "0"))


def explode_hierarchy(
    cost_center: DataFrame,
    as_of=DEFAULT_AS_OF,
    root_id: int | None = None,
    max_depth: int = 10,
    include_inactive: bool = False,
) -> DataFrame:
    """Walk the cost-center forest top-down as of a date.

    A node qualifies when it is active (unless ``include_inactive``) and
    effective on ``as_of``. The walk starts at the qualifying roots (nodes with
    a NULL parent, or ``root_id``) and descends into qualifying children, so a
    non-qualifying node hides its subtree; levels run from 0 to ``max_depth``.
    Each reached node gets its name path (' > '), sort path (ids padded to 10
    digits, joined by '/'), the product of weights from the root, whether any
    qualifying child exists, and how many children were emitted.
    """
    ok = _qualifies(as_of, include_inactive)
    walked = _walk_up(cost_center, max_depth, ok)
    if root_id is None:
        reached = walked.filter((F.col("end") == "ROOT") & F.forall("chain", lambda x: x["ok"]))
        path = F.reverse("chain")
    else:
        pos = F.array_position(F.transform("chain", lambda x: x["id"]), F.lit(root_id))
        reached = walked.withColumn("_pos", pos).filter((F.col("_pos") > 0) & (F.col("_pos") <= max_depth + 1))
        reached = reached.withColumn("chain", F.slice("chain", 1, F.col("_pos"))).filter(
            F.forall("chain", lambda x: x["ok"])
        )
        path = F.reverse("chain")
    reached = reached.select(
        "cost_center_id",
        F.when(F.lit(root_id).isNotNull() & (F.col("cost_center_id") == F.lit(root_id)), F.lit(None).cast("bigint"))
        .otherwise(F.col("parent_cost_center_id"))
        .alias("parent_cost_center_id"),
        (F.size("chain") - 1).cast("int").alias("level"),
        F.array_join(F.transform(path, lambda x: x["name"]), " > ").alias("name_path"),
        F.array_join(F.transform(path, lambda x: _pad_id(x["id"])), "/").alias("sort_path"),
        F.aggregate("chain", F.lit(1.0).cast("double"), lambda acc, x: acc * x["weight"]).alias("cumulative_weight"),
    )
    # The reached nodes feed both the rows and the child counts: materialize the walk once.
    reached = cut_lineage(reached)
    qualifying_parents = (
        cost_center.filter(ok & F.col("parent_cost_center_id").isNotNull())
        .select(F.col("parent_cost_center_id").alias("_qp"))
        .distinct()
    )
    emitted_children = (
        reached.filter(F.col("parent_cost_center_id").isNotNull())
        .groupBy(F.col("parent_cost_center_id").alias("_ep"))
        .agg(F.count(F.lit(1)).alias("child_count"))
    )
    out = (
        reached.join(qualifying_parents, reached["cost_center_id"] == qualifying_parents["_qp"], "left")
        .join(emitted_children, F.col("cost_center_id") == F.col("_ep"), "left")
        .select(
            "cost_center_id",
            "parent_cost_center_id",
            "level",
            "name_path",
            "sort_path",
            "cumulative_weight",
            F.col("_qp").isNull().alias("is_leaf"),
            F.coalesce("child_count", F.lit(0)).cast("bigint").alias("child_count"),
        )
    )
    return out


def tree_closure(cost_center: DataFrame, as_of=DEFAULT_AS_OF, max_depth: int = 10) -> DataFrame:
    """(cost_center_id, ancestor_id) for every node of the default tree, the node itself included."""
    ok = _qualifies(as_of, False)
    walked = _walk_up(cost_center, max_depth, ok)
    reached = walked.filter((F.col("end") == "ROOT") & F.forall("chain", lambda x: x["ok"]))
    return reached.select("cost_center_id", F.explode(F.transform("chain", lambda x: x["id"])).alias("ancestor_id"))


def hierarchy_paths(cost_center: DataFrame, delimiter: str = " > ", max_names: int = 20) -> DataFrame:
    """Name path of every cost center from the farthest of its (at most 20) ancestors.

    Activity and dates are ignored; the walk stops at a NULL or missing parent,
    and a cycle repeats names until 20 are collected. Pointer jumping doubles
    every open name list per pass, so ``log2(max_names)`` self-joins suffice.
    """
    ids = broadcast_if_small(cost_center.select(F.col("cost_center_id").alias("_known")))
    state = cost_center.join(ids, F.col("parent_cost_center_id") == F.col("_known"), "left").select(
        "cost_center_id",
        F.array("cost_center_name").alias("names"),
        F.when(F.col("_known").isNotNull(), F.col("parent_cost_center_id")).alias("tip"),
    )
    for _ in range(max(1, math.ceil(math.log2(max_names)))):
        other = state.select(F.col("cost_center_id").alias("_t"), F.col("names").alias("_tnames"), F.col("tip").alias("_ttip"))
        j = state.join(other, state["tip"] == other["_t"], "left")
        found = F.col("_t").isNotNull()
        joined = F.concat("names", "_tnames")
        state = j.select(
            "cost_center_id",
            F.when(found, F.slice(joined, 1, max_names)).otherwise(F.col("names")).alias("names"),
            F.when(found & (F.size(joined) < max_names), F.col("_ttip")).alias("tip"),
        )
    return state.select(
        "cost_center_id",
        F.array_join(F.reverse("names"), delimiter).alias("path"),
        F.size("names").cast("int").alias("depth"),
    )


def _jump_to_top(cost_center: DataFrame, ok_col) -> DataFrame:
    """Pointer jumping to the top of every node's ancestor chain, for any depth.

    Returns cost_center_id, end (ROOT, ORPHAN or CYCLE), depth (steps to the
    root) and all_ok (every node from itself to the top qualifies).
    """
    spark = cost_center.sparkSession
    base = cost_center.select(
        "cost_center_id", "parent_cost_center_id", ok_col.alias("ok")
    )
    ids = base.select(F.col("cost_center_id").alias("_id"))
    state = base.join(ids, base["parent_cost_center_id"] == ids["_id"], "left").select(
        "cost_center_id",
        F.when(F.col("_id").isNotNull(), F.col("parent_cost_center_id")).alias("jump"),
        F.lit(1).cast("bigint").alias("dist"),
        F.col("ok").alias("all_ok"),
        F.when(F.col("parent_cost_center_id").isNull(), F.lit("ROOT"))
        .when(F.col("_id").isNull(), F.lit("ORPHAN"))
        .alias("end"),
    )
    state = cut_lineage(state)
    n = state.count()
    passes = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(passes):
        other = state.select(
            F.col("cost_center_id").alias("_j"),
            F.col("jump").alias("_jump"),
            F.col("dist").alias("_dist"),
            F.col("all_ok").alias("_ok"),
            F.col("end").alias("_end"),
        )
        j = state.join(other, state["jump"] == other["_j"], "left")
        open_ = F.col("end").isNull()
        state = cut_lineage(
            j.select(
                "cost_center_id",
                F.when(open_, F.col("_jump")).otherwise(F.col("jump")).alias("jump"),
                F.when(open_, F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
                F.when(open_, F.col("all_ok") & F.col("_ok")).otherwise(F.col("all_ok")).alias("all_ok"),
                F.when(open_, F.col("_end")).otherwise(F.col("end")).alias("end"),
            )
        )
        if state.filter(F.col("end").isNull()).limit(1).count() == 0:
            break
    return state.select(
        "cost_center_id",
        F.coalesce("end", F.lit("CYCLE")).alias("end"),
        (F.col("dist") - 1).alias("depth"),
        "all_ok",
    )


def hierarchy_defects(
    cost_center: DataFrame,
    as_of=DEFAULT_AS_OF,
    root_id: int | None = None,
    max_depth: int = 10,
    include_inactive: bool = False,
) -> DataFrame:
    """Cost centers the tree walk never reaches, with the first reason that holds for the whole walk up.

    In this order: the walk ends at a parent id that names no row (ORPHAN), it
    revisits a node (CYCLE), the node or an ancestor does not qualify on
    ``as_of`` (EXCLUDED), or the node is deeper than ``max_depth`` (TOO_DEEP).
    So an inactive node below a cycle is CYCLE.
    """
    reached = explode_hierarchy(cost_center, as_of, root_id, max_depth, include_inactive).select(
        F.col("cost_center_id").alias("_r")
    )
    ok = _qualifies(as_of, include_inactive)
    top = _jump_to_top(cost_center, ok)
    missing = top.join(reached, top["cost_center_id"] == reached["_r"], "left_anti")
    reason = (
        F.when(F.col("end") == "ORPHAN", F.lit("ORPHAN"))
        .when(F.col("end") == "CYCLE", F.lit("CYCLE"))
        .when(~F.col("all_ok"), F.lit("EXCLUDED"))
        .when(F.col("depth") > max_depth, F.lit("TOO_DEEP"))
        .otherwise(F.lit("OUTSIDE_ROOT"))
    )
    return missing.select("cost_center_id", reason.alias("reason"))


def rollup_subtotals(lines: DataFrame, cost_center: DataFrame, as_of=DEFAULT_AS_OF, max_depth: int = 10) -> DataFrame:
    """Own and subtree totals of final amounts per budget and tree node, unweighted.

    Lines are first summed per (budget, cost center) so only that small
    aggregate meets the ancestor closure; lines outside the tree drop out.
    """
    per_node = lines.groupBy("budget_header_id", "cost_center_id").agg(
        F.sum(final_amount()).alias("amount"), F.count(F.lit(1)).alias("n")
    )
    closure = tree_closure(cost_center, as_of, max_depth)
    joined = per_node.join(closure, "cost_center_id")
    return (
        joined.groupBy("budget_header_id", F.col("ancestor_id").alias("node_id"))
        .agg(
            F.sum(F.when(F.col("cost_center_id") == F.col("ancestor_id"), F.col("amount"))).alias("own"),
            F.sum("amount").alias("sub"),
            F.sum("n").alias("line_count"),
        )
        .filter(F.col("line_count") > 0)
        .select(
            "budget_header_id",
            F.col("node_id").alias("cost_center_id"),
            F.coalesce("own", F.lit(0)).cast("decimal(19,4)").alias("own_amount"),
            F.col("sub").cast("decimal(19,4)").alias("subtotal_amount"),
            F.col("line_count").cast("bigint").alias("line_count"),
        )
    )


def cost_centers_effective_on(cost_center: DataFrame, on_date=DEFAULT_AS_OF) -> DataFrame:
    """Cost centers whose business validity covers ``on_date`` (both ends inclusive)."""
    return cost_center.filter(effective_on(on_date)).select("cost_center_id", "cost_center_code", "is_active")


VERSION_COLUMNS = (
    "cost_center_id",
    "cost_center_code",
    "cost_center_name",
    "parent_cost_center_id",
    "is_active",
    "allocation_weight",
    "valid_from",
    "valid_to",
)


def _all_versions(cost_center: DataFrame, history: DataFrame, columns=VERSION_COLUMNS) -> DataFrame:
    cur = cost_center.select(*columns, F.lit(0).alias("_src"))
    old = history.select(*columns, F.lit(1).alias("_src"))
    return cur.unionByName(old)


def cost_centers_as_of(cost_center: DataFrame, history: DataFrame, at=dt.datetime(2025, 6, 30)) -> DataFrame:
    """Active cost centers as recorded at system time ``at`` (valid_from <= at < valid_to)."""
    ts = F.lit(at).cast("timestamp_ntz")
    versions = _all_versions(cost_center, history).filter((F.col("valid_from") <= ts) & (ts < F.col("valid_to")))
    w = Window.partitionBy("cost_center_id").orderBy("_src", F.col("valid_from").desc())
    in_force = versions.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return in_force.filter(F.col("is_active")).select(
        "cost_center_id",
        "cost_center_code",
        "cost_center_name",
        "parent_cost_center_id",
        "allocation_weight",
        F.lit("CURRENT").alias("version_tag"),
    )


def version_cost_centers(cost_center: DataFrame, history: DataFrame, columns=VERSION_COLUMNS) -> DataFrame:
    """One system-time version table: each version closes when the next one opens.

    Rows equal in (cost_center_id, valid_from) count once, the current row
    winning; the last version keeps its own valid_to and is the current one.
    """
    versions = _all_versions(cost_center, history, columns)
    dedup_w = Window.partitionBy("cost_center_id", "valid_from").orderBy("_src")
    versions = versions.withColumn("_rn", F.row_number().over(dedup_w)).filter("_rn = 1").drop("_rn")
    w = Window.partitionBy("cost_center_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return versions.select(
        "cost_center_id",
        "valid_from",
        F.coalesce(nxt, F.col("valid_to")).alias("valid_to"),
        *[c for c in columns if c not in ("cost_center_id", "valid_from", "valid_to")],
        nxt.isNull().alias("is_current"),
    )


def apply_changes(versions: DataFrame, changes: DataFrame, at: dt.datetime) -> DataFrame:
    """The version table after ``changes`` took effect at ``at``, with what became of each version in ``change``.

    ``changes`` has one row per cost center to change: its id and the new value of
    every column but the validity. Where a value differs from the current
    version, that version ends at ``at`` (CLOSED) and a new one runs on to its
    former end (OPENED); all others stay UNCHANGED. The stored place in the tree
    is derived and not compared. A version that starts at ``at`` or later isn't
    changed, so the same changes applied again leave the table as it is.
    """
    when = F.lit(at).cast("timestamp_ntz")
    values = [c for c in versions.columns if c not in ("cost_center_id", "valid_from", "valid_to", "is_current", "change")]
    new = changes.select("cost_center_id", F.struct(*values).alias("_new"))
    compared = [c for c in values if c not in ("hierarchy_path", "hierarchy_level")]
    same = F.struct(*compared).eqNullSafe(F.struct(*[F.col("_new")[c].alias(c) for c in compared]))
    takes = F.col("is_current") & (F.col("valid_from") < when) & (when < F.col("valid_to")) & F.col("_new").isNotNull() & ~same
    marked = versions.drop("change").join(new, "cost_center_id", "left").withColumn("_takes", F.coalesce(takes, F.lit(False)))
    row = {c: F.col(c) for c in ("cost_center_id", "valid_from", "valid_to", *values, "is_current")}

    def version(change: str, **different) -> F.Column:
        return F.struct(*[c.alias(n) for n, c in (row | different | {"change": F.lit(change)}).items()])

    opened = version("OPENED", valid_from=when, **{c: F.col("_new")[c] for c in values})
    both = F.array(version("CLOSED", valid_to=when, is_current=F.lit(False)), opened)
    return marked.select(F.explode(F.when(F.col("_takes"), both).otherwise(F.array(version("UNCHANGED")))).alias("v")).select("v.*")


def past_state(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """The versions in force at ``at``, as changes that bring them back."""
    when = F.lit(at).cast("timestamp_ntz")
    return versions.filter((F.col("valid_from") <= when) & (when < F.col("valid_to")))

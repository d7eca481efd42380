"""Near-duplicate embeddings by a neighbour graph that is built and searched in overlapping shards.

1. Equal vectors count as one, and large tight groups become one node each: a
   centre with a radius of at most half the linking angle, so that all members
   are linked with each other whatever their number.
2. Nodes are dealt to shards around sampled centres; those near a border go to
   several. Shards above a size are dealt again, so none outgrows a task.
3. Each shard links its nodes (``vector_graph.build``). The links of a node from
   all its shards are united, and each shard is searched on that graph.
4. A pair of nodes is judged in the first shard that both are in: their angle and
   radii tell whether all members are linked or none. Only where neither is
   certain do members meet one by one.
5. The links of a fixed number of vectors are counted against all vectors. While
   fewer than nine tenths are found, shards grow, overlap more and walks get wider.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType

from plancraft.llm import vector_graph
from plancraft.llm.components import connected_components
from plancraft.llm.texts import lookup
from plancraft.operators.joins import broadcast_if_small, shuffled
from plancraft.session import stored

MIN_COSINE = 0.95
SHARD_NODES = 4000
#: Members from which a tight group becomes one node.
GROUP_ROWS = 32
#: A node also goes to shards whose centre is so much less similar than the nearest, and to so many at most.
BORDER, SHARDS_PER_NODE = 0.08, 3
BEAM = 8
AUDITED, MIN_RECALL = 1000, 0.9
#: Nodes that one task deals to shards at a time.
DEALT_ROWS = 20_000
#: Rows with a vector, and rows with ids only, that are sent to every task (some 10 MB).
FEW_VECTORS, FEW_IDS = 20_000, 200_000


def _matrix(vectors) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


@arrow_udf(ArrayType(DoubleType()))
def _unit(v: pa.Array) -> pa.Array:
    values = _matrix(v)
    values = values / np.maximum(np.abs(values).max(axis=1, initial=0), np.finfo(float).tiny)[:, None]
    with np.errstate(invalid="ignore"):
        values = values / np.linalg.norm(values, axis=1)[:, None]
    return pa.array(list(values), pa.list_(pa.float64()))


def unit_vectors(vectors: DataFrame, id_col: str, column: str) -> DataFrame:
    """id, v (length 1) and two hashes of v, of every vector that can be compared."""
    size = vectors.agg(F.max(F.size(column))).first()[0] or 0
    v = F.col(column).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))) & F.exists(v, lambda x: x != 0)
    rows = vectors.filter(v.isNotNull() & (F.size(v) == max(size, 1))).filter(finite)
    units = rows.select(F.col(id_col).alias("id"), _unit(v).alias("v"))
    return units.withColumn("copy", F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b")))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _with_bucket(rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """``rows`` with the columns of a ``table`` of one row per bucket; vectors are shuffled only where the table is large."""
    table = stored(table, name)
    if table.count() <= FEW_VECTORS:
        return rows.join(F.broadcast(table), "bucket", "left")
    return lookup(rows, table, "bucket", "id")


def tight_groups(points: DataFrame, angle: float) -> DataFrame:
    """(id, node, radius, centre) of the points in large groups that lie within ``angle`` / 2 of a centre.

    Points meet by the signs of random projections, about 16 to a bucket where
    they are spread evenly; only buckets of ``GROUP_ROWS`` and more go on.
    """
    size = points.agg(F.max(F.size("v")), F.count(F.lit(1))).first()
    dimension, n = size[0] or 1, size[1]
    planes = np.random.default_rng(0).normal(size=(dimension, min(62, max(1, (n // 16).bit_length()))))

    @arrow_udf(LongType())
    def bucket(v: pa.Array) -> pa.Array:
        return pa.array((_matrix(v) @ planes > 0) @ (1 << np.arange(planes.shape[1])) if len(v) else [], pa.int64())

    keyed = points.withColumn("bucket", bucket("v"))
    leaders = keyed.groupBy("bucket").agg(F.min_by("v", "id").alias("leader"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= GROUP_ROWS)
    limit = math.cos(angle / 2)
    around = stored(_with_bucket(keyed, leaders, "bucket_leaders").filter(_dot(F.col("v"), F.col("leader")) >= limit).select("id", "v", "copies", "bucket"), "dense_vectors")
    sums = [F.sum(F.get("v", F.lit(i))) for i in range(dimension)]
    centres = around.groupBy("bucket").agg(F.array(*sums).alias("total")).select("bucket", _unit("total").alias("centre"))
    placed = _with_bucket(around, centres, "bucket_centres").withColumn("cosine", _dot(F.col("v"), F.col("centre"))).filter(F.col("cosine") >= limit)
    groups = placed.groupBy("bucket").agg(
        F.min("id").alias("node"), F.acos(F.least(F.min("cosine"), F.lit(1.0))).alias("radius"), F.sum("copies").alias("size"), F.count(F.lit(1)).alias("n")
    )
    members = _with_bucket(placed.select("id", "bucket", "centre"), groups.filter(F.col("n") >= GROUP_ROWS), "bucket_groups")
    return members.filter("node is not null").select("id", "node", "centre", "radius", "size")


def _shards(nodes: DataFrame, widen: int) -> DataFrame:
    """The nodes once per shard they belong to; ``widen`` makes shards larger and lets them overlap more."""
    most = SHARD_NODES * widen

    def deal(rows: pa.Table, centres: pa.Table) -> pa.Table:
        if not rows.num_rows or not centres.num_rows:
            return rows.drop_columns(["piece"])
        cosines = _matrix(rows["v"]) @ _matrix(centres["v"]).T
        few = min(SHARDS_PER_NODE * widen, cosines.shape[1])
        best = np.argsort(-cosines, axis=1, kind="stable")[:, :few]
        values = np.take_along_axis(cosines, best, 1)
        row, k = np.nonzero(values >= values[:, :1] - BORDER * widen)
        shard = pa.array(centres["child"].to_numpy()[best[row, k]])
        dealt = rows.drop_columns(["piece"]).take(pa.array(row))
        return dealt.set_column(dealt.schema.get_field_index("shard"), "shard", shard)

    dealt = nodes.withColumn("shard", F.lit(0).cast("long"))
    for turn in count():
        sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most)
        sizes = stored(sizes, "large_shards")
        if sizes.isEmpty():
            return dealt
        large = dealt.join(F.broadcast(sizes), "shard", "left")
        wanted = F.greatest(F.lit(16), F.ceil(4 * F.col("n") / most))
        # New centres are drawn by a hash; at least 16 are expected, so every turn makes shards smaller.
        drawn = large.filter(F.pmod(F.xxhash64("id", "shard", F.lit(turn)), F.col("n")) < wanted)
        pieces = F.ceil(F.col("n") / DEALT_ROWS)
        piece = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece")
        centres = stored(drawn.select("shard", F.xxhash64("shard", "id").alias("child"), "v", piece), "shard_centres")
        rows = large.filter("n is not null").withColumn("piece", F.pmod(F.xxhash64("id"), pieces)).drop("n")
        parts = rows.groupBy("shard", "piece").cogroup(centres.groupBy("shard", "piece")).applyInArrow(deal, dealt.schema)
        dealt = stored(large.filter("n is null").drop("n").unionByName(parts), "shards")


def _build(shard: pa.Table) -> pa.Table:
    ids = shard["id"].to_numpy()
    starts, ends = vector_graph.build(_matrix(shard["v"]))
    offsets = np.searchsorted(starts, np.arange(len(ids) + 1)).astype(np.int32)
    return pa.table({"id": ids, "shard": shard["shard"], "links": pa.ListArray.from_arrays(offsets, pa.array(ids[ends]))})


def _searcher(angle: float, beam: int):
    def judge(shard: pa.Table) -> pa.Table:
        """Per node: linked vectors in other nodes, the smallest node it is connected with, and nodes to compare member by member."""
        shard = shard.sort_by("id")
        ids, here = shard["id"].to_numpy(), shard["shard"][0].as_py()
        x, radius, size = _matrix(shard["v"]), shard["radius"].to_numpy(), shard["size"].to_numpy()
        links = shard["links"].combine_chunks()
        starts, ends = links.value_parent_indices().to_numpy(), links.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, ends), len(ids) - 1)
        inside = ids[at] == ends
        i, j, cosines = vector_graph.search(x, (starts[inside], at[inside]), angle / 2 + radius, beam)
        # Each pair is judged once, in the first of the shards that both nodes are in.
        owned = shard["shards"].combine_chunks()
        table = np.full((len(ids), max(1, int(owned.value_lengths().to_numpy().max()))), np.iinfo(np.int64).max)
        row = owned.value_parent_indices().to_numpy()
        table[row, np.arange(len(row)) - owned.offsets.to_numpy()[row] + owned.offsets[0].as_py()] = owned.flatten().to_numpy()
        first = np.full(len(i), np.iinfo(np.int64).max)
        for k in range(table.shape[1]):
            for m in range(table.shape[1]):
                same = table[i, k] == table[j, m]
                first[same] = np.minimum(first[same], table[i, k][same])
        i, j, cosines = (c[first == here] for c in (i, j, cosines))
        spread = radius[i] + radius[j]
        apart = np.arccos(np.clip(cosines, -1, 1))
        linked = np.where(spread == 0, cosines >= MIN_COSINE, apart + spread <= angle - 1e-9)
        unsure = ~linked & (spread > 0)
        n = np.bincount(i[linked], size[j[linked]], len(ids)) + np.bincount(j[linked], size[i[linked]], len(ids))
        least = ids[vector_graph.components(len(ids), i[linked], j[linked])]
        a, b = i[unsure], j[unsure]
        order = np.argsort(a, kind="stable")
        offsets = np.searchsorted(a[order], np.arange(len(ids) + 1)).astype(np.int32)
        others = pa.ListArray.from_arrays(offsets, pa.array(ids[b[order]]))
        return pa.table({"id": ids, "n": n.astype(np.int64), "least": least, "unsure": others})

    return judge


def _recall(units: DataFrame, found: DataFrame) -> float:
    """Share of the links of up to ``AUDITED`` vectors that ``found`` (id, n_links) has, against all vectors in blocks."""
    drawn = units.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(AUDITED).toArrow()
    if not drawn.num_rows:
        return 1.0
    queries, ids = _matrix(drawn["v"]), drawn["id"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, DEALT_ROWS):
                total += (queries @ _matrix(batch.column(0).slice(start, DEALT_ROWS)).T >= MIN_COSINE).sum(axis=1)
        yield pa.RecordBatch.from_arrays([ids.combine_chunks(), pa.array(total)], ["id", "n"])

    true = units.select("v").mapInArrow(links, "id long, n long").groupBy("id").agg((F.sum("n") - 1).alias("n"))
    have, all_links = found.join(F.broadcast(true), "id").agg(F.sum(F.least("n_links", "n")), F.sum("n")).first()
    return have / all_links if all_links else 1.0


def _links(points: DataFrame, nodes: DataFrame, members: DataFrame, angle: float, widen: int) -> DataFrame:
    """(node, id, n, component): linked vectors outside a node's own members; ``id`` is null where n holds for all members."""
    dealt = _shards(nodes, widen)
    built = dealt.select("id", "shard", "v").groupBy("shard").applyInArrow(_build, "id long, shard long, links array<long>")
    united = built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"), F.collect_set("shard").alias("shards"))
    judged = dealt.join(united, "id").groupBy("shard").applyInArrow(_searcher(angle, BEAM * widen), "id long, n long, least long, unsure array<long>")
    judged = stored(judged, "judged_vectors")
    edges = judged.select(F.col("id").alias("a"), F.col("least").alias("b"))
    counts = judged.groupBy(F.col("id").alias("node")).agg(F.sum("n").alias("n")).withColumn("id", F.lit(None).cast("long"))

    pairs = judged.select(F.col("id").alias("a"), F.explode("unsure").alias("b")).distinct()
    if not pairs.isEmpty():
        inside = points.join(broadcast_if_small(members.select("id", "node"), FEW_IDS), "id", "left").select("id", "v", "copies", F.coalesce("node", "id").alias("node"))
        left = inside.select(F.col("node").alias("a"), F.col("id").alias("x"), F.col("v").alias("xv"), F.col("copies").alias("xn"))
        right = inside.select(F.col("node").alias("b"), F.col("id").alias("y"), F.col("v").alias("yv"), F.col("copies").alias("yn"))
        met = pairs.join(shuffled(left), "a").join(shuffled(right), "b").filter(_dot(F.col("xv"), F.col("yv")) >= MIN_COSINE)
        met = stored(met.select("a", "b", "x", "y", "xn", "yn"), "vector_links")
        edges = edges.unionByName(met.select("a", "b").distinct())
        both = met.select(F.col("a").alias("node"), F.col("x").alias("id"), F.col("yn").alias("n")).unionByName(
            met.select(F.col("b").alias("node"), F.col("y").alias("id"), F.col("xn").alias("n"))
        )
        counts = counts.unionByName(both.groupBy("node", "id").agg(F.sum("n").alias("n")))
    groups = connected_components(edges).select(F.col("id").alias("node"), "component")
    return counts.join(shuffled(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Links and group of every row of ``vectors``: n_links, component_id, kept and recall.

    Two vectors are linked when their cosine in double precision is at least 0.95.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks that
    row. Vectors that are null, zero, shorter than the longest or that hold null
    or non-finite numbers have no links. Equal vectors are linked with each other.
    Ids are taken to be unique, other columns are ignored. ``recall`` is the
    measured share of links found; none below the limit is ever reported.
    """
    angle = math.acos(MIN_COSINE)
    units = stored(unit_vectors(vectors, id_col, column), "unit_vectors")
    copies = units.groupBy("copy").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min_by("v", "id").alias("v"))
    copies = stored(copies, "distinct_vectors")
    points = copies.select(F.col("first_id").alias("id"), "v", "copies")
    members = stored(tight_groups(points, angle), "tight_groups")
    groups = members.groupBy("node").agg(F.first("centre").alias("v"), F.first("radius").alias("radius"), F.first("size").alias("size"))
    single = points.join(broadcast_if_small(members.select("id"), FEW_IDS), "id", "left_anti").select("id", "v", F.lit(0.0).alias("radius"), F.col("copies").alias("size"))
    nodes = stored(single.unionByName(groups.withColumnRenamed("node", "id")), "vector_nodes")

    widen = 1
    while True:
        found = _links(points, nodes, members, angle, widen)
        own = points.join(broadcast_if_small(members.select("id", "node"), FEW_IDS), "id", "left").select("id", F.coalesce("node", "id").alias("node"))
        own = own.join(shuffled(nodes.select(F.col("id").alias("node"), "size")), "node")
        shared = found.filter("id is null").select("node", "n", "component")
        extra = found.filter("id is not null").select("id", F.col("n").alias("more"))
        point_links = lookup(own, shared, "node", "id").join(shuffled(extra), "id", "left").select(
            F.col("id").alias("first_id"), (F.col("size") - 1 + F.col("n") + F.coalesce("more", F.lit(0))).alias("n_links"), "component"
        )
        by_copy = copies.select("copy", "first_id").join(shuffled(point_links), "first_id").drop("first_id")
        result = stored(lookup(units.select("id", "copy"), by_copy, "copy", "id").select("id", "n_links", "component"), "near_vectors")
        recall = _recall(units, result)
        if recall >= MIN_RECALL or widen >= 8:
            break
        widen *= 2
    ids = vectors.select(F.col(id_col).alias("vec_id"))
    component = F.coalesce("component", "vec_id")
    return ids.join(shuffled(result), ids["vec_id"] == result["id"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
        F.lit(recall).alias("recall"),
    )

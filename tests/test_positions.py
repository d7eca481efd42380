"""New ids are dense and follow the order, over all partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plancraft.operators.positions import assign_ids


def test_ids_follow_the_order(spark):
    rows = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 37 % 1000).alias("key"), F.when(F.col("id") % 3 == 0, F.lit("x")).alias("note"))
    got = assign_ids(rows, ["key"], 500, "new_id")
    assert got.columns == ["key", "note", "new_id"]
    assert sorted((r["key"], r["new_id"]) for r in got.collect()) == [(k, 501 + k) for k in range(1000)]
    assert assign_ids(rows.filter("key < 0"), ["key"], F.lit(5), "new_id").count() == 0


def test_numbered_rows_take_little_room(spark):
    def size():
        folder = spark.sparkContext.getCheckpointDir()
        folder = folder.removeprefix("file:") if folder else ""
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    rows = spark.range(100_000).select("id", F.repeat(F.lit("budget line "), 10).alias("note"))
    assign_ids(rows.limit(1), ["id"], 0, "new_id")
    before = size()
    assert assign_ids(rows, ["id"], 0, "new_id").count() == 100_000
    assert size() - before < 4_000_000

"""Insert-without-overwrite and journal deletes on made-up rows and on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from plancraft.operators import integrity as G
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir


def test_append_new_refuses_taken_keys(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    lines = t.budget_line_item
    existing = lines.limit(3).collect()
    base = {c: None for c in lines.columns}
    # Made-up lines: two on taken cells, two on one free cell, one on another free cell.
    rows = [
        {**existing[0].asDict(), "budget_line_item_id": 900001},
        {**existing[1].asDict(), "budget_line_item_id": 900002},
        {**base, "budget_line_item_id": 900003, "budget_header_id": 99, "gl_account_id": 1, "cost_center_id": 1, "fiscal_period_id": 1},
        {**base, "budget_line_item_id": 900004, "budget_header_id": 99, "gl_account_id": 1, "cost_center_id": 1, "fiscal_period_id": 1},
        {**base, "budget_line_item_id": 900005, "budget_header_id": 99, "gl_account_id": 2, "cost_center_id": 1, "fiscal_period_id": 1},
    ]
    new = spark.createDataFrame(rows, lines.schema)
    accepted, refused = G.append_new(lines, new)
    assert sorted(r[0] for r in accepted.select("budget_line_item_id").collect()) == [900003, 900005]
    assert sorted(r[0] for r in refused.select("budget_line_item_id").collect()) == [900001, 900002, 900004]


def test_delete_journals_removes_their_lines(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    doomed = t.consolidation_journal.filter(F.col("status_code") == "DRAFT").select("journal_id")
    n = doomed.count()
    journals, lines = G.delete_journals(t.consolidation_journal, t.consolidation_journal_line, doomed)
    assert journals.count() == t.consolidation_journal.count() - n
    assert lines.join(doomed, "journal_id", "left_semi").count() == 0
    assert lines.count() == t.consolidation_journal_line.join(doomed, "journal_id", "left_anti").count()


def test_stage_csv_round_trip(spark, scratch_dir):
    from plancraft.operators.imports import RAW_TEXT, stage_import_rows
    from plancraft.sources.staging import stage_csv
    from plancraft.sources.tables import read_table

    folder = data_dir("odd")
    raw = read_table(spark, folder, "budget_import").dropDuplicates(["batch_id", "line_no"])
    # One CSV per batch, written in line order with a header; line breaks inside values become spaces.
    flat = raw.select("batch_id", "line_no", *[F.regexp_replace(c, r"[\r\n]", " ").alias(c) for c in RAW_TEXT])
    flat.repartition("batch_id").sortWithinPartitions("batch_id", "line_no").select(*RAW_TEXT, "batch_id").write.partitionBy("batch_id").option("header", True).csv(f"{scratch_dir}/csv")
    staged = stage_csv(spark, f"{scratch_dir}/csv", batch_id_pattern=r"batch_id=([^/]+)/")
    from pyspark.sql import Window

    expected = stage_import_rows(flat).withColumn(
        "line_no", F.row_number().over(Window.partitionBy("batch_id").orderBy("line_no")) + 1
    )
    good = {tuple(r) for r in staged.rows.collect()}
    bad = {(r["batch_id"], r["line_no"]) for r in staged.bad_records.collect()}
    for r in expected.collect():
        assert (tuple(r) in good) != ((r["batch_id"], r["line_no"]) in bad)
    assert len(good) + len(bad) == expected.count()


def test_stage_frame_and_table(spark):
    from decimal import Decimal

    from plancraft.operators.imports import stage_import_rows
    from plancraft.sources.staging import stage_frame, stage_table
    from plancraft.sources.tables import read_table

    # Made-up keyed rows without line numbers: numbered by their ids.
    keyed = spark.createDataFrame(
        [(3, 1001, 50, Decimal("10.5")), (1, 1002, 49, Decimal("-2")), (2, None, 49, None)],
        "gl_account_id bigint, cost_center_id bigint, fiscal_period_id bigint, original_amount decimal(19,4)",
    )
    staged = {r["gl_account_id"]: r for r in stage_frame(keyed, batch_id="TVP").collect()}
    assert [staged[k]["line_no"] for k in (1, 2, 3)] == [2, 3, 4]
    assert staged[3]["original_amount"] == Decimal("10.5000") and staged[2]["cost_center_id"] is None
    assert {r["batch_id"] for r in staged.values()} == {"TVP"}

    read_table(spark, data_dir("odd"), "budget_import").createOrReplaceTempView("delivered_rows")
    got = sorted(map(tuple, stage_table(spark, "delivered_rows").collect()))
    want = sorted(map(tuple, stage_import_rows(spark.table("delivered_rows")).collect()))
    assert got == want

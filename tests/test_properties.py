"""Properties on generated inputs: numbering ignores partitioning, adjacency matches a scan, swapping versions negates variance."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plancraft.operators import consolidation as C
from plancraft.operators import reporting as R
from plancraft.operators.positions import number_rows
from plancraft.sources.tables import load_tables
from tests.conftest import data_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up rows: a few groups, one of them dominant, with repeated order values broken by a unique id.
groups = st.lists(st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]), st.integers(-3, 3)), min_size=1, max_size=60)


@SETTINGS
@given(rows=groups, parts=st.integers(1, 7))
def test_number_rows_ignores_partitioning(spark, rows, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g bigint, v bigint, id bigint").repartition(parts)
    got = {r["id"]: r["n"] for r in number_rows(df, ["g"], ["v", "id"], "n", num_partitions=parts).collect()}
    expected = {}
    for g in {g for g, _, _ in data}:
        for n, (_, _, i) in enumerate(sorted((r for r in data if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            expected[i] = n
    assert got == expected


amounts = st.lists(st.sampled_from(["0", "5", "-5", "7.25", "-7.25", "3"]), min_size=0, max_size=25)


@SETTINGS
@given(values=amounts)
def test_adjacent_elimination_matches_scan(spark, values):
    accounts = spark.createDataFrame([(1, True), (2, False)], "gl_account_id bigint, intercompany_flag boolean")
    # Made-up intercompany lines of one budget, each on its own cost center so the order is the list order.
    lines = spark.createDataFrame(
        [(i + 1, 9, 1, i + 1, 5, Decimal(v), Decimal(0)) for i, v in enumerate(values)],
        "budget_line_item_id bigint, budget_header_id bigint, gl_account_id bigint, cost_center_id bigint, "
        "fiscal_period_id bigint, original_amount decimal(19,4), adjusted_amount decimal(19,4)",
    )
    expected, i, pair = {}, 0, 0
    while i < len(values) - 1:
        a, b = Decimal(values[i]), Decimal(values[i + 1])
        if a != 0 and a + b == 0:
            pair += 1
            expected[i + 1], expected[i + 2] = pair, pair
            i += 2
        else:
            i += 1
    got = {r["budget_line_item_id"]: r["pair_number"] for r in C.eliminate_adjacent(lines, accounts).collect()}
    assert got == expected


def test_swapping_versions_negates_variance(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    pairs = R.version_pairs(t.budget_header)
    swapped = pairs.select(F.col("base_budget_header_id").alias("budget_header_id"), F.col("budget_header_id").alias("base_budget_header_id"))
    args = (t.budget_header, t.budget_line_item, t.gl_account, t.cost_center, t.fiscal_period)
    forward = {(r[0], r[1], r[2], r[5], r[7]): r["variance"] for r in R.budget_variance(*args, pairs=pairs).collect()}
    backward = {(r[1], r[0], r[2], r[5], r[7]): r["variance"] for r in R.budget_variance(*args, pairs=swapped).collect()}
    assert forward and forward.keys() == backward.keys()
    assert all(forward[k] == -backward[k] for k in forward)

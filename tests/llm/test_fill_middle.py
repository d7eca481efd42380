"""Fill-in-the-middle texts against a plain Python version, on rows made up for the test."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import functions as F

from plancraft.llm.fill_middle import fill_in_middle_parts, original_text

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one line\n", "é\n\n日本\n😀 x", "a\nb\nc\nd\ne\n", "has <P> inside\nb", "\r\n\x00\n",
    "x" * 200_000 + "\n" + "y" * 100, "a<\n>b\n<P\n", "line\n" * 50_000,
] + [f"{i}\n" * (i % 7) + "end" for i in range(60)]


def expected(doc_id: int, text: str | None, rate: int, spm: int):
    text = text or ""
    digest = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < spm:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_parts_equal_a_plain_version(spark):
    # Clashing column names and a repeated row.
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    for rate, spm in ((100, 50), (60, 20)):
        got = fill_in_middle_parts(docs, rate, spm).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], TEXTS[r["doc_id"]], rate, spm)
            assert r["back"] == (TEXTS[r["doc_id"]] or "")
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle_parts(spark.createDataFrame([], "doc_id long, text string")).isEmpty()

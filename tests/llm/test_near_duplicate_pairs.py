"""Which pairs of a crowd of changed copies are compared; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from plancraft.llm import near_duplicates as near

BASE = [f"w{i}" for i in range(300)]


def copy(number: int, changes: int) -> str:
    """``BASE`` with words of its own at places of its own."""
    places = random.Random(number).sample(range(4, 296, 5), changes)
    return " ".join(f"new{number}x{i}" if i in places else w for i, w in enumerate(BASE))


def test_outlines_never_show_less_than_the_common_shingles():
    rng = np.random.default_rng(1)
    for size in (0, 1, 100, 5000):
        both, *own = (rng.integers(-(2**63), 2**63 - 1, n) for n in (size, size // 9, size // 5))
        (a, a_over), (b, b_over) = (near.outline(np.concatenate([both, o])) for o in own)
        assert size <= int(np.bitwise_count((a & b).view(np.uint64)).sum()) + min(a_over, b_over) <= size + size // 9


def test_copies_changed_at_different_places_are_not_compared(spark):
    # Each has 7 changed words: any two share 70 percent of their shingles. The last two have one each and are similar to all.
    rows = [(i, copy(i, 7 if i < 40 else 1)) for i in range(42)]
    texts = spark.createDataFrame(rows, "id long, text string")
    crowd = near._still_mixed(near._rare_shingle_buckets(texts, 4, 80), None)
    pairs = {(r["a"], r["b"]) for r in near._across(crowd, 80).distinct().collect()}
    sets = {i: near._shingle_set(t.encode(), 4) for i, t in rows}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert (40, 41) in similar and similar <= pairs
    assert len(pairs) <= 2 * len(similar)

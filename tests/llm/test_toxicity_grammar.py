"""The composed grammar does what its transducers do one after another, and what a plain count gives."""

from __future__ import annotations

import itertools

from plancraft.llm.toxicity import GRAMMAR, INSULTS, NOTHING, PARTS, Model, fit, pattern_counts, read_clause
from plancraft.llm.transducers import walks

WORDS = {"insult": "idiot", "threat": "kill", "person": "you", "not": "never", "says": "said", "other": "tree"}


def one_after_another(symbols):
    found = [(symbols, NOTHING)]
    for part in PARTS:
        found = [
            (written, tuple(a + b for a, b in zip(before, weight, strict=True)))
            for read, before in found
            for written, weight in walks(part, read, NOTHING)
        ]
    return found


def plain_count(symbols):
    """Direct insults, those to a person, threats to a person, denied ones, reported ones."""
    counts, person = [0] * 5, "person" in symbols
    for i, symbol in enumerate(symbols):
        if symbol in ("insult", "threat"):
            since = max([j for j in range(i) if symbols[j] in ("insult", "threat")], default=-1)
            if "says" in symbols[:i]:
                counts[4] += 1
            elif "not" in symbols[since + 1 : i]:
                counts[3] += 1
            elif symbol == "insult":
                counts[int(person)] += 1
            else:
                counts[2] += int(person)
    return counts


def test_every_short_clause():
    for size in range(6):
        for symbols in itertools.product(WORDS, repeat=size):
            (accepted,) = walks(GRAMMAR, symbols, NOTHING)
            assert [accepted] == one_after_another(list(symbols))
            assert list(accepted[1]) == plain_count(symbols) == read_clause([WORDS[s] for s in symbols], INSULTS)


def test_long_text_is_read_to_its_end():
    text = "A tree grows. " * 100_000 + "You are an idiot!"
    assert pattern_counts(text, INSULTS) == [0, 1, 0, 0, 0]


# Texts and labels are made up for the test.
def test_copies_with_different_labels(spark):
    docs = spark.createDataFrame([(i, "you gromp" if i % 2 else "a fine day") for i in range(1, 60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 1 and doc_id > 20) as toxic")
    first = fit(docs, labels)
    assert isinstance(first, Model) and first == fit(docs.orderBy("text", "doc_id"), labels.repartition(3))

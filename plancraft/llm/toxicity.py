"""Toxicity by a weighted finite-state grammar over clauses.

Five transducers each handle one aspect of a clause: negation, reported speech,
the person addressed, insults and threats. Composed, they are one automaton
that puts each insult or threat of a clause into one of five patterns. What the
patterns weigh, and which further words insult, is learned from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from plancraft.llm.transducers import Arc, compose, walks, with_copies
from plancraft.session import stored

# Words of each kind in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot idiots stupid moron morons loser losers scum pathetic worthless clown disgusting trash dumb imbecile "
    "idiotisch dumm trottel abschaum versager idiota imbécil estúpido basura idiote stupide imbécile ordure".split()
)
THREATS = frozenset("kill hurt beat destroy shoot stab burn töten umbringen schlagen tuer frapper matar golpear".split())
TARGETS = frozenset(
    "you your u he she they him her them his their du dich ihr euch sie er tu toi vous il elle ils tú te usted él ella".split()
)
NEGATIONS = frozenset("not no never isn't aren't don't won't nicht kein keine nie pas jamais nunca".split())
REPORTS = frozenset("said says say called calls wrote claimed quoted sagte nannte dit écrit appelé dijo llamó".split())

#: Patterns of the composed grammar, in the order of the features.
PATTERNS = ("insult", "targeted insult", "threat", "negated", "reported")
#: Weights used where the labels do not hold both classes: intercept, then one per pattern.
PRIOR = (-2.0, 4.0, 5.0, 5.0, 0.5, 0.5)

#: Labelled texts read to learn from; more of them hardly change a model this small.
TRAINING_TEXTS = 20_000
#: A learned insult occurs in this many toxic texts at least, and in this share of its texts.
MIN_TOXIC_TEXTS = 5
MIN_TOXIC_SHARE = 0.9
#: Learned insults kept at most, those in the most toxic texts first; a bound on the model's size.
MAX_LEARNED_WORDS = 200

_CLAUSE = re.compile(r"[^.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")


class Model(NamedTuple):
    insults: frozenset[str]
    weights: tuple[float, ...]


#: What the words of a clause are read as, and what the transducers pass on to each other.
SYMBOLS = ("other", "insult", "threat", "person", "not", "says", "denied", "insult to person", "threat to person")
NOTHING = (0,) * len(PATTERNS)


def _counts(pattern: str) -> tuple[int, ...]:
    return tuple(int(p == pattern) for p in PATTERNS)


#: A negation denies the next insult or threat.
NEGATION = with_copies(
    ["plain"],
    ["plain", "negated"],
    {
        ("plain", "not"): Arc("negated", "other", NOTHING),
        ("negated", "not"): Arc("negated", "other", NOTHING),
        ("negated", "insult"): Arc("plain", "denied", NOTHING),
        ("negated", "threat"): Arc("plain", "denied", NOTHING),
    },
    SYMBOLS,
    NOTHING,
)
#: What follows a reporting verb is someone else's, denied or not.
REPORTED_SPEECH = with_copies(
    ["own"],
    ["own", "reported"],
    {
        ("own", "says"): Arc("reported", "other", NOTHING),
        ("own", "denied"): Arc("own", "other", _counts("negated")),
        ("reported", "says"): Arc("reported", "other", NOTHING),
        ("reported", "insult"): Arc("reported", "other", _counts("reported")),
        ("reported", "threat"): Arc("reported", "other", _counts("reported")),
        ("reported", "denied"): Arc("reported", "other", _counts("reported")),
    },
    SYMBOLS,
    NOTHING,
)
#: A person may stand anywhere in the clause, so the walk starts with a guess: nobody, or somebody still to come.
TARGET = with_copies(
    ["nobody", "to come"],
    ["nobody", "present"],
    {
        ("nobody", "person"): None,
        ("to come", "person"): Arc("present", "other", NOTHING),
        ("present", "person"): Arc("present", "other", NOTHING),
        **{(state, kind): Arc(state, f"{kind} to person", NOTHING) for state in ("to come", "present") for kind in ("insult", "threat")},
    },
    SYMBOLS,
    NOTHING,
)
INSULT = with_copies(
    ["any"],
    ["any"],
    {("any", "insult"): Arc("any", "other", _counts("insult")), ("any", "insult to person"): Arc("any", "other", _counts("targeted insult"))},
    SYMBOLS,
    NOTHING,
)
#: A threat against nobody weighs nothing.
THREAT = with_copies(["any"], ["any"], {("any", "threat to person"): Arc("any", "other", _counts("threat"))}, SYMBOLS, NOTHING)

PARTS = (NEGATION, REPORTED_SPEECH, TARGET, INSULT, THREAT)
GRAMMAR = reduce(compose, PARTS)

_KINDS = {word: kind for kind, words in (("person", TARGETS), ("says", REPORTS), ("not", NEGATIONS), ("threat", THREATS)) for word in words}


def read_clause(words: Iterable[str], insults: frozenset[str]) -> list[int]:
    """How often each of ``PATTERNS`` occurs in a clause, by the one walk that the grammar accepts."""
    symbols = ["insult" if word in insults else _KINDS.get(word, "other") for word in words]
    ((_, counts),) = walks(GRAMMAR, symbols, NOTHING)
    return list(counts)


def pattern_counts(text: str, insults: frozenset[str]) -> list[int]:
    """Matches of every pattern in a whole text."""
    total, lower = [0] * len(PATTERNS), text.lower()
    marked = insults | THREATS
    if marked.isdisjoint(_WORD.findall(lower)):
        return total
    for clause in _CLAUSE.findall(lower):
        words = _WORD.findall(clause)
        if not marked.isdisjoint(words):
            total = [a + b for a, b in zip(total, read_clause(words, insults), strict=True)]
    return total


def pattern_features(text: Column, insults: frozenset[str]) -> Column:
    """One number per pattern: the logarithm of 1 + its matches. Null texts match nothing."""

    @arrow_udf(ArrayType(DoubleType()))
    def features(texts: pa.Array) -> pa.Array:
        counts = [pattern_counts(t or "", insults) for t in texts.to_pylist()]
        return pa.array(list(np.log1p(np.array(counts, float).reshape(-1, len(PATTERNS)))), pa.list_(pa.float64()))

    return features(text)


def held_out(doc_id: Column) -> Column:
    """Rows kept out of training: CRC-32 of the id as text divides by five. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learned_insults(texts: DataFrame, max_words: int = MAX_LEARNED_WORDS) -> frozenset[str]:
    """Words found almost only in toxic ones of ``texts`` (text, toxic), at most ``max_words``."""
    words = texts.select(
        "toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), 0))).alias("word")
    )
    toxic = F.sum("toxic")
    best = (
        words.groupBy("word")
        .agg(toxic.alias("n"), F.count(F.lit(1)).alias("of"))
        .filter((F.col("n") >= MIN_TOXIC_TEXTS) & (F.col("n") >= MIN_TOXIC_SHARE * F.col("of")))
        .orderBy(F.desc("n"), "word")
        .limit(max_words)
    )
    return frozenset(r["word"] for r in best.collect())


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS, max_words: int = MAX_LEARNED_WORDS) -> Model:
    """Learns from at most ``max_texts`` labelled rows that are not held out, and at most ``max_words`` insults.

    Each text counts once; where copies of it have different labels, it is toxic.
    """
    known = labels.filter("toxic is not null and doc_id is not null").filter(~held_out(F.col("doc_id")))
    sample = known.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_texts)
    texts = stored(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").filter("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic")),
        "toxicity_training",
    )
    if texts.select("toxic").distinct().count() < 2:
        return Model(INSULTS, PRIOR)
    insults = INSULTS | learned_insults(texts, max_words)
    rows = stored(texts.select(F.col("toxic").cast("double").alias("label"), pattern_features(F.col("text"), insults).alias("f")), "toxicity_features")
    fitted = LogisticRegression(regParam=1e-4, standardization=False).fit(rows.select("label", array_to_vector("f").alias("features")))
    return Model(insults, (float(fitted.intercept), *map(float, fitted.coefficients)))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Score (0 to 1) and verdict of every row of ``docs``, from its text alone.

    Null and empty texts match no pattern and get the lowest score of a clean
    text. Repeated rows get equal scores; other columns are ignored.
    """
    bias, *weights = model.weights
    found = docs.select("doc_id", pattern_features(F.col("text"), model.insults).alias("f"))
    total = sum((w * F.col("f")[i] for i, w in enumerate(weights)), F.lit(bias))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-total))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )

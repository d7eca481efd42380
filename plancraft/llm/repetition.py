"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Every word of a text gets a number; windows of several lengths are compared by
a rolling hash of those numbers, and the characters of all words inside a window
that occurs twice or more count as covered. All steps are numpy passes over a
slice of many texts, so memory depends on the slice, not on the table.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from plancraft.llm.texts import slices, struct_array, struct_type, utf8

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORDS_PCT = 50
#: Largest share of a text's characters inside repeated word windows, by window length.
MAX_COVERED = {5: 0.60, 8: 0.55, 13: 0.50}
#: Largest share of a text's characters in lines that repeat an earlier line.
MAX_DUPLICATE_LINES = 0.40

SLICE_BYTES = 4 << 20
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = ["dup_line_share", *(f"dup_{n}gram_share" for n in MAX_COVERED)]
_VERDICTS = ["base_failed", "kept"]
MEASURES = dict.fromkeys(_COUNTS, pa.int64()) | dict.fromkeys(_VERDICTS, pa.bool_()) | dict.fromkeys(_SHARES, pa.float64())

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(ids: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of small numbers (the finalizer of splitmix64)."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * _BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def _covered(marks: np.ndarray, n: int, total: int) -> np.ndarray:
    """Marks the words inside any marked window of ``n`` words."""
    edge = np.zeros(total + 1, np.int32)
    edge[: len(marks)] += marks
    edge[n : n + len(marks)] -= marks
    return np.cumsum(edge[:total]) > 0


def _triples(ids: np.ndarray) -> np.ndarray:
    """An exact number for every window of three words."""
    bits = int(ids.max()).bit_length()
    if 3 * bits > 63:
        pairs = np.unique((ids[:-1] << 31) | ids[1:], return_inverse=True)[1]
        return (pairs[:-1] << 31) | ids[2:]
    return (ids[:-2] << (2 * bits)) | (ids[1:-1] << bits) | ids[2:]


def _word_lengths(texts: list[bytes]) -> np.ndarray:
    """Code points of every word of the texts, in order."""
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[raw])) + 1
    starts, ends = edges[::2], edges[1::2]
    inner = np.concatenate([[0], np.cumsum((raw & 0xC0) == 0x80, dtype=np.int64)])
    return (ends - starts) - (inner[ends] - inner[starts])


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of every text of a slice."""
    numbers, ids, counts = count(), [], []
    symbols, dup_lines, dup_line_chars = [], [], []
    for text in texts:
        # Numbers go on from text to text, so equal words of two texts differ
        # and no window is found twice across texts.
        seen = defaultdict(numbers.__next__)
        words = text.split()
        ids.append(np.fromiter(map(seen.__getitem__, words), np.int64, len(words)))
        counts.append(len(words))
        symbols.append(len(text) - len(text.translate(None, SYMBOLS)))
        earlier, n, chars = set(), 0, 0
        for line in text.split(b"\n"):
            if line in earlier:
                n += 1
                chars += len(b"".join(line.split()).decode())
            elif line.strip():
                earlier.add(line)
        dup_lines.append(n)
        dup_line_chars.append(chars)
    ids, total = np.concatenate(ids), sum(counts)
    ends = np.cumsum(counts)
    lengths = _word_lengths(texts)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[ends] - sums[ends - counts]

    chars = per_text(lengths)
    out = {
        "n_words": np.array(counts, np.int64),
        "word_chars": chars,
        "n_symbols": np.array(symbols, np.int64),
        "n_dup_lines": np.array(dup_lines, np.int64),
        "n_repeat_words": np.zeros(len(texts), np.int64),
        "dup_line_share": np.array(dup_line_chars) / np.maximum(chars, 1),
    }
    if total >= 3:
        out["n_repeat_words"] = per_text(_covered(_repeated(_triples(ids)), 3, total))
    mixed, rolling, done = _mixed(ids), np.zeros(total, np.uint64), 0
    for n in MAX_COVERED:
        if total < n:
            out[f"dup_{n}gram_share"] = np.zeros(len(texts))
            continue
        # hash of n words = hash of the first ``done`` words, carried on word by word
        rolling = rolling[: total - n + 1]
        for k in range(done, n):
            rolling = rolling * _BASE + mixed[k : k + len(rolling)]
        done = n
        inside = _covered(_repeated(rolling), n, total)
        out[f"dup_{n}gram_share"] = per_text(np.where(inside, lengths, 0)) / np.maximum(chars, 1)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_WORDS_PCT * out["n_words"])
    repetitive = out["dup_line_share"] > MAX_DUPLICATE_LINES
    for n, limit in MAX_COVERED.items():
        repetitive |= out[f"dup_{n}gram_share"] > limit
    out["kept"] = ~out["base_failed"] & ~repetitive
    return out


@arrow_udf(struct_type(MEASURES))
def repetition_measures(text: pa.Array) -> pa.Array:
    parts = [measure(part) for part in slices(utf8(text), SLICE_BYTES)]
    return struct_array([np.concatenate([p[c] for p in parts]) if parts else [] for c in MEASURES], MEASURES)


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``base_failed``: too few words, or most of them inside repeated windows of
    three words. ``kept``: that passes, and the repeated share of characters is
    within its limit for lines and for every window length. A null or empty text
    has no words and fails. Each row is judged alone, so repeated rows get equal
    verdicts; other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), repetition_measures(F.col(text_col)).alias("_m")).select("doc_id", "_m.*")


def keep_varied(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return docs.filter(repetition_measures(F.col(text_col))["kept"])

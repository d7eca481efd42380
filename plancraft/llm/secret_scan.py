"""Secret scan: known credential patterns, and random-looking strings by windowed entropy.

Beyond the patterns, every long run of key-like characters is read through a
sliding window. For each character class the window's Shannon entropy follows
from character counts that change by one character in and one out per step. A
run that reaches its class's limit is a secret unless the allow-list explains it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from plancraft.llm.texts import struct_array, struct_type

#: Kinds in their order at equal starts.
KINDS = ("assign", "access", "hex", "entropy")

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

WINDOW = 20
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Character classes, narrowest first, with the entropy in bits per character that a window must reach.
CLASSES = (
    ("hexadecimal", frozenset("0123456789abcdefABCDEF"), 3.0),
    ("alphanumeric", frozenset("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), 3.7),
    ("base64", frozenset("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"), 3.9),
)
_DATE = r"\d{4}-\d\d-\d\d(?:[T_-]?\d[\d_-]*Z?|T)?"
#: Strings that look random but are no secrets: plain numbers, words and joined words, UUIDs, dates, placeholders.
ALLOWED = re.compile(
    r"[0-9_=/+-]+|[A-Za-z][a-z]*(?:[-_/](?:[A-Za-z][a-z]*)?)*|[A-Z]+(?:[-_/][A-Z]*)*"
    rf"|[0-9a-fA-F]{{8}}-(?:[0-9a-fA-F]{{4}}-){{3}}[0-9a-fA-F]{{12}}|{_DATE}"
    r"|(?i:.*(?:example|sample|placeholder|changeme|xxxx|abcdefgh|12345678).*)"
)
#: Where a run that is not suspicious as a whole is cut, in this order: dates and placeholders that stand as
#: words of their own, the sign between a name and its value, and plain words and numbers of a path or name.
_CUTS = (
    re.compile(rf"(?<![A-Za-z0-9])(?:{_DATE}|(?i:examples?|samples?|placeholder|changeme|x{{4,}}|abcdefgh|12345678))(?![A-Za-z0-9])"),
    re.compile(r"=(?!=*$)"),
    re.compile(r"(?<![^=/_])(?:[0-9+-]+|[A-Za-z][a-z]*|[A-Z]+)(?![^=/_])"),
)
_TERM = [0.0] + [n / WINDOW * log2(n / WINDOW) for n in range(1, WINDOW + 1)]


def peak_entropy(run: str) -> float:
    """The largest Shannon entropy of any window of ``WINDOW`` characters of ``run``."""
    seen: dict[str, int] = {}
    total = 0.0
    for c in run[:WINDOW]:
        n = seen.get(c, 0)
        total += _TERM[n] - _TERM[n + 1]
        seen[c] = n + 1
    best = total
    for gone, c in zip(run, run[WINDOW:]):
        if gone != c:
            n = seen[gone]
            total += _TERM[n] - _TERM[n - 1]
            seen[gone] = n - 1
            n = seen.get(c, 0)
            total += _TERM[n] - _TERM[n + 1]
            seen[c] = n + 1
            best = max(best, total)
    return best


def random_looking(run: str) -> bool:
    """Whether a run mixes letters and digits and reaches the limit of its narrowest character class."""
    if ALLOWED.fullmatch(run) or not re.search(r"\d", run) or not re.search("[A-Za-z]", run):
        return False
    used = set(run)
    limit = next(bits for _, chars, bits in CLASSES if used <= chars)
    return peak_entropy(run) >= limit


def suspicious_parts(run: str, start: int = 0) -> Iterator[tuple[int, int]]:
    """(start, end) of the random-looking parts of a run that begins at ``start``; the whole run if it looks random itself."""
    if len(run) < WINDOW:
        return
    if random_looking(run):
        yield start, start + len(run)
        return
    for cut in _CUTS:
        at, ends = 0, [(m.start(), m.end()) for m in cut.finditer(run)]
        if ends:
            for stop, after in [*ends, (len(run), len(run))]:
                at += len(run[at:stop]) - len(run[at:stop].lstrip("=/_-"))
                yield from suspicious_parts(run[at:stop], start + at)
                at = after
            return


def _rest(text: str, start: int, end: int, run_start: int) -> Iterator[tuple[int, int]]:
    """The suspicious parts of what a pattern match has left of a run, without the signs that join them."""
    while run_start < start < end and text[start] in "=/_-":
        start += 1
    return suspicious_parts(text[start:end], start)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of kind, end) of every secret, sorted; positions are code points.

    The patterns give all their matches, overlapping ones of other kinds
    included. The entropy search adds what looks random in the rest of each run.
    """
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base = sorted(found)
    i, reach = 0, 0  # ``reach``: where the pattern matches seen so far end
    for m in _CANDIDATE.finditer(text):
        at = m.start()
        while i < len(base) and base[i][0] < m.end():
            if base[i][0] > max(at, reach):
                found += [(s, 3, e) for s, e in _rest(text, max(at, reach), base[i][0], m.start())]
            reach = max(reach, base[i][2])
            i += 1
        if reach < m.end():
            found += [(s, 3, e) for s, e in _rest(text, max(at, reach), m.end(), m.start())]
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


_FOUND = dict.fromkeys(["n_assign", "n_access", "n_hex"], pa.int64()) | dict.fromkeys(["base_sha256", "spans"], pa.string())


@arrow_udf(struct_type(_FOUND))
def secrets_in(text: pa.Array) -> pa.Array:
    rows = []
    for t in text.to_pylist():
        spans = find_secrets(t or "")
        kinds = [k for _, k, _ in spans]
        base = _joined([x for x in spans if x[1] < 3])
        rows.append((kinds.count(0), kinds.count(1), kinds.count(2), sha256(base.encode()).hexdigest(), _joined(spans)))
    return struct_array(list(zip(*rows, strict=True)) or [[]] * len(_FOUND), _FOUND)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every row of ``docs`` as ``kind:start:end`` spans, with counts per pattern.

    ``base_sha256`` is the digest of the spans that the patterns alone give. A
    null or empty text has none. Each row is scanned alone, so repeated rows get
    equal results; other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), secrets_in(F.col(text_col)).alias("_s")).select("doc_id", "_s.*")

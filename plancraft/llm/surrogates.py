"""Personal data replaced by keyed surrogates of the same type.

Detected entities (e-mail and IP addresses, phone, card and account numbers,
names of people) get replacements of the same format: digits stay digits, names
keep their gender and script. A surrogate follows from the entity and a secret
key, so one entity reads the same wherever it occurs. Entities that would share
a surrogate, or whose surrogate is someone else's real data, draw again until
all differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType

from plancraft.llm.texts import struct_type
from plancraft.session import stored

# First names by gender and script; they both reveal and replace names.
FIRST_NAMES = {
    "female latin": "Anna Maria Emma Julia Laura Sofia Lena Clara Elena Sarah Alice Marta Nina Helen Irene Carmen Louise Camille Paula Mary".split(),
    "male latin": "Paul David Thomas Daniel Martin Peter Simon Lukas Carlos Pierre Hugo Felix Oscar James Robert Miguel Louis Jan Erik John".split(),
    "female cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия".split(),
    "male cyrillic": "Иван Алексей Сергей Дмитрий Андрей Михаил Николай Павел Виктор Антон".split(),
}
# Surnames are a stem and an ending, so that there are enough of them to differ.
STEMS = {
    "latin": "Hart Linden Berg Stein Wald Wester Nor Ash Bren Cal Dorn Ever Fen Gran Holm Kes Lam Mar Ost Penn Ros Sel Tor Vans Wen".split(),
    "cyrillic": "Бер Вол Гор Дуб Зим Кам Лес Мор Нов Остр Пет Рощ Сок Тих Холм".split(),
}
ENDINGS = {
    "latin": "mann feld wood ley son ard ins ier ez ini berg ton ham ford er".split(),
    "female cyrillic": "ова ева ина анова енко".split(),
    "male cyrillic": "ов ев ин анов енко".split(),
}
# Titles with the gender that they tell.
TITLES = {"Mr": "male", "Herr": "male", "Señor": "male", "Monsieur": "male", "Mrs": "female", "Ms": "female", "Miss": "female", "Frau": "female", "Señora": "female", "Madame": "female", "Mme": "female"}

_GENDER = {name: kind for kind, names in FIRST_NAMES.items() for name in names}
_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(
    r"""(?<![\w.])(?:
      (?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
    | (?P<account>[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){3,7}(?:\ ?[A-Z0-9]{1,3})?(?!\w))
    | (?P<card>\d(?:[ -]?\d){12,18}(?!\d))
    | (?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)\ ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{8,14}(?!\d))
    | (?P<ssn>\d{3}-\d\d-\d{4}(?!\d))
    )""",
    re.VERBOSE,
)
_CAPITALIZED = r"[^\W\d_a-zß-öø-ÿа-я](?:[^\W\d_]+|['’][^\W\d_a-zß-öø-ÿа-я][^\W\d_]+)(?:-[^\W\d_a-zß-öø-ÿа-я][^\W\d_]+)*"
_TITLED = re.compile(rf"\b({'|'.join(TITLES)})\.?\ (?:({_CAPITALIZED})\ )?({_CAPITALIZED})")
_FULL = re.compile(rf"\b({'|'.join(_GENDER)})\ ({_CAPITALIZED})")
# Words that a person's name follows, whatever the name is.
_INTRODUCED = re.compile(
    r"\b(?:(?:[Mm]y|[Hh]is|[Hh]er) name is|[Nn]amed|(?:[Mm]ein|[Ss]ein|[Ii]hr) Name ist|heiße|heißt|m['’]appelle|s['’]appelle|[Mm]e llamo|[Ss]e llama|nombre es|зовут"
    r"|Dr\.?|Prof\.?|Professor|Doctor|Doktor|Dear|Lieber?|Cher|Chère|Querid[oa]|wife|husband|son|daughter|brother|sister|mother|father|friend|colleague)"
    rf"\ (?!(?:Sir|Madam|All|Team|Customers?|Colleagues|Friends|Kollegen|Freunde|The|Dr|Prof|{'|'.join(TITLES)})\b)(?:({_CAPITALIZED})\ )?({_CAPITALIZED})"
)
_INTRODUCTIONS = frozenset(
    "name Name nombre named Named heiße heißt appelle llamo llama зовут Dr Prof Professor Doctor Doktor Dear Liebe Lieber Cher Chère Querido Querida "
    "wife husband son daughter brother sister mother father friend colleague".split()
)
# A name before the person's e-mail address.
_ADDRESSED = re.compile(rf"\b({_CAPITALIZED})\ ({_CAPITALIZED})\ ?[<(\[][\w.%+-]+@")
_HEAD = re.compile(r"(?:\+\d{1,3}(?=[ .-])|\+|[A-Z]{2})?")
_WORD = re.compile(r"\w+")
_MARKS = frozenset(_GENDER) | frozenset(TITLES)


def _script(name: str) -> str:
    return "cyrillic" if "Ѐ" <= name[0] <= "ӿ" else "latin"


def _person(m: re.Match, first: int, last: int, gender: str = "", alone: str = "last") -> Iterator[tuple[int, int, str]]:
    """The names in two groups of a match; one that stands alone is of the part ``alone``, unless it is a listed first name.

    Latin surnames are the same for women and men, so a title before one doesn't
    make it another name.
    """
    given = m[first] or m[last]
    if given in _GENDER:
        gender = gender or _GENDER[given].split()[0]
    elif not gender:
        gender = "any" if _script(given) == "latin" else "female" if m[last][-1] in "ая" else "male"
    if m[first]:
        yield m.start(first), m.end(first), f"first {gender} {_script(m[first])}"
    part = "last" if m[first] or m[last] not in _GENDER else "first"
    if not m[first] and part == "last":
        part = alone
    script = _script(m[last])
    yield m.start(last), m.end(last), f"{part} {'any' if (part, script) == ('last', 'latin') else gender} {script}"


def _people(text: str) -> Iterator[tuple[int, int, str]]:
    """Names that their context shows: a title, a listed first name, an introduction or an e-mail address."""
    words = set(_WORD.findall(text))  # the same word boundaries as in the patterns
    if not _MARKS.isdisjoint(words):
        for m in _TITLED.finditer(text):
            yield from _person(m, 2, 3, TITLES[m[1]])
        for m in _FULL.finditer(text):
            yield from _person(m, 1, 2)
    if not _INTRODUCTIONS.isdisjoint(words):
        for m in _INTRODUCED.finditer(text):
            yield from _person(m, 1, 2, alone="last" if m[0].startswith(("Dr", "Prof", "Doc", "Dok")) else "first")
    if "@" in text:
        for m in _ADDRESSED.finditer(text):
            yield from _person(m, 1, 2)


def find_entities(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of every entity of a text, some perhaps overlapping.

    First names and surnames are entities of their own. Each is found wherever
    it stands in a text that once shows it to be a name, and is of one kind
    there, so that a person called by either keeps the same surrogate. People
    whom nothing in the text shows to be such are not found.
    """
    if "@" in text:
        yield from ((m.start(), m.end(), "email") for m in _EMAIL.finditer(text))
    yield from ((m.start(), m.end(), m.lastgroup) for m in _NUMBER.finditer(text))
    names: dict[str, str] = {}
    for start, end, kind in _people(text):
        name = text[start:end]
        if names.get(name, "first any").startswith("first any"):
            names[name] = kind
    if names:
        mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})\b")
        yield from ((m.start(), m.end(), names[m[0]]) for m in mention.finditer(text))


def entities(text: str) -> list[tuple[int, int, str]]:
    """The entities of a text from left to right without overlaps; the earliest and longest wins."""
    kept, end = [], 0
    for start, stop, kind in sorted(find_entities(text), key=lambda e: (e[0], -e[1])):
        if start >= end:
            kept.append((start, stop, kind))
            end = stop
    return kept


def _numbers(key: bytes, *parts: object) -> Iterator[int]:
    """Endless keyed bytes for the given parts."""
    block = 0
    while True:
        yield from blake2b(repr((parts, block)).encode(), key=key).digest()
        block += 1


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The replacement of an entity at a given attempt.

    Names agree with gender and script; later attempts join two and more first
    names. In everything else each digit and letter is redrawn in place: country
    codes stay, valid card numbers stay valid, IP parts stay in range, and e-mail
    domains become a reserved one.
    """
    draw = _numbers(key, kind, value, attempt)

    def pick(pool: list[str]) -> str:
        return pool[(next(draw) << 8 | next(draw)) % len(pool)]

    part, _, group = kind.partition(" ")
    if part == "first":
        pool = FIRST_NAMES.get(group) or FIRST_NAMES["female latin"] + FIRST_NAMES["male latin"]
        return "-".join(pick(pool) for _ in range(1 + attempt // 2))
    if part == "last":
        gender, script = group.split()
        ending = pick(ENDINGS.get(f"{gender} {script}") or ENDINGS[script])
        return "-".join([*(pick(STEMS[script]) for _ in range(attempt // 2)), pick(STEMS[script]) + ending])
    if part == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if part == "email":
        user, _, _ = value.partition("@")
        tail = "".join(str(next(draw) % 10) for _ in range(4 + attempt))
        return "".join(_redrawn(c, next(draw)) for c in user) + tail + "@example.org"
    head = _HEAD.match(value).end()  # country of a phone number or account
    new = value[:head] + "".join(_redrawn(c, next(draw)) for c in value[head:])
    if part == "card" and _luhn(value) == 0:
        new = new[:-1] + str((int(new[-1]) - _luhn(new)) % 10)
    return new


def _luhn(number: str) -> int:
    """Checksum of a card number; 0 for a valid one."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10


def _redrawn(c: str, n: int) -> str:
    """A character of the same class: digit, small or capital letter; others stay."""
    if c.isdigit():
        return str(n % 10)
    if c.isalpha():
        letter = "abcdefghijklmnopqrstuvwxyz"[n % 26]
        return letter.upper() if c.isupper() else letter
    return c


@arrow_udf(BooleanType())
def _has_entities(texts: pa.Array) -> pa.Array:
    return pa.array([next(find_entities(t or ""), None) is not None for t in texts.to_pylist()], pa.bool_())


_ENTITY = {"kind": pa.string(), "value": pa.string()}


@arrow_udf(ArrayType(struct_type(_ENTITY)))
def _entities_in(texts: pa.Array) -> pa.Array:
    found = [[{"kind": k, "value": v} for k, v in sorted({(k, t[s:e]) for s, e, k in entities(t)})] for t in texts.to_pylist()]
    return pa.array(found, pa.list_(pa.struct(_ENTITY)))


@arrow_udf(StringType())
def _replaced(texts: pa.Array, kinds: pa.Array, values: pa.Array, surrogates: pa.Array) -> pa.Array:
    out = []
    for text, *columns in zip(*(a.to_pylist() for a in (texts, kinds, values, surrogates)), strict=True):
        new = {(k, v): s for k, v, s in zip(*columns, strict=True)}
        parts, at = [], 0
        for start, end, kind in entities(text):
            parts += [text[at:start], new[kind, text[start:end]]]
            at = end
        out.append("".join(parts) + text[at:])
    return pa.array(out, pa.string())


def assign_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for every distinct (kind, value) of ``found``; no two values share one, and none is a value itself."""

    def proposed(attempt: int) -> Column:
        @arrow_udf(StringType())
        def draw(kinds: pa.Array, values: pa.Array) -> pa.Array:
            pairs = zip(kinds.to_pylist(), values.to_pylist(), strict=True)
            return pa.array([surrogate(k, v, attempt, key) for k, v in pairs], pa.string())

        return draw(F.col("kind"), F.col("value"))

    pending = values = stored(found.distinct(), "entities")
    taken, attempt = None, 0
    real = values.select(F.col("value").alias("surrogate")).distinct()
    while not pending.isEmpty():
        drawn = stored(pending.withColumn("surrogate", proposed(attempt)), "surrogates_drawn")
        free = drawn.join(real, "surrogate", "left_anti")
        if taken is not None:
            free = free.join(taken.select("surrogate"), "surrogate", "left_anti")
        first = free.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("e")).select("e.kind", "e.value", "surrogate")
        won = stored(first, "surrogates")
        taken = won if taken is None else taken.unionByName(won)
        pending = drawn.select("kind", "value").join(won, ["kind", "value"], "left_anti")
        attempt += 1
    return taken if taken is not None else values.withColumn("surrogate", F.col("value"))


def replace_private(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text column; all columns and rows stay.

    Texts without personal data, null and empty ones included, are returned as
    they are. Only texts that hold some are shuffled, by their digest, so
    repeated rows and ids get equal texts.
    """
    has = _has_entities(F.col(text_col))
    clean, private = docs.filter(~has), docs.filter(has)
    digest = F.sha2(F.col(text_col), 256)
    per_text = private.select(digest.alias("_digest"), F.col(text_col).alias("text")).dropDuplicates(["_digest"])
    found = stored(per_text.select("_digest", F.explode(_entities_in(F.col("text"))).alias("e")).select("_digest", "e.*"), "entities_found")
    new = found.join(assign_surrogates(found.select("kind", "value"), key), ["kind", "value"])
    lists = new.groupBy("_digest").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("_new"))
    keyed = private.withColumn("_digest", digest).join(lists, "_digest")
    text = _replaced(F.col(text_col), F.col("_new.kind"), F.col("_new.value"), F.col("_new.surrogate"))
    return clean.unionByName(keyed.withColumn(text_col, text).select(docs.columns))

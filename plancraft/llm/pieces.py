"""SentencePiece encoding and decoding as a relational lattice.

Texts are cut where no piece of the model can reach across: at spaces, and
mostly also around digits and between letters and signs. Each distinct word
that results is encoded once. Its substrings of bounded length meet the piece
table in a join; the matches are the edges of the word's lattice, and a fold
over them with ``aggregate`` picks the path that the model defines: merges in
the order of their scores, leftmost first. Byte pieces stand for characters
that the model lacks.

Texts are then put together from words. The most frequent words, a bounded
number, are at hand in every task; the others are joined.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType

from plancraft.session import stored

SPACE = "▁"
#: Words kept in every task (some 40 MB); the others take the join.
FREQUENT_WORDS = 200_000
#: A word's boundaries are the bits of one long number. Longer words are left to the library, one by one.
MAX_LATTICE_CHARS = 62
#: The matches of so many words fit in a task's memory.
WORDS_PER_TASK = 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000

_SPACED_WORD = f"{SPACE}+[^{SPACE}]*"
_SPACED_WORDS = re.compile(_SPACED_WORD)
#: Letters and signs apart, digits one by one: for models none of whose pieces mixes them.
_UNMIXED_WORD = rf"{SPACE}*\p{{L}}+|{SPACE}*[^{SPACE}\p{{L}}\p{{Nd}}]+|{SPACE}+|\p{{Nd}}"
#: Characters by which a substring is first held against the pieces.
OPENING = 3


class PieceModel(NamedTuple):
    """A BPE model with byte fallback, as read from its file."""

    proto: bytes
    pieces: list[tuple[str, int, float]]
    texts: list[bytes]
    first_byte: int
    longest: int
    word: str


def _forms(piece: str, rank: dict[str, int]) -> bool:
    """Whether merges tried once each, in the order of their scores, build this piece from its characters."""
    n = len(piece)
    cuts = set(range(n + 1))
    spans = ((i, j) for i in range(n) for j in range(i + 2, n + 1) if piece[i:j] in rank)
    for start, end in sorted(spans, key=lambda span: (rank[piece[slice(*span)]], span)):
        inside = cuts.intersection(range(start + 1, end))
        if {start, end} <= cuts and len(inside) == 1:
            cuts -= inside
    return len(cuts) <= 2


def read_model(path: str) -> PieceModel:
    """The model in a file. One whose pieces don't form in the order of their scores is refused: its ids would be wrong."""
    with open(path, "rb") as file:
        proto = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = [(model.id_to_piece(i), i, float(model.get_score(i))) for i in plain]
    rank = {piece: at for at, (piece, _, _) in enumerate(sorted(pieces, key=lambda p: -p[2]))}
    if not all(_forms(piece, rank) for piece in rank):
        raise ValueError(f"{path}: pieces that merges in the order of their scores don't build")
    first_byte = model.piece_to_id("<0x00>")
    texts = [b""] * len(ids)
    for piece, i, _ in pieces:
        texts[i] = piece.replace(SPACE, " ").encode()
    for value in range(256):
        texts[first_byte + value] = bytes([value])
    word = _UNMIXED_WORD if all(regex.fullmatch(_UNMIXED_WORD, piece) for piece, _, _ in pieces) else _SPACED_WORD
    return PieceModel(proto, pieces, texts, first_byte, max(len(p) for p, _, _ in pieces), word)


def _spaced(text: pa.StringScalar) -> list[str]:
    """A text as the model sees it, spaces marked and one before the first word, cut at spaces."""
    plain = text.as_py()
    return _SPACED_WORDS.findall(SPACE + plain.replace(" ", SPACE)) if plain else []


def _cutter(pattern: str) -> Callable[[str], list[str]]:
    """Cuts what stands between spaces into words; most of it is letters only and stays whole."""
    cut = regex.compile(pattern).findall
    return lambda spaced: [spaced] if spaced.lstrip(SPACE).isalpha() else cut(spaced)


class _Coded(dict):
    """The packed ids of what stands between spaces, put together from those of its words."""

    def __init__(self, pattern: str, common: dict[str, bytes]):
        self.words, self.common, self.rare = _cutter(pattern), common, {}

    def text(self, spaced: list[str]) -> bytes:
        common = self.common.get
        return b"".join([common(s) or self[s] for s in spaced])

    def __missing__(self, spaced: str) -> bytes:
        common = self.common
        coded = self.rare.get(spaced)
        if coded:
            return coded
        words = self.words(spaced)
        coded = b"".join([common.get(w) or self.rare[w] for w in words])
        if all(map(common.__contains__, words)):
            if len(self) > COUNTED_AT_ONCE:
                self.clear()
            self[spaced] = coded
        return coded


def _ends(lengths: pa.Array) -> np.ndarray:
    """Where things of these lengths begin and end, one after another; null has no length."""
    return np.append(0, np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64))


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def _byte_ids(char: Column, first_byte: int) -> Column:
    code = F.hex(F.encode(char, "UTF-8"))
    return F.transform(
        F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda at: F.conv(F.substr(code, at, F.lit(2)), 16, 10).cast("int") + first_byte
    )


def _openings(table: DataFrame) -> DataFrame:
    """The first characters of the pieces, with the lengths of the pieces that begin so."""
    long = table.filter(F.length("piece") >= OPENING)
    return long.groupBy(F.left("piece", F.lit(OPENING)).alias("opening")).agg(F.collect_set(F.length("piece")).alias("sizes"))


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """``words`` (word, count) of up to ``MAX_LATTICE_CHARS`` characters with the ids of their pieces."""
    ranked = sorted(model.pieces, key=lambda p: -p[2])
    table = words.sparkSession.createDataFrame([(piece, rank, i) for rank, (piece, i, _) in enumerate(ranked)], "piece string, rank long, id long")
    n = F.length("word")
    groups = 1 + words.count() // WORDS_PER_TASK
    # All rows of a word stay in its partition, so the lattice is grouped without another shuffle.
    starts = words.repartition(groups, "word").select("word", "count", n.alias("n"), F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
    # Longer substrings become rows only in lengths that some piece with their first characters has.
    opened = starts.withColumn("opening", F.substr("word", F.col("start") + 1, F.lit(OPENING))).join(F.broadcast(_openings(table)), "opening", "left")
    sizes = F.concat(F.sequence(F.lit(1), F.lit(OPENING - 1)), F.coalesce("sizes", F.array().cast("array<int>")))
    spans = opened.select("word", "count", "n", "start", F.explode(sizes).alias("size")).filter("start + size <= n")
    found = spans.withColumn("piece", F.substr("word", F.col("start") + 1, F.col("size"))).join(F.broadcast(table), "piece", "left")
    # An edge is one number, which sorts by rank and start: rank, start (6 bits), size (6 bits), id + 1 (24 bits, 0 for no piece).
    edge = F.coalesce("rank", F.lit(0)) * 2**36 + F.col("start").cast("long") * 2**30 + F.col("size").cast("long") * 2**24 + F.coalesce(F.col("id") + 1, F.lit(0))
    matches = found.filter("id is not null or size = 1").groupBy("word", "count", "n").agg(F.sort_array(F.collect_list(edge.cast("long"))).alias("edges"))

    def bits(e: Column) -> Column:
        start = F.shiftright(e, 30).bitwiseAND(63).cast("int")
        first, end = _bit(start), _bit(start + F.shiftright(e, 24).bitwiseAND(63).cast("int"))
        ids = e.bitwiseAND(2**24 - 1)
        return F.struct(first.bitwiseOR(end).alias("ends"), (end - 2 * first).alias("inside"), start.alias("start"), ids.alias("id"))

    def merged(cuts: Column, e: Column) -> Column:
        """The boundaries after the merge that makes this edge, where two neighbours allow it."""
        possible = (cuts.bitwiseAND(e["ends"]) == e["ends"]) & (F.bit_count(cuts.bitwiseAND(e["inside"])) == 1)
        return F.when(possible, cuts.bitwiseAND(F.bitwise_not(e["inside"]))).otherwise(cuts)

    def piece_ids(e: Column) -> Column:
        char = F.substr("word", F.shiftright(e, 24).cast("int") + 1, F.lit(1))
        return F.when(e.bitwiseAND(2**24 - 1) == 0, _byte_ids(char, model.first_byte)).otherwise(F.array((e.bitwiseAND(2**24 - 1) - 1).cast("int")))

    lattice = matches.withColumn("edges", F.transform("edges", bits))
    every = _bit(F.col("n") + 1) - 1
    cuts = F.aggregate(F.filter("edges", lambda e: e["inside"] != 0), every, merged)
    path = F.filter(
        "edges",
        lambda e: (F.col("cuts").bitwiseAND(e["ends"]) == e["ends"]) & (F.col("cuts").bitwiseAND(e["inside"]) == 0),
    )
    in_order = F.sort_array(F.transform(path, lambda e: F.shiftleft(e["start"].cast("long"), 24).bitwiseOR(e["id"])))
    return lattice.withColumn("cuts", cuts).select("word", "count", F.flatten(F.transform(in_order, piece_ids)).alias("ids"))


def _encode_long(words: DataFrame, proto: bytes) -> DataFrame:
    @arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        # The library marks a space before every text. It goes to a digit, which no word joins, and both are left out.
        lead = len(model.encode("0"))
        return pa.array([model.encode("0" + t)[lead:] for t in texts.to_pylist()], pa.list_(pa.int32()))

    return words.select("word", "count", encode("word").alias("ids"))


def _counted_words(texts: DataFrame, pattern: str) -> DataFrame:
    """Every distinct word of ``texts`` (text) with its count."""

    def batch(seen: Counter) -> pa.RecordBatch:
        words: defaultdict[str, int] = defaultdict(int)
        cut = _cutter(pattern)
        for spaced, count in seen.items():
            for word in cut(spaced):
                words[word] += count
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for texts in batches:
            for text in texts.column(0):
                seen.update(_spaced(text))
                if len(seen) > COUNTED_AT_ONCE:
                    yield batch(seen)
                    seen.clear()
        yield batch(seen)

    return texts.mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def word_table(texts: DataFrame, model: PieceModel) -> DataFrame:
    """Every distinct word of ``texts`` (text) with its count and piece ids."""
    counted = stored(_counted_words(texts, model.word), "words")
    fits = F.length("word") <= MAX_LATTICE_CHARS
    coded = encode_words(counted.filter(fits), model).unionByName(_encode_long(counted.filter(~fits), model.proto))
    return stored(coded, "word_pieces")


def _most_frequent(words: DataFrame) -> DataFrame:
    """The words above the least count that at most ``FREQUENT_WORDS`` reach, counts taken in steps of a tenth."""
    step = F.floor(10 * F.log2("count"))
    least, total = None, 0
    for row in words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect():
        total += row["n"]
        if total > FREQUENT_WORDS:
            break
        least = row["step"]
    return words.filter(step >= least if least is not None else F.lit(False))


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the piece ids of the text column; all rows and columns stay.

    The ids equal those of the SentencePiece library. Null texts get null, empty
    ones an empty list. Equal texts get equal ids, whatever their ids or number.
    """
    text = F.col(text_col)
    words = word_table(docs.select(text.alias("text")), model)
    pattern, kind = model.word, np.dtype(np.uint16 if len(model.texts) <= 2**16 else np.int32)

    @arrow_udf(BinaryType())
    def packed(ids: pa.Array) -> pa.Array:
        values, ends = ids.flatten().to_numpy(zero_copy_only=False).astype(kind).tobytes(), _ends(pc.list_value_length(ids))
        return pa.array([values[a:b] for a, b in itertools.pairwise((ends * kind.itemsize).tolist())], pa.binary())

    frequent = _most_frequent(words).select("word", packed("ids").alias("ids")).toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(*frequent.to_pydict().values(), strict=True)))

    @arrow_udf(ArrayType(StringType()))
    def rare_words(texts: pa.Array) -> pa.Array:
        cut, common, whole, rows = _cutter(pattern), known.value, set(), []
        for t in texts:
            if len(whole) > COUNTED_AT_ONCE:
                whole.clear()
            rare = set()
            for spaced in {w for w in _spaced(t) if w not in common and w not in whole}:
                own = [w for w in cut(spaced) if w not in common]
                rare.update(own)
                if not own:
                    whole.add(spaced)
            rows.append(list(rare))
        return pa.array(rows, pa.list_(pa.string()))

    @arrow_udf(ArrayType(IntegerType()))
    def joined(texts: pa.Array, rare: pa.Array, ids: pa.Array) -> pa.Array:
        parts, ends, codes = [], [0], _Coded(pattern, known.value)
        for t, own, own_ids in zip(texts, rare.to_pylist(), ids.to_pylist(), strict=True):
            codes.rare = dict(zip(own or [], own_ids or [], strict=True))
            coded = codes.text(_spaced(t))
            parts.append(coded)
            ends.append(ends[-1] + len(coded) // kind.itemsize)
        values = pa.array(np.frombuffer(b"".join(parts), kind).astype(np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=texts.is_null())

    # Texts that happen to share a key get the words of both, which does no harm.
    key = F.xxhash64(text)
    # Rows are spread by word once, for both the removal of repeats and the join; none of these words is frequent.
    needed = docs.select(key.alias("_key"), F.explode(rare_words(text)).alias("word")).repartition("word").distinct()
    lists = needed.join(words.select("word", packed("ids").alias("ids")), "word").groupBy("_key").agg(F.collect_list(F.struct("word", "ids")).alias("_rare"))
    rows = docs.withColumn("_key", key).join(lists, "_key", "left")
    return rows.withColumn(name, joined(text, F.col("_rare.word"), F.col("_rare.ids"))).drop("_key", "_rare")


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """The text of a list of piece ids; null for null. Marked spaces become plain ones."""
    pieces = model.texts

    @arrow_udf(StringType())
    def decoded(lists: pa.Array) -> pa.Array:
        flat = pa.array(pieces, pa.binary()).take(lists.flatten())
        # The pieces stand one after another, so a text is what lies between its first piece and the next text's.
        whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat), b"")[0].as_py()
        ends = _ends(pc.binary_length(flat))[_ends(pc.list_value_length(lists))].tolist()
        texts = [whole[a + 1 : b].decode(errors="replace") for a, b in itertools.pairwise(ends)]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return decoded(ids)

"""Near-duplicate documents by SuperMinHash signatures, banding, verification and grouping.

In a SuperMinHash signature every shingle visits the slots in an order of its
own and offers its visit's rank plus a random fraction. The smallest offer stays.
The correlated ranks give less variance than independent hashes, and the visits
stop once no later rank can win. Documents that agree on a whole band of slots
are candidates; their full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, LongType

from plancraft.llm.components import connected_components
from plancraft.llm.texts import lookup, struct_array, struct_type, utf8, without_ids
from plancraft.session import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 80
#: 64 bands of 8 slots miss a pair of similarity 0.8 with probability 8e-6, and
#: bring documents that share half their shingles together in 1 of 5 cases.
BANDS, ROWS = 64, 8
#: Members of a bucket that is tested pair by pair.
SMALL_BUCKET = 16
#: An outline counts the shingles of so many classes, up to so many each.
CLASSES, LEVELS = 128, 8
SLOTS = BANDS * ROWS  # a power of two, so that odd steps visit every slot
_LAST_SLOT = np.uint64(SLOTS - 1)

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63,
                 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(words: list[bytes], hashes: dict[bytes, int], n: int) -> np.ndarray:
    """Distinct hashes of all windows of ``n`` words; a shorter text is one window."""
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(words) <= n:
        values = np.append(values, np.full(n - len(words), len(words), np.uint64)) if len(words) else values
    windows = max(len(values) - n + 1, 0)
    total = np.zeros(windows, np.uint64)
    for k in range(n):
        total = _mixed(total + values[k : k + windows]) * _ODD[k % len(_ODD)]
    return np.unique(total)


def superminhash(shingles: np.ndarray) -> np.ndarray:
    """The signature of a set of 64-bit hashes: rank and random fraction of the best offer of each slot."""
    best = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    first, step = shingles & _LAST_SLOT, (shingles >> np.uint64(32)) | np.uint64(1)
    at_once = -(-8 * SLOTS // len(shingles))  # ranks that mostly fill all slots
    for start in range(0, SLOTS, at_once):
        rank = np.arange(start, min(start + at_once, SLOTS), dtype=np.uint64)[:, None]
        slot = (first + rank * step) & _LAST_SLOT
        offer = (rank << np.uint64(32)) | (_mixed(shingles + rank * _ODD[0]) >> np.uint64(32))
        np.minimum.at(best, slot.ravel().view(np.int64), offer.ravel())
        if int(best.max()) >> 32 < start + at_once:
            break
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One number per band; equal numbers mean equal bands at the same place."""
    rows = _mixed(signature.reshape(BANDS, ROWS) * _ODD[:ROWS]).sum(axis=1, dtype=np.uint64)
    return _mixed(rows + np.arange(BANDS, dtype=np.uint64) * _ODD[1]).view(np.int64)


_SKETCH = {"n_shingles": pa.int64(), "words": pa.binary(), "bands": pa.list_(pa.int64())}


def _sketch(n: int):
    @arrow_udf(struct_type(_SKETCH))
    def sketch(texts: pa.Array) -> pa.Array:
        hashes, rows = _WordHashes(), []
        for text in utf8(texts):
            words = text.lower().split()  # bytes: only A-Z change
            if len(hashes) > 1_000_000:
                hashes.clear()
            shingles = shingle_hashes(words, hashes, n)
            bands = band_keys(superminhash(shingles)) if len(shingles) else []
            rows.append((len(shingles), xxhash.xxh3_128_digest(b" ".join(words)), bands))
        return struct_array(list(zip(*rows, strict=True)) or [[], [], []], _SKETCH)

    return sketch


def _shingles(n: int):
    @arrow_udf(ArrayType(LongType()))
    def shingles(texts: pa.Array) -> pa.Array:
        hashes = _WordHashes()
        return pa.array([shingle_hashes(t.lower().split(), hashes, n).view(np.int64) for t in utf8(texts)], pa.list_(pa.int64()))

    return shingles


_OUTLINE = {"bits": pa.list_(pa.int64()), "over": pa.int64()}


def outline(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """Bits that show how many shingles two sets can share at most.

    Shingles fall into classes by their hash, and a class of k shingles sets the
    first k of its bits. Bits that two outlines share add up to the smaller
    counts of all classes. Shingles beyond the last bit of a class are counted.
    """
    counts = np.bincount((shingles.view(np.uint64) % np.uint64(CLASSES)).view(np.int64), minlength=CLASSES)
    bits = np.packbits(np.arange(LEVELS) < counts[:, None])
    return bits.view(np.int64), int(np.maximum(counts - LEVELS, 0).sum())


@arrow_udf(struct_type(_OUTLINE))
def _outline(shingles: pa.Array) -> pa.Array:
    rows = [outline(np.array(s, np.int64)) for s in shingles.to_pylist()]
    return struct_array(list(zip(*rows, strict=True)) or [[], []], _OUTLINE)


def _shingle_set(text: bytes, n: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[k:] for k in range(n)), strict=False)) if len(words) >= n else {tuple(words)}


def _similar(n: int, min_pct: int):
    @arrow_udf(BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        def verdicts() -> Iterator[bool]:
            last, a = None, set()
            for x, y in zip(utf8(left), utf8(right), strict=True):
                if x != last:
                    last, a = x, _shingle_set(x, n)
                b = _shingle_set(y, n)
                shared = len(a & b)
                yield 100 * shared >= min_pct * (len(a) + len(b) - shared)

        return pa.array(list(verdicts()), pa.bool_())

    return similar


# Buckets have the columns band and id, the number of an id's shingles (total) and
# an upper bound of those that any other text has too (shared). Buckets of rare
# shingles also have the outline of these shared ones.


def _still_mixed(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``buckets`` with the component of each id and the members of each band, without bands that hold one component only."""
    rows = buckets.drop("component", "members")
    if groups is None:
        rows = rows.withColumn("component", F.col("id"))
    else:
        rows = rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    bands = rows.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("members"))
    return stored(rows.join(bands.filter("lo < hi").select("band", "members"), "band"), "bands")


def _may_be_similar(x: str, y: str, min_pct: int) -> Column:
    """Whether the counts of two texts allow the similarity: at most the shared shingles of either are common."""
    return _enough(F.least(F.col(f"{x}.shared"), F.col(f"{y}.shared")), x, y, min_pct)


def _outlines_agree(x: str, y: str, min_pct: int) -> Column:
    """The same by outlines, which tell texts apart that changed the same passage at different places."""
    both = F.zip_with(f"{x}.outline.bits", f"{y}.outline.bits", lambda a, b: F.bit_count(a.bitwiseAND(b)))
    over = F.least(F.col(f"{x}.outline.over"), F.col(f"{y}.outline.over"))
    return _enough(F.aggregate(both, over, lambda n, bits: n + bits), x, y, min_pct)


def _enough(common: Column, x: str, y: str, min_pct: int) -> Column:
    """Whether ``common`` shingles are ``min_pct`` percent of the union."""
    return (100 + min_pct) * common >= min_pct * (F.col(f"{x}.total") + F.col(f"{y}.total"))


def _led(buckets: DataFrame, min_pct: int) -> DataFrame:
    """Pairs (a, b) of one leader per band, a text with little of its own, with every member of another component."""
    order = F.struct(F.expr("total - shared"), F.xxhash64("id"), "id", "component", "total", "shared")
    leaders = buckets.groupBy("band").agg(F.min(order).alias("lead"))
    led = buckets.alias("m").join(leaders, "band").filter("component <> lead.component")
    return led.filter(_may_be_similar("m", "lead", min_pct)).select(F.col("lead.id").alias("a"), F.col("id").alias("b"))


def _across(buckets: DataFrame, min_pct: int) -> DataFrame:
    """All pairs (a, b) of a band that are in different components and may be similar."""
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")) & _may_be_similar("x", "y", min_pct)
    if "outline" in buckets.columns:
        apart &= _outlines_agree("x", "y", min_pct)
    rest = buckets.alias("x").join(buckets.alias("y"), apart)
    return rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def _rare_shingle_buckets(texts: DataFrame, n: int, min_pct: int) -> DataFrame:
    """Buckets in which all similar ones of ``texts`` (id, text) meet, and few others.

    Two sets that share ``min_pct`` percent cannot differ in all of their rarest
    shingles: taking the share that may differ and one more, at least one is
    common. A passage that many texts hold is frequent and so brings none together.
    """
    shingles = stored(texts.select("id", F.explode(_shingles(n)("text")).alias("band")), "shingles")
    counted = shingles.join(shingles.groupBy("band").count().filter("count > 1"), "band", "left")
    ranked = counted.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(1)).alias("count"), "band"))).alias("s"),
        F.count(F.lit(1)).alias("total"),
        F.count("count").alias("shared"),
        F.collect_list(F.when(F.col("count").isNotNull(), F.col("band"))).alias("common"),
    )
    rarest = F.slice("s", 1, (F.col("total") - F.ceil(F.col("total") * min_pct / 100) + 1).cast("int"))
    outlined = ranked.select("id", "total", "shared", _outline("common").alias("outline"), rarest.alias("rarest"))
    rare = outlined.select("id", "total", "shared", "outline", F.explode("rarest").alias("r"))
    return rare.filter("r.count > 1").select("r.band", "id", "total", "shared", "outline")


def similar_pairs(texts: DataFrame, buckets: DataFrame, n: int, min_pct: int) -> DataFrame:
    """Verified links (a, b) that connect the similar ones of ``texts`` (id, text) that share a band of ``buckets``.

    A bucket of many copies needs few links, not all pairs: every member is
    tested against one leader, and buckets whose members are connected drop out.
    Small buckets that are left are tested pair by pair. Large ones mostly come
    from a passage that different documents share, so their members meet anew by
    their rare shingles, and then go through the same two steps.
    """
    check = _similar(n, min_pct)
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("b_text"))

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(a, "a").join(b, "b")
        return stored(both.filter(check("a_text", "b_text")).select("a", "b"), "similar")

    links = verified(_led(_still_mixed(buckets, None), min_pct))
    groups = connected_components(links)
    rest = _still_mixed(buckets, groups)
    small, large = rest.filter(F.col("members") <= SMALL_BUCKET), rest.filter(F.col("members") > SMALL_BUCKET)
    crowded = texts.join(large.select("id").distinct(), "id", "left_semi")
    split = _still_mixed(_rare_shingle_buckets(crowded, n, min_pct), groups)
    links = links.unionByName(verified(_across(small, min_pct).unionByName(_led(split, min_pct))))
    return links.unionByName(verified(_across(_still_mixed(split, connected_components(links)), min_pct)))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = SHINGLE_WORDS, min_pct: int = MIN_SIMILARITY_PCT
) -> DataFrame:
    """The near-duplicate group of every row: n_shingles, component_id and kept.

    Two documents are linked when their sets of ``n``-word shingles share
    ``min_pct`` percent or more of their union. A component is named by its
    smallest id, and that document is kept. Texts without words, null ones
    included, are linked with nothing. Ids are taken to be unique; rows without
    an id are in no group and kept, and repeated rows get equal verdicts.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(rows.select("doc_id", _sketch(n)(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches")
    known = sketches.filter("n_shingles > 0 and doc_id is not null")
    # Texts with the same words form a class; one of them stands for all.
    classes = stored(known.groupBy("words").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("size")), "classes")
    bands = known.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(
        F.explode("bands").alias("band"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("total"), F.col("n_shingles").alias("shared")
    )
    shared = bands.groupBy("band").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).filter("lo < hi").select("band")
    buckets = stored(bands.join(shared, "band", "left_semi").distinct(), "buckets")
    texts = rows.withColumnRenamed("doc_id", "id").join(buckets.select("id").distinct(), "id", "left_semi")
    groups = connected_components(similar_pairs(stored(texts, "candidates"), buckets, n, min_pct))
    same_words = classes.filter("size > 1").select("words", "id")
    named = lookup(sketches.select("doc_id", "n_shingles", "words"), same_words, "words", "doc_id")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")).otherwise(F.col("doc_id"))
    component = F.coalesce("component", "id")
    return (
        named.withColumn("id", own)
        .join(groups, "id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, with all columns."""
    return without_ids(docs, near_duplicates(docs, id_col, **options).filter(~F.col("kept")).select("doc_id"), id_col)

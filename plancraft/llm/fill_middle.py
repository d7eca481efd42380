"""Fill-in-the-middle training texts: a text is cut into three parts and its middle moved to the end.

A model trained on such texts learns to write what stands between a given
beginning and a given end. The text work is one chain of Arrow kernels per
batch: cut texts into lines, number the lines of each text, filter them by the
part they belong to, rebuild one list per text and part, and join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from plancraft.llm.texts import struct_type

#: Marks put before the beginning, the end and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FIELDS = {"output": pa.large_string(), "n": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}

SLICE_BYTES = 16 << 20


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _remainder(x: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(x, pc.multiply(pc.divide(x, by), by))


def _joined(units: pa.Array, mask: pa.Array, sizes: pa.Array) -> pa.Array:
    """One string per text from the units that ``mask`` keeps; ``sizes`` has their number per text."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)])
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, pc.filter(units, mask)), _text(""))


def rearrange(text: pa.Array, form: pa.Array, draw: pa.Array, other_draw: pa.Array) -> pa.StructArray:
    """Cuts texts at two drawn line numbers and writes their parts in the order of ``form``."""
    lines = pc.split_pattern(text, "\n")
    counts = pc.cast(pc.list_value_length(lines), pa.int64())
    parent = pc.list_parent_indices(lines)
    firsts = pc.subtract(pc.cumulative_sum(counts), counts)
    ordinal = pc.subtract(pa.array(np.arange(len(parent))), pc.take(firsts, parent))
    # Every line but a text's last one ended in a line break. What follows a final break is no line.
    ended = pc.less(ordinal, pc.subtract(pc.take(counts, parent), 1))
    breaks = pc.if_else(ended, _text("\n"), _text(""))
    units = pc.binary_join_element_wise(pc.list_flatten(lines), breaks, _text(""))
    open_end = pc.or_(pc.equal(text, ""), pc.ends_with(text, "\n"))
    n = pc.subtract(counts, pc.cast(open_end, pa.int64()))

    cuts = [_remainder(d, pc.add(n, 1)) for d in (draw, other_draw)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    in_prefix, in_suffix = pc.less(ordinal, pc.take(low, parent)), pc.greater_equal(ordinal, pc.take(high, parent))
    prefix = _joined(units, in_prefix, low)
    middle = _joined(units, pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(high, low))
    suffix = _joined(units, in_suffix, pc.subtract(counts, high))

    first, last, moved = [_text(PREFIX), prefix], [_text(SUFFIX), suffix], [_text(MIDDLE), middle]
    psm = pc.binary_join_element_wise(*first, *last, *moved, _text(""))
    spm = pc.binary_join_element_wise(*last, *first, *moved, _text(""))
    plain, none = pc.equal(form, "plain"), pa.scalar(None, pa.int64())
    output = pc.if_else(plain, text, pc.if_else(pc.equal(form, "psm"), psm, spm))
    chars = [pc.if_else(plain, none, pc.cast(pc.utf8_length(part), pa.int64())) for part in (prefix, middle)]
    return pa.StructArray.from_arrays([output, n, *chars], list(FIELDS))


@arrow_udf(struct_type(FIELDS))
def _rearranged(text: pa.Array, form: pa.Array, draw: pa.Array, other_draw: pa.Array) -> pa.Array:
    columns = [text.cast(pa.large_string()), form, draw, other_draw]
    ends = np.cumsum(pc.binary_length(columns[0]).to_numpy(zero_copy_only=False)) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(text)]
    parts = [rearrange(*(c.slice(a, b - a) for c in columns)) for a, b in zip(starts, starts[1:]) if b > a]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(FIELDS.items())))


def _draw(digest: Column, k: int) -> Column:
    """The ``k``-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle_parts(
    docs: DataFrame, rate_pct: int = 100, spm_pct: int = 50, seed: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: doc_id, form, output, n (lines), prefix_chars and middle_chars.

    Two draws from a hash of ``seed`` and the id cut a text between lines, so
    reruns and repeated rows agree and the parts may be empty. ``form`` is
    ``psm`` (beginning, end, middle), for ``spm_pct`` percent of the texts
    ``spm`` (end first), or ``plain``: the text stays as it is and has no part
    lengths. Plain are ``100 - rate_pct`` percent of the texts, empty texts (null
    counts as empty), and texts that hold one of the marks, which could not be
    taken apart again. Very long texts are cut like others; a null id counts as
    an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(digest, 2) % 100 >= rate_pct)
    form = F.when(plain, "plain").when(_draw(digest, 3) % 100 < spm_pct, "spm").otherwise("psm")
    parts = _rearranged(text, form, _draw(digest, 0), _draw(digest, 1))
    return docs.select(F.col(id_col).alias("doc_id"), form.alias("form"), parts.alias("_parts")).select("doc_id", "form", "_parts.*")


def original_text(output: Column, form: Column) -> Column:
    """The text that was cut, put together again from the output and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))

"""Fill-in-the-middle training texts, cut by a Fenwick tree over text blocks.

A text is held as bytes in blocks of ``BLOCK``.  The tree stores how many units
start in each block and how many code points; units are code points, words or
lines.  To cut after ``k`` units, halving steps down the tree find the block in
which unit ``k + 1`` starts, and only that block is searched for its place.  So a
very long text is never turned into a list of its units.

The parts are joined as ``<P>prefix<S>suffix<M>middle`` or, with the suffix first, as
``<S>suffix<P>prefix<M>middle``.  A text that holds one of the markers, or is empty or null, stays
plain, so the exact text can always be rebuilt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("character", "word", "line")
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _starts(raw: np.ndarray, unit: str) -> np.ndarray:
    """Where units start.  Together they cover the text: white space belongs to the word before it."""
    if unit == "character":
        return (raw & 0xC0) != 0x80
    before = np.concatenate([[0x0A], raw[:-1]])
    starts = before == 0x0A if unit == "line" else IS_SPACE[before] & ~IS_SPACE[raw]
    starts[:1] = True
    return starts


class CutTree:
    """Counts of units and code points by block, as a Fenwick tree."""

    def __init__(self, text: str, unit: str = "character") -> None:
        self.raw = text.encode()
        self._bytes = np.frombuffer(self.raw, np.uint8)
        self._unit = unit
        self._begins = _starts(self._bytes, unit)
        points = self._begins if unit == "character" else _starts(self._bytes, "character")
        self._points = points
        blocks = -(-len(self.raw) // BLOCK)
        edges = np.arange(blocks) * BLOCK
        counts = np.stack([np.add.reduceat(x.astype(np.int64), edges) for x in (self._begins, points)], axis=1) if blocks else np.zeros((0, 2), np.int64)
        #: Entry ``i`` sums the blocks from ``i - (i & -i)`` up to ``i``, counted from 1.
        sums = np.concatenate([np.zeros((1, 2), np.int64), counts.cumsum(axis=0)])
        at = np.arange(blocks + 1)
        self._tree = (sums - sums[at - (at & -at)]).tolist()
        self.units, self.points = map(int, sums[-1])

    def cut(self, k: int) -> tuple[int, int]:
        """Bytes and code points of the first ``k`` units."""
        if k >= self.units:
            return len(self.raw), self.points
        block, points, left = 0, 0, k
        step = 1 << (len(self._tree) - 1).bit_length()
        while step:
            if block + step < len(self._tree) and self._tree[block + step][0] <= left:
                block += step
                left -= self._tree[block][0]
                points += self._tree[block][1]
            step >>= 1
        here = slice(block * BLOCK, (block + 1) * BLOCK)
        place = int(np.flatnonzero(self._begins[here])[left])
        return block * BLOCK + place, points + int(self._points[here][:place].sum())


PARTS = T.StructType().add("n", T.LongType()).add("form", T.StringType())
PARTS = PARTS.add("prefix_chars", T.LongType()).add("middle_chars", T.LongType()).add("output", T.StringType())


def arranged(text: str | None, first: int, second: int, form: str, unit: str = "character") -> tuple:
    """Units, form, code points of prefix and middle, and the output for one text.

    ``first`` and ``second`` are any numbers; modulo the units plus one they give the two cuts.
    """
    tree = CutTree(text or "", unit)
    if form == "plain" or not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return tree.units, "plain", None, None, text or ""
    (a, before), (b, after) = map(tree.cut, sorted((first % (tree.units + 1), second % (tree.units + 1))))
    prefix, middle, suffix = (part.decode() for part in (tree.raw[:a], tree.raw[a:b], tree.raw[b:]))
    ahead = f"{PREFIX}{prefix}{SUFFIX}{suffix}" if form == "psm" else f"{SUFFIX}{suffix}{PREFIX}{prefix}"
    return tree.units, form, before, after - before, f"{ahead}{MIDDLE}{middle}"


def _arranged(unit: str):
    @F.arrow_udf(PARTS)
    def arrange(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
        rows = [arranged(t.as_py(), a, b, f, unit) for t, a, b, f in zip(texts, first.to_pylist(), second.to_pylist(), forms.to_pylist(), strict=True)]
        return pa.array([dict(zip(PARTS.names, r, strict=True)) for r in rows], pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]))

    return arrange


def fill_in_middle(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "character", seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``df`` with a column ``fim``: units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Cuts and forms are drawn from a hash of ``seed`` and the id, so a rerun
    gives the same rows: ``plain`` % of the texts stay whole, and of the others
    ``suffix_first`` % have form ``spm``, the rest ``psm``.  Rows with a null id
    draw as if their id were empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    form: Column = F.when(draw(2) % 100 >= 100 - plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    return df.withColumn("fim", _arranged(unit)(F.col(text_col), draw(0), draw(1), form))


def restored(fim: Column) -> Column:
    """The exact text, rebuilt from a ``fim`` column's output and form."""
    parts = F.split(fim["output"], f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(fim["form"] == "plain", fim["output"]).when(fim["form"] == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))

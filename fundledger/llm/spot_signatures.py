"""Document fingerprints from spot signatures.

A signature starts at a very common word (an anchor) and is the chain of the
next content words, skipping common ones.  Running text is full of anchors,
menus and lists are not, so signatures follow what a text says.  A fingerprint
is the number of distinct signatures and their sorted 32-bit hashes.  Two
fingerprints are compared by the Jaccard similarity of the sets; sizes alone
settle pairs whose larger set is too large to be similar.

Texts with hardly any anchors, such as lists, are fingerprinted by the chains that
start at each of their words.  All other fingerprints hold these chains as a second
set: it is compared when the other text has hardly any anchors, so both sides of a
comparison always have the same kind of signatures.  Texts without words have the
fingerprint of nothing.  Equal texts always have equal fingerprints.  Null texts
count as empty.
"""

from __future__ import annotations

import base64
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.llm.exact_copies import exact_copies

#: Anchors: the most frequent articles, prepositions and forms of "to be" in English, German, French and Spanish.
ANCHORS = frozenset(
    "the a an of to in and is was for der die das und ein von zu le la les un une de des et est el los las que y en".encode().split()
)
CHAIN = 2
#: Texts with fewer signatures than one for so many words count as lists.
SPARSE = 12
#: Marks that are left out before words are compared.
MARKS = b".,;:!?\"'()[]{}*|$%&#"


def _hashed(chains: set[bytes]) -> np.ndarray:
    """Sorted distinct hashes of ``chains``."""
    return np.unique(np.fromiter(map(zlib.crc32, chains), "<u4", len(chains)))


def signatures(text: str, anchors: frozenset[bytes] = ANCHORS, chain: int = CHAIN) -> list[np.ndarray]:
    """Hashes of the anchored chains of ``text``, if it has enough, and of the chains from each word."""
    words = text.lower().encode().translate(None, MARKS).split()
    common = list(map(anchors.__contains__, words))
    content = [w for w, c in zip(words, common, strict=True) if not c]
    # A chain at an anchor starts with the content word that follows it: its
    # place is the number of content words before the anchor.
    before = np.cumsum([0, *common[:-1]], dtype=np.int64)
    places = np.flatnonzero(common) - before[common] if any(common) else np.empty(0, np.int64)
    starts = [i for i in np.unique(places).tolist() if i + chain <= len(content)]
    length = min(chain, len(words))
    every = _hashed(set(map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))))
    if len(starts) * SPARSE < len(words) or not words:
        return [every]
    return [_hashed({b" ".join(content[i : i + chain]) for i in starts}), every]


def fingerprint(text: str | None) -> str:
    """Size and hashes of each of the text's sets of signatures, as ``size:base64``, joined by colons."""
    return ":".join(f"{len(own)}:{base64.b64encode(own.tobytes()).decode()}" for own in signatures(text or ""))


def _sets(fingerprint: str) -> list[tuple[int, str]]:
    """Size and encoded hashes of each set; the chains from each word come last."""
    parts = fingerprint.split(":")
    return list(zip(map(int, parts[::2]), parts[1::2], strict=True))


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, or 0 where sizes keep it below ``least``.

    Two fingerprints of nothing are alike.
    """
    if a == b:
        return 1.0
    one, two = _sets(a), _sets(b)
    kind = 0 if len(one) == len(two) else -1
    (n, own), (m, other) = one[kind], two[kind]
    small, large = sorted((n, m))
    if small <= least * large:
        return 0.0
    own, other = (np.frombuffer(base64.b64decode(x), "<u4") for x in (own, other))
    shared = len(np.intersect1d(own, other, assume_unique=True))
    return shared / (small + large - shared)


@F.arrow_udf(T.StringType())
def fingerprints(texts: pa.Array) -> pa.Array:
    """Column of fingerprints of whole texts."""
    return pa.array([fingerprint(t.as_py()) for t in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column of the likeness of two fingerprints; null if either is null."""
    return pa.array([None if x is None or y is None else likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())


def representatives(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``representative``, the smallest id with an equal fingerprint.

    ``similar_pairs`` names documents by their representatives, so both tables
    together tell what every document is similar to.
    """
    prints = df.select(F.col(id_col).alias("id"), fingerprints(text_col).alias("print"))
    return exact_copies(prints, "id", "print").select("id", F.col("keep_id").alias("representative"))


def similar_pairs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of texts whose signature sets are at least ``least`` alike.

    Equal fingerprints stand once, under their smallest id; ``representatives``
    gives that id for every document.  Sets are dealt
    into partitions of sizes that are ``1 / least`` apart, so similar sets lie
    in the same partition or in neighbours; there they meet on a signature
    among the rarest ``1 - least`` of their set, which similar sets must share.
    Texts with anchors meet each other on anchored chains, and texts with hardly
    any on the chains from each word.
    """
    known = df.select(F.col(id_col).alias("id"), fingerprints(text_col).alias("print")).filter("id is not null").groupBy("print").agg(F.min("id").alias("id"))

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.LongType())))
    def hashes(prints: pa.Array) -> pa.Array:
        return pa.array([[np.frombuffer(base64.b64decode(x), "<u4").astype(np.int64).tolist() for _, x in _sets(p.as_py())] for p in prints], pa.list_(pa.list_(pa.int64())))

    # ``kind`` is 0 for chains from each word and 1 for anchored ones, ``kinds`` the number of the text's sets.
    sets = known.select("id", hashes("print").alias("sets")).select("id", F.size("sets").alias("kinds"), F.posexplode(F.reverse("sets")).alias("kind", "own"))
    n = F.size("own")
    part = F.floor(F.log(n.cast("double")) / -np.log(least))
    one = sets.filter(n > 0).select("id", "kinds", "kind", n.alias("n"), part.alias("part"), F.explode("own").alias("h"))
    frequent = one.groupBy("kind", "h").agg(F.count(F.lit(1)).alias("docs"))
    rank = F.row_number().over(Window.partitionBy("id", "kind").orderBy("docs", "h"))
    rare = one.join(frequent, ["kind", "h"]).withColumn("rank", rank).filter(F.col("rank") <= F.col("n") - F.ceil(least * F.col("n")) + 1)
    own = ("id", "kinds", "kind", "n", "h")
    a, b = rare.select(*own, "part").alias("a"), rare.select(*own, F.explode(F.array(F.col("part"), F.col("part") - 1)).alias("part")).alias("b")
    order = (F.col("a.n") < F.col("b.n")) | (F.col("a.n") == F.col("b.n")) & (F.col("a.id") < F.col("b.id"))
    same = (F.col("a.kind") == F.col("b.kind")) & (F.col("a.h") == F.col("b.h")) & (F.col("a.part") == F.col("b.part"))
    compared = F.col("a.kind") == F.least("a.kinds", "b.kinds") - 1
    met = a.join(b, same & compared & order & (F.col("a.n") >= least * F.col("b.n")))
    pairs = met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("id").alias(side), F.col("print").alias(f"_{side}")), side)
    return pairs.select("a", "b", likenesses("_a", "_b").alias("likeness")).filter(F.col("likeness") >= least)

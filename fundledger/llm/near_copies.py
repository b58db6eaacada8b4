"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct five-word shingles.  Two small families
of ``SIDE`` hashes each are computed from the set, a hash being ``ROWS``
minimum values together.  Every pair of one hash from each family is a table
key, so ``SIDE ** 2`` tables cost only ``2 * SIDE * ROWS`` minimum values.
Documents whose similarity is 0.85 miss each other in all tables with a
probability of about 0.1 %, and of 0.006 % from 0.9 on.

Steps, each over all documents:

1. Equal sets are joined into one set, named by its smallest id.
2. Members of a table entry are compared with the entry's centre, the set that
   shares entries with the most others, and linked when the full sets are
   similar enough.  That is one comparison per member, not one per pair.
3. Members of one entry that are still in different components are compared
   with each other where they share one of their rarest shingles, as all linked
   sets do.  No entry is capped.
4. Connected components of the links are the groups.

Words are runs without white space, with A-Z lower-cased.  Shorter documents
have their whole word sequence as the only shingle.  A document without words
has an empty set, links with nothing and forms its own group.  Rows with a null
id are not compared: each is returned with itself as its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.operators.components import connected_components
from fundledger.operators.joins import merge_join
from fundledger.session import job_folder
from fundledger.sinks import stored

WORDS = 5
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SIDE, ROWS = 8, 3
#: A sketch holds two bits of each of the 48 minimum values.  Sets at 0.85
#: differ in 5.4 of these pairs on average, with a standard deviation of 2.2; one in 50,000 of them differs in more than 15.
MOST_DIFFERENT = 15
PAIRS_OF_BITS = int("01" * (SIDE * ROWS), 2)
#: Each of these 512 bits tells whether the set holds an odd number of the shingles
#: that fall on it.  A shingle that only one of two sets has changes one bit, so
#: sets differ in at least as many shingles as bits.
PARITY = T.StructType([T.StructField(f"p{i}", T.LongType()) for i in range(8)])


@lru_cache(maxsize=1)
def _families() -> tuple[np.ndarray, np.ndarray]:
    """An odd multiplier for each minimum value, and the weights that join a hash's rows."""
    draw = np.random.default_rng(20240229)
    odd = draw.integers(0, 2**63, (2 * SIDE + 1) * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd[ROWS:], odd[:ROWS]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``BASE`` and of its inverse, modulo 2 ** 64."""
    steps = [np.full(n, x, np.uint64) for x in (BASE, pow(BASE, -1, 2**64))]
    for x in steps:
        x[0] = 1
    return tuple(map(np.multiply.accumulate, steps))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words of ``text``, in order, from one pass over its bytes."""
    raw = np.frombuffer(text.encode().lower(), np.uint8)  # of bytes: A-Z only
    space = np.concatenate([[True], IS_SPACE[raw], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    power, inverse = (x[: len(raw)] for x in _powers(1 << max(16, len(raw).bit_length())))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * power, dtype=np.uint64)])
    starts, ends = edges[::2], edges[1::2]
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingles(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``n``-word shingles of ``text``."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    k = min(n, len(hashes))
    total = np.zeros(len(hashes) - k + 1, np.uint64)
    for i in range(k):
        total = total * np.uint64(BASE) + hashes[i : i + len(total)]
    total = np.sort(_mixed(total + np.uint64(k)))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def _minima(values: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """The least product of ``values`` with each multiplier, in blocks of values."""
    blocks = [(odd[:, None] * values[i : i + 4096]).min(axis=1) for i in range(0, len(values), 4096)]
    return np.min(blocks, axis=0)


def _parities(values: np.ndarray) -> np.ndarray:
    """Whether an odd number of ``values`` falls on each bit of ``PARITY``, as 64-bit numbers."""
    bits = 64 * len(PARITY)
    counts = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts % 2 == 1).view(np.int64)


SIGNATURE = (
    T.StructType()
    .add("n", T.LongType())
    .add("digest", T.BinaryType())
    .add("left", T.ArrayType(T.LongType()))
    .add("right", T.ArrayType(T.LongType()))
    .add("low", T.LongType())
    .add("high", T.LongType())
    .add("parity", PARITY)
)


@F.arrow_udf(SIGNATURE)
def signature(texts: pa.Array) -> pa.Array:
    """Size and digest of the set, the two families of hashes, the sketch and the parities."""
    odd, weights = _families()
    sizes, digests, least = [], [], np.zeros((len(texts), len(odd)), np.uint64)
    parity = np.zeros((len(texts), len(PARITY)), np.int64)
    for i, t in enumerate(texts):
        own = shingles(t.as_py())
        sizes.append(len(own))
        digests.append(xxhash.xxh3_128_digest(own.tobytes()))
        parity[i] = _parities(own)
        if len(own):
            least[i] = _minima(own, odd)
    least = _mixed(least).reshape(-1, 2, SIDE, ROWS)
    keys = _mixed((least * weights).sum(axis=3, dtype=np.uint64)).view(np.int64)
    places = np.uint64(4) ** np.arange(SIDE * ROWS, dtype=np.uint64)
    sketch = ((least & np.uint64(3)).reshape(-1, 2, SIDE * ROWS) * places).sum(axis=2, dtype=np.uint64).view(np.int64)
    ends = pa.array(np.arange(0, SIDE * len(sizes) + 1, SIDE), pa.int32())
    sides = [pa.ListArray.from_arrays(ends, pa.array(keys[:, i].ravel())) for i in (0, 1)]
    longs = lambda table: [pa.array(column.copy()) for column in table.T]
    parities = pa.StructArray.from_arrays(longs(parity), PARITY.names)
    columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *sides, *longs(sketch), parities]
    return pa.StructArray.from_arrays(columns, SIGNATURE.names)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared) > 0


def _few_differ(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parities of the sets in ``a`` and ``b`` leave a link possible; never false for similar sets."""
    odd = [F.bit_count(F.col(f"{a}.parity.{p}").bitwiseXOR(F.col(f"{b}.parity.{p}"))) for p in PARITY.names]
    return (100 + percent) * sum(odd) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes, sketches and parities of the sets in structs ``a`` and ``b`` leave a link possible."""
    differ = F.lit(0)
    for half in ("low", "high"):
        bits = F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))
        differ += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(PAIRS_OF_BITS)))
    n = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (differ <= MOST_DIFFERENT) & (100 * F.least(*n) >= percent * F.greatest(*n)) & _few_differ(a, b, percent)


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough.

    There are fewer different ``a``: they meet their texts last, so that rows
    mostly come sorted by ``a`` and a run of them computes its set once.
    """

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, own = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, own = a, shingles(text_a)
                keep.append(_similar(own, shingles(text_b), percent))
            yield batch.loc[keep, ["a", "b"]]

    named = lambda side: texts.select(F.col("set").alias(side), F.col("text").alias(f"text_{side}"))
    return merge_join(merge_join(pairs, named("b"), "b"), named("a"), "a").mapInPandas(kept, "a bigint, b bigint")


def near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets share at least ``percent`` % of their
    union, 80 or more.  ``component_id`` is the smallest id reachable over
    links; the document that has it is kept.
    """
    folder = job_folder(df.sparkSession, "near-copies")
    docs = df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("_h"), F.col(text_col).alias("text"))
    signed = stored(docs.select("id", "_h", signature("text").alias("_s")).select("id", "_h", "_s.*"), f"{folder}/signatures")

    row = F.struct("id", "_h", "left", "right", "low", "high", "parity")
    sets = signed.filter("id is not null and n > 0").groupBy("digest", "n").agg(F.min_by(row, F.struct("id", "_h")).alias("_r"))
    # Sets are numbered as they are written: ids may repeat.
    sets = stored(sets.select(F.monotonically_increasing_id().alias("set"), "digest", "n", "_r.*"), f"{folder}/sets")

    left = sets.select("set", "right", F.posexplode("left").alias("_i", "_x"))
    keys = left.select("set", "_i", "_x", F.posexplode("right").alias("_j", "_y"))
    entries = keys.select(F.xxhash64("_i", "_x", "_j", "_y").alias("key"), "set")
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    entries = stored(merge_join(entries, shared, "key"), f"{folder}/entries")
    # The text that others were copied from shares the most entries with them, so it becomes their centre.
    weighed = merge_join(entries, entries.groupBy("set").agg(F.sum("members").alias("met")), "set")
    centre = weighed.groupBy("key").agg(F.max(F.struct("met", "set")).alias("centre")).select("key", F.col("centre.set").alias("centre"))
    entries = stored(merge_join(entries.select("key", "set"), centre, "key"), f"{folder}/centres")

    wanted = merge_join(sets, entries.select("set").distinct(), "set", "left_semi")
    texts = stored(merge_join(docs, wanted.select("set", "id", "_h"), ["id", "_h"]).select("set", "text"), f"{folder}/texts")

    sketches = wanted.select("set", F.struct("n", "low", "high", "parity").alias("sketch"))
    pairs = entries.filter("centre != set").select(F.col("centre").alias("a"), F.col("set").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = merge_join(pairs, sketches.select(F.col("set").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = stored(pairs.filter(_may_link("sketch_a", "sketch_b", percent)).select("a", "b"), f"{folder}/pairs-0")
    links = stored(_linked(pairs, texts, percent), f"{folder}/links-0")
    nodes = sets.select(F.col("set").alias("id"))
    groups = stored(connected_components(nodes, links.toDF("src", "dst")), f"{folder}/groups-0")

    apart = _apart(entries, groups, sets.select("set", "parity"), texts, percent)
    rest = stored(merge_join(apart, _either_way(pairs), ["a", "b"], "left_anti"), f"{folder}/pairs-1")
    if not rest.isEmpty():
        links = links.unionByName(stored(_linked(rest, texts, percent), f"{folder}/links-1"))
        groups = stored(connected_components(nodes, links.toDF("src", "dst")), f"{folder}/groups-1")

    named = merge_join(sets.select("set", "digest", "n", F.col("id").alias("_first")), groups.withColumnRenamed("id", "set"), "set")
    smallest = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = merge_join(named, smallest, "component").select("digest", "n", "component_id")
    alone = F.col("id").isNull() | F.col("component_id").isNull()
    component = F.when(alone, F.col("id")).otherwise(F.col("component_id"))
    members = merge_join(signed.select("id", "digest", "n"), named, ["digest", "n"], "left").withColumn("component_id", component)
    return members.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _either_way(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingles(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))


def _apart(entries: DataFrame, groups: DataFrame, parities: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs that no chain of links joins yet, of sets that met in a table, and that may be linked.

    Sets that share ``percent`` % have a shingle in common among the rarest
    ``100 - percent`` % of each.  So sets meet on those shingles alone, and only
    where their positions and ``parities`` (set, parity) leave a link possible:
    copies of one text that differ too much are told apart before they are paired.
    """
    known = merge_join(entries.select("key", "set"), groups.withColumnRenamed("id", "set"), "set")
    several = known.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low < _high").select("key")
    mixed = merge_join(known, several, "key").select("set", "component").distinct()
    held = merge_join(texts, mixed, "set").select("set", "component", _shingles("text").alias("own")).dropDuplicates(["set"])
    one = held.select("set", "component", F.size("own").alias("n"), F.explode("own").alias("shingle"))
    shared = one.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    of_set = Window.partitionBy("set")
    alone = F.col("n") - F.count(F.lit(1)).over(of_set)  # shingles that no other set has come first
    rank = alone + F.row_number().over(of_set.orderBy("sets", "shingle"))
    rare = merge_join(one, shared, "shingle").withColumn("rank", rank).filter(F.col("rank") <= F.col("n") - F.ceil(percent * F.col("n") / 100) + 1)
    rare = merge_join(rare, parities, "set")
    a, b = rare.alias("a"), rare.alias("b")
    size = (F.col("a.n") < F.col("b.n")) | (F.col("a.n") == F.col("b.n")) & (F.col("a.set") < F.col("b.set"))
    met = (F.col("a.shingle") == F.col("b.shingle")) & size & (100 * F.col("a.n") >= percent * F.col("b.n")) & (F.col("a.component") != F.col("b.component"))
    # At the first shingle that two similar sets share, enough of both is still to come.
    ahead = 1 + F.least(F.col("a.n") - F.col("a.rank"), F.col("b.n") - F.col("b.rank"))
    met &= ((100 + percent) * ahead >= percent * (F.col("a.n") + F.col("b.n"))) & _few_differ("a", "b", percent)
    return merge_join(a, b, met).select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()

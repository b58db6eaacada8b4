"""Near-duplicate embeddings by lattice hashing.

Each table projects a vector at random to ``BLOCKS`` groups of eight numbers and
decodes every group to the nearest point of the E8 lattice; the points together
name the vector's cell.  A vector also visits the ``PROBES`` neighbouring cells
that it lies closest to.  Vectors that meet in a cell are compared.

Two vectors with a cosine of 0.9 meet in one table with a probability of 46 %
(simulated), so ``TABLES`` tables miss 0.7 % of such pairs, and far fewer of closer ones.
About 0.6 % of unrelated pairs are compared.  Tables of billions of vectors want
more blocks, which compare fewer of these, and more tables to find as many links.

Steps, each over all vectors:

1. Equal vectors become one, with their number.
2. The members of each cell are compared; a cell returns no pairs, but for each
   member the smallest one it is joined with.  Connected components follow.
3. The members of each component are compared with each other, which counts
   every direct link, whether or not its two vectors met in a cell.

Cells and components of any size are dealt out in squares of at most about
``STRIP`` vectors a side, so no task holds a whole group.  Vectors that are null,
zero or empty, or hold null or non-finite numbers, link with nothing, and neither
do vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.operators.components import connected_components
from fundledger.session import job_folder
from fundledger.sinks import stored

TABLES, BLOCKS, PROBES = 8, 2, 4
#: Width of a lattice step, where a unit vector's projection has a standard deviation of 1.
WIDTH = 2.4
STRIP = 2048


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    whole = np.zeros((112, 8))
    places = [(i, j, a, b) for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    for row, (i, j, a, b) in zip(whole, places, strict=True):
        row[[i, j]] = a, b
    halves = [s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.concatenate([whole, np.array(halves)])


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole numbers with an even sum; the worst rounded one gives way."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row of eight numbers."""
    a, b = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
    return np.where(closer[:, None], a, b)


@lru_cache(maxsize=64)
def _projection(length: int, table: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions and shift of a table, and multipliers that hash a cell."""
    draw = np.random.default_rng((length, table))
    width = 8 * BLOCKS
    return draw.normal(size=(length, width)) / WIDTH, draw.uniform(0, 2, width), draw.integers(1, 2**62, width) * 2 + 1


def cells(x: np.ndarray, table: int) -> np.ndarray:
    """For unit vectors ``x``: the hash of each one's own cell, then of those it visits."""
    directions, shift, odd = _projection(x.shape[1], table)
    at = (x @ directions + shift).reshape(-1, 8)
    point, steps = nearest_point(at), neighbours()
    # Moving to a neighbour adds |v|^2 - 2 (x - p) v to the squared distance, and |v| is the same for all.
    gain = ((at - point) @ steps.T).reshape(len(x), -1)
    best = np.argpartition(-gain, PROBES, axis=1)[:, :PROBES]
    # Points are multiples of 1/2; hashes are linear in them, so a neighbour's hash is a sum.
    own = ((2 * point).astype(np.int64).reshape(len(x), -1) * odd).sum(axis=1)
    moves = ((2 * steps).astype(np.int64) @ odd.reshape(BLOCKS, 8).T).T.ravel()
    return np.concatenate([own[:, None], own[:, None] + moves[best]], axis=1) ^ (table * 0x9E3779B97F4A7C1 + x.shape[1])


def packed(values: list | None, kind: str) -> bytes | None:
    """The numbers of a vector in type ``kind``, or None if it can't be compared."""
    if not values or None in values:
        return None
    x = np.array(values, kind)
    return x.tobytes() if np.isfinite(x).all() and x.any() else None


def units(vectors: list[bytes], kind: str) -> np.ndarray:
    """Packed vectors of one length as rows of length 1, in double precision."""
    x = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _packed(vector: Column, kind: str) -> Column:
    @F.arrow_udf(T.BinaryType())
    def pack(vectors: pa.Array) -> pa.Array:
        return pa.array([packed(v.as_py(), kind) for v in vectors], pa.binary())

    return pack(vector)


def _cells(vector: Column, kind: str) -> Column:
    """``1 + PROBES`` cells of each table, a vector's own cell first."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def placed(vectors: pa.Array) -> pa.Array:
        raw = vectors.to_pylist()
        out = np.zeros((len(raw), TABLES * (1 + PROBES)), np.int64)
        lengths = np.array([len(r) for r in raw])
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            x = units([raw[i] for i in rows], kind)
            out[rows] = np.concatenate([cells(x, t) for t in range(TABLES)], axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(raw) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))

    return placed(vector)


def _in_squares(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """``members`` (group, id, home) with their vectors, dealt out so that each home member meets all others.

    A large group is cut into strips by a hash of the id, and every pair of
    strips is a square of its own: rows of the first on side 0, of the second on side 1.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_n"), F.max("home").alias("_any")).filter("_n > 1 and _any")
    strips = F.ceil(F.col("_n") / STRIP).cast("int")
    cut = members.join(sizes.select("group", strips.alias("_strips")), "group").withColumn("_own", F.pmod(F.xxhash64("id"), "_strips").cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_strips") - 1)))
    square = lambda i, j, side: F.struct(F.col(i).alias("i"), F.col(j).alias("j"), F.lit(side).alias("side"))
    sides = F.array(F.when(F.col("home"), square("_own", "_other", 0)), square("_other", "_own", 1))
    dealt = cut.withColumn("_to", F.explode(sides)).filter("_to is not null").select("id", "group", "_to.*")
    dealt = dealt.join(vectors.select("id", "copies", "vector"), "id")
    return dealt.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j", "side")


Square = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _each_square(dealt: DataFrame, found: Square, kind: str, similarity: float) -> DataFrame:
    """``found`` (ids, ids, first, second, copies) for each square, where member ``first[k]`` links with ``second[k]``."""

    def linked(square: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        side, ids, copies = (square[c].to_numpy() for c in ("side", "id", "copies"))
        split = int(np.searchsorted(side, 1))
        if not 0 < split < len(side):
            return ids[:0], ids[:0]
        x = units(square["vector"].to_pylist(), kind)
        first, second = np.nonzero(x[:split] @ x[split:].T >= similarity)
        apart = ids[first] != ids[second + split]
        return found(ids[:split], ids[split:], first[apart], second[apart], copies[split:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            keys = np.stack([rows[c].to_numpy() for c in ("group", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)] if rows.num_rows else [0]
            yield from joined(linked(rows.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]))
            held = rows.slice(cuts[-1])  # its square may go on in the next batch
        if held is not None and held.num_rows:
            yield from joined([linked(held)])

    def joined(results) -> Iterator[pa.RecordBatch]:
        kept = [r for r in results if len(r[0])]
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([r[i] for r in kept]), pa.int64()) for i in (0, 1)], ["id", "value"])

    return dealt.mapInArrow(run, "id bigint, value bigint")


def _joined_with(a: np.ndarray, b: np.ndarray, first: np.ndarray, second: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members that the links join with a smaller id, and the smallest such id."""
    names, place = np.unique(np.concatenate([a[first], b[second]]), return_inverse=True)
    left, right = place[: len(first)], place[len(first) :]
    least, before = np.arange(len(names)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, least[left])
    moved = least != np.arange(len(names))
    return names[moved], names[least[moved]]


def _counted(a: np.ndarray, b: np.ndarray, first: np.ndarray, second: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors that each member of the first side links with, copies included."""
    n = np.bincount(first, copies[second], len(a)).astype(np.int64)
    return a[n > 0], n[n > 0]


def embedding_copies(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.9) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked when their cosine is ``similarity`` or more.
    ``component_id`` is the smallest id reachable over links, and the row that
    has it is kept.  A row with a null id counts as a link of the others; its
    own component is named by them, or null where no row in it has an id.
    """
    folder = job_folder(df.sparkSession, "embedding-copies")
    kind = "<f4" if isinstance(df.schema[vector_col].dataType.elementType, T.FloatType) else "<f8"
    rows = stored(df.select(F.col(id_col).alias("_id"), _packed(F.col(vector_col), kind).alias("vector")), f"{folder}/rows")
    same = rows.filter("vector is not null").groupBy("vector").agg(F.min("_id").alias("_least"), F.count(F.lit(1)).alias("copies"))
    vectors = stored(same.select(F.monotonically_increasing_id().alias("id"), "*"), f"{folder}/vectors")

    place = vectors.select("id", F.posexplode(_cells(F.col("vector"), kind)).alias("_p", "group"))
    place = stored(place.select("group", "id", (F.col("_p") % (1 + PROBES) == 0).alias("home")), f"{folder}/cells")
    links = stored(_each_square(_in_squares(place, vectors), _joined_with, kind, similarity).distinct(), f"{folder}/links")
    groups = stored(connected_components(vectors.select("id"), links.toDF("src", "dst")), f"{folder}/groups")

    together = groups.select(F.col("component").alias("group"), "id", F.lit(True).alias("home"))
    counts = _each_square(_in_squares(together, vectors), _counted, kind, similarity).groupBy("id").agg(F.sum("value").alias("_others"))
    known = vectors.join(groups, "id")
    names = known.groupBy("component").agg(F.min("_least").alias("component_id"))
    told = known.join(names, "component").join(counts, "id", "left")
    told = told.select("vector", "component_id", (F.col("copies") - 1 + F.coalesce("_others", F.lit(0))).alias("n_links"))

    component = F.when(F.col("vector").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    found = rows.join(told, "vector", "left").withColumn("component_id", component)
    return found.select(F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))

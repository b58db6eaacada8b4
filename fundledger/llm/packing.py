"""Packing tokenized documents into training sequences of a fixed length.

Pieces are first placed best-fit by decreasing length.  A local search then
takes the emptiest sequence and tries to dissolve it into the other underfull
ones: it moves a piece into a gap, exchanges one piece for one shorter piece,
or exchanges two pieces for one.  Each step adds to the sum of squared fills,
so the search ends; it stops early when the remaining gaps can't take another
sequence.

The work is split by a hash of the piece into Spark partitions, and each task
packs its rows in groups of at most ``GROUP`` pieces, so memory is bounded and
the loss is at most about one partly filled sequence for each group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.llm.byte_bpe import codec

GROUP = 50_000

PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"


def cut_pieces(df: DataFrame, text: Column, definition: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each document: ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers; each document ends with ``end_id``.  Only documents longer than
    ``capacity`` are cut, and only their first piece may be shorter than it.
    A null text counts as empty and gives the end token alone.  The columns
    of ``df`` are kept, but for four of those names.
    """
    shared, end = df.sparkSession.sparkContext.broadcast(definition), np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(PIECE)
    def pieces(texts: pa.Array) -> pa.Array:
        encode, ends, rows = codec(shared.value).encode, [0], []
        for t in texts:
            ids = encode(t.as_py()) + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            rows += [(k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            ends.append(len(rows))
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"]))

    own = [F.col(f"`{c}`") for c in df.columns if c not in ("piece", "start", "length", "ids")]
    return df.select(*own, F.explode(pieces(text)).alias("_p")).select(*own, "_p.*")


class _Bins:
    """Underfull bins of one group, searched for exchanges."""

    def __init__(self, bins: list[list[int]], lengths: np.ndarray, capacity: int):
        self.bins, self.lengths, self.capacity = bins, lengths, capacity
        self.gap = np.array([capacity - int(lengths[b].sum()) for b in bins])

    def dissolve(self) -> None:
        """Empty the least filled bins while the others' gaps can take their pieces."""
        order = [int(i) for i in np.argsort(-self.gap, kind="stable") if self.gap[i] > 0]
        free = int(self.gap.sum())
        rows = np.array([(i, x) for i in order for x in self.bins[i]] or np.empty((0, 2)), dtype=np.int64)
        self.at, self.item = rows[:, 0].copy(), rows[:, 1].copy()
        self.size = self.lengths[self.item]
        for low in order:
            others = free - int(self.gap[low])
            if others < self.capacity - self.gap[low]:
                return
            while self.bins[low] and self._improve(low):
                pass
            if self.bins[low]:
                return
            free -= self.capacity
            self.gap[low] = 0  # an emptied bin takes nothing

    def _improve(self, low: int) -> bool:
        """One step that takes length out of bin ``low``; False if there is none."""
        mine = np.flatnonzero(self.at == low)
        mine = mine[np.argsort(-self.size[mine], kind="stable")]
        gap = np.where(np.arange(len(self.gap)) == low, 0, self.gap)
        for m in mine:  # move into the tightest gap
            fits = np.flatnonzero(gap >= self.size[m])
            if len(fits):
                self._put(m, int(fits[np.argmin(gap[fits])]))
                return True
        rest, room = self.at != low, gap[self.at]
        for m in mine:  # one for one: the largest gain of the other bin
            gain = self.size[m] - self.size
            fits = np.flatnonzero(rest & (gain > 0) & (gain <= room))
            if len(fits):
                self._swap([m], int(fits[np.argmax(gain[fits])]), low)
                return True
        for i, m in enumerate(mine):  # two for one
            for k in mine[i + 1 :]:
                gain = self.size[m] + self.size[k] - self.size
                fits = np.flatnonzero(rest & (gain > 0) & (gain <= room))
                if len(fits):
                    self._swap([m, k], int(fits[np.argmax(gain[fits])]), low)
                    return True
        return False

    def _put(self, row: int, to: int) -> None:
        was, x = int(self.at[row]), int(self.item[row])
        self.bins[was].remove(x)
        self.bins[to].append(x)
        self.gap[was] += self.size[row]
        self.gap[to] -= self.size[row]
        self.at[row] = to

    def _swap(self, mine: list[int], other: int, low: int) -> None:
        to = int(self.at[other])
        self._put(other, low)
        for m in mine:
            self._put(m, to)


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` in each bin, none of which exceeds ``capacity``."""
    lengths = np.asarray(lengths, dtype=np.int64)
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(-lengths, kind="stable")[::-1].tolist():
        waiting[int(lengths[i])].append(i)
    there = 0  # bit n: a piece of length n waits
    for n in waiting:
        there |= 1 << n
    bins = []
    while there:
        room, own = capacity, []
        while fits := there & ((2 << room) - 1):
            n = fits.bit_length() - 1
            own.append(waiting[n].pop())
            if not waiting[n]:
                there ^= 1 << n
            room -= n
        bins.append(own)
    packed = _Bins(bins, lengths, capacity)
    packed.dissolve()
    return [b for b in packed.bins if b]


def pack_sequences(pieces: DataFrame, capacity: int, length: str = "length", key: Sequence[str] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies.

    ``length`` is from 1 to ``capacity``.  ``key`` spreads the pieces over
    tasks; repeated keys are packed as separate pieces.  Sequence numbers are
    unique, with gaps.  Pieces in a sequence follow each other from offset 0.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    spread = F.xxhash64(*(F.col(c) for c in key))
    dealt = (
        pieces.select(*columns, F.spark_partition_id().alias("_task"))
        .repartition(spread)
        .sortWithinPartitions(spread, *key, length)
        .withColumn("_task", F.spark_partition_id())
    )
    schema = T.StructType([*pieces.select(*columns).schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows, number = [], 0, 0

        def placed() -> pd.DataFrame:
            nonlocal number
            group = pd.concat(held, ignore_index=True)
            lengths, task = group[length].to_numpy(), int(group["_task"].iloc[0])
            sequence, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
            for own in pack(lengths, capacity):
                sequence[own] = (task << 33) + number
                offset[own] = np.cumsum([0, *lengths[own][:-1]])
                number += 1
            return group.drop(columns="_task").assign(sequence_id=sequence, offset=offset)

        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= GROUP:
                yield placed()
                held, rows = [], 0
        if rows:
            yield placed()

    return dealt.mapInPandas(packed, schema)

"""Phrase collocations by dynamic itemset counting.

The corpus lies in ``SHARDS`` shards that are scanned in turn, over and over.
Words are counted from the first scan on.  A longer phrase is counted once both
phrases in it that are one word shorter have reached the threshold, from the next
scan on and for exactly one full cycle.  So lengths are counted side by side, and
every phrase that reaches the threshold has its exact count in the end.

When a phrase got there is kept in a table of ``SLOTS`` bytes for each length, at
a hash of the phrase.  A slot keeps its first value, so the scan in which a phrase
starts never changes; one that shares the slot of another is at most counted
without need.  These tables are all that workers are sent, whatever the size of
the corpus: the counts themselves stay in Spark tables.  There, phrases that differ
only in their last word share a row, since most phrases are rare.

Texts are split into pieces at ``.,;:!?`` and line breaks, and pieces into words at
blanks and tabs.  Phrases lie within a piece, and languages are counted apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundledger.session import job_folder
from fundledger.sinks import stored

SHARDS = 2
SLOTS = 1 << 22
NEVER = 255
#: Words that a task reads before it hands on its counts.
HELD = 3_000_000
#: All marks between pieces become commas, which no word can hold then.
MARKS = bytes.maketrans(b".;:!?\n\x0b\x0c\r", b",,,,,,,,,")
BASE = np.uint64(0x9E3779B97F4A7C15)
#: ``tails`` are last words, joined by blanks, of phrases that begin with ``head``; ``ns`` are their counts.
#: ``start`` is the scan after which they are counted.  By a hash of the last word, very common heads have several parts.
COUNTS = "length int, lang string, start int, head string, part int, tails string, ns array<bigint>"
GROUP = ("length", "lang", "start", "head", "part")
WORD_PARTS, PARTS = 1024, 4


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, and a comma between pieces."""
    return (text or "").encode().lower().translate(MARKS).replace(b",", b" , ").split()


class _Numbers(dict):
    """Numbers for words, in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Slots of phrases whose hash is that of all but the last word, times ``BASE``, plus that of the last."""
    return ((hashes ^ (hashes >> np.uint64(31))) * BASE >> np.uint64(40)).astype(np.int64) % slots


ROW = pa.schema(
    [("length", pa.int32()), ("lang", pa.string()), ("start", pa.int32()), ("head", pa.string()), ("part", pa.int32()), ("tails", pa.string()), ("ns", pa.list_(pa.int64()))]
)


class Scan:
    """Counts the phrases that are due in scan ``now``, in texts of one language.

    ``reached[k]`` holds, for phrases of ``k + 1`` words, the scan after which each slot reached the threshold.
    """

    def __init__(self, lang: str, now: int, reached: list[np.ndarray]) -> None:
        self.lang, self.now, self.reached = lang, now, reached
        self.numbers, self.read = _Numbers({b",": 0}), []

    def add(self, text: str | None) -> int:
        words = words_of(text)
        self.read.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.read.append(np.zeros(1, np.int64))
        return len(words)

    def counts(self) -> Iterator[pa.RecordBatch]:
        words, at = list(self.numbers), np.concatenate(self.read)
        if self.now <= SHARDS:
            total = int((at > 0).sum())
            yield pa.RecordBatch.from_pylist([{"length": 0, "lang": self.lang, "start": 0, "head": "", "part": 0, "tails": "", "ns": [total]}], ROW)
        own = _hashes(words, self.lang)
        hashes = own[at]
        # For the phrase at each place: the scan after which it is counted.
        start = np.where(at > 0, 0, NEVER).astype(np.int16)
        for length in range(1, len(self.reached) + 2):
            due = np.flatnonzero((start < self.now) & (self.now <= start + SHARDS))
            if len(due):
                yield from self._rows(length, due, start, words, at, own).to_batches(max_chunksize=20_000)
            if length > len(self.reached):
                return
            # A phrase that is one word longer is two of these, one word apart.
            table = self.reached[length - 1]
            since = np.maximum(start, table[_slots(hashes, len(table))])
            start = np.append(np.maximum(since[:-1], since[1:]), np.int16(NEVER))
            hashes = hashes * BASE + own[np.append(at, np.zeros(length, np.int64))[length:]]

    def _rows(self, length: int, due: np.ndarray, start: np.ndarray, words: list[bytes], at: np.ndarray, own: np.ndarray) -> pa.Table:
        """The phrases at the places ``due``, counted, and joined by all but their last word."""
        head = number = np.zeros(len(due), np.int64)
        for i in range(length):
            head, number = number, pd.factorize(number * len(words) + at[due + i])[0]
        n = np.bincount(number)
        one = np.zeros(len(n), np.int64)  # a place of each phrase
        one[number] = np.arange(len(due))
        head, place = head[one], due[one]
        last = at[place + length - 1]
        part = (own[last] >> np.uint64(50)).astype(np.int64) % (PARTS if length > 1 else WORD_PARTS)
        order = np.lexsort((part, head))
        head, place, last, part, n = (x[order] for x in (head, place, last, part, n))
        first = start[place].astype(np.int32)
        new = (head[1:] != head[:-1]) | (part[1:] != part[:-1]) | (first[1:] != first[:-1])
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(n)]])
        row = edges[:-1]
        tails, cuts = [words[i] for i in last.tolist()], edges.tolist()
        heads = [b" ".join([words[i] for i in p]) for p in at[place[row][:, None] + np.arange(length - 1)].tolist()]
        text = lambda values: pa.array(values, pa.binary()).cast(pa.string())
        same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(row))
        ns = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(n))
        columns = [same(length, pa.int32()), same(self.lang, pa.string()), pa.array(first[row]), text(heads), pa.array(part[row].astype(np.int32))]
        return pa.Table.from_arrays([*columns, text([b" ".join(tails[i:j]) for i, j in zip(cuts, cuts[1:])]), ns], schema=ROW)


def _scanned(texts: DataFrame, now: int, reached: list[np.ndarray]) -> DataFrame:
    """Counts of the phrases due in scan ``now`` over ``texts`` (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scans, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang not in scans:
                    scans[lang] = Scan(lang, now, reached)
                size += scans[lang].add(text.as_py())
                if size > HELD:
                    for scan in scans.values():
                        yield from scan.counts()
                    scans, size = {}, 0
        for scan in scans.values():
            yield from scan.counts()

    return texts.mapInArrow(run, COUNTS)


def _apart(counts: DataFrame) -> DataFrame:
    """One row per phrase: the columns of ``GROUP``, its last word ``tail`` and its count ``n``."""
    return counts.select(*GROUP, F.inline(F.arrays_zip(F.split("tails", " ").alias("tail"), F.col("ns").alias("n"))))


def _phrases(counts: DataFrame, least: int) -> DataFrame:
    """The phrases (length, lang, phrase, n) that occur ``least`` times."""
    phrase = F.when(F.col("length") < 2, F.col("tail")).otherwise(F.concat_ws(" ", "head", "tail"))
    return _apart(counts).filter((F.col("n") >= least) | (F.col("length") == 0)).select("length", "lang", phrase.alias("phrase"), "n")


def _summed(counts: DataFrame, now: int, least: int) -> DataFrame:
    """``counts`` with rows of equal phrases joined, less those that are complete and too rare."""
    summed = _apart(counts.repartition("lang", "head", "part")).groupBy(*GROUP, "tail").agg(F.sum("n").alias("n"))
    kept = summed.filter((F.col("n") >= least) | (F.col("start") + SHARDS > now) | (F.col("length") == 0))
    joined = kept.groupBy(*GROUP).agg(F.collect_list(F.struct("tail", "n")).alias("_all"))
    return joined.select(*GROUP, F.array_join("_all.tail", " ").alias("tails"), F.col("_all.n").alias("ns"))


def _slots_of(phrases: DataFrame, slots: int) -> DataFrame:
    """The distinct (length, slot) of ``phrases`` (length, lang, phrase)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang = defaultdict(list)
            for length, lang, phrase in zip(*(batch[c].to_pylist() for c in ("length", "lang", "phrase")), strict=True):
                by_lang[lang, length].append(phrase.encode().split(b" "))
            for (lang, length), found in by_lang.items():
                columns = [_hashes([p[i] for p in found], lang) for i in range(length)]
                own = np.unique(_slots(reduce(lambda h, last: h * BASE + last, columns), slots))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), length, np.int32)), pa.array(own.astype(np.int32))], ["length", "slot"])

    return phrases.mapInArrow(run, "length int, slot int").distinct()


def phrase_counts(texts: DataFrame, longest: int = 3, least: int = 10, slots: int = SLOTS) -> DataFrame:
    """Exact counts (length, lang, phrase, n) of all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase, of length 0, gives the number of all words.  ``texts`` (lang,
    text) is read in every scan: store it first if it is costly to compute.
    """
    spark, folder = texts.sparkSession, job_folder(texts.sparkSession, "phrases")
    shard = F.pmod(F.xxhash64("text"), F.lit(SHARDS))
    reached = [np.full(slots, NEVER, np.uint8) for _ in range(longest - 1)]
    complete, going, now, last = [], None, 0, 0
    while now < last + SHARDS:  # until the phrases that started last have seen every shard
        now += 1
        new = _scanned(texts.filter(shard == (now - 1) % SHARDS), now, reached)
        counts = stored(_summed(new if going is None else new.unionByName(going), now, least), f"{folder}/{now}")
        complete.append(counts.filter(F.col("start") + SHARDS <= now))
        going = counts.filter(F.col("start") + SHARDS > now)
        frequent = _phrases(counts.filter(F.col("length").between(1, longest - 1)), least)
        found = _slots_of(frequent, slots).toArrow()  # at most ``slots`` of each length
        for k, table in enumerate(reached, 1):
            new = found["slot"].to_numpy()[found["length"].to_numpy() == k]
            new = new[table[new] == NEVER]
            table[new] = now
            last = now if len(new) else last
    return _phrases(reduce(DataFrame.unionByName, complete), least)


def collocations(df: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000, slots: int = SLOTS) -> DataFrame:
    """Each language's ``top`` phrases by how much their words attract each other.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and ``r``
    times; its score is ``1000000 * a * a / (l * r)``, rounded down, at the cut that
    scores lowest.  A phrase is left out if a longer one holds it in ``inside`` % of
    its occurrences or more.  ``n`` is the number of words of the language.  A null
    language is named ``und``; null and empty texts hold no words.
    """
    folder = job_folder(df.sparkSession, "collocations")
    texts = df.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = stored(phrase_counts(texts, longest, least, slots), f"{folder}/counts")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    candidates = counts.filter("length > 1").withColumnRenamed("n", "a")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("length") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r")}  # their products may pass 64 bits
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))

    size, start = F.col("_size"), F.col("_start")
    longer = candidates.filter("length > 2").withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    longer = longer.withColumn("_start", F.explode(F.sequence(F.lit(1), F.col("length") - size + 1)))
    holders = longer.groupBy("lang", part(start, size).alias("phrase")).agg(F.max("a").alias("_longer"))
    apart = lowest.join(holders, ["lang", "phrase"], "left").filter(F.col("_longer").isNull() | (100 * F.col("_longer") < inside * F.col("a")))

    scored = apart.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    # Each share of a language gives its own first ones, and the best of them are ranked.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = scored.withColumn("_share", share).withColumn("_rank", best("lang", "_share")).filter(F.col("_rank") <= top)
    ranked = few.withColumn("rank", best("lang").cast("long")).filter(F.col("rank") <= top)
    sizes = counts.filter("length = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Toxicity of texts from a learned lexicon, misspellings included.

The lexicon holds words and word stems that stand out in toxic training texts.
Its words form a trie.  A Levenshtein automaton, which allows one edit in words
of five letters or more, runs over that trie; the states both can be in
together are joined as they are first met, so a word costs one step per letter
and most words end after two or three.

Each hit is weighed by its window of words: inside quotation marks or after
words that report speech it counts as quotation, otherwise as abuse.  A
logistic model turns the weighed hits into a score.  Labels are read only for
the training rows given; null and empty texts score like texts without a hit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.session import job_folder
from fundledger.sinks import stored

#: Toxic texts that a term stands in at least, whatever the size of the corpus,
#: and how likely chance may at most explain that they are toxic.
LEAST_TEXTS, CHANCE = 4, 0.01
STEM = range(4, 13)
WINDOW = 8
#: Weight of a misspelled hit, and of a quoted one, against a plain exact hit.
MISSPELLED, QUOTED = 0.8, 0.25
REPORTING = frozenset("said says say called calls wrote writes quote quotes quoted word words term insult insults slur slurs used uses".split())
QUOTES = re.compile("[\"“”„«»‘’]|(?<![^\\W_])'|'(?![^\\W_])")
EDGES = " \t\n\r.,;:!?\"'()[]{}<>«»“”„‘’*_~-"
REMEMBERED = 500_000
SLOTS = 1 << 22


@dataclass
class Lexicon:
    """Whole words (found with up to one edit) and stems (words that begin with them)."""

    words: frozenset[str]
    stems: frozenset[str]
    exact: frozenset[str] = frozenset()  # words that have no misspellings
    _steps: dict = field(default_factory=dict, repr=False)
    _known: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        #: Prefixes of the words: the trie's nodes, with the letters that lead on.
        self._next: dict[str, set[str]] = {}
        for w in self.words - self.exact:
            for i, c in enumerate(w):
                self._next.setdefault(w[:i], set()).add(c)
        self._start = self._closed({("", 0)})

    def __getstate__(self) -> dict:
        return {"words": self.words, "stems": self.stems, "exact": self.exact}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _closed(self, states: set[tuple[str, int]]) -> frozenset[tuple[str, int]]:
        """With the states after leaving out the lexicon's next letter."""
        return frozenset(states | {(node + c, 1) for node, edits in states if not edits for c in self._next.get(node, ())})

    def _step(self, states: frozenset, letter: str) -> frozenset:
        """States after one more letter: it fits, replaces another, or is extra."""
        key = (states, letter)
        if key not in self._steps:
            new = set()
            for node, edits in states:
                after = self._next.get(node, ())
                if letter in after:
                    new.add((node + letter, edits))
                if not edits:
                    new.add((node, 1))
                    new.update((node + c, 1) for c in after)
            self._steps[key] = self._closed(new)
        return self._steps[key]

    def misspelled(self, word: str) -> list[str]:
        """Words of five letters or more that ``word`` is one edit away from, or equals."""
        states = self._start if len(word) >= 4 else ()
        for letter in word:
            if not states:
                break
            states = self._step(states, letter)
        return sorted({node for node, _ in states if len(node) >= 5 and node in self.words})

    def weight(self, word: str) -> float:
        """1 for a word of the lexicon or one with its stem, ``MISSPELLED`` for one edit, else 0."""
        if word in self.words or any(word[:n] in self.stems for n in STEM if n <= len(word)):
            return 1.0
        return MISSPELLED if self.misspelled(word) else 0.0

    def severity(self, text: str) -> float:
        """Sum of the hits, each weighed by match and by context."""
        tokens = text.lower().split()
        new = set(tokens).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set(tokens)
        self._known.update((t, self.weight(t.strip(EDGES))) for t in new)
        found = list(map(self._known.__getitem__, tokens))
        if not any(found):
            return 0.0
        return sum(w * self._context(tokens, i) for i, w in enumerate(found) if w)

    def _context(self, tokens: list[str], at: int) -> float:
        """``QUOTED`` if the window around a hit shows quotation, else 1."""
        before, after = " ".join(tokens[max(0, at - WINDOW) : at]), " ".join(tokens[at + 1 : at + 1 + WINDOW])
        own = tokens[at].split(tokens[at].strip(EDGES) or tokens[at], 1)
        opened, closed = QUOTES.search(f"{before} {own[0]}"), QUOTES.search(f"{own[-1]} {after}")
        reported = any(t.strip(EDGES) in REPORTING for t in tokens[max(0, at - WINDOW) : at])
        return QUOTED if opened and closed or reported else 1.0


def _stems(text: str) -> set[str]:
    """Prefixes of the words of ``text``; whole words end with a blank."""
    words = {w for w in (t.strip(EDGES) for t in set(text.lower().split())) if w.isalpha()}
    return {w[:n] for w in words for n in STEM if n <= len(w)} | {f"{w} " for w in words if len(w) >= STEM[0]}


def _slot(term: str) -> int:
    return xxhash.xxh3_64_intdigest(term) % SLOTS


def _slots_of(terms: DataFrame) -> np.ndarray:
    """A table of ``SLOTS`` bits, set at the hashes of ``terms``; its size is the same for any number of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"slot": pa.array(sorted({_slot(t) for t in batch["term"].to_pylist()}), pa.int32())})

    wanted = np.zeros(SLOTS, bool)
    wanted[terms.mapInArrow(run, "slot int").distinct().toArrow()["slot"].to_numpy()] = True
    return np.packbits(wanted)


def _term_counts(texts: DataFrame, name: str, wanted: np.ndarray | None = None) -> DataFrame:
    """In how many ``texts`` each term stands, of terms whose slot is set in ``wanted``."""

    def handed_on(found: Counter) -> pa.RecordBatch:
        if wanted is not None:
            bits = np.unpackbits(wanted)
            found = {t: n for t, n in found.items() if bits[_slot(t)]}
        return pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.string()), name: pa.array(list(found.values()), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update(_stems(text))
            if len(found) > REMEMBERED:
                yield handed_on(found)
                found = Counter()
        yield handed_on(found)

    return texts.mapInArrow(run, f"term string, {name} bigint").groupBy("term").agg(F.sum(name).alias(name))


def learn_lexicon(training: DataFrame) -> Lexicon:
    """Terms over-represented in toxic rows of ``training`` (text, label).

    Counts are of texts, which ``training`` holds once each.  A term stands in
    ``LEAST_TEXTS`` toxic ones or more, nine in ten texts with it are toxic, and
    chance explains that with a probability of ``CHANCE`` at most (Chernoff's
    bound).  None of this rises with the corpus, so words of a language with few
    texts are learned too.  Every such term is kept; of terms that extend each
    other in equally many texts the longest stays.  Toxic texts are counted first, and
    clean ones only for terms that stand in enough of them.  Words whose supposed
    misspellings stand in clean texts are matched exactly.
    """

    def misread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {w for b in batches for t in b.column("text").to_pylist() for x in set(t.lower().split()) for w in lexicon.misspelled(x.strip(EDGES)) if w != x.strip(EDGES)}
        yield pa.RecordBatch.from_pydict({"term": pa.array(sorted(found), pa.string())})

    sizes = {r.label: r.n for r in training.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if not 0 < share < 1:
        return Lexicon(frozenset(), frozenset())
    toxic_terms = _term_counts(training.filter("label = 1"), "toxic").filter(F.col("toxic") >= LEAST_TEXTS)
    toxic_terms = stored(toxic_terms, job_folder(training.sparkSession, "toxic-terms"))
    clean_terms = _term_counts(training.filter("label = 0"), "clean", _slots_of(toxic_terms))
    sums = toxic_terms.join(clean_terms, "term", "left").withColumn("clean", F.coalesce("clean", F.lit(0)))
    n, clean, toxic = F.col("clean") + F.col("toxic"), F.col("clean"), F.col("toxic")
    evidence = toxic * F.log(toxic / (n * share)) + F.when(clean > 0, clean * F.log(clean / (n * (1 - share)))).otherwise(0.0)
    telling = sums.filter((toxic >= 9 * clean) & (toxic > n * share) & (evidence >= -np.log(CHANCE)))
    counts = {r.term: r.toxic for r in telling.collect()}  # terms of the lexicon
    starts = lambda t: [t[:k] for k in range(STEM[0], len(t) + 1)]
    words = {t.strip() for t, n in counts.items() if t.endswith(" ") and all(counts.get(s, 0) <= 1.1 * n for s in starts(t))}
    inside = {s for w in words for s in starts(w)}
    stems = {t for t in counts if not t.endswith(" ") and t not in inside and not words.intersection(starts(t))}
    stems = {t for t in stems if not stems.intersection(starts(t[:-1]))}  # the shortest of each family
    lexicon = Lexicon(frozenset(words), frozenset(stems))
    exact = training.filter("label = 0").select("text").mapInArrow(misread, "term string").distinct().collect()  # terms of the lexicon
    return Lexicon(lexicon.words, lexicon.stems, frozenset(r.term for r in exact))


def _severity(text: Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf(T.DoubleType())
    def severity(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.severity(t.as_py() or "") for t in texts], pa.float64())

    return severity(text)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The texts of ``docs`` with the ``label`` that ``labels`` gives their id: each pair of both once.

    Labels meet checksums of the texts.  The texts themselves are shuffled once,
    to find copies, and stay where they are when their labels arrive.
    """
    texts = docs.filter("text is not null").select(id_col, "text", F.sha2(F.col("text").cast("binary"), 256).alias("_sha"))
    given = texts.select(id_col, "_sha").join(labels.select(id_col, "label"), id_col).select("_sha", "label").distinct()
    return texts.groupBy("_sha").agg(F.first("text").alias("text")).join(given, "_sha").select("text", "label")


def with_toxicity(df: DataFrame, labelled: DataFrame, text_col: str = "text", name: str = "toxicity", once: bool = False) -> DataFrame:
    """``df`` with the column ``name``: how likely the text is toxic, 0 to 1.

    ``labelled`` has columns ``text`` and ``label`` (0 or 1).  All its rows are
    used, copies of a text once; rows with nulls are left out.  ``once`` tells that it
    holds no copies, as :func:`labelled_texts` returns it.  Without toxic examples every score is 0.
    """
    rows = labelled.filter("text is not null and label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    # Four passes follow: stored, the texts meet their labels once.
    training = stored(rows if once else rows.distinct(), job_folder(df.sparkSession, "toxicity"))
    lexicon = learn_lexicon(training)
    seen = training.groupBy(_severity(F.col("text"), lexicon).alias("severity"), "label").agg(F.count(F.lit(1)).alias("n"))
    points = np.array([(r.severity, r.label, r.n) for r in seen.collect()], np.float64).reshape(-1, 3)
    if not points[:, 1].any():
        return df.withColumn(name, F.lit(0.0))
    base, slope = _calibrated(*points.T)
    hits = F.least(_severity(F.col(text_col), lexicon), F.lit(1.0))
    return df.withColumn(name, 1 / (1 + F.exp(-(F.lit(base) + F.lit(slope) * hits))))


def _calibrated(severity: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Logistic intercept and slope over severities cut at 1, by Newton's steps."""
    x = np.stack([np.ones_like(severity), np.minimum(severity, 1)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (n * (label - p)) - 0.05 * w
        bend = (x.T * (n * p * (1 - p))) @ x + 0.05 * np.eye(2)
        w = w + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(w[0]), float(w[1])

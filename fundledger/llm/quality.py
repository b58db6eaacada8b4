"""Text quality learned from overlapping heuristic labellers.

Seven labellers vote good, poor or abstain on every document.  Their accuracies
are unknown; expectation-maximisation estimates them, together with the share
of good texts, from how often each combination of votes occurs in the whole
corpus (at most 3 ** 7 combinations, whatever the number of documents).  The
posterior of its votes labels a document, and a logistic scorer on hashed words
and on trigrams of character classes is trained on at most ``SAMPLE`` such documents.
The scorer judges every document, so it also covers those on which the
labellers abstain.

Scripts without blanks between words, and source code, are first brought into
the shape of other prose (:func:`as_prose`), so that neither labellers nor
scorer take them for junk where the corpus holds few of them.

Null, empty and blank texts score 0.
"""

from __future__ import annotations

import operator
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Documents that the scorer is trained on, about.
SAMPLE = 4_000
#: Labellers look for single faults with wide margins: each calls at most this
#: share of good texts poor.  Else a fault that comes alone would count as good.
FALSE_ALARMS = 0.0002
#: Texts below this score are rejected.
THRESHOLD = 0.3

#: Character classes: space, new line, lower, upper, digit, sentence marks, quotes and brackets, other marks.
CLASSES = 8
_CLASS = np.full(256, 2, np.uint8)  # bytes above ASCII belong to letters, nearly always lower case
_CLASS[:128] = 7
for _k, _chars in enumerate([b" \t", b"\n\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?!", b"'\"()-"]):
    _CLASS[list(_chars)] = _k

#: Very frequent words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is that for it as was with be by on are this at from or"
    " der die das und ist zu den mit von für im nicht ein eine auf des sich"
    " le la les des et est que un une dans pour pas sur au du qui"
    " el los las de en y por con para se del no su al".split()
)

#: Buckets of hashed words.
WORD_BUCKETS = 1024
ENOUGH_WORDS = 50
#: Two letters of Thai, Lao, Burmese, Khmer, Japanese or Chinese count as one word.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]{1,2})")
_WIDE_MARKS = str.maketrans("\u3002\uff0c\u3001\uff1b\uff1a\uff1f\uff01\u300c\u300d\uff08\uff09", ".,,;:?!\"\"()")
#: Lines of source code: they end or begin like statements, or assign or call.
_STATEMENT = re.compile(r"[;{}]\s*$|^\s*(def|class|import|from \S+ import|return|if .*:$|for .*:$|while .*:$|else:|try:|#include|@\w+$)|^\s*[\w.\[\]]+ [-+*/|]?= \S|^\s*[\w.]+\([^()]*\)$")
_CODE_MARKS = re.compile(r"[^\w\s.,;:]+|_|(?<=\n)[ \t]+")

LABELLERS = ("symbols", "capitals", "repetition", "function_words", "punctuation", "word_length", "digits")


def _vote(good: bool, poor: bool) -> int:
    return 1 if good else -1 if poor else 0


def _classes(text: str) -> np.ndarray:
    return _CLASS[np.frombuffer(text.encode(), np.uint8)]


def _repeated(words: list[str]) -> float:
    """Share of words that equal the word before them."""
    return sum(map(operator.eq, words, words[1:])) / max(1, len(words))


def as_prose(text: str) -> tuple[str, bool]:
    """The text in the shape of prose in a script with blanks, and whether it had to change.

    Letters of scripts without blanks become words of two.  Where most lines are
    statements of source code, operators, brackets and indents become blanks.
    """
    lines = [x for x in text.splitlines() if x.strip()]
    if len(lines) > 2 and 2 * sum(map(bool, map(_STATEMENT.search, lines))) > len(lines):
        return re.sub("[ \t]+", " ", _CODE_MARKS.sub(" ", text)), True
    if text.isascii() or not _UNSPACED.search(text):
        return text, False
    spaced = re.sub(" +([.,;:?!\")])", r"\1", _UNSPACED.sub(r"\1 ", text.translate(_WIDE_MARKS)))
    return re.sub("([.,;:?!])(?=\\w)", r"\1 ", spaced), True


def votes(text: str) -> list[int]:
    """One vote per labeller, in the order of ``LABELLERS``: 1 good, -1 poor, 0 abstain."""
    text, other = as_prose(text)
    share = np.bincount(_classes(text), minlength=CLASSES)
    words, size = text.split(), max(1, int(share.sum()))
    n, letters = max(1, len(words)), max(1, share[2] + share[3])
    repeated = _repeated(words)
    common = sum(map(FUNCTION_WORDS.__contains__, words)) / n
    marks, length = share[5] / n, len(text) / n
    return [
        _vote(share[7] < 0.01 * size, share[7] > 0.04 * size),
        _vote(share[3] < 0.15 * letters, share[3] > 0.4 * letters and n > 20),
        _vote(repeated < 0.05 and n > 20, repeated > 0.2 and n > 20),
        _vote(common > 0.1, common < 0.03 and n > 40 and not other),
        _vote(0.03 < marks < 0.5, (marks < 0.01 or marks > 1) and n > 40),
        _vote(3.5 < length < 12, (length < 2.5 or length > 20) and n > 20),
        _vote(share[4] < 0.05 * size, share[4] > 0.4 * size),
    ]


def features(text: str) -> np.ndarray:
    """Frequencies of the class trigrams, each in its own bucket, of hashed words, and of repeated words."""
    text, _ = as_prose(text)
    words = text.lower().split()
    raw = _classes(text).astype(np.int16)
    codes = (raw[:-2] * CLASSES + raw[1:-1]) * CLASSES + raw[2:]
    grams = np.sqrt(np.bincount(codes, minlength=CLASSES**3) / max(1, len(codes)))
    seen = Counter(words)
    buckets = np.fromiter((xxhash.xxh3_64_intdigest(w) % WORD_BUCKETS for w in seen), np.int64, len(seen))
    # A single word says little, so those of short texts count for less.
    hashed = np.sqrt(np.bincount(buckets, list(seen.values()), WORD_BUCKETS)) / max(ENOUGH_WORDS, len(words)) ** 0.5 / 2
    return np.concatenate([grams, hashed, [2 * _repeated(text.split()), 1.0]]).astype(np.float32)


@F.arrow_udf(T.ArrayType(T.ByteType()))
def _votes(texts: pa.Array) -> pa.Array:
    return pa.array([votes(t.as_py()) for t in texts], pa.list_(pa.int8()))


@F.arrow_udf(T.BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()).tobytes() for t in texts], pa.binary())


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of "good" for each row of ``votes``, seen ``counts`` times.

    Each labeller has its own probabilities of the three votes for good and for
    poor texts.  At the start a text is poor when any labeller says so, as each
    looks for one kind of fault; ``rounds`` of expectation-maximisation follow,
    or fewer once nothing moves.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    seen = np.stack([votes == v for v in (-1, 0, 1)], axis=2)
    for _ in range(rounds):
        logs = []
        weights = good * counts, (1 - good) * counts
        for weight in weights:
            chance = (np.einsum("p,plv->lv", weight, seen) + 0.5) / (weight.sum() + 1.5)
            if weight is weights[0]:
                chance[:, 0] = np.minimum(chance[:, 0], FALSE_ALARMS)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", seen, np.log(chance)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights of a logistic model for probabilities ``y``, by accelerated gradient steps."""
    w = ahead = np.zeros(x.shape[1])
    size = 4 / max(1e-9, (x**2).sum(axis=1).mean())
    for i in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(y) + penalty * ahead
        new = ahead - size * slope
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


def quality_weights(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray | None:
    """Weights of the scorer for this corpus; None if it holds no text.

    Votes are counted over all documents.  Documents to train on are drawn by
    a hash of their id and text, about ``SAMPLE`` of them.
    """
    judged = df.filter(F.length(F.trim(F.col(text_col))) > 0)
    patterns = judged.groupBy(_votes(text_col).alias("votes")).agg(F.count(F.lit(1)).alias("n")).collect()  # at most 3 ** 7
    if not patterns:
        return None
    seen, counts = np.array([list(p.votes) for p in patterns]), np.array([p.n for p in patterns])
    good = dict(zip(map(tuple, seen.tolist()), estimate_accuracies(seen, counts), strict=True))
    share = min(1.0, SAMPLE / int(counts.sum()))
    drawn = judged.filter(F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)) < F.lit(round(1_000_000 * share)))
    rows = drawn.select(_votes(text_col).alias("votes"), _features(text_col).alias("x")).collect()
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows], np.float64).reshape(len(rows), -1)
    return fit_logistic(x, np.array([good[tuple(r.votes)] for r in rows]))


def quality_score(text: Column, weights: np.ndarray | None) -> Column:
    """Probability that each text is good."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        found = [t.as_py() or "" for t in texts]
        return pa.array([float(1 / (1 + np.exp(-features(t) @ weights))) if t.strip() else 0.0 for t in found], pa.float64())

    return F.lit(0.0) if weights is None else score(text)


def with_quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "quality_score") -> DataFrame:
    """``df`` with the column ``name``, the probability that the text is good.

    A column of that name is replaced.  Rows with equal texts get equal scores.
    """
    return df.withColumn(name, quality_score(F.col(text_col), quality_weights(df, id_col, text_col)))

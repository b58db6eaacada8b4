"""Byte-level BPE encoding and decoding with forced boundaries.

A byte pair that stands inside no vocabulary token can never be merged, so a
text may be cut there: the fragments are encoded on their own and their ids
concatenated.  Among those pairs the cuts use a visible character followed by
a new line: there the pre-tokenizer, too, always starts a new piece.  The pairs
that do occur are read from the vocabulary.  Fragments without longer runs of
white space, nearly all, are split by a pattern that needs no lookahead, which
takes about half the time.

Null texts count as empty and have no ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Pieces with visible characters that byte-level pre-tokenizers of this family make.
#: White space before such a piece is split only where it is longer than a character.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
SPACES = re.compile(r"\s\s")
NEW_LINE = ord("\n")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow in
    order from code point 256.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one vocabulary in the ``tokenizer.json`` format."""

    def __init__(self, definition: str):
        spec, letters = json.loads(definition), byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {w: i for w, i in spec["model"]["vocab"].items() if w not in self.special}
        ranks = {bytes(letters[c] for c in w): i for w, i in vocab.items()}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self._words, self._runs = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for name, pattern in (("words", PIECES + r"|\s+"), ("runs", PIECES + r"|\s+(?!\S)|\s+"))
        )
        #: Bytes that some token holds before a new line: no boundary is forced after them.
        self._joined = {t[i] for t in ranks for i in range(len(t) - 1) if t[i + 1] == NEW_LINE}
        self._bytes = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _fragments(self, text: str) -> list[str]:
        """``text`` cut before each new line that no token holds with the byte before it."""
        first, *lines = text.split("\n")
        fragments = [first]
        for line in lines:
            last = fragments[-1]
            if not last or last[-1].isspace() or last[-1].encode()[-1] in self._joined:
                fragments[-1] += "\n" + line
            else:
                fragments.append("\n" + line)
        return fragments

    def _plain(self, text: str) -> list[int]:
        """Ids of a text without special tokens."""
        ids = []
        for x in self._fragments(text):
            ids += (self._runs if SPACES.search(x) else self._words).encode_ordinary(x)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not any(t in text for t in self.special):
            return array("I", self._plain(text)).tobytes()
        ids = []
        for x in self._special.split(text):
            ids += [self.special[x]] if x in self.special else self._plain(x)
        return array("I", ids).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> ByteBpe:
    """One codec for each vocabulary and worker process."""
    return ByteBpe(definition)


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoded(spark: SparkSession, text: Column, definition: str) -> Column:
    """Column of token ids (array of int) of each whole text.

    The vocabulary, a file of fixed size, is broadcast once.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode = codec(shared.value).encode
        found = [encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids(text)


def decoded(spark: SparkSession, ids: Column, definition: str) -> Column:
    """Column of the text that each array of token ids stands for."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        decode = codec(shared.value).decode
        return pa.array([decode(x.values.to_numpy().tolist() if x.is_valid else ()) for x in column], pa.string())

    return texts(ids)

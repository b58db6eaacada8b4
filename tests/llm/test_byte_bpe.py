"""Encoding and decoding against the tokenizers library, on made-up texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundledger.llm import byte_bpe

ODD = [
    None,
    "",
    " ",
    "\n",
    "a",
    " a  b   c ",
    "a\n\n\nb\n c\t\td \n",
    "it's 'tis don't I'll'll we'd've",
    "x<|endoftext|>y  <|endoftext|>\n<|endoftext|>",
    "\x1c\x1c a\x1c\n\x85\xa0　 b c",
    "naïve café — «ça» 漢字かな 😀😀‍😀 é",
    "abc123 4,567.89!!! ***$$$ &&&",
    "z" * 3000 + "\n" + "ab " * 2000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_columns_equal_the_library(spark, library):
    definition = byte_bpe.read_definition()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id int, text string")
    df = df.withColumn("ids", byte_bpe.encoded(spark, F.col("text"), definition))
    for r in df.withColumn("back", byte_bpe.decoded(spark, F.col("ids"), definition)).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want, r.text
        assert r.back == library.decode(want, skip_special_tokens=False) == (r.text or "")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab' s\n\t.1é\xa0\x1c漢<|>") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_any_text_equals_the_library(text):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) if "own" not in LIBRARY else LIBRARY["own"]
    LIBRARY["own"] = library
    codec = byte_bpe.codec(DEFINITION)
    ids = memoryview(codec.encode(text)).cast("I").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


LIBRARY: dict = {}
DEFINITION = byte_bpe.read_definition()

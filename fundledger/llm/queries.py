"""Ready-made jobs over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Each function takes a session and the folder that holds the tables, applies
one operator with production settings to the whole table, and returns a row
per document, piece or page.  Large results (ids, texts) are given as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm import (
    byte_bpe,
    embedding_copies,
    exact_copies,
    fill_in_middle,
    near_copies,
    packing,
    page_text,
    personal_data,
    phrases,
    quality,
    toxicity,
    url_filter,
)

SEQUENCE_LENGTH = 2048
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
TOXIC = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both."""
    definition = byte_bpe.read_definition()
    docs = table(spark, folder, "documents").select("doc_id", byte_bpe.encoded(spark, F.col("text"), definition).alias("ids"))
    docs = docs.withColumn("decoded", byte_bpe.decoded(spark, F.col("ids"), definition))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048 tokens."""
    return packed_documents(table(spark, folder, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """The place of every piece of ``docs``, with a checksum of its ids."""
    docs = docs.select("doc_id", "text")
    pieces = packing.cut_pieces(docs, F.col("text"), byte_bpe.read_definition(), SEQUENCE_LENGTH, end_id=0)
    return packing.pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_LENGTH)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts; the row with the largest id stays."""
    return exact_copies.exact_copies(table(spark, folder, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that share at least 85 % of their five-word shingles."""
    return near_copies.near_copies(table(spark, folder, "documents"), percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every text, and whether it is good enough to keep."""
    scored = quality.with_quality(table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= quality.THRESHOLD).alias("kept"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts of the exact kinds, a digest of them, and all spans."""
    found = personal_data.personal_spans(table(spark, folder, "documents").select("doc_id", "text"))
    exact = F.filter("personal", lambda s: s["exact"])
    number = lambda kind: F.size(F.filter("personal", lambda s: s["exact"] & (s["kind"] == kind))).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [number(k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, learned from two thirds of the labels.

    The others, chosen by a checksum of the id, are held out to measure it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    training = labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.with_toxicity(docs, toxicity.labelled_texts(docs.filter(~held_out), training), once=True)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.main_text(table(spark, folder, "pages").select("page_id", "url", "html"), name="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = url_filter.judged(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, and each one's number of links."""
    return embedding_copies.embedding_copies(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text rearranged for fill-in-the-middle training, as digests of the output and of the text rebuilt from it."""
    docs = fill_in_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    fim = F.col("fim")
    return docs.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", digest(fim["output"]).alias("output_sha256"), digest(fill_in_middle.restored(fim)).alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words attract each other most."""
    return phrases.collocations(table(spark, folder, "documents"))

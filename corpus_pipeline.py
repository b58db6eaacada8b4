"""From raw documents to packed training sequences, stage by stage.

Each stage takes (session, documents, folder of the tables) and works on all
that the stage before it kept.  Every stage but the last returns the columns
of ``documents``.  ``run`` writes each result as Parquet to the shared folder
that ``spark.checkpoint.dir`` names, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm import exact_copies, near_copies, personal_data, quality
from fundledger.llm.queries import packed_documents, table
from fundledger.operators.joins import merge_join
from fundledger.session import job_folder
from fundledger.sinks import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    scored = quality.with_quality(docs, name="_quality")
    return scored.filter(F.col("_quality") >= quality.THRESHOLD).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id."""
    return exact_copies.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    kept = near_copies.near_copies(docs, percent=80).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return merge_join(docs, kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    return personal_data.masked(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 2048."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs, root = table(spark, sf_dir, "documents"), job_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{root}/{i}")
    return docs

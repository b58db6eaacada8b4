"""Exact duplicates by merging runs of text digests in a tree.

Every document starts in one of ``fan_in ** levels`` runs, chosen by its id.
A run holds one entry for each digest: the id that stays, and the group's
size.  In each round ``fan_in`` neighbouring runs are merged, keeping the best
id of equal digests, until one run is left.  Rows are dealt out by run and
digest together, so a run is never held by one task, and a text with very many
copies has shrunk to a few entries before its last merge.

Texts are equal when identical: entries are matched by SHA-256 and by length
in bytes.  A null text counts as empty.  A null id loses against any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST = ("text_sha256", "_bytes")


def _digests(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.col(id_col).alias("_id"), F.sha2(text.cast("binary"), 256).alias("text_sha256"), F.octet_length(text).alias("_bytes"))


def _best(entry: Column, keep: str) -> Column:
    return {"largest": F.max, "smallest": F.min}[keep](entry)


def merged_digests(digests: DataFrame, keep: str = "smallest", fan_in: int = 8, levels: int = 2) -> DataFrame:
    """One row per digest: ``keep_id``, ``group_size``, and ``same_id``, the
    rows that have both the digest and ``keep_id``."""
    run = F.pmod(F.xxhash64("_id"), F.lit(fan_in**levels))
    # Rows that repeat an id and its text are counted first; ids differ from here on.
    entries = digests.groupBy(run.alias("_run"), *DIGEST, "_id").agg(F.count(F.lit(1)).alias("_rows"))
    entry = F.struct(F.col("_id").isNull() if keep == "smallest" else F.col("_id").isNotNull(), F.col("_id").alias("id"), F.col("_rows").alias("rows"))
    runs = entries.select("_run", *DIGEST, entry.alias("_entry"), F.col("_rows").alias("_size"))
    for _ in range(levels + 1):
        runs = runs.groupBy("_run", *DIGEST).agg(_best(F.col("_entry"), keep).alias("_entry"), F.sum("_size").alias("_size"))
        runs = runs.withColumn("_run", F.floor(F.col("_run") / fan_in))
    return runs.select(*DIGEST, F.col("_entry.id").alias("keep_id"), F.col("_entry.rows").alias("same_id"), F.col("_size").alias("group_size"))


def exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the ``keep`` ("smallest" or "largest") id
    stays.  Rows that repeat both id and text can't be told apart: all of them
    carry the same answer.
    """
    digests = _digests(df, id_col, text_col)
    groups = merged_digests(digests, keep)
    return digests.join(groups, list(DIGEST)).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``df`` that stay, with its columns; one row for each text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    groups = merged_digests(_digests(df, id_col, text_col), keep).withColumnsRenamed({c: f"_{c}" for c in ("keep_id", "text_sha256", "group_size")})
    rows = df.withColumns({"_sha": F.sha2(text.cast("binary"), 256), "_length": F.octet_length(text)})
    found = rows.join(
        groups, (F.col("_sha") == F.col("_text_sha256")) & (F.col("_length") == F.col("_bytes")) & F.col(id_col).eqNullSafe(F.col("_keep_id"))
    )
    once, repeated = found.filter("same_id = 1"), found.filter("same_id > 1").dropDuplicates(["_sha", "_length"])
    return once.unionByName(repeated).select(*df.columns)

"""Every version of every posting, with the time it was in force.

The history is a stored table in parts of neighbouring journal entries.  A batch
of postings is merged into the parts that hold its entries and closes the
versions that it replaces; all other parts stay unread.  The merged parts become
current together, so a batch that stops half-way changes nothing, and one that
comes twice, late or out of order gives the same history.

Any ledger report runs on the books of an earlier day through :func:`ledger_as_known`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger import sinks
from fundledger.functions import measures as M
from fundledger.schemas import GL_DETAIL
from fundledger.sources.ledger import Ledger, lit_timestamp, trimmed

LINE = ("j_jnl_number", "j_jnl_line")
#: Journal entries in one part of the stored history.
ENTRIES = 1_000_000

_VERSION = (
    T.StructType()
    .add("version", T.IntegerType())
    .add("valid_to", T.TimestampNTZType())
    .add("net", T.DecimalType(19, 2))
    .add("change", T.DecimalType(20, 2))
)
#: A posting as loaded, and its place among the versions of its line.
HISTORY = T.StructType([*GL_DETAIL.fields, *_VERSION.fields])


def versions(postings: DataFrame) -> DataFrame:
    """Number the versions of each line by posting time; copies of a version count once."""
    spread = postings.repartitionByRange(*LINE)
    once = spread.dropDuplicates([*LINE, "j_post_dt"]).withColumn("net", M.net_amount().cast("decimal(19,2)"))
    line = Window.partitionBy(*LINE).orderBy("j_post_dt")
    return once.withColumns(
        {
            "version": F.row_number().over(line),
            "valid_to": F.lead("j_post_dt").over(line),
            "change": (F.col("net") - F.lag("net").over(line)).cast("decimal(20,2)"),
        }
    ).select(*HISTORY.names)


def _part(entries: int) -> Column:
    """The first entry number of a posting's part."""
    number = F.col("j_jnl_number")
    return (number - F.pmod(number, F.lit(entries))).cast("string")


def add_to_history(postings: DataFrame, root: str, entries: int = ENTRIES) -> None:
    """Merge a batch of ``postings`` into the history below ``root``.

    ``entries`` must stay the same for one history.
    """
    spark, batch = postings.sparkSession, trimmed(postings, "gl_detail").select(*GL_DETAIL.names)
    touched = [r.part for r in batch.select(_part(entries).alias("part")).distinct().collect()]
    if touched:
        known = sinks.published_parts(spark, root, HISTORY, "part", touched).select(*GL_DETAIL.names)
        sinks.publish_parts(versions(known.unionByName(batch)).withColumn("part", _part(entries)), root, "part")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history: the columns of a posting, and those of its version."""
    return sinks.published_parts(spark, root, HISTORY, "part")


def posting_history(ledger: Ledger, root: str) -> DataFrame:
    """Add the ledger's postings to the history below ``root`` and return it for auditors."""
    add_to_history(ledger.gl_detail, root)
    codes = ("a_org", "a_object", "j_transact_year", "j_transact_period", "j_jnl_source")
    history = read_history(ledger.gl_detail.sparkSession, root)
    return history.select(*LINE, "version", F.col("j_post_dt").alias("valid_from"), "valid_to", *codes, "net", "change")


def ledger_as_known(ledger: Ledger, root: str, at) -> Ledger:
    """``ledger`` with the postings that were in force at the time ``at``."""
    time, history = lit_timestamp(at), read_history(ledger.gl_detail.sparkSession, root)
    in_force = history.filter((F.col("j_post_dt") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
    return ledger.with_table("gl_detail", in_force.select(*GL_DETAIL.names))


# A plain-SQL statement of the history (DuckDB, over the raw tables), used to test it.
POSTING_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT ON (j_jnl_number, j_jnl_line, j_post_dt) *, j_debit_amount - j_credit_amount AS net FROM gl_detail)
SELECT j_jnl_number, j_jnl_line, CAST(row_number() OVER line AS INTEGER), j_post_dt, lead(j_post_dt) OVER line,
  rtrim(a_org), rtrim(a_object), j_transact_year, j_transact_period, rtrim(j_jnl_source),
  CAST(net AS DECIMAL(19,2)), CAST(net - lag(net) OVER line AS DECIMAL(20,2))
FROM v WINDOW line AS (PARTITION BY j_jnl_number, j_jnl_line ORDER BY j_post_dt)"""

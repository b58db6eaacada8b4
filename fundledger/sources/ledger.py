"""Loading the general ledger and the project ledger.

A ledger lives in one folder holding ``<table>.parquet`` for each of the six
tables (a single file or a folder of part files).  Reads use the declared
schemas of :mod:`fundledger.schemas`; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.schemas import CODE_COLUMNS, TABLES


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema.

    A column whose stored type differs from the declared one fails the scan
    rather than being silently converted.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(source, name))


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None, bytes_per_batch: int = 1 << 30
) -> DataFrame:
    """Read one ledger table as a stream of files, with its declared schema.

    Every Parquet file that appears under the table's path becomes input of a
    later micro-batch, so the same call serves a landing folder that keeps
    receiving extracts.  A micro-batch takes files up to ``bytes_per_batch``, so
    a feed in many small files needs no more of them than one in a few large
    ones; ``files_per_batch`` limits their number instead.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    base = table_path(source, name)
    return reader.parquet(base + "*")


def rtrim_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove trailing spaces from code columns; case and inner spaces stay."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.rtrim(F.col(c)) for c in present})


def trimmed(df: DataFrame, table: str) -> DataFrame:
    """The table with its code columns trimmed of trailing spaces."""
    return rtrim_codes(df, CODE_COLUMNS[table])


@dataclass(frozen=True)
class Ledger:
    """The six raw tables of one ledger, as lazy DataFrames."""

    gl_master: DataFrame
    gl_detail: DataFrame
    pa_transact_detail: DataFrame
    gl_object: DataFrame
    ap_vendor: DataFrame
    pa_project_master: DataFrame

    def raw(self, name: str) -> DataFrame:
        return getattr(self, name)

    def clean(self, name: str) -> DataFrame:
        """The table with code columns trimmed, as the reports compare them."""
        return trimmed(self.raw(name), name)

    def with_table(self, name: str, df: DataFrame) -> "Ledger":
        values = {n: getattr(self, n) for n in TABLES}
        values[name] = df
        return Ledger(**values)

    @property
    def accounts(self) -> DataFrame:
        return self.clean("gl_master")

    @property
    def postings(self) -> DataFrame:
        return self.clean("gl_detail")

    @property
    def transactions(self) -> DataFrame:
        return self.clean("pa_transact_detail")


def read_ledger(spark: SparkSession, source: str) -> Ledger:
    """Open the six tables under the folder ``source``."""
    return Ledger(**{name: read_table(spark, source, name) for name in TABLES})


def ledger_from_frames(**frames: DataFrame) -> Ledger:
    """A ledger built from DataFrames, e.g. small frames in a test."""
    return Ledger(**frames)


def lit_timestamp(value) -> Column:
    """A zone-less timestamp literal from a date, datetime or ISO string."""
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")

"""Writing result tables: published sets, partition replacement and upserts.

Tables that replace earlier ones are written to a new folder first.  One small
file that names this folder, added last, makes them current.  A run that stops
half-way therefore changes nothing for readers, and a rerun replaces the rows
instead of adding to them.  Folders of replaced tables stay, for readers that
still use them; clear them when none does.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_BUCKET = "key_bucket"


PUBLISHED = T.StructType().add("edition", T.StringType()).add("number", T.LongType()).add("version", T.StringType())


def publish(tables: Mapping[str, DataFrame], root: str, edition: str = "", partition_by: Sequence[str] = ()) -> None:
    """Make ``tables`` the current ones of ``edition`` below ``root``: all of them or, after a failure, none.

    Other editions stay as they were.
    """
    version = uuid.uuid4().hex
    for name, df in tables.items():
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{root}/{version}/{name}")
    spark = df.sparkSession
    last = _log(spark, root).filter(F.col("edition") == edition).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(edition, last + 1, version)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/published", PUBLISHED)


def published(spark: SparkSession, root: str, name: str, schema: T.StructType, edition: str = "") -> DataFrame:
    """The current table ``name`` of ``edition`` below ``root``."""
    found = _log(spark, root).filter(F.col("edition") == edition).orderBy(F.desc("number"), "version").first()
    if found is None:
        raise FileNotFoundError(f"nothing is published as {edition!r} below {root}")
    return spark.read.schema(schema).parquet(f"{root}/{found.version}/{name}").select(*schema.names)


def publish_parts(df: DataFrame, root: str, part: str) -> None:
    """Replace those parts of the table at ``root`` that ``df`` has rows for: all of them or, after a failure, none.

    A row's part is its text in the column ``part``: digits, letters or dashes.
    Other parts stay as they were, so a small update of a large table writes little.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.partitionBy(part).parquet(f"{root}/{version}")
    parts = spark.read.schema(T.StructType().add(part, T.StringType())).parquet(f"{root}/{version}").distinct()
    last = _log(spark, root).agg(F.max("number")).first()[0] or 0
    log = parts.select(F.col(part).alias("edition"), F.lit(last + 1).cast("long").alias("number"), F.lit(version).alias("version"))
    log.coalesce(1).write.mode("append").parquet(f"{root}/published")


def published_parts(spark: SparkSession, root: str, schema: T.StructType, part: str, only: Sequence[str] | None = None) -> DataFrame:
    """The current parts of the table at ``root``, all or those in ``only``, without the column ``part``.

    Names and folders of the parts, not their rows, pass through the driver.
    """
    log = _log(spark, root) if only is None else _log(spark, root).filter(F.col("edition").isin(list(only)))
    current = log.groupBy("edition").agg(F.max_by("version", "number").alias("version")).collect()
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root}/{r.version}/{part}={r.edition}" for r in current))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole table at ``path``; :func:`read_table` reads it."""
    publish({"table": df}, path, partition_by=partition_by)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table last written to ``path`` by :func:`replace_table`."""
    return published(spark, path, "table", schema)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it as read from there.

    Cuts lineage: what follows reads the files instead of computing again.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a table not written yet has no path
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Bucket of a key: a key never changes bucket, so an upsert of a key
    rewrites one bucket."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[Column] = (),
    buckets: int = 16,
) -> None:
    """Merge ``updates`` into the table at ``path``: one row per key survives.

    The table is partitioned by a hash bucket of the key.  Only buckets that
    ``updates`` touch are read, merged and rewritten.  Among a key's stored and
    new rows the greatest by ``order`` wins, ties going to the new row, so
    applying the same updates twice leaves the table unchanged.  The touched
    buckets are read and replaced by one job: dynamic partition overwrite
    swaps the buckets in only when the job commits, after every read of them
    (retries included) has finished.
    """
    keys = list(keys)
    schema = updates.schema
    new = updates.withColumn(KEY_BUCKET, key_bucket(keys, buckets)).withColumn("__new", F.lit(1))
    touched = [r[0] for r in new.select(KEY_BUCKET).distinct().collect()]
    stored = read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField(KEY_BUCKET, T.IntegerType())]))
    stored = stored.filter(F.col(KEY_BUCKET).isin(touched)).withColumn("__new", F.lit(0))
    # One task per bucket: the window needs no second shuffle and each bucket
    # is written as one file.
    both = stored.unionByName(new).repartition(KEY_BUCKET)
    w = Window.partitionBy(KEY_BUCKET, *keys).orderBy(*order, F.col("__new").desc())
    merged = both.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank", "__new")
    replace_partitions(merged, path, [KEY_BUCKET])


def upsert_batch(
    updates: DataFrame, path: str, batch: str, keys: Sequence[str], order: Sequence[Column] = (), buckets: int | None = None
) -> None:
    """Add ``updates`` to the table at ``path``, which :func:`latest_rows` reads: one row per key.

    Each batch is kept beside earlier ones, so it costs what it holds, however
    large the table has grown.  A batch applied again replaces its own rows.
    ``buckets`` sets into how many parts by key a batch is written; Spark sizes them by default.
    """
    if buckets:
        updates = updates.repartition(buckets, *keys)
    latest = _latest(updates, keys, order).withColumn("batch", F.lit(batch))
    replace_partitions(latest, path, ["batch"])


def latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """The table that :func:`upsert_batch` keeps at ``path``: each key's greatest row by ``order``."""
    return _latest(read_or_empty(spark, path, schema).select(*schema.names), keys, order)


def _latest(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("__rank", first).filter("__rank = 1").drop("__rank")

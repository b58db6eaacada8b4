"""Pairing postings with accounts, and numbering each account's rows.

The ledger reports attach every posting to every account with the same cost
center and object, then number each account's rows.  One account may hold a
large share of all postings, so neither step may send a whole account to one
task:

* :func:`key_sizes` counts postings per (key, fiscal year) in one narrow,
  partially aggregated pass, with the year's lowest and highest entry number;
* a key with more than ``rows_per_task`` postings is *hot*.  Its rows are
  split by year, and a year with more than ``rows_per_task`` rows further
  into ranges of entry numbers holding about equal row counts (found from
  counts of fine cells).  The hot tables have at most
  (years + total rows / ``rows_per_task``) rows per hot key and at most
  ``total rows / rows_per_task`` hot keys, so they are safe to broadcast;
* accounts of hot keys are replicated once per bucket, so the join splits the
  hot key and the numbering window, keyed by the join key plus the account's
  project, reuses the join's shuffle;
* each bucket's offset (the account's rows in earlier buckets) comes from a
  small table of bucket counts.

Rows are numbered in one order of posting values, the same for every account:
fiscal year (NULL first), entry number, line, posting time.  Rows equal in all
of these are copies of one posting, so any tie order gives the same report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_KEYS = ("a_org", "a_object")
YEAR = "j_transact_year"
# Rows equal in these columns are copies of one posting; they order an account's rows.
POSTING_ORDER = ("j_jnl_number", "j_jnl_line", "j_post_dt")
# Default upper bound on the postings of one key that a single task handles.
ROWS_PER_TASK = 2_000_000
# Bucket ids of a hot key are year * 2**20 + range number.
_YEAR_SHIFT = 1 << 20
# Fine cells counted per bucket when a hot year is split by entry numbers.
CELLS_PER_RANGE = 64

_BUCKET = "__bucket"


def key_sizes(postings: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Postings per (key, year) with the year's entry-number range.

    Partially aggregated before the shuffle, so a hot key costs one row per
    task, not one per posting.
    """
    return postings.groupBy(*keys, YEAR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("j_jnl_number").alias("__lo"),
        F.max("j_jnl_number").alias("__hi"),
    )


def hot_years(sizes: DataFrame, rows_per_task: int = ROWS_PER_TASK, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """The (key, year) rows of hot keys, with their number of entry ranges.

    A key is hot when it has more than ``rows_per_task`` postings in all.
    """
    keys = list(keys)
    total = Window.partitionBy(*keys)
    ranges = F.least(F.ceil(F.col("rows") / F.lit(float(rows_per_task))), F.lit(_YEAR_SHIFT - 1)).cast("long")
    return (
        sizes.withColumn("__key_rows", F.sum("rows").over(total))
        .filter(F.col("__key_rows") > F.lit(rows_per_task))
        .withColumn("__ranges", F.when(F.col(YEAR).isNull(), F.lit(1).cast("long")).otherwise(ranges))
        .drop("__key_rows")
    )


def _fine_cell() -> F.Column:
    """Fine cell of a posting in its hot year: equal-width entry-number ranges,
    ``CELLS_PER_RANGE`` of them per bucket the year needs."""
    cells = F.col("__ranges") * F.lit(CELLS_PER_RANGE)
    span = (F.col("__hi") - F.col("__lo") + F.lit(1)).cast("double")
    cell = F.floor((F.col("j_jnl_number") - F.col("__lo")).cast("double") * cells / span)
    return F.least(F.greatest(cell, F.lit(0)), cells - 1).cast("long")


def range_cells(postings: DataFrame, hot: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Bucket of every fine cell of the hot years that need several buckets.

    Cells are counted (one pass over those years' postings, partially
    aggregated) and, in entry-number order, given to buckets of about equal
    row counts, so a burst of entries does not overfill one bucket.  The
    table has at most ``CELLS_PER_RANGE`` rows per bucket.
    """
    keys = list(keys)
    multi = hot.filter(F.col("__ranges") > 1).select(*keys, YEAR, "rows", "__lo", "__hi", "__ranges")
    counted = (
        postings.select(*keys, YEAR, "j_jnl_number")
        .join(F.broadcast(multi), keys + [YEAR], "inner")
        .withColumn("__cell", _fine_cell())
        .groupBy(*keys, YEAR, "rows", "__ranges", "__cell")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    before = F.coalesce(
        F.sum("__n").over(Window.partitionBy(*keys, YEAR).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    target = F.ceil(F.col("rows") / F.col("__ranges"))
    coarse = F.least(F.floor(F.col("__before") / target), F.col("__ranges") - 1)
    return (
        counted.withColumn("__before", before)
        .withColumn("__cell_bucket", F.col(YEAR).cast("long") * F.lit(_YEAR_SHIFT) + coarse.cast("long"))
        .select(*keys, YEAR, "__cell", "__cell_bucket", "__n")
    )


def with_buckets(
    postings: DataFrame, hot: DataFrame, cells: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Tag each posting with its bucket id (0 for postings of cold keys)."""
    keys = list(keys)
    tagged = postings.join(F.broadcast(hot.select(*keys, YEAR, "__lo", "__hi", "__ranges")), keys + [YEAR], "left")
    tagged = tagged.withColumn("__cell", F.when(F.col("__ranges") > 1, _fine_cell()))
    tagged = tagged.join(
        F.broadcast(cells.select(*keys, YEAR, "__cell", "__cell_bucket")), keys + [YEAR, "__cell"], "left"
    )
    bucket = (
        F.when(F.col("__ranges").isNull() | F.col(YEAR).isNull(), F.lit(0).cast("long"))
        .when(F.col("__ranges") == 1, F.col(YEAR).cast("long") * F.lit(_YEAR_SHIFT))
        .otherwise(F.col("__cell_bucket"))
    )
    return tagged.withColumn(_BUCKET, bucket).drop("__lo", "__hi", "__ranges", "__cell", "__cell_bucket")


def hot_buckets(hot: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Every bucket id of every hot key."""
    keys = list(keys)
    ids = F.when(F.col(YEAR).isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("__ranges") - 1),
            lambda i: F.col(YEAR).cast("long") * F.lit(_YEAR_SHIFT) + i,
        )
    )
    return hot.select(*keys, F.explode(ids).alias(_BUCKET))


def replicate_hot_accounts(accounts: DataFrame, hot: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Accounts with a bucket column; accounts of hot keys appear once per bucket."""
    keys = list(keys)
    tagged = accounts.join(F.broadcast(hot_buckets(hot, keys)), keys, "left")
    return tagged.withColumn(_BUCKET, F.coalesce(F.col(_BUCKET), F.lit(0).cast("long")))


def collect_hot_years(
    sizes: DataFrame, rows_per_task: int = ROWS_PER_TASK, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame | None:
    """The hot (key, year) table as a small driver-built frame, or None if no key is hot.

    Its size is bounded by the years times total rows / ``rows_per_task``, so
    taking it to the driver is safe; planning with it lets a ledger without
    hot keys skip the bucket machinery altogether.
    """
    hot = hot_years(sizes, rows_per_task, keys)
    rows = hot.collect()
    if not rows:
        return None
    return sizes.sparkSession.createDataFrame(rows, hot.schema)


def pair_postings(
    accounts: DataFrame,
    postings: DataFrame,
    hot: DataFrame,
    cells: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Every posting with every account of equal key (an inner join), split for hot keys.

    The result carries the bucket column used by :func:`number_account_rows`
    and stays hash-partitioned by key and bucket, so a window over accounts
    needs no second shuffle.
    """
    keys = list(keys)
    return with_buckets(postings, hot, cells, keys).join(replicate_hot_accounts(accounts, hot, keys), keys + [_BUCKET], "inner")


def unposted_accounts(accounts: DataFrame, sizes: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Accounts whose key received no posting (they keep one row in a report)."""
    keys = list(keys)
    return accounts.join(sizes.select(*keys), keys, "left_anti")


def bucket_offsets(hot: DataFrame, cells: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """For each bucket of a hot key, the key's postings that come before it.

    ``__off_all`` counts postings of earlier years and earlier buckets of the
    same year, ``__off_year`` only those of the same year.  Years with one
    bucket take their count from the key sizes, the others from the cell
    counts; no further pass over the postings is needed.
    """
    keys = list(keys)
    single = hot.filter(F.col("__ranges") == 1).select(
        *keys,
        YEAR,
        F.when(F.col(YEAR).isNull(), F.lit(0).cast("long"))
        .otherwise(F.col(YEAR).cast("long") * F.lit(_YEAR_SHIFT))
        .alias(_BUCKET),
        F.col("rows").alias("__n"),
    )
    multi = cells.groupBy(*keys, YEAR, F.col("__cell_bucket").alias(_BUCKET)).agg(F.sum("__n").alias("__n"))
    counts = single.unionByName(multi)
    before = (Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys).orderBy(F.col(YEAR).asc_nulls_first(), _BUCKET).rowsBetween(*before)
    w_year = Window.partitionBy(*keys, YEAR).orderBy(_BUCKET).rowsBetween(*before)
    return counts.select(
        *keys,
        _BUCKET,
        F.coalesce(F.sum("__n").over(w_all), F.lit(0)).alias("__off_all"),
        F.coalesce(F.sum("__n").over(w_year), F.lit(0)).alias("__off_year"),
    )


def number_account_rows(
    paired: DataFrame,
    offsets: DataFrame | None,
    account_keys: Sequence[str],
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Add ``row2`` (1..n over an account's rows) and ``row1`` (1..n within a year).

    A cold account is numbered by one window over the account.  A hot account
    is numbered per bucket and shifted by the bucket's offset, which gives the
    numbers one window over the whole account would give.
    """
    keys, account_keys = list(keys), list(account_keys)
    order = [F.col(c).asc_nulls_first() for c in POSTING_ORDER]
    part = account_keys + [_BUCKET]
    w_account = Window.partitionBy(*part).orderBy(F.col(YEAR).asc_nulls_first(), *order)
    # An account's rows of one year are consecutive in the account order, so
    # the number within the year follows from the year's first row; copies of
    # a posting then get matching numbers in both sequences.
    w_year = Window.partitionBy(*part, YEAR)
    df = paired.withColumn("__r2", F.row_number().over(w_account))
    df = df.withColumn("__r1", F.col("__r2") - F.min("__r2").over(w_year) + 1)
    if offsets is None:
        return df.withColumn("row2", F.col("__r2").cast("long")).withColumn("row1", F.col("__r1").cast("long"))
    df = df.join(F.broadcast(offsets), keys + [_BUCKET], "left")
    return df.withColumn("row2", (F.col("__r2") + F.coalesce(F.col("__off_all"), F.lit(0))).cast("long")).withColumn(
        "row1", (F.col("__r1") + F.coalesce(F.col("__off_year"), F.lit(0))).cast("long")
    )


def shared_keys(accounts: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Keys held by more than one account (their report rows may coincide)."""
    return accounts.groupBy(*keys).agg(F.count(F.lit(1)).alias("accounts")).filter(F.col("accounts") > 1)


def repeated_keys(accounts: DataFrame, account_keys: Sequence[str], keys: Sequence[str] = PAIR_KEYS) -> DataFrame | None:
    """Keys with an account that is stored more than once, or None if every account is stored once."""
    times = accounts.dropna(subset=list(keys)).groupBy(*account_keys).agg(F.count(F.lit(1)).alias("__times"))
    repeated = times.filter("__times > 1").select(*keys).distinct()
    return None if repeated.isEmpty() else repeated


def merge_equal_accounts(accounts: DataFrame, shown: Sequence[str], budgets: Sequence[str], flag: str) -> DataFrame:
    """What the distinct step leaves of accounts that share a key, one row per account or group.

    Accounts of one key have the same postings, numbered alike.  Where they also
    look alike in the columns ``shown``, their report rows coincide, except
    first rows with different budgets.  One account of such a group, marked
    ``__carries``, stands for all its rows; each other budget adds one first row.
    Accounts without ``flag`` share no key and stay as they are.
    """
    columns = [*shown, *budgets]
    alone = accounts.filter(~F.col(flag)).select(*columns).withColumn("__carries", F.lit(True))
    place = F.row_number().over(Window.partitionBy(*shown).orderBy(*budgets))
    merged = accounts.filter(flag).select(*columns).distinct().withColumn("__carries", place == 1)
    return alone.unionByName(merged)


def distinct_where_shared(rows: DataFrame, flag: str) -> DataFrame:
    """Distinct report rows, shuffling only the rows that can have a twin.

    Rows of an account whose key no other account shares are unique already
    (their ``row2`` differs), so only rows flagged as shared go through the
    distinct step.
    """
    plain = rows.filter(~F.col(flag)).drop(flag)
    twins = rows.filter(F.col(flag)).drop(flag).distinct()
    return plain.unionByName(twins)


def account_key(org: F.Column, obj: F.Column) -> F.Column:
    """Org and object glued together with no separator; NULL if either is NULL."""
    return F.concat(org, obj)


def join_account_postings(
    accounts: DataFrame,
    postings: DataFrame,
    key: str = "columns",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Every account with every posting of equal key; an account without postings keeps one row.

    ``key="columns"`` matches (org, object) as two columns; ``key="concat"``
    matches the two codes glued together, which also pairs codes such as
    ('1', '23') with ('12', '3').  Hot keys are split as in the reports.  The
    posting side's org and object are dropped (the account's are kept).
    """
    if key == "concat":
        accounts = accounts.withColumn("__key", account_key(F.col("a_org"), F.col("a_object")))
        postings = postings.withColumn("__key", account_key(F.col("a_org"), F.col("a_object"))).drop("a_org", "a_object")
        keys = ["__key"]
    elif key == "columns":
        keys = list(PAIR_KEYS)
    else:
        raise ValueError(f"unknown key kind {key!r}")
    sizes = key_sizes(postings, keys)
    hot = collect_hot_years(sizes, rows_per_task, keys)
    if hot is None:
        paired = postings.join(accounts, keys, "inner")
    else:
        paired = pair_postings(accounts, postings, hot, range_cells(postings, hot, keys), keys).drop(_BUCKET)
    lonely = unposted_accounts(accounts, sizes, keys)
    out = paired.unionByName(lonely, allowMissingColumns=True)
    return out.drop("__key") if key == "concat" else out

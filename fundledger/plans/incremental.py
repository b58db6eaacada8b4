"""Keeping the all-funds category statement current as monthly batches arrive.

Postings arrive in calendar months of their posting time, oldest first.  Each
month is reduced to per-(org, object) partial totals, which add up over months;
all pending months are staged this way in one pass, partitioned by month.  One
further pass turns them into what each month changes in each category.  Applying
a month then adds up these few changes and replaces the partitions of the funds
it touches; no posting, account or earlier total is read again.  Each
step is keyed by the batch, so a rerun resumes at the first batch missing from
the commit log and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger import sinks
from fundledger.functions import measures as M
from fundledger.operators.pairing import PAIR_KEYS, ROWS_PER_TASK
from fundledger.plans import reports as R
from fundledger.plans import summaries as S
from fundledger.plans.versions import committed_batches, monthly_batches, posting_month, record_batch
from fundledger.sources.ledger import Ledger

INITIAL = "0000-00"


def incremental_category_refresh(
    spark: SparkSession,
    ledger: Ledger,
    root: str,
    year: int = 2018,
    period: int = 13,
    threshold: int = M.CAPITAL_THRESHOLD,
) -> DataFrame:
    """Apply every monthly batch of the ledger's postings; return the statement."""
    statement, log = f"{root}/statement", f"{root}/_commits"
    key_path, change_path = f"{root}/_key_totals", f"{root}/_changes"
    postings = R.report_postings(ledger).withColumn("batch", posting_month())
    merged, repeated = S.split_accounts(R.quarterly_accounts(ledger.accounts, year, fund=None), S.QUARTERLY_SHOWN)
    done = committed_batches(spark, log)
    pending = [m for m in monthly_batches(postings) if m not in done]
    totals = R.totals_with_first(
        postings.filter(F.col("batch").isin(pending)), R.quarterly_measures(year, period, threshold), (year - 1, year), ["batch"]
    )
    if pending:
        # Re-staging a month rewrites it.
        sinks.replace_partitions(totals.hint("rebalance", "batch"), key_path, ["batch"])
    steps = [m for m in (INITIAL, *pending) if m not in done]
    if steps:
        sinks.replace_table(monthly_changes(merged, sinks.read_or_empty(spark, key_path, totals.schema)), change_path)
    for month in steps:
        changes = sinks.read_table(spark, change_path, CHANGES)
        parts = _added_up(changes.filter(F.col("at") <= month), None if repeated is not None else month)
        if repeated is not None:
            # Accounts stored more than once are seen row by row; any fund may hold some.
            arrived = S.postings_of(postings.filter(F.col("batch") <= month).drop("batch"), repeated)
            rows = R.quarterly_rows(repeated, arrived, year, period, threshold, ROWS_PER_TASK)
            parts = parts.unionByName(S.distinct_parts(rows).select(*parts.columns))
        sinks.replace_partitions(S.total(parts, S.CATEGORY_KEYS, S.QUARTERLY_MEASURES), statement, ["a_fund_seg1"])
        record_batch(spark, log, month)
    return spark.read.schema(STATEMENT).parquet(statement).select(*STATEMENT.names)


_AMOUNTS = (*S.QUARTERLY_MEASURES, "report_rows")
_CATEGORY = T.StructType(
    [
        T.StructField("a_fund_seg1", T.StringType()),
        T.StructField("a_charcode", T.StringType()),
        T.StructField("quarterly_report_orgs", T.DecimalType(5, 2)),
        T.StructField("quarterly_report_orgs_names", T.StringType()),
    ]
)
STATEMENT = T.StructType(
    [*_CATEGORY, *(T.StructField(m, t) for m, t in S.QUARTERLY_MEASURES.items()), T.StructField("report_rows", T.LongType())]
)
#: What a month adds to a category: amounts, and how many of them are not NULL.
CHANGES = T.StructType(
    [
        *_CATEGORY,
        T.StructField("at", T.StringType()),
        *(T.StructField(m, T.DecimalType(38, 2)) for m in _AMOUNTS),
        *(T.StructField(f"{m}_known", T.LongType()) for m in _AMOUNTS),
    ]
)


def monthly_changes(accounts: DataFrame, by_month: DataFrame) -> DataFrame:
    """What each month changes in each category, from the key totals of every month.

    An account's figures hold from one month with postings to the next, first
    without any.  They are added where they begin and taken off where they end.
    """
    in_order = Window.partitionBy(*PAIR_KEYS).orderBy("batch")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    unposted = by_month.select(*PAIR_KEYS).distinct().withColumn("batch", F.lit(INITIAL))
    sums = [F.sum(c).over(so_far).alias(c) for c in ("__rows", "__cy", "__ly", "__ly_ye")]
    lows = [F.min(c).over(so_far).alias(c) for c in ("__from", "__first")]
    states = by_month.unionByName(unposted, allowMissingColumns=True).select(
        *PAIR_KEYS, F.coalesce("batch", F.lit(INITIAL)).alias("__begins"), F.lead("batch").over(in_order).alias("__ends"), *sums, *lows
    )
    figures = R.quarterly_totals_from_keys(accounts, states)
    bounds = F.array(
        F.struct(F.coalesce("__begins", F.lit(INITIAL)).alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("__ends").alias("at"), F.lit(-1).alias("sign")),
    )
    moves = figures.select(*S.CATEGORY_KEYS, *_AMOUNTS, F.inline(bounds)).filter("at is not null")
    amounts = [F.sum(F.col("sign") * F.coalesce(F.col(m), F.lit(0))).cast(T.DecimalType(38, 2)).alias(m) for m in _AMOUNTS]
    known = [F.sum(F.when(F.col(m).isNotNull(), F.col("sign")).otherwise(0)).cast("long").alias(f"{m}_known") for m in _AMOUNTS]
    return moves.groupBy(*S.CATEGORY_KEYS, "at").agg(*amounts, *known).select(*CHANGES.names)


def _added_up(changes: DataFrame, month: str | None) -> DataFrame:
    """The statement after ``changes``, only of funds that ``month`` touches if one is given."""
    if month is not None:
        latest = F.max("at").over(Window.partitionBy("a_fund_seg1"))
        changes = changes.withColumn("__latest", latest).filter(F.col("__latest") == month)
    sums = [F.when(F.sum(f"{m}_known") > 0, F.sum(m)).alias(m) for m in _AMOUNTS]
    return changes.groupBy(*S.CATEGORY_KEYS).agg(*sums)

"""Analyses of the journal postings alone.

Every aggregation here is keyed by something finer than an account or is
partially aggregated before its shuffle, so the hot salaries account adds one
partial row per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.functions import measures as M
from fundledger.functions.codes import BUDGET_ENTRY, CONTRACT, PURCHASE_ORDER, counts_as_actual
from fundledger.operators.pairing import PAIR_KEYS
from fundledger.sources.ledger import Ledger

SUM = T.DecimalType(29, 2)
LATE_AFTER_DAYS = 30


def account_ytd_actuals(ledger: Ledger, year: int = 2019, period: int = 3) -> DataFrame:
    """Year-to-date actuals of this and last year per cost center and object."""
    net = M.net_amount()
    return ledger.postings.groupBy(*PAIR_KEYS).agg(
        F.sum(M.ytd_actual(year, period, net)).cast(SUM).alias("cy_ytd"),
        F.sum(M.prior_ytd_actual(year, period, net)).cast(SUM).alias("ly_ytd"),
        F.count(F.lit(1)).alias("postings"),
    )


def account_activity_profile(ledger: Ledger) -> DataFrame:
    """Volume, first and last period, sources used and last posting per (org, object)."""
    yp = F.when(F.col("j_transact_period").isNotNull(), F.col("j_transact_year") * 100 + F.col("j_transact_period"))
    return ledger.postings.groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("postings"),
        F.min(yp).cast("int").alias("first_period"),
        F.max(yp).cast("int").alias("last_period"),
        F.array_sort(F.collect_set("j_jnl_source")).alias("sources"),
        F.max("j_post_dt").alias("last_posted"),
        F.sum("j_debit_amount").cast(T.DecimalType(28, 2)).alias("gross_debit"),
    )


def cumulative_actuals_by_period(ledger: Ledger) -> DataFrame:
    """Actuals per account and period with the running year-to-date total."""
    p = ledger.postings.filter(F.col("j_transact_period").isNotNull())
    actual = F.when(counts_as_actual(F.col("j_jnl_source")), M.net_amount())
    per = p.groupBy(*PAIR_KEYS, "j_transact_year", "j_transact_period").agg(
        F.coalesce(F.sum(actual), F.lit(0)).cast(SUM).alias("period_net")
    )
    # At most 13 periods per (org, object, year): the running sum is a small window.
    w = Window.partitionBy(*PAIR_KEYS, "j_transact_year").orderBy("j_transact_period").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per.withColumn("ytd_net", F.sum("period_net").over(w).cast(T.DecimalType(38, 2)))


def period13_adjustments(ledger: Ledger) -> DataFrame:
    """Year-end adjustment postings per account, year and source."""
    p = ledger.postings.filter(F.col("j_transact_period") == 13)
    return p.groupBy(*PAIR_KEYS, "j_transact_year", "j_jnl_source").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(M.net_amount()).cast(SUM).alias("net"),
        F.min("j_post_dt").alias("first_posted"),
        F.max("j_post_dt").alias("last_posted"),
    )


def commitment_balances_by_account(ledger: Ledger) -> DataFrame:
    """Purchase-order, contract and budget-entry amounts per account and year."""
    src = F.col("j_jnl_source")
    p = ledger.postings.filter(src.isin(*PURCHASE_ORDER, *CONTRACT, *BUDGET_ENTRY))
    zero = F.lit(0).cast(SUM)
    net = M.net_amount()
    return p.groupBy(*PAIR_KEYS, "j_transact_year").agg(
        F.coalesce(F.sum(F.when(src.isin(*PURCHASE_ORDER), net)), zero).cast(SUM).alias("po_net"),
        F.coalesce(F.sum(F.when(src.isin(*CONTRACT), net)), zero).cast(SUM).alias("contract_net"),
        F.coalesce(F.sum(F.when(src.isin(*BUDGET_ENTRY), net)), zero).cast(SUM).alias("budget_entry_net"),
    )


def posting_delay_days(df: DataFrame) -> DataFrame:
    """Days from the end of a posting's fiscal period to its posting date."""
    month = F.when(F.col("j_transact_period").between(1, 12), F.col("j_transact_period")).when(
        F.col("j_transact_period") == 13, F.lit(12)
    )
    end = F.last_day(F.make_date(F.col("j_transact_year"), month, F.lit(1)))
    return df.withColumn("__delay", F.datediff(F.to_date(F.col("j_post_dt")), end))


def late_postings_by_period(ledger: Ledger, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Postings of each fiscal period that arrived more than ``after_days`` after it ended."""
    p = posting_delay_days(ledger.gl_detail.filter(F.col("j_transact_period").isNotNull()))
    late = F.col("__delay") > after_days
    return p.groupBy("j_transact_year", "j_transact_period").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(late, F.lit(1))).alias("late_postings"),
        F.coalesce(F.sum(F.when(late, M.net_amount())), F.lit(0)).cast(SUM).alias("late_net"),
        F.max("__delay").cast("int").alias("max_delay_days"),
    )


def counted_rows(df: DataFrame, name: str) -> DataFrame:
    """Each different row of ``df`` once (NULL equals NULL), with its number of copies in the column ``name``.

    Few rows have copies, so they are shuffled before they are counted.  Counting them where
    they are read would hold all rows of a file in one task's memory.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows that occur two or more times, compared on all columns (NULL equals NULL)."""
    return counted_rows(df, "copies").filter(F.col("copies") > 1)


def duplicate_postings(ledger: Ledger) -> DataFrame:
    """Posting rows loaded more than once, with their number of copies."""
    return duplicate_rows(ledger.gl_detail)


def latest_versions(postings: DataFrame) -> DataFrame:
    """One row per (entry, line): the version with the greatest posting time."""
    cols = [c for c in postings.columns if c not in ("j_jnl_number", "j_jnl_line")]
    latest = postings.groupBy("j_jnl_number", "j_jnl_line").agg(F.max_by(F.struct(*cols), "j_post_dt").alias("__v"))
    return latest.select("j_jnl_number", "j_jnl_line", *[F.col(f"__v.{c}").alias(c) for c in cols]).select(
        *postings.columns
    )


def unbalanced_journal_entries(ledger: Ledger) -> DataFrame:
    """Entries whose latest lines do not balance or carry a missing amount.

    Postings are partitioned once by entry number; taking each line's latest
    version and totalling the entry then need no further shuffle.
    """
    p = ledger.gl_detail.select("j_jnl_number", "j_jnl_line", "j_debit_amount", "j_credit_amount", "j_post_dt")
    lines = (
        p.repartition("j_jnl_number")
        .groupBy("j_jnl_number", "j_jnl_line")
        .agg(F.max_by(F.struct("j_debit_amount", "j_credit_amount"), "j_post_dt").alias("__v"))
    )
    d, c = F.col("__v.j_debit_amount"), F.col("__v.j_credit_amount")
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    entries = lines.groupBy("j_jnl_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.coalesce(d, zero)).cast(T.DecimalType(28, 2)).alias("total_debit"),
        F.sum(F.coalesce(c, zero)).cast(T.DecimalType(28, 2)).alias("total_credit"),
        F.count(F.when(d.isNull() | c.isNull(), F.lit(1))).alias("null_sides"),
    )
    entries = entries.withColumn("imbalance", (F.col("total_debit") - F.col("total_credit")).cast(T.DecimalType(29, 2)))
    return entries.filter((F.col("imbalance") != 0) | (F.col("null_sides") > 0)).select(
        "j_jnl_number", "line_count", "total_debit", "total_credit", "imbalance", "null_sides"
    )


def approx_distinct_accounts_by_period(ledger: Ledger, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (org, object) pairs posted to per fiscal period (HyperLogLog++)."""
    return ledger.postings.groupBy("j_transact_year", "j_transact_period").agg(
        F.approx_count_distinct(F.concat_ws("\u0000", "a_org", "a_object"), rsd).alias("accounts"),
        F.count(F.lit(1)).alias("postings"),
    )


def posting_amount_quantiles(ledger: Ledger, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posting size per object."""
    p = ledger.postings.filter(F.col("j_debit_amount").isNotNull() & F.col("j_credit_amount").isNotNull())
    size = F.abs(M.net_amount())
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    out = p.groupBy("a_object").agg(F.count(F.lit(1)).alias("postings"), q.alias("__q"))
    dec = T.DecimalType(19, 2)
    return out.select(
        "a_object", "postings", *[F.col("__q")[i].cast(dec).alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def heavy_hitter_accounts(ledger: Ledger, share: float = 0.01) -> DataFrame:
    """(org, object) pairs holding at least ``share`` of all postings.

    Counts are exact and partially aggregated per task; the threshold needs
    the table's row count, one scalar that Parquet answers from file footers.
    """
    counts = ledger.postings.groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = ledger.gl_detail.count()
    return counts.filter(F.col("approx_rows") >= F.lit(share * total))


COPIES_AT_ONCE = 10_000


def audit_sample_postings(ledger: Ledger, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of postings, every row drawn with probability ``fraction``.

    The draw is a hash of the row's content, the seed and, for exact copies of a
    row, the copy's number.  So the same seed and input give the same sample
    however the input is split into tasks, a task retried after an executor loss
    draws the same rows, and copies are drawn independently.  Each source is a
    stratum sampled at the same rate.
    """
    columns = ledger.gl_detail.columns
    rows = counted_rows(ledger.gl_detail, "_n")
    # Copies are numbered in blocks: one row may have more copies than an array holds.
    rows = rows.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), "_n", F.lit(COPIES_AT_ONCE))))
    rows = rows.withColumn("_copy", F.explode(F.sequence("_from", F.least("_n", F.col("_from") + (COPIES_AT_ONCE - 1)))))
    draw = F.pmod(F.xxhash64(F.lit(seed), *columns, "_copy"), F.lit(1 << 30)).cast("double") / float(1 << 30)
    return rows.filter(draw < F.lit(fraction)).select(*columns)


# Plain-SQL statements of the analyses above (DuckDB, over the raw tables),
# used to test the DataFrame plans.
_P = """(SELECT j_jnl_number, j_jnl_line, rtrim(a_org) AS a_org, rtrim(a_object) AS a_object, j_transact_year,
  j_transact_period, rtrim(j_jnl_source) AS j_jnl_source, j_debit_amount, j_credit_amount, j_post_dt, j_desc,
  j_debit_amount - j_credit_amount AS net FROM gl_detail)"""
_ACTUAL = "(j_jnl_source IS NOT NULL AND j_jnl_source NOT IN ('COE','COM','POE','POM','POL','COL','BUA','BUC'))"

ACCOUNT_YTD_ACTUALS_SQL = f"""
SELECT a_org, a_object,
  CAST(sum(CASE WHEN j_transact_year = 2019 AND j_transact_period <= 3 AND {_ACTUAL} THEN net ELSE 0 END) AS DECIMAL(29,2)),
  CAST(sum(CASE WHEN j_transact_year = 2018 AND j_transact_period <= 3 AND {_ACTUAL} THEN net ELSE 0 END) AS DECIMAL(29,2)),
  count(*)
FROM {_P} GROUP BY a_org, a_object"""

ACCOUNT_ACTIVITY_PROFILE_SQL = f"""
SELECT a_org, a_object, count(*),
  CAST(min(j_transact_year * 100 + j_transact_period) AS INTEGER),
  CAST(max(j_transact_year * 100 + j_transact_period) AS INTEGER),
  coalesce(list_sort(list(DISTINCT j_jnl_source) FILTER (WHERE j_jnl_source IS NOT NULL)), []),
  max(j_post_dt), CAST(sum(j_debit_amount) AS DECIMAL(28,2))
FROM {_P} GROUP BY a_org, a_object"""

CUMULATIVE_ACTUALS_BY_PERIOD_SQL = f"""
WITH p AS (
  SELECT a_org, a_object, j_transact_year, j_transact_period,
    CAST(coalesce(sum(CASE WHEN {_ACTUAL} THEN net END), 0) AS DECIMAL(29,2)) AS period_net
  FROM {_P} WHERE j_transact_period IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(period_net) OVER (PARTITION BY a_org, a_object, j_transact_year ORDER BY j_transact_period) AS DECIMAL(38,2))
FROM p"""

PERIOD13_ADJUSTMENTS_SQL = f"""
SELECT a_org, a_object, j_transact_year, j_jnl_source, count(*), CAST(sum(net) AS DECIMAL(29,2)),
  min(j_post_dt), max(j_post_dt)
FROM {_P} WHERE j_transact_period = 13 GROUP BY ALL"""

COMMITMENT_BALANCES_BY_ACCOUNT_SQL = f"""
SELECT a_org, a_object, j_transact_year,
  CAST(coalesce(sum(CASE WHEN j_jnl_source IN ('POE','POM','POL') THEN net END), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(CASE WHEN j_jnl_source IN ('COE','COM','COL') THEN net END), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(CASE WHEN j_jnl_source IN ('BUA','BUC') THEN net END), 0) AS DECIMAL(29,2))
FROM {_P} WHERE j_jnl_source IN ('POE','POM','POL','COE','COM','COL','BUA','BUC') GROUP BY ALL"""

LATE_POSTINGS_BY_PERIOD_SQL = """
WITH d AS (
  SELECT *, j_debit_amount - j_credit_amount AS net,
    date_diff('day', last_day(make_date(j_transact_year, CASE WHEN j_transact_period = 13 THEN 12 ELSE j_transact_period END, 1)),
              CAST(j_post_dt AS DATE)) AS delay
  FROM gl_detail WHERE j_transact_period IS NOT NULL)
SELECT j_transact_year, j_transact_period, count(*), count(*) FILTER (WHERE delay > 30),
  CAST(coalesce(sum(net) FILTER (WHERE delay > 30), 0) AS DECIMAL(29,2)), CAST(max(delay) AS INTEGER)
FROM d GROUP BY ALL"""

DUPLICATE_POSTINGS_SQL = """
SELECT *, count(*) AS copies FROM gl_detail GROUP BY ALL HAVING count(*) > 1"""

UNBALANCED_JOURNAL_ENTRIES_SQL = """
WITH l AS (
  SELECT j_jnl_number, j_jnl_line, v.d AS d, v.c AS c FROM (
    SELECT j_jnl_number, j_jnl_line, arg_max({'d': j_debit_amount, 'c': j_credit_amount}, j_post_dt) AS v
    FROM gl_detail GROUP BY ALL)),
e AS (
  SELECT j_jnl_number, count(*) AS line_count, CAST(sum(coalesce(d, 0)) AS DECIMAL(28,2)) AS td,
    CAST(sum(coalesce(c, 0)) AS DECIMAL(28,2)) AS tc, count(*) FILTER (WHERE d IS NULL OR c IS NULL) AS null_sides
  FROM l GROUP BY ALL)
SELECT j_jnl_number, line_count, td, tc, CAST(td - tc AS DECIMAL(29,2)), null_sides
FROM e WHERE td - tc <> 0 OR null_sides > 0"""

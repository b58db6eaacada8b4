"""Quarter-end and year-end runs: clean input in, published tables out.

Both runs start from the rows that the loads accept, each posting in its latest
version, and publish their tables through :func:`fundledger.sinks.publish`: readers
see all tables of a run or none, and a rerun replaces those of its own quarter or
year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger import sinks
from fundledger.functions import measures as M
from fundledger.functions.codes import counts_as_actual
from fundledger.operators.pairing import PAIR_KEYS
from fundledger.plans import ingest as I
from fundledger.plans import projects as J
from fundledger.plans import reports as R
from fundledger.plans import summaries as S
from fundledger.plans.postings import latest_versions
from fundledger.session import job_folder
from fundledger.sources.ledger import Ledger

SUM = T.DecimalType(29, 2)
WIDE = T.DecimalType(38, 2)
#: Each statement's budget and actual column, for the control totals.
STATEMENTS = {
    "department_summary_all_funds": ("cy_budget3", "cy_net_amount"),
    "fund_category_statement": ("current_year_budget", "cy_net_amount"),
    "project_totals": ("project_budget", "project_actual"),
}


def clean_ledger(ledger: Ledger) -> Ledger:
    """The rows that the loads accept, each posting in its latest version; lookups stay whole.

    The postings are written once, as every statement reads them.
    """
    folder = job_folder(ledger.gl_detail.sparkSession, "clean-postings")
    postings = sinks.stored(latest_versions(I.ingest_postings(ledger)), folder)
    clean = ledger.with_table("gl_master", I.ingest_accounts(ledger)).with_table("gl_detail", postings)
    return clean.with_table("pa_transact_detail", I.ingest_project_ledger(ledger))


def control_totals(statements: dict[str, DataFrame]) -> DataFrame:
    """Lines, budget and actual of each statement by fund; statements without funds have one row."""

    def totals(name: str, df: DataFrame) -> DataFrame:
        budget, actual = STATEMENTS[name]
        fund = F.col("a_fund_seg1") if "a_fund_seg1" in df.columns else F.lit(None).cast("string")
        return df.groupBy(F.lit(name).alias("statement"), fund.alias("a_fund_seg1")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(budget).cast(WIDE).alias("budget"), F.sum(actual).cast(WIDE).alias("actual")
        )

    return reduce(DataFrame.unionByName, (totals(*item) for item in statements.items()))


def quarter_end_publication(ledger: Ledger, root: str, year: int = 2018, period: int = 13, as_of=R.PROJECT_AS_OF) -> DataFrame:
    """Publish the three statements of a quarter end below ``root``; return their control totals.

    Rejected rows are published beside them, with a reason, as ``accounts_quarantine``,
    ``postings_quarantine`` and ``transactions_quarantine``.  Read any of the
    tables with ``sinks.published(spark, root, name, schema, quarter(year, period))``.
    """
    spark = ledger.gl_detail.sparkSession
    clean, folder = clean_ledger(ledger), job_folder(spark, "quarter-end")
    plans = {
        "department_summary_all_funds": S.department_summary_all_funds(clean, year, period),
        "fund_category_statement": S.fund_category_statement(clean, year, period),
        "project_totals": J.project_totals(clean, as_of),
    }
    # The totals describe the very rows that are published.
    statements = {name: sinks.stored(df, f"{folder}/{name}") for name, df in plans.items()}
    totals = control_totals(statements)
    rejected = {
        "accounts_quarantine": I.account_checks(ledger).filter("reason is not null"),
        "postings_quarantine": I.quarantine_postings(ledger),
        "transactions_quarantine": ledger.transactions.filter("jl_transaction_amt is null").withColumn("reason", F.lit("null_amount")),
    }
    sinks.publish({**statements, **rejected, "control_totals": totals}, root, quarter(year, period))
    return sinks.published(spark, root, "control_totals", totals.schema, quarter(year, period))


def quarter(year: int, period: int) -> str:
    """The edition under which a quarter end is published."""
    return f"{year}-{period:02}"


def year_end_close(ledger: Ledger, root: str, year: int = 2018) -> DataFrame:
    """Opening balances of the year after ``year``, published below ``root``.

    One row per balance-sheet account, and one per fund, without org and object,
    with its accumulated revenues and expenses.  Postings are totalled by (cost
    center, object) before they meet accounts, so no account is held by one task.
    Postings without an account of type R, E or B go to the table ``exceptions``.
    """
    spark, keys = ledger.gl_detail.sparkSession, list(PAIR_KEYS)
    latest = latest_versions(I.ingest_postings(ledger))
    counted = latest.filter((F.col("j_transact_year") <= year) & counts_as_actual(F.col("j_jnl_source")))
    counted = sinks.stored(counted, job_folder(spark, "year-end"))
    types = ledger.accounts.filter(F.col("a_account_type").isin("R", "E", "B")).select(*keys, "a_fund_seg1", "a_account_type").distinct()
    totals = counted.groupBy(*keys).agg(F.sum(M.net_amount()).alias("amount")).join(types, keys)

    fiscal_year, no_code = F.lit(year + 1).alias("fiscal_year"), F.lit(None).cast("string")
    held = totals.filter("a_account_type = 'B'").select(fiscal_year, "a_fund_seg1", *keys, F.col("amount").cast(SUM).alias("opening_balance"))
    result = F.sum(F.when(F.col("a_account_type") == "B", 0).otherwise(F.col("amount")))
    funds = totals.groupBy("a_fund_seg1").agg(result.cast(SUM).alias("opening_balance"))
    balances = held.unionByName(funds.select(fiscal_year, "a_fund_seg1", *(no_code.alias(k) for k in keys), "opening_balance"))
    exceptions = counted.join(types, keys, "left_anti").withColumn("fiscal_year", fiscal_year)
    sinks.publish({"opening_balances": balances, "exceptions": exceptions}, root, str(year + 1), ["fiscal_year"])
    return sinks.published(spark, root, "opening_balances", balances.schema, str(year + 1))


# A plain-SQL statement of the close (DuckDB, over the raw tables), used to test it.
YEAR_END_CLOSE_SQL = """
WITH v AS (
  SELECT rtrim(a_org) AS a_org, rtrim(a_object) AS a_object, j_transact_year, rtrim(j_jnl_source) AS src, j_debit_amount - j_credit_amount AS amount,
    row_number() OVER (PARTITION BY j_jnl_number, j_jnl_line ORDER BY j_post_dt DESC) AS r
  FROM gl_detail WHERE j_transact_period BETWEEN 1 AND 13 AND j_debit_amount IS NOT NULL AND j_credit_amount IS NOT NULL),
t AS (
  SELECT DISTINCT rtrim(a_org) AS a_org, rtrim(a_object) AS a_object, rtrim(a_fund_seg1) AS fund, rtrim(a_account_type) AS kind
  FROM gl_master WHERE rtrim(a_account_type) IN ('R', 'E', 'B')),
c AS (
  SELECT * FROM v JOIN t USING (a_org, a_object)
  WHERE r = 1 AND j_transact_year <= 2018 AND src NOT IN ('COE','COM','POE','POM','POL','COL','BUA','BUC'))
SELECT 2019, fund, a_org, a_object, CAST(sum(amount) AS DECIMAL(29,2)) FROM c WHERE kind = 'B' GROUP BY ALL
UNION ALL
SELECT 2019, fund, NULL, NULL, CAST(coalesce(sum(amount) FILTER (kind <> 'B'), 0) AS DECIMAL(29,2)) FROM c GROUP BY ALL"""

"""Loading raw extracts into clean tables, with quarantines and quality counts.

Each load reads with the declared schema (a drifted column type fails the
read), trims code columns, splits accepted from rejected rows in one pass and
replaces its output tables, so a rerun after a stop never doubles rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger import sinks
from fundledger.operators.pairing import PAIR_KEYS
from fundledger.plans.postings import counted_rows
from fundledger.schemas import CODE_COLUMNS
from fundledger.sources.ledger import Ledger, trimmed

ACCOUNT_KEY = ["a_org", "a_object", "a_project"]


def account_checks(ledger: Ledger) -> DataFrame:
    """Trimmed accounts with ``reason``: NULL when accepted, else the first broken rule."""
    acc = ledger.accounts
    repeats = F.count(F.lit(1)).over(Window.partitionBy(*ACCOUNT_KEY))
    reason = (
        F.when(~F.coalesce(F.col("a_object").rlike("^[0-9]{6}$"), F.lit(False)), F.lit("bad_object"))
        .when(~F.coalesce(F.col("a_account_type").isin("R", "E", "B"), F.lit(False)), F.lit("bad_type"))
        .when(F.col("__repeats") > 1, F.lit("repeated_key"))
    )
    return acc.withColumn("__repeats", repeats).withColumn("reason", reason).drop("__repeats")


def ingest_accounts(ledger: Ledger) -> DataFrame:
    """Accounts that pass the key and code rules, codes trimmed."""
    return account_checks(ledger).filter(F.col("reason").isNull()).drop("reason")


def posting_reason() -> F.Column:
    period = F.col("j_transact_period")
    return (
        F.when(period.isNull(), F.lit("null_period"))
        .when(~period.between(1, 13), F.lit("bad_period"))
        .when(F.col("j_debit_amount").isNull() | F.col("j_credit_amount").isNull(), F.lit("null_amount"))
    )


def ingest_postings(ledger: Ledger) -> DataFrame:
    """Postings with a valid period and both amounts; org, object and source trimmed."""
    return trimmed(ledger.gl_detail.filter(posting_reason().isNull()), "gl_detail")


def quarantine_postings(ledger: Ledger) -> DataFrame:
    """Postings the load sets aside, as read, with the reason."""
    return ledger.gl_detail.withColumn("reason", posting_reason()).filter(F.col("reason").isNotNull())


def ingest_project_ledger(ledger: Ledger) -> DataFrame:
    """Project transactions with an amount, codes trimmed."""
    return ledger.transactions.filter(F.col("jl_transaction_amt").isNotNull())


@dataclass(frozen=True)
class LoadPaths:
    """Where a load writes its tables (all below one folder)."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def load_accounts(ledger: Ledger, out: LoadPaths) -> None:
    """Write accepted accounts and, with a reason, rejected ones; both replaced on rerun."""
    checked = account_checks(ledger)
    sinks.replace_table(checked.filter(F.col("reason").isNull()).drop("reason"), out.table("accounts"))
    sinks.replace_table(checked.filter(F.col("reason").isNotNull()), out.table("accounts_quarantine"))


def load_postings(ledger: Ledger, out: LoadPaths) -> None:
    """Write accepted postings by fiscal year and rejected ones to the quarantine."""
    sinks.replace_table(ingest_postings(ledger), out.table("postings"), ["j_transact_year"])
    sinks.replace_table(quarantine_postings(ledger), out.table("postings_quarantine"))


def load_project_ledger(ledger: Ledger, out: LoadPaths) -> None:
    """Write transactions, the three lookups and NULL-amount transactions."""
    sinks.replace_table(ingest_project_ledger(ledger), out.table("transactions"))
    sinks.replace_table(
        ledger.transactions.filter(F.col("jl_transaction_amt").isNull()), out.table("transactions_quarantine")
    )
    for name in ("gl_object", "ap_vendor", "pa_project_master"):
        sinks.replace_table(ledger.clean(name), out.table(name))


# ------------------------------------------------------------------ quality


def _checks(table: str, df: DataFrame, checks: dict) -> DataFrame:
    """One row per check: rows breaking it and the table's rows, in one pass."""
    aggs = [F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()]
    counted = df.agg(F.count(F.lit(1)).alias("__total"), *aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return counted.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {stack}) AS (check_name, bad_rows)"),
        F.col("__total").alias("total_rows"),
    )


def _repeated_rows(table: str, df: DataFrame) -> DataFrame:
    """Copies beyond the first of identical rows (total minus distinct rows)."""
    return counted_rows(df, "__n").agg(
        F.lit(table).alias("table_name"),
        F.lit("repeated_row").alias("check_name"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("bad_rows"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
    )


def ledger_quality_report(ledger: Ledger) -> DataFrame:
    """Counts of rows breaking each data-quality check, zero counts included."""
    m = ledger.accounts
    key_rows = m.groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias("__n"))
    budgets = ["d_cy_revised_bud", "d_ly1_rev_bud", "d_ny_rev_bud", "d_bud_ny_level5"]
    master = _checks(
        "gl_master",
        m,
        {
            "null_type": F.col("a_account_type").isNull(),
            "null_charcode": F.col("a_charcode").isNull(),
            "null_open_year": F.col("gp_curr_year").isNull() | F.col("gp_deflt_year").isNull(),
            "null_budget": F.greatest(*[F.col(b).isNull() for b in budgets]),
        },
    )
    repeated_key = key_rows.agg(
        F.lit("gl_master").alias("table_name"),
        F.lit("repeated_key").alias("check_name"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("long").alias("bad_rows"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
    )
    d = ledger.gl_detail
    padded = F.lit(False)
    for c in CODE_COLUMNS["gl_detail"]:
        padded = padded | F.coalesce(F.col(c).endswith(" "), F.lit(False))
    detail = _checks(
        "gl_detail",
        d,
        {
            "null_source": F.col("j_jnl_source").isNull(),
            "null_period": F.col("j_transact_period").isNull(),
            "null_amount": F.col("j_debit_amount").isNull() | F.col("j_credit_amount").isNull(),
            "padded_code": padded,
        },
    )
    # Postings are counted per (org, object) before meeting the account keys.
    per_key = ledger.postings.groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias("__n"))
    unknown = per_key.join(m.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti").agg(
        F.lit("gl_detail").alias("table_name"),
        F.lit("unknown_account").alias("check_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("bad_rows"),
    )
    t = ledger.transactions
    projects = ledger.clean("pa_project_master").select("a_project").distinct().withColumn("__p", F.lit(True))
    objects = ledger.clean("gl_object").select(F.col("a_object").alias("jl_gl_obj")).distinct().withColumn("__o", F.lit(True))
    tj = t.join(projects, "a_project", "left").join(F.broadcast(objects), "jl_gl_obj", "left")
    tx = _checks(
        "pa_transact_detail",
        tj,
        {
            "null_source": F.col("jl_source_code").isNull(),
            "null_amount": F.col("jl_transaction_amt").isNull(),
            "unknown_project": F.col("__p").isNull(),
            "unknown_object": F.col("__o").isNull(),
        },
    )
    parts = [master, repeated_key, detail, _repeated_rows("gl_detail", d), tx, _repeated_rows("pa_transact_detail", ledger.pa_transact_detail)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    totals = detail.select("table_name", "total_rows").distinct()
    unknown = unknown.join(totals, "table_name")
    out = out.unionByName(unknown.select("table_name", "check_name", "bad_rows", "total_rows"))
    return out.select("table_name", "check_name", F.col("bad_rows").cast("long"), F.col("total_rows").cast("long"))


class QualityGateError(RuntimeError):
    """The load found rows that make the reports wrong (repeated account keys)."""


def quality_gate(spark: SparkSession, ledger: Ledger, log_path: str) -> DataFrame:
    """Append the quality counts with the run time to a log and stop on repeated account keys."""
    counts = ledger_quality_report(ledger).withColumn("run_at", F.current_timestamp()).cache()
    counts.write.mode("append").parquet(log_path)
    bad = counts.filter((F.col("check_name") == "repeated_key") & (F.col("bad_rows") > 0)).count()
    result = counts.drop("run_at")
    if bad:
        raise QualityGateError("gl_master holds repeated (org, object, project) keys; load stopped")
    return result


# Plain-SQL statements of the loads above (DuckDB, over the raw tables), used
# to test the DataFrame plans.
INGEST_ACCOUNTS_SQL = """
WITH m AS (
  SELECT rtrim(a_org) AS a_org, rtrim(a_object) AS a_object, rtrim(a_project) AS a_project,
    rtrim(a_account_type) AS a_account_type, rtrim(a_charcode) AS a_charcode, rtrim(a_fund_seg1) AS a_fund_seg1,
    gp_curr_year, gp_deflt_year, d_cy_revised_bud, d_ly1_rev_bud, d_ny_rev_bud, d_bud_ny_level5
  FROM gl_master),
k AS (SELECT *, count(*) OVER (PARTITION BY a_org, a_object, a_project) AS n FROM m)
SELECT * EXCLUDE (n) FROM k
WHERE regexp_full_match(a_object, '[0-9]{6}') AND a_account_type IN ('R', 'E', 'B') AND n = 1"""

INGEST_POSTINGS_SQL = """
SELECT j_jnl_number, j_jnl_line, rtrim(a_org), rtrim(a_object), j_transact_year, j_transact_period,
  rtrim(j_jnl_source), j_debit_amount, j_credit_amount, j_post_dt, j_desc
FROM gl_detail
WHERE j_transact_period BETWEEN 1 AND 13 AND j_debit_amount IS NOT NULL AND j_credit_amount IS NOT NULL"""

QUARANTINE_POSTINGS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN j_transact_period IS NULL THEN 'null_period'
                 WHEN j_transact_period NOT BETWEEN 1 AND 13 THEN 'bad_period'
                 WHEN j_debit_amount IS NULL OR j_credit_amount IS NULL THEN 'null_amount' END AS reason
  FROM gl_detail) WHERE reason IS NOT NULL"""

INGEST_PROJECT_LEDGER_SQL = """
SELECT rtrim(a_project), rtrim(jl_source_code), jl_transaction_amt, jl_comment, jl_effective_dt,
  rtrim(jl_gl_obj), rtrim(jl_jnl_ref1)
FROM pa_transact_detail WHERE jl_transaction_amt IS NOT NULL"""

"""Reviews for budget officers and auditors: budget entries, unusual postings, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.functions import measures as M
from fundledger.functions.codes import BUDGET_ENTRY
from fundledger.operators.keys import null_safe_join
from fundledger.operators.pairing import PAIR_KEYS
from fundledger.plans import reports as R
from fundledger.sources.ledger import Ledger

SUM = T.DecimalType(29, 2)


def budget_entries_vs_master(ledger: Ledger) -> DataFrame:
    """Budget entries posted per account and fiscal year beside the stored budgets.

    For each account and each of the three fiscal years its budget columns
    describe (the year before the open year, the open year and the year
    after), ``posted_budget`` totals the budget-entry postings (``BUA``,
    ``BUC``) of the account's (org, object) in that year, as debit minus
    credit, and ``master_budget`` is the revised budget the account stores for
    that year.  ``difference`` is posted minus stored.  Postings are totalled
    per (org, object, year) before meeting the accounts.
    """
    entries = ledger.postings.filter(F.col("j_jnl_source").isin(*BUDGET_ENTRY))
    posted = entries.groupBy(*PAIR_KEYS, F.col("j_transact_year").alias("fiscal_year")).agg(
        F.sum(M.net_amount()).cast(SUM).alias("posted_budget"), F.count(F.lit(1)).alias("budget_entries")
    )
    acc = ledger.accounts.filter(F.col("gp_curr_year").isNotNull())
    years = F.array(
        F.struct((F.col("gp_curr_year") - 1).alias("fiscal_year"), F.col("d_ly1_rev_bud").alias("master_budget")),
        F.struct(F.col("gp_curr_year").alias("fiscal_year"), F.col("d_cy_revised_bud").alias("master_budget")),
        F.struct((F.col("gp_curr_year") + 1).alias("fiscal_year"), F.col("d_ny_rev_bud").alias("master_budget")),
    )
    per_year = acc.select(
        "a_org", "a_object", "a_project", "a_fund_seg1", "a_account_type", F.explode(years).alias("__y")
    ).select("*", "__y.fiscal_year", "__y.master_budget").drop("__y")
    j = per_year.join(posted, list(PAIR_KEYS) + ["fiscal_year"], "left")
    zero = F.lit(0).cast(SUM)
    return j.select(
        "a_org",
        "a_object",
        "a_project",
        "a_fund_seg1",
        "a_account_type",
        F.col("fiscal_year").cast("int"),
        F.coalesce(F.col("posted_budget"), zero).alias("posted_budget"),
        F.coalesce(F.col("budget_entries"), F.lit(0)).cast("long").alias("budget_entries"),
        "master_budget",
        (F.coalesce(F.col("posted_budget"), zero) - F.col("master_budget")).cast(T.DecimalType(30, 2)).alias("difference"),
    )


def posting_anomaly_scores(ledger: Ledger, accuracy: int = 1000) -> DataFrame:
    """Score each posting by how far its net lies from its group's usual amounts.

    Groups are (org, object, source, period).  The score is the robust
    z-score ``|net - median| / (1.4826 * MAD)``, the median and the median
    absolute deviation taken with ``percentile_approx`` (a mergeable sketch,
    so a large group is summarized in parts).  Where over half of a group has
    one amount that deviation is 0, and the mean absolute deviation, times
    1.2533, takes its place.  A posting at the median scores 0, one without a
    net scores NULL.  Groups are totalled
    separately, then attached to postings by key.
    """
    keys = [*PAIR_KEYS, "j_jnl_source", "j_transact_period"]
    p = ledger.postings.withColumn("__net", M.net_amount().cast("double"))
    med = p.groupBy(*keys).agg(
        F.percentile_approx("__net", 0.5, accuracy).alias("__median"), F.count("__net").alias("group_postings")
    )
    # The deviation sketch needs each posting beside its group's median; the
    # per-group results then form one small table joined to the postings once.
    mad = (
        null_safe_join(p.select(*keys, "__net"), med.select(*keys, "__median"), keys)
        .groupBy(*keys)
        .agg(
            F.percentile_approx(F.abs(F.col("__net") - F.col("__median")), 0.5, accuracy).alias("__mad"),
            F.avg(F.abs(F.col("__net") - F.col("__median"))).alias("__mean_dev"),
        )
    )
    stats = null_safe_join(med, mad, keys, "left")
    scored = null_safe_join(p, stats, keys, "left")
    dev = F.abs(F.col("__net") - F.col("__median"))
    score = (
        F.when(F.col("__net").isNull(), F.lit(None).cast("double"))
        .when(dev == 0, F.lit(0.0))
        .when(F.col("__mad") > 0, dev / (F.lit(1.4826) * F.col("__mad")))
        .otherwise(dev / (F.lit(1.2533) * F.col("__mean_dev")))
    )
    return scored.select(
        "j_jnl_number",
        "j_jnl_line",
        "j_post_dt",
        *keys,
        "j_transact_year",
        M.net_amount().alias("net_amount"),
        F.col("__median").alias("group_median"),
        F.col("__mad").alias("group_mad"),
        "group_postings",
        score.alias("anomaly_score"),
    )


def year_end_forecast_by_category(
    ledger: Ledger, year: int = 2019, period: int = 3, history: int = 3, threshold: int = M.CAPITAL_THRESHOLD
) -> DataFrame:
    """Forecast each fund category's year-end actual from this year's actuals to date.

    Actuals follow the quarterly report (capital rule, each account under its
    own fund).  For the ``history`` years before ``year``, ``share`` is the
    part of their full-year actual already reached by ``period``.  The
    forecast is the actual to date divided by that share; when the share is
    undefined (no history, a zero full year or a zero share) the forecast
    adds the earlier years' average remainder instead.
    """
    accounts = R.quarterly_accounts(ledger.accounts, year, fund=None)
    p = R.report_postings(ledger)
    eligible = M.capital_eligible(F.col("a_object").try_cast("int"), F.lit(True), threshold)
    first = year - history
    counted = p.filter(F.col("j_transact_year").between(first, year) & F.col("j_transact_period").isNotNull() & eligible)
    early = F.col("j_transact_period") <= period
    per_key = counted.groupBy(*PAIR_KEYS, "j_transact_year").agg(
        F.sum(F.when(early, M.net_amount())).alias("__to_date"), F.sum(M.net_amount()).alias("__full")
    )
    joined = accounts.join(per_key, list(PAIR_KEYS), "inner")
    keys = ["a_fund_seg1", "quarterly_report_orgs", "quarterly_report_orgs_names"]
    per_year = joined.groupBy(*keys, "j_transact_year").agg(
        F.coalesce(F.sum("__to_date"), F.lit(0)).alias("to_date"), F.coalesce(F.sum("__full"), F.lit(0)).alias("full")
    )
    cur = F.col("j_transact_year") == year
    past = F.col("j_transact_year") < year
    g = per_year.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(cur, F.col("to_date"))), F.lit(0)).cast(SUM).alias("actual_to_date"),
        F.sum(F.when(past, F.col("to_date"))).alias("__hist_to_date"),
        F.sum(F.when(past, F.col("full"))).alias("__hist_full"),
        F.countDistinct(F.when(past, F.col("j_transact_year"))).alias("history_years"),
    )
    share = F.when(
        (F.col("__hist_full") != 0) & (F.col("__hist_to_date") != 0),
        F.col("__hist_to_date").cast("double") / F.col("__hist_full").cast("double"),
    )
    remainder = F.when(
        F.col("history_years") > 0,
        (F.col("__hist_full") - F.col("__hist_to_date")).cast("double") / F.col("history_years"),
    )
    actual = F.col("actual_to_date").cast("double")
    forecast = F.when(share.isNotNull(), actual / share).otherwise(actual + F.coalesce(remainder, F.lit(0.0)))
    return g.select(
        *keys,
        "actual_to_date",
        "history_years",
        share.alias("share_to_date"),
        F.round(forecast, 2).cast(T.DecimalType(38, 2)).alias("forecast_year_end"),
    )

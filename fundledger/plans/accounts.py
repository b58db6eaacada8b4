"""Account-level views: categories, budgets, adjusted actuals and key checks.

Where postings meet accounts, postings are first totalled per (org, object)
and whatever other grouping the view needs; only those partial totals are
joined to the accounts, so an account holding a large share of the postings
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.functions import measures as M
from fundledger.functions.codes import BUDGET_ENTRY, COMMITMENT, counts_as_actual
from fundledger.operators.pairing import PAIR_KEYS, account_key
from fundledger.plans import reports as R
from fundledger.sources.ledger import Ledger

ACCOUNT_CODES = ["a_org", "a_object", "a_project", "a_account_type", "a_charcode", "a_fund_seg1"]
SUM = T.DecimalType(29, 2)


def classify_accounts_monthly(ledger: Ledger) -> DataFrame:
    """Every account of the chart with its planning-report category."""
    from fundledger.functions.categories import classify_monthly

    return classify_monthly(ledger.accounts).select(*ACCOUNT_CODES, "monthly_report_orgs", "monthly_report_org_names")


def classify_accounts_quarterly(ledger: Ledger) -> DataFrame:
    """Every account of the chart with its quarterly-report category."""
    from fundledger.functions.categories import classify_quarterly

    return classify_quarterly(ledger.accounts).select(
        *ACCOUNT_CODES, "quarterly_report_orgs", "quarterly_report_orgs_names"
    )


def posting_counts(ledger: Ledger) -> DataFrame:
    """Postings per (org, object), partially aggregated."""
    return ledger.postings.groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias("postings"))


def unclassified_accounts(ledger: Ledger) -> DataFrame:
    """Accounts a report keeps but no category rule catches, with their posting counts."""
    monthly = R.planning_accounts(ledger.accounts, fund=None).filter(F.col("monthly_report_orgs").isNull())
    quarterly = R.quarterly_accounts(ledger.accounts, fund=None).filter(F.col("quarterly_report_orgs").isNull())
    both = monthly.select(F.lit("monthly").alias("rule_set"), *ACCOUNT_CODES).unionByName(
        quarterly.select(F.lit("quarterly").alias("rule_set"), *ACCOUNT_CODES)
    )
    return both.join(posting_counts(ledger), list(PAIR_KEYS), "left").select(
        "rule_set", *ACCOUNT_CODES, F.coalesce(F.col("postings"), F.lit(0)).cast("long").alias("postings")
    )


def account_budget_for_year(ledger: Ledger, year: int = 2018) -> DataFrame:
    """Current and prior budget of every reported account under the open-year rule."""
    acc = R.exclude_charcodes(R.exclude_balance_sheet(ledger.accounts), R.QUARTERLY_EXCLUDED_CHARCODES)
    cur, prior = M.quarterly_budgets(year)
    return acc.select(
        "a_org", "a_object", "a_project", "a_fund_seg1", "gp_curr_year", cur.alias("current_budget"), prior.alias("prior_budget")
    )


def planning_budgets_by_account(ledger: Ledger) -> DataFrame:
    """Current and prior budget of every planning account under the close-state rule."""
    acc = R.planning_accounts(ledger.accounts, fund=None)
    return acc.select(
        "a_org",
        "a_object",
        "a_project",
        "a_fund_seg1",
        "gp_curr_year",
        "gp_deflt_year",
        F.col("__cy_budget").alias("cy_budget3"),
        F.col("__ly_budget").alias("ly_budget2"),
    )


def capital_adjusted_actuals_by_account(
    ledger: Ledger, year: int = 2018, period: int = 13, threshold: int = M.CAPITAL_THRESHOLD
) -> DataFrame:
    """Per-account quarterly actuals, each account under its own fund, every posting counted."""
    accounts = R.quarterly_accounts(ledger.accounts, year, fund=None)
    totals = R.quarterly_account_totals(accounts, R.report_postings(ledger), year, period, threshold)
    return totals.select(
        "a_org",
        "a_object",
        "a_project",
        "a_fund_seg1",
        *[F.col(c).cast(SUM).alias(c) for c in ("cy_net_amount", "ly_net_amount", "ly_net_amount_ye")],
        *[c for c in ("quarterly_report_orgs", "quarterly_report_orgs_names", "a_account_type", "__cy_budget")],
    )


def budget_variance_by_category(ledger: Ledger, year: int = 2018) -> DataFrame:
    """How much of each category's budget has been received or spent, per fund and type."""
    acc = capital_adjusted_actuals_by_account(ledger, year)
    grouped = acc.groupBy("a_fund_seg1", "a_account_type", "quarterly_report_orgs", "quarterly_report_orgs_names").agg(
        F.coalesce(F.sum("cy_net_amount"), F.lit(0)).cast(T.DecimalType(38, 2)).alias("actual"),
        F.coalesce(F.sum("__cy_budget"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("budget"),
    )
    used = (
        F.when(F.col("a_account_type") == "R", -F.col("actual"))
        .when(F.col("a_account_type") == "E", F.col("actual"))
        .cast(T.DecimalType(38, 2))
    )
    out = grouped.withColumn("used", used)
    ratio = F.when(F.col("budget") == 0, F.lit(None).cast("double")).otherwise(
        F.col("used").cast("double") / F.col("budget").cast("double")
    )
    return out.select(
        "a_fund_seg1",
        "a_account_type",
        "quarterly_report_orgs",
        "quarterly_report_orgs_names",
        "actual",
        "budget",
        "used",
        (F.col("budget") - F.col("used")).cast(T.DecimalType(38, 2)).alias("remaining"),
        ratio.alias("used_ratio"),
    )


def top_overspent_orgs(ledger: Ledger, year: int = 2018, top: int = 20) -> DataFrame:
    """The cost centers whose expense actuals most exceed their expense budgets."""
    acc = capital_adjusted_actuals_by_account(ledger, year).filter(F.col("a_account_type") == "E")
    per_org = acc.groupBy("a_fund_seg1", "a_org").agg(
        F.coalesce(F.sum("cy_net_amount"), F.lit(0)).cast(T.DecimalType(38, 2)).alias("spent"),
        F.coalesce(F.sum("__cy_budget"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("budget"),
    )
    over = per_org.withColumn("overspend", (F.col("spent") - F.col("budget")).cast(T.DecimalType(38, 2))).filter(
        F.col("overspend") > 0
    )
    # A top-k: each partition keeps its best rows before one small merge.
    best = over.orderBy(F.col("overspend").desc(), "a_org", "a_fund_seg1").limit(top)
    from fundledger.operators.ranking import rank_small

    return rank_small(best, [F.col("overspend").desc(), F.col("a_org"), F.col("a_fund_seg1")]).select(
        "rank", "a_fund_seg1", "a_org", "spent", "budget", "overspend"
    )


def category_period_trend(ledger: Ledger, year: int = 2018, threshold: int = M.CAPITAL_THRESHOLD) -> DataFrame:
    """Period-by-period actuals of a year by fund and fine category."""
    accounts = R.quarterly_accounts(ledger.accounts, year, fund=None)
    p = R.report_postings(ledger)
    eligible = M.capital_eligible(F.col("a_object").try_cast("int"), F.lit(True), threshold)
    counted = p.filter((F.col("j_transact_year") == year) & F.col("j_transact_period").isNotNull() & eligible)
    per_key = counted.groupBy(*PAIR_KEYS, "j_transact_period").agg(
        F.sum(M.net_amount()).alias("__net"), F.count(F.lit(1)).alias("__n")
    )
    joined = accounts.filter(F.col("__fund_ok")).join(per_key, list(PAIR_KEYS), "inner")
    return joined.groupBy("a_fund_seg1", "quarterly_report_orgs", "quarterly_report_orgs_names", "j_transact_period").agg(
        F.sum("__net").cast(SUM).alias("actual"), F.sum("__n").cast("long").alias("postings")
    )


def accounts_without_postings(ledger: Ledger) -> DataFrame:
    """Accounts whose (org, object) never received a posting."""
    return ledger.accounts.join(posting_counts(ledger).select(*PAIR_KEYS), list(PAIR_KEYS), "left_anti").select(
        *ledger.accounts.columns
    )


def shared_org_object_accounts(ledger: Ledger) -> DataFrame:
    """(org, object) pairs held by several accounts, with their projects and postings."""
    shared = ledger.accounts.groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_set("a_project")).alias("projects")
    ).filter(F.col("accounts") > 1)
    return shared.join(posting_counts(ledger), list(PAIR_KEYS), "left").select(
        *PAIR_KEYS,
        F.col("accounts").cast("long"),
        "projects",
        F.coalesce(F.col("postings"), F.lit(0)).cast("long").alias("postings"),
    )


def concat_key_collisions(ledger: Ledger) -> DataFrame:
    """Account and posting codes that match only when org and object are glued together."""
    acc = ledger.accounts.select(*PAIR_KEYS).distinct().withColumn("__k", account_key(F.col("a_org"), F.col("a_object")))
    post = posting_counts(ledger).withColumn("__k", account_key(F.col("a_org"), F.col("a_object")))
    j = acc.alias("a").join(post.alias("p"), "__k").filter(
        (F.col("a.a_org") != F.col("p.a_org")) | (F.col("a.a_object") != F.col("p.a_object"))
    )
    return j.select(
        F.col("a.a_org").alias("account_org"),
        F.col("a.a_object").alias("account_object"),
        F.col("p.a_org").alias("posting_org"),
        F.col("p.a_object").alias("posting_object"),
        F.col("p.postings").cast("long").alias("postings"),
    )


def orphan_postings(ledger: Ledger) -> DataFrame:
    """Postings to an (org, object) that no account has."""
    keys = ledger.accounts.select(*PAIR_KEYS).distinct()
    return ledger.postings.join(keys, list(PAIR_KEYS), "left_anti").select(*ledger.gl_detail.columns)


def account_postings_enriched(ledger: Ledger) -> DataFrame:
    """Every posting with the attributes of each account it belongs to.

    Postings are the preserved side of the outer join, so adaptive execution
    may split a skewed posting partition; the account side is small per key.
    """
    acc = ledger.accounts.select(*PAIR_KEYS, "a_project", "a_account_type", "a_charcode", "a_fund_seg1")
    p = ledger.postings.select(
        "j_jnl_number",
        "j_jnl_line",
        "a_org",
        "a_object",
        "j_transact_year",
        "j_transact_period",
        "j_jnl_source",
        M.net_amount().alias("net_amount"),
        "j_post_dt",
    )
    return p.join(acc, list(PAIR_KEYS), "left").select(
        "j_jnl_number",
        "j_jnl_line",
        "a_org",
        "a_object",
        "j_transact_year",
        "j_transact_period",
        "j_jnl_source",
        "net_amount",
        "j_post_dt",
        "a_project",
        "a_account_type",
        "a_charcode",
        "a_fund_seg1",
    )


def fund_net_position_by_year(ledger: Ledger) -> DataFrame:
    """Actual revenues, expenses and surplus per fund and fiscal year."""
    acc = ledger.accounts.filter(F.col("a_account_type").isin("R", "E") & ~F.col("a_charcode").isin("00"))
    p = R.report_postings(ledger).filter(counts_as_actual(F.col("j_jnl_source")))
    per_key = p.groupBy(*PAIR_KEYS, "j_transact_year").agg(F.sum(M.net_amount()).alias("__net"), F.count(F.lit(1)).alias("__n"))
    j = acc.select(*PAIR_KEYS, "a_fund_seg1", "a_account_type").join(per_key, list(PAIR_KEYS), "inner")
    zero = F.lit(0).cast(SUM)
    g = j.groupBy("a_fund_seg1", "j_transact_year").agg(
        F.coalesce(F.sum(F.when(F.col("a_account_type") == "R", F.col("__net"))), zero).cast(SUM).alias("revenue_net"),
        F.coalesce(F.sum(F.when(F.col("a_account_type") == "E", F.col("__net"))), zero).cast(SUM).alias("expense_net"),
    )
    return g.withColumn("surplus", (-F.col("revenue_net") - F.col("expense_net")).cast(T.DecimalType(30, 2)))


def trial_balance_by_fund_period(ledger: Ledger) -> DataFrame:
    """Debit and credit totals of all postings per fund and fiscal period."""
    p = ledger.postings
    both = F.col("j_debit_amount").isNotNull() & F.col("j_credit_amount").isNotNull()
    per_key = p.groupBy(*PAIR_KEYS, "j_transact_year", "j_transact_period").agg(
        F.sum("j_debit_amount").alias("__d"),
        F.sum("j_credit_amount").alias("__c"),
        F.sum(F.when(both, M.net_amount())).alias("__net"),
        F.count(F.lit(1)).alias("__n"),
    )
    funds = ledger.accounts.select(*PAIR_KEYS, "a_fund_seg1").distinct()
    j = per_key.join(funds, list(PAIR_KEYS), "left")
    return j.groupBy("a_fund_seg1", "j_transact_year", "j_transact_period").agg(
        F.sum("__d").cast(T.DecimalType(28, 2)).alias("total_debit"),
        F.sum("__c").cast(T.DecimalType(28, 2)).alias("total_credit"),
        F.sum("__net").cast(SUM).alias("net_amount"),
        F.sum("__n").cast("long").alias("postings"),
    )


SOURCE_MIX = (
    ("api_net", ("API",)),
    ("crp_net", ("CRP",)),
    ("gen_net", ("GEN",)),
    ("pac_net", ("PAC",)),
    ("paj_net", ("PAJ",)),
    ("commitment_net", COMMITMENT),
    ("budget_net", BUDGET_ENTRY),
)


def source_mix_by_fund(ledger: Ledger) -> DataFrame:
    """Net amounts per fund and year, one column per kind of journal source."""
    p = ledger.postings
    src = F.col("j_jnl_source")
    kind = None
    for name, codes in SOURCE_MIX:
        kind = F.when(src.isin(*codes), F.lit(name)) if kind is None else kind.when(src.isin(*codes), F.lit(name))
    kind = kind.otherwise(F.lit("other_net"))
    per_key = p.groupBy(*PAIR_KEYS, "j_transact_year", kind.alias("__kind")).agg(F.sum(M.net_amount()).alias("__net"))
    acc = ledger.accounts.select(*PAIR_KEYS, "a_fund_seg1")
    j = per_key.join(acc, list(PAIR_KEYS), "left")
    zero = F.lit(0).cast(SUM)
    names = [n for n, _ in SOURCE_MIX] + ["other_net"]
    return j.groupBy("a_fund_seg1", "j_transact_year").agg(
        *[F.coalesce(F.sum(F.when(F.col("__kind") == n, F.col("__net"))), zero).cast(SUM).alias(n) for n in names]
    )


def capital_gen_reversals(ledger: Ledger, threshold: int = M.CAPITAL_THRESHOLD) -> DataFrame:
    """Generated entries on capital and debt objects, per fund, account and year."""
    acc = R.exclude_charcodes(R.exclude_balance_sheet(ledger.accounts), R.QUARTERLY_EXCLUDED_CHARCODES)
    acc = acc.filter(F.col("a_object").cast("int") >= threshold).select(*PAIR_KEYS, "a_fund_seg1")
    gen = ledger.postings.filter(F.col("j_jnl_source") == "GEN")
    per_key = gen.groupBy(*PAIR_KEYS, "j_transact_year").agg(F.count(F.lit(1)).alias("__n"), F.sum(M.net_amount()).alias("__net"))
    j = acc.join(per_key, list(PAIR_KEYS), "inner")
    return j.groupBy("a_fund_seg1", "a_org", "a_object", "j_transact_year").agg(
        F.sum("__n").cast("long").alias("postings"), F.sum("__net").cast(SUM).alias("net")
    )


# Plain-SQL statements of the views above (DuckDB, over the raw tables), used
# to test the DataFrame plans.
_M = """(SELECT rtrim(a_org) AS a_org, rtrim(a_object) AS a_object, rtrim(a_project) AS a_project,
  rtrim(a_account_type) AS a_account_type, rtrim(a_charcode) AS a_charcode, rtrim(a_fund_seg1) AS a_fund_seg1,
  gp_curr_year, gp_deflt_year, d_cy_revised_bud, d_ly1_rev_bud, d_ny_rev_bud, d_bud_ny_level5 FROM gl_master)"""
_D = """(SELECT j_jnl_number, j_jnl_line, rtrim(a_org) AS a_org, rtrim(a_object) AS a_object, j_transact_year,
  j_transact_period, rtrim(j_jnl_source) AS j_jnl_source, j_debit_amount, j_credit_amount, j_post_dt, j_desc,
  j_debit_amount - j_credit_amount AS net FROM gl_detail)"""
_ACTUAL = "(j_jnl_source IS NOT NULL AND j_jnl_source NOT IN ('COE','COM','POE','POM','POL','COL','BUA','BUC'))"

ACCOUNT_BUDGET_FOR_YEAR_SQL = f"""
SELECT a_org, a_object, a_project, a_fund_seg1, gp_curr_year,
  CAST(CASE WHEN 2018 - gp_curr_year = 1 THEN d_ny_rev_bud WHEN 2018 - gp_curr_year = 0 THEN d_cy_revised_bud
            WHEN 2018 - gp_curr_year = -1 THEN d_ly1_rev_bud ELSE 0 END AS DECIMAL(18,2)),
  CAST(CASE WHEN 2017 - gp_curr_year = 1 THEN d_ny_rev_bud WHEN 2017 - gp_curr_year = 0 THEN d_cy_revised_bud
            WHEN 2017 - gp_curr_year = -1 THEN d_ly1_rev_bud ELSE 0 END AS DECIMAL(18,2))
FROM {_M} WHERE a_account_type <> 'B' AND a_charcode NOT IN ('00')"""

PLANNING_BUDGETS_BY_ACCOUNT_SQL = f"""
SELECT a_org, a_object, a_project, a_fund_seg1, gp_curr_year, gp_deflt_year,
  CAST(CASE WHEN gp_curr_year <> gp_deflt_year THEN d_bud_ny_level5 WHEN gp_curr_year = gp_deflt_year THEN d_cy_revised_bud ELSE 0 END AS DECIMAL(18,2)),
  CAST(CASE WHEN gp_curr_year <> gp_deflt_year THEN d_cy_revised_bud WHEN gp_curr_year = gp_deflt_year THEN d_ly1_rev_bud ELSE 0 END AS DECIMAL(18,2))
FROM {_M} WHERE a_account_type <> 'B' AND a_charcode NOT IN ('00', 'BF', 'FB')"""

ACCOUNTS_WITHOUT_POSTINGS_SQL = f"""
SELECT * FROM {_M} m WHERE NOT EXISTS (SELECT 1 FROM {_D} d WHERE d.a_org = m.a_org AND d.a_object = m.a_object)"""

ORPHAN_POSTINGS_SQL = f"""
SELECT * EXCLUDE (net) FROM {_D} d WHERE NOT EXISTS (SELECT 1 FROM {_M} m WHERE d.a_org = m.a_org AND d.a_object = m.a_object)"""

SHARED_ORG_OBJECT_ACCOUNTS_SQL = f"""
WITH s AS (SELECT a_org, a_object, count(*) AS accounts, list_sort(list(DISTINCT a_project)) AS projects
           FROM {_M} GROUP BY ALL HAVING count(*) > 1),
p AS (SELECT a_org, a_object, count(*) AS n FROM {_D} GROUP BY ALL)
SELECT s.a_org, s.a_object, s.accounts, s.projects, coalesce(p.n, 0)
FROM s LEFT JOIN p USING (a_org, a_object)"""

CONCAT_KEY_COLLISIONS_SQL = f"""
WITH a AS (SELECT DISTINCT a_org, a_object FROM {_M}),
p AS (SELECT a_org, a_object, count(*) AS n FROM {_D} GROUP BY ALL)
SELECT a.a_org, a.a_object, p.a_org, p.a_object, p.n
FROM a JOIN p ON a.a_org || a.a_object = p.a_org || p.a_object
WHERE a.a_org <> p.a_org OR a.a_object <> p.a_object"""

TRIAL_BALANCE_BY_FUND_PERIOD_SQL = f"""
WITH f AS (SELECT DISTINCT a_org, a_object, a_fund_seg1 FROM {_M})
SELECT f.a_fund_seg1, d.j_transact_year, d.j_transact_period,
  CAST(sum(d.j_debit_amount) AS DECIMAL(28,2)), CAST(sum(d.j_credit_amount) AS DECIMAL(28,2)),
  CAST(sum(d.net) AS DECIMAL(29,2)), count(*)
FROM {_D} d LEFT JOIN f USING (a_org, a_object) GROUP BY ALL"""

FUND_NET_POSITION_BY_YEAR_SQL = f"""
SELECT m.a_fund_seg1, d.j_transact_year,
  CAST(coalesce(sum(d.net) FILTER (WHERE m.a_account_type = 'R'), 0) AS DECIMAL(29,2)) AS r,
  CAST(coalesce(sum(d.net) FILTER (WHERE m.a_account_type = 'E'), 0) AS DECIMAL(29,2)) AS e,
  CAST(-coalesce(sum(d.net) FILTER (WHERE m.a_account_type = 'R'), 0) - coalesce(sum(d.net) FILTER (WHERE m.a_account_type = 'E'), 0) AS DECIMAL(30,2))
FROM {_M} m JOIN {_D} d USING (a_org, a_object)
WHERE m.a_account_type IN ('R', 'E') AND m.a_charcode NOT IN ('00') AND {_ACTUAL}
GROUP BY ALL"""

SOURCE_MIX_BY_FUND_SQL = f"""
WITH j AS (SELECT m.a_fund_seg1, d.* FROM {_D} d LEFT JOIN {_M} m USING (a_org, a_object))
SELECT a_fund_seg1, j_transact_year,
  CAST(coalesce(sum(net) FILTER (WHERE j_jnl_source = 'API'), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(net) FILTER (WHERE j_jnl_source = 'CRP'), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(net) FILTER (WHERE j_jnl_source = 'GEN'), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(net) FILTER (WHERE j_jnl_source = 'PAC'), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(net) FILTER (WHERE j_jnl_source = 'PAJ'), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(net) FILTER (WHERE j_jnl_source IN ('POE','POM','POL','COE','COM','COL')), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(net) FILTER (WHERE j_jnl_source IN ('BUA','BUC')), 0) AS DECIMAL(29,2)),
  CAST(coalesce(sum(net) FILTER (WHERE j_jnl_source IS NULL OR j_jnl_source NOT IN
       ('API','CRP','GEN','PAC','PAJ','POE','POM','POL','COE','COM','COL','BUA','BUC')), 0) AS DECIMAL(29,2))
FROM j GROUP BY ALL"""

CAPITAL_GEN_REVERSALS_SQL = f"""
SELECT m.a_fund_seg1, m.a_org, m.a_object, d.j_transact_year, count(*), CAST(sum(d.net) AS DECIMAL(29,2))
FROM {_M} m JOIN {_D} d USING (a_org, a_object)
WHERE m.a_account_type <> 'B' AND m.a_charcode NOT IN ('00') AND CAST(m.a_object AS INTEGER) >= 640000
  AND d.j_jnl_source = 'GEN'
GROUP BY ALL"""

ACCOUNT_POSTINGS_ENRICHED_SQL = f"""
SELECT d.j_jnl_number, d.j_jnl_line, d.a_org, d.a_object, d.j_transact_year, d.j_transact_period, d.j_jnl_source,
  CAST(d.net AS DECIMAL(19,2)), d.j_post_dt, m.a_project, m.a_account_type, m.a_charcode, m.a_fund_seg1
FROM {_D} d LEFT JOIN {_M} m ON d.a_org = m.a_org AND d.a_object = m.a_object"""

"""Checks of the ledger against what is reported, paid and still to spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.functions import measures as M
from fundledger.functions.codes import BUDGET_ENTRY, CONTRACT, GENERATED, INVOICE, NON_ACTUAL, PURCHASE_ORDER, counts_as_actual
from fundledger.functions.categories import classify_monthly, classify_quarterly
from fundledger.operators.pairing import PAIR_KEYS
from fundledger.plans import reports as R
from fundledger.plans.ingest import ingest_postings
from fundledger.plans.postings import latest_versions
from fundledger.plans.vendors import vendor_identity_clusters
from fundledger.sources.ledger import Ledger

SUM = T.DecimalType(29, 2)
WIDE = T.DecimalType(38, 2)
BUDGETS = T.DecimalType(28, 2)


def ledger_to_report_bridge(ledger: Ledger, threshold: int = M.CAPITAL_THRESHOLD) -> DataFrame:
    """Every posting of a year under the one reason why it is left out of the quarterly statement, or how it is in it.

    Copies and versions are told apart in one shuffle by entry and line.  Then
    postings that must share a fate are totalled by cost center and object, and
    only these totals meet the accounts: shared accounts don't multiply postings,
    and an account with very many of them adds a few rows.
    """
    source, period = F.col("j_jnl_source"), F.col("j_transact_period")
    line = ["j_jnl_number", "j_jnl_line"]
    facts = {
        "_source": F.when(source.isNull(), "no_source").when(source.isin(*NON_ACTUAL), "commitment_or_budget").when(source == GENERATED, "generated").otherwise("actual"),
        "_no_period": period.isNull() | (period > 13),
        "net": M.net_amount(),
    }
    rows = ledger.postings.repartition(*line).withColumns(facts).select(*line, "j_post_dt", *PAIR_KEYS, "j_transact_year", *facts)
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    newest = F.max("j_post_dt").over(Window.partitionBy(*line))
    # The first copy and the others, as a copy number and how many rows it stands for.
    part = lambda again, n: F.struct(F.lit(again).alias("again"), n.cast("long").alias("n"))
    parts = F.array(part(False, F.lit(1)), part(True, F.col("_copies") - 1))
    rows = rows.withColumn("_old", F.col("j_post_dt") < newest).withColumn("_part", F.explode(parts)).filter("_part.n > 0")
    alike = [*PAIR_KEYS, "j_transact_year", "_source", "_no_period", F.col("net").isNull().alias("_no_amount"), F.col("_part.again").alias("_again"), "_old"]
    totals = rows.groupBy(*alike).agg(F.sum("_part.n").alias("postings"), F.sum(F.col("net") * F.col("_part.n")).cast(SUM).alias("net"))

    kept = F.coalesce((F.col("a_account_type") != "B") & ~F.col("a_charcode").isin(*R.QUARTERLY_EXCLUDED_CHARCODES), F.lit(False))
    accounts = classify_quarterly(ledger.accounts).groupBy(*PAIR_KEYS).agg(
        F.count(F.when(kept, 1)).alias("_kept"), F.count(F.when(kept, F.col("quarterly_report_orgs"))).alias("_with_category")
    )
    capital = (F.col("_source") == "generated") & (F.col("a_object").try_cast("int") >= threshold)
    fate = (
        F.when(F.col("_kept").isNull(), "no_account")
        .when(F.col("_kept") == 0, "not_reported")
        .when(F.col("_source").isin("no_source", "commitment_or_budget"), F.col("_source"))
        .when(capital, "capital_reversal")
        .when(F.col("_no_period"), "no_period")
        .when(F.col("_no_amount"), "no_amount")
        .when(F.col("_again"), "double_load")
        .when(F.col("_old"), "old_version")
        .when(F.col("_kept") > 1, "shared_account")
        .when(F.col("_with_category") == 0, "no_category")
        .otherwise("reported")
    )
    fated = totals.join(accounts, list(PAIR_KEYS), "left").groupBy("j_transact_year", fate.alias("fate"))
    return fated.agg(F.sum("postings").alias("postings"), F.sum("net").cast(SUM).alias("net"))


def _vendor_key(number: Column) -> Column:
    """A vendor number as typed by hand: trailing spaces and leading zeros don't count."""
    return F.regexp_replace(F.rtrim(number), "^0+", "")


def duplicate_payment_candidates(ledger: Ledger, gap: int = 30) -> DataFrame:
    """Equal amounts paid to one business at most ``gap`` days apart, as runs of two or more payments.

    Vendor numbers of one business count as one vendor (see
    :func:`vendor_identity_clusters`).  Payments are joined by day first, so the
    run of a very common amount is followed over days, not over payments.
    """
    paid = ledger.transactions.filter((F.col("jl_source_code") == INVOICE) & (F.col("jl_transaction_amt") > 0) & F.col("jl_jnl_ref1").isNotNull())
    clusters = vendor_identity_clusters(ledger).groupBy(_vendor_key(F.col("a_vendor_number")).alias("_key")).agg(F.min("cluster_id").alias("_cluster"))
    # By reference, amount and day there are far fewer rows than payments.
    days = paid.groupBy(_vendor_key(F.col("jl_jnl_ref1")).alias("_key"), F.col("jl_transaction_amt").alias("amount"), F.to_date("jl_effective_dt").alias("day"))
    days = days.agg(F.count(F.lit(1)).alias("payments"), F.collect_set("a_project").alias("projects")).join(clusters, "_key", "left")
    vendor = F.coalesce("_cluster", "_key").alias("vendor_id")
    days = days.groupBy(vendor, "amount", "day").agg(F.sum("payments").alias("payments"), F.flatten(F.collect_list("projects")).alias("projects"))

    in_order = Window.partitionBy("vendor_id", "amount").orderBy("day")
    starts = F.datediff("day", F.lag("day").over(in_order)) > gap
    runs = days.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn("_run", F.sum("_starts").over(in_order))
    found = runs.groupBy("vendor_id", "amount", "_run").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum("payments").alias("payments"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("projects")))).alias("projects"),
    )
    excess = (F.col("amount") * (F.col("payments") - 1)).cast(WIDE)
    return found.filter("payments > 1").drop("_run").withColumn("excess", excess)


def available_budget(ledger: Ledger, year: int = 2019, threshold: int = M.CAPITAL_THRESHOLD) -> DataFrame:
    """What each cost center can still spend per object: budget less spending and open orders and contracts.

    Accounts that share a cost center and object are taken together, and each
    posting counts once for them.  Generated entries on capital objects, from
    ``threshold`` up, reverse spending and are left out.
    """
    keys, source, zero = list(PAIR_KEYS), F.col("j_jnl_source"), F.lit(0)
    accounts = R.exclude_charcodes(ledger.accounts.filter("a_account_type = 'E'"), R.QUARTERLY_EXCLUDED_CHARCODES)
    budgets = accounts.groupBy(*keys).agg(F.coalesce(F.sum(M.quarterly_budgets(year)[0]), zero).cast(T.DecimalType(28, 2)).alias("budget"))
    reversal = (source == GENERATED) & F.coalesce(F.col("a_object").try_cast("int") >= threshold, F.lit(False))
    kinds = {
        "spent": source.isNotNull() & ~source.isin(*PURCHASE_ORDER, *CONTRACT, *BUDGET_ENTRY) & ~reversal,
        "purchase_orders": source.isin(*PURCHASE_ORDER),
        "contracts": source.isin(*CONTRACT),
    }
    totals = ledger.postings.filter(F.col("j_transact_year") == year).groupBy(*keys).agg(*(F.sum(F.when(c, M.net_amount())).alias(n) for n, c in kinds.items()))
    both = budgets.join(totals, keys, "left").withColumns({n: F.coalesce(n, zero).cast(SUM) for n in kinds})
    available = F.col("budget") - F.col("spent") - F.col("purchase_orders") - F.col("contracts")
    return both.select(*keys, "budget", *kinds, available.cast(WIDE).alias("available"))


def cash_flow_statement(ledger: Ledger, cash_object: str = "111100") -> DataFrame:
    """Each fund's yearly change in cash, by the accounts on the other side of the journal entries.

    Counts clean postings in their latest version that are actuals.  The row without
    an object is what the others leave unexplained, as in entries between funds.  Entries are
    totalled by object first, so that a very long entry has few rows when its cash is looked up.
    """
    latest = latest_versions(ingest_postings(ledger)).filter(counts_as_actual(F.col("j_jnl_source")))
    keys, is_cash = ["fund", "j_transact_year"], F.col("a_object") == cash_object
    entries = latest.groupBy("j_jnl_number", F.substring("a_org", 1, 3).alias("fund"), "j_transact_year", "a_object")
    entries = entries.agg(F.sum(-M.net_amount()).cast(WIDE).alias("received"))
    with_cash = F.max(is_cash).over(Window.partitionBy("j_jnl_number", *keys))
    flows = entries.withColumn("_cash", with_cash).filter("_cash").groupBy(*keys, "a_object").agg(F.sum("received").cast(WIDE).alias("cash_flow"))
    # All postings of the counted entries add up to 0 unless some side is missing.
    rest = flows.groupBy(*keys).agg((-F.sum("cash_flow")).cast(WIDE).alias("cash_flow"))
    return flows.filter(~is_cash).unionByName(rest.select(*keys, F.lit(None).cast("string").alias("a_object"), "cash_flow"))


def report_reconciliation(ledger: Ledger, year: int = 2019, period: int = 3, threshold: int = M.CAPITAL_THRESHOLD) -> DataFrame:
    """Actuals and budgets of the planning and the quarterly report side by side, by the categories of both.

    Each account counts with all postings of its cost center and object.  Only these
    postings' totals meet the accounts.
    """
    actual = M.ytd_actual(year, period)
    totals = ledger.postings.groupBy(*PAIR_KEYS).agg(
        F.sum(actual).alias("_actual"), F.sum(F.when(F.col("j_jnl_source") == GENERATED, actual)).alias("_generated")
    )
    planned = F.coalesce(~F.col("a_charcode").isin(*R.PLANNING_EXCLUDED_CHARCODES), F.lit(False))
    accounts = classify_monthly(R.quarterly_accounts(ledger.accounts, year, fund=None)).withColumns(
        {"in_planning": planned, "_planned": M.planning_budgets()[0]}
    )
    # The quarterly report leaves out generated entries that reverse capital spending.
    reversed_ = F.when(F.col("__object_int") < threshold, 0).otherwise(F.coalesce("_generated", F.lit(0)))
    categories = ("monthly_report_orgs", "monthly_report_org_names", "quarterly_report_orgs", "quarterly_report_orgs_names")
    total = lambda value, kind, name: F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)
    return accounts.join(totals, list(PAIR_KEYS), "left").groupBy("a_fund_seg1", "in_planning", *categories).agg(
        F.count(F.lit(1)).alias("accounts"),
        total(F.when(planned, F.col("_actual")), WIDE, "planning_actual"),
        total(F.when(F.col("__fund_ok"), F.col("_actual") - reversed_), WIDE, "quarterly_actual"),
        total(F.when(planned, F.col("_planned")), BUDGETS, "planning_budget"),
        total("__cy_budget", BUDGETS, "quarterly_budget"),
    )


# Plain-SQL statements of the jobs above (DuckDB, over the raw tables), used to test them.
AVAILABLE_BUDGET_SQL = """
WITH m AS (
  SELECT rtrim(a_org) AS a_org, rtrim(a_object) AS a_object,
    CASE 2019 - gp_curr_year WHEN 1 THEN d_ny_rev_bud WHEN 0 THEN d_cy_revised_bud WHEN -1 THEN d_ly1_rev_bud ELSE 0 END AS budget
  FROM gl_master WHERE rtrim(a_account_type) = 'E' AND rtrim(a_charcode) <> '00'),
b AS (SELECT a_org, a_object, coalesce(sum(budget), 0) AS budget FROM m GROUP BY ALL),
d AS (
  SELECT rtrim(a_org) AS a_org, rtrim(a_object) AS a_object, rtrim(j_jnl_source) AS src, j_debit_amount - j_credit_amount AS net
  FROM gl_detail WHERE j_transact_year = 2019),
t AS (
  SELECT b.a_org, b.a_object, any_value(budget) AS budget,
    coalesce(sum(net) FILTER (src NOT IN ('POE','POM','POL','COE','COM','COL','BUA','BUC') AND NOT (src = 'GEN' AND b.a_object >= '640000')), 0) AS spent,
    coalesce(sum(net) FILTER (src IN ('POE','POM','POL')), 0) AS purchase_orders,
    coalesce(sum(net) FILTER (src IN ('COE','COM','COL')), 0) AS contracts
  FROM b LEFT JOIN d USING (a_org, a_object) GROUP BY ALL)
SELECT a_org, a_object, CAST(budget AS DECIMAL(28,2)), CAST(spent AS DECIMAL(29,2)), CAST(purchase_orders AS DECIMAL(29,2)),
  CAST(contracts AS DECIMAL(29,2)), CAST(budget - spent - purchase_orders - contracts AS DECIMAL(38,2)) FROM t"""

CASH_FLOW_STATEMENT_SQL = """
WITH v AS (
  SELECT j_jnl_number, left(rtrim(a_org), 3) AS fund, j_transact_year, rtrim(a_object) AS a_object, rtrim(j_jnl_source) AS src,
    j_credit_amount - j_debit_amount AS received, row_number() OVER (PARTITION BY j_jnl_number, j_jnl_line ORDER BY j_post_dt DESC) AS r
  FROM gl_detail WHERE j_transact_period BETWEEN 1 AND 13 AND j_debit_amount IS NOT NULL AND j_credit_amount IS NOT NULL),
c AS (SELECT * FROM v WHERE r = 1 AND src NOT IN ('COE','COM','COL','POE','POM','POL','BUA','BUC')),
p AS (SELECT * FROM c SEMI JOIN (SELECT * FROM c WHERE a_object = '111100') k USING (j_jnl_number, fund, j_transact_year))
SELECT fund, j_transact_year, a_object, CAST(sum(received) AS DECIMAL(38,2)) FROM p WHERE a_object <> '111100' GROUP BY ALL
UNION ALL
SELECT fund, j_transact_year, NULL, CAST(-sum(received) AS DECIMAL(38,2)) FROM p GROUP BY ALL"""

"""The three reports: department planning, quarterly financial, project detail.

Both ledger reports attach every posting to every account of equal cost
center and object (the account's project is not part of the match), keep an
account without postings as one row, number each account's rows, put an
account's budget on its first row only, and drop duplicate rows.  They differ
in their account filters, their categories, their budget rule and in how a
posting qualifies as an actual.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundledger.functions import measures as M
from fundledger.functions.categories import classify_monthly, classify_quarterly
from fundledger.functions.codes import NON_ACTUAL, code_as_int
from fundledger.operators.pairing import (
    PAIR_KEYS,
    POSTING_ORDER,
    ROWS_PER_TASK,
    YEAR,
    bucket_offsets,
    collect_hot_years,
    distinct_where_shared,
    key_sizes,
    number_account_rows,
    pair_postings,
    range_cells,
    shared_keys,
    unposted_accounts,
)
from fundledger.sources.ledger import Ledger, lit_timestamp, trimmed

ACCOUNT_KEYS = ("a_org", "a_object", "a_project")
POSTING_COLUMNS = (
    "a_org",
    "a_object",
    "j_transact_year",
    "j_transact_period",
    "j_jnl_source",
    "j_debit_amount",
    "j_credit_amount",
    *POSTING_ORDER,
)

PLANNING_COLUMNS = (
    "row1",
    "row2",
    "cy_net_amount",
    "ly_net_amount",
    "cy_budget3",
    "ly_budget2",
    "a_account_type",
    "a_fund_seg1",
    "a_org",
    "a_object",
    "a_charcode",
    "j_transact_year",
    "gp_deflt_year",
    "monthly_report_orgs",
    "monthly_report_org_names",
)

QUARTERLY_COLUMNS = (
    "row1",
    "row2",
    "cy_net_amount",
    "ly_net_amount",
    "ly_net_amount_ye",
    "current_year_budget",
    "prior_year_budget",
    "j_jnl_source",
    "a_account_type",
    "a_fund_seg1",
    "a_org",
    "a_object",
    "a_charcode",
    "j_transact_year",
    "gp_deflt_year",
    "quarterly_report_orgs",
    "quarterly_report_orgs_names",
)

PROJECT_COLUMNS = (
    "a_project",
    "project_budget",
    "project_actual",
    "transaction_description",
    "jl_effective_dt",
    "jl_source_code",
    "jl_gl_obj",
    "a_object_desc",
    "a_vendor_name",
    "ma_project_title",
)

# Description the project listing prints for balances carried over from the
# former accounting system, and the listing's default cut-off dates.
CARRIED_FORWARD_LABEL = "Prior Year Balance from Springbrook"
PROJECT_AS_OF = dt.datetime(2018, 12, 31)
PROJECT_CUTOVER = dt.datetime(2017, 12, 31)

PLANNING_EXCLUDED_CHARCODES = ("00", "BF", "FB")
QUARTERLY_EXCLUDED_CHARCODES = ("00",)


# ---------------------------------------------------------------- accounts


def exclude_balance_sheet(accounts: DataFrame) -> DataFrame:
    """Drop balance-sheet accounts (type ``B``) and accounts without a type."""
    return accounts.filter(F.col("a_account_type") != "B")


def exclude_charcodes(accounts: DataFrame, codes) -> DataFrame:
    """Drop accounts whose character code is listed, and those without one."""
    return accounts.filter(~F.col("a_charcode").isin(*codes))


def filter_fund(accounts: DataFrame, fund: str) -> DataFrame:
    """Keep one fund, compared as text."""
    return accounts.filter(F.col("a_fund_seg1") == F.lit(str(fund)))


def planning_accounts(accounts: DataFrame, fund: str | None = "101") -> DataFrame:
    """Accounts the planning report keeps, classified, with both budgets."""
    kept = exclude_charcodes(exclude_balance_sheet(accounts), PLANNING_EXCLUDED_CHARCODES)
    if fund is not None:
        kept = filter_fund(kept, fund)
    cy, ly = M.planning_budgets()
    return classify_monthly(kept).withColumn("__cy_budget", cy).withColumn("__ly_budget", ly)


def quarterly_accounts(accounts: DataFrame, year: int = 2018, fund: str | int | None = 104) -> DataFrame:
    """Accounts the quarterly report keeps (all funds), classified, with budgets.

    ``__fund_ok`` tells whether the account's actuals count: its fund equals
    ``fund`` as an integer, or, with ``fund=None``, always (each account
    measured under its own fund).
    """
    kept = exclude_charcodes(exclude_balance_sheet(accounts), QUARTERLY_EXCLUDED_CHARCODES)
    cur, prior = M.quarterly_budgets(year)
    fund_int = code_as_int(F.col("a_fund_seg1"))
    fund_ok = fund_int.isNotNull() if fund is None else (fund_int == F.lit(int(fund)))
    return (
        classify_quarterly(kept)
        .withColumn("__cy_budget", cur)
        .withColumn("__ly_budget", prior)
        .withColumn("__fund_ok", fund_ok)
        .withColumn("__object_int", code_as_int(F.col("a_object")))
    )


def fund_accounts(ledger: Ledger, fund: str | None) -> DataFrame:
    """Trimmed accounts, narrowed at the scan to codes starting with ``fund``.

    The prefix test is implied by the exact test on the trimmed code, which
    callers still apply, and can be pushed into the Parquet reader.
    """
    raw = ledger.gl_master
    if fund is not None:
        raw = raw.filter(F.col("a_fund_seg1").startswith(str(fund)))
    return trimmed(raw, "gl_master")


def with_shared_flag(accounts: DataFrame) -> DataFrame:
    """Flag accounts whose (org, object) another account of the same set holds."""
    shared = shared_keys(accounts).select(*PAIR_KEYS, F.lit(True).alias("__shared"))
    return accounts.join(shared, list(PAIR_KEYS), "left").withColumn(
        "__shared", F.coalesce(F.col("__shared"), F.lit(False))
    )


def report_postings(ledger: Ledger) -> DataFrame:
    return ledger.postings.select(*POSTING_COLUMNS)


# ------------------------------------------------------- posting-level rows


DETECT = "detect"


def _numbered_rows(accounts: DataFrame, postings: DataFrame, rows_per_task: int, hot=DETECT) -> DataFrame:
    """Accounts paired with postings and numbered, plus unposted accounts as row 1.

    The hot keys are found first; their list is small (at most the years
    times total rows / ``rows_per_task``) and is taken to the driver.  With no
    hot key the plan is one join and one window per account; otherwise hot
    keys are split into buckets.  A caller that already knows no key is hot
    passes ``hot=None``.
    """
    sizes = key_sizes(postings)
    if hot == DETECT:
        hot = collect_hot_years(sizes, rows_per_task)
    if hot is None:
        paired = postings.join(accounts, list(PAIR_KEYS), "inner").withColumn("__bucket", F.lit(0).cast("long"))
        numbered = number_account_rows(paired, None, ACCOUNT_KEYS)
    else:
        cells = range_cells(postings, hot)
        paired = pair_postings(accounts, postings, hot, cells)
        numbered = number_account_rows(paired, bucket_offsets(hot, cells), ACCOUNT_KEYS)
    lonely = unposted_accounts(accounts, sizes).withColumns(
        {"row1": F.lit(1).cast("long"), "row2": F.lit(1).cast("long")}
    )
    return numbered.unionByName(lonely, allowMissingColumns=True)


def financial_planning_rows(
    accounts: DataFrame, postings: DataFrame, year: int, period: int, rows_per_task: int
) -> DataFrame:
    """Numbered planning rows with their measures, before the distinct step."""
    rows = _numbered_rows(accounts, postings, rows_per_task)
    net = M.net_amount()
    cy_b = M.once_per_account(F.col("__cy_budget"), F.col("row2"))
    ly_b = M.once_per_account(F.col("__ly_budget"), F.col("row2"))
    return rows.select(
        "row1",
        "row2",
        M.ytd_actual(year, period, net).alias("cy_net_amount"),
        M.prior_ytd_actual(year, period, net).alias("ly_net_amount"),
        cy_b.alias("cy_budget3"),
        ly_b.alias("ly_budget2"),
        *PLANNING_COLUMNS[6:],
        "__shared",
    )


def financial_planning_report(
    ledger: Ledger,
    year: int = 2019,
    period: int = 3,
    fund: str | None = "101",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Department planning report: posting-level year-to-date actuals and budgets.

    Accounts of ``fund`` (text), without balance-sheet, depreciation and
    fund-balance accounts; broad categories; budgets by the close-state rule.
    ``fund=None`` runs every fund at once (each account's fund is its own).
    """
    accounts = with_shared_flag(planning_accounts(fund_accounts(ledger, fund), fund))
    rows = financial_planning_rows(accounts, report_postings(ledger), year, period, rows_per_task)
    return distinct_where_shared(rows, "__shared").select(*PLANNING_COLUMNS)


def quarterly_rows(
    accounts: DataFrame,
    postings: DataFrame,
    year: int,
    period: int,
    threshold: int,
    rows_per_task: int,
    hot=DETECT,
) -> DataFrame:
    rows = _numbered_rows(accounts, postings, rows_per_task, hot)
    net = M.net_amount()
    eligible = M.capital_eligible(F.col("__object_int"), F.col("__fund_ok"), threshold)
    return rows.select(
        "row1",
        "row2",
        M.capital_adjusted_actual(year, period, eligible, net).alias("cy_net_amount"),
        M.capital_adjusted_actual(year - 1, period, eligible, net).alias("ly_net_amount"),
        M.prior_full_year_actual(year, eligible, net).alias("ly_net_amount_ye"),
        M.once_per_account(F.col("__cy_budget"), F.col("row2")).alias("current_year_budget"),
        M.once_per_account(F.col("__ly_budget"), F.col("row2")).alias("prior_year_budget"),
        *QUARTERLY_COLUMNS[7:],
        "__shared",
    )


def quarterly_report(
    ledger: Ledger,
    year: int = 2018,
    period: int = 13,
    fund: str | int | None = 104,
    threshold: int = M.CAPITAL_THRESHOLD,
    rows_per_task: int = ROWS_PER_TASK,
    ordered: bool = True,
) -> DataFrame:
    """Quarterly financial report: posting-level actuals, prior year and budgets.

    Every fund's accounts appear; only accounts of ``fund`` (compared as an
    integer) carry actuals.  Generated entries on objects at or above
    ``threshold`` are left out of actuals (capitalized spending).  Rows are
    ordered by object.  ``fund=None`` measures each account under its own fund.
    """
    accounts = with_shared_flag(quarterly_accounts(ledger.accounts, year, fund))
    rows = quarterly_rows(accounts, report_postings(ledger), year, period, threshold, rows_per_task)
    out = distinct_where_shared(rows, "__shared").select(*QUARTERLY_COLUMNS)
    return order_by_object(out) if ordered else out


def order_by_object(rows: DataFrame) -> DataFrame:
    """Rows in object order.

    Cost center and row numbers break ties so that range partitioning can
    split an object holding a large share of the rows over many tasks.
    """
    return rows.orderBy("a_object", "a_org", "row2", "row1")


# ------------------------------------------------------- account-level totals


#: Stands for a missing year, which comes before all others.
NO_YEAR = -(1 << 31)


def planning_measures(year: int, period: int) -> dict[str, Column]:
    """A posting's share in each measure of the planning report."""
    net = M.net_amount()
    return {"__cy": M.ytd_actual(year, period, net), "__ly": M.prior_ytd_actual(year, period, net)}


def quarterly_measures(year: int, period: int, threshold: int) -> dict[str, Column]:
    """A posting's share in each measure of the quarterly report, if its account's fund is reported."""
    net = M.net_amount()
    # The object of a key is the account's object; a key no account has is
    # dropped by the join, so a non-numeric posting object cannot fail here.
    eligible = M.capital_eligible(F.col("a_object").try_cast("int"), F.lit(True), threshold)
    return {
        "__cy": M.capital_adjusted_actual(year, period, eligible, net),
        "__ly": M.capital_adjusted_actual(year - 1, period, eligible, net),
        "__ly_ye": M.prior_full_year_actual(year, eligible, net),
    }


def key_totals(postings: DataFrame, measures: dict[str, Column], extra: Sequence[str] = ()) -> DataFrame:
    """Postings totalled per (org, object), before any join, so that no key is shuffled row by row.

    ``__from`` is the year of the key's first posting; a missing year comes first.
    """
    start = F.min(F.coalesce(M.YEAR(), F.lit(NO_YEAR))).alias("__from")
    sums = [F.sum(value).alias(name) for name, value in measures.items()]
    return postings.groupBy(*PAIR_KEYS, *extra).agg(F.count(F.lit(1)).alias("__rows"), start, *sums)


def first_postings(postings: DataFrame, measures: dict[str, Column], years: Sequence[int], extra: Sequence[str] = ()) -> DataFrame:
    """Per (org, object) the first posting of ``years`` in row order, as ``__first``, with its measures."""
    order = [M.YEAR(), *map(F.col, POSTING_ORDER)]
    first = F.min(F.struct(*order, *[value.alias(name) for name, value in measures.items()])).alias("__first")
    return postings.filter(M.YEAR().isin(*years)).groupBy(*PAIR_KEYS, *extra).agg(first)


def totals_with_first(postings: DataFrame, measures: dict[str, Column], years: Sequence[int], extra: Sequence[str] = ()) -> DataFrame:
    """:func:`key_totals` with :func:`first_postings`; outside ``years`` all measures are 0."""
    keys = [*PAIR_KEYS, *extra]
    return key_totals(postings, measures, extra).join(first_postings(postings, measures, years, extra), keys, "left")


def planning_totals_from_keys(accounts: DataFrame, per_key: DataFrame) -> DataFrame:
    """Per account, the totals of its planning report rows, without forming the rows."""
    return _account_totals(accounts, per_key, {"cy_net_amount": "__cy", "ly_net_amount": "__ly"}, ("cy_budget3", "ly_budget2"))


def quarterly_totals_from_keys(accounts: DataFrame, per_key: DataFrame) -> DataFrame:
    """Per account, the totals of its quarterly report rows, without forming the rows."""
    totals = _account_totals(
        accounts,
        per_key,
        {"cy_net_amount": "__cy", "ly_net_amount": "__ly", "ly_net_amount_ye": "__ly_ye"},
        ("current_year_budget", "prior_year_budget"),
    )
    # Accounts outside the reported fund carry zero actuals on every row.
    zero = F.lit(0).cast(M.NET)
    return totals.withColumns(
        {c: F.when(F.col("__fund_ok"), F.col(c)).otherwise(zero) for c in ("cy_net_amount", "ly_net_amount", "ly_net_amount_ye")}
    )


def quarterly_account_totals(
    accounts: DataFrame, postings: DataFrame, year: int, period: int, threshold: int
) -> DataFrame:
    """Per account, the totals of its own quarterly report rows, before the distinct step."""
    return quarterly_totals_from_keys(accounts, key_totals(postings, quarterly_measures(year, period, threshold)))


def _account_totals(accounts: DataFrame, per_key: DataFrame, measures: dict, budget_names) -> DataFrame:
    """Totals of all rows of an account, or of its first row alone where ``__carries`` is false."""
    joined = accounts.join(per_key, list(PAIR_KEYS), "left")
    rows = F.coalesce(F.col("__rows"), F.lit(1))
    posted = F.col("__rows").isNotNull()
    zero = F.lit(0).cast(M.NET)
    totals = {name: F.col(src) for name, src in measures.items()}
    if "__carries" in accounts.columns:
        whole = F.col("__carries")
        starts = F.col("__first")[YEAR] == F.col("__from")
        totals = {name: F.when(whole, total).when(starts, F.col("__first")[measures[name]]).otherwise(zero) for name, total in totals.items()}
        rows = F.when(whole, rows).otherwise(1)
    cols = {name: F.when(posted, total).otherwise(zero) for name, total in totals.items()}
    # A budget sits on the account's first row; its other rows add 0, so the
    # total is NULL only when the account has a single row with a NULL budget.
    for name, src in zip(budget_names, ("__cy_budget", "__ly_budget")):
        cols[name] = F.when(rows == 1, F.col(src)).otherwise(F.coalesce(F.col(src), F.lit(0).cast(M.BUDGET)))
    cols["report_rows"] = rows.cast("long")
    return joined.withColumns(cols)


# ------------------------------------------------------------ project detail


def filter_project(transactions: DataFrame, project: str) -> DataFrame:
    """Keep one project's transactions."""
    return transactions.filter(F.col("a_project") == F.lit(project))


def exclude_sources(transactions: DataFrame, sources=NON_ACTUAL, column: str = "jl_source_code") -> DataFrame:
    """Drop commitment and budget entries (by default) and transactions without a source."""
    src = F.col(column)
    return transactions.filter(src.isNotNull() & ~src.isin(*sources))


def filter_as_of(transactions: DataFrame, as_of=PROJECT_AS_OF, column: str = "jl_effective_dt") -> DataFrame:
    """Keep transactions effective at or before ``as_of`` (a date means its midnight)."""
    return transactions.filter(F.col(column) <= lit_timestamp(as_of))


def lookup_object(transactions: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the object description.  The catalogue has a fixed size (a few
    hundred codes), so it is broadcast; a code stored twice yields both rows."""
    catalogue = objects.select(F.col("a_object").alias("jl_gl_obj"), "a_object_desc")
    return transactions.join(F.broadcast(catalogue), "jl_gl_obj", "left")


def lookup_vendor(transactions: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add the vendor name wherever the reference equals a vendor number, for any source.

    Vendors grow with the ledger: adaptive execution broadcasts them when the
    measured size allows and otherwise sort-merges, splitting skewed parts.
    """
    names = vendors.select(F.col("a_vendor_number").alias("jl_jnl_ref1"), "a_vendor_name")
    return transactions.join(names, "jl_jnl_ref1", "left")


def lookup_project(transactions: DataFrame, projects: DataFrame) -> DataFrame:
    """Add the project title (sized at run time like the vendor lookup)."""
    return transactions.join(projects.select("a_project", "ma_project_title"), "a_project", "left")


def order_by_effective_date(rows: DataFrame) -> DataFrame:
    """Oldest transaction first."""
    return rows.orderBy("jl_effective_dt")


def project_detail_rows(
    ledger: Ledger,
    project: str | None,
    as_of=PROJECT_AS_OF,
    cutover=PROJECT_CUTOVER,
    label: str = CARRIED_FORWARD_LABEL,
) -> DataFrame:
    """Described project transactions before the distinct step.

    Keeps one project (all with ``project=None``), drops commitment and budget
    entries and NULL sources, keeps transactions at or before ``as_of`` and
    looks up object, vendor and project descriptions.  A lookup key stored
    twice yields both rows.
    """
    raw = ledger.pa_transact_detail
    if project is not None:
        # A stored code is the project plus trailing spaces: this prefix test
        # is implied by the exact one and, unlike a test on the trimmed code,
        # reaches the Parquet scan as a pushed filter.
        raw = raw.filter(F.col("a_project").startswith(project))
    tx = trimmed(raw, "pa_transact_detail")
    if project is not None:
        tx = filter_project(tx, project)
    tx = filter_as_of(exclude_sources(tx), as_of)
    budget, actual = M.split_budget_actual(F.col("jl_source_code"), F.col("jl_transaction_amt"))
    described = tx.select(
        "a_project",
        budget.alias("project_budget"),
        actual.alias("project_actual"),
        M.describe_transaction(F.col("jl_comment"), F.col("jl_effective_dt"), lit_timestamp(cutover), label).alias(
            "transaction_description"
        ),
        "jl_effective_dt",
        "jl_source_code",
        "jl_gl_obj",
        "jl_jnl_ref1",
    )
    joined = lookup_project(
        lookup_vendor(lookup_object(described, ledger.clean("gl_object")), ledger.clean("ap_vendor")),
        ledger.clean("pa_project_master"),
    )
    return joined.select(*PROJECT_COLUMNS)


def project_detail_report(
    ledger: Ledger,
    project: str = "PW15-0000100",
    as_of=PROJECT_AS_OF,
    cutover=PROJECT_CUTOVER,
    label: str = CARRIED_FORWARD_LABEL,
) -> DataFrame:
    """One project's budget and actual transactions up to ``as_of``, oldest first."""
    return order_by_effective_date(project_detail_rows(ledger, project, as_of, cutover, label).distinct())


# ------------------------------------------------------------ report runner

# Column names as the original report layouts print them (spaces included).
DISPLAY_NAMES = {
    "quarterly": {"current_year_budget": "Current Year Budget", "prior_year_budget": "Prior Year Budget"},
    "project_detail": {
        "project_budget": "Project Budget",
        "project_actual": "Project Actual",
        "transaction_description": "Transaction Description",
    },
    "financial_planning": {},
}


def select_report_columns(df: DataFrame, layout: dict[str, str]) -> DataFrame:
    """Rename columns for a printed layout; names with spaces survive Parquet."""
    return df.select(*[F.col(c).alias(layout.get(c, c)) for c in df.columns])


def run_report(name: str, ledger: Ledger, display: bool = False, **params) -> DataFrame:
    """Run one of the three reports by name with its parameters.

    ``name`` is ``financial_planning``, ``quarterly`` or ``project_detail``;
    ``params`` are that report's keyword arguments (year, period, fund,
    threshold; or project, as_of, cutover, label).
    """
    runners = {
        "financial_planning": financial_planning_report,
        "quarterly": quarterly_report,
        "project_detail": project_detail_report,
    }
    df = runners[name](ledger, **params)
    return select_report_columns(df, DISPLAY_NAMES[name]) if display else df

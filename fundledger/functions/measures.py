"""Money measures of the reports, as column expressions.

All arithmetic stays in decimals: a posting's net is ``debit - credit``
(``DECIMAL(19,2)``), NULL when either side is NULL, and no measure coalesces a
NULL amount away.  Revenue is therefore normally negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.functions.codes import GENERATED, PROJECT_ACTUAL, PROJECT_BUDGET, counts_as_actual

NET = T.DecimalType(19, 2)
BUDGET = T.DecimalType(18, 2)

# Objects from this code up are capital and debt-service accounts whose
# generated entries reverse capitalized spending (quarterly report default).
CAPITAL_THRESHOLD = 640000



def YEAR() -> Column:
    return F.col("j_transact_year")


def PERIOD() -> Column:
    return F.col("j_transact_period")


def SOURCE() -> Column:
    return F.col("j_jnl_source")


def net_amount(debit: Column | None = None, credit: Column | None = None) -> Column:
    """Debit minus credit; NULL if either side is NULL."""
    debit = F.col("j_debit_amount") if debit is None else debit
    credit = F.col("j_credit_amount") if credit is None else credit
    return (debit - credit).cast(NET)


def zero_unless(cond: Column, value: Column, dtype: T.DataType = NET) -> Column:
    """``value`` where ``cond`` holds, else 0; a NULL condition gives 0."""
    return F.when(cond, value).otherwise(F.lit(0)).cast(dtype)


def ytd_condition(year: int, period: int, year_col: Column | None = None, period_col: Column | None = None) -> Column:
    year_col = YEAR() if year_col is None else year_col
    period_col = PERIOD() if period_col is None else period_col
    return (year_col == F.lit(year)) & (period_col <= F.lit(period))


def ytd_actual(year: int, period: int, net: Column | None = None) -> Column:
    """Net of a posting in ``year`` up to ``period`` that counts as an actual, else 0."""
    net = net_amount() if net is None else net
    return zero_unless(ytd_condition(year, period) & counts_as_actual(SOURCE()), net)


def prior_ytd_actual(year: int, period: int, net: Column | None = None, eligible: Column | None = None) -> Column:
    """:func:`ytd_actual` for ``year - 1``, optionally under extra eligibility."""
    net = net_amount() if net is None else net
    cond = ytd_condition(year - 1, period) & counts_as_actual(SOURCE())
    if eligible is not None:
        cond = cond & eligible
    return zero_unless(cond, net)


def capital_eligible(object_int: Column, fund_ok: Column, threshold: int = CAPITAL_THRESHOLD) -> Column:
    """The quarterly report's test of a posting, beyond year and period.

    The posting counts as an actual, the account belongs to the reported fund,
    and a generated entry on an object at or above ``threshold`` (capital and
    debt service, whose generated entries reverse capitalized spending) is left
    out.
    """
    return counts_as_actual(SOURCE()) & fund_ok & ((object_int < F.lit(threshold)) | (SOURCE() != F.lit(GENERATED)))


def capital_adjusted_actual(year: int, period: int, eligible: Column, net: Column | None = None) -> Column:
    net = net_amount() if net is None else net
    return zero_unless(ytd_condition(year, period) & eligible, net)


def prior_full_year_actual(year: int, eligible: Column, net: Column | None = None) -> Column:
    net = net_amount() if net is None else net
    return zero_unless((YEAR() == F.lit(year - 1)) & eligible, net)


def budget_for_year(year_offset: Column) -> Column:
    """Budget of the year ``open year + year_offset`` from the account's columns.

    One year after the open year reads the next-year budget, the open year its
    revised budget, the year before last year's budget; anything else, or a
    NULL open year, is 0.  A selected NULL budget stays NULL.
    """
    return (
        F.when(year_offset == 1, F.col("d_ny_rev_bud"))
        .when(year_offset == 0, F.col("d_cy_revised_bud"))
        .when(year_offset == -1, F.col("d_ly1_rev_bud"))
        .otherwise(F.lit(0))
        .cast(BUDGET)
    )


def quarterly_budgets(year: int) -> tuple[Column, Column]:
    """Current and prior budget of a report year under the open-year rule."""
    d = F.lit(year) - F.col("gp_curr_year")
    return budget_for_year(d), budget_for_year(d - 1)


def planning_budgets() -> tuple[Column, Column]:
    """Current and prior budget under the planning report's close-state rule.

    While last year's books are open (open year differs from the calendar
    year) the current budget is next year's level-5 budget and the prior one
    the open year's revised budget; once closed, the revised budgets of this
    and last year.  A NULL year gives 0 for both.
    """
    curr, deflt = F.col("gp_curr_year"), F.col("gp_deflt_year")
    cy = (
        F.when(curr != deflt, F.col("d_bud_ny_level5"))
        .when(curr == deflt, F.col("d_cy_revised_bud"))
        .otherwise(F.lit(0))
        .cast(BUDGET)
    )
    ly = (
        F.when(curr != deflt, F.col("d_cy_revised_bud"))
        .when(curr == deflt, F.col("d_ly1_rev_bud"))
        .otherwise(F.lit(0))
        .cast(BUDGET)
    )
    return cy, ly


def budget_by_close_state() -> tuple[Column, Column]:
    """The planning report's budget pair (alias of :func:`planning_budgets`)."""
    return planning_budgets()


def once_per_account(value: Column, row2: Column) -> Column:
    """An account-level value on the account's first report row, 0 elsewhere."""
    return F.when(row2 == 1, value).otherwise(F.lit(0)).cast(BUDGET)


def split_budget_actual(source: Column, amount: Column) -> tuple[Column, Column]:
    """Project budget (``PAJ``) and actual (``API``, ``PAC``) amounts; other kinds give 0."""
    budget = F.when(source.isin(*PROJECT_BUDGET), amount).otherwise(F.lit(0)).cast(BUDGET)
    actual = F.when(source.isin(*PROJECT_ACTUAL), amount).otherwise(F.lit(0)).cast(BUDGET)
    return budget, actual


def describe_transaction(comment: Column, effective: Column, cutover: Column, label: str) -> Column:
    """A blank comment dated at or before ``cutover`` names a carried-forward balance.

    An all-space comment counts as blank; a NULL comment stays NULL.
    """
    return F.when((F.rtrim(comment) == "") & (effective <= cutover), F.lit(label)).otherwise(comment)


def period_end_date(year: Column, period: Column) -> Column:
    """Last calendar day of a fiscal period; period 13 ends on December 31."""
    month = F.when(period == 13, F.lit(12)).otherwise(period)
    return F.last_day(F.make_date(year, month, F.lit(1)))

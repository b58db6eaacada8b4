"""Posting history, cash flows and the comparison of both reports, against SQL and the reports themselves."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fundledger import read_ledger
from fundledger.plans import accounts, control, history, postings
from tests.conftest import assert_same_rows, duck, rows_of


def root() -> str:
    return tempfile.mkdtemp(prefix="fundledger-history-")


@pytest.fixture(params=["tiny", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_history_equals_sql(spark, folder):
    assert_same_rows(history.posting_history(read_ledger(spark, folder), root()), duck(folder), history.POSTING_HISTORY_SQL)


def test_batches_in_any_order_and_twice_give_the_same_history(spark, odd):
    ledger, path = read_ledger(spark, odd), root()
    # Later postings come first, and the middle batch comes again at the end.
    third = F.pmod(F.xxhash64("j_post_dt"), F.lit(3))
    for k in (2, 0, 1, 0):
        history.add_to_history(ledger.gl_detail.filter(third == k), path, entries=500)
    whole = root()
    history.add_to_history(ledger.gl_detail, whole)
    assert rows_of(history.read_history(spark, path)) == rows_of(history.read_history(spark, whole))


def test_a_failed_batch_leaves_the_history(spark, odd):
    ledger, path = read_ledger(spark, odd), root()
    history.add_to_history(ledger.gl_detail, path)
    before = rows_of(history.read_history(spark, path))
    broken = ledger.gl_detail.withColumn("j_desc", F.expr("cast(raise_error('stopped on purpose') as string)"))
    with pytest.raises(Exception, match="stopped on purpose"):
        history.add_to_history(broken, path)
    assert rows_of(history.read_history(spark, path)) == before


def test_reports_run_on_the_books_of_an_earlier_day(spark, odd):
    ledger, path, at = read_ledger(spark, odd), root(), "2018-06-30"
    history.add_to_history(ledger.gl_detail, path)
    then = history.ledger_as_known(ledger, path, at)
    known = postings.latest_versions(ledger.gl_detail.filter(F.col("j_post_dt") <= F.lit(at).cast("timestamp_ntz")))
    want = ledger.with_table("gl_detail", known)
    report = lambda books: rows_of(accounts.capital_adjusted_actuals_by_account(books, 2018, 6))
    assert known.count() == then.gl_detail.count() > 0
    assert report(then) == report(want)


def test_cash_flows_equal_sql(spark, folder):
    assert_same_rows(control.cash_flow_statement(read_ledger(spark, folder)), duck(folder), control.CASH_FLOW_STATEMENT_SQL)


def test_cash_flows_of_worked_entries(spark, tiny):
    # Made-up entries: a sale, a purchase, a transfer between funds, and one without cash.
    rows = [
        (1, 1, "1010", "111100", 50, 0), (1, 2, "1010", "400000", 0, 50),
        (2, 1, "1010", "111100", 0, 20), (2, 2, "1010", "530000", 15, 0), (2, 3, "1010", "540000", 5, 0),
        (3, 1, "1010", "111100", 0, 7), (3, 2, "1040", "111100", 7, 0),
        (4, 1, "1010", "530000", 9, 0), (4, 2, "1010", "210000", 0, 9),
    ]
    ledger = read_ledger(spark, tiny)
    made = spark.createDataFrame(rows, "j_jnl_number long, j_jnl_line int, a_org string, a_object string, dr int, cr int").selectExpr(
        "j_jnl_number", "j_jnl_line", "a_org", "a_object", "2018 j_transact_year", "5 j_transact_period", "'GEN' j_jnl_source",
        "cast(dr as decimal(18,2)) j_debit_amount", "cast(cr as decimal(18,2)) j_credit_amount", "timestamp_ntz'2018-05-02' j_post_dt", "'' j_desc",
    )
    got = {(r.fund, r.a_object): int(r.cash_flow) for r in control.cash_flow_statement(ledger.with_table("gl_detail", made)).collect()}
    assert got == {("101", "400000"): 50, ("101", "530000"): -15, ("101", "540000"): -5, ("101", None): -7, ("104", None): 7}


def test_reconciliation_adds_up_to_both_reports(spark, folder):
    ledger = read_ledger(spark, folder)
    got = control.report_reconciliation(ledger).collect()
    per_fund: dict = defaultdict(lambda: [0, D(0), D(0), D(0)])
    for r in got:
        assert r.in_planning or (r.planning_actual, r.planning_budget) == (0, 0)
        for i, value in enumerate((r.accounts, r.quarterly_actual, r.planning_budget, r.quarterly_budget)):
            per_fund[r.a_fund_seg1][i] += value
    want: dict = defaultdict(lambda: [0, D(0), D(0), D(0)])
    for r in accounts.capital_adjusted_actuals_by_account(ledger, 2019, 3).collect():
        want[r.a_fund_seg1][0] += 1
        want[r.a_fund_seg1][1] += r.cy_net_amount or 0
    for r in accounts.planning_budgets_by_account(ledger).collect():
        want[r.a_fund_seg1][2] += r.cy_budget3 or 0
    for r in accounts.account_budget_for_year(ledger, 2019).collect():
        want[r.a_fund_seg1][3] += r.current_budget or 0
    assert dict(per_fund) == dict(want)
    plain = duck(folder).execute(
        """SELECT coalesce(sum(j_debit_amount - j_credit_amount), 0) FROM gl_detail d JOIN gl_master m
        ON rtrim(d.a_org) = rtrim(m.a_org) AND rtrim(d.a_object) = rtrim(m.a_object)
        WHERE rtrim(a_account_type) <> 'B' AND rtrim(a_charcode) NOT IN ('00', 'BF', 'FB') AND j_transact_year = 2019 AND j_transact_period <= 3
        AND rtrim(j_jnl_source) NOT IN ('COE','COM','COL','POE','POM','POL','BUA','BUC')"""
    ).fetchone()[0]
    assert sum(r.planning_actual for r in got) == plain

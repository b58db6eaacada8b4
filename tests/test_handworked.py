"""Exact rows of the three reports on small ledgers worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from fundledger.plans import reports
from fundledger.schemas import TABLES
from fundledger.sources.ledger import Ledger


def ledger_of(spark, **rows) -> Ledger:
    frames = {name: spark.createDataFrame(rows.get(name, []), TABLES[name]) for name in TABLES}
    return Ledger(**frames)


def account(org, obj, typ, charcode, fund, budgets, project=""):
    cur, last, nxt, lvl5 = (D(b) for b in budgets)
    return (org, obj, project, typ, charcode, fund, 2018, 2019, cur, last, nxt, lvl5)


def posting(n, org, obj, year, period, source, debit, credit):
    return (n, 1, org, obj, year, period, source, D(debit), D(credit), dt.datetime(year, min(period, 12), 1), None)


@pytest.fixture(scope="module")
def ledger(spark):
    # Made-up accounts and postings, small enough to work out every row by hand.
    accounts = [
        account("10400001", "410000", "E", "40", "104", (1000, 900, 1100, 1200)),
        account("10400001", "640000", "E", "60", "104", (5000, 4000, 6000, 7000)),
        account("10400001", "343000", "R", "34", "104", (800, 700, 900, 950)),
        account("10100001", "311100", "R", "31", "101", (2000, 1900, 2100, 2200)),
    ]
    postings = [
        posting(1, "10400001", "410000", 2017, 2, "API", 40, 0),
        posting(2, "10400001", "410000", 2017, 11, "API", 60, 0),
        posting(3, "10400001", "410000", 2018, 1, "API", 100, 0),
        posting(4, "10400001", "410000", 2018, 2, "POE", 500, 0),
        posting(5, "10400001", "640000", 2018, 3, "API", 300, 0),
        posting(6, "10400001", "640000", 2018, 3, "GEN", 0, 300),
        posting(7, "10100001", "311100", 2018, 3, "CRP", 0, 70),
        posting(8, "10100001", "311100", 2019, 1, "CRP", 0, 80),
        posting(9, "10100001", "311100", 2019, 4, "CRP", 0, 90),
    ]
    return ledger_of(spark, gl_master=accounts, gl_detail=postings)


@pytest.mark.parametrize("rows_per_task", [2_000_000, 1])
def test_quarterly_rows(ledger, rows_per_task):
    got = reports.quarterly_report(ledger, year=2018, period=3, fund="104", rows_per_task=rows_per_task)
    rows = Counter(
        (r.a_object, r.row1, r.row2, r.cy_net_amount, r.ly_net_amount, r.ly_net_amount_ye, r.current_year_budget,
         r.prior_year_budget, r.quarterly_report_orgs)
        for r in got.collect()
    )
    z = D(0)
    want = Counter(
        [
            ("311100", 1, 1, z, z, z, D(2000), D(1900), D("311.00")),
            ("311100", 1, 2, z, z, z, z, z, D("311.00")),
            ("311100", 2, 3, z, z, z, z, z, D("311.00")),
            ("343000", 1, 1, z, z, z, D(800), D(700), D("343.00")),
            ("410000", 1, 1, z, D(40), D(40), D(1000), D(900), D("41.00")),
            ("410000", 2, 2, z, z, D(60), z, z, D("41.00")),
            ("410000", 1, 3, D(100), z, z, z, z, D("41.00")),
            ("410000", 2, 4, z, z, z, z, z, D("41.00")),
            ("640000", 1, 1, D(300), z, z, D(5000), D(4000), D("60.00")),
            ("640000", 2, 2, z, z, z, z, z, D("60.00")),
        ]
    )
    assert rows == want
    assert [r.a_object for r in got.collect()] == sorted(r.a_object for r in got.collect())


def test_planning_rows(ledger):
    got = reports.financial_planning_report(ledger, year=2019, period=3, fund="101")
    rows = Counter(
        (r.row1, r.row2, r.cy_net_amount, r.ly_net_amount, r.cy_budget3, r.ly_budget2, r.monthly_report_orgs)
        for r in got.collect()
    )
    z = D(0)
    assert rows == Counter(
        [
            (1, 1, z, D(-70), D(2200), D(2000), D("31.10")),
            (1, 2, D(-80), z, z, z, D("31.10")),
            (2, 3, z, z, z, z, D("31.10")),
        ]
    )


def test_project_rows(spark):
    # Made-up project lines covering each description and cut-off rule.
    label = reports.CARRIED_FORWARD_LABEL

    def tx(source, amount, comment, when):
        return ("P1", source, D(amount), comment, when, "410000", "V1")

    day = dt.datetime
    transactions = [
        tx("PAC", 10, "  ", day(2017, 6, 1)),
        tx("PAC", 20, None, day(2017, 7, 1)),
        tx("PAJ", 900, "", day(2017, 12, 31)),
        tx("API", 50, "", day(2018, 1, 1)),
        tx("API", 50, "", day(2018, 1, 1)),
        tx("POE", 70, "order", day(2018, 2, 1)),
        tx("GEN", 30, "move", day(2018, 3, 1)),
        tx("API", 60, "last", day(2018, 12, 31)),
        tx("API", 80, "late", day(2018, 12, 31, 9)),
    ]
    ledger = ledger_of(
        spark,
        pa_transact_detail=transactions,
        gl_object=[("410000", "Services")],
        ap_vendor=[("V1", "Vendor one")],
        pa_project_master=[("P1", "Project one")],
    )
    got = reports.project_detail_report(ledger, project="P1").collect()
    z = D(0)
    assert [(r.project_budget, r.project_actual, r.transaction_description) for r in got] == [
        (z, D(10), label),
        (z, D(20), None),
        (D(900), z, label),
        (z, D(50), ""),
        (z, z, "move"),
        (z, D(60), "last"),
    ]
    assert all(r.a_vendor_name == "Vendor one" and r.ma_project_title == "Project one" for r in got)


@pytest.mark.parametrize("rows_per_task", [2_000_000, 1])
def test_accounts_that_share_postings_merge_equal_rows(spark, rows_per_task):
    # Made-up accounts that differ in their project alone; the second posting lacks a credit.
    budgets = (1000, 900, 1100, 1200)
    accounts = [account("10400001", "410000", "E", "40", "104", budgets, project=p) for p in ("A1", "B1")]
    half = (2, 1, "10400001 ", "410000", 2018, 2, "API", D(5), None, dt.datetime(2018, 2, 1), None)
    ledger = ledger_of(spark, gl_master=accounts, gl_detail=[posting(1, "10400001", "410000 ", 2018, 1, "API ", 10, 0), half])
    got = reports.quarterly_report(ledger, year=2018, period=13, fund="104", rows_per_task=rows_per_task).collect()
    assert [(r.row1, r.row2, r.cy_net_amount, r.current_year_budget) for r in got] == [(1, 1, D(10), D(1000)), (2, 2, None, D(0))]


def test_planning_keeps_operating_accounts_and_reads_closed_budgets(spark):
    # Made-up accounts without postings; the first one's books of last year are closed.
    budgets = tuple(map(D, (1000, 900, 1100, 1200)))
    kinds = [("410000", "E", "40"), ("420000", "B", "40"), ("430000", "E", "00"), ("440000", "E", "BF"), ("450000", "E", None), ("460000", None, "40")]
    accounts = [("10100001", o, "", t, c, "101", 2019, 2019, *budgets) for o, t, c in kinds]
    got = reports.financial_planning_report(ledger_of(spark, gl_master=accounts)).collect()
    assert [(r.a_object, r.row1, r.row2, r.cy_net_amount, r.cy_budget3, r.ly_budget2) for r in got] == [("410000", 1, 1, D(0), D(1000), D(900))]

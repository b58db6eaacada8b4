"""Overspent cost centers, categories and projects, and accounts without a category, against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from fundledger import read_ledger
from fundledger.plans import accounts
from tests.conftest import duck

#: Spending and budget of 2018 for each reported account.
ACCOUNTS_OF_2018 = """
WITH spent AS (
  SELECT rtrim(a_org) AS a_org, rtrim(a_object) AS a_object, sum(j_debit_amount - j_credit_amount) AS spent
  FROM gl_detail WHERE j_transact_year = 2018 AND j_transact_period <= 13
    AND rtrim(j_jnl_source) NOT IN ('COE','COM','COL','POE','POM','POL','BUA','BUC')
    AND NOT (rtrim(j_jnl_source) = 'GEN' AND rtrim(a_object) >= '640000') GROUP BY ALL),
m AS (
  SELECT rtrim(a_fund_seg1) AS fund, rtrim(a_account_type) AS kind, rtrim(a_org) AS a_org, rtrim(a_object) AS a_object,
    CASE 2018 - gp_curr_year WHEN 1 THEN d_ny_rev_bud WHEN 0 THEN d_cy_revised_bud WHEN -1 THEN d_ly1_rev_bud ELSE 0 END AS budget
  FROM gl_master WHERE rtrim(a_account_type) <> 'B' AND rtrim(a_charcode) <> '00')
SELECT fund, kind, a_org, coalesce(sum(spent), 0), coalesce(sum(budget), 0) FROM m LEFT JOIN spent USING (a_org, a_object) GROUP BY ALL"""


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_top_overspent_orgs(spark, folder):
    found = [(spent - budget, org, fund, spent, budget) for fund, kind, org, spent, budget in duck(folder).execute(ACCOUNTS_OF_2018).fetchall() if kind == "E"]
    over = sorted((r for r in found if r[0] > 0), key=lambda r: (-r[0], r[1], r[2]))[:20]
    got = accounts.top_overspent_orgs(read_ledger(spark, folder)).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(over) + 1)) and over
    assert [(r.overspend, r.a_org, r.a_fund_seg1, r.spent, r.budget) for r in got] == over


def test_budget_variance_by_category_adds_up(spark, folder):
    want, got = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for fund, kind, _, spent, budget in duck(folder).execute(ACCOUNTS_OF_2018).fetchall():
        want[fund, kind][0] += spent
        want[fund, kind][1] += budget
    for r in accounts.budget_variance_by_category(read_ledger(spark, folder)).collect():
        got[r.a_fund_seg1, r.a_account_type][0] += r.actual
        got[r.a_fund_seg1, r.a_account_type][1] += r.budget
        assert r.used == {"R": -r.actual, "E": r.actual}.get(r.a_account_type)
        assert r.used is None or r.remaining == r.budget - r.used
        assert (r.used_ratio is None) == (r.budget == 0 or r.used is None)
    assert got == want


def test_unclassified_accounts(spark, folder):
    ledger, posted = read_ledger(spark, folder), Counter()
    for org, obj, n in duck(folder).execute("SELECT rtrim(a_org), rtrim(a_object), count(*) FROM gl_detail GROUP BY ALL").fetchall():
        posted[org, obj] = n
    want = Counter()
    rules = {
        "monthly": (accounts.classify_accounts_monthly(ledger), "monthly_report_orgs", {"00", "BF", "FB"}),
        "quarterly": (accounts.classify_accounts_quarterly(ledger), "quarterly_report_orgs", {"00"}),
    }
    kinds = {(r.a_org, r.a_object, r.a_project): (r.a_account_type, r.a_charcode) for r in ledger.accounts.collect()}
    for name, (classified, code, left_out) in rules.items():
        for r in classified.collect():
            kind, charcode = kinds[r.a_org, r.a_object, r.a_project]
            if r[code] is None and kind not in (None, "B") and charcode is not None and charcode not in left_out:
                want[name, r.a_org, r.a_object, r.a_project, posted[r.a_org, r.a_object]] += 1
    got = accounts.unclassified_accounts(ledger).collect()
    assert Counter((r.rule_set, r.a_org, r.a_object, r.a_project, r.postings) for r in got) == want

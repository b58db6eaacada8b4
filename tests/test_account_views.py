"""Account-level views against a plain walk over accounts and their postings."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from fundledger import read_ledger
from fundledger.plans import accounts as A
from fundledger.plans import reports as R
from tests.conftest import rows_of

NOT_ACTUAL = {None, "COE", "COM", "COL", "POE", "POM", "POL", "BUA", "BUC"}


def pairs(ledger):
    """Every account with its postings: (account, [(posting, net, whether it counts)])."""
    postings = defaultdict(list)
    for p in ledger.postings.drop("j_desc").collect():
        postings[p.a_org, p.a_object].append(p)
    for a in R.quarterly_accounts(ledger.accounts, 2018, fund=None).collect():
        found = []
        for p in postings[a.a_org, a.a_object]:
            sides = p.j_debit_amount, p.j_credit_amount
            counts = p.j_jnl_source not in NOT_ACTUAL and (int(a.a_object) < 640000 or p.j_jnl_source != "GEN")
            found.append((p, None if None in sides else sides[0] - sides[1], counts))
        yield a, found


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def normal(rows):
    return Counter(tuple(float(v) if i in (1, *range(4, 7)) and v is not None and not isinstance(v, str) else v for i, v in enumerate(r)) for r in rows)


@pytest.mark.parametrize("source", ["tiny", "odd"])
def test_capital_adjusted_actuals(spark, source, request):
    ledger = read_ledger(spark, request.getfixturevalue(source))
    df = A.capital_adjusted_actuals_by_account(ledger).select(
        "a_org", "a_object", "a_project", "a_fund_seg1", "cy_net_amount", "ly_net_amount", "ly_net_amount_ye"
    )
    values = defaultdict(lambda: ([], [], []))
    for a, found in pairs(ledger):
        sums = values[a.a_org, a.a_object, a.a_project, a.a_fund_seg1]
        for p, net, counts in found or [(None, 0, False)]:
            year = p.j_transact_year if counts else None
            dated = counts and p.j_transact_period is not None
            for own, fits in zip(sums, (dated and year == 2018, dated and year == 2017, year == 2017), strict=True):
                own.append(net if fits else 0)
    assert normal(rows_of(df).elements()) == normal((*k, *map(total, v)) for k, v in values.items())


@pytest.mark.parametrize("source", ["tiny", "odd"])
def test_category_period_trend(spark, source, request):
    ledger = read_ledger(spark, request.getfixturevalue(source))
    nets = defaultdict(list)
    for a, found in pairs(ledger):
        for p, net, counts in found:
            if counts and p.j_transact_year == 2018 and p.j_transact_period is not None:
                nets[a.a_fund_seg1, a.quarterly_report_orgs, a.quarterly_report_orgs_names, p.j_transact_period].append(net)
    want = normal((*k, total(v), len(v)) for k, v in nets.items())
    assert normal(rows_of(A.category_period_trend(ledger)).elements()) == want

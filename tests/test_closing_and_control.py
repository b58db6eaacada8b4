"""Quarter end, year end, the ledger bridge, duplicate payments and budgets, against plain walks and SQL."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from fundledger import read_ledger, sinks
from fundledger.functions.categories import classify_quarterly
from fundledger.plans import closing, control, ingest
from fundledger.plans.postings import latest_versions
from fundledger.plans.vendors import vendor_identity_clusters
from fundledger.session import job_folder
from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_loads import small_ledger

COMMITTED = {"COE", "COM", "COL", "POE", "POM", "POL", "BUA", "BUC"}


def root() -> str:
    return tempfile.mkdtemp(prefix="fundledger-closing-")


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


# ------------------------------------------------------------ published sets


def test_a_failed_publication_changes_nothing(spark):
    path, fine = root(), spark.range(3)
    sinks.publish({"a": fine, "b": fine}, path, "2018")
    sinks.publish({"a": spark.range(9)}, path, "2019")
    broken = spark.range(5).selectExpr("raise_error('stopped on purpose') as id")
    with pytest.raises(Exception, match="stopped on purpose"):
        sinks.publish({"a": spark.range(100), "b": broken}, path, "2018")
    read = lambda name, edition: sinks.published(spark, path, name, fine.schema, edition).count()
    assert (read("a", "2018"), read("b", "2018"), read("a", "2019")) == (3, 3, 9)
    sinks.publish({"a": spark.range(4), "b": spark.range(5)}, path, "2018")
    assert (read("a", "2018"), read("b", "2018"), read("a", "2019")) == (4, 5, 9)
    with pytest.raises(FileNotFoundError):
        read("a", "2020")


def test_a_failed_write_leaves_the_old_table(spark):
    path = root()
    sinks.replace_table(spark.range(10), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        sinks.replace_table(spark.range(5).selectExpr("raise_error('stopped on purpose') as id"), path)
    assert sinks.read_table(spark, path, spark.range(1).schema).count() == 10


def test_a_job_finds_its_folder_again(spark):
    assert job_folder(spark, "load", "/data/a") == job_folder(spark, "load", "/data/a/") != job_folder(spark, "load", "/data/b")
    assert job_folder(spark, "load") != job_folder(spark, "load")


# ------------------------------------------------------------------ year end


def test_year_end_close_equals_sql(spark, folder):
    balances = closing.year_end_close(read_ledger(spark, folder), root())
    assert_same_rows(balances, duck(folder), closing.YEAR_END_CLOSE_SQL)


def test_year_end_close_keeps_other_years_and_lists_exceptions(spark, odd):
    ledger, path = read_ledger(spark, odd), root()
    before = rows_of(closing.year_end_close(ledger, path, 2017))
    schema = closing.year_end_close(ledger, path, 2018).schema
    assert rows_of(sinks.published(spark, path, "opening_balances", schema, "2018")) == before
    typed = {(r.a_org, r.a_object) for r in ledger.accounts.collect() if r.a_account_type in ("R", "E", "B")}
    latest = latest_versions(ingest.ingest_postings(ledger))
    lost = sum(r.j_transact_year <= 2018 and r.j_jnl_source is not None and r.j_jnl_source not in COMMITTED and (r.a_org, r.a_object) not in typed for r in latest.collect())
    assert sinks.published(spark, path, "exceptions", latest.schema, "2019").count() == lost > 0


# -------------------------------------------------------------------- bridge


def walked_fates(ledger) -> dict:
    """Each posting's fate, found row by row."""
    kept, known = defaultdict(list), set()
    for a in classify_quarterly(ledger.accounts).collect():
        known.add((a.a_org, a.a_object))
        if a.a_account_type not in ("B", None) and a.a_charcode not in ("00", None):
            kept[a.a_org, a.a_object].append(a.quarterly_report_orgs)
    rows = ledger.postings.collect()
    newest = defaultdict(lambda: dt.datetime.min)
    for p in rows:
        newest[p.j_jnl_number, p.j_jnl_line] = max(newest[p.j_jnl_number, p.j_jnl_line], p.j_post_dt)
    seen, out = Counter(), defaultdict(lambda: [0, None])
    for p in rows:
        accounts, source, again = kept[p.a_org, p.a_object], p.j_jnl_source, seen[p]
        seen[p] += 1
        tests = {
            "no_account": (p.a_org, p.a_object) not in known,
            "not_reported": not accounts,
            "no_source": source is None,
            "commitment_or_budget": source in COMMITTED,
            "capital_reversal": source == "GEN" and int(p.a_object) >= 640000,
            "no_period": p.j_transact_period is None or p.j_transact_period > 13,
            "no_amount": p.j_debit_amount is None or p.j_credit_amount is None,
            "double_load": again > 0,
            "old_version": p.j_post_dt < newest[p.j_jnl_number, p.j_jnl_line],
            "shared_account": len(accounts) > 1,
            "no_category": accounts == [None],
            "reported": True,
        }
        total = out[p.j_transact_year, next(f for f, true in tests.items() if true)]
        total[0] += 1
        if not tests["no_amount"]:
            total[1] = (total[1] or D(0)) + p.j_debit_amount - p.j_credit_amount
    return dict(out)


def test_every_posting_has_one_fate(spark, odd):
    ledger = read_ledger(spark, odd)
    got = {(r.j_transact_year, r.fate): [r.postings, r.net] for r in control.ledger_to_report_bridge(ledger).collect()}
    assert got == walked_fates(ledger) and len({fate for _, fate in got}) >= 10


# ------------------------------------------------------------------ payments


def walked_runs(ledger, gap: int) -> set:
    strip = lambda number: number.rstrip(" ").lstrip("0")
    vendors = {}
    for r in vendor_identity_clusters(ledger).collect():
        key = strip(r.a_vendor_number)
        vendors[key] = min(r.cluster_id, vendors.get(key, r.cluster_id))
    paid = defaultdict(list)
    for t in ledger.transactions.collect():
        if t.jl_source_code == "API" and (t.jl_transaction_amt or 0) > 0 and t.jl_jnl_ref1 is not None:
            key = strip(t.jl_jnl_ref1)
            paid[vendors.get(key, key), t.jl_transaction_amt].append((t.jl_effective_dt.date(), t.a_project))
    out = set()
    for (vendor, amount), payments in paid.items():
        runs = []
        for day, project in sorted(payments):
            if not runs or (day - runs[-1][-1][0]).days > gap:
                runs.append([])
            runs[-1].append((day, project))
        for run in runs:
            if len(run) > 1:
                out.add((vendor, amount, run[0][0], run[-1][0], len(run), tuple(sorted({p for _, p in run})), amount * (len(run) - 1)))
    return out


@pytest.mark.parametrize("gap", [30, 400])
def test_runs_of_equal_payments(spark, odd, gap):
    ledger = read_ledger(spark, odd)
    got = {(*r[:5], tuple(r.projects), r.excess) for r in control.duplicate_payment_candidates(ledger, gap).collect()}
    assert got == walked_runs(ledger, gap) and got


def test_payments_across_numbers_and_projects(spark):
    # Made-up payments to one business that has two vendor numbers.
    paid = lambda project, ref, day, amount="10": (project, "API ", D(amount), None, dt.datetime(2018, 1, 1, 9) + dt.timedelta(day), "410000", ref)
    rows = [paid("A", "0012", 0), paid("B", "77", 30), paid("A", "12 ", 60), paid("A", "12", 91), paid("C", "12", 5, "11"), paid("C", "0", 5), paid("C", "000", 6)]
    ledger = small_ledger(spark, pa_transact_detail=rows, ap_vendor=[("12", "Ink & Co"), ("77", " ink &  CO")])
    got = {(r.vendor_id, r.payments, tuple(r.projects), r.excess) for r in control.duplicate_payment_candidates(ledger).collect()}
    assert got == {("12", 3, ("A", "B"), D(20)), ("", 2, ("C",), D(10))}


def test_available_budget_equals_sql(spark, folder):
    assert_same_rows(control.available_budget(read_ledger(spark, folder)), duck(folder), control.AVAILABLE_BUDGET_SQL)


def test_empty_ledger(spark):
    ledger = small_ledger(spark)
    assert control.ledger_to_report_bridge(ledger).count() == control.duplicate_payment_candidates(ledger).count() == control.available_budget(ledger).count() == 0
    assert closing.year_end_close(ledger, root()).count() == closing.quarter_end_publication(ledger, root()).count() == 0

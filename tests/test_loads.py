"""Loads, quarantines, the quality gate, batch upserts and the incremental statement."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fundledger import read_ledger, sinks
from fundledger.plans import ingest as I
from fundledger.plans.incremental import incremental_category_refresh
from fundledger.schemas import TABLES
from fundledger.sources.ledger import Ledger


def small_ledger(spark, **rows) -> Ledger:
    return Ledger(**{n: spark.createDataFrame(rows.get(n, []), TABLES[n]) for n in TABLES})


def test_posting_load_splits_every_row_once(spark, odd):
    ledger = read_ledger(spark, odd)
    out = I.LoadPaths(tempfile.mkdtemp(prefix="fundledger-load-"))
    I.load_postings(ledger, out)
    I.load_postings(ledger, out)  # a rerun replaces, never appends
    accepted = sinks.read_table(spark, out.table("postings"), ledger.gl_detail.schema).count()
    rejected = sinks.read_table(spark, out.table("postings_quarantine"), I.quarantine_postings(ledger).schema)
    assert accepted + rejected.count() == ledger.gl_detail.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"null_period", "bad_period", "null_amount"}


def test_account_load_rejects_bad_rows_with_reasons(spark):
    # Made-up accounts: a short object, an unknown type and a key stored twice after trimming.
    def acc(org, obj, project, typ):
        return (org, obj, project, typ, "40", "001", 2018, 2019, D(1), D(1), D(1), D(1))

    ledger = small_ledger(
        spark,
        gl_master=[
            acc("001000001", "410000", "", "E"),
            acc("001000001", "41000", "", "E"),
            acc("001000001", "420000", "", "X"),
            acc("001000001", "430000", "", "E"),
            acc("001000001", "430000 ", "", "E"),
        ],
    )
    checked = {(r.a_object, r.reason) for r in I.account_checks(ledger).collect()}
    assert checked == {
        ("410000", None),
        ("41000", "bad_object"),
        ("420000", "bad_type"),
        ("430000", "repeated_key"),
    }
    out = I.LoadPaths(tempfile.mkdtemp(prefix="fundledger-load-"))
    I.load_accounts(ledger, out)
    assert sinks.read_table(spark, out.table("accounts"), ledger.gl_master.schema).count() == 1
    assert sinks.read_table(spark, out.table("accounts_quarantine"), I.account_checks(ledger).schema).count() == 4


def test_quality_report_and_gate(spark, odd):
    ledger = read_ledger(spark, odd)
    report = {(r.table_name, r.check_name): r for r in I.ledger_quality_report(ledger).collect()}
    assert len(report) == 16
    assert report[("gl_detail", "null_source")].bad_rows == ledger.gl_detail.filter("j_jnl_source IS NULL").count()
    assert report[("gl_detail", "repeated_row")].bad_rows == ledger.gl_detail.count() - ledger.gl_detail.distinct().count()
    log = tempfile.mkdtemp(prefix="fundledger-quality-") + "/log"
    if report[("gl_master", "repeated_key")].bad_rows:
        with pytest.raises(I.QualityGateError):
            I.quality_gate(spark, ledger, log)
    else:
        I.quality_gate(spark, ledger, log)
    assert spark.read.parquet(log).count() == 16


def posting(n, line, month, debit, posted_day=1, source="API"):
    return (n, line, "001000001", "410000", 2018, month, source, D(debit), D(0), dt.datetime(2018, month, posted_day), None)


def test_incremental_statement_follows_accounts_without_fund(spark):
    # Made-up ledger: one account has no fund, and gets postings in two months.
    account = ("104000001", "410000", "", "E", "40", None, 2018, 2019, D(100), D(1), D(2), D(3))
    ledger = small_ledger(spark, gl_master=[account], gl_detail=[posting(1, 1, 1, 100), posting(2, 1, 3, 120)])
    ledger = ledger.with_table("gl_detail", ledger.gl_detail.withColumns({"a_org": F.lit("104000001"), "a_object": F.lit("410000")}))
    refreshed = incremental_category_refresh(spark, ledger, tempfile.mkdtemp(prefix="fundledger-incremental-"))
    assert [r.report_rows for r in refreshed.collect()] == [2]

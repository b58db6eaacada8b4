"""The audit of category rules and the map of object codes, against plain walks."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fundledger import read_ledger
from fundledger.functions.categories import classify_monthly, classify_quarterly, with_matching_rules
from fundledger.plans import category_rules as C
from fundledger.plans import reports as R
from tests.conftest import rows_of


def test_audit_counts_every_account(spark, odd):
    ledger = read_ledger(spark, odd)
    audit = {r.rule: r for r in C.category_rule_audit(ledger).collect()}
    assert len(audit) == 82
    for name, (rules, codes, charcodes) in C.LISTS.items():
        accounts = R.exclude_charcodes(R.exclude_balance_sheet(ledger.accounts), charcodes)
        met = [r.met for r in with_matching_rules(accounts, rules, codes, "met").collect()]
        for i, rule in enumerate(rules, 1):
            row = audit[f"{name}{i}"]
            takers = sorted({m[0] for m in met if i in m and m[0] != i})
            assert (row.matching, row.assigned) == (sum(i in m for m in met), sum(m[:1] == [i] for m in met))
            assert row.taken_by == [f"{name}{t}" for t in takers] and row.category_label == rule.label
        classified = (classify_monthly if name == "M" else classify_quarterly)(accounts)
        with_category = classified.filter(F.col(classified.columns[-1]).isNotNull()).count()
        assert sum(r.assigned for n, r in audit.items() if n[0] == name) == with_category > 0


@pytest.mark.parametrize("name", ["M", "Q"])
def test_map_equals_testing_every_code(spark, odd, name):
    ledger = read_ledger(spark, odd)
    rules, codes, _ = C.LISTS[name]
    on_object = [replace(r, type=None, charcode=None, fund=None, project=None) for r in rules]
    every = spark.range(1_000_000).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("a_object"), *(F.lit("0").alias(c) for c in ("a_account_type", "a_charcode", "a_fund_seg1", "a_project")))
    accepted = with_matching_rules(every, on_object, codes, "met").select("a_object", F.concat_ws(" ", "met").alias("met")).toPandas().sort_values("a_object")
    want, at = [], 0
    for met, run in groupby(accepted["met"]):
        n = len(list(run))
        want.append((f"{at:06}", f"{at + n - 1:06}", [f"{name}{i}" for i in met.split()]))
        at += n
    got = sorted((r.first_object, r.last_object, r.rules, r.accounts, r.postings) for r in C.object_rule_map(ledger).collect() if r.rule_list == name)
    assert [g[:3] for g in got] == want
    for column, table in ((3, ledger.accounts), (4, ledger.postings)):
        objects = Counter(r.a_object for r in table.select("a_object").collect())
        assert [g[column] for g in got] == [sum(n for o, n in objects.items() if len(o) == 6 and o.isdigit() and a <= o <= b) for a, b, _ in want]


@pytest.mark.parametrize("name, classify", [("M", classify_monthly), ("Q", classify_quarterly)])
def test_accounts_get_the_same_category_through_the_map(spark, odd, sf001, name, classify):
    for folder in (odd, sf001):
        accounts = read_ledger(spark, folder).accounts
        assert rows_of(C.classify_by_map(accounts, C.rule_table(spark), name)) == rows_of(classify(accounts))


def test_users_bring_thousands_of_rules(spark):
    # Made-up rules: each accepts 300 codes, 100 more than its distance to the next, but one.
    rules = [("X", i, True, None, f"c{i}", f"{200 * i:06}-{200 * i + 299:06}", f"{200 * i + 5:06}", None, None, None, None) for i in range(1, 3001)]
    segments = C.object_segments(spark.createDataFrame(rules, C.RULES)).orderBy("first").collect()
    assert segments[0].first == 0 and segments[-1].last == 999_999
    assert all(a.last + 1 == b.first for a, b in zip(segments, segments[1:]))
    held = {s.first: [r.number for r in s.accepting or []] for s in segments}
    assert held[0] == [] and held[200] == [1] and held[205] == [] and held[206] == [1] and held[400] == [1, 2] and held[405] == [1] and held[500] == [2]

"""Approximate answers within their stated error, sampling, and vendor clusters."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fundledger import read_ledger
from fundledger.functions import measures as M
from fundledger.plans import postings as P
from fundledger.plans import vendors as V


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return read_ledger(spark, sf001)


def test_approx_distinct_accounts_within_five_percent(ledger):
    got = {(r.j_transact_year, r.j_transact_period): r for r in P.approx_distinct_accounts_by_period(ledger).collect()}
    exact = ledger.postings.groupBy("j_transact_year", "j_transact_period").agg(
        F.countDistinct("a_org", "a_object").alias("n"), F.count(F.lit(1)).alias("rows")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.j_transact_year, r.j_transact_period)]
        assert g.postings == r.rows
        assert abs(g.accounts - r.n) <= round(0.05 * r.n)


def test_quantiles_are_present_values_within_rank_error(ledger):
    got = {r.a_object: r for r in P.posting_amount_quantiles(ledger).collect()}
    sizes = defaultdict(list)
    both = ledger.postings.filter(F.col("j_debit_amount").isNotNull() & F.col("j_credit_amount").isNotNull())
    for r in both.select("a_object", F.abs(M.net_amount()).alias("s")).collect():
        sizes[r.a_object].append(r.s)
    assert set(got) == set(sizes)
    for obj, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[obj].postings == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[obj], name)
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(ledger):
    got = {(r.a_org, r.a_object): r.approx_rows for r in P.heavy_hitter_accounts(ledger).collect()}
    counts = ledger.postings.groupBy("a_org", "a_object").count().collect()
    n = sum(r["count"] for r in counts)
    for r in counts:
        c = r["count"]
        key = (r.a_org, r.a_object)
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert key not in got


def test_audit_sample_is_reproducible_and_within_tolerance(ledger):
    a = Counter(tuple(r) for r in P.audit_sample_postings(ledger, seed=7).collect())
    b = Counter(tuple(r) for r in P.audit_sample_postings(ledger.with_table("gl_detail", ledger.gl_detail.repartition(5)), seed=7).collect())
    assert a == b
    every = Counter(tuple(r) for r in ledger.gl_detail.collect())
    assert all(every[row] >= k for row, k in a.items())
    other = Counter(tuple(r) for r in P.audit_sample_postings(ledger, seed=8).collect())
    assert other != a
    strata = Counter((r.j_jnl_source or "").rstrip() if r.j_jnl_source is not None else None for r in ledger.gl_detail.collect())
    sampled = Counter((row[6].rstrip() if row[6] is not None else None) for row in a.elements())
    for stratum, n in strata.items():
        if n >= 10000:
            assert abs(sampled[stratum] - 0.01 * n) <= 4 * math.sqrt(0.01 * n)


def test_copies_of_a_posting_are_drawn_independently(ledger):
    one = ledger.gl_detail.limit(1).collect()[0]
    spark = ledger.gl_detail.sparkSession
    row = spark.createDataFrame([one], ledger.gl_detail.schema)
    copies = ledger.with_table("gl_detail", row.crossJoin(spark.range(25_000)).drop("id"))
    assert abs(P.audit_sample_postings(copies).count() - 250) <= 4 * math.sqrt(250)


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for number, name in rows:
        find(number)
        key = V.normalize_name(name)
        if key is None:
            continue
        if key in by_name:
            parent[find(number)] = find(by_name[key])
        else:
            by_name[key] = number
    groups = defaultdict(set)
    for number in parent:
        groups[find(number)].add(number)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_vendor_clusters_match_union_find(spark, source, request):
    ledger = read_ledger(spark, request.getfixturevalue(source))
    got = {r.a_vendor_number: (r.cluster_id, r.cluster_size) for r in V.vendor_identity_clusters(ledger).collect()}
    rows = [(r.a_vendor_number.rstrip(" "), r.a_vendor_name) for r in ledger.ap_vendor.collect()]
    assert got == union_find_clusters(rows)


def test_vendor_clusters_follow_chains(spark):
    # Made-up vendor records: a chain linked alternately by number and by name.
    rows = [("1", "Alpha"), ("2", " alpha "), ("2", "Beta"), ("3", "BETA"), ("4", None), ("5", "Gamma Co")]
    from fundledger.schemas import TABLES
    from fundledger.sources.ledger import Ledger

    frames = {n: spark.createDataFrame([], TABLES[n]) for n in TABLES}
    frames["ap_vendor"] = spark.createDataFrame(rows, TABLES["ap_vendor"])
    got = {r.a_vendor_number: (r.cluster_id, r.cluster_size) for r in V.vendor_identity_clusters(Ledger(**frames)).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 1)}


def test_anomaly_scores_cover_every_posting(spark, odd):
    from fundledger.plans import oversight

    ledger = read_ledger(spark, odd)
    scores = oversight.posting_anomaly_scores(ledger)
    assert scores.count() == ledger.gl_detail.count()
    unscored = scores.filter(F.col("anomaly_score").isNull() & F.col("net_amount").isNotNull() & (F.col("group_mad") > 0))
    assert unscored.count() == 0
    no_source = scores.filter(F.col("j_jnl_source").isNull() & F.col("net_amount").isNotNull())
    assert no_source.filter(F.col("group_median").isNull()).count() == 0

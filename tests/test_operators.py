"""Public operators: the account-posting join, display layouts and the report runner."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from fundledger import read_ledger
from fundledger.operators.pairing import join_account_postings
from fundledger.plans import reports
from fundledger.schemas import GL_DETAIL, GL_MASTER


def test_concat_key_matches_glued_codes(spark):
    # Made-up codes whose glued forms coincide: ("1", "23") and ("12", "3").
    accounts = spark.createDataFrame(
        [("1", "23", "", "E", "40", "001", 2018, 2019, None, None, None, None),
         ("9", "99", "", "E", "40", "001", 2018, 2019, None, None, None, None)],
        GL_MASTER,
    )
    postings = spark.createDataFrame(
        [(1, 1, "12", "3", 2018, 1, "API", D(1), D(0), dt.datetime(2018, 1, 1), None)], GL_DETAIL
    )
    by_columns = join_account_postings(accounts, postings).collect()
    assert Counter((r.a_org, r.j_jnl_number) for r in by_columns) == Counter({("1", None): 1, ("9", None): 1})
    glued = join_account_postings(accounts, postings, key="concat").collect()
    assert Counter((r.a_org, r.a_object, r.j_jnl_number) for r in glued) == Counter({("1", "23", 1): 1, ("9", "99", None): 1})


def test_join_splits_hot_keys_without_changing_rows(spark, tiny):
    ledger = read_ledger(spark, tiny)
    cols = ["a_org", "a_object", "a_project", "j_jnl_number", "j_jnl_line", "j_post_dt"]
    plain = Counter(tuple(r) for r in join_account_postings(ledger.accounts, ledger.postings).select(cols).collect())
    split = Counter(
        tuple(r) for r in join_account_postings(ledger.accounts, ledger.postings, rows_per_task=50).select(cols).collect()
    )
    assert plain == split


def test_run_report_with_display_names(spark, tiny):
    ledger = read_ledger(spark, tiny)
    df = reports.run_report("quarterly", ledger, display=True, year=2018, period=6, fund="104")
    assert "Current Year Budget" in df.columns and "Prior Year Budget" in df.columns
    df = reports.run_report("project_detail", ledger, display=True, project="PW15-0000100")
    assert {"Project Budget", "Project Actual", "Transaction Description"} <= set(df.columns)


def test_hot_year_buckets_stay_balanced_under_a_burst(spark):
    """Made-up postings of one account: a heavy period puts most entries in a tenth of the number range."""
    from pyspark.sql import functions as F

    from fundledger.operators.pairing import collect_hot_years, key_sizes, range_cells, with_buckets

    burst = spark.range(0, 6000).select((F.col("id") * 10 + 500_000).alias("j_jnl_number"))
    spread = spark.range(0, 3600).select((F.col("id") * 166).alias("j_jnl_number"))
    postings = burst.unionByName(spread).select(
        F.lit("001000100").alias("a_org"),
        F.lit("110000").alias("a_object"),
        F.lit(2018).alias("j_transact_year"),
        "j_jnl_number",
    )
    sizes = key_sizes(postings)
    hot = collect_hot_years(sizes, rows_per_task=1000)
    cells = range_cells(postings, hot)
    counts = [r["count"] for r in with_buckets(postings, hot, cells).groupBy("__bucket").count().collect()]
    assert sum(counts) == 9600
    assert len(counts) == 10
    assert max(counts) <= 1.2 * 1000

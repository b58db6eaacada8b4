"""Job parameters, and inputs that once gave wrong rows."""

import pytest
from pyspark.sql import functions as F
from fundledger.operators.components import connected_components
from fundledger.plans import oversight
from fundledger.sources.ledger import read_ledger


def test_a_long_chain_is_one_component(spark):
    # The smallest id lies at the far end, and ids fall along the way.
    edges = spark.range(999).select((F.lit(1000) - F.col("id")).alias("src"), (F.lit(999) - F.col("id")).alias("dst"))
    nodes = spark.range(1, 1002).select("id")
    got = {r.component: r["count"] for r in connected_components(nodes, edges).groupBy("component").count().collect()}
    assert got == {1: 1000, 1001: 1}


def test_outliers_score_where_most_amounts_are_equal(spark, tiny):
    ledger = read_ledger(spark, tiny)
    row = ledger.gl_detail.filter("a_object = '110000' and j_transact_period = 1").limit(1)
    one = row.withColumns({"j_debit_amount": F.lit(10).cast("decimal(18,2)"), "j_credit_amount": F.lit(0).cast("decimal(18,2)")})
    many = one.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(9)))).drop("_n")
    other = one.withColumn("j_debit_amount", F.lit(900).cast("decimal(18,2)"))
    scores = oversight.posting_anomaly_scores(ledger.with_table("gl_detail", many.unionByName(other))).collect()
    assert {float(r.net_amount): r.anomaly_score and r.anomaly_score > 3 for r in scores} == {10.0: 0.0, 900.0: True}



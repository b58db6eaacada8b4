"""The quality scorer against labels that it never saw, and on kinds of text that the corpus lacks."""

from pyspark.sql import functions as F

from fundledger.llm import quality

CHINESE = "今天天气很好，我们决定去公园散步。孩子们在草地上玩耍，老人们坐在长椅上聊天。傍晚的时候，太阳慢慢落下，天空变成了红色。我们在湖边吃了晚饭，然后一起走回家。"
CODE = """
def total(rows, key):
    found = {}
    for row in rows:
        found[row[key]] = found.get(row[key], 0) + 1
    return found

print(total(read("a.csv"), "city"))
"""
JUNK = "Buy cheap pills now!!! CLICK HERE >>> $$$ www >>> BUY BUY BUY $$$"  # made up


def test_scores_agree_with_labels_and_keep_other_scripts_and_code(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    own = spark.createDataFrame([(-1, CHINESE), (-2, CODE), (-3, JUNK)], "doc_id bigint, text string")
    scored = quality.with_quality(docs.unionByName(own)).join(labels, "doc_id", "left").select("doc_id", "label", (F.col("quality_score") >= quality.THRESHOLD).alias("kept")).collect()
    assert {r.doc_id: r.kept for r in scored if r.doc_id < 0} == {-1: True, -2: True, -3: False}
    good, poor = ([r.kept for r in scored if r.label == k] for k in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(poor) <= 0.05 * len(poor)

"""Connected components of a graph held as DataFrames.

Large-star and small-star steps alternate.  A large-star step hangs the larger
neighbours of every node on its smallest neighbour; a small-star step does the
same with the node and its smaller neighbours.  A chain shortens by about half
in each pair of steps, whatever the order of its ids, and no step adds edges.
Every pair of steps is written below the session's checkpoint folder, so
lineage stays short and a lost executor costs one step.  The driver reads two
numbers per pair of steps: the count of edges and a checksum of them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.operators.joins import merge_join
from fundledger.session import job_folder
from fundledger.sinks import stored


def _large_star(edges: DataFrame) -> DataFrame:
    around = edges.select(F.col("low").alias("at"), F.col("high").alias("to")).unionByName(
        edges.select(F.col("high").alias("at"), F.col("low").alias("to"))
    )
    least = around.groupBy("at").agg(F.min("to").alias("low")).withColumn("low", F.least("at", "low"))
    return merge_join(around.filter("to > at"), least, "at").select("low", F.col("to").alias("high")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = merge_join(edges, least, "high").select(F.col("least").alias("low"), F.col("low").alias("high"))
    kept = least.select(F.col("least").alias("low"), "high")
    return moved.filter("low < high").unionByName(kept).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst`` (in
    either direction).  Returns ``id`` and ``component``.
    """
    folder = job_folder(nodes.sparkSession, "components")
    edges = edges.filter("src != dst").select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).distinct()
    before = None
    for step in count():
        edges = stored(edges, f"{folder}/{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, edges = state, _small_star(_large_star(edges))
    hung = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return merge_join(nodes.select("id").distinct(), hung, "id", "left").select("id", F.coalesce("component", "id").alias("component"))

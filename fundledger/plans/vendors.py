"""Vendor master clean-up: records of one business linked by number or name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.operators.components import connected_components
from fundledger.sources.ledger import Ledger

_SPACE = re.compile(r"\s+")


def normalize_name(name: str | None) -> str | None:
    """Unicode NFC, lower case, outer white space removed, inner runs collapsed."""
    if name is None:
        return None
    return _SPACE.sub(" ", unicodedata.normalize("NFC", name).lower().strip())


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def vendor_identity_clusters(ledger: Ledger) -> DataFrame:
    """Each vendor number with its cluster (smallest number) and cluster size.

    Two records are linked when their numbers are equal or their normalized
    names are; a name links its numbers as a star around the smallest one, so
    no group emits all of its pairs.
    """
    v = ledger.clean("ap_vendor").select(
        F.col("a_vendor_number").alias("id"), normalized_name(F.col("a_vendor_name")).alias("name")
    )
    named = v.filter(F.col("name").isNotNull())
    hubs = named.groupBy("name").agg(F.min("id").alias("hub"))
    edges = named.join(hubs, "name").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(v.select("id"), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("a_vendor_number"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )

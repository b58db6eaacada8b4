"""Ranking of small, already limited results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_small(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows 1, 2, 3 in ``order``.

    Only for results already cut to a few rows (a top-k after ``limit``): the
    window has no partition key and runs in one task.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))

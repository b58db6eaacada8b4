"""Joins whose memory does not depend on the size of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def merge_join(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join by shuffling and sorting both sides.

    Tables that grow with the corpus stay small enough to broadcast for a long
    time.  A job with dozens of such joins would collect all of them on the
    driver and run out of memory there.
    """
    return left.join(right.hint("merge"), on, how)

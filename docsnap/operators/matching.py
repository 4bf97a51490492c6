"""Joins in which many rows have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_join_matchable(left: DataFrame, right: DataFrame, on, matchable) -> DataFrame:
    """Left join in which rows that cannot match (a blank or missing key,
    often shared by a large share of the rows) bypass the shuffle: they are
    unioned back with the right side's columns left null instead of all
    landing in the one task that owns the blank key."""
    matched = left.where(matchable).join(right, on, "left")
    bypass = left.where(~matchable | matchable.isNull())
    return matched.unionByName(bypass, allowMissingColumns=True)

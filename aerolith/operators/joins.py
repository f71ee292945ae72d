"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_unique(df: DataFrame, unique: DataFrame, key: str) -> DataFrame:
    """Left join with a table that has one row per ``key``; null keys find nothing.

    A table that was just aggregated by its key is already partitioned by it.
    A plain join would keep that partitioning, and adaptive execution splits
    a hot key only where both sides were shuffled for the join. Keys wrapped
    in arrays need a partitioning of their own, so both sides are.
    """
    right = unique.filter(F.col(key).isNotNull()).withColumnRenamed(key, "_unique_key")
    return df.join(right, F.array(key) == F.array("_unique_key"), "left").drop("_unique_key")

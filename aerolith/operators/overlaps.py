"""Counting overlapping intervals by a sweep over their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.operators.joins import left_join_unique


def count_overlaps(df: DataFrame, owner: str, start: str, end: str, name: str = "overlaps") -> DataFrame:
    """Add ``name``: how many other intervals of the same owner each interval
    overlaps, where each starts strictly before the other ends.

    An interval overlaps those that start before its end, less those that are
    over by its start. Both are running totals over the owner's moments, so no
    pairs are built. Equal moments are counted together first, and days are
    swept on their own, each from the totals of the days before. An owner with
    a large share of all intervals so spreads over many tasks. Owners, starts
    and ends are not null, and no interval ends before it starts; one without
    length overlaps those that it lies inside of.
    """
    moment = lambda at, starts, ends: F.struct(
        F.col(at).alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"),
        F.when(F.col(start) == F.col(end), starts).otherwise(0).alias("points"))
    moments = (df.select(F.col(owner).alias("owner"), F.explode(F.array(moment(start, 1, 0), moment(end, 0, 1))).alias("m"))
               .groupBy("owner", "m.at").agg(*[F.sum(f"m.{c}").alias(c) for c in ("starts", "ends", "points")])
               .withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("owner").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("owner", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
            .select("owner", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("starts", "ends")]))
    so_far = Window.partitionBy("owner", "day").orderBy("at")
    swept = moments.join(days, ["owner", "day"]).select(
        F.struct("owner", "at").alias("_at"),
        F.struct((F.col("starts_before") + F.sum("starts").over(so_far) - F.col("starts")).alias("started"),
                 (F.col("ends_before") + F.sum("ends").over(so_far)).alias("ended"), "points").alias("_sweep"))
    placed = left_join_unique(df.withColumn("_at", F.struct(F.col(owner).alias("owner"), F.col(start).alias("at"))), swept, "_at")
    placed = placed.withColumn("_from", F.col("_sweep")).drop("_sweep").withColumn(
        "_at", F.struct(F.col(owner).alias("owner"), F.col(end).alias("at")))
    itself = F.when(F.col(start) < F.col(end), -1).otherwise(F.col("_from.points"))
    return (left_join_unique(placed, swept, "_at")
            .withColumn(name, F.col("_sweep.started") - F.col("_from.ended") + itself)
            .drop("_at", "_from", "_sweep"))

"""The busiest hour of each place, by a sweep over the moments of its events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_hour(events: DataFrame, place: str, at: str, kinds: Sequence[str]) -> DataFrame:
    """Per place: ``peak_start`` and the totals of ``kinds`` (numbers of events
    at each row's moment) in the 60 minutes from there on, as ``peak_<kind>``.

    Of all spans that start with an event, the one with the largest total over
    all kinds counts, and the earliest of equal ones. Equal moments are counted
    together first. Each day of a place is swept on its own and also sees the
    first hour of the next, so a hub spreads over many tasks and spans still
    cross midnight. Places and moments are not null.
    """
    moments = events.groupBy(F.col(place).alias("place"), F.col(at).alias("at")).agg(*[F.sum(k).alias(k) for k in kinds])
    days = F.array_distinct(F.array(F.to_date("at"), F.to_date(F.expr("at - INTERVAL 1 HOUR"))))
    ahead = ("OVER (PARTITION BY place, day ORDER BY at "
             "RANGE BETWEEN CURRENT ROW AND INTERVAL '59:59.999999' MINUTE TO SECOND FOLLOWING)")
    spans = (moments.withColumn("day", F.explode(days))
             .select("place", "at", "day", *[F.expr(f"sum({k}) {ahead}").alias(k) for k in kinds])
             .filter(F.to_date("at") == F.col("day")))
    total = sum((F.col(k) for k in kinds[1:]), F.col(kinds[0]))
    best = F.min(F.struct((-total).alias("rank"), "at", *kinds)).alias("best")
    return spans.groupBy(F.col("place").alias(place)).agg(best).select(
        place, F.col("best.at").alias("peak_start"), *[F.col(f"best.{k}").alias(f"peak_{k}") for k in kinds])

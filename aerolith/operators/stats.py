"""Group statistics, outlier flags and exact or approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_stats(df: DataFrame, group: str, value: str, mean: str = "route_mean_hours",
                std: str = "route_std_hours") -> DataFrame:
    """Per group: row count, non-null count, mean and sample deviation (0 when undefined)."""
    return (df.filter(F.col(group).isNotNull()).groupBy(group)
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count(value).alias("_timed"),
                 F.avg(value).alias(mean),
                 F.coalesce(F.stddev_samp(value), F.lit(0.0)).alias(std)))


def attach_group_stats(df: DataFrame, group: str, value: str, mean: str = "route_mean_hours",
                       std: str = "route_std_hours") -> DataFrame:
    """Add the group's mean and sample deviation of ``value`` to each row.

    The statistics are aggregated first (partial aggregates, so a hot group
    costs one row per input partition) and joined back; adaptive execution
    broadcasts the statistics when they are small and splits skewed groups
    otherwise. A null group gets a null mean and a deviation of 0.
    """
    stats = group_stats(df, group, value, mean, std).select(group, mean, std)
    return (df.join(stats, group, "left")
            .withColumn(std, F.coalesce(F.col(std), F.lit(0.0))))


def outlier_flag(value: Column | str, mean: Column | str, std: Column | str,
                 k: float = 2.0) -> Column:
    """True when the value lies strictly more than ``k`` deviations from the mean;
    never when the deviation is 0, and false on null."""
    v = F.col(value) if isinstance(value, str) else value
    m = F.col(mean) if isinstance(mean, str) else mean
    s = F.col(std) if isinstance(std, str) else std
    return F.coalesce((s > 0) & (F.abs(v - m) > k * s), F.lit(False))


BUCKETS = 32 * 32


def _bucket(bounds: Column, value: Column) -> Column:
    """How many of the sorted ``BUCKETS`` - 1 bounds lie below the value,
    found by way of every 32nd of them."""
    below = lambda part: F.size(F.filter(part, lambda b: b < value))
    coarse = below(F.transform(F.sequence(F.lit(32), F.lit(BUCKETS - 32), F.lit(32)), lambda i: F.element_at(bounds, i)))
    return coarse * 32 + below(F.slice(bounds, coarse * 32 + 1, 31))


def quantiles_by_name(cells: DataFrame, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles of the doubles in ``value`` for each ``name``, as the
    array ``quantiles``: interpolated between closest ranks (position
    ``q * (n - 1)`` from 0). Null values don't count; names without others are
    left out.

    Equal values are counted first. A sketch of the distinct ones cuts them
    into buckets of about equal size; running totals of the buckets tell which
    few hold a wanted position, and only those are sorted, each in a task of
    its own. No task so sees more than a small share of the distinct values.
    """
    counts = cells.filter(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    steps = [i / BUCKETS for i in range(1, BUCKETS)]
    bounds = counts.filter("n > 0").groupBy("name").agg(F.percentile_approx("value", steps, 10 * BUCKETS).alias("bounds"))
    # One row for each name.
    placed = (counts.join(F.broadcast(bounds), "name")
              .select("name", "value", "n", _bucket(F.col("bounds"), F.col("value")).alias("bucket")))
    earlier = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy("name")
    buckets = (placed.groupBy("name", "bucket").agg(F.sum("n").alias("held"))
               .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
               .withColumn("all", F.sum("held").over(everywhere)))
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), ((F.col("all") - 1) * float(q)).alias("at")) for i, q in enumerate(qs)])
    ranks = F.array(F.floor("q.at"), F.ceil("q.at"))
    spots = (buckets.select("*", F.explode(wanted).alias("q"))
             .select("name", "bucket", "before", "held", "q", F.posexplode(ranks).alias("upper", "rank"))
             .filter("rank >= before AND rank < before + held")
             .groupBy("name", "bucket", "before").agg(F.collect_list(F.struct("q", "upper", "rank")).alias("spots")))
    # At most two rows for each name and quantile.
    here = Window.partitionBy("name", "bucket").orderBy("value")
    found = (placed.join(F.broadcast(spots), ["name", "bucket"])
             .withColumn("end", F.col("before") + F.sum("n").over(here))
             .select("name", "value", "n", "end", F.explode("spots").alias("s"))
             .filter("s.rank < end AND s.rank >= end - n"))
    ends = found.groupBy("name", "s.q").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    part = F.col("q.at") - F.floor("q.at")
    value = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((1 - part) * F.col("low") + part * F.col("high"))
    return (ends.groupBy("name").agg(F.sort_array(F.collect_list(F.struct(F.col("q.i").alias("i"), value.alias("v")))).alias("all"))
            .select("name", F.col("all.v").alias("quantiles")))


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles of one column in a single row, one column ``q<i>`` for
    each; nulls when there are no values."""
    found = quantiles_by_name(df.select(F.lit("").alias("name"), F.col(value).cast("double").alias("value")), qs)
    one = found.agg(F.first("quantiles").alias("_q"))
    return one.select(*[F.col("_q")[i].alias(f"q{i}") for i in range(len(qs))])

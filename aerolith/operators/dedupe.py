"""Order-aware deduplication.

All operators decide "first" by ``_ord`` (source order). They are written so
that one key holding a large share of all rows never lands whole in one task:
winners are found with partially aggregated (map-side combined) aggregates,
and rows are matched back on the unique ordinal, which spreads evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.operators.joins import left_join_unique
from aerolith.sources.tables import ORD, data_columns

FIRST = "_is_first"


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in source order, even when later rows differ.

    Null keys form one group. Implemented as ``min(struct(_ord, ...))`` per
    key: the aggregate is combined map-side, so a hot key shuffles at most
    one row per input partition.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != ORD]
    best = F.min(F.struct(F.col(ORD), *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], "_best.*").select(*df.columns)


def mark_first(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``_is_first``: true for the first row of each key (all data columns
    when ``keys`` is None), false for every later row, exact copies included."""
    keys = list(keys) if keys is not None else data_columns(df)
    winners = (df.groupBy(*keys).agg(F.min(ORD).alias(ORD))
               .select(ORD, F.lit(True).alias(FIRST)))
    return (df.join(winners, ORD, "left")
            .withColumn(FIRST, F.coalesce(F.col(FIRST), F.lit(False))))


def split_first(df: DataFrame, keys: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(first rows, later rows)`` per key; together they equal the input."""
    marked = mark_first(df, keys)
    return (marked.filter(F.col(FIRST)).drop(FIRST),
            marked.filter(~F.col(FIRST)).drop(FIRST))


def later_with_first(df: DataFrame, key: str) -> DataFrame:
    """Every row but the first of its key, with that first row in the struct
    ``_first``. Null keys form one group. The join splits a hot key."""
    firsts = first_per_key(df, [key])
    keyed = df.withColumn("_key", F.struct(key))
    unique = firsts.select(F.struct(key).alias("_key"), F.struct(*df.columns).alias("_first"))
    return (left_join_unique(keyed, unique, "_key").drop("_key")
            .filter(F.col(ORD) != F.col("_first")[ORD]))


def number_within_key(df: DataFrame, keys: Sequence[str], name: str = "_n",
                      block_bits: int = 20, null_keys: bool = True) -> DataFrame:
    """Add ``name``: the 1-based position of each row among rows with the same
    key, in source order.

    A plain window would sort a hot key's rows in one task. Rows are instead
    cut into blocks of consecutive ordinals; per-(key, block) counts give each
    block's starting offset, and each (key, block) is numbered on its own, so
    no task holds more than one block of one key. With ``null_keys=False``
    (keys known to be non-null) the offsets join on plain equality, so its
    partitioning also serves the numbering window.
    """
    keys = list(keys)
    # Ordinals are places in the source, or plain numbers.
    place = F.col(ORD)
    if df.schema[ORD].dataType.typeName() == "struct":
        block = F.struct(place["file"], F.shiftright(place["row"], block_bits))
    else:
        block = F.shiftright(place, block_bits)
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_cnt"))
    w_off = Window.partitionBy(*keys).orderBy("_block")
    offsets = counts.withColumn("_offset", F.sum("_cnt").over(w_off) - F.col("_cnt")).drop("_cnt")
    if null_keys:
        renamed = offsets.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                                 F.col("_block").alias("_r_block"), "_offset")
        cond = F.col("_block") == F.col("_r_block")
        for k in keys:
            cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        joined = blocked.join(renamed, cond, "left").drop("_r_block", *[f"_k_{k}" for k in keys])
    else:
        joined = blocked.join(offsets, [*keys, "_block"], "left")
    w_row = Window.partitionBy(*keys, "_block").orderBy(ORD)
    return (joined.withColumn(name, (F.row_number().over(w_row) + F.col("_offset")).cast("int"))
            .drop("_block", "_offset"))


def disambiguate_keys(df: DataFrame, key: str, suffix: str = "-DUP",
                      original: str = "_original_id") -> DataFrame:
    """Rename every row of a non-null key that appears on several rows to
    ``key + suffix + n`` (n from 1 in source order); keep the old value in
    ``original``. Null keys are never renamed.
    """
    counts = (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("_cnt")).filter(F.col("_cnt") > 1))
    colliding = df.join(counts.select(key), key, "left_semi").select(ORD, key)
    numbered = number_within_key(colliding, [key], null_keys=False).select(ORD, "_n")
    out = df.join(numbered, ORD, "left")
    new_id = F.when(F.col("_n").isNotNull(),
                    F.concat(F.col(key), F.lit(suffix), F.col("_n").cast("string"))
                    ).otherwise(F.col(key))
    return out.withColumn(original, F.col(key)).withColumn(key, new_id).drop("_n")


def dedupe_exact(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop rows identical in every data column to an earlier row (nulls equal).

    Returns ``(kept, dropped)``. One aggregate over all data columns gives
    each distinct row its first ordinal and its number of copies; since
    dropped rows are exact copies, they are regenerated from that aggregate
    (``copies - 1`` rows each) without joining back. A row seen three times
    gives two dropped rows. Dropped rows carry no ordinal.
    """
    cols = data_columns(df)
    groups = df.groupBy(*cols).agg(F.min(ORD).alias(ORD), F.count(F.lit(1)).alias("_copies"))
    return groups.select(*cols, ORD), repeat_rows(groups.withColumn("_copies", F.col("_copies") - 1), "_copies").select(*cols)


def repeat_rows(df: DataFrame, times: str, block: int = 1 << 16) -> DataFrame:
    """Each row as often as its column ``times`` says.

    A row repeated very often first becomes one row per ``block`` copies.
    These are dealt over all tasks, so none writes more copies than a few
    blocks hold.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = (df.filter(F.col(times) > 0)
              .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(block).cast("long"))))
              .repartition(tasks, "_from", *df.columns))
    here = F.least(F.lit(block).cast("long"), F.col(times) - F.col("_from")).cast("int")
    return starts.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), here))).drop("_from", "_copy")

"""Data-quality profiling of raw tables.

Each profile is one aggregation pass per table (all columns at once), then a
small unpivot; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.stats import quantiles_by_name
from aerolith.sources.tables import REQUIRED_COLUMNS, data_columns


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                  required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: whether it is present and its SQL type."""
    rows = []
    for name, df in tables.items():
        types = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
        for col in required[name]:
            rows.append((name, col, col in types, types.get(col)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, data_type string")


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(data_columns(df))).cast("int").alias("column_count"))
        for name, df in tables.items()])


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count per column, listing only columns with nulls."""
    parts = []
    for name, df in tables.items():
        cols = data_columns(df)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols
        ])).alias("s")).select(F.lit(name).alias("table_name"), "s.column_name", "s.null_count")
        parts.append(stacked)
    return _union(parts).filter(F.col("null_count") > 0)


def duplicate_key_profile(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Rows beyond the first per key (null is one key value) against all rows.

    Distinct keys are counted with a grouped aggregate, which is combined
    map-side, so hot keys do not concentrate in one task.
    """
    parts = []
    for name, key in keys.items():
        df = tables[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(F.sum("_n").alias("total_rows"),
                                 F.count(F.lit(1)).alias("_distinct")).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("_distinct")).alias("duplicate_rows"),
            F.coalesce(F.col("total_rows"), F.lit(0)).alias("total_rows")))
    return _union(parts)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose reference has no parent; equal text matches, and a null
    reference matches only a null parent value.

    Parent keys are made distinct first; the anti join is null-safe and lets
    adaptive execution broadcast the parent keys or split a hot child key.
    """
    keys = parent.select(F.col(parent_col).alias("_pk")).distinct()
    return child.join(keys, child[child_col].eqNullSafe(keys["_pk"]), "left_anti")


ORPHAN_RELATIONS = [("bookings", "flight_id", "flights", "flight_id", "booking_id"),
                    ("bookings", "passenger_id", "passengers", "passenger_id", "booking_id"),
                    ("payments", "booking_id", "bookings", "booking_id", "payment_id")]


def orphan_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([
        orphans(tables[c], cc, tables[p], pc).agg(F.count(F.lit(1)).alias("orphan_rows")).select(
            F.lit(c).alias("child_table"), F.lit(cc).alias("child_column"),
            F.lit(p).alias("parent_table"), F.lit(pc).alias("parent_column"), "orphan_rows")
        for c, cc, p, pc, _ in ORPHAN_RELATIONS])


def orphan_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([
        orphans(tables[c], cc, tables[p], pc).select(
            F.lit(c).alias("child_table"), F.col(key).alias("record_key"),
            F.lit(cc).alias("ref_column"), F.col(cc).alias("ref_value"))
        for c, cc, p, pc, key in ORPHAN_RELATIONS])


def approx_distinct_profile(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Approximate distinct counts (HLL sketches with ``2^lg_k`` buckets,
    about 0.8% relative error at the default) and exact null counts per
    column, one pass per table.

    Sketches are mergeable, so partial results combine map-side. Values are
    fed as text with a fixed one-character prefix, because the sketch skips
    empty strings.
    """
    parts = []
    for name, df in tables.items():
        cols = data_columns(df)
        aggs = []
        for c in cols:
            value = F.concat(F.lit("v"), F.col(c).cast("string"))
            aggs += [F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(f"d_{c}"),
                     F.count_if(F.col(c).isNull()).alias(f"n_{c}")]
        one = df.agg(*aggs)
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").cast("long").alias("approx_distinct"),
                     F.col(f"n_{c}").cast("long").alias("exact_nulls")) for c in cols])).alias("s")
        ).select(F.lit(name).alias("table_name"), "s.*"))
    return _union(parts)


def describe_columns(df: DataFrame) -> DataFrame:
    """Column-by-column summary. Every column: non-null count, distinct values,
    most frequent value (ties broken by the smaller text) and its frequency.
    Numeric columns add mean, sample deviation, min, quartiles and max.
    """
    cols = data_columns(df)
    numeric = [f.name for f in df.schema.fields
               if f.name in cols and f.dataType.typeName() in ("double", "float", "integer", "long",
                                                                 "short", "decimal")]
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("s")).select("s.*").filter(F.col("value").isNotNull())
    freq = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    text = freq.groupBy("column_name").agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.col("value"), F.struct(-F.col("_n"), F.col("value"))).alias("top"),
        F.max("_n").alias("freq"))
    all_cols = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                               "column_name string, _pos int")
    if numeric:
        stats = df.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                                  F.min(c).cast("double").alias("min"),
                                  F.max(c).cast("double").alias("max")).alias(c)
                         for c in numeric])
        num = stats.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.mean").alias("mean"),
                     F.col(f"{c}.std").alias("std"), F.col(f"{c}.min").alias("min"),
                     F.col(f"{c}.max").alias("max"))
            for c in numeric])).alias("s")).select("s.*")
        values = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in numeric
        ])).alias("s")).select("s.*")
        quartiles = quantiles_by_name(values, [0.25, 0.5, 0.75]).select(
            F.col("name").alias("column_name"), *[F.col("quantiles")[i].alias(p) for i, p in enumerate(["p25", "p50", "p75"])])
        num = num.join(quartiles, "column_name", "left")
    else:
        num = df.sparkSession.createDataFrame(
            [], "column_name string, mean double, std double, min double, p25 double, "
                "p50 double, p75 double, max double")
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name in cols],
        "column_name string, data_type string")
    return (F.broadcast(all_cols).join(types, "column_name")
            .join(text, "column_name", "left").join(num, "column_name", "left")
            .select("column_name", "data_type",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
                    "top", F.col("freq").cast("long").alias("freq"),
                    "mean", "std", "min", "p25", "p50", "p75", "max", "_pos")
            .orderBy("_pos").drop("_pos"))

"""Streaming jobs over the raw tables. Each runs its stream to the end of the
available input, resuming from the checkpoint when one exists, and returns
the final result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.numeric import coerce_numeric, money_part, money_total
from aerolith.functions.text import recode_flagged
from aerolith.operators.dedupe import first_per_key
from aerolith.plans import medallion as med_plan
from aerolith.session import run_dir
from aerolith.sources.tables import data_columns
from aerolith.streaming.first_seen import first_seen_rows, run_first_seen
from aerolith.streaming.gold import BOOKING, PLACE
from aerolith.streaming.keyed_table import KeyedTable
from aerolith.streaming.sources import stream_table


def _state_root(spark: SparkSession, job: str, state_root: str | None) -> str:
    return state_root or run_dir(spark, job)


def stream_revenue_by_method(spark: SparkSession, root: str, state_root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Running revenue per payment method, each payment id counted once
    (its first row in source order)."""
    state_root = _state_root(spark, "stream_revenue", state_root)
    stream = stream_table(spark, root, "payments", files_per_batch)
    prepared = lambda b: b.select("payment_id", "payment_method",
                                  coerce_numeric("amount").alias("amount"), "_ord")
    run_first_seen(stream, "payment_id", ["payment_method", "amount"], state_root, prepared)
    rows = first_seen_rows(spark, f"{state_root}/state", "payment_id",
                           "payment_id string, payment_method string, amount double")
    return (rows.filter(F.col("payment_method").isNotNull()).groupBy("payment_method")
            .agg(money_part("amount"), F.count("amount").alias("tx_count"),
                 F.count_if(F.col("amount").isNull()).alias("invalid_count"))
            .select("payment_method", money_total().alias("total_revenue"),
                    "tx_count", "invalid_count"))


def stream_booking_status_counts(spark: SparkSession, root: str, state_root: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Live booking status mix (audited recoding), each booking id counted once."""
    state_root = _state_root(spark, "stream_status", state_root)
    stream = stream_table(spark, root, "bookings", files_per_batch)
    prepared = lambda b: b.select("booking_id", recode_flagged("status", "INVALID").alias("status"),
                                  "_ord")
    run_first_seen(stream, "booking_id", ["status"], state_root, prepared)
    rows = first_seen_rows(spark, f"{state_root}/state", "booking_id",
                           "booking_id string, status string")
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("booking_count"))


def silver_incremental_merge(spark: SparkSession, root: str, state_root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Merge arriving booking rows into the silver booking table: cleaned and
    masked as silver, one row per booking id, the first in source order even
    when its file arrives late. Only masked values are stored. Each batch
    rewrites the parts of the table that hold its ids."""
    state_root = _state_root(spark, "silver_merge", state_root)

    def merge(batch: DataFrame, number: int) -> None:
        table = _silver_table(batch.sparkSession, state_root)
        new = med_plan.silver_bookings(med_plan.bronze_rows(batch))
        parts = table.touched(new)
        if parts:
            known = table.rows(parts, before=number)
            table.replace(first_per_key(known.unionByName(new), ["booking_id"]), parts, number)

    query = (stream_table(spark, root, "bookings", files_per_batch).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    merged = _silver_table(spark, state_root).rows()
    return merged.select(*data_columns(merged))


def _silver_table(spark: SparkSession, state_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_root}/bookings", "booking_id", f"{BOOKING}, {PLACE}")


def stream_bronze_ingest(spark: SparkSession, root: str, out_root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Land the four sheets into bronze as streams (sentinels nulled, empty rows
    dropped); the file sink's log makes restarts exactly-once. Returns rows
    per bronze table."""
    out_root = out_root or run_dir(spark, "stream_bronze")
    counts = []
    for table, source in med_plan.BRONZE_SOURCES.items():
        stream = stream_table(spark, root, source, files_per_batch)
        # Cells are cast to text; the stream position is kept as a struct.
        rows = med_plan.bronze_rows(stream)
        query = (rows.writeStream.format("parquet")
                 .option("checkpointLocation", f"{out_root}/checkpoints/{table}")
                 .trigger(availableNow=True).start(f"{out_root}/bronze/{table}"))
        query.awaitTermination()
        written = spark.read.parquet(f"{out_root}/bronze/{table}")
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    return reduce(lambda a, b: a.unionByName(b), counts)

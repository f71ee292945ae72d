"""Extracts of the gold tables for those who may see only a part of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.numeric import money_part, money_total
from aerolith.jobs import medallion
from aerolith.session import run_dir
from aerolith.sources.layers import stored
from aerolith.sources.tables import REQUIRED_COLUMNS

EXTRACTED = ["flights", "bookings", "payments"]
DETAILS = ["airline", "source", "destination", "calculated_duration_hours"]
COLUMNS = {
    "flights": ["flight_id", *DETAILS],
    "bookings": [*REQUIRED_COLUMNS["bookings"], *DETAILS, "is_long_haul_anomaly"],
    "payments": [*REQUIRED_COLUMNS["payments"], "is_valid_payment"],
}


def with_hubs(star: dict[str, DataFrame]) -> DataFrame:
    """All rows that go into extracts, with ``kind`` (one of ``EXTRACTED``) and
    ``hubs``, the sorted cities whose extracts hold the row. Columns that a kind
    lacks are null."""
    cities = F.array_sort(F.array_distinct(F.filter(F.array("source", "destination"), lambda city: city.isNotNull())))
    flights = star["dim_flight"].withColumn("hubs", cities).filter(F.size("hubs") > 0)
    # Bookings take their cities from their flight, so every hub here is one of dim_flight's.
    bookings = star["fact_bookings"].withColumn("hubs", cities).filter(F.size("hubs") > 0)
    payments = bookings.filter("booking_id IS NOT NULL").select("booking_id", "hubs").join(star["fact_payments"], "booking_id")
    parts = [df.withColumn("kind", F.lit(kind)) for kind, df in zip(EXTRACTED, (flights, bookings, payments), strict=True)]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)


def read_extract(spark: SparkSession, out_root: str, hub: str, kind: str) -> DataFrame:
    """One table of one hub's extract, with the table's own columns."""
    return spark.read.parquet(f"{out_root}/hub={hub}/kind={kind}").select(*COLUMNS[kind])


def hub_extracts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish one extract of the gold tables per airport hub, in folders
    ``hub=<city>/kind=<table>`` that can be shared one by one, and return what
    each holds.

    One write deals all rows to their hubs. A row between two hubs travels once,
    with the others of its route, and is copied where it is written. Rows of
    small routes share tasks, and those of a large one are split over several.
    """
    out_root = out_root or run_dir(spark, "hub_extracts")
    # Both the bookings' and the payments' extracts need the bookings.
    star = {"dim_flight": medallion.gold_dim_flight(spark, root),
            "fact_bookings": stored(medallion.gold_fact_bookings(spark, root), "hub_extracts"),
            "fact_payments": medallion.gold_fact_payments(spark, root)}
    rows = with_hubs(star).hint("rebalance", "hubs", "kind").withColumn("hub", F.explode("hubs")).drop("hubs")
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy("hub", "kind").parquet(out_root)
    written = spark.read.schema(rows.schema).parquet(out_root)
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in EXTRACTED]
    paid = F.when((F.col("kind") == "payments") & F.col("is_valid_payment"), F.col("amount"))
    return written.groupBy("hub").agg(*counts, money_part(paid)).select("hub", *EXTRACTED, money_total().alias("revenue"))

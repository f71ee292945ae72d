"""Erasing passengers' personal data from the written medallion layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.joins import left_join_unique
from aerolith.session import remove_own_dir, run_dir
from aerolith.sources.layers import read_layer, stored, write_layer

PERSONAL = ["passenger_id", "passport_number", "emergency_contact_name", "emergency_contact_phone"]
# Per layer, the table of passengers and that of their bookings.
TABLES = {"bronze": ("passengers", "bookings"), "silver": ("passengers", "bookings"),
          "gold": ("dim_passenger", "fact_bookings")}


def erase_passengers(spark: SparkSession, requests: DataFrame, layer_root: str) -> DataFrame:
    """Erase the passengers whose ``passenger_id`` is in ``requests`` from the
    bronze, silver and gold layers under ``layer_root``, and return the gold
    booking facts.

    Their passenger rows go. Their bookings stay, so that every report keeps
    its figures, but lose the passenger's id, passport and emergency contact.
    Ids match exactly, null ids never. Repeated requests and repeated runs
    change nothing more. The new tables are written whole to the shared folder
    before they replace the old ones. If the job stops while replacing, run
    the layers again from their source and then this job: it erases the rest.
    """
    listed = stored(requests.select("passenger_id").filter("passenger_id IS NOT NULL").distinct()
                    .withColumn("_listed", F.lit(True)), "erasure")
    draft = run_dir(spark, "erasure")
    for layer, (people, bookings) in TABLES.items():
        tables = read_layer(spark, f"{layer_root}/{layer}", [people, bookings])
        columns = {name: df.columns for name, df in tables.items()}
        marked = {name: left_join_unique(df, listed, "passenger_id") for name, df in tables.items()}
        kept = {c: F.when(F.col("_listed").isNull(), F.col(c)) for c in PERSONAL}
        write_layer({people: marked[people].filter("_listed IS NULL").select(columns[people]),
                     bookings: marked[bookings].withColumns(kept).select(columns[bookings])}, f"{draft}/{layer}")
    for layer, names in TABLES.items():
        write_layer(read_layer(spark, f"{draft}/{layer}", names), f"{layer_root}/{layer}")
    remove_own_dir(spark, draft)
    # Files listed before the tables were replaced are gone.
    spark.catalog.refreshByPath(layer_root)
    return read_layer(spark, f"{layer_root}/gold", ["fact_bookings"])["fact_bookings"]

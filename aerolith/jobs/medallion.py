"""Medallion profile jobs: bronze, silver and gold layers and the gold KPIs.

The per-table jobs build their result straight from the raw tables; the
``run_*`` functions write the layers, and ``medallion_end_to_end`` runs all
three layers in order, each reading what the previous one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.jobs.common import RowCounts, load, report_round
from aerolith.operators import kpis
from aerolith.plans import medallion as plan
from aerolith.session import run_dir
from aerolith.sources.layers import read_layer, write_layer
from aerolith.sources.tables import data_columns

SILVER = {"flights": plan.silver_flights, "bookings": plan.silver_bookings,
          "payments": plan.silver_payments, "passengers": plan.silver_passengers}
GOLD_TABLES = ["dim_flight", "dim_passenger", "fact_bookings", "fact_payments",
               "kpi_avg_duration_by_airline", "kpi_route_traffic", "kpi_airline_distribution",
               "kpi_cancellation_rate"]


def bronze(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Bronze rows of one sheet, built from the raw input."""
    return plan.bronze_rows(load(spark, root, plan.BRONZE_SOURCES[table]))


def silver(spark: SparkSession, root: str, table: str) -> DataFrame:
    return SILVER[table](bronze(spark, root, table))


def star_schema(silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions and facts from the four silver tables."""
    dim_flight = plan.dim_flight(silver_tables["flights"])
    return {
        "dim_flight": dim_flight,
        "dim_passenger": plan.dim_passenger(silver_tables["passengers"]),
        "fact_bookings": plan.fact_bookings(silver_tables["bookings"], dim_flight),
        "fact_payments": plan.fact_payments(silver_tables["payments"]),
    }


def gold_kpis(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four KPI tables from the star schema."""
    return {
        "kpi_avg_duration_by_airline": kpis.gold_avg_duration_by_airline(star["dim_flight"]),
        "kpi_route_traffic": kpis.gold_route_bookings(star["fact_bookings"]),
        "kpi_airline_distribution": kpis.gold_airline_flights(star["dim_flight"]),
        "kpi_cancellation_rate": kpis.gold_cancellation_rate(star["fact_bookings"]),
    }


# ------------------------------------------------------------ layer runs

def run_bronze(spark: SparkSession, root: str, layer_root: str, counts: RowCounts | None = None) -> None:
    """Land the four sheets as text under ``layer_root/bronze``; fails on a
    missing input table."""
    counts, tables = counts or RowCounts(), {}
    for t, source in plan.BRONZE_SOURCES.items():
        raw = counts.watch(load(spark, root, source), t, "raw")
        tables[t] = counts.watch(plan.bronze_rows(raw), t, "bronze")
    write_layer(tables, f"{layer_root}/bronze")


def run_silver(spark: SparkSession, layer_root: str, counts: RowCounts | None = None) -> None:
    """Clean the bronze tables into ``layer_root/silver``."""
    counts = counts or RowCounts()
    bronze_tables = read_layer(spark, f"{layer_root}/bronze", SILVER)
    write_layer({t: counts.watch(SILVER[t](df), t, "silver") for t, df in bronze_tables.items()}, f"{layer_root}/silver")


def run_summary(spark: SparkSession, counts: RowCounts) -> DataFrame:
    """Per table, what became of its rows: blank ones and duplicates are removed."""
    rows = []
    for t in SILVER:
        raw, kept, silver_rows = (counts.of(t, step) for step in ("raw", "bronze", "silver"))
        rows.append((t, raw, raw - kept, kept - silver_rows, silver_rows))
    return spark.createDataFrame(rows, "table_name string, raw_rows long, blank_rows long, duplicates_removed long, silver_rows long")


def run_gold(spark: SparkSession, layer_root: str) -> dict[str, DataFrame]:
    """Write the star schema from silver into ``layer_root/gold``, then the KPIs
    from the written facts, so bookings and flights are joined once."""
    silver_tables = read_layer(spark, f"{layer_root}/silver", SILVER)
    star = star_schema(silver_tables)
    write_layer(star, f"{layer_root}/gold")
    write_layer(gold_kpis(read_layer(spark, f"{layer_root}/gold", star)), f"{layer_root}/gold")
    return read_layer(spark, f"{layer_root}/gold", GOLD_TABLES)


def medallion_end_to_end(spark: SparkSession, root: str, layer_root: str | None = None
                         ) -> DataFrame:
    """Run bronze, silver and gold in order; one row per gold table with its row
    count. What became of all raw rows is written to ``run_summary``."""
    layer_root, counts = layer_root or run_dir(spark, "medallion"), RowCounts()
    run_bronze(spark, root, layer_root, counts)
    run_silver(spark, layer_root, counts)
    write_layer({"run_summary": run_summary(spark, counts)}, layer_root)
    written = run_gold(spark, layer_root)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def medallion_run_summary(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Write bronze and silver, and reconcile each table: rows received, blank
    rows dropped, duplicates removed and rows kept, all counted on the way."""
    layer_root, counts = layer_root or run_dir(spark, "medallion"), RowCounts()
    run_bronze(spark, root, layer_root, counts)
    run_silver(spark, layer_root, counts)
    return run_summary(spark, counts)


# ------------------------------------------------------------ per-table jobs

def bronze_load(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Write the bronze layer, then list each kept row's table and nulled-cell count."""
    layer_root = layer_root or run_dir(spark, "bronze")
    run_bronze(spark, root, layer_root)
    written = read_layer(spark, f"{layer_root}/bronze", plan.BRONZE_SOURCES)
    parts = [df.select(F.lit(t).alias("table_name"), F.col("_nulled_cells").alias("nulled_cells"))
             for t, df in written.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def _public(df: DataFrame) -> DataFrame:
    return df.select(*data_columns(df))


def silver_flights(spark: SparkSession, root: str) -> DataFrame:
    return _public(silver(spark, root, "flights"))


def silver_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _public(silver(spark, root, "bookings"))


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    return _public(silver(spark, root, "payments"))


def silver_passengers(spark: SparkSession, root: str) -> DataFrame:
    return _public(silver(spark, root, "passengers"))


def gold_dim_flight(spark: SparkSession, root: str) -> DataFrame:
    return plan.dim_flight(silver(spark, root, "flights"))


def gold_dim_passenger(spark: SparkSession, root: str) -> DataFrame:
    return plan.dim_passenger(silver(spark, root, "passengers"))


def gold_fact_bookings(spark: SparkSession, root: str) -> DataFrame:
    return plan.fact_bookings(silver(spark, root, "bookings"),
                              plan.dim_flight(silver(spark, root, "flights")))


def gold_fact_payments(spark: SparkSession, root: str) -> DataFrame:
    return plan.fact_payments(silver(spark, root, "payments"))


def gold_kpi_avg_duration_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return report_round(kpis.gold_avg_duration_by_airline(gold_dim_flight(spark, root)),
                        ["avg_duration_hours"])


def gold_kpi_route_bookings(spark: SparkSession, root: str) -> DataFrame:
    return kpis.gold_route_bookings(gold_fact_bookings(spark, root))


def gold_kpi_airline_flights(spark: SparkSession, root: str) -> DataFrame:
    return kpis.gold_airline_flights(gold_dim_flight(spark, root))


def gold_kpi_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return report_round(kpis.gold_cancellation_rate(gold_fact_bookings(spark, root)),
                        ["cancellation_rate_pct"])


def enrich_bookings_sanitized(spark: SparkSession, root: str) -> DataFrame:
    """Bookings joined to flights on sanitised ids, so padded, lower-case or
    punctuated references still find their flight."""
    return plan.enrich_bookings_sanitized(silver(spark, root, "bookings"),
                                          silver(spark, root, "flights"))


def airline_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw airline spellings, their normalised medallion airline and row counts."""
    rows = bronze(spark, root, "flights")
    counts = rows.groupBy(F.col("airline").alias("raw_airline")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw_airline", plan.normalize_category("raw_airline").alias("airline"),
                         "row_count")

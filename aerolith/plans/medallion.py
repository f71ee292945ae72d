"""Medallion profile: bronze (text landing), silver (cleaned, masked, first
row per key) and gold (star schema and KPIs).

Bronze and silver keep ``_ord`` (source order) as a helper column so that
"first row per key" stays well defined in later layers; gold and published
outputs drop it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.numeric import coerce_numeric
from aerolith.functions.privacy import hash_id, mask_email, mask_passport, mask_phone
from aerolith.functions.temporal import CLOCK_FORMATS, overnight_duration_hours, parse_clock
from aerolith.functions.text import (SENTINELS, normalize_category, normalize_id, normalize_name,
                                     nullify_sentinels, recode_status_medallion, sanitize_id)
from aerolith.operators.dedupe import first_per_key
from aerolith.operators.joins import left_join_unique
from aerolith.sources.tables import ORD, data_columns

# Input table of each bronze sheet.
BRONZE_SOURCES = {"flights": "flights_text", "bookings": "bookings",
                  "payments": "payments", "passengers": "passengers"}

DIM_FLIGHT_COLUMNS = ["flight_id", "airline", "source", "destination", "calculated_duration_hours"]


def bronze_rows(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Text landing: every cell as text, sentinel cells nulled, rows whose
    cells are all null dropped. Adds ``_nulled_cells`` (cells nulled per row)."""
    tokens = SENTINELS if tokens is None else tokens
    cols = data_columns(df)
    text = {c: F.col(c).cast("string") for c in cols}
    cleaned = [nullify_sentinels(text[c], tokens).alias(c) for c in cols]
    nulled = reduce(lambda a, b: a + b,
                    [F.when(text[c].isin(tokens), 1).otherwise(0) for c in cols])
    out = df.select(*cleaned, nulled.cast("int").alias("_nulled_cells"), ORD)
    any_value = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    return out.filter(any_value)


def clock_duration(formats: Sequence[str] = CLOCK_FORMATS) -> Column:
    """Overnight-aware hours between a flight's two time texts."""
    return overnight_duration_hours(parse_clock("departure_time", formats), parse_clock("arrival_time", formats))


def silver_flights(bronze: DataFrame, formats: Sequence[str] = CLOCK_FORMATS) -> DataFrame:
    """Normalise id and airline, parse clock times, compute the overnight-aware
    duration, keep the first row per normalised flight id."""
    cleaned = bronze.select(
        normalize_id("flight_id").alias("flight_id"),
        normalize_category("airline").alias("airline"),
        "source", "destination", "departure_time", "arrival_time", "duration",
        clock_duration(formats).alias("calculated_duration_hours"), ORD)
    return first_per_key(cleaned, ["flight_id"])


def silver_bookings_clean(bronze: DataFrame) -> DataFrame:
    """Row-level booking cleaning without deduplication."""
    return bronze.select(
        "booking_id", "flight_id", "passenger_id",
        recode_status_medallion("status").alias("status"),
        mask_passport("passport_number").alias("passport_number"),
        "emergency_contact_name",
        mask_phone("emergency_contact_phone").alias("emergency_contact_phone"), ORD)


def silver_bookings(bronze: DataFrame) -> DataFrame:
    """Recode status, mask passport and emergency phone, first row per booking id."""
    return first_per_key(silver_bookings_clean(bronze), ["booking_id"])


def silver_payments_clean(bronze: DataFrame) -> DataFrame:
    """Row-level payment cleaning without deduplication."""
    return bronze.select("payment_id", "booking_id", coerce_numeric("amount").alias("amount"),
                         "payment_method", ORD)


def silver_payments(bronze: DataFrame) -> DataFrame:
    """Coerce amounts (invalid to null), first row per payment id."""
    return first_per_key(silver_payments_clean(bronze), ["payment_id"])


def silver_passengers(bronze: DataFrame) -> DataFrame:
    """Tidy names, hash the national id, mask email and phone, first row per id."""
    cleaned = bronze.select(
        "passenger_id", normalize_name("first_name").alias("first_name"),
        normalize_name("last_name").alias("last_name"),
        hash_id("aadhaar_id").alias("aadhaar_id"), mask_email("email").alias("email"),
        mask_phone("phone").alias("phone"), ORD)
    return first_per_key(cleaned, ["passenger_id"])


def dim_flight(silver: DataFrame) -> DataFrame:
    """Five flight columns, one row per (already unique) flight id."""
    return silver.select(*DIM_FLIGHT_COLUMNS)


def dim_passenger(silver: DataFrame) -> DataFrame:
    return silver.select(*data_columns(silver))


def long_haul_flag(hours: str = "calculated_duration_hours", limit: float = 4.0):
    return F.when(F.col(hours) > limit, F.lit("Yes")).otherwise(F.lit("No"))


def fact_bookings(silver_bookings_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Bookings enriched with their flight's airline, route and duration by
    exact flight id (orphans keep nulls), plus the long-haul flag.

    The flight side is much smaller; adaptive execution broadcasts it when
    it fits and otherwise splits the partitions of popular flights.
    """
    b = silver_bookings_df.select(*data_columns(silver_bookings_df))
    joined = left_join_unique(b, dim, "flight_id")
    return joined.select(*b.columns, "airline", "source", "destination",
                         "calculated_duration_hours",
                         long_haul_flag().alias("is_long_haul_anomaly"))


def fact_payments(silver: DataFrame) -> DataFrame:
    return silver.select(*data_columns(silver),
                         F.col("amount").isNotNull().alias("is_valid_payment"))


def enrich_bookings_sanitized(silver_bookings_df: DataFrame, silver_flights_df: DataFrame
                              ) -> DataFrame:
    """Join bookings to flights on sanitised ids (upper case, A-Z and 0-9 only);
    on the flight side the first silver flight per sanitised key wins."""
    flights = silver_flights_df.withColumn("_key", sanitize_id("flight_id"))
    firsts = first_per_key(flights.select("_key", "airline", "source", "destination",
                                          "calculated_duration_hours", ORD), ["_key"]).drop(ORD)
    bookings = silver_bookings_df.select("booking_id", "flight_id",
                                         sanitize_id("flight_id").alias("_key"))
    return left_join_unique(bookings, firsts, "_key").select(
        "booking_id", "flight_id", "airline", "source", "destination",
        "calculated_duration_hours", long_haul_flag().alias("is_long_haul_anomaly"))

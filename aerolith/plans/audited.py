"""Audited cleaning profile: flag instead of silently fixing, log every decision.

Each step returns DataFrames that still carry ``_ord`` so later steps and
the anomaly log can refer to source order. Nothing is collected to the
driver; the anomaly log is derived from the same flagged frames as the
clean output, so log counts always equal flag counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.numeric import coerce_numeric, fixed2
from aerolith.functions.privacy import partial_mask_email, partial_mask_phone, salted_hash
from aerolith.functions.temporal import (MICROS_PER_DAY, MICROS_PER_HOUR, add_days, diff_micros,
                                         flag_overnight, repair_days)
from aerolith.functions.text import flag_sentinel, recode_flagged, route_key
from aerolith.operators.dedupe import dedupe_exact, disambiguate_keys, split_first
from aerolith.operators.stats import attach_group_stats, outlier_flag
from aerolith.sources.tables import ORD, data_columns

LOG_COLUMNS = ["table", "record_key", "issue", "detail"]

FLIGHT_FLAGS = ["airline_reported_missing", "duration_hours", "is_overnight", "route",
                "route_mean_hours", "route_std_hours", "duration_anomaly_flag"]


def log_rows(df: DataFrame, table: str, key: Column | str, issue: str,
             detail: Column | str = "") -> DataFrame:
    """Anomaly-log rows (table, record_key, issue, detail) for every row of ``df``."""
    key_col = F.col(key) if isinstance(key, str) else key
    detail_col = F.lit(detail) if isinstance(detail, str) else detail
    return df.select(F.lit(table).alias("table"), key_col.cast("string").alias("record_key"),
                     F.lit(issue).alias("issue"), detail_col.alias("detail"))


def union_logs(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- flights

@dataclass
class FlightAudit:
    """Intermediate frames of the audited flight job."""

    dropped: DataFrame   # exact copies set aside (raw columns, ``_ord``)
    renamed: DataFrame   # kept rows with new ids and ``_original_id``
    repaired: DataFrame  # renamed rows with repair columns, before route statistics
    clean: DataFrame     # published columns plus ``_ord``
    scored: DataFrame | None = None  # clean columns plus the helper columns the log needs


def repair_arrivals(df: DataFrame, strict: bool = False, max_hours: float = 8.0,
                    max_days: int = 3) -> DataFrame:
    """Shift a corrupted arrival date forward by the fewest whole days (0 to 3)
    that put the duration in [0, 8] hours.

    Adds ``_days_fit`` (the fitting day count or null), ``_days_added``,
    ``_repaired`` and ``duration_hours``. By default a row that no shift fits
    keeps the three added days, and the arrival moves with them. With
    ``strict`` such a row keeps its raw arrival and gets a null duration.
    """
    raw = diff_micros("departure_time", "arrival_time")
    fit = repair_days(raw, max_hours, max_days)
    out = df.withColumn("_raw_micros", raw).withColumn("_days_fit", fit)
    if strict:
        days = F.col("_days_fit")
        arrival = F.when(days.isNull(), F.col("arrival_time")).otherwise(
            add_days("arrival_time", days))
    else:
        days = F.coalesce(F.col("_days_fit"), F.lit(max_days))
        arrival = add_days("arrival_time", days)
    duration = (F.col("_raw_micros") + days.cast("long") * MICROS_PER_DAY) / MICROS_PER_HOUR
    return (out.withColumn("_days_added", days)
            .withColumn("_repaired", F.coalesce(F.col("_days_fit"), F.lit(-1)) != 0)
            .withColumn("arrival_time", arrival)
            .withColumn("duration_hours", duration)
            .drop("_raw_micros"))


def audit_flights(raw: DataFrame, strict: bool = False) -> FlightAudit:
    """Drop exact copies, rename colliding ids, flag missing airlines, repair
    arrival dates, flag overnight flights and route-level duration outliers."""
    kept, dropped = dedupe_exact(raw)
    renamed = disambiguate_keys(kept, "flight_id")
    flagged = (renamed
               .withColumn("airline_reported_missing", flag_sentinel("airline", "UNKNOWN"))
               .withColumn("airline", F.coalesce(F.col("airline"), F.lit("UNKNOWN"))))
    repaired = repair_arrivals(flagged, strict=strict)
    routed = (repaired
              .withColumn("is_overnight", flag_overnight("departure_time", "arrival_time"))
              .withColumn("route", route_key("source", "destination")))
    with_stats = attach_group_stats(routed, "route", "duration_hours")
    scored = with_stats.withColumn(
        "duration_anomaly_flag",
        outlier_flag("duration_hours", "route_mean_hours", "route_std_hours"))
    base = [c for c in data_columns(raw) if c != "duration"]
    clean = scored.select(*base, *FLIGHT_FLAGS, ORD)
    helpers = scored.select(*base, *FLIGHT_FLAGS, ORD, "_original_id", "_repaired")
    return FlightAudit(dropped=dropped, renamed=renamed, repaired=repaired, clean=clean,
                       scored=helpers)


def flight_log_from(scored: DataFrame, dropped: DataFrame) -> DataFrame:
    """Flight log rows from a (possibly staged) scored frame and the dropped copies."""
    return union_logs([
        log_rows(dropped, "flights", "flight_id", "exact_duplicate_row_dropped"),
        log_rows(scored.filter(F.col("_original_id") != F.col("flight_id")), "flights",
                 "_original_id", "flight_id_collision_disambiguated",
                 F.concat(F.lit("reassigned -> "), F.col("flight_id"))),
        log_rows(scored.filter("airline_reported_missing"), "flights", "flight_id",
                 "airline_missing_or_unknown"),
        log_rows(scored.filter("_repaired"), "flights", "flight_id",
                 "corrupted_arrival_date_corrected",
                 F.concat(F.lit("duration_hours="), fixed2("duration_hours"))),
    ])


def check_flight_invariants(clean: DataFrame) -> DataFrame:
    """Violation counts of the two published invariants: unique flight ids
    (null is one value) and no negative duration."""
    counts = clean.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.col("flight_id"))
         - F.coalesce(F.max(F.when(F.col("flight_id").isNull(), 1).otherwise(0)), F.lit(0))).alias("_dup_nonnull"),
        F.count_if(F.col("duration_hours") < 0).alias("negative_duration"))
    # count_distinct skips null, so a null id adds one distinct value back.
    return counts.select(F.explode(F.array(
        F.struct(F.lit("duplicate_flight_id").alias("check_name"),
                 F.col("_dup_nonnull").cast("long").alias("violations")),
        F.struct(F.lit("negative_duration").alias("check_name"),
                 F.col("negative_duration").cast("long").alias("violations")))).alias("c")
    ).select("c.*")


def assert_invariants(violations: DataFrame) -> None:
    """Raise, blocking publication, when any invariant is violated."""
    bad = violations.filter(F.col("violations") > 0).collect()  # at most two rows
    if bad:
        detail = ", ".join(f"{r['check_name']}={r['violations']}" for r in bad)
        raise AssertionError(f"audited flights violate published invariants: {detail}")


# ---------------------------------------------------------------- bookings

def audit_bookings(raw: DataFrame, salt: str) -> DataFrame:
    """Flag and recode missing or ``INVALID`` statuses, hash the passport with
    the salt, drop the emergency contact. Every row is kept."""
    hashed = raw.withColumn("status_reported_missing", flag_sentinel("status", "INVALID")) \
        .withColumn("status", recode_flagged("status", "INVALID")) \
        .withColumn("passport_number_hash", salted_hash("passport_number", salt))
    dropped = {"passport_number", "emergency_contact_name", "emergency_contact_phone"}
    base = [c for c in data_columns(raw) if c not in dropped]
    return hashed.select(*base, "status_reported_missing", "passport_number_hash", ORD)


def booking_log(clean: DataFrame) -> DataFrame:
    return log_rows(clean.filter("status_reported_missing"), "bookings", "booking_id",
                    "status_missing_or_invalid")


# ---------------------------------------------------------------- payments

def audit_payments(raw: DataFrame) -> DataFrame:
    """Coerce amounts to numbers and flag the ones that fail; keeps the raw
    text in ``_raw_amount`` for the log."""
    amount = coerce_numeric("amount")
    cols = [amount.alias("amount") if c == "amount" else F.col(c) for c in data_columns(raw)]
    return raw.select(*cols, F.col("amount").alias("_raw_amount"), ORD) \
        .withColumn("amount_reported_invalid", F.col("amount").isNull()) \
        .select(*data_columns(raw), "amount_reported_invalid", "_raw_amount", ORD)


def payment_log(clean: DataFrame) -> DataFrame:
    detail = F.when(F.col("_raw_amount").isNull(), F.lit("raw_value=nan")).otherwise(
        F.concat(F.lit("raw_value='"), F.col("_raw_amount"), F.lit("'")))
    return log_rows(clean.filter("amount_reported_invalid"), "payments", "payment_id",
                    "amount_missing_or_invalid", detail)


# ---------------------------------------------------------------- passengers

@dataclass
class PassengerAudit:
    clean: DataFrame       # published columns plus ``_ord``
    conflicts: DataFrame   # later rows of reused ids, masked
    log: DataFrame


def _nan(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("nan"))


def audit_passengers(raw: DataFrame, salt: str) -> PassengerAudit:
    """Keep the first row per id, set later rows aside as conflicts, default
    missing last names, flag malformed national ids, hash and mask."""
    kept, later = split_first(raw, ["passenger_id"])
    masked_cols = [salted_hash("aadhaar_id", salt).alias("aadhaar_id_hash"),
                   partial_mask_email("email").alias("email_masked"),
                   partial_mask_phone("phone").alias("phone_masked")]
    personal = {"aadhaar_id", "email", "phone"}
    base = [c for c in data_columns(raw) if c not in personal]
    flagged = kept.withColumn("last_name", F.coalesce(F.col("last_name"), F.lit("UNKNOWN"))) \
        .withColumn("aadhaar_invalid_format",
                    F.coalesce(F.length("aadhaar_id") != 12, F.lit(True)))
    clean = flagged.select(*base, "aadhaar_invalid_format", *masked_cols, ORD)
    conflicts = later.select(*base, *masked_cols, ORD)
    conflict_detail = F.concat(F.lit("name="), _nan("first_name"), F.lit(" "), _nan("last_name"),
                               F.lit(", email="),
                               F.coalesce(partial_mask_email("email"), F.lit("nan")))
    log = union_logs([
        log_rows(later, "passengers", "passenger_id", "passenger_id_reused_conflicting_record",
                 conflict_detail),
        log_rows(flagged.filter("aadhaar_invalid_format"), "passengers", "passenger_id",
                 "aadhaar_id_invalid_length",
                 F.concat(F.lit("len="), F.coalesce(F.length("aadhaar_id"), F.lit(3)).cast("string"))),
    ])
    return PassengerAudit(clean=clean, conflicts=conflicts, log=log)


def publishable(df: DataFrame) -> DataFrame:
    """Drop helper columns (``_ord``, raw-value carriers) before publishing."""
    return df.select(*data_columns(df))

"""Audited profile jobs: cleaned tables, audit outputs and KPIs.

The salt for hashing personal data comes from ``resolve_salt``: the
``spark.aerolith.salt`` setting or the ``AEROLITH_SALT`` environment
variable. Jobs that hash refuse to run without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.jobs.common import enforce, load, report_round
from aerolith.operators import kpis
from aerolith.operators.dedupe import dedupe_exact, disambiguate_keys
from aerolith.plans import audited as plan
from aerolith.functions.text import recode_flagged
from aerolith.session import remove_own_dir, resolve_salt, run_dir, shared_dir
from aerolith.sources.layers import publish_bundle, read_audit_csv, read_layer, write_audit_csv
from aerolith.sources.tables import ORD

STAT_COLUMNS = ["route_mean_hours", "route_std_hours", "avg_duration_hours", "avg_amount",
                "mean", "std", "p25", "p50", "p75", "value"]


def flight_frames(spark: SparkSession, root: str, strict: bool = False) -> plan.FlightAudit:
    """Audited flights, computed once and checkpointed to the shared folder.

    Later branches (the published table, the invariant check, logs, KPIs)
    read the checkpoint instead of recomputing the cleaning from the raw
    scan, and a lost executor does not send the job back to the raw input.
    """
    shared_dir(spark)
    audit = plan.audit_flights(load(spark, root, "flights"), strict=strict)
    scored = audit.scored.checkpoint(eager=True)
    clean = scored.select(*audit.clean.columns)
    violations = plan.check_flight_invariants(clean).agg(F.sum("violations").alias("_bad"))
    guarded = enforce(clean, violations,
                      "audited flights violate published invariants (duplicate id or negative duration)")
    return plan.FlightAudit(dropped=audit.dropped, renamed=audit.renamed,
                            repaired=audit.repaired, clean=guarded, scored=scored)


def audited_flight_frame(spark: SparkSession, root: str) -> DataFrame:
    """Audited flights with ``_ord``; fails when an invariant is violated."""
    return flight_frames(spark, root).clean


def audited_flights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights (``fact_flights``): copies dropped, colliding ids
    renamed, missing airlines flagged, arrivals repaired, outliers flagged."""
    return report_round(plan.publishable(audited_flight_frame(spark, root)), STAT_COLUMNS)


def audited_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned bookings (``dim_bookings``): statuses flagged, passport hashed."""
    salt = resolve_salt(spark)
    return plan.publishable(plan.audit_bookings(load(spark, root, "bookings"), salt))


def audited_payments(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments (``fact_payments``): amounts coerced and flagged."""
    return plan.publishable(plan.audit_payments(load(spark, root, "payments")))


def _passenger_audit(spark: SparkSession, root: str) -> plan.PassengerAudit:
    return plan.audit_passengers(load(spark, root, "passengers"), resolve_salt(spark))


def audited_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned passengers (``dim_passengers``): first row per id, masked."""
    return plan.publishable(_passenger_audit(spark, root).clean)


def passenger_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Later rows of reused passenger ids, masked, for governance review."""
    return plan.publishable(_passenger_audit(spark, root).conflicts)


def anomaly_log_frame(spark: SparkSession, root: str) -> DataFrame:
    salt = resolve_salt(spark)
    flights = flight_frames(spark, root)
    return plan.union_logs([
        plan.flight_log_from(flights.scored, flights.dropped),
        plan.booking_log(plan.audit_bookings(load(spark, root, "bookings"), salt)),
        plan.payment_log(plan.audit_payments(load(spark, root, "payments"))),
        plan.audit_passengers(load(spark, root, "passengers"), salt).log,
    ])


def anomaly_log(spark: SparkSession, root: str) -> DataFrame:
    """Row-level audit trail: one row per rule hit across the four tables."""
    return anomaly_log_frame(spark, root)


def load_by_flight(spark: SparkSession, root: str) -> DataFrame:
    """Every audited flight with its number of bookings over all statuses.

    Bookings are counted per flight id first (combined map-side, so a
    popular flight costs one row per partition), then joined to flights.
    """
    flights = audited_flight_frame(spark, root)
    counts = (load(spark, root, "bookings").filter(F.col("flight_id").isNotNull())
              .groupBy("flight_id").agg(F.count(F.lit(1)).alias("booking_count")))
    return (flights.join(counts, "flight_id", "left")
            .select("flight_id", "airline", "route",
                    F.coalesce(F.col("booking_count"), F.lit(0)).cast("long").alias("booking_count")))


def kpi_overall_duration(spark: SparkSession, root: str) -> DataFrame:
    return report_round(kpis.kpi_overall_duration(audited_flight_frame(spark, root)), ["value"])


def kpi_duration_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return report_round(kpis.kpi_duration_by_airline(audited_flight_frame(spark, root)),
                        STAT_COLUMNS)


def kpi_route_traffic(spark: SparkSession, root: str) -> DataFrame:
    traffic = kpis.order_kpi(kpis.kpi_route_traffic(audited_flight_frame(spark, root)),
                             "flight_count", "route")
    return report_round(traffic, STAT_COLUMNS)


def kpi_airline_distribution(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_airline_distribution(audited_flight_frame(spark, root))


def kpi_anomalies_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_anomalies_summary(anomaly_log_frame(spark, root))


def kpi_booking_status(spark: SparkSession, root: str) -> DataFrame:
    bookings = load(spark, root, "bookings")
    recoded = bookings.select(recode_flagged("status", "INVALID").alias("status"))
    return kpis.kpi_booking_status(recoded)


def kpi_revenue_by_method(spark: SparkSession, root: str) -> DataFrame:
    return report_round(kpis.kpi_revenue_by_method(audited_payments(spark, root)), STAT_COLUMNS)


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    traffic = kpis.kpi_route_traffic(audited_flight_frame(spark, root))
    return report_round(kpis.top_routes(traffic, 10), STAT_COLUMNS)


def route_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return report_round(kpis.route_duration_stats(audited_flight_frame(spark, root)), STAT_COLUMNS)


def duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Audited flights more than two deviations from their route mean."""
    flights = audited_flight_frame(spark, root)
    return report_round(flights.filter("duration_anomaly_flag").select(
        "flight_id", "route", "duration_hours", "route_mean_hours", "route_std_hours"),
        STAT_COLUMNS)


def flight_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Every flight id shared by several different flights, with the new ids."""
    kept, _ = dedupe_exact(load(spark, root, "flights"))
    renamed = disambiguate_keys(kept, "flight_id")
    return renamed.filter(F.col("_original_id") != F.col("flight_id")).select(
        F.col("_original_id").alias("original_id"), F.col("flight_id").alias("new_id"),
        "departure_time", "airline")


def flight_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows dropped as exact copies of an earlier row."""
    _, dropped = dedupe_exact(load(spark, root, "flights"))
    return plan.publishable(dropped)


def check_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the two invariants; the job fails when either is above 0."""
    flights = plan.audit_flights(load(spark, root, "flights")).clean
    counts = plan.check_flight_invariants(flights)
    return enforce(counts, counts.agg(F.sum("violations").alias("_bad")),
                   "audited flights violate published invariants")


def arrival_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose arrival date was repaired or could not be, for manual review."""
    kept, _ = dedupe_exact(load(spark, root, "flights"))
    renamed = disambiguate_keys(kept, "flight_id")
    repaired = plan.repair_arrivals(renamed)
    return repaired.filter("_repaired").select(
        "flight_id", F.col("_days_added").cast("int").alias("days_added"),
        F.col("_days_fit").isNotNull().alias("fitted"), "duration_hours", "arrival_time")


def strict_durations(spark: SparkSession, root: str) -> DataFrame:
    """Flights with repaired arrivals; unrepairable ones have no duration."""
    kept, _ = dedupe_exact(load(spark, root, "flights"))
    return plan.repair_arrivals(disambiguate_keys(kept, "flight_id"), strict=True)


def flight_durations_strict(spark: SparkSession, root: str) -> DataFrame:
    """Duration repair where unrepairable flights get no duration."""
    return strict_durations(spark, root).select(
        "flight_id", F.col("_days_added").cast("int").alias("days_added"), "arrival_time", "duration_hours",
        F.coalesce(F.col("_days_added") > 0, F.lit(False)).alias("repaired"))


def first_rows_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` audited flights in source order."""
    flights = audited_flight_frame(spark, root)
    return flights.orderBy(ORD).limit(n).select(
        "flight_id", "airline", "source", "destination", "departure_time", "arrival_time",
        "duration_hours", "is_overnight")


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return kpis.duration_histogram(audited_flight_frame(spark, root), 0.0, 10.0, 20)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return kpis.approx_quantiles(audited_flight_frame(spark, root))


def describe_amount(spark: SparkSession, root: str) -> DataFrame:
    return report_round(kpis.describe_numeric(audited_payments(spark, root), "amount"),
                        STAT_COLUMNS)


# ------------------------------------------------------------ whole profile

CLEAN_BUNDLE = ["fact_flights", "dim_bookings", "fact_payments", "dim_passengers"]
KPI_BUNDLE = ["overall_duration", "duration_by_airline", "route_traffic", "airline_distribution",
              "anomalies_summary", "booking_status", "revenue_by_payment_method"]


def _count_metric(df: DataFrame, metric: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit(metric).alias("metric"), "value")


def summary_metrics(raw: dict[str, DataFrame], clean: dict[str, DataFrame], log: DataFrame
                    ) -> DataFrame:
    """Raw, clean and removed rows per table, anomalies in total and per
    issue, mean duration and number of outliers, as ``metric, value`` rows."""
    parts = []
    for t in ["flights", "bookings", "payments", "passengers"]:
        r = raw[t].agg(F.count(F.lit(1)).alias("_r"))
        c = clean[t].agg(F.count(F.lit(1)).alias("_c"))
        both = r.crossJoin(c)
        parts.append(both.select(F.explode(F.array(
            F.struct(F.lit(f"{t}_raw_rows").alias("metric"), F.col("_r").cast("double").alias("value")),
            F.struct(F.lit(f"{t}_clean_rows").alias("metric"), F.col("_c").cast("double").alias("value")),
            F.struct(F.lit(f"{t}_removed_rows").alias("metric"),
                     (F.col("_r") - F.col("_c")).cast("double").alias("value")))).alias("m")
        ).select("m.*"))
    parts.append(_count_metric(log, "anomalies_total"))
    parts.append(log.groupBy("issue").agg(F.count(F.lit(1)).cast("double").alias("value"))
                 .select(F.concat(F.lit("anomalies_"), F.col("issue")).alias("metric"), "value"))
    flights = clean["flights"]
    parts.append(flights.agg(
        F.avg("duration_hours").alias("avg_flight_duration_hours"),
        F.count_if(F.col("duration_anomaly_flag")).cast("double").alias("duration_outliers")
    ).select(F.explode(F.array(
        F.struct(F.lit("avg_flight_duration_hours").alias("metric"),
                 F.col("avg_flight_duration_hours").alias("value")),
        F.struct(F.lit("duration_outliers").alias("metric"),
                 F.col("duration_outliers").alias("value")))).alias("m")).select("m.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw-to-clean reconciliation of the audited run."""
    salt = resolve_salt(spark)
    raw = {t: load(spark, root, t) for t in ["flights", "bookings", "payments", "passengers"]}
    clean = {"flights": audited_flight_frame(spark, root),
             "bookings": plan.audit_bookings(raw["bookings"], salt),
             "payments": plan.audit_payments(raw["payments"]),
             "passengers": plan.audit_passengers(raw["passengers"], salt).clean}
    return report_round(summary_metrics(raw, clean, anomaly_log_frame(spark, root)), ["value"])


def audited_end_to_end(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the whole audited profile and publish its outputs.

    Flights are cleaned once into a staging table (cutting the lineage), the
    invariants are checked on it, and only then are the cleaned bundle, the
    KPI bundle and the two audit CSV files written. Returns the row count of
    each published table, read back from what was written.
    """
    salt = resolve_salt(spark)
    out_root = out_root or run_dir(spark, "audited")
    raw = {t: load(spark, root, t) for t in ["flights", "bookings", "payments", "passengers"]}

    audit = plan.audit_flights(raw["flights"])
    staging = f"{out_root}/_staging"
    audit.scored.write.mode("overwrite").parquet(f"{staging}/flights_scored")
    audit.dropped.write.mode("overwrite").parquet(f"{staging}/flights_dropped")
    scored = spark.read.parquet(f"{staging}/flights_scored")
    dropped = spark.read.parquet(f"{staging}/flights_dropped")
    flights = scored.select(*audit.clean.columns)
    plan.assert_invariants(plan.check_flight_invariants(flights))

    bookings = plan.audit_bookings(raw["bookings"], salt)
    payments = plan.audit_payments(raw["payments"])
    passengers = plan.audit_passengers(raw["passengers"], salt)
    log = plan.union_logs([plan.flight_log_from(scored, dropped), plan.booking_log(bookings),
                           plan.payment_log(payments), passengers.log])

    publish_bundle({"fact_flights": plan.publishable(flights),
                    "dim_bookings": plan.publishable(bookings),
                    "fact_payments": plan.publishable(payments),
                    "dim_passengers": plan.publishable(passengers.clean)}, f"{out_root}/cleaned")
    write_audit_csv(log, f"{out_root}/audit/anomaly_log")
    write_audit_csv(plan.publishable(passengers.conflicts), f"{out_root}/audit/passenger_id_conflicts")

    cleaned = read_layer(spark, f"{out_root}/cleaned", CLEAN_BUNDLE)
    written_log = read_audit_csv(spark, f"{out_root}/audit/anomaly_log")
    kpi_tables = {
        "overall_duration": kpis.kpi_overall_duration(cleaned["fact_flights"]),
        "duration_by_airline": kpis.kpi_duration_by_airline(cleaned["fact_flights"]),
        "route_traffic": kpis.kpi_route_traffic(cleaned["fact_flights"]),
        "airline_distribution": kpis.kpi_airline_distribution(cleaned["fact_flights"]),
        "anomalies_summary": kpis.kpi_anomalies_summary(written_log),
        "booking_status": kpis.kpi_booking_status(cleaned["dim_bookings"]),
        "revenue_by_payment_method": kpis.kpi_revenue_by_method(cleaned["fact_payments"]),
    }
    publish_bundle(kpi_tables, f"{out_root}/kpis")
    # Everything published is written; the staging copy made above is no longer read.
    remove_own_dir(spark, staging)
    published = {**cleaned, **read_layer(spark, f"{out_root}/kpis", KPI_BUNDLE),
                 "anomaly_log": written_log,
                 "passenger_id_conflicts": read_audit_csv(
                     spark, f"{out_root}/audit/passenger_id_conflicts")}
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in published.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Names of the runnable jobs, for the command line and for checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerolith.jobs import audited, extracts, medallion, profiling, reports, reviews, workbooks
from aerolith.streaming import gold
from aerolith.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # audited profile
    "audited_flights": audited.audited_flights,
    "audited_bookings": audited.audited_bookings,
    "audited_payments": audited.audited_payments,
    "audited_passengers": audited.audited_passengers,
    "passenger_id_conflicts": audited.passenger_id_conflicts,
    "anomaly_log": audited.anomaly_log,
    "load_by_flight": audited.load_by_flight,
    "run_summary": audited.run_summary,
    "audited_end_to_end": audited.audited_end_to_end,
    "kpi_overall_duration": audited.kpi_overall_duration,
    "kpi_duration_by_airline": audited.kpi_duration_by_airline,
    "kpi_route_traffic": audited.kpi_route_traffic,
    "kpi_airline_distribution": audited.kpi_airline_distribution,
    "kpi_anomalies_summary": audited.kpi_anomalies_summary,
    "kpi_booking_status": audited.kpi_booking_status,
    "kpi_revenue_by_method": audited.kpi_revenue_by_method,
    "top_routes": audited.top_routes,
    "route_duration_stats": audited.route_duration_stats,
    "duration_outliers": audited.duration_outliers,
    "flight_id_collisions": audited.flight_id_collisions,
    "duration_histogram": audited.duration_histogram,
    "first_rows_preview": audited.first_rows_preview,
    "flight_durations_strict": audited.flight_durations_strict,
    "approx_duration_quantiles": audited.approx_duration_quantiles,
    "describe_amount": audited.describe_amount,
    "check_invariants": audited.check_invariants,
    "arrival_repairs": audited.arrival_repairs,
    "flight_exact_duplicates": audited.flight_exact_duplicates,
    # medallion profile
    "bronze_load": medallion.bronze_load,
    "silver_flights": medallion.silver_flights,
    "silver_bookings": medallion.silver_bookings,
    "silver_payments": medallion.silver_payments,
    "silver_passengers": medallion.silver_passengers,
    "gold_dim_flight": medallion.gold_dim_flight,
    "gold_dim_passenger": medallion.gold_dim_passenger,
    "gold_fact_bookings": medallion.gold_fact_bookings,
    "gold_fact_payments": medallion.gold_fact_payments,
    "gold_kpi_avg_duration_by_airline": medallion.gold_kpi_avg_duration_by_airline,
    "gold_kpi_route_bookings": medallion.gold_kpi_route_bookings,
    "gold_kpi_airline_flights": medallion.gold_kpi_airline_flights,
    "gold_kpi_cancellation_rate": medallion.gold_kpi_cancellation_rate,
    "medallion_end_to_end": medallion.medallion_end_to_end,
    "enrich_bookings_sanitized": medallion.enrich_bookings_sanitized,
    "airline_variants": medallion.airline_variants,
    # reports
    "kpi_total_revenue": reports.kpi_total_revenue,
    "kpi_route_revenue": reports.kpi_route_revenue,
    "kpi_executive_summary": reports.kpi_executive_summary,
    "kpi_airline_comparison": reports.kpi_airline_comparison,
    "kpi_airline_revenue": reports.kpi_airline_revenue,
    "booking_paid_totals": reports.booking_paid_totals,
    "profile_disagreement_flights": reports.profile_disagreement_flights,
    "route_matrix": reports.route_matrix,
    "kpi_monthly_traffic": reports.kpi_monthly_traffic,
    "passenger_booking_summary": reports.passenger_booking_summary,
    "airport_peak_hours": reports.airport_peak_hours,
    "dashboard_cube": reports.dashboard_cube,
    "medallion_run_summary": medallion.medallion_run_summary,
    "hub_extracts": extracts.hub_extracts,
    # reviews for data stewards
    "overlapping_trips": reviews.overlapping_trips,
    "passenger_conflict_review": reviews.passenger_conflict_review,
    "discarded_amendments": reviews.discarded_amendments,
    "recovered_flight_durations": reviews.recovered_flight_durations,
    "late_flight_entries": reviews.late_flight_entries,
    "passenger_id_groups": reviews.passenger_id_groups,
    # profiling and checks
    "validate_input_schemas": profiling.validate_input_schemas,
    "table_shapes": profiling.table_shapes,
    "null_profile": profiling.null_profile,
    "duplicate_key_profile": profiling.duplicate_key_profile,
    "orphan_counts": profiling.orphan_counts,
    "orphan_records": profiling.orphan_records,
    "approx_distinct_profile": profiling.approx_distinct_profile,
    "invalid_amount_values": profiling.invalid_amount_values,
    "describe_flights": profiling.describe_flights,
    "pii_exposure_check": profiling.pii_exposure_check,
    "status_mapping_profile": profiling.status_mapping_profile,
    # workbooks (the input folder holds .xlsx files)
    "ingest_workbook_folder": workbooks.ingest_workbook_folder,
    "ingest_workbook_typed": workbooks.ingest_workbook_typed,
    # streaming
    "stream_revenue_by_method": streaming.stream_revenue_by_method,
    "stream_booking_status_counts": streaming.stream_booking_status_counts,
    "silver_incremental_merge": streaming.silver_incremental_merge,
    "gold_incremental_refresh": gold.gold_incremental_refresh,
    "stream_bronze_ingest": streaming.stream_bronze_ingest,
}

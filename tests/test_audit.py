"""The anomaly log agrees with the flags of the cleaned tables, and audit
files round-trip exactly through CSV."""

import tempfile

from helpers import DATA_DIR
from pyspark.sql import functions as F

from aerolith.jobs import audited
from aerolith.sources.layers import read_audit_csv, write_audit_csv


def test_log_counts_equal_flag_counts(spark):
    root = f"{DATA_DIR}/odd"
    log = {r[0]: r[1] for r in audited.anomaly_log(spark, root).groupBy("issue").count().collect()}
    flights = audited.audited_flights(spark, root)
    assert log["airline_missing_or_unknown"] == flights.filter("airline_reported_missing").count()
    bookings = audited.audited_bookings(spark, root)
    assert log["status_missing_or_invalid"] == bookings.filter("status_reported_missing").count()
    payments = audited.audited_payments(spark, root)
    assert log["amount_missing_or_invalid"] == payments.filter("amount_reported_invalid").count()
    passengers = audited.audited_passengers(spark, root)
    assert log["aadhaar_id_invalid_length"] == passengers.filter("aadhaar_invalid_format").count()
    assert log["passenger_id_reused_conflicting_record"] == audited.passenger_id_conflicts(spark, root).count()
    raw = spark.read.parquet(f"{root}/flights.parquet").count()
    assert log["exact_duplicate_row_dropped"] == raw - flights.count()


def test_audit_csv_round_trip(spark):
    # Made-up log rows with quotes, commas, line breaks, padding and empty text.
    rows = [("flights", "FL1", "corrupted_arrival_date_corrected", "duration_hours=81.00"),
            ("payments", "PM2", "amount_missing_or_invalid", "raw_value='1,200'"),
            ("payments", "PM3", "amount_missing_or_invalid", 'raw_value=\'say "hi"\''),
            ("passengers", "PS4", "passenger_id_reused_conflicting_record", "name=a\nb  , email=x*@y"),
            ("bookings", None, "status_missing_or_invalid", ""),
            ("passengers", " PS5\t", "aadhaar_id_invalid_length", "  len=3 ")]
    df = spark.createDataFrame(rows, "table string, record_key string, issue string, detail string")
    path = tempfile.mkdtemp(prefix="aerolith-test-") + "/log"
    write_audit_csv(df, path)
    back = read_audit_csv(spark, path).select("table", "record_key", "issue", "detail")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert back.filter(F.col("detail") == "").count() == 1

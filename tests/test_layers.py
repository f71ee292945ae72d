"""End-to-end runs write their layers and bundles, and reruns are stable."""

import tempfile

import pytest
from pyspark.sql import functions as F

from aerolith.jobs import audited, extracts, medallion
from aerolith.plans import audited as audited_plan
from aerolith.sources.layers import read_audit_csv, read_layer, write_layer
from helpers import DATA_DIR


def test_medallion_rerun_gives_same_tables(spark):
    out = tempfile.mkdtemp(prefix="aerolith-test-")
    first = sorted(map(tuple, medallion.medallion_end_to_end(spark, f"{DATA_DIR}/sf0.001", out).collect()))
    second = sorted(map(tuple, medallion.medallion_end_to_end(spark, f"{DATA_DIR}/sf0.001", out).collect()))
    assert first == second and len(first) == 8
    gold = read_layer(spark, f"{out}/gold", ["dim_flight"])["dim_flight"]
    assert "_ord" not in gold.columns


def test_missing_layer_input_fails(spark):
    out = tempfile.mkdtemp(prefix="aerolith-test-")
    with pytest.raises(FileNotFoundError):
        medallion.run_silver(spark, out)


def test_audited_outputs_hide_personal_data(spark):
    out = tempfile.mkdtemp(prefix="aerolith-test-")
    counts = dict(map(tuple, audited.audited_end_to_end(spark, f"{DATA_DIR}/sf0.001", out).collect()))
    assert len(counts) == 13
    log = read_audit_csv(spark, f"{out}/audit/anomaly_log")
    raw_emails = spark.read.parquet(f"{DATA_DIR}/sf0.001/passengers.parquet").select("email")
    leaked = log.join(raw_emails, F.instr("detail", F.col("email")) > 0)
    assert leaked.filter(F.length("email") > 12).count() == 0
    conflicts = read_audit_csv(spark, f"{out}/audit/passenger_id_conflicts")
    assert {"aadhaar_id", "email", "phone"}.isdisjoint(conflicts.columns)
    bookings = read_layer(spark, f"{out}/cleaned", ["dim_bookings"])["dim_bookings"]
    assert {"passport_number", "emergency_contact_name", "emergency_contact_phone"}.isdisjoint(
        bookings.columns)


def test_invariant_violation_blocks_publication(spark):
    rows = [("F1", "A", "X", "Y", "2026-01-01 10:00:00", "2026-01-01 09:00:00", "")]
    df = spark.createDataFrame(rows, "flight_id string, airline string, source string, "
                                     "destination string, departure_time string, "
                                     "arrival_time string, duration string")
    df = df.select("flight_id", "airline", "source", "destination",
                   F.to_timestamp_ntz("departure_time").alias("departure_time"),
                   F.to_timestamp_ntz("arrival_time").alias("arrival_time"), "duration",
                   F.lit(0).cast("long").alias("_ord"))
    clean = audited_plan.audit_flights(df).clean
    # -1 hour: no shift fits, three days are added, the duration stays positive.
    assert clean.collect()[0]["duration_hours"] == 71.0
    bad = df.withColumn("arrival_time", F.col("arrival_time") - F.expr("INTERVAL 4 DAYS"))
    with pytest.raises(AssertionError):
        audited_plan.assert_invariants(audited_plan.check_flight_invariants(
            audited_plan.audit_flights(bad).clean))


def test_salt_required(spark):
    from aerolith.session import resolve_salt
    spark.conf.unset("spark.aerolith.salt")
    try:
        import os
        saved = os.environ.pop("AEROLITH_SALT", None)
        with pytest.raises(ValueError):
            resolve_salt(spark)
        if saved is not None:
            os.environ["AEROLITH_SALT"] = saved
    finally:
        spark.conf.set("spark.aerolith.salt", "salt")


def test_optional_layer_tables_and_csv_bundles(spark):
    from aerolith.sources.layers import publish_bundle, read_layer as read

    out = tempfile.mkdtemp(prefix="aerolith-test-")
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    publish_bundle({"one": df}, f"{out}/parquet")
    assert set(read(spark, f"{out}/parquet", ["one", "two"], required=False)) == {"one"}
    with pytest.raises(FileNotFoundError):
        read(spark, f"{out}/parquet", ["one", "two"])
    publish_bundle({"one": df}, f"{out}/csv", fmt="csv")
    back = spark.read.option("header", True).csv(f"{out}/csv/one")
    assert [tuple(r) for r in back.collect()] == [("a", "1")]


def test_run_summary_of_blank_and_empty_tables(spark, tmp_path):
    """Tables made up for the test: no rows, only blank rows, duplicates."""
    from aerolith.sources.tables import REQUIRED_COLUMNS
    rows = {"flights_text": [], "bookings": [(None,) * 7, ("nan",) * 7],
            "payments": [("P1", "B", "1", "UPI"), ("P1", "B", "2", "UPI"), (None, "B", None, None), (None,) * 4],
            "passengers": [("S", None, None, None, None, None)]}
    for table, content in rows.items():
        schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS[table])
        spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert sorted(map(tuple, medallion.medallion_run_summary(spark, str(tmp_path)).collect())) == [
        ("bookings", 2, 2, 0, 0), ("flights", 0, 0, 0, 0), ("passengers", 1, 0, 0, 1), ("payments", 4, 1, 1, 2)]


def test_an_extract_holds_only_its_hub(spark, tmp_path):
    out = str(tmp_path / "extracts")
    root = f"{DATA_DIR}/sf0.001"
    counts = {r["hub"]: r for r in extracts.hub_extracts(spark, root, out).collect()}
    payments = medallion.gold_fact_payments(spark, root)
    for hub in sorted(counts)[:3]:
        flights, bookings, paid = (extracts.read_extract(spark, out, hub, kind) for kind in extracts.EXTRACTED)
        assert (flights.count(), bookings.count(), paid.count()) == tuple(counts[hub])[1:4]
        foreign = ~(F.col("source").eqNullSafe(hub) | F.col("destination").eqNullSafe(hub))
        assert not flights.filter(foreign).count() and not bookings.filter(foreign).count()
        assert not paid.join(bookings, "booking_id", "left_anti").count()
        assert paid.count() == payments.join(bookings, "booking_id", "left_semi").count()


def test_rows_between_two_hubs_travel_once(spark):
    # Flights, bookings and payments made up for the test.
    star = {"dim_flight": spark.sql("SELECT 'F1' AS flight_id, 'B' AS source, 'A' AS destination"),
            "fact_bookings": spark.sql("SELECT 'K1' AS booking_id, 'B' AS source, 'A' AS destination"),
            "fact_payments": spark.sql("SELECT 'K1' AS booking_id, 5D AS amount")}
    rows = extracts.with_hubs(star).select("kind", "hubs").collect()
    assert sorted(map(tuple, rows)) == [(kind, ["A", "B"]) for kind in ("bookings", "flights", "payments")]


def test_layers_are_compressed_well(spark, tmp_path):
    write_layer({"numbers": spark.range(3).coalesce(1)}, str(tmp_path))
    assert [f.name.endswith(".zstd.parquet") for f in (tmp_path / "numbers").glob("*.parquet")] == [True]

"""Joins split the partitions of a hot key when neither side can be broadcast."""

import pytest
from pyspark.sql import functions as F
from aerolith.plans import medallion

SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.files.maxPartitionBytes": "256k",
}


@pytest.fixture
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    for k, v in SPLITTING.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot_bookings(spark):
    """Two thirds of the bookings are for one flight or for none."""
    n = F.col("id")
    return spark.range(0, 30_000, 1, 8).select(
        F.concat(F.lit("B"), n).alias("booking_id"),
        F.when(n % 3 == 0, "FL1").when(n % 3 == 1, F.concat(F.lit("FL"), n % 500)).alias("flight_id"),
        F.sha2(n.cast("string"), 256).alias("status"), n.alias("_ord"))


@pytest.fixture
def flights(spark):
    n = F.col("id")
    return spark.range(0, 1000, 1, 4).select(
        F.when(n > 0, F.concat(F.lit("FL"), n % 500)).alias("flight_id"), F.lit("A").alias("airline"),
        F.lit("X").alias("source"), F.lit("Y").alias("destination"),
        n.cast("double").alias("calculated_duration_hours"), n.alias("_ord"))


def test_popular_flight_is_split(splitting, hot_bookings, flights):
    unique = medallion.first_per_key(flights, ["flight_id"])
    bookings = medallion.first_per_key(hot_bookings, ["booking_id"])
    facts = medallion.fact_bookings(bookings, medallion.dim_flight(unique))
    assert "skew=true" in final_plan(facts)
    got = facts.groupBy("flight_id").agg(F.count("airline").alias("n"), F.max("calculated_duration_hours"))
    rows = {r[0]: tuple(r[1:]) for r in got.collect()}
    assert rows[None] == (0, None)  # no flight, though the flights have a row without an id
    assert rows["FL1"][0] >= 10_000 and rows["FL1"][1] == 1.0
    assert facts.count() == 30_000


def test_popular_sanitized_flight_is_split(splitting, hot_bookings, flights):
    unique = medallion.first_per_key(flights, ["flight_id"])
    bookings = medallion.first_per_key(hot_bookings, ["booking_id"])
    joined = medallion.enrich_bookings_sanitized(bookings, unique)
    assert "skew=true" in final_plan(joined)
    assert joined.filter("airline IS NOT NULL").count() == 20_000

"""Reviews for data stewards: what cleaning dropped or could not read, who hides
behind reused ids, and records that contradict each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.temporal import CLOCK_FORMATS, duration_hours
from aerolith.jobs import audited, medallion
from aerolith.jobs.common import load
from aerolith.operators.components import connected_components
from aerolith.operators.dedupe import first_per_key, later_with_first
from aerolith.operators.joins import left_join_unique
from aerolith.operators.overlaps import count_overlaps
from aerolith.plans import medallion as plan
from aerolith.sources.layers import stored
from aerolith.sources.tables import REQUIRED_COLUMNS

# Times without seconds, and full date-times, of which the clock time counts.
MORE_FORMATS = [*CLOCK_FORMATS, "H:mm", "yyyy-MM-dd HH:mm:ss"]


def overlapping_trips(spark: SparkSession, root: str) -> DataFrame:
    """Bookings that put one passenger on two flights at once, a sign of double
    booking, a shared id or corrupted data, with the number of such flights.

    Cancelled bookings and flights without a sound duration don't count.
    """
    flights = (audited.strict_durations(spark, root).filter("duration_hours IS NOT NULL")
               .select("flight_id", F.struct("departure_time", "arrival_time").alias("_flight")))
    bookings = (medallion.silver_bookings(spark, root)
                .filter("passenger_id IS NOT NULL AND status != 'CANCELLED'").select("booking_id", "passenger_id", "flight_id"))
    trips = left_join_unique(bookings, flights, "flight_id").filter("_flight IS NOT NULL").select(*bookings.columns, "_flight.*")
    return count_overlaps(trips, "passenger_id", "departure_time", "arrival_time", "overlapping_trips").filter("overlapping_trips > 0")


def passenger_conflict_review(spark: SparkSession, root: str) -> DataFrame:
    """For each row set aside because its passenger id was taken: whether it is
    a copy, the same person or someone else, and under which id that person is
    known. Persons are told apart by their national id, which is not shown."""
    passengers = load(spark, root, "passengers")
    same = [F.col(c).eqNullSafe(F.col("_first")[c]) for c in REQUIRED_COLUMNS["passengers"]]
    copy = same[0]
    for column in same[1:]:
        copy = copy & column
    person, kept_person = F.col("aadhaar_id"), F.col("_first.aadhaar_id")
    kind = (F.when(copy, "copy").when(person.isNull() | kept_person.isNull(), "unknown")
            .when(person == kept_person, "same_person").otherwise("other_person"))
    # Spark keeps the two least ids of a person in each task before it shuffles them.
    order = F.row_number().over(Window.partitionBy("aadhaar_id").orderBy("passenger_id"))
    known = (first_per_key(passengers, ["passenger_id"]).filter("aadhaar_id IS NOT NULL AND passenger_id IS NOT NULL")
             .select("aadhaar_id", "passenger_id", order.alias("n")).filter("n <= 2")
             .groupBy("aadhaar_id").agg(F.min("passenger_id").alias("_least"), F.max("passenger_id").alias("_next")))
    other = F.when(~F.col("_least").eqNullSafe(F.col("passenger_id")), F.col("_least")).when(
        F.col("_next") != F.col("passenger_id"), F.col("_next"))
    return left_join_unique(later_with_first(passengers, "passenger_id"), known, "aadhaar_id").select(
        "passenger_id", "first_name", "last_name", kind.alias("kind"), other.alias("known_as"))


def discarded_amendments(spark: SparkSession, root: str) -> DataFrame:
    """Booking and payment rows dropped as duplicates although they change the
    status or the amount, so that changes lost to gold can be reviewed."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    bookings = later_with_first(plan.silver_bookings_clean(medallion.bronze(spark, root, "bookings"))
                                .select("booking_id", "status", "_ord"), "booking_id")
    payments = later_with_first(plan.silver_payments_clean(medallion.bronze(spark, root, "payments"))
                                .select("payment_id", "amount", "_ord"), "payment_id")
    changed = lambda c: ~F.col(c).eqNullSafe(F.col("_first")[c])
    return bookings.filter(changed("status")).select(
        F.lit("bookings").alias("table_name"), F.col("booking_id").alias("record_key"),
        F.col("_first.status").alias("kept_status"), F.col("status").alias("later_status"),
        number.alias("kept_amount"), number.alias("later_amount"),
    ).unionByName(payments.filter(changed("amount")).select(
        F.lit("payments").alias("table_name"), F.col("payment_id").alias("record_key"),
        text.alias("kept_status"), text.alias("later_status"),
        F.col("_first.amount").alias("kept_amount"), F.col("amount").alias("later_amount")))


def recovered_flight_durations(spark: SparkSession, root: str, formats: Sequence[str] = MORE_FORMATS) -> DataFrame:
    """Flights whose duration the default time formats can't tell but a longer
    list of ``formats`` can. With the default list alone there are none."""
    flights = plan.silver_flights(medallion.bronze(spark, root, "flights")).filter("calculated_duration_hours IS NULL")
    return (flights.withColumn("calculated_duration_hours", plan.clock_duration(formats))
            .filter("calculated_duration_hours IS NOT NULL")
            .select("flight_id", "departure_time", "arrival_time", "calculated_duration_hours"))


def late_flight_entries(spark: SparkSession, root: str) -> DataFrame:
    """Flights that were entered in the flight sheet only after they had
    departed. A flight's first dated save enters it; renamed flights are left
    out, as the journal can't tell which of them a save was for."""
    entered = (load(spark, root, "flight_entries").filter("saved_at IS NOT NULL AND flight_id IS NOT NULL")
               .groupBy("flight_id").agg(F.min("saved_at").alias("entered_at")))
    flights = audited.flight_frames(spark, root).scored.filter(F.col("flight_id") == F.col("_original_id"))
    return (flights.join(entered, "flight_id").filter("entered_at > departure_time")
            .select("flight_id", "airline", "route", "departure_time", "entered_at",
                    duration_hours("departure_time", "entered_at").alias("hours_late")))


def passenger_id_groups(spark: SparkSession, root: str) -> DataFrame:
    """Passenger ids that are entangled because people have several ids and ids
    are reused: each id with its group, named by the least id in it, and the
    numbers of ids and people there.

    Rows with the same national id link their passenger ids. National ids that
    are not 12 digits link nothing, and none is shown.
    """
    seen = (load(spark, root, "passengers").filter(F.col("passenger_id").isNotNull() & F.col("aadhaar_id").rlike(r"^[0-9]{12}\z"))
            .select("passenger_id", "aadhaar_id").distinct())
    least = stored(seen.groupBy("aadhaar_id").agg(F.min("passenger_id").alias("a")), "id_groups")
    groups = stored(connected_components(seen.join(least, "aadhaar_id").select("a", F.col("passenger_id").alias("b"))), "id_groups")
    # All ids of a person are in one group, so the person counts where the least of them is.
    people = (least.groupBy("a").agg(F.count("*").alias("people")).join(groups, F.col("a") == F.col("node"))
              .groupBy("component").agg(F.sum("people").alias("people")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size")).filter("group_size > 1").join(people, "component")
    return left_join_unique(groups, sizes, "component").filter("group_size > 1").select(
        F.col("component").alias("group_id"), F.col("node").alias("passenger_id"), "group_size", "people")

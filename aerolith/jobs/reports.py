"""Reports over the gold tables and cross-profile reconciliation.

Payments are always summed per booking first and then joined, so the join
never multiplies a booking by its number of payments and the hot
group-booking account is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.numeric import money_part, money_parts, money_total, money_sum, round_half_even
from aerolith.jobs import audited as audited_jobs
from aerolith.jobs import medallion as med
from aerolith.jobs.common import load, report_round
from aerolith.operators import kpis
from aerolith.operators.peaks import busiest_hour
from aerolith.plans import audited as audited_plan


def booking_revenue(fact_payments: DataFrame) -> DataFrame:
    """Per booking id: its valid payment total in parts and the count of
    valid payments."""
    return (fact_payments.filter(F.col("is_valid_payment") & F.col("booking_id").isNotNull())
            .groupBy("booking_id")
            .agg(money_part("amount"), F.count(F.lit(1)).alias("_paid")))


def kpi_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sum and number of valid gold payments, and the number of invalid ones."""
    pay = med.gold_fact_payments(spark, root)
    return pay.agg(
        F.coalesce(money_sum(F.when(F.col("is_valid_payment"), F.col("amount"))),
                   F.lit(0.0)).alias("total_revenue"),
        F.count_if(F.col("is_valid_payment")).alias("valid_payments"),
        F.count_if(~F.col("is_valid_payment")).alias("invalid_payments"))


def kpi_route_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and revenue per directed route, ranked by each (ties share a rank)."""
    fb = med.gold_fact_bookings(spark, root)
    rev = booking_revenue(med.gold_fact_payments(spark, root))
    per_route = (fb.filter(F.col("source").isNotNull() & F.col("destination").isNotNull())
                 .join(rev, "booking_id", "left")
                 .groupBy("source", "destination")
                 .agg(F.count(F.lit(1)).alias("bookings"), money_parts())
                 .withColumn("revenue", money_total()))
    # Ranks run over the route table (one row per route), not over bookings.
    return per_route.select(
        "source", "destination", "bookings", "revenue",
        F.rank().over(Window.orderBy(F.desc("bookings"))).cast("int").alias("bookings_rank"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int").alias("revenue_rank"))


def kpi_executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: bookings, revenue, mean flight duration and cancellation rate."""
    fb = med.gold_fact_bookings(spark, root).agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(F.col("status") == "CANCELLED").alias("_cancelled"))
    pay = med.gold_fact_payments(spark, root).agg(
        F.coalesce(money_sum(F.when(F.col("is_valid_payment"), F.col("amount"))),
                   F.lit(0.0)).alias("total_revenue"))
    dur = med.gold_dim_flight(spark, root).agg(
        F.avg("calculated_duration_hours").alias("avg_flight_duration_hours"))
    out = fb.crossJoin(pay).crossJoin(dur).select(
        "total_bookings", "total_revenue", "avg_flight_duration_hours",
        F.when(F.col("total_bookings") > 0,
               F.col("_cancelled") / F.col("total_bookings") * 100).alias("cancellation_rate_pct"))
    return report_round(out, ["avg_flight_duration_hours", "cancellation_rate_pct"])


def kpi_airline_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Flights, share, mean duration and cancellation rate per airline."""
    dim = med.gold_dim_flight(spark, root)
    flights = kpis.gold_airline_flights(dim)
    total = dim.agg(F.count(F.lit(1)).alias("_all"))
    dur = kpis.gold_avg_duration_by_airline(dim)
    canc = kpis.gold_cancellation_rate(med.gold_fact_bookings(spark, root))
    out = (flights.crossJoin(F.broadcast(total))
           .join(dur, "airline", "left").join(canc, "airline", "left")
           .select("airline", "total_flights_operated",
                   (F.lit(100.0) * F.col("total_flights_operated") / F.col("_all")).alias("share_pct"),
                   "avg_duration_hours", "cancellation_rate_pct"))
    return report_round(out, ["share_pct", "avg_duration_hours", "cancellation_rate_pct"])


def kpi_airline_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, paid bookings and valid revenue per airline."""
    fb = med.gold_fact_bookings(spark, root).filter(F.col("airline").isNotNull())
    rev = booking_revenue(med.gold_fact_payments(spark, root))
    return (fb.join(rev, "booking_id", "left").groupBy("airline")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(F.col("_paid") > 0).alias("paid_bookings"),
                 money_parts())
            .select("airline", "bookings", "paid_bookings", money_total().alias("revenue")))


def booking_paid_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per silver booking: number and sum of its valid silver payments."""
    bookings = med.silver_bookings(spark, root)
    pays = (med.silver_payments(spark, root)
            .filter(F.col("amount").isNotNull() & F.col("booking_id").isNotNull())
            .groupBy("booking_id").agg(F.count(F.lit(1)).alias("payment_count"),
                                       money_part("amount")))
    return bookings.join(pays, "booking_id", "left").select(
        "booking_id", "status",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("long").alias("payment_count"),
        money_total().alias("paid_amount"))


def profile_disagreement_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose medallion and audited durations disagree."""
    silver = med.silver_flights(spark, root).filter(F.col("flight_id").isNotNull()).select(
        "flight_id", F.col("calculated_duration_hours").alias("medallion_hours"))
    audited = audited_jobs.audited_flight_frame(spark, root).select(
        "flight_id", round_half_even("duration_hours", 2).alias("audited_hours"))
    m, a = F.col("medallion_hours"), F.col("audited_hours")
    return (silver.join(audited, "flight_id")
            .filter((m.isNull() != a.isNull()) | (m != a))
            .select("flight_id", "medallion_hours", "audited_hours"))


def route_matrix(spark: SparkSession, root: str, measure: str = "flight_count") -> DataFrame:
    """Source-by-destination matrix of an audited route measure, one column
    per destination. The column set is bounded by the number of cities
    (``spark.sql.pivotMaxValues``)."""
    traffic = kpis.kpi_route_traffic(audited_jobs.audited_flight_frame(spark, root))
    return traffic.groupBy("source").pivot("destination").agg(F.first(measure)).orderBy("source")


def kpi_monthly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Flights per departure month over the audited flights: flights, timed
    flights, mean duration, overnight flights and duration outliers. Flights
    without a departure time have no month and are left out."""
    flights = audited_jobs.audited_flight_frame(spark, root)
    month = F.date_format("departure_time", "yyyy-MM")
    out = (flights.filter(F.col("departure_time").isNotNull()).groupBy(month.alias("month"))
           .agg(F.count(F.lit(1)).alias("flights"), F.count("duration_hours").alias("timed_flights"),
                F.avg("duration_hours").alias("avg_duration_hours"),
                F.count_if(F.col("is_overnight")).alias("overnight_flights"),
                F.count_if(F.col("duration_anomaly_flag")).alias("outliers")))
    return report_round(out.orderBy("month"), ["avg_duration_hours"])


def passenger_booking_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per audited passenger: booking rows under the id, cancelled ones, and
    the valid payments of the distinct bookings made under the id.

    Booking ids are paired with passengers first (distinct pairs), so a
    repeated booking row does not count its payments twice; payments are
    summed per booking before the join, and per-passenger totals are
    combined map-side, which keeps a group-booking account holding a large
    share of all bookings spread over many tasks.
    """
    passengers = audited_jobs.audited_passengers(spark, root).select("passenger_id")
    bookings = load(spark, root, "bookings")
    counts = (bookings.filter(F.col("passenger_id").isNotNull()).groupBy("passenger_id")
              .agg(F.count(F.lit(1)).alias("bookings"),
                   F.count_if(F.col("status") == "CANCELLED").alias("cancelled_bookings")))
    pairs = (bookings.filter(F.col("passenger_id").isNotNull() & F.col("booking_id").isNotNull())
             .select("passenger_id", "booking_id").distinct())
    paid = (audited_plan.audit_payments(load(spark, root, "payments"))
            .filter(F.col("amount").isNotNull() & F.col("booking_id").isNotNull())
            .groupBy("booking_id").agg(money_part("amount")))
    revenue = (pairs.join(paid, "booking_id").groupBy("passenger_id")
               .agg(money_parts()))
    return (passengers.join(counts, "passenger_id", "left").join(revenue, "passenger_id", "left")
            .select("passenger_id",
                    F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings"),
                    F.coalesce(F.col("cancelled_bookings"), F.lit(0)).cast("long").alias("cancelled_bookings"),
                    money_total().alias("paid_amount")))


def airport_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each city's departures and arrivals, and its busiest 60 minutes of both.

    A flight whose duration is unknown or not within 0 to 8 hours has no
    usable arrival. One from a city to itself counts as both.
    """
    flights = audited_jobs.audited_flight_frame(spark, root)
    event = lambda city, at, leaves: F.struct(F.col(city).alias("city"), at.alias("at"),
                                              F.lit(leaves).alias("departures"), F.lit(1 - leaves).alias("arrivals"))
    landed = F.when(F.col("duration_hours").between(0, 8), F.col("arrival_time"))
    events = (flights.select(F.inline(F.array(event("source", F.col("departure_time"), 1), event("destination", landed, 0))))
              .filter("city IS NOT NULL AND at IS NOT NULL"))
    totals = events.groupBy("city").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    return totals.join(busiest_hour(events, "city", "at", ["departures", "arrivals"]), "city")


CUBE = ["airline", "source", "destination"]


def _first_of(level: list[str], others: list[str]) -> Column:
    """Whether a row is the first of its passenger in its group of a level."""
    return F.row_number().over(Window.partitionBy("passenger_id", *level).orderBy(*others)) == 1


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's measures at every level of airline, source and
    destination. ``level`` names the columns a row splits by; the others are
    null in it, and so are missing values, which form groups of their own.

    Facts are first combined per route, airline and passenger. Of a passenger's
    rows, one in each group of a level is marked as the first, so that passengers
    are counted by adding marks up. Everything is then combined per route and
    airline, and only these few rows are repeated for the eight levels. Without
    flights and bookings there are no rows.
    """
    flights = med.gold_dim_flight(spark, root).groupBy(*CUBE).agg(
        F.count(F.lit(1)).alias("flights"), F.count("calculated_duration_hours").alias("_timed"),
        F.sum(F.col("calculated_duration_hours").cast("decimal(18,6)")).alias("_hours"))  # exact in any order
    paid = booking_revenue(med.gold_fact_payments(spark, root))
    bookings = (med.gold_fact_bookings(spark, root).join(paid, "booking_id", "left")
                .groupBy(*CUBE, "passenger_id")
                .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == "CANCELLED").alias("_cancelled"),
                     money_parts()))
    # Levels are numbered as grouping_id does: a bit is set for each column that the level lacks.
    number = lambda level: sum(4 >> i for i, c in enumerate(CUBE) if c not in level)
    known = F.col("passenger_id").isNotNull()
    marked = bookings.repartition("passenger_id").withColumn("_first_0", known).withColumn("_first_7", known & _first_of([], CUBE))
    for turn in range(3):
        # Levels that begin another one share its sort.
        columns = CUBE[turn:] + CUBE[:turn]
        for n in (1, 2):
            marked = marked.withColumn(f"_first_{number(columns[:n])}", known & _first_of(columns[:n], columns[n:]))
    routes = marked.groupBy(*CUBE).agg(
        F.sum("bookings").alias("bookings"), F.sum("_cancelled").alias("_cancelled"), money_parts(),
        *[F.count_if(F.col(f"_first_{g}")).alias(f"_passengers_{g}") for g in range(8)])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    cube = (flights.unionByName(routes, allowMissingColumns=True).cube(*CUBE)
            .agg(*[F.grouping(c).alias(f"_no_{c}") for c in CUBE], total("flights").alias("flights"),
                 (F.sum("_hours").cast("double") / F.nullif(F.sum("_timed"), F.lit(0))).alias("avg_duration_hours"),
                 total("bookings").alias("bookings"), F.grouping_id().alias("_level"),
                 F.array(*[total(f"_passengers_{g}") for g in range(8)]).alias("_passengers"),
                 (100 * F.sum("_cancelled") / F.nullif(F.sum("bookings"), F.lit(0))).alias("cancellation_rate_pct"),
                 money_parts())
            .withColumn("passengers", F.get("_passengers", F.col("_level").cast("int"))))
    level = F.concat_ws(",", *[F.when(F.col(f"_no_{c}") == 0, c) for c in CUBE])
    out = cube.select(level.alias("level"), *CUBE, "flights", "avg_duration_hours", "bookings", "passengers",
                      "cancellation_rate_pct", money_total().alias("revenue"))
    return report_round(out, ["avg_duration_hours", "cancellation_rate_pct"])

"""KPI aggregates. Every grouped KPI leaves out null group keys and runs as
partial plus final aggregates, so hot groups are combined map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.numeric import money_avg, money_sum, round_half_even
from aerolith.operators.stats import exact_quantiles

OVERALL_LABELS = ["Average Flight Duration (hrs)", "Median Flight Duration (hrs)",
                  "Min Duration (hrs)", "Max Duration (hrs)", "Overnight Flights", "Total Flights"]


def order_kpi(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Largest ``measure`` first, ties broken by the keys (a sort over the
    small aggregated result)."""
    return df.orderBy(F.desc(measure), *[F.asc(k) for k in keys])


def _metric_rows(one_row: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame into ``metric, value`` rows (value as double)."""
    structs = [F.struct(F.lit(label).alias("metric"), F.col(col).cast("double").alias("value"))
               for label, col in pairs]
    return one_row.select(F.explode(F.array(*structs)).alias("m")).select("m.*")


# ------------------------------------------------------------ audited KPIs

def kpi_overall_duration(flights: DataFrame) -> DataFrame:
    """Mean, median, min and max duration, overnight flights and total flights."""
    d = "duration_hours"
    row = flights.agg(F.avg(d).alias("_avg"), F.min(d).alias("_min"), F.max(d).alias("_max"),
                      F.count_if(F.col("is_overnight")).alias("_overnight"),
                      F.count(F.lit(1)).alias("_total"))
    row = row.crossJoin(F.broadcast(exact_quantiles(flights, d, [0.5]).toDF("_median")))  # one row each
    return _metric_rows(row, list(zip(OVERALL_LABELS,
                                      ["_avg", "_median", "_min", "_max", "_overnight", "_total"])))


def kpi_duration_by_airline(flights: DataFrame) -> DataFrame:
    """Mean duration and count of timed flights per airline."""
    return order_kpi(flights.filter(F.col("airline").isNotNull()).groupBy("airline")
                     .agg(F.avg("duration_hours").alias("avg_duration_hours"),
                          F.count("duration_hours").alias("flight_count")), "flight_count", "airline")


def kpi_route_traffic(flights: DataFrame) -> DataFrame:
    """Flights, mean duration and outliers per directed route."""
    return (flights.filter(F.col("source").isNotNull() & F.col("destination").isNotNull())
            .groupBy("source", "destination")
            .agg(F.count("flight_id").alias("flight_count"),
                 F.avg("duration_hours").alias("avg_duration_hours"),
                 F.count_if(F.col("duration_anomaly_flag")).alias("anomaly_count"))
            .select("source", "destination",
                    F.concat(F.col("source"), F.lit("-"), F.col("destination")).alias("route"),
                    "flight_count", "avg_duration_hours", "anomaly_count"))


def top_routes(route_traffic: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest routes, ties broken by route text; ``rank_no`` from 1."""
    top = route_traffic.orderBy(F.desc("flight_count"), F.asc("route")).limit(n)
    w = Window.orderBy(F.desc("flight_count"), F.asc("route"))  # over at most n rows
    return top.select(F.row_number().over(w).alias("rank_no"), *route_traffic.columns)


def kpi_airline_distribution(flights: DataFrame) -> DataFrame:
    """Flights per airline and their share of all flights, half-even to 2 places."""
    total = flights.agg(F.count(F.lit(1)).alias("_all"))
    counts = flights.groupBy("airline").agg(F.count(F.lit(1)).alias("flight_count"))
    return (counts.crossJoin(F.broadcast(total))  # one row
            .select("airline", "flight_count",
                    round_half_even(F.col("flight_count") / F.col("_all") * 100, 2)
                    .alias("pct_of_total")))


def kpi_anomalies_summary(log: DataFrame) -> DataFrame:
    """Log rows per issue code."""
    return order_kpi(log.groupBy("issue").agg(F.count(F.lit(1)).alias("count")), "count", "issue")


def kpi_booking_status(bookings: DataFrame) -> DataFrame:
    """Bookings per (recoded) status."""
    return order_kpi(bookings.groupBy("status").agg(F.count(F.lit(1)).alias("booking_count")),
                     "booking_count", "status")


def kpi_revenue_by_method(payments: DataFrame) -> DataFrame:
    """Revenue, mean amount and count of valid amounts per payment method."""
    return (payments.filter(F.col("payment_method").isNotNull()).groupBy("payment_method")
            .agg(F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_revenue"),
                 money_avg("amount").alias("avg_amount"),
                 F.count("amount").alias("tx_count")))


def route_duration_stats(flights: DataFrame) -> DataFrame:
    """Per-route flights, timed flights, mean and sample deviation of duration."""
    return (flights.filter(F.col("route").isNotNull()).groupBy("route")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count("duration_hours").alias("timed_flights"),
                 F.avg("duration_hours").alias("route_mean_hours"),
                 F.coalesce(F.stddev_samp("duration_hours"), F.lit(0.0)).alias("route_std_hours")))


def duration_histogram(flights: DataFrame, lo: float = 0.0, hi: float = 10.0,
                       bins: int = 20) -> DataFrame:
    """Flights and outliers per equal-width duration bucket; bucket 0 and
    ``bins + 1`` hold values below ``lo`` and at or above ``hi``."""
    width = (hi - lo) / bins
    d = F.col("duration_hours")
    bucket = (F.when(d < lo, 0).when(d >= hi, bins + 1)
              .otherwise(F.floor((d - lo) / width).cast("int") + 1))
    counted = (flights.filter(d.isNotNull()).groupBy(bucket.alias("bucket"))
               .agg(F.count(F.lit(1)).alias("flight_count"),
                    F.count_if(F.col("duration_anomaly_flag")).alias("outlier_count")))
    b = F.col("bucket")
    bucket_lo = F.when(b == 0, F.lit(None)).otherwise(F.lit(lo) + (b - 1) * width)
    bucket_hi = F.when(b == bins + 1, F.lit(None)).otherwise(F.lit(lo) + b * width)
    return counted.select(b.cast("int").alias("bucket"), bucket_lo.cast("double").alias("bucket_lo"),
                          bucket_hi.cast("double").alias("bucket_hi"),
                          "flight_count", "outlier_count")


def approx_quantiles(flights: DataFrame, value: str = "duration_hours",
                     qs: tuple[float, ...] = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch (rank error about
    1/accuracy of n); actual values, not interpolated. No rows without values."""
    one = flights.agg(F.percentile_approx(value, list(qs), accuracy).alias("_v"),
                      F.count(value).alias("_n"))
    return (one.filter(F.col("_n") > 0)
            .select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                           F.col("_v").alias("value"))).alias("z"))
            .select(F.col("z.quantile").cast("double").alias("quantile"),
                    F.col("z.value").cast("double").alias("value")))


def describe_numeric(df: DataFrame, value: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max."""
    row = df.agg(F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
                 F.min(value).alias("min"), F.max(value).alias("max"))
    quartiles = exact_quantiles(df, value, [0.25, 0.5, 0.75]).toDF("p25", "p50", "p75")
    return row.crossJoin(F.broadcast(quartiles)).select(  # one row each
        "count", "mean", "std", "min", "p25", "p50", "p75", "max")


# ------------------------------------------------------------ gold KPIs

def gold_avg_duration_by_airline(dim_flight: DataFrame) -> DataFrame:
    return (dim_flight.filter(F.col("airline").isNotNull()).groupBy("airline")
            .agg(F.avg("calculated_duration_hours").alias("avg_duration_hours")))


def gold_route_bookings(fact_bookings: DataFrame) -> DataFrame:
    return (fact_bookings.filter(F.col("source").isNotNull() & F.col("destination").isNotNull())
            .groupBy("source", "destination").agg(F.count(F.lit(1)).alias("total_bookings")))


def gold_airline_flights(dim_flight: DataFrame) -> DataFrame:
    return order_kpi(dim_flight.filter(F.col("airline").isNotNull()).groupBy("airline")
                     .agg(F.count(F.lit(1)).alias("total_flights_operated")),
                     "total_flights_operated", "airline")


def gold_cancellation_rate(fact_bookings: DataFrame) -> DataFrame:
    return (fact_bookings.filter(F.col("airline").isNotNull()).groupBy("airline")
            .agg((F.count_if(F.col("status") == "CANCELLED") / F.count(F.lit(1)) * 100)
                 .alias("cancellation_rate_pct")))

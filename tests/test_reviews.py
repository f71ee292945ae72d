"""Reviews for data stewards, on small tables made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from helpers import DATA_DIR, one_column
from pyspark.sql import functions as F

from aerolith.functions.temporal import CLOCK_FORMATS, parse_clock
from aerolith.jobs import reviews
from aerolith.operators.dedupe import later_with_first
from aerolith.operators.overlaps import count_overlaps
from aerolith.operators.peaks import busiest_hour

PASSENGER = "passenger_id string, first_name string, last_name string, aadhaar_id string, email string, phone string"


def test_overlaps_match_all_pairs(spark):
    pick, day = random.Random(4), datetime(2026, 3, 1)
    rows = []
    for i in range(500):
        start = day + timedelta(minutes=30 * pick.randrange(200))
        rows.append((i, "group" if i % 3 else f"p{i % 9}", start, start + timedelta(minutes=30 * pick.randrange(12))))
    df = spark.createDataFrame(rows, "id int, who string, a timestamp_ntz, b timestamp_ntz")
    got = {r["id"]: r["overlaps"] for r in count_overlaps(df, "who", "a", "b").collect()}
    assert got == {i: sum(w == v and i != j and a < d and c < b for j, v, c, d in rows) for i, w, a, b in rows}


def test_one_account_is_swept_by_many_tasks(spark):
    """The sweep's windows hold one day of an account each."""
    hours = F.make_interval(hours=F.col("id").cast("int"))
    trips = spark.range(20_000).select(F.lit("group").alias("who"), (F.lit(datetime(2026, 1, 1)).cast("timestamp_ntz") + hours).alias("a"))
    df = trips.withColumn("b", F.col("a") + F.expr("INTERVAL 3 HOURS"))
    assert count_overlaps(df, "who", "a", "b").groupBy("overlaps").count().count() == 3
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        count_overlaps(df, "who", "a", "b")._jdf.queryExecution(), "simple")
    sweeps = [line for line in plan.splitlines() if "Window [" in line and "so_far" not in line and "at#" in line]
    assert sweeps and all("day#" in line for line in sweeps)


def test_conflicts_are_told_apart_without_showing_national_ids(spark, tmp_path):
    person = lambda i, name, national, phone="1": (i, name, "L", national, "e@example.org", phone)
    rows = [person("P1", "Ann", "11"), person("P1", "Ann", "11"), person("P1", "ann", "11"), person("P1", "Bob", "22"),
            person("P2", "Bob", "22"), person("P0", "Ann", "11"), person("P1", "Cid", None), person("P2", "Dan", "33"),
            person("P3", "Eve", None), person("P3", "Eve", None), person("P3", "Eve", "11")]
    spark.createDataFrame(rows, PASSENGER).coalesce(1).write.parquet(f"{tmp_path}/passengers.parquet")
    got = reviews.passenger_conflict_review(spark, str(tmp_path))
    assert got.columns == ["passenger_id", "first_name", "last_name", "kind", "known_as"]
    assert sorted((r[0], r[1], r[3], r[4]) for r in got.collect()) == sorted([
        ("P1", "Ann", "copy", "P0"), ("P1", "ann", "same_person", "P0"), ("P1", "Bob", "other_person", "P2"),
        ("P1", "Cid", "unknown", None), ("P2", "Dan", "other_person", None), ("P3", "Eve", "copy", None),
        ("P3", "Eve", "unknown", "P0")], key=str)


def test_later_rows_of_missing_ids_are_compared(spark):
    rows = [(None, "a", 5), (None, "b", 2), (None, "b", 9), ("k", "c", 1), ("k", "d", 3), ("m", "x", 4)]
    df = spark.createDataFrame(rows, "k string, v string, _ord long")
    got = later_with_first(df, "k").select("k", "v", "_first.v").collect()
    assert sorted(map(tuple, got), key=str) == [("k", "d", "c"), (None, "a", "b"), (None, "b", "b")]


def test_times_are_read_by_the_first_fitting_format(spark):
    texts = ["9:05", "09:05", "9:5", "24:00", "2026-02-28 21:05:09", "2026-02-30 21:05:09", "2026-02-28 9:05:09", "9:05:10 pm", "TBD", None]
    read = one_column(spark, texts, lambda c: parse_clock(c, reviews.MORE_FORMATS))
    assert read == [32700, 32700, None, None, 75909, None, None, 75910, None, None]
    with pytest.raises(ValueError, match="unknown parts: x"):
        parse_clock("t", ["H:x"])


def test_default_formats_recover_nothing(spark):
    assert reviews.recovered_flight_durations(spark, f"{DATA_DIR}/odd", CLOCK_FORMATS).count() == 0


def test_tangled_ids_are_grouped_through_others(spark, tmp_path):
    n = lambda i: f"{i:012d}"
    rows = [("B", n(1)), ("C", n(1)), ("C", n(2)), ("a", n(2)), ("a", n(2)), ("D", n(3)), ("D", n(4)), ("E", "12345"), ("F", "12345"),
            ("G", None), (None, n(3)), ("H", n(5)), ("H ", n(5)), ("I", n(6) + "\n"), ("J", n(6) + "\n")]
    table = spark.createDataFrame([(i, "x", "y", person, "e", "1") for i, person in rows], PASSENGER)
    table.write.parquet(f"{tmp_path}/passengers.parquet")
    got = reviews.passenger_id_groups(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [
        ("B", "B", 3, 2), ("B", "C", 3, 2), ("B", "a", 3, 2), ("H", "H", 2, 1), ("H", "H ", 2, 1)]


def test_busiest_hours_match_trying_every_start(spark):
    """Events lie close to midnight, at equal moments and exactly an hour apart."""
    pick, start, rows = random.Random(8), datetime(2026, 5, 1, 22), []
    for _ in range(600):
        at = start + timedelta(days=pick.randrange(3), minutes=10 * pick.randrange(24), microseconds=pick.choice([0, 0, -1]))
        rows.append((pick.choice("xxy"), at, *pick.choice([(1, 0), (0, 1)])))
    rows.append(("z", start, 0, 1))
    df = spark.createDataFrame(rows, "city string, at timestamp_ntz, dep int, arr int")
    got = {r["city"]: tuple(r)[1:] for r in busiest_hour(df, "city", "at", ["dep", "arr"]).collect()}
    for city in "xyz":
        own = [r for r in rows if r[0] == city]
        spans = {t: [e for e in own if t <= e[1] < t + timedelta(hours=1)] for _, t, _, _ in own}
        best = min(spans, key=lambda t: (-len(spans[t]), t))
        assert got[city] == (best, sum(e[2] for e in spans[best]), sum(e[3] for e in spans[best]))

"""Operators checked against brute-force versions on small frames built here,
including null keys, exact copies and one hot key."""

import random

import numpy as np
import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolith.operators import dedupe, stats
from aerolith.sources.tables import ORD


def frame(spark, rows):
    return spark.createDataFrame(rows, f"k string, v string, {ORD} long")


def brute_first(rows):
    best = {}
    for k, v, o in sorted(rows, key=lambda r: r[2]):
        best.setdefault(k, (k, v, o))
    return sorted(best.values(), key=lambda r: r[2])


def test_first_per_key_matches_brute_force(spark):
    rows = [("a", "1", 5), ("a", "2", 1), (None, "x", 7), (None, "y", 3), ("b", "3", 2)]
    got = sorted(map(tuple, dedupe.first_per_key(frame(spark, rows), ["k"]).collect()),
                 key=lambda r: r[2])
    assert got == brute_first(rows)


@pytest.mark.parametrize("null_keys", [True, False])
def test_number_within_key_hot_key_small_blocks(spark, null_keys):
    # One hot key spread over many blocks of four ordinals.
    rng = random.Random(7)
    ords = rng.sample(range(10_000), 400)
    rows = [("hot" if i % 3 else f"k{i % 7}", "v", o) for i, o in enumerate(ords)]
    got = dedupe.number_within_key(frame(spark, rows), ["k"], block_bits=2,
                                   null_keys=null_keys).collect()
    expected = {}
    for k in {r[0] for r in rows}:
        for n, o in enumerate(sorted(o for kk, _, o in rows if kk == k), start=1):
            expected[o] = n
    assert {r[ORD]: r["_n"] for r in got} == expected


def test_disambiguate_keys(spark):
    rows = [("A", "x", 1), ("A", "y", 2), ("A", "z", 3), ("B", "x", 4), (None, "a", 5), (None, "b", 6)]
    out = dedupe.disambiguate_keys(frame(spark, rows), "k").orderBy(ORD)
    assert [r["k"] for r in out.collect()] == ["A-DUP1", "A-DUP2", "A-DUP3", "B", None, None]


def test_exact_dedupe_keeps_first_and_logs_copies(spark):
    # Id A three times, the first two identical: one copy dropped, two renamed.
    rows = [("A", "x", 1), ("A", "x", 2), ("A", "y", 3), (None, None, 4), (None, None, 5)]
    kept, dropped = dedupe.dedupe_exact(frame(spark, rows))
    assert sorted(r[ORD] for r in kept.collect()) == [1, 3, 4]
    assert sorted(map(tuple, dropped.collect()), key=str) == [("A", "x"), (None, None)]
    renamed = dedupe.disambiguate_keys(kept, "k").orderBy(ORD)
    assert [r["k"] for r in renamed.collect()] == ["A-DUP1", "A-DUP2", None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["1", "2", None])),
                min_size=0, max_size=30),
       st.integers(min_value=1, max_value=6))
def test_split_first_is_partition_independent(spark, raw, parts):
    rows = [(k, v, i) for i, (k, v) in enumerate(raw)]
    df = frame(spark, rows).repartition(parts)
    first, later = dedupe.split_first(df, ["k"])
    f = sorted(r[ORD] for r in first.collect())
    later_ords = sorted(r[ORD] for r in later.collect())
    assert sorted(f + later_ords) == list(range(len(rows)))
    assert f == sorted(r[2] for r in brute_first(rows))
    # Deduplicating again changes nothing.
    again, none = dedupe.split_first(first, ["k"])
    assert sorted(r[ORD] for r in again.collect()) == f and none.count() == 0


def test_outlier_rule_needs_six_rows(spark):
    five = [("r", 2.0)] * 4 + [("r", 7.0)]
    six = [("r", 2.0)] * 5 + [("r", 7.0)]
    for rows, expected in [(five, 0), (six, 1)]:
        df = spark.createDataFrame(rows, "route string, d double")
        scored = stats.attach_group_stats(df, "route", "d").withColumn(
            "f", stats.outlier_flag("d", "route_mean_hours", "route_std_hours"))
        assert scored.filter("f").count() == expected


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]] + [(None,)], "v double")
    q = stats.exact_quantiles(df, "v", [0.25, 0.5, 0.75]).collect()[0]
    assert list(q) == [1.75, 2.5, 3.25]
    empty = spark.createDataFrame([], "v double")
    assert list(stats.exact_quantiles(empty, "v", [0.5]).collect()[0]) == [None]


@pytest.mark.parametrize("shape", ["spread", "ties", "heavy tail", "one", "negative"])
def test_quantiles_match_numpy(spark, shape):
    rng = np.random.default_rng(2)
    values = {"spread": rng.standard_normal(5000), "ties": rng.integers(0, 4, 3000).astype(float),
              "heavy tail": np.append(rng.random(3000) * 10.0 ** rng.integers(-9, 30, 3000), 0.0),
              "one": np.array([7.5]), "negative": -rng.random(1500)}[shape]
    rows = [("a", float(v)) for v in values] + [("b", 1.0), ("b", 2.0), ("c", None)]
    qs = [0, 0.01, 0.25, 0.5, 0.75, 1]
    got = {r[0]: r[1] for r in stats.quantiles_by_name(spark.createDataFrame(rows, "name string, value double"), qs).collect()}
    assert set(got) == {"a", "b"} and got["b"] == [1, 1.01, 1.25, 1.5, 1.75, 2]
    assert np.allclose(got["a"], np.quantile(values, qs), rtol=1e-12)


def test_a_million_copies_are_written_by_several_tasks(spark):
    row = spark.createDataFrame([("a", 1_000_000), ("b", 0), (None, 3)], "k string, n long")
    copies = dedupe.repeat_rows(row, "n").groupBy(F.spark_partition_id().alias("task")).agg(
        F.count_if(F.col("k") == "a").alias("a"), F.count("*").alias("all")).collect()
    assert sum(r["a"] for r in copies) == 1_000_000 and sum(r["all"] for r in copies) == 1_000_003
    assert max(r["a"] for r in copies) < 500_000


def test_revenue_kpi_with_only_invalid_amounts(spark):
    from aerolith.operators.kpis import kpi_revenue_by_method
    df = spark.createDataFrame([("UPI", 10.0), ("UPI", None), ("Voucher", None), (None, 5.0)],
                               "payment_method string, amount double")
    got = {r[0]: tuple(r[1:]) for r in kpi_revenue_by_method(df).collect()}
    assert got == {"UPI": (10.0, 10.0, 1), "Voucher": (0.0, None, 0)}

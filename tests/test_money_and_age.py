"""Money sums of any size, checks of empty tables, and streams over old files."""

import os
import time

import pytest

from aerolith.functions.numeric import money_sum
from aerolith.plans.audited import check_flight_invariants


@pytest.mark.parametrize("amounts, total", [([4e-7] * 10, 4e-6), ([4e-7], 4e-7), ([9e29] * 200, 1.8e32),
                                            ([0.1] * 3, 0.3), ([None], None), ([123456789012.34], 123456789012.34),
                                            ([1234567890123456.0, 1.0], 1234567890123457.0),
                                            ([99999999999.99, 0.02] * 500, 50000000000005.0)])
def test_money_sum(spark, amounts, total):
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert df.agg(money_sum("amount")).first()[0] == total


def test_invariants_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "flight_id string, duration_hours double")
    assert {r["violations"] for r in check_flight_invariants(empty).collect()} == {0}

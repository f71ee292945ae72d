"""Shared constants and helpers of the tests."""

import os

# Folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the odd set).
DATA_DIR = os.environ["TEST_DATA_DIR"]
TEST_SALT = "salt"  # made-up salt for the tests


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def one_column(spark, values, expr_fn, dtype="string"):
    """Apply a column expression to a one-column frame of ``values``; keeps order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.select(expr_fn("x").alias("y"), "i").orderBy("i").select("y").collect()]

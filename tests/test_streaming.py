"""Streaming jobs resume after a stop without losing or repeating rows."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aerolith.jobs import medallion
from aerolith.jobs import sql as sql_files
from aerolith.streaming import jobs as streaming
from aerolith.streaming.first_seen import first_seen_batch, first_seen_rows
from helpers import DATA_DIR, TEST_SALT


def _split(table: str, parts: int, folder: str) -> list[str]:
    """Write the table as ``parts`` files of consecutive rows, in name order."""
    data = pq.read_table(f"{DATA_DIR}/sf0.001/{table}.parquet")
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{table}.parquet/part-{i:03d}.parquet"
        paths.append(path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(data.slice(i * step, step), _pending(path))
    return paths


def _pending(path: str) -> str:
    """A hidden name in the same folder; file listings skip names starting with a dot."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.pending"


def _expected(name: str) -> list:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payments AS SELECT * FROM read_parquet('{DATA_DIR}/sf0.001/payments.parquet')")
    con.execute(f"CREATE VIEW bookings AS SELECT * FROM read_parquet('{DATA_DIR}/sf0.001/bookings.parquet')")
    return sorted(map(tuple, con.execute(sql_files.load(name, TEST_SALT)).fetchall()),
                  key=lambda r: str(r))


def _release(path: str) -> None:
    os.rename(_pending(path), path)


def test_revenue_stream_resumes_without_double_counting(spark):
    folder = tempfile.mkdtemp(prefix="aerolith-test-")
    paths = _split("payments", 3, folder)
    state = f"{folder}/state"
    _release(paths[0])
    streaming.stream_revenue_by_method(spark, folder, state, files_per_batch=1).collect()
    _release(paths[1])
    _release(paths[2])
    # A restart over the same state: earlier files are not counted again.
    got = streaming.stream_revenue_by_method(spark, folder, state, files_per_batch=1)
    rows = sorted(map(tuple, got.collect()), key=lambda r: str(r))
    assert rows == _expected("stream_revenue_by_method")


def test_bronze_stream_resumes(spark):
    folder = tempfile.mkdtemp(prefix="aerolith-test-")
    pending = []
    for table in ["flights_text", "bookings", "payments", "passengers"]:
        pending += _split(table, 2, folder)
    for path in pending[::2]:
        _release(path)
    out = f"{folder}/out"
    streaming.stream_bronze_ingest(spark, folder, out, files_per_batch=1).collect()
    for path in pending[1::2]:
        _release(path)
    got = sorted(map(tuple, streaming.stream_bronze_ingest(spark, folder, out, 1).collect()))
    con = duckdb.connect()
    for t in ["flights_text", "bookings", "payments", "passengers"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{DATA_DIR}/sf0.001/{t}.parquet')")
    assert got == sorted(map(tuple, con.execute(sql_files.load("stream_bronze_ingest")).fetchall()))


def _keyed_batch(spark, file, rows):
    return spark.createDataFrame(rows, "key string, v string, r long").withColumn(
        "_ord", F.struct(F.lit(file).alias("file"), F.col("r").alias("row"))).drop("r")


def test_replayed_and_late_batches(spark):
    state = tempfile.mkdtemp(prefix="aerolith-test-") + "/state"
    stored = lambda: sorted(map(tuple, first_seen_rows(
        spark, state, "key", "key string, v string").collect()), key=str)
    assert stored() == []
    batch = _keyed_batch(spark, "f", [("k1", "a", 0), ("k1", "b", 1), ("k2", "c", 2), (None, "n", 3)])
    first_seen_batch(batch, 0, "key", ["v"], state)
    first_seen_batch(batch, 0, "key", ["v"], state)  # a replay after a crash
    assert stored() == [("k1", "a"), ("k2", "c"), (None, "n")]
    later = _keyed_batch(spark, "g", [("k1", "z", 0), ("k3", "d", 1), (None, "m", 2)])
    first_seen_batch(later, 1, "key", ["v"], state)
    assert stored() == [("k1", "a"), ("k2", "c"), ("k3", "d"), (None, "n")]
    # A file that stands earlier in the source but arrives last.
    first_seen_batch(_keyed_batch(spark, "e", [("k2", "first", 9)]), 2, "key", ["v"], state)
    assert stored() == [("k1", "a"), ("k2", "first"), ("k3", "d"), (None, "n")]


def test_order_of_arrival_does_not_matter(spark):
    """Files that arrive last to first, a year apart, give the rows of one whole read."""
    folder = tempfile.mkdtemp(prefix="aerolith-test-")
    for table in ["bookings", "payments"]:
        for i, path in enumerate(_split(table, 4, folder)):
            _release(path)
            os.utime(path, (1.7e9 - i * 3.15e7,) * 2)
    merged = streaming.silver_incremental_merge(spark, folder, f"{folder}/s1", 1)
    whole = medallion.silver_bookings(spark, f"{DATA_DIR}/sf0.001")
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    revenue = streaming.stream_revenue_by_method(spark, folder, f"{folder}/s2", 1)
    assert sorted(map(tuple, revenue.collect()), key=str) == _expected("stream_revenue_by_method")

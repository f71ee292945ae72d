"""A table split over several files keeps its source order: earlier files by
path first, then earlier rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from aerolith.jobs import medallion
from aerolith.sources import tables
from helpers import DATA_DIR


def _split_copy(table: str, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="aerolith-test-")
    data = pq.read_table(f"{DATA_DIR}/sf0.001/{table}.parquet")
    step = -(-data.num_rows // parts)
    os.makedirs(f"{folder}/{table}.parquet")
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), f"{folder}/{table}.parquet/part-{i:03d}.parquet")
    return folder


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_split_table_keeps_first_rows(spark, broadcast_bytes):
    folder = _split_copy("bookings", 4)
    whole = sorted(map(tuple, medallion.silver_bookings(spark, f"{DATA_DIR}/sf0.001").collect()), key=str)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    split = sorted(map(tuple, medallion.silver_bookings(spark, folder).collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert split == whole


def test_ordinals_are_unique_and_ordered(spark):
    folder = _split_copy("payments", 3)
    df = tables.read_table(spark, folder, "payments")
    rows = df.select("payment_id", tables.ORD).orderBy(tables.ORD).collect()
    original = pq.read_table(f"{DATA_DIR}/sf0.001/payments.parquet").column("payment_id").to_pylist()
    assert [r[0] for r in rows] == original
    assert len({r[1] for r in rows}) == len(rows)


def test_missing_table_fails(spark):
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, tempfile.mkdtemp(prefix="aerolith-test-"), "flights")

"""Every job that has SQL stating its result is compared with DuckDB running
that SQL over the same tables, row for row (as multisets)."""

import math
import os

import duckdb
import pytest

from aerolith.catalog import JOBS
from aerolith.jobs import sql as sql_files
from helpers import DATA_DIR, TEST_SALT

TABLES = ["flights", "flights_text", "bookings", "payments", "passengers", "flight_entries"]
SETS = [s for s in ["sf0.001", "odd"] if os.path.isdir(os.path.join(DATA_DIR, s))]
NAMES = [n for n in sql_files.names() if n in JOBS]


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    return value


def _multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for s in SETS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{DATA_DIR}/{s}/{t}.parquet')")
        cons[s] = con
    yield cons


def test_every_sql_file_names_a_job():
    assert set(sql_files.names()) <= set(JOBS)


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, duck, name, table_set):
    df = JOBS[name](spark, f"{DATA_DIR}/{table_set}")
    cur = duck[table_set].execute(sql_files.load(name, TEST_SALT))
    assert df.columns == [d[0] for d in cur.description]
    assert _multiset(tuple(r) for r in df.collect()) == _multiset(cur.fetchall())

"""Jobs without SQL for their result, checked against brute-force versions
computed here in plain Python."""

import collections
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aerolith.jobs import audited, reports
from helpers import DATA_DIR


def test_route_matrix_matches_pivot(spark):
    root = f"{DATA_DIR}/sf0.001"
    matrix = reports.route_matrix(spark, root)
    traffic = {(r["source"], r["destination"]): r["flight_count"]
               for r in audited.kpi_route_traffic(spark, root).collect()}
    destinations = sorted({d for _, d in traffic})
    assert matrix.columns == ["source", *destinations]
    rows = matrix.collect()
    assert [r["source"] for r in rows] == sorted({s for s, _ in traffic})
    for r in rows:
        for d in destinations:
            assert r[d] == traffic.get((r["source"], d))

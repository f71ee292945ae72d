"""The command-line runner writes a job's result."""

import tempfile

from aerolith.__main__ import main
from helpers import DATA_DIR


def test_cli_output_root_for_writing_jobs(spark):
    import os

    root = tempfile.mkdtemp(prefix="aerolith-test-")
    main(["medallion_end_to_end", f"{DATA_DIR}/sf0.001", "--output-root", root, "--out", f"{root}/counts"])
    assert sorted(os.listdir(f"{root}/gold")) == sorted(
        ["dim_flight", "dim_passenger", "fact_bookings", "fact_payments", "kpi_airline_distribution",
         "kpi_avg_duration_by_airline", "kpi_cancellation_rate", "kpi_route_traffic"])
    assert spark.read.parquet(f"{root}/counts").count() == 8

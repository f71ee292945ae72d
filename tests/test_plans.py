"""Plan checks: work stays in the JVM and scans read only what is needed."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolith.jobs import audited, medallion, reports
from aerolith.operators.dedupe import disambiguate_keys
from aerolith.sources.tables import read_table
from helpers import DATA_DIR


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_no_python_evaluation_in_jobs(spark):
    root = f"{DATA_DIR}/sf0.001"
    for df in [audited.audited_flights(spark, root), audited.anomaly_log(spark, root),
               medallion.gold_fact_bookings(spark, root), reports.kpi_route_revenue(spark, root)]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_windows_are_partitioned(spark):
    """Numbering colliding ids gathers no rows in one task."""
    flights = read_table(spark, f"{DATA_DIR}/sf0.001", "flights")
    plan = _plan(disambiguate_keys(flights, "flight_id"))
    assert "Window" in plan and "SinglePartition" not in plan
    whole = flights.withColumn("n", F.row_number().over(Window.orderBy("_ord")))
    assert "SinglePartition" in _plan(whole)  # what the check looks for


def test_cube_repeats_only_combined_rows(spark):
    """Rows are repeated for the eight levels after passengers are counted."""
    plan = reports.dashboard_cube(spark, f"{DATA_DIR}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand [" in line]
    assert repeated and not any("passenger_id" in line for line in repeated)

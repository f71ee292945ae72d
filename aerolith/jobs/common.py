"""Shared helpers of the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.tables import read_table, require_columns

REPORT_PLACES = 6


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw input table with source order, checking its required columns."""
    return require_columns(read_table(spark, root, name), name)


def report_round(df: DataFrame, columns: Iterable[str], places: int = REPORT_PLACES) -> DataFrame:
    """Round derived statistics (means, deviations) for reporting, so a report
    does not depend on the order in which partial sums were combined."""
    cols = set(columns)
    return df.select(*[F.round(F.col(c), places).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def enforce(df: DataFrame, violations: DataFrame, message: str) -> DataFrame:
    """Make ``df`` fail at execution when the one-row ``violations`` frame
    holds a count above 0 in its ``_bad`` column; otherwise rows pass unchanged.

    The check runs inside the same plan, so no separate pass is needed.
    """
    ok = violations.select(
        F.coalesce(F.when(F.col("_bad") > 0, F.raise_error(F.lit(message))),
                   F.lit(True)).alias("_ok"))
    return df.crossJoin(F.broadcast(ok)).filter(F.col("_ok")).drop("_ok")


class RowCounts:
    """Numbers of rows that pass certain steps, counted while they are written."""

    def __init__(self) -> None:
        self._steps: dict[tuple[str, str], tuple[Observation, DataFrame]] = {}

    def watch(self, df: DataFrame, table: str, step: str) -> DataFrame:
        """The same rows, counted as ``step`` of ``table`` by whatever writes them."""
        seen = Observation()
        self._steps[table, step] = (seen, df)
        return df.observe(seen, F.count(F.lit(1)).alias("rows"))

    def of(self, table: str, step: str) -> int:
        """The count, once the rows are written."""
        seen, df = self._steps[table, step]
        try:
            return seen.get["rows"]
        except Py4JJavaError:
            # Spark drops steps without a count when it finds early on that nothing is left to write.
            return df.count()

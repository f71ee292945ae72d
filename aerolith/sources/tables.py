"""Reading raw input tables with their source order.

"The first row" of a key means sheet order: earlier files (by path) first,
then earlier rows within a file. Spark has no row order, so every reader
attaches ``_ord``, a unique, non-null struct of the file and the row's number
in it, whose order is that of the source. It takes no list of files, however
many there are. It travels with the rows through every job and is never
published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

ORD = "_ord"

# Required columns of each raw input, in sheet order.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "flights": ["flight_id", "airline", "source", "destination",
                "departure_time", "arrival_time", "duration"],
    "flights_text": ["flight_id", "airline", "source", "destination",
                     "departure_time", "arrival_time", "duration"],
    "bookings": ["booking_id", "flight_id", "passenger_id", "status", "passport_number",
                 "emergency_contact_name", "emergency_contact_phone"],
    "payments": ["payment_id", "booking_id", "amount", "payment_method"],
    "passengers": ["passenger_id", "first_name", "last_name", "aadhaar_id", "email", "phone"],
    "flight_entries": ["entry_id", "flight_id", "saved_at"],
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet``, file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = True) -> DataFrame:
    """Read raw table ``name`` under ``root``, with ``_ord`` attached when ``ordered``.

    Fails when the table is missing: a skipped input would silently publish
    stale or partial results.
    """
    path = table_path(root, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"input table {name!r} not found at {path}") from err
    return with_source_order(df, path) if ordered else df


def source_order(file: Column, row: Column, table: str = "") -> Column:
    """``_ord`` from a row's file and its number there. What a path has up to
    the ``table``'s own name says nothing about the order, and is left out."""
    below = F.instr(file, table) if table else F.lit(0)
    name = F.when(below > 0, F.substring(file, below + len(table), F.length(file))).otherwise(file)
    return F.struct(name.alias("file"), row.cast("long").alias("row"))


def with_source_order(df: DataFrame, path: str) -> DataFrame:
    """Attach ``_ord`` (file, then row) to a fresh scan of the table at ``path``."""
    return df.withColumn(ORD, source_order(F.col("_metadata.file_path"), F.col("_metadata.row_index"),
                                           f"/{path.rpartition('/')[2]}"))


def data_columns(df: DataFrame) -> list[str]:
    """Columns that hold data, leaving out helper columns such as ``_ord``."""
    return [c for c in df.columns if not c.startswith("_")]


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns of ``table`` that ``df`` lacks."""
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS[table] if c not in present]


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Fail fast when a required column is absent; extra columns pass through."""
    missing = missing_columns(df, table)
    if missing:
        raise ValueError(f"table {table!r} lacks required columns: {', '.join(missing)}")
    return df


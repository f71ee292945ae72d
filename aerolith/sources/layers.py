"""Layer and bundle storage: one Parquet dataset per table under a layer root,
audit files as CSV with a header."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from aerolith.session import run_dir


def layer_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _write_one(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = (writer.option("header", True).option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    elif fmt == "parquet":
        # Layers are copies of whole tables: zstd takes much less room than the default.
        writer = writer.option("compression", "zstd")
    writer.format(fmt).save(path)


def write_layer(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet",
                parallel: int = 4) -> None:
    """Write each table to ``root/<name>``, replacing earlier output.

    Independent tables are written as concurrent Spark jobs (up to
    ``parallel`` at a time), so small tables do not leave the cluster idle
    while they run one after another. Any failure is raised.
    """
    items = list(tables.items())
    if parallel <= 1 or len(items) <= 1:
        for name, df in items:
            _write_one(df, layer_path(root, name), fmt)
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        futures = [pool.submit(_write_one, df, layer_path(root, name), fmt) for name, df in items]
        for f in futures:
            f.result()


def read_layer(spark: SparkSession, root: str, tables: Iterable[str],
               required: bool = True) -> dict[str, DataFrame]:
    """Read tables of a layer. A missing table is an error when ``required``,
    otherwise it is left out of the result."""
    out = {}
    for name in tables:
        try:
            out[name] = spark.read.parquet(layer_path(root, name))
        except AnalysisException as err:
            if required:
                raise FileNotFoundError(f"layer table {name!r} missing under {root}") from err
    return out


def write_audit_csv(df: DataFrame, path: str) -> None:
    """Write an audit table as CSV with a header row (quotes escaped by doubling).

    Empty text is written as ``""`` and null as nothing, so both survive a
    round trip through ``read_audit_csv``.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_audit_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an audit CSV back exactly: padding kept, ``""`` as empty text and an
    empty field as null."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000").csv(path))


def publish_bundle(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> None:
    """Publish a named bundle of tables (one dataset per table) under ``root``."""
    write_layer(tables, root, fmt)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes the rows to a new folder under the shared one and reads them back.

    This cuts the lineage, so a lost executor costs one step, and it gives
    the planner the table's true size. A checkpoint keeps the estimated one,
    which grows with every join until planning a loop takes longer than
    running it.
    """
    where = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(where)
    return df.sparkSession.read.parquet(where)

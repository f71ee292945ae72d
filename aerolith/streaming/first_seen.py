"""First row per key of a stream, in source order, with restartable state.

Each micro-batch stores its own first row per key, with its place in the
source, under ``state/epoch=<id>``. The first row of all is chosen when the
state is read, so the result does not depend on how files were dealt into
batches or on the order in which they arrived. A batch never looks at earlier
ones, so its cost does not grow with the state; a replayed batch overwrites
its own epoch, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from aerolith.operators.dedupe import first_per_key

ORD = "_ord"


def first_seen_batch(batch: DataFrame, epoch: int, key: str, keep: Sequence[str],
                     state_path: str) -> None:
    """Store the first row per key of one micro-batch."""
    cols = list(dict.fromkeys([key, *keep]))
    firsts = first_per_key(batch.select(*cols, ORD), [key])
    firsts.write.mode("overwrite").parquet(f"{state_path}/epoch={epoch}")


def first_seen_rows(spark: SparkSession, state_path: str, key: str, schema: str) -> DataFrame:
    """The first row per key over all stored batches, with the columns of
    ``schema``; no rows before the first batch."""
    columns = StructType.fromDDL(schema).names
    try:
        stored = spark.read.parquet(state_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return first_per_key(stored.select(*columns, ORD), [key]).select(*columns)


def run_first_seen(stream: DataFrame, key: str, keep: Sequence[str], state_root: str,
                   prepare: Callable[[DataFrame], DataFrame]) -> None:
    """Run the stream to the end of the available input (restartable through
    its checkpoint under ``state_root``)."""
    def handle(batch: DataFrame, epoch: int) -> None:
        first_seen_batch(prepare(batch), epoch, key, keep, f"{state_root}/state")

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state_root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()

"""Mixture-controlled packing of documents into training sequences.

Every source is a queue of tokens. Deficit round-robin serves the queues: in
each window of sequences a source is due its target share, serves as many
whole sequences as its credit covers, and carries the rest of its credit into
the next window. Credits grow at a constant rate, so the window of a queue's
n-th sequence follows from n alone. Partitions therefore need only know how
many tokens of each source lie before theirs, and windows keep their
proportions across all of them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.bpe import load_encoder
from aerolith.session import run_dir

WINDOW = 256
TAILS_TOGETHER = 1024
AFTER_ALL = 1 << 30


def queue_documents(docs: DataFrame, tokenizer: str, end_id: int,
                    doc_id: str, text: str, source: str) -> DataFrame:
    """Each document's token ids with its place among the tokens of the same
    source in the same partition."""
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, filled = load_encoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for name, words, queue in zip(batch["doc"], batch["text"], batch["source"], strict=True):
                ids = (encoder.encode(words) if words else b"") + end
                rows.append((part, queue, filled[queue], len(ids) // 4, name, ids))
                filled[queue] += len(ids) // 4
            yield pd.DataFrame(rows, columns=["part", "source", "start", "n", "doc", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(
        F.col(doc_id).alias("doc"), F.col(text).alias("text"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
    ).mapInPandas(tokenize, f"part int, source string, start long, n long, doc {kind}, ids binary")


def plan_queues(queued: DataFrame, sequence_tokens: int, shares: dict[str, float]) -> DataFrame:
    """For each source and partition, the source's tokens in earlier partitions
    (``before``), its whole sequences (``whole``), the sequences that a window
    is due from it (``due``), and where its tail begins (``tails``, ``tail_at``).

    Each source may end on an unfilled sequence. These tails are laid end to
    end, about ``TAILS_TOGETHER`` in a row.
    """
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (queued.groupBy("source", "part").agg(F.sum("n").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    sources = (parts.groupBy("source").agg(F.sum("n").alias("total"))
               .withColumn("whole", F.floor(F.col("total") / sequence_tokens)))
    given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("source")] if shares else F.lit(None)
    everything = sources.agg(F.sum("total").alias("all"), F.count("*").alias("sources"))
    weighed = (sources.crossJoin(F.broadcast(everything))  # one row
               .withColumn("share", F.coalesce(given, F.col("total") / F.col("all")))
               .withColumn("tails", F.pmod(F.xxhash64("source"), F.ceil(F.col("sources") / TAILS_TOGETHER))))
    shorter = Window.partitionBy("tails").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    total_share = weighed.agg(F.sum("share").alias("shares"))
    ready = (weighed.crossJoin(F.broadcast(total_share))  # one row
             .withColumn("due", F.col("share") / F.col("shares") * WINDOW)
             .withColumn("tail_at", F.coalesce(F.sum(F.col("total") % sequence_tokens).over(shorter), F.lit(0))))
    return (parts.select("source", "part", "before")
            .join(ready.select("source", "whole", "due", "tails", "tail_at"), "source"))


def cut(start: int, length: int, whole: int, tail_at: int, size: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """Pieces of a document that takes ``length`` tokens of its queue from
    ``start``: own start, length, sequence number, offset there, and if it
    lies in the tail."""
    done = 0
    while done < length:
        at = start + done
        in_tail = at >= whole * size
        place = at - whole * size + tail_at if in_tail else at
        n = min(length - done, size - place % size)
        yield done, n, place // size, place % size, in_tail
        done += n


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = 1024, end_id: int = 0,
                   shares: dict[str, float] | None = None, with_ids: bool = True,
                   doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Packs every token of every document into sequences, each id once.

    A document's ids are those of its text and then ``end_id``; a null text
    has only the latter. One row per piece: the document, ``start`` and
    ``length`` there, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, and the packed ``ids`` unless left out. Sequence
    ids rise in training order but are not consecutive. All sequences are full
    except the last of about a thousand sources' tails.

    ``shares`` sets the proportions of sources; those not named keep their
    share of the corpus, which is also the default. When a source runs out
    early, later windows hold what is left. A share is above 0; a source that
    is not wanted should be filtered out before. Null sources form one queue.
    Rows with equal ids are packed as separate documents. An empty table gives
    no rows.
    """
    if any(share <= 0 for share in (shares or {}).values()):
        raise ValueError("the share of a source must be above 0")
    spark, where, size = docs.sparkSession, run_dir(docs.sparkSession, "packing"), sequence_tokens
    queue_documents(docs, tokenizer, end_id, doc_id, text, source).write.option(
        "compression", "zstd").parquet(f"{where}/queued")
    queued = spark.read.parquet(f"{where}/queued")
    plan_queues(queued, size, shares or {}).write.parquet(f"{where}/queues")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc", "source", "window", "number", "start", "length", "ids_crc32", "doc_tokens", "offset", "ids"]
        for batch in batches:
            rows = []
            for doc, queue, start, n, ids, before, whole, due, tails, tail_at in batch.itertuples(index=False, name=None):
                phase = zlib.crc32(queue.encode()) / 2**32
                for own, length, number, offset, in_tail in cut(before + start, n, whole, tail_at, size):
                    part = ids[4 * own:4 * (own + length)]
                    window = AFTER_ALL + tails if in_tail else int((number + phase) / due)
                    rows.append((doc, "" if in_tail else queue, window, number, own, length, zlib.crc32(part), n,
                                 offset, part if with_ids else None))
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[doc_id].dataType.simpleString()
    # Written tables have a known size: Spark broadcasts the queues only while they are small.
    pieces = (queued.join(spark.read.parquet(f"{where}/queues"), ["source", "part"])
              .select("doc", "source", "start", "n", "ids", "before", "whole", "due", "tails", "tail_at")
              .mapInPandas(place, f"doc {kind}, source string, window long, number long, start long, length long, "
                                  "ids_crc32 long, doc_tokens long, offset long, ids binary"))
    # A window holds WINDOW sequences, however many rows a source has.
    order = Window.partitionBy("window").orderBy("source", "number")
    kept = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    return (pieces.withColumn("sequence_id", F.shiftleft("window", 32) + F.dense_rank().over(order) - 1)
            .select(F.col("doc").alias(doc_id), *kept))

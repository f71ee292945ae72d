"""Removal of passages that repeat anywhere in the corpus, by suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts
elsewhere. Most of a corpus does not repeat, and equal strings contain equal
anchors (the piece with the smallest hash). So anchors are counted first, and
only stretches of text around repeated ones are sorted: in shards, each with
its own suffix array and common prefixes. A very common anchor is dealt over
several shards, whose sorted strings are then merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.shingles import BASE, BYTE_VALUES, mix, powers
from aerolith.llm.suffixes import common_prefixes, suffix_array
from aerolith.session import run_dir

ANCHOR_BYTES = 40
CHUNK_BYTES = 1 << 18
SHARD_STRETCHES = 2_500
STRETCH = "row long, low long, high long, anchor long, content long, digest string"


class Anchors:
    """Cuts the starts of all strings of ``length`` bytes into stretches that
    share an anchor: the leftmost piece with the smallest hash."""

    def __init__(self, length: int):
        self.length = length
        self.up = self.down = powers(1, 1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            self.up = powers(BASE, len(data) + 1)
            self.down = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        return np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * self.up[:len(data)], dtype=np.uint64)])

    def stretches(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text number, first and last start, anchor's and content's hash. The
        texts lie end to end in ``data``."""
        sums, n = self.sums(data), len(data) - self.length + 1
        pieces = len(data) - ANCHOR_BYTES + 1
        hashes = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * self.down[:pieces])
        wide, span = hashes, 1
        window = self.length - ANCHOR_BYTES + 1
        while 2 * span <= window:
            wide = np.minimum(wide[:-span], wide[span:])
            span *= 2
        least = np.minimum(wide[:n], wide[window - span:window - span + n])
        begins = np.concatenate([[0], ends[:-1]])
        text = np.repeat(np.arange(len(ends)), ends - begins)[:n]
        fits = np.arange(n) + self.length <= ends[text]
        # A new stretch begins where the anchor is left behind or a smaller one comes into view.
        new = np.ones(n, dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (hashes[:n - 1] == least[:-1]) | (text[1:] != text[:-1])
        low = np.flatnonzero(new & fits)
        stops = np.flatnonzero(np.append(new[1:] | ~fits[1:], True) & fits)
        content = mix((sums[stops + self.length] - sums[low]) * self.down[low] + (stops - low).astype(np.uint64))
        at = text[low]
        return at, low - begins[at], stops - begins[at], least[low].view(np.int64), content.view(np.int64)


def find_stretches(texts: DataFrame, length: int) -> DataFrame:
    """Every text's stretches, and one row with ``low`` -1, its size in
    ``high`` and its SHA-256."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(length)

        def flush(rows: list[int], data: list[bytes]) -> pd.DataFrame:
            names, ends = np.array(rows), np.cumsum([len(d) for d in data])
            about = pd.DataFrame({"row": names, "low": -1, "high": [len(d) for d in data], "anchor": 0, "content": 0,
                                  "digest": [hashlib.sha256(d).hexdigest() for d in data]})
            joined = np.frombuffer(b"".join(data), dtype=np.uint8)
            if len(joined) < length:
                return about
            at, low, high, anchor, content = anchors.stretches(joined, ends)
            found = pd.DataFrame({"row": names[at], "low": low, "high": high, "anchor": anchor, "content": content,
                                  "digest": None})
            return pd.concat([about, found])

        for batch in batches:
            rows, data, size = [], [], 0
            for row, text in zip(batch["row"].tolist(), batch["text"], strict=True):
                rows.append(row)
                data.append((text or "").encode())
                size += len(data[-1])
                if size >= CHUNK_BYTES:
                    yield flush(rows, data)
                    rows, data, size = [], [], 0
            if rows:
                yield flush(rows, data)
    return texts.mapInPandas(run, STRETCH)


def sort_shard(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Starts whose string repeats within the shard, as runs ``low`` to
    ``high``; of anchors dealt over several shards also one start of each
    different string, with its fingerprint."""
    data = np.frombuffer(b"\0".join([*rows["bytes"], b""]), dtype=np.uint8)
    sizes = rows["bytes"].str.len().to_numpy()
    begins = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_array(data, length)
    shared = common_prefixes(data, order) >= length
    starts = np.zeros(len(data), dtype=bool)
    stretch = np.repeat(np.arange(len(rows)), sizes + 1)
    starts[:] = np.arange(len(data)) + length <= (begins + sizes)[stretch]
    valid = starts[order]
    same = np.cumsum(~shared)[valid]
    order = order[valid]
    _, first, count = np.unique(same, return_index=True, return_counts=True)
    repeats = np.sort(order[np.repeat(count, count) > 1])
    cut = np.flatnonzero(np.append(True, (np.diff(repeats) != 1) | (np.diff(stretch[repeats]) != 0))) if len(repeats) else []
    a, b = repeats[cut], repeats[np.append(cut[1:], len(repeats)) - 1] if len(repeats) else repeats
    row, low = rows["row"].to_numpy(), rows["low"].to_numpy()
    out = [pd.DataFrame({"row": row[stretch[a]], "low": low[stretch[a]] + a - begins[stretch[a]],
                         "high": low[stretch[a]] + b - begins[stretch[a]], "print": None})]
    wide = rows["shards"].to_numpy() > 1
    if wide.any():
        one = order[first]
        one = one[wide[stretch[one]]]
        at, whole = low[stretch[one]] + one - begins[stretch[one]], data.tobytes()
        out.append(pd.DataFrame({"row": row[stretch[one]], "low": at, "high": at, "print": [
            hashlib.blake2b(whole[i:i + length], digest_size=16).digest() for i in one.tolist()]}))
    return pd.concat(out)


def merge_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings that more than one shard holds, found by binary search in the
    sorted fingerprints of all of them."""
    prints = np.array(rows["print"].tolist(), dtype="V16").view([("a", ">u8"), ("b", ">u8")])
    order = np.lexsort((prints["b"], prints["a"]))
    keys = np.array([p.hex() for p in rows["print"]])
    ranked = keys[order]
    times = np.searchsorted(ranked, keys, "right") - np.searchsorted(ranked, keys, "left")
    return rows.loc[times > 1, ["row", "low", "high"]]


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """For texts (``row``, ``text``) with repeats: the ``text``, ``spans`` of
    bytes to remove (start, end) and ``kept``, the other bytes. For the others
    these are null. All have ``n_bytes`` and the whole text's ``digest``."""
    spark, where = texts.sparkSession, run_dir(texts.sparkSession, "repeats")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{where}/{name}")
        return spark.read.parquet(f"{where}/{name}")

    found = written(find_stretches(texts, length), "stretches")
    stretches = found.filter("low >= 0").drop("digest")
    anchors = written(stretches.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1"), "anchors")
    shared = written(stretches.join(anchors, "anchor"), "shared")
    # Equal stretches repeat as a whole. One of them stands for all beside others with its anchor.
    contents = written(shared.groupBy("content", "anchor").agg(
        F.count("*").alias("equal"), F.min(F.struct("row", "low")).alias("first")), "contents")
    open_anchors = written(contents.groupBy("anchor").agg(
        F.count("*").alias("different"), F.count_if(F.col("equal") == 1).alias("single"))
        .filter("different > 1 AND single > 0").select("anchor", F.ceil(
            F.col("different") / SHARD_STRETCHES).cast("int").alias("shards")), "open")
    marked = (shared.join(contents, ["content", "anchor"]).join(open_anchors, "anchor", "left")
              .withColumn("sorts", F.col("shards").isNotNull() & (F.col("first") == F.struct("row", "low")))
              .filter("equal > 1 OR sorts"))
    marks = marked.groupBy("row").agg(F.collect_list(F.struct(
        "low", "high", "anchor", (F.col("equal") > 1).alias("repeats"), "sorts",
        F.coalesce("shards", F.lit(1)).alias("shards"))).alias("marks"))
    suspects = written(texts.join(marks.hint("shuffle_hash"), "row"), "suspects")

    def take_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, spots in batch.itertuples(index=False, name=None):
                data = text.encode()
                out += [(row, m["low"], m["anchor"], m["shards"], data[m["low"]:m["high"] + length]) for m in spots]
            yield pd.DataFrame(out, columns=["row", "low", "anchor", "shards", "bytes"])

    stretched = suspects.select("row", "text", F.filter("marks", lambda m: m["sorts"]).alias("spots")).filter("size(spots) > 0")
    bins = F.lit(max(1, contents.join(open_anchors, "anchor", "left_semi").count() // SHARD_STRETCHES))
    dealt = (stretched.mapInPandas(take_bytes, "row long, low long, anchor long, shards int, bytes binary")
             .withColumn("shard", F.when(F.col("shards") > 1, F.xxhash64("anchor", F.pmod(F.xxhash64("row", "low"), "shards")))
                         .otherwise(F.pmod(F.xxhash64("anchor"), bins))))
    runs = written(dealt.groupBy("shard").applyInPandas(
        lambda rows: sort_shard(rows, length), "row long, low long, high long, print binary"), "runs")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = (runs.filter("print IS NOT NULL").groupBy(F.pmod(F.xxhash64("print"), F.lit(ranges)))
              .applyInPandas(merge_shards, "row long, low long, high long"))
    more = (runs.filter("print IS NULL").drop("print").unionByName(merged)
            .groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("more")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, whole, parts in batch.itertuples(index=False, name=None):
                data, spans, kept, done = text.encode(), [], [], 0
                pairs = [(m["low"], m["high"] + length) for x in (whole, parts) if x is not None for m in x]
                for a, b in sorted(pairs):
                    if spans and a <= spans[-1]["end"]:
                        spans[-1]["end"] = max(b, spans[-1]["end"])
                    else:
                        spans.append({"start": a, "end": b})
                for s in spans:
                    kept.append(data[done:s["start"]])
                    done = s["end"]
                if spans:
                    out.append((row, spans, b"".join([*kept, data[done:]])))
            yield pd.DataFrame(out, columns=["row", "spans", "kept"])

    cleaned = (suspects.select("row", "text", F.filter("marks", lambda m: m["repeats"]).alias("whole"))
               .join(more, "row", "left")
               .mapInPandas(remove, "row long, spans array<struct<start: long, end: long>>, kept binary"))
    return (found.filter("low = -1").select("row", F.col("high").alias("n_bytes"), "digest")
            .join(written(cleaned, "cleaned"), "row", "left"))


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Adds ``n_bytes``, ``spans`` (removed runs of bytes: start, end), ``kept``
    (the remaining bytes, null if nothing went) and ``digest`` (the whole
    text's SHA-256) to every row; columns of these names are replaced.

    A byte goes if it is covered by ``length`` bytes that also start anywhere
    else, in the same text or another; texts are judged as they were, so all
    copies go. A null text counts as empty. Texts shorter than ``length`` stay
    whole. ``docs`` must be a table read from storage: rows are matched by
    their place in it.
    """
    rows = docs.drop("n_bytes", "spans", "kept", "digest").withColumn("row_", F.monotonically_increasing_id())
    found = repeated_spans(rows.select(F.col("row_").alias("row"), F.col(text).alias("text")), length)
    return rows.join(found.withColumnRenamed("row", "row_"), "row_").drop("row_")

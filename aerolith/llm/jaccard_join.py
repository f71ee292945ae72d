"""Exact-threshold Jaccard join of documents with a token-group matrix.

Documents that may be similar are brought together by MinHash bands, each
around the first document that has the band. There they form groups, each with
the union of its members' shingles. A document's overlap with a union bounds
its overlap with every member, so only groups that can hold a partner are
opened and their members compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.shingles import Shingler, mix
from aerolith.operators.components import connected_components
from aerolith.session import run_dir
from aerolith.sources.layers import stored

BAND_ROWS = 5
GROUP = 16
BLOCK_SHINGLES = 1 << 17
MISS = 1e-11


class Signer:
    """MinHash bands: two sets with the wanted similarity share none of them
    with a probability of at most ``MISS``."""

    def __init__(self, similarity: float):
        # Equal sets are merged before: at a similarity of 1 nothing is left to find.
        bands = ceil(log(MISS) / log(1 - similarity**BAND_ROWS)) if similarity < 1 else 1
        random = np.random.default_rng(5)
        self.flip = random.integers(0, 1 << 32, (bands * BAND_ROWS, 1), dtype=np.uint32)
        self.times = random.integers(0, 1 << 31, (bands * BAND_ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.salt = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)).reshape(bands, BAND_ROWS)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.flip), 0xFFFFFFFF, dtype=np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), 2048):
            np.minimum(least, ((short[i:i + 2048] ^ self.flip) * self.times).min(axis=1), out=least)
        wide = (least.astype(np.uint64).reshape(self.salt.shape) + np.uint64(1)) * self.salt
        return mix(mix(wide).sum(axis=1) + self.salt[:, 0]).view(np.int64)


def link_sets(sets: list[np.ndarray], percent: int, split: int = 0) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets: pairs with
    ``100 * intersection >= percent * union``. With ``split``, only the first
    that many sets are compared with the others.

    Sets that links connect already are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    ends = sizes.cumsum()
    names, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    first = split if split else 0
    heads = np.arange(first, len(sets), GROUP)
    union = np.zeros((len(names), len(heads)), dtype=bool)
    group_of = (np.arange(len(sets)) - first) // GROUP
    token_group = np.repeat(group_of, sizes)
    union[tokens[token_group >= 0], token_group[token_group >= 0]] = True
    largest = np.maximum.reduceat(sizes, heads)
    root, links, mark = list(range(len(sets))), [], np.zeros(len(names), dtype=np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for q in range(split or len(sets)):
        own = tokens[ends[q] - sizes[q]:ends[q]]
        bound = union[own].sum(axis=0)
        may = (100 * bound >= percent * np.maximum(sizes[q], 0)) & (100 * largest >= percent * sizes[q])
        mark[own] = 1
        for g in np.flatnonzero(may).tolist():
            a, b = int(heads[g]), min(int(heads[g]) + GROUP, len(sets))
            a = a if split else max(a, q + 1)
            if a >= b or all(top(i) == top(q) for i in range(a, b)):
                continue
            begin = ends[a] - sizes[a]
            shared = np.add.reduceat(mark[tokens[begin:ends[b - 1]]], ends[a:b] - sizes[a:b] - begin)
            for i in np.flatnonzero(100 * shared >= percent * (sizes[q] + sizes[a:b] - shared)).tolist():
                if top(a + i) != top(q):
                    root[top(a + i)] = top(q)
                    links.append((q, a + i))
        mark[own] = 0
    return links


def gather_candidates(banded: DataFrame) -> DataFrame:
    """``head`` and ``id`` of neighbourhoods in which any two sets that share a
    band in ``banded`` (``id``, ``band``) meet at least once.

    A neighbourhood holds the sets that share a band with its head, the least
    id with that band. It doesn't grow through others, so a chain of sets that
    are each a little like the next stays in small pieces. One whose members
    all meet around an earlier head is left out.
    """
    shared = banded.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("sets")).filter("sets > 1")
    near = stored(banded.join(shared, "band").select("head", "id").distinct(), "jaccard")
    earlier = near.filter("head < id").groupBy(F.col("id").alias("head")).agg(F.min("head").alias("before"))
    met = near.select(F.col("head").alias("before"), "id", F.lit(1).alias("met"))
    needless = (near.join(earlier, "head").join(met, ["before", "id"], "left")
                .groupBy("head").agg(F.count("*").alias("all"), F.count("met").alias("met"))
                .filter("all = met").select("head"))
    return near.join(needless, "head", "left_anti")


def join_documents(docs: DataFrame, percent: int = 80, words: int = 5,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` (distinct runs of
    ``words`` words) and ``component_id``, the smallest id reachable by links.

    Two documents link when their sets' intersection is at least ``percent``
    hundredths of their union. A null text, or one without words, has an empty
    set and links with nothing. Equal sets are compared once, however many
    documents share them. Rows with equal ids are one node. An empty table
    gives no rows.
    """
    spark, where = docs.sparkSession, run_dir(docs.sparkSession, "jaccard")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signer = Signer(percent / 100)
    # With one shingle more in the union than shared, fewer than these are below the threshold.
    least_shared = ceil(percent / (100 - percent)) if percent < 100 else 1 << 62

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            rows = [(len(s), int(s.sum()) & (2**63 - 1), int(mix(s).sum()) & (2**63 - 1),
                     signer.bands(s) if len(s) >= least_shared else None)
                    for s in shingler.sets(batch["text"])]
            yield pd.DataFrame(rows, columns=["n", "k1", "k2", "bands"]).assign(id=batch["id"].to_numpy())

    texts.mapInPandas(sign, "id long, n long, k1 long, k2 long, bands array<long>").write.parquet(f"{where}/signed")
    signed = spark.read.parquet(f"{where}/signed")
    same = ["n", "k1", "k2"]
    (signed.filter("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
     .write.parquet(f"{where}/distinct"))
    distinct = spark.read.parquet(f"{where}/distinct")

    near = gather_candidates(distinct.select("id", F.explode("bands").alias("band")))
    sized = stored(near.join(distinct.select("id", "n"), "id"), "jaccard")
    sizes = stored(sized.groupBy("head").agg(F.sum("n").alias("total"))
                   .withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")), "jaccard")
    bins = max(1, (sizes.agg(F.sum("total")).first()[0] or 0) // BLOCK_SHINGLES)
    # A set has at most one head a band.
    places = F.collect_list(F.struct("head", "blocks"))
    members = (sized.join(sizes, "head").groupBy("id").agg(places.alias("at"))
               .select("id", F.col("at.head").alias("heads"), F.col("at.blocks").alias("blocks")))

    def take_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            yield batch.drop(columns="text").assign(shingles=[s.tobytes() for s in shingler.sets(batch["text"])])

    found = (texts.join(members.hint("shuffle_hash"), "id").dropDuplicates(["id"])
             .mapInPandas(take_sets, "id long, heads array<long>, blocks array<int>, shingles binary")
             .select("id", "shingles", F.explode(F.arrays_zip("heads", "blocks")).alias("at"))
             .select("id", "shingles", F.col("at.heads").alias("head"), F.col("at.blocks").alias("blocks"))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    # Small neighbourhoods share a task. Each block of a large one meets itself and each other block.
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    few = F.col("blocks") == 1
    paired = (found.withColumn("other", meets)
              .withColumn("small", few)
              .withColumn("place", F.when(few, F.pmod(F.xxhash64("head"), F.lit(bins))).otherwise(F.col("head")))
              .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, near in rows.groupby("head"):
            split = near["i"].iloc[0] != near["j"].iloc[0]
            left = (near["block"] == near["i"]).to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in near["shingles"]]
            order = sorted(range(len(sets)), key=lambda k: (split and not left[k], len(sets[k])))
            first = int(left.sum()) if split else 0
            if len(sets) > 1 and (not split or 0 < first < len(sets)):
                ids = near["id"].to_numpy()[order]
                out += [(ids[a], ids[b]) for a, b in link_sets([sets[k] for k in order], percent, first)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    links = paired.groupBy("small", "place", "i", "j").applyInPandas(compare, "a long, b long")
    reached = connected_components(links).withColumnRenamed("node", "id")
    # Written before the join, so that the rows of a text with many copies can be split.
    (distinct.select(*same, "id").join(reached, "id", "left")
     .select(*same, F.coalesce("component", "id").alias("component_id")).write.parquet(f"{where}/answers"))
    return (signed.select("id", *same).join(spark.read.parquet(f"{where}/answers"), same, "left")
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))

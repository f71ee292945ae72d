"""Near-duplicate embeddings through an inverted multi-index.

Vectors are split into two halves with a codebook each; the codebooks' product
is a grid of cells. A vector lies in its home cell and searches the cells that
near duplicates of it can lie in: those within reach, nearest first. Cells are
checked exactly, so nothing below the wanted cosine is linked.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.graph import local_components
from aerolith.operators.components import connected_components
from aerolith.session import run_dir

SAMPLE = 20_000
BLOCK = 2048


def usable(vector: str) -> F.Column:
    """True for vectors with finite components that are not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_codebook(rows: np.ndarray, words: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from a fixed start; an empty cluster keeps its centre."""
    centres = rows[np.random.default_rng(7).permutation(len(rows))[:words]]
    for _ in range(rounds):
        nearest = squared_distances(rows, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = rows[nearest == k].mean(axis=0)
    return centres


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def border_distances(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own centre, and its squared distance from the border to each
    other centre's region."""
    d = squared_distances(rows, centres)
    own = d.argmin(axis=1)
    apart = np.sqrt(np.maximum(squared_distances(centres, centres), 1e-24))[own]
    border = np.maximum(d - d[np.arange(len(rows)), own][:, None], 0) / (2 * apart)
    border[np.arange(len(rows)), own] = 0
    return own, border**2


def visit_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Multi-sequence traversal: pairs from two lists in rising order of their
    sum, as far as ``reach``."""
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        if total > reach:
            return
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


def link_vectors(vectors: DataFrame, min_cosine: float = 0.98, target_recall: float = 0.9999,
                 vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (it has that id).

    Vectors with equal labels link from a cosine of ``min_cosine``. Those with
    a null label, null, all zero or with components that are null or not
    finite link with nothing. All vectors have the same length. Equal vectors
    are compared once and then counted. Rows that share an id count as
    linked vectors, and as one in the components.

    A difference between near duplicates rarely points straight at a border
    between cells. Taking its direction as random, ``target_recall`` sets how
    far from its borders a vector searches; 1 searches every cell that a
    linked vector can lie in.
    """
    spark, where = vectors.sparkSession, run_dir(vectors.sparkSession, "near_vectors")
    key = [F.xxhash64("label", "v"), F.xxhash64(F.lit(1), "v", "label")]
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
                           F.col(vector).cast("array<double>").alias("v"))
            .withColumn("ok", usable("v") & F.col("label").isNotNull())
            .withColumn("k1", F.when(F.col("ok"), key[0])).withColumn("k2", F.when(F.col("ok"), key[1])))
    (rows.filter("ok").groupBy("k1", "k2", "label")
     .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
     .write.parquet(f"{where}/distinct"))
    distinct = spark.read.parquet(f"{where}/distinct")
    sample = distinct.orderBy("k1", "k2").limit(SAMPLE).select("v").toPandas()
    if sample.empty:
        return rows.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    known = unit_rows(sample["v"])
    half = known.shape[1] // 2
    words = max(2, round(distinct.count() ** 0.25))
    books = learn_codebook(known[:, :half], words), learn_codebook(known[:, half:], words)
    radius = 2 - 2 * min_cosine
    if target_recall < 1:
        radius *= min(1.0, NormalDist().inv_cdf(target_recall) ** 2 / known.shape[1])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            unit = unit_rows(batch["v"])
            (a, near_a), (b, near_b) = (border_distances(x, c) for x, c in zip(
                (unit[:, :half], unit[:, half:]), books, strict=True))
            yield pd.DataFrame({
                "id": batch["id"], "label": batch["label"], "copies": batch["copies"],
                "v": [u.tobytes() for u in unit], "home": a * len(books[1]) + b,
                "cells": [[i * len(books[1]) + j for i, j in visit_cells(x, y, radius + 1e-12)]
                          for x, y in zip(near_a, near_b, strict=True)]})

    kind = rows.schema["label"].dataType.simpleString()
    (distinct.select("id", "label", "copies", "v")
     .mapInPandas(assign, f"id long, label {kind}, copies long, v binary, home int, cells array<int>")
     .write.parquet(f"{where}/placed"))
    placed = spark.read.parquet(f"{where}/placed")
    (placed.select("label", "home", F.explode("cells").alias("cell")).groupBy("label", "cell")
     .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("searches"),
          F.ceil(F.greatest(F.sum((F.col("home") == F.col("cell")).cast("int")), F.lit(1)) / BLOCK)
          .cast("int").alias("members")).write.parquet(f"{where}/cells"))
    cells = spark.read.parquet(f"{where}/cells")

    # A crowded cell is searched in blocks: each block of searches meets each block of members.
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    at = placed.select("*", F.explode("cells").alias("cell")).join(cells, ["label", "cell"])
    kept = ["label", "cell", "id", "copies", "v"]
    searches = at.select(*kept, own("searches").alias("s"), every("members").alias("m")).withColumn("member", F.lit(False))
    members = (at.filter("cell = home").select(*kept, own("members").alias("m"), every("searches").alias("s"))
               .withColumn("member", F.lit(True)))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        inside = block["member"].to_numpy()
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        unit = np.frombuffer(b"".join(block["v"])).reshape(len(block), -1)
        near = unit[~inside] @ unit[inside].T >= min_cosine
        near &= ids[~inside][:, None] != ids[inside]
        q, m = near.nonzero()
        names, place = np.unique(ids, return_inverse=True)
        root = local_components(len(names), place[~inside][q], place[inside][m])
        links = np.zeros(len(names), dtype=np.int64)
        np.add.at(links, place[~inside], near @ copies[inside])
        linked = np.union1d(place[~inside][q], place[inside][m])
        return pd.DataFrame({"a": names[linked], "b": names[root[linked]], "links": links[linked]})

    (searches.unionByName(members).groupBy("label", "cell", "s", "m")
     .applyInPandas(compare, "a long, b long, links long").write.parquet(f"{where}/links"))
    found = spark.read.parquet(f"{where}/links")
    direct = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    reached = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    # Written before the join, so that the rows of a very common vector can be split.
    (distinct.select("k1", "k2", "id", "copies").join(direct, "id", "left").join(reached, "id", "left")
     .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
             F.coalesce("component", "id").alias("component_id")).write.parquet(f"{where}/answers"))
    return (rows.select("id", "k1", "k2").join(spark.read.parquet(f"{where}/answers"), ["k1", "k2"], "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(vec_id) == F.col("component_id")))

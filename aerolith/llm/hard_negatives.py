"""Hard negatives for contrastive training, through an inverted multi-index.

A codebook for each half of the dimensions splits all vectors into cells. For
an anchor, each half's inner product with a codeword plus the codeword's
radius bounds the scores in a cell. A heap visits the cells in falling order
of both halves' sum and stops once no further cell can change the result: its
bound lies below scores that are certain to be reached. Only the visited cells
receive the anchor, where their vectors are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.near_vectors import learn_codebook, squared_distances, visit_cells
from aerolith.session import run_dir

# Rows that the codebooks are learned from, and whose scores certify the first bounds.
SAMPLE = 4096
CODEWORDS = 64
BLOCK = 8192


def best_in_rows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest allowed scores of each row, ties to the smaller id:
    row and column numbers, and places from 0."""
    row, col = allowed.nonzero()
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - row.searchsorted(row)
    return row[place < k], col[place < k], place[place < k]


def as_rows(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


@dataclass
class CellIndex:
    """Codebooks for both halves with the radius of each codeword's vectors,
    and a sample of the indexed vectors."""

    books: list[np.ndarray]
    radii: list[np.ndarray]
    sample: pd.DataFrame

    def halves(self, rows: np.ndarray) -> list[np.ndarray]:
        middle = rows.shape[1] // 2
        return [rows[:, :middle], rows[:, middle:]]

    def cells(self, anchor: np.ndarray, lowest: float, highest: float = np.inf) -> list[int]:
        """The cells that can hold a score from ``lowest`` to ``highest``, in
        falling order of their bounds."""
        halves = [h[0] for h in self.halves(anchor[None])]
        middle = [b @ h for b, h in zip(self.books, halves, strict=True)]
        reach = [np.linalg.norm(h) * r for h, r in zip(halves, self.radii, strict=True)]
        slack = 1e-9 * (1 + sum(np.abs(m).max() + r.max(initial=0, where=np.isfinite(r))
                                for m, r in zip(middle, reach, strict=True)))
        upper = [m + r for m, r in zip(middle, reach, strict=True)]
        lower = [m - r for m, r in zip(middle, reach, strict=True)]
        stop = -(lowest - slack) if np.isfinite(lowest) else np.inf
        return [i * len(self.books[1]) + j for i, j in visit_cells(-upper[0], -upper[1], stop)
                if lower[0][i] + lower[1][j] <= highest + slack]


def build_index(rows: DataFrame, where: str) -> tuple[DataFrame, CellIndex | None]:
    """The rows (``id``, ``label``, ``v`` as an array) with their ``cell`` and
    ``v`` in binary, stored under ``where``, and what finds their cells."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    if sample.empty:
        return rows, None
    index = CellIndex([], [], sample)
    known = np.array(sample["v"].tolist(), dtype=float)
    words = min(CODEWORDS, max(2, round(rows.count() ** 0.25)))
    index.books = [learn_codebook(half, words) for half in index.halves(known)]
    books, halves = index.books, index.halves

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            v = np.array(batch["v"].tolist(), dtype=float)
            far = [squared_distances(half, book) for half, book in zip(halves(v), books, strict=True)]
            a, b = (d.argmin(axis=1) for d in far)
            gaps = [np.linalg.norm(half - book[own], axis=1)
                    for half, book, own in zip(halves(v), books, (a, b), strict=True)]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "v": [x.tobytes() for x in v],
                                "cell": a * len(books[1]) + b, "gap_0": gaps[0], "gap_1": gaps[1]})

    kind = rows.schema["label"].dataType.simpleString()
    rows.mapInPandas(place, f"id long, label {kind}, v binary, cell int, gap_0 double, gap_1 double").write.parquet(where)
    placed = rows.sparkSession.read.parquet(where)
    # One row for each cell: at most CODEWORDS squared.
    gaps = placed.groupBy("cell").agg(F.max("gap_0").alias("gap_0"), F.max("gap_1").alias("gap_1")).toPandas()
    # A codeword without vectors is never worth a visit.
    index.radii = [np.full(len(b), -np.inf) for b in books]
    for half, word in enumerate((gaps["cell"] // len(books[1]), gaps["cell"] % len(books[1]))):
        np.maximum.at(index.radii[half], word.to_numpy(), gaps[f"gap_{half}"].to_numpy())
    return placed.drop("gap_0", "gap_1"), index


def search_cells(anchors: DataFrame, members: DataFrame, columns: str, schema: str,
                 score: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Brings each anchor to the vectors of all cells in its ``cells``.

    Neither a crowded cell nor the anchors that visit one are gathered in one
    task: both are dealt into blocks, and each block meets each other one.
    """
    visits = anchors.select("id", *columns.split(), F.explode("cells").alias("cell"))
    blocks = (members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
              .join(visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("turns")), "cell"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # One row for each cell: at most CODEWORDS squared.
    asking = visits.join(F.broadcast(blocks), "cell").withColumn("turn", own("turns")).withColumn("part", every("parts"))
    held = members.join(F.broadcast(blocks), "cell").withColumn("part", own("parts")).withColumn("turn", every("turns"))
    key = ["cell", "turn", "part"]
    return (asking.drop("parts", "turns").groupBy(*key).cogroup(held.drop("parts", "turns").groupBy(*key))
            .applyInPandas(lambda a, m: score(a, m) if len(a) and len(m) else pd.DataFrame(), schema))


def first_of(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Adds ``rank`` from 1: highest ``score`` first, ties to the smaller ``other``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100, vec_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of each row for which ``anchors`` holds.

    Scores are inner products. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. For each of them, its
    negatives are the ``negatives`` rows of other labels with the highest
    scores from ``least_percent`` to ``most_percent`` hundredths of the
    positive's. Ties go to the smaller id. One row per anchor, positive and
    negative: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. The search is exact; scores of
    whole numbers are exact below 2**53.

    Rows whose label or vector is null take no part, nor do those with null or
    non-finite components. Vectors have equal lengths. Rows that share an id
    are never each other's positives, and of anchors that share one, a single
    one asks. A table without usable rows, or anchors without positives, give
    no rows.
    """
    spark, where = vectors.sparkSession, run_dir(vectors.sparkSession, "hard_negatives")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
                           F.col(vector).cast("array<double>").alias("v"), anchors.alias("asks"))
            .filter(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))))
    rows.write.parquet(f"{where}/rows")
    rows = spark.read.parquet(f"{where}/rows")
    kind = rows.schema["label"].dataType.simpleString()
    members, index = build_index(rows.drop("asks"), f"{where}/members")
    if index is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score double, negative_score double")
    known_ids, known_labels = index.sample["id"].to_numpy(), index.sample["label"].to_numpy()
    known = np.array(index.sample["v"].tolist(), dtype=float)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cells worth visiting for positives: the sample's own already certify some scores."""
        for batch in batches:
            if batch.empty:
                continue
            v = np.array(batch["v"].tolist(), dtype=float)
            scores = v @ known.T
            same = (batch["label"].to_numpy()[:, None] == known_labels) & (batch["id"].to_numpy()[:, None] != known_ids)
            row, col, place = best_in_rows(scores, same, known_ids, positives)
            lowest = np.full(len(v), -np.inf)
            lowest[row[place == positives - 1]] = scores[row, col][place == positives - 1]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "v": [x.tobytes() for x in v],
                                "lowest": lowest, "cells": [index.cells(x, low) for x, low in zip(v, lowest, strict=True)]})

    # Of anchors with equal ids, the one whose label and vector come first asks.
    one_each = rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("own")).select("id", "own.*")
    one_each.mapInPandas(ask, f"id long, label {kind}, v binary, lowest double, cells array<int>").write.parquet(f"{where}/asking")
    asking = spark.read.parquet(f"{where}/asking")

    def score_positives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, scores = held["id"].to_numpy(), as_rows(asked["v"]) @ as_rows(held["v"]).T
        fits = (asked["label"].to_numpy()[:, None] == held["label"].to_numpy()) & (asked["id"].to_numpy()[:, None] != ids)
        row, col, _ = best_in_rows(scores, fits & (scores >= asked["lowest"].to_numpy()[:, None]), ids, positives)
        return pd.DataFrame({"id": asked["id"].to_numpy()[row], "other": ids[col], "score": scores[row, col]})

    close = search_cells(asking, members, "label v lowest", "id long, other long, score double", score_positives)
    pairs = first_of(close, ["id"], positives).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "other", "score"))).alias("positives"))
    low, high = least_percent / 100, most_percent / 100

    def windows(v: np.ndarray, label: object, found: list[dict]) -> Iterator[tuple[float, float]]:
        """The scores that each positive's negatives can have. Enough negatives
        in the sample certify that lower ones are not wanted."""
        scores = np.sort((known @ v)[known_labels != label])
        for p in found:
            a, b = p["score"] * low, p["score"] * high
            if a <= b:
                inside = scores[(scores > a) & (scores < b)]
                yield (inside[-negatives] if len(inside) >= negatives else a), b

    def ask_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cells worth visiting for the negatives of any positive."""
        for batch in batches:
            cells = []
            for data, own, found in zip(batch["v"], batch["label"], batch["positives"], strict=True):
                v = np.frombuffer(data)
                ends = list(windows(v, own, found))
                cells.append(index.cells(v, min(a for a, _ in ends), max(b for _, b in ends)) if ends else [])
            yield batch.assign(cells=cells)

    pair = "array<struct<rank: int, other: bigint, score: double>>"
    (asking.join(pairs, "id").select("id", "label", "v", "positives")
     .mapInPandas(ask_again, f"id long, label {kind}, v binary, positives {pair}, cells array<int>")
     .write.parquet(f"{where}/asking_again"))
    asking_again = spark.read.parquet(f"{where}/asking_again")

    def score_negatives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, scores = held["id"].to_numpy(), as_rows(asked["v"]) @ as_rows(held["v"]).T
        differs = asked["label"].to_numpy()[:, None] != held["label"].to_numpy()
        out = []
        for n in range(positives):
            own = np.array([p[n]["score"] if n < len(p) else np.nan for p in asked["positives"]])[:, None]
            inside = differs & (least_percent * own <= 100 * scores) & (100 * scores <= most_percent * own)
            row, col, _ = best_in_rows(scores, inside, ids, negatives)
            out.append(pd.DataFrame({"id": asked["id"].to_numpy()[row], "n": n, "other": ids[col], "score": scores[row, col]}))
        return pd.concat(out)

    hard = search_cells(asking_again, members, "label v positives", "id long, n int, other long, score double", score_negatives)
    positive = F.element_at("positives", F.col("n") + 1)
    return (first_of(hard, ["id", "n"], negatives).join(asking_again.select("id", "positives"), "id")
            .select(F.col("id").alias("anchor_id"), positive["other"].alias("positive_id"), "rank",
                    F.col("other").alias("negative_id"), positive["score"].alias("positive_score"),
                    F.col("score").alias("negative_score")))

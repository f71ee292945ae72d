"""Nearest neighbours by collision-counting hashing.

A block of vectors keeps one sorted array for each random projection. A query
opens a window around its own value in every array and widens all windows
together; the same arrays so serve every radius. Vectors that share enough
windows with the query are verified by their true distance. The search ends
once as many neighbours as wanted lie within the radius that the windows stand
for.
"""

from __future__ import annotations

from math import log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.near_vectors import usable

PROJECTIONS = 64
BLOCK, QUERY_BLOCK = 8192, 8192
PROBES = 64
WIDER = 1.2
# A window reaches as far as the radius. Projected on a random direction, a
# vector at that distance then falls inside with this probability.
INSIDE = 0.6827


class ProjectionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, miss: float):
        self.vectors, self.ids = vectors, ids
        self.directions = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
        values = vectors @ self.directions
        self.order = values.argsort(axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        # By Hoeffding's bound, a vector within the radius misses this count with probability `miss`.
        self.enough = int(PROJECTIONS * (INSIDE - sqrt(log(1 / miss) / (2 * PROJECTIONS))))

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the ``k`` nearest vectors with another id."""
        n, at = len(self.ids), query @ self.directions
        low = high = np.array([v.searchsorted(a) for v, a in zip(self.values, at, strict=True)])
        counts, done = np.zeros(n, dtype=np.int64), self.ids == own
        wanted = min(k, n - int(done.sum()))
        distances = np.full(n, np.inf)
        # A few vectors tell how far away others are. The first windows reach less far.
        some = self.vectors[::max(1, n // PROBES)]
        radius = sqrt(((some - query)**2).sum(axis=1).min()) / 2 or sqrt((some**2).sum() / len(some)) / 100
        while wanted:
            wide = np.array([v.searchsorted((a - radius, a + radius))
                             for v, a in zip(self.values, at, strict=True)])
            opened = [o[a:b] for o, a, b in zip(self.order, wide[:, 0], low, strict=True)]
            opened += [o[a:b] for o, a, b in zip(self.order, high, wide[:, 1], strict=True)]
            counts += np.bincount(np.concatenate(opened), minlength=n)
            low, high = wide.T
            # Only vectors that have just reached the threshold are verified.
            new = ((counts >= self.enough) & ~done).nonzero()[0]
            distances[new] = np.sqrt(((self.vectors[new] - query)**2).sum(axis=1))
            done[new] = True
            if (distances <= radius).sum() >= wanted or done.all():
                break
            radius *= WIDER
        found = np.isfinite(distances).nonzero()[0]
        # Ties go to the smaller id.
        best = found[np.lexsort((self.ids[found], distances[found]))[:wanted]]
        return best, distances[best]


def search_nearest(vectors: DataFrame, queries: Column, k: int = 10, miss: float = 0.05,
                   vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows (Euclidean) to each row for which ``queries``
    holds: ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    distance in double precision.

    Every row but the query's own is a candidate; ties go to the smaller id.
    Vectors that are null, all zero or hold null or non-finite components take
    no part. A neighbour is missed with a probability of up to ``miss``. Rows
    with equal ids are one vector's copies: none of them is another's neighbour.

    Each block of vectors meets each block of queries, so no task holds more
    than one of each, and only the best of a block move on.
    """
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), queries.alias("asks"),
                           F.col(vector).cast("array<double>").alias("v")).filter(usable("v")))
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, asked = max(1, -(-sizes[0] // BLOCK)), max(1, -(-sizes[1] // QUERY_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("id", "v", own(blocks).alias("block"), every(asked).alias("part"), F.lit(False).alias("asks"))
    search = rows.filter("asks").select("id", "v", every(blocks).alias("block"), own(asked).alias("part"),
                                        F.lit(True).alias("asks"))

    def best_of_block(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        out = []
        if asks.any() and not asks.all():
            ids, all_rows = block["id"].to_numpy(), np.array(block["v"].tolist(), dtype=float)
            found = ProjectionIndex(all_rows[~asks], ids[~asks], miss)
            for own_id, query in zip(ids[asks], all_rows[asks], strict=True):
                at, far = found.nearest(query, own_id, k)
                out.append(pd.DataFrame({"query_id": own_id, vec_id: found.ids[at], "score": far}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], vec_id: [], "score": []})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", vec_id))
    return (index.unionByName(search).groupBy("block", "part")
            .applyInPandas(best_of_block, f"query_id long, {vec_id} long, score double")
            .withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", vec_id, "score"))

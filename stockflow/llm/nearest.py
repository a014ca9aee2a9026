"""Approximate nearest neighbours by counting collisions of single projections.

Vectors are spread over groups.  In a group, each of many random projections is one
sorted array.  Around a query's own projection a window is opened in every array and
widened step by step; vectors that lie in enough windows are compared exactly.  A
query is done when no unseen vector is likely to be nearer than those found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import materialize

PROJECTIONS, NEEDED = 48, 0.62
GROUP_ROWS, QUERY_BLOCK = 8_192, 1_024


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with a vector of finite components that isn't all zeros, in double precision."""
    v = F.col(vector_column).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), v.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound
                   & F.exists("vector", lambda x: x != 0)))


class CollisionIndex:
    """Sorted projections of a group of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5):
        self.ids, self.vectors = ids, vectors
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        shadow = vectors @ self.axes
        self.order = np.argsort(shadow, axis=0, kind="stable")
        self.sorted = np.take_along_axis(shadow, self.order, axis=0)
        spread = np.subtract(*np.percentile(self.sorted, [90, 10], axis=0)).mean()
        self.step = max(spread / 32, 1e-12)

    def search(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors found, nearest first, ties by id."""
        n, at = len(self.ids), query @ self.axes
        hits = np.zeros(n, np.int16)
        low = np.array([np.searchsorted(self.sorted[:, j], at[j]) for j in range(PROJECTIONS)])
        high, width = low.copy(), self.step
        seen = np.zeros(n, bool)
        distance = np.full(n, np.inf)
        while True:
            for j in range(PROJECTIONS):
                a = np.searchsorted(self.sorted[:, j], at[j] - width)
                b = np.searchsorted(self.sorted[:, j], at[j] + width, side="right")
                a, b = min(a, low[j]), max(b, high[j])
                hits[self.order[a:low[j], j]] += 1
                hits[self.order[high[j]:b, j]] += 1
                low[j], high[j] = a, b
            new = np.flatnonzero((hits >= NEEDED * PROJECTIONS) & ~seen)
            seen[new] = True
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            distance[new[self.ids[new] == query_id]] = np.inf
            found = np.count_nonzero(np.isfinite(distance))
            if found >= count or seen.all():
                # A vector at distance d has a projection within width w with probability erf(w / (d sqrt 2)).
                last = np.partition(distance, count - 1)[count - 1] if found >= count else np.inf
                if seen.all() or width >= 1.15 * last:
                    best = np.lexsort((self.ids, distance))[:count]
                    best = best[np.isfinite(distance[best])]
                    return self.ids[best], distance[best]
            width *= 1.3


def nearest_neighbours(vectors: DataFrame, every: int = 100, count: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows of each row whose id is divisible by ``every``.

    Distances are Euclidean, in double precision, on the original vectors; ties go to the
    smaller id.  Null and zero vectors and those with null or non-finite components take
    no part.  Equal vectors are neighbours at distance 0; repeated ids are one row each,
    but never their own neighbour.  Vectors must have the same length.
    """
    rows = materialize(usable(vectors, id_column, vector_column))
    groups = max(1, -(-rows.count() // GROUP_ROWS))
    queries = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    # Each block of queries meets each group of vectors once.
    side = (rows.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))))

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            index = CollisionIndex(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_numpy()))
            for query_id, query in zip(queries["vec_id"], queries["vector"]):
                ids, distances = index.search(query_id, np.asarray(query), count)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": distances}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (asked.groupBy("block", "group").cogroup(side.groupBy("block", "group"))
             .applyInPandas(run, "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))

"""Centroid clustering in exact integers, with a vantage-point tree over the centroids.

Vectors become integers, so distances, ties and new centroids are exact and do not
depend on the order of the rows. Each round builds a tree over the centroids and
broadcasts it. An inner node splits its centroids by their distance to one of
them; the triangle inequality then bounds the distance from any vector to either
half (Yianilos, "Data structures and algorithms for nearest neighbor search in
general metric spaces", 1993). Every vector visits its most promising node first
and stops when no node left can hold a centroid as near as the best one found.
Nodes that could hold an equally near one are still visited, since ties go to the
smaller number. A batch of vectors takes each step together.

A round sends the sums of each cluster from each task, never vectors, so a vector
that repeats in a third of all rows costs no more than others.

Defined results: rows whose vector is null, has another number of components, or a
component that is null or not finite are left out; rows with equal vectors share a
cluster; with fewer rows than ``clusters`` each row starts a cluster; an empty table
gives an empty result. Components so large that a squared distance may exceed 64
bits raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import Portable, named, row_struct, unpacked
from marquee.sources.tables import Tables

LEAF = 6
VISITS = 1 << 20  # vectors x nodes searched at a time


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two integer arrays.

    64-bit arithmetic wraps around, so these are exact whenever they fit in 63 bits.
    """
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


class VantagePointTree:
    """Centroids as a tree of nodes: ``halves`` of inner nodes, ``members`` of leaves."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.vantage: list[int] = []
        self.halves: list[list[tuple[int, float, float]]] = []  # (node, least and greatest distance to the vantage point)
        self.members: list[np.ndarray] = []
        self.add(np.arange(len(centroids)))

    def add(self, ids: np.ndarray) -> int:
        """Build the node of these centroids and all below it."""
        node = len(self.vantage)
        self.vantage.append(-1)
        self.halves.append([])
        self.members.append(ids)
        if len(ids) > LEAF:
            away = np.sqrt(squared(self.centroids[ids[:1]], self.centroids[ids])[0].astype(float))
            # The centroid farthest from an arbitrary one spreads the others best.
            point = int(ids[away.argmax()])
            away = np.sqrt(squared(self.centroids[[point]], self.centroids[ids])[0].astype(float))
            order = away.argsort(kind="stable")
            self.vantage[node], self.members[node] = point, ids[:0]
            for half in np.array_split(order, 2):
                self.halves[node].append((self.add(ids[half]), away[half[0]], away[half[-1]]))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest centroid, the smaller one among equals, and the squared distance."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        # The least distance a node's centroids can have; infinite for nodes visited or not reached yet.
        bound = np.full((len(vectors), len(self.vantage)), np.inf)
        bound[:, 0] = 0
        live = np.arange(len(vectors))
        while len(live):
            node = bound[live].argmin(axis=1)
            # Inclusive: a node at exactly the best distance may hold a tie.
            open_ = bound[live, node] <= np.sqrt(best[live].astype(float))
            order = node[open_].argsort(kind="stable")
            live, node = live[open_][order], node[open_][order]
            firsts = np.flatnonzero(np.diff(node, prepend=-1))
            for first, who in zip(firsts, np.split(live, firsts[1:])):
                self.visit(node[first], who, vectors, bound, best, number)
        return number, best

    def visit(self, node: int, who: np.ndarray, vectors: np.ndarray, bound: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Compare vectors ``who`` with a leaf's centroids, or bound their distances to a node's halves."""
        before = bound[who, node]
        bound[who, node] = np.inf
        ids = self.members[node]
        if len(ids):
            away = squared(vectors[who], self.centroids[ids])
            least = away.min(axis=1)
            found = np.where(away == least[:, None], ids, len(self.centroids)).min(axis=1)
            better = (least < best[who]) | ((least == best[who]) & (found < number[who]))
            best[who[better]], number[who[better]] = least[better], found[better]
            return
        away = np.sqrt(squared(vectors[who], self.centroids[[self.vantage[node]]])[:, 0].astype(float))
        for half, low, high in self.halves[node]:
            slack = 1e-9 * (1 + away + high)  # far more than the rounding error of square roots
            bound[who, half] = np.maximum(before, np.maximum(away - high, low - away) - slack)


def whole(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a list column that hold usable vectors, and these as integers ``floor(scale * x)``."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fits = np.flatnonzero(lengths == size)
    raw = column.take(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(raw).all(axis=1)  # a null component reads as not a number
    scaled = np.floor(scale * raw[finite])
    if scaled.size and np.abs(scaled).max() >= 2.0 ** 30 / np.sqrt(size):
        raise ValueError("a component is too large for exact 64-bit distances; use a smaller scale")
    return fits[finite], scaled.astype(np.int64)


def assign(tree: VantagePointTree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``tree.nearest`` for any number of vectors, in parts that bound the memory."""
    step = max(1, VISITS // len(tree.vantage))
    parts = [tree.nearest(vectors[i:i + step]) for i in range(0, len(vectors), step)] or [(np.zeros(0, np.int64),) * 2]
    return tuple(np.concatenate(p) for p in zip(*parts))


def starts(vectors: DataFrame, clusters: int, size: int, scale: int, seed: str, key: str, vector: str) -> np.ndarray:
    """The first centroids: the usable vectors with the smallest hashes of their ids."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where((F.size(named(vector)) == size) & F.forall(named(vector), number))
    mark = F.sha2(F.concat(F.lit(seed + ":"), F.coalesce(named(key).cast("string"), F.lit(""))), 256)
    first = usable.select(mark.alias("mark"), named(vector).cast("array<double>").alias("v")).orderBy("mark", "v").limit(clusters).toArrow()
    return whole(first["v"].combine_chunks(), size, scale)[1]


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: str = "2", key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Add ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid``, the cluster's final centre.

    Only usable vectors are returned. The driver holds ``clusters`` centroids and
    receives as many sums a round, whatever the number of rows.
    """
    spark, added = vectors.sparkSession, ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    column = vectors.select(named(vector).alias("v"))
    centroids = starts(vectors, clusters, size, scale, seed, key, vector)
    inertia = np.zeros(len(centroids), np.int64)
    for turn in range(rounds + 1 if len(centroids) else 0):
        tree = spark.sparkContext.broadcast(Portable(VantagePointTree(centroids)))

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A row for each cluster: its summed components, then its number of vectors and summed distance.
            sums = np.zeros((len(tree.value.centroids), size + 2), np.int64)
            for batch in batches:
                _, rows = whole(batch.column(0), size, scale)
                near, away = assign(tree.value, rows)
                np.add.at(sums, near, np.column_stack([rows, np.ones_like(away), away]))
            cluster, place = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], ["cluster", "place", "total"])

        found = column.mapInArrow(totals, "cluster long, place long, total long") \
            .groupBy("cluster", "place").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros((len(centroids), size + 2), np.int64)
        sums[found["cluster"].to_numpy(), found["place"].to_numpy()] = found["total"].to_numpy()
        tree.unpersist()
        if turn < rounds:
            counts = sums[:, size, None]
            centroids = np.where(counts > 0, sums[:, :size] // np.maximum(counts, 1), centroids)
        else:
            inertia = sums[:, size + 1]

    last = spark.sparkContext.broadcast(Portable(VantagePointTree(centroids))) if len(centroids) else None

    def nearest(column: pa.Array) -> pa.Array:
        kept, rows = whole(column, size, scale)
        cluster, distance = np.full(len(column), -1), np.zeros(len(column), np.int64)
        if last:
            cluster[kept], distance[kept] = assign(last.value, rows)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    # A row for each centroid; ``clusters`` bounds what is broadcast.
    every = sum(inertia.tolist())
    table = F.broadcast(spark.createDataFrame(
        [(i, n, every, c) for i, (n, c) in enumerate(zip(inertia.tolist(), centroids.tolist()))],
        "number int, cluster_inertia long, inertia long, centroid array<long>"))
    placed = vectors.select(row_struct(vectors, added).alias("row"),
                            F.arrow_udf(nearest, "cluster int, distance long")(named(vector)).alias("near"))
    return unpacked(placed.select("row", "near.*").join(table, F.col("cluster") == F.col("number")), vectors, added)


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's cluster of forty after five rounds, its squared distance and a digest of the centroid."""
    clustered = cluster_vectors(Tables(spark, folder).embeddings.select("vec_id", "embedding"))
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))

"""K-means over embeddings in whole numbers, with exact results.

Every round sends the centroids to the tasks as a vantage-point tree: a node holds one centroid and
parts the others into those near to it and those far from it. A vector visits the node that may hold
the nearest centroid first, and leaves out all nodes that lie farther away than the best centroid so
far. Nodes exactly that far are still visited, so that among equally near centroids the smallest
number wins. Tasks send back one sum per cluster, never vectors.

The search runs for a block of vectors at a time, each at its own place in the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.sources.scratch import materialize

#: Whole components stay under this size, so that squared distances fit into 64 bits up to 1,024 dimensions.
LARGEST = 1 << 25
LEAF, BLOCK_CELLS = 2, 4_000_000


def cluster_vectors(vectors: DataFrame, dims: int, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest of ``k`` centroids for every vector, after ``rounds`` rounds of k-means.

    Components are taken as ``floor(scale * x)``. Vectors that are null, hold null or non-finite components or
    don't have ``dims`` components are left out. The first centroids are the vectors whose ids have the smallest
    hash with ``seed``; with fewer than ``k`` vectors there are fewer centroids. A centroid becomes the floor
    of its vectors' mean, and an empty one stays. Repeated rows each count; of rows that share an id
    but not the vector, the smaller vector comes first.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256`` (of the final centroid's components as decimals joined
    by commas). A component of ``LARGEST`` or more is an error.
    """
    if not 0 < dims <= 1024:
        raise ValueError("dims must be from 1 to 1024")
    spark = vectors.sparkSession
    x = F.col(vector_col).cast("array<double>")
    usable = (F.size(x) == dims) & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.when(F.abs(v * scale) < LARGEST, F.floor(v * scale)).otherwise(
        F.raise_error(F.lit(f"a component is too large to cluster at scale {scale}"))).cast("int"))
    points = materialize(vectors.where(usable).select(F.col(id_col).alias("vec_id"), whole.alias("v")), "points")

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(draw, "v").limit(k).select("v").collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(len(first), dims)
    for _ in range(rounds if len(first) else 0):
        sums = (points.select("v").mapInArrow(partial(_sums, tree=VantageTree.over(centroids)), "cluster int, n long, sums array<long>")
                .select("cluster", "n", F.posexplode("sums").alias("at", "x")).groupBy("cluster", "at").agg(F.sum("x").alias("x"), F.sum("n").alias("n")))
        for r in sums.collect():  # one row for each centroid and dimension
            centroids[r["cluster"], r["at"]] = r["x"] // r["n"]

    nearest = materialize(points.mapInArrow(partial(_nearest, tree=VantageTree.over(centroids)),
                                            f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"), "nearest")
    inertia = {r["cluster"]: r["d"] for r in nearest.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    facts = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, v)).encode()).hexdigest())
                                   for c, v in enumerate(centroids.tolist())],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return nearest.join(F.broadcast(facts), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


@dataclass
class VantageTree:
    """A vantage-point tree over centroids, as arrays with one entry for each node.

    ``held[i]`` are the centroids that node ``i`` measures: one vantage point, or the few of a leaf (-1: none).
    Its children are ``child[i]`` (-1: none), and ``near[i]`` and ``far[i]`` the least and greatest distance from the
    vantage point to the centroids of each child.
    """

    centroids: np.ndarray
    held: np.ndarray
    child: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> VantageTree:
        held, child, near, far = [], [], [], []

        def grow(numbers: np.ndarray) -> int:
            at = len(held)
            held.append([-1] * LEAF)
            child.append([-1, -1]), near.append([0.0, 0.0]), far.append([0.0, 0.0])
            if len(numbers) <= LEAF:
                held[at][:len(numbers)] = numbers.tolist()
                return at
            held[at][0] = int(numbers[0])
            others = numbers[1:]
            distance = np.sqrt(_squared(centroids[others], centroids[numbers[0]]))
            order = np.argsort(distance, kind="stable")
            for side, part in enumerate(np.array_split(order, 2)):
                near[at][side], far[at][side] = distance[part[0]], distance[part[-1]]
                child[at][side] = grow(others[part])
            return at

        if len(centroids):
            grow(np.arange(len(centroids)))
        return cls(centroids, np.array(held), np.array(child), np.array(near), np.array(far))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid; of equally near ones the smallest number."""
        n = len(vectors)
        best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.centroids), np.int64)
        # the least distance at which each node may hold a centroid; infinite once visited or out of reach
        least = np.full((n, len(self.held)), np.inf)
        least[:, 0] = 0
        rows = np.arange(n)
        while len(rows):
            node = least[rows].argmin(1)
            # inclusive: an equally near centroid may have a smaller number
            open_ = least[rows, node] <= np.sqrt(best[rows].astype(float)) * (1 + 1e-12)
            rows, node = rows[open_], node[open_]
            least[rows, node] = np.inf
            to_vantage = None
            for place in range(LEAF):
                held = self.held[node, place]
                some = held >= 0
                at, centroid = rows[some], held[some]
                squared = _squared(vectors[at], self.centroids[centroid])
                closer = (squared < best[at]) | ((squared == best[at]) & (centroid < number[at]))
                best[at[closer]], number[at[closer]] = squared[closer], centroid[closer]
                if place == 0:
                    to_vantage = np.sqrt(squared.astype(float))
            for side in range(2):
                inner = self.child[node, side] >= 0
                parent, d = node[inner], to_vantage[inner]
                # rounding must never make a node look farther than it is
                gap = np.maximum(d - self.far[parent, side], self.near[parent, side] - d) - 1e-9 * (d + self.far[parent, side])
                least[rows[inner], self.child[parent, side]] = np.maximum(gap, 0)
        return number, best


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(1)


def _blocks(column: pa.Array, tree: VantageTree) -> Iterator[np.ndarray]:
    dims = tree.centroids.shape[1]
    vectors = column.flatten().to_numpy().reshape(-1, dims)
    step = max(1, BLOCK_CELLS // max(dims, len(tree.held)))
    for at in range(0, len(vectors), step):
        yield vectors[at:at + step].astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[pa.RecordBatch]:
    """Count and component sums of every cluster that has vectors in this task."""
    sums, counts = np.zeros_like(tree.centroids), np.zeros(len(tree.centroids), np.int64)
    for batch in batches:
        for vectors in _blocks(batch["v"], tree):
            number, _ = tree.nearest(vectors)
            order = np.argsort(number, kind="stable")
            found, first = np.unique(number[order], return_index=True)
            sums[found] += np.add.reduceat(vectors[order], first)
            counts += np.bincount(number, minlength=len(counts))
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))],
                                     ["cluster", "n", "sums"])


def _nearest(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            number, squared = map(np.concatenate, zip(*map(tree.nearest, _blocks(batch["v"], tree))))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number, pa.int32()), pa.array(squared)], ["vec_id", "cluster", "distance"])

"""Clustering of vectors around centroids, exact in integers.

Each round puts the centroids into a vantage-point tree, a small table that every
task gets. A node splits its centroids by their distance to one of them; a vector
visits the nodes in the order of the least distance that they can still offer, and
stops when that passes the best centroid found. A node that can only equal the
best is still visited, because ties go to the smaller number. What a task returns
is a sum for each centroid, however many vectors it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import configure_session
from retail_bi.sources.tables import read_table

LEAF_CENTROIDS = 4


class Node(NamedTuple):
    """A leaf's centroids, or one centroid with those within ``radius`` of it (``near``) and the rest (``far``)."""

    numbers: np.ndarray
    radius: float = 0.0
    near: int = -1
    far: int = -1


class CentroidTree:
    """A vantage-point tree over centroids of integer components."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[Node] = []
        if len(centroids):
            self._build(np.arange(len(centroids)))

    def _build(self, numbers: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(Node(numbers))
        if len(numbers) > LEAF_CENTROIDS:
            others = numbers[1:]
            away = np.sqrt(((self.centroids[others] - self.centroids[numbers[0]]) ** 2).sum(1))
            radius = float(np.median(away))
            near, far = others[away <= radius], others[away > radius]
            if len(far):  # else all others are equally far, and stay together in a leaf
                self.nodes[at] = Node(numbers[:1], radius, self._build(near), self._build(far))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, the number of its nearest centroid, and the squared distance."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        offers = np.full((len(vectors), len(self.nodes)), np.inf)  # least distance that a node waiting to be visited can offer
        offers[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            node = offers[searching].argmin(1)
            offer = offers[searching, node]
            open_ = np.isfinite(offer) & (offer <= np.sqrt(best[searching]))
            searching, node, offer = searching[open_], node[open_], offer[open_]
            for n in np.unique(node):
                rows, least = searching[node == n], offer[node == n]
                numbers, radius, near, far = self.nodes[n]
                offers[rows, n] = np.inf
                squares = np.stack([((vectors[rows] - self.centroids[c]) ** 2).sum(1) for c in numbers], 1)
                closest = squares.argmin(1)  # the first of equals; numbers ascend
                found, named = squares[np.arange(len(rows)), closest], numbers[closest]
                better = (found < best[rows]) | ((found == best[rows]) & (named < number[rows]))
                best[rows[better]], number[rows[better]] = found[better], named[better]
                if near >= 0:
                    away = np.sqrt(squares[:, 0])
                    rounding = 1e-12 * (away + radius)
                    offers[rows, near] = np.maximum(least, away - radius - rounding)
                    offers[rows, far] = np.maximum(least, radius - away - rounding)
        return number, best


def whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold ``size`` finite components, and these as floor(scale * component)."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == size)
    values = column.take(pa.array(rows, pa.int64())).flatten().cast(pa.float64())
    values = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False).reshape(len(rows), size)
    good = np.isfinite(values).all(1)
    return rows[good], np.floor(scale * values[good]).astype(np.int64)


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    salt: str = "2:",
) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to their nearest centroid after ``rounds`` of moving the centroids.

    Returns id, cluster and distance (squared), and the centroids, whose number
    is the parameter ``clusters`` at most. Only vectors of ``size`` components,
    none null or infinite, count; others have no row. Components become integers,
    floor(scale * x), which may be up to 2^27 in size; all later steps are exact.
    The first centroids are the vectors whose ids, after ``salt``, have the
    smallest SHA-256. A round moves every centroid with vectors to the rounded-down
    mean of each component. Ties go to the smaller number. Repeated vectors count
    each time; without any vector there are no centroids and no rows.
    """
    spark = vectors.sparkSession
    configure_session(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, whole = whole_vectors(batch.column(1), size, scale)
            values = pa.FixedSizeListArray.from_arrays(pa.array(whole.ravel()), size).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), values], names=["id", "vector"])

    first = rows.mapInArrow(kept, f"id {id_type}, vector array<long>")
    first = first.orderBy(F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256), "vector").limit(clusters)
    centroids = np.array([r.vector for r in first.collect()], np.int64).reshape(-1, size)

    for _ in range(rounds if len(centroids) else 0):
        tree = spark.sparkContext.broadcast(CentroidTree(centroids))

        def sums(batches: Iterator[pa.RecordBatch], tree=tree) -> Iterator[pa.RecordBatch]:
            number = len(tree.value.centroids)
            total, count = np.zeros((number, size), np.int64), np.zeros(number, np.int64)
            for batch in batches:
                _, whole = whole_vectors(batch.column(1), size, scale)
                cluster, _ = tree.value.nearest(whole)
                np.add.at(total, cluster, whole)
                count += np.bincount(cluster, minlength=number)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(number)), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))],
                names=["cluster", "n", "total"],
            )

        moved = (
            rows.mapInArrow(sums, "cluster long, n long, total array<long>")
            .groupBy("cluster")
            .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(size))).alias("total"))
            .filter("n > 0")
            .collect()  # a row for each centroid at most
        )
        centroids = centroids.copy()
        for row in moved:
            centroids[row.cluster] = [part // row.n for part in row.total]
        tree.unpersist()

    last = spark.sparkContext.broadcast(CentroidTree(centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(last.value.centroids) else ():
            at, whole = whole_vectors(batch.column(1), size, scale)
            cluster, distance = last.value.nearest(whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["id", "cluster", "distance"],
            )

    found = rows.mapInArrow(assigned, f"id {id_type}, cluster int, distance long").withColumnRenamed("id", id_col)
    return found, centroids.tolist()


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with the squared distances summed over its cluster and over all."""
    found, centroids = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    found = found.checkpoint()
    shapes = [(number, ",".join(map(str, centroid))) for number, centroid in enumerate(centroids)]
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(number, inertia.get(number, 0), sum(inertia.values()), shape) for number, shape in shapes]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, shape string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("shape", 256).alias("centroid_sha256")
    )

"""Centroid clustering (k-means) in exact integers, with Orchard's search for the nearest centroid.

Every centroid keeps the other centroids in order of their distance to it. A vector starts at one
centroid and walks down that list; as soon as it meets a closer centroid, it goes on with that one's
list. It stops where the listed distance is more than twice its own: by the triangle inequality no
centroid further down can be closer. All distances are squared integers, so the answer is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.session import materialize, read_table

SIZE = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Integer components stay below this, so that a squared distance fits into 64 bits.
LARGEST = 1 << 27
#: Vectors that are searched for at once.
SLICE = 4096


class Centroids:
    """Centroids with, for each, all others in order of distance."""

    def __init__(self, points: np.ndarray):
        self.points = np.asarray(points, np.int64)
        between = ((self.points[:, None] - self.points[None]) ** 2).sum(2)
        self.order = np.argsort(between, axis=1, kind="stable")
        #: Squared distance from which on a listed centroid may be as near: a quarter of that between the two.
        self.least = (np.take_along_axis(between, self.order, 1) + 3) // 4
        #: Where every search starts: the centroid with the least distance to all others.
        self.start = int(np.argmin(between.astype(float).sum(1)))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number at a tie, and its squared distance."""
        count = len(vectors)
        best = np.full(count, self.start)
        distance = ((vectors - self.points[self.start]) ** 2).sum(1)
        seen = np.zeros((count, len(self.points)), bool)
        seen[:, self.start] = True
        place = np.zeros(count, np.int64)
        walking = np.arange(count)
        while len(walking):
            at, step = best[walking], place[walking]
            # Stop strictly beyond twice the distance, as centroids at exactly twice it may tie.
            on = self.least[at, step] <= distance[walking]
            walking, at, step = walking[on], at[on], step[on]
            met = self.order[at, step]
            place[walking] += 1
            fresh = ~seen[walking, met]
            rows, met = walking[fresh], met[fresh]
            seen[rows, met] = True
            found = ((vectors[rows] - self.points[met]) ** 2).sum(1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = met[closer], found[closer], 0
            walking = walking[place[walking] < len(self.points)]
        return best, distance


def integer_vectors(table: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``key`` and ``v``, each component x as floor(scale * x), of the vectors that can be clustered.

    Left out are vectors that are null, have another length than ``size``, hold a null, infinite or
    NaN component, or a component whose integer is not between ``-LARGEST`` and ``LARGEST``.
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST)
    whole = (F.size(vector) == size) & F.forall(F.col(vector), usable)
    kept = F.when(whole, scaled).cast("array<int>")
    return table.select(F.col(key).alias("key"), kept.alias("v")).where("v IS NOT NULL")


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the smallest hashes; a null key comes last, equal keys by vector."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    chosen = vectors.orderBy(place.asc_nulls_last(), "v").limit(count).collect()
    return np.array([row.v for row in chosen], np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def moved(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """Each centroid's new place: the floor of the mean of its vectors, or where it was without any.

    Every task adds up its own vectors, so no more than one row per task and centroid is shuffled.
    """
    count, size = centroids.points.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in _slices(batches):
            rows = _matrix(batch.column("v"))
            best, _ = centroids.nearest(rows)
            np.add.at(total, best, rows)
            members += np.bincount(best, minlength=count)
        found = np.flatnonzero(members)
        yield pa.RecordBatch.from_pydict(
            {"cluster": found.astype(np.int32), "n": members[found], "total": list(total[found])}
        )

    parts = vectors.select("v").mapInArrow(sums, "cluster int, n long, total array<long>")
    exact: list[Column] = [F.sum(F.col("total")[i].cast("decimal(20)")) for i in range(size)]
    points = centroids.points.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(exact).alias("total")).collect():
        points[row.cluster] = [int(x) // row.n for x in row.total]
    return points


def assigned(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """``key``, ``cluster`` and squared ``distance`` of every vector."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            best, distance = centroids.nearest(_matrix(batch.column("v")))
            found = [batch.column("key"), pa.array(best.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(found, ["key", "cluster", "distance"])

    key = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInArrow(nearest, f"key {key}, cluster int, distance long")


def cluster_vectors(
    table: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    size: int = SIZE,
    scale: int = SCALE,
) -> DataFrame:
    """Cluster ``table``'s vectors; see ``integer_vectors`` for those that take part.

    Returns, per vector, its key, its ``cluster``, the squared ``distance`` to that centroid,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and a digest
    of the centroid. Repeated rows count as often as they occur. With fewer vectors than ``clusters``
    each is a centroid; without any the result is empty.
    """
    spark = table.sparkSession
    vectors = materialize(integer_vectors(table, key, vector, size, scale), "vectors")
    points = first_centroids(vectors, clusters, seed)
    if not len(points):
        return assigned_columns(vectors.selectExpr("key", "0 AS cluster", "0L AS distance"), key, [], spark)
    for _ in range(rounds):
        before, points = points, moved(vectors, Centroids(points))
        if np.array_equal(before, points):
            break
    found = materialize(assigned(vectors, Centroids(points)), "clusters")
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]
    return assigned_columns(found, key, digests, spark)


def assigned_columns(found: DataFrame, key: str, digests: list[str], spark: SparkSession) -> DataFrame:
    """Add the sums of distances and the centroid's digest, of which there is one row per centroid."""
    sums = {row.cluster: row.d for row in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    rows = [(n, d, sum(sums.values()), digests[n]) for n, d in sums.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(read_table(spark, root, "embeddings"))

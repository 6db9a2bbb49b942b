"""Group vectors around centroids, with Orchard's search for the nearest one.

Every centroid has a list of the others, nearest first.  The search for a vector walks
along the list of the best centroid so far; a closer one takes over and its list is
walked from the start, without asking a centroid twice.  It ends at a centroid that is
strictly more than twice as far from the best one as the vector is: by the triangle
inequality nothing beyond can be closer, or as close.  All numbers are whole, so results
do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.storage import stored

# whole numbers up to this keep squared distances of up to 1,000 components within 64 bits
LARGEST = 1 << 24
ROWS = 8192


@dataclass
class Centroids:
    """Centroids [k, dimension] with, for each, all others by distance (squared), nearest first."""

    points: np.ndarray
    order: np.ndarray
    apart: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Centroids:
        apart = np.stack([((points - p) ** 2).sum(axis=1) for p in points]) if len(points) else np.zeros((0, 0), np.int64)
        # a centroid itself comes last in its list; it is always asked already
        apart[np.arange(len(points)), np.arange(len(points))] = np.iinfo(np.int64).max
        order = np.argsort(apart, axis=1, kind="stable")
        return cls(points, order, np.take_along_axis(apart, order, axis=1))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (of equally near ones the first) and its squared distance."""
        best = np.zeros(len(x), np.int64)
        distance = ((x - self.points[0]) ** 2).sum(axis=1)
        asked = np.zeros((len(x), len(self.points)), bool)
        asked[:, 0] = True
        step, live = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(live):
            own = best[live]
            # 4 d: twice the distance, squared; at exactly that a centroid may still be as near
            live = live[(step[live] < len(self.points) - 1) & (self.apart[own, np.minimum(step[live], len(self.points) - 1)] <= 4 * distance[live])]
            other = self.order[best[live], step[live]]
            step[live] += 1
            fresh = ~asked[live, other]
            rows, other = live[fresh], other[fresh]
            asked[rows, other] = True
            found = ((x[rows] - self.points[other]) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], step[rows] = other[closer], found[closer], 0
        return best, distance


def whole_vectors(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """vec_id and ``x``: floor(scale * component) as 64-bit numbers, up to LARGEST either way.

    Vectors of another length, or with a null or non-finite component, are left out.
    """
    usable = vectors.where(F.size("embedding") == dimension).where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(double(x)) < double('infinity'))")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
                x = np.clip(np.floor(x * scale), -LARGEST, LARGEST).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([row.tobytes() for row in x], pa.binary())], names=["vec_id", "x"])

    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(whole, "vec_id long, x binary")


def _numbers(column: pa.Array, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, dimension)


def assigned(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """vec_id, cluster and squared distance of every row (vec_id, x)."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in _slices(batch):
                cluster, distance = shared.value.nearest(_numbers(own.column("x"), shared.value.points.shape[1]))
                yield pa.RecordBatch.from_arrays([own.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield from (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS))


def moved_centroids(rows: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid at the floor of its vectors' mean; one without vectors stays.

    Every task adds up its own vectors, so one row per task, centroid and component is shuffled.
    """
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        sums, counts = np.zeros_like(known.points), np.zeros(len(known.points), np.int64)
        for batch in batches:
            for own in _slices(batch):
                x = _numbers(own.column("x"), known.points.shape[1])
                cluster, _ = known.nearest(x)
                order = np.argsort(cluster, kind="stable")
                present, first = np.unique(cluster[order], return_index=True)
                sums[present] += np.add.reduceat(x[order], first, axis=0)
                counts += np.bincount(cluster, minlength=len(counts))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(counts[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = rows.mapInArrow(add, "cluster int, n long, sums array<long>")
    # sums of 64-bit numbers could overflow over a very large cluster
    total = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
             .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    points = centroids.points.copy()
    for cluster, at, n, value in total.collect():
        points[cluster, at] = int(value) // n
    return Centroids.of(points)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dimension: int = 64, scale: int = 256) -> DataFrame:
    """Cluster of every vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Only vectors of ``dimension`` finite components take part; each component counts as
    floor(scale * x).  The first centroids are the vectors with the smallest sha256 of
    ``seed:vec_id``.  ``rounds`` times every vector goes to its nearest centroid (squared
    distance; of equally near ones the first), then centroids move to the floor of the
    mean.  Distances are summed over the cluster and over all vectors.  Repeated rows count
    each time; with fewer vectors than ``clusters`` each one is a centroid at first, and an
    empty table gives no rows.  The driver holds ``clusters`` x ``dimension`` numbers and the
    lists ``clusters`` x ``clusters``, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, dimension, scale), "whole-vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = rows.orderBy(hashed, "x").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = Centroids.of(np.stack([np.frombuffer(r["x"], np.int64) for r in first]))
    for _ in range(rounds):
        centroids = moved_centroids(rows, centroids)
    found = stored(assigned(rows, centroids), "clusters")
    sums = found.groupBy(F.col("cluster").alias("_cluster")).agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r["cluster_inertia"] for r in sums)
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in centroids.points.tolist()]
    facts = spark.createDataFrame([(r["_cluster"], r["cluster_inertia"], total, digests[r["_cluster"]]) for r in sums],
                                  "_cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), F.col("cluster") == F.col("_cluster")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

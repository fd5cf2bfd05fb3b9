"""Exact k-means on integer vectors, with most centroids ruled out in a few rotated coordinates."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.storage import stored
from candlewick.sources.tables import read_table

DIMENSIONS, CLUSTERS, ROUNDS, SEED = 64, 40, 5, 2
#: A component x becomes the integer floor(SCALE * x).
SCALE = 256
#: Components from here on have squared distances beyond 64 bits.
MOST = 2.0**19
#: Rotated coordinates that are kept of each vector; its other ones count as their norm.
LEADING = 16
#: Expected number of vectors that the rotation is fitted on. It changes the work, never the result.
ROTATION_ROWS = 20_000
#: Vectors compared with all centroids at a time.
BATCH_ROWS = 4_096


def _matrix(values: list[bytes], kind: str, width: int) -> np.ndarray:
    """Binary values of ``width`` numbers each as the rows of a matrix."""
    return np.frombuffer(b"".join(values), kind).reshape(-1, width)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


@dataclass
class Rotation:
    """The leading principal axes of a sample, as columns. Distances along them never exceed the true ones."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leading: int) -> Rotation:
        centre = sample.mean(0) if len(sample) else np.zeros(sample.shape[1])
        _, axes = np.linalg.eigh((sample - centre).T @ (sample - centre))  # in rising order of variance
        return cls(centre, axes[:, ::-1][:, :leading])

    def project(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's leading coordinates, and the norm of what they leave."""
        x = x - self.centre
        lead = x @ self.axes
        return lead, np.sqrt(np.maximum((x * x).sum(1) - (lead * lead).sum(1), 0))


def nearest(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the integer ``centroids`` to each integer row, the first of equals, and its squared distance.

    The squared distance of the leading coordinates plus that of the other ones' norms is a lower
    bound. Only centroids whose bound doesn't exceed the distance to the likeliest one are compared in full.
    """
    c_lead, c_rest = rotation.project(centroids.astype(float))
    size, c_size = (lead * lead).sum(1) + rest * rest, (c_lead * c_lead).sum(1) + c_rest * c_rest
    bound = size[:, None] + c_size - 2 * (lead @ c_lead.T + np.outer(rest, c_rest))
    likely = ((x - centroids[bound.argmin(1)]) ** 2).sum(1)
    row, number = np.nonzero(bound - 1e-9 * (size[:, None] + c_size + 1) <= likely[:, None])  # less than what doubles round
    distance = ((x[row] - centroids[number]) ** 2).sum(1)
    first = np.searchsorted(row, np.arange(len(x)))
    least = np.minimum.reduceat(distance, first)
    return np.minimum.reduceat(np.where(distance == least[row], number, len(centroids)), first), least


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """vec_id and components (little-endian 32-bit integers) of the rows of ``vectors`` that can be clustered."""
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < MOST, F.lit(False)))  # NaN isn't less

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            yield pa.RecordBatch.from_arrays([batch.column(0), _packed(np.floor(SCALE * x).astype("<i4"))], ["vec_id", "components"])

    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(run, "vec_id long, components binary")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of each row of ``vectors`` (vec_id, embedding).

    Works on vectors of ``dimensions`` components, none null, non-finite or of ``MOST`` or more in
    size; others are left out. The first centroids are the vectors with the smallest hashes of
    ``<seed>:<vec_id>``, fewer if there are fewer vectors. In each round every vector goes to its nearest centroid, of
    equals the first, and each centroid moves to the rounded-down mean of its vectors; one
    without vectors stays. Distances and sums are exact integers, so the result doesn't depend on
    how rows are dealt out. Repeated rows count as often as they occur. An empty table gives no rows.

    Tasks send only sums by cluster and component, and centroids are all that the driver holds.
    """
    spark = vectors.sparkSession
    rows = stored(integer_vectors(vectors, dimensions), "integer-vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = _matrix([x.components for x in rows.orderBy(key, "components").limit(clusters).collect()], "<i4", dimensions).astype(np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    parts = 1 << 40
    share = F.pmod(F.xxhash64("vec_id"), F.lit(parts)) < int(min(1, ROTATION_ROWS / rows.count()) * parts)
    sample = _matrix([x.components for x in rows.where(share).select("components").toLocalIterator()], "<i4", dimensions)
    leading = min(LEADING, dimensions)
    rotation = Rotation.fit(sample.astype(float), leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation.project(_matrix(batch.column(1).to_pylist(), "<i4", dimensions).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, _packed(lead), pa.array(rest)], ["vec_id", "components", "leading", "rest"])

    rotated = stored(rows.mapInArrow(rotate, "vec_id long, components binary, leading binary, rest double"), "rotated-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(0, len(batch), BATCH_ROWS):
                ids, components, lead, rest = batch.slice(row, BATCH_ROWS).columns
                x = _matrix(components.to_pylist(), "<i4", dimensions).astype(np.int64)
                yield ids, x, *nearest(x, _matrix(lead.to_pylist(), "<f8", leading), rest.to_numpy(), centroids, rotation)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), dimensions + 1), np.int64)  # the last column counts
            for _, x, cluster, _ in assigned(batches, centroids):
                np.add.at(sums, cluster, np.c_[x, np.ones(len(x), np.int64)])
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "n"])

        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        sums = rotated.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        total.ravel()[sums["at"].to_numpy(np.int64)] = sums["n"]
        count = total[:, -1:]
        return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)

    for _ in range(rounds):
        centroids = moved(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = stored(rotated.mapInArrow(place, "vec_id long, cluster int, distance long"), "clustered-vectors")
    inertia = {x.cluster: x.n for x in placed.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    facts = spark.createDataFrame(
        [(c, n, sum(inertia.values()), digest(c)) for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in 40 clusters, such as to balance topics or to search only near ones."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))

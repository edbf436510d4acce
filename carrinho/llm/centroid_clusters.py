"""k-means on integer vectors, with distances to fixed pivots to rule centroids out.

The distances of every vector to a few pivots are stored once. By the triangle
inequality, a vector is at least as far from a centroid as their distances to
a pivot differ. Each round, exact distances are taken only to the centroids
that this bound leaves in play. All arithmetic on vectors is in integers, so
results do not depend on how rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from carrinho.session import new_work_dir

PIVOTS = 8
_ROWS = 2048  # vectors compared at once
_ROUNDING = 1e-4  # more than square roots of 62-bit integers can be off


def integer_vectors(table: DataFrame, size: int, scale: int = 256, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``components``, floor(scale * x) of each component x.

    Vectors of another size, null ones, and those with a null, infinite or
    not-a-number component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    kept = table.where((F.size(vector) == size) & finite)
    return kept.select(id, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("components"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows of ``a`` and ``b``, exact for the components that are let in."""
    return np.square(a - b).sum(axis=-1)


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from one another: the first, then always the one farthest from those chosen."""
    chosen = [0]
    nearest = _squared(vectors, vectors[0])
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(vectors, vectors[chosen[-1]]))
    return vectors[chosen]


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance to it) of each vector; of equally near ones, the first."""
    clusters, distances = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
    between = np.sqrt(_squared(centroids[:, None], pivots[None]))
    for at in range(0, len(vectors), _ROWS):
        some, near = vectors[at : at + _ROWS], to_pivots[at : at + _ROWS]
        bound = np.zeros((len(some), len(centroids)))
        for p in range(len(pivots)):
            np.maximum(bound, np.abs(near[:, p, None] - between[:, p]), out=bound)
        likely = np.sqrt(_squared(some, centroids[bound.argmin(axis=1)]))
        row, centroid = np.nonzero(bound <= likely[:, None] + _ROUNDING)
        exact = np.full(bound.shape, np.iinfo(np.int64).max)
        exact[row, centroid] = _squared(some[row], centroids[centroid])
        clusters[at : at + _ROWS] = exact.argmin(axis=1)
        distances[at : at + _ROWS] = exact.min(axis=1)
    return clusters, distances


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: str = "2", id: str = "vec_id"
) -> DataFrame:
    """Cluster ``components`` in ``rounds`` rounds of k-means, then assign every vector once more.

    The first centroids are the vectors whose ids have the smallest SHA-256
    of ``seed:id``; with fewer vectors there are fewer clusters. A centroid
    becomes the floor of its vectors' mean, and stays where no vector is
    nearest to it. Returns per row ``id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances added up over
    the cluster and over all) and ``centroid_sha256``. Rows that repeat an id
    are clustered each. Components too large for exact 64-bit distances raise.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id).cast("string")), 256)
    starts = vectors.orderBy(order, "components").limit(clusters).collect()
    result = StructType([vectors.schema[id], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not starts:
        empty = spark.createDataFrame([], result)
        return empty.selectExpr("*", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    centroids = np.array([row["components"] for row in starts], np.int64)
    largest = math.isqrt(2**62 // centroids.shape[1]) // 2
    pivots = choose_pivots(np.clip(centroids, -largest, largest))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("components"))
            if len(matrix) and (matrix.min() < -largest or matrix.max() > largest):
                raise ValueError(f"components must lie between {-largest} and {largest}")
            distances = np.sqrt(_squared(matrix[:, None], pivots[None])) if len(matrix) else np.zeros((0, len(pivots)))
            offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * len(pivots))
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(offsets, distances.ravel())], names=measured.names)

    measured = StructType([*vectors.select(id, "components").schema, StructField("to_pivots", ArrayType(DoubleType()))])
    folder = new_work_dir(spark, "pivot-table")
    vectors.select(id, "components").mapInArrow(measure, measured).write.parquet(folder)
    table = spark.read.parquet(folder)

    def assigned(centroids: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix = _matrix(batch.column("components"))
        return matrix, *nearest_centroids(matrix, _matrix(batch.column("to_pivots")), centroids, pivots)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                if batch.num_rows:
                    matrix, cluster, _ = assigned(centroids, batch)
                    np.add.at(sums, cluster, matrix)
                    counts += np.bincount(cluster, minlength=len(counts))
            cluster, place = np.divmod(np.arange(sums.size), sums.shape[1])
            columns = [cluster, place, sums.ravel(), counts[cluster]]
            yield pa.record_batch([pa.array(c) for c in columns], names=["cluster", "place", "total", "rows"])

        sums = table.select("components", "to_pivots").mapInArrow(add_up, "cluster long, place long, total long, rows long")
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "rows")]
        centroids = centroids.copy()
        for row in sums.groupBy("cluster", "place").agg(*exact).where("rows > 0").collect():
            centroids[row["cluster"], row["place"]] = int(row["total"]) // int(row["rows"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(centroids, batch)
                yield pa.record_batch([batch.column(id), pa.array(cluster), pa.array(distance)], names=result.names)

    nearest = table.mapInArrow(assign, result)
    inertia = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertias = {cluster: int(total) for cluster, total in nearest.groupBy("cluster").agg(inertia).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_cluster = spark.createDataFrame(
        [(cluster, inertia, sum(inertias.values()), digests[cluster]) for cluster, inertia in inertias.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return nearest.join(F.broadcast(of_cluster), "cluster").select(id, "cluster", "distance", *of_cluster.columns[1:])


def clustered_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-component embeddings in 40 clusters, with the inertia and a digest of each cluster's centroid."""
    return cluster_vectors(integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 64))

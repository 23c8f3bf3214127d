"""Centroid clustering of embeddings in exact integer arithmetic, with scalar lookup tables.

Components become integers, of which few different ones occur. In every round a task tabulates
the squared difference between each centroid and each value that occurs in a dimension; the
distances of all its vectors are then gathered from that table and summed. Whole numbers make the
result independent of how rows are dealt to tasks, so a repeated run gives the same clusters.

Only the centroids pass through the driver: it receives one sum per cluster and dimension.

A vector takes part when it has exactly the stated number of components, none of them null or
non-finite, and none so large that a squared distance would exceed 64 bits (for 64 components,
131,072 at a scale of 1024). Repeated rows count each. A null ``vec_id`` is chosen as a first
centroid only after all others. With fewer vectors than clusters, every vector starts one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.columns import stored

CLUSTERS, ROUNDS, SEED = 8, 10, 3
DIMENSIONS, SCALE = 64, 1024


def whole_numbers(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """The usable vectors as ``vec_id, components``, each component times ``scale`` rounded down."""
    largest = math.isqrt((1 << 62) // dimensions) // 2
    scaled = lambda x: x.cast("double") * scale
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(scaled(x)) < largest))
    return embeddings.where((F.size("embedding") == dimensions) & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(scaled(x)).cast("int")).alias("components")
    )


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector (row) to every centroid (column)."""
    dimensions = centroids.shape[1]
    # One number per dimension and value that occurs in it, and where each component has its own.
    occurring, places = np.unique(vectors * dimensions + np.arange(dimensions), return_inverse=True)
    value, dimension = np.divmod(occurring, dimensions)
    table = (value[:, None] - centroids[:, dimension].T) ** 2
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for place in places.reshape(vectors.shape).T:
        total += table[place]
    return total


def vectors_of(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("components").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def summer(centroids: np.ndarray) -> Callable:
    """Maps vectors to the sums of each cluster: ``cluster, dimension, total, members``, once per task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = vectors_of(batch, centroids.shape[1])
            nearest = distances(vectors, centroids).argmin(axis=1)
            np.add.at(totals, nearest, vectors)
            members += np.bincount(nearest, minlength=len(centroids))
        cluster, dimension = np.indices(centroids.shape)
        columns = cluster, dimension, totals, np.broadcast_to(members[:, None], centroids.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column.ravel()) for column in columns], ["cluster", "dimension", "total", "members"]
        )

    return add_up


def assigner(centroids: np.ndarray) -> Callable:
    """Maps vectors to ``vec_id, cluster, distance``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(vectors_of(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.argmin(axis=1), pa.int32()), pa.array(found.min(axis=1))],
                ["vec_id", "cluster", "distance"],
            )

    return assign


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """A random choice that depends only on the ids: those with the smallest digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "components").limit(clusters).collect()
    return np.array([row.components for row in chosen], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = (
        vectors.mapInArrow(summer(centroids), "cluster long, dimension long, total long, members long")
        .groupBy("cluster", "dimension")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
        .where("members > 0")
        .collect()
    )
    centroids = centroids.copy()
    for row in sums:
        centroids[row.cluster, row.dimension] = int(row.total) // row.members
    return centroids


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, ``vec_id, cluster, distance`` (squared), and the final centroids.

    ``vectors`` has ``vec_id, components`` with integer components, all of one length.
    """
    vectors = stored(vectors.withColumn("vec_id", F.col("vec_id").cast("long")), "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    return vectors.mapInArrow(assigner(centroids), "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the stored embeddings, with each cluster's spread (inertia) and centroid digest.

    An inertia that exceeds 64 bits is null.
    """
    embeddings = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    assigned, centroids = cluster_vectors(whole_numbers(embeddings))
    assigned = stored(assigned, "clusters")
    spread = {
        row.cluster: int(row.total)
        for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    }
    as_long = lambda number: number if number < 1 << 63 else None
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    summary = spark.createDataFrame(
        [(number, as_long(total), as_long(sum(spread.values())), digests[number]) for number, total in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

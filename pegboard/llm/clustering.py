"""Exact k-means on integer vectors that skips most distances by bounds on how far centroids have moved."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.session import work_folder

#: Relative allowance for rounding in bounds.
ROUNDING = 1e-9
#: Vectors times centroids whose distances are held at once.
BLOCK = 1 << 20

STATE = "evaluated int, cluster int, own double, other double"


def largest_component(dimensions: int) -> int:
    """Components beyond this size could overflow a squared distance of 64 bits."""
    return isqrt((1 << 62) // dimensions) // 2


def integer_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` (floor of ``scale`` times each component) of the usable rows."""
    usable = (F.size("embedding") == dimensions) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    most = largest_component(dimensions)
    whole = lambda x: F.floor(F.greatest(F.lit(-float(most)), F.least(F.lit(float(most)), x.cast("double") * scale)))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", whole).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 together with the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([row.vector for row in chosen], dtype=np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def reassign(vectors: np.ndarray, evaluated: np.ndarray, cluster: np.ndarray, own: np.ndarray, other: np.ndarray,
             history: np.ndarray) -> int:
    """Bring assignments up to the last centroids of ``history`` (round, centroid, component); returns how many were rescanned.

    A vector's bounds date from the round in which they were ``evaluated``: its distance to its ``own`` centroid,
    and to the nearest ``other`` one. Since then a centroid has come nearer or gone away by no more than the norm
    of its total displacement, which is at most the sum of its moves in each round. If the own centroid
    stays nearer even so, the assignment holds; otherwise all distances are taken anew.
    """
    now = len(history) - 1
    moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(axis=2))
    rank = np.sort(moved, axis=1)
    most = rank[:, -1:].repeat(moved.shape[1], axis=1)
    if moved.shape[1] > 1:
        most[np.arange(len(moved)), moved.argmax(axis=1)] = rank[:, -2]
    holds = (evaluated >= 0) & ((own + moved[evaluated, cluster]) * (1 + ROUNDING) < (other - most[evaluated, cluster]) * (1 - ROUNDING))
    open_rows = np.flatnonzero(~holds)
    step = max(1, BLOCK // len(history[-1]))
    for at in (open_rows[k:k + step] for k in range(0, len(open_rows), step)):
        squared = squared_distances(vectors[at], history[-1])
        cluster[at] = squared.argmin(axis=1)
        nearest = np.sqrt(np.partition(squared, 1, axis=1)[:, :2]) if squared.shape[1] > 1 else np.c_[np.sqrt(squared), np.full(len(at), np.inf)]
        own[at], other[at], evaluated[at] = nearest[:, 0], nearest[:, 1], now
    return len(open_rows)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _assigner(history: np.ndarray):
    """Arrow function: update the state of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = [batch.column(name).to_numpy(zero_copy_only=False).copy() for name in ("evaluated", "cluster", "own", "other")]
            reassign(_matrix(batch.column("vector"), history.shape[2]), *state, history)
            yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), *map(pa.array, state)],
                                  names=["vec_id", "vector", "evaluated", "cluster", "own", "other"])
    return run


def _summer(clusters: int, dimensions: int):
    """Arrow function: component sums and sizes of the clusters, one row per cluster and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            np.add.at(sums, cluster, _matrix(batch.column("vector"), dimensions))
            sizes += np.bincount(cluster, minlength=clusters)
        some = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(sizes[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))],
                              names=["cluster", "size", "sums"])
    return run


def _moved_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of each cluster's mean; empty clusters keep their centroid."""
    parts = assigned.select("cluster", "vector").mapInArrow(_summer(*centroids.shape), "cluster int, size long, sums array<long>")
    total = F.sum(F.col("value").cast("decimal(38,0)"))
    means = (
        parts.select("cluster", F.posexplode(F.concat(F.array("size"), "sums")).alias("place", "value"))
        .groupBy("cluster", "place").agg(total.alias("total")).collect()
    )
    totals = {(row.cluster, row.place): int(row.total) for row in means}
    moved = centroids.copy()
    for cluster, place in totals:
        if place:
            moved[cluster, place - 1] = totals[cluster, place] // totals[cluster, 0]
    return moved


def _measurer(centroids: np.ndarray):
    """Arrow function: exact squared distance of each vector to its own centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            apart = _matrix(batch.column("vector"), centroids.shape[1]) - centroids[cluster.to_numpy()]
            yield pa.record_batch([batch.column("vec_id"), cluster, pa.array((apart**2).sum(axis=1))], names=["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    ``embeddings`` needs ``vec_id`` and ``embedding``; more columns are ignored. Components count as floor(scale * x),
    so all sums, means and distances are exact and don't depend on how Spark deals the rows. Returns ``vec_id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256`` (over the centroid's components, joined by commas).

    Each vector carries the distances of its last evaluation, and the history of the centroids tells by how much those may be
    out of date, so later rounds measure only vectors near a border. Vectors and bounds are written
    after each round; the driver holds centroids only.

    Left out: vectors that are null, have another length or hold null or non-finite components. Components whose distances
    could overflow count as the largest that can't. Ties go to the smaller cluster number. Repeated rows are vectors of
    their own; vectors without id never start a cluster unless too few have one. With fewer vectors than
    ``clusters``, each starts a cluster; without any, the result is empty.
    """
    spark = embeddings.sparkSession
    folder = work_folder(spark, "clusters")
    integer_vectors(embeddings, dimensions, scale).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    history = first_centroids(vectors, clusters, seed)[None]
    if not history.size:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    state = vectors.selectExpr("*", "-1 AS evaluated", "0 AS cluster", "0D AS own", "0D AS other")
    for number in range(rounds + 1):
        path = f"{folder}/round-{number}"
        state.mapInArrow(_assigner(history), f"vec_id long, vector array<long>, {STATE}").write.parquet(path)
        state = spark.read.parquet(path)
        if number < rounds:
            history = np.concatenate([history, _moved_centroids(state, history[-1])[None]])
    centroids = history[-1]
    measured = state.select("vec_id", "vector", "cluster").mapInArrow(_measurer(centroids), "vec_id long, cluster int, distance long")
    most = 2**63 - 1
    inertia = {row.cluster: int(row.total) for row in
               measured.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    summary = pd.DataFrame({
        "cluster": np.array(list(inertia), np.int32),
        "cluster_inertia": [min(most, v) for v in inertia.values()],
        "inertia": min(most, sum(inertia.values())),
        "centroid_sha256": [hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest() for c in inertia],
    })
    # One row per cluster, so its size is bounded by the number of clusters.
    return measured.join(F.broadcast(spark.createDataFrame(summary)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All usable vectors of the embeddings table in 16 clusters."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

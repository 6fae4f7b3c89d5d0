"""Group vectors around centroids, comparing compressed vectors first.

Every component of a vector is an integer.  Beside its full components a vector
has a compressed form: the range of each dimension is divided into ``CELLS`` cells,
and a component is stored as the number of its cell.  For a given centroid, a table
with one entry per dimension and cell holds the least and the greatest squared
distance that a component in that cell can have.  Summed over the dimensions they
bound the distance of a vector, so most vectors find their centroid by table
lookups alone.  Full components are fetched only where the bounds of two centroids
overlap, or where a vector changes its cluster: the sums behind the centroids are
then corrected by the vectors that moved.

A round keeps no state for each vector.  It asks the cells for the cluster under the
centroids of this round and of the one before, so a task that is lost can be
repeated on its own, and nothing but sums per cluster leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridefunnel.llm.components import stored

SCALE = 1024
CELLS = 64
LARGEST = 1 << 17  # Components are smaller, so that squared distances fit into 64 bits.


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale``, rounded down to integers.

    Vectors that are null, have another number of ``dimensions`` or hold a component
    that is null, not finite or at least ``LARGEST`` in size are left out.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.filter((F.size("embedding") == dimensions) & fits).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("x"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def _spread(dimensions: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], dimensions)
            if len(x):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(dimensions), pa.int32()), pa.array(np.full(dimensions, len(x))),
                     *(pa.array(v.astype(np.float64)) for v in (x.sum(0), (x * x.astype(np.float64)).sum(0), x.min(0), x.max(0)))],
                    ["dimension", "n", "total", "squares", "low", "high"])
    return work


def cell_edges(whole: DataFrame, dimensions: int) -> np.ndarray:
    """The edges of the cells of each dimension: even steps over three deviations around the mean, then the extremes."""
    parts = whole.select("x").mapInArrow(
        _spread(dimensions), "dimension int, n long, total double, squares double, low double, high double")
    rows = parts.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")], F.min("low").alias("low"),
                                          F.max("high").alias("high")).orderBy("dimension").collect()
    edges = np.zeros((dimensions, CELLS + 1))
    for row in rows:
        mean = row.total / row.n
        reach = 3 * max(row.squares / row.n - mean * mean, 0) ** 0.5
        inner = np.linspace(max(mean - reach, row.low), min(mean + reach, row.high), CELLS + 1)[1:-1]
        edges[row.dimension] = [row.low, *np.ceil(inner), row.high + 1]
    return edges


def _cells(edges: np.ndarray, dimensions: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], dimensions)
            cells = np.empty(x.shape, np.uint8)
            for d in range(dimensions):
                cells[:, d] = np.searchsorted(edges[d, 1:-1], x[:, d], "right")
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(dimensions), len(x), [None, pa.py_buffer(cells)])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["x"], packed.cast(pa.binary())], ["vec_id", "x", "cells"])
    return work


def _distance_tables(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance by dimension, cell and centroid."""
    low, high = edges[:, :-1, None], np.maximum(edges[:, 1:, None] - 1, edges[:, :-1, None])
    at = centroids.T[:, None, :]
    outside = np.maximum(np.maximum(low - at, at - high), 0)
    return outside ** 2, np.maximum(np.abs(low - at), np.abs(high - at)) ** 2


def possible_clusters(cells: np.ndarray, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids may be the nearest of each compressed vector."""
    least_of, most_of = _distance_tables(edges, centroids)
    least, most = np.zeros((2, len(cells), len(centroids)))
    for d in range(cells.shape[1]):
        least += least_of[d][cells[:, d]]
        most += most_of[d][cells[:, d]]
    return least <= most.min(axis=1, keepdims=True)


def nearest_centroids(x: np.ndarray, centroids: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the possible centroids of each vector, the first of equally near ones, and its squared distance."""
    cluster, distance = np.full(len(x), -1), np.full(len(x), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        found = ((x[rows] - centroid) ** 2).sum(axis=1)
        nearer = found < distance[rows]
        cluster[rows[nearer]], distance[rows[nearer]] = k, found[nearer]
    return cluster, distance


def _unpacked(cells: pd.Series, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(cells), np.uint8).reshape(-1, dimensions)


def _stays(edges: np.ndarray, before: np.ndarray, now: np.ndarray, dimensions: int):
    """A function that tells from the cells alone whether a vector surely keeps its cluster."""
    @F.pandas_udf("boolean")
    def stays(cells: pd.Series) -> pd.Series:
        own = _unpacked(cells, dimensions)
        old, new = (possible_clusters(own, edges, centroids) for centroids in (before, now))
        return pd.Series((old == new).all(axis=1) & (new.sum(axis=1) == 1))
    return stays


def _moves(edges: np.ndarray, before: np.ndarray | None, now: np.ndarray, dimensions: int):
    """What the vectors of a task add to and take from the sum and size of each cluster."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((len(now), dimensions + 1), np.int64)
        for batch in batches:
            x, cells = _matrix(batch["x"], dimensions), _unpacked(batch["cells"].to_pylist(), dimensions)
            counted = np.column_stack([x, np.ones(len(x), np.int64)])
            for centroids, sign in ((now, 1), (before, -1)):
                if centroids is not None:
                    cluster, _ = nearest_centroids(x, centroids, possible_clusters(cells, edges, centroids))
                    for k in range(len(now)):
                        change[k] += sign * counted[cluster == k].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(now)), pa.int32()), pa.array(list(change), pa.list_(pa.int64()))],
                                         ["cluster", "change"])
    return work


def _changes(packed: DataFrame, edges: np.ndarray, before: np.ndarray | None, now: np.ndarray) -> list[list[int]]:
    dimensions = len(edges)
    if before is not None:
        packed = packed.filter(~_stays(edges, before, now, dimensions)("cells"))
    parts = packed.select("x", "cells").mapInArrow(_moves(edges, before, now, dimensions), "cluster int, change array<long>")
    rows = parts.select("cluster", F.posexplode("change").alias("at", "change")).groupBy("cluster", "at").agg(
        F.sum(F.col("change").cast("decimal(38,0)")).alias("change")).collect()
    total = [[0] * (dimensions + 1) for _ in now]
    for row in rows:
        total[row.cluster][row["at"]] = int(row.change)
    return total


def fit_centroids(packed: DataFrame, edges: np.ndarray, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """``centroids`` after so many rounds: each becomes the mean of its vectors, rounded down; empty ones stay."""
    before, sums = None, [[0] * (len(edges) + 1) for _ in centroids]
    for _ in range(rounds):
        if before is not None and (before == centroids).all():
            break
        change = _changes(packed, edges, before, centroids)
        sums = [[a + b for a, b in zip(*pair)] for pair in zip(sums, change)]
        before = centroids
        centroids = np.array([[total // own[-1] for total in own[:-1]] if own[-1] else old.tolist()
                              for own, old in zip(sums, before)], np.int64)
    return centroids


def _assign(edges: np.ndarray, centroids: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            possible = possible_clusters(_unpacked(batch["cells"].to_pylist(), len(edges)), edges, centroids)
            cluster, distance = nearest_centroids(_matrix(batch["x"], len(edges)), centroids, possible)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                             ["vec_id", "cluster", "distance"])
    return work


def group_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                  seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """The cluster of every vector after ``rounds`` of k-means over whole numbers, and the centroids.

    The first centroids are the vectors whose ids have the smallest hashes under
    ``seed``; there are fewer than ``clusters`` if there are fewer vectors.  Distances
    are squared and exact; of equally near centroids the first is taken.  Returns
    ``vec_id``, ``cluster`` and ``distance`` for every vector that
    :func:`whole_vectors` keeps, repeated rows included.
    """
    whole = whole_vectors(vectors, dimensions)
    kind = whole.schema["vec_id"].dataType.simpleString()
    edges = cell_edges(whole, dimensions)
    packed = stored(whole.mapInArrow(_cells(edges, dimensions), f"vec_id {kind}, x array<int>, cells binary"), "cells")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.select("x", drawn.alias("drawn")).orderBy("drawn", "x").limit(clusters).collect()
    if not first:
        return packed.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = fit_centroids(packed, edges, np.array([row.x for row in first], np.int64), rounds)
    return (packed.mapInArrow(_assign(edges, centroids), f"vec_id {kind}, cluster int, distance long"),
            centroids.tolist())


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding with the squared distances summed over its cluster and over all."""
    found, centroids = group_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found = stored(found, "clusters")
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    names = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(centroids)],
                                  "cluster int, components string")
    about = totals.join(names, "cluster").select("cluster", "cluster_inertia", "inertia",
                                                 F.sha2("components", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

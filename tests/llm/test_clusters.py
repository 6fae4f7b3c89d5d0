"""Clusters equal those of plain k-means over full vectors."""

import hashlib
import math

import numpy as np
import pytest

from ridefunnel.llm import clusters


def plain_k_means(vectors, count, rounds, seed=3):
    """Python integers throughout; ``vectors`` maps ids to lists of whole numbers."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:count]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((gap(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for v in vectors.values():
            own[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(members) for column in zip(*members)] if members else old
                     for members, old in zip(own, centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("size, spread", [(300, 1.0), (300, 0.0), (5, 1.0), (400, 60.0)])
def test_equals_plain_k_means(spark, size, spread):
    rng = np.random.default_rng(size)
    centers = rng.normal(0, 1, (4, 6))
    rows = [(i, (centers[i % 4] + spread * 0.2 * rng.standard_normal(6)).tolist()) for i in range(size)]
    rows[:40] = [(i, rows[0][1]) for i, _ in rows[:40]]
    odd = [(9001, None), (9002, [1.0]), (9003, [math.nan] + [0.0] * 5), (9004, [None] + [0.0] * 5), (9005, [math.inf] * 6)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, x string")
    found, centroids = clusters.group_vectors(vectors, clusters=5, rounds=6, dimensions=6)
    want, final = plain_k_means({i: [math.floor(1024 * x) for x in v] for i, v in rows}, 5, 6)
    assert centroids == final
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want


def test_cells_settle_most_vectors():
    """Well separated groups need no full vectors once the centroids stand still."""
    rng = np.random.default_rng(2)
    centers = rng.integers(-900, 900, (8, 64))
    x = centers[rng.integers(0, 8, 2000)] + rng.integers(-60, 60, (2000, 64))
    edges = np.array([[low, *np.linspace(low, high, clusters.CELLS + 1)[1:-1].round(), high + 1]
                      for low, high in zip(x.min(0), x.max(0))])
    cells = np.array([np.searchsorted(e[1:-1], column, "right") for e, column in zip(edges, x.T)]).T
    possible = clusters.possible_clusters(cells, edges, centers)
    assert (possible.sum(axis=1) == 1).mean() > 0.95
    assert possible[np.arange(len(x)), clusters.nearest_centroids(x, centers, np.ones_like(possible))[0]].all()


def test_embeddings_table(spark, sf001):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
             if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want, centroids = plain_k_means({i: [math.floor(1024 * x) for x in v] for i, v in table.items()}, 8, 10)
    rows = clusters.clustered_embeddings(spark, sf001).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.inertia == sum(d for _, d in want.values())
        assert r.cluster_inertia == sum(d for k, d in want.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert clusters.group_vectors(vectors)[0].count() == 0

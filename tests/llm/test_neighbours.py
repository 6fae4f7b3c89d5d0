"""Graph search finds nearly all true neighbours, and all equal vectors."""

import numpy as np
from pyspark.sql import functions as F

from ridefunnel.llm import neighbours


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 900)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 32))[rng.integers(0, 40, 1500)] + 0.6 * rng.normal(size=(1500, 32))
    vectors[100:130] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 32), (2003, [float("nan")] * 32), (2004, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        want = np.lexsort((np.arange(1500), -score))[:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert np.allclose([g[2] for g in got], [score[g[1]] for g in got])
        hits += len({g[1] for g in got} & set(want.tolist()))
        if query == 50:
            assert [g[1] for g in got] == [100, 101, 102, 103, 104]
    assert hits >= 0.95 * 150
    assert neighbours.nearest(table.filter("false"), F.lit(True)).count() == 0


def test_ties_between_vectors_of_one_direction_go_to_the_smaller_id(spark):
    """All cosines are exactly 1: the vectors are multiples of each other by powers of two and by other numbers."""
    rows = [(i, [3.0 * f, 4.0 * f]) for i, f in enumerate([1, 2, 4, .5, 8, 16, 32, .25, 64, 128, 256, 512] * 8)]
    table = spark.createDataFrame(rows + [(200 + i, [4.0, 3.0 + i]) for i in range(70)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).filter("query_id in (0, 50)").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, i, 1.0) for i in range(1, 6)] + [(50, i, 1.0) for i in range(5)]


def test_unclustered_vectors_in_full_shards_and_small_batches(spark):
    """Queries arrive in many batches, several shards share a task, and some vectors are shorter than the others."""
    vectors = np.random.default_rng(3).normal(size=(9000, 48))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(20000 + i, [1.0, float(i)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    before = {name: spark.conf.get(name) for name in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions")}
    try:
        for name, value in zip(before, ("70", "2")):
            spark.conf.set(name, value)
        found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    got = {}
    for r in found:
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert got[20000] == {20001, 20002, 20003, 20004, 20005} and len(got) == 182
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 9000, 50):
        score = unit @ unit[query]
        score[query] = -2
        hits += len(got[query] & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.97 * 5 * 180


def test_pruning_many_nodes_at_once_follows_the_rule_for_one(monkeypatch):
    monkeypatch.setattr(neighbours, "PRUNED_AT_ONCE", 3000)
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(300, 12))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    nodes, candidates = np.arange(60), rng.integers(-1, 300, (60, 50))
    candidates[:, 0], candidates[3], candidates[4, 5:] = nodes, -1, -1
    for node, given, got in zip(nodes, candidates, neighbours.prune_in_blocks(unit, nodes, candidates)):
        kept, left = [], sorted({c for c in given.tolist() if c not in (-1, node)}, key=lambda c: -unit[c] @ unit[node])
        while left and len(kept) < neighbours.DEGREE:
            kept.append(left.pop(0))
            left = [c for c in left if neighbours.RELAX * (1 - unit[c] @ unit[kept[-1]]) > 1 - unit[c] @ unit[node]]
        assert got.tolist() == kept + [-1] * (neighbours.DEGREE - len(kept))

"""Nearest vectors by cosine, searched in robust-pruned directed graphs.

Vectors are dealt into shards of bounded size.  In each shard a greedy search
proposes neighbours for every vector, and pruning keeps a neighbour only if no
kept one is much closer to it, so that edges point in different directions and
a beam search finds its way with few of them.  Vectors that point the same way are
one node of the graph, and all of them are compared when a search meets it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4000
DEGREE, BEAM, RELAX = 24, 64, 1.2
# Twice the beam that builds the graph: on unclustered vectors of 64 numbers, 99% of the true neighbours are found, not 93%.
SEARCH_BEAM = 128
QUERIES_AT_ONCE = 500
# Distances between candidates that pruning holds in memory at once.
PRUNED_AT_ONCE = 100_000


def beam_search(unit: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: int, beam: int = BEAM) -> np.ndarray:
    """The ``beam`` nearest nodes found for each query, nearest first; -1 where fewer were met."""
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf)
    nodes[:, 0], near[:, 0] = entry, queries @ unit[entry]
    done, seen = np.zeros((len(queries), beam), bool), np.zeros((len(queries), len(unit)), bool)
    seen[:, entry] = True
    while True:
        waiting = ~done & (nodes >= 0)
        active = rows[waiting.any(axis=1)]
        if not len(active):
            return nodes
        at = waiting[active].argmax(axis=1)
        done[active, at] = True
        met = edges[nodes[active, at]]
        new = (met >= 0) & ~seen[active[:, None], met]
        seen[active[:, None], np.where(met >= 0, met, entry)] = True
        score = np.where(new, np.einsum("qrd,qd->qr", unit[met], queries[active]), -np.inf)
        # Only a beam that a new node enters has to be sorted anew.
        enters = (score > near[active, -1:]).any(axis=1)
        active, met, new, score = active[enters], met[enters], new[enters], score[enters]
        everyone = np.concatenate([near[active], score], axis=1)
        best = np.argsort(-everyone, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(everyone, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], np.where(new, met, -1)], axis=1), best, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], np.zeros_like(new)], axis=1), best, 1)


def robust_prune(unit: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` candidates of each node, dropping those that a kept one is ``RELAX`` times closer to.

    ``candidates`` has a sorted row for each node; -1 stands for none, there and in the result.
    """
    rows = np.arange(len(nodes))
    usable = (candidates >= 0) & (candidates != nodes[:, None])
    usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    far = np.where(usable, 1 - (unit[candidates] @ unit[nodes][:, :, None])[:, :, 0], np.inf)
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    vectors = unit[candidates]
    between = 1 - vectors @ vectors.transpose(0, 2, 1)
    alive, kept = far < np.inf, np.full((len(nodes), DEGREE), -1)
    for place in range(DEGREE):
        nearest_left = alive.argmax(axis=1)
        kept[:, place] = np.where(alive[rows, nearest_left], candidates[rows, nearest_left], -1)
        alive &= RELAX * between[rows, nearest_left] > far
        alive[rows, nearest_left] = False
    return kept


def prune_in_blocks(unit: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """:func:`robust_prune` of a few nodes at once, those with many candidates apart from the others."""
    candidates, kept = np.sort(candidates, axis=1), np.full((len(nodes), DEGREE), -1)
    sizes = (candidates >= 0).sum(axis=1)
    order, begin = np.argsort(-sizes, kind="stable"), 0
    while begin < len(order):
        width = max(1, sizes[order[begin]])
        block = order[begin:begin + max(1, PRUNED_AT_ONCE // (width * max(width, unit.shape[1])))]
        kept[block] = robust_prune(unit, nodes[block], candidates[block, -width:])
        begin += len(block)
    return kept


def add_edges_back(unit: np.ndarray, edges: np.ndarray, part: np.ndarray) -> None:
    """Link the nodes that ``part`` points to back to it, pruning those that get more than ``DEGREE`` edges."""
    ends = edges[part].ravel()
    nodes = np.unique(ends[ends >= 0])
    begins, ends = np.append(ends, np.repeat(nodes, DEGREE)), np.append(np.repeat(part, DEGREE), edges[nodes].ravel())
    used = (begins >= 0) & (ends >= 0)
    begins, ends = np.divmod(np.unique(begins[used] * len(unit) + ends[used]), len(unit))
    first, sizes = np.unique(begins, return_index=True, return_counts=True)[1:]
    wanted = np.full((len(nodes), max(DEGREE, sizes.max(initial=0))), -1)
    wanted[np.repeat(np.arange(len(nodes)), sizes), np.arange(len(ends)) - np.repeat(first, sizes)] = ends
    full = sizes > DEGREE
    edges[nodes[~full]] = wanted[~full, :DEGREE]
    edges[nodes[full]] = prune_in_blocks(unit, nodes[full], wanted[full])


def build_graph(unit: np.ndarray) -> tuple[np.ndarray, int]:
    """Out-edges of every vector (-1 where unused) and the node at which searches start."""
    count, rng = len(unit), np.random.default_rng(1)
    entry = int((unit @ unit.mean(axis=0)).argmax())
    edges = np.full((count, DEGREE), -1)
    if count > 1:
        edges[:, :DEGREE // 2] = rng.integers(0, count, (count, DEGREE // 2))
    for part in np.array_split(rng.permutation(count), max(1, count // 250)):
        found = beam_search(unit, edges, unit[part], entry)
        edges[part] = prune_in_blocks(unit, part, np.concatenate([found, edges[part]], axis=1))
        add_edges_back(unit, edges, part)
    return edges, entry


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Shard:
    """The graph over the stored vectors of one shard, and the ids that each vector stands for."""

    def __init__(self, stored: pa.RecordBatch):
        self.vectors, self.ids = _matrix(stored["vector"]), stored["ids"].to_pylist()
        self.least = np.array([own[0] for own in self.ids])
        self.sizes = np.linalg.norm(self.vectors, axis=1)
        unit = self.vectors / self.sizes[:, None]
        _, first, way = np.unique(unit.round(9), axis=0, return_index=True, return_inverse=True)
        self.by_way, self.starts = np.argsort(way, kind="stable"), np.append(0, np.cumsum(np.bincount(way)))
        self.unit = unit[first]
        self.edges, self.entry = build_graph(self.unit)

    def search(self, asked: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """The nearest vectors found for each query, with enough of them to leave out the query's own."""
        out, queries = ([], [], []), _matrix(asked["vector"])
        lengths, names = np.linalg.norm(queries, axis=1), asked["query_id"].to_pylist()
        for begin in range(0, len(queries), QUERIES_AT_ONCE):
            part = slice(begin, begin + QUERIES_AT_ONCE)
            found = beam_search(self.unit, self.edges, queries[part] / lengths[part, None], self.entry, SEARCH_BEAM)
            for row, near in enumerate(found, begin):
                met = np.concatenate([self.by_way[self.starts[w]:self.starts[w + 1]] for w in near[near >= 0]])
                # Summed row by row, so that equal vectors have equal scores in every shard.
                score = (self.vectors[met] * queries[row]).sum(axis=1) / (self.sizes[met] * lengths[row])
                best = np.lexsort((self.least[met], -score))[:count + 1]
                for node, value in zip(met[best], score[best]):
                    for i in self.ids[node]:
                        out[0].append(names[row]), out[1].append(i), out[2].append(float(value))
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                                           pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Consecutive rows of one shard that are all queries or all stored vectors."""
    keys = np.stack([batch["shard"].to_numpy(), batch["width"].to_numpy(), batch["query_id"].is_valid().to_numpy(False)])
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
        if last > first:
            yield tuple(keys[:2, first].tolist()), bool(keys[2, first]), batch.slice(first, last - first)


def _search(count: int):
    """Reads each shard's vectors, then its queries batch by batch, so that their number needs no memory."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stored, shard = None, [], None
        for batch in batches:
            for key, asks, rows in _runs(batch):
                if key != current:
                    current, stored, shard = key, [], None
                if not asks:
                    stored.append(rows)
                    continue
                if stored:
                    shard, stored = Shard(pa.concat_batches(stored)), []
                if shard:
                    yield shard.search(rows, count)
    return work


def nearest(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest other vectors of every query vector, by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, ties going to the smaller id.  Vectors
    that are null, empty or zero, or hold a null or non-finite number, take no
    part; equal vectors are all found; vectors of different lengths are never compared;
    an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"), is_query.alias("asks"))
    shards = max(1, math.ceil(usable.count() / SHARD_ROWS))
    # Of equal vectors only the smallest ids can be among the nearest; each task drops the others before it sends any.
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    nodes = usable.select("vector", "vec_id").distinct().withColumn("place", F.row_number().over(smallest)).filter(
        F.col("place") <= count + 1).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    asked = usable.filter("asks").select(F.col("vec_id").alias("query_id"), "vector", F.explode(
        F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    tasks = min(shards, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = nodes.unionByName(asked, allowMissingColumns=True).withColumn("width", F.size("vector")).repartitionById(
        tasks, F.col("shard") % tasks).sortWithinPartitions("shard", "width", F.asc_nulls_first("query_id"))
    found = dealt.mapInArrow(_search(count), "query_id long, vec_id long, score double").filter(
        "vec_id != query_id").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)

"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefunnel.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read back, which ends their lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``), as ``node`` and ``root``.

    Each step first links every node to the smallest neighbour of its smaller
    neighbours, which at least halves the distances, and then the smaller
    neighbours of a node to its smallest one; it ends when the edges no longer
    change.  Nodes without an edge are not returned.  Edges that share few nodes are
    stored in so little space that Spark would take them for a small table and send them
    whole to every executor, so the joins ask to be merge joins.
    """
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    lowest = lambda e: e.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "edges")
    before = state(edges)
    while True:
        near = edges.join(lowest(edges).hint("merge"), F.col("b") == F.col("node"), "left").select(
            "a", F.coalesce("low", "b").alias("b"))
        moved = near.join(lowest(near).hint("merge"), F.col("a") == F.col("node")).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("edge")).select("edge.*")
        edges = stored(moved.filter("a > b").distinct(), "edges")
        after = state(edges)
        if after == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = after


def connected_twice(first: DataFrame, second: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The components of two graphs over the same whole-number nodes, found in the same steps."""
    apart = lambda e, bit: e.select(*[(F.col(c) * 2 + bit).alias(c) for c in ("a", "b")])
    found = connected(apart(first, 0).union(apart(second, 1)))
    of = lambda bit: found.filter(F.col("node") % 2 == bit).select(
        *[F.shiftright(c, 1).alias(c) for c in ("node", "root")])
    return of(0), of(1)

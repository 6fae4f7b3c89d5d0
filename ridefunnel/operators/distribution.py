"""Histogram and kernel density of a numeric column, as the data behind a distribution plot.

Both start by collapsing the column to its distinct values with their counts,
in one pass over the input (pre-aggregated before the shuffle), and
checkpoint that small table to the shared checkpoint folder.  Range, count
and deviation, the binning and the kernel sums are then computed from it, so
the input (and whatever expression produced the column, such as review
scoring) is read once, not once per statistic.  The density's cost is
``distinct values x grid points``, summed with a partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefunnel.functions.scalars import attach_one_row
from ridefunnel.session import checkpoint_root

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Checkpointed ``(__x, __w)``: each distinct non-null value and its row count."""
    checkpoint_root(df.sparkSession)
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__x"))
            .agg(F.count(F.lit(1)).alias("__w")).checkpoint())


def _range_stats(counts: DataFrame) -> DataFrame:
    """One row: minimum, maximum, count and sample deviation, from weighted distinct values.

    The deviation is two-pass (mean first, then squared distances) and is
    exactly 0 for a constant column, like ``stddev_samp``.
    """
    n = F.sum("__w")
    first = counts.agg(F.min("__x").alias("__lo0"), F.max("__x").alias("__hi0"),
                       F.coalesce(n, F.lit(0)).cast("bigint").alias("__n"),
                       (F.sum(F.col("__w") * F.col("__x")) / n).alias("__mean"))
    spread = attach_one_row(counts, first.select("__mean")).agg(
        F.sum(F.col("__w") * (F.col("__x") - F.col("__mean")) ** 2).alias("__ss"))
    sd = (F.when(F.col("__n") < 2, F.lit(None).cast("double"))
          .when(F.col("__lo0") == F.col("__hi0"), F.lit(0.0))
          .otherwise(F.sqrt(F.col("__ss") / (F.col("__n") - 1))))
    return attach_one_row(first, spread).select("__lo0", "__hi0", "__n", sd.alias("__sd"))


def histogram(df: DataFrame, col: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins over the observed range; empty bins included.

    The last bin holds the maximum.  A constant column is widened by 0.5 on
    each side.  With no values every bin counts 0 and has null bounds.
    """
    counts = value_counts(df, col)
    stats = _range_stats(counts).select(
        F.when(F.col("__lo0") == F.col("__hi0"), F.col("__lo0") - 0.5).otherwise(F.col("__lo0"))
        .alias("__lo"),
        F.when(F.col("__lo0") == F.col("__hi0"), F.col("__hi0") + 0.5).otherwise(F.col("__hi0"))
        .alias("__hi"))
    stats = stats.withColumn("__width", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    values = attach_one_row(counts, stats)
    bin_of = F.least(F.floor((F.col("__x") - F.col("__lo")) / F.col("__width")),
                     F.lit(bins - 1)).cast("int")
    per_bin = values.groupBy(bin_of.alias("bin")).agg(F.sum("__w").alias("__c"))
    grid = attach_one_row(df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")),
                          stats)
    out = grid.join(per_bin, "bin", "left")
    return out.select(
        "bin",
        (F.col("__lo") + F.col("bin") * F.col("__width")).alias("lower"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__width")).alias("upper"),
        F.coalesce(F.col("__c"), F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


def kernel_density(df: DataFrame, col: str, points: int = DENSITY_POINTS,
                   bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density on an even grid from minimum to maximum, Scott's bandwidth.

    ``h = s * n^(-1/5)``; ``density(x) = sum_j exp(-((x - x_j) / h)^2 / 2) / (n h sqrt(2 pi))``;
    ``scaled_count = density * n * (max - min) / bins``, the curve on the
    histogram's count scale.  No rows when fewer than two values or no spread.
    """
    counts = value_counts(df, col)
    stats = _range_stats(counts).where((F.col("__n") >= 2) & (F.col("__sd") > 0))
    stats = stats.withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), -0.2))
    weighted = counts.select(F.col("__x").alias("__xj"), F.col("__w").alias("__wj"))
    pairs = attach_one_row(weighted, stats).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("__lo0") + F.col("point") * (F.col("__hi0") - F.col("__lo0")) / F.lit(float(points - 1))
    z = (x - F.col("__xj")) / F.col("__h")
    per_point = pairs.groupBy("point").agg(
        F.first(x).alias("x"),
        F.sum(F.col("__wj") * F.exp(-0.5 * z * z)).alias("__k"),
        F.first("__n").alias("__n"), F.first("__h").alias("__h"),
        F.first("__lo0").alias("__lo0"), F.first("__hi0").alias("__hi0"))
    density = F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))
    return per_point.select(
        F.col("point").cast("int"), "x", density.alias("density"),
        (density * F.col("__n") * (F.col("__hi0") - F.col("__lo0")) / F.lit(float(bins)))
        .alias("scaled_count"),
    ).orderBy("point")


def histogram_sql(scores_sql: str, col: str = "sentiment", bins: int = HISTOGRAM_BINS) -> str:
    """Reference SQL of :func:`histogram` over the relation ``scored`` defined by ``scores_sql``."""
    return scores_sql + f""",
st AS (SELECT CASE WHEN MIN({col}) = MAX({col}) THEN MIN({col}) - 0.5 ELSE MIN({col}) END AS lo,
              CASE WHEN MIN({col}) = MAX({col}) THEN MAX({col}) + 0.5 ELSE MAX({col}) END AS hi FROM scored),
w AS (SELECT lo, hi, (hi - lo) / {float(bins)} AS width FROM st),
b AS (SELECT LEAST(FLOOR(({col} - w.lo) / w.width), {bins - 1})::INTEGER AS bin, COUNT(*) AS c
      FROM scored, w WHERE {col} IS NOT NULL GROUP BY 1),
g AS (SELECT range::INTEGER AS bin FROM range({bins}))
SELECT g.bin, w.lo + g.bin * w.width AS lower, w.lo + (g.bin + 1) * w.width AS upper,
       COALESCE(b.c, 0)::BIGINT AS count
FROM g CROSS JOIN w LEFT JOIN b ON b.bin = g.bin ORDER BY g.bin"""


def kernel_density_sql(scores_sql: str, col: str = "sentiment", points: int = DENSITY_POINTS,
                       bins: int = HISTOGRAM_BINS) -> str:
    """Reference SQL of :func:`kernel_density` over the relation ``scored`` of ``scores_sql``."""
    return scores_sql + f""",
st AS (SELECT MIN({col}) AS lo, MAX({col}) AS hi, COUNT({col}) AS n, STDDEV_SAMP({col}) AS sd FROM scored),
p AS (SELECT lo, hi, n, sd * POW(n::DOUBLE, -0.2) AS h FROM st WHERE n >= 2 AND sd > 0),
g AS (SELECT range::INTEGER AS point, lo + range * (hi - lo) / {float(points - 1)} AS x, n, h, lo, hi
      FROM p, range({points})),
k AS (SELECT g.point, g.x, g.n, g.h, g.lo, g.hi, SUM(EXP(-0.5 * ((g.x - s.{col}) / g.h) ** 2)) AS k
      FROM g, scored s WHERE s.{col} IS NOT NULL GROUP BY ALL)
SELECT point, x, k / (n * h * SQRT(2 * PI())) AS density,
       k / (n * h * SQRT(2 * PI())) * n * (hi - lo) / {float(bins)} AS scaled_count
FROM k ORDER BY point"""

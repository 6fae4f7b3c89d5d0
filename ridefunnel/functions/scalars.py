"""Combining one-row aggregates without a cross join.

Several reports compare totals taken from different tables.  Instead of
crossing one-row results, each total is tagged and unioned, and a single
global aggregation spreads them over one row; attaching a one-row result to a
larger frame uses an equi-join on a constant key against a broadcast side of
exactly one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "__one_row_key"


def elapsed_micros(start: str, end: str) -> Column:
    """Microseconds from one timestamp column to another, the same in every session time zone.

    The columns carry no zone, so they are subtracted as they are;
    ``timestampdiff`` would place them in the session's zone and miscount spans
    over a clock change.
    """
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def merge_one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct column names into a single row."""
    cols = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``df``."""
    left = df.withColumn(_KEY, F.lit(1))
    right = F.broadcast(one_row.withColumn(_KEY, F.lit(1)))
    return left.join(right, _KEY, "inner").drop(_KEY)

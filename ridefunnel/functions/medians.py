"""Exact medians of large groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A minute, ten milliseconds and a microsecond: no step holds more than 10,000 of the next.
STEPS = (60_000_000, 10_000, 1)


def medians(rows: DataFrame, keys: list[str], value: str, steps: tuple[int, ...] = STEPS) -> DataFrame:
    """``(key..., median)`` of the whole numbers in ``value``; nulls take no part.

    An even number of values has the mean of the middle two.  Equal values are
    counted first.  Then the range is narrowed: values are counted in wide steps, the
    one or two steps that hold the middle are counted in finer steps, and so on down
    to single values; the last step is therefore 1.  Only counts of steps are ever sorted, so no task receives the
    values of a whole group, even if they all lie close together.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    part = F.lit(0).cast("long")
    middle = counted.groupBy(*keys).agg(F.sum("n").alias("size")).select(
        *keys, part.alias("part"), F.expr("(size + 1) div 2").alias("low"), F.expr("size div 2 + 1").alias("high"),
        F.lit(0).alias("before"))
    for width in steps:
        left = counted.withColumn("part", part).alias("l").join(middle.alias("m"), _same([*keys, "part"], "l", "m"))
        part = F.floor(F.col("value") / width)
        state = ["low", "high", "before"]
        finer = left.select("l.*", *state).groupBy(*keys, "part", part.alias("step"), *state).agg(F.sum("n").alias("n"))
        upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("step"))
        middle = finer.withColumn("upto", upto).where("low <= upto and high > upto - n").select(
            *keys, F.col("step").alias("part"), "low", "high", (F.col("upto") - F.col("n")).alias("before"), "upto")
    holds = lambda place: F.when((F.col(place) > F.col("before")) & (F.col(place) <= F.col("upto")), F.col("part")).otherwise(0)
    return middle.groupBy(*keys).agg((F.sum(holds("low") + holds("high")) / 2).alias("median"))


def _same(keys: list[str], a: str, b: str):
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys])


def with_median(totals: DataFrame, rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``totals`` with the column ``median`` of each group, null where it has no values."""
    found = medians(rows, keys, value)
    same = [totals[k].eqNullSafe(found[k]) for k in keys]
    return totals.join(found, same, "left").select(*[totals[c] for c in totals.columns], "median")

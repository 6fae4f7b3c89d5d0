"""How many requests users need until their first finished ride, and where they give up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridefunnel.functions.medians import with_median
from ridefunnel.functions.scalars import elapsed_micros
from ridefunnel.operators.snapshot import fold_snapshots
from ridefunnel.session import checkpoint_root


def numbered_attempts(rides: DataFrame) -> DataFrame:
    """Each user's rides up to the first finished one: ``attempt`` from 1, ``outcome`` and ``micros`` to the next one.

    Rides are numbered within hours, on top of the rides of earlier hours, so those of
    a very active account are never sorted together.  Rides without a user or a
    request time take no part.
    """
    rides = fold_snapshots(rides).where("user_id is not null and request_ts is not null").select(
        "user_id", F.struct("request_ts", "ride_id").alias("place"), F.col("accept_ts").isNotNull().alias("accepted"),
        F.col("dropoff_ts").isNotNull().alias("finished"))
    first = rides.where("finished").groupBy("user_id").agg(F.min("place").alias("first"))
    tries = rides.join(first, "user_id", "left").where("first is null or place <= first").withColumn(
        "hour", F.date_trunc("hour", "place.request_ts"))
    hours, of_user = ["user_id", "hour"], Window.partitionBy("user_id").orderBy("hour")
    earlier = tries.groupBy(*hours).agg(F.count("*").alias("n"), F.min("place.request_ts").alias("opening")).select(
        *hours, (F.sum("n").over(of_user) - F.col("n")).alias("before"), F.lead("opening").over(of_user).alias("later"))
    in_hour = Window.partitionBy(*hours).orderBy("place")
    outcome = F.when(F.col("finished"), "completed").when(F.col("accepted"), "lost_after_acceptance").otherwise(
        "lost_before_acceptance")
    numbered = tries.join(earlier, hours).select(
        (F.col("before") + F.row_number().over(in_hour)).cast("int").alias("attempt"), outcome.alias("outcome"),
        F.col("place.request_ts").alias("request_ts"),
        F.coalesce(F.lead("place.request_ts").over(in_hour), "later").alias("next_ts"))
    return numbered.select("attempt", "outcome", elapsed_micros("request_ts", "next_ts").alias("micros"))


def first_ride_attempts(rides: DataFrame) -> DataFrame:
    """Users per attempt number and outcome, those who stopped there, and the median hours until they tried again."""
    checkpoint_root(rides.sparkSession)
    attempts, keys = numbered_attempts(rides).checkpoint(), ["attempt", "outcome"]  # Read for the counts and each median step.
    stopped = F.count_if(F.col("micros").isNull() & (F.col("outcome") != "completed"))
    totals = attempts.groupBy(*keys).agg(F.count("*").alias("users"), stopped.alias("stopped"))
    return with_median(totals, attempts, keys, "micros").select(
        *keys, "users", "stopped", (F.col("median") / 3_600_000_000).alias("median_hours_to_next"))


# Reference SQL.
FIRST_RIDE_ATTEMPTS_SQL = """
WITH r AS (SELECT ride_id, MAX(user_id) AS user_id, MAX(request_ts) AS request_ts, MAX(accept_ts) AS accept_ts,
                  MAX(dropoff_ts) AS dropoff_ts FROM ride_requests GROUP BY ride_id),
n AS (SELECT *, ROW_NUMBER() OVER w AS attempt, LEAD(request_ts) OVER w AS next_ts,
             COUNT(dropoff_ts) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS finished
      FROM r WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY request_ts, ride_id)),
a AS (SELECT attempt::INTEGER AS attempt, CASE WHEN dropoff_ts IS NOT NULL THEN 'completed'
               WHEN accept_ts IS NOT NULL THEN 'lost_after_acceptance' ELSE 'lost_before_acceptance' END AS outcome,
             CASE WHEN dropoff_ts IS NULL THEN (epoch_us(next_ts) - epoch_us(request_ts)) / 3.6e9 END AS hours
      FROM n WHERE finished = 0)
SELECT attempt, outcome, COUNT(*) AS users, COUNT(*) FILTER (WHERE hours IS NULL AND outcome <> 'completed') AS stopped,
       median(hours) AS median_hours_to_next
FROM a GROUP BY ALL"""

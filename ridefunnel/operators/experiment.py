"""Compare two variants of the app by what new users do in their first two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefunnel.functions.scalars import attach_one_row
from ridefunnel.operators.users import approved_ride_ids

WINDOW_HOURS = 336
STEPS = ("ride_requested", "ride_completed", "payment")
Z_95 = 1.96


def variant_outcomes(signups: DataFrame, rides: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per user whose first two weeks are over: ``user_id``, ``signup_ts``, ``variant`` and a flag for each step.

    The variant is drawn from a hash of the user id.  Times count from the earliest
    signup, and two weeks are over when the latest ride request is that much later.
    """
    odd = F.conv(F.substring(F.md5(F.concat(F.lit("ab:"), F.col("user_id").cast("string"))), 15, 1), 16, 10).cast("int") % 2
    users = signups.where("user_id is not null and signup_ts is not null").groupBy("user_id").agg(
        F.min("signup_ts").alias("signup_ts"))
    until = F.col("signup_ts") + F.expr(f"interval {WINDOW_HOURS} hours")
    users = attach_one_row(users, rides.agg(F.max("request_ts").alias("latest"))).where(until <= F.col("latest")).select(
        "user_id", "signup_ts", until.alias("until"), F.when(odd == 1, "B").otherwise("A").alias("variant"))
    paid = approved_ride_ids(payments).withColumn("paid", F.lit(True))
    early = rides.select("user_id", "ride_id", "request_ts", "dropoff_ts").join(users, "user_id").where(
        "request_ts >= signup_ts and request_ts < until").join(paid, "ride_id", "left")
    reached = early.groupBy("user_id").agg(
        F.lit(True).alias(STEPS[0]), F.bool_or(F.col("dropoff_ts").isNotNull()).alias(STEPS[1]),
        F.coalesce(F.bool_or("paid"), F.lit(False)).alias(STEPS[2]))
    return users.join(reached, "user_id", "left").select(
        "user_id", "signup_ts", "variant", *[F.coalesce(s, F.lit(False)).alias(s) for s in STEPS])


def compare_variants(outcomes: DataFrame) -> DataFrame:
    """Users and conversions of both variants per step, and the difference of the rates with its 95% interval.

    The last three are null if a variant has no users.
    """
    is_variant = {v: F.col("variant") == v for v in "AB"}
    counts = outcomes.agg(*[F.count_if(c).alias(f"users_{v.lower()}") for v, c in is_variant.items()], F.array(*[
        F.struct(F.lit(s).alias("step"), *[F.count_if(c & F.col(s)).alias(f"converted_{v.lower()}")
                                           for v, c in is_variant.items()]) for s in STEPS]).alias("steps"))
    steps = counts.select("users_a", "users_b", F.inline("steps"))
    rate = {v: F.try_divide(F.col(f"converted_{v}").cast("double"), F.col(f"users_{v}").cast("double")) for v in "ab"}
    spread = sum(F.try_divide(r * (1 - r), F.col(f"users_{v}").cast("double")) for v, r in rate.items())
    difference, reach = rate["b"] - rate["a"], Z_95 * F.sqrt(spread)
    return steps.select("step", "users_a", "users_b", "converted_a", "converted_b", difference.alias("difference"),
                        (difference - reach).alias("low"), (difference + reach).alias("high"))


# Reference SQL.
VARIANT_COMPARISON_SQL = """
WITH u AS (SELECT user_id, MIN(signup_ts) AS t, CASE WHEN ('0x' || substr(md5('ab:' || user_id), 1, 15))::BIGINT % 2 = 1
                  THEN 'B' ELSE 'A' END AS variant
           FROM signups WHERE signup_ts IS NOT NULL GROUP BY user_id
           HAVING MIN(signup_ts) + INTERVAL 336 HOURS <= (SELECT MAX(request_ts) FROM ride_requests)),
e AS (SELECT user_id, dropoff_ts, ride_id IN (SELECT ride_id FROM payments WHERE charge_status = 'Approved') AS paid
      FROM u JOIN ride_requests USING (user_id) WHERE request_ts >= t AND request_ts < t + INTERVAL 336 HOURS),
s AS (SELECT 'ride_requested' AS step, user_id FROM e UNION SELECT 'ride_completed', user_id FROM e WHERE dropoff_ts IS NOT NULL
      UNION SELECT 'payment', user_id FROM e WHERE paid),
c AS (SELECT step, (SELECT COUNT(*) FROM u WHERE variant = 'A') AS users_a, (SELECT COUNT(*) FROM u WHERE variant = 'B') AS users_b,
             COUNT(u.user_id) FILTER (WHERE variant = 'A') AS converted_a, COUNT(u.user_id) FILTER (WHERE variant = 'B') AS converted_b
      FROM (VALUES ('ride_requested'), ('ride_completed'), ('payment')) v(step) LEFT JOIN s USING (step)
      LEFT JOIN u USING (user_id) GROUP BY step),
d AS (SELECT *, converted_a / nullif(users_a, 0)::DOUBLE AS a, converted_b / nullif(users_b, 0)::DOUBLE AS b FROM c)
SELECT step, users_a, users_b, converted_a, converted_b, b - a AS difference,
       b - a - 1.96 * sqrt(a * (1 - a) / users_a + b * (1 - b) / users_b) AS low,
       b - a + 1.96 * sqrt(a * (1 - a) / users_a + b * (1 - b) / users_b) AS high FROM d"""

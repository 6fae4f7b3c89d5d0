"""How far each signed-up user got in the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefunnel.operators.charges import charges_per_ride

# Stages after signup, in order, and the count that shows a user reached them.
STAGE_COUNTS = {
    "ride_requested": "rides_requested",
    "ride_accepted": "rides_accepted",
    "ride_completed": "rides_completed",
    "payment": "rides_paid",
    "review": "reviews",
}


def rider_journeys(signups: DataFrame, rides: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per signed-up user: rides at each stage, approved dollars, reviews and the furthest stage.

    The furthest stage is the last one with a count above 0, even if an earlier count
    is 0.  Rides and reviews are made distinct per user before they are counted, so
    repeated rows change nothing, and each table is reduced to one row per user before
    it is joined, so an account with very many rides is one row there.
    """
    each = rides.where("user_id is not null and ride_id is not null").groupBy("user_id", "ride_id").agg(
        F.bool_or(F.col("accept_ts").isNotNull()).alias("accepted"), F.bool_or(F.col("dropoff_ts").isNotNull()).alias("completed"),
        F.max("request_ts").alias("request_ts"))
    ridden = each.join(charges_per_ride(payments), "ride_id", "left").groupBy("user_id").agg(
        F.max("request_ts").alias("last_request_ts"), F.count("*").alias("rides_requested"),
        F.count_if("accepted").alias("rides_accepted"), F.count_if("completed").alias("rides_completed"),
        F.count_if(F.col("approved_charges") > 0).alias("rides_paid"), F.sum("approved_usd").alias("approved_usd"))
    written = reviews.where("user_id is not null and review_id is not null").select("user_id", "review_id").distinct().groupBy(
        "user_id").agg(F.count("*").alias("reviews"))
    users = signups.where("user_id is not null").groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    joined = users.join(ridden, "user_id", "left").join(written, "user_id", "left").fillna(0, list(STAGE_COUNTS.values()))
    reached = [F.when(F.col(c) > 0, stage) for stage, c in reversed(STAGE_COUNTS.items())]
    return joined.select(
        "user_id", "signup_ts", "last_request_ts", "rides_requested", "rides_accepted", "rides_completed", "rides_paid",
        F.coalesce(F.col("approved_usd").cast("double"), F.lit(0.0)).alias("approved_usd"), "reviews",
        F.coalesce(*reached, F.lit("signup")).alias("furthest_stage"))


# Reference SQL.
RIDER_JOURNEY_SQL = """
WITH u AS (SELECT user_id, MIN(signup_ts) AS signup_ts FROM signups GROUP BY user_id),
r AS (SELECT user_id, ride_id, COUNT(accept_ts) > 0 AS accepted, COUNT(dropoff_ts) > 0 AS completed,
             MAX(request_ts) AS request_ts FROM ride_requests GROUP BY ALL),
p AS (SELECT ride_id, SUM(usd) AS usd FROM (
        SELECT DISTINCT ride_id, transaction_id, COALESCE(purchase_amount_usd, 0)::DECIMAL(18,6) AS usd FROM payments
        WHERE charge_status = 'Approved') GROUP BY ride_id),
v AS (SELECT user_id, COUNT(DISTINCT review_id) AS reviews FROM reviews GROUP BY user_id),
t AS (SELECT user_id, MAX(request_ts) AS last_request_ts, COUNT(*) AS requested, COUNT(*) FILTER (WHERE accepted) AS accepted,
             COUNT(*) FILTER (WHERE completed) AS completed, COUNT(usd) AS paid, SUM(usd)::DOUBLE AS usd
      FROM r LEFT JOIN p USING (ride_id) GROUP BY user_id)
SELECT user_id, signup_ts, last_request_ts, COALESCE(requested, 0) AS rides_requested, COALESCE(accepted, 0) AS rides_accepted,
       COALESCE(completed, 0) AS rides_completed, COALESCE(paid, 0) AS rides_paid, COALESCE(usd, 0) AS approved_usd,
       COALESCE(reviews, 0) AS reviews,
       CASE WHEN reviews > 0 THEN 'review' WHEN paid > 0 THEN 'payment' WHEN completed > 0 THEN 'ride_completed'
            WHEN accepted > 0 THEN 'ride_accepted' WHEN requested > 0 THEN 'ride_requested' ELSE 'signup' END AS furthest_stage
FROM u LEFT JOIN t USING (user_id) LEFT JOIN v USING (user_id)"""

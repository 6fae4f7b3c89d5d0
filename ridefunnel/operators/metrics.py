"""Headline funnel metrics: one-row totals, two-stage ratios and data checks.

Each function takes conformed tables and returns a lazy one-row (or few-row)
DataFrame.  Totals that come from different tables are merged by a union and a
global aggregate rather than a cross join.  Distinct counts are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefunnel.functions.ratios import (cents, exact_money, exact_rate, prefix_label,
                                         suffix_label)
from ridefunnel.functions.scalars import elapsed_micros, merge_one_row
from ridefunnel.operators.users import APPROVED


def ride_micros(rides: DataFrame) -> "F.Column":
    """Trip time in microseconds, null unless both pickup and drop-off exist."""
    return elapsed_micros("pickup_ts", "dropoff_ts")


def download_count(downloads: DataFrame) -> DataFrame:
    """Distinct app downloads."""
    return downloads.agg(F.count_distinct("app_download_key").alias("download_count"))


def signup_count(signups: DataFrame) -> DataFrame:
    """Distinct users who signed up."""
    return signups.agg(F.count_distinct("user_id").alias("signup_count"))


def ride_request_count(rides: DataFrame) -> DataFrame:
    """Ride request rows, every stored row counted."""
    return rides.agg(F.count(F.lit(1)).alias("ride_request_count"))


def rides_requested_completed(rides: DataFrame) -> DataFrame:
    """Request rows and those with a drop-off; the second is null on an empty table."""
    return rides.agg(
        F.count(F.lit(1)).alias("rides_requested"),
        F.sum(F.when(F.col("dropoff_ts").isNotNull(), 1).otherwise(0)).cast("bigint")
        .alias("rides_completed"))


def rides_and_riders(rides: DataFrame) -> DataFrame:
    """Request rows and distinct requesting users."""
    return rides.agg(F.count(F.lit(1)).alias("rides_requested"),
                     F.count_distinct("user_id").alias("unique_users_requesting_ride"))


def _mean_seconds(micros: "F.Column") -> "F.Column":
    return (F.avg(micros.cast(T.DecimalType(38, 0))).cast("double") / F.lit(1e6))


def average_ride_time(rides: DataFrame) -> DataFrame:
    """Mean pickup-to-drop-off time in seconds over rows having both; negative spans count."""
    return rides.agg(_mean_seconds(ride_micros(rides)).alias("average_ride_time_seconds"))


def accepted_ride_count(rides: DataFrame) -> DataFrame:
    """Request rows a driver accepted, cancelled later or not."""
    return rides.agg(F.count("accept_ts").alias("accepted_ride_count"))


def _approved(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("charge_status") == F.lit(APPROVED))


def approved_payments(payments: DataFrame) -> DataFrame:
    """Distinct rides with an approved charge and a ``$`` label of the total collected.

    Every approved row counts toward the total, double charges included.  The
    sum is exact in decimal and rounded half away from zero to cents.
    """
    return _approved(payments).agg(
        F.count_distinct("ride_id").alias("total_rides"),
        prefix_label("$", cents(F.sum(exact_money("purchase_amount_usd"))))
        .alias("total_payment_received"))


def requesting_users(rides: DataFrame) -> DataFrame:
    """Distinct users with at least one request, signed up or not."""
    return rides.agg(F.count_distinct("user_id").alias("unique_users"))


def completing_users(rides: DataFrame) -> DataFrame:
    """Distinct users with at least one drop-off."""
    return (rides.where(F.col("dropoff_ts").isNotNull())
            .agg(F.count_distinct("user_id").alias("unique_users_completed")))


def _signup_and_ride_users(signups: DataFrame, rides: DataFrame) -> DataFrame:
    return merge_one_row(
        signups.agg(F.count_distinct("user_id").alias("s")),
        rides.agg(F.count_distinct("user_id").alias("r"),
                  F.count_distinct(F.when(F.col("dropoff_ts").isNotNull(), F.col("user_id")))
                  .alias("c")))


def signup_request_dropoff(signups: DataFrame, rides: DataFrame) -> DataFrame:
    """Share of signed-up users who never requested, ``100 * (1 - r / s)`` as a label.

    The two counts are independent, so requesters without a signup can make it
    negative.  With no signups the label is the bare ``%``.
    """
    both = _signup_and_ride_users(signups, rides)
    rate = exact_rate(F.col("s") - F.col("r"), F.col("s"), places=2, on_zero=None)
    return both.select(suffix_label(rate, "%").alias("drop_off_percentage"))


def signup_request_rate(signups: DataFrame, rides: DataFrame) -> DataFrame:
    """Requesting users as a percent of signed-up users, one decimal, as a label."""
    both = _signup_and_ride_users(signups, rides)
    rate = exact_rate(F.col("r"), F.col("s"), places=1, on_zero=None)
    return both.select(suffix_label(rate, "%").alias("signup_ride_request_percentage_users"))


def signup_completion_rate(signups: DataFrame, rides: DataFrame) -> DataFrame:
    """Users with a drop-off as a percent of signed-up users, one decimal, as a label."""
    both = _signup_and_ride_users(signups, rides)
    rate = exact_rate(F.col("c"), F.col("s"), places=1, on_zero=None)
    return both.select(suffix_label(rate, "%").alias("signup_completed_percentage_users"))


def funnel_kpi_report(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """One row of headline numbers, each table scanned once."""
    done = F.col("dropoff_ts").isNotNull()
    ride_totals = rides.agg(
        F.count(F.lit(1)).alias("ride_requests"),
        F.count("dropoff_ts").alias("rides_completed"),
        F.count("accept_ts").alias("accepted_rides"),
        F.count_distinct("user_id").alias("requesters"),
        F.count_distinct(F.when(done, F.col("user_id"))).alias("completers"),
        _mean_seconds(ride_micros(rides)).alias("average_ride_time_seconds"))
    approved = _approved(payments).agg(
        F.count_distinct("ride_id").alias("approved_rides"),
        F.coalesce(cents(F.sum(exact_money("purchase_amount_usd"))),
                   F.lit(0).cast(T.DecimalType(38, 2))).cast("double").alias("approved_total_usd"))
    row = merge_one_row(
        downloads.agg(F.count_distinct("app_download_key").alias("downloads")),
        signups.agg(F.count_distinct("user_id").alias("signups")),
        ride_totals, approved)
    return row.select(
        "downloads", "signups", "ride_requests", "rides_completed", "accepted_rides",
        "requesters", "completers", "approved_rides", "approved_total_usd",
        "average_ride_time_seconds",
        exact_rate("requesters", "signups", places=1, on_zero=None).cast("double")
        .alias("signup_request_rate"),
        exact_rate("completers", "signups", places=1, on_zero=None).cast("double")
        .alias("signup_completion_rate"))


def _orphans(check: str, child: DataFrame, ref: str, parent: DataFrame, key: str) -> DataFrame:
    # Counting child rows per reference first keeps a hot reference value from
    # landing in one join task; the parent side is reduced to distinct keys.
    per_ref = child.groupBy(F.col(ref).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    keys = parent.select(F.col(key).alias("__ref")).where(F.col("__ref").isNotNull()) \
        .distinct().withColumn("__hit", F.lit(True))
    joined = per_ref.join(keys, "__ref", "left")
    return joined.agg(
        F.lit(check).alias("check"),
        F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"))


def orphan_rows_report(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                       payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows whose reference is null or matches nothing upstream, per link of the funnel."""
    checks = [
        _orphans("signups_without_download", signups, "session_id", downloads, "app_download_key"),
        _orphans("rides_without_signup", rides, "user_id", signups, "user_id"),
        _orphans("charges_without_ride", payments, "ride_id", rides, "ride_id"),
        _orphans("reviews_without_ride", reviews, "ride_id", rides, "ride_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


# Reference SQL for the one-row metrics, over views named as the tables.
DOWNLOAD_COUNT_SQL = "SELECT COUNT(DISTINCT app_download_key) AS download_count FROM app_downloads"
SIGNUP_COUNT_SQL = "SELECT COUNT(DISTINCT user_id) AS signup_count FROM signups"
RIDE_REQUEST_COUNT_SQL = "SELECT COUNT(*) AS ride_request_count FROM ride_requests"
RIDES_REQUESTED_COMPLETED_SQL = """
SELECT COUNT(*) AS rides_requested,
       SUM(CASE WHEN dropoff_ts IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rides_completed
FROM ride_requests"""
RIDES_AND_RIDERS_SQL = """
SELECT COUNT(*) AS rides_requested, COUNT(DISTINCT user_id) AS unique_users_requesting_ride
FROM ride_requests"""
AVERAGE_RIDE_TIME_SQL = """
SELECT AVG(date_diff('microsecond', pickup_ts, dropoff_ts)::DOUBLE) / 1e6 AS average_ride_time_seconds
FROM ride_requests WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"""
ACCEPTED_RIDE_COUNT_SQL = """
SELECT COUNT(*) AS accepted_ride_count FROM ride_requests WHERE accept_ts IS NOT NULL"""
APPROVED_PAYMENTS_SQL = """
SELECT COUNT(DISTINCT ride_id) AS total_rides,
       '$' || COALESCE(ROUND(SUM(purchase_amount_usd::DECIMAL(38,6)), 2)::DECIMAL(38,2)::VARCHAR, '')
         AS total_payment_received
FROM payments WHERE charge_status = 'Approved'"""
REQUESTING_USERS_SQL = "SELECT COUNT(DISTINCT user_id) AS unique_users FROM ride_requests"
COMPLETING_USERS_SQL = """
SELECT COUNT(DISTINCT user_id) AS unique_users_completed FROM ride_requests
WHERE dropoff_ts IS NOT NULL"""

# Exact half-away-from-zero percentages written in integers for the checks.
_S_R_C = """
WITH s AS (SELECT COUNT(DISTINCT user_id)::HUGEINT AS s FROM signups),
     r AS (SELECT COUNT(DISTINCT user_id)::HUGEINT AS r,
                  COUNT(DISTINCT CASE WHEN dropoff_ts IS NOT NULL THEN user_id END)::HUGEINT AS c
           FROM ride_requests)"""
SIGNUP_REQUEST_DROPOFF_SQL = _S_R_C + """
SELECT CASE WHEN s = 0 THEN '%' ELSE
  ((CASE WHEN s - r < 0 THEN -1 ELSE 1 END
    * ((2 * abs(s - r) * 10000 + s) // (2 * s)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)::VARCHAR
  || '%' END
  AS drop_off_percentage
FROM s, r"""
SIGNUP_REQUEST_RATE_SQL = _S_R_C + """
SELECT CASE WHEN s = 0 THEN '%' ELSE
  (((2 * r * 1000 + s) // (2 * s))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1)::VARCHAR || '%' END
  AS signup_ride_request_percentage_users
FROM s, r"""
SIGNUP_COMPLETION_RATE_SQL = _S_R_C + """
SELECT CASE WHEN s = 0 THEN '%' ELSE
  (((2 * c * 1000 + s) // (2 * s))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1)::VARCHAR || '%' END
  AS signup_completed_percentage_users
FROM s, r"""
FUNNEL_KPI_REPORT_SQL = """
WITH d AS (SELECT COUNT(DISTINCT app_download_key) AS downloads FROM app_downloads),
     s AS (SELECT COUNT(DISTINCT user_id) AS signups FROM signups),
     r AS (SELECT COUNT(*) AS ride_requests, COUNT(dropoff_ts) AS rides_completed,
                  COUNT(accept_ts) AS accepted_rides, COUNT(DISTINCT user_id) AS requesters,
                  COUNT(DISTINCT CASE WHEN dropoff_ts IS NOT NULL THEN user_id END) AS completers,
                  AVG(date_diff('microsecond', pickup_ts, dropoff_ts)::DOUBLE) / 1e6
                    AS average_ride_time_seconds
           FROM ride_requests),
     p AS (SELECT COUNT(DISTINCT ride_id) AS approved_rides,
                  COALESCE(ROUND(SUM(purchase_amount_usd::DECIMAL(38,6)), 2), 0)::DOUBLE
                    AS approved_total_usd
           FROM payments WHERE charge_status = 'Approved')
SELECT downloads, signups, ride_requests, rides_completed, accepted_rides, requesters, completers,
       approved_rides, approved_total_usd, average_ride_time_seconds,
       CASE WHEN signups = 0 THEN NULL
            ELSE ((2 * requesters::HUGEINT * 1000 + signups) // (2 * signups))::DOUBLE / 10 END
         AS signup_request_rate,
       CASE WHEN signups = 0 THEN NULL
            ELSE ((2 * completers::HUGEINT * 1000 + signups) // (2 * signups))::DOUBLE / 10 END
         AS signup_completion_rate
FROM d, s, r, p"""
ORPHAN_ROWS_REPORT_SQL = """
SELECT 'signups_without_download' AS "check",
       COUNT(*) FILTER (WHERE session_id IS NULL OR session_id NOT IN
         (SELECT app_download_key FROM app_downloads WHERE app_download_key IS NOT NULL)) AS orphan_rows,
       COUNT(*) AS total_rows FROM signups
UNION ALL
SELECT 'rides_without_signup', COUNT(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN
         (SELECT user_id FROM signups WHERE user_id IS NOT NULL)), COUNT(*) FROM ride_requests
UNION ALL
SELECT 'charges_without_ride', COUNT(*) FILTER (WHERE ride_id IS NULL OR ride_id NOT IN
         (SELECT ride_id FROM ride_requests WHERE ride_id IS NOT NULL)), COUNT(*) FROM payments
UNION ALL
SELECT 'reviews_without_ride', COUNT(*) FILTER (WHERE ride_id IS NULL OR ride_id NOT IN
         (SELECT ride_id FROM ride_requests WHERE ride_id IS NOT NULL)), COUNT(*) FROM reviews"""

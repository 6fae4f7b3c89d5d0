"""Per-user milestone flags shared by the segmented funnels.

Reducing rides, charges and reviews to one row per user before joining them
to downloads or signups keeps every later join at user grain: a user with a
million rides is one row here, so a hot account cannot overload a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPROVED = "Approved"


def approved_ride_ids(payments: DataFrame) -> DataFrame:
    """Distinct ride ids with at least one charge whose status is exactly ``Approved``."""
    return (payments.where((F.col("charge_status") == F.lit(APPROVED)) & F.col("ride_id").isNotNull())
            .select("ride_id").distinct())


def user_flags(rides: DataFrame, reviews: DataFrame | None = None,
               payments: DataFrame | None = None) -> DataFrame:
    """One row per non-null user id seen in rides or reviews.

    Columns: ``requested`` (any ride row), ``accepted`` (a row with
    ``accept_ts``), ``completed`` (a row with ``dropoff_ts``), ``paid`` (a ride
    with an approved charge) and ``reviewed`` (any review row).
    """
    r = rides.where(F.col("user_id").isNotNull()).select(
        "user_id", "ride_id", "accept_ts", "dropoff_ts")
    if payments is not None:
        paid = approved_ride_ids(payments).withColumn("__paid", F.lit(True))
        r = r.join(paid, "ride_id", "left")
    else:
        r = r.withColumn("__paid", F.lit(False))
    per_user = r.groupBy("user_id").agg(
        F.lit(True).alias("requested"),
        F.bool_or(F.col("accept_ts").isNotNull()).alias("accepted"),
        F.bool_or(F.col("dropoff_ts").isNotNull()).alias("completed"),
        F.bool_or(F.coalesce(F.col("__paid"), F.lit(False))).alias("paid"))
    if reviews is not None:
        reviewers = (reviews.where(F.col("user_id").isNotNull()).select("user_id").distinct()
                     .withColumn("reviewed", F.lit(True)))
        per_user = per_user.join(reviewers, "user_id", "full")
    else:
        per_user = per_user.withColumn("reviewed", F.lit(False))
    flags = ["requested", "accepted", "completed", "paid", "reviewed"]
    return per_user.select("user_id", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags])


def user_platforms(downloads: DataFrame, signups: DataFrame) -> DataFrame:
    """Distinct ``(user_id, platform)`` of the downloads that users signed up from; null is a platform."""
    keys = signups.where(F.col("user_id").isNotNull()).select("user_id", F.col("session_id").alias("app_download_key"))
    return keys.join(downloads, "app_download_key").select("user_id", "platform").distinct()

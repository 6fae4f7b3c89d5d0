"""Weekly retention of signup cohorts: who keeps requesting rides after signing up.

A user's cohort is the week (starting Monday) of their earliest signup time.
For every later week in which they request at least one ride, they count as
active in that week of their cohort's life (``weeks_since`` 0 is the signup
week itself).  Requests dated before the signup week are ignored.

How it scales: ride rows are first reduced to distinct ``(user, week)``
pairs, which Spark pre-aggregates before the shuffle, so an account with a
huge number of rides becomes at most one row per week before it meets the
one-row-per-user cohort table.  Cohort sizes are one row per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefunnel.functions.medians import with_median
from ridefunnel.functions.scalars import elapsed_micros
from ridefunnel.operators.users import user_platforms

DAY = 86_400_000_000


def _week(ts: "F.Column") -> "F.Column":
    return F.to_date(F.date_trunc("week", ts))


def signup_cohorts(signups: DataFrame) -> DataFrame:
    """One row per user with a signup time: ``(user_id, cohort_week)``."""
    return (signups.where(F.col("user_id").isNotNull() & F.col("signup_ts").isNotNull())
            .groupBy("user_id").agg(F.min("signup_ts").alias("__first"))
            .select("user_id", _week(F.col("__first")).alias("cohort_week")))


def repeat_rider_retention(signups: DataFrame, rides: DataFrame) -> DataFrame:
    """``(cohort_week, weeks_since, cohort_users, active_users, retention_pct)`` per observed week."""
    cohorts = signup_cohorts(signups)
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active_weeks = (rides.where(F.col("user_id").isNotNull() & F.col("request_ts").isNotNull())
                    .select("user_id", _week(F.col("request_ts")).alias("__week"))
                    .distinct())
    since = (F.datediff(F.col("__week"), F.col("cohort_week")) / F.lit(7)).cast("int")
    activity = (active_weeks.join(cohorts, "user_id")
                .select("cohort_week", since.alias("weeks_since"))
                .where(F.col("weeks_since") >= 0))
    counts = activity.groupBy("cohort_week", "weeks_since").agg(
        F.count(F.lit(1)).alias("active_users"))
    return (counts.join(sizes, "cohort_week")
            .select("cohort_week", "weeks_since", F.col("cohort_users").cast("bigint"),
                    F.col("active_users").cast("bigint"),
                    (F.col("active_users") * F.lit(100.0) / F.col("cohort_users"))
                    .alias("retention_pct"))
            .orderBy("cohort_week", "weeks_since"))


def time_to_first_ride(downloads: DataFrame, signups: DataFrame, rides: DataFrame) -> DataFrame:
    """Days from signup to the first requested ride, per signup week and platform.

    A user counts once under each platform signed up from, null being one, and
    in the week of the earliest signup time.  Days are fractions and negative if
    the request came first.  Rides are reduced to one row per user before any join.
    """
    start = signups.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    first = rides.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("request_ts").alias("first_ts"), F.lit(1).alias("requester"))
    users = user_platforms(downloads, signups).join(start, "user_id").join(first, "user_id", "left").select(
        _week(F.col("signup_ts")).alias("signup_week"), "platform", "requester",
        elapsed_micros("signup_ts", "first_ts").alias("micros"))
    keys = ["signup_week", "platform"]
    totals = users.groupBy(*keys).agg(
        F.count("*").alias("signups"), F.count("requester").alias("requesters"), F.avg("micros").alias("mean"))
    return with_median(totals, users, keys, "micros").select(
        *keys, "signups", "requesters", (F.col("median") / DAY).alias("median_days"),
        (F.col("mean") / DAY).alias("mean_days")).orderBy(*[F.asc_nulls_last(k) for k in keys])


# Reference SQL.
REPEAT_RIDER_RETENTION_SQL = """
WITH cohorts AS (SELECT user_id, date_trunc('week', MIN(signup_ts))::DATE AS cohort_week
                 FROM signups WHERE user_id IS NOT NULL AND signup_ts IS NOT NULL GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM cohorts GROUP BY 1),
weeks AS (SELECT DISTINCT user_id, date_trunc('week', request_ts)::DATE AS week
          FROM ride_requests WHERE user_id IS NOT NULL AND request_ts IS NOT NULL),
act AS (SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::INTEGER AS weeks_since
        FROM weeks w JOIN cohorts c USING (user_id))
SELECT a.cohort_week, a.weeks_since, s.cohort_users::BIGINT AS cohort_users,
       COUNT(*)::BIGINT AS active_users, COUNT(*) * 100.0 / s.cohort_users AS retention_pct
FROM act a JOIN sizes s USING (cohort_week)
WHERE a.weeks_since >= 0
GROUP BY a.cohort_week, a.weeks_since, s.cohort_users
ORDER BY 1, 2"""

TIME_TO_FIRST_RIDE_SQL = """
WITH u AS (SELECT user_id, MIN(signup_ts) AS start FROM signups WHERE user_id IS NOT NULL GROUP BY user_id),
p AS (SELECT DISTINCT s.user_id, d.platform FROM signups s JOIN app_downloads d ON d.app_download_key = s.session_id
      WHERE s.user_id IS NOT NULL),
r AS (SELECT user_id, MIN(request_ts) AS first_ts FROM ride_requests WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT date_trunc('week', u.start)::DATE AS signup_week, p.platform, COUNT(*) AS signups, COUNT(r.user_id) AS requesters,
       median((epoch_us(first_ts) - epoch_us(start)) / 86400e6) AS median_days,
       AVG((epoch_us(first_ts) - epoch_us(start)) / 86400e6) AS mean_days
FROM p JOIN u USING (user_id) LEFT JOIN r USING (user_id)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

"""The five-step user funnel and its conversion and drop-off views.

Steps, in order: ``App_Downloads`` (distinct download keys), ``Sign_Ups``
(distinct signed-up users), ``Ride_Requests`` (distinct requesting users),
``Completed_Rides`` (distinct users with a drop-off) and ``Reviews`` (distinct
reviewers).  Each step is counted on its own table with no check that a user
passed the earlier steps, so a rate can exceed 100.

Every table is aggregated once (the ride table yields two steps from one
scan); the one-row results are stacked into five rows and the previous step is
found with ``lag`` over those five rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridefunnel.functions.ratios import exact_rate, suffix_label

FIVE_STEPS = ("App_Downloads", "Sign_Ups", "Ride_Requests", "Completed_Rides", "Reviews")


def _distinct(col, approx_rsd: float | None):
    if approx_rsd is None:
        return F.count_distinct(col)
    return F.approx_count_distinct(col, approx_rsd)


def step_counts(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                reviews: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Five rows ``(step_no, step, count)``; an empty step counts 0.

    With ``approx_rsd`` the distinct counts come from HyperLogLog++ with that
    relative standard deviation instead of exact distinct aggregation.
    """
    done = F.col("dropoff_ts").isNotNull()
    parts = [
        downloads.agg(_distinct("app_download_key", approx_rsd).alias("c"))
        .select(F.lit(0).alias("step_no"), F.lit(FIVE_STEPS[0]).alias("step"), "c"),
        signups.agg(_distinct("user_id", approx_rsd).alias("c"))
        .select(F.lit(1).alias("step_no"), F.lit(FIVE_STEPS[1]).alias("step"), "c"),
        rides.agg(_distinct("user_id", approx_rsd).alias("r"),
                  _distinct(F.when(done, F.col("user_id")), approx_rsd).alias("d"))
        .select(F.inline(F.array(
            F.struct(F.lit(2).alias("step_no"), F.lit(FIVE_STEPS[2]).alias("step"),
                     F.col("r").alias("c")),
            F.struct(F.lit(3).alias("step_no"), F.lit(FIVE_STEPS[3]).alias("step"),
                     F.col("d").alias("c"))))),
        reviews.agg(_distinct("user_id", approx_rsd).alias("c"))
        .select(F.lit(4).alias("step_no"), F.lit(FIVE_STEPS[4]).alias("step"), "c"),
    ]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("c", "count")


def with_previous(counts: DataFrame, partition_by: list[str] | None = None,
                  count_col: str = "count", previous_col: str = "previous_count") -> DataFrame:
    """Add the previous step's count in step order (null on the first step)."""
    w = Window.orderBy("step_no")
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy("step_no")
    return counts.withColumn(previous_col, F.lag(count_col).over(w))


def conversion(counts: DataFrame) -> DataFrame:
    """Uncapped ``100 * count / previous_count``; 0 on a zero previous count, null first."""
    return counts.withColumn("conversion_rate", F.when(
        F.col("previous_count").isNotNull(),
        exact_rate("count", "previous_count", places=2, on_zero=0)))


def capped_conversion(counts: DataFrame) -> DataFrame:
    """Conversion capped at 100; the first step, having no previous count, shows 100.00."""
    rate = exact_rate("count", "previous_count", places=2, on_zero=0, cap=100)
    return counts.withColumn("conversion_rate", F.coalesce(rate, F.lit(100).cast("decimal(38,2)")))


def dropoff_label() -> "F.Column":
    """``N/A`` after an empty step, ``%`` on the first step, else the signed percent lost."""
    lost = exact_rate(F.col("previous_count") - F.col("count"), F.col("previous_count"),
                      places=2, on_zero=None)
    return (F.when(F.col("previous_count") == 0, F.lit("N/A"))
            .otherwise(suffix_label(lost, "%")))


def _five(downloads, signups, rides, reviews) -> DataFrame:
    return with_previous(step_counts(downloads, signups, rides, reviews))


def funnel_conversion(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                      reviews: DataFrame) -> DataFrame:
    """Five steps with each step's uncapped conversion from the step before."""
    out = conversion(_five(downloads, signups, rides, reviews))
    return out.orderBy("step_no").select("step", "count", "previous_count", "conversion_rate")


def funnel_dropoff(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                   reviews: DataFrame) -> DataFrame:
    """Five steps with conversion capped at 100 and a drop-off percent label."""
    out = capped_conversion(_five(downloads, signups, rides, reviews))
    return (out.withColumn("drop_off_percentage", dropoff_label()).orderBy("step_no")
            .select("step", "count", "previous_count", "conversion_rate", "drop_off_percentage"))


def funnel_capped_conversion(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """Five steps with conversion capped at 100: the drop-off view without its label."""
    out = capped_conversion(_five(downloads, signups, rides, reviews))
    return out.orderBy("step_no").select("step", "count", "previous_count", "conversion_rate")


def weakest_funnel_step(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                        reviews: DataFrame) -> DataFrame:
    """The step after the first with the lowest capped conversion; ties go to the earlier step."""
    out = capped_conversion(_five(downloads, signups, rides, reviews))
    return (out.where(F.col("step_no") > 0).orderBy("conversion_rate", "step_no").limit(1)
            .select("step", "previous_count", "count", "conversion_rate"))


def approx_funnel_counts(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                         reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The five step counts from HyperLogLog++ sketches, for quick looks at huge tables."""
    out = step_counts(downloads, signups, rides, reviews, approx_rsd=rsd)
    return out.orderBy("step_no").select("step", F.col("count").alias("approx_count"))


def platform_funnel_conversion(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                               reviews: DataFrame, user_flags: DataFrame) -> DataFrame:
    """Five-step funnel per download platform with step conversion.

    Users of a platform are those signed up from one of its download keys.  The
    later steps count how many of them requested, finished a ride and reviewed,
    read from ``user_flags`` (one row per user).  A null platform is its own
    group.  All joins are between per-key or per-user aggregates, so a very
    active user or a hot key costs no more than any other.
    """
    keys = downloads.where(F.col("app_download_key").isNotNull()) \
        .select("app_download_key", "platform").distinct()
    per_platform = keys.groupBy("platform").agg(F.count(F.lit(1)).alias("downloads"))
    users = (keys.join(signups.select(F.col("session_id").alias("app_download_key"), "user_id")
                       .where(F.col("user_id").isNotNull()), "app_download_key")
             .select("platform", "user_id").distinct())
    flagged = users.join(user_flags.select("user_id", "requested", "completed", "reviewed"),
                         "user_id", "left")
    per_user = flagged.groupBy("platform").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(F.coalesce(F.col("requested"), F.lit(False))).alias("requesters"),
        F.count_if(F.coalesce(F.col("completed"), F.lit(False))).alias("completers"),
        F.count_if(F.coalesce(F.col("reviewed"), F.lit(False))).alias("reviewers"))
    wide = per_platform.join(per_user, per_platform["platform"].eqNullSafe(per_user["platform"]),
                             "left").select(per_platform["platform"], "downloads", "signups",
                                            "requesters", "completers", "reviewers")
    long = wide.select("platform", F.inline(F.array(*[
        F.struct(F.lit(i).alias("step_no"), F.lit(name).alias("step"),
                 F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("count"))
        for i, (name, c) in enumerate(zip(FIVE_STEPS, ["downloads", "signups", "requesters",
                                                      "completers", "reviewers"]))])))
    out = conversion(with_previous(long, partition_by=["platform"]))
    return (out.orderBy(F.asc_nulls_last("platform"), "step_no")
            .select("platform", "step", "count", "previous_count", "conversion_rate"))


# Reference SQL: the five steps written one query per step.
_FIVE_STEP_SQL = """
WITH steps AS (
  SELECT 1 AS step_no, 'App_Downloads' AS step, COUNT(DISTINCT app_download_key) AS count FROM app_downloads
  UNION ALL SELECT 2, 'Sign_Ups', COUNT(DISTINCT user_id) FROM signups
  UNION ALL SELECT 3, 'Ride_Requests', COUNT(DISTINCT user_id) FROM ride_requests
  UNION ALL SELECT 4, 'Completed_Rides', COUNT(DISTINCT user_id) FROM ride_requests WHERE dropoff_ts IS NOT NULL
  UNION ALL SELECT 5, 'Reviews', COUNT(DISTINCT user_id) FROM reviews),
prev AS (SELECT step_no, step, count::HUGEINT AS count,
                LAG(count) OVER (ORDER BY step_no)::HUGEINT AS previous_count FROM steps)"""
_PCT = "(((2 * {n} * 10000 + {d}) // (2 * {d}))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)"
FUNNEL_CONVERSION_SQL = _FIVE_STEP_SQL + f"""
SELECT step, count::BIGINT AS count, previous_count::BIGINT AS previous_count,
       CASE WHEN previous_count IS NULL THEN NULL
            WHEN previous_count = 0 THEN 0::DECIMAL(38,2)
            ELSE {_PCT.format(n='count', d='previous_count')} END AS conversion_rate
FROM prev ORDER BY step_no"""
_CAPPED = f"""CASE WHEN previous_count IS NULL THEN 100::DECIMAL(38,2)
            WHEN previous_count = 0 THEN 0::DECIMAL(38,2)
            ELSE LEAST({_PCT.format(n='count', d='previous_count')}, 100::DECIMAL(38,2)) END"""
FUNNEL_CAPPED_CONVERSION_SQL = _FIVE_STEP_SQL + f"""
SELECT step, count::BIGINT AS count, previous_count::BIGINT AS previous_count,
       {_CAPPED} AS conversion_rate
FROM prev ORDER BY step_no"""
FUNNEL_DROPOFF_SQL = _FIVE_STEP_SQL + f"""
SELECT step, count::BIGINT AS count, previous_count::BIGINT AS previous_count,
       {_CAPPED} AS conversion_rate,
       CASE WHEN previous_count IS NULL THEN '%'
            WHEN previous_count = 0 THEN 'N/A'
            ELSE (((CASE WHEN previous_count - count < 0 THEN -1 ELSE 1 END)
                   * ((2 * abs(previous_count - count) * 10000 + previous_count) // (2 * previous_count)))
                  ::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)::VARCHAR || '%' END AS drop_off_percentage
FROM prev ORDER BY step_no"""
WEAKEST_FUNNEL_STEP_SQL = _FIVE_STEP_SQL + f"""
SELECT step, previous_count::BIGINT AS previous_count, count::BIGINT AS count,
       {_CAPPED} AS conversion_rate
FROM prev WHERE step_no > 1 ORDER BY conversion_rate, step_no LIMIT 1"""
PLATFORM_FUNNEL_CONVERSION_SQL = """
WITH p AS (SELECT DISTINCT platform FROM app_downloads WHERE app_download_key IS NOT NULL),
keys AS (SELECT DISTINCT app_download_key, platform FROM app_downloads WHERE app_download_key IS NOT NULL),
u AS (SELECT DISTINCT k.platform, s.user_id FROM keys k JOIN signups s ON s.session_id = k.app_download_key
      WHERE s.user_id IS NOT NULL),
c AS (
  SELECT p.platform, 1 AS step_no, 'App_Downloads' AS step,
         (SELECT COUNT(DISTINCT app_download_key) FROM keys k WHERE k.platform IS NOT DISTINCT FROM p.platform) AS count FROM p
  UNION ALL SELECT p.platform, 2, 'Sign_Ups',
         (SELECT COUNT(*) FROM u WHERE u.platform IS NOT DISTINCT FROM p.platform) FROM p
  UNION ALL SELECT p.platform, 3, 'Ride_Requests',
         (SELECT COUNT(*) FROM u WHERE u.platform IS NOT DISTINCT FROM p.platform
            AND u.user_id IN (SELECT user_id FROM ride_requests WHERE user_id IS NOT NULL)) FROM p
  UNION ALL SELECT p.platform, 4, 'Completed_Rides',
         (SELECT COUNT(*) FROM u WHERE u.platform IS NOT DISTINCT FROM p.platform
            AND u.user_id IN (SELECT user_id FROM ride_requests WHERE dropoff_ts IS NOT NULL AND user_id IS NOT NULL)) FROM p
  UNION ALL SELECT p.platform, 5, 'Reviews',
         (SELECT COUNT(*) FROM u WHERE u.platform IS NOT DISTINCT FROM p.platform
            AND u.user_id IN (SELECT user_id FROM reviews)) FROM p),
prev AS (SELECT platform, step_no, step, count::HUGEINT AS count,
                LAG(count) OVER (PARTITION BY platform ORDER BY step_no)::HUGEINT AS previous_count FROM c)
SELECT platform, step, count::BIGINT AS count, previous_count::BIGINT AS previous_count,
       CASE WHEN previous_count IS NULL THEN NULL WHEN previous_count = 0 THEN 0::DECIMAL(38,2)
            ELSE (((2 * count * 10000 + previous_count) // (2 * previous_count))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)
       END AS conversion_rate
FROM prev ORDER BY platform NULLS LAST, step_no"""

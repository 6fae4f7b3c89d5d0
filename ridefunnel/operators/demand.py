"""Ride demand by time of day, for surge pricing.

All views start from one aggregation of the ride table by hour of request, so
the table is scanned and shuffled once and the rest works on at most 25 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridefunnel.functions.medians import with_median
from ridefunnel.functions.scalars import elapsed_micros
from ridefunnel.functions.ratios import exact_rate
from ridefunnel.operators.metrics import ride_micros
from ridefunnel.operators.snapshot import fold_snapshots
from ridefunnel.operators.users import user_platforms

# Parts of the day and their labels: each hour takes the first label whose
# upper hour it does not exceed; later hours and a missing hour fall into the
# last part.  The labels are printed exactly as reported.
DAYPARTS = (
    (7, "Morning-(0:00 - 7:00)"),
    (9, "Morning-(8:00 - 9:00)"),
    (15, "Afternoon-(10:00 - 15:00)"),
    (19, "Evening-(16:00 - 19:00)"),
)
LATE_EVENING = "Late Evening-(19:00 - 00:00)"

QUANTILES = (0.5, 0.9, 0.99)


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Request rows per hour of day; hours without requests have no row, null is a row."""
    return (rides.groupBy(F.hour("request_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("request_count"))
            .orderBy(F.asc_nulls_last("hour_of_day")))


def daypart(hour: "F.Column", parts=DAYPARTS, last: str = LATE_EVENING) -> "F.Column":
    """Label of the part of the day holding ``hour``."""
    expr = None
    for upper, label in parts:
        cond = hour <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(last))


def daypart_demand(rides: DataFrame, parts=DAYPARTS, last: str = LATE_EVENING) -> DataFrame:
    """Total and mean hourly requests per part of the day, over the hours that occur."""
    hourly = hourly_demand(rides)
    per_part = hourly.groupBy(daypart(F.col("hour_of_day"), parts, last).alias("request_segment")).agg(
        F.sum("request_count").alias("total_request_count"),
        F.count(F.lit(1)).alias("__hours"),
        F.min("hour_of_day").alias("__first_hour"))
    return (per_part.select(
        "request_segment", F.col("total_request_count").cast("bigint"),
        exact_rate("total_request_count", "__hours", places=2, scale=1).alias("average_per_hour_ride"),
        "__first_hour")
        .orderBy(F.asc_nulls_last("__first_hour")).drop("__first_hour"))


def hourly_stage_rates(rides: DataFrame) -> DataFrame:
    """Per hour of request: requests, acceptances, finished trips, cancellations and two rates."""
    per_hour = rides.groupBy(F.hour("request_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("accept_ts").alias("accepted"),
        F.count("dropoff_ts").alias("completed"),
        F.count("cancel_ts").alias("cancelled"))
    return per_hour.select(
        "hour_of_day", "requests", "accepted", "completed", "cancelled",
        exact_rate("accepted", "requests", on_zero=None).alias("acceptance_rate"),
        exact_rate("completed", "accepted", on_zero=None).alias("completion_rate"),
    ).orderBy(F.asc_nulls_last("hour_of_day"))


def surge_hour_ranking(rides: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` busiest hours with their share of all requests; ties go to the earlier hour."""
    hourly = hourly_demand(rides)
    # At most 25 hourly rows, so these windows without partitioning stay tiny.
    with_total = hourly.withColumn("__total", F.sum("request_count").over(Window.partitionBy()))
    ranked = with_total.where(F.col("hour_of_day").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("request_count"), "hour_of_day")))
    return (ranked.where(F.col("rank") <= top).orderBy("rank").select(
        F.col("rank").cast("int"), "hour_of_day", "request_count",
        (F.col("request_count") / F.col("__total")).alias("share")))


def ride_time_quantiles(rides: DataFrame, percentiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of trip time in seconds; each value is an observed trip time.

    ``percentile_approx`` keeps a bounded summary per partition, so the cost
    does not grow with the number of rides beyond one scan.  With the default
    accuracy the rank error is at most 1/10000 of the row count.
    """
    seconds = (ride_micros(rides) / F.lit(1e6)).alias("s")
    summary = rides.select(seconds).agg(
        F.percentile_approx("s", list(percentiles), accuracy).alias("__q"))
    out = summary.select(F.posexplode("__q").alias("__i", "ride_seconds")) \
        .where(F.col("ride_seconds").isNotNull())
    pct = F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("__i") + 1)
    return out.select(pct.alias("percentile"), F.col("ride_seconds").cast("double")) \
        .orderBy("percentile")


def cancellation_by_wait_time(rides: DataFrame) -> DataFrame:
    """Requests, cancellations and cancellation share by whole minutes a rider waited.

    The wait ends when a driver accepts or, if none did, when the request is
    cancelled; ``wait_minutes`` is null for requests that neither happened to.  A
    request counts as cancelled when it has a cancel time, before or after
    acceptance.  One grouped aggregation, pre-aggregated before the
    shuffle, so a burst of requests in one minute bucket does not overload a task.
    """
    rides = rides.withColumn("answer_ts", F.coalesce("accept_ts", "cancel_ts"))
    micros = elapsed_micros("request_ts", "answer_ts")
    wait = F.floor(micros / F.lit(60_000_000)).cast("int")
    per_bucket = rides.groupBy(wait.alias("wait_minutes")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("cancel_ts").alias("cancelled"))
    return (per_bucket.select(
        "wait_minutes", F.col("requests").cast("bigint"), F.col("cancelled").cast("bigint"),
        (F.col("cancelled") * F.lit(100.0) / F.col("requests")).alias("cancel_pct"))
        .orderBy(F.asc_nulls_last("wait_minutes")))


WAIT_PERCENTILES = (0.5, 0.9)


def acceptance_wait_by_hour(rides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour of request: accepted requests and the median and 90th percentile wait in seconds.

    Only requests with both times count; a negative wait (acceptance stamped
    before the request) is kept as recorded.  Percentiles come from
    ``percentile_approx``, a mergeable sketch built per task and combined per
    hour, so no hour's rows are gathered in one place; with ``accuracy`` n the
    rank error is at most 1/n of the hour's requests.
    """
    wait_s = elapsed_micros("request_ts", "accept_ts") / F.lit(1e6)
    accepted = rides.where(F.col("request_ts").isNotNull() & F.col("accept_ts").isNotNull())
    q = F.percentile_approx(wait_s, list(WAIT_PERCENTILES), accuracy)
    return (accepted.groupBy(F.hour("request_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("accepted_requests"), q.alias("__q"))
            .select(F.col("hour_of_day").cast("int"), F.col("accepted_requests").cast("bigint"),
                    F.col("__q")[0].alias("median_wait_s"), F.col("__q")[1].alias("p90_wait_s"))
            .orderBy("hour_of_day"))


def weekday_hour_demand(rides: DataFrame) -> DataFrame:
    """Request rows per weekday (1 is Monday) and hour, and their mean over the dates with that weekday.

    Dates run from the first to the last request, those without any included.
    Requests without a time have a row of their own.
    """
    day = F.to_date("request_ts")
    slots = rides.groupBy((F.weekday(day) + 1).alias("weekday"), F.hour("request_ts").alias("hour_of_day")).agg(
        F.count("*").alias("request_count"), F.min(day).alias("first"), F.max(day).alias("last"))
    # At most 169 rows are left for this window.
    since_monday = lambda d: F.datediff(d.over(Window.partitionBy()), F.lit("1970-01-05").cast("date"))
    dates = (F.floor((since_monday(F.max("last")) - F.col("weekday") + 1) / 7)
             - F.floor((since_monday(F.min("first")) - F.col("weekday")) / 7))
    return slots.select("weekday", "hour_of_day", "request_count", (F.col("request_count") / dates).alias(
        "average_requests")).orderBy(F.asc_nulls_last("weekday"), F.asc_nulls_last("hour_of_day"))


# Slices that the rides of one user are dealt into where they meet the user's platforms.
USER_SLICES = 16


def acceptance_to_ride_loss(downloads: DataFrame, signups: DataFrame, rides: DataFrame) -> DataFrame:
    """Accepted rides that never took place, per platform and hour of request.

    Snapshot rows are folded to one ride each.  A ride counts once under each
    platform its user signed up from, null being one.  ``cancelled_rides`` are the
    lost ones with a cancel time, and the median runs from acceptance to it.
    """
    accepted = fold_snapshots(rides).where("accept_ts is not null and user_id is not null").select(
        "user_id", F.pmod("ride_id", F.lit(USER_SLICES)).alias("slice"), F.hour("request_ts").alias("hour_of_day"),
        F.col("dropoff_ts").isNull().alias("lost"),
        F.when(F.col("dropoff_ts").isNull(), elapsed_micros("accept_ts", "cancel_ts")).alias("micros"))
    platforms = user_platforms(downloads, signups).withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(USER_SLICES - 1).cast("long"))))
    placed, keys = accepted.join(platforms, ["user_id", "slice"]), ["platform", "hour_of_day"]
    totals = placed.groupBy(*keys).agg(F.count("*").alias("accepted_rides"), F.count_if("lost").alias("lost_rides"),
                                       F.count("micros").alias("cancelled_rides"))
    return with_median(totals, placed, keys, "micros").select(
        *keys, "accepted_rides", "lost_rides", "cancelled_rides",
        exact_rate("lost_rides", "accepted_rides", on_zero=None).alias("loss_rate"),
        (F.col("median") / 1_000_000).alias("median_seconds_to_cancel")).orderBy(*[F.asc_nulls_last(k) for k in keys])


# Reference SQL.
WEEKDAY_HOUR_DEMAND_SQL = """
WITH days AS (SELECT isodow(day) AS weekday, COUNT(*) AS n FROM (
  SELECT unnest(generate_series(MIN(request_ts)::DATE, MAX(request_ts)::DATE, INTERVAL 1 DAY)) AS day
  FROM ride_requests) GROUP BY 1)
SELECT isodow(request_ts)::INTEGER AS weekday, hour(request_ts)::INTEGER AS hour_of_day, COUNT(*) AS request_count,
       COUNT(*) / ANY_VALUE(days.n)::DOUBLE AS average_requests
FROM ride_requests LEFT JOIN days ON days.weekday = isodow(request_ts)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""
ACCEPTANCE_TO_RIDE_LOSS_SQL = """
WITH r AS (SELECT ride_id, MAX(user_id) AS user_id, MAX(request_ts) AS request_ts, MAX(accept_ts) AS accept_ts,
                  MAX(dropoff_ts) AS dropoff_ts, MAX(cancel_ts) AS cancel_ts
           FROM ride_requests WHERE ride_id IS NOT NULL GROUP BY ride_id),
p AS (SELECT DISTINCT s.user_id, d.platform FROM signups s JOIN app_downloads d ON d.app_download_key = s.session_id),
g AS (SELECT platform, hour(request_ts)::INTEGER AS hour_of_day, COUNT(*)::HUGEINT AS a,
             COUNT(*) FILTER (WHERE dropoff_ts IS NULL)::HUGEINT AS l,
             COUNT(cancel_ts) FILTER (WHERE dropoff_ts IS NULL) AS cancelled_rides,
             median((epoch_us(cancel_ts) - epoch_us(accept_ts)) / 1e6) FILTER (WHERE dropoff_ts IS NULL) AS seconds
      FROM r JOIN p USING (user_id) WHERE accept_ts IS NOT NULL GROUP BY 1, 2)
SELECT platform, hour_of_day, a::BIGINT AS accepted_rides, l::BIGINT AS lost_rides, cancelled_rides,
       (((2 * l * 10000 + a) // (2 * a))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS loss_rate,
       seconds AS median_seconds_to_cancel
FROM g ORDER BY 1 NULLS LAST, 2 NULLS LAST"""
HOURLY_DEMAND_SQL = """
SELECT hour(request_ts)::INTEGER AS hour_of_day, COUNT(*) AS request_count
FROM ride_requests GROUP BY 1 ORDER BY 1 NULLS LAST"""
DAYPART_DEMAND_SQL = """
WITH h AS (SELECT hour(request_ts) AS hour_of_day, COUNT(*) AS request_count FROM ride_requests GROUP BY 1),
l AS (SELECT CASE WHEN hour_of_day <= 7 THEN 'Morning-(0:00 - 7:00)'
                  WHEN hour_of_day <= 9 THEN 'Morning-(8:00 - 9:00)'
                  WHEN hour_of_day <= 15 THEN 'Afternoon-(10:00 - 15:00)'
                  WHEN hour_of_day <= 19 THEN 'Evening-(16:00 - 19:00)'
                  ELSE 'Late Evening-(19:00 - 00:00)' END AS request_segment, hour_of_day, request_count FROM h)
SELECT request_segment, SUM(request_count)::BIGINT AS total_request_count,
       (((2 * SUM(request_count)::HUGEINT * 100 + COUNT(*)) // (2 * COUNT(*)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)
         AS average_per_hour_ride
FROM l GROUP BY request_segment ORDER BY MIN(hour_of_day) NULLS LAST"""
HOURLY_STAGE_RATES_SQL = """
WITH h AS (SELECT hour(request_ts)::INTEGER AS hour_of_day, COUNT(*)::HUGEINT AS requests,
                  COUNT(accept_ts)::HUGEINT AS accepted, COUNT(dropoff_ts)::HUGEINT AS completed,
                  COUNT(cancel_ts)::HUGEINT AS cancelled FROM ride_requests GROUP BY 1)
SELECT hour_of_day, requests::BIGINT AS requests, accepted::BIGINT AS accepted,
       completed::BIGINT AS completed, cancelled::BIGINT AS cancelled,
       (((2 * accepted * 10000 + requests) // (2 * requests))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS acceptance_rate,
       CASE WHEN accepted = 0 THEN NULL ELSE
         (((2 * completed * 10000 + accepted) // (2 * accepted))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) END
         AS completion_rate
FROM h ORDER BY 1 NULLS LAST"""
SURGE_HOUR_RANKING_SQL = """
WITH h AS (SELECT hour(request_ts)::INTEGER AS hour_of_day, COUNT(*) AS request_count
           FROM ride_requests WHERE request_ts IS NOT NULL GROUP BY 1),
r AS (SELECT ROW_NUMBER() OVER (ORDER BY request_count DESC, hour_of_day)::INTEGER AS rank, hour_of_day,
             request_count FROM h)
SELECT rank, hour_of_day, request_count,
       request_count / (SELECT COUNT(*) FROM ride_requests)::DOUBLE AS share
FROM r WHERE rank <= 5 ORDER BY rank"""
CANCELLATION_BY_WAIT_TIME_SQL = """
SELECT FLOOR((epoch_us(COALESCE(accept_ts, cancel_ts)) - epoch_us(request_ts)) / 60000000)::INTEGER AS wait_minutes,
       COUNT(*) AS requests, COUNT(cancel_ts) AS cancelled,
       COUNT(cancel_ts) * 100.0 / COUNT(*) AS cancel_pct
FROM ride_requests GROUP BY 1 ORDER BY 1 NULLS LAST"""

"""Which riders will come back, and which riders are alike."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridefunnel.operators.charges import charges_per_ride

DAYS_AHEAD = 28
LEARNED_WINDOWS = 3

SEGMENTS = 4
STARTS = 5
MEASURES = ("rides_completed", "approved_usd", "days_since_request")


def rider_activity(rides: DataFrame, last: date, windows: int = LEARNED_WINDOWS + 2) -> DataFrame:
    """What was known of each rider at the end of several dates, and whether they came back soon after.

    The dates are ``last`` and those 28, 56 and so on days before.  One row per rider and
    ``until`` with an earlier request: ``last_request_ts``, ``requests``, ``idle_days``
    since the last request, ``known_days`` since the first, and ``returned``, whether a
    request follows within 28 days.  Requests are reduced to one row per rider in one
    aggregation, whatever the number of dates.
    """
    day, ends = F.to_date("request_ts"), [last - timedelta(days=DAYS_AHEAD * i) for i in range(windows)]
    known = lambda end: day <= F.lit(end)
    per_end = [F.struct(
        F.lit(end).alias("until"), F.max(F.when(known(end), F.col("request_ts"))).alias("last_request_ts"),
        F.count_if(known(end)).alias("requests"), F.min(F.when(known(end), day)).alias("first_day"),
        (F.count_if(~known(end) & known(end + timedelta(days=DAYS_AHEAD))) > 0).alias("returned")) for end in ends]
    riders = rides.where("user_id is not null and request_ts is not null").groupBy("user_id").agg(F.array(*per_end).alias("ends"))
    return riders.select("user_id", F.inline("ends")).where("requests > 0").select(
        "user_id", "until", "last_request_ts", "requests", F.datediff("until", F.to_date("last_request_ts")).alias("idle_days"),
        F.datediff("until", "first_day").alias("known_days"), "returned")


def return_probability(activity: DataFrame, until: date) -> DataFrame:
    """The chance that each rider known at ``until`` requests a ride in the 28 days after.

    A logistic regression learns from the same question at the ``LEARNED_WINDOWS`` dates 28,
    56 and 84 days earlier, whose answers were known at ``until``.  It looks at how long a
    rider has been idle, also in relation to their usual pace.  Without earlier dates the
    chance is one half.  Adds ``return_probability`` to the rows of ``activity`` at ``until``.
    """
    monthly = DAYS_AHEAD * F.col("requests") / (F.col("known_days") + 14)
    missed = F.sqrt(F.least(F.col("idle_days") / DAYS_AHEAD * monthly, F.lit(20.0)))
    features = [F.log1p("idle_days"), F.log1p("requests"), F.log1p("known_days"), F.log(monthly), missed]
    learned = activity.where(F.col("until").isin([until - timedelta(days=DAYS_AHEAD * i) for i in range(1, LEARNED_WINDOWS + 1)]))
    asked = activity.where(F.col("until") == F.lit(until))
    if learned.isEmpty():
        return asked.withColumn("return_probability", F.lit(0.5))
    model = LogisticRegression(regParam=1e-3, maxIter=100).fit(
        learned.select(array_to_vector(F.array(*features)).alias("features"), F.col("returned").cast("double").alias("label")))
    # A two-class model cannot be sent to tasks once the session has observed metrics, so its formula is.
    margin = sum((F.lit(float(w)) * x for w, x in zip(model.coefficients, features)), F.lit(float(model.intercept)))
    return asked.withColumn("return_probability", 1 / (1 + F.exp(-margin)))


def return_errors(predicted: DataFrame) -> DataFrame:
    """Mean squared error of the probabilities, and of giving every rider the share that returned."""
    came = F.col("returned").cast("double")
    return predicted.agg(F.avg((F.col("return_probability") - came) ** 2).alias("squared_error"),
                         F.var_pop(came).alias("constant_squared_error"))


def rider_measures(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """``user_id``, finished rides, approved dollars and days since the latest request of every rider."""
    each = rides.where("user_id is not null").groupBy("user_id", "ride_id").agg(
        F.bool_or(F.col("dropoff_ts").isNotNull()).alias("finished"), F.max(F.to_date("request_ts")).alias("day"))
    riders = each.join(charges_per_ride(payments), "ride_id", "left").groupBy("user_id").agg(
        F.count_if("finished").alias(MEASURES[0]), F.coalesce(F.sum("approved_usd"), F.lit(0)).cast("double").alias(MEASURES[1]),
        F.max("day").alias("day"))
    last = rides.agg(F.max(F.to_date("request_ts"))).first()[0]
    return riders.select("user_id", *MEASURES[:2], F.datediff(F.lit(last), "day").alias(MEASURES[2]))


def segment_riders(measures: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``measures`` with a ``segment`` from 1, by falling mean of approved dollars.

    Riders are grouped by the logarithms of their measures, each scaled to mean 0 and
    variance 1.  K-means runs from several starts and the closest grouping counts.
    There are fewer segments if fewer riders differ.  ``measures`` should be a stored table,
    as it is read many times.
    """
    logs = [F.log1p(F.greatest(F.coalesce(m, F.lit(0)).cast("double"), F.lit(0.0))) for m in MEASURES]
    about = measures.agg(*[f(c).alias(f"{name}_{i}") for i, c in enumerate(logs) for name, f in (("mean", F.avg), ("sd", F.stddev_pop))],
                         F.count("*").alias("n")).first()
    if not about.n:
        return measures.withColumn("segment", F.lit(0))
    scaled = [(c - about[f"mean_{i}"]) / about[f"sd_{i}"] if about[f"sd_{i}"] > 1e-12 else F.lit(0.0) for i, c in enumerate(logs)]
    alike = F.xxhash64(*logs)
    if measures.select(alike).distinct().limit(segments + 1).count() <= segments:
        grouped = measures.withColumn("prediction", alike)
    else:
        points = measures.withColumn("features", array_to_vector(F.array(*scaled)))
        models = [KMeans(k=segments, seed=seed, maxIter=50, tol=1e-5).fit(points) for seed in range(1, STARTS + 1)]
        grouped = min(models, key=lambda model: model.summary.trainingCost).transform(points).drop("features")
    means = grouped.groupBy("prediction").agg(F.avg("approved_usd").alias("mean"))
    order = means.select("prediction", F.row_number().over(Window.orderBy(F.desc("mean"), "prediction")).alias("segment"))
    return grouped.join(F.broadcast(order), "prediction").drop("prediction")

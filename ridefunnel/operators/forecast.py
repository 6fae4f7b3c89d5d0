"""Forecast ride requests per hour from a weekly pattern and the growth between weeks.

Requests are first counted per date and hour, which leaves 24 rows a day however
many requests there are.  The model has one level for each of the 168 hours of a
week and one growth rate: ``WEEKS`` weeks before the last known date are used, the
growth is a line through the logarithms of their totals, and each level is the hour's
requests over all weeks divided by what they would sum to at that growth from a
level of one.  A naive forecast repeats the last week.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 12
DAYS_AHEAD = 28
MOST_GROWTH = math.log(1.5)


def requests_per_hour(rides: DataFrame) -> DataFrame:
    """``request_date``, ``hour_of_day`` and ``request_count`` of all request rows that have a time."""
    return rides.where("request_ts is not null").groupBy(
        F.to_date("request_ts").alias("request_date"), F.hour("request_ts").alias("hour_of_day")).agg(
        F.count("*").alias("request_count"))


def weekly_growth(totals: list[int]) -> float:
    """The logarithm of the growth from week to week; ``totals`` starts with the latest week."""
    weights = [total + 1 for total in totals]
    mean = lambda values: sum(w * v for w, v in zip(weights, values)) / sum(weights)
    weeks, logs = [-float(i) for i in range(len(totals))], [math.log(w) for w in weights]
    at, level = mean(weeks), mean(logs)
    spread = mean([(w - at) ** 2 for w in weeks])
    slope = mean([(w - at) * (v - level) for w, v in zip(weeks, logs)]) / spread if spread else 0.0
    return max(-MOST_GROWTH, min(MOST_GROWTH, slope))


def forecast(hourly: DataFrame, last: date, days: int = DAYS_AHEAD) -> DataFrame:
    """Requests expected in every hour of the ``days`` dates after ``last``.

    ``hourly`` comes from :func:`requests_per_hour`; rows after ``last`` are not
    used.  Only whole weeks count, unless there is less than one.  Without any
    earlier request all values are 0.  Returns ``forecast_date``, ``hour_of_day``
    and ``predicted_requests``.
    """
    known = hourly.where(F.col("request_date") <= F.lit(last))
    first = known.agg(F.min("request_date")).first()[0] or last
    weeks = max(1, min(WEEKS, ((last - first).days + 1) // 7))
    week = F.floor(F.datediff(F.lit(last), "request_date") / 7)
    known = known.withColumn("week", week).where(F.col("week") < weeks)
    totals = {row.week: row.n for row in known.groupBy("week").agg(F.sum("request_count").alias("n")).collect()}
    growth = weekly_growth([totals.get(i, 0) for i in range(weeks)])
    levels = known.groupBy(F.weekday("request_date").alias("weekday"), "hour_of_day").agg(
        (F.sum("request_count") / sum(math.exp(-growth * i) for i in range(weeks))).alias("level"))
    hours = hourly.sparkSession.range(days * 24).select(
        F.date_add(F.lit(last + timedelta(days=1)), F.expr("int(id div 24)")).alias("forecast_date"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"), (F.expr("id div 168") + 1).alias("ahead"))
    return hours.withColumn("weekday", F.weekday("forecast_date")).join(levels, ["weekday", "hour_of_day"], "left").select(
        "forecast_date", "hour_of_day",
        (F.coalesce("level", F.lit(0.0)) * F.exp(F.lit(growth) * F.col("ahead"))).alias("predicted_requests"))


def naive_forecast(hourly: DataFrame, last: date, days: int = DAYS_AHEAD) -> DataFrame:
    """The counts of the seven dates up to ``last``, repeated: ``forecast_date``, ``hour_of_day`` and ``naive_requests``."""
    since = F.datediff(F.lit(last), "request_date")
    return hourly.where((since >= 0) & (since < 7)).select(
        F.explode(F.expr(f"sequence(1, {math.ceil(days / 7)})")).alias("ahead"), "*").select(
        F.date_add("request_date", F.col("ahead") * 7).alias("forecast_date"), "hour_of_day",
        F.col("request_count").alias("naive_requests")).where(F.col("forecast_date") <= F.lit(last + timedelta(days=days)))


def held_out_forecast(hourly: DataFrame, last: date, days: int = DAYS_AHEAD) -> DataFrame:
    """Forecasts of the last ``days`` dates up to ``last``, learned from earlier dates, beside what happened.

    Returns ``forecast_date``, ``hour_of_day``, ``request_count``,
    ``predicted_requests`` and ``naive_requests``.
    """
    known = last - timedelta(days=days)
    actual = hourly.withColumnRenamed("request_date", "forecast_date")
    keys = ["forecast_date", "hour_of_day"]
    found = forecast(hourly, known, days).join(actual, keys, "left").join(naive_forecast(hourly, known, days), keys, "left")
    return found.select(*keys, F.coalesce("request_count", F.lit(0)).alias("request_count"), "predicted_requests",
                        F.coalesce("naive_requests", F.lit(0)).alias("naive_requests"))


def forecast_errors(held_out: DataFrame) -> DataFrame:
    """Squared errors of the held-out forecast and of the naive one, summed."""
    return held_out.agg(*[F.sum((F.col(c) - F.col("request_count")) ** 2).alias(name) for c, name in (
        ("predicted_requests", "squared_error"), ("naive_requests", "naive_squared_error"))])

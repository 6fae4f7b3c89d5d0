"""Attempts, variants, returning riders and segments."""

import math
import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ridefunnel.operators import attempts, experiment, riders
from ridefunnel.plans import jobs
from test_hand_worked import at, table


def test_attempts_by_hand(spark):
    rides = table(spark, "ride_requests",
                  {"ride_id": 1, "user_id": 1, "request_ts": at(8, 0)}, {"ride_id": 1, "user_id": 1, "request_ts": at(8, 0)},
                  {"ride_id": 2, "user_id": 1, "request_ts": at(8, 30), "accept_ts": at(8, 31)},
                  {"ride_id": 3, "user_id": 1, "request_ts": at(11, 30), "accept_ts": at(11, 31), "dropoff_ts": at(12, 0)},
                  {"ride_id": 4, "user_id": 1, "request_ts": at(13, 0)},
                  {"ride_id": 5, "user_id": 2, "request_ts": at(9, 0)}, {"ride_id": 6, "user_id": None, "request_ts": at(9, 0)},
                  {"ride_id": 7, "user_id": 3, "request_ts": at(9, 0)}, {"ride_id": 8, "user_id": 3, "request_ts": at(9, 0)})
    found = {tuple(r)[:2]: tuple(r)[2:] for r in attempts.first_ride_attempts(rides).collect()}
    assert found == {(1, "lost_before_acceptance"): (3, 1, 0.25), (2, "lost_after_acceptance"): (1, 0, 3.0),
                     (2, "lost_before_acceptance"): (1, 1, None), (3, "completed"): (1, 0, None)}


def test_an_empty_variant_has_no_difference(spark):
    none = experiment.compare_variants(experiment.variant_outcomes(*(table(spark, n) for n in ("signups", "ride_requests", "payments"))))
    assert [tuple(r)[1:] for r in none.collect()] == [(0, 0, 0, 0, None, None, None)] * 3


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_returning_riders_are_told_apart(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    rows = jobs.rider_return_job(spark, data_dir, str(tmp_path)).collect()
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors.squared_error <= 0.85 * errors.constant_squared_error
    rides = spark.read.parquet(f"{data_dir}/ride_requests.parquet").where("user_id is not null")
    start = F.date_sub(F.lit(rides.agg(F.max(F.to_date("request_ts"))).first()[0]), 27)
    early, late = (rides.where(c) for c in (F.to_date("request_ts") < start, F.to_date("request_ts") >= start))
    last = {r.user_id: r.t for r in early.groupBy("user_id").agg(F.max("request_ts").alias("t")).collect()}
    assert {r.user_id: r.last_request_ts for r in rows} == last and len(rows) == len(last)
    came = {r.user_id for r in late.select("user_id").distinct().collect()}
    assert all(r.returned == (r.user_id in came) and 0 <= r.return_probability <= 1 for r in rows)
    assert spark.read.parquet(str(tmp_path / "coming")).count() == rides.select("user_id").distinct().count()


def test_returns_do_not_depend_on_held_out_requests(spark, sf001, tmp_path):
    rides = spark.read.parquet(f"{sf001}/ride_requests.parquet")
    last = rides.agg(F.max("request_ts")).first()[0]
    os.makedirs(tmp_path / "other")
    rides.where((F.to_date("request_ts") < F.date_sub(F.lit(last), 27)) | (F.col("request_ts") == last)).write.parquet(
        str(tmp_path / "other" / "ride_requests.parquet"))
    chances = [{r.user_id: round(r.return_probability, 9) for r in jobs.rider_return_job(spark, d, str(tmp_path / f"out{i}")).collect()}
               for i, d in enumerate((sf001, str(tmp_path / "other")))]
    assert chances[0] == chances[1]


def test_returns_are_predicted_after_metrics_were_observed(spark):
    day = lambda n: at(8, 0) + timedelta(days=n)
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = [{"ride_id": 100 * u + n, "user_id": u, "request_ts": day(n)} for u in range(6) for n in range(0, 150, 7 if u % 2 else 100)]
    activity = riders.rider_activity(table(spark, "ride_requests", *rows), day(149).date())
    often, seldom = ([r.return_probability for r in riders.return_probability(activity, day(121).date()).collect()
                      if r.user_id % 2 == odd] for odd in (1, 0))
    assert len(often) == len(seldom) == 3 and min(often) > max(seldom)
    # Everyone comes back from every date: there is one class to learn from.
    always = activity.withColumn("returned", F.lit(True))
    assert {r.return_probability for r in riders.return_probability(always, day(121).date()).collect()} == {1.0}
    never = activity.withColumn("returned", F.lit(False))
    assert {r.return_probability for r in riders.return_probability(never, day(121).date()).collect()} == {0.0}


def cost(points, segments):
    return sum(((points[segments == s] - points[segments == s].mean(axis=0)) ** 2).sum() for s in set(segments))


def test_segments_are_close_to_the_best_grouping(spark, sf001, tmp_path):
    rows = jobs.rider_segments_job(spark, sf001, str(tmp_path)).collect()
    assert {r.segment for r in rows} == {1, 2, 3, 4} and rows[0].__fields__ == ["user_id", *riders.MEASURES, "segment"]
    usd = [np.mean([r.approved_usd for r in rows if r.segment == s]) for s in (1, 2, 3, 4)]
    assert usd == sorted(usd, reverse=True)
    points = np.array([[math.log1p(max(r[m], 0)) for m in riders.MEASURES] for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    rng, best = np.random.default_rng(1), math.inf
    for _ in range(60):
        centers = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(40):
            near = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array([points[near == k].mean(axis=0) if (near == k).any() else centers[k] for k in range(4)])
        best = min(best, cost(points, near))
    assert cost(points, np.array([r.segment for r in rows])) <= 1.1 * best
    ages = spark.read.parquet(str(tmp_path / "segment_ages"))
    assert set(ages.columns) == {"segment", "age_range", "riders"}


def test_few_riders_have_few_segments(spark):
    measures = spark.createDataFrame([(i, 1, 5.0 * (i % 2), 3) for i in range(6)],
                                     "user_id long, rides_completed long, approved_usd double, days_since_request int")
    assert {(r.approved_usd, r.segment) for r in riders.segment_riders(measures).collect()} == {(5.0, 1), (0.0, 2)}
    assert {r.segment for r in riders.segment_riders(measures.where("user_id = 1")).collect()} == {1}
    assert riders.segment_riders(measures.where("false")).count() == 0

"""Hourly demand forecasts: complete, better than repeating a week, and blind to what they predict."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridefunnel.operators import forecast
from ridefunnel.plans import jobs, reports


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_beats_repeating_the_last_week(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    rows = jobs.demand_forecast_job(spark, data_dir, str(tmp_path)).collect()
    assert len({(r.forecast_date, r.hour_of_day) for r in rows}) == len(rows) == 28 * 24
    last = max(r.forecast_date for r in rows)
    rides = spark.read.parquet(f"{data_dir}/ride_requests.parquet")
    assert rides.agg(F.max(F.to_date("request_ts"))).first()[0] == last
    assert sum(r.request_count for r in rows) == rides.where(F.to_date("request_ts") > last - dt.timedelta(days=28)).count()
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors.squared_error <= 0.8 * errors.naive_squared_error
    assert errors.squared_error == pytest.approx(sum((r.predicted_requests - r.request_count) ** 2 for r in rows))
    coming = spark.read.parquet(str(tmp_path / "forecast")).collect()
    assert {r.forecast_date for r in coming} == {last + dt.timedelta(days=i) for i in range(1, 29)} and len(coming) == 672
    assert min(r.predicted_requests for r in rows + coming) >= 0


def test_held_out_requests_do_not_change_the_forecast(spark, sf001, tmp_path):
    before = {tuple(r)[:2]: r.predicted_requests for r in reports.demand_forecast_job(spark, sf001).collect()}
    rides = spark.read.parquet(f"{sf001}/ride_requests.parquet")
    last = rides.agg(F.max("request_ts")).first()[0]
    late = F.to_date("request_ts") > last.date() - dt.timedelta(days=28)
    os.makedirs(tmp_path / "other")
    rides.where(~late | (F.col("request_ts") == last)).write.parquet(str(tmp_path / "other" / "ride_requests.parquet"))
    after = reports.demand_forecast_job(spark, str(tmp_path / "other")).collect()
    assert {tuple(r)[:2]: r.predicted_requests for r in after} == before
    assert sum(r.request_count for r in after) < 10


def hourly(spark, *rows):
    return spark.createDataFrame(rows, "request_date date, hour_of_day int, request_count long")


def test_growth_and_pattern_by_hand(spark):
    """Requests double from week to week up to the bound of half as many again; Mondays have them at 8, Tuesdays at 9."""
    monday = dt.date(2024, 1, 1)
    days = [(monday + dt.timedelta(days=7 * week + day), 8 + day, round(1000 * 1.25 ** week)) for week in range(4) for day in (0, 1)]
    found = forecast.forecast(hourly(spark, *days), monday + dt.timedelta(days=27)).where("predicted_requests > 0").collect()
    assert {(r.forecast_date.weekday(), r.hour_of_day) for r in found} == {(0, 8), (1, 9)}
    for r in found:
        week = (r.forecast_date - monday).days // 7
        assert r.predicted_requests == pytest.approx(1000 * 1.25 ** week, rel=0.01)


def test_few_or_no_earlier_requests(spark, tmp_path):
    one_day = hourly(spark, (dt.date(2024, 3, 5), 7, 3))
    rows = forecast.held_out_forecast(one_day, dt.date(2024, 3, 5)).collect()
    assert len(rows) == 672 and {r.predicted_requests for r in rows} == {0.0}
    assert forecast.forecast(one_day, dt.date(2024, 3, 5)).where("predicted_requests = 3").count() == 4
    os.makedirs(tmp_path / "none")
    spark.createDataFrame([], "ride_id long, user_id long, request_ts timestamp_ntz, accept_ts timestamp_ntz, pickup_ts "
                          "timestamp_ntz, dropoff_ts timestamp_ntz, cancel_ts timestamp_ntz").write.parquet(
        str(tmp_path / "none" / "ride_requests.parquet"))
    assert reports.demand_forecast_job(spark, str(tmp_path / "none")).count() == 0

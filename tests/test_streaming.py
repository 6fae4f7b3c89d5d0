"""Streaming jobs over files the test writes: results after a stop and restart equal batch answers."""

import os
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefunnel.session import new_work_dir
from ridefunnel.sources import upsert
from ridefunnel.sources.tables import SCHEMAS
from ridefunnel.streaming import live

RIDES = SCHEMAS["ride_requests"]
PAYMENTS = SCHEMAS["payments"]


def _ride(ride_id, user_id, hour, dropoff=False):
    t = datetime(2024, 3, 1, hour, 5) if hour is not None else None
    return (ride_id, user_id, t, None, None, datetime(2024, 3, 1, 23, 0) if dropoff else None, None)


def _run(start, write_parts, parts_dir):
    """Write the first part, run to completion, write the rest, run again from the checkpoint."""
    for i, part in enumerate(write_parts):
        part.write.parquet(os.path.join(parts_dir, f"part{i}"))
        query = start()
        query.awaitTermination()
        assert query.exception() is None


def test_hourly_demand_counts_late_and_repeated_rows(spark):
    first = [_ride(1, 10, 8), _ride(2, 11, 8), _ride(3, 12, None)]
    # The second arrival repeats a row and brings an early-morning row late.
    second = [_ride(1, 10, 8), _ride(4, 13, 0), _ride(5, 13, 23)]
    src, sink, ckpt = (new_work_dir(spark, n) for n in ("src", "sink", "ckpt"))
    parts = [spark.createDataFrame(first, RIDES), spark.createDataFrame(second, RIDES)]
    _run(lambda: live.hourly_demand_stream(
        live.read_table_stream(spark, os.path.join(src, "*", "*.parquet"), "ride_requests", RIDES),
        sink, ckpt, available_now=True), parts, src)
    got = {r["hour_of_day"]: r["request_count"] for r in live.read_hourly_demand(spark, sink).collect()}
    assert got == {8: 3, None: 1, 0: 1, 23: 1}
    before = spark.read.parquet(os.path.join(sink, "turn=0")).collect()
    assert {r["hour_of_day"]: r["request_count"] for r in before} == {8: 2, None: 1}, "a new write leaves the last one"


def test_live_funnel_counts_first_appearances(spark):
    from ridefunnel.sources.tables import SCHEMAS as S
    src, sink, ckpt = (new_work_dir(spark, n) for n in ("src", "sink", "ckpt"))
    tables = {
        "app_downloads": ([("a", "ios", None), ("b", "android", None)], [("a", "ios", None)]),
        "signups": ([(10, "a", None, None)], [(10, "a", None, None), (11, "b", None, None)]),
        "ride_requests": ([_ride(1, 10, 8)], [_ride(1, 10, 8, dropoff=True), _ride(2, None, 9)]),
        "reviews": ([], [(7, 1, 10, 5, "fine")]),
    }
    for phase in (0, 1):
        for name, rows in tables.items():
            spark.createDataFrame(rows[phase], S[name]).write.parquet(
                os.path.join(src, name, f"part{phase}"))
        streams = {n: live.read_table_stream(spark, os.path.join(src, n, "*", "*.parquet"), n, S[n])
                   for n in tables}
        query = live.live_funnel_stream(streams["app_downloads"], streams["signups"],
                                        streams["ride_requests"], streams["reviews"], sink, ckpt,
                                        available_now=True)
        query.awaitTermination()
    got = {r["step"]: r["count"] for r in live.read_live_funnel(spark, sink).collect()}
    assert got == {"App_Downloads": 2, "Sign_Ups": 2, "Ride_Requests": 1, "Completed_Rides": 1,
                   "Reviews": 1}
    assert spark.read.parquet(sink).count() == 7, "an id seen again is not written again"


def test_approved_revenue_folds_late_charges_into_their_day(spark):
    d1, d2 = datetime(2024, 3, 1, 10), datetime(2024, 3, 2, 10)
    first = [(1, 100, 10.0, "Approved", d1), (2, 101, 5.0, "approved", d1), (3, 102, None, "Approved", d2)]
    # A late charge for the first day, a copy of an earlier row and a second charge of ride 100.
    second = [(4, 103, 2.5, "Approved", d1), (1, 100, 10.0, "Approved", d1), (5, 100, 1.0, "Approved", d1)]
    src, sink, ckpt = (new_work_dir(spark, n) for n in ("src", "sink", "ckpt"))
    parts = [spark.createDataFrame(first, PAYMENTS), spark.createDataFrame(second, PAYMENTS)]
    _run(lambda: live.approved_revenue_stream(
        live.read_table_stream(spark, os.path.join(src, "*", "*.parquet"), "payments", PAYMENTS),
        sink, ckpt, available_now=True), parts, src)
    got = {str(r["charge_date"]): (r["approved_charges"], r["approved_rides"], r["approved_usd"])
           for r in live.read_approved_revenue(spark, sink).collect()}
    assert got == {"2024-03-01": (4, 2, 23.5), "2024-03-02": (1, 1, 0.0)}


def test_a_batch_of_charges_writes_one_file_for_each_day(spark):
    src, sink, ckpt = (new_work_dir(spark, n) for n in ("src", "sink", "ckpt"))
    charges = [(i, i, 1.0, "Approved", datetime(2024, 3, 1 + i % 3, 10)) for i in range(60)]
    _run(lambda: live.approved_revenue_stream(
        live.read_table_stream(spark, os.path.join(src, "*", "*.parquet"), "payments", PAYMENTS),
        sink, ckpt, available_now=True), [spark.createDataFrame(charges, PAYMENTS)], src)
    files = [r.file for r in spark.read.parquet(sink).select(F.input_file_name().alias("file")).distinct().collect()]
    assert len(files) == 3
    assert [r.approved_rides for r in live.read_approved_revenue(spark, sink).collect()] == [20, 20, 20]


def test_revenue_without_approved_charges(spark):
    src, sink, ckpt = (new_work_dir(spark, n) for n in ("src", "sink", "ckpt"))
    assert live.read_approved_revenue(spark, sink).count() == 0
    declined = spark.createDataFrame([(1, 100, 10.0, "Declined", datetime(2024, 3, 1, 10))], PAYMENTS)
    _run(lambda: live.approved_revenue_stream(
        live.read_table_stream(spark, os.path.join(src, "*", "*.parquet"), "payments", PAYMENTS),
        sink, ckpt, available_now=True), [declined], src)
    assert live.read_approved_revenue(spark, sink).count() == 0


def test_merging_reads_only_the_days_of_the_batch(spark):
    path = new_work_dir(spark, "days")
    rows = spark.range(10).selectExpr("id", "date_add(date'2024-01-01', int(id % 5)) AS day")
    upsert.merge_partitions(rows, path, "day", DataFrame.unionByName)
    old = upsert.stored_partitions(spark, path, rows.schema, "day", [date(2024, 1, 3)])
    assert sorted(r.id for r in old.collect()) == [2, 7]
    plan = old._jdf.queryExecution().executedPlan().toString()
    assert "2024-01-03" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_review_scores_resume_without_repeats(spark, sf001):
    from ridefunnel.operators import sentiment
    from ridefunnel.sources.tables import read_table
    reviews = read_table(spark, sf001, "reviews")
    lexicon = read_table(spark, sf001, "review_lexicon")
    src, sink, ckpt = (new_work_dir(spark, n) for n in ("src", "sink", "ckpt"))
    is_first = F.coalesce(F.col("review_id") % 2 == 0, F.lit(False))
    parts = [reviews.where(is_first), reviews.where(~is_first)]
    _run(lambda: live.review_sentiment_stream(
        live.read_table_stream(spark, os.path.join(src, "*", "*.parquet"), "reviews",
                               SCHEMAS["reviews"]), lexicon, sink, ckpt, available_now=True),
         parts, src)
    got = sorted(map(tuple, live.read_review_sentiment(spark, sink).collect()), key=str)
    expected = sorted(map(tuple, sentiment.score_reviews(reviews, lexicon)
                          .select("review_id", "sentiment").collect()), key=str)
    assert got == expected

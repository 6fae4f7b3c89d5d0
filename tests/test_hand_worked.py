"""Results worked out by hand on a few rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridefunnel.operators import demand, metrics
from ridefunnel.sources.csv import read_csv_table, write_csv_table
from ridefunnel.sources.tables import SCHEMAS
from ridefunnel.sources.upsert import merge_partitions


def table(spark, name, *rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def at(hour, minute, day=12):
    return dt.datetime(2023, 3, day, hour, minute)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_trip_over_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    rides = table(spark, "ride_requests", {"ride_id": 1, "pickup_ts": at(1, 50), "dropoff_ts": at(2, 30)})
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert metrics.average_ride_time(rides).first()[0] == 2400.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_riders_who_cancel_while_waiting_have_a_wait(spark):
    rides = table(spark, "ride_requests",
                  {"ride_id": 1, "request_ts": at(8, 0), "accept_ts": at(8, 2)},
                  {"ride_id": 2, "request_ts": at(8, 0), "cancel_ts": at(8, 9)}, {"ride_id": 3, "request_ts": at(8, 0)})
    assert [tuple(r) for r in demand.cancellation_by_wait_time(rides).collect()] == [
        (2, 1, 0, 0.0), (9, 1, 1, 100.0), (None, 1, 0, 0.0)]


def test_csv_text_is_unchanged(spark, tmp_path):
    texts = [" 18-24 ", "\ttab", 'a "quote", comma', "line\nbreak", "é 日本"]
    signups = table(spark, "signups", *[{"user_id": i, "age_range": t} for i, t in enumerate(texts)])
    write_csv_table(signups, str(tmp_path / "csv"))
    read = read_csv_table(spark, str(tmp_path / "csv"), "signups", multi_line=True)
    assert [r.age_range for r in read.orderBy("user_id").collect()] == texts


def test_merges_after_an_empty_batch_and_in_the_null_partition(spark, tmp_path):
    path, union = str(tmp_path / "table"), lambda old, new: old.unionByName(new)
    for ids in ([], [1], [2]):
        merge_partitions(spark.createDataFrame([(i, None) for i in ids], "id long, day date"), path, "day", union)
    stored = spark.read.schema("id long, day date").parquet(path)
    assert sorted(r.id for r in stored.select(F.col("id")).collect()) == [1, 2]

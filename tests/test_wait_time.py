"""Wait-time buckets use exact microsecond differences, floored to whole minutes."""

import os
from datetime import datetime

from oracle import assert_same_rows
from ridefunnel.operators import demand
from ridefunnel.sources.tables import SCHEMAS


def test_sub_second_and_negative_waits(spark, tmp_path):
    # Made-up rides: fractions on both timestamps, an acceptance before the request, none at all.
    t = datetime
    rows = [(1, 1, t(2024, 1, 1, 10, 0, 0, 900000), t(2024, 1, 1, 10, 1, 0, 100000), None, None, None),
            (2, 1, t(2024, 1, 1, 10, 0, 0, 100000), t(2024, 1, 1, 10, 0, 59, 900000), None, None,
             t(2024, 1, 1, 10, 5)),
            (3, 2, t(2024, 1, 1, 10, 0, 5), t(2024, 1, 1, 10, 0, 4), None, None, None),
            (4, 2, t(2024, 1, 1, 10, 0, 5), None, None, None, t(2024, 1, 1, 10, 9))]
    data_dir = str(tmp_path)
    path = os.path.join(data_dir, "ride_requests.parquet")
    spark.createDataFrame(rows, SCHEMAS["ride_requests"]).write.parquet(path)
    got = demand.cancellation_by_wait_time(spark.read.parquet(path))
    assert [(r["wait_minutes"], r["requests"], r["cancelled"]) for r in got.collect()] == \
        [(-1, 1, 0), (0, 2, 1), (8, 1, 1)]
    assert_same_rows(got, data_dir, demand.CANCELLATION_BY_WAIT_TIME_SQL)

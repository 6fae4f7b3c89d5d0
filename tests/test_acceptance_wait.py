"""Wait percentiles per hour, checked against exact ranks computed by brute force."""

import math
from collections import defaultdict

import pytest

from ridefunnel.plans import reports
from ridefunnel.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_percentiles_are_true_order_statistics(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rides = read_table(spark, data_dir, "ride_requests").collect()
    waits = defaultdict(list)
    for r in rides:
        if r["request_ts"] is not None and r["accept_ts"] is not None:
            delta = r["accept_ts"] - r["request_ts"]
            waits[r["request_ts"].hour].append(delta.days * 86400 + delta.seconds + delta.microseconds / 1e6)
    got = {r["hour_of_day"]: r for r in reports.acceptance_wait_by_hour(spark, data_dir).collect()}
    assert set(got) == set(waits)
    for hour, values in waits.items():
        values.sort()
        row = got[hour]
        assert row["accepted_requests"] == len(values)
        for p, col in ((0.5, "median_wait_s"), (0.9, "p90_wait_s")):
            # At this size the sketch is exact: the smallest value with at least p of the values at or below it.
            expected = values[max(0, math.ceil(p * len(values)) - 1)]
            assert row[col] == pytest.approx(expected, abs=1e-6)

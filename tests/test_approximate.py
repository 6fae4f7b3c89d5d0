"""Approximate queries stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from ridefunnel.plans import reports
from ridefunnel.sources.tables import read_table

WHICH = ["sf001", "sf01", "odd"]


def _close(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


@pytest.mark.parametrize("which", WHICH)
def test_approx_funnel_counts_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r["step"]: r["count"] for r in reports.funnel_conversion(spark, data_dir).collect()}
    approx = {r["step"]: r["approx_count"] for r in reports.approx_funnel_counts(spark, data_dir).collect()}
    assert list(approx) == list(exact)
    for step, c in exact.items():
        assert _close(approx[step], c), (step, approx[step], c)


@pytest.mark.parametrize("which", WHICH)
def test_approx_funnel_dataset_has_exact_rows_and_close_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    keys = ["step", "name", "platform", "age_range", "download_dt"]

    def by_key(df):
        return {tuple(r[k] for k in keys): r for r in df.collect()}

    exact = by_key(reports.funnel_dataset(spark, data_dir))
    approx = by_key(reports.approx_funnel_dataset(spark, data_dir))
    assert set(approx) == set(exact)
    for key, row in exact.items():
        est = approx[key]
        assert _close(est["users_count"], row["users_count"]), key
        assert _close(est["count_rides"], row["count_rides"]), key
        if key[0] in (0, 1):
            assert est["count_rides"] == 0


def _trip_seconds(spark, data_dir):
    rides = read_table(spark, data_dir, "ride_requests").where(
        F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, pickup_ts, dropoff_ts)")
    return sorted(r[0] for r in rides.select((micros / F.lit(1e6)).alias("s")).collect())


@pytest.mark.parametrize("which", WHICH)
def test_ride_time_quantiles_are_observed_values_of_the_right_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    values = _trip_seconds(spark, data_dir)
    n = len(values)
    rows = reports.ride_time_quantiles(spark, data_dir).collect()
    if n == 0:
        assert rows == []
        return
    assert [r["percentile"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        p, v = r["percentile"], r["ride_seconds"]
        ranks = [i + 1 for i, x in enumerate(values) if x == pytest.approx(v, abs=1e-6)]
        assert ranks, (p, v)
        lo, hi = n * (p - 0.01), n * (p + 0.01)
        assert any(lo <= k <= hi for k in ranks), (p, v, ranks, n)

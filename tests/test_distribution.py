"""Histogram and kernel density against a direct NumPy computation, including edge cases."""

import math

import numpy as np
import pytest

from ridefunnel.operators import distribution


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


@pytest.mark.parametrize("values", [
    [0.1, 0.1, 0.5, -0.3, 1.0, -1.0, 0.25, 0.25, 0.25, None],
    [0.7, 0.7, 0.7],
    [0.2],
])
def test_histogram_matches_numpy(spark, values):
    xs = np.array([v for v in values if v is not None])
    rows = distribution.histogram(_frame(spark, values), "x").collect()
    expected, edges = np.histogram(xs, bins=30)
    assert [r["count"] for r in rows] == list(expected)
    assert [round(r["lower"], 9) for r in rows] == [round(e, 9) for e in edges[:-1]]


def test_histogram_of_no_values(spark):
    rows = distribution.histogram(_frame(spark, [None, None]), "x").collect()
    assert len(rows) == 30 and all(r["count"] == 0 and r["lower"] is None for r in rows)


def test_density_matches_direct_sum(spark):
    values = [0.1, 0.1, 0.5, -0.3, 1.0, -1.0, 0.25, 0.25, 0.25, None]
    xs = np.array([v for v in values if v is not None])
    n, sd = len(xs), xs.std(ddof=1)
    h = sd * n ** -0.2
    grid = np.linspace(xs.min(), xs.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    rows = distribution.kernel_density(_frame(spark, values), "x").collect()
    assert [r["point"] for r in rows] == list(range(200))
    assert np.allclose([r["density"] for r in rows], dens, rtol=1e-9)
    scaled = dens * n * (xs.max() - xs.min()) / 30
    assert np.allclose([r["scaled_count"] for r in rows], scaled, rtol=1e-9)


@pytest.mark.parametrize("values", [[0.4, 0.4, 0.4], [0.9], []])
def test_density_needs_spread(spark, values):
    assert distribution.kernel_density(_frame(spark, values), "x").count() == 0

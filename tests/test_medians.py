"""Medians equal those of sorted lists, whatever the width of the counting steps."""

from statistics import median

from ridefunnel.functions.medians import medians


def test_medians_of_odd_even_negative_and_null_groups(spark):
    groups = {"a": [5, -3, 9, 100], None: [7, 7, 1], "b": [-20], "c": [1, 1000, None, 3, 2000, 12]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    want = {k: median([v for v in values if v is not None]) for k, values in groups.items()}
    for steps in ((1,), (10, 1), (10_000, 40, 1)):
        assert {r["k"]: r["median"] for r in medians(rows, ["k"], "v", steps).collect()} == want


def test_values_within_one_step_are_not_sorted_together(spark):
    """100,000 different values within a minute: no window sees more than 10,000 rows."""
    rows = spark.range(100_001).selectExpr("1 AS k", "id * 599 AS v").repartition(4)
    found = medians(rows, ["k"], "v")
    assert found.first()["median"] == 50_000 * 599

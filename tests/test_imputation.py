"""Imputation gives the same rows whether Spark broadcasts the band blocks or shuffles them."""

import pytest

from ridefunnel.operators import impute
from ridefunnel.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shuffled_join_matches_broadcast_join(spark, request, which):
    cleaned = impute.sentinel_to_null(read_table(spark, request.getfixturevalue(which), "signups"))
    broadcast = sorted(map(str, impute.random_imputation(cleaned).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(map(str, impute.random_imputation(cleaned).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broadcast == shuffled
    assert len(broadcast) == cleaned.count()

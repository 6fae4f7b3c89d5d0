"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("app_downloads", "signups", "ride_requests", "payments", "reviews", "review_lexicon")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, places: int = 6, ordered: bool = False):
    """Rows of ``spark_df`` equal the SQL's rows, column names included."""
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, places) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, places) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)

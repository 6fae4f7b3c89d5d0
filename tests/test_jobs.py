"""Publishing jobs: published rows equal their reference SQL, and re-runs change nothing."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from ridefunnel.operators import snapshot
from ridefunnel.plans import jobs, refresh, reports
from ridefunnel.session import new_work_dir
from ridefunnel.sources.tables import SchemaError, read_table

CASES = [
    ("funnel_dashboard_export", jobs.FUNNEL_DASHBOARD_EXPORT_SQL),
    ("age_imputation_job", jobs.AGE_IMPUTATION_JOB_SQL),
    ("review_sentiment_job", jobs.REVIEW_SENTIMENT_JOB_SQL),
    ("funnel_tables_ingest", jobs.FUNNEL_TABLES_INGEST_SQL),
    ("ride_snapshot_merge", snapshot.RIDE_SNAPSHOT_MERGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(reports, name)(spark, data_dir), data_dir, sql)


def test_dashboard_export_rerun_replaces(spark, sf001):
    out = new_work_dir(spark, "export-twice")
    first = jobs.funnel_dashboard_export(spark, sf001, out).count()
    again = jobs.funnel_dashboard_export(spark, sf001, out)
    assert again.count() == first
    assert any(name.startswith("download_dt=") for name in os.listdir(out))


def test_ingest_names_missing_column(spark, tmp_path, sf001):
    src = str(tmp_path / "in")
    for name in jobs.FUNNEL_INPUTS:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "payments":
            df = df.drop("charge_status")
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    with pytest.raises(SchemaError, match="charge_status"):
        jobs.funnel_tables_ingest(spark, src, str(tmp_path / "out"))


def test_ingest_keeps_extra_columns_and_quarantines(spark, tmp_path, sf001):
    src = str(tmp_path / "in")
    for name in jobs.FUNNEL_INPUTS:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "signups":
            df = df.withColumn("note", F.lit("x")).unionByName(
                df.limit(1).withColumn("user_id", F.lit(None).cast("bigint")).withColumn("note", F.lit("y")))
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    out = str(tmp_path / "out")
    counts = {r["table_name"]: r for r in jobs.funnel_tables_ingest(spark, src, out).collect()}
    assert counts["signups"]["rows_quarantined"] == 1
    assert counts["signups"]["rows_read"] == counts["signups"]["rows_written"] + 1
    clean = spark.read.parquet(os.path.join(out, "signups", "ingest_state=clean"))
    assert clean.columns == spark.read.parquet(os.path.join(src, "signups.parquet")).columns
    assert clean.count() == counts["signups"]["rows_written"]
    bad = spark.read.parquet(os.path.join(out, "signups", "ingest_state=quarantined")).collect()
    assert [(r.user_id, r.note) for r in bad] == [(None, "y")]


def test_review_job_fails_without_text(spark, tmp_path, sf001):
    src = str(tmp_path / "in")
    spark.read.parquet(os.path.join(sf001, "reviews.parquet")).drop("review") \
        .write.parquet(os.path.join(src, "reviews.parquet"))
    spark.read.parquet(os.path.join(sf001, "review_lexicon.parquet")) \
        .write.parquet(os.path.join(src, "review_lexicon.parquet"))
    with pytest.raises(ValueError, match="review"):
        jobs.review_sentiment_job(spark, src, str(tmp_path / "out"))


RIDE_SCHEMA = ("ride_id bigint, user_id bigint, request_ts timestamp_ntz, accept_ts timestamp_ntz, "
               "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, cancel_ts timestamp_ntz")


def _rides(spark, rows):
    return spark.createDataFrame(rows, RIDE_SCHEMA)


def test_snapshot_merge_is_order_free_and_idempotent(spark):
    t = datetime(2024, 1, 1, 8, 0)
    later = datetime(2024, 1, 1, 8, 30)
    early = [(1, 10, t, None, None, None, None), (2, 20, t, None, None, None, None),
             (None, 30, t, None, None, None, None)]
    late = [(1, 10, t, t, later, later, None), (1, 10, t, t, later, later, None),
            (3, None, t, None, None, None, later)]
    a, b = _rides(spark, early), _rides(spark, late)
    results = []
    for order in ((a, b), (b, a), (a.unionByName(b),)):
        path = new_work_dir(spark, "snap")
        for batch in order:
            snapshot.upsert_rides(batch, path)
        snapshot.upsert_rides(order[0], path)
        results.append(sorted(snapshot.read_ride_table(spark, path).collect(), key=str))
    assert results[0] == results[1] == results[2]
    got = {r["ride_id"]: r for r in results[0]}
    assert set(got) == {1, 2, 3}
    assert got[1]["dropoff_ts"] == later and got[1]["request_ts"] == t
    assert got[3]["user_id"] is None


def test_small_batches_rewrite_no_stored_ride(spark):
    """Runs are appended; compaction joins runs of similar size and leaves a much larger one alone."""
    t, path = datetime(2024, 1, 1, 8, 0), new_work_dir(spark, "runs")
    rides = spark.range(1, 20_001).selectExpr(
        "id AS ride_id", "id * 7 % 1000 AS user_id", "make_timestamp_ntz(2024, 1, 1, 0, 0, id % 60) AS request_ts",
        *[f"CAST(NULL AS timestamp_ntz) AS {c}" for c in ("accept_ts", "pickup_ts", "dropoff_ts", "cancel_ts")])
    snapshot.upsert_rides(rides, path)
    files = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}
    for ride in (5, 6, 30_000):
        before = files()
        snapshot.upsert_rides(_rides(spark, [(ride, None, None, t, None, None, None)]), path)
        snapshot.compact_rides(spark, path)
        assert before.items() <= files().items(), "stored files stay as they are"
    assert sorted(os.listdir(path)) == ["1-1", "2-2", "2-3", "3-3", "4-4"]
    assert sorted(os.path.basename(p) for p in snapshot.replaced_runs(spark, path)) == ["2-2", "3-3"]
    table = snapshot.read_ride_table(spark, path)
    assert table.count() == 20_001
    assert sorted(r.ride_id for r in table.where("accept_ts is not null").collect()) == [5, 6, 30_000]
    assert table.where("ride_id = 5").first().user_id == 35
    os.makedirs(os.path.join(path, "5-5"))  # A write that was stopped before its end.
    assert snapshot.read_ride_table(spark, path).count() == 20_001
    snapshot.upsert_rides(_rides(spark, [(40_000, None, t, None, None, None, None)]), path)
    assert snapshot.read_ride_table(spark, path).count() == 20_002
    assert snapshot.read_ride_table(spark, path + "-missing").count() == 0


def test_incremental_refresh_equals_full_build(spark, sf001):
    full = {n: read_table(spark, sf001, n) for n in refresh.TABLES}
    # Split every table by a hash of its first column into an earlier load and an increment.
    keys = {"app_downloads": "app_download_key", "signups": "user_id", "ride_requests": "ride_id",
            "payments": "transaction_id", "reviews": "review_id"}
    is_new = {n: F.coalesce(F.pmod(F.xxhash64(keys[n]), F.lit(3)) == 0, F.lit(False))
              for n in refresh.TABLES}
    first = {n: df.where(~is_new[n]) for n, df in full.items()}
    increment = {n: df.where(is_new[n]) for n, df in full.items()}
    path = new_work_dir(spark, "refresh")
    refresh.publish_funnel_dataset(first, path)
    before = _partition_files(path)
    touched = {f"download_dt={r[0]}" if r[0] is not None else "download_dt=__HIVE_DEFAULT_PARTITION__"
               for r in refresh.touched_download_dates(full, increment).collect()}
    got = refresh.refresh_funnel_dataset(full, increment, path)
    expected = _rows(reports.funnel_dataset(spark, sf001))
    assert _rows(got) == expected
    after = _partition_files(path)
    untouched = set(before) - touched
    assert untouched, "the split should leave some dates untouched"
    assert all(after[d] == before[d] for d in untouched)
    again = refresh.refresh_funnel_dataset(full, increment, path)
    assert _rows(again) == expected
    assert all(_partition_files(path)[d] == before[d] for d in untouched)


def _partition_files(path):
    """Data files, with their modification times, of every partition folder."""
    out = {}
    for name in os.listdir(path):
        folder = os.path.join(path, name)
        if name.startswith("download_dt=") and os.path.isdir(folder):
            out[name] = sorted((f, os.path.getmtime(os.path.join(folder, f)))
                               for f in os.listdir(folder) if f.endswith(".parquet"))
    return out


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_age_imputation_job_publishes_profile_and_counts(spark, request, tmp_path, which):
    from ridefunnel.operators import impute
    data_dir = request.getfixturevalue(which)
    out = str(tmp_path / "out")
    jobs.age_imputation_job(spark, data_dir, out)
    assert_same_rows(spark.read.parquet(os.path.join(out, "missing_profile")), data_dir,
                     impute.MISSING_PROFILE_SQL)
    counts = spark.read.parquet(os.path.join(out, "imputed_value_counts"))
    assert_same_rows(counts, data_dir, impute.IMPUTED_VALUE_COUNTS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_sentiment_job_publishes_histogram_and_density(spark, request, tmp_path, which):
    from ridefunnel.operators import sentiment
    data_dir = request.getfixturevalue(which)
    out = str(tmp_path / "out")
    jobs.review_sentiment_job(spark, data_dir, out)
    assert_same_rows(spark.read.parquet(os.path.join(out, "histogram")), data_dir,
                     sentiment.SENTIMENT_HISTOGRAM_SQL)
    assert_same_rows(spark.read.parquet(os.path.join(out, "density")), data_dir,
                     sentiment.SENTIMENT_DENSITY_SQL)

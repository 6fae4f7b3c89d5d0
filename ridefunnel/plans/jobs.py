"""End-to-end jobs: each reads an input location and publishes files to an output location.

Every job validates its inputs against the declared schemas first, so a
missing or mistyped column fails before any work starts.  Outputs are written
with overwrite semantics, so re-running a job on the same input leaves the
same files' content behind instead of appended copies.  Where a later step
needs an earlier result, it reads the written files back: that both cuts the
lineage (an executor lost late in the job does not recompute the whole plan)
and publishes exactly what downstream readers will see.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridefunnel.operators import charges, dataset, distribution, experiment, forecast, impute, journey, riders, sentiment
from ridefunnel.sources.export import read_partitioned, write_partitioned
from ridefunnel.sources.tables import FunnelTables, check_columns, conform, read_table, table_path

FUNNEL_INPUTS = ("app_downloads", "signups", "ride_requests", "payments", "reviews")

# Column whose null value makes a row unusable, per table.
IDENTITY_COLUMNS = {
    "app_downloads": "app_download_key",
    "signups": "user_id",
    "ride_requests": "ride_id",
    "payments": "ride_id",
    "reviews": "ride_id",
}


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Dashboard export ------------------------------------------------------------------------

def funnel_dashboard_export(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Build the seven-stage funnel dataset and publish it partitioned by download date.

    The dataset is written to ``output_dir`` (one folder per download date,
    earlier content replaced) and the published rows are returned as read back.
    """
    t = FunnelTables(spark, input_dir)
    payload = dataset.funnel_dataset(t.app_downloads, t.signups, t.ride_requests, t.payments,
                                     t.reviews, ordered=False)
    write_partitioned(payload, output_dir, "download_dt")
    return read_partitioned(spark, output_dir, payload.schema)


# Age-band imputation ----------------------------------------------------------------------

def age_imputation_job(spark: SparkSession, input_dir: str, output_dir: str,
                       seed: int = impute.DEFAULT_SEED) -> DataFrame:
    """Profile, clean and impute the signups' age bands and publish three outputs.

    * ``missing_profile``: missing count and share, measured before the
      ``Unknown`` sentinel is cleared;
    * ``signups_imputed``: every signup row with the cleaned ``age_range`` and
      ``age_range_imputed``;
    * ``imputed_value_counts``: rows per imputed band, most frequent first.

    Returns ``(user_id, age_range, age_range_imputed)`` of the published table.
    """
    signups = read_table(spark, input_dir, "signups")
    _write_parquet(impute.missing_profile(signups), os.path.join(output_dir, "missing_profile"))
    cleaned = impute.sentinel_to_null(signups)
    imputed = impute.random_imputation(cleaned, "age_range", "user_id", seed)
    published = _write_parquet(imputed, os.path.join(output_dir, "signups_imputed"))
    _write_parquet(impute.imputed_value_counts(published).coalesce(1),
                   os.path.join(output_dir, "imputed_value_counts"))
    return published.select("user_id", "age_range", "age_range_imputed")


# Review sentiment --------------------------------------------------------------------------

def review_sentiment_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Score every review and publish the scores, their histogram and density curve.

    Fails when the reviews table has no review text column.  Writes
    ``scores`` (one row per review row), ``histogram`` (30 bins) and
    ``density`` (200-point curve) under ``output_dir`` and returns
    ``(review_id, sentiment)`` of the published scores.
    """
    raw = spark.read.parquet(table_path(input_dir, "reviews"))
    if "review" not in raw.columns:
        raise sentiment.MissingColumnError("the reviews table has no column named review")
    reviews = sentiment.prepare_review_text(conform(raw, "reviews"))
    lexicon = read_table(spark, input_dir, "review_lexicon")
    scored = sentiment.score_reviews(reviews, lexicon)
    published = _write_parquet(
        scored.select("review_id", "ride_id", "user_id", "rating", "sentiment"),
        os.path.join(output_dir, "scores"))
    _write_parquet(distribution.histogram(published, "sentiment").coalesce(1),
                   os.path.join(output_dir, "histogram"))
    _write_parquet(distribution.kernel_density(published, "sentiment").coalesce(1),
                   os.path.join(output_dir, "density"))
    return published.select("review_id", "sentiment")


# Payments, journeys and demand ------------------------------------------------------------

def payment_reconciliation_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Match finished rides with their charges and publish what does not agree.

    Writes ``rides`` (every ride with its status), ``open_cases`` (those that are not
    settled, for follow-up) and ``status_totals`` (rides and approved dollars per
    status), and returns the rides as published.
    """
    t = FunnelTables(spark, input_dir)
    published = _write_parquet(charges.reconcile_payments(t.ride_requests, t.payments), os.path.join(output_dir, "rides"))
    _write_parquet(published.where(F.col("status") != charges.SETTLED), os.path.join(output_dir, "open_cases"))
    _write_parquet(charges.status_totals(published).coalesce(1), os.path.join(output_dir, "status_totals"))
    return published


def rider_journey_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish how far every signed-up user got, so that incentives can target the users of one stage.

    Writes ``users``, with one folder per ``furthest_stage``, and ``stage_totals``, the
    number of users per furthest stage, and returns the users as published.
    """
    t = FunnelTables(spark, input_dir)
    users = journey.rider_journeys(t.signups, t.ride_requests, t.payments, t.reviews)
    path = os.path.join(output_dir, "users")
    write_partitioned(users, path, "furthest_stage")
    published = read_partitioned(spark, path, users.schema)
    _write_parquet(published.groupBy("furthest_stage").agg(F.count("*").alias("users")).coalesce(1),
                   os.path.join(output_dir, "stage_totals"))
    return published


def demand_forecast_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Forecast hourly ride requests for the four weeks after the latest one, so that surge prices can be set ahead.

    Writes ``hourly_requests`` (the counts it learns from), ``forecast`` (every hour of
    the coming 28 dates), ``held_out`` (the last 28 known dates, forecast from earlier
    ones) and ``errors`` (squared error on those, beside that of repeating the last
    week).  Returns ``forecast_date``, ``hour_of_day``, ``request_count`` and
    ``predicted_requests`` of the held-out dates; without requests there are none.
    """
    hourly = _write_parquet(forecast.requests_per_hour(read_table(spark, input_dir, "ride_requests")),
                            os.path.join(output_dir, "hourly_requests"))
    last = hourly.agg(F.max("request_date")).first()[0]
    days = forecast.DAYS_AHEAD if last else 0
    last = last or date(1970, 1, 1)
    _write_parquet(forecast.forecast(hourly, last, days).coalesce(1), os.path.join(output_dir, "forecast"))
    held_out = _write_parquet(forecast.held_out_forecast(hourly, last, days).coalesce(1), os.path.join(output_dir, "held_out"))
    _write_parquet(forecast.forecast_errors(held_out), os.path.join(output_dir, "errors"))
    return held_out.select("forecast_date", "hour_of_day", "request_count", "predicted_requests")


# Riders -------------------------------------------------------------------------------------

def ab_test_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Compare how many new users of two app variants request, finish and pay for a ride.

    Writes ``users`` (each user's variant and how far they got in their first two weeks)
    and ``comparison``, which is returned.
    """
    t = FunnelTables(spark, input_dir)
    users = _write_parquet(experiment.variant_outcomes(t.signups, t.ride_requests, t.payments), os.path.join(output_dir, "users"))
    return _write_parquet(experiment.compare_variants(users).coalesce(1), os.path.join(output_dir, "comparison"))


def rider_return_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Predict which riders will request a ride within four weeks, so that incentives reach those about to stay away.

    Writes ``activity`` (what the models learn from), ``coming`` (every rider's probability
    for the 28 dates after the latest request), ``held_out`` (the same for the last 28 known
    dates, learned from earlier ones, beside what happened) and ``errors`` (squared error
    beside that of a constant).  Returns the held-out riders.
    """
    rides = read_table(spark, input_dir, "ride_requests")
    last = rides.agg(F.max(F.to_date("request_ts"))).first()[0] or date(1970, 1, 1)
    activity = _write_parquet(riders.rider_activity(rides, last), os.path.join(output_dir, "activity"))
    columns = ["user_id", "last_request_ts", "return_probability"]
    _write_parquet(riders.return_probability(activity, last).select(*columns), os.path.join(output_dir, "coming"))
    held_out = riders.return_probability(activity, last - timedelta(days=riders.DAYS_AHEAD)).select(*columns, "returned")
    held_out = _write_parquet(held_out, os.path.join(output_dir, "held_out"))
    _write_parquet(riders.return_errors(held_out), os.path.join(output_dir, "errors"))
    return held_out


def rider_segments_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Group riders who are alike in rides, spending and recency, to find the target customers.

    Writes ``measures``, ``segments`` (the same riders with their segment), ``segment_means``
    (riders and mean measures per segment) and ``segment_ages`` (riders per segment and age
    band as stored in signups), and returns the segments.
    """
    t = FunnelTables(spark, input_dir)
    measures = _write_parquet(riders.rider_measures(t.ride_requests, t.payments), os.path.join(output_dir, "measures"))
    found = _write_parquet(riders.segment_riders(measures), os.path.join(output_dir, "segments"))
    means = found.groupBy("segment").agg(F.count("*").alias("riders"), *[F.avg(m).alias(f"mean_{m}") for m in riders.MEASURES])
    _write_parquet(means.coalesce(1), os.path.join(output_dir, "segment_means"))
    ages = t.signups.select("user_id", "age_range").distinct().join(found, "user_id").groupBy("segment", "age_range").agg(
        F.count("*").alias("riders"))
    _write_parquet(ages.coalesce(1), os.path.join(output_dir, "segment_ages"))
    return found


# Raw table ingest --------------------------------------------------------------------------

def funnel_tables_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate the five raw tables, write clean copies and set aside unusable rows.

    Each table must carry its required columns with their declared types, else
    :class:`~ridefunnel.sources.tables.SchemaError` names the column; extra
    columns are kept.  A table is read once and written to the folder of its name:
    rows whose identity column is null under ``ingest_state=quarantined``, every other
    row, repeated ones included, under ``ingest_state=clean``.  The rows are counted
    while they are written.  Returns one row of counts per table.
    """
    tables = {name: spark.read.parquet(table_path(input_dir, name)) for name in FUNNEL_INPUTS}
    for name, df in tables.items():
        check_columns(df, name)
    counts = []
    for name, df in tables.items():
        ident, seen = F.col(IDENTITY_COLUMNS[name]), Observation()
        counted = df.observe(seen, F.count("*").alias("read"), F.count(ident).alias("written"))
        counted.withColumn("ingest_state", F.when(ident.isNotNull(), "clean").otherwise("quarantined")).write.mode(
            "overwrite").partitionBy("ingest_state").parquet(os.path.join(output_dir, name))
        counts.append((name, seen.get["read"], seen.get["written"], seen.get["read"] - seen.get["written"]))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")


# Reference SQL of the published rows.
FUNNEL_DASHBOARD_EXPORT_SQL = dataset.FUNNEL_DATASET_SQL
AGE_IMPUTATION_JOB_SQL = impute.RANDOM_IMPUTATION_SQL
REVIEW_SENTIMENT_JOB_SQL = sentiment.SCORES_SQL + " SELECT review_id, sentiment FROM scored"
FUNNEL_TABLES_INGEST_SQL = """
SELECT 'app_downloads' AS table_name, COUNT(*) AS rows_read,
       COUNT(app_download_key) AS rows_written, COUNT(*) - COUNT(app_download_key) AS rows_quarantined
FROM app_downloads
UNION ALL SELECT 'signups', COUNT(*), COUNT(user_id), COUNT(*) - COUNT(user_id) FROM signups
UNION ALL SELECT 'ride_requests', COUNT(*), COUNT(ride_id), COUNT(*) - COUNT(ride_id) FROM ride_requests
UNION ALL SELECT 'payments', COUNT(*), COUNT(ride_id), COUNT(*) - COUNT(ride_id) FROM payments
UNION ALL SELECT 'reviews', COUNT(*), COUNT(ride_id), COUNT(*) - COUNT(ride_id) FROM reviews"""

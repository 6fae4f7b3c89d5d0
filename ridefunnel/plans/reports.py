"""Runnable reports: each reads the funnel tables from a folder and returns a lazy DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per table (``<data_dir>/<table>.parquet``).  The functions
only wire tables to operators; the logic lives in :mod:`ridefunnel.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefunnel.operators import (attempts, charges, dataset, demand, distribution, funnel, impute, metrics,
                                  rating, retention, segments, sentiment, snapshot, terms)
from ridefunnel.operators.users import user_flags
from ridefunnel.plans import jobs
from ridefunnel.session import new_work_dir
from ridefunnel.sources.export import read_partitioned, write_partitioned
from ridefunnel.sources.tables import FunnelTables, read_table, table_path, table_scan as conform_table


def _t(spark: SparkSession, data_dir: str) -> FunnelTables:
    return FunnelTables(spark, data_dir)


def _rides(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "ride_requests")


# Headline metrics -----------------------------------------------------------------------

def download_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct app downloads."""
    return metrics.download_count(read_table(spark, data_dir, "app_downloads"))


def signup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct signed-up users."""
    return metrics.signup_count(read_table(spark, data_dir, "signups"))


def ride_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride request rows."""
    return metrics.ride_request_count(_rides(spark, data_dir))


def rides_requested_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows and rows with a drop-off."""
    return metrics.rides_requested_completed(_rides(spark, data_dir))


def rides_and_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows and distinct requesters."""
    return metrics.rides_and_riders(_rides(spark, data_dir))


def average_ride_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip time in seconds."""
    return metrics.average_ride_time(_rides(spark, data_dir))


def accepted_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted request rows."""
    return metrics.accepted_ride_count(_rides(spark, data_dir))


def approved_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with an approved charge and the collected total as a dollar label."""
    return metrics.approved_payments(read_table(spark, data_dir, "payments"))


def requesting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requesting users."""
    return metrics.requesting_users(_rides(spark, data_dir))


def completing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a drop-off."""
    return metrics.completing_users(_rides(spark, data_dir))


def signup_request_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-up users lost before requesting, as a percent label."""
    return metrics.signup_request_dropoff(read_table(spark, data_dir, "signups"),
                                          _rides(spark, data_dir))


def signup_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requesters as a percent of signed-up users."""
    return metrics.signup_request_rate(read_table(spark, data_dir, "signups"),
                                       _rides(spark, data_dir))


def signup_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completers as a percent of signed-up users."""
    return metrics.signup_completion_rate(read_table(spark, data_dir, "signups"),
                                          _rides(spark, data_dir))


def funnel_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row sheet of headline funnel numbers."""
    t = _t(spark, data_dir)
    return metrics.funnel_kpi_report(t.app_downloads, t.signups, t.ride_requests, t.payments)


def orphan_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reference matches nothing upstream, per funnel link."""
    t = _t(spark, data_dir)
    return metrics.orphan_rows_report(t.app_downloads, t.signups, t.ride_requests, t.payments,
                                      t.reviews)


# Five-step funnel -----------------------------------------------------------------------

def _five(spark, data_dir):
    t = _t(spark, data_dir)
    return t.app_downloads, t.signups, t.ride_requests, t.reviews


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five steps with uncapped conversion."""
    return funnel.funnel_conversion(*_five(spark, data_dir))


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five steps with capped conversion and drop-off labels."""
    return funnel.funnel_dropoff(*_five(spark, data_dir))


def funnel_capped_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five steps with capped conversion."""
    return funnel.funnel_capped_conversion(*_five(spark, data_dir))


def weakest_funnel_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step losing the largest share of users."""
    return funnel.weakest_funnel_step(*_five(spark, data_dir))


def approx_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five step counts from approximate distinct counting."""
    return funnel.approx_funnel_counts(*_five(spark, data_dir))


def platform_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-step funnel per download platform."""
    t = _t(spark, data_dir)
    flags = user_flags(t.ride_requests, t.reviews)
    return funnel.platform_funnel_conversion(t.app_downloads, t.signups, t.ride_requests,
                                             t.reviews, flags)


# Seven-stage dashboard dataset ----------------------------------------------------------

def _seven(spark, data_dir):
    t = _t(spark, data_dir)
    return t.app_downloads, t.signups, t.ride_requests, t.payments, t.reviews


def funnel_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven stages by platform, age band and download date."""
    return dataset.funnel_dataset(*_seven(spark, data_dir))


def approx_funnel_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard dataset with sketch-based ride counts."""
    return dataset.approx_funnel_dataset(*_seven(spark, data_dir))


def seven_stage_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall seven-stage counts with conversion."""
    return dataset.seven_stage_funnel_conversion(*_seven(spark, data_dir))


def weekly_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download-week cohorts and their later milestones."""
    t = _t(spark, data_dir)
    flags = user_flags(t.ride_requests, None, t.payments)
    return dataset.weekly_cohort_conversion(t.app_downloads, t.signups, flags)


# Platform and age breakdowns ------------------------------------------------------------

def requests_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined request rows per download platform."""
    t = _t(spark, data_dir)
    return segments.requests_by_platform(t.app_downloads, t.signups, t.ride_requests)


def platform_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: downloads, signups, requests, paying finishers and charges."""
    t = _t(spark, data_dir)
    return segments.platform_scorecard(t.app_downloads, t.signups, t.ride_requests, t.payments)


def signups_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup rows per raw age value."""
    return segments.signups_by_age(read_table(spark, data_dir, "signups"))


def age_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per stage and age band."""
    t = _t(spark, data_dir)
    return segments.age_funnel(t.app_downloads, t.signups, user_flags(t.ride_requests, t.reviews))


def age_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts and conversion per age band."""
    t = _t(spark, data_dir)
    return segments.age_conversion(t.app_downloads, t.signups,
                                   user_flags(t.ride_requests, t.reviews))


# Demand by time of day ------------------------------------------------------------------

def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows per hour of day."""
    return demand.hourly_demand(_rides(spark, data_dir))


def daypart_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean hourly requests per part of the day."""
    return demand.daypart_demand(_rides(spark, data_dir))


def hourly_stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: requests, acceptances, finished trips, cancellations and rates."""
    return demand.hourly_stage_rates(_rides(spark, data_dir))


def surge_hour_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest hours of the day."""
    return demand.surge_hour_ranking(_rides(spark, data_dir))


def ride_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper percentiles of trip time."""
    return demand.ride_time_quantiles(_rides(spark, data_dir))


# Missing age bands ----------------------------------------------------------------------

def _cleaned_signups(spark, data_dir) -> DataFrame:
    return impute.sentinel_to_null(read_table(spark, data_dir, "signups"))


def _imputed_signups(spark, data_dir) -> DataFrame:
    return impute.random_imputation(_cleaned_signups(spark, data_dir), "age_range", "user_id",
                                    seed=impute.DEFAULT_SEED)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing age bands of signups before sentinels are cleaned."""
    return impute.missing_profile(read_table(spark, data_dir, "signups"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups with missing tokens and the ``Unknown`` sentinel as null age."""
    return _cleaned_signups(spark, data_dir).select("user_id", "session_id", "signup_ts",
                                                    "age_range")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each known age band among signup rows."""
    return impute.category_distribution(_cleaned_signups(spark, data_dir))


def random_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups with missing age bands filled by a seeded draw."""
    return _imputed_signups(spark, data_dir).select("user_id", "age_range", "age_range_imputed")


def imputed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per imputed age band, most frequent first."""
    return impute.imputed_value_counts(_imputed_signups(spark, data_dir))


def imputed_age_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel of distinct users per imputed age band."""
    t = _t(spark, data_dir)
    imputed = impute.random_imputation(impute.sentinel_to_null(t.signups))
    return impute.imputed_age_funnel(imputed, user_flags(t.ride_requests, t.reviews))


# Review sentiment -----------------------------------------------------------------------

def _scored_reviews(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return sentiment.score_reviews(t.reviews, t.review_lexicon)


def prepare_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with their text made plain, a missing text becoming ``nan``."""
    return sentiment.prepare_review_text(read_table(spark, data_dir, "reviews"))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity of every review row."""
    return _scored_reviews(spark, data_dir).select("review_id", "ride_id", "sentiment")


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of review scores."""
    return distribution.histogram(_scored_reviews(spark, data_dir), "sentiment")


def sentiment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of review scores on a 200-point grid."""
    return distribution.kernel_density(_scored_reviews(spark, data_dir), "sentiment")


def sentiment_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean score and positive and negative shares per star rating."""
    return sentiment.sentiment_vs_rating(_scored_reviews(spark, data_dir))


def sentiment_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean score per reviewer age value."""
    t = _t(spark, data_dir)
    scored = sentiment.score_reviews(t.reviews, t.review_lexicon)
    return sentiment.sentiment_by_age_band(scored, t.signups)


# Sources and sinks ----------------------------------------------------------------------

RIDE_COLUMNS = ("ride_id", "user_id", "request_ts", "accept_ts", "pickup_ts", "dropoff_ts",
                "cancel_ts")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride request table under its declared schema, extra columns dropped."""
    return conform_table(spark.read.parquet(table_path(data_dir, "ride_requests")),
                         "ride_requests")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` ride request rows under a total ordering of all columns."""
    rides = read_table(spark, data_dir, "ride_requests")
    return rides.orderBy(*[F.asc_nulls_first(c) for c in RIDE_COLUMNS]).limit(n)


def dataset_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the funnel dataset partitioned by download date and read it back.

    ``target`` defaults to a fresh folder under the session's checkpoint root.
    """
    payload = dataset.funnel_dataset(*_seven(spark, data_dir), ordered=False)
    path = target or new_work_dir(spark, "funnel-dataset")
    write_partitioned(payload, path, "download_dt")
    return read_partitioned(spark, path, payload.schema)


# Reference SQL of the source and sink queries.
TABLE_SCAN_SQL = """
SELECT ride_id, user_id, request_ts, accept_ts, pickup_ts, dropoff_ts, cancel_ts FROM ride_requests"""
PREVIEW_ROWS_SQL = """
SELECT ride_id, user_id, request_ts, accept_ts, pickup_ts, dropoff_ts, cancel_ts FROM ride_requests
ORDER BY ride_id NULLS FIRST, user_id NULLS FIRST, request_ts NULLS FIRST, accept_ts NULLS FIRST,
         pickup_ts NULLS FIRST, dropoff_ts NULLS FIRST, cancel_ts NULLS FIRST
LIMIT 5"""
DATASET_EXPORT_SQL = dataset.FUNNEL_DATASET_SQL


# Jobs that publish files ----------------------------------------------------------------
# Each writes to a fresh folder under the session's checkpoint root and returns
# the published rows as read back.

def funnel_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel dataset, published partitioned by download date."""
    return jobs.funnel_dashboard_export(spark, data_dir, new_work_dir(spark, "dashboard"))


def age_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled, cleaned and imputed signup age bands, published."""
    return jobs.age_imputation_job(spark, data_dir, new_work_dir(spark, "age-imputation"))


def review_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores with their histogram and density, published."""
    return jobs.review_sentiment_job(spark, data_dir, new_work_dir(spark, "review-sentiment"))


def funnel_tables_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated clean tables and quarantined rows, with per-table counts."""
    return jobs.funnel_tables_ingest(spark, data_dir, new_work_dir(spark, "ingest"))


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides matched with their charges, with open cases published apart."""
    return jobs.payment_reconciliation_job(spark, data_dir, new_work_dir(spark, "reconciliation"))


def rider_journey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every signed-up user got, published by furthest stage."""
    return jobs.rider_journey_job(spark, data_dir, new_work_dir(spark, "journeys"))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request forecasts of the last four weeks, learned from earlier ones."""
    return jobs.demand_forecast_job(spark, data_dir, new_work_dir(spark, "forecast"))


def ab_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions of new users under two app variants."""
    return jobs.ab_test_job(spark, data_dir, new_work_dir(spark, "ab-test"))


def rider_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each rider returned in the last four weeks, learned from earlier ones."""
    return jobs.rider_return_job(spark, data_dir, new_work_dir(spark, "returns"))


def rider_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders in four segments by rides, spending and recency."""
    return jobs.rider_segments_job(spark, data_dir, new_work_dir(spark, "segments"))


def ride_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per ride, upserted into a ride table."""
    path = new_work_dir(spark, "rides")
    snapshot.upsert_rides(read_table(spark, data_dir, "ride_requests"), path)
    return snapshot.read_ride_table(spark, path)


# Rating model ---------------------------------------------------------------------------

def rating_from_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings learned from review text, predicted for the held-out reviews."""
    return rating.rating_from_review_text(read_table(spark, data_dir, "reviews"))


# Retention ------------------------------------------------------------------------------

def repeat_rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ride activity of each signup-week cohort."""
    return retention.repeat_rider_retention(read_table(spark, data_dir, "signups"),
                                            read_table(spark, data_dir, "ride_requests"))


def cancellation_by_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation share by minutes waited for acceptance."""
    return demand.cancellation_by_wait_time(read_table(spark, data_dir, "ride_requests"))


def acceptance_wait_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests and wait percentiles per hour of request."""
    return demand.acceptance_wait_by_hour(read_table(spark, data_dir, "ride_requests"))


def time_to_first_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quickly new users request a ride, per signup week and platform."""
    t = _t(spark, data_dir)
    return retention.time_to_first_ride(t.app_downloads, t.signups, t.ride_requests)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per weekday and hour."""
    return demand.weekday_hour_demand(_rides(spark, data_dir))


def acceptance_to_ride_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rides that never took place, per platform and hour."""
    t = _t(spark, data_dir)
    return demand.acceptance_to_ride_loss(t.app_downloads, t.signups, t.ride_requests)


# Revenue and complaints -----------------------------------------------------------------

def platform_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved revenue per download by months since download, per platform and download month."""
    t = _t(spark, data_dir)
    return charges.platform_revenue_curve(t.app_downloads, t.signups, t.ride_requests, t.payments)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs with their share of low-rated and of high-rated reviews."""
    return terms.complaint_terms(read_table(spark, data_dir, "reviews"))


def first_ride_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per number of requests until their first finished ride."""
    return attempts.first_ride_attempts(_rides(spark, data_dir))

"""What charges say about rides and downloads: reconciliation and revenue over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridefunnel.functions.ratios import exact_money
from ridefunnel.functions.scalars import attach_one_row
from ridefunnel.operators.users import APPROVED

SETTLED = "settled"


def charges_per_ride(payments: DataFrame) -> DataFrame:
    """``ride_id``, ``approved_charges``, ``other_charges`` and ``approved_usd``, each transaction counted once.

    Transactions are made distinct before they are counted per ride, so a ride with
    very many charges is counted in parts.
    """
    once = payments.where("ride_id is not null").groupBy("ride_id", "transaction_id").agg(
        F.coalesce(F.bool_or(F.col("charge_status") == APPROVED), F.lit(False)).alias("approved"),
        F.max(exact_money("purchase_amount_usd")).alias("usd"))
    return once.groupBy("ride_id").agg(
        F.count_if("approved").alias("approved_charges"), F.count_if(~F.col("approved")).alias("other_charges"),
        F.coalesce(F.sum(F.when(F.col("approved"), F.col("usd"))), F.lit(0)).alias("approved_usd"))


def reconcile_payments(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Every ride that is finished or has an approved charge, and whether the two agree.

    ``status`` is ``unpaid`` (no approved charge), ``unknown_ride`` (charged, but never
    requested), ``unfinished_ride`` (charged without a drop-off), ``charged_again``
    (more than one approved charge) or ``settled``.
    """
    requested = rides.where("ride_id is not null").groupBy("ride_id").agg(
        F.bool_or(F.col("dropoff_ts").isNotNull()).alias("finished"))
    both = requested.join(charges_per_ride(payments), "ride_id", "full").withColumns(
        {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("approved_charges", "other_charges")})
    status = (F.when(F.col("approved_charges") == 0, "unpaid").when(F.col("finished").isNull(), "unknown_ride")
              .when(~F.col("finished"), "unfinished_ride").when(F.col("approved_charges") > 1, "charged_again")
              .otherwise(SETTLED))
    return both.where("finished or approved_charges > 0").select(
        "ride_id", "approved_charges", "other_charges",
        F.coalesce(F.col("approved_usd").cast("double"), F.lit(0.0)).alias("approved_usd"), status.alias("status"))


def status_totals(reconciled: DataFrame) -> DataFrame:
    """Rides and approved dollars per status."""
    return reconciled.groupBy("status").agg(F.count("*").alias("rides"), F.sum(exact_money("approved_usd")).cast(
        "double").alias("approved_usd"))


def _months(later: str, earlier: str) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def platform_revenue_curve(downloads: DataFrame, signups: DataFrame, rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved revenue per download, summed up month by month since the month of download, per platform.

    Platform and download month make a cohort.  A charge belongs to each cohort that
    its ride's users signed up from, and counts once there however many links lead to
    it.  Charges of rides with a single user, nearly all, are summed per user and
    month before they meet the users' downloads; only the others are followed link
    by link.  Every cohort has a row for each month up to that of the latest approved
    charge; earlier charges than the download count in its first month.
    """
    cohort = ["platform", "download_month"]
    month = lambda ts: F.trunc(F.to_date(ts), "month")
    installed = downloads.where("app_download_key is not null and download_ts is not null").select(
        "app_download_key", "platform", month("download_ts").alias("download_month")).distinct()
    cohorts = signups.where("user_id is not null").select("user_id", F.col("session_id").alias("app_download_key")).join(
        installed, "app_download_key").select("user_id", *cohort).distinct()

    charges = payments.where((F.col("charge_status") == APPROVED) & F.col("transaction_ts").isNotNull()).groupBy(
        "transaction_id", "ride_id").agg(F.max(exact_money("purchase_amount_usd")).alias("usd"),
                                         month(F.max("transaction_ts")).alias("month"))
    paid = charges.groupBy("ride_id", "month").agg(F.sum("usd").alias("usd"))
    links = rides.where("user_id is not null").select("ride_id", "user_id")
    users = links.groupBy("ride_id").agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("other"))
    alone = paid.join(users.where("user_id = other"), "ride_id").groupBy("user_id", "month").agg(
        F.sum("usd").alias("usd")).join(cohorts, "user_id")
    shared = links.join(users.where("user_id != other").select("ride_id"), "ride_id").distinct().join(
        cohorts, "user_id").select("ride_id", *cohort).distinct().join(paid, "ride_id")
    revenue = alone.select(*cohort, "month", "usd").union(shared.select(*cohort, "month", "usd")).groupBy(
        *cohort, F.greatest(_months("month", "download_month"), F.lit(0)).alias("months_since")).agg(F.sum("usd").alias("usd"))

    sizes = attach_one_row(installed.groupBy(*cohort).agg(F.count("*").alias("downloads")),
                           charges.agg(F.max("month").alias("latest")))
    calendar = sizes.where("latest >= download_month").select(
        *cohort, F.explode(F.sequence(F.lit(0), _months("latest", "download_month"))).alias("months_since"), "downloads")
    monthly = calendar.unionByName(revenue, allowMissingColumns=True).groupBy(*cohort, "months_since").agg(
        F.max("downloads").alias("downloads"), F.coalesce(F.sum("usd"), F.lit(0)).alias("usd")).where("downloads is not null")
    so_far = F.sum("usd").over(Window.partitionBy(*cohort).orderBy("months_since")).cast("double")
    return monthly.withColumn("revenue_usd", so_far).select(
        *cohort, "months_since", "downloads", "revenue_usd", (F.col("revenue_usd") / F.col("downloads")).alias(
            "revenue_per_download"))


# Reference SQL, written from one row per link.
PAYMENT_RECONCILIATION_SQL = """
WITH c AS (SELECT DISTINCT transaction_id, ride_id, purchase_amount_usd, COALESCE(charge_status = 'Approved', FALSE) AS ok
           FROM payments),
p AS (SELECT ride_id, COUNT(*) FILTER (WHERE ok) AS approved_charges, COUNT(*) FILTER (WHERE NOT ok) AS other_charges,
             COALESCE(SUM(purchase_amount_usd::DECIMAL(18,6)) FILTER (WHERE ok), 0)::DOUBLE AS approved_usd
      FROM c GROUP BY ride_id),
r AS (SELECT ride_id, COUNT(dropoff_ts) > 0 AS finished FROM ride_requests GROUP BY ride_id)
SELECT ride_id, COALESCE(approved_charges, 0) AS approved_charges, COALESCE(other_charges, 0) AS other_charges,
       COALESCE(approved_usd, 0) AS approved_usd,
       CASE WHEN COALESCE(approved_charges, 0) = 0 THEN 'unpaid' WHEN finished IS NULL THEN 'unknown_ride'
            WHEN NOT finished THEN 'unfinished_ride' WHEN approved_charges > 1 THEN 'charged_again' ELSE 'settled' END AS status
FROM r FULL JOIN p USING (ride_id) WHERE finished OR approved_charges > 0"""
PLATFORM_REVENUE_CURVE_SQL = """
WITH d AS (SELECT DISTINCT app_download_key, platform, date_trunc('month', download_ts)::DATE AS download_month
           FROM app_downloads WHERE download_ts IS NOT NULL),
c AS (SELECT DISTINCT transaction_id, ride_id, transaction_ts, purchase_amount_usd FROM payments
      WHERE charge_status = 'Approved'),
l AS (SELECT DISTINCT platform, download_month, transaction_id, transaction_ts, purchase_amount_usd
      FROM d JOIN signups ON session_id = app_download_key JOIN ride_requests USING (user_id) JOIN c USING (ride_id)),
n AS (SELECT platform, download_month, COUNT(*) AS downloads FROM d GROUP BY ALL),
g AS (SELECT *, UNNEST(generate_series(0, datediff('month', download_month, (SELECT MAX(transaction_ts) FROM c)::DATE)))::INTEGER
        AS months_since FROM n),
s AS (SELECT g.platform, g.download_month, months_since, downloads,
             COALESCE(SUM(purchase_amount_usd::DECIMAL(18,6)), 0)::DOUBLE AS revenue_usd
      FROM g LEFT JOIN l ON l.platform IS NOT DISTINCT FROM g.platform AND l.download_month = g.download_month
        AND transaction_ts < g.download_month + (months_since + 1) * INTERVAL 1 MONTH
      GROUP BY ALL)
SELECT *, revenue_usd / downloads AS revenue_per_download FROM s"""

"""Keep the published funnel dataset current as new rows arrive.

Distinct counts are not additive, so an increment cannot be summed into the
published counts.  Instead the refresh finds the download dates that the new
rows can change and recomputes those dates in full, over all rows:

* a new download changes its own date;
* a new signup changes the date of the download it matches
  (``session_id = app_download_key``) and the dates of its user's downloads;
* a new ride or review changes the dates of its user's downloads;
* a new charge changes the dates of its ride's user's downloads.

Only the downloads of touched dates enter the recomputation, where rides and
reviews are reduced to one row per user before they meet them, and only those
dates' partitions are rewritten (dynamic partition overwrite).  Untouched dates
keep their files.  The recomputation is deterministic, so a refresh interrupted
and run again with the same rows leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefunnel.operators import dataset
from ridefunnel.session import new_work_dir
from ridefunnel.sources.export import read_partitioned, write_partitioned

TABLES = ("app_downloads", "signups", "ride_requests", "payments", "reviews")


def touched_download_dates(full: dict[str, DataFrame], increment: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``download_dt`` values (null included) that rows of ``increment`` reach."""
    downloads = full["app_downloads"].select(
        "app_download_key", F.to_date("download_ts").alias("download_dt"))
    user_keys = (full["signups"].where(F.col("user_id").isNotNull())
                 .select("user_id", F.col("session_id").alias("app_download_key")))
    ride_users = full["ride_requests"].select("ride_id", "user_id").where(F.col("user_id").isNotNull())

    new_keys = increment["app_downloads"].select("app_download_key")
    from_signups = increment["signups"].select(F.col("session_id").alias("app_download_key"))
    users = (increment["ride_requests"].select("user_id")
             .unionByName(increment["signups"].select("user_id"))
             .unionByName(increment["reviews"].select("user_id"))
             .unionByName(increment["payments"].select("ride_id").join(ride_users, "ride_id")
                          .select("user_id"))
             .where(F.col("user_id").isNotNull()).distinct())
    from_users = users.join(user_keys, "user_id").select("app_download_key")
    keys = new_keys.unionByName(from_signups).unionByName(from_users) \
        .where(F.col("app_download_key").isNotNull()).distinct()
    return downloads.join(keys, "app_download_key", "left_semi").select("download_dt").distinct()


def recompute_dates(full: dict[str, DataFrame], dates: DataFrame) -> DataFrame:
    """Funnel dataset rows of the given download dates, computed over all rows."""
    d = full["app_downloads"].withColumn("__dt", F.to_date("download_ts"))
    # Null-safe, so downloads without a time are refreshed when the null date is touched.
    in_dates = d.alias("d").join(dates.alias("t"), F.col("d.__dt").eqNullSafe(F.col("t.download_dt")),
                                 "left_semi").drop("__dt")
    return dataset.funnel_dataset(in_dates, *[full[name] for name in TABLES[1:]], ordered=False)


def refresh_funnel_dataset(full: dict[str, DataFrame], increment: dict[str, DataFrame],
                           path: str) -> DataFrame:
    """Rewrite the partitions of the dataset at ``path`` that ``increment`` touches.

    ``full`` holds every row of the five tables (earlier rows and the
    increment); ``increment`` holds only the new rows.  Returns the whole
    dataset as read back.
    """
    spark = full["app_downloads"].sparkSession
    # The recomputation uses the dates in several places; stored, they are found once, and the planner sees how few they are.
    dates, found = touched_download_dates(full, increment), new_work_dir(spark, "touched-dates")
    dates.write.parquet(found)
    rows = recompute_dates(full, spark.read.schema(dates.schema).parquet(found))
    write_partitioned(rows, path, "download_dt", replace_all=False)
    return read_partitioned(spark, path, rows.schema)


def publish_funnel_dataset(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the whole dataset at ``path``, replacing any earlier content."""
    rows = dataset.funnel_dataset(*[tables[n] for n in TABLES], ordered=False)
    write_partitioned(rows, path, "download_dt")
    return read_partitioned(tables["app_downloads"].sparkSession, path, rows.schema)

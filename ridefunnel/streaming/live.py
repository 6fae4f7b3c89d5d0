"""Structured Streaming jobs that keep funnel numbers current as rows arrive.

Every job takes a streaming DataFrame, a sink folder and a checkpoint folder,
and returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.
Progress (source offsets) and aggregation state live in the checkpoint, so a
stopped or failed job started again with the same checkpoint resumes where it
stopped, without gaps or double counting; a new checkpoint needs a new sink.
Each sink is exactly-once:

* the live funnel and review scores append through per-batch writes that a
  replayed batch overwrites with identical rows;
* hourly demand keeps 24 counters in state and writes them by turns to one of
  two folders, so that the last complete result stays readable meanwhile;
* approved revenue keeps one state row per (day, ride) and upserts the changed
  ones into a day-partitioned table, rewriting only the days a batch touches.

No job uses a watermark: late rows are counted however late they arrive,
so state is kept for every key.  On a cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
large state lives on local disk rather than executor heap.

Reader functions turn each sink back into the result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridefunnel.functions.text import Lexicon
from ridefunnel.operators import sentiment
from ridefunnel.operators.funnel import FIVE_STEPS
from ridefunnel.operators.users import APPROVED
from ridefunnel.session import new_work_dir
from ridefunnel.sources.tables import conform
from ridefunnel.sources.upsert import merge_partitions, table_exists


def read_table_stream(spark: SparkSession, path: str, name: str, stored_schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` as table ``name`` with its declared columns."""
    reader = spark.readStream.schema(stored_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), name)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# Hourly demand ------------------------------------------------------------------------------

def hourly_demand_stream(rides: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Ride requests per hour of day, every row counted however late it arrives."""
    counts = rides.groupBy(F.hour("request_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("request_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{sink}/turn={batch_id % 2}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def read_hourly_demand(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count of each hour: counts only grow, so it is the larger of the two written by turns."""
    written = spark.read.schema("hour_of_day int, request_count bigint").option("ignoreMissingFiles", "true").parquet(sink)
    return (written.groupBy("hour_of_day").agg(F.max("request_count").alias("request_count"))
            .orderBy(F.asc_nulls_last("hour_of_day")))


# Approved revenue ---------------------------------------------------------------------------

def approved_revenue_stream(payments: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Per day and ride: approved charges and their amount, upserted into a day-partitioned table.

    State holds the running totals of each (day, ride); update mode emits the
    new totals of the keys a batch changed, and the upsert replaces those keys'
    rows.  Replacing with absolute totals makes a replayed batch harmless.
    """
    approved = payments.where(F.col("charge_status") == F.lit(APPROVED))
    per_ride = approved.groupBy(F.to_date("transaction_ts").alias("charge_date"), "ride_id").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("purchase_amount_usd").alias("usd"))
    keys = ["charge_date", "ride_id"]

    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        kept = old.alias("o").join(
            new.alias("n"),
            [F.col("o.charge_date") == F.col("n.charge_date"),
             F.col("o.ride_id").eqNullSafe(F.col("n.ride_id"))], "left_anti")
        return kept.unionByName(new)

    session = payments.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A stateful stream runs its batches without adaptive execution, so the merge reads
        # the new totals back in the session that started the stream.
        changed = batch.select(*keys, "charges", "usd")
        path = new_work_dir(session, "changed")
        changed.repartition(session.sparkContext.defaultParallelism).write.parquet(path)
        merge_partitions(session.read.schema(changed.schema).parquet(path), sink, "charge_date", combine)

    writer = per_ride.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def read_approved_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """Approved charges, rides and dollars per day; none before the first approved charge arrives."""
    schema = "charge_date date, ride_id bigint, charges bigint, usd double"
    stored = spark.read.schema(schema).parquet(sink) if table_exists(spark, sink) else spark.createDataFrame([], schema)
    return (stored.groupBy("charge_date").agg(
        F.sum("charges").cast("bigint").alias("approved_charges"),
        F.count(F.lit(1)).cast("bigint").alias("approved_rides"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("approved_usd"))
        .orderBy("charge_date"))


# Live five-step funnel ----------------------------------------------------------------------

def live_funnel_stream(downloads: DataFrame, signups: DataFrame, rides: DataFrame,
                       reviews: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """The ids seen at each step; counting distinct ones per step gives exact counts.

    Rows are grouped by (step, id), which Spark reduces before the shuffle, so a
    very active account sends one row from each task and not one for each ride.
    State keeps the time of the batch that saw an id first, and only that batch
    appends the id, so the table grows with the ids and not with their activity.
    A clock set back can repeat an id, which is counted once when the table is read.
    """
    d = downloads.select(F.lit(FIVE_STEPS[0]).alias("step"),
                         F.col("app_download_key").cast("string").alias("id"))
    s = signups.select(F.lit(FIVE_STEPS[1]).alias("step"), F.col("user_id").cast("string").alias("id"))
    r = rides.select(F.explode(F.array(
        F.struct(F.lit(FIVE_STEPS[2]).alias("step"), F.col("user_id").cast("string").alias("id")),
        F.struct(F.when(F.col("dropoff_ts").isNotNull(), F.lit(FIVE_STEPS[3])).alias("step"),
                 F.col("user_id").cast("string").alias("id")))).alias("e")).select("e.*")
    v = reviews.select(F.lit(FIVE_STEPS[4]).alias("step"), F.col("user_id").cast("string").alias("id"))
    # In a stream the current time is that of the batch, also when the batch is run again.
    now = F.unix_millis(F.current_timestamp())
    seen = (d.unionByName(s).unionByName(r).unionByName(v)
            .where(F.col("step").isNotNull() & F.col("id").isNotNull())
            .withColumn("now", now)
            .groupBy("step", "id").agg(F.min("now").alias("first_seen")).where(F.col("first_seen") == now))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("step", "id").write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    writer = seen.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def read_live_funnel(spark: SparkSession, sink: str) -> DataFrame:
    steps = spark.createDataFrame([(i, s) for i, s in enumerate(FIVE_STEPS)], "rank int, step string")
    try:
        seen = spark.read.parquet(sink).select("step", "id")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        seen = spark.createDataFrame([], "step string, id string")
    counts = seen.groupBy("step").agg(F.count_distinct("id").alias("count"))
    return (steps.join(counts, "step", "left")
            .select("step", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "rank")
            .orderBy("rank").drop("rank"))


# Review scoring -----------------------------------------------------------------------------

def review_sentiment_stream(reviews: DataFrame, lexicon_df: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Score each arriving review and append it to the scored table.

    A review's score depends only on its own text, so every micro-batch is
    scored on its own.  The word list is loaded once; a batch replayed after a
    failure rewrites its own folder with the same rows.
    """
    lexicon = Lexicon.load(lexicon_df)

    def publish(batch: DataFrame, batch_id: int) -> None:
        scored = sentiment.score_with_lexicon(batch, lexicon)
        (scored.select("review_id", "ride_id", "user_id", "rating", "sentiment")
         .write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}")))

    writer = reviews.writeStream.outputMode("append").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def read_review_sentiment(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("review_id", "sentiment")

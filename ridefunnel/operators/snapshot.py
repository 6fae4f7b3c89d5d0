"""Fold ride snapshots into one current row per ride and keep them in a table of runs.

A ride is reported several times as it progresses (requested, accepted,
picked up, dropped off or cancelled), and some feeds repeat rows.  Every
column of a ride only ever moves from null to a value, so the current row of a
ride is the greatest non-null value of each column over its rows.  Taking the
greatest value is associative, commutative and idempotent: the folded row
does not depend on row order, on how rows are split into batches, or on
merging a batch twice.

The ride table is a folder of runs.  A batch is folded and appended as a new run,
so a small batch costs a small write however large the table is, and readers fold
the runs together.  Compaction now and then writes neighbouring runs of similar
size as one, which replaces them for readers.  Run ``7-9`` holds batches 7 to 9 and
stands for run 7, run 8 and so on.  Nothing is overwritten or deleted, so readers are
never disturbed; :func:`replaced_runs` names the folders that can go.  There may be
many readers, but one writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefunnel.sources.tables import SCHEMAS
from ridefunnel.sources.upsert import table_exists

RIDE_COLUMNS = ("ride_id", "user_id", "request_ts", "accept_ts", "pickup_ts", "dropoff_ts",
                "cancel_ts")


def fold_snapshots(rides: DataFrame) -> DataFrame:
    """One row per non-null ``ride_id``: the greatest non-null value of every other column."""
    values = [c for c in RIDE_COLUMNS if c != "ride_id"]
    return (rides.where(F.col("ride_id").isNotNull())
            .groupBy("ride_id").agg(*[F.max(c).alias(c) for c in values]))


@dataclass(frozen=True)
class Run:
    """Folded rows of the batches ``first`` to ``last``."""

    path: str
    first: int
    last: int
    size: int
    complete: bool

    def covers(self, other: Run) -> bool:
        return self != other and self.complete and self.first <= other.first and other.last <= self.last


def _runs(spark: SparkSession, path: str) -> list[Run]:
    """All runs of a table, in order; one that was not written to its end is marked as such."""
    if not table_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files, runs = folder.getFileSystem(spark._jsc.hadoopConfiguration()), []
    for status in files.listStatus(folder):
        own = status.getPath()
        first, last = own.getName().split("-")
        runs.append(Run(f"{path}/{own.getName()}", int(first), int(last), files.getContentSummary(own).getLength(),
                        table_exists(spark, f"{path}/{own.getName()}/_SUCCESS")))
    return sorted(runs, key=lambda run: run.first)


def _current(runs: list[Run]) -> list[Run]:
    return [run for run in runs if run.complete and not any(other.covers(run) for other in runs)]


def replaced_runs(spark: SparkSession, path: str) -> list[str]:
    """Folders of runs that a compacted run stands for; they can be deleted once no reader uses them."""
    runs = _runs(spark, path)
    return [run.path for run in runs if any(other.covers(run) for other in runs)]


def _folded(spark: SparkSession, runs: list[Run]) -> DataFrame:
    schema = SCHEMAS["ride_requests"]
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[run.path for run in runs]).select(*RIDE_COLUMNS)
    return rows if len(runs) == 1 else fold_snapshots(rows)


def read_ride_table(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every ride in the table at ``path``; a missing table has none."""
    return _folded(spark, _current(_runs(spark, path)))


def upsert_rides(batch: DataFrame, path: str) -> None:
    """Merge the snapshot rows of ``batch`` into the ride table at ``path``, as a run of its own."""
    number = max((run.last for run in _runs(batch.sparkSession, path)), default=0) + 1
    fold_snapshots(batch.select(*RIDE_COLUMNS)).write.parquet(f"{path}/{number}-{number}")


def compact_rides(spark: SparkSession, path: str) -> None:
    """Write the latest runs as one, as far back as each run is no larger than all later ones together.

    Runs therefore at least double in size from one to the next, which keeps their
    number small, while a ride is rewritten only a few times.
    """
    *older, latest = _current(_runs(spark, path)) or [None]
    taken = [latest]
    while older and older[-1].size <= sum(run.size for run in taken):
        taken.append(older.pop())
    if len(taken) > 1:
        _folded(spark, taken).write.parquet(f"{path}/{taken[-1].first}-{latest.last}")


# Reference SQL: the current row of every ride.
RIDE_SNAPSHOT_MERGE_SQL = """
SELECT ride_id, MAX(user_id) AS user_id, MAX(request_ts)::TIMESTAMP AS request_ts,
       MAX(accept_ts)::TIMESTAMP AS accept_ts, MAX(pickup_ts)::TIMESTAMP AS pickup_ts,
       MAX(dropoff_ts)::TIMESTAMP AS dropoff_ts, MAX(cancel_ts)::TIMESTAMP AS cancel_ts
FROM ride_requests WHERE ride_id IS NOT NULL GROUP BY ride_id"""

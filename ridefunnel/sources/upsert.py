"""Merge new rows into a partitioned Parquet table, rewriting only the partitions they touch.

The caller supplies ``combine(old, new)``, which returns the merged rows of the
touched partitions.  The new rows are checkpointed first, so that they are computed
once.  Their partition values, one for each folder to rewrite, then select the old
rows as plain values, so only those folders are read.  The merged rows are checkpointed into the shared checkpoint folder before the
write, because the write replaces the files they were read from; the write
then uses dynamic partition overwrite, so untouched partitions keep their
files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefunnel.session import checkpoint_root


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder exists at ``path``.

    A partitioned overwrite leaves no success marker at the table root, so the
    folder itself is the test.  A folder left by an interrupted first write is
    read and merged like any other: the merges are idempotent.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def write_dynamic(df: DataFrame, path: str, partition_col: str, folders: int) -> None:
    """Overwrite only the partitions of ``path`` present in ``df``, of which there are about ``folders``.

    Most of the time goes into making files, so each folder gets one, and as many tasks as folders write them.
    """
    (df.repartition(folders, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def merge_partitions(new: DataFrame, path: str, partition_col: str,
                     combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``new`` into the table at ``path`` partition by partition.

    ``combine(old, new)`` receives the stored rows of the touched partitions
    (with the same columns as ``new``) and returns the rows to keep there.  On
    first use the table is created from ``combine`` applied to no old rows.
    """
    spark = new.sparkSession
    checkpoint_root(spark)
    new = new.checkpoint()
    touched = [row[0] for row in new.select(partition_col).distinct().collect()]
    if not touched:
        return
    merged = combine(stored_partitions(spark, path, new.schema, partition_col, touched), new)
    write_dynamic(merged.select(*new.columns).checkpoint(), path, partition_col, len(touched))


def stored_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, values: list) -> DataFrame:
    """The stored rows with one of these partition values, null being one; a missing table has none."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    wanted = F.col(partition_col).isin([value for value in values if value is not None])
    if None in values:
        wanted |= F.col(partition_col).isNull()
    return spark.read.schema(schema).parquet(path).where(wanted).select(*schema.names)

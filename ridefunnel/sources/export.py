"""Publishing a result as a partitioned Parquet dataset and reading it back.

A dashboard reads the funnel dataset by download date, so the files are laid
out one folder per date (null dates in the default partition).  Writing uses
dynamic partition overwrite: a full write replaces the whole dataset, and a
write of a few dates replaces only those dates' folders, which is what an
incremental refresh needs.  Rows are clustered by the partition column before
the write (a ``rebalance`` hint) so that each task writes to few folders
instead of every one; adaptive execution splits a partition value holding a
very large share of the rows across several tasks and merges small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, partition_col: str,
                      replace_all: bool = True) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_col``.

    With ``replace_all`` every earlier file under ``path`` is replaced;
    otherwise only the partitions present in ``df`` are replaced and the
    others are kept.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset written by :func:`write_partitioned` with its original column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])

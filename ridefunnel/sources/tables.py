"""Declared schemas of the funnel tables and a validating reader.

The raw tables are stored as Parquet, one dataset per table.  Reading a table
checks that every declared column is present with a compatible type, casts it
to the declared type and drops columns the funnel does not use, so the rest of
the library can rely on names and types.  Column pruning and filters written
later in a query still reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "app_downloads": T.StructType([
        T.StructField("app_download_key", STR),
        T.StructField("platform", STR),
        T.StructField("download_ts", TS),
    ]),
    "signups": T.StructType([
        T.StructField("user_id", LONG),
        T.StructField("session_id", STR),
        T.StructField("signup_ts", TS),
        T.StructField("age_range", STR),
    ]),
    "ride_requests": T.StructType([
        T.StructField("ride_id", LONG),
        T.StructField("user_id", LONG),
        T.StructField("request_ts", TS),
        T.StructField("accept_ts", TS),
        T.StructField("pickup_ts", TS),
        T.StructField("dropoff_ts", TS),
        T.StructField("cancel_ts", TS),
    ]),
    "payments": T.StructType([
        T.StructField("transaction_id", LONG),
        T.StructField("ride_id", LONG),
        T.StructField("purchase_amount_usd", DBL),
        T.StructField("charge_status", STR),
        T.StructField("transaction_ts", TS),
    ]),
    "reviews": T.StructType([
        T.StructField("review_id", LONG),
        T.StructField("ride_id", LONG),
        T.StructField("user_id", LONG),
        T.StructField("rating", INT),
        T.StructField("review", STR),
    ]),
    "review_lexicon": T.StructType([
        T.StructField("word", STR),
        T.StructField("role", STR),
        T.StructField("weight", INT),
    ]),
}

# Columns a table must carry for the funnel jobs to run; the remaining declared
# columns are optional and read as null when a table lacks them.
REQUIRED: dict[str, tuple[str, ...]] = {
    "app_downloads": ("app_download_key", "platform", "download_ts"),
    "signups": ("user_id", "session_id", "signup_ts", "age_range"),
    "ride_requests": ("ride_id", "user_id", "request_ts", "accept_ts", "pickup_ts",
                      "dropoff_ts", "cancel_ts"),
    "payments": ("ride_id", "purchase_amount_usd", "charge_status"),
    "reviews": ("ride_id", "user_id", "review"),
    "review_lexicon": ("word", "role", "weight"),
}

# Stored types accepted for a declared type; they are widened by a cast.
_WIDENINGS = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.DoubleType: (T.FloatType, T.IntegerType, T.LongType, T.DecimalType),
    T.TimestampNTZType: (T.TimestampType,),
}


class SchemaError(ValueError):
    """A table lacks a required column or stores it with an unusable type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    return isinstance(stored, _WIDENINGS.get(type(declared), ()))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and cast it.

    Raises :class:`SchemaError` naming the first missing or mistyped column.
    Declared columns that are optional and absent are added as typed nulls.
    Other stored columns are dropped.
    """
    schema = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    for col in REQUIRED[name]:
        if col not in stored:
            raise SchemaError(f"table {name} has no column {col}")
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if not _compatible(stored[field.name], field.dataType):
            raise SchemaError(
                f"table {name} column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
        c = F.col(field.name)
        if stored[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def check_columns(df: DataFrame, name: str) -> None:
    """Raise :class:`SchemaError` unless ``df`` has the required columns of a table with exactly their types.

    A timestamp may be stored with or without a zone.
    """
    for col in REQUIRED[name]:
        if col not in df.columns:
            raise SchemaError(f"table {name} has no column {col}")
        stored, declared = df.schema[col].dataType, SCHEMAS[name][col].dataType
        if stored != declared and not (declared == TS and stored == T.TimestampType()):
            raise SchemaError(f"table {name} column {col} is {stored.simpleString()}, "
                              f"expected {declared.simpleString()}")


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location``: ``<location>/<name>.parquet``."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` from ``location`` under its declared schema."""
    return conform(spark.read.parquet(table_path(location, name)), name)


@dataclass(frozen=True)
class FunnelTables:
    """The funnel tables of a folder; each is read under its declared schema when it is asked for."""

    spark: SparkSession
    location: str

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.location, name)


def table_scan(df: DataFrame, name: str) -> DataFrame:
    """Rows of a stored table with exactly its declared columns and types."""
    return conform(df, name)

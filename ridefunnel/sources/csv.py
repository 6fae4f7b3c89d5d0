"""Headed CSV exports of the funnel tables.

Spreadsheet and notebook exports spell a missing value in many ways.  The
reader takes every field as text, turns any of the usual missing-value tokens
into null and then casts to the table's declared type, so ``'None'`` and an
empty field read as null while a word like ``'Unknown'`` is kept.  Quoted
fields may hold commas and doubled quotes.  By default each file is split
across tasks like any other source; a file whose quoted fields hold line
breaks needs ``multi_line=True``, which reads each file in a single task, so
large exports should avoid it (or be converted to Parquet once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefunnel.sources.tables import SCHEMAS, conform

# Field texts read as a missing value (the default missing-value tokens of
# common CSV readers).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Text layout of timestamps in the exports: ISO date and time with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def null_tokens_to_null(col: "F.Column", tokens: tuple[str, ...] = NULL_TOKENS) -> "F.Column":
    """``col`` with any exact missing-value token replaced by null."""
    return F.when(~col.isin(*tokens), col)


def read_csv_table(spark: SparkSession, path: str, name: str,
                   tokens: tuple[str, ...] = NULL_TOKENS, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export of table ``name`` under its declared schema."""
    schema = SCHEMAS[name]
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
           .schema(text_schema).csv(path))
    cols = []
    for f in schema.fields:
        c = null_tokens_to_null(F.col(f.name), tokens)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(F.regexp_replace(c, " ", "T"), F.lit(TIMESTAMP_FORMAT))
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return conform(raw.select(*cols), name)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV export that :func:`read_csv_table` reads back.

    Nulls become empty fields, text is quoted with ``"`` and inner quotes are
    doubled; timestamps are ISO text with microseconds.
    """
    (df.write.mode("overwrite")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))

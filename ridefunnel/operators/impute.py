"""Missing age bands: profiling, sentinel cleaning and seeded imputation.

The draw for a missing band is reproducible and independent of partitioning:
the first 15 hex digits of ``md5('<seed>:<key>')``, read as an integer and
taken modulo ``N`` (the number of rows with a known band), select the band
whose interval of cumulative counts holds it.  Known bands are sorted by
binary text order to lay out the intervals.

The lookup of the band for a draw is an equi-join: the range ``[0, N)`` is cut
into blocks of ``ceil(N / C)`` positions (``C`` bands), each band is listed
for the blocks it overlaps (at most ``2C`` rows in all) and a row joins the
bands of its block.  The blocks are written first, so Spark knows their size
and chooses how to join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridefunnel.functions.scalars import attach_one_row
from ridefunnel.session import checkpoint_root, new_work_dir

# Text values that a CSV reader treats as missing by default (those of pandas'
# ``read_csv``), matched exactly.  The empty string is one of them.
CSV_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# The placeholder a user is shown when they do not state an age band.
UNKNOWN_SENTINEL = "Unknown"
DEFAULT_SEED = 42


def is_missing(col: str, tokens=CSV_MISSING_TOKENS) -> "F.Column":
    """True when the value is null or exactly one of ``tokens``."""
    return F.col(col).isNull() | F.col(col).isin(*tokens)


def missing_profile(df: DataFrame, col: str = "age_range", tokens=CSV_MISSING_TOKENS) -> DataFrame:
    """Count and unrounded percentage of rows whose value is missing; null share on no rows."""
    agg = df.agg(F.count_if(is_missing(col, tokens)).alias("missing_values"),
                 F.count(F.lit(1)).alias("__rows"))
    return agg.select(
        "missing_values",
        F.when(F.col("__rows") > 0, F.col("missing_values") * F.lit(100.0) / F.col("__rows"))
        .alias("missing_values_percentage"))


def sentinel_to_null(df: DataFrame, col: str = "age_range", sentinels=(UNKNOWN_SENTINEL,),
                     tokens=CSV_MISSING_TOKENS) -> DataFrame:
    """Replace missing tokens and the exact sentinel values with null; other values stay."""
    values = tuple(tokens) + tuple(sentinels)
    return df.withColumn(col, F.when(~F.col(col).isin(*values), F.col(col)))


def category_distribution(cleaned: DataFrame, col: str = "age_range") -> DataFrame:
    """``(value, count, probability)`` for each non-null value; probabilities sum to 1."""
    counts = (cleaned.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    # One row per distinct category, so this window without partitioning is small.
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("probability", F.col("count") / total).orderBy("value")


def draw_hash(key: str, seed: int = DEFAULT_SEED) -> "F.Column":
    """The first 15 hex digits of ``md5('<seed>:<key>')`` as a non-negative bigint."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _band_intervals(cleaned: DataFrame, col: str) -> DataFrame:
    counts = (cleaned.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__band"))
              .agg(F.count(F.lit(1)).alias("__n")))
    # One row per distinct band; the running sum orders them by binary text order.
    upto = Window.orderBy("__band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("__hi", F.sum("__n").over(upto))
            .withColumn("__lo", F.col("__hi") - F.col("__n")))


def random_imputation(cleaned: DataFrame, col: str = "age_range", key: str = "user_id",
                      seed: int = DEFAULT_SEED, out_col: str | None = None) -> DataFrame:
    """Add ``<col>_imputed``: the known value, or a seeded draw from the known-value distribution.

    ``cleaned`` must already have missing values as null (see
    :func:`sentinel_to_null`).  Rows with the same key draw the same band.  With
    no known value at all the imputed value stays null.

    The band table (one row per distinct known value) is checkpointed, so the
    input is aggregated once; rows are then read in a single pass and matched
    to the block holding their draw.  Known rows get a block of their own below
    zero, which no band has, and keep their value.
    """
    out_col, spark = out_col or f"{col}_imputed", cleaned.sparkSession
    checkpoint_root(spark)
    bands = _band_intervals(cleaned, col).checkpoint()
    params = bands.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("__total"),
                       F.count(F.lit(1)).alias("__bands"))
    params = params.withColumn(
        "__block", F.expr("greatest(1, (__total + greatest(__bands, 1) - 1) div greatest(__bands, 1))"))
    path = new_work_dir(spark, "bands")
    attach_one_row(bands, params.select("__block")).select(
        "__band", "__lo", "__hi",
        F.explode(F.expr("sequence(__lo div __block, (__hi - 1) div __block)")).alias("__blk")).write.parquet(path)

    rows = attach_one_row(cleaned, params).withColumn("__pos", F.when(
        F.col(col).isNull() & (F.col("__total") > 0), F.pmod(draw_hash(key, seed), F.col("__total"))))
    m = rows.withColumn("__blk", F.coalesce(
        F.expr("__pos div __block"), -1 - F.pmod(F.xxhash64(key), F.lit(2**31)))).alias("m")
    b = spark.read.parquet(path).alias("b")
    cond = ((F.col("m.__blk") == F.col("b.__blk")) & (F.col("m.__pos") >= F.col("b.__lo"))
            & (F.col("m.__pos") < F.col("b.__hi")))
    return m.join(b, cond, "left").select(
        *[F.col(f"m.`{c}`") for c in cleaned.columns],
        F.coalesce(F.col(f"m.`{col}`"), F.col("b.__band")).alias(out_col))


def imputed_value_counts(imputed: DataFrame, col: str = "age_range_imputed") -> DataFrame:
    """Rows per non-null imputed value, most frequent first, ties by value."""
    return (imputed.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(col)))


def imputed_age_funnel(imputed: DataFrame, user_flags: DataFrame,
                       col: str = "age_range_imputed") -> DataFrame:
    """Per imputed band: distinct signed-up users and how many requested, finished and reviewed.

    A user whose signup rows carry two bands counts under both; signups need no
    matching download.
    """
    users = imputed.where(F.col("user_id").isNotNull()).select(col, "user_id").distinct()
    flagged = users.join(user_flags.select("user_id", "requested", "completed", "reviewed"),
                         "user_id", "left")
    return flagged.groupBy(col).agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(F.coalesce("requested", F.lit(False))).alias("requesters"),
        F.count_if(F.coalesce("completed", F.lit(False))).alias("completers"),
        F.count_if(F.coalesce("reviewed", F.lit(False))).alias("reviewers"),
    ).orderBy(F.asc_nulls_last(col))


# Reference SQL.  The missing-token list, the cleaning and the draw are spelled out.
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_MISSING_TOKENS)
MISSING_PROFILE_SQL = f"""
SELECT COUNT(*) FILTER (WHERE age_range IS NULL OR age_range IN ({_TOKENS_SQL})) AS missing_values,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE
         100.0 * COUNT(*) FILTER (WHERE age_range IS NULL OR age_range IN ({_TOKENS_SQL})) / COUNT(*) END
         AS missing_values_percentage
FROM signups"""
_CLEAN_SQL = f"""
clean AS (SELECT user_id, session_id, signup_ts,
                 CASE WHEN age_range IN ({_TOKENS_SQL}, 'Unknown') THEN NULL ELSE age_range END AS age_range
          FROM signups)"""
SENTINEL_TO_NULL_SQL = f"WITH {_CLEAN_SQL} SELECT user_id, session_id, signup_ts, age_range FROM clean"
CATEGORY_DISTRIBUTION_SQL = f"""
WITH {_CLEAN_SQL}
SELECT age_range AS value, COUNT(*) AS count,
       COUNT(*) / SUM(COUNT(*)) OVER ()::DOUBLE AS probability
FROM clean WHERE age_range IS NOT NULL GROUP BY age_range ORDER BY value"""
_IMPUTED_SQL = f"""
WITH {_CLEAN_SQL},
bands AS (SELECT age_range AS band, COUNT(*) AS n FROM clean WHERE age_range IS NOT NULL GROUP BY 1),
iv AS (SELECT band, SUM(n) OVER (ORDER BY band COLLATE "binary" ROWS UNBOUNDED PRECEDING) - n AS lo,
              SUM(n) OVER (ORDER BY band COLLATE "binary" ROWS UNBOUNDED PRECEDING) AS hi FROM bands),
total AS (SELECT COALESCE(SUM(n), 0) AS total FROM bands),
drawn AS (SELECT c.*, CASE WHEN c.age_range IS NULL AND t.total > 0 THEN
            ('0x' || substr(md5('42:' || c.user_id::VARCHAR), 1, 15))::BIGINT % t.total END AS pos
          FROM clean c, total t),
imputed AS (SELECT d.user_id, d.age_range,
                   COALESCE(d.age_range, (SELECT band FROM iv WHERE d.pos >= iv.lo AND d.pos < iv.hi))
                     AS age_range_imputed
            FROM drawn d)"""
RANDOM_IMPUTATION_SQL = _IMPUTED_SQL + " SELECT user_id, age_range, age_range_imputed FROM imputed"
IMPUTED_VALUE_COUNTS_SQL = _IMPUTED_SQL + """
SELECT age_range_imputed, COUNT(*) AS count FROM imputed WHERE age_range_imputed IS NOT NULL
GROUP BY 1 ORDER BY count DESC, age_range_imputed"""
IMPUTED_AGE_FUNNEL_SQL = _IMPUTED_SQL + """
, u AS (SELECT DISTINCT age_range_imputed, user_id FROM imputed WHERE user_id IS NOT NULL)
SELECT age_range_imputed, COUNT(*) AS signups,
       COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM ride_requests WHERE user_id IS NOT NULL)) AS requesters,
       COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM ride_requests
                                          WHERE dropoff_ts IS NOT NULL AND user_id IS NOT NULL)) AS completers,
       COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM reviews)) AS reviewers
FROM u GROUP BY 1 ORDER BY 1 NULLS LAST"""

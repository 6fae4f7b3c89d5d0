"""Review text preparation, lexicon scoring and sentiment summaries.

A review's score depends only on its own text, so scoring is a per-row
expression: tokens are extracted with a regular expression and looked up in
maps built from the word list, all inside the JVM.  No shuffle, UDF or Python
worker is involved, and the same expression serves batch and streaming
queries.  The word list is a dictionary and is fetched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefunnel.functions.text import Lexicon, polarity_score, tokens
from ridefunnel.operators.distribution import histogram_sql, kernel_density_sql


class MissingColumnError(ValueError):
    """The input has no column holding the review text."""


def prepare_review_text(df: DataFrame, col: str = "review") -> DataFrame:
    """Fail when ``col`` is absent; otherwise make it text, a missing value becoming ``nan``."""
    if col not in df.columns:
        raise MissingColumnError(f"the input has no column named {col}")
    return df.withColumn(col, F.coalesce(F.col(col).cast("string"), F.lit("nan")))


def score_with_lexicon(df: DataFrame, lexicon: Lexicon, text_col: str = "review",
                       out_col: str = "sentiment") -> DataFrame:
    """Add ``out_col``, the polarity of ``text_col``, scored by a per-row expression."""
    with_tokens = df.withColumn("__tokens", tokens(F.col(text_col)))
    return with_tokens.withColumn(out_col, polarity_score(F.col("__tokens"), lexicon)) \
        .drop("__tokens")


def score_reviews(df: DataFrame, lexicon_df: DataFrame, text_col: str = "review",
                  out_col: str = "sentiment") -> DataFrame:
    """Add the polarity score of every row's text; rows, repeated ones included, are kept."""
    if text_col not in df.columns:
        raise MissingColumnError(f"the input has no column named {text_col}")
    return score_with_lexicon(df, Lexicon.load(lexicon_df), text_col, out_col)


def sentiment_vs_rating(scored: DataFrame, col: str = "sentiment") -> DataFrame:
    """Per star rating (null included): reviews, mean score and positive and negative shares."""
    s = F.col(col)
    return scored.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(s).alias("mean_sentiment"),
        F.avg(F.when(s > 0, 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg(F.when(s < 0, 1.0).otherwise(0.0)).alias("negative_share"),
    ).orderBy(F.asc_nulls_last("rating"))


def sentiment_by_age_band(scored: DataFrame, signups: DataFrame, col: str = "sentiment") -> DataFrame:
    """Review count and mean score per raw age value of the reviewer's signup rows.

    A review pairs with every distinct age value of its user's signup rows.
    Reviews are first summed per user, so the join with signups is at user
    grain and a prolific reviewer adds one row, not thousands.
    """
    per_user = (scored.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("__n"), F.sum(col).alias("__s")))
    ages = signups.where(F.col("user_id").isNotNull()).select("user_id", "age_range").distinct()
    joined = per_user.join(ages, "user_id")
    return joined.groupBy("age_range").agg(
        F.sum("__n").cast("bigint").alias("reviews_count"),
        (F.sum("__s") / F.sum("__n")).alias("mean_sentiment"),
    ).orderBy(F.asc_nulls_last("age_range"))


# Reference SQL: tokens unnested with their positions, neighbours found with LAG.
SCORES_SQL = """
WITH rv AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM reviews),
norm AS (SELECT rid, regexp_replace(lower(COALESCE(review, 'nan')), 'n''t', ' not', 'g') AS t FROM rv),
tok AS (SELECT rid, unnest(regexp_extract_all(t, '[a-z]+')) AS tok,
               generate_subscripts(regexp_extract_all(t, '[a-z]+'), 1) AS pos FROM norm),
lx AS (SELECT word, role, weight FROM review_lexicon),
tl AS (SELECT tok.rid, tok.pos, l.role, l.weight,
              LAG(l.role, 1) OVER (PARTITION BY tok.rid ORDER BY tok.pos) AS r1,
              LAG(l.weight, 1) OVER (PARTITION BY tok.rid ORDER BY tok.pos) AS w1,
              LAG(l.role, 2) OVER (PARTITION BY tok.rid ORDER BY tok.pos) AS r2
       FROM tok LEFT JOIN lx l ON l.word = tok.tok),
hv AS (SELECT rid,
         CASE WHEN r1 = 'intensifier' AND w1 IS NOT NULL THEN GREATEST(LEAST(4 * weight * w1, 4000), -4000)
              ELSE 40 * weight END AS base,
         (r1 = 'negator') OR (r1 = 'intensifier' AND w1 IS NOT NULL AND r2 = 'negator') AS neg
       FROM tl WHERE role = 'polarity' AND weight IS NOT NULL),
agg AS (SELECT rid, SUM(CASE WHEN neg THEN -(base // 2) ELSE base END) AS s, COUNT(*) AS n
        FROM hv GROUP BY rid),
scored AS (SELECT rv.*, CASE WHEN agg.n IS NULL THEN 0.0 ELSE agg.s::DOUBLE / (agg.n * 4000.0) END
             AS sentiment
           FROM rv LEFT JOIN agg USING (rid))"""
REVIEW_SENTIMENT_SQL = SCORES_SQL + " SELECT review_id, ride_id, sentiment FROM scored"
PREPARE_REVIEW_TEXT_SQL = """
SELECT review_id, ride_id, user_id, rating, COALESCE(review, 'nan') AS review FROM reviews"""
SENTIMENT_VS_RATING_SQL = SCORES_SQL + """
SELECT rating, COUNT(*) AS reviews, AVG(sentiment) AS mean_sentiment,
       AVG(CASE WHEN sentiment > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_share,
       AVG(CASE WHEN sentiment < 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS negative_share
FROM scored GROUP BY rating ORDER BY rating NULLS LAST"""
SENTIMENT_BY_AGE_BAND_SQL = SCORES_SQL + """
SELECT a.age_range, COUNT(*) AS reviews_count, AVG(s.sentiment) AS mean_sentiment
FROM scored s JOIN (SELECT DISTINCT user_id, age_range FROM signups) a ON a.user_id = s.user_id
GROUP BY a.age_range ORDER BY a.age_range NULLS LAST"""
SENTIMENT_HISTOGRAM_SQL = histogram_sql(SCORES_SQL)
SENTIMENT_DENSITY_SQL = kernel_density_sql(SCORES_SQL)

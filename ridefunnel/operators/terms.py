"""Which words and word pairs low-rated reviews use, beside high-rated ones."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridefunnel.functions.scalars import attach_one_row
from ridefunnel.functions.text import TOKEN_PATTERN


def review_words(text: Column) -> Column:
    """The words of a text: runs of a-z after A-Z is put in lower case and ``n't`` is spelled `` not``.

    Other letters, accented ones included, separate words.
    """
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(F.replace(lower, F.lit("n't"), F.lit(" not")), F.lit(TOKEN_PATTERN), 0)


def terms(words: Column) -> Column:
    """The distinct words, and pairs of successive words joined by a space."""
    later = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, later, lambda word, following: F.concat(word, F.lit(" "), following))
    return F.array_distinct(F.array_compact(F.concat(words, pairs)))


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Low reviews (one or two stars) and high reviews (four or five) that hold each term, and their shares.

    Each review counts once per term.  Shares are of all low or high reviews, those
    without text included, and null where there are none.  Counts are summed up
    within each task before they are exchanged, so a word that every review uses costs
    one row per task.
    """
    kind = F.when(F.col("rating").isin(1, 2), True).when(F.col("rating").isin(4, 5), False)
    rated = reviews.select("review_id", kind.alias("low"), "review").where("low is not null").dropDuplicates(["review_id"])
    totals = rated.agg(F.count_if("low").alias("all_low"), F.count_if(~F.col("low")).alias("all_high"))
    counts = rated.select("low", review_words(F.col("review")).alias("words")).select(
        "low", F.explode(terms(F.col("words"))).alias("term")).groupBy("term").agg(
        F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return attach_one_row(counts, totals).select(
        "term", "low_reviews", "high_reviews", share("low_reviews", "all_low").alias("low_share"),
        share("high_reviews", "all_high").alias("high_share"))


# Reference SQL.
COMPLAINT_TERMS_SQL = """
WITH r AS (SELECT DISTINCT review_id, rating < 3 AS low,
                  regexp_extract_all(replace(translate(review, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             'n''t', ' not'), '[a-z]+') AS words
           FROM reviews WHERE rating IN (1, 2, 4, 5)),
t AS (SELECT DISTINCT review_id, low, UNNEST(list_concat(words, [words[i] || ' ' || words[i + 1]
        FOR i IN range(1, len(words))])) AS term FROM r)
SELECT term, COUNT(*) FILTER (WHERE low) AS low_reviews, COUNT(*) FILTER (WHERE NOT low) AS high_reviews,
       COUNT(*) FILTER (WHERE low) / nullif((SELECT COUNT(*) FROM r WHERE low), 0)::DOUBLE AS low_share,
       COUNT(*) FILTER (WHERE NOT low) / nullif((SELECT COUNT(*) FROM r WHERE NOT low), 0)::DOUBLE AS high_share
FROM t GROUP BY term"""

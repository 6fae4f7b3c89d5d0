"""A long word list scores reviews as a short one does."""

from ridefunnel.operators.sentiment import score_reviews
from ridefunnel.sources.tables import read_table


def test_further_words_leave_scores_unchanged(spark, sf001):
    words, reviews = read_table(spark, sf001, "review_lexicon"), read_table(spark, sf001, "reviews")
    # Made-up words that no review holds.
    more = spark.range(8000).selectExpr(
        "concat('zq', translate(cast(id as string), '0123456789', 'abcdefghij')) as word", "'polarity' as role",
        "50 as weight")
    scores = lambda lexicon: sorted(
        (r["review_id"], r["sentiment"]) for r in score_reviews(reviews, lexicon).select("review_id", "sentiment").collect())
    assert scores(words.unionByName(more)) == scores(words)

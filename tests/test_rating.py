"""Rating model: held-out accuracy against always guessing the most frequent rating."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ridefunnel.operators import rating
from ridefunnel.plans import reports
from ridefunnel.sources.tables import read_table


def test_beats_most_frequent_rating(spark, sf01):
    reviews = read_table(spark, sf01, "reviews")
    train, test = rating.holdout_split(rating.labelled_reviews(reviews))
    predictions = reports.rating_from_review_text(spark, sf01).cache()
    assert predictions.columns == ["review_id", "rating", "predicted_rating"]
    assert predictions.count() == test.count()
    assert predictions.where(~F.col("predicted_rating").between(1, 5)).count() == 0
    assert rating.mean_absolute_error(predictions) <= 0.9 * rating.most_frequent_rating_error(train, test)


def test_odd_rows_are_predicted(spark, odd):
    reviews = read_table(spark, odd, "reviews")
    _, test = rating.holdout_split(rating.labelled_reviews(reviews))
    predictions = reports.rating_from_review_text(spark, odd)
    assert predictions.count() == test.count()
    assert predictions.where(F.col("predicted_rating").isNull()).count() == 0


def test_median_rating_of_a_distribution(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([0.1, 0.1, 0.1, 0.3, 0.4]),),
                                (Vectors.dense([0.6, 0.1, 0.1, 0.1, 0.1]),),
                                (Vectors.dense([0.2, 0.2, 0.1, 0.1, 0.4]),)], ["probability"])
    assert [r[0] for r in df.select(rating.median_rating()).collect()] == [4, 1, 3]


def test_nothing_to_predict_or_to_learn_from(spark):
    schema = "review_id long, rating int, review string"
    assert rating.rating_from_review_text(spark.createDataFrame([], schema)).count() == 0
    assert rating.rating_from_review_text(spark.createDataFrame([(1, 5, "good")], schema)).count() == 0
    only_held_out = spark.createDataFrame([(5, 4, "good"), (10, None, "bad")], schema)
    assert [tuple(r) for r in rating.rating_from_review_text(only_held_out).collect()] == [(5, 4, None)]


def test_two_ratings_are_learned_after_metrics_were_observed(spark):
    """The reviews are made up for this test."""
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = [(i, 1 + i % 2, "a fine trip" if i % 2 else "a dirty car") for i in range(1, 41)]
    found = rating.rating_from_review_text(spark.createDataFrame(rows, "review_id long, rating int, review string")).collect()
    assert len(found) == 8 and all(r.rating == r.predicted_rating for r in found)

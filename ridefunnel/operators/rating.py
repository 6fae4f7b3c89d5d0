"""Learn star ratings from review text and predict them for held-out reviews.

The model is a Spark ML pipeline, so featurizing, training and scoring all run
as distributed jobs:

1. the text (a missing review is the text ``nan``) is lower-cased and split
   into runs of letters; adjacent pairs of words are added as bigrams, so
   phrases like ``not good`` carry their own weight;
2. words and bigrams are hashed into a fixed-size term-frequency vector and
   weighted by inverse document frequency; the vector size does not grow with
   the data, which bounds the model held on the driver;
3. a multinomial logistic regression learns a distribution over the five
   ratings, trained by L-BFGS with gradients tree-aggregated across tasks.

The predicted rating is the median of the predicted distribution, the choice
that minimizes the expected absolute error, rather than its most likely class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATINGS = (1, 2, 3, 4, 5)
# Tells the model of all five classes, also where only some ratings occur.
LABELS = {"ml_attr": {"type": "nominal", "vals": [str(rating) for rating in RATINGS]}}
HASH_FEATURES = 1 << 16
HOLDOUT_EVERY = 5


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a rating, with ``text`` (missing text as ``nan``) and a 0-based ``label``."""
    return (reviews.where(F.col("rating").isNotNull())
            .withColumn("text", F.lower(F.coalesce(F.col("review").cast("string"), F.lit("nan"))))
            .withColumn("label", (F.col("rating") - F.lit(RATINGS[0])).cast("double"))
            .withMetadata("label", LABELS))


def holdout_split(labelled: DataFrame, every: int = HOLDOUT_EVERY) -> tuple[DataFrame, DataFrame]:
    """Training rows and test rows; a row is held out when its ``review_id`` is divisible by ``every``."""
    held = F.coalesce(F.col("review_id") % F.lit(every) == 0, F.lit(False))
    return labelled.where(~held), labelled.where(held)


def rating_pipeline(num_features: int = HASH_FEATURES, reg: float = 0.01,
                    max_iter: int = 100) -> Pipeline:
    """Featurization and multinomial logistic regression as one pipeline."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[a-z]+", gaps=False),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(family="multinomial", regParam=reg, maxIter=max_iter),
    ])


def fit_rating_model(train: DataFrame, **params) -> PipelineModel:
    return rating_pipeline(**params).fit(train)


def median_rating(probability: str = "probability") -> "F.Column":
    """The rating at which the cumulative predicted probability first reaches one half."""
    p = vector_to_array(probability)
    cumulative = F.aggregate(
        F.sequence(F.lit(0), F.lit(len(RATINGS) - 1)),
        F.struct(F.lit(0.0).alias("c"), F.lit(-1).alias("k")),
        lambda acc, k: F.when(acc["c"] >= 0.5, acc).otherwise(
            F.struct((acc["c"] + F.coalesce(p[k], F.lit(0.0))).alias("c"), k.alias("k"))))
    return (F.greatest(cumulative["k"], F.lit(0)) + F.lit(RATINGS[0])).cast("int")


def predict_ratings(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(review_id, rating, predicted_rating)`` for every row, repeated rows kept."""
    return model.transform(rows).select(
        "review_id", F.col("rating").cast("int"), median_rating().alias("predicted_rating"))


def rating_from_review_text(reviews: DataFrame, every: int = HOLDOUT_EVERY, **params) -> DataFrame:
    """Train on the labelled reviews that are not held out and predict the held-out ones.

    Without held-out reviews there are no rows.  If there are only held-out ones, their
    predicted rating is null.
    """
    train, test = holdout_split(labelled_reviews(reviews), every)
    if train.isEmpty() or test.isEmpty():
        return test.select("review_id", F.col("rating").cast("int"), F.lit(None).cast("int").alias("predicted_rating"))
    model = fit_rating_model(train, **params)
    return predict_ratings(model, test)


def mean_absolute_error(predictions: DataFrame) -> float:
    return predictions.agg(F.avg(F.abs(F.col("rating") - F.col("predicted_rating")))).first()[0]


def most_frequent_rating_error(train: DataFrame, test: DataFrame) -> float:
    """Mean absolute error on ``test`` of always predicting the most frequent training rating."""
    top = (train.groupBy("rating").count().orderBy(F.desc("count"), F.asc("rating")).first())
    return test.agg(F.avg(F.abs(F.col("rating") - F.lit(top["rating"])))).first()[0]

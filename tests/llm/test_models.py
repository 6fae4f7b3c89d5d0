"""Quality and toxicity models on held-out labels of small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridefunnel.llm import quality, toxicity

ODD = [None, "", " \n", "x" * 80_000, "same row", "same row"]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: junk is full of signs, harmful ones hold one of a few invented insults."""
    rng = random.Random(6)
    out = []
    for i in range(900):
        words = [f"word{rng.randrange(200)}" for _ in range(rng.randrange(20, 80))]
        junk, toxic = rng.random() < .3, rng.random() < .3
        if junk:
            words = [w + rng.choice(["$$$", "%%%"]) for w in words]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["blorgle", "snarf", "blorglehead"]))
        out.append((i, " ".join(words), int(junk), int(toxic)))
    return out


def frames(spark, rows):
    docs = [(i, t, "x", 1.0) for i, t, _, _ in rows] + [(5000 + i, t, "x", 1.0) for i, t in enumerate(ODD)]
    return (spark.createDataFrame(docs, "doc_id long, text string, stats string, score double"),
            spark.createDataFrame([(i, j, t) for i, _, j, t in rows] + [(9999, None, None)],
                                  "doc_id long, junk int, toxic int"))


def test_quality_on_held_out_rows(spark, rows):
    docs, labels = frames(spark, rows)
    found = quality.score_quality(docs, labels.select("doc_id", (1 - F.col("junk")).alias("label")),
                                  F.col("doc_id") % 3 != 1).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= .5) != junk for i, _, junk, _ in rows if i % 3 == 1]) > .97
    assert scores[5004] == scores[5005]


def test_isotonic_pools_neighbours():
    assert quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1, 1, 3, 1])).tolist() == [0.1, 0.35, 0.35, 0.9]


def test_toxicity_on_held_out_rows(spark, rows):
    docs, labels = frames(spark, rows)
    found = toxicity.predict_chain(docs, labels.filter("doc_id % 3 != 1"), ["junk", "toxic"]).collect()
    chances = {r.doc.doc_id: r.chances for r in found}
    assert len(found) == len(rows) + len(ODD) and found[0].doc.stats == "x"
    for label, column in (("junk", 2), ("toxic", 3)):
        assert np.mean([(chances[r[0]][label] >= .5) == r[column] for r in rows if r[0] % 3 == 1]) > .95


def test_without_labels_or_rows(spark, rows):
    docs, labels = frames(spark, rows[:5])
    none = labels.filter("false")
    assert {r.score for r in quality.score_quality(
        docs, none.select("doc_id", F.col("junk").alias("label")), F.lit(True)).collect()} == {0.5}
    assert {r.chances.toxic for r in toxicity.predict_chain(docs, none, ["toxic"]).collect()} == {0.0}
    assert toxicity.predict_chain(docs.filter("false"), labels, ["toxic"]).count() == 0
    assert quality.score_quality(docs.filter("false"), labels.withColumn("label", F.col("junk")), F.lit(True)).count() == 0


def test_chances_passed_along_the_chain_are_those_of_unseen_rows():
    """The first label is noise, so a model that does not know a row says little about it."""
    rng = np.random.default_rng(3)
    noise, fold = rng.integers(0, 2, 60).astype(float), np.arange(60) % 2
    found = np.stack([rng.normal(size=(60, 40)), np.zeros((60, 40))])
    first, second = toxicity.fit_chain(found, np.stack([noise, noise]), fold)
    known = toxicity.chain_chances(found[:1], [first])[:, 0]
    assert np.corrcoef(known, noise)[0, 1] > 0.7
    assert abs(second[40]) < 2, "the second model must not trust chances that only known rows have"


def test_documents_are_not_shuffled_to_find_the_labelled_sample(spark, monkeypatch):
    """With automatic broadcasts off, as for a table of labels too large for them."""
    plans, store = [], toxicity.stored

    def spy(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, label)
    monkeypatch.setattr(toxicity, "stored", spy)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(8)], "doc_id long, text string")
        labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, toxic int")
        assert toxicity.predict_chain(docs, labels, ["toxic"]).count() == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans and all("SortMergeJoin" not in plan for plan in plans)

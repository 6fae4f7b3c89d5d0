"""Counts and the base score are exact; the model predicts held-out text better than the base."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridefunnel.llm.ngram import score_texts


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def made_up_texts():
    """Sentences of a small random grammar, in which a word says much about the next one."""
    rng = random.Random(4)
    follow = {i: rng.sample(range(400), 4) for i in range(400)}
    texts = []
    for _ in range(400):
        word, words = rng.randrange(400), []
        for _ in range(rng.randrange(5, 120)):
            words.append(f"W{word}" if rng.random() < .1 else f"w{word}")
            word = rng.choice(follow[word]) if rng.random() < .9 else rng.randrange(400)
        texts.append(" ".join(words))
    return texts + [None, "", " ", "unseen words only", "w1 " * 30_000, texts[0], texts[0]]


@pytest.mark.parametrize("batch_bytes", [1 << 24, 1 << 13])
def test_counts_and_scores(spark, batch_bytes):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, counts string, batch int")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 3, batch_bytes).collect()}
    assert len(rows) == len(texts)
    seen = Counter(t for i, text in enumerate(texts) if i % 5 != 3 for t in tokens(text))
    total = sum(seen.values())
    for i, text in enumerate(texts):
        own, row = tokens(text), rows[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i % 5 == 3, len(own), total)
        assert row.n_known == sum(t in seen for t in own)
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own))
        assert row.score < 0
    held = [rows[i] for i in range(400) if i % 5 == 3]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = score_texts(docs, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0

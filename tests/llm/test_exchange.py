"""Batches stay within their size whatever the ids are, and what they exchange grows with the corpus only."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridefunnel.llm import exchange, ngram, repeats, suffixes


def test_rows_without_id_are_spread_over_all_batches(spark):
    docs = spark.range(2000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x" * 936).alias("text"))
    dealt, count = exchange.in_batches(docs, 100_000)
    sizes = [r["count"] for r in dealt.groupBy("batch").count().collect()]
    assert count == len(sizes) == 20 and sum(sizes) == 2000
    assert max(sizes) < 200


def made_up_documents(spark):
    rng = random.Random(6)
    passages = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(5)]
    text = lambda: " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(10, 200)))
    texts = [text() + (" " + rng.choice(passages) + " " + text() if rng.random() < .3 else "") for _ in range(120)]
    return spark.createDataFrame(list(enumerate(texts + [texts[0], "", None])), "doc_id long, text string")


@pytest.mark.parametrize("operator", [
    lambda docs: repeats.remove_repeats(docs, batch_bytes=3000).select("doc.doc_id", "doc.text", "n_removed"),
    lambda docs: suffixes.remove_earlier_text(docs, batch_bytes=3000).select("doc.doc_id", "kept", "n_removed"),
    lambda docs: ngram.score_texts(docs, F.col("doc_id") % 5 == 3, 3000).select(
        "doc_id", "n_known", F.round("base_score", 6), F.round("score", 6))])
def test_results_are_the_same_with_several_hops(spark, monkeypatch, operator):
    """About 40 shards: one hop by default, four with at most 3 ranges each."""
    docs = made_up_documents(spark)
    direct = sorted(map(tuple, operator(docs).collect()), key=str)
    monkeypatch.setattr(exchange, "FAN", 3)
    assert sorted(map(tuple, operator(docs).collect()), key=str) == direct
    assert len(direct) == 123


def test_rows_of_a_batch_do_not_grow_with_the_corpus():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64) * np.uint64(2))
    sent = [exchange.offer(0, keys, np.ones(len(keys)), exchange.first_ranges(shards)).num_rows for shards in (300, 30_000)]
    assert sent == [exchange.FAN] * 2

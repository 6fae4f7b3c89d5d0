"""Packed sequences hold every token of every document once, in few sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridefunnel.llm import packing, tokens

ODD = ["", None, "a  b", "a   b \n c", " \n\n x", "don't  stop\t\t now ", "é  x 　y", "  ", "\n \n", "ü" * 3000,
       "<|endoftext|> has an id", "a   <|endoftext|>  b <|endoftext|>", "<|endoftext", "|> x", "x   y z", "tab\x1c \x1cz"]


def self_similar_words():
    """Two different words of 1,024 letters that hashes modulo a power of two cannot tell apart."""
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    return [word, word.translate(str.maketrans("ab", "ba"))]


def made_up_texts():
    rng = random.Random(8)
    words = ["the", "Tion,", "12", "été.\nEt", "they're", "$$$", "日本 語", "\n", "", "  "]
    return ODD + self_similar_words() + [" ".join(rng.choices(words, k=rng.choice([3, 40, 300, 4000]))) for _ in range(60)]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]


def test_every_token_is_placed_once(spark, reference):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack(packing.pieces(docs)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own, want = sorted(by_doc[i], key=lambda r: r.piece), reference(text)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == want
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert [r.length for r in own[1:]] == [1024] * (math.ceil(len(want) / 1024) - 1)
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024


@pytest.mark.parametrize("group_items, excess", [(200_000, 1), (500, 1.03)])
def test_rounds_fill_sequences(spark, monkeypatch, group_items, excess):
    """Compared with best fit over all items at once; groups of 500 items are far smaller than those in use."""
    monkeypatch.setattr(packing, "GROUP_ITEMS", group_items)
    cut = spark.range(6000).select("id", (F.pmod(F.xxhash64("id"), F.lit(1000)) + 1).alias("length"))
    rows = packing.pack(cut).collect()
    assert sorted(r.id for r in rows) == list(range(6000))
    assert len({r.sequence_id for r in rows}) <= excess * len(
        set(packing.best_fit(np.array([r.length for r in rows]), 1024)))


def test_best_fit_prefers_the_fullest_bin():
    bins = packing.best_fit(np.array([6, 7, 3, 4]), 10)
    assert bins[3] == bins[0] and bins[2] == bins[1] and bins[0] != bins[1]


def test_checksum_is_that_of_the_ids(spark, reference):
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    row = packing.pieces(docs).select(F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(np.array(reference("two words"), "<u4").tobytes())


def test_empty_table(spark):
    assert packing.pack(packing.pieces(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_other_columns_are_kept(spark):
    cut = spark.createDataFrame([(5, "x", 9), (6, "y", 9)], "length int, row string, offset int")
    rows = packing.pack(cut)
    assert rows.columns == ["length", "row", "sequence_id", "offset"]
    assert sorted((r.length, r.row) for r in rows.collect()) == [(5, "x"), (6, "y")]

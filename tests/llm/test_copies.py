"""Copies are grouped exactly as a comparison of the texts without white space groups them."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridefunnel.llm.copies import digest, find_copies, only_kept


def by_hand(texts):
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    groups = defaultdict(list)
    for i, b in enumerate(bare):
        groups[b].append(i)
    out = {}
    for b, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            out[i] = (keep, len(members), i == keep, hashlib.sha256(b.encode()).hexdigest())
    return out


@pytest.mark.parametrize("name", [digest, F.length], ids=["digest", "clashing"])
def test_matches_comparison_of_texts(spark, name):
    rng = random.Random(2)
    words = ["one", "two.", "three!", "é", " ", "。", "seven"]
    base = [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(30)]
    texts = base + [b.replace(" ", rng.choice(["  ", "\n", "", " \t"])) for b in base * 2]
    texts += [b + "x" for b in base[:5]] + [None, "", " \n", "z" * 90_000, "z" * 90_000, "z" * 90_001]
    docs = spark.createDataFrame([(i, t, "r", "n") for i, t in enumerate(texts)],
                                 "doc_id long, text string, recipe string, name string")
    rows = find_copies(docs, name).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == by_hand(texts)


def test_one_of_equal_rows_stays_and_rows_without_id_come_last(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    rows = find_copies(docs).collect()
    assert sorted((r.doc_id is None, r.keep_id, r.group_size) for r in rows) == [(False, 4, 3)] * 2 + [(True, 4, 3)]
    assert [r.doc_id for r in rows if r.kept] == [4]


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_a_group_is_kept_whatever_the_columns_are_called(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "x"), (2, "ab", 7, "y"), (3, "c", 7, "z")],
                                 "doc_id long, text string, kept_id long, text_hash string")
    kept = only_kept(docs, find_copies(docs))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [(1, "a b", 7, "x"), (3, "c", 7, "z")]

"""Bytes held by earlier documents are removed exactly as a direct search finds them."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ridefunnel.llm import exchange, suffixes
from ridefunnel.llm.suffixes import SuffixFamily, remove_earlier_text


def by_hand(texts, length, ids=None):
    ids = ids or range(len(texts))
    first = {}
    data = [(t or "").encode() for t in texts]
    for doc, text in zip(ids, data):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i:i + length], doc)
    out = []
    for doc, text in zip(ids, data):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(text) else 0
        out.append((len(text), int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def made_up_texts():
    """Random letters with planted repeats of lengths around the limit, plus odd rows."""
    rng = random.Random(3)
    fresh = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared = [fresh(n) for n in (30, 46, 48, 50, 51, 90, 300)]
    texts = ["".join(x for s in rng.sample(shared, 3) for x in (fresh(rng.randrange(60)), s)) for _ in range(60)]
    return texts + [texts[0], texts[0], None, "", "a" * 5000, "a" * 300, "ab" * 100, "x" * 49, "x" * 50, "x" * 50,
                    "è" * 60, "é" * 60, "nul\0" * 40, "nul\0" * 30]


@pytest.mark.parametrize("length", [40, 50])
@pytest.mark.parametrize("batch_bytes", [1 << 24, 1 << 12])
def test_matches_direct_search(spark, length, batch_bytes):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, batch string, kept int")
    rows = remove_earlier_text(docs, length, batch_bytes).collect()
    got = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert len(rows) == len(texts)
    assert [got[i] for i in range(len(texts))] == by_hand(texts, length)


def test_family_keeps_few_arrays():
    rng, family = np.random.default_rng(1), SuffixFamily(40)
    text = rng.integers(65, 91, 20_000).astype(np.uint8)
    for i in range(64):
        at = np.arange(300 * i, 300 * i + 250)
        assert not family.add(text, at, np.full(250, i)).any()
    assert len(family.arrays) <= 8
    assert family.add(text, np.arange(250), np.full(250, 99)).all()


def test_rows_without_id_come_last_and_equal_ids_keep_their_text(spark):
    text = "the very same words of more than fifty bytes, used by three rows of this test"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc.doc_id is None, r.n_removed) for r in remove_earlier_text(docs).collect())
    assert got == [(False, 0), (False, 0), (True, len(text))]


def batch_of(texts):
    """One batch in the form that the passes over it receive."""
    docs = [{"doc_id": i, "text": t} for i, t in enumerate(texts)]
    return pa.table({"batch": pa.array([0] * len(docs), pa.int32()), "row": pa.array(range(len(docs)), pa.int64()),
                     "doc": pa.array(docs, pa.struct([("doc_id", pa.int64()), ("text", pa.string())]))})


def test_documents_of_a_string_are_counted_among_very_many():
    text = "".join(random.Random(4).choices("abcdefgh", k=400))
    offers = suffixes._seeds(50, 1)(batch_of([text] + [""] * 65_535 + [text]))
    assert set(exchange.unpack(offers["counts"][0].as_py(), np.int64)) == {2}


def test_a_batch_sends_a_common_passage_once():
    text = "".join(random.Random(4).choices("abcdefgh", k=400))
    sent = []
    for copies in (2, 200):
        batch = batch_of([text] * copies)
        seeds = pa.table({"keys": suffixes._seeds(50, 1)(batch)["keys"]})
        sent.append(suffixes._shipping(50, 1)(batch, seeds)["sizes"].to_pylist())
    assert sent[0] == sent[1]


@pytest.mark.parametrize("batch_bytes", [1 << 24, 1 << 12])
def test_copies_under_one_id_lose_the_same_text(spark, batch_bytes):
    texts = made_up_texts() * 2
    random.Random(8).shuffle(texts)
    ids = [i // 7 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(zip(ids, texts))],
                                 "doc_id long, text string, n int")
    got = {r.doc.n: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_earlier_text(docs, 50, batch_bytes).collect()}
    assert [got[n] for n in range(len(texts))] == by_hand(texts, 50, ids)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_earlier_text(docs).count() == 0


def test_segments_with_one_hash_and_different_bytes_stay_apart():
    text = np.frombuffer(b"abcabdabcab", np.uint8)
    begins, sizes = np.array([0, 3, 6, 9]), np.array([3, 3, 3, 2])
    assert suffixes._leaders(np.ones(4, np.uint64), text, begins, sizes).tolist() == [0, 1, 0, 3]

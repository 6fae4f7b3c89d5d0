"""Token ids come back from the store as they were written, whole or a few documents at a time."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridefunnel.llm import token_store, tokens


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("count", [1, 400])
def test_round_trip(spark, tmp_path, reference, count):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["the", "ride", "été", "\n", "", "12"], k=rng.choice([0, 1, 30, 900]))) for _ in range(count)]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "id used twice", "x"), (6, None, "x")]
    rng.shuffle(rows)
    path = str(tmp_path / "store")
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string, part string"), path, block_bytes=2000)
    found = token_store.with_start(token_store.read_store(spark, path), path).orderBy("start").collect()
    by_id = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, ids_of(r)) for r in found), key=by_id) == sorted(((i, reference(t)) for i, t, _ in rows), key=by_id)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is None, i))
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    few = token_store.read_store(spark, path, [3, 9, 10]).collect()
    assert sorted(ids_of(r) for r in few) == sorted(reference(t) for i, t, _ in rows if i in (3, 9, 10))


def test_reading_one_document_filters_blocks_by_id(spark, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_store(spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string"), path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = token_store.read_store(spark, path, [2])._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThanOrEqual(first_id,2)" in plan and "GreaterThanOrEqual(last_id,2)" in plan


def test_ids_may_be_text_and_a_table_may_be_empty(spark, tmp_path, reference):
    for name, rows in (("some", [("b", "x y"), ("a", "")]), ("none", [])):
        path = str(tmp_path / name)
        token_store.write_store(spark.createDataFrame(rows, "doc_id string, text string"), path)
        found = token_store.with_start(token_store.read_store(spark, path), path).orderBy("start").collect()
        assert [(r.doc_id, ids_of(r)) for r in found] == [(i, reference(t)) for i, t in sorted(rows)]


def test_shared_dictionary_makes_short_documents_smaller(spark, tmp_path, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("n_chars < 2000")
    path = str(tmp_path / "store")
    token_store.write_store(docs, path)
    import zstandard
    alone = sum(len(zstandard.compress(bytes(r.ids))) for r in token_store.read_store(spark, path).collect())
    assert sum(len(r.frames) for r in spark.read.parquet(f"{path}/blocks").collect()) < 0.8 * alone


def test_documents_table(spark, sf001, reference):
    texts = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect())
    start = 0
    for row, (doc_id, text) in zip(token_store.stored_token_ids(spark, sf001).orderBy("doc_id").collect(), texts, strict=True):
        ids = reference(text)
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)

"""Repeated word windows are removed exactly as a direct search over all windows finds them."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ridefunnel.llm.repeats import remove_repeats, repeated_passages

WORDS = r"[^\x20\x09-\x0D]+"


def by_hand(texts, window):
    split = [re.findall(WORDS, t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_texts(window):
    """Random words with planted repeats of lengths around the window, plus odd rows."""
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = {n: fresh(n) for n in (window - 1, window, window + 1, 3 * window)}
    texts = []
    for i in range(60):
        words = fresh(rng.randrange(80))
        for part in rng.sample(list(shared.values()), 2):
            words += part + fresh(rng.randrange(30))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    loop = " ".join(["same"] * 200)
    return texts + [texts[0], texts[0], None, "", " \n ", "é x " * 50, loop, "one", "x" * 100_000]


@pytest.mark.parametrize("window", [24, 35])
@pytest.mark.parametrize("batch_bytes", [1 << 24, 1 << 14])
def test_matches_direct_search(spark, window, batch_bytes):
    texts = made_up_texts(window)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, batch string, shard int")
    rows = remove_repeats(docs, window, batch_bytes).collect()
    got = {r.doc.doc_id: (r.n_words, r.n_removed, " ".join(re.findall(WORDS, r.doc.text or ""))) for r in rows}
    assert len(rows) == len(texts)
    assert [got[i] for i in range(len(texts))] == by_hand(texts, window)
    assert all(r.doc.text == texts[r.doc.doc_id] for r in rows if not r.n_removed)
    assert all(r.doc.batch == "x" and r.doc.shard == r.doc.doc_id for r in rows)


def test_white_space_of_kept_text_stays(spark, tmp_path):
    """Made-up code and paragraphs around a passage that two documents share."""
    passage = "\n".join(f"w{i}" for i in range(40))
    texts = ["def f(x):\n\tif x:\n\t\treturn  1\n", f"one\n\n{passage}\n\n  two\tthree\n", f"{passage} end", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc.doc_id: r.doc.text for r in remove_repeats(docs).collect()}
    assert got == {0: texts[0], 1: "one\n\n\n\n  two\tthree\n", 2: " end", 3: None}
    digests = {r.doc_id: r.kept_sha256 for r in repeated_passages(spark, str(tmp_path)).collect()}
    assert digests == {i: hashlib.sha256(t).hexdigest() for i, t in enumerate(
        [b"def f(x): if x: return 1", b"one two three", b"end", b""])}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).count() == 0

"""The corpus queries over whole stored tables, odd rows included, against plain Python by the stated rules."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridefunnel.llm import (copies, near_copies, neighbours, ngram, packing, quality, segmentation, suffixes,
                            toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lower_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_copies(spark, odd, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join(WORD.findall(text))].append(i)
    want = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        want |= {i: (keep, len(ids), i == keep, sha256(text.encode())) for i in ids}
    found = by_id(copies.copies_of_documents(spark, odd))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in found.items()} == want


def test_near_copies(spark, odd, texts):
    sets = {}
    for i, text in texts.items():
        words = lower_words(text)
        sets[i] = {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    holders, common = defaultdict(list), Counter()
    for i in sorted(sets):
        for shingle in sets[i]:
            common.update((other, i) for other in holders[shingle])
            holders[shingle].append(i)
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, b), n in common.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    found = by_id(near_copies.near_copies_of_documents(spark, odd))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_text_of_earlier_documents(spark, odd, texts):
    first, want = {}, {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        want[i] = (len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), sha256(kept))
    found = by_id(suffixes.text_of_earlier_documents(spark, odd))
    assert {i: tuple(r)[1:5] for i, r in found.items()} == want


def test_packed_documents(spark, odd, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, odd).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, own in pieces.items():
        ids, at = np.array(tokenizer.encode(texts[i], add_special_tokens=False).ids + [2], "<u4"), 0
        for n, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert r.length == 1024 or n == 0 or r is max(own, key=lambda r: r.piece)
            at += r.length
        assert at == len(ids) and (len(own) == 1 or len(ids) > 1024)
    for own in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_language_model_scores(spark, odd, texts):
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: lower_words(text) + [None] for i, text in texts.items()}
    seen = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total = sum(seen.values())
    found = by_id(ngram.language_model_scores(spark, odd))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[i], len(tokens[i]), sum(t in seen for t in tokens[i]), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens[i]))
    assert sum(r.score for r in found.values() if r.held_out) > sum(r.base_score for r in found.values() if r.held_out)


def test_quality_and_toxicity(spark, odd, texts):
    labels = by_id(spark.read.parquet(f"{odd}/labels.parquet"))
    scored, toxic = by_id(quality.document_quality(spark, odd)), by_id(toxicity.toxic_documents(spark, odd))
    assert scored.keys() == toxic.keys() == texts.keys()
    for i, r in scored.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1
    held = [i for i in labels if i in scored and scored[i].held_out and labels[i].quality is not None]
    assert np.mean([scored[i].predicted == labels[i].quality for i in held]) > 0.9
    known = [i for i in labels if i in toxic and labels[i].toxic is not None]
    assert np.mean([toxic[i].toxic == labels[i].toxic for i in known]) > 0.9


def test_sampled_segmentations(spark, odd, texts):
    decoded = by_id(segmentation.decode(segmentation.sampled_segmentations(spark, odd)))
    assert {i: r.text for i, r in decoded.items()} == texts


def test_nearest_embeddings(spark, odd):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
               if r.embedding and any(r.embedding) and all(x is not None and math.isfinite(x) for x in r.embedding)}
    ids = np.array(sorted(vectors))
    unit = np.array([vectors[i] for i in ids], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    found = defaultdict(set)
    for r in neighbours.nearest_embeddings(spark, odd).collect():
        found[r.query_id].add(r.vec_id)
    assert found.keys() == {i for i in ids if i % 50 == 0}
    hits = 0
    for at in np.flatnonzero(ids % 50 == 0):
        score = unit @ unit[at]
        score[at] = -2
        hits += len(found[ids[at]] & set(ids[np.lexsort((ids, -score.round(12)))[:5]].tolist()))
    assert hits >= 0.95 * 5 * len(found)

"""Sampled segmentations decode to the text and follow the weights of the lattice."""

from collections import Counter

import numpy as np

from ridefunnel.llm import hashing, segmentation

TEXTS = ["The quick brown fox", " two  spaces ", None, "", "日本語 ▁ literal mark", "line\nbreak\ttab", "x" * 5000, "é" * 99,
         "\x00 nul", "emoji 🎉🎉 end", "The quick brown fox"]


def test_round_trip_and_seed(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    once, again, other = (segmentation.encode_sampled(docs, seed) for seed in (1, 1, 2))
    assert {r.doc_id: r.text for r in segmentation.decode(once).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    ids = [{r.doc_id: r.ids for r in e.collect()} for e in (once, again, other)]
    assert ids[0] == ids[1] != ids[2] and ids[0][2] == []
    assert segmentation.encode_sampled(docs.filter("false")).count() == 0


def test_shares_follow_the_weights():
    lattice = segmentation.PieceLattice(segmentation._read(None))
    word = b"then"
    pieces = {b: i for i, b in enumerate(lattice.bytes_of) if b and i not in set(lattice.byte_ids)}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in pieces:
                for more, weight in ways(rest[n:]):
                    yield (pieces[rest[:n]], *more), weight / (pieces[rest[:n]] + 100.0)
    want = dict(ways(word))
    rows = 40_000
    data = np.frombuffer(word * rows, np.uint8)
    ids, offsets = lattice.sample(data, np.arange(rows + 1) * len(word), np.arange(rows).astype(np.uint64))
    got = Counter(tuple(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:]))
    assert set(got) <= set(want)
    for way, weight in want.items():
        assert abs(got[way] / rows - weight / sum(want.values())) < 0.015


def test_long_words_are_cut_alike_at_every_place():
    lattice = segmentation.PieceLattice(segmentation._read(None))
    word, rows = b"then" * 1000, 50
    ids, _ = lattice.sample(np.frombuffer(word * rows, np.uint8), np.arange(rows + 1) * len(word),
                            np.arange(rows).astype(np.uint64))
    ends = np.cumsum([len(lattice.bytes_of[i]) for i in ids]) % len(word)
    share = np.bincount(ends, minlength=len(word))[4::4] / rows
    assert share[9::10].mean() < 0.99
    assert abs(share[9::10].mean() - share.mean()) < 0.03


def test_pieces_of_several_spaces_are_drawn():
    lattice = segmentation.PieceLattice(segmentation._read(None))
    text = b"if x:\n" + b" " * 64 + b"y"
    ids, _ = lattice.sample(np.frombuffer(text, np.uint8), np.array([0, len(text)]), np.zeros(1, np.uint64))
    assert b"".join(lattice.bytes_of[i] for i in ids) == text
    assert any(lattice.bytes_of[i].startswith(b"  ") for i in ids)


def test_longer_pieces_are_looked_for_only_where_one_begins(monkeypatch):
    """Looking up every length at every character took more time than all other steps together."""
    lattice = segmentation.PieceLattice(segmentation._read(None))
    looked_up, span_hash = [], hashing.span_hash

    def spy(sums, starts, ends):
        looked_up.append(len(starts))
        return span_hash(sums, starts, ends)
    monkeypatch.setattr(hashing, "span_hash", spy)
    text = "qxzjkvwq" * 500
    ids, _ = lattice.sample(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]), np.zeros(1, np.uint64))
    assert b"".join(lattice.bytes_of[i] for i in ids).decode() == text
    assert sum(looked_up) < 4 * len(text) < lattice.longest * len(text)

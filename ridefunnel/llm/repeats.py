"""Remove long word sequences that occur more than once in a corpus.

A window is a run of ``window`` consecutive words of one document; every word
inside a window that also starts anywhere else, in the same document too, is
removed.  Hashing every window of a corpus would move one fingerprint per word,
so the search runs in two steps:

1. Anchors, short runs of words, are hashed only at the word positions that
   fall on a difference cover modulo ``PERIOD``.  For any two positions there
   is a shift below ``PERIOD`` that brings both onto the cover, so two equal
   windows always share an aligned anchor that lies inside both.
2. Only windows around a repeated anchor are hashed in full, and those that
   are repeated mark their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefunnel.llm import exchange, hashing
from ridefunnel.llm.copies import WHITE_SPACE

WINDOW = 35
# The differences of these residues modulo 21 are all of 1 to 20.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
ON_COVER = np.isin(np.arange(PERIOD), COVER)
ANCHOR_BITS = 48


def _document_runs(texts: pa.Array, length: int):
    """For each block of documents: run hashes, their place in the document, their document and word index."""
    data, bounds = hashing.text_bytes(texts)
    for first, last in hashing.blocks(bounds, hashing.SMALL_BLOCK_BYTES):
        own = bounds[first:last + 1] - bounds[first]
        words, firsts = hashing.word_hashes(data[bounds[first]:bounds[last]], own)
        runs = hashing.run_hashes(words, length)
        sizes = np.diff(firsts)
        owner = np.repeat(np.arange(last - first), sizes)[:len(runs)]
        place = np.arange(len(runs)) - firsts[:-1][owner]
        whole = place + length <= sizes[owner]
        yield first, firsts, runs, place, whole


def _anchors(window: int, ranges: int):
    length = window - PERIOD + 1

    def work(table: pa.Table) -> pa.Table:
        found = [runs[whole & ON_COVER[place % PERIOD]]
                 for _, _, runs, place, whole in _document_runs(exchange.doc_field(table, "text"), length)]
        keys = np.concatenate(found) >> np.uint64(64 - ANCHOR_BITS) << np.uint64(64 - ANCHOR_BITS)
        return exchange.offer(table["batch"][0].as_py(), *exchange.count_distinct(keys), ranges)
    return work


def _windows(window: int, ranges: int):
    length = window - PERIOD + 1

    def work(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return pa.table({"shard": pa.array([], pa.int32()), "batch": pa.array([], pa.int32()),
                             "keys": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})
        anchors, found = exchange.merged_keys(answers), []
        texts = exchange.doc_field(table, "text")
        for (_, _, runs, place, whole), (_, _, full, _, fits) in zip(
                _document_runs(texts, length), _document_runs(texts, window)):
            at = np.flatnonzero(whole & ON_COVER[place % PERIOD])
            keys = runs[at] >> np.uint64(64 - ANCHOR_BITS) << np.uint64(64 - ANCHOR_BITS)
            at = at[exchange.is_among(keys, anchors)]
            found.append(full[fits & _up_to(at, len(runs))[:len(full)]])
        return exchange.offer(table["batch"][0].as_py(), *exchange.count_distinct(np.concatenate(found)), ranges)
    return work


def _up_to(anchors: np.ndarray, size: int) -> np.ndarray:
    """Window starts from which an anchor is less than ``PERIOD`` words ahead."""
    starts = np.maximum(anchors - PERIOD + 1, 0)
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, anchors + 1, -1)
    return np.cumsum(steps[:-1]) > 0


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """The text without its words that are ``gone``; white space inside a run of them goes too, around it stays."""
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = hashing.word_spans(data, np.array([0, len(data)]))
    opens = starts[gone & ~np.append(False, gone[:-1])]
    closes = ends[gone & ~np.append(gone[1:], False)]
    return b"".join(text[i:j] for i, j in zip([0, *closes], [*opens, len(text)]))


def _removal(window: int):
    def work(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = exchange.doc_field(table, "text")
        keys, kept, totals, removed = exchange.merged_keys(answers), [], [], []
        values = texts.cast(pa.binary())
        for first, firsts, runs, _, whole in _document_runs(texts, window):
            count = int(firsts[-1])
            gone = hashing.covered(np.flatnonzero(whole & exchange.is_among(runs, keys)), window, count)
            for i, (start, end) in enumerate(zip(firsts[:-1], firsts[1:]), first):
                text, drop = values[i].as_py(), gone[start:end]
                kept.append(_without(text, drop) if drop.any() else text)
                totals.append(end - start)
                removed.append(int(drop.sum()))
        return pa.table({"doc": exchange.replace_field(table, "text", pa.array(kept, pa.binary())),
                         "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())})
    return work


def remove_repeats(docs: DataFrame, window: int = WINDOW,
                   batch_bytes: int = exchange.BATCH_BYTES) -> DataFrame:
    """Documents without the words of repeated windows.

    Returns one row per input row: ``doc``, a struct of the input's columns whose
    ``text`` lacks the removed words, ``n_words`` and ``n_removed``.  Words are
    maximal runs without ASCII white space.  White space between kept words stays
    as it is, and a text that loses no word is returned unchanged, also a null or
    blank one; of repeated rows every copy loses the shared windows.
    An empty table gives no rows, and further columns may have any name.
    """
    if window < PERIOD + 3:
        raise ValueError(f"window must be at least {PERIOD + 3} words")
    dealt, shards = exchange.in_batches(docs, batch_bytes)
    ranges = exchange.first_ranges(shards)
    anchors = exchange.repeated(exchange.per_batch(dealt, _anchors(window, ranges), exchange.OFFER), shards)
    windows = exchange.repeated(exchange.with_answers(dealt, anchors, _windows(window, ranges), exchange.OFFER), shards)
    schema = T.StructType([dealt.schema["doc"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return exchange.with_answers(dealt, windows, _removal(window), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words, joined by one space, of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("doc.text", F.lit("")), WHITE_SPACE, " "))
    return remove_repeats(docs).select("doc.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))

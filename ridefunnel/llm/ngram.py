"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: its share after the previous
word, its share of all words, and an equal share for every known word and one
unknown one.  How much each counts depends on how often the previous word was
seen; the weights of each such frequency bucket are learned by expectation
maximisation on part of the training documents, each with its own counts taken
out of the model.

Counts are exchanged between batches of documents and shards of words, as each
batch's distinct words and word pairs, so that frequent words cost no more than
rare ones.  What the documents need of them is written once, and weights and
scores are computed from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefunnel.llm import exchange, hashing
from ridefunnel.llm.components import stored

END = np.uint64(0x5851F42D4C957F2D)
# With 36 bits more than batches, a pair meets another's key in about 2 of 100,000 lookups at any size.
PAIR_BITS = 36
BUCKETS = 24
GRID = 8
ROUNDS = 60


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a batch's tokens, those before them, and where each document's tokens start."""
    data, bounds = hashing.text_bytes(exchange.doc_field(table, "text"))
    parts, sizes = [], []
    for first, last in hashing.blocks(bounds):
        words, firsts = hashing.word_hashes(hashing.LOWER[data[bounds[first]:bounds[last]]],
                                            bounds[first:last + 1] - bounds[first])
        parts.append(np.insert(words, firsts[1:], END))
        sizes.append(np.diff(firsts) + 1)
    words = np.concatenate(parts)
    return words, np.concatenate([[END], words[:-1]]), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _keys(table: pa.Table, shards: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The key of every token and of every pair, and the documents' offsets."""
    words, before, firsts = _tokens(table)
    drop = np.uint64(max(0, 64 - PAIR_BITS - shards.bit_length()))
    return [words, hashing.blend(before, words) >> drop << drop], firsts


def _training(table: pa.Table, firsts: np.ndarray) -> np.ndarray:
    held_out = table["held_out"].to_numpy()
    return np.repeat(~held_out, np.diff(firsts))


def _offers(shards: int):
    ranges = exchange.first_ranges(shards)

    def work(table: pa.Table) -> pa.Table:
        columns, firsts = _keys(table, shards)
        training, rows = _training(table, firsts), []
        for kind, keys in enumerate(columns):
            known, learned = exchange.count_distinct(keys)[0], exchange.count_distinct(keys[training])
            counts = np.zeros(len(known), np.int64)
            counts[np.searchsorted(known, learned[0])] = learned[1]
            sent = exchange.offer(table["batch"][0].as_py(), known, counts, ranges)
            rows.append(sent.set_column(0, "shard", pa.array(sent["shard"].to_numpy() + kind * ranges, pa.int32())))
        return pa.concat_tables(rows)
    return work


def _totals(offers: pa.Table) -> pa.Table:
    sent = [exchange.unpack_sorted(k.as_py()) for k in offers["keys"]]
    known = exchange.count_distinct(np.concatenate(sent))[0]
    total = np.zeros(len(known), np.int64)
    places = [np.searchsorted(known, keys) for keys in sent]
    for at, counts in zip(places, offers["counts"]):
        total[at] += exchange.unpack(counts.as_py(), np.int64)
    learned = [int(np.count_nonzero(total))] + [0] * (len(sent) - 1)
    return pa.table({"shard": offers["shard"], "batch": offers["batch"], "learned": pa.array(learned, pa.int64()),
                     "totals": pa.array([exchange.pack(total[at]) for at in places], pa.binary())})


def _pass_on(offers: pa.Table, answers: pa.Table) -> pa.Table:
    """Totals for the keys of each batch, out of those for the keys of several batches."""
    sent = [exchange.unpack_sorted(k.as_py()) for k in offers["keys"]]
    known, answers = exchange.count_distinct(np.concatenate(sent))[0], answers.sort_by("shard")
    total = np.concatenate([exchange.unpack(t.as_py(), np.int64) for t in answers["totals"]])
    learned = [sum(answers["learned"].to_pylist())] + [0] * (len(sent) - 1)
    return pa.table({"shard": offers["shard"], "batch": offers["batch"], "learned": pa.array(learned, pa.int64()),
                     "totals": pa.array([exchange.pack(total[np.searchsorted(known, keys)]) for keys in sent], pa.binary())})


def _own_counts(keys: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in its own document."""
    own = np.empty(len(keys), np.int64)
    for start, end in zip(firsts[:-1], firsts[1:]):
        _, which, counts = np.unique(keys[start:end], return_inverse=True, return_counts=True)
        own[start:end] = counts[which]
    return own


def _look_up(shards: int):
    ranges = exchange.first_ranges(shards)

    def work(table: pa.Table, answers: pa.Table) -> pa.Table:
        columns, firsts = _keys(table, shards)
        answers = answers.sort_by("shard")
        is_pair = answers["shard"].to_numpy() >= ranges
        blobs, counts = answers["totals"].to_pylist(), []
        for kind, keys in enumerate(columns):
            total = np.concatenate([exchange.unpack(b, np.int64) for b, p in zip(blobs, is_pair) if p == bool(kind)])
            counts.append(total[np.searchsorted(exchange.count_distinct(keys)[0], keys)])
        ends = firsts[1:] - 1
        context = np.concatenate([[counts[0][ends[0]]], counts[0][:-1]])
        weighs, rows = table["weighs"].to_numpy(), []
        for i, (start, end) in enumerate(zip(firsts[:-1], firsts[1:])):
            own = slice(start, end)
            seen, pairs, after = counts[0][own], counts[1][own], context[own]
            deleted = None
            if weighs[i]:
                edge = np.array([0, end - start])
                mine, mine_pairs = _own_counts(columns[0][own], edge), _own_counts(columns[1][own], edge)
                deleted = exchange.pack(np.concatenate([
                    seen - mine, pairs - mine_pairs, after - np.concatenate([[1], mine[:-1]])]))
            rows.append((end - start, int(np.count_nonzero(seen)), float(np.log10(seen + 1).sum()),
                         exchange.pack(np.concatenate([seen, pairs, after[:1]])), deleted))
        size, known, base, blob, deleted = zip(*rows)
        learned = sum(x for x, p in zip(answers["learned"].to_pylist(), is_pair) if not p)
        return pa.table({
            "doc_id": exchange.doc_field(table, "doc_id"), "held_out": table["held_out"],
            "n_tokens": pa.array(size, pa.int64()), "n_known": pa.array(known, pa.int64()),
            "base": pa.array(base, pa.float64()), "counts": pa.array(blob, pa.binary()),
            "deleted": pa.array(deleted, pa.binary()), "learned": pa.array([learned] + [0] * (len(rows) - 1), pa.int64())})
    return work


def _estimates(seen: np.ndarray, pairs: np.ndarray, after: np.ndarray, tokens: int, words: int):
    """Frequency bucket of the previous word and the three estimates for each token."""
    bucket = np.minimum(np.log2(np.maximum(after, 0) + 1).astype(np.int64), BUCKETS - 1)
    return bucket, np.stack([np.minimum(pairs / np.maximum(after, 1), 1.0) * (after > 0),
                             seen / max(tokens, 1), np.full(len(seen), 1 / (words + 1))])


def _grid(tokens: int, words: int):
    """Counts of tokens whose bucket and estimates, on a logarithmic grid, are alike."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [exchange.unpack(b.as_py(), np.int64).reshape(3, -1) for b in batch["deleted"]]
            if counts:
                bucket, parts = _estimates(*np.maximum(np.concatenate(counts, axis=1), 0), tokens, words)
                steps = [np.where(p > 0, np.round(-GRID * np.log2(np.maximum(p, 2.0**-60))), -1).astype(np.int64)
                         for p in parts[:2]]
                cell, n = np.unique((bucket << 20) + ((steps[0] + 1) << 10) + steps[1] + 1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])
    return work


def mixture_weights(cells: np.ndarray, counts: np.ndarray, words: int) -> np.ndarray:
    """Weights of the three estimates for each bucket, by expectation maximisation."""
    bucket, steps = cells >> 20, [((cells >> 10) & 1023) - 1, (cells & 1023) - 1]
    parts = np.stack([np.where(s < 0, 0.0, 2.0 ** (-s / GRID)) for s in steps] + [np.full(len(cells), 1 / (words + 1))])
    weights = np.full((3, BUCKETS), 1 / 3)
    for _ in range(ROUNDS):
        share = weights[:, bucket] * parts
        share *= counts / share.sum(axis=0)
        weights = np.stack([np.bincount(bucket, s, BUCKETS) for s in share]) + np.array([[0.1], [0.3], [0.1]])
        weights /= weights.sum(axis=0)
    return weights


def _score(weights: np.ndarray, tokens: int, words: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for blob, size in zip(batch["counts"], batch["n_tokens"].to_numpy()):
                counts = exchange.unpack(blob.as_py(), np.int64)
                seen, pairs = counts[:size], counts[size:2 * size]
                after = np.concatenate([counts[2 * size:], seen[:-1]])
                bucket, parts = _estimates(seen, pairs, after, tokens, words)
                scores.append(float(np.log10((weights[:, bucket] * parts).sum(axis=0)).sum()))
            kept = [c for c in batch.schema.names if c != "counts"]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(scores, pa.float64())],
                                             kept + ["score"])
    return work


def score_texts(docs: DataFrame, held_out: Column, batch_bytes: int = exchange.BATCH_BYTES) -> DataFrame:
    """Log10 probability of each text under a model of the documents for which ``held_out`` is not true.

    Tokens are lower-cased words and one end per document.  Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training documents), ``train_tokens``, ``base_score`` (add-one
    smoothed word frequencies) and ``score``.  A null or blank text has the end as
    its only token; repeated rows count each time; if nothing is left for training
    every token is unknown.  An empty table gives no rows; further columns are not
    read.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    dealt, shards = exchange.in_batches(docs, batch_bytes)
    weighs = ~F.col("doc.held_out") & (F.pmod(F.xxhash64("doc.doc_id", F.lit("weights")), F.lit(8)) == 0)
    dealt = dealt.select("batch", "doc", F.col("doc.held_out").alias("held_out"), weighs.alias("weighs"))
    totals = exchange.ask(exchange.per_batch(dealt, _offers(shards), exchange.OFFER), shards, _totals, _pass_on,
                          "shard int, batch int, learned long, totals binary")
    schema = T.StructType([docs.schema["doc_id"], docs.schema["held_out"]] + [T.StructField(n, k()) for n, k in (
        ("n_tokens", T.LongType), ("n_known", T.LongType), ("base", T.DoubleType), ("counts", T.BinaryType),
        ("deleted", T.BinaryType), ("learned", T.LongType))])
    counted = stored(exchange.with_answers(dealt, totals, _look_up(shards), schema), "counted")

    size = counted.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("learned")).first()
    tokens, words = size[0] or 0, size[1] or 0
    cells = counted.filter("deleted is not null").select("deleted").mapInArrow(
        _grid(tokens, words), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = mixture_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), words)
    scored = counted.select("doc_id", "held_out", "n_tokens", "n_known", "base", "counts").mapInArrow(
        _score(weights, tokens, words), T.StructType(schema.fields[:5] + [T.StructField("score", T.DoubleType())]))
    base = F.col("base") - F.col("n_tokens") * float(np.log10(tokens + words + 1))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         base.alias("base_score"), "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)

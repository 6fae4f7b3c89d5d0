"""Predict toxicity labels with a chain of linear classifiers.

A text is described by its distinct words, word beginnings and runs of signs,
hashed into ``WIDTH`` cells.  For every label each cell gets a log-odds weight
from one count over a sample of labelled documents, and a small logistic
regression turns the weights found in a text into a probability.  A later
label's regression also gets the probabilities of the earlier labels.  In
training all of these come from the counts of the other fold only, so that the
later model learns to trust them no more than they deserve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefunnel.llm import exchange, hashing
from ridefunnel.llm.components import stored

FIT_ROWS = 20_000
FOLDS = 2
WIDTH = 1 << 20
STEM = 5
LEAST_Z = 4.0
# 0: white space, 1: letters, digits and bytes of other alphabets, 2: signs.
KIND = np.where(hashing.IS_SPACE, 0, np.where(np.isin(np.arange(256), [
    *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]), 1, 2))


def cells(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of documents: their number, and document and cell of every distinct feature."""
    data, bounds = hashing.text_bytes(texts)
    for first, last in hashing.blocks(bounds, hashing.SMALL_BLOCK_BYTES):
        own = bounds[first:last + 1] - bounds[first]
        block = hashing.LOWER[data[bounds[first]:bounds[last]]]
        kind = KIND[block]
        edge = np.ones(len(block) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[own] = True
        edges = np.flatnonzero(edge) if len(block) else np.zeros(1, np.int64)
        starts, ends = edges[:-1], edges[1:]
        used = kind[starts] > 0
        starts, ends = starts[used], ends[used]
        sums = hashing.prefix_sums(block)
        owner = np.searchsorted(own, starts, "right") - 1
        whole = hashing.span_hash(sums, starts, ends)
        stem = hashing.span_hash(sums, starts, np.minimum(ends, starts + STEM)) ^ np.uint64(1 << 63)
        keys = np.concatenate([whole, stem]) >> np.uint64(64 - WIDTH.bit_length() + 1)
        found = np.unique(np.tile(owner, 2) * WIDTH + keys.astype(np.int64))
        yield last - first, found // WIDTH, found % WIDTH


def _count(labels: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, labels + 1, WIDTH + 1), np.int64)
        for batch in batches:
            fold = batch["fold"].to_numpy()
            marks = np.column_stack([np.ones(len(fold)), *[batch[f"is_{i}"].to_numpy() for i in range(labels)]])
            done = 0
            for size, owner, cell in cells(batch["text"]):
                for f in range(FOLDS):
                    for k in range(labels + 1):
                        chosen = (fold[done:done + size] == f) & (marks[done:done + size, k] > 0)
                        total[f, k, :-1] += np.bincount(cell[chosen[owner]], minlength=WIDTH)
                        total[f, k, -1] += int(chosen.sum())
                done += size
        yield pa.RecordBatch.from_arrays([pa.array([exchange.pack(total.ravel())], pa.binary())], ["counts"])
    return work


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of several tasks' counts."""
    total = sum(exchange.unpack(blob.as_py(), np.int64) for batch in batches for blob in batch["counts"])
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array([exchange.pack(total)], pa.binary())], ["counts"])


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Weight of every cell for each label; 0 where the difference may be chance."""
    every, rows = counts[0, :-1], counts[0, -1]
    out = []
    for one, marked in zip(counts[1:, :-1], counts[1:, -1]):
        rate = marked / max(rows, 1)
        z = (one - every * rate) / np.sqrt(every * rate * (1 - rate) + 0.5)
        odds = np.log((one + 0.1) / (marked + 1)) - np.log((every - one + 0.1) / (rows - marked + 1))
        out.append(np.where(np.abs(z) >= LEAST_Z, odds, 0.0))
    return np.array(out, np.float32)


def evidence(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each label and text: the strongest weight, and the sums for and against."""
    parts = []
    for size, owner, cell in cells(texts):
        part = np.zeros((len(weights), size, 3))
        for k, own in enumerate(weights):
            found = own[cell]
            np.maximum.at(part[k, :, 0], owner, found)
            part[k, :, 1] = np.log1p(np.bincount(owner, np.maximum(found, 0), size))
            part[k, :, 2] = np.log1p(np.bincount(owner, np.maximum(-found, 0), size))
        parts.append(part)
    return np.concatenate(parts, axis=1) if parts else np.zeros((len(weights), 0, 3))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _chance(x, weights)
        slope = x.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def chain_chances(found: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """Probabilities of all labels, each model reading those before it."""
    chances = np.zeros((found.shape[1], 0))
    for own, weights in zip(found, models):
        x = np.column_stack([own, chances, np.ones(len(own))])
        chances = np.column_stack([chances, _chance(x, weights)])
    return chances


def fit_chain(found: np.ndarray, marks: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """A model for each label in turn, which also reads the chances of the labels before it.

    These chances come from models that were fitted without the row's own fold, since
    those of a model that knows the row would look more certain than they will be.
    """
    models, chances = [], np.zeros((len(fold), 0))
    for own, marked in zip(found, marks):
        x = np.column_stack([own, chances])
        models.append(fit_logistic(x, marked))
        unseen = np.empty(len(fold))
        for f in np.unique(fold):
            inside = fold == f
            rest = fit_logistic(x[~inside], marked[~inside])
            unseen[inside] = _chance(np.column_stack([x[inside], np.ones(inside.sum())]), rest)
        chances = np.column_stack([chances, unseen])
    return models


def predict_chain(docs: DataFrame, labels: DataFrame, chain: list[str], fit_rows: int = FIT_ROWS) -> DataFrame:
    """The probability of each label in ``chain`` for every document.

    ``labels`` has ``doc_id`` and a 0/1 column for each label; rows with a null
    label are not used.  The models learn from about ``fit_rows`` labelled
    documents, chosen by a hash of the id.  Returns one row per input row:
    ``doc``, a struct of the input's columns, and ``chances``, a struct with a
    double for each label.  Null and empty texts have no features and get the
    value of a text without evidence; repeated rows are scored alike; without
    labelled rows every probability is 0.  An empty table gives no rows.
    """
    known = labels.select("doc_id", *[F.col(c).cast("double").alias(f"is_{i}") for i, c in enumerate(chain)]).dropna()
    share = min(1.0, fit_rows / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS))), "sample")
    shape = (FOLDS, len(chain) + 1, WIDTH + 1)
    partial = sample.mapInArrow(_count(len(chain)), "counts binary").repartition(8).mapInArrow(_add_up, "counts binary")
    counts = sum((exchange.unpack(bytes(r.counts), np.int64).reshape(shape) for r in partial.collect()), np.zeros(shape, np.int64))
    weights = log_odds(counts.sum(axis=0))
    others = [log_odds(counts.sum(axis=0) - counts[f]) for f in range(FOLDS)]

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = batch["fold"].to_numpy()
            found = np.stack([evidence(batch["text"], w) for w in others])[fold, :, np.arange(len(fold))]
            marks = [batch[f"is_{i}"].to_numpy() for i in range(len(chain))]
            rows = np.column_stack([found.reshape(len(fold), -1), *marks, fold])
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64()))], ["row"])

    rows = np.array([r.row for r in sample.mapInArrow(unseen, "row array<double>").collect()])
    models: list[np.ndarray] = []
    if len(rows):
        found = rows[:, :3 * len(chain)].reshape(len(rows), len(chain), 3).transpose(1, 0, 2)
        models = fit_chain(found, rows[:, 3 * len(chain):-1].T, rows[:, -1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = np.zeros((batch.num_rows, len(chain)))
            if models and batch.num_rows:
                chances = chain_chances(evidence(batch["doc"].field("text"), weights), models)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.StructArray.from_arrays([pa.array(c) for c in chances.T], chain)], ["doc", "chances"])

    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    chances = T.StructType([T.StructField(c, T.DoubleType()) for c in chain])
    return whole.mapInArrow(scored, T.StructType([whole.schema["doc"], T.StructField("chances", chances)]))


def label_chain(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probabilities of the labels ``junk`` (low quality) and then ``toxic``."""
    return predict_chain(docs, labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"), ["junk", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and whether it is held to be so."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = label_chain(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return found.select("doc.doc_id", F.col("chances.toxic").alias("score"),
                        (F.col("chances.toxic") >= 0.5).alias("toxic"))

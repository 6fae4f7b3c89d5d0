"""Score text quality with random Fourier features, ridge regression and isotonic calibration.

Each text is described by a few statistics of its characters and words.  Random
Fourier features of these approximate a Gaussian kernel, so a linear model of
them can follow curved limits between good and bad text.  The ridge solution
needs only the sums of the normal equations, which partitions add up on their
own.  Calibration on rows kept out of the fit turns the raw score into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefunnel.llm import hashing
from ridefunnel.llm.components import stored

FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-4
BINS = 500
GROUPS = 16
CLASSES = {
    "upper": range(65, 91), "digit": range(48, 58), "space": b" \t\n\v\f\r", "line": b"\n", "stop": b".,;:'-",
    "mark": b"!?", "bar": b"|", "sign": b"#$%&*+/<=>@\\^_`{}~[]()\"", "foreign": range(128, 256),
}
NAMES = ["length", *CLASSES, "word", "distinct", "again", "top"]


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text: size, shares of character classes, word length and repetition."""
    data, bounds = hashing.text_bytes(texts)
    rows = []
    for first, last in hashing.blocks(bounds):
        block, own = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        size = np.diff(own)
        columns = [np.log1p(size)]
        for members in CLASSES.values():
            seen = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(members))[block])])
            columns.append(np.sqrt(np.diff(seen[own]) / np.maximum(size, 1)))
        words, firsts = hashing.word_hashes(block, own)
        count = np.diff(firsts)
        columns.append(np.log1p(size / np.maximum(count, 1)))
        repeated = np.zeros((last - first, 3))
        for i, (start, end) in enumerate(zip(firsts[:-1], firsts[1:])):
            if end > start:
                counts = _word_counts(words[start:end])
                repeated[i] = (len(counts) / np.sqrt(end - start) / 10,
                               np.count_nonzero(words[start + 1:end] == words[start:end - 1]) / (end - start),
                               counts.max() / (end - start))
        rows.append(np.column_stack([*columns, repeated]))
    return np.concatenate(rows) if rows else np.empty((0, len(NAMES)))


def _word_counts(words: np.ndarray) -> np.ndarray:
    """How often each distinct word occurs."""
    words = np.sort(words)
    return np.diff(np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1], [True]])))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = statistics(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.FixedSizeListArray.from_arrays(pa.array(numbers.ravel()), len(NAMES)).cast(
                pa.list_(pa.float64()))], ["doc_id", "stats"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(NAMES))


class FourierRidge:
    """Random Fourier features of scaled statistics, and a linear model of them."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        rng = np.random.default_rng(17)
        self.mean, self.scale = mean, np.where(scale > 1e-9, scale, 1.0)
        self.directions = rng.normal(size=(len(NAMES), FEATURES)) / WIDTH
        self.shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.shifts)
        return np.column_stack([waves, np.ones(len(stats))])

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each partition: its part of the normal equations."""
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = self.features(_matrix(batch["stats"]))
            total += x.T @ np.column_stack([x, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def raw(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the uncalibrated score."""
        for batch in batches:
            score = np.clip(self.features(_matrix(batch["stats"])) @ self.weights, -0.5, 1.5)
            kept = [c for c in batch.schema.names if c != "stats"]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(score, pa.float64())], kept + ["raw"])


def _add(table: pa.Table) -> pa.Table:
    return pa.table({"sums": pa.array([sum(np.frombuffer(x.as_py()) for x in table["sums"]).tobytes()], pa.binary())})


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``, by pooling neighbours that are out of order."""
    pools = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, count = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += count
    return np.concatenate([np.full(n, v) for v, _, n in pools]) if pools else np.empty(0)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """The probability that each document is of good quality.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); only rows for which
    ``learn`` holds are used, three quarters to fit the model and the rest to
    calibrate it.  Only the text enters a score.  Returns one row per input row:
    ``doc_id`` and ``score``.  Null counts as empty text, which gets a score like
    any other; repeated rows score alike; without usable labels every score is
    0.5.  An empty table gives no rows; further columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(docs.select("doc_id", "text").mapInArrow(_describe, f"doc_id {kind}, stats array<double>"), "stats")
    known = labels.filter(learn).select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    known = described.join(known.dropDuplicates(["doc_id"]), "doc_id").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)))
    fit, rest = known.filter("part > 0"), known.filter("part = 0")
    moments = fit.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(NAMES))]).first()
    if moments[0] is None:
        return described.select("doc_id", F.lit(0.5).alias("score"))
    model = FourierRidge(*np.array(moments, float).reshape(2, -1))
    parts = fit.select("stats", "label").mapInArrow(model.sums, "sums binary")
    parts = parts.groupBy(F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("g")).applyInArrow(_add, "sums binary")
    sums = sum(np.frombuffer(r.sums) for r in parts.collect()).reshape(FEATURES + 1, -1)
    penalty = RIDGE * sums[-1, -2] * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    kept = rest.select("stats", "label").mapInArrow(model.raw, "label double, raw double")
    bins = kept.groupBy(F.floor(F.col("raw") * BINS).alias("bin")).agg(
        F.avg("raw"), F.avg("label"), F.count("*")).orderBy("bin").collect()
    _, at, share, count = np.array(bins, float).reshape(-1, 4).T
    if not len(at):
        at, share, count = np.array([0.0, 1.0]), np.array([0.0, 1.0]), np.ones(2)
    level = isotonic(share, count)

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in model.raw(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.interp(batch["raw"], at, level))],
                                             ["doc_id", "score"])
    return described.mapInArrow(calibrated, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a third of the labels, by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Group near-duplicate documents by MinHash with tensored bands, confirmed on full shingle sets.

A document's set is its distinct runs of five lower-cased words.  Two documents
are linked when their sets have a Jaccard similarity of at least 0.75.

Ordinary banding needs fresh minhashes for each of its tables.  Here a document
gets ``COLLECTIONS`` small collections of two minhashes, and every pair of
collections makes one table key, so 28 minhashes serve 91 tables.  Two documents
meet in a table when any two collections agree; at a similarity of exactly 0.75
that fails for 2 pairs in 10,000, and for far fewer above it.

Documents with equal sets are one class from the start.  In each table a class
is compared only with the class of its bucket that meets the most others, the
one nearest to the common text, which settles a bucket of true copies in one
pass over its members.  Where classes that meet through buckets are then still in
different components, all of them are compared, block by block, so that no link
is lost.

Tables of keys and class numbers take far more memory than their files suggest, and
Spark would send them whole to every executor.  Joins of such tables therefore ask
for a merge join.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefunnel.llm import exchange, hashing
from ridefunnel.llm.components import connected, connected_twice, stored

SHINGLE = 5
PERCENT = 75
COLLECTIONS, PER_COLLECTION = 14, 2
SPREAD_CLASSES = 8192
BLOCK_CLASSES = 256
BLOCK_COLUMNS = 20_000
TABLES = list(combinations(range(COLLECTIONS), 2))
_MULTIPLIERS = np.random.default_rng(75).integers(1, 2**63, (2, COLLECTIONS * PER_COLLECTION)).astype(np.uint64)
_MULTIPLIERS[0] |= np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order."""
    data, bounds = hashing.text_bytes(texts)
    for first, last in hashing.blocks(bounds, hashing.SMALL_BLOCK_BYTES):
        block = hashing.LOWER[data[bounds[first]:bounds[last]]]
        words, firsts = hashing.word_hashes(block, bounds[first:last + 1] - bounds[first])
        runs = hashing.run_hashes(words, SHINGLE)
        for start, end in zip(firsts[:-1], firsts[1:]):
            if end - start >= SHINGLE:
                yield np.unique(runs[start:end - SHINGLE + 1])
            else:
                yield hashing.run_hashes(words[start:end], end - start) if end > start else words[:0]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            least = [int((shingles * a + b).min()) if len(shingles) else 0 for a, b in _MULTIPLIERS.T]
            sketches.append(hashing.run_hashes(np.array(least, np.uint64), PER_COLLECTION)[::PER_COLLECTION]
                            .view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "digest", "sketch"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, other in zip(shingle_sets(batch["text_a"]), shingle_sets(batch["text_b"])):
            common = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(100 * common >= PERCENT * (len(one) + len(other) - common))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _table_keys(classes: DataFrame) -> DataFrame:
    """The key of each class in every table, as ``class`` and ``key``.

    There are many times more keys than classes, and nearly all differ, so a task that counts
    them holds them all.  The classes are therefore dealt into tasks of ``SPREAD_CLASSES``.
    """
    firsts, seconds = (F.lit([t[i] for t in TABLES]) for i in (0, 1))
    key = lambda t: F.xxhash64(t, F.col("sketch")[firsts[t]], F.col("sketch")[seconds[t]])
    dealt = classes.select("class", "sketch").repartition(math.ceil(classes.count() / SPREAD_CLASSES) or 1)
    return dealt.select("class", F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(len(TABLES) - 1)), key)).alias("key"))


def _texts(used: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """One text of each class that occurs in ``used``."""
    wanted = classes.join(used.select("class").distinct().hint("merge"), "class").select(
        "class", F.col("member.doc_id").alias("id"), F.col("member.text_hash").alias("hash"))
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["id"]) & (docs["text_hash"] == wanted["hash"]))
    return texts.select("class", "text").dropDuplicates(["class"])  # Repeated rows share an id and a text.


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of classes whose full shingle sets are similar."""
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("class")), classes, docs).repartition("class")
    side = lambda c: texts.select(F.col("class").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.hint("merge").join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _similar, "a long, b long")


def _ordered(one: str, other: str) -> list:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def _link_block(table: pa.Table) -> pa.Table:
    """Compares all texts of a block; links each to the first one it is connected with."""
    sets = list(shingle_sets(table["text"]))
    sizes = np.array([len(s) for s in sets])
    owner, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    known, counts = exchange.count_distinct(flat)
    known = known[counts > 1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(known), BLOCK_COLUMNS):
        part = known[first:first + BLOCK_COLUMNS]
        at = exchange.is_among(flat, part)
        holds = np.zeros((len(sets), len(part)), np.float32)
        holds[owner[at], np.searchsorted(part, flat[at])] = 1
        common += holds @ holds.T
    np.fill_diagonal(common, sizes)
    linked = 100 * common >= PERCENT * (sizes[:, None] + sizes - common)
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label, len(sets)).min(axis=1)
    classes = table["class"].to_numpy()
    return pa.table({"a": pa.array(classes), "b": pa.array(classes[label])}).filter(
        pa.array(label != np.arange(len(sets))))


def _compared_in_blocks(clusters: DataFrame, roots: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links within the clusters whose classes are not all in one component yet.

    A cluster is dealt into blocks, and every two blocks meet in one task, so a
    class is sent once for each block and pairs are never rows.
    """
    placed = clusters.select(F.col("node").alias("class"), F.col("root").alias("cluster")).join(
        roots.select(F.col("node").alias("class"), F.col("root").alias("own")).hint("merge"), "class", "left").withColumn(
        "own", F.coalesce("own", "class"))
    mixed = placed.groupBy("cluster").agg(F.count("*").alias("n"), F.min("own").alias("low"), F.max("own").alias("high"))
    mixed = mixed.filter("low < high").select("cluster", F.ceil(F.col("n") / BLOCK_CLASSES).alias("blocks"))
    members = placed.join(mixed, "cluster").select(
        "class", "cluster", F.pmod(F.xxhash64("class"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    members = members.select("class", "cluster", *_ordered("block", "other"))
    return members.hint("merge").join(_texts(members, classes, docs), "class").groupBy("cluster", "a", "b").applyInArrow(
        _link_block, "a long, b long")


def link_near_copies(docs: DataFrame) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest ``doc_id`` reachable over links, its own
    included), ``kept`` (whether it is that document), ``text_hash`` and
    ``stands`` (whether the row's id and text are the ones that stand for the
    component, one text also where several share an id or have none).  A text of
    fewer than five words has its whole word sequence as its only shingle; null
    and blank texts have none and are linked with nothing.  Repeated rows belong
    together and are kept or not alike; a row without an id can link others and
    takes the component's id.  An empty table gives no rows; further columns are
    not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    signed = stored(docs.mapInArrow(
        _sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, "
               "digest binary, sketch array<long>"), "signed")
    classes = stored(signed.filter("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("member"),
        F.first("sketch").alias("sketch"))
        .withColumn("class", F.monotonically_increasing_id()), "classes")

    entries = _table_keys(classes)
    buckets = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(entries.join(buckets.hint("merge"), "key"), "shared")
    company = shared.groupBy("class").agg(F.sum("n").alias("company"))
    hubs = shared.join(company.hint("merge"), "class").groupBy("key").agg(F.max(F.struct("company", "class")).alias("hub"))
    pairs = shared.join(hubs.hint("merge"), "key").filter(F.col("class") != F.col("hub.class"))
    pairs = stored(pairs.select(*_ordered("class", "hub.class")).distinct(), "pairs")
    links = stored(_confirmed(pairs, classes, docs), "links")
    clusters, roots = connected_twice(pairs, links)

    more = stored(_compared_in_blocks(clusters, roots, classes, docs), "links")
    if not more.isEmpty():
        roots = connected(more.union(roots))

    rooted = classes.join(roots.hint("merge"), classes["class"] == roots["node"], "left").select(
        "digest", F.coalesce("root", "class").alias("root"), "member")
    least = rooted.groupBy("root").agg(F.min("member").alias("first"))
    found = signed.join(rooted.join(least, "root").select("digest", "first"), "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    stands = (F.col("n_shingles") == 0) | (
        F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash")))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"), "text_hash", stands.alias("stands"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the corpus are near-duplicates, and of which document."""
    return link_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("stands")

"""A store of token ids in which any short document can be read on its own.

The ids of every document, little-endian 32-bit numbers, are one zstandard frame.
Frames of short texts hold little that repeats, so all frames share a dictionary
that was trained on the ids of about ``SAMPLE_DOCUMENTS`` short documents.  A store is a
folder of three tables:

``blocks``
    About ``BLOCK_BYTES`` of frames in a row, in ascending order of documents, with
    an index: for each document its id, token count and the place where its frame
    ends; the smallest and largest id; and the hash of the dictionary.
``parts``
    How many tokens all earlier parts hold.  A part is what one task wrote.
``dictionary``
    The dictionary under its hash.

Spark writes and commits the tables, so tasks that are repeated after the loss of
an executor leave nothing behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridefunnel.llm import tokens
from ridefunnel.session import new_work_dir

END_OF_DOCUMENT = 2
LEVEL = 3
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 8192


def _serialized(ids: np.ndarray, end_id: int) -> bytes:
    return np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()


def _train(definition: str, end_id: int, size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.worker_encoder(definition)
        samples = [_serialized(ids, end_id) for batch in batches for ids in tokens.encoded(encoder, batch["text"])]
        try:
            trained = zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:  # There are too few samples to choose from, so they are all kept.
            trained = b"".join(samples)[-size:]
        yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], ["dictionary"])
    return work


def train_dictionary(docs: DataFrame, definition: str, end_id: int = END_OF_DOCUMENT,
                     size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary of at most ``size`` bytes for the serialized ids of short documents.

    One task learns it from about ``SAMPLE_DOCUMENTS`` random texts among those of at
    most ``SAMPLE_CHARS`` characters.  It only affects how small the store gets.
    Without such texts it is empty.
    """
    short = docs.select("text").filter(F.char_length("text") <= SAMPLE_CHARS)
    share = min(1.0, SAMPLE_DOCUMENTS / max(short.count(), 1))
    sample = short.sample(share, seed=1).limit(2 * SAMPLE_DOCUMENTS).coalesce(1)
    found = sample.mapInArrow(_train(definition, end_id, size), "dictionary binary").first()
    return bytes(found.dictionary) if found else b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary as its bytes say: trained, or plain content."""
    return zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)


def _write(definition: str, end_id: int, dictionary: bytes, block_bytes: int, kind: pa.DataType):
    name = hashlib.sha256(dictionary).hexdigest()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shared = tokens.worker_encoder(definition), _shared(dictionary)
        shared.precompute_compress(level=LEVEL)
        pack = zstandard.ZstdCompressor(dict_data=shared, level=LEVEL)
        part, before, begun = TaskContext.get().partitionId(), 0, 0
        docs, counts, frames, filled = [], [], [], 0

        def block() -> pa.RecordBatch:
            one = lambda values, kind: pa.array([values], pa.list_(kind))
            named = [doc for doc in docs if doc is not None]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([begun], pa.int64()), pa.array([name]), pa.array(named[:1] or [None], kind),
                 pa.array(named[-1:] or [None], kind), one(docs, kind),
                 one(counts, pa.int64()), one(np.cumsum([len(f) for f in frames]), pa.int64()),
                 pa.array([b"".join(frames)], pa.binary())],
                ["part", "before", "dictionary", "first_id", "last_id", "doc_ids", "counts", "frame_ends", "frames"])
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), tokens.encoded(encoder, batch["text"])):
                docs.append(doc), counts.append(len(ids) + 1), frames.append(pack.compress(_serialized(ids, end_id)))
                before, filled = before + counts[-1], filled + len(frames[-1])
                if filled >= block_bytes:
                    yield block()
                    begun, docs, counts, frames, filled = before, [], [], [], 0
        if docs:
            yield block()
    return work


def write_store(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_OF_DOCUMENT,
                block_bytes: int = BLOCK_BYTES) -> None:
    """Write the ids of every text, followed by ``end_id``, to a new store at ``path``.

    Documents are in ascending order of ``doc_id``, those without one last.  Null
    counts as empty text, repeated rows are all written, further columns are not
    read, and an empty table gives an empty store.
    """
    with open(tokenizer_file or tokens.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    spark, field = docs.sparkSession, docs.schema["doc_id"].dataType
    dictionary = train_dictionary(docs, definition, end_id)
    # The row number spreads rows that share an id.
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    order = [F.asc_nulls_last("doc_id"), F.asc("row")]
    kind = pa.string() if field.simpleString() == "string" else pa.int64()
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        _write(definition, end_id, dictionary, block_bytes, kind),
        f"part int, before long, dictionary string, first_id {field.simpleString()}, last_id {field.simpleString()}, "
        f"doc_ids array<{field.simpleString()}>, counts array<long>, frame_ends array<long>, frames binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda all_, own: all_ + own)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(total).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))],
                          "hash string, content binary").write.parquet(f"{path}/dictionary")


def _read(dictionaries: dict[str, bytes], wanted: set | None):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {name: zstandard.ZstdDecompressor(dict_data=_shared(content)) for name, content in dictionaries.items()}
        for batch in batches:
            for at in range(len(batch)):
                docs, counts, ends = (batch[c][at].values for c in ("doc_ids", "counts", "frame_ends"))
                counts, ends = counts.to_numpy(), ends.to_numpy()
                starts = batch["before"][at].as_py() + np.cumsum(counts) - counts
                frames, unpack = memoryview(batch["frames"][at].as_buffer()), readers[batch["dictionary"][at].as_py()]
                some = np.arange(len(docs)) if wanted is None else np.array(
                    [i for i, doc in enumerate(docs.to_pylist()) if doc in wanted], np.int64)
                for few in np.array_split(some, max(1, len(some) // 1000)):
                    ids = [unpack.decompress(frames[ends[i - 1] if i else 0:ends[i]]) for i in few]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(few), batch["part"][at].as_py()), pa.int32()), docs.take(pa.array(few)),
                         pa.array(starts[few], pa.int64()), pa.array(counts[few], pa.int64()), pa.array(ids, pa.binary())],
                        ["part", "doc_id", "before", "n_tokens", "ids"])
    return work


def read_store(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """The documents of a store: ``part``, ``doc_id``, ``before``, ``n_tokens`` and ``ids``.

    ``before`` counts the tokens of earlier documents in the same part.  With a few
    ``doc_ids``, only the blocks that can hold them are read, and only their own
    frames are decompressed.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        within = [(F.col("first_id") <= doc) & (F.col("last_id") >= doc) for doc in doc_ids]
        blocks = blocks.filter(reduce(Column.__or__, within, F.lit(False)))
    dictionaries = {row.hash: bytes(row.content) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(_read(dictionaries, None if doc_ids is None else set(doc_ids)),
                             f"part int, doc_id {kind}, before long, n_tokens long, ids binary")


def with_start(documents: DataFrame, path: str) -> DataFrame:
    """The rows of a store with ``start``, the tokens of all documents before each, in place of ``part`` and ``before``."""
    parts = documents.sparkSession.read.parquet(f"{path}/parts")
    return documents.join(parts, "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from a store of the whole corpus."""
    path = new_work_dir(spark, "token-store")
    write_store(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    found = read_store(spark, path).select("part", "doc_id", "before", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_start(found, path).select("doc_id", "start", "n_tokens", "ids_crc32")

"""Pack tokenized documents into sequences of a fixed length, best fit in a tree of rounds.

Documents that are longer than a sequence are cut; everything else stays whole.
In the first round groups of pieces are packed on their own: from the longest
piece down, each goes to the fullest sequence that still has room.  Sequences
that are nearly full are done.  The others become items of the next round, in
fewer groups, and so on until one group is left or a round no longer fills any
more of them.  No task sees more than about ``GROUP_ITEMS`` items, at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefunnel.llm import tokens
from ridefunnel.llm.components import stored

SEQUENCE = 1024
END_OF_DOCUMENT = 2
GROUP_ITEMS = 200_000
NEARLY_FULL = 8


def _cut(definition: str, capacity: int, end_id: int) -> Callable[[Iterator], Iterator]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.worker_encoder(definition)
        for batch in batches:
            source, piece, start, length, ids = [], [], [], [], []
            for row, own in enumerate(tokens.encoded(encoder, batch["text"])):
                own = np.append(own, np.uint32(end_id))
                edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    source.append(row), piece.append(i), start.append(a), length.append(b - a)
                    ids.append(own[a:b].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(source, pa.int32())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])
    return work


def pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE,
           end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at most ``capacity`` tokens.

    Only documents with more tokens are cut, and then the first piece may be
    shorter than the others.  Returns ``doc_id``, ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length`` and ``ids`` (little-endian
    32-bit).  Null counts as empty text, which has ``end_id`` as its only token;
    every repeated row is kept; an empty table gives no rows.
    """
    with open(tokenizer_file or tokens.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _cut(definition, capacity, end_id), f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, longest items first, each into the fullest bin with room for it."""
    bins, count = np.empty(len(sizes), np.int64), 0
    room = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            left, target, count = capacity, count, count + 1
        bins[item] = target
        left -= size
        if left:
            room[left].append(target)
            open_rooms |= 1 << left
    return bins


def _pack_group(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def work(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["first"].to_numpy(), kind="stable")))
        bins = best_fit(table["size"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        table, bins = table.take(pa.array(order)), bins[order]
        rows, lengths = (table[c].combine_chunks() for c in ("rows", "lengths"))
        edges = np.flatnonzero(np.diff(bins, prepend=-1, append=-1))
        offsets = rows.offsets.to_numpy() - rows.offsets[0].as_py()
        ends = pa.array(offsets[np.append(edges[:-1], len(bins))], pa.int32())
        size = np.add.reduceat(table["size"].to_numpy(), edges[:-1])
        return pa.table({"size": pa.array(size, pa.int64()),
                         "rows": pa.ListArray.from_arrays(ends, rows.flatten()),
                         "lengths": pa.ListArray.from_arrays(ends, lengths.flatten())})
    return work


def pack(cut: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """The rows of ``cut`` with the sequence each one belongs to.

    ``cut`` has a column ``length`` of 1 to ``capacity`` and any others; the
    result has the same columns and ``sequence_id`` and ``offset``, the place in
    that sequence, without gaps from 0.  These replace columns of ``cut`` with the same
    names.  An empty table gives no rows.
    """
    others = [c for c in cut.columns if c not in ("sequence_id", "offset")]
    cut = stored(cut.select(F.struct(*[cut[f"`{c}`"] for c in others]).alias("piece"),
                            F.monotonically_increasing_id().alias("row")), "pieces")
    length = F.col("piece.length").cast("long")
    items = cut.select(length.alias("size"), F.array("row").alias("rows"), F.array(length).alias("lengths"))
    done = [items.filter(f"size = {capacity}")]
    items = items.filter(f"size < {capacity}")
    left = items.count()
    while left:
        groups = math.ceil(left / GROUP_ITEMS)
        packed = stored(items.select("*", F.col("rows")[0].alias("first"),
                                     F.pmod(F.xxhash64(F.col("rows")[0]), F.lit(groups)).alias("part"))
                        .groupBy("part").applyInArrow(
                            _pack_group(capacity), "size long, rows array<long>, lengths array<long>"), "packed")
        items = packed.filter(f"size < {capacity - NEARLY_FULL}")
        before, left = left, items.count()
        if groups == 1 or left > 0.9 * before:
            done.append(packed)
            break
        done.append(packed.filter(f"size >= {capacity - NEARLY_FULL}"))
    sequences = reduce(DataFrame.union, done).select(F.monotonically_increasing_id().alias("sequence_id"), "rows",
                                                     "lengths")
    before = F.aggregate(F.slice("lengths", 1, F.col("at")), F.lit(0).cast("long"), lambda total, n: total + n)
    placed = sequences.select("sequence_id", "lengths", F.posexplode("rows").alias("at", "row")).select(
        "row", "sequence_id", before.alias("offset"))
    return cut.join(placed, "row").select("piece.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

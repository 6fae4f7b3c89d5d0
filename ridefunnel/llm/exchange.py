"""Finding fingerprints that occur more than once, without a row for each occurrence.

Documents are numbered and dealt into batches of bounded size by their numbers,
so that rows that share an id, or have none, are spread like all others.  Each
batch sends its distinct fingerprints, sorted and compressed, to shards that
each own a range of fingerprint values; a shard answers every batch with those
of its fingerprints that are repeated.  However often a passage occurs, a batch
sends it once, so a hot passage weighs one entry per batch and no task receives
all of its occurrences.

Batches and shards both grow with the corpus, so a row from every batch to every
shard would grow with its square.  With more than ``FAN`` shards the fingerprints
therefore travel in several hops.  Each hop sends to at most ``FAN`` ranges of values;
there, ``FAN`` batches are merged into one, which goes on to finer ranges.  The answers
take the same way back.  Every hop moves ``FAN`` rows per batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefunnel.llm.components import stored

BATCH_BYTES = 12 << 20
FAN = 256
OFFER = "shard int, batch int, keys binary, counts binary"


def in_batches(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> tuple[DataFrame, int]:
    """Each document as one struct ``doc`` with its ``row`` number and ``batch``, and the number of batches.

    The numbered rows are written once, because every pass must deal them alike.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")), "rows")
    size = rows.select(F.sum(F.coalesce(F.octet_length("doc.text"), F.lit(0)) + 64)).first()[0] or 0
    count = max(1, math.ceil(size / batch_bytes))
    dealt = rows.select(F.pmod(F.xxhash64("row"), F.lit(count)).cast("int").alias("batch"), "row", "doc")
    return dealt.repartition("batch"), count


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(blob: bytes, kind: type) -> np.ndarray:
    """The integers that ``pack`` was given."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending 64-bit keys as the gaps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(blob: bytes) -> np.ndarray:
    """The keys that ``pack_sorted`` was given."""
    return np.cumsum(unpack(blob, np.uint64), dtype=np.uint64)


def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range of values begins in the ascending ``keys`` (one more at the end)."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def count_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order with their counts."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.diff(first, append=len(keys))


def first_ranges(shards: int) -> int:
    """How many ranges of values a batch sends its keys to."""
    return min(shards, FAN)


def offer(batch: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """The rows that carry one batch's distinct keys to their ranges."""
    cuts = shard_cuts(keys, ranges)
    used = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "shard": pa.array(used, pa.int32()),
        "batch": pa.array(np.full(len(used), batch), pa.int32()),
        "keys": pa.array([pack_sorted(keys[cuts[s]:cuts[s + 1]]) for s in used], pa.binary()),
        "counts": pa.array([pack(counts[cuts[s]:cuts[s + 1]].astype(np.int64)) for s in used], pa.binary()),
    })


def _answer(offers: pa.Table) -> pa.Table:
    sent = [unpack_sorted(k.as_py()) for k in offers["keys"]]
    known = count_distinct(np.concatenate(sent))[0]
    total = np.zeros(len(known), np.int64)
    places = [np.searchsorted(known, keys) for keys in sent]
    for at, counts in zip(places, offers["counts"]):
        total[at] += unpack(counts.as_py(), np.int64)
    found = [keys[total[at] > 1] for keys, at in zip(sent, places)]
    some = [i for i, keys in enumerate(found) if len(keys)]
    return _found(offers, found, some)


def _found(offers: pa.Table, keys: list[np.ndarray], some: list[int]) -> pa.Table:
    return pa.table({**{c: offers[c].combine_chunks().take(pa.array(some, pa.int32())) for c in ("shard", "batch")},
                     "keys": pa.array([pack_sorted(keys[i]) for i in some], pa.binary())})


def _merge(ranges: int, finer: int) -> Callable[[pa.Table], pa.Table]:
    """One offer to ``finer`` parts of a range in place of those of several batches."""
    def work(offers: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(k.as_py()) for k in offers["keys"]])
        known, which = np.unique(keys, return_inverse=True)
        counts = np.concatenate([unpack(c.as_py(), np.int64) for c in offers["counts"]])
        sent = offer(offers["many"][0].as_py(), known, np.bincount(which, counts), ranges * finer)
        kind = offers["shard"][0].as_py() // ranges  # Several kinds of keys have shards of their own, one after the other.
        return sent.set_column(0, "shard", pa.array(sent["shard"].to_numpy() + kind * ranges * finer, pa.int32()))
    return work


def ask(offers: DataFrame, shards: int, answer: Callable[[pa.Table], pa.Table],
        pass_on: Callable[[pa.Table, pa.Table], pa.Table], schema: str, ranges: int | None = None) -> DataFrame:
    """What the shards have to say to each batch.

    ``offers`` holds the rows of :func:`offer`; ``answer`` turns all offers to one shard
    into answers with the columns ``shard``, ``batch`` and others, as ``schema`` says.
    ``pass_on`` turns the offers of several batches and the answers to all of them into
    answers to each batch.
    """
    ranges = ranges or first_ranges(shards)
    if ranges >= shards:
        return offers.groupBy("shard").applyInArrow(answer, schema)
    finer = min(FAN, math.ceil(shards / ranges))
    offers = stored(offers, "offers").withColumn("many", F.floor(F.col("batch") / FAN).cast("int"))
    merged = offers.groupBy("shard", "many").applyInArrow(_merge(ranges, finer), OFFER)
    found = ask(merged, shards, answer, pass_on, schema, ranges * finer)
    found = found.withColumn("whole", F.floor(F.col("shard") / finer).cast("int"))
    return offers.groupBy("shard", "many").cogroup(found.groupBy("whole", "batch")).applyInArrow(pass_on, schema)


def _pass_on(offers: pa.Table, answers: pa.Table) -> pa.Table:
    known = merged_keys(answers)
    found = [keys[is_among(keys, known)] for keys in (unpack_sorted(k.as_py()) for k in offers["keys"])]
    return _found(offers, found, [i for i, keys in enumerate(found) if len(keys)])


def repeated(offers: DataFrame, shards: int) -> DataFrame:
    """For each batch, those of its keys whose counts over all batches exceed one."""
    return ask(offers, shards, _answer, _pass_on, "shard int, batch int, keys binary")


def merged_keys(answers: pa.Table) -> np.ndarray:
    """One batch's answers from all shards as one ascending array."""
    parts = [unpack_sorted(k.as_py()) for k in answers["keys"]]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def is_among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values occur in the ascending ``keys``."""
    if not len(keys):
        return np.zeros(len(values), bool)
    at = np.searchsorted(keys, values)
    at[at == len(keys)] = 0
    return keys[at] == values


def per_batch(dealt: DataFrame, work: Callable[[pa.Table], Iterable[pa.Table] | pa.Table],
              schema: str | T.StructType) -> DataFrame:
    """Run ``work`` on the documents of each batch."""
    return dealt.groupBy("batch").applyInArrow(work, schema)


def with_answers(dealt: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: str | T.StructType) -> DataFrame:
    """Run ``work`` on the documents of each batch together with the answers to it."""
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(work, schema)


def doc_field(table: pa.Table, name: str) -> pa.Array:
    """One field of the documents in a batch."""
    return table["doc"].combine_chunks().field(name)


def replace_field(table: pa.Table, name: str, values: pa.Array) -> pa.StructArray:
    """The documents of a batch with one field replaced."""
    docs = table["doc"].combine_chunks()
    fields = [docs.type.field(i) for i in range(docs.type.num_fields)]
    return pa.StructArray.from_arrays([values.cast(f.type) if f.name == name else docs.field(i)
                                       for i, f in enumerate(fields)], fields=fields)

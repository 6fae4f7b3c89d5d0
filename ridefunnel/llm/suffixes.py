"""Remove long byte strings that an earlier document already holds, with a family of suffix arrays.

A suffix array over every byte of a large corpus is many times its size, so the
text is first narrowed down.  Each window of ``LENGTH`` bytes is represented by
the smallest hash among the short strings inside it; equal windows have equal
representatives.  Neighbouring windows with one representative form a segment,
and only segments whose representative occurs in several documents are sent to
the shard that owns it.  Of equal segments in a batch only the first is sent, and
the others follow from it, so that a shard receives a passage once per batch.

A shard takes its segments in the order of their documents, in batches.  Every
new batch gets a suffix array (its suffixes, sorted by their first ``LENGTH``
bytes), is merge-scanned against the arrays already there, which hold only text
of earlier documents, and then joins them; arrays of similar size are merged, so
that a shard keeps a logarithmic number of them and sorts each suffix a
logarithmic number of times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefunnel.llm import exchange, hashing

LENGTH = 50
SEED_LENGTH = 28
SHARDS_PER_BATCH = 8
ARRAY_ROWS = 1 << 16
LAST = np.iinfo(np.int64).max
SEGMENTS = "shard int, batch int, docs binary, places binary, starts binary, sizes binary, text binary"
RANGES = "batch int, places binary, starts binary, ends binary"


def _ordered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The order of a batch's rows by id, the same in every pass, and the ids; rows without an id come last."""
    ids = exchange.doc_field(table, "doc_id").cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
    return np.lexsort((table["row"].to_numpy(), ids)), ids


def _representatives(block: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``length`` bytes the smallest key of the short strings inside it."""
    if len(block) < length:
        return np.empty(0, np.uint64)
    least, span, wanted = hashing.string_keys(block, SEED_LENGTH), 1, length - SEED_LENGTH + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = wanted - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _segments(texts: pa.Array, length: int, hashed: bool = True):
    """For each block of documents: its bytes, and document, first and last window, key and hash of each segment."""
    data, bounds = hashing.text_bytes(texts)
    for first, last in hashing.blocks(bounds):
        own = bounds[first:last + 1] - bounds[first]
        block = data[bounds[first]:bounds[last]]
        least = _representatives(block, length)
        owner = np.repeat(np.arange(last - first), np.diff(own))[:len(least)]
        whole = np.arange(len(least)) + length <= own[1:][owner]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
        starts = np.flatnonzero(new & whole)
        closes = np.ones(len(least), bool)
        closes[:-1] = new[1:] | ~whole[1:]
        ends = np.flatnonzero(closes & whole)
        whole = hashing.span_hash(hashing.prefix_sums(block), starts, ends + length) if hashed else None
        yield first, own, block, owner[starts], starts, ends, least[starts], whole


def _seeds(length: int, ranges: int):
    def work(table: pa.Table) -> pa.Table:
        found = []
        for _, _, _, owner, _, _, keys, _ in _segments(exchange.doc_field(table, "text"), length, hashed=False):
            keys = keys >> np.uint64(16) << np.uint64(16)
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            found.append(keys[new])
        return exchange.offer(table["batch"][0].as_py(), *exchange.count_distinct(np.concatenate(found)), ranges)
    return work


def _take(block: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several spans, one after the other."""
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    return block[np.arange(len(shift)) + shift]


def _equal_spans(text: np.ndarray, first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the bytes from each ``first`` place equal those from the ``second``, for positive sizes."""
    equal = np.ones(len(sizes), bool)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + hashing.BLOCK_BYTES, "right")))
        own = sizes[at:upto]
        same = _take(text, first[at:upto], own) == _take(text, second[at:upto], own)
        equal[at:upto] = np.logical_and.reduceat(same, np.cumsum(own) - own)
        at = upto
    return equal


def _leaders(whole: np.ndarray, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each segment the first one with the same bytes.

    Segments with equal hashes are compared byte by byte; one that differs from the
    first of its hash stands for itself.
    """
    _, firsts, which = np.unique(whole, return_index=True, return_inverse=True)
    lead = firsts[which]
    other = np.flatnonzero(lead != np.arange(len(lead)))
    alike = sizes[other] == sizes[lead[other]]
    alike[alike] = _equal_spans(text, begins[other[alike]], begins[lead[other[alike]]], sizes[other[alike]])
    lead[other[~alike]] = other[~alike]
    return lead


def _shipping(length: int, shards: int):
    def work(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows and answers.num_rows:
            order, ids = _ordered(table)
            ids = ids[order]
            seeds = exchange.merged_keys(answers)
            parts = []
            for first, own, block, owner, starts, ends, keys, whole in _segments(
                    exchange.doc_field(table, "text").take(pa.array(order)), length):
                some = exchange.is_among(keys >> np.uint64(16) << np.uint64(16), seeds)
                owner, starts, keys = owner[some], starts[some], keys[some]
                sizes = ends[some] - starts + length
                parts.append((keys, owner + first, starts - own[owner], sizes, whole[some], _take(block, starts, sizes)))
            keys, places, starts, sizes, whole, text = (np.concatenate(x) for x in zip(*parts))
            begins = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
            sent = np.unique(_leaders(whole, text, begins, sizes))
            by_key = sent[np.argsort(keys[sent], kind="stable")]
            cuts = exchange.shard_cuts(keys[by_key], shards)
            batch = table["batch"][0].as_py()
            for shard in np.flatnonzero(np.diff(cuts)):
                at = np.sort(by_key[cuts[shard]:cuts[shard + 1]])
                rows.append((int(shard), batch, exchange.pack(ids[places[at]]),
                             exchange.pack(places[at].astype(np.int32)), exchange.pack(starts[at].astype(np.int64)),
                             exchange.pack(sizes[at].astype(np.int64)),
                             zstandard.ZstdCompressor(level=1).compress(_take(text, begins[at], sizes[at]).tobytes())))
        columns = list(zip(*rows)) or [[]] * 7
        kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 5
        names = ["shard", "batch", "docs", "places", "starts", "sizes", "text"]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})
    return work


class SuffixFamily:
    """Sorted suffixes of the text seen so far, in arrays whose sizes grow geometrically."""

    def __init__(self, length: int):
        self.length = length
        self.arrays: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, text: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add suffixes of documents no earlier than those seen; tells which ones an earlier document holds."""
        suffixes = np.lib.stride_tricks.sliding_window_view(text, self.length)[starts]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{self.length}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, owners = suffixes[order], docs[order]
        new = np.ones(len(order), bool)
        new[1:] = suffixes[1:] != suffixes[:-1]
        group = np.cumsum(new) - 1
        suffixes, earliest = suffixes[new], owners[new]
        unseen = np.ones(len(suffixes), bool)
        for known, holders in self.arrays:
            at = np.searchsorted(known, suffixes)
            at[at == len(known)] = 0
            same = known[at] == suffixes
            earliest[same] = holders[at[same]]
            unseen &= ~same
        held = np.empty(len(order), bool)
        held[order] = earliest[group] < owners
        self._insert(suffixes[unseen], earliest[unseen])
        return held

    def _insert(self, suffixes: np.ndarray, docs: np.ndarray) -> None:
        while self.arrays and len(self.arrays[-1][0]) < 2 * len(suffixes):
            known, holders = self.arrays.pop()
            suffixes, docs = np.concatenate([known, suffixes]), np.concatenate([holders, docs])
            order = np.argsort(suffixes, kind="stable")
            suffixes, docs = suffixes[order], docs[order]
        if len(suffixes):
            self.arrays.append((suffixes, docs))


def _scan(length: int):
    def work(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [exchange.unpack(x.as_py(), kind) for x in table[name]]
        docs, places, starts, sizes = (read(n, k) for n, k in (
            ("docs", np.int64), ("places", np.int32), ("starts", np.int64), ("sizes", np.int64)))
        sender = np.repeat(np.arange(len(docs)), [len(x) for x in docs])
        docs, places, starts, sizes = (np.concatenate(x) for x in (docs, places, starts, sizes))
        text = np.concatenate([np.frombuffer(zstandard.ZstdDecompressor().decompress(x.as_py()), np.uint8)
                               for x in table["text"]])
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        whole = np.empty(len(sizes), np.uint64)
        for first, last in hashing.blocks(np.append(begins, len(text))):
            at = begins[first:last] - begins[first]
            sums = hashing.prefix_sums(text[begins[first]:begins[last - 1] + sizes[last - 1]])
            whole[first:last] = hashing.span_hash(sums, at, at + sizes[first:last])
        order = np.argsort(docs, kind="stable")
        lead = np.empty(len(order), np.int64)
        lead[order] = order[_leaders(whole[order], text, begins[order], sizes[order])]
        copied = docs[lead] < docs

        ranges = [(np.flatnonzero(copied), starts[copied], starts[copied] + sizes[copied])]
        todo = np.flatnonzero(~copied)
        todo = todo[np.argsort(docs[todo], kind="stable")]
        family, windows = SuffixFamily(length), np.cumsum(sizes[todo] - length + 1)
        cut = 0
        while cut < len(todo):
            upto = max(cut + 1, int(np.searchsorted(windows, (windows[cut - 1] if cut else 0) + ARRAY_ROWS, "right")))
            part = todo[cut:upto]
            counts = sizes[part] - length + 1
            segment = np.repeat(part, counts)
            within = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
            held = family.add(text, begins[segment] + within, docs[segment])
            open_, close = held.copy(), held.copy()
            same = segment[1:] == segment[:-1]
            open_[1:] &= ~(held[:-1] & same)
            close[:-1] &= ~(held[1:] & same)
            opened, closed = np.flatnonzero(open_), np.flatnonzero(close)
            ranges.append((segment[opened], starts[segment[opened]] + within[opened],
                           starts[segment[closed]] + within[closed] + length))
            cut = upto
        segment, start, end = (np.concatenate(x) for x in zip(*ranges))
        batches, by = table["batch"].to_numpy(), sender[segment]
        order = np.argsort(by, kind="stable")
        cuts = np.searchsorted(by[order], np.arange(len(batches) + 1))
        rows = [(int(batches[i]), *(exchange.pack(x[order[a:b]]) for x in (places[segment], start, end)))
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.binary() if k else pa.int32())
                         for k, (n, c) in enumerate(zip(("batch", "places", "starts", "ends"), columns))})
    return work


def _with_copies(texts: pa.Array, ids: np.ndarray, length: int, opens: np.ndarray,
                 closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges to remove from a batch, given those in the first of all equal segments.

    A segment that a document with a smaller id holds goes as a whole; one whose
    first copy has the same id loses what that copy loses.
    """
    data, bounds = hashing.text_bytes(texts)
    found = [(starts + bounds[first], ends + bounds[first] + length, ids[owner + first], whole)
             for first, _, _, owner, starts, ends, _, whole in _segments(texts, length)]
    starts, ends, ids, whole = (np.concatenate(x) for x in zip(*found))
    lead = _leaders(whole, data, starts, ends - starts)
    later = ids[lead] < ids
    alike = np.flatnonzero(~later & (lead != np.arange(len(lead))))
    alike = alike[np.argsort(lead[alike], kind="stable")]
    segment = np.searchsorted(starts, opens, "right") - 1
    low, high = (np.searchsorted(lead[alike], segment, side) for side in ("left", "right"))
    source = np.repeat(np.arange(len(opens)), high - low)
    copy = alike[np.arange(len(source)) + np.repeat(high - np.cumsum(high - low), high - low)]
    shift = starts[copy] - starts[segment[source]]
    return (np.concatenate([opens, starts[later], opens[source] + shift]),
            np.concatenate([closes, ends[later], closes[source] + shift]))


def _removal(length: int):
    def work(table: pa.Table, answers: pa.Table) -> pa.Table:
        order, ids = _ordered(table)
        table = table.take(pa.array(order))
        texts = exchange.doc_field(table, "text")
        data, bounds = hashing.text_bytes(texts)
        opens, closes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for places, starts, ends in zip(answers["places"], answers["starts"], answers["ends"]):
            base = bounds[exchange.unpack(places.as_py(), np.int32)]
            opens.append(base + exchange.unpack(starts.as_py(), np.int64))
            closes.append(base + exchange.unpack(ends.as_py(), np.int64))
        opens, closes = _with_copies(texts, ids[order], length, np.concatenate(opens), np.concatenate(closes))
        steps = np.bincount(opens, minlength=len(data) + 1) - np.bincount(closes, minlength=len(data) + 1)
        gone = np.cumsum(steps[:-1]) > 0
        kept, removed, spans = [], [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            drop = gone[start:end]
            removed.append(int(np.count_nonzero(drop)))
            spans.append(int(np.count_nonzero(drop[1:] & ~drop[:-1]) + (end > start and drop[0])) if removed[-1] else 0)
            kept.append((data[start:end][~drop] if removed[-1] else data[start:end]).tobytes())
        return pa.table({"doc": table["doc"], "n_bytes": pa.array(np.diff(bounds), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})
    return work


def remove_earlier_text(docs: DataFrame, length: int = LENGTH,
                        batch_bytes: int = exchange.BATCH_BYTES) -> DataFrame:
    """Documents without the bytes of any ``length``-byte string that also starts in an earlier document.

    ``doc_id`` must be an integer; smaller ids are earlier, rows without an id
    come last and rows with equal ids are not earlier than each other.  Returns
    one row per input row: ``doc``, a struct of the input's columns, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining
    bytes.  ``kept`` is binary because a removed string may end inside a
    character.  Texts that are null, empty or shorter than ``length`` stay as
    they are, an empty table gives no rows, and further columns may have any name.
    """
    if length <= SEED_LENGTH:
        raise ValueError(f"length must be more than {SEED_LENGTH} bytes")
    dealt, shards = exchange.in_batches(docs, batch_bytes)
    sought = exchange.per_batch(dealt, _seeds(length, exchange.first_ranges(shards)), exchange.OFFER)
    seeds = exchange.repeated(sought, shards)
    segments = exchange.with_answers(dealt, seeds, _shipping(length, SHARDS_PER_BATCH * shards), SEGMENTS)
    ranges = segments.groupBy("shard").applyInArrow(_scan(length), RANGES)
    schema = T.StructType([dealt.schema["doc"]] + [T.StructField(n, T.LongType())
                                                   for n in ("n_bytes", "n_removed", "n_spans")]
                          + [T.StructField("kept", T.BinaryType())])
    return exchange.with_answers(dealt, ranges, _removal(length), schema)


def text_of_earlier_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and runs, and a digest of the remaining bytes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_earlier_text(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans",
                                            F.sha2("kept", 256).alias("kept_sha256"))

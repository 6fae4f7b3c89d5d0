"""Sample subword segmentations from the piece lattice, and decode them without loss.

A text is first cut into words, at those spaces that no vocabulary piece can
cross, so that the words can be sampled apart.  A word of any length, such as a
text that is written without spaces, can be cut into vocabulary pieces in many
ways.  All ways form a lattice; the weight of one is the product of its pieces' weights, which fall with their
place in the vocabulary.  Forward filtering sums the weights of all ways up to
every character of each distinct word once, as logarithms; backward sampling then draws a way
for every occurrence, from random numbers that only depend on the row's id and
the place in its text.  Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count as count_up

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ridefunnel.llm import hashing

SPACE_MARK = "▁"
SLOT_BITS = 20


def default_model() -> str:
    """Path of the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _first_place(numbers: np.ndarray, place: np.ndarray, is_before: np.ufunc, goals: np.ndarray) -> np.ndarray:
    """Moves each place on past the ``numbers``, which ascend from there, that come before its goal.

    The places begin so near to their goals that this reads far less memory than a binary search.
    """
    place = place.copy()
    late = np.flatnonzero(is_before(numbers[place], goals))
    while len(late):
        place[late] += 1
        late = late[is_before(numbers[place[late]], goals[late])]
    return place


class PieceLattice:
    """Encodes and decodes blocks of text with the pieces of a SentencePiece model."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of, keys = [], {}
        self.byte_ids = np.zeros(256, np.int64)
        for i in range(pieces.get_piece_size()):
            text = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[int(text[3:5], 16)] = i
                self.bytes_of.append(bytes([int(text[3:5], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(text.replace(SPACE_MARK, " ").encode())
                keys[i] = self.bytes_of[-1]
        data = np.frombuffer(b"".join(keys.values()), np.uint8)
        ends = np.cumsum([len(k) for k in keys.values()])
        self._index_beginnings(data, ends, np.array(list(keys)))
        self.longest = max(len(k.decode()) for k in keys.values())
        inner = data[:-1][(data[1:] == 32) & ~np.isin(np.arange(1, len(data)), ends)]
        self.before_space = np.isin(np.arange(256), inner)

    def _index_beginnings(self, data: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> None:
        """Hashes of all beginnings of pieces in ascending order, with the id of those that are whole pieces, else -1."""
        stops = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))[1:]
        piece = np.searchsorted(ends, stops)
        hashes = hashing.span_hash(hashing.prefix_sums(data), np.concatenate([[0], ends[:-1]])[piece], stops)
        self.hashes, which = np.unique(hashes, return_inverse=True)
        self.ids = np.full(len(self.hashes) + 1, -1)
        whole = stops == ends[piece]
        self.ids[which[whole]] = ids[piece[whole]]
        slots = np.arange(1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS)
        self.slots = np.searchsorted(self.hashes, slots)
        self.hashes = np.append(self.hashes, np.uint64(2**64 - 1))

    def _arcs(self, data: np.ndarray, chars: np.ndarray, room: np.ndarray):
        """Start, length in characters and id of every piece that fits; -1 for single characters without one."""
        sums, found, at = hashing.prefix_sums(data), [], np.arange(len(room))
        for length in range(1, self.longest + 1):
            at = at[room[at] >= length]
            if length > 1 and not len(at):
                break
            keys = hashing.span_hash(sums, chars[at], chars[at + length])
            place = _first_place(self.hashes, self.slots[keys >> np.uint64(64 - SLOT_BITS)], np.less, keys)
            begins = self.hashes[place] == keys
            ids = np.where(begins, self.ids[place], -1)
            used = (ids >= 0) | (length == 1)
            found.append((at[used], np.full(int(used.sum()), length), ids[used]))
            at = at[begins]  # Only where a piece begins so can a longer one fit.
        return (np.concatenate(x) for x in zip(*found))

    @staticmethod
    def _forward(source: np.ndarray, target: np.ndarray, weight: np.ndarray, group: np.ndarray, within: np.ndarray,
                 nodes: int) -> np.ndarray:
        """Logarithm of the summed weights of all ways to each node; arcs come in groups of one target each.

        ``within`` is each character's place in its word.  Nodes at the same
        place in their words are summed together.
        """
        total, sizes = np.zeros(nodes), np.diff(group, append=len(target))
        by_place = np.argsort(within, kind="stable")
        group, sizes, node = group[by_place], sizes[by_place], target[group[by_place]]
        begins = np.cumsum(sizes) - sizes
        arcs = np.arange(len(target)) + np.repeat(group - begins, sizes)
        source, weight = source[arcs], weight[arcs]
        steps = np.append(np.flatnonzero(np.diff(within[by_place], prepend=-1)), len(node))
        for a, b in zip(steps[:-1], steps[1:]):
            first, last = begins[a], begins[b] if b < len(begins) else len(source)
            ways, heads = total[source[first:last]] + weight[first:last], begins[a:b] - first
            most = np.maximum.reduceat(ways, heads)
            total[node[a:b]] = most + np.log(np.add.reduceat(np.exp(ways - np.repeat(most, sizes[a:b])), heads))
        return total

    def sample(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one random segmentation of each document, and where each document's ids start."""
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
        is_char = np.append((data & 0xC0) != 0x80, True)
        chars = np.flatnonzero(is_char)
        cut = np.append(data == 32, True)
        cut[1:-1] &= ~self.before_space[data[:-1]]
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        place = np.searchsorted(chars, edges)
        starts, ends = chars[place[:-1]], chars[place[1:]]
        _, first, which = np.unique(hashing.span_hash(hashing.prefix_sums(data), starts, ends),
                                    return_index=True, return_inverse=True)

        sizes = ends[first] - starts[first]
        shift = np.repeat(starts[first] - np.cumsum(sizes) + sizes, sizes)
        words = data[np.arange(len(shift)) + shift]
        letters = np.flatnonzero(np.append((words & 0xC0) != 0x80, True))
        begin = np.searchsorted(letters, np.cumsum(sizes) - sizes)
        count = np.diff(np.append(begin, len(letters) - 1))
        within = np.arange(len(letters) - 1) - np.repeat(begin, count)
        start, length, ids = self._arcs(words, letters, np.repeat(count, count) - within)
        weight = np.where(ids < 0, 1e-6, 1 / (np.maximum(ids, 0) + 100.0))
        node = np.arange(len(letters) - 1) + np.repeat(np.arange(len(count)), count)
        source = node[start]
        target = source + length
        order = np.argsort(target, kind="stable")
        source, ids, start, target, weight = (x[order] for x in (source, ids, start, target, np.log(weight)))
        group = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
        total = self._forward(source, target, weight, group, within, len(letters) - 1 + len(count))
        share = np.exp(total[source] + weight - total[target])
        running = np.cumsum(share)
        running -= np.repeat(running[group] - share[group], np.diff(np.append(group, len(share))))
        last = np.append(group[1:], len(share)) - 1
        running[last] = 1.0
        lowest = np.zeros(len(total), np.int64)
        lowest[target[group]] = group

        document = np.searchsorted(bounds, starts, "right") - 1
        noise = hashing.blend(seeds[document], (starts - bounds[document]).astype(np.uint64))
        root = (begin + np.arange(len(count)))[which]
        at, active, drawn = root + count[which], np.arange(len(starts)), []
        for step in count_up():
            active = active[at[active] > root[active]]
            if not len(active):
                break
            noise[active] = hashing.mix(noise[active] + np.uint64(step + 1))
            chance = (noise[active] >> np.uint64(24)).astype(np.float64) / 2.0**40
            arc = _first_place(running, lowest[at[active]], np.less_equal, chance)
            drawn.append((active, np.full(len(active), -step), ids[arc], letters[start[arc]], letters[start[arc] + 1]))
            at[active] = source[arc]
        owner, step, ids, first, end = (np.concatenate(x) for x in zip(*drawn))
        order = np.lexsort((step, owner))
        owner, ids, first, end = owner[order], ids[order], first[order], end[order]
        repeat = np.where(ids < 0, end - first, 1)
        begins = np.repeat(np.cumsum(repeat) - repeat, repeat)
        source = np.minimum(np.repeat(first, repeat) + np.arange(len(begins)) - begins, len(words) - 1)
        ids = np.where(np.repeat(ids, repeat) < 0, self.byte_ids[words[source]], np.repeat(ids, repeat))
        return ids, np.searchsorted(np.repeat(document[owner], repeat), np.arange(len(bounds)))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        return b"".join([self.bytes_of[i] for i in ids]).decode()


_lattices: dict[int, PieceLattice] = {}


def _lattice(model: bytes) -> PieceLattice:
    """One lattice for all tasks of a worker process."""
    if hash(model) not in _lattices:
        _lattices[hash(model)] = PieceLattice(model)
    return _lattices[hash(model)]


def _read(model_file: str | None) -> bytes:
    with open(model_file or default_model(), "rb") as file:
        return file.read()


def encode_sampled(docs: DataFrame, seed: int = 0, model_file: str | None = None) -> DataFrame:
    """One random segmentation of every text, the same on every run with the same ``seed``.

    Returns one row per input row: ``doc_id`` and ``ids``.  Null and empty texts
    have no ids; rows with equal ids and texts are cut alike; an empty table gives
    no rows; further columns are not read.
    """
    model = _read(model_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            data, bounds = hashing.text_bytes(batch["text"])
            seeds = hashing.mix(batch["key"].to_numpy().view(np.uint64) + np.uint64(seed))
            for first, last in hashing.blocks(bounds):
                ids, offsets = lattice.sample(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first],
                                              seeds[first:last])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, last - first),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "text", "xxhash64(doc_id) AS key").mapInArrow(work, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The texts, as ``doc_id`` and ``text``, that rows of ``doc_id`` and ``ids`` stand for; null ids give empty text."""
    model = _read(model_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            texts = [lattice.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(work, f"doc_id {kind}, text string")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return encode_sampled(spark.read.parquet(f"{data_dir}/documents.parquet"))

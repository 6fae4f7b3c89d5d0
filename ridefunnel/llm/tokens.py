"""Byte-level BPE token ids of whole texts, encoding each distinct word once.

The tokenizer's split pattern always begins a new word at a single space that
is followed by text, so a document can be cut there and its parts encoded on
their own.  The strings of special tokens, such as one that ends a text, get their own
ids wherever they stand, as the tokenizer does by default; no cut is made in or
right before them.  A worker keeps the ids of the parts it has seen and looks
them up by hash; only new parts go through the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridefunnel.llm import hashing

# Bytes that can begin a white-space character; no cut is made before them.
_MAY_BE_SPACE = hashing.IS_SPACE | np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])
STORE_LIMIT = 3_000_000
ENCODE_ROWS = 20_000


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordEncoder:
    """Encodes texts with a tokenizer definition, remembering the ids of each distinct part."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.begins, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        if len(self.hashes) + len(hashes) > STORE_LIMIT:
            self._forget()
        new = []
        for at in range(0, len(parts), ENCODE_ROWS):
            new += [e.ids for e in self.tokenizer.encode_batch_fast(parts[at:at + ENCODE_ROWS],
                                                                    add_special_tokens=False)]
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        ids = np.fromiter((i for part in new for i in part), np.uint32, int(sizes.sum()))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begins, self.sizes = (np.insert(old, at, more) for old, more in (
            (self.hashes, hashes), (self.begins, begins), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a block, and the offset at which each document's ids start."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & ~_MAY_BE_SPACE[data[1:]]
        text = data.tobytes()
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                cut[max(at - 1, 0):at + len(special)] = False
                at = text.find(special, at + len(special))
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes, first, which = np.unique(hashing.span_hash(hashing.prefix_sums(data), starts, ends),
                                         return_index=True, return_inverse=True)
        unknown = np.ones(len(hashes), bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            unknown = self.hashes[at] != hashes
        if unknown.any():
            if len(self.hashes) + int(unknown.sum()) > STORE_LIMIT:
                self._forget()
                unknown[:] = True
            self._learn(hashes[unknown], [text[starts[i]:ends[i]].decode() for i in first[unknown]])
        at = np.searchsorted(self.hashes, hashes)[which]
        sizes = self.sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        shift = np.repeat(self.begins[at] - total[:-1], sizes)
        return self.ids[np.arange(total[-1]) + shift], total[np.searchsorted(starts, bounds)]


_encoders: dict[int, WordEncoder] = {}


def worker_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def encoded(encoder: WordEncoder, texts: pa.Array):
    """The ids of each text in turn."""
    data, bounds = hashing.text_bytes(texts)
    for first, last in hashing.blocks(bounds, hashing.SMALL_BLOCK_BYTES):
        ids, offsets = encoder.encode(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield ids[start:end]

"""Vectorized 64-bit hashes of words, byte strings and runs of words.

All functions work on the concatenated UTF-8 bytes of a block of documents, so
that a task spends its time in numpy and not in loops over words.  A hash joins
two polynomials over random byte values, each modulo the prime 2**31 - 1 and with
a random base of its own, and mixes their bits.  Modulo a power of two, some
self-similar strings would share a value whatever the base.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
SMALL_BLOCK_BYTES = 1 << 19  # For work that needs many numbers for each byte.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PRIME = (1 << 31) - 1
_RANDOM = np.random.default_rng(20240607)
_BASES = [int(base) for base in _RANDOM.integers(1 << 20, _PRIME - 1, 2)]
_VALUES = _RANDOM.integers(1, _PRIME, (2, 256)).astype(np.uint64)
_WORD_FACTORS = _RANDOM.integers(1, 1 << 63, 16).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_STRIDE = 1 << 14  # Numbers worked on at a time, few enough for the processor's cache.
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _fold(x: np.ndarray) -> np.ndarray:
    """``x`` changed in place to a smaller number that is equal modulo the prime."""
    high = x >> np.uint64(31)
    x &= np.uint64(_PRIME)
    x += high
    return x


def _power_table(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo the prime for i below ``count``."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        size = max(_STRIDE, 1 << (count - 1).bit_length())
        table = np.ones(size, np.uint64)
        filled = 1
        while filled < size:
            np.remainder(table[:filled] * np.uint64(pow(base, filled, _PRIME)), np.uint64(_PRIME),
                         out=table[filled:2 * filled])
            filled *= 2
        _powers[base] = table
    return table


def _split_powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``base`` within a stride, and those at which each stride of ``count`` numbers begins.

    Their products are all ``count`` powers.  A worker keeps its tables, so a whole one would
    hold memory for the longest text it has seen, many times the size of that text.
    """
    return _power_table(base, _STRIDE), _power_table(pow(base, _STRIDE, _PRIME), count // _STRIDE + 1)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of both polynomials; ``span_hash`` reads the hash of any span from them."""
    sums = np.zeros((2, len(data) + 1), np.uint64)
    for base, values, own in zip(_BASES, _VALUES, sums):
        within, strides = _split_powers(base, len(data))
        for at in range(0, len(data), _STRIDE):
            part = values[data[at:at + _STRIDE]]
            part *= within[:len(part)]
            _fold(part)
            part *= strides[at // _STRIDE]
            np.cumsum(_fold(part), out=part)
            np.add(part, own[at], out=own[at + 1:at + 1 + len(part)])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end."""
    both = np.zeros(len(starts), np.uint64)
    for base, own in zip(_BASES, sums):
        within, strides = _split_powers(pow(base, -1, _PRIME), len(own))
        for at in range(0, len(starts), _STRIDE):
            first = starts[at:at + _STRIDE]
            span = own[ends[at:at + _STRIDE]]
            span -= own[first]
            _fold(_fold(span))
            span *= within[first % _STRIDE]
            _fold(span)
            span *= strides[first // _STRIDE]
            _fold(_fold(span))
            span[span >= _PRIME] -= np.uint64(_PRIME)
            both[at:at + _STRIDE] <<= np.uint64(32)
            both[at:at + _STRIDE] += span
    return mix(both)


def string_keys(data: np.ndarray, length: int) -> np.ndarray:
    """A key for every string of ``length`` bytes, at least 8, that begins in ``data``.

    Equal strings have equal keys.  It takes a fraction of the time of ``span_hash``, but
    strings can be made up that share a key, so it only serves to find candidates.
    """
    places = [*range(0, length - 8, 8), length - 8]
    keys = np.empty(max(0, len(data) - length + 1), np.uint64)
    for at in range(0, len(keys), _STRIDE):
        part = data[at:at + _STRIDE + length - 1].astype(np.uint64)
        for width in (1, 2, 4):  # Each number comes to hold the next 2, 4 and 8 bytes.
            part = part[:-width] + (part[width:] << np.uint64(8 * width))
        count = len(part) - length + 8
        own = part[:count] * _WORD_FACTORS[0]
        for place, factor in zip(places[1:], _WORD_FACTORS[1:]):
            own += part[place:place + count] * factor
        keys[at:at + count] = mix(own)
    return keys


def blend(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two hashes in order."""
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + (second ^ np.uint64(0xA0761D6478BD642F)))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, by doubling the run."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    part, span, whole, have = values, 1, None, 0
    while True:
        if length & span:
            whole = part if whole is None else blend(whole[:len(part) - have], part[have:])
            have += span
            if have == length:
                return whole
        part = blend(part[:-span], part[span:])
        span *= 2


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``limit`` bytes each; a longer document stands alone."""
    first, count = 0, len(bounds) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, min(last, count)
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each document the index of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each document the index of its first word (one more at the end)."""
    starts, ends, firsts = word_spans(data, bounds)
    return span_hash(prefix_sums(data), starts, ends), firsts


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, size), -1)
    return np.cumsum(steps[:-1]) > 0

"""Hashes of spans do not depend on their place, and hashing a long text leaves little memory in use."""

import tracemalloc

import numpy as np

from ridefunnel.llm import hashing


def test_equal_spans_share_a_hash_wherever_they_begin():
    data = np.random.default_rng(3).integers(0, 256, 100_000).astype(np.uint8)
    starts = np.array([0, 16_300, 32_768, 49_151, 65_537, 99_900])
    for start in starts:
        data[start:start + 100] = np.arange(100)
    sums = hashing.prefix_sums(data)
    assert len(np.unique(hashing.span_hash(sums, starts, starts + 100))) == 1
    others = np.arange(100, 16_200, 100)
    assert len(np.unique(hashing.span_hash(sums, others, others + 100))) == len(others)


def test_a_long_text_leaves_no_tables_of_its_size():
    data = np.full(5_000_000, 97, np.uint8)
    tracemalloc.start()
    try:
        hashing.span_hash(hashing.prefix_sums(data), np.array([0]), np.array([len(data)]))
        left, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert left < len(data)

"""Fill-in-middle examples from texts that are stored as seekable compressed frames.

A text is cut into units: a word with the white space before it, and white space
at the end.  It is stored as a list of independent zstandard frames, each with the
number of units and characters up to its end.  To move the middle of a text to its
end, only the frames that hold a cut are decompressed; all others are taken over
as they are, in a new order.  The result is again a list of frames, whose
decompressed contents follow one another.  A reader that needs the whole text,
such as one that computes a digest, holds one frame at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefunnel.llm import hashing
from ridefunnel.llm.components import stored

FRAME_BYTES = 1 << 16
LEVEL = 3
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = {mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)}
FRAMES = "frames array<binary>, units_until array<long>, chars_until array<long>"


def _unit_ends(data: np.ndarray) -> np.ndarray:
    """The place after the last byte of every unit of one text."""
    space = hashing.IS_SPACE[data]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def _char_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _frames_of(data: np.ndarray, pack: zstandard.ZstdCompressor, size: int) -> tuple[list, np.ndarray, np.ndarray]:
    """One text as frames of about ``size`` bytes, never cut within a character, with running counts."""
    edges = list(range(size, len(data), size))
    for i, edge in enumerate(edges):
        while edge > 0 and data[edge] & 0xC0 == 0x80:
            edge -= 1
        edges[i] = edge
    edges.append(len(data))
    units = np.searchsorted(_unit_ends(data), edges, "right")
    chars = np.add.reduceat(_char_starts(data), [0, *edges[:-1]]).cumsum() if len(data) else np.zeros(1, np.int64)
    return [pack.compress(data[a:b].tobytes()) for a, b in zip([0, *edges[:-1]], edges)], units, chars


def _lists(rows: list, kind: pa.DataType) -> pa.ListArray:
    flat = [value for row in rows for value in row]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(flat, kind))


def _store(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            data, bounds = hashing.text_bytes(batch["text"])
            for first, last in hashing.blocks(bounds, 8 * hashing.BLOCK_BYTES):
                found = [_frames_of(data[a:b], pack, size) for a, b in zip(bounds[first:last], bounds[first + 1:last + 1])]
                frames, units, chars = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], batch["marked"][first:last], _lists(frames, pa.binary()),
                     _lists(units, pa.int64()), _lists(chars, pa.int64())],
                    ["doc_id", "marked", "frames", "units_until", "chars_until"])
    return work


def store_frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Every text as compressed frames.

    Returns ``doc_id``, ``marked`` (the text holds one of the marks ``<P>``,
    ``<S>`` and ``<M>``), ``frames`` and, for each frame, ``units_until`` and
    ``chars_until``, the units and characters up to its end.  Null counts as empty
    text, which has one empty frame.  Repeated rows are kept, further columns are
    not read, and an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = F.coalesce(F.col("text").rlike("<[PSM]>"), F.lit(False))
    return docs.select("doc_id", "text", marked.alias("marked")).mapInArrow(
        _store(frame_bytes), f"doc_id {kind}, marked boolean, {FRAMES}")


def _cut(frames: list, units: list, chars: list, after: int, pack, unpack) -> tuple[int, bytes, bytes, int]:
    """Where a text is cut ``after`` so many units: the frame, its bytes before and after the cut, characters before."""
    if not after:
        return 0, b"", unpack.decompress(frames[0]), 0
    at = int(np.searchsorted(units, after))
    text = unpack.decompress(frames[at])
    before = units[at - 1] if at else 0
    data = np.frombuffer(text, np.uint8)
    ends = _unit_ends(data)
    place = int(ends[after - before - 1])
    return at, text[:place], text[place:], (chars[at - 1] if at else 0) + int(_char_starts(data[:place]).sum())


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack, unpack = zstandard.ZstdCompressor(level=LEVEL), zstandard.ZstdDecompressor()
    marks = {form: [pack.compress(mark.encode()) for mark in order] for form, order in (
        ("psm", (PREFIX, SUFFIX, MIDDLE)), ("spm", (SUFFIX, PREFIX, MIDDLE)))}
    for batch in batches:
        out, prefix_chars, middle_chars = [], [], []
        for form, low, high, frames, units, chars in zip(*(batch[c].to_pylist() for c in (
                "form", "low", "high", "frames", "units_until", "chars_until"))):
            if form == "plain":
                out.append(frames), prefix_chars.append(None), middle_chars.append(None)
                continue
            i, head, rest, first = _cut(frames, units, chars, low, pack, unpack)
            j, body, tail, second = _cut(frames, units, chars, high, pack, unpack)
            if i == j:
                middle = [pack.compress(body[len(head):])]
            else:
                middle = [pack.compress(rest), *frames[i + 1:j], pack.compress(body)]
            prefix, suffix = [*frames[:i], pack.compress(head)], [pack.compress(tail), *frames[j + 1:]]
            parts = (prefix, suffix, middle) if form == "psm" else (suffix, prefix, middle)
            out.append([frame for mark, part in zip(marks[form], parts) for frame in (mark, *part)])
            prefix_chars.append(first), middle_chars.append(second - first)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n"], batch["form"], pa.array(prefix_chars, pa.int64()),
             pa.array(middle_chars, pa.int64()), _lists(out, pa.binary())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])


def fill_in_middle(framed: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Texts with a random middle part moved to the end, for ``rate`` percent of them.

    ``framed`` comes from :func:`store_frames`.  All draws depend on ``seed`` and
    ``doc_id`` alone: two places between units, whether the text is changed, and
    whether the suffix comes before the prefix (``suffix_first`` percent).  The
    three parts follow the marks ``<P>``, ``<S>`` and ``<M>``.  Texts that are empty
    or hold a mark stay as they are.

    Returns ``doc_id``, ``n`` (units), ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars`` (null where plain) and ``frames``, the
    new text.  Rows without an id draw alike.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring("draw", 8 * i + 1, 8), 16, 10).cast("long")
    n = F.element_at("units_until", -1)
    spot: Column = lambda i: number(i) % (F.col("n") + 1)
    form = F.when((F.col("n") == 0) | F.col("marked") | (number(2) % 100 >= rate), "plain") \
        .when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    drawn = framed.withColumns({"draw": draw, "n": n}).select(
        "doc_id", "n", form.alias("form"), F.least(spot(0), spot(1)).alias("low"),
        F.greatest(spot(0), spot(1)).alias("high"), "frames", "units_until", "chars_until")
    kind = framed.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(_rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                                        "frames array<binary>")


def contents(frames: list, unpack: zstandard.ZstdDecompressor | None = None) -> Iterator[bytes]:
    """The decompressed frames in turn."""
    unpack = unpack or zstandard.ZstdDecompressor()
    return (unpack.decompress(frame) for frame in frames)


def restored(frames: list, form: str, unpack: zstandard.ZstdDecompressor | None = None) -> Iterator[bytes]:
    """The original text of an example in parts: prefix, middle and suffix back in order, without marks.

    The marks are found in the text itself.  Each one is a frame of its own, and no
    changed text holds another.
    """
    unpack = unpack or zstandard.ZstdDecompressor()
    if form == "plain":
        yield from contents(frames, unpack)
        return
    parts: dict[bytes, list] = {}
    for frame in frames:
        small = zstandard.frame_content_size(frame) == len(PREFIX)
        mark = unpack.decompress(frame) if small else b""
        if mark in SENTINELS:
            own = parts.setdefault(mark, [])
        else:
            own.append(frame)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from contents(parts[mark.encode()], unpack)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()

    def digest(parts: Iterator[bytes]) -> str:
        total = hashlib.sha256()
        for part in parts:
            total.update(part)
        return total.hexdigest()
    for batch in batches:
        rows = list(zip(batch["frames"].to_pylist(), batch["form"].to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in ("doc_id", "n", "form", "prefix_chars", "middle_chars")],
             pa.array([digest(contents(frames, unpack)) for frames, _ in rows], pa.string()),
             pa.array([digest(restored(frames, form, unpack)) for frames, form in rows], pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form of every document's fill-in-middle example, with digests of its text and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    examples = fill_in_middle(stored(store_frames(docs), "frames"))
    return examples.mapInArrow(_digests, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                         "output_sha256 string, restored_sha256 string")

"""Fill-in-middle examples equal those cut out of whole texts, and give the texts back."""

import hashlib
import random
import re

import pytest

from ridefunnel.llm import infill

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = ["", None, " ", "one", " one", "one ", "\n\n", "a <P> b c d", "<M", "é x 日本語 テスト", "x" * 500, " " * 300,
       "a\x0bb\x0cc\x1cd", "< P> <S", "é " * 40]


def whole_text_example(doc_id, text, seed=42):
    """The example made from the whole text in memory."""
    text = text or ""
    units = UNIT.findall(text)
    assert "".join(units) == text
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(h[i] % (len(units) + 1) for i in (0, 1))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [7, 64, infill.FRAME_BYTES])
def test_examples_and_restored_texts(spark, frame_bytes):
    rng = random.Random(3)
    made_up = [" ".join(rng.choices(["the", "é,\n", "日本", "", "\t", "end."], k=rng.choice([1, 5, 60]))) for _ in range(150)]
    texts = (ODD * 8 + made_up)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id here", "x")] * 2,
                                 "doc_id long, text string, frames string")
    rows = infill.fill_in_middle(infill.store_frames(docs, frame_bytes)).collect()
    assert len(rows) == len(texts) + 2
    forms = set()
    for r in rows:
        text = "no id here" if r.doc_id is None else texts[r.doc_id]
        output = b"".join(infill.contents(r.frames)).decode()
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, output) == whole_text_example(r.doc_id, text)
        assert b"".join(infill.restored(r.frames, r.form)).decode() == (text or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_documents_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = infill.infilling_examples(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, prefix, middle, output = whole_text_example(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infill.fill_in_middle(infill.store_frames(docs)).count() == 0

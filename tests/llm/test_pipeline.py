"""Every stage of the corpus pipeline takes effect and leaves other documents alone."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    """Made-up documents: fresh ones, copies, near copies, a shared passage and invented insults."""
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = {i: fresh(120) for i in range(60)}
    shared = fresh(60)
    texts[10] = texts[10] + shared
    texts[11] = shared + texts[11]
    texts |= {100: texts[0], 101: texts[1][:60] + ["changed"] + texts[1][61:]}
    texts |= {i: fresh(50) + ["blorgle"] + fresh(50) for i in range(200, 240)}
    rows = [(i, " ".join(t), "en", "s", 0) for i, t in texts.items()]
    rows += [(0, rows[0][1].replace(" ", "  "), "en", "s", 0), (None, None, None, None, None), (300, "", "en", "s", 0)]
    data = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{data}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{data}/labels.parquet")

    docs = spark.read.parquet(f"{data}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, data), "test")
        assert docs.columns == columns
        left.append({(r.doc_id, len((r.text or "").split())) for r in docs.collect()})
    assert {i for i, _ in left[0]} == set(range(60)) | {100, 101, 300, None}
    assert {i for i, _ in left[1]} - {None, 300} == set(range(60)) | {101}
    assert {i for i, _ in left[2]} - {None, 300} == set(range(60))
    assert {n for i, n in left[3] if i in (10, 11)} == {120} and len(left[3]) == len(left[2])
    packed = corpus_pipeline.run(spark, data)
    assert {r.doc_id for r in packed.collect()} == {i for i, _ in left[3]}


def test_one_near_copy_stays_under_a_shared_or_missing_id(spark):
    """Made-up versions of three texts: under one id, without an id, and under an id of another group."""
    version = lambda group, n: " ".join([f"g{group}w{i}" for i in range(80)] + [f"version{n}"])
    rows = [(1, version(0, 0)), (1, version(0, 1)), (2, version(0, 2)), (None, version(1, 0)), (None, version(1, 1)),
            (1, version(2, 0)), (3, version(2, 1)), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.text or "")[:2] for r in left) == ["", "", "g0", "g1", "g2"]
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1, 1, 4]

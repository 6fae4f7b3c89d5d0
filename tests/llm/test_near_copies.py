"""Near-duplicates are linked as a comparison of all pairs of shingle sets links them."""

import random
import re

from pyspark.sql import functions as F

from ridefunnel.llm import near_copies
from ridefunnel.llm.near_copies import link_near_copies


def by_hand(texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                high, low = sorted((find(i), find(j)), reverse=True)
                root[high] = low
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_matches_all_pairs(spark):
    """Families of made-up texts with changed words, so that many pairs lie near the limit."""
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(10**5)}" for _ in range(rng.randrange(40, 300))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 30)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**5)}"
            texts.append(" ".join(words).upper() if rng.random() < .2 else "\n".join(words))
    texts += ["a b", "A  b", "a b c", "a b c d e", None, "", " ", "É é", "é é", "x" * 50_000, "x" * 50_000]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)],
                                 "doc_id long, text string, class int, key string")
    rows = link_near_copies(docs).collect()
    want = by_hand(texts)
    assert len(rows) == len(texts) and len({c for _, c in want.values()}) > 12
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_rows_and_rows_without_id(spark):
    text = "these made up words are used by four rows"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text), (None, None)],
                                 "doc_id long, text string")
    rows = sorted(link_near_copies(docs).collect(), key=lambda r: (r.doc_id or 99, r.n_shingles))
    assert [(r.doc_id, r.component_id, r.kept) for r in rows] == [
        (5, 5, True), (5, 5, True), (9, 5, False), (None, None, True), (None, 5, False)]


def test_tables_of_keys_are_not_sent_whole_to_every_task(spark, monkeypatch):
    """A document has 91 keys, so that even a small corpus has more of them than a task can hold."""
    plans, store = {}, near_copies.stored

    def spy(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, label)
    monkeypatch.setattr(near_copies, "stored", spy)
    docs = spark.createDataFrame([(i, f"these made up words are in all {i // 2} texts") for i in range(8)],
                                 "doc_id long, text string")
    link_near_copies(docs)
    assert all("BroadcastHashJoin" not in plans[label] for label in ("shared", "pairs"))


def test_empty_table(spark):
    assert link_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_class_has_one_text_however_often_its_row_is_repeated(spark):
    docs = spark.createDataFrame([(None, "one two three four five six")] * 300, "doc_id long, text string").withColumn(
        "text_hash", F.xxhash64("text"))
    one = docs.limit(1).select(F.lit(1).alias("class"), F.struct("doc_id", "text_hash").alias("member"))
    assert near_copies._texts(one, one, docs).count() == 1


def test_keys_are_dealt_into_tasks_of_bounded_size(spark, monkeypatch):
    """A task holds all the keys that it counts, 91 for each class."""
    monkeypatch.setattr(near_copies, "SPREAD_CLASSES", 50)
    sketch = F.transform(F.sequence(F.lit(1), F.lit(near_copies.COLLECTIONS)), lambda i: F.xxhash64("id", i))
    keys = near_copies._table_keys(spark.range(0, 400, 1, 1).select(F.col("id").alias("class"), sketch.alias("sketch")))
    sizes = [r["count"] for r in keys.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == keys.distinct().count() == 400 * 91 and max(sizes) <= 50 * 91

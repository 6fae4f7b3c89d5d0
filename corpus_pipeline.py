"""Turn a table of raw documents into packed training sequences.

Each stage works on what the stage before it kept: toxic documents go, then all
but one of equal documents, then all but one of near-duplicates, then passages
that still occur more than once, and the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefunnel.llm import copies, near_copies, packing, repeats, toxicity
from ridefunnel.llm.components import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learned from the table of labels."""
    scored = toxicity.label_chain(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.filter("chances.toxic < 0.5").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return copies.only_kept(docs, copies.find_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return copies.only_kept(docs, near_copies.link_near_copies(docs).withColumn("kept", F.col("stands")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    left = repeats.remove_repeats(docs).select("doc.*")
    if "n_chars" in left.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(left.schema["n_chars"].dataType))
    return left


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents and their places in sequences of 1024 tokens."""
    return packing.pack(packing.pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over ``<data_dir>/documents.parquet``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

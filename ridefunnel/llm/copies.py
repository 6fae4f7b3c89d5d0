"""Find documents that are equal but for white space, by comparing lists of chunk identifiers.

A text without its white space is cut where its content says so: after the
first sentence mark that follows ``CHUNK_START`` characters.  Equal texts are
therefore cut alike.  Each chunk is named by a digest, and a pass over the
distinct chunks verifies that no digest names two different chunks; if one
does, the chunks name themselves.  Documents are then equal exactly when their
ordered lists of identifiers are, and these short lists are all that is grouped
and joined: each distinct chunk of text moves once, whole documents never do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefunnel.session import new_work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CHUNK_START = 192
CHUNK = rf"(?s).{{1,{CHUNK_START}}}+[^.!?;。]{{0,1856}}+[.!?;。]?"


def digest(chunk: Column) -> Column:
    """A 16-byte name for a chunk."""
    return F.unhex(F.md5(chunk))


def _chunks(docs: DataFrame) -> DataFrame:
    """Each document's size and its text without white space, whole and in chunks."""
    bare = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.char_length("text").alias("n_chars"),
        F.regexp_replace("text", WHITE_SPACE, "").alias("bare"))
    return bare.withColumn("chunks", F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)))


def _names_one_chunk_each(chunks: DataFrame, name: Callable[[Column], Column]) -> bool:
    """Whether no two different chunks of the corpus share a name."""
    distinct = chunks.select(F.explode("chunks").alias("chunk")).select(name(F.col("chunk")).alias("name"), "chunk")
    return distinct.distinct().groupBy("name").count().filter("count > 1").isEmpty()


def find_copies(docs: DataFrame, name: Callable[[Column], Column] = digest) -> DataFrame:
    """The document that stands for each document, among those equal to it without white space.

    Of equal texts the one with the most characters stays, then the one with the
    smallest ``doc_id``; rows without an id come last, and of wholly equal rows one
    stays.  Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``, the digest of the text without white space, and
    ``text_hash``, which tells rows apart that share an id.  Null
    and blank texts are equal to the empty text.  An empty table gives no rows;
    further columns are not read.
    """
    spark, chunks = docs.sparkSession, _chunks(docs)
    if not _names_one_chunk_each(chunks, name):
        name = lambda chunk: chunk
    recipes = new_work_dir(spark, "recipes")
    chunks.select("doc_id", "text_hash", "n_chars", F.sha2("bare", 256).alias("text_sha256"),
                  F.transform("chunks", name).alias("recipe"),
                  F.monotonically_increasing_id().alias("row")).write.parquet(recipes)
    recipes = spark.read.parquet(recipes)
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), best.alias("best"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "text_hash")


def only_kept(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``found`` (``doc_id``, ``text_hash``, ``kept``) keeps, equal ones once."""
    kept = found.filter("kept").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), docs["doc_id"].alias("own_id"),
                       F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("own_hash"))
    rows = rows.join(kept, rows["own_id"].eqNullSafe(kept["doc_id"]) & (rows["own_hash"] == kept["text_hash"]))
    return rows.dropDuplicates(["own_id", "own_hash"]).select("doc.*")


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the corpus are copies, and of which document."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Find texts that are the same but for white space, by an extendible-hash index in shared files.

The index holds one entry per distinct text: its 64-bit key, its digest, the least id
that has it and the number of copies. Entries lie in buckets by the leading bits of
their key. The directory starts with buckets of about half the wanted size; one that
is overfull is split by the next bit of the key, again and again. So a bucket is a range of keys that
one task owns and writes, however much the corpus grows. Texts with equal keys
are told apart byte by byte and follow each other in their bucket.

Copies are combined before any exchange, so a text that a third of all documents
hold costs one row per task. Everything runs as SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from souk.llm.lookups import look_up
from souk.session import job_dir

BLANKS = r"[\x20\x09-\x0D]+"
#: Distinct texts in a bucket, at most.
BUCKET_TEXTS = 1 << 18


def one_spaced(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def text_key(body: Column, bits: int = 64) -> Column:
    """Hash of a text; with fewer ``bits``, more texts share a key."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(body), 64 - bits), 64 - bits)


def _prefix(key: Column, depth: int) -> Column:
    """Bucket number of a key at a depth: its leading bits behind a one, so no two depths share one."""
    return F.shiftrightunsigned(key, 64 - depth) + F.lit(1 << depth) if depth else F.lit(1).cast("long")


def grow_directory(keys: DataFrame, bucket_texts: int) -> Column:
    """The bucket of ``key``, so that no bucket has more than ``bucket_texts`` distinct keys.

    ``keys`` has one row per distinct key. Only numbers of overfull buckets reach the
    driver; hashes are even, so these are few.
    """
    depth = max(0, math.ceil(math.log2(max(1, 2 * keys.count() / bucket_texts))))
    key, splits, held = F.col("key"), [], keys
    while True:
        loads = held.groupBy(_prefix(key, depth).alias("bucket")).count()
        full = [r["bucket"] for r in loads.where(F.col("count") > bucket_texts).collect()]
        if not full:
            break
        splits.append((depth, full))
        held = held.where(_prefix(key, depth).isin(full))
        depth += 1
    bucket = _prefix(key, depth)
    for level, full in reversed(splits):
        bucket = F.when(_prefix(key, level).isin(full), bucket).otherwise(_prefix(key, level))
    return bucket


def index_texts(docs: DataFrame, folder: str, text_col: str = "text", id_col: str = "doc_id",
                bucket_texts: int = BUCKET_TEXTS, key_bits: int = 64) -> DataFrame:
    """Write the index of all texts under ``folder`` and return its entries.

    Entries are (bucket, key, text_sha256, keep_id, group_size). A null text is an
    empty one. A row without an id counts as a copy, but never gives its id.
    """
    body = one_spaced(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body")).select(
        "id", "body", text_key(F.col("body"), key_bits).alias("key"))
    distinct = texts.groupBy("key", "body").agg(F.min("id").alias("keep_id"),
                                                F.count(F.lit(1)).alias("group_size"))
    distinct.select("key", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "keep_id",
                    "group_size").write.mode("overwrite").parquet(f"{folder}/texts")
    spark = docs.sparkSession
    entries = spark.read.parquet(f"{folder}/texts")
    bucket = grow_directory(entries.select("key").distinct(), bucket_texts)
    (entries.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "key", "keep_id")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/buckets"))
    return spark.read.schema(StructType([*entries.schema, StructField("bucket", LongType())])).parquet(
        f"{folder}/buckets")


def find_copies(docs: DataFrame, index: DataFrame | None = None, text_col: str = "text",
                id_col: str = "doc_id", key_bits: int = 64) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every document.

    Of equal texts, the row with the least id stays. Without ``index`` the documents are
    indexed first, in the shared folder. With the index of another corpus, documents that
    it lacks have themselves as ``keep_id`` and a ``group_size`` of 1. Rows that share
    an id and a text stay or go together. Rows without an id stay only where no row with
    an id has their text. No other column is read, whatever its name.
    """
    if index is None:
        index = index_texts(docs, job_dir(docs.sparkSession, "text-index", fresh=True), text_col, id_col,
                            key_bits=key_bits)
    total = index.agg(F.sum("group_size")).first()[0] or 0
    texts = docs.select(F.col(id_col).alias("_id"), one_spaced(F.col(text_col)).alias("_body")).select(
        "_id", text_key(F.col("_body"), key_bits).alias("key"),
        F.sha2(F.col("_body").cast("binary"), 256).alias("text_sha256"))
    repeated = index.where("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    found = look_up(texts, repeated, ["key", "text_sha256"], "group_size", total, "_id")
    keep = F.coalesce("keep_id", "_id")
    return found.select(F.col("_id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        F.col("_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents without those whose text one with a smaller id has; columns stay as they are.

    Rows without an id all stay.
    """
    gone = find_copies(docs, text_col=text_col, id_col=id_col).where("not kept").select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)

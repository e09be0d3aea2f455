"""Corpus queries over the tables of a folder: each takes (spark, tables_dir)."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from souk.llm.chat_templates import format_conversations, read_turns, unescape
from souk.llm.decontamination import find_contamination
from souk.llm.exact_dedup import find_copies
from souk.llm.filter_audit import audit_filters
from souk.llm.jaccard_join import link_similar
from souk.llm.language_id import identify_language, train_languages
from souk.llm.licenses import COUNTED, scan_licenses
from souk.llm.source_mixing import WORD as BLANK_PARTED_WORD
from souk.llm.source_mixing import mix_sources
from souk.llm.substring_dedup import remove_repeats
from souk.llm.suffix_lm import score_texts
from souk.llm.toxicity import grade_toxicity, train_severity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """Documents kept from training: one of ``parts`` by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 1


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, and where the three counted licences are named."""
    docs = scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    own = F.col("license")
    base = F.filter(own["found"], lambda f: f["phrase"].isin(*COUNTED))
    return docs.withColumn("base", base).select(
        "doc_id", own["n_words"].cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["at"]).cast("long").alias("first_word"),
        F.array_max(F.col("base")["at"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.col("base")["label"])), ",").alias("base_labels"),
        F.array_join(own["labels"], ",").alias("labels"),
        F.coalesce(F.array_max(own["found"]["share"]), F.lit(0.0)).alias("score"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage of ten words, and the items."""
    docs = find_contamination(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                              _table(spark, tables_dir, "benchmark"))
    own = F.col("contamination")
    return docs.select(
        "doc_id", own["n_words"].alias("n_words"), F.size(own["hit"]).cast("long").alias("n_hit"),
        F.size(own["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(own["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(own["hit"]) > 0).alias("contaminated"))


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_severity(docs, _table(spark, tables_dir, "labels"))
    return grade_toxicity(docs, model).select("doc_id", "toxicity.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of them is kept from training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_languages(docs.where(~_held_out(3)))
    return identify_language(docs, model).select(
        "doc_id", _held_out(3).alias("held_out"), F.col("language")["lang_pred"].alias("lang_pred"),
        F.col("language")["score"].alias("score"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of every document so that sources meet their target weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, weights=[5, 2, 1], share=1.5, max_epochs=2.0).select(
        "doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that earlier ones hold."""
    docs = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(BLANK_PARTED_WORD), F.lit(0))
    return docs.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log chances of every document by a suffix tree and by word frequency; a fifth is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _held_out(5).alias("held_out"))
    return score_texts(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85% of their four-word runs."""
    return link_similar(_table(spark, tables_dir, "documents"), percent=85, shingle_words=4)


@F.arrow_udf(StructType([StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                         StructField("loss_chars", LongType()), StructField("loss_sha256", StringType())]))
def _read_back(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Digests of the turns and of the text to learn, from a formatted conversation alone."""
    rows = []
    for text, learn in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        turns = read_turns(text)
        learned = "".join(unescape(text[s["start"]:s["end"]]) for s in learn)
        said = "".join(f"{role}\n{says}\n" for role, says in turns)
        rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                     "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation formatted for training, as digests read back from the formatted text."""
    out = format_conversations(turns)
    return out.withColumn("_back", _read_back("formatted", "learn")).select(
        "conv_id", "_back.*", F.char_length("formatted").cast("long").alias("formatted_chars"))


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of documents that are the same but for white space, the one that stays, for every document."""
    return find_copies(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))

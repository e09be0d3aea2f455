"""Turn raw documents into a training mix, in five stages over whole tables.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, which is
written as Parquet and read again before the next one. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.decontamination import decontaminate
from souk.llm.jaccard_join import keep_one_per_group
from souk.llm.language_id import keep_known_languages, train_languages
from souk.llm.source_mixing import mix_sources, repeat_documents
from souk.llm.substring_dedup import remove_repeats
from souk.session import job_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; a missing ``lang`` is filled in.

    Null texts and texts without letters go.
    """
    return keep_known_languages(docs, train_languages(docs), lang_col="lang")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by at least 80% of their five-word runs; null texts stay."""
    return keep_one_per_group(docs, percent=80, shingle_words=5)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 13 words that earlier documents hold; empty ones go."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("n_words", "n_removed")}
    left = remove_repeats(docs.withColumnsRenamed(own)).where("n_removed < n_words")
    left = left.withColumn("_cut", F.col("n_removed") > 0).drop("n_words", "n_removed").withColumnsRenamed(
        {hidden: c for c, hidden in own.items()})
    chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", F.when(F.col("_cut"), chars).otherwise(
        F.col("n_chars"))).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item; null texts stay."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate(docs, benchmark, remove="documents")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A row per repetition of a whole document in the mix; none is read more than twice.

    Null texts have no words, so the mix leaves them out.
    """
    return repeat_documents(mix_sources(docs, weights=[5, 2, 1], share=1.5, max_epochs=2.0,
                                        whole_texts=True))


STAGES = [
    ("language identification", known_languages),
    ("similar documents", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed_sources),
]


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the documents in a folder of tables.

    It is stored in the shared folder; what each stage wrote is deleted once the next one has ended.
    """
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = job_dir(spark, "corpus", fresh=True)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        if k:
            _delete(spark, f"{folder}/{k - 1}")
    return docs

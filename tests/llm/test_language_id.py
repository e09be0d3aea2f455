"""Language identification on held-out documents and on odd texts."""

import re

from pyspark.sql import functions as F

from souk.llm.language_id import identify_language, keep_known_languages, train_languages
from tests.conftest import tables


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_languages(docs.where(~held))
    found = identify_language(docs.where(held & F.col("lang").isNotNull()), model)
    right = found.agg(F.avg((F.col("language.lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    train = spark.createDataFrame([(1, "the cat and the hat", "en"), (2, "der Hund und die Katze", "de"),
                                   (3, None, "fr"), (4, "nul", None)], "doc_id int, text string, lang string")
    model = train_languages(train)
    assert model.langs == ["de", "en"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "“—”"), (5, "the hat"), (6, "die Hunde"),
                                 (7, "世界 " * 50), (7, "the " * 300000)], "doc_id int, text string")
    odd = odd.withColumn("language", F.lit(1))  # a clashing name
    rows = identify_language(odd, model).select("language.*").collect()
    assert [r["lang_pred"] for r in rows][:6] == ["und"] * 4 + ["en", "de"]
    assert rows[7]["lang_pred"] == "en" and all(0 <= r["score"] <= 1 for r in rows)
    kept = [r["doc_id"] for r in keep_known_languages(odd, model).collect()]
    assert kept == [5, 6, 7]


def test_without_labels_everything_is_unknown(spark):
    none = spark.createDataFrame([], "doc_id int, text string, lang string")
    docs = spark.createDataFrame([(1, "the hat")], "doc_id int, text string")
    model = train_languages(none)
    assert identify_language(docs, model).first()["language"]["lang_pred"] == "und"
    assert identify_language(none, model).count() == 0


def test_each_text_is_read_once(spark):
    docs = spark.createDataFrame([(1, "the hat", "en"), (2, "die Katze", None)], "doc_id int, text string, lang string")
    kept = keep_known_languages(docs, train_languages(docs), lang_col="lang")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython \[", plan)) == 1
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {1: "en", 2: "en"}

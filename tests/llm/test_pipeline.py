"""The stages one after the other, on generated tables and on odd rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables


def test_pipeline(spark):
    folder = tables("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    known = {r["doc_id"] for r in docs.collect()}
    kept = {r["doc_id"] for r in out.collect()}
    assert kept <= known and len(kept) > 0.6 * len(known)


def test_stages_on_odd_and_empty_tables(spark):
    folder = tables("odd")
    for docs in (spark.read.parquet(f"{folder}/documents.parquet"),
                 spark.read.parquet(f"{folder}/documents.parquet").limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
            assert stage(spark, docs, folder).count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= 0


def test_each_stage_removes_what_it_should(spark):
    folder = tables("sf0.001")
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randrange(3, 9))) for _ in range(n))

    shared, first, long = prose(30), prose(60), prose(60)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.size(F.split("text", " ")) > 12).first()["text"]
    rows = [(1, first, "en"), (2, first + " more", "en"), (3, f"{long} {shared}", "en"), (4, f"{shared} {prose(50)}", "en"),
            (5, f"{prose(40)} {item}", "en"), (6, prose(50), None), (7, None, "en"), (8, "12 34", "en")]
    docs = spark.createDataFrame([(*r, "web", len(r[1] or ""), "own", "own", -1, -2) for r in rows], (
        "doc_id long, text string, lang string, source string, n_chars long, "
        "language string, contamination string, n_words int, n_removed int"))  # the last four clash on purpose
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder).checkpoint()
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 3, 4, 5, 6], [1, 3, 4, 5, 6], [1, 3, 4, 5, 6], [1, 3, 4, 6]]
    left = {r["doc_id"]: r for r in docs.collect()}
    assert left[6]["lang"] == "en" and left[3]["text"] == rows[2][1]
    assert shared not in left[4]["text"] and len(left[4]["text"].split()) == 50
    assert left[4]["n_chars"] == len(left[4]["text"])
    assert {tuple(r)[5:] for r in left.values()} == {("own", "own", -1, -2)}

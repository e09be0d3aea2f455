"""Licence scan against a plain search for word runs."""

import re

from pyspark.sql import functions as F

from souk.llm.licenses import TEMPLATES, scan_licenses
from souk.llm.queries import license_notices

TEXTS = [
    "Released under the MIT License.", None, "", "mit. License mit LICENSE, mit license",
    "Licensed under the Apache License, Version 2.0.", "apache license version 3 and version 2",
    "CC BY-NC 4.0 or cc by nc", "cc by, by nc", "GNU General Public License, version 3",
    "MITK License", "the mit\x00license " * 5000, "İmit license é2 cc by nc",
]


def test_places_and_labels(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    docs = docs.withColumn("license", F.lit("clash")).withColumn("found", F.lit(1))
    rows = {r["doc_id"]: r["license"] for r in scan_licenses(docs).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((label, i) for label, _, phrase in TEMPLATES for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert rows[k]["n_words"] == len(words)
        assert sorted((f["label"], f["at"]) for f in rows[k]["found"]) == places
        assert rows[k]["labels"] == sorted({label for label, _ in places})
    assert [f["share"] for f in rows[0]["found"]] == [1.0, 1.0]


def test_counted_phrases(spark, tmp_path):
    texts = ["MIT License. Released under the MIT License.", "The MIT License", "a cc by nc b",
             "x Apache License, Version 2.0, or under the MIT license"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"])
             for r in license_notices(spark, str(tmp_path)).collect()}
    assert found == {0: (1, 3, 3, "mit", "mit"), 1: (0, None, None, "", "mit"),
                     2: (1, 1, 1, "cc-by-nc", "cc-by-nc"), 3: (2, 1, 7, "apache-2,mit", "apache-2,mit")}


def test_licence_texts_and_short_forms(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software\n"
               "and associated documentation files (the \"Software\"), to deal in the Software",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted",
        "bsd-3": "nor the names of its contributors may be used to endorse or promote products derived",
        "apache-2": "Apache License 2.0", "gpl-3": "GPLv3", "mpl-2": "Mozilla Public License Version 2.0"}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    assert {r["name"]: r["license"]["labels"] for r in scan_licenses(docs).collect()} == {n: [n] for n in texts}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id int, text string")).count() == 0

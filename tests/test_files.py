"""CSV scans and sinks round-trip awkward text exactly."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from souk.operators import cleaning
from souk.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from souk.sources import files

# Made-up review text for the test: quotes, commas, line breaks, emoji, accents.
AWKWARD = [
    ("r1", "o1", "5", None, 'Ótimo, "recomendo"\nchegou cedo 😀', "2018-01-10 00:00:00",
     "2018-01-11 00:00:00"),
    ("r2", "o2", "n/a", "", "   ", "2018-01-10 00:00:00", None),
    ("r3", "o3", "4.0", "Título", "linha1\r\nlinha2, fim", "2018-01-10", "bad"),
]


def test_bom_csv_scan_reads_by_name_with_na_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.csv")
    cols = RAW_SCHEMAS["reviews"].fieldNames()
    order = cols[::-1]  # header order differs from the declared order
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff" + ",".join(order) + "\n")
        for row in AWKWARD:
            vals = dict(zip(cols, row))
            cells = []
            for c in order:
                v = vals[c]
                cells.append("" if v is None else '"' + v.replace('"', '""') + '"')
            fh.write(",".join(cells) + "\n")
    got = files.csv_scan(spark, path, RAW_SCHEMAS["reviews"]).collect()
    assert [tuple(r) for r in got] == [
        AWKWARD[0], ("r2", "o2", None, None, "   ", "2018-01-10 00:00:00", None), AWKWARD[2]]


def test_missing_csv_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        files.csv_scan(spark, os.path.join(scratch_dir, "nope.csv"), RAW_SCHEMAS["reviews"])


def test_clean_reviews_round_trip_twice(spark, scratch_dir):
    raw = spark.createDataFrame(AWKWARD, RAW_SCHEMAS["reviews"])
    clean = cleaning.clean_reviews(raw)
    out = os.path.join(scratch_dir, "reviews_csv")
    files.csv_sink(clean, out)
    files.csv_sink(clean, out)
    back = files.typed_reload(spark, out, CLEAN_SCHEMAS["reviews"])
    empty_as_null = clean.select(*[F.nullif(F.col(c), F.lit("")).alias(c)
                                   if t.dataType.simpleString() == "string" else F.col(c)
                                   for c, t in zip(clean.columns, clean.schema.fields)])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        map(tuple, empty_as_null.collect()), key=str)


def test_optional_scan_absent_is_empty(spark, scratch_dir):
    schema = CLEAN_SCHEMAS["payments"]
    df = files.optional_scan(spark, os.path.join(scratch_dir, "absent"), schema)
    assert df.count() == 0 and df.schema == schema

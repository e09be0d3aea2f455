"""Column helpers: text folding, parsing, exact rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.functions import fold_text, normalize_code, parse_int, parse_timestamp, parse_zip
from souk.functions.measures import hundredths_ratio, percentage


def test_fold_text_cases(spark):
    df = spark.createDataFrame([("\t São Paulo\n",), ("Straße",), ("ﬁm",), ("4º",), (None,),
                                (" MACEIÓ ",), ("GOIÂNIA ",)], "x string")
    got = [r[0] for r in df.select(fold_text("x")).collect()]
    assert got == ["sao paulo", "strae", "fim", "4o", None, "maceio", "goiania"]


def test_normalize_code_strips_unicode_space(spark):
    df = spark.createDataFrame([("  sp\t",), (" Delivered ",), (None,)], "x string")
    got = [tuple(r) for r in df.select(normalize_code("x", "upper"),
                                       normalize_code("x", "lower")).collect()]
    assert got == [("SP", "sp"), ("DELIVERED", "delivered"), (None, None)]


def test_parsers(spark):
    df = spark.createDataFrame([("01037",), ("1037.0",), ("x",), ("NaN",), ("",), ("4.5",)],
                               "x string")
    assert [r[0] for r in df.select(parse_zip("x")).collect()] == [1037, 1037, None, None, None,
                                                                   None]
    assert [r[0] for r in df.select(parse_int("x")).collect()][:2] == [1037, 1037]
    ts = spark.createDataFrame([("2024-01-05 10:00:00",), ("2024-01-05",), ("2023-02-31 10:00:00",),
                                ("0000-00-00 00:00:00",), ("31/02/2023 10:00",), ("bad",)],
                               "x string")
    got = [r[0] for r in ts.select(parse_timestamp("x")).collect()]
    assert [g is not None for g in got] == [True, True, False, False, False, False]


def test_values_that_do_not_fit_are_null(spark):
    df = spark.createDataFrame([("99999999999",), ("9" * 20,), ("-99999999999",), ("1e30",), ("7",)], "x string")
    assert [r[0] for r in df.select(parse_int("x")).collect()] == [None, None, None, None, 7]
    assert [r[0] for r in df.select(parse_zip("x")).collect()] == [99999999999, None, -99999999999, None, 7]
    broken = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01 10:00:00\n",), ("\n2024-01-01",)], "x string")
    assert [r[0] for r in broken.select(parse_timestamp("x")).collect()] == [None, None, None]


def test_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (0, 0), (5, 2),
                                (-5, 2)], "n long, d long")
    got = [r[0] for r in df.select(hundredths_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.01, -0.01, 0.0, 0.01, None, 0.03, -0.03]
    pct = [r[0] for r in df.select(percentage(F.col("n"), F.col("d"))).collect()]
    assert pct[:4] == [100.5, -100.5, 33.33, 66.67]

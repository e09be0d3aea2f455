"""CSV and JSON readers and writers with declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-field values read as missing, the common spreadsheet / data-frame set.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
             "nan", "null"]

_BOM = "\ufeff"
_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _csv_reader(spark: SparkSession, multiline: bool):
    return (spark.read.option("header", True).option("multiLine", multiline)
            .option("escape", '"').option("quote", '"').option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             multiline: bool = True) -> DataFrame:
    """Read a headed CSV export; every listed column as a string, selected by name.

    Quoted line breaks and doubled quotes are honoured, a byte-order mark on
    the first header is ignored, and the usual missing-value tokens read as
    NULL. A missing file raises. Turn ``multiline`` off for tables without
    free text: only then can Spark split one large file across tasks.
    """
    df = _csv_reader(spark, multiline).option("inferSchema", False).csv(path)
    renamed = df.toDF(*[c[1:] if c.startswith(_BOM) else c for c in df.columns])
    missing = [f.name for f in schema.fields if f.name not in renamed.columns]
    if missing:
        raise ValueError(f"{path}: columns missing from the header: {missing}")
    cols = []
    for f in schema.fields:
        c = renamed[f.name]
        cols.append(F.when(~c.isin(NA_TOKENS), c).alias(f.name))
    return renamed.select(*cols)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing earlier output.

    Fields holding quotes, commas or line breaks are quoted; leading and
    trailing blanks inside text are kept.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("quote", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "")
     .option("nullValue", "").option("timestampNTZFormat", _TS_FORMAT)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def typed_reload(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``csv_sink`` back with its declared types.

    Empty text reads back as NULL.
    """
    df = (_csv_reader(spark, True).schema(schema).option("enforceSchema", False)
          .option("timestampNTZFormat", _TS_FORMAT).option("dateFormat", "yyyy-MM-dd")
          .option("nullValue", "").csv(path))
    return df.select(*[F.col(f.name) for f in schema.fields])


def optional_scan(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "csv") -> DataFrame:
    """Read a saved CSV or JSON result, or an empty frame of ``schema`` if it is absent."""
    try:
        if fmt == "csv":
            return typed_reload(spark, path, schema)
        return spark.read.schema(schema).json(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def json_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON records, replacing earlier output, and read it back typed."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path).select(*df.columns)

"""Raw and clean tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from souk.sources.files import union_all


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, columns selected by name in the declared order.

    A missing table is an error. Parquet keeps the reads column-pruned and
    lets filters reach the scan.
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, tables_dir: str,
                    names: list[str] | None = None) -> dict[str, DataFrame]:
    """The raw tables (all nine unless ``names`` narrows them), keyed by raw name."""
    return {n: read_raw(spark, tables_dir, n) for n in (names or list(RAW_SCHEMAS))}


def read_clean_tables(spark: SparkSession, clean_dir: str) -> dict[str, DataFrame]:
    """Clean tables written by the cleaning job, keyed by clean table name."""
    out = {}
    for name, schema in CLEAN_SCHEMAS.items():
        df = spark.read.parquet(f"{clean_dir.rstrip('/')}/{name}")
        out[name] = df.select(*[df[f.name].cast(f.dataType) for f in schema.fields])
    return out


def tables_version(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """A short name for the present state of raw tables: it changes with any of their files.

    Only paths, sizes and times of the files are read.
    """
    files = union_all([spark.read.format("binaryFile").load(f"{tables_dir.rstrip('/')}/{n}.parquet").select(
        "path", "length", "modificationTime") for n in names])
    count, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{count}-{int(total) % (1 << 64):016x}"


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files under a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.agg(F.sum("length")).first()[0] or 0

"""Set aside raw values that cleaning blanks or drops, with the reason for each.

A value is 'unreadable' if it is there but parses to nothing, 'negative' if it parses below
zero and its row is dropped for it, and 'missing' if it is NULL and its row is dropped for
it. Each raw table is read once, whatever the number of columns checked, and a
row with several such values is set aside once for each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import parse_int, parse_money, parse_timestamp, parse_zip
from souk.operators.cleaning import dedup_rows
from souk.schemas import RAW_SCHEMAS
from souk.sources.files import union_all


@dataclass(frozen=True)
class Rule:
    """How cleaning reads a column, and whether a row goes without a value or with one below zero."""

    parse: Callable[[str], Column]
    required: bool = False
    not_negative: bool = False


_TIME, _ZIP, _AMOUNT = Rule(parse_timestamp), Rule(parse_zip), Rule(parse_money, required=True, not_negative=True)

#: What the cleaners of each raw table do to its columns; those not listed always survive.
RULES: dict[str, dict[str, Rule]] = {
    "order_headers": {c: _TIME for c in [
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"]},
    "customers": {"customer_zip_code_prefix": _ZIP},
    "order_items": {"shipping_limit_date": _TIME, "price": _AMOUNT, "freight_value": _AMOUNT},
    "payments": {"payment_value": _AMOUNT},
    "reviews": {"review_score": Rule(parse_int), "review_creation_date": _TIME, "review_answer_timestamp": _TIME},
    "sellers": {"seller_zip_code_prefix": _ZIP},
    "geolocation": {"geolocation_zip_code_prefix": Rule(parse_zip, required=True),
                    "geolocation_city": Rule(F.col, required=True), "geolocation_state": Rule(F.col, required=True)},
}


def _reason(column: str, rule: Rule) -> Column:
    value = rule.parse(column)
    reason = F.when(F.col(column).isNotNull() & value.isNull(), "unreadable")
    if rule.not_negative:
        reason = reason.when(value < 0, "negative")
    return reason.when(F.col(column).isNull(), "missing") if rule.required else reason


def rejected_values(raw: DataFrame, table: str) -> DataFrame:
    """The affected rows of a raw table as they are, once per rejected value.

    Exact repeats count once. Adds rejected_column, reject_reason and row_dropped: whether
    cleaning drops the row, for this or another value.
    """
    rules = RULES[table]
    reasons = F.array(*[F.struct(F.lit(c).alias("column"), _reason(c, r).alias("reason")) for c, r in rules.items()])
    dropping = [c for c, r in rules.items() if r.required]
    rows = dedup_rows(raw.select(*RAW_SCHEMAS[table].fieldNames())).withColumn("_found", F.filter(
        reasons, lambda x: x["reason"].isNotNull()))
    dropped = F.exists("_found", lambda x: x["column"].isin(dropping)) if dropping else F.lit(False)
    return rows.withColumn("row_dropped", dropped).withColumn("_one", F.explode("_found")).select(
        *RAW_SCHEMAS[table].fieldNames(), F.col("_one")["column"].alias("rejected_column"),
        F.col("_one")["reason"].alias("reject_reason"), "row_dropped")


def quarantine_rejected_values(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the rejected values of each raw table to ``out_dir/<table>`` and count them by column.

    Earlier output is replaced. Columns whose values all survive have no row.
    """
    counts = []
    for table in RULES:
        path = f"{out_dir}/{table}"
        found = rejected_values(raw[table], table)
        found.write.mode("overwrite").parquet(path)
        stored = raw[table].sparkSession.read.schema(found.schema).parquet(path)
        counts.append(stored.groupBy("rejected_column", "reject_reason").agg(
            F.count(F.lit(1)).alias("rejected_rows"), F.count_if("row_dropped").alias("dropped_rows")).select(
            F.lit(table).alias("table_name"), F.col("rejected_column").alias("column_name"),
            F.col("reject_reason").alias("reason"), "rejected_rows", "dropped_rows"))
    return union_all(counts)

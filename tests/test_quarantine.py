"""Rejected values and complaint words, against plain Python over the same raw rows."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from datetime import datetime
from decimal import Decimal, InvalidOperation

from souk import queries as q
from souk.operators.quarantine import RULES, quarantine_rejected_values, rejected_values
from souk.sources.tables import read_raw_tables
from tests.conftest import tables
from tests.fixtures import edge_case_rows, write_raw_tables


def _number(text):
    try:
        value = Decimal(text.strip())
        return value if value.is_finite() else None
    except InvalidOperation:
        return None


def _whole(text):
    value = _number(text)
    return value if value is not None and value == value.to_integral_value() else None


def _time(text):
    shape = "%Y-%m-%d %H:%M:%S" if len(text) == 19 else "%Y-%m-%d"
    try:
        return datetime.strptime(text, shape) if len(text) in (10, 19) else None
    except ValueError:
        return None


def _reader(column):
    if column in ("price", "freight_value", "payment_value"):
        return _number, True
    if column.endswith("zip_code_prefix"):
        return _whole, column.startswith("geolocation")
    if column == "review_score":
        return _whole, False
    return (lambda t: t, True) if column.startswith("geolocation") else (_time, False)


def test_counts_equal_a_plain_count(spark):
    expected = {}
    for table, df in read_raw_tables(spark, tables("odd"), list(RULES)).items():
        for row in set(map(tuple, df.collect())):
            faults, dropped = [], False
            for column in RULES[table]:
                raw = row[df.columns.index(column)]
                parse, required = _reader(column)
                value = None if raw is None else parse(raw)
                reason = ("missing" if raw is None and required else "unreadable" if raw is not None and value is None
                          else "negative" if isinstance(value, Decimal) and value < 0 and required and
                          column in ("price", "freight_value", "payment_value") else None)
                if reason:
                    faults.append((table, column, reason))
                    dropped |= required
            for fault in faults:
                count = expected.setdefault(fault, [0, 0])
                count[0] += 1
                count[1] += dropped
    found = {tuple(r)[:3]: [r["rejected_rows"], r["dropped_rows"]]
             for r in q.rejected_value_quarantine(spark, tables("odd")).collect()}
    assert found == expected and {reason for *_, reason in expected} == {"unreadable", "negative", "missing"}


def test_rows_are_kept_unchanged_and_output_is_replaced(spark, scratch_dir):
    raw = read_raw_tables(spark, write_raw_tables(spark, f"{scratch_dir}/raw", edge_case_rows()), list(RULES))
    for _ in range(2):
        quarantine_rejected_values(raw, f"{scratch_dir}/out")
    kept = spark.read.parquet(f"{scratch_dir}/out/order_items").collect()
    assert [tuple(r) for r in kept] == [
        ("o3", 2, "pb", "s1", "2018-02-07 00:00:00", "-1", "1.00", "price", "negative", True)]
    assert rejected_values(raw["payments"], "payments").count() == 0


def test_complaint_words_equal_a_plain_count(spark):
    rows = q.clean_reviews(spark, tables("odd")).where("review_score is not null and has_review_comment = 1").collect()
    seen, low = Counter(), Counter()
    for r in rows:
        text = "".join(c for c in unicodedata.normalize("NFKD", r["review_comment_message"])
                       if unicodedata.category(c)[0] != "M")
        for term in set(re.findall("[a-z]+", text.lower())):
            seen[term] += 1
            low[term] += r["is_low_review"]
    share = sum(r["is_low_review"] for r in rows) / len(rows)
    found = {r["term"]: r for r in q.low_review_terms(spark, tables("odd")).collect()}
    assert {t: (r["review_count"], r["low_review_count"]) for t, r in found.items()} == {
        t: (n, low[t]) for t, n in seen.items()}
    assert all(math.isclose(r["lift"], low[t] / seen[t] / share, abs_tol=1e-12) for t, r in found.items())


def test_words_without_case_and_accents(spark):
    from souk.functions.text import latin_words
    df = spark.createDataFrame([("NÃO Não nao", ), ("custo-benefício",), ("ﬁm 2º", ), ("", ), (None,)], "t string")
    assert [r[0] for r in df.select(latin_words("t")).collect()] == [
        ["nao"], ["beneficio", "custo"], ["fim", "o"], [], None]

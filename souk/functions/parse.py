"""Parsing of raw text into typed values; anything that does not parse is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
_SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' to timestamp_ntz; junk and impossible dates NULL."""
    c = _c(col)
    return F.when(c.rlike(_TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def _parse_decimal(col: Column | str, dtype: str) -> Column:
    # Strings like 'NaN' or 'Infinity' never parse as decimals, so they become NULL.
    return _c(col).try_cast(dtype)


def parse_money(col: Column | str) -> Column:
    """Exact decimal(18,2) amount; non-numeric or blank text is NULL."""
    return _parse_decimal(col, "decimal(18,2)")


def _integral(col: Column | str, dtype: str) -> Column:
    d = _parse_decimal(col, "decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast(dtype))


def parse_int(col: Column | str) -> Column:
    """Integer from text such as '4' or '4.0'; blank, words, fractions and too large numbers are NULL."""
    return _integral(col, "int")


def parse_zip(col: Column | str) -> Column:
    """Zip prefix as a number: '01037' and '1037.0' give 1037; blank, 'n/a' or too large give NULL."""
    return _integral(col, "bigint")


def day_span(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, floored: 12 hours early is -1, 23 hours late is 0."""
    secs = F.timestamp_diff("SECOND", _c(start), _c(end))
    return ((secs - F.pmod(secs, F.lit(_SECONDS_PER_DAY))) / _SECONDS_PER_DAY).cast("int")

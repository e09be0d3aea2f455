"""Column expressions shared by the cleaning, analysis and reporting jobs."""

from souk.functions.measures import hundredths_ratio, money_cents, round2
from souk.functions.parse import (day_span, parse_int, parse_money, parse_timestamp,
                                  parse_zip)
from souk.functions.text import fold_text, normalize_code, strip_unicode

__all__ = [
    "hundredths_ratio", "money_cents", "round2", "day_span", "parse_int", "parse_money",
    "parse_timestamp", "parse_zip", "fold_text", "normalize_code", "strip_unicode",
]

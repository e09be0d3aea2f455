"""Text normalisation.

``strip_unicode`` and ``normalize_code`` stay inside the JVM. ``fold_text`` and
``latin_words`` need Unicode compatibility decomposition (NFKD), which Spark SQL lacks,
so each runs as one Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space stripped at both ends: Unicode White_Space plus the four ASCII
# separator controls 0x1C-0x1F, the set Python's str.strip() removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, line breaks) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_code(col: Column | str, case: str = "lower") -> Column:
    """Strip, then upper-case (states) or lower-case (statuses, payment types)."""
    stripped = strip_unicode(col)
    return F.upper(stripped) if case == "upper" else F.lower(stripped)


def _fold_one(value: str) -> str:
    lowered = value.strip().lower()
    if lowered.isascii():
        return lowered
    return unicodedata.normalize("NFKD", lowered).encode("ascii", "ignore").decode("ascii")


# Ship this module's functions to the executors by value, so Python workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _fold_batch(values: pd.Series) -> pd.Series:
    return values.map(_fold_one, na_action="ignore")


def fold_text(col: Column | str) -> Column:
    """Strip, lower-case, decompose (NFKD) and drop every non-ASCII character.

    'São Paulo' -> 'sao paulo'; letters with no decomposition ('ß') vanish;
    compatibility forms fold ('ﬁ' -> 'fi'). NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _fold_batch(c)


def _latin_words(value: str) -> list[str]:
    plain = value if value.isascii() else "".join(
        c for c in unicodedata.normalize("NFKD", value) if not unicodedata.category(c).startswith("M"))
    return sorted(set(re.findall("[a-z]+", plain.lower())))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _words_batch(values: pd.Series) -> pd.Series:
    return values.map(_latin_words, na_action="ignore")


def latin_words(col: Column | str) -> Column:
    """The distinct runs of the letters a to z in a text, without regard to case and accents.

    'Não é o custo-benefício' -> ['beneficio', 'custo', 'e', 'nao', 'o']. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _words_batch(c)

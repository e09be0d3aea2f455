"""Joins that stay balanced when one key holds a large share of the rows.

A left join of a large fact to a dimension on a key such as seller_id sends
every row of a hot seller to one task. ``salted_left_join`` spreads those
rows over ``salts`` tasks. Each fact row gets a salt from a hash of its own
columns; each dimension row is repeated once per salt. A fact row still
meets every dimension row of its key exactly once, so the result is the
same as the plain left join. The replicated side is the dimension, which is
the smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16
_SALT = "_salt"


def salted_left_join(big: DataFrame, small: DataFrame, key: str, salt_cols: list[str],
                     salts: int = DEFAULT_SALTS) -> DataFrame:
    """``big`` left-joined to ``small`` on ``key``, with hot keys split ``salts`` ways.

    ``salt_cols`` are columns of ``big`` that vary within a key (for items:
    order id and item number), so a hot key's rows spread evenly.
    """
    if salts <= 1:
        return big.join(small, key, "left")
    salted_big = big.withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)).cast("int"))
    salted_small = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, [key, _SALT], "left").drop(_SALT)

"""Keyed de-duplication.

``keep_best`` keeps one whole row per key under a total order.  It is planned
as a ``row_number() == 1`` filter, which Spark turns into a partial
WindowGroupLimit before the shuffle (losers are dropped map-side) and a final
one after it, so a hot key does not drag all its duplicates across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_rank"


def ascending(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def descending(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
              tiebreak_rest: bool = True) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    With ``tiebreak_rest`` the remaining columns (ascending, NULLs last) break
    ties, so the choice is deterministic and reruns give the same table.
    """
    order = list(order)
    if not order and set(df.columns) <= set(keys):
        return df.dropDuplicates(list(keys))
    if tiebreak_rest:
        used = set(keys)
        order += [ascending(c) for c in df.columns if c not in used]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)

"""Top-k reports and per-group rankings.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
TakeOrderedAndProject: every partition keeps its own k best rows and only
those reach the final merge, so no full sort of the table happens.  The rank
column is then added over those k rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, with a 1-based rank first."""
    top = df.orderBy(*order).limit(k)
    # k rows at most: a single-partition window over them is cheap.
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k within the group.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit, so each
    task forwards at most k rows per group to the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)

"""Running sums, ranks and earlier rows of groups that are too large for one task.

A window sorts each of its groups in a single task, so one busy team or season
decides how long the job takes.  Here a group is cut into blocks along its order:
rows are handled within their block, and what earlier blocks leave behind (their sums,
or their last rows) is carried over to them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.dedup import ascending
from courtside.operators.ranking import top_k_per_group

_BLOCK, _ORIGIN = "__block", "__of_"


def running_sums(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
                 sums: Mapping[str, Column]) -> DataFrame:
    """``df`` with, for each of ``sums``, its sum over the group's rows up to this one.

    ``order`` sorts the rows of a group; ``block`` must never fall along it, with null
    blocks last.  Nulls count as zero, and null keys form a group like any other.
    """
    rows = df.withColumn(_BLOCK, block)
    parts = [*keys, _BLOCK]
    totals = rows.groupBy(*parts).agg(*[
        F.sum(F.coalesce(value, F.lit(0))).alias(name) for name, value in sums.items()])
    earlier = (Window.partitionBy(*keys).orderBy(ascending(_BLOCK))
               .rowsBetween(Window.unboundedPreceding, -1))
    before = totals.select(*[F.col(c).alias(_ORIGIN + c) for c in parts], *[
        F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(_ORIGIN + name) for name in sums])
    upto = (Window.partitionBy(*parts).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = rows.select("*", *[F.sum(F.coalesce(value, F.lit(0))).over(upto).alias(name)
                                for name, value in sums.items()])
    same_block = [F.col(c).eqNullSafe(F.col(_ORIGIN + c)) for c in parts]
    return within.join(before, same_block).select(*df.columns, *[
        (F.col(name) + F.col(_ORIGIN + name)).alias(name) for name in sums])


def with_rows_before(df: DataFrame, key: str, value: str, block: Column, name: str,
                     descending: bool = False) -> DataFrame:
    """``df`` with the number of rows of the same ``key`` whose ``value`` comes strictly
    before this one's: a rank less one, equal for ties.  ``value`` holds no nulls, and
    ``block`` never falls along the order.  Rows with the same value are counted first."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    placed = running_sums(counts, [key], block, [order], {"__upto": F.col("__n")}).select(
        F.col(key).alias("__key"), F.col(value).alias("__value"),
        (F.col("__upto") - F.col("__n")).alias(name))
    return df.join(placed, F.col(key).eqNullSafe(F.col("__key"))
                   & (F.col(value) == F.col("__value"))).drop("__key", "__value")


def with_last_rows(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str], value: Column,
                   n: int, name: str, nulls_first: bool = False) -> DataFrame:
    """``df`` with an array of ``value`` of the up to ``n`` rows before this one, oldest first.

    Rows of a group are in ascending order of the columns ``order``; ``block`` must never
    fall along it, with its nulls where theirs are.  Null keys form a group like any other.
    """
    def ordered(column: str, back: bool = False) -> Column:
        c = F.col(column)
        if back:
            return c.desc_nulls_last() if nulls_first else c.desc_nulls_first()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()

    def last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)

    # In a struct, because lists leave out nulls.
    rows, parts = df.withColumn(_BLOCK, block).withColumn(name, F.struct(value.alias("value"))), [*keys, _BLOCK]
    tails = top_k_per_group(rows, parts, [ordered(c, back=True) for c in order], n, "__back")
    tails = tails.groupBy(*parts).agg(F.reverse(F.transform(
        F.array_sort(F.collect_list(F.struct("__back", name))), lambda x: x[name])).alias("__tail"))
    earlier = Window.partitionBy(*keys).orderBy(ordered(_BLOCK)).rowsBetween(-n, -1)
    carried = tails.select(*[F.col(c).alias(_ORIGIN + c) for c in parts],
                            last(F.flatten(F.collect_list("__tail").over(earlier))).alias("__carried"))
    before = Window.partitionBy(*parts).orderBy(*map(ordered, order)).rowsBetween(-n, -1)
    within = rows.withColumn(name, F.collect_list(name).over(before))
    same_block = [F.col(c).eqNullSafe(F.col(_ORIGIN + c)) for c in parts]
    return within.join(carried, same_block).select(*df.columns, F.transform(
        last(F.concat("__carried", name)), lambda x: x["value"]).alias(name))

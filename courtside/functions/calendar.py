"""Season and calendar expressions.

A season starts in October: a date in month >= 10 belongs to the season that
starts that year, anything earlier to the season that started the year before.
Its label is 'YYYY-YY' (2024-10-01 -> '2024-25', 1999-10-05 -> '1999-00').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First month of a season.
SEASON_START_MONTH = 10


def season_start(d: Column) -> Column:
    return F.when(F.month(d) >= SEASON_START_MONTH, F.year(d)).otherwise(F.year(d) - 1)


def season_label(d: Column) -> Column:
    start = season_start(d)
    return F.concat(start.cast("string"), F.lit("-"),
                    F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def is_regular_season_month(d: Column) -> Column:
    """October to April (April overlaps the playoffs)."""
    m = F.month(d)
    return (m >= 10) | (m <= 4)


def is_playoff_month(d: Column) -> Column:
    """April to June."""
    return F.month(d).between(4, 6)


def day_name(d: Column) -> Column:
    """Full English weekday name ('Friday')."""
    return F.date_format(d, "EEEE")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO week-numbering year: the year of the Thursday of the date's week."""
    thursday = F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7))
    return F.year(thursday)

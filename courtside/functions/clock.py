"""Game clock arithmetic.

The feed writes the time left in a period as ISO duration text ('PT11M21.50S')
or as 'MM:SS'.  Regulation periods 1-4 last 720 s, overtimes (5+) 300 s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period lengths in seconds, and the number of regulation periods.
REGULATION_PERIOD_SECONDS = 720
OVERTIME_PERIOD_SECONDS = 300
REGULATION_PERIODS = 4

_ISO_CLOCK = r"^PT(\d+)M(\d+(\.\d+)?)S$"
_COLON_CLOCK = r"^(\d+):(\d+(\.\d+)?)$"


def seconds_left(clock: Column) -> Column:
    """Seconds left in the period, NULL when the clock is in neither format."""
    iso = clock.rlike(_ISO_CLOCK)
    colon = clock.rlike(_COLON_CLOCK)
    minutes = F.when(iso, F.regexp_extract(clock, _ISO_CLOCK, 1)).when(
        colon, F.regexp_extract(clock, _COLON_CLOCK, 1))
    seconds = F.when(iso, F.regexp_extract(clock, _ISO_CLOCK, 2)).when(
        colon, F.regexp_extract(clock, _COLON_CLOCK, 2))
    return minutes.try_cast("double") * 60 + seconds.try_cast("double")


def period_length(period: Column) -> Column:
    return F.when(period <= REGULATION_PERIODS, F.lit(REGULATION_PERIOD_SECONDS)).otherwise(
        F.lit(OVERTIME_PERIOD_SECONDS))


def period_start(period: Column) -> Column:
    """Elapsed seconds at the start of a period."""
    regulation_total = REGULATION_PERIODS * REGULATION_PERIOD_SECONDS
    return F.when(period <= REGULATION_PERIODS, (period - 1) * REGULATION_PERIOD_SECONDS).otherwise(
        regulation_total + (period - REGULATION_PERIODS - 1) * OVERTIME_PERIOD_SECONDS)


def seconds_elapsed(period: Column, clock: Column) -> Column:
    """Game seconds elapsed at the event: P1 12:00 left is 0, P4 0:00 left is 2880,
    P5 5:00 left is 2880, P6 0:00 left is 3480."""
    return (period_start(period) + period_length(period) - seconds_left(clock)).cast("double")

"""Shot-location geometry.

Shot coordinates arrive in tenths of a foot relative to the rim.  Court feet
put the baseline at x = 0: court_x = 41.75 - y/10, court_y = -x/10, so the rim
(0, 0) maps to (41.75, 0).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance from the baseline to the rim in feet.
RIM_X_FEET = 41.75
# Square grid cell size and hexagon size in feet.
GRID_CELL_FEET = 2.5
HEX_SIZE_FEET = 2.0

# Shot zone names, and the distance limits (feet) that separate them.
ZONE_THREE = "3pt"
ZONE_UNKNOWN = "Unknown"
ZONE_RESTRICTED = "Restricted area"
ZONE_SHORT_MID = "Mid-range (short)"
ZONE_LONG_MID = "Mid-range (long 2)"
RESTRICTED_AREA_FEET = 5
SHORT_MID_FEET = 16


def court_x(x_legacy: Column, y_legacy: Column) -> Column:
    return F.lit(RIM_X_FEET) - y_legacy.cast("double") / 10


def court_y(x_legacy: Column, y_legacy: Column) -> Column:
    return -x_legacy.cast("double") / 10


def shot_zone(shot_value: Column, distance: Column) -> Column:
    """Zone of a shot; a NULL shot value counts as a two."""
    value = F.coalesce(shot_value, F.lit(2))
    return (F.when(value == 3, ZONE_THREE)
            .when(distance.isNull(), ZONE_UNKNOWN)
            .when(distance < RESTRICTED_AREA_FEET, ZONE_RESTRICTED)
            .when(distance < SHORT_MID_FEET, ZONE_SHORT_MID)
            .otherwise(ZONE_LONG_MID))


def grid_cell(coord: Column, size: float = GRID_CELL_FEET) -> Column:
    return F.floor(coord / size)


def _round_half_away(c: Column) -> Column:
    return F.round(c, 0)


def hex_cell(x: Column, y: Column, size: float = HEX_SIZE_FEET) -> tuple[Column, Column]:
    """Flat-top axial hexagon (q, r) containing point (x, y).

    Cube rounding: round q, r and s = -q-r to integers; the coordinate with the
    largest rounding error is rebuilt from the other two.
    """
    q = (F.lit(2.0 / 3.0) * x) / size
    r = (-x / 3 + F.lit(math.sqrt(3) / 3) * y) / size
    s = -q - r
    rq, rr, rs = _round_half_away(q), _round_half_away(r), _round_half_away(s)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    hq = F.when(fix_q, -rr - rs).otherwise(rq)
    hr = F.when(fix_r, -rq - rs).otherwise(rr)
    return hq.cast("bigint"), hr.cast("bigint")

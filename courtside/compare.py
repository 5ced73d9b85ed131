"""Compare a Spark result with rows from another engine, as multisets.

Used by the test-suite: doubles compare after rounding to a fixed number of
significant digits, dates and timestamps by their ISO text, lists element-wise.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(left: Iterable[Sequence], right: Iterable[Sequence], digits: int = 9,
         show: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    a, b = normalise(left, digits), normalise(right, digits)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; only left {only_a}; "
            f"only right {only_b}")

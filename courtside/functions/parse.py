"""Column expressions that type the raw text feeds.

All of them are pure column expressions (no UDFs), safe under ANSI mode: a
value that cannot be read becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest game key: game ids are 10-character zero-padded text.
GAME_KEY_LENGTH = 10

_DATE_PREFIX = r"^(\d{4}-\d{2}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c: Column | str) -> Column:
    """Numeric text read as a double: trimmed; blank or unreadable gives NULL."""
    return F.trim(_col(c).cast("string")).try_cast("double")


def to_int(c: Column | str, kind: str = "int") -> Column:
    """Integer from numeric text, rounding half away from zero ("3.7" -> 4, "110.0" -> 110).

    Overflow, blanks and junk give NULL.
    """
    return F.round(number(c)).try_cast(kind)


def to_double(c: Column | str) -> Column:
    return number(c)


def flag(c: Column | str) -> Column:
    """Flag text: '1' is true, '0' false, anything else (also 'True', blank) NULL."""
    c = _col(c).cast("string")
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or all-space text, the value unchanged otherwise."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


# Surrounding white space: ASCII spaces, tabs and line breaks, and the no-break space.
_EDGE_SPACE = "^[\\s\u00a0]+|[\\s\u00a0]+$"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def game_key(c: Column | str) -> Column:
    """Normalised game key: trimmed, left-padded with '0' to 10 characters.

    Longer ids are returned unchanged (never truncated); see ``is_overlong_key``.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(F.length(t) <= GAME_KEY_LENGTH, F.lpad(t, GAME_KEY_LENGTH, "0")).otherwise(t)


def is_overlong_key(c: Column | str) -> Column:
    return F.length(F.trim(_col(c).cast("string"))) > GAME_KEY_LENGTH


def zero_to_null(c: Column | str) -> Column:
    """Sentinel id 0 ('none') becomes NULL."""
    c = _col(c)
    return F.when(c != 0, c)


def date_prefix(c: Column | str) -> Column:
    """Date from the leading 'YYYY-MM-DD' of a text (a time part may follow)."""
    head = F.regexp_extract(_col(c).cast("string"), _DATE_PREFIX, 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def strict_date(c: Column | str) -> Column:
    """Date from text that is exactly 'YYYY-MM-DD'; anything else NULL."""
    c = _col(c).cast("string")
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def timestamp_text(c: Column | str) -> Column:
    """Wall-clock timestamp from ISO-like text ('2024-01-02 19:30:00', '...T...',
    an optional trailing 'Z' ignored); unreadable text gives NULL."""
    t = F.regexp_replace(F.trim(_col(c).cast("string")), r"[Zz]$", "")
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"),
                  F.try_to_timestamp(F.regexp_replace(t, "T", " "))).cast("timestamp")


def inverse(c: Column | str) -> Column:
    """1/x, NULL when x is NULL or 0 (implied probability from decimal odds)."""
    c = _col(c)
    return F.when(c != 0, F.lit(1.0) / c)


def ratio(num: Column, den: Column) -> Column:
    """num/den as double, NULL when den is NULL or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# A comma and the field behind it: plain text, quoted parts, or both.
_FIELD = r',((?:[^",]++|"(?:[^"]++|"")*+"|")*+)'


def split_fields(line: Column | str) -> Column:
    """The fields of a comma-separated line.  Fields in double quotes may hold commas,
    and double quotes written twice."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD), F.lit(1))

    def bare(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.greatest(F.length(field) - 2, F.lit(0)))
        return F.when(field.rlike('(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(fields, bare)


def compact_number(c: Column | str) -> Column:
    """Display label of a count: '1.2B', '3.4M', '5.6K' (one decimal), else the
    rounded number; NULL stays NULL."""
    v = _col(c).cast("double")
    a = F.abs(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(a >= 1e9, F.format_string("%.1fB", v / 1e9))
            .when(a >= 1e6, F.format_string("%.1fM", v / 1e6))
            .when(a >= 1e3, F.format_string("%.1fK", v / 1e3))
            .otherwise(F.format_string("%.0f", v)))

"""Standard snake_case column names for raw source headers.

Feeds spell the same field in several ways (``gameId``, ``GAME_ID``,
``game_id``); a small dictionary holds the names that a rule cannot derive,
and ``snake_name`` derives the rest (camelCase splits, '%' -> 'pct', '+/-' ->
'plus_minus', '/' -> '_per_', non-breaking and other spaces -> '_').
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header spellings whose standard name does not follow from the derivation rule.
NAME_DICTIONARY = {
    "hometeamId": "home_team_id",
    "awayteamId": "away_team_id",
    "homeTeamId": "home_team_id",
    "awayTeamId": "away_team_id",
    "playerteamId": "team_id",
    "opponentteamId": "opponent_team_id",
    "xlegacy": "x_legacy",
    "ylegacy": "y_legacy",
    "gameDateTimeEst": "game_datetime_est",
    "numMinutes": "num_minutes",
    "plusMinusPoints": "plus_minus",
    "reboundsTotal": "reb",
    "playerImpactEstimate": "pie",
    "Market": "market",
    "Selection": "selection",
    "Odds": "odds",
}


# The derivation rule, in order: a pattern and what stands in its place.
_RULE = (("\u00a0", " "), (r"\+/-", " plus_minus "), ("%", " pct "), ("/", " per "),
         ("([a-z0-9])([A-Z])", "\\1_\\2"), ("([A-Z]+)([A-Z][a-z])", "\\1_\\2"), ("[^0-9A-Za-z]+", "_"), ("^_|_$", ""))


def snake_name(header: str) -> str:
    """Derive a snake_case name from a raw header."""
    for pattern, new in _RULE:
        header = re.sub(pattern, new, header)
    return header.lower()


def derived_name(header: Column | str) -> Column:
    """``snake_name`` of a column of headers."""
    name = F.col(header) if isinstance(header, str) else header
    for pattern, new in _RULE:
        name = F.regexp_replace(name, pattern, re.sub(r"\\(\d)", r"$\1", new))
    return F.lower(name)


def standard_names(columns: list[str], dictionary: Mapping[str, str] = NAME_DICTIONARY
                   ) -> dict[str, str]:
    return {c: dictionary.get(c, snake_name(c)) for c in columns}


def standardize_columns(df: DataFrame, dictionary: Mapping[str, str] = NAME_DICTIONARY
                        ) -> DataFrame:
    """Rename every column to its standard name.  Several raw spellings of one name
    in the same table collapse into one column: the first non-null of them."""
    mapping = standard_names(df.columns, dictionary)
    groups: dict[str, list[str]] = {}
    for raw, std in mapping.items():
        groups.setdefault(std, []).append(raw)
    return df.select(*[
        (F.col(f"`{raws[0]}`") if len(raws) == 1 else F.coalesce(*[F.col(f"`{r}`") for r in raws]))
        .alias(std) for std, raws in groups.items()])

"""Small building blocks shared by the report plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_game(facts: DataFrame, games: DataFrame, columns: Sequence[str] = ("season_year",),
              how: str = "inner") -> DataFrame:
    """Attach game columns (by game key) to a fact, replacing same-named fact columns."""
    g = games.select("game_id", *columns)
    kept = [c for c in facts.columns if c not in set(columns)]
    return facts.select(*kept).join(g, "game_id", how)


# Decimal type for exact sums of feed measures (ratings, pace, minutes, odds):
# they are short decimals, and an exact sum makes averages independent of the
# order in which partitions are combined, so reruns round identically.
EXACT = "decimal(24,6)"


def rounded(c: Column, places: int) -> Column:
    """Round half away from zero (exactly, for decimal input) and return a double."""
    return F.round(c, places).cast("double")


# Places to which a derived ratio is snapped before its final rounding, so a
# value that is exactly a tie (e.g. -1.4375 to 3 places) is not pushed below it
# by binary or truncated-decimal error.
SNAP_PLACES = 9


def snapped(c: Column, places: int) -> Column:
    """Round a ratio of averages: first to ``SNAP_PLACES``, then to ``places``."""
    return F.round(F.round(c.cast("double"), SNAP_PLACES), places)


def exact_avg(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.avg(c.cast(EXACT))


def exact_sum(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT))


def avg_round(name: str, places: int) -> Column:
    return rounded(exact_avg(name), places).alias(name)


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` holds (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def long_form(df: DataFrame, ids: Sequence[str], stats: Sequence[tuple[str, Column]],
              name_col: str = "stat", value_col: str = "value") -> DataFrame:
    """Wide per-row measures -> one row per (ids, stat) via ``inline`` of an array of structs."""
    pairs = [F.struct(F.lit(name).alias(name_col), value.cast("double").alias(value_col))
             for name, value in stats]
    return df.select(*ids, F.inline(F.array(*pairs)))


def both_sides(games: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (game, side): team_id, opponent_id, team_pts, opp_pts, is_home.

    Both sides come from one scan of the games (``inline`` of a two-element array).
    """
    def side(team: str, opp: str, team_pts: str, opp_pts: str, is_home: bool) -> Column:
        return F.struct(F.col(team).alias("team_id"), F.col(opp).alias("opponent_id"),
                        F.col(team_pts).alias("team_pts"), F.col(opp_pts).alias("opp_pts"),
                        F.lit(is_home).alias("is_home"))
    return games.select("game_id", *extra, F.inline(F.array(
        side("home_team_id", "away_team_id", "home_score", "away_score", True),
        side("away_team_id", "home_team_id", "away_score", "home_score", False))))

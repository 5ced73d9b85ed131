"""Period (quarter) reports over the team-period fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.dedup import ascending, descending
from courtside.operators.ranking import top_k_per_group
from courtside.plans.common import rounded, with_game
from courtside.plans.warehouse import full_team_name

QUARTERS = (1, 2, 3, 4)


def _with_season(team_periods: DataFrame, games: DataFrame) -> DataFrame:
    return with_game(team_periods, games).where(F.col("season_year").isNotNull())


def period_profile(team_periods: DataFrame, games: DataFrame) -> DataFrame:
    """Average points and shooting per period for each team and season."""
    rows = _with_season(team_periods, games).where(F.col("period").between(1, 4))
    both = F.col("fgm").isNotNull() & F.col("fga").isNotNull()
    agg = rows.groupBy("team_id", "season_year", "period").agg(
        F.count(F.lit(1)).alias("games"),
        rounded(F.avg("pts"), 3).alias("avg_pts"), rounded(F.avg("fga"), 3).alias("avg_fga"),
        rounded(F.avg("fg3m"), 3).alias("avg_fg3m"), rounded(F.avg("tov"), 3).alias("avg_tov"),
        F.sum(F.when(both, F.col("fgm"))).alias("s_fgm"),
        F.sum(F.when(both, F.col("fga"))).alias("s_fga"))
    return agg.select("team_id", "season_year", "period", "games", "avg_pts", "avg_fga",
                      "avg_fg3m", "avg_tov",
                      rounded(F.when(F.col("s_fga") != 0, F.col("s_fgm") / F.col("s_fga")), 4)
                      .alias("fg_pct"))


def team_period_heatmap(team_periods: DataFrame, games: DataFrame,
                        team_current: DataFrame) -> DataFrame:
    """Season matrix of average points by team (abbreviation) and period, one column per
    period, 0 where a period has no rows.  A conditional average per period is a pivot
    with a fixed value list, done in one aggregation."""
    rows = _with_season(team_periods, games).join(
        team_current.select("team_id", F.col("team_abbrev").alias("team")), "team_id")
    return rows.groupBy("season_year", "team").agg(*[
        F.coalesce(rounded(F.avg(F.when(F.col("period") == p, F.col("pts"))), 1), F.lit(0.0))
        .alias(f"q{p}") for p in QUARTERS])


def best_period_teams(team_periods: DataFrame, games: DataFrame, team_current: DataFrame,
                      periods=(1, 4), min_games: int = 30, k: int = 10) -> DataFrame:
    """Top k teams per season by average points in the first and fourth periods."""
    rows = _with_season(team_periods.where(F.col("period").isin(list(periods))), games)
    names = team_current.select("team_id", full_team_name().alias("team"))
    rows = rows.join(names, "team_id")
    agg = rows.groupBy("season_year", "period", "team_id", "team").agg(
        rounded(F.avg("pts"), 3).alias("avg_pts"), F.count(F.lit(1)).alias("games"))
    agg = agg.where(F.col("games") > min_games)
    ranked = top_k_per_group(agg, ["season_year", "period"],
                             [descending("avg_pts"), ascending("team"), ascending("team_id")], k)
    return ranked.select("season_year", "period", "rank", "team", "avg_pts", "games")


def comeback_wins(team_periods: DataFrame, team_games: DataFrame, games: DataFrame,
                  team_current: DataFrame, threshold: int = -15) -> DataFrame:
    """Games won by a team that trailed by |threshold| or more at half-time.

    The opponent's half-time points come from a window over the game's (two)
    team rows instead of a self-join.
    """
    half = (team_periods.where(F.col("period").isin(1, 2))
            .groupBy("game_id", "team_id").agg(F.sum("pts").alias("half_pts")))
    w = Window.partitionBy("game_id")
    half = half.select("game_id", "team_id", "half_pts",
                       F.count(F.lit(1)).over(w).alias("teams"),
                       F.sum("half_pts").over(w).alias("game_half_pts"))
    half = half.where(F.col("teams") == 2).select(
        "game_id", "team_id",
        (2 * F.col("half_pts") - F.col("game_half_pts")).cast("int").alias("half_deficit"))
    won = team_games.where(F.col("wl") == "W").select("game_id", "team_id",
                                                      F.col("pts").alias("final_pts"))
    rows = half.where(F.col("half_deficit") <= threshold).join(won, ["game_id", "team_id"])
    rows = rows.join(games.select("game_id", "game_date", "season_year"), "game_id", "left")
    rows = rows.join(team_current.select("team_id", "team_abbrev"), "team_id", "left")
    return rows.select("game_id", "team_id", "game_date", "season_year", "team_abbrev",
                       "half_deficit", "final_pts")


def game_period_scores(team_periods: DataFrame, games: DataFrame) -> DataFrame:
    """Points per period of both sides of every game, with side and running total."""
    rows = team_periods.join(games.select("game_id", "home_team_id", "away_team_id"),
                             "game_id", "left")
    side = (F.when(F.col("team_id") == F.col("home_team_id"), "home")
            .when(F.col("team_id") == F.col("away_team_id"), "away"))
    w = Window.partitionBy("game_id", "team_id").orderBy("period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.select("game_id", "team_id", "period", side.alias("side"), "pts",
                       F.sum("pts").over(w).cast("bigint").alias("cum_pts"))


def period_points_quantiles(team_periods: DataFrame) -> DataFrame:
    """Quartiles of team points per period.

    Exact ``percentile`` keeps a value -> count map per group; points take few
    distinct values, so the state stays small however many rows there are.
    """
    rows = team_periods.where(F.col("pts").isNotNull())
    agg = rows.groupBy("period").agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile("pts", [0.25, 0.5, 0.75]).alias("q"))
    return agg.select("period", "n", F.col("q")[0].cast("double").alias("p25"),
                      F.col("q")[1].cast("double").alias("p50"),
                      F.col("q")[2].cast("double").alias("p75"))

"""Officiating reports over the (game, official) bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.dedup import ascending, descending
from courtside.operators.ranking import top_k
from courtside.plans.common import both_sides, count_true, exact_avg, rounded

# Officials per game that form a crew.
CREW_SIZE = 3


def official_game_counts(game_officials: DataFrame, k: int = 25) -> DataFrame:
    """Officials ranked by games worked."""
    agg = game_officials.groupBy("official_name").agg(F.count(F.lit(1)).alias("games"))
    return top_k(agg, [descending("games"), ascending("official_name")], k)


def official_pace(game_officials: DataFrame, team_games: DataFrame,
                  min_games: int = 25) -> DataFrame:
    """Average pace and fouls per team in each official's games."""
    tg = team_games.where(F.col("pace").isNotNull()).select("game_id", "pace", "pf")
    rows = game_officials.join(tg, "game_id")
    agg = rows.groupBy("official_name").agg(
        rounded(exact_avg("pace"), 3).alias("avg_pace"), rounded(F.avg("pf"), 3).alias("avg_pf"),
        F.countDistinct("game_id").alias("games"))
    return agg.where(F.col("games") >= min_games)


def common_crews(game_officials: DataFrame, k: int = 15) -> DataFrame:
    """Most frequent three-official crews ('A / B / C', names sorted)."""
    per_game = game_officials.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.array_sort(F.collect_list("official_name")), " / ").alias("crew"))
    crews = per_game.where(F.col("n") == CREW_SIZE).groupBy("crew").agg(
        F.count(F.lit(1)).alias("games"))
    return top_k(crews, [descending("games"), ascending("crew")], k)


def official_team_affinity(game_officials: DataFrame, games: DataFrame,
                           min_games: int = 10) -> DataFrame:
    """Lift of a team's win rate with an official over its overall win rate.

    The team's overall rate is one aggregation over its decided games; it joins
    the (official, team) aggregate by team id.
    """
    decided = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                          & (F.col("home_score") != F.col("away_score")))
    sides = both_sides(decided).select(
        "game_id", "team_id", (F.col("team_pts") > F.col("opp_pts")).alias("win"))
    team_rate = sides.groupBy("team_id").agg(F.avg(F.col("win").cast("double")).alias("rate"))
    pairs = game_officials.join(sides, "game_id").groupBy("official_name", "team_id").agg(
        F.count(F.lit(1)).alias("games"), count_true(F.col("win")).alias("wins"))
    pairs = pairs.where(F.col("games") >= min_games).join(team_rate, "team_id")
    observed = F.col("wins") / F.col("games")
    return pairs.select(
        "official_name", "team_id", "games", "wins", rounded(observed, 4).alias("observed"),
        rounded(F.col("rate"), 4).alias("team_rate"),
        rounded(F.when(F.col("rate") != 0, observed / F.col("rate")), 4).alias("lift"))

"""Conference standings after every day of play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.parse import strip_ws
from courtside.plans.common import both_sides


def daily_standings(games: DataFrame, conferences: DataFrame) -> DataFrame:
    """Record, place and games behind of every team on every day of its season with a game.

    Results are added up per team and day first.  What is ordered afterwards is one row
    per team and day of a season, however many games there are.  Teams without a known
    conference form one of their own.
    """
    decided = games.where((F.col("season_type") == "Regular") & F.col("season_year").isNotNull()
                          & F.col("game_date").isNotNull() & (F.col("home_score") != F.col("away_score")))
    won = F.col("team_pts") > F.col("opp_pts")
    days = both_sides(decided, ["season_year", "game_date"]).groupBy("season_year", "game_date", "team_id").agg(
        F.count_if(won).alias("won"), F.count_if(~won).alias("lost"))
    teams = days.select("season_year", "team_id").distinct()
    dates = days.select("season_year", "game_date").distinct()
    so_far = (Window.partitionBy("season_year", "team_id").orderBy("game_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    records = dates.join(teams, "season_year").join(days, ["season_year", "game_date", "team_id"], "left").select(
        "season_year", F.col("game_date").alias("standings_date"), "team_id",
        *(F.sum(F.coalesce(day, F.lit(0))).over(so_far).alias(name)
          for day, name in ((F.col("won"), "wins"), (F.col("lost"), "losses"))))
    known = conferences.select("team_id", strip_ws("conference").alias("conference"))
    table = Window.partitionBy("season_year", "standings_date", "conference")
    share = F.coalesce(F.try_divide("wins", F.col("wins") + F.col("losses")), F.lit(0.0))
    ahead = F.col("wins") - F.col("losses")
    return records.join(known, "team_id", "left").withColumn("share", share).select(
        "season_year", "standings_date", "team_id", "conference", "wins", "losses",
        F.rank().over(table.orderBy(F.col("share").desc())).alias("place"),
        ((F.max(ahead).over(table) - ahead) / 2).alias("games_behind"))

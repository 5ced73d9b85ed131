"""Stays of players with teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _numbered_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``df`` with the number of the run of successive rows with the same team within ``keys``."""
    rows = Window.partitionBy(*keys).orderBy(*order)
    starts = (F.row_number().over(rows) == 1) | ~F.col("team_id").eqNullSafe(F.lag("team_id").over(rows))
    return df.withColumn("starts", starts.cast("int")).withColumn(name, F.sum("starts").over(
        rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")).drop("starts")


def player_team_stays(player_games: DataFrame, games: DataFrame) -> DataFrame:
    """Every unbroken stay of a player with a team, from its first to its last game.

    Runs are first found within each month of a player; only these few rows per month are
    then put in order over the career and joined up, so no task sorts all games of a player.
    """
    dated = games.where(F.col("game_date").isNotNull()).select("game_id", "game_date")
    rows = player_games.select("game_id", "person_id", "team_id", "num_minutes").join(dated, "game_id")
    rows = rows.withColumn("month", F.trunc("game_date", "month"))
    pieces = _numbered_runs(rows, ["person_id", "month"], ["game_date", "game_id"], "run").groupBy(
        "person_id", "month", "run", "team_id").agg(
        F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("num_minutes") > 0).alias("played"))
    return _numbered_runs(pieces, ["person_id"], ["month", "run"], "stay").groupBy(
        "person_id", "stay", "team_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("games").alias("games"), F.sum("played").alias("played"))

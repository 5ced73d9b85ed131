"""Possessions: the event log of a game divided by which team has the ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Actions by which a team shows that it has the ball.
BALL_ACTIONS = ("2pt", "3pt", "freethrow", "rebound", "turnover")
# What a made attempt is worth.
POINTS = {"3pt": 3, "2pt": 2, "freethrow": 1}


def build_possessions(events: DataFrame) -> DataFrame:
    """One row per possession: successive ball actions of one team within a period.

    Other events do not interrupt a possession.  All windows work within one game, and the
    events need to be distributed by game only once.
    """
    game = Window.partitionBy("game_id").orderBy("action_number")
    acts = events.where(F.col("team_id").isNotNull() & F.col("action_type").isin(*BALL_ACTIONS))
    holder = F.struct("period", "team_id")
    changed = (F.row_number().over(game) == 1) | ~holder.eqNullSafe(F.lag(holder).over(game))
    acts = acts.withColumn("changed", changed.cast("int")).withColumn("possession", F.sum("changed").over(
        game.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    worth = F.coalesce(*(F.when(F.col("action_type") == kind, points) for kind, points in POINTS.items()))
    return acts.groupBy("game_id", "possession", "period", "team_id").agg(
        F.min("action_number").alias("start_action"), F.max("action_number").alias("end_action"),
        F.count_if(F.col("action_type").isin("2pt", "3pt")).alias("shots"),
        F.coalesce(F.sum(F.when(F.col("shot_result") == "Made", worth)), F.lit(0)).cast("bigint").alias("points"),
        F.max_by("action_type", "action_number").alias("ended_by")).select(
        "game_id", "possession", "period", "team_id", "start_action", "end_action", "shots", "points", "ended_by")

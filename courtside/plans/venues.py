"""Arena reports.  Games are aggregated per arena id first; only the per-arena
aggregate meets the (small) arena dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.dedup import ascending, descending
from courtside.operators.ranking import top_k
from courtside.plans.common import rounded


def arena_games(arenas: DataFrame, games: DataFrame) -> DataFrame:
    """Games hosted by every known arena, arenas without games included (0)."""
    per = games.where(F.col("arena_id").isNotNull()).groupBy("arena_id").agg(
        F.count(F.lit(1)).alias("games"), F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"))
    out = arenas.join(per, "arena_id", "left")
    return out.select("arena_id", "arena_name", "arena_city", "arena_state",
                      F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games"),
                      "first_season", "last_season")


def multi_tenant_arenas(arenas: DataFrame, games: DataFrame) -> DataFrame:
    """Arenas (by name and city) that were home to more than one team."""
    per = games.where(F.col("arena_id").isNotNull()).groupBy("arena_id", "home_team_id").agg(
        F.count(F.lit(1)).alias("n"))
    rows = arenas.join(per, "arena_id")
    out = rows.groupBy("arena_name", "arena_city").agg(
        F.countDistinct("home_team_id").alias("distinct_home_teams"), F.sum("n").alias("games"))
    return out.where(F.col("distinct_home_teams") > 1)


def arena_attendance(arenas: DataFrame, games: DataFrame, min_games: int = 5,
                     k: int = 25) -> DataFrame:
    """Average attendance per arena name over games with a positive attendance, top k."""
    per = games.where(F.col("attendance") > 0).groupBy("arena_id").agg(
        F.sum("attendance").alias("s"), F.count(F.lit(1)).alias("n"))
    named = arenas.join(per, "arena_id").groupBy("arena_name").agg(
        (F.sum("s") / F.sum("n")).alias("avg"), F.sum("n").alias("games"))
    named = named.where(F.col("games") > min_games).select(
        "arena_name", rounded(F.col("avg"), 1).alias("avg_att"), "games")
    return top_k(named, [descending("avg_att"), ascending("arena_name")], k)

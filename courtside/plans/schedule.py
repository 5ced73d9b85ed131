"""Game-level reports: records, logs, schedule density, headers and KPIs.

Games are turned into one row per (game, side) with ``both_sides`` (a single
scan).  Running records add up month by month, and a month's first trip starts where
the month before ended, so no season of a team is sorted in one task.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import calendar as cal
from courtside.operators.dedup import ascending, descending
from courtside.operators.ranking import top_k
from courtside.operators.running import running_sums, with_last_rows
from courtside.plans.common import both_sides, count_true, rounded
from courtside.plans.warehouse import full_team_name

# Mean Earth radius in miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8


def back_to_backs(games: DataFrame) -> DataFrame:
    """Per team and season: distinct game dates and those one day after the previous one."""
    g = games.where(F.col("game_date").isNotNull() & F.col("season_year").isNotNull())
    # Every game marks its day, and the next day as one that follows a game.
    marks = F.array(F.struct(F.col("game_date").alias("day"), F.lit(True).alias("played")),
                    F.struct(F.date_add("game_date", 1).alias("day"), F.lit(False).alias("played")))
    days = both_sides(g, ["game_date", "season_year"]).select("team_id", "season_year", F.inline(marks)).groupBy(
        "team_id", "season_year", "day").agg(F.max("played").alias("played"), F.min("played").alias("only_played"))
    return days.where("played").groupBy("team_id", "season_year").agg(
        F.count(F.lit(1)).alias("games"), count_true(~F.col("only_played")).alias("back_to_backs"))


def _decided(games: DataFrame) -> DataFrame:
    return games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                       & (F.col("home_score") != F.col("away_score")))


def monthly_record(games: DataFrame) -> DataFrame:
    """Wins and losses of every team per calendar month."""
    g = _decided(games.where(F.col("game_date").isNotNull()))
    sides = both_sides(g, ["game_date"])
    agg = sides.groupBy("team_id", F.trunc("game_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("games"),
        count_true(F.col("team_pts") > F.col("opp_pts")).alias("wins"),
        count_true(F.col("team_pts") < F.col("opp_pts")).alias("losses"))
    return agg.withColumn("win_pct", rounded(F.col("wins") / F.col("games"), 4))


def team_game_log(games: DataFrame) -> DataFrame:
    """Every team's game log with venue, opponent, result and running record."""
    g = games.where(F.col("game_date").isNotNull())
    sides = both_sides(g, ["game_date", "season_year", "game_datetime_est"])
    result = (F.when(F.col("team_pts") > F.col("opp_pts"), "W")
              .when(F.col("team_pts") < F.col("opp_pts"), "L"))
    sides = sides.withColumn("result", result)
    sides = running_sums(
        sides, ["team_id", "season_year"], F.trunc("game_datetime_est", "month"),
        [ascending("game_datetime_est"), ascending("game_id")],
        {"wins_to_date": (F.col("result") == "W").cast("bigint"),
         "losses_to_date": (F.col("result") == "L").cast("bigint")})
    return sides.select(
        "team_id", "game_id", "game_date", "season_year",
        F.when(F.col("is_home"), "vs").otherwise("@").alias("venue"), "opponent_id", "team_pts",
        "opp_pts", "result", "wins_to_date", "losses_to_date")


def _week_monday(d):
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def schedule_density(games: DataFrame) -> DataFrame:
    """Games per team per ISO week of a season, zero-filled between the season's first
    and last game week.

    The zero-fill grid is (season teams) x (season weeks), joined on the season
    key: it grows with teams x weeks per season, not with games.
    """
    g = games.where(F.col("game_date").isNotNull() & F.col("season_year").isNotNull())
    sides = both_sides(g, ["game_date", "season_year"]).select(
        "season_year", "team_id", _week_monday(F.col("game_date")).alias("monday"))
    counts = sides.groupBy("season_year", "team_id", "monday").agg(
        F.count(F.lit(1)).alias("games"))
    bounds = counts.groupBy("season_year").agg(F.min("monday").alias("lo"),
                                              F.max("monday").alias("hi"))
    weeks = bounds.select("season_year", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("monday"))
    teams = counts.select("season_year", "team_id").distinct()
    grid = teams.join(weeks, "season_year")
    filled = grid.join(counts, ["season_year", "team_id", "monday"], "left")
    return filled.select(
        "season_year", "team_id", cal.iso_year(F.col("monday")).alias("iso_year"),
        cal.iso_week(F.col("monday")).alias("week"),
        F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games"))


def common_opponents(games: DataFrame, team_a: int, team_b: int, season_year: str) -> DataFrame:
    """Opponents both teams played in a season, with each team's record against them."""
    g = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                    & (F.col("season_year") == season_year))
    sides = both_sides(g).where(F.col("team_id").isin(team_a, team_b))
    sides = sides.where(~F.col("opponent_id").isin(team_a, team_b)
                        | F.col("opponent_id").isNull())
    win = F.col("team_pts") > F.col("opp_pts")
    is_a, is_b = F.col("team_id") == team_a, F.col("team_id") == team_b
    agg = sides.where(F.col("opponent_id").isNotNull()).groupBy("opponent_id").agg(
        count_true(is_a).alias("a_games"), count_true(is_a & win).alias("a_wins"),
        count_true(is_b).alias("b_games"), count_true(is_b & win).alias("b_wins"))
    return agg.where((F.col("a_games") > 0) & (F.col("b_games") > 0))


def on_this_day(games: DataFrame, month: int, day: int, k: int = 15) -> DataFrame:
    """Games played on a calendar day in any year, most recent first."""
    g = games.where(F.col("home_score").isNotNull() & (F.month("game_date") == month)
                    & (F.dayofmonth("game_date") == day))
    g = g.select("game_id", "game_date", "home_team_id", "away_team_id", "home_score",
                 "away_score", "season_year", "game_type")
    return top_k(g, [descending("game_date"), ascending("game_id")], k)


def upcoming_games(scheduled: DataFrame, as_of: datetime, k: int = 25) -> DataFrame:
    """The first k announced games from one day before ``as_of`` on."""
    start = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 1 DAY")
    rows = scheduled.where(F.col("game_datetime_est") >= start).select(
        "game_id", "game_datetime_est", "season_year", "home_team_id", "away_team_id",
        "arena_name")
    return top_k(rows, [ascending("game_datetime_est"), ascending("game_id")], k)


def game_header(games_full: DataFrame, team_current: DataFrame,
                game_officials: DataFrame) -> DataFrame:
    """Header of every game: current team names, arena and the sorted officials list."""
    names = team_current.select("team_id", full_team_name().alias("name"))
    home = names.select(F.col("team_id").alias("home_team_id"), F.col("name").alias("home_team"))
    away = names.select(F.col("team_id").alias("away_team_id"), F.col("name").alias("away_team"))
    crews = game_officials.groupBy("game_id").agg(F.array_join(
        F.array_sort(F.collect_set("official_name")), ", ").alias("officials"))
    g = games_full.drop("officials")
    g = g.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
    g = g.join(crews, "game_id", "left")
    return g.select("game_id", "game_date", "season_year", "season_type", "home_team", "away_team",
                    "home_score", "away_score", "arena_name", "attendance", "officials")


def league_kpis(games: DataFrame, players: DataFrame, franchises: DataFrame,
                events: DataFrame) -> DataFrame:
    """One row of league counts, the latest game date and its season.

    The four tables are tagged and unioned, then aggregated once: no joins and
    one pass over each table (the events side reads no columns).
    """
    def tagged(df: DataFrame, tag: str, with_game_cols: bool = False) -> DataFrame:
        d = F.col("game_date") if with_game_cols else F.lit(None).cast("date")
        s = F.col("season_year") if with_game_cols else F.lit(None).cast("string")
        return df.select(F.lit(tag).alias("t"), d.alias("game_date"), s.alias("season_year"))
    rows = (tagged(games, "g", True).unionByName(tagged(players, "p"))
            .unionByName(tagged(franchises, "f")).unionByName(tagged(events, "e")))
    latest = F.struct(F.col("game_date"), F.col("season_year").isNotNull(), F.col("season_year"))
    return rows.agg(
        count_true(F.col("t") == "g").alias("games"), count_true(F.col("t") == "p").alias("players"),
        count_true(F.col("t") == "f").alias("franchises"),
        count_true(F.col("t") == "e").alias("events"),
        F.max("game_date").alias("latest_game"),
        F.max_by(F.when(F.col("game_date").isNotNull(), F.col("season_year")),
                 F.when(F.col("game_date").isNotNull(), latest)).alias("current_season"))


def _haversine(lat1, lon1, lat2, lon2):
    rad = math.pi / 180
    a = (F.pow(F.sin((lat2 - lat1) * rad / 2), 2)
         + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin((lon2 - lon1) * rad / 2), 2))
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))


# Arena id of games whose venue is not known.
UNKNOWN_ARENA = 0


def travel_distance(games: DataFrame, arena_coords: DataFrame | None = None) -> DataFrame:
    """Travel between consecutive game venues per team and season.

    A venue change between a team's consecutive games (by tip-off time) is a trip.
    With ``arena_coords`` (arena_id, lat, lon) the trips are measured as
    great-circle miles; without it, miles stay NULL and only trips are counted.
    """
    g = games.where(F.col("season_year").isNotNull() & (F.col("arena_id") != UNKNOWN_ARENA))
    sides = both_sides(g, ["season_year", "game_datetime_est", "game_date", "arena_id"])
    if arena_coords is not None:
        coords = arena_coords.select("arena_id", "lat", "lon")
        sides = sides.join(coords, "arena_id", "left")
    else:
        sides = sides.withColumn("lat", F.lit(None).cast("double")).withColumn(
            "lon", F.lit(None).cast("double"))
    sides = with_last_rows(
        sides, ["team_id", "season_year"], F.trunc("game_datetime_est", "month"),
        ["game_datetime_est", "game_date", "game_id"], F.struct("arena_id", "lat", "lon"), 1, "previous")
    last = F.get("previous", F.lit(0))
    legs = sides.select(
        "team_id", "season_year", (F.col("arena_id") != last["arena_id"]).alias("moved"),
        _haversine(last["lat"], last["lon"], F.col("lat"), F.col("lon")).alias("leg_miles"))
    return legs.groupBy("team_id", "season_year").agg(
        F.count(F.lit(1)).alias("games"), count_true(F.col("moved")).alias("trips"),
        rounded(F.sum(F.when(F.col("moved"), F.col("leg_miles"))), 1).alias("miles"))

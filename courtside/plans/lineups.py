"""Who was on court: lineups and on/off margins from starters and substitutions.

A team's substitutions cut its game into stints.  Clock and score at a cut are the
last ones known there, so a stint's time runs to the next substitution (the last one
to the final event) and every point is counted once.  All windows and joins
work within one game of one team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.parse import game_key
from courtside.plans.common import rounded

LINEUP_SIZE = 5
# Seconds of a game without overtime, to which margins are scaled.
GAME_SECONDS = 2880
# Before the first action of any game.
OPENING = -1


def build_substitutions(substitutions: DataFrame) -> DataFrame:
    """Typed substitutions; repeated rows count once."""
    return substitutions.select(
        game_key("game_id").alias("game_id"), F.col("action_number").cast("int"),
        F.col("team_id").cast("bigint"), F.col("person_in").cast("bigint"),
        F.col("person_out").cast("bigint")).dropDuplicates()


def team_stints(events: DataFrame, games: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per (game_id, team_id, cut): seconds, points_for and points_against until the
    team's next substitution."""
    sides = games.select("game_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("home"))))
    ).where("team_id is not null")
    state = ["seconds_elapsed", "score_home", "score_away"]
    played = events.select("game_id", "action_number", F.lit(None).cast("bigint").alias("team_id"), *state)
    cuts = changes.select("game_id", "action_number", "team_id").distinct().select(
        "*", *(F.lit(None).cast(played.schema[c].dataType).alias(c) for c in state))
    game = Window.partitionBy("game_id")
    so_far = game.orderBy("action_number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    line = played.unionByName(cuts).select(
        "game_id", "action_number", "team_id",
        *(F.coalesce(F.max(c).over(so_far), F.lit(0)).alias(c) for c in state),
        *(F.coalesce(F.max(c).over(game), F.lit(0)).alias(f"final_{c}") for c in state))
    finals = [f"final_{c}" for c in state]
    ends = line.groupBy("game_id").agg(*(F.first(c).alias(c) for c in finals))
    openings = sides.join(ends, "game_id").select(
        "game_id", F.lit(OPENING).alias("action_number"), "team_id", "home",
        *(F.lit(0).cast(line.schema[c].dataType).alias(c) for c in state), *finals)
    starts = openings.unionByName(line.where("team_id is not null").join(sides, ["game_id", "team_id"]))
    following = Window.partitionBy("game_id", "team_id").orderBy("action_number")
    seconds, home, away = (F.coalesce(F.lead(c).over(following), F.col(f"final_{c}")) - F.col(c)
                           for c in state)
    return starts.select(
        "game_id", "team_id", F.col("action_number").alias("cut"), seconds.alias("seconds"),
        F.when(F.col("home"), home).otherwise(away).alias("points_for"),
        F.when(F.col("home"), away).otherwise(home).alias("points_against"))


def on_court(stints: DataFrame, player_games: DataFrame, changes: DataFrame) -> DataFrame:
    """Every stint once for each person on court in it, with the person's id."""
    starters = player_games.where("starting_position is not null").select(
        "game_id", "team_id", "person_id", F.lit(OPENING).alias("action_number"), F.lit(True).alias("enters"))
    moves = changes.select("game_id", "team_id", "action_number", F.inline(F.array(
        F.struct(F.col("person_in").alias("person_id"), F.lit(True).alias("enters")),
        F.struct(F.col("person_out").alias("person_id"), F.lit(False).alias("enters")))))
    # One state per person and action, should the feed name a person twice there.
    states = starters.unionByName(moves).groupBy(
        "game_id", "team_id", "person_id", "action_number").agg(F.max("enters").alias("enters"))
    person = Window.partitionBy("game_id", "team_id", "person_id").orderBy("action_number")
    spells = states.withColumn("until", F.lead("action_number").over(person)).where(
        "enters and person_id is not null").select(
        "game_id", "team_id", "person_id", F.col("action_number").alias("since"), "until")
    return stints.join(spells, ["game_id", "team_id"]).where(
        "cut >= since and (until is null or cut < until)").drop("since", "until")


def lineup_stints(events: DataFrame, games: DataFrame, player_games: DataFrame,
                  changes: DataFrame) -> DataFrame:
    """Time and points of every five-player lineup of a team.

    Stints without time and points, as between two substitutions at one stoppage, and
    stints for which the feeds do not give exactly five players are left out.
    """
    stints = team_stints(events, games, changes).where(
        "seconds > 0 or points_for <> 0 or points_against <> 0")
    known = on_court(stints, player_games, changes).groupBy("game_id", "team_id", "cut").agg(
        F.array_sort(F.collect_list("person_id")).alias("persons"),
        *(F.first(c).alias(c) for c in ("seconds", "points_for", "points_against")))
    return known.where(F.size("persons") == LINEUP_SIZE).groupBy(
        "team_id", F.array_join("persons", ",").alias("lineup")).agg(
        F.count("*").alias("stints"), rounded(F.sum("seconds"), 1).alias("seconds"),
        F.sum("points_for").alias("points_for"), F.sum("points_against").alias("points_against"))


def player_on_off(events: DataFrame, games: DataFrame, player_games: DataFrame,
                  changes: DataFrame) -> DataFrame:
    """Per season, a team's margin with each player on court and, in the same games, without."""
    stints = team_stints(events, games.where("season_year is not null"), changes).select(
        "game_id", "team_id", "cut", "seconds", (F.col("points_for") - F.col("points_against")).alias("margin"))
    whole = stints.groupBy("game_id", "team_id").agg(
        F.sum("seconds").alias("game_seconds"), F.sum("margin").alias("game_margin"))
    present = on_court(stints, player_games, changes).groupBy("game_id", "team_id", "person_id").agg(
        F.sum("seconds").alias("seconds"), F.sum("margin").alias("margin"))
    totals = (present.join(whole, ["game_id", "team_id"])
              .join(games.select("game_id", "season_year"), "game_id")
              .groupBy("season_year", "team_id", "person_id").agg(
                  F.count("*").alias("games"), F.sum("seconds").alias("on_seconds"),
                  F.sum("margin").alias("on_margin"),
                  F.sum(F.col("game_seconds") - F.col("seconds")).alias("off_seconds"),
                  F.sum(F.col("game_margin") - F.col("margin")).alias("off_margin")))
    on, off = (F.when(F.col(f"{side}_seconds") > 0, GAME_SECONDS * F.col(f"{side}_margin")
                      / F.col(f"{side}_seconds")) for side in ("on", "off"))
    return totals.withColumn("on_off", on - off)

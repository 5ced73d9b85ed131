"""Over/under quotes on players, settled by the box score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import strip_ws
from courtside.plans.odds import LINE_DAYS
from courtside.plans.players import name_key
from courtside.plans.warehouse import full_team_name

# Markets on a player's line in the box score, and the measure that settles them.
MEASURES = {"Player Points": "points", "Player Rebounds": "reb", "Player Assists": "assists"}

# A selection: the player's name, the side and the line.
_SELECTION = r"^(.+)\s(Over|Under)\s+([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"


def _quoted_games(quotes: DataFrame, current_teams: DataFrame, games: DataFrame) -> DataFrame:
    """The game of every matchup and day quoted: the next one of its teams at these sides.

    Returns matchup, day, game_id.  Quotes and games meet in stretches of time as long as
    the search, so a pair of teams is not compared with its games of all years.
    """
    ids = (current_teams.select(full_team_name().alias("name"), "team_id").where("name is not null")
           .groupBy("name").agg(F.min("team_id").alias("team_id")))
    asked = quotes.select("matchup", "day").distinct().select(
        "matchup", "day", *(F.when(F.size(F.split("matchup", " @ ")) == 2, F.split("matchup", " @ ")[i]).alias(side)
                            for i, side in enumerate(("away", "home"))))
    for side in ("away", "home"):
        asked = asked.join(ids.select(F.col("name").alias(side), F.col("team_id").alias(f"{side}_team_id")), side)

    def stretch(date: Column) -> Column:
        return F.floor(F.unix_date(date) / (LINE_DAYS + 1))

    day = F.col("day")
    played = games.select("home_team_id", "away_team_id", "game_date", "game_id",
                          stretch(F.col("game_date")).alias("stretch"))
    return (asked.withColumn("stretch", F.explode(F.array(stretch(day), stretch(day) + 1)))
            .join(played, ["home_team_id", "away_team_id", "stretch"])
            .where(F.col("game_date").between(day, F.date_add(day, LINE_DAYS)))
            .groupBy("matchup", "day").agg(F.min(F.struct("game_date", "game_id"))["game_id"].alias("game_id")))


def settle_player_markets(market_odds: DataFrame, current_teams: DataFrame, games: DataFrame,
                          player_games: DataFrame, players: DataFrame) -> DataFrame:
    """Every quote on a player with its game, the person meant, and how a unit bet on it ended.

    One row per quote, repeats included.  A name that no player of the game has, or more
    than one, stays unmatched.  Quotes are looked up by matchup and day, then by game and
    name, so many quotes on one game cost a join with few rows each.
    """
    parts = [F.regexp_extract("selection", _SELECTION, i) for i in (1, 2, 3)]
    quotes = market_odds.where(F.col("market").isin(*MEASURES) & F.col("selection").rlike(_SELECTION)).select(
        "market", "selection", "matchup", "snapshot_ts", "odds", F.to_date("snapshot_ts").alias("day"),
        F.lower(strip_ws(F.regexp_replace(parts[0], r"\s+", " "))).alias("name"),
        parts[1].alias("side"), parts[2].cast("double").alias("line"))
    found = _quoted_games(quotes, current_teams, games)
    measures = list(MEASURES.values())
    persons = (player_games.join(found.select("game_id").distinct(), "game_id", "left_semi")
               .select("game_id", "person_id", *measures)
               .join(players.select("person_id", name_key().alias("name")), "person_id")
               .groupBy("game_id", "name")
               .agg(F.count_distinct("person_id").alias("persons"), F.min("person_id").alias("person_id"),
                    *(F.max(m).alias(m) for m in measures))
               .where("persons = 1"))
    actual = F.coalesce(*(F.when(F.col("market") == market, F.col(m)) for market, m in MEASURES.items()))
    over = F.col("actual") > F.col("line")
    outcome = (F.when(F.col("person_id").isNull(), "unmatched")
               .when(F.col("actual").isNull() | (F.col("actual") == F.col("line")), "void")
               .when(over == (F.col("side") == "Over"), "won").otherwise("lost"))
    profit = F.when(F.col("odds").isNotNull(), F.when(F.col("outcome") == "won", F.col("odds") - 1)
                    .when(F.col("outcome") == "lost", -1.0).when(F.col("outcome") == "void", 0.0))
    return (quotes.join(found, ["matchup", "day"], "left").join(persons, ["game_id", "name"], "left")
            .withColumn("actual", actual.cast("int")).withColumn("outcome", outcome)
            .select("market", "selection", "matchup", "snapshot_ts", "odds", "game_id", "person_id", "actual",
                    "outcome", profit.alias("profit")))

"""Projection of the final table of the season under way.

Games of one pairing at the same sides have the same chances, so a season is described by its
pairings, at most the square of the number of teams.  Spark's tasks play the rest of the
season many times over from these and send back sums per team.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import strip_ws
from courtside.plans.common import both_sides
from courtside.plans.forecast import schedule_forecast

# Seasons played in one step, and the steps: chances are then within 0.01 by over six standard errors.
SEASONS_A_STEP, STEPS = 2_000, 50
# Stands for a team that the schedule does not name yet.
UNKNOWN = -1


def leading_chances(wins: np.ndarray, places: int) -> np.ndarray:
    """Chance of each team to end in the first ``places``, per row of final wins; ties go by lot."""
    ahead = (wins[:, None, :] > wins[:, :, None]).sum(axis=2)
    level = (wins[:, None, :] == wins[:, :, None]).sum(axis=2)
    return np.clip((places - ahead) / level, 0, 1)


def season_projection(scheduled: DataFrame, games: DataFrame, conferences: DataFrame,
                      places: int = 6) -> DataFrame:
    """Wins, expected wins and the chance of a leading place for every team of the latest announced season.

    Teams without a known conference form one of their own.  No announced games, no rows.
    """
    spark = scheduled.sparkSession
    latest = scheduled.agg(F.max("season_year").alias("season_year"))
    announced = scheduled.join(F.broadcast(latest), "season_year", "left_semi").select(
        "game_id", *(F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("home_team_id", "away_team_id")))
    pairings = (schedule_forecast(announced, games).groupBy("home_team_id", "away_team_id")
                .agg(F.count("*").alias("games"), F.avg("home_win_probability").alias("chance")))
    played = both_sides(games.join(F.broadcast(latest), "season_year", "left_semi").where(
        "season_type = 'Regular' and home_score <> away_score")).where("team_id is not null").groupBy("team_id").agg(
        F.count_if(F.col("team_pts") > F.col("opp_pts")).alias("wins"))
    rest, record = pairings.toPandas(), played.toPandas()
    home, away = rest["home_team_id"].to_numpy(np.int64), rest["away_team_id"].to_numpy(np.int64)
    teams = np.unique(np.concatenate([home, away, record["team_id"].to_numpy(np.int64)]))
    home, away = np.searchsorted(teams, home), np.searchsorted(teams, away)
    left, chance = rest["games"].to_numpy(np.int64), rest["chance"].to_numpy(float)
    wins = np.zeros(len(teams), np.int64)
    wins[np.searchsorted(teams, record["team_id"].to_numpy(np.int64))] = record["wins"]
    named = conferences.where(F.col("team_id").isin(teams.tolist())).select(
        "team_id", strip_ws("conference").alias("conference")).collect()
    conference = {r["team_id"]: r["conference"] for r in named}
    tables = [np.array([i for i, t in enumerate(teams) if t != UNKNOWN and conference.get(t) == name], int)
              for name in {conference.get(t) for t in teams}]

    def play(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = np.zeros((2, len(home), len(teams)))
        sides[0, np.arange(len(home)), home] = sides[1, np.arange(len(home)), away] = 1
        for batch in batches:
            for step in batch["id"]:
                won = np.random.default_rng(int(step)).binomial(left, chance, (SEASONS_A_STEP, len(left)))
                final = np.rint(wins + won @ sides[0] + (left - won) @ sides[1])
                for table in tables:
                    yield pd.DataFrame({"team_id": teams[table],
                                        "chance": leading_chances(final[:, table], places).mean(axis=0)})

    chances = (spark.range(0, STEPS, 1, min(STEPS, 2 * spark.sparkContext.defaultParallelism))
               .mapInPandas(play, "team_id long, chance double").groupBy("team_id")
               .agg((F.sum(F.col("chance").cast("decimal(20,15)")) / STEPS).cast("double").alias("place_chance")))
    remaining = np.bincount(home, left, len(teams)) + np.bincount(away, left, len(teams))
    expected = wins + np.bincount(home, left * chance, len(teams)) + np.bincount(away, left * (1 - chance), len(teams))
    rows = [(int(t), conference.get(t), int(w), int(n), float(e))
            for t, w, n, e in zip(teams, wins, remaining, expected) if t != UNKNOWN]
    return spark.createDataFrame(
        rows, "team_id long, conference string, wins long, remaining long, expected_wins double").join(chances, "team_id")

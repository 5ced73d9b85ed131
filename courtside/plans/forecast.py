"""Home win probability of announced games from team strengths.

Strengths are a logistic fit with a ridge penalty.  Results enter it only as wins and
games of every (home, away) pairing, so what leaves the cluster is bounded by the
square of the number of teams, not by the number of games.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_games(games: DataFrame, seasons: int) -> DataFrame:
    """Decided games outside the preseason, of the latest ``seasons`` seasons that have any."""
    decided = games.where("home_score <> away_score and season_type <> 'Preseason' "
                          "and season_year is not null")
    latest = decided.select("season_year").distinct().orderBy(F.desc("season_year")).limit(seasons)
    return decided.join(latest, "season_year", "left_semi")


def fit_strengths(home: np.ndarray, away: np.ndarray, games: np.ndarray, wins: np.ndarray,
                  teams: int) -> tuple[np.ndarray, float]:
    """Strength of every team and the home edge that minimise the penalised log loss.

    ``home`` and ``away`` number the teams of each pairing.  Newton steps are halved until the
    loss falls; the loss is strictly convex, so they end at its only minimum.
    """
    design = np.zeros((len(home), teams + 1))
    rows = np.arange(len(home))
    np.add.at(design, (rows, home), 1)
    np.add.at(design, (rows, away), -1)
    design[:, teams] = 1

    def loss(weights: np.ndarray) -> float:
        score = design @ weights
        return (wins * np.logaddexp(0, -score) + (games - wins) * np.logaddexp(0, score)).sum() \
            + weights @ weights / 2

    weights = np.zeros(teams + 1)
    while True:
        chance = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (games * chance - wins) + weights
        curvature = design.T @ (design * (games * chance * (1 - chance))[:, None]) + np.eye(teams + 1)
        step = np.linalg.solve(curvature, gradient)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-12:
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= 1e-12:
            return weights[:teams], float(weights[teams])


def schedule_forecast(scheduled: DataFrame, games: DataFrame, seasons: int = 2) -> DataFrame:
    """Every announced game with its home win probability and both teams' training games.

    A team without training games has strength 0.
    """
    pairings = training_games(games, seasons).groupBy("home_team_id", "away_team_id").agg(
        F.count("*").alias("games"), F.count_if(F.col("home_score") > F.col("away_score")).alias("wins")
    ).dropna().toPandas()
    teams = np.unique(pairings[["home_team_id", "away_team_id"]].to_numpy(np.int64))
    home, away = (np.searchsorted(teams, pairings[f"{side}_team_id"]) for side in ("home", "away"))
    played = pairings["games"].to_numpy(float)
    strengths, edge = fit_strengths(home, away, played, pairings["wins"].to_numpy(float), len(teams))
    counts = np.bincount(home, played, len(teams)) + np.bincount(away, played, len(teams))
    fitted = scheduled.sparkSession.createDataFrame(
        [(int(t), int(n), float(s)) for t, n, s in zip(teams, counts, strengths)],
        "team_id long, games long, strength double")
    sides = [fitted.select(*(F.col(c).alias(f"{side}_{c}") for c in fitted.columns))
             for side in ("home", "away")]
    score = edge + F.coalesce("home_strength", F.lit(0.0)) - F.coalesce("away_strength", F.lit(0.0))
    return scheduled.join(sides[0], "home_team_id", "left").join(sides[1], "away_team_id", "left").select(
        "game_id", "home_team_id", "away_team_id",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("home_games", "away_games")),
        (1 / (1 + F.exp(-score))).alias("home_win_probability"))

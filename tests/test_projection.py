"""The season's projection against every way in which a small made-up season can end."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from courtside.plans.forecast import schedule_forecast
from courtside.plans.projection import leading_chances, season_projection

GAMES = "season_year string, season_type string, home_team_id long, away_team_id long, home_score int, away_score int"


def test_projection_matches_all_endings(spark):
    played = [("2024-25", "Regular", 1, 2, 9, 8), ("2024-25", "Regular", 3, 1, 9, 8), ("2024-25", "Regular", 4, 2, 9, 8),
              ("2024-25", "Preseason", 2, 1, 9, 8), ("2023-24", "Regular", 2, 1, 9, 8)]
    games = spark.createDataFrame(played, GAMES).selectExpr("cast(hash(*) as string) game_id", "*")
    ahead = [("a", 1, 2), ("b", 2, 3), ("c", 3, 1), ("d", 1, 2), ("e", 4, 1), ("f", None, 2)]
    scheduled = spark.createDataFrame([(g, "2024-25", h, a) for g, h, a in ahead] + [("old", "2023-24", 5, 6)],
                                      "game_id string, season_year string, home_team_id long, away_team_id long")
    conferences = spark.createDataFrame([(1, "East "), (2, "East"), (3, "East")], "team_id long, conference string")
    chance = {r.game_id: r.home_win_probability for r in schedule_forecast(scheduled, games).collect()}
    expected, leading = np.array([1.0, 0, 1, 1]), np.zeros(3)
    for ending in product([True, False], repeat=len(ahead)):
        share, wins = 1.0, np.array([1, 0, 1, 1, 0])
        for (game, home, away), home_won in zip(ahead, ending):
            share *= chance[game] if home_won else 1 - chance[game]
            wins[((home or 5) if home_won else away) - 1] += 1
        expected += share * (wins[:4] - [1, 0, 1, 1])
        leading += share * leading_chances(wins[None, :3], 1)[0]
    got = {r.team_id: r for r in season_projection(scheduled, games, conferences, places=1).collect()}
    assert sorted(got) == [1, 2, 3, 4] and got[4].conference is None and got[4].place_chance == 1
    assert [(got[t].wins, got[t].remaining) for t in (1, 2, 3, 4)] == [(1, 4), (0, 4), (1, 2), (1, 1)]
    assert [got[t].expected_wins for t in (1, 2, 3, 4)] == pytest.approx(expected.tolist())
    assert [got[t].place_chance for t in (1, 2, 3)] == pytest.approx(leading.tolist(), abs=0.01)


def test_ties_go_by_lot():
    assert leading_chances(np.array([[5, 5, 3, 9], [1, 1, 1, 1]]), 2).tolist() == [[0.5, 0.5, 0, 1], [0.5] * 4]


def test_no_announced_games_no_projection(spark):
    games = spark.createDataFrame([("g", "2024-25", "Regular", 1, 2, 9, 8)], "game_id string, " + GAMES)
    none = spark.createDataFrame([], "game_id string, season_year string, home_team_id long, away_team_id long")
    conferences = spark.createDataFrame([(1, "East")], "team_id long, conference string")
    assert season_projection(none, games, conferences).collect() == []

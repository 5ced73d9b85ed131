"""Lineups, on/off margins and strength forecasts on made-up games."""

from __future__ import annotations

import numpy as np
import pytest

from courtside.plans.forecast import fit_strengths, schedule_forecast
from courtside.plans.lineups import lineup_stints, player_on_off


@pytest.fixture(scope="module")
def game(spark):
    """Team 1 (11-15, 16 on the bench) at home against team 2, whose box score is missing.

    Player 16 replaces 15 at 100 s; the clock is next known at 160 s.
    """
    events = spark.createDataFrame([
        (1, 0.0, None, None), (2, 40.0, 2, 0), (3, 100.0, None, None), (4, 160.0, 2, 3),
        (5, None, None, None), (6, 300.0, 5, 3),
    ], "action_number int, seconds_elapsed double, score_home int, score_away int").selectExpr("'0000000001' game_id", "*")
    games = spark.createDataFrame([("0000000001", "2023-24", 1, 2)],
                                  "game_id string, season_year string, home_team_id long, away_team_id long")
    box = spark.createDataFrame([("0000000001", 1, p, "G" if p < 16 else None) for p in range(11, 17)],
                                "game_id string, team_id long, person_id long, starting_position string")
    changes = spark.createDataFrame([("0000000001", 3, 1, 16, 15)],
                                    "game_id string, action_number int, team_id long, person_in long, person_out long")
    return events, games, box, changes


def test_lineups_count_time_to_the_next_substitution_and_every_point_once(game):
    found = {r.lineup: tuple(r)[2:] for r in lineup_stints(*game).collect()}
    assert found == {"11,12,13,14,15": (1, 100.0, 2, 0), "11,12,13,14,16": (1, 200.0, 3, 3)}


def test_on_off_compares_stints_of_the_same_games(game):
    found = {r.person_id: tuple(r)[3:] for r in player_on_off(*game).collect()}
    assert found[11] == (1, 300.0, 2, 0.0, 0, None)
    assert found[15] == (1, 100.0, 2, 200.0, 0, 2880 * 2 / 100)
    assert found[16] == (1, 200.0, 0, 100.0, 2, -2880 * 2 / 100)


def test_strengths_are_where_the_loss_is_flat():
    home, away = np.array([0, 1, 2, 0]), np.array([1, 0, 0, 2])
    games, wins = np.array([4.0, 3, 5, 1]), np.array([3.0, 1, 0, 1])
    strengths, edge = fit_strengths(home, away, games, wins, 3)
    surplus = wins - games / (1 + np.exp(-(edge + strengths[home] - strengths[away])))
    expected = np.bincount(home, surplus, 3) - np.bincount(away, surplus, 3)
    assert np.allclose(strengths, expected) and np.isclose(edge, surplus.sum())


def test_forecast_of_teams_without_results_is_the_home_edge(spark):
    games = spark.createDataFrame([("2023-24", "Regular", 1, 2, 90, 80), ("2023-24", "Preseason", 3, 1, 90, 80)],
                                  "season_year string, season_type string, home_team_id long, away_team_id long, "
                                  "home_score int, away_score int")
    announced = spark.createDataFrame([("a", 3, 4), ("b", 1, 3)],
                                      "game_id string, home_team_id long, away_team_id long")
    new, known = schedule_forecast(announced, games).orderBy("game_id").collect()
    assert (new.home_games, new.away_games, known.home_games, known.away_games) == (0, 0, 1, 0)
    assert 0.5 < new.home_win_probability < known.home_win_probability < 1
    none = schedule_forecast(announced, games.where("false")).collect()
    assert [r.home_win_probability for r in none] == [0.5, 0.5]

"""Possessions, stays, standings, player markets and chances on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from courtside.plans.events import empirical_win_probability, win_probability_added
from courtside.plans.player_markets import settle_player_markets
from courtside.plans.possessions import build_possessions
from courtside.plans.standings import daily_standings
from courtside.plans.stays import player_team_stays


def test_possessions_end_with_the_other_teams_action_or_the_period(spark):
    log = [(1, 1, 7, "2pt", "Missed"), (2, 1, None, "timeout", None), (3, 1, 7, "rebound", None),
           (4, 1, 8, "foul", None), (5, 1, 7, "3pt", "Made"), (6, 1, 8, "turnover", None), (7, 2, 8, "freethrow", "Made"),
           (8, 2, 8, "freethrow", "made"), (9, 2, None, "rebound", None), (10, 2, 8, None, "Made")]
    events = spark.createDataFrame(log, "action_number int, period int, team_id long, action_type string, "
                                        "shot_result string").selectExpr("'g' game_id", "*")
    assert sorted(tuple(r)[1:] for r in build_possessions(events).collect()) == [
        (1, 1, 7, 1, 5, 2, 3, "3pt"), (2, 1, 8, 6, 6, 0, 0, "turnover"), (3, 2, 8, 7, 8, 0, 1, "freethrow")]
    assert build_possessions(events.where("false")).collect() == []


def test_stays_run_over_months_and_summers(spark):
    draw, start = random.Random(5), dt.date(2020, 1, 1)
    games = [(f"g{i:03}", start + dt.timedelta(days=i // 2 * 9) if i % 17 else None) for i in range(120)]
    lines = [(g, p, draw.choice([1, 1, 1, 2]) if p else 1, draw.choice([None, 0.0, 9.5])) for g, _ in games for p in (0, 1, 2)]
    got = player_team_stays(
        spark.createDataFrame(lines, "game_id string, person_id long, team_id long, num_minutes double"),
        spark.createDataFrame(games, "game_id string, game_date date"))
    days, expected = dict(games), []
    for person in (0, 1, 2):
        career = sorted((days[g], g, t, m) for g, p, t, m in lines if p == person and days[g])
        for stay, (team, run) in enumerate(groupby(career, key=lambda r: r[2]), 1):
            run = list(run)
            expected.append((person, stay, team, run[0][0], run[-1][0], len(run), sum((r[3] or 0) > 0 for r in run)))
    assert sorted(map(tuple, got.collect())) == expected and expected[0][5] > 100


def test_standings_cover_days_without_a_game_and_share_places(spark):
    day = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    games = [("a", "Regular", day[0], 1, 2, 90, 80), ("b", "Regular", day[1], 3, 1, 90, 80), ("c", "Regular", day[2], 4, 3, 70, 60),
             ("d", "Preseason", day[2], 2, 1, 99, 1), ("e", "Regular", None, 2, 1, 99, 1), ("f", "Regular", day[2], 2, 1, 5, 5)]
    table = daily_standings(
        spark.createDataFrame(games, "game_id string, season_type string, game_date date, home_team_id long, "
                                     "away_team_id long, home_score int, away_score int").selectExpr("'s' season_year", "*"),
        spark.createDataFrame([(1, "East "), (2, "East"), (3, "East"), (5, "West")], "team_id long, conference string"))
    got = {(r.standings_date.day, r.team_id): tuple(r)[3:] for r in table.collect()}
    assert len(got) == 12
    assert [got[1, t] for t in (1, 2, 3, 4)] == [("East", 1, 0, 1, 0.0), ("East", 0, 1, 2, 1.0), ("East", 0, 0, 2, 0.5), (None, 0, 0, 1, 0.0)]
    assert [got[3, t] for t in (1, 2, 3, 4)] == [("East", 1, 1, 1, 0.0), ("East", 0, 1, 3, 0.5), ("East", 1, 1, 1, 0.0), (None, 1, 0, 1, 0.0)]


def test_quotes_are_settled_by_the_next_game_of_the_matchup(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    # Made-up quotes: selection, matchup, odds.
    asked = [("Ann  LEE Over 9.5", "X Aa @ Y Bb", 1.5), ("Ann Lee Under 9.5", "X Aa @ Y Bb", 1.5), ("Ann Lee Over 10", "X Aa @ Y Bb", None),
             ("Ann Lee Over 10", "X Aa @ Y Bb", 2.0), ("Bo Ray Over 1", "X Aa @ Y Bb", 2.0), ("Cy Poe Over 1", "X Aa @ Y Bb", 2.0),
             ("Di Fox Over 1", "X Aa @ Y Bb", 2.0), ("Ann Lee Over 9.5", "Y Bb @ X Aa", 1.5), ("Ann Lee Over 9.5", "nobody", 1.5)]
    quotes = spark.createDataFrame([("Player Points", s, m, noon, o) for s, m, o in [*asked, asked[0]]] + [("Spread", "Ann Lee Over 1", "X Aa @ Y Bb", noon, 2.0)],
                                   "market string, selection string, matchup string, snapshot_ts timestamp, odds double")
    games = spark.createDataFrame([("late", dt.date(2024, 1, 8), 2, 1), ("next", dt.date(2024, 1, 7), 2, 1), ("past", dt.date(2023, 12, 31), 2, 1),
                                   ("away", dt.date(2024, 1, 9), 1, 2)], "game_id string, game_date date, home_team_id long, away_team_id long")
    box = spark.createDataFrame([("next", 1, 10), ("next", 2, 5), ("next", 3, 5), ("next", 4, None), ("late", 1, 0)], "game_id string, person_id long, points int"
                                ).selectExpr("*", "0 reb", "0 assists")
    people = spark.createDataFrame([(1, "Ann", "Lee "), (2, "Bo", "Ray"), (3, "Bo", "Ray"), (4, "Cy", "Poe"), (5, "Di", "Fox")],
                                   "person_id long, first_name string, last_name string")
    teams = spark.createDataFrame([(1, "X", "Aa"), (2, "Y", "Bb")], "team_id long, team_city string, team_name string")
    got = sorted((r.selection, r.matchup, r.odds or 0, r.game_id, r.person_id, r.actual, r.outcome, r.profit)
                 for r in settle_player_markets(quotes, teams, games, box, people).collect())
    here = "X Aa @ Y Bb"
    won = ("Ann  LEE Over 9.5", here, 1.5, "next", 1, 10, "won", 0.5)
    assert got == [
        won, won, ("Ann Lee Over 10", here, 0, "next", 1, 10, "void", None), ("Ann Lee Over 10", here, 2.0, "next", 1, 10, "void", 0.0),
        ("Ann Lee Over 9.5", "Y Bb @ X Aa", 1.5, None, None, None, "unmatched", None),
        ("Ann Lee Over 9.5", "nobody", 1.5, None, None, None, "unmatched", None),
        ("Ann Lee Under 9.5", here, 1.5, "next", 1, 10, "lost", -1.0), ("Bo Ray Over 1", here, 2.0, "next", None, None, "unmatched", None),
        ("Cy Poe Over 1", here, 2.0, "next", 4, None, "void", 0.0), ("Di Fox Over 1", here, 2.0, "next", None, None, "unmatched", None)]


def test_win_probability_moves_between_events_of_a_game(spark):
    games = spark.createDataFrame([("a", 9, 1), ("b", 1, 9), ("c", 5, 5)], "game_id string, home_score int, away_score int"
                                  ).selectExpr("*", "'s' season_year", "1L home_team_id", "2L away_team_id")
    # Chances: level after the start 1/2, home side ahead 2/3 (two events of a, one of b), behind 0.
    log = [("a", 1, 0, 0, 1, 11), ("a", 2, 2, 0, 1, 11), ("a", 3, 2, 0, 2, 22), ("b", 1, 0, 0, 2, 22), ("b", 2, 2, 0, None, 11),
           ("b", 3, 0, 2, 2, 22), ("b", 4, None, 2, 2, 22), ("c", 1, 0, 0, 1, 11)]
    events = spark.createDataFrame(log, "game_id string, action_number int, score_home int, score_away int, team_id long, person_id long"
                                   ).selectExpr("*", "1.0D seconds_elapsed")
    got = {r.person_id: (r.events, r.wpa) for r in win_probability_added(events, games).collect()}
    assert got == {11: (2, pytest.approx(1 / 6, abs=1e-6)), 22: (3, pytest.approx(2 / 3, abs=1e-6))}
    assert {r.margin_bucket: r.home_win_prob for r in empirical_win_probability(events, games).collect()} == {0: 0.5, 2: 0.6667, -2: 0.0}

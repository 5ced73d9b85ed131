"""Reports against plain loops over made-up rows, with limits low enough to be met."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean

import pytest

from courtside.plans import officials, periods, venues


def test_official_pace_counts_games_with_a_pace(spark):
    draw = random.Random(3)
    crews = [(f"g{g}", name) for g in range(30) for name in draw.sample(["Ada", "Bo", "Cy", "Di"], 2)]
    boxes = [(f"g{g}", draw.choice([None, 90.5, 101.25, 97.0]), draw.randint(10, 30)) for g in range(28) for _ in range(2)]
    got = officials.official_pace(spark.createDataFrame(crews, "game_id string, official_name string"),
                                  spark.createDataFrame(boxes, "game_id string, pace double, pf int"), min_games=11)
    expected = {}
    for name in {n for _, n in crews}:
        met = [b for g, n in crews if n == name for b in boxes if b[0] == g and b[1] is not None]
        if len({b[0] for b in met}) >= 11:
            expected[name] = (pytest.approx(mean(b[1] for b in met), abs=6e-4),
                              pytest.approx(mean(b[2] for b in met), abs=6e-4), len({b[0] for b in met}))
    assert {r["official_name"]: (r["avg_pace"], r["avg_pf"], r["games"]) for r in got.collect()} == expected
    assert 0 < len(expected) < 4


def test_arena_attendance_joins_arenas_of_one_name(spark):
    arenas = spark.createDataFrame([(1, "Dome"), (2, "Dome"), (3, "Hall"), (4, "Empty")], "arena_id long, arena_name string")
    crowds = [(1, 100), (1, 300), (2, 500), (2, 0), (3, 50), (3, None), (4, 900), (4, 900), (3, 51), (3, 52)]
    games = spark.createDataFrame(crowds, "arena_id long, attendance int")
    got = venues.arena_attendance(arenas, games, min_games=2, k=5).select("rank", "arena_name", "avg_att", "games")
    assert sorted(map(tuple, got.collect())) == [(1, "Dome", 300.0, 3), (2, "Hall", 51.0, 3)]


def test_comeback_wins_need_a_deficit_at_half_time_and_a_win(spark):
    # Points of both teams in the first three periods, and who won.
    played = {"big": ((10, 20, 60), (30, 15, 5), 1), "close": ((20, 20, 9), (30, 24, 1), 1), "lost": ((1, 2, 3), (30, 30, 30), 2),
              "edge": ((20, 20, 40), (30, 25, 5), 1), "alone": ((1, 1, 90), None, 1)}
    lines = [(game, team, period, points) for game, (one, two, _) in played.items()
             for team, scored in ((1, one), (2, two)) if scored for period, points in enumerate(scored, 1)]
    boxes = [(game, team, "W" if team == winner else "L", 100) for game, (*_, winner) in played.items() for team in (1, 2)]
    day = dt.date(2020, 1, 2)
    got = periods.comeback_wins(
        spark.createDataFrame(lines, "game_id string, team_id long, period int, pts int"),
        spark.createDataFrame(boxes, "game_id string, team_id long, wl string, pts int"),
        spark.createDataFrame([(g, day, "2019-20") for g in played], "game_id string, game_date date, season_year string"),
        spark.createDataFrame([(1, "ONE"), (2, "TWO")], "team_id long, team_abbrev string"))
    assert sorted(map(tuple, got.collect())) == [
        ("big", 1, day, "2019-20", "ONE", -15, 100), ("edge", 1, day, "2019-20", "ONE", -15, 100)]

"""Every report with reference SQL must return the same rows as that SQL."""

from __future__ import annotations

import pytest

from courtside import jobs
from courtside.compare import diff
from courtside.oracle import oracle_queries
from tests.conftest import data_dir

QUERIES = sorted(oracle_queries())
# The warehouse builds are also checked on the small copy with nulls and repeats.
ODD_QUERIES = [q for q in QUERIES if q.startswith("build_") or q in (
    "team_current", "player_bio", "duplicate_player_names", "integrity_report", "source_coverage",
    "mojibake_report", "game_header", "team_game_log", "shot_summary", "scoring_runs",
    "closing_line_value", "line_movement", "common_crews", "comeback_wins", "win_probability_added",
    "player_team_stays", "daily_standings", "settle_player_markets")]


def check(spark, duck, sample: str, name: str) -> None:
    df = getattr(jobs, name)(spark, data_dir(sample))
    got = [tuple(r) for r in df.collect()]
    res = duck(sample).execute(oracle_queries()[name])
    assert [d[0] for d in res.description] == df.columns
    problem = diff(got, res.fetchall())
    assert problem is None, problem


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, duck, name):
    check(spark, duck, "sf0.01", name)


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, duck, name):
    check(spark, duck, "odd", name)

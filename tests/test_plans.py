"""Physical-plan checks: no Python UDFs, no cartesian or nested-loop joins, and
event reports scan only the columns they use."""

from __future__ import annotations

import re

import pytest

from courtside import jobs
from courtside.oracle import oracle_queries
from tests.conftest import data_dir

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
# Jobs that write or stream as part of building their result.
WRITERS = {"build_warehouse", "stream_play_by_play_ingest", "stream_hourly_action_counts",
           "export_game_events"}
PLANNED = sorted(n for n in set(oracle_queries()) | {
    "lineup_stints", "travel_distance", "conference_parity", "table_profile", "data_freshness",
    "standardize_column_names", "comeback_wins", "arena_attendance", "official_pace",
    "chat_error_labels"} if n not in WRITERS and not n.startswith("build_"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_banned_operators(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not [op for op in BANNED if op in plan]


def test_shot_reports_do_not_scan_descriptions(spark):
    plan = plan_text(jobs.shot_hexbin(spark, data_dir("sf0.01")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("description" not in s and "player_name" not in s for s in scans)


def test_top_k_reports_use_take_ordered(spark):
    plan = plan_text(jobs.top_single_games(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_keyed_dedup_drops_losers_before_the_shuffle(spark):
    plan = plan_text(jobs.team_season_totals(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan

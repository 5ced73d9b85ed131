"""Jobs without reference SQL: brute-force versions, round trips and laws."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators.dedup import descending, keep_best
from courtside.plans import build, chat, events, schedule, shots
from courtside.plans import warehouse as wh
from courtside.plans.tables import Tables
from courtside.sources.raw import read_raw
from tests.conftest import data_dir

SAMPLE = "sf0.01"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="courtside-job-")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


# --------------------------------------------------------------- operators

def test_keep_best_is_idempotent_and_keeps_one_row_per_key(spark):
    df = spark.createDataFrame(
        [(1, 99, "a"), (1, 101, "b"), (2, 99, "x"), (2, 99, "x"), (3, None, "n"), (3, None, "m")],
        "k int, pts int, tag string")
    once = keep_best(df, ["k"], [descending("pts")])
    assert rows(once) == [(1, 101, "b"), (2, 99, "x"), (3, None, "m")]
    assert rows(keep_best(once, ["k"], [descending("pts")])) == rows(once)


# ------------------------------------------------------------------ builds

def test_warehouse_switches_and_rerun(spark):
    out = scratch()
    src = data_dir(SAMPLE)
    first = dict(build.build_warehouse(spark, src, out, skip_events=True).collect())
    assert "build_play_by_play" not in first
    assert not build.path_exists(spark, f"{out}/events")
    assert spark.read.parquet(f"{out}/integrity_report").count() == 3
    again = dict(build.build_warehouse(spark, src, out).collect())
    assert again["build_play_by_play"] > 0
    assert {k: again[k] for k in first} == first
    kept = dict(build.build_warehouse(spark, src, out, keep=True).collect())
    assert kept == again
    stored = Tables(spark, src, warehouse_dir=out)
    assert rows(stored.games) == rows(Tables(spark, src).games)


def test_over_long_game_ids_are_rejected_not_truncated(spark):
    src = data_dir(SAMPLE)
    raw = read_raw(spark, src, "games")
    overlong = raw.where(F.length(F.trim("game_id")) > 10).count()
    out = scratch()
    assert build.write_rejected_games(spark, src, out) == overlong
    built = Tables(spark, src).games
    assert built.where(F.length("game_id") != 10).count() == 0
    assert built.count() == raw.count() - overlong


def test_market_odds_of_several_loads_add_up(spark):
    out, sources = scratch(), [data_dir("odd"), data_dir(SAMPLE)]
    sizes = [build.build_one(spark, src, "build_market_odds", out).count() for src in (*sources, sources[0])]
    assert sizes[0] == sizes[2] > 0
    assert Tables(spark, sources[0], warehouse_dir=out).market_odds.count() == sizes[0] + sizes[1]


# ------------------------------------------------------------------ export

def test_export_round_trip(spark):
    ev = Tables(spark, data_dir(SAMPLE)).events
    ids = [r.game_id for r in ev.select("game_id").distinct().orderBy("game_id").limit(2).collect()]
    out = os.path.join(scratch(), "export")
    got = events.export_game_events(ev, ids, out)
    expected = ev.where(F.col("game_id").isin(ids)).select(*events.EXPORT_COLUMNS)
    assert rows(got) == rows(expected)
    first_file = sorted(f for f in os.listdir(out) if f.endswith(".csv"))[0]
    with open(os.path.join(out, first_file), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(events.EXPORT_COLUMNS)


# --------------------------------------------------- laws on the sample data

def test_histogram_counts_sum_to_shots(spark):
    ev = Tables(spark, data_dir(SAMPLE)).events
    hist = shots.shot_distance_histogram(ev)
    total = shots.shots(ev).where(F.col("shot_distance").isNotNull()).count()
    assert hist.agg(F.sum("shots")).first()[0] == total
    assert hist.agg(F.max("bin")).first()[0] <= 39


def test_table_profile_lists_every_column(spark):
    prof = jobs.table_profile(spark, data_dir(SAMPLE)).collect()
    games = read_raw(spark, data_dir(SAMPLE), "games")
    mine = sorted((r.ordinal, r.column_name) for r in prof if r.table_name == "games")
    assert mine == list(enumerate(games.columns))
    assert {r.row_count for r in prof if r.table_name == "games"} == {games.count()}


def test_data_freshness_reports_files(spark):
    out = jobs.data_freshness(spark, data_dir(SAMPLE)).collect()
    assert {r.table_name for r in out} == {"games", "play_by_play"}
    assert all(r.files >= 1 and r.bytes > 0 and r.last_modified is not None for r in out)


# ------------------------------------------- brute force on made-up small rows

def test_travel_distance_matches_direct_haversine(spark):
    games = spark.createDataFrame([
        ("g1", "2024-25", "2024-10-01 19:00:00", 1, 2, 10),
        ("g2", "2024-25", "2024-10-03 19:00:00", 3, 1, 20),
        ("g3", "2024-25", "2024-10-05 19:00:00", 1, 3, 10),
        ("g4", "2024-25", "2024-10-07 19:00:00", 1, 2, 10),
    ], "game_id string, season_year string, t string, home_team_id bigint, away_team_id bigint, "
       "arena_id bigint").select(
        "game_id", "season_year", F.to_timestamp("t").alias("game_datetime_est"),
        F.to_date("t").alias("game_date"), "home_team_id", "away_team_id", "arena_id",
        F.lit(100).alias("home_score"), F.lit(90).alias("away_score"))
    coords = spark.createDataFrame([(10, 40.0, -74.0), (20, 34.0, -118.0)],
                                   "arena_id bigint, lat double, lon double")
    out = {r.team_id: r for r in schedule.travel_distance(games, coords).collect()}

    def miles(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dl = math.radians(b[1] - a[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 3958.8 * math.asin(math.sqrt(h))
    leg = miles((40.0, -74.0), (34.0, -118.0))
    assert out[1].trips == 2 and abs(out[1].miles - round(2 * leg, 1)) < 0.05
    assert out[2].trips == 0 and out[2].miles is None


# ----------------------------------------------------- chat jobs, made-up text

def chat_rows(spark):
    # Made-up chat turns for the test: questions, engine errors and statements.
    return spark.createDataFrame([
        (1, 0, "user", "How many points did Ana Vel score in 2023-24 for the Rivertown Comets?"),
        (1, 1, "assistant", "SELECT pts FROM games; DROP TABLE x"),
        (1, 2, "assistant", "Parser Error: syntax  error at or near FROM"),
        (1, 3, "assistant", "Binder Error: column foo does not exist"),
        (1, 4, "assistant", "Catalog Error: Table bar not found"),
        (1, 5, "assistant", "Conversion failed for value"),
        (1, 6, "assistant", "Permission denied"),
        (1, 7, "user", "select * from t where RCC = 1 and droplet = 2"),
        (2, 0, None, None),
        (2, 1, "user", "Ana Vel again: Mr. Ana Vel's stats and ánaVel"),
    ], "conv_id bigint, turn bigint, role string, text string")


def test_error_labels_on_made_up_messages(spark):
    got = dict(chat.chat_error_labels(chat_rows(spark)).collect())
    assert got == {"syntax_error": 1, "missing_column": 1, "missing_table": 1, "type_mismatch": 1,
                   "permission": 1, "unknown": 5}


def test_policy_scan_on_made_up_messages(spark):
    got = {(r.conv_id, r.turn): (r.starts_select, r.hits, r.safe)
           for r in chat.text_policy_scan(chat_rows(spark)).collect()}
    assert got[(1, 1)] == (True, "DROP", False)
    assert got[(1, 7)] == (True, None, True)
    assert got[(1, 0)] == (False, None, False)
    assert (2, 0) not in got


def test_history_context_keeps_last_six_entries(spark):
    out = {r.turn: r.context for r in chat.chat_history_context(chat_rows(spark)).collect()
           if r.conv_id == 1}
    assert out[0].startswith('[user: "How many points')
    assert out[7].count("\n") == 5
    assert out[7].split("\n")[0].startswith('[assistant: "Parser Error')
    assert out[1].split("\n")[1] == '[assistant: "SELECT pts FROM games; DROP TABLE x"]'


def test_entity_tags_on_made_up_messages(spark):
    players = spark.createDataFrame([(7, "Ana", "Vel"), (8, "Bo", None)],
                                    "person_id bigint, first_name string, last_name string")
    current = spark.createDataFrame([(1, "Rivertown", "Comets", "RCC")],
                                    "team_id bigint, team_city string, team_name string, "
                                    "team_abbrev string")
    got = {(r.conv_id, r.turn, r.entity_type, r.entity_id, r.entity)
           for r in chat.message_entity_tags(chat_rows(spark), players, current).collect()}
    assert (1, 0, "player", 7, "Ana Vel") in got
    assert (1, 0, "team", 1, "Rivertown Comets") in got
    assert (1, 0, "season", None, "2023-24") in got
    assert (1, 7, "team", 1, "Rivertown Comets") in got
    assert (2, 1, "player", 7, "Ana Vel") in got
    assert len([g for g in got if g[:2] == (2, 1)]) == 1


def test_entity_tags_equal_a_search_for_every_name(spark):
    # Made-up names and texts of few parts, so that names touch, overlap and end in dots.
    rng = random.Random(4)
    parts = ["Ann bo", "JR", "-é", "D' ann", "bo jr", "'bo d", "é 7", ". d.", " ", " ", ".", "_", "7"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(400)]
    names = [("Ann", "Bo"), ("Bo", "Jr."), ("D'", "Ann"), (" Ann ", " bo-é"), ("'Bo", "d"), ("é", "7"), ("Jr.", "d.")]
    players = spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "person_id long, first_name string, last_name string")
    teams_ = spark.createDataFrame([(9, "Ann", "Jr", "JR "), (10, "", "", None)],
                                   "team_id long, team_city string, team_name string, team_abbrev string")
    chats = spark.createDataFrame([(i, 0, "user", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")

    def holds(text, phrase):
        return re.search(rf"(?<!\w){re.escape(phrase)}(?!\w)", text)

    expected = set()
    for i, text in enumerate(texts):
        for person, name in enumerate(names):
            full = re.sub(r"\s+", " ", " ".join(name)).strip()
            if holds(text.lower(), full.lower()):
                expected.add((i, "player", person, full))
        if holds(text.lower(), "jr") or holds(text.lower(), "ann jr") or holds(text, "JR"):
            expected.add((i, "team", 9, "Ann Jr"))
    got = chat.message_entity_tags(chats, players, teams_).where("entity_type <> 'season'")
    assert {(r.conv_id, r.entity_type, r.entity_id, r.entity) for r in got.collect()} == expected
    assert len({e[1:3] for e in expected}) == 8


# ------------------------------------------------------------- feed files

def test_feed_csv_round_trip_sets_malformed_lines_aside(spark):
    from courtside.sources.feeds import csv_to_parquet, export_parquet, read_feed_csv
    folder = scratch()
    src = read_raw(spark, data_dir(SAMPLE), "game_index")
    src.write.option("header", True).csv(f"{folder}/good")
    # Made-up malformed lines for the test: one short, one long.
    with open(f"{folder}/bad.csv", "w", encoding="utf-8") as fh:
        fh.write("game_id,season_year,odds_home,odds_away\n0022400001,2024-25\n"
                 "0022400002,2024-25,1.5,2.5,extra\n0022400003,2024-25,1.9,\"1,8\"\n")
    back = read_feed_csv(spark, f"{folder}/good")
    # CSV does not tell empty text from a missing value: both read back as NULL.
    expected = src.select([F.when(F.col(c) != "", F.col(c).cast("string")).alias(c)
                           for c in src.columns])
    assert rows(back.where("rejected_line is not null")) == []
    back = back.drop("rejected_line")
    assert rows(back) == rows(expected)
    rejected = csv_to_parquet(spark, f"{folder}/bad.csv", f"{folder}/bad", src.columns)
    assert rows(rejected.select("line")) == [("0022400001,2024-25",), ("0022400002,2024-25,1.5,2.5,extra",)]
    assert rows(spark.read.parquet(f"{folder}/bad")) == [("0022400003", "2024-25", "1.9", "1,8")]
    assert csv_to_parquet(spark, f"{folder}/good", f"{folder}/pq").count() == 0
    assert rows(spark.read.parquet(f"{folder}/pq")) == rows(expected)
    assert rows(export_parquet(back, f"{folder}/out")) == rows(back)


def test_active_players_are_counted_once(spark):
    games = spark.createDataFrame([("1", "2020-21"), ("2", "2020-21"), ("3", None)],
                                  "game_id string, season_year string")
    lines = spark.createDataFrame([("1", 7, 3.0), ("2", 7, 1.0), ("1", 8, 2.0), ("2", 9, None),
                                   ("3", 9, 5.0)], "game_id string, person_id long, num_minutes double")
    from courtside.plans.players import approx_active_players
    assert [tuple(r) for r in approx_active_players(lines, games).collect()] == [("2020-21", 2, 3)]


def test_arenas_with_several_home_teams(spark):
    from courtside.plans.venues import multi_tenant_arenas
    arenas = spark.createDataFrame([(1, "Hall", "X"), (2, "Hall", "X"), (3, "Dome", "Y")],
                                   "arena_id long, arena_name string, arena_city string")
    games = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (3, 12), (3, None), (None, 13)],
                                  "arena_id long, home_team_id long")
    assert [tuple(r) for r in multi_tenant_arenas(arenas, games).collect()] == [("Hall", "X", 2, 3)]


def test_exported_text_keeps_its_spaces(spark, tmp_path):
    # Made-up event with padded text.
    from courtside.plans.events import EXPORT_COLUMNS, export_game_events
    row = {c: "  padded text  " if c == "description" else "1" for c in EXPORT_COLUMNS}
    found = export_game_events(spark.createDataFrame([row]), ["1"], str(tmp_path / "events"))
    assert found.first()["description"] == "  padded text  "


def test_reports_on_feeds_without_games_are_empty(spark):
    src, folder = data_dir(SAMPLE), scratch()
    for name in os.listdir(src):
        table = spark.read.parquet(f"{src}/{name}")
        (table.where("false") if name.split(".")[0] in ("games", "play_by_play", "schedule") else table).write.parquet(f"{folder}/{name}")
    for job in (jobs.on_this_day, jobs.upcoming_games, jobs.common_opponents, jobs.three_point_splits,
                jobs.shot_distance_histogram):
        assert job(spark, folder).collect() == []
    files = {r["table_name"]: r for r in jobs.data_freshness(spark, folder).collect()}
    assert all(files[t]["files"] >= 1 and files[t]["last_modified"] for t in ("games", "play_by_play"))

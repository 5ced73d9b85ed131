"""Refreshes of the stored event table, and the event archive, on small feeds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.plans import archive
from courtside.plans import warehouse as wh
from courtside.plans.refresh import game_digests, refresh_events, stored_events
from courtside.sources.raw import read_raw
from courtside.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
            for at, _, names in os.walk(folder) for f in names}


@pytest.fixture(scope="module")
def feed(spark):
    """The events of five games, stored so that every read gives the same rows."""
    events = read_raw(spark, data_dir("sf0.01"), "play_by_play")
    games = [r[0] for r in events.groupBy("game_id").count().orderBy(F.desc("count"), "game_id").limit(5).collect()]
    path = f"{tempfile.mkdtemp(prefix='courtside-feed-')}/feed"
    events.where(F.col("game_id").isin(games)).write.parquet(path)
    return spark.read.parquet(path), games


def test_refresh_replaces_only_games_that_differ(spark, feed):
    events, (corrected, grown, gone, same, late) = feed
    table = tempfile.mkdtemp(prefix="courtside-events-")
    earlier = events.where((F.col("game_id") != late) & ~((F.col("game_id") == grown) & (F.col("period") > 2)))
    first = refresh_events(earlier, table)
    assert {r["status"] for r in first.collect()} == {"new"} and first.count() == 4
    assert rows(stored_events(spark, table)) == rows(wh.build_play_by_play(earlier))

    # One text is corrected without a change in the number of events, and a game is withdrawn.
    fixed = F.when((F.col("game_id") == corrected) & (F.col("action_number") == F.lit(
        events.where(F.col("game_id") == corrected).agg(F.max("action_number")).first()[0])), "corrected")
    later = events.where(F.col("game_id") != gone).withColumn("description", F.coalesce(fixed, "description"))
    written = files(f"{table}/events")
    report = {r["game_id"]: r for r in refresh_events(later, table).collect()}
    key = {g: f"{g.strip():0>10}" for g in (corrected, grown, same, late)}
    assert set(report) == set(key.values())
    assert {g: (report[key[g]]["status"], report[key[g]]["replaced"]) for g in key} == {
        corrected: ("unchanged", True), grown: ("changed", True), same: ("unchanged", False), late: ("new", True)}
    assert report[key[grown]]["rows_before"] < report[key[grown]]["rows_after"]
    assert written.items() <= files(f"{table}/events").items()
    assert rows(stored_events(spark, table)) == rows(wh.build_play_by_play(later))

    written = files(f"{table}/events") | files(f"{table}/games")
    again = refresh_events(later.repartition(7), table).collect()
    assert {(r["status"], r["replaced"]) for r in again} == {("unchanged", False)}
    assert files(f"{table}/events") | files(f"{table}/games") == written


def test_game_digests_move_events_once(spark, feed):
    plan = game_digests(feed[0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_refresh_recovers_from_a_failed_one(spark, feed, monkeypatch):
    events, games = feed
    table = tempfile.mkdtemp(prefix="courtside-events-")
    earlier = events.where(F.col("game_id") != games[0])
    refresh_events(earlier, table)

    def fail(df, folder, *more):
        if folder.endswith("/games"):
            raise OSError("lost")
        return write_snapshot(df, folder, *more)

    with monkeypatch.context() as patched:
        patched.setattr("courtside.plans.refresh.write_snapshot", fail)
        with pytest.raises(OSError):
            refresh_events(events, table)
    assert rows(stored_events(spark, table)) == rows(wh.build_play_by_play(earlier))
    refresh_events(events, table)
    assert rows(stored_events(spark, table)) == rows(wh.build_play_by_play(events))


def test_archive_keeps_seasons_apart_and_is_replaced(spark, feed):
    events, games = feed
    built = wh.build_play_by_play(events)
    ids = [f"{g.strip():0>10}" for g in games]
    seasons = spark.createDataFrame([(ids[0], "2001-02"), (ids[1], "2001-02"), (ids[2], "2003-04"), (ids[3], None)],
                                    "game_id string, season_year string")
    out = tempfile.mkdtemp(prefix="courtside-archive-")
    archive.export_event_archive(built.where(F.col("period") == 1), seasons, out)
    manifest = {r["season_year"]: r for r in archive.export_event_archive(built, seasons, out).collect()}
    season_of = {ids[0]: "2001-02", ids[1]: "2001-02", ids[2]: "2003-04"}
    counts = {r["game_id"]: r["count"] for r in built.groupBy("game_id").count().collect()}
    for season, row in manifest.items():
        own = [g for g in ids if season_of.get(g) == season]
        assert (row["games"], row["events"]) == (len(own), sum(counts[g] for g in own))
        n = row["events"]
        assert row["events_label"] == (str(n) if n < 1000 else f"{n / 1000:.1f}K")
    assert set(manifest) == {"2001-02", "2003-04", None}
    assert rows(archive.read_archive(spark, out).drop("season_year")) == rows(built)
    one = archive.read_archive(spark, out, "2003-04")
    assert one.count() == counts[ids[2]]
    assert all("season_year=2003-04" in path for path in
               (r[0] for r in one.select(F.input_file_name()).distinct().collect()))


def test_incomplete_snapshots_do_not_count(spark):
    folder = tempfile.mkdtemp(prefix="courtside-snapshots-")
    assert latest_snapshot(spark, folder) is None
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, folder)
    write_snapshot(spark.range(3), folder)
    os.mkdir(f"{folder}/snapshot-000002")  # as left by a writer that was stopped
    assert read_snapshot(spark, folder).count() == 3
    write_snapshot(spark.range(5), folder)
    assert latest_snapshot(spark, folder).endswith("snapshot-000003") and read_snapshot(spark, folder).count() == 5

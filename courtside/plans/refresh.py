"""An event table that takes over new deliveries game by game.

A delivery holds the whole event feed again, of which few games are new or have been
corrected.  Each game has a digest of its events, so a refresh compares one row per
game and builds and writes only the games that differ.  They form a load of their own:

    <table>/events/load=<id>/   the events of the games that one refresh wrote
    <table>/games/              snapshots of one row for each game and load: its events,
                                digest, and whether the load still holds the game's events

No file is ever changed.  The new snapshot of ``games`` is written last and makes the
load part of the table; what a failed refresh has written is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.parse import game_key
from courtside.plans.warehouse import EVENT_COLUMNS, build_play_by_play, type_events
from courtside.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot

GAMES_SCHEMA = "game_id string, load string, events bigint, digest bigint, current boolean"


def game_digests(play_by_play: DataFrame) -> DataFrame:
    """Per game the number of its events and a digest of their values.

    Neither depends on the order of rows or on exact repeats.
    """
    events = type_events(play_by_play).where(F.col("game_id").isNotNull())
    # A null leaves a hash as it is, so where the nulls are is hashed as well.
    row = F.xxhash64(*EVENT_COLUMNS, *[F.isnull(c) for c in EVENT_COLUMNS])
    # Distributed by game once, which serves all three steps.
    different = events.select("game_id", "action_number", row.alias("row")).repartition("game_id").distinct()
    return (different.groupBy("game_id", "action_number").agg(F.bit_xor("row").alias("row"))
            .groupBy("game_id").agg(F.count(F.lit(1)).alias("events"), F.bit_xor("row").alias("digest")))


def stored_games(spark: SparkSession, table: str) -> DataFrame:
    """The latest snapshot of the table's games; empty before the first load."""
    if latest_snapshot(spark, f"{table}/games") is None:
        return spark.createDataFrame([], GAMES_SCHEMA)
    return read_snapshot(spark, f"{table}/games")


def stored_events(spark: SparkSession, table: str) -> DataFrame:
    """The events of the table as of its latest refresh."""
    games = read_snapshot(spark, f"{table}/games")
    # One load for each refresh that found changes.
    loads = [row["load"] for row in games.where("current").select("load").distinct().collect()]
    outdated = games.where("not current").select("game_id", "load")
    events = spark.read.option("basePath", f"{table}/events").parquet(*[f"{table}/events/load={x}" for x in loads])
    return events.join(outdated, ["game_id", "load"], "left_anti").select(*EVENT_COLUMNS)


def refresh_events(play_by_play: DataFrame, table: str) -> DataFrame:
    """Bring the event table at ``table`` up to date with a delivery of the whole feed.

    Returns one row for each game of the delivery: game_id, status ('new', 'changed' if
    its number of events differs, else 'unchanged'), rows_before, rows_after, and replaced,
    which is also true where only values differ.  Games that the delivery lacks leave the
    table.  The first refresh fills it; one without changes writes no events.  Events
    without a game id are left out.
    """
    spark = play_by_play.sparkSession
    before = stored_games(spark, table)
    held = before.where("current").select(
        "game_id", F.col("events").alias("rows_before"), F.col("digest").alias("digest_before"))
    compared = game_digests(play_by_play).join(held, "game_id", "full").withColumn(
        "replaced", ~F.col("digest").eqNullSafe(F.col("digest_before")))
    # Compared once: the stored comparison decides what is written, and is the report.
    compared = write_snapshot(compared, f"{table}/refreshes")
    replaced = compared.where("replaced")
    if not replaced.isEmpty():
        load = f"r{uuid.uuid4().hex}"
        new = replaced.where("events is not null")
        # The list of games is small beside their events, which stay where they are.
        events = play_by_play.join(F.broadcast(new.select(F.col("game_id").alias("new_game"))),
                                   game_key("game_id") == F.col("new_game"), "left_semi")
        build_play_by_play(events).write.parquet(f"{table}/events/load={load}")
        others = before.join(replaced.select("game_id", "replaced"), "game_id", "left").withColumn(
            "current", F.col("current") & F.col("replaced").isNull()).drop("replaced")
        write_snapshot(others.unionByName(new.select(
            "game_id", F.lit(load).alias("load"), "events", "digest", F.lit(True).alias("current"))),
            f"{table}/games")
    rows_before = F.coalesce("rows_before", F.lit(0))
    status = (F.when(rows_before == 0, "new").when(rows_before != F.col("events"), "changed")
              .otherwise("unchanged"))
    return compared.where("events is not null").select(
        "game_id", status.alias("status"), rows_before.alias("rows_before"),
        F.col("events").alias("rows_after"), "replaced")

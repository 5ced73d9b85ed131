"""The whole event log as an archive of Parquet files, one folder per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.parse import compact_number
from courtside.sources.snapshots import read_snapshot, write_snapshot


def export_event_archive(events: DataFrame, games: DataFrame, out: str) -> DataFrame:
    """Write all events with their season below ``out`` and return the manifest.

    The manifest has one row per season_year (null for games without one): games, events
    and events_label, a short form such as '14.4K'.  It counts what was written.  Every
    run replaces the archive by a new snapshot; ``read_archive`` takes the latest.
    """
    rows = events.join(games.select("game_id", "season_year"), "game_id", "left")
    # Sampled ranges split a large season among tasks and keep a small one in one file.
    ranged = rows.repartitionByRange("season_year", "game_id").sortWithinPartitions(
        "season_year", "game_id", "action_number")
    written = write_snapshot(ranged, f"{out}/events", ["season_year"])
    counts = written.groupBy("season_year", "game_id").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "season_year").agg(F.count(F.lit(1)).alias("games"), F.sum("n").alias("events"))
    return write_snapshot(counts.withColumn("events_label", compact_number("events")), f"{out}/manifest")


def read_archive(spark: SparkSession, out: str, season: str | None = None) -> DataFrame:
    """The archived events; of one ``season``, only its own files are read."""
    events = read_snapshot(spark, f"{out}/events")
    return events if season is None else events.where(F.col("season_year") == season)

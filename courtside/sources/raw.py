"""Raw source tables: one Parquet file or folder per feed, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw feeds of the warehouse, in build order.
RAW_TABLES = (
    "players", "franchises", "games", "game_index", "schedule", "team_box",
    "player_box", "play_by_play", "game_odds", "main_lines", "market_odds",
)


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_path(source_dir, name))

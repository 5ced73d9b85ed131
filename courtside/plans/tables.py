"""Lazy access to raw and built tables.

``Tables(spark, source_dir)`` builds each warehouse table from the raw feeds on
first use (lazily: nothing runs until an action).  Given ``warehouse_dir`` it
reads tables that a warehouse build already wrote there instead, which is how
reports run in production: the facts are built once, the reports scan Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.dedup import keep_best
from courtside.plans import warehouse as wh
from courtside.sources.raw import read_raw

EVENT_KEYS = ("game_id", "action_number")


class Tables:
    def __init__(self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse_dir = warehouse_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """A raw feed; read once per instance (file listing and footers)."""
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source_dir, name)
        return self._raw[name]

    def _stored(self, name: str) -> DataFrame | None:
        if self.warehouse_dir is None:
            return None
        return self.spark.read.parquet(f"{self.warehouse_dir.rstrip('/')}/{name}")

    def _built(self, name: str, build) -> DataFrame:
        stored = self._stored(name)
        return stored if stored is not None else build()

    @cached_property
    def players(self) -> DataFrame:
        return self._built("players", lambda: wh.build_players(self.raw("players")))

    @cached_property
    def franchises(self) -> DataFrame:
        return self._built("franchises", lambda: wh.build_franchises(self.raw("franchises")))

    @cached_property
    def team_current(self) -> DataFrame:
        return self._built("team_current", lambda: wh.team_current(self.franchises))

    @cached_property
    def arenas(self) -> DataFrame:
        return self._built("arenas", lambda: wh.build_arenas(self.raw("games")))

    @cached_property
    def dates(self) -> DataFrame:
        return self._built("dates", lambda: wh.build_dates(self.raw("games")))

    @cached_property
    def games_full(self) -> DataFrame:
        return self._built("games", lambda: wh.build_games_full(self.raw("games"),
                                                                self.raw("game_index")))

    @property
    def games(self) -> DataFrame:
        return self.games_full.select(*wh.GAME_COLUMNS)

    @cached_property
    def game_officials(self) -> DataFrame:
        return self._built("game_officials", lambda: wh.build_game_officials(self.raw("games")))

    @cached_property
    def scheduled_games(self) -> DataFrame:
        return self._built("scheduled_games", lambda: wh.build_scheduled_games(
            self.raw("schedule"), self.raw("games")))

    @cached_property
    def team_games(self) -> DataFrame:
        return self._built("team_games", lambda: wh.build_team_game_stats(self.raw("team_box")))

    @cached_property
    def team_periods(self) -> DataFrame:
        return self._built("team_periods", lambda: wh.build_team_game_periods(self.raw("team_box")))

    @cached_property
    def player_games(self) -> DataFrame:
        return self._built("player_games", lambda: wh.build_player_game_stats(
            self.raw("player_box")))

    @cached_property
    def events(self) -> DataFrame:
        return self._built("events", lambda: wh.build_play_by_play(self.raw("play_by_play")))

    def events_for(self, *columns: str) -> DataFrame:
        """Events with only the given columns, one row per (game, action number).

        Repeats of an event may keep any one of their rows, so a report that
        reads a few columns de-duplicates over those columns alone: the Parquet
        scan then reads only them instead of every column of the feed
        (descriptions included), and the shuffle carries only them.
        """
        wanted = set(columns)
        cols = [c for c in wh.EVENT_COLUMNS if c in wanted and c not in EVENT_KEYS]
        if self.warehouse_dir is not None:
            return self.events.select(*EVENT_KEYS, *cols)
        typed = wh.type_events(self.raw("play_by_play")).select(*EVENT_KEYS, *cols)
        # Distributed by game once, for this and for windows over a game's events.
        return keep_best(typed.repartition("game_id"), EVENT_KEYS, [])

    @cached_property
    def odds(self) -> DataFrame:
        return self._built("odds_snapshots", lambda: wh.build_odds_snapshots(self.raw("game_odds")))

    @cached_property
    def main_lines(self) -> DataFrame:
        return self._built("main_lines", lambda: wh.build_main_lines(self.raw("main_lines"),
                                                                     self.team_current))

    @cached_property
    def market_odds(self) -> DataFrame:
        return self._built("market_odds", lambda: wh.build_market_odds(self.raw("market_odds")))

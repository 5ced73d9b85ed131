"""Warehouse build job: write every table, report row counts.

Each table is written with ``mode("overwrite")`` to ``<out_dir>/<table>``;
Spark's commit protocol publishes a table only when its write job succeeds,
so a rerun after a failed run replaces partial output and yields the same
tables.  ``keep`` leaves tables that already exist untouched (their counts
are read back); ``skip_events`` leaves out the largest table.  The written
row counts come from the written Parquet files (footer metadata).
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from courtside.plans import quality
from courtside.plans import warehouse as wh
from courtside.plans.tables import Tables

# (report name, stored table name, builder).  Every builder reads only the raw
# feeds, so the tables are independent and can be written concurrently.
BUILD_STEPS = (
    ("build_players", "players", lambda raw, done: raw.players),
    ("build_franchises", "franchises", lambda raw, done: raw.franchises),
    ("team_current", "team_current", lambda raw, done: raw.team_current),
    ("build_arenas", "arenas", lambda raw, done: raw.arenas),
    ("build_dates", "dates", lambda raw, done: raw.dates),
    ("build_games", "games", lambda raw, done: raw.games_full),
    ("build_game_officials", "game_officials", lambda raw, done: raw.game_officials),
    ("build_scheduled_games", "scheduled_games", lambda raw, done: raw.scheduled_games),
    ("build_team_game_stats", "team_games", lambda raw, done: raw.team_games),
    ("build_team_game_periods", "team_periods", lambda raw, done: raw.team_periods),
    ("build_player_game_stats", "player_games", lambda raw, done: raw.player_games),
    ("build_play_by_play", "events", lambda raw, done: raw.events),
    ("build_odds_snapshots", "odds_snapshots", lambda raw, done: raw.odds),
    ("build_main_lines", "main_lines",
     lambda raw, done: raw.main_lines),
    ("build_market_odds", "market_odds", lambda raw, done: raw.market_odds),
)
EVENTS_STEP = "build_play_by_play"

REPORT_SCHEMA = StructType([StructField("table_name", StringType()),
                            StructField("rows", LongType())])


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's checkpoint folder when set
    (a cluster-wide location), else the SQL warehouse folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        # A checkpoint folder set on the context holds a per-application sub-folder.
        base = checkpoint.rsplit("/", 1)[0] if checkpoint else None
    return (base or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """An intermediate table, written to a new folder below ``output_root`` and read from there."""
    path = f"{output_root(df.sparkSession)}/courtside/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p.suffix("/_SUCCESS"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write a table and return its row count read back from the written files."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path).count()


def table_path(out_dir: str, table: str, source_dir: str) -> str:
    """Where a load of ``source_dir`` puts a table.

    Market odds have no key and accumulate: every source folder is a load of its own, so
    other loads stay and repeating one replaces only its own rows.
    """
    if table != "market_odds":
        return f"{out_dir}/{table}"
    return f"{out_dir}/{table}/load={hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def write_rejected_games(spark: SparkSession, source_dir: str, out_dir: str) -> int:
    """Keep games rows with over-long ids aside (never truncated); return their count."""
    t = Tables(spark, source_dir)
    return write_table(wh.rejected_games(t.raw("games")), f"{out_dir}/rejected_games")


# Tables written at the same time: independent Spark jobs share the executors,
# so small tables do not wait behind the event table.
CONCURRENT_WRITES = 4


def build_warehouse(spark: SparkSession, source_dir: str, out_dir: str,
                    skip_events: bool = False, keep: bool = False) -> DataFrame:
    """Build every table from the raw feeds into ``out_dir``; one report row per table."""
    raw = Tables(spark, source_dir)
    steps = [s for s in BUILD_STEPS if not (skip_events and s[0] == EVENTS_STEP)]

    def run(step) -> tuple[str, int]:
        name, table, build = step
        path = table_path(out_dir, table, source_dir)
        if keep and path_exists(spark, path):
            return name, spark.read.parquet(path).count()
        return name, write_table(build(raw, raw), path)

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        report = list(pool.map(run, steps))
    write_rejected_games(spark, source_dir, out_dir)
    # Checked on the tables as written, and kept beside them.
    built = Tables(spark, source_dir, warehouse_dir=out_dir)
    write_table(quality.integrity_report(None if skip_events else built.events, built.player_games, built.team_games,
                                         built.games, built.players), f"{out_dir}/integrity_report")
    return spark.createDataFrame(report, REPORT_SCHEMA)


def build_one(spark: SparkSession, source_dir: str, name: str, out_dir: str) -> DataFrame:
    """Build and write one table from the raw feeds; return it as stored."""
    raw = Tables(spark, source_dir)
    for step, table, build in BUILD_STEPS:
        if step == name:
            path = table_path(out_dir, table, source_dir)
            write_table(build(raw, raw), path)
            return spark.read.parquet(path)
    raise KeyError(name)

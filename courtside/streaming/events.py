"""Structured Streaming forms of the event load.

``ingest_events`` types the play-by-play feed as it arrives and appends each (game, action
number) once to the event table.  ``count_hourly_actions`` keeps the number of distinct
events for each wall-clock hour and action type.  Both compare a micro-batch with what is
stored for its own seasons or months, so late events are kept, their repeats drop, and
restarts neither lose nor repeat anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.dedup import descending, keep_best
from courtside.plans.warehouse import EVENT_COLUMNS, type_events
from courtside.streaming.batches import PERIOD, add_batches, read_batches

EVENT_KEYS = ["game_id", "action_number"]
# The first characters of a game id: its type and season.
SEASON_CHARACTERS = 5


def event_stream(spark: SparkSession, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw play-by-play feed as a stream: one Parquet file, or a folder in which files arrive."""
    feed = feed.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(feed).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take a single file only by a pattern; this one matches just the feed's own name.
    return reader.parquet(f"{feed[:-1]}[{feed[-1]}]")


def _season() -> Column:
    """Never null, so that a table sorted by it can be written without another sort."""
    return F.concat(F.lit("s"), F.coalesce(F.substring("game_id", 1, SEASON_CHARACTERS), F.lit("")))


def _keyed_events(raw: DataFrame) -> DataFrame:
    return type_events(raw).where(F.col("game_id").isNotNull()).withColumn(PERIOD, _season())


def ingest_events(raw_stream: DataFrame, table_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start appending events, each (game, action number) once, to the table at ``table_dir``.

    Events travel once, by ranges of their keys: repeats and stored events meet there, and
    each task writes few seasons, in the order in which it has them.
    """
    def new(events: DataFrame, stored: DataFrame) -> DataFrame:
        known = stored.select(_season().alias(PERIOD), *EVENT_KEYS, F.lit(True).alias("known"))
        ranged = (events.withColumn("known", F.lit(False)).unionByName(known, allowMissingColumns=True)
                  .repartitionByRange(*EVENT_KEYS))
        return keep_best(ranged, [PERIOD, *EVENT_KEYS], [descending("known")]).where("not known").drop("known")

    return add_batches(raw_stream, table_dir, checkpoint_dir, _keyed_events, new, available_now)


def ingested_events(raw: DataFrame, table_dir: str) -> DataFrame:
    """The event table as ingested so far; ``raw`` is the feed or stream, for its schema."""
    return read_batches(raw.sparkSession, table_dir, _keyed_events(raw).schema).select(*EVENT_COLUMNS)


def _hourly_actions(raw: DataFrame) -> DataFrame:
    """The distinct events of every hour, action type and game, as a list of action numbers."""
    hour = F.date_trunc("hour", "time_actual")
    return (type_events(raw).where(F.col("time_actual").isNotNull())
            .groupBy(hour.alias("hour"), "action_type", "game_id")
            .agg(F.collect_set("action_number").alias("actions"))
            .withColumn("events", F.size("actions").cast("bigint"))
            .withColumn(PERIOD, F.date_format("hour", "'m'yyyy-MM")))


def count_hourly_actions(raw_stream: DataFrame, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start counting events for each hour and action type in the table at ``table_dir``.

    An event counts once in every hour and type that its repeats name.  Each micro-batch
    adds its new events only, so counts are sums and no earlier one is touched.
    """
    keys = ["hour", "action_type", "game_id"]

    def new(found: DataFrame, stored: DataFrame) -> DataFrame:
        known = stored.groupBy(*keys).agg(F.flatten(F.collect_list("actions")).alias("known"))
        actions = F.array_except("actions", F.coalesce("known", F.array().cast("array<int>")))
        added = (found.join(known, keys, "left").withColumn("actions", actions).drop("known")
                 .withColumn("events", F.size("actions").cast("bigint")).where("events > 0").select(*found.columns))
        # Months come together, so that not every task writes a file for each of them.
        return added.hint("rebalance", PERIOD)

    return add_batches(raw_stream, table_dir, checkpoint_dir, _hourly_actions, new, available_now)


def hourly_action_counts(raw: DataFrame, table_dir: str) -> DataFrame:
    """window_start, window_end, action_type and events, as counted so far."""
    counted = read_batches(raw.sparkSession, table_dir, _hourly_actions(raw).schema)
    return counted.groupBy(F.col("hour").alias("window_start"), "action_type").agg(
        F.sum("events").alias("events")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "action_type", "events")

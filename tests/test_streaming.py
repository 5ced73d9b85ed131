"""Streams over a feed that arrives in parts, with late, repeated and corrected events."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.plans import warehouse as wh
from courtside.plans.tables import Tables
from courtside.sources.raw import read_raw
from courtside.streaming import events as stream
from tests.conftest import data_dir

KEYS = ["game_id", "action_number"]
SAMPLE = "sf0.01"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="courtside-stream-")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def parts(spark):
    """Three parts of one feed: half of the events, the rest with repeats of the first, and
    the first part again with other descriptions (made up for the test)."""
    path = f"{tempfile.mkdtemp(prefix='courtside-parts-')}/feed"
    feed = read_raw(spark, data_dir("sf0.01"), "play_by_play").where("period <= 2")
    feed.dropDuplicates(KEYS).write.parquet(path)
    feed = spark.read.parquet(path)
    early = F.pmod(F.xxhash64(*KEYS), F.lit(2)) == 0
    return [feed.where(early), feed.where(~early | (F.col("action_number") % 5 == 0)),
            feed.where(early).withColumn("description", F.lit("made up"))]


def arrive(part, folder):
    part.coalesce(2).write.mode("append").parquet(folder)


def expected_counts(raw):
    typed = wh.type_events(raw).where("time_actual is not null")
    return rows(typed.groupBy(F.date_trunc("hour", "time_actual"), "action_type").agg(F.countDistinct(*KEYS)))


def test_events_and_counts_stay_right_as_the_feed_arrives(spark, parts):
    out = tempfile.mkdtemp(prefix="courtside-stream-")
    feed = f"{out}/play_by_play.parquet"
    everything = parts[0].unionByName(parts[1])
    for i, expected in enumerate((parts[0], everything, everything)):
        arrive(parts[i], feed)
        for _ in range(2):  # started again without new files, nothing changes
            source = stream.event_stream(spark, feed, max_files_per_trigger=1)
            stream.ingest_events(source, f"{out}/events", f"{out}/state1").awaitTermination()
            stream.count_hourly_actions(source, f"{out}/hours", f"{out}/state2").awaitTermination()
            raw = spark.read.parquet(feed)
            assert rows(stream.ingested_events(raw, f"{out}/events")) == rows(wh.build_play_by_play(expected))
            counts = stream.hourly_action_counts(raw, f"{out}/hours")
            assert rows(counts.select("window_start", "action_type", "events")) == expected_counts(expected)
    assert counts.where("window_end <> window_start + interval 1 hour").count() == 0


def test_a_batch_that_was_stored_before_a_stop_is_not_added_again(spark, parts):
    out = tempfile.mkdtemp(prefix="courtside-stream-")
    feed = f"{out}/play_by_play.parquet"
    arrive(parts[0], feed)
    for complete in (False, True):
        table, state = f"{out}/events{complete}", f"{out}/state{complete}"
        source = stream.event_stream(spark, feed)
        stream.ingest_events(source, table, state).awaitTermination()
        # Forget that the stream finished its first batch, as after a stop just before that.
        for name in os.listdir(f"{state}/commits"):
            os.remove(f"{state}/commits/{name}")
        if not complete:
            for name in os.listdir(table):
                os.remove(f"{table}/{name}/_SUCCESS")
        stream.ingest_events(stream.event_stream(spark, feed), table, state).awaitTermination()
        assert len(os.listdir(table)) == (1 if complete else 2)
        assert rows(stream.ingested_events(spark.read.parquet(feed), table)) == rows(wh.build_play_by_play(parts[0]))


def test_a_stream_without_events(spark, parts):
    out = tempfile.mkdtemp(prefix="courtside-stream-")
    arrive(parts[0].where("false"), f"{out}/feed")
    source, raw = stream.event_stream(spark, f"{out}/feed"), spark.read.parquet(f"{out}/feed")
    stream.ingest_events(source, f"{out}/events", f"{out}/state1").awaitTermination()
    stream.count_hourly_actions(source, f"{out}/hours", f"{out}/state2").awaitTermination()
    assert stream.ingested_events(raw, f"{out}/events").count() == 0
    assert stream.hourly_action_counts(raw, f"{out}/hours").count() == 0


def test_stream_reads_a_feed_stored_as_a_folder(spark):
    raw = read_raw(spark, data_dir(SAMPLE), "play_by_play")
    feed, out = f"{scratch()}/play_by_play.parquet", scratch()
    raw.repartition(3).write.parquet(feed)
    stream.ingest_events(stream.event_stream(spark, feed), f"{out}/events", f"{out}/state").awaitTermination()
    keys = ["game_id", "action_number"]
    assert rows(stream.ingested_events(raw, f"{out}/events").select(*keys)) == rows(
        Tables(spark, data_dir(SAMPLE)).events.select(*keys))


def test_stream_ingest_resumes_without_loss_or_repeats(spark):
    feed = scratch()
    events_raw = read_raw(spark, data_dir(SAMPLE), "play_by_play")
    first, second = events_raw.randomSplit([0.5, 0.5], seed=7)
    table, ckpt = f"{feed}/table", f"{feed}/ckpt"
    first.write.parquet(f"{feed}/in/part1")
    spec = (f"{feed}/in", None)

    def run():
        q = stream.ingest_events(
            spark.readStream.schema(events_raw.schema).option("recursiveFileLookup", True)
            .parquet(spec[0]), table, ckpt)
        q.awaitTermination()
    run()
    run()
    second.write.parquet(f"{feed}/in/part2")
    run()
    got = stream.ingested_events(events_raw, table)
    keys = got.groupBy("game_id", "action_number").count()
    assert keys.where(F.col("count") > 1).count() == 0
    batch = Tables(spark, data_dir(SAMPLE)).events
    assert rows(got.select("game_id", "action_number")) == rows(
        batch.select("game_id", "action_number"))


def test_stream_hourly_counts_equal_the_batch_count(spark):
    got = jobs.stream_hourly_action_counts(spark, data_dir(SAMPLE))
    ev = wh.type_events(read_raw(spark, data_dir(SAMPLE), "play_by_play")).where(
        F.col("time_actual").isNotNull())
    expected = ev.groupBy(F.date_trunc("hour", "time_actual").alias("w"), "action_type").agg(
        F.countDistinct("game_id", "action_number").alias("n"))
    assert rows(got.select("window_start", "action_type", "events")) == rows(expected)


def test_stream_hourly_counts_resume_without_double_counting(spark):
    feed = scratch()
    raw = read_raw(spark, data_dir(SAMPLE), "play_by_play")
    first, second = raw.randomSplit([0.6, 0.4], seed=11)
    # Repeat some rows of the first part in the second: late copies must not count twice.
    second = second.unionByName(first.limit(200))
    table, ckpt = f"{feed}/counts", f"{feed}/ckpt"
    first.write.parquet(f"{feed}/in/a")

    def run():
        source = (spark.readStream.schema(raw.schema).option("recursiveFileLookup", True)
                  .parquet(f"{feed}/in"))
        stream.count_hourly_actions(source, table, ckpt).awaitTermination()
    run()
    second.write.parquet(f"{feed}/in/b")
    run()
    run()
    got = stream.hourly_action_counts(raw, table)
    typed = wh.type_events(raw).where(F.col("time_actual").isNotNull())
    expected = typed.groupBy(F.date_trunc("hour", "time_actual").alias("w"), "action_type").agg(
        F.countDistinct("game_id", "action_number").alias("n"))
    assert rows(got.select("window_start", "action_type", "events")) == rows(expected)


def test_a_batch_of_many_days_is_written_in_few_files(spark):
    out = scratch()
    raw = read_raw(spark, data_dir("sf0.1"), "play_by_play")
    raw.repartition(8).write.parquet(f"{out}/feed")
    source = stream.event_stream(spark, f"{out}/feed")
    stream.ingest_events(source, f"{out}/events", f"{out}/state1").awaitTermination()
    stream.count_hourly_actions(source, f"{out}/hours", f"{out}/state2").awaitTermination()
    for table, period in (("events", F.substring(F.lpad(F.trim("game_id"), 10, "0"), 1, 5)),
                          ("hours", F.date_format("time_actual", "yyyy-MM"))):
        periods = raw.select(period.alias("p")).where("p is not null").distinct().count()
        files = [f for _, _, names in os.walk(f"{out}/{table}") for f in names if f.endswith(".parquet")]
        assert len(files) <= periods + 8

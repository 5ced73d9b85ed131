"""Block-wise running sums and ranks against plain loops over small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtside.operators.running import running_sums, with_last_rows, with_rows_before
from courtside.plans.players import TRIPLE_DOUBLE_MEASURES, career_milestones


def made_up_rows(n: int = 400) -> list[tuple]:
    """Two thirds of the rows share one key; some keys, places and amounts are null."""
    rng = random.Random(5)
    return [(rng.choice(["hot", "hot", "hot", "hot", "b", None]),
             rng.choice([None, *range(60)]), i, rng.choice([None, 1, 2, 3])) for i in range(n)]


def test_running_sums_add_up_over_blocks(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "key string, place int, id int, amount int")
    got = running_sums(df, ["key"], F.floor(F.col("place") / 7),
                       [F.col("place").asc_nulls_last(), F.col("id")], {"total": F.col("amount")})
    total, want = {}, {}
    for key, _, i, amount in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2])):
        want[i] = total[key] = total.get(key, 0) + (amount or 0)
    assert {r["id"]: r["total"] for r in got.collect()} == want
    assert got.columns == [*df.columns, "total"]


def test_rows_before_are_equal_for_ties(spark):
    rows = [r for r in made_up_rows() if r[1] is not None]
    df = spark.createDataFrame(rows, "key string, place int, id int, amount int")
    for down in (False, True):
        block = F.floor(F.col("place") / 7) * (-1 if down else 1)
        got = with_rows_before(df, "key", "place", block, "before", descending=down).collect()
        want = {i: sum(k == key and (p > place if down else p < place) for k, p, *_ in rows)
                for key, place, i, _ in rows}
        assert len(got) == len(rows) and {r["id"]: r["before"] for r in got} == want


def test_no_rows(spark):
    df = spark.createDataFrame([], "key string, place int")
    assert running_sums(df, ["key"], F.col("place"), [F.col("place")], {"n": F.lit(1)}).count() == 0


def test_career_milestones_fall_in_the_game_that_passes_them(spark):
    # Made-up games; two on one day count in the order of their keys.
    games = spark.createDataFrame(
        [("g3", "2020-01-01"), ("g1", "2020-01-02"), ("g2", "2020-01-02"), ("g4", "2020-01-05")],
        "game_id string, day string").select("game_id", F.to_date("day").alias("game_date"))
    points = {"g3": 40, "g1": 50, "g2": 20, "g4": None}
    box = spark.createDataFrame(
        [(7, g, p) for g, p in points.items()], "person_id long, game_id string, points int")
    for measure in TRIPLE_DOUBLE_MEASURES:
        if measure != "points":
            box = box.withColumn(measure, F.when(F.col("game_id") == "g2", 11))
    got = {(r["milestone"], r["game_id"], r["running_points"])
           for r in career_milestones(box, games, (40, 41, 100, 200)).collect()}
    assert got == {("points_40", "g3", 40), ("points_41", "g1", 90), ("points_100", "g2", 110),
                   ("triple_double", "g2", 110)}


def test_last_rows_are_carried_over_blocks(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "key string, place int, id int, amount int")
    for first in (False, True):
        got = with_last_rows(df, ["key"], F.floor(F.col("place") / 2), ["place", "id"], F.col("amount"), 5,
                             "before", nulls_first=first)
        held, want = {}, {}
        for key, _, i, amount in sorted(rows, key=lambda r: ((r[1] is None) != first, r[1] or 0, r[2])):
            want[i] = held.setdefault(key, [])[-5:]
            held[key].append(amount)
        assert {r["id"]: r["before"] for r in got.collect()} == want

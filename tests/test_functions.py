"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from courtside.functions import calendar as cal
from courtside.functions import clock, court
from courtside.functions.naming import snake_name, standardize_columns
from courtside.functions.parse import (blank_to_null, flag, game_key, number, strict_date,
                                       strip_ws, timestamp_text, to_int, zero_to_null)


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_from_text_rounds_half_away_from_zero(spark):
    values = ["110.0", "3.7", "2.5", "-2.5", " 12 ", "", "n/a", None, "1e3", "99999999999"]
    assert one_col(spark, values, to_int) == [110, 4, 3, -3, 12, None, None, None, 1000, None]


def test_number_reads_trimmed_decimal_text(spark):
    assert one_col(spark, [" 1.25 ", "x", ""], number) == [1.25, None, None]


def test_flags_accept_only_one_and_zero(spark):
    assert one_col(spark, ["1", "0", "True", "", None, " 1"], flag) == [True, False, None, None,
                                                                         None, None]


def test_game_key_pads_and_never_truncates(spark):
    values = ["22500165", "0022500165", " 22500165 ", "12345678901"]
    assert one_col(spark, values, game_key) == ["0022500165", "0022500165", "0022500165",
                                                "12345678901"]


def test_blank_and_sentinel_become_null(spark):
    assert one_col(spark, ["", "  ", "x"], blank_to_null) == [None, None, "x"]
    assert one_col(spark, [0, 5, None], zero_to_null, "bigint") == [None, 5, None]


def test_strip_removes_edge_white_space_only(spark):
    assert one_col(spark, ["TRI  ", " a b ", "\tx\n"], strip_ws) == ["TRI", "a b", "x"]


def test_dates_and_timestamps(spark):
    assert one_col(spark, ["2024-10-01", "2024-02-30", "", "2024-10-01T00:00:00"],
                   strict_date) == [dt.date(2024, 10, 1), None, None, None]
    got = one_col(spark, ["2025-03-21T19:00:00Z", "2024-01-02 19:30:00", "pending", None],
                  timestamp_text)
    assert got == [dt.datetime(2025, 3, 21, 19, 0), dt.datetime(2024, 1, 2, 19, 30), None, None]


def test_season_label_edges(spark):
    dates = [dt.date(2024, 10, 1), dt.date(2024, 9, 30), dt.date(1999, 10, 5)]
    assert one_col(spark, dates, cal.season_label, "date") == ["2024-25", "2023-24", "1999-00"]
    assert one_col(spark, [dt.date(2027, 1, 8)], cal.day_name, "date") == ["Friday"]


def test_iso_year_across_new_year(spark):
    dates = [dt.date(2024, 12, 30), dt.date(2021, 1, 3), dt.date(2026, 1, 1)]
    expected = [d.isocalendar()[0] for d in dates]
    assert one_col(spark, dates, cal.iso_year, "date") == expected


def test_elapsed_seconds_goldens(spark):
    rows = [(1, "PT12M00.00S"), (4, "PT00M00.00S"), (5, "PT05M00.00S"), (6, "PT00M00.00S"),
            (2, "06:30"), (3, None), (1, "garbage")]
    df = spark.createDataFrame(rows, "period int, clock string")
    got = [r[0] for r in df.select(clock.seconds_elapsed(F.col("period"), F.col("clock"))).collect()]
    assert got == [0.0, 2880.0, 2880.0, 3480.0, 1050.0, None, None]


def test_court_transform_and_zones(spark):
    rows = [(0, 0, 2, 1.0), (None, 10, 3, 24.0), (10, None, None, None), (5, 5, None, 15.9)]
    df = spark.createDataFrame(rows, "x int, y int, v int, d double")
    got = df.select(court.court_x(F.col("x"), F.col("y")), court.court_y(F.col("x"), F.col("y")),
                    court.shot_zone(F.col("v"), F.col("d"))).collect()
    assert tuple(got[0]) == (41.75, -0.0, "Restricted area")
    assert got[1][1] is None and got[1][2] == "3pt"
    assert got[2][0] is None and got[2][2] == "Unknown"
    assert got[3][2] == "Mid-range (short)"


def _hex_python(x, y, size=2.0):
    def r(v):
        return math.floor(abs(v) + 0.5) * (1 if v >= 0 else -1)
    q = (2 / 3 * x) / size
    s_r = (-x / 3 + math.sqrt(3) / 3 * y) / size
    s = -q - s_r
    rq, rr, rs = r(q), r(s_r), r(s)
    dq, dr, ds = abs(rq - q), abs(rr - s_r), abs(rs - s)
    if dq > dr and dq > ds:
        rq = -rr - rs
    elif dr > ds:
        rr = -rq - rs
    return rq, rr


def test_hex_cells_match_a_direct_computation(spark):
    pts = [(x / 3.0, y / 7.0) for x in range(-60, 61, 7) for y in range(-40, 41, 9)]
    df = spark.createDataFrame(pts, "x double, y double")
    q, r = court.hex_cell(F.col("x"), F.col("y"))
    got = [tuple(row) for row in df.select(q, r).collect()]
    assert got == [_hex_python(x, y) for x, y in pts]


def test_snake_names_and_collapsing_spellings(spark):
    assert snake_name("gameId") == "game_id"
    assert snake_name("FG%") == "fg_pct"
    assert snake_name("+/-") == "plus_minus"
    assert snake_name("team name") == "team_name"
    df = spark.createDataFrame([(None, "7"), ("5", None)], "`gameId` string, `GAME_ID` string")
    out = standardize_columns(df)
    assert out.columns == ["game_id"]
    assert [r[0] for r in out.collect()] == ["7", "5"]


def test_compact_number_labels(spark):
    from courtside.functions.parse import compact_number
    got = one_col(spark, [1_234_567_890, 3_400_000, 5_600, 999, -2_500, None], compact_number,
                  "bigint")
    assert got == ["1.2B", "3.4M", "5.6K", "999", "-2.5K", None]

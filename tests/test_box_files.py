"""Box score files of several eras, with lines made up for the test."""

import csv
import datetime as dt

from pyspark.sql import functions as F

from courtside.functions.naming import derived_name, snake_name
from courtside.functions.parse import split_fields
from courtside.sources import box_files

DICTIONARY = [("GAME_ID", "game_id"), ("gameId", "game_id"), ("TEAM", "team"), ("Team Name", "team"), ("GAME DATE", "game_date"),
              ("gameDate", "game_date"), ("Date", "game_date"), ("W/L", "win_loss"), ("PTS", "pts"), ("+/-", "plus_minus")]
LINES = [
    ("old.csv", 1, "GAME_ID,TEAM,GAME DATE,W/L,PTS,+/-"),
    ("old.csv", 2, '0029000001,"Harbor, Gales",11/20/1990,W,116.0,-9'),
    ("old.csv", 3, '29000001, Otters ,13/45/1990,,n/a,'),
    ("old.csv", 4, "0029000001,Otters,11/20/1990"),
    ("old.csv", 5, ""),
    ("old.csv", 6, '0029000001,"The ""Otters""",1990-11-20,L,2.5,4'),
    ("old.csv", 6, '0029000001,"The ""Otters""",1990-11-20,L,2.5,4'),
    ("new.csv", 1, "gameId,Date,gameDate,Team Name,Extra%"),
    ("new.csv", 2, "12345678901, ,2024-01-02,Gales,1"),
    ("new.csv", 3, ",2024-01-03,2024-01-02,,1"),
    ("none.csv", 2, "a,b"),
]


def test_files_of_all_eras_load_and_bad_lines_are_kept_aside(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_number long, line string")
    matched = box_files.match_lines(lines, spark.createDataFrame(DICTIONARY, "header string, standard_name string"))
    loaded = sorted((tuple(r) for r in box_files.loaded_box_scores(matched).collect()), key=lambda r: r[:2])
    day, quoted = dt.date(1990, 11, 20), ("0029000001", 'The "Otters"')
    rest = (None,) * 5  # fgm to tov, which these files lack
    assert loaded == [
        ("new.csv", 2, "12345678901", "Gales", dt.date(2024, 1, 2), None, None, *rest, None),
        ("new.csv", 3, None, None, dt.date(2024, 1, 3), None, None, *rest, None),
        ("old.csv", 2, "0029000001", "Harbor, Gales", day, "W", 116, *rest, -9),
        ("old.csv", 3, "0029000001", "Otters", None, None, None, *rest, None),
        ("old.csv", 6, *quoted, day, "L", 3, *rest, 4),
        ("old.csv", 6, *quoted, day, "L", 3, *rest, 4)]
    assert sorted(tuple(r) for r in box_files.rejected_lines(matched).collect()) == [
        ("none.csv", 2, "no header with 2 fields", "a,b"),
        ("old.csv", 4, "no header with 3 fields", "0029000001,Otters,11/20/1990"),
        ("old.csv", 5, "empty line", "")]


def test_fields_are_split_like_csv(spark):
    lines = ["a,b", ",a,", "", '"a,b",c', '"say ""hi""",,"",x', 'é, b ,"c d"', '"' + "x," * 5000 + '",y', "," * 3000]
    found = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_fields("line").alias("f"))
    assert {r["line"]: r["f"] for r in found.collect()} == {x: next(csv.reader([x])) or [""] for x in lines}


def test_derived_names_agree_for_columns_and_single_headers(spark):
    headers = ["gameId", "GAME_ID", "Match Up", "FG%", "%PTS Bench", "+/-", "AST/TO", "pacePer40", "NBAGame", " x ", "%"]
    found = spark.createDataFrame([(h,) for h in headers], "h string").select("h", derived_name(F.col("h")).alias("n"))
    assert {r["h"]: r["n"] for r in found.collect()} == {h: snake_name(h) for h in headers}
    assert snake_name("%PTS Bench") == "pct_pts_bench" and snake_name("AST/TO") == "ast_per_to"

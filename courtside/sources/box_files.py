"""Team box score files whose headers differ by era, loaded into one typed table.

Files arrive as numbered lines.  What their header fields mean is data: a dictionary of
header spellings, joined to the headers of all files, gives each file the places of the
standard columns.  Lines find their header by file and number of fields, so files of
every era load in one pass; a line that fits no header is set aside with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.naming import derived_name
from courtside.functions.parse import game_key, split_fields, strict_date, strip_ws, to_int
from courtside.operators.dedup import keep_best

TEXTS = ("team", "win_loss")
NUMBERS = ("pts", "fgm", "fga", "reb", "ast", "tov", "plus_minus")
COLUMNS = ("game_id", "team", "game_date", "win_loss", *NUMBERS)


def header_fields(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every header field with its standard name: file_name, n_fields, place (from 0),
    header and standard_name, which is derived where the dictionary lacks the header.

    Of several headers with as many fields in one file, the first in text order counts.
    """
    headers = lines.where("line_number = 1").select("file_name", "line", split_fields("line").alias("fields"))
    one = keep_best(headers.withColumn("n_fields", F.size("fields")), ["file_name", "n_fields"], [F.asc("line")])
    names = dictionary.groupBy("header").agg(F.min("standard_name").alias("standard_name"))
    return (one.select("file_name", "n_fields", F.posexplode("fields").alias("place", "header"))
            .join(names, "header", "left")
            .withColumn("standard_name", F.coalesce("standard_name", derived_name("header"))))


def match_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """All lines but headers, with their fields and ``places``: for each standard column of
    the table the places of its fields, or null where no header of the file fits."""
    places = header_fields(lines, dictionary).groupBy("file_name", "n_fields").agg(F.struct(*[
        F.sort_array(F.collect_list(F.when(F.col("standard_name") == c, F.col("place")))).alias(c)
        for c in COLUMNS]).alias("places"))
    fields = F.when(strip_ws("line") != "", split_fields("line"))
    records = lines.where("line_number <> 1").withColumn("fields", fields).withColumn("n_fields", F.size("fields"))
    return records.join(places, ["file_name", "n_fields"], "left")


def _value(column: str) -> Column:
    """The first non-blank field of a standard column, without surrounding white space."""
    found = F.transform(F.col(f"places.{column}"), lambda at: strip_ws(F.get("fields", at)))
    return F.get(F.filter(found, lambda x: x != ""), F.lit(0))


def loaded_box_scores(matched: DataFrame) -> DataFrame:
    """The typed table of all lines that fit a header; unreadable dates and numbers are null."""
    date = _value("game_date")
    us_date = F.when(date.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(date, "MM/dd/yyyy"))
    typed = {"game_id": game_key(_value("game_id")), "game_date": F.coalesce(strict_date(date), us_date),
             **{c: _value(c) for c in TEXTS}, **{c: to_int(_value(c)) for c in NUMBERS}}
    return matched.where("places is not null").select(
        "file_name", "line_number", *[typed[c].alias(c) for c in COLUMNS])


def rejected_lines(matched: DataFrame) -> DataFrame:
    """The other lines, with the reason why each was set aside."""
    reason = F.when(F.col("fields").isNull(), "empty line").otherwise(
        F.format_string("no header with %d fields", "n_fields"))
    return matched.where("places is null").select("file_name", "line_number", reason.alias("reason"), "line")

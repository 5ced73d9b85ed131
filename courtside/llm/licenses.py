"""Licence notices in texts, by an exact set-similarity join with known notices.

Blocks are windows of words, a little longer than a notice, at every place of a text;
line breaks do not matter.  A block matches a notice when it holds at least the share
``containment`` of the notice's distinct words.  Words are ordered by how often the
corpus has them, rarest first; the rarest word a matching block holds must be one of
the first few words of the notice (its prefix), and enough of the notice's later words
must stand around it.  Only blocks that pass are compared.

Everything runs as Spark SQL expressions and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.storage import stored

# Phrases that name a licence outright.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Notices so short that only their words in a row mean something.
WORDINGS = (("all rights reserved", "proprietary"),)

# Short notices by which texts declare their licence.
NOTICES = (
    ("agpl", "licensed under the gnu affero general public license version 3"),
    ("apache", "licensed under the apache license version 2 0"),
    ("artistic", "licensed under the artistic license 2 0"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("bsd", "licensed under the bsd 3 clause license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal"),
    ("epl", "made available under the terms of the eclipse public license 2 0"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("lgpl", "licensed under the gnu lesser general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mpl", "subject to the terms of the mozilla public license version 2 0"),
    ("proprietary", "all rights reserved no part of this work may be reproduced without permission"),
)

_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """ASCII letters, digits and other characters above ASCII, in runs.

    Splitting takes time in proportion to the text; extracting every match copies it.
    """
    return F.array_remove(F.split(text, _GAPS), "")


def phrase_places(text: Column, phrases=PHRASES) -> Column:
    """Where phrases stand: array of (word, label), words counted from 0.

    The words of a text are only listed if a phrase occurs in it.
    """
    def starts(phrase: str, label: str) -> Column:
        parts = phrase.split(" ")

        def in_words(listed: Column) -> Column:
            at = F.filter(F.sequence(F.lit(0), F.size(listed) - 1), lambda at: F.slice(
                listed, at + 1, len(parts)) == F.array(*map(F.lit, parts)))
            return F.transform(at, lambda at: F.struct(at.alias("word"), F.lit(label).alias("label")))

        # The words go through a lambda of their own, so that they are listed once a text.
        found = F.transform(F.array(words(F.lower(text))), in_words)[0]
        return F.when(text.rlike(f"(?i){_GAPS.join(parts)}"), found).otherwise(
            F.expr("cast(array() as array<struct<word:int,label:string>>)"))

    places = [starts(phrase, label) for phrase, label in phrases]
    return F.concat(*places)


def notice_table(spark: SparkSession, notices=NOTICES, containment: float = 0.8) -> DataFrame:
    """Notices with their distinct words: notice (number), label, words, how many of them a
    block needs, and the block's length, which leaves room for as many words put in."""
    rows = []
    for i, (label, text) in enumerate(notices):
        listed = text.split(" ")
        rows.append((i, label, sorted(set(listed)), math.ceil(len(set(listed)) * containment - 1e-9),
                     math.ceil(len(listed) / containment - 1e-9)))
    return spark.createDataFrame(
        rows, "notice int, label string, words array<string>, needed int, length int")


def list_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               notices=NOTICES) -> DataFrame:
    """One pass over the texts: row (a number), doc_id, n_words, places of outright phrases,
    wordings, and held, the words that notices have too, with their places."""
    vocabulary = sorted({w for _, text in notices for w in text.split(" ")})
    text = F.coalesce(F.col(text_col), F.lit(""))
    held = F.transform("listed", lambda word, at: F.when(
        word.isin(vocabulary), F.struct(at.alias("at"), word.alias("word"))))
    return stored(
        documents.select(F.col(id_col).alias("doc_id"), phrase_places(text).alias("places"),
                         phrase_places(text, WORDINGS).alias("wordings"),
                         words(F.lower(text)).alias("listed"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id",
                F.size("listed").cast("long").alias("n_words"), "places", "wordings",
                F.filter(held, lambda word: word.isNotNull()).alias("held")), "licence-words")


def _stretches(listed: DataFrame, reach: int) -> DataFrame:
    """The held words in stretches of ``reach``, each with as many words before and after it.

    Returns row, held, i (where in held a word of the stretch stands) and found (that word), so
    a word carries its surroundings and never its whole text, however long that is.
    """
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size("held") - 1) / reach).cast("int")), lambda k: F.struct(
        F.slice("held", F.greatest((k - 1) * reach, F.lit(0)) + 1,
                F.when(k == 0, 2 * reach).otherwise(3 * reach)).alias("held"),
        F.when(k == 0, 0).otherwise(reach).alias("before")))
    return (listed.where(F.size("held") > 0).select("row", F.explode(cut).alias("stretch"))
            .select("row", "stretch.*")
            .select("row", "held", "before",
                    F.posexplode(F.slice("held", F.col("before") + 1, F.lit(reach))).alias("i", "found"))
            .withColumn("i", F.col("i") + F.col("before")))


def _blocks(near: Column, length: Column) -> Column:
    """The block from each word of ``near`` on, cut after the last word that is new in it:
    start, stop, words."""
    def block(start: Column) -> Column:
        firsts = F.filter(near, lambda x: (x["at"] >= start["at"]) & (x["at"] < start["at"] + length)
                          & ~F.exists(near, lambda y: (y["word"] == x["word"]) & (y["at"] < x["at"])
                                      & (y["at"] >= start["at"])))
        return F.struct(start["at"].alias("start"), (F.array_max(firsts["at"]) + 1).alias("stop"),
                        F.array_sort(firsts["word"]).alias("words"))
    return F.transform(near, block)


def match_notices(listed: DataFrame, notices=NOTICES, containment: float = 0.8) -> DataFrame:
    """Every block that holds enough of a notice, from the table that ``list_words`` gives.

    Returns row, notice, label, start and stop (in words), words (those held) and score
    (their share of the notice's words), one row per match.
    """
    # Rarest words first, counted over the corpus.
    counts = listed.select(F.explode("held.word").alias("word")).groupBy("word").count()
    table = notice_table(listed.sparkSession, notices, containment)
    ordered = (table.withColumn("word", F.explode("words")).join(F.broadcast(counts), "word", "left")
               .groupBy("notice", "label", "needed", "length")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.coalesce("count", F.lit(0)).alias("count"), "word")))["word"].alias("words")))
    prefixes = (ordered.select("*", F.posexplode("words").alias("place", "rarest"))
                # A block without any of these words lacks too many of the notice.
                .where(F.col("place") <= F.size("words") - F.col("needed"))
                # Rarer words of the notice are missing in a block whose rarest word this is.
                .withColumn("later", F.expr("slice(words, place + 1, size(words))"))
                .select("notice", "label", "needed", "length", "rarest", "later", "words"))
    reach = max(math.ceil(len(text.split(" ")) / containment) for _, text in notices)
    around = F.expr("slice(held, greatest(i - length, 0) + 1, 2 * length + 1)")
    near = F.filter(around, lambda x: (F.abs(x["at"] - F.col("found.at")) < F.col("length"))
                    & F.array_contains("words", x["word"]))
    return (_stretches(listed, reach)
            .join(F.broadcast(prefixes), F.col("found.word") == F.col("rarest"))
            .select("row", "notice", "label", "needed", "length", "later", F.size("words").alias("size"),
                    near.alias("near"))
            .where(F.size(F.array_intersect("near.word", "later")) >= F.col("needed"))
            .select("row", "notice", "label", "needed", "size",
                    F.explode(_blocks(F.col("near"), F.col("length"))).alias("block"))
            .where(F.size("block.words") >= F.col("needed"))
            .select("row", "notice", "label", "block.*",
                    (F.size("block.words") / F.col("size")).alias("score")).distinct())


def outermost(matches: DataFrame, reach: int) -> DataFrame:
    """Matches without those whose words all belong to a longer match at the same place, or
    to one that holds the same words and is closer to its notice.

    No match is longer than ``reach`` words, so only those that start close by are compared.
    """
    stretch = F.floor(F.col("start") / reach)
    inner = matches.withColumn("stretch", stretch)
    outer = matches.select(F.explode(F.array(stretch, stretch + 1)).alias("o_stretch"), *(
        F.col(c).alias(f"o_{c}") for c in ("row", "start", "stop", "words", "score")))
    more = F.size("o_words") - F.size("words")
    return inner.join(outer, (
        (F.col("row") == F.col("o_row")) & (F.col("stretch") == F.col("o_stretch"))
        & (F.col("o_start") <= F.col("start")) & (F.col("stop") <= F.col("o_stop"))
        & ((more > 0) | (more == 0) & (F.col("o_score") > F.col("score")))
        & (F.size(F.array_except("words", "o_words")) == 0)), "left_anti").drop("stretch")


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices=NOTICES, containment: float = 0.8) -> DataFrame:
    """Licence labels of every document.

    Returns doc_id, n_words, places (of outright phrases: word and label), labels
    (sorted, from phrases, wordings and all notices that are not part of a longer one)
    and score: 1 with a phrase or wording, else the best containment, 0 without a match.
    One row per input row; a null text has no words.
    """
    listed = list_words(documents, id_col, text_col, notices)
    matches = stored(match_notices(listed, notices, containment), "licence-matches")
    reach = max(math.ceil(len(text.split(" ")) / containment) for _, text in notices)
    noticed = outermost(matches, reach).groupBy("row").agg(
        F.collect_set("label").alias("noticed"), F.max("score").alias("best_score"))
    return listed.join(noticed, "row", "left").select(
        "doc_id", "n_words", "places",
        F.array_sort(F.array_distinct(F.concat(
            "places.label", "wordings.label",
            F.coalesce("noticed", F.expr("cast(array() as array<string>)"))))).alias("labels"),
        F.when(F.size("places") + F.size("wordings") > 0, 1.0).otherwise(
            F.coalesce("best_score", F.lit(0.0))).alias("score"))

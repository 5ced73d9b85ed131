"""Player reports over the player-game fact.

Per-player windows are partitioned by person (a career is at most a few
thousand games); league-wide figures per season are aggregated separately
and joined back by season rather than computed with an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.parse import strip_ws
from courtside.operators.dedup import ascending, descending
from courtside.operators.ranking import top_k
from courtside.operators.running import running_sums, with_rows_before
from courtside.plans.common import (count_true, exact_avg, exact_sum, long_form, rounded, snapped,
                                    with_game)

# Running career points that mark a milestone.
POINT_MILESTONES = (10_000, 20_000, 30_000)
# Box-score measures of a triple-double, and the level each must reach.
TRIPLE_DOUBLE_MEASURES = ("points", "reb", "assists", "steals", "blocks")
DOUBLE_DIGITS = 10


def player_name(first: str = "first_name", last: str = "last_name") -> Column:
    """'First Last', NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def position_code() -> Column:
    """'G', 'F', 'C' for the true flags, in that order ('' when none)."""
    part = [F.when(F.col(c), F.lit(code)).otherwise(F.lit(""))
            for c, code in (("is_guard", "G"), ("is_forward", "F"), ("is_center", "C"))]
    return F.concat(*part)


def player_bio(players: DataFrame) -> DataFrame:
    """Biography card fields for every player."""
    name = strip_ws(F.concat(F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "),
                             F.coalesce(F.col("last_name"), F.lit(""))))
    draft = F.when(F.col("draft_year").isNull(), F.lit("Undrafted")).otherwise(F.concat(
        F.col("draft_year").cast("string"), F.lit(" R"),
        F.coalesce(F.col("draft_round").cast("string"), F.lit("?")), F.lit(" #"),
        F.coalesce(F.col("draft_number").cast("string"), F.lit("?"))))
    years = F.concat(F.col("from_year").cast("string"), F.lit("-"), F.col("to_year").cast("string"))
    return players.select(
        "person_id", F.when(name == "", F.lit("(unknown)")).otherwise(name).alias("name"),
        position_code().alias("position"), draft.alias("draft"), years.alias("years"),
        "birth_date", "country", "height_inches", "body_weight_lbs")


CAREER_STATS = ("gp", "pts", "ppg", "rpg", "apg", "mpg", "fg_pct", "fg3_pct", "ft_pct")


def career_by_season(player_games: DataFrame, games: DataFrame) -> DataFrame:
    """Per player and season: games, points and per-game averages, in long form."""
    rows = with_game(player_games, games).where(F.col("season_year").isNotNull())
    agg = rows.groupBy("person_id", "season_year").agg(
        F.count(F.lit(1)).alias("gp"), F.sum("points").alias("pts"),
        F.avg("points").alias("ppg"), F.avg("reb").alias("rpg"), F.avg("assists").alias("apg"),
        exact_avg("num_minutes").alias("mpg"), exact_avg("fg_pct").alias("fg_pct"),
        exact_avg("fg3_pct").alias("fg3_pct"), exact_avg("ft_pct").alias("ft_pct"))
    long = long_form(agg, ["person_id", "season_year"], [(s, F.col(s)) for s in CAREER_STATS])
    return long.select("person_id", "season_year", "stat", rounded(F.col("value"), 4).alias("value"))


def career_totals(player_games: DataFrame, games: DataFrame) -> DataFrame:
    """Career totals for every player across all games."""
    rows = player_games.join(games.select("game_id", "season_year"), "game_id", "left")
    zero = F.lit(0).cast("bigint")
    agg = rows.groupBy("person_id").agg(
        F.count("num_minutes").alias("gp"),
        *[F.coalesce(F.sum(src), zero).cast("bigint").alias(dst) for src, dst in
          (("points", "points"), ("reb", "rebounds"), ("assists", "assists"),
           ("steals", "steals"), ("blocks", "blocks"))],
        *[F.sum(c).cast("bigint").alias(c) for c in ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta")],
        F.countDistinct("season_year").alias("seasons"))
    return agg.select("person_id", "gp", "points", "rebounds", "assists", "steals", "blocks",
                      "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
                      rounded(F.when(F.col("fga") != 0, F.col("fgm") / F.col("fga")), 4)
                      .alias("fg_pct"), "seasons")


def _made_attempted(made: str, att: str) -> Column:
    return F.concat(F.col(made).cast("string"), F.lit("-"), F.col(att).cast("string"))


def top_single_games(player_games: DataFrame, players: DataFrame, games: DataFrame,
                     k: int = 25) -> DataFrame:
    """The k highest single-game scoring lines with made-attempted text."""
    rows = player_games.where(F.col("points").isNotNull()).join(
        players.select("person_id", "first_name", "last_name"), "person_id")
    rows = rows.select("person_id", "game_id", player_name().alias("player"), "points",
                       _made_attempted("fgm", "fga").alias("fg"), _made_attempted("fg3m", "fg3a").alias("fg3"),
                       _made_attempted("ftm", "fta").alias("ft"))
    top = top_k(rows, [descending("points"), ascending("game_id"), ascending("person_id")], k)
    # Only these k games need their date.
    return top.join(games.select("game_id", "game_date"), "game_id", "left").select(
        "rank", "person_id", "game_id", "player", "game_date", "points", "fg", "fg3", "ft")


COMPARE_STATS = (("ppg", "points"), ("rpg", "reb"), ("apg", "assists"), ("spg", "steals"),
                 ("bpg", "blocks"), ("mpg", "num_minutes"), ("fg_pct", "fg_pct"),
                 ("fg3_pct", "fg3_pct"), ("ft_pct", "ft_pct"))


def compare_players(player_games: DataFrame, players: DataFrame,
                    ids: Sequence[int]) -> DataFrame:
    """Career averages of chosen players side by side, one row per (stat, player)."""
    rows = player_games.where(F.col("person_id").isin(list(ids)))
    agg = rows.groupBy("person_id").agg(
        *[(exact_avg(src) if src in ("num_minutes", "fg_pct", "fg3_pct", "ft_pct") else F.avg(src))
          .alias(stat) for stat, src in COMPARE_STATS],
        F.count(F.lit(1)).alias("gp"), F.sum("points").alias("total_pts"))
    stats = [s for s, _ in COMPARE_STATS] + ["gp", "total_pts"]
    long = long_form(agg, ["person_id"], [(s, F.col(s)) for s in stats])
    names = players.select("person_id", player_name().alias("player"))
    return long.join(names, "person_id", "left").select(
        "stat", "person_id", "player", rounded(F.col("value"), 4).alias("value"))


def career_milestones(player_games: DataFrame, games: DataFrame,
                      thresholds: Sequence[int] = POINT_MILESTONES) -> DataFrame:
    """First game where running career points pass each threshold, and the first
    triple-double.  Running sums are taken month by month, so no career is sorted in one
    task; one aggregation then picks every milestone with ``min_by`` over the sequence."""
    rows = player_games.join(games.select("game_id", "game_date"), "game_id")
    tens = sum((F.coalesce(F.col(m), F.lit(0)) >= DOUBLE_DIGITS).cast("int")
               for m in TRIPLE_DOUBLE_MEASURES)
    rows = rows.select("person_id", "game_id", "game_date", "points",
                       (tens >= 3).alias("triple_double"))
    rows = running_sums(
        rows, ["person_id"], F.trunc("game_date", "month"), [ascending("game_date"), ascending("game_id")],
        {"running_points": F.col("points").cast("bigint"), "seq": F.lit(1)})
    hit = F.struct("game_id", "game_date", "running_points")
    marks = [(f"points_{n}", F.col("running_points") >= n) for n in thresholds]
    marks.append(("triple_double", F.col("triple_double")))
    agg = rows.groupBy("person_id").agg(*[
        F.min_by(hit, F.when(cond, F.col("seq"))).alias(name) for name, cond in marks])
    pairs = [F.struct(F.lit(name).alias("milestone"), F.col(name).alias("hit"))
             for name, _ in marks]
    long = agg.select("person_id", F.inline(F.array(*pairs))).where(F.col("hit").isNotNull())
    return long.select("person_id", "milestone", "hit.game_id", "hit.game_date",
                       "hit.running_points")


def _season_ppg(player_games: DataFrame, games: DataFrame) -> DataFrame:
    rows = with_game(player_games, games).where(
        F.col("season_year").isNotNull() & F.col("points").isNotNull())
    return rows


def player_vs_position(player_games: DataFrame, players: DataFrame,
                       games: DataFrame) -> DataFrame:
    """Each player's season scoring against the average of same-position players."""
    rows = _season_ppg(player_games, games).join(
        players.select("person_id", position_code().alias("position")), "person_id")
    per = rows.groupBy("person_id", "season_year", "position").agg(
        F.avg("points").alias("ppg_raw"), F.count(F.lit(1)).alias("gp"))
    pos = per.groupBy("position", "season_year").agg(F.avg("ppg_raw").alias("pos_raw"))
    out = per.join(pos, ["position", "season_year"])
    return out.select("person_id", "season_year", "position", "gp",
                      snapped(F.col("ppg_raw"), 3).alias("ppg"),
                      snapped(F.col("pos_raw"), 3).alias("pos_avg"),
                      snapped(F.col("ppg_raw") - F.col("pos_raw"), 3).alias("diff"))


def era_relative(player_games: DataFrame, games: DataFrame) -> DataFrame:
    """Player season scoring relative to the league that season, by career year."""
    rows = _season_ppg(player_games, games)
    per = rows.groupBy("person_id", "season_year").agg(
        F.avg("points").alias("ppg_raw"), F.sum("points").alias("points"), F.count("points").alias("games"))
    league = per.groupBy("season_year").agg((F.sum("points") / F.sum("games")).alias("league_raw"))
    w = Window.partitionBy("person_id").orderBy("season_year")
    out = per.join(league, "season_year").withColumn(
        "career_year", F.dense_rank().over(w).cast("int"))
    return out.select("person_id", "season_year", "career_year",
                      snapped(F.col("ppg_raw"), 3).alias("ppg"),
                      snapped(F.col("league_raw"), 3).alias("league_ppg"),
                      snapped(F.when(F.col("league_raw") != 0,
                                     F.col("ppg_raw") / F.col("league_raw")), 4).alias("ratio"))


def teammate_pairs(player_games: DataFrame, min_games: int = 1) -> DataFrame:
    """Pairs of players who appeared together for the same team in the same game.

    A team's players of a game are one roster, which gives each pair once; pairs are
    partly counted before the shuffle on the pair.  A person has one line per game, so
    a row count is the number of distinct shared games.
    """
    rosters = player_games.where(F.col("num_minutes").isNotNull()).groupBy("game_id", "team_id").agg(
        F.array_sort(F.collect_set("person_id")).alias("roster"))
    pairs = rosters.select("game_id", "roster", F.posexplode("roster").alias("at", "person_a")).select(
        "game_id", "person_a", F.explode(F.slice("roster", F.col("at") + 2, F.size("roster"))).alias("person_b"))
    agg = pairs.groupBy("person_a", "person_b").agg(
        F.count(F.lit(1)).alias("games"), F.min("game_id").alias("first_game"),
        F.max("game_id").alias("last_game"))
    return agg.where(F.col("games") >= min_games)


def season_ranks(player_games: DataFrame, games: DataFrame) -> DataFrame:
    """Players ranked within each season by total points (1, 1, 3 on ties)."""
    rows = with_game(player_games, games).where(F.col("season_year").isNotNull())
    per = rows.groupBy("season_year", "person_id").agg(
        F.sum("points").cast("bigint").alias("points"), F.count("points").alias("games"))
    per = per.where(F.col("games") >= 1)
    # Blocks of ten points, from the highest total down.
    ranked = with_rows_before(per, "season_year", "points", -F.floor(F.col("points") / 10),
                              "above", descending=True)
    return ranked.select(*per.columns, (F.col("above") + 1).cast("int").alias("pts_rank"))


def approx_active_players(player_games: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct players who appeared per season, counted exactly in two steps.

    Rows are first summed up per (season, person), partly before the shuffle, so the
    second step meets one row per player and no season gathers its raw rows.
    """
    rows = with_game(player_games, games).where(
        F.col("season_year").isNotNull() & F.col("num_minutes").isNotNull())
    per_player = rows.groupBy("season_year", "person_id").agg(F.count(F.lit(1)).alias("n"))
    return per_player.groupBy("season_year").agg(
        F.count("person_id").cast("bigint").alias("players_approx"), F.sum("n").alias("rows"))


def team_contributions(player_games: DataFrame, players: DataFrame,
                       games: DataFrame) -> DataFrame:
    """Each scorer's share of the team's season points."""
    rows = with_game(player_games, games).where(F.col("season_year").isNotNull())
    rows = rows.join(players.select("person_id", player_name().alias("player")), "person_id")
    per = rows.groupBy("team_id", "season_year", "person_id", "player").agg(
        F.sum("points").cast("bigint").alias("pts"),
        rounded(exact_sum("num_minutes"), 2).alias("minutes"), F.count(F.lit(1)).alias("gp"))
    per = per.where(F.col("pts") > 0)
    team_total = per.groupBy("team_id", "season_year").agg(F.sum("pts").alias("team_pts"))
    out = per.join(team_total, ["team_id", "season_year"])
    return out.select("team_id", "season_year", "person_id", "player", "pts", "minutes", "gp",
                      rounded(F.col("pts") / F.col("team_pts"), 4).alias("share"))


def player_box_by_game(player_games: DataFrame, players: DataFrame) -> DataFrame:
    """Box score of every game: each line with side, starters first, by minutes."""
    rows = player_games.join(players.select("person_id", player_name().alias("player")),
                             "person_id", "left")
    w = Window.partitionBy("game_id", "team_id").orderBy(
        F.col("starting_position").isNull().asc(), descending("num_minutes"),
        ascending("person_id"))
    side = F.when(F.col("is_home"), "home").when(~F.col("is_home"), "away")
    return rows.select("game_id", "person_id", "team_id", side.alias("side"), "player",
                       F.row_number().over(w).cast("int").alias("line_order"), "num_minutes",
                       "points", "reb", "assists", "plus_minus")


def iron_man_share(player_games: DataFrame, games: DataFrame, threshold: int = 75,
                   min_players: int = 100) -> DataFrame:
    """Per regular season, the share of players with at least ``threshold`` games."""
    rows = with_game(player_games, games, ("season_year", "season_type")).where(
        (F.col("season_type") == "Regular") & F.col("season_year").isNotNull())
    gp = rows.groupBy("season_year", "person_id").agg(F.count(F.lit(1)).alias("gp"))
    agg = gp.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("players"), count_true(F.col("gp") >= threshold).alias("iron"))
    agg = agg.where(F.col("players") > min_players)
    return agg.select("season_year", rounded(F.col("iron") / F.col("players"), 4)
                      .alias("pct_75plus"), "players")


def name_key() -> Column:
    """Lower-case full name, surrounding white space removed, inner runs collapsed."""
    full = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return F.lower(strip_ws(F.regexp_replace(full, r"\s+", " ")))


def duplicate_player_names(players: DataFrame) -> DataFrame:
    """Names held by more than one person id (join on ids, never on names)."""
    rows = players.select(name_key().alias("name_key"), "person_id").where(
        F.col("name_key").isNotNull())
    agg = rows.groupBy("name_key").agg(F.countDistinct("person_id").alias("persons"),
                                       F.array_sort(F.collect_set("person_id")).alias("person_ids"))
    return agg.where(F.col("persons") >= 2)

"""Warehouse build: raw text feeds -> typed, de-duplicated star schema.

One pure function per table.  Each reads only the columns it needs, types the
text with the ``functions.parse`` expressions, normalises the game key, and
removes repeats with a total order so a rebuild always yields the same rows.
Facts keyed by game are de-duplicated with ``keep_best`` (map-side
WindowGroupLimit, then one shuffle on the key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import calendar as cal
from courtside.functions import clock
from courtside.functions.parse import (
    blank_to_null, date_prefix, flag, game_key, inverse, is_overlong_key, number,
    strict_date, strip_ws, timestamp_text, to_int, zero_to_null,
)
from courtside.operators.dedup import ascending, descending, keep_best

# ---------------------------------------------------------------- dimensions

PLAYER_INT_COLUMNS = ("height_inches", "body_weight_lbs", "draft_year", "draft_round",
                      "draft_number", "from_year", "to_year")

PLAYER_COLUMNS = ("person_id", "first_name", "last_name", "birth_date", "school", "country",
                  "height_inches", "body_weight_lbs", "jersey", "is_guard", "is_forward",
                  "is_center", "draft_year", "draft_round", "draft_number", "from_year", "to_year")


def build_players(players: DataFrame) -> DataFrame:
    """Typed player dimension, one row per raw row."""
    ints = {c: to_int(c).alias(c) for c in PLAYER_INT_COLUMNS}
    cols = {
        "person_id": F.col("person_id").cast("bigint"),
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "birth_date": date_prefix("birth_date"),
        "school": blank_to_null("school"),
        "country": blank_to_null("country"),
        "jersey": F.col("jersey"),
        "is_guard": flag("guard"),
        "is_forward": flag("forward"),
        "is_center": flag("center"),
        **ints,
    }
    return players.select(*[cols[c].alias(c) for c in PLAYER_COLUMNS])


FRANCHISE_COLUMNS = ("team_id", "season_founded", "season_active_till", "team_city",
                     "team_name", "team_abbrev", "league")


def build_franchises(franchises: DataFrame) -> DataFrame:
    """Team-history dimension: distinct rows with trimmed codes; id and founding year required."""
    return (franchises
            .where(F.col("team_id").isNotNull() & F.col("season_founded").isNotNull())
            .select("team_id", "season_founded", "season_active_till", "team_city", "team_name",
                    strip_ws("team_abbrev").alias("team_abbrev"), "league")
            .distinct())


def team_current(franchise_rows: DataFrame) -> DataFrame:
    """Latest history row per team: open-ended first, then the latest end, the latest
    founding, then the smallest names."""
    return keep_best(franchise_rows, ["team_id"], [
        F.col("season_active_till").isNull().desc(),
        descending("season_active_till"),
        descending("season_founded"),
        ascending("team_city"), ascending("team_name"), ascending("team_abbrev"),
        ascending("league"),
    ])


def full_team_name(city: str = "team_city", name: str = "team_name") -> F.Column:
    """'City Name', NULL when either part is NULL."""
    return F.concat(F.col(city), F.lit(" "), F.col(name))


def build_arenas(games: DataFrame) -> DataFrame:
    """Arena dimension: per arena id the most frequent (name, city, state) combination."""
    combos = (games.where(F.col("arena_id") > 0)
              .groupBy("arena_id", "arena_name", "arena_city", "arena_state").count())
    best = keep_best(combos, ["arena_id"], [
        F.col("count").desc(), ascending("arena_name"), ascending("arena_city"),
        ascending("arena_state")], tiebreak_rest=False)
    return best.select(F.col("arena_id").cast("bigint"), "arena_name", "arena_city", "arena_state")


def build_dates(games: DataFrame) -> DataFrame:
    """Calendar rows for the dates on which games were played."""
    d = F.col("game_date")
    dates = games.select(strict_date("game_date").alias("game_date")).where(d.isNotNull()).distinct()
    return dates.select(
        d, cal.season_label(d).alias("season_year"), cal.season_start(d).alias("season_start"),
        cal.is_regular_season_month(d).alias("is_regular_season"),
        cal.is_playoff_month(d).alias("is_playoffs"),
        cal.day_name(d).alias("day_name"), F.month(d).alias("month"), F.year(d).alias("year"))


# ------------------------------------------------------------------- games

GAME_COLUMNS = ("game_id", "game_date", "game_datetime_est", "season_year", "season_type",
                "game_type", "home_team_id", "away_team_id", "home_score", "away_score", "winner",
                "arena_id", "attendance", "odds_home", "odds_away")
# Kept in the stored game table for venue and header reports.
GAME_EXTRA_COLUMNS = ("arena_name", "arena_city", "arena_state", "game_subtype", "game_label",
                      "game_sub_label", "series_game_number", "officials")


def season_type(game_type: F.Column) -> F.Column:
    """Season type from free game-type text; the first matching pattern wins."""
    t = F.lower(game_type)
    return (F.when(t.contains("playoff"), "Playoffs")
            .when(t.contains("preseason"), "Preseason")
            .when(t.contains("cup"), "Cup")
            .otherwise("Regular"))


def game_index_rows(game_index: DataFrame) -> DataFrame:
    """Season and closing odds per game key; a repeated key keeps its largest odds."""
    idx = game_index.select(
        game_key("game_id").alias("game_id"), "season_year",
        number("odds_home").alias("odds_home"), number("odds_away").alias("odds_away"))
    return keep_best(idx, ["game_id"], [descending("odds_home"), descending("odds_away")])


def rejected_games(games: DataFrame) -> DataFrame:
    """Games rows whose id is longer than a game key: kept aside, never truncated."""
    return games.where(is_overlong_key("game_id"))


def build_games_full(games: DataFrame, game_index: DataFrame) -> DataFrame:
    """Game fact with the venue and label columns the reports need."""
    g = games.where(~is_overlong_key("game_id")).select(
        game_key("game_id").alias("game_id"),
        strict_date("game_date").alias("game_date"),
        timestamp_text("game_datetime_est").alias("game_datetime_est"),
        season_type(F.col("game_type")).alias("season_type"),
        "game_type",
        F.col("home_team_id").cast("bigint"), F.col("away_team_id").cast("bigint"),
        F.col("home_score").cast("int"), F.col("away_score").cast("int"),
        F.col("winner").cast("bigint"), F.col("arena_id").cast("bigint"),
        F.col("attendance").cast("int"),
        *GAME_EXTRA_COLUMNS)
    # The index holds one row per game after keep_best, so the left join keeps the row count.
    joined = g.join(game_index_rows(game_index), "game_id", "left")
    return joined.select(*GAME_COLUMNS, *GAME_EXTRA_COLUMNS)


def build_games(games: DataFrame, game_index: DataFrame) -> DataFrame:
    return build_games_full(games, game_index).select(*GAME_COLUMNS)


def build_game_officials(games: DataFrame) -> DataFrame:
    """Bridge rows (game, official) from each game's comma-separated list."""
    rows = games.where(~is_overlong_key("game_id")).select(
        game_key("game_id").alias("game_id"),
        F.explode(F.split(F.col("officials"), ",")).alias("official_name"))
    name = strip_ws("official_name")
    return rows.select("game_id", name.alias("official_name")).where(
        F.col("official_name") != "").distinct()


SCHEDULE_COLUMNS = ("game_id", "game_datetime_est", "season_year", "home_team_id", "away_team_id",
                    "arena_name", "arena_city", "arena_state", "week_number", "series_game_number")


def build_scheduled_games(schedule: DataFrame, games: DataFrame) -> DataFrame:
    """Announced games not yet played: both season files, one row per key."""
    played = games.where(~is_overlong_key("game_id")).select(game_key("game_id").alias("game_id"))
    rows = schedule.select(
        game_key("game_id").alias("game_id"),
        timestamp_text("game_datetime_est").alias("game_datetime_est"),
        F.col("season_file").alias("season_year"),
        F.col("home_team_id").cast("bigint"), F.col("away_team_id").cast("bigint"),
        "arena_name", "arena_city", "arena_state",
        to_int("week_number").alias("week_number"),
        to_int("series_game_number").alias("series_game_number"))
    unplayed = rows.join(played, "game_id", "left_anti")
    best = keep_best(unplayed, ["game_id"], [descending("season_year"),
                                             descending("game_datetime_est")])
    return best.select(*SCHEDULE_COLUMNS)


# -------------------------------------------------------------- team games

TEAM_INT_COLUMNS = ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
                    "ast", "stl", "blk", "tov", "pf", "plus_minus", "bench_points",
                    "biggest_lead", "lead_changes", "times_tied")
TEAM_DOUBLE_COLUMNS = ("off_rating", "def_rating", "net_rating", "pace")
TEAM_GAME_COLUMNS = ("game_id", "team_id", "season_year", "team_abbreviation", "is_home", "wl",
                     "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
                     "ast", "stl", "blk", "tov", "pf", "plus_minus", "off_rating", "def_rating",
                     "net_rating", "pace", "bench_points", "biggest_lead", "lead_changes",
                     "times_tied", "coach_id")


def build_team_game_stats(team_box: DataFrame) -> DataFrame:
    """Team-game fact: typed measures, one row per (game, team), the largest pts kept."""
    cols = {
        "game_id": game_key("game_id"),
        "team_id": F.col("team_id").cast("bigint"),
        "season_year": F.col("season_year"),
        "team_abbreviation": strip_ws("team_abbreviation"),
        "is_home": flag("is_home"),
        "wl": F.col("wl"),
        "coach_id": F.col("coach_id").cast("bigint"),
        **{c: to_int(c) for c in TEAM_INT_COLUMNS},
        **{c: number(c) for c in TEAM_DOUBLE_COLUMNS},
    }
    typed = team_box.select(*[cols[c].alias(c) for c in TEAM_GAME_COLUMNS])
    return keep_best(typed, ["game_id", "team_id"], [descending("pts")])


PERIOD_MEASURES = ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "reb", "ast", "stl", "tov",
                   "plus_minus")
PERIOD_COLUMNS = ("game_id", "team_id", "period", "wl", *PERIOD_MEASURES)
PERIODS = (1, 2, 3, 4)


def build_team_game_periods(team_box: DataFrame) -> DataFrame:
    """Wide q1..q4 blocks -> one row per (game, team, period), in a single scan.

    The four period structs are built per row and exploded with ``inline``;
    periods whose points are NULL give no row.
    """
    blocks = [F.struct(F.lit(p).alias("period"), F.col(f"q{p}_wl").alias("wl"),
                       *[to_int(f"q{p}_{m}").alias(m) for m in PERIOD_MEASURES])
              for p in PERIODS]
    long = team_box.select(game_key("game_id").alias("game_id"),
                           F.col("team_id").cast("bigint").alias("team_id"),
                           F.inline(F.array(*blocks)))
    long = long.where(F.col("pts").isNotNull()).select(*PERIOD_COLUMNS)
    return keep_best(long, ["game_id", "team_id", "period"], [descending("pts")])


# ------------------------------------------------------------ player games

PLAYER_GAME_COLUMNS = ("game_id", "person_id", "team_id", "opponent_team_id", "is_home", "is_win",
                       "starting_position", "comment", "num_minutes", "points", "assists",
                       "blocks", "steals", "turnovers", "fga", "fgm", "fg3a", "fg3m", "fta", "ftm",
                       "oreb", "dreb", "reb", "fouls", "plus_minus", "fg_pct", "fg3_pct", "ft_pct",
                       "off_rating", "def_rating", "usg_pct", "ts_pct", "pie")


def build_player_game_stats(player_box: DataFrame) -> DataFrame:
    """Player-game fact: one line per (game, person), the row with most points kept."""
    renamed = {
        "game_id": game_key("game_id"),
        "is_home": flag("home"),
        "is_win": flag("win"),
        "starting_position": blank_to_null("starting_position"),
    }
    typed = player_box.select(*[(renamed[c] if c in renamed else F.col(c)).alias(c)
                                for c in PLAYER_GAME_COLUMNS])
    return keep_best(typed, ["game_id", "person_id"], [descending("points")])


# ------------------------------------------------------------------ events

EVENT_COLUMNS = ("game_id", "action_number", "period", "clock", "seconds_elapsed", "team_id",
                 "person_id", "team_tri_code", "player_name", "action_type", "subtype",
                 "description", "is_field_goal", "shot_value", "shot_distance", "shot_result",
                 "x_legacy", "y_legacy", "location", "score_home", "score_away",
                 "video_available", "game_date", "time_actual")


def type_events(play_by_play: DataFrame) -> DataFrame:
    """Typed event rows (repeats still present)."""
    period = F.col("period").cast("int")
    cols = {
        "game_id": game_key("game_id"),
        "action_number": F.col("action_number").cast("int"),
        "period": period,
        "seconds_elapsed": clock.seconds_elapsed(period, F.col("clock")),
        "team_id": zero_to_null(F.col("team_id").cast("bigint")),
        "person_id": zero_to_null(F.col("person_id").cast("bigint")),
        "is_field_goal": flag("is_field_goal"),
        "shot_value": F.col("shot_value").cast("int"),
        "shot_distance": F.col("shot_distance").cast("double"),
        "x_legacy": F.col("x_legacy").cast("int"),
        "y_legacy": F.col("y_legacy").cast("int"),
        "score_home": F.col("score_home").cast("int"),
        "score_away": F.col("score_away").cast("int"),
        "video_available": flag("video_available"),
        "game_date": strict_date("game_date"),
        "time_actual": F.col("time_actual").cast("timestamp"),
    }
    return (play_by_play.where(F.col("action_number").isNotNull())
            .select(*[(cols[c] if c in cols else F.col(c)).alias(c) for c in EVENT_COLUMNS]))


def build_play_by_play(play_by_play: DataFrame) -> DataFrame:
    """Event fact: one row per (game, action number).

    Exact repeats collapse; of a repeat with a corrected description one row is
    kept, chosen by a total order so reruns agree.  Events are distributed once, by
    sampled ranges of game ids, which serves de-duplication and sorting alike: a written
    file holds the games of one range, so per-game reads skip the other files.
    """
    ranged = type_events(play_by_play).repartitionByRange("game_id")
    return keep_best(ranged, ["game_id", "action_number"], []).sortWithinPartitions("game_id", "action_number")


# -------------------------------------------------------------------- odds

ODDS_COLUMNS = ("game_id", "odds_date", "is_open", "snapshot_date", "last_fetched", "decimal_home",
                "decimal_away", "moneyline_home", "moneyline_away", "implied_home",
                "implied_away", "source_url")


def build_odds_snapshots(game_odds: DataFrame) -> DataFrame:
    """Latest fetch per (game, snapshot date) with implied probabilities."""
    rows = game_odds.where(F.col("odds_date").isNotNull()).select(
        game_key("game_id").alias("game_id"), "odds_date",
        timestamp_text("last_fetched").alias("last_fetched"),
        F.col("decimal_home").cast("double"), F.col("decimal_away").cast("double"),
        F.col("moneyline_home").cast("int"), F.col("moneyline_away").cast("int"), "source_url")
    best = keep_best(rows, ["game_id", "odds_date"], [descending("last_fetched")])
    return best.select(
        "game_id", "odds_date", (F.col("odds_date") == "open").alias("is_open"),
        F.when(F.col("odds_date") != "open", date_prefix("odds_date")).alias("snapshot_date"),
        "last_fetched", "decimal_home", "decimal_away", "moneyline_home", "moneyline_away",
        inverse("decimal_home").alias("implied_home"), inverse("decimal_away").alias("implied_away"),
        "source_url")


MAIN_LINE_NUMBERS = ("team1_moneyline", "team2_moneyline", "team1_spread", "team1_spread_odds",
                     "team2_spread", "team2_spread_odds", "over_total", "over_total_odds",
                     "under_total", "under_total_odds")
MAIN_LINE_COLUMNS = ("game_link", "snapshot_ts", "team1_name", "team2_name", "team1_id", "team2_id",
                     "is_preseason", *MAIN_LINE_NUMBERS)


def build_main_lines(main_lines: DataFrame, current_teams: DataFrame) -> DataFrame:
    """One main line per game link (latest snapshot), both team names resolved to ids.

    Names resolve by exact full-name match against the current franchise rows;
    an unmatched name keeps a NULL id and the row stays.
    """
    ranked = main_lines.withColumn("snapshot_ts", timestamp_text("snapshot_time"))
    latest = keep_best(ranked, ["game_link"], [descending("snapshot_ts")])
    latest = latest.select(
        "game_link", "snapshot_ts",
        F.col("team1").alias("team1_name"), F.col("team2").alias("team2_name"),
        (F.col("source") == "preseason").alias("is_preseason"),
        *[number(c).alias(c) for c in MAIN_LINE_NUMBERS])
    # One id per full name (the smallest, should two teams ever share a name).
    names = (current_teams.select(full_team_name().alias("full_name"), "team_id")
             .where(F.col("full_name").isNotNull())
             .groupBy("full_name").agg(F.min("team_id").alias("team_id")))
    t1 = names.select(F.col("full_name").alias("team1_name"), F.col("team_id").alias("team1_id"))
    t2 = names.select(F.col("full_name").alias("team2_name"), F.col("team_id").alias("team2_id"))
    out = latest.join(t1, "team1_name", "left").join(t2, "team2_name", "left")
    return out.select(*MAIN_LINE_COLUMNS)


def build_market_odds(market_odds: DataFrame) -> DataFrame:
    """Detailed market quotes of both sources, every valid row kept (no key)."""
    rows = market_odds.select(
        "market", "selection", F.col("odds").cast("double"), "matchup",
        timestamp_text("snapshot_time").alias("snapshot_ts"),
        (F.col("source") == "preseason").alias("is_preseason"))
    return rows.where(F.col("matchup").isNotNull() & F.col("snapshot_ts").isNotNull())

"""Runnable jobs: one function of ``(spark, source_dir)`` per report or build.

Each job reads the raw feeds under ``source_dir`` (``<table>.parquet``), builds
the warehouse tables it needs lazily and returns the result DataFrame.  Report
parameters keep their documented defaults; where a report needs a choice (two
teams to compare, a calendar day) the job derives it from the data with a small
aggregate.  Call the ``plans`` functions directly for other values.

Jobs that write (builds, exports, streams) put their output under
``output_root(spark)``: the session's ``spark.checkpoint.dir`` when set, else
the SQL warehouse folder, in a sub-folder named after the source folder.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans import (archive, chat, events, forecast, lineups, odds, officials, periods,
                             player_markets, players, possessions, projection, quality, schedule, shots, similarity,
                             standings, stays, teams, venues)
from courtside.plans import build as builder
from courtside.plans.tables import Tables
from courtside.sources import box_files, profile
from courtside.sources.raw import RAW_TABLES, raw_path
from courtside.sources.snapshots import write_snapshot
from courtside.streaming import events as stream


def output_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([builder.output_root(spark), "courtside", tag, *parts])


# ------------------------------------------------------------------ builds

def _build(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return builder.build_one(spark, source_dir, name, output_dir(spark, source_dir, "warehouse"))


def build_players(spark, source_dir):
    return _build(spark, source_dir, "build_players")


def build_franchises(spark, source_dir):
    return _build(spark, source_dir, "build_franchises")


def team_current(spark, source_dir):
    return _build(spark, source_dir, "team_current")


def build_arenas(spark, source_dir):
    return _build(spark, source_dir, "build_arenas")


def build_dates(spark, source_dir):
    return _build(spark, source_dir, "build_dates")


def build_games(spark, source_dir):
    out = output_dir(spark, source_dir, "warehouse")
    builder.write_rejected_games(spark, source_dir, out)
    from courtside.plans.warehouse import GAME_COLUMNS
    return _build(spark, source_dir, "build_games").select(*GAME_COLUMNS)


def build_game_officials(spark, source_dir):
    return _build(spark, source_dir, "build_game_officials")


def build_scheduled_games(spark, source_dir):
    return _build(spark, source_dir, "build_scheduled_games")


def build_team_game_stats(spark, source_dir):
    return _build(spark, source_dir, "build_team_game_stats")


def build_team_game_periods(spark, source_dir):
    return _build(spark, source_dir, "build_team_game_periods")


def build_player_game_stats(spark, source_dir):
    return _build(spark, source_dir, "build_player_game_stats")


def build_play_by_play(spark, source_dir):
    return _build(spark, source_dir, "build_play_by_play")


def build_odds_snapshots(spark, source_dir):
    return _build(spark, source_dir, "build_odds_snapshots")


def build_main_lines(spark, source_dir):
    return _build(spark, source_dir, "build_main_lines")


def build_market_odds(spark, source_dir):
    return _build(spark, source_dir, "build_market_odds")


def build_warehouse(spark, source_dir):
    return builder.build_warehouse(spark, source_dir, output_dir(spark, source_dir, "warehouse"))


def integrity_report(spark, source_dir):
    t = Tables(spark, source_dir)
    return quality.integrity_report(t.events_for(), t.player_games, t.team_games, t.games,
                                    t.players)


# --------------------------------------------------------------- streaming

def stream_play_by_play_ingest(spark, source_dir):
    feed = stream.event_stream(spark, raw_path(source_dir, "play_by_play"))
    table = output_dir(spark, source_dir, "stream", "ingested_events")
    stream.ingest_events(feed, table, output_dir(spark, source_dir, "stream", "ingest_state")).awaitTermination()
    return stream.ingested_events(Tables(spark, source_dir).raw("play_by_play"), table)


def stream_hourly_action_counts(spark, source_dir):
    feed = stream.event_stream(spark, raw_path(source_dir, "play_by_play"))
    table = output_dir(spark, source_dir, "stream", "hourly_actions")
    stream.count_hourly_actions(feed, table, output_dir(spark, source_dir, "stream", "hourly_state")).awaitTermination()
    return stream.hourly_action_counts(Tables(spark, source_dir).raw("play_by_play"), table)


# ---------------------------------------------------------------- catalogue

def table_profile(spark, source_dir):
    t = Tables(spark, source_dir)
    return profile.table_profile(spark, {n: t.raw(n) for n in RAW_TABLES})


def data_freshness(spark, source_dir):
    return profile.data_freshness(spark, {n: raw_path(source_dir, n) for n in ("games", "play_by_play")})


def standardize_column_names(spark, source_dir):
    t = Tables(spark, source_dir)
    return box_files.header_fields(t.raw("csv_lines"), t.raw("name_dictionary"))


def load_box_score_files(spark, source_dir):
    t = Tables(spark, source_dir)
    matched = box_files.match_lines(t.raw("csv_lines"), t.raw("name_dictionary"))
    out = output_dir(spark, source_dir, "box_files")
    write_snapshot(box_files.rejected_lines(matched), f"{out}/rejected")
    return write_snapshot(box_files.loaded_box_scores(matched), f"{out}/loaded")


def mojibake_report(spark, source_dir):
    t = Tables(spark, source_dir)
    return quality.mojibake_report({n: t.raw(n) for n in ("players", "franchises", "games")},
                                   quality.MOJIBAKE_COLUMNS)


def source_coverage(spark, source_dir):
    t = Tables(spark, source_dir)
    return quality.source_coverage({n: t.raw(n) for n in (
        "games", "team_box", "player_box", "play_by_play", "game_odds")})


def rejected_games(spark, source_dir):
    return quality.rejected_games(Tables(spark, source_dir).raw("games"))


def duplicate_player_names(spark, source_dir):
    return players.duplicate_player_names(Tables(spark, source_dir).raw("players"))


# -------------------------------------------------------------------- games

def game_header(spark, source_dir):
    t = Tables(spark, source_dir)
    return schedule.game_header(t.games_full, t.team_current, t.game_officials)


def league_kpis(spark, source_dir):
    t = Tables(spark, source_dir)
    return schedule.league_kpis(t.games, t.players, t.franchises, t.events_for())


def back_to_backs(spark, source_dir):
    return schedule.back_to_backs(Tables(spark, source_dir).games)


def monthly_record(spark, source_dir):
    return schedule.monthly_record(Tables(spark, source_dir).games)


def team_game_log(spark, source_dir):
    return schedule.team_game_log(Tables(spark, source_dir).games)


def schedule_density(spark, source_dir):
    return schedule.schedule_density(Tables(spark, source_dir).games)


def travel_distance(spark, source_dir):
    """Miles between consecutive venues, measured with the table of arena locations."""
    t = Tables(spark, source_dir)
    places = t.raw("arena_locations").select(
        "arena_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return schedule.travel_distance(t.games, places)


# Stands for the latest game's date where there are no games.
NO_GAMES = date(1900, 1, 1)


def latest_game_date(games: DataFrame):
    return games.agg(F.max("game_date")).first()[0]


def on_this_day(spark, source_dir):
    """Games on the calendar day of the latest game."""
    g = Tables(spark, source_dir).games
    d = latest_game_date(g) or NO_GAMES
    return schedule.on_this_day(g, d.month, d.day)


def upcoming_games(spark, source_dir):
    """Announced games from the day after the latest played game."""
    t = Tables(spark, source_dir)
    d = latest_game_date(t.games) or NO_GAMES
    return schedule.upcoming_games(t.scheduled_games, datetime(d.year, d.month, d.day))


def busiest_teams(games: DataFrame):
    """The latest season with decided games and its two teams with the most games (null where missing)."""
    from courtside.plans.common import both_sides
    g = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                    & F.col("season_year").isNotNull())
    season = g.agg(F.max("season_year")).first()[0]
    top = (both_sides(g.where(F.col("season_year") == season)).groupBy("team_id").count()
           .orderBy(F.desc("count"), "team_id").limit(2).collect())
    return season, ([r.team_id for r in top] + [None, None])[:2]


def common_opponents(spark, source_dir):
    g = Tables(spark, source_dir).games
    season, (a, b) = busiest_teams(g)
    return schedule.common_opponents(g, a, b, season)


# ------------------------------------------------------------------ venues

def arena_games(spark, source_dir):
    t = Tables(spark, source_dir)
    return venues.arena_games(t.arenas, t.games)


def multi_tenant_arenas(spark, source_dir):
    t = Tables(spark, source_dir)
    return venues.multi_tenant_arenas(t.arenas, t.games)


def arena_attendance(spark, source_dir):
    t = Tables(spark, source_dir)
    return venues.arena_attendance(t.arenas, t.games)


# -------------------------------------------------------------------- teams

def scoring_by_season(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.scoring_by_season(t.team_games, t.games)


def attempts_by_season(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.attempts_by_season(t.team_games, t.games)


def pace_vs_rating(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.pace_vs_rating(t.team_games, t.games, t.team_current)


def season_trends(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.season_trends(t.team_games, t.games)


def scoring_inflation_yoy(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.scoring_inflation_yoy(t.team_games, t.games)


def team_season_totals(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.team_season_totals(t.team_games, t.games)


def off_rating_leaders(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.off_rating_leaders(t.team_games, t.games, t.team_current)


def rolling_seasons(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.rolling_seasons(t.team_games, t.games)


def column_coverage_by_season(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.column_coverage_by_season(t.team_games, t.games)


def coach_summary(spark, source_dir):
    t = Tables(spark, source_dir)
    return teams.coach_summary(t.team_games, t.games)


def compare_teams(spark, source_dir):
    """The two teams with the most games in the latest season, side by side."""
    t = Tables(spark, source_dir)
    season, ids = busiest_teams(t.games)
    return teams.compare_teams(t.team_games, t.games, ids, season)


def conference_parity(spark, source_dir):
    """Net-rating gap between conferences; teams without one are left out."""
    t = Tables(spark, source_dir)
    conferences = (t.raw("team_conferences").where("conference is not null")
                   .groupBy("team_id").agg(F.max(F.trim("conference")).alias("group_name")))
    return teams.conference_parity(t.team_games, t.games, t.team_current, conferences)


# ------------------------------------------------------------------ periods

def period_profile(spark, source_dir):
    t = Tables(spark, source_dir)
    return periods.period_profile(t.team_periods, t.games)


def team_period_heatmap(spark, source_dir):
    t = Tables(spark, source_dir)
    return periods.team_period_heatmap(t.team_periods, t.games, t.team_current)


def best_period_teams(spark, source_dir):
    t = Tables(spark, source_dir)
    return periods.best_period_teams(t.team_periods, t.games, t.team_current)


def comeback_wins(spark, source_dir):
    t = Tables(spark, source_dir)
    return periods.comeback_wins(t.team_periods, t.team_games, t.games, t.team_current)


def game_period_scores(spark, source_dir):
    t = Tables(spark, source_dir)
    return periods.game_period_scores(t.team_periods, t.games)


def period_points_quantiles(spark, source_dir):
    return periods.period_points_quantiles(Tables(spark, source_dir).team_periods)


# ------------------------------------------------------------------ players

def player_bio(spark, source_dir):
    return players.player_bio(Tables(spark, source_dir).players)


def career_by_season(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.career_by_season(t.player_games, t.games)


def career_totals(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.career_totals(t.player_games, t.games)


def top_single_games(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.top_single_games(t.player_games, t.players, t.games)


def top_scorers(player_games: DataFrame, n: int = 2) -> list[int]:
    """The n players with the most career points."""
    rows = (player_games.groupBy("person_id").agg(F.sum("points").alias("p"))
            .orderBy(F.col("p").desc_nulls_last(), "person_id").limit(n).collect())
    return [r.person_id for r in rows]


def compare_players(spark, source_dir):
    """The two leading career scorers side by side."""
    t = Tables(spark, source_dir)
    return players.compare_players(t.player_games, t.players, top_scorers(t.player_games))


def career_milestones(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.career_milestones(t.player_games, t.games)


def player_vs_position(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.player_vs_position(t.player_games, t.players, t.games)


def era_relative(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.era_relative(t.player_games, t.games)


def teammate_pairs(spark, source_dir):
    return players.teammate_pairs(Tables(spark, source_dir).player_games)


def season_ranks(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.season_ranks(t.player_games, t.games)


def approx_active_players(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.approx_active_players(t.player_games, t.games)


def team_contributions(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.team_contributions(t.player_games, t.players, t.games)


def player_box_by_game(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.player_box_by_game(t.player_games, t.players)


def iron_man_share(spark, source_dir):
    t = Tables(spark, source_dir)
    return players.iron_man_share(t.player_games, t.games)


# ------------------------------------------------------------------- events

def action_distribution(spark, source_dir):
    return events.action_distribution(Tables(spark, source_dir).events_for("action_type"))


def margin_timeline(spark, source_dir):
    return events.margin_timeline(Tables(spark, source_dir).events_for(
        "period", "seconds_elapsed", "score_home", "score_away"))


def scoring_runs(spark, source_dir):
    return events.scoring_runs(Tables(spark, source_dir).events_for("score_home", "score_away"))


def empirical_win_probability(spark, source_dir):
    t = Tables(spark, source_dir)
    return events.empirical_win_probability(
        t.events_for("score_home", "score_away", "seconds_elapsed"), t.games)


def clutch_events(spark, source_dir):
    return events.clutch_events(Tables(spark, source_dir).events_for(
        "period", "seconds_elapsed", "team_id", "person_id", "action_type", "score_home",
        "score_away"))


def event_search(spark, source_dir):
    return events.event_search(Tables(spark, source_dir).events_for(*events.EVENT_BROWSER_COLUMNS))


def export_game_events(spark, source_dir):
    """Export the events of the two games with the most events."""
    ev = Tables(spark, source_dir).events_for(*events.EXPORT_COLUMNS)
    ids = [r.game_id for r in ev.groupBy("game_id").count()
           .orderBy(F.desc("count"), "game_id").limit(2).collect()]
    return events.export_game_events(ev, ids, output_dir(spark, source_dir, "exports", "events"))


def _court_tables(t: Tables):
    return (t.events_for("seconds_elapsed", "score_home", "score_away"), t.games, t.player_games,
            lineups.build_substitutions(t.raw("substitutions")))


def lineup_stints(spark, source_dir):
    return lineups.lineup_stints(*_court_tables(Tables(spark, source_dir)))


def player_on_off(spark, source_dir):
    return lineups.player_on_off(*_court_tables(Tables(spark, source_dir)))


# -------------------------------------------------------------------- shots

def shot_chart_points(spark, source_dir):
    return shots.shot_chart_points(Tables(spark, source_dir).events_for(*shots.SHOT_COLUMNS))


def shot_summary(spark, source_dir):
    t = Tables(spark, source_dir)
    return shots.shot_summary(t.events_for(*shots.SHOT_COLUMNS), t.games)


def shot_distance_histogram(spark, source_dir):
    return shots.shot_distance_histogram(
        Tables(spark, source_dir).events_for(*shots.SHOT_COLUMNS))


def shot_zone_breakdown(spark, source_dir):
    return shots.shot_zone_breakdown(Tables(spark, source_dir).events_for(*shots.SHOT_COLUMNS))


def zone_vs_league(spark, source_dir):
    t = Tables(spark, source_dir)
    return shots.zone_vs_league(t.events_for(*shots.SHOT_COLUMNS), t.games)


def zone_by_season(spark, source_dir):
    t = Tables(spark, source_dir)
    return shots.zone_by_season(t.events_for(*shots.SHOT_COLUMNS), t.games)


def shot_grid_heatmap(spark, source_dir):
    return shots.shot_grid_heatmap(Tables(spark, source_dir).events_for(*shots.SHOT_COLUMNS))


def shot_hexbin(spark, source_dir):
    return shots.shot_hexbin(Tables(spark, source_dir).events_for(*shots.SHOT_COLUMNS))


def shot_density_contours(spark, source_dir):
    return shots.shot_density_contours(
        Tables(spark, source_dir).events_for(*shots.SHOT_COLUMNS))


def three_point_splits(spark, source_dir):
    """Three-point splits of the player with the most three-point attempts."""
    t = Tables(spark, source_dir)
    totals = builder.stored(shots.three_point_totals(t.events_for(*shots.SHOT_COLUMNS)), "three-points")
    top = (totals.join(t.players.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
                       .select("person_id", "first_name", "last_name"), "person_id")
           .groupBy("first_name", "last_name").agg(F.sum("attempts").alias("n"))
           .orderBy(F.desc("n"), "first_name", "last_name").first())
    return shots.three_point_splits(totals, t.players, *(top[:2] if top else (None, None)))


# --------------------------------------------------------------------- odds

def odds_margin_fit(spark, source_dir):
    t = Tables(spark, source_dir)
    return odds.odds_margin_fit(t.odds, t.games)


def main_line_resolution(spark, source_dir):
    return odds.main_line_resolution(Tables(spark, source_dir).main_lines)


def market_diversity(spark, source_dir):
    return odds.market_diversity(Tables(spark, source_dir).market_odds)


def market_frequency(spark, source_dir):
    return odds.market_frequency(Tables(spark, source_dir).market_odds)


def odds_coverage_by_season(spark, source_dir):
    t = Tables(spark, source_dir)
    return odds.odds_coverage_by_season(t.odds, t.games)


def closing_line_value(spark, source_dir):
    t = Tables(spark, source_dir)
    return odds.closing_line_value(t.odds, t.games)


def line_movement(spark, source_dir):
    return odds.line_movement(Tables(spark, source_dir).odds)


def home_dog_roi(spark, source_dir):
    t = Tables(spark, source_dir)
    return odds.home_dog_roi(t.odds, t.games)


def favourite_record(spark, source_dir):
    t = Tables(spark, source_dir)
    return odds.favourite_record(t.odds, t.games)


def biggest_upsets(spark, source_dir):
    t = Tables(spark, source_dir)
    return odds.biggest_upsets(t.odds, t.games)


# ---------------------------------------------------------------- officials

def official_game_counts(spark, source_dir):
    return officials.official_game_counts(Tables(spark, source_dir).game_officials)


def official_pace(spark, source_dir):
    t = Tables(spark, source_dir)
    return officials.official_pace(t.game_officials, t.team_games)


def common_crews(spark, source_dir):
    return officials.common_crews(Tables(spark, source_dir).game_officials)


def official_team_affinity(spark, source_dir):
    t = Tables(spark, source_dir)
    return officials.official_team_affinity(t.game_officials, t.games)


# --------------------------------------------------------------------- chat

def chat_history_context(spark, source_dir):
    return chat.chat_history_context(Tables(spark, source_dir).raw("conversations"))


def chat_error_labels(spark, source_dir):
    return chat.chat_error_labels(Tables(spark, source_dir).raw("conversations"))


def text_policy_scan(spark, source_dir):
    return chat.text_policy_scan(Tables(spark, source_dir).raw("conversations"))


def message_entity_tags(spark, source_dir):
    t = Tables(spark, source_dir)
    return chat.message_entity_tags(t.raw("conversations"), t.players, t.team_current)


# ------------------------------------------------------- across the sources

def team_shot_diet(spark, source_dir):
    t = Tables(spark, source_dir)
    return shots.team_shot_diet(t.events_for(
        "team_id", "is_field_goal", "shot_value", "shot_result", "x_legacy", "y_legacy"), t.games)


def score_reconciliation(spark, source_dir):
    t = Tables(spark, source_dir)
    return quality.score_reconciliation(t.games, t.events_for("score_home", "score_away"),
                                        t.team_games, t.player_games)


def against_the_spread(spark, source_dir):
    t = Tables(spark, source_dir)
    return odds.against_the_spread(t.main_lines, t.games)


def schedule_forecast(spark, source_dir):
    t = Tables(spark, source_dir)
    return forecast.schedule_forecast(t.scheduled_games, t.games)


def similar_players(spark, source_dir):
    return similarity.similar_players(similarity.player_profiles(Tables(spark, source_dir).player_games))


def export_event_archive(spark, source_dir):
    t = Tables(spark, source_dir)
    return archive.export_event_archive(t.events, t.games, output_dir(spark, source_dir, "event_archive"))


# ------------------------------------------- possessions, stays and standings

def build_possessions(spark, source_dir):
    """Write the possession table and return it as stored."""
    t = Tables(spark, source_dir)
    found = possessions.build_possessions(t.events_for("period", "team_id", "action_type", "shot_result"))
    return write_snapshot(found, output_dir(spark, source_dir, "possessions"))


def win_probability_added(spark, source_dir):
    t = Tables(spark, source_dir)
    return events.win_probability_added(
        t.events_for("seconds_elapsed", "score_home", "score_away", "team_id", "person_id"), t.games)


def player_team_stays(spark, source_dir):
    t = Tables(spark, source_dir)
    return stays.player_team_stays(t.player_games, t.games)


def daily_standings(spark, source_dir):
    t = Tables(spark, source_dir)
    return standings.daily_standings(t.games, t.raw("team_conferences"))


def settle_player_markets(spark, source_dir):
    t = Tables(spark, source_dir)
    return player_markets.settle_player_markets(t.market_odds, t.team_current, t.games, t.player_games, t.players)


def season_projection(spark, source_dir):
    t = Tables(spark, source_dir)
    return projection.season_projection(t.scheduled_games, t.games, t.raw("team_conferences"))

"""Reference SQL (DuckDB dialect) for the warehouse tables and reports.

These are independent statements of what each report returns, written
directly against the raw feeds (registered as views under their table names),
used by the tests to check the Spark plans value by value.  Each report's SQL
is one statement: the warehouse tables it reads are prepended as CTEs.
"""

from __future__ import annotations

from courtside.plans import warehouse as wh


# ----------------------------------------------------------- text typing

def _key(c: str) -> str:
    return (f"(CASE WHEN length(trim(CAST({c} AS VARCHAR))) <= 10 "
            f"THEN lpad(trim(CAST({c} AS VARCHAR)), 10, '0') ELSE trim(CAST({c} AS VARCHAR)) END)")


def _overlong(c: str) -> str:
    return f"(length(trim(CAST({c} AS VARCHAR))) > 10)"


def _num(c: str) -> str:
    return f"TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DOUBLE)"


def _int(c: str) -> str:
    return f"TRY_CAST(round({_num(c)}) AS INTEGER)"


def _flag(c: str) -> str:
    return (f"(CASE WHEN CAST({c} AS VARCHAR) = '1' THEN true "
            f"WHEN CAST({c} AS VARCHAR) = '0' THEN false END)")


def _strict_date(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({c} AS DATE) END)"


def _date_prefix(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE)"


def _ts(c: str) -> str:
    t = f"regexp_replace(trim({c}), '[Zz]$', '')"
    return (f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?$') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END)")


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g')"


def _blank_null(c: str) -> str:
    return f"(CASE WHEN trim({c}) <> '' THEN {c} END)"


def _rest(columns, keys, skip=()) -> str:
    """ORDER BY tail: every non-key column ascending, NULLs last."""
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns if c not in keys and c not in skip)


_SECONDS_LEFT = (
    "(CASE WHEN regexp_matches(clock, '^PT(\\d+)M(\\d+(\\.\\d+)?)S$') "
    "THEN CAST(regexp_extract(clock, '^PT(\\d+)M(\\d+(\\.\\d+)?)S$', 1) AS DOUBLE) * 60 "
    "+ CAST(regexp_extract(clock, '^PT(\\d+)M(\\d+(\\.\\d+)?)S$', 2) AS DOUBLE) "
    "WHEN regexp_matches(clock, '^(\\d+):(\\d+(\\.\\d+)?)$') "
    "THEN CAST(regexp_extract(clock, '^(\\d+):(\\d+(\\.\\d+)?)$', 1) AS DOUBLE) * 60 "
    "+ CAST(regexp_extract(clock, '^(\\d+):(\\d+(\\.\\d+)?)$', 2) AS DOUBLE) END)")
_PERIOD_START = "(CASE WHEN p <= 4 THEN (p - 1) * 720 ELSE 2880 + (p - 5) * 300 END)"
_PERIOD_LEN = "(CASE WHEN p <= 4 THEN 720 ELSE 300 END)"


def _xavg(col: str, places: int) -> str:
    """Average of a short-decimal measure, rounded half away from zero, computed
    exactly: the values are summed as integer millionths and the quotient is
    rounded with integer arithmetic."""
    total = f"sum(CAST(round({col} * 1000000) AS HUGEINT))"
    n = f"count({col})"
    scale = 10 ** places
    return (f"(CASE WHEN {n} > 0 THEN sign({total}) * ((abs({total}) * {2 * scale} + {n} * 1000000) "
            f"// ({n} * 2000000)) / {float(scale)} END)")


def _xsum(col: str, places: int) -> str:
    """Sum of a short-decimal measure, exact, rounded half away from zero."""
    total = f"sum(CAST(round(({col}) * 1000000) AS HUGEINT))"
    scale = 10 ** places
    return (f"(sign({total}) * ((abs({total}) * {2 * scale} + 1000000) // 2000000) / {float(scale)})")


# ---------------------------------------------------------------- tables

_TEAM_TYPED = ", ".join(
    [f"{_key('game_id')} AS game_id", "CAST(team_id AS BIGINT) AS team_id", "season_year",
     f"{_strip('team_abbreviation')} AS team_abbreviation", f"{_flag('is_home')} AS is_home", "wl"]
    + [f"{_int(c)} AS {c}" for c in ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb",
                                     "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "plus_minus")]
    + [f"{_num(c)} AS {c}" for c in wh.TEAM_DOUBLE_COLUMNS]
    + [f"{_int(c)} AS {c}" for c in ("bench_points", "biggest_lead", "lead_changes", "times_tied")]
    + ["CAST(coach_id AS BIGINT) AS coach_id"])

_PERIOD_SELECTS = " UNION ALL ".join(
    f"SELECT {_key('game_id')} AS game_id, CAST(team_id AS BIGINT) AS team_id, {p} AS period, "
    f"q{p}_wl AS wl, " + ", ".join(f"{_int(f'q{p}_{m}')} AS {m}" for m in wh.PERIOD_MEASURES)
    + " FROM team_box" for p in wh.PERIODS)

_PLAYER_GAME_TYPED = ", ".join(
    {"game_id": f"{_key('game_id')} AS game_id", "is_home": f"{_flag('home')} AS is_home",
     "is_win": f"{_flag('win')} AS is_win",
     "starting_position": f"{_blank_null('starting_position')} AS starting_position"}.get(c, c)
    for c in wh.PLAYER_GAME_COLUMNS)

_EVENT_TYPED = ", ".join({
    "game_id": f"{_key('game_id')} AS game_id",
    "action_number": "CAST(action_number AS INTEGER) AS action_number",
    "period": "CAST(period AS INTEGER) AS period",
    "seconds_elapsed": f"CAST({_PERIOD_START} + {_PERIOD_LEN} - {_SECONDS_LEFT} AS DOUBLE) AS seconds_elapsed",
    "team_id": "CAST(NULLIF(team_id, 0) AS BIGINT) AS team_id",
    "person_id": "CAST(NULLIF(person_id, 0) AS BIGINT) AS person_id",
    "is_field_goal": f"{_flag('is_field_goal')} AS is_field_goal",
    "video_available": f"{_flag('video_available')} AS video_available",
    "game_date": f"{_strict_date('game_date')} AS game_date",
    "time_actual": "CAST(time_actual AS TIMESTAMP) AS time_actual",
}.get(c, c) for c in wh.EVENT_COLUMNS)

_MAIN_LINE_RAW = ("team1", "team2", "snapshot_time", "team1_moneyline", "team2_moneyline",
                  "team1_spread", "team1_spread_odds", "team2_spread", "team2_spread_odds",
                  "over_total", "over_total_odds", "under_total", "under_total_odds", "source",
                  "snapshot_ts")

_SCHEDULE_ROWS = ("game_id", "game_datetime_est", "season_year", "home_team_id", "away_team_id",
                  "arena_name", "arena_city", "arena_state", "week_number", "series_game_number")

def events_for(*columns: str) -> str:
    """Events with only the given columns, one row per (game, action number); a
    repeat is chosen by those columns alone (any repeat may stand for an event)."""
    cols = [c for c in wh.EVENT_COLUMNS if c in set(columns) and c not in ("game_id", "action_number")]
    select = ", ".join(["game_id", "action_number", *cols])
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols) or "game_id"
    return (f"SELECT {select} FROM (SELECT {_EVENT_TYPED} FROM (SELECT *, CAST(period AS INTEGER) AS p "
            f"FROM play_by_play) WHERE action_number IS NOT NULL) "
            f"QUALIFY row_number() OVER (PARTITION BY game_id, action_number ORDER BY {order}) = 1")


def with_events(body: str, columns, *names: str, extra: str = "") -> str:
    """``with_tables`` for reports over events: ``events_b`` in the body reads the
    events projected to ``columns``."""
    ev = f"events_p AS ({events_for(*columns)})"
    return with_tables(body.replace("events_b", "events_p"), *names,
                       extra=ev + (",\n" + extra.strip() if extra.strip() else ""))


TABLES: dict[str, tuple[tuple[str, ...], str]] = {
    "players_b": ((), f"""
        SELECT CAST(person_id AS BIGINT) AS person_id, first_name, last_name,
               {_date_prefix('birth_date')} AS birth_date, {_blank_null('school')} AS school,
               {_blank_null('country')} AS country, {_int('height_inches')} AS height_inches,
               {_int('body_weight_lbs')} AS body_weight_lbs, jersey,
               {_flag('guard')} AS is_guard, {_flag('forward')} AS is_forward,
               {_flag('center')} AS is_center, {_int('draft_year')} AS draft_year,
               {_int('draft_round')} AS draft_round, {_int('draft_number')} AS draft_number,
               {_int('from_year')} AS from_year, {_int('to_year')} AS to_year
        FROM players"""),
    "franchises_b": ((), f"""
        SELECT DISTINCT team_id, season_founded, season_active_till, team_city, team_name,
               {_strip('team_abbrev')} AS team_abbrev, league
        FROM franchises WHERE team_id IS NOT NULL AND season_founded IS NOT NULL"""),
    "team_current_b": (("franchises_b",), """
        SELECT * FROM franchises_b
        QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY season_active_till IS NULL DESC,
            season_active_till DESC NULLS LAST, season_founded DESC NULLS LAST,
            team_city ASC NULLS LAST, team_name ASC NULLS LAST, team_abbrev ASC NULLS LAST,
            league ASC NULLS LAST) = 1"""),
    "arenas_b": ((), """
        SELECT CAST(arena_id AS BIGINT) AS arena_id, arena_name, arena_city, arena_state FROM (
            SELECT arena_id, arena_name, arena_city, arena_state, count(*) AS n FROM games
            WHERE arena_id > 0 GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY arena_id ORDER BY n DESC,
            arena_name ASC NULLS LAST, arena_city ASC NULLS LAST, arena_state ASC NULLS LAST) = 1"""),
    "dates_b": ((), f"""
        SELECT d AS game_date,
               CAST(s AS VARCHAR) || '-' || lpad(CAST((s + 1) % 100 AS VARCHAR), 2, '0') AS season_year,
               s AS season_start, (month(d) >= 10 OR month(d) <= 4) AS is_regular_season,
               (month(d) BETWEEN 4 AND 6) AS is_playoffs, dayname(d) AS day_name,
               CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year
        FROM (SELECT DISTINCT d, CAST(CASE WHEN month(d) >= 10 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS s
              FROM (SELECT {_strict_date('game_date')} AS d FROM games) WHERE d IS NOT NULL)"""),
    "game_index_b": ((), f"""
        SELECT {_key('game_id')} AS game_id, season_year, {_num('odds_home')} AS odds_home,
               {_num('odds_away')} AS odds_away FROM game_index
        QUALIFY row_number() OVER (PARTITION BY {_key('game_id')} ORDER BY
            {_num('odds_home')} DESC NULLS LAST, {_num('odds_away')} DESC NULLS LAST,
            season_year ASC NULLS LAST) = 1"""),
    "games_b": (("game_index_b",), f"""
        SELECT g.game_id, g.game_date, g.game_datetime_est, i.season_year, g.season_type,
               g.game_type, g.home_team_id, g.away_team_id, g.home_score, g.away_score, g.winner,
               g.arena_id, g.attendance, i.odds_home, i.odds_away, g.arena_name, g.arena_city,
               g.arena_state, g.officials
        FROM (SELECT {_key('game_id')} AS game_id, {_strict_date('game_date')} AS game_date,
                     {_ts('game_datetime_est')} AS game_datetime_est,
                     CASE WHEN lower(game_type) LIKE '%playoff%' THEN 'Playoffs'
                          WHEN lower(game_type) LIKE '%preseason%' THEN 'Preseason'
                          WHEN lower(game_type) LIKE '%cup%' THEN 'Cup' ELSE 'Regular' END AS season_type,
                     game_type, CAST(home_team_id AS BIGINT) AS home_team_id,
                     CAST(away_team_id AS BIGINT) AS away_team_id,
                     CAST(home_score AS INTEGER) AS home_score, CAST(away_score AS INTEGER) AS away_score,
                     CAST(winner AS BIGINT) AS winner, CAST(arena_id AS BIGINT) AS arena_id,
                     CAST(attendance AS INTEGER) AS attendance, arena_name, arena_city, arena_state,
                     officials
              FROM games WHERE NOT {_overlong('game_id')}) g
        LEFT JOIN game_index_b i USING (game_id)"""),
    "officials_b": ((), f"""
        SELECT DISTINCT game_id, official_name FROM (
            SELECT {_key('game_id')} AS game_id, {_strip('o')} AS official_name
            FROM (SELECT game_id, unnest(string_split(officials, ',')) AS o FROM games
                  WHERE NOT {_overlong('game_id')}))
        WHERE official_name <> ''"""),
    "scheduled_b": ((), f"""
        SELECT {', '.join(_SCHEDULE_ROWS)} FROM (
            SELECT {_key('game_id')} AS game_id, {_ts('game_datetime_est')} AS game_datetime_est,
                   season_file AS season_year, CAST(home_team_id AS BIGINT) AS home_team_id,
                   CAST(away_team_id AS BIGINT) AS away_team_id, arena_name, arena_city, arena_state,
                   {_int('week_number')} AS week_number,
                   {_int('series_game_number')} AS series_game_number
            FROM schedule) s
        WHERE game_id NOT IN (SELECT {_key('game_id')} FROM games WHERE NOT {_overlong('game_id')})
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY season_year DESC NULLS LAST,
            game_datetime_est DESC NULLS LAST, {_rest(_SCHEDULE_ROWS, ('game_id',))}) = 1"""),
    "team_games_b": ((), f"""
        SELECT * FROM (SELECT {_TEAM_TYPED} FROM team_box)
        QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY pts DESC NULLS LAST,
            {_rest(wh.TEAM_GAME_COLUMNS, ('game_id', 'team_id'))}) = 1"""),
    "team_periods_b": ((), f"""
        SELECT * FROM ({_PERIOD_SELECTS}) WHERE pts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY game_id, team_id, period ORDER BY
            pts DESC NULLS LAST, {_rest(wh.PERIOD_COLUMNS, ('game_id', 'team_id', 'period'))}) = 1"""),
    "player_games_b": ((), f"""
        SELECT * FROM (SELECT {_PLAYER_GAME_TYPED} FROM player_box)
        QUALIFY row_number() OVER (PARTITION BY game_id, person_id ORDER BY points DESC NULLS LAST,
            {_rest(wh.PLAYER_GAME_COLUMNS, ('game_id', 'person_id'))}) = 1"""),
    "events_b": ((), f"""
        SELECT * FROM (SELECT {_EVENT_TYPED} FROM (SELECT *, CAST(period AS INTEGER) AS p
                                                   FROM play_by_play)
                       WHERE action_number IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY game_id, action_number ORDER BY
            {_rest(wh.EVENT_COLUMNS, ('game_id', 'action_number'))}) = 1"""),
    "odds_b": ((), f"""
        SELECT game_id, odds_date, odds_date = 'open' AS is_open,
               CASE WHEN odds_date <> 'open' THEN {_date_prefix('odds_date')} END AS snapshot_date,
               last_fetched, decimal_home, decimal_away, moneyline_home, moneyline_away,
               CASE WHEN decimal_home <> 0 THEN 1.0 / decimal_home END AS implied_home,
               CASE WHEN decimal_away <> 0 THEN 1.0 / decimal_away END AS implied_away, source_url
        FROM (SELECT {_key('game_id')} AS game_id, odds_date, {_ts('last_fetched')} AS last_fetched,
                     CAST(decimal_home AS DOUBLE) AS decimal_home,
                     CAST(decimal_away AS DOUBLE) AS decimal_away,
                     CAST(moneyline_home AS INTEGER) AS moneyline_home,
                     CAST(moneyline_away AS INTEGER) AS moneyline_away, source_url
              FROM game_odds WHERE odds_date IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY game_id, odds_date ORDER BY last_fetched DESC NULLS LAST,
            last_fetched ASC NULLS LAST, decimal_home ASC NULLS LAST, decimal_away ASC NULLS LAST,
            moneyline_home ASC NULLS LAST, moneyline_away ASC NULLS LAST,
            source_url ASC NULLS LAST) = 1"""),
    "main_lines_b": (("team_current_b",), f"""
        WITH latest AS (
            SELECT * FROM (SELECT *, {_ts('snapshot_time')} AS snapshot_ts FROM main_lines)
            QUALIFY row_number() OVER (PARTITION BY game_link ORDER BY snapshot_ts DESC NULLS LAST,
                {_rest(_MAIN_LINE_RAW, ())}) = 1),
        names AS (SELECT team_city || ' ' || team_name AS full_name, min(team_id) AS team_id
                  FROM team_current_b WHERE team_city || ' ' || team_name IS NOT NULL GROUP BY 1)
        SELECT l.game_link, l.snapshot_ts, l.team1 AS team1_name, l.team2 AS team2_name,
               n1.team_id AS team1_id, n2.team_id AS team2_id, l.source = 'preseason' AS is_preseason,
               {', '.join(f"{_num('l.' + c)} AS {c}" for c in wh.MAIN_LINE_NUMBERS)}
        FROM latest l LEFT JOIN names n1 ON n1.full_name = l.team1
                      LEFT JOIN names n2 ON n2.full_name = l.team2"""),
    "market_odds_b": ((), f"""
        SELECT * FROM (SELECT market, selection, CAST(odds AS DOUBLE) AS odds, matchup,
                              {_ts('snapshot_time')} AS snapshot_ts, source = 'preseason' AS is_preseason
                       FROM market_odds)
        WHERE matchup IS NOT NULL AND snapshot_ts IS NOT NULL"""),
}


def with_tables(body: str, *names: str, extra: str = "") -> str:
    """Prepend the named tables (and what they read) as CTEs to one statement;
    ``extra`` holds further CTE definitions that may read them."""
    order: list[str] = []

    def add(n: str) -> None:
        for dep in TABLES[n][0]:
            add(dep)
        if n not in order:
            order.append(n)
    for n in names:
        add(n)
    ctes = [f"{n} AS ({TABLES[n][1]})" for n in order] + ([extra.strip()] if extra.strip() else [])
    head = body.lstrip()
    if head[:5].upper() == "WITH ":
        ctes.append(head[5:])
        return "WITH " + ",\n".join(ctes)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + body


# ------------------------------------------------------ warehouse builds

BUILD_PLAYERS_SQL = with_tables("SELECT * FROM players_b", "players_b")
BUILD_FRANCHISES_SQL = with_tables("SELECT * FROM franchises_b", "franchises_b")
TEAM_CURRENT_SQL = with_tables("SELECT * FROM team_current_b", "team_current_b")
BUILD_ARENAS_SQL = with_tables("SELECT * FROM arenas_b", "arenas_b")
BUILD_DATES_SQL = with_tables("SELECT * FROM dates_b", "dates_b")
BUILD_GAMES_SQL = with_tables(f"SELECT {', '.join(wh.GAME_COLUMNS)} FROM games_b", "games_b")
BUILD_GAME_OFFICIALS_SQL = with_tables("SELECT * FROM officials_b", "officials_b")
BUILD_SCHEDULED_GAMES_SQL = with_tables("SELECT * FROM scheduled_b", "scheduled_b")
BUILD_TEAM_GAME_STATS_SQL = with_tables("SELECT * FROM team_games_b", "team_games_b")
BUILD_TEAM_GAME_PERIODS_SQL = with_tables("SELECT * FROM team_periods_b", "team_periods_b")
BUILD_PLAYER_GAME_STATS_SQL = with_tables("SELECT * FROM player_games_b", "player_games_b")
BUILD_PLAY_BY_PLAY_SQL = with_tables("SELECT * FROM events_b", "events_b")
BUILD_ODDS_SNAPSHOTS_SQL = with_tables("SELECT * FROM odds_b", "odds_b")
BUILD_MAIN_LINES_SQL = with_tables("SELECT * FROM main_lines_b", "main_lines_b")
BUILD_MARKET_ODDS_SQL = with_tables("SELECT * FROM market_odds_b", "market_odds_b")


# ------------------------------------------------------------ team reports

_REGULAR_TG = """team_games_b t JOIN games_b g USING (game_id)
    WHERE g.season_type = 'Regular' AND g.season_year IS NOT NULL"""

SCORING_BY_SEASON_SQL = with_tables(f"""
SELECT g.season_year, round(avg(t.pts), 3) AS ppg, count(*) AS team_games
FROM {_REGULAR_TG}
GROUP BY g.season_year HAVING count(*) > 100""", "team_games_b", "games_b")

ATTEMPTS_BY_SEASON_SQL = with_tables(f"""
SELECT g.season_year, round(avg(t.fg3a), 3) AS fg3a_per_game, count(*) AS team_games
FROM {_REGULAR_TG} AND t.fg3a IS NOT NULL
GROUP BY g.season_year HAVING count(*) > 100""", "team_games_b", "games_b")

PACE_VS_RATING_SQL = with_tables(f"""
SELECT a.season_year, a.team_id, c.team_city || ' ' || c.team_name AS team, a.pace,
       a.off_rating, a.games
FROM (SELECT g.season_year, t.team_id, {_xavg("t.pace", 3)} AS pace,
             {_xavg("t.off_rating", 3)} AS off_rating, count(*) AS games
      FROM {_REGULAR_TG} AND t.pace IS NOT NULL AND t.off_rating IS NOT NULL
      GROUP BY g.season_year, t.team_id HAVING count(*) >= 30) a
LEFT JOIN team_current_b c USING (team_id)""", "team_games_b", "games_b", "team_current_b")

_TREND_VALUES = {
    "pace": "t.pace", "off_rating": "t.off_rating", "def_rating": "t.def_rating",
    "pct_fga_3pt": "CASE WHEN t.fga <> 0 THEN t.fg3a / t.fga END",
    "pct_fga_2pt": "CASE WHEN t.fga <> 0 THEN (t.fga - t.fg3a) / t.fga END",
    "pct_pts_3pt": "CASE WHEN t.pts <> 0 THEN 3 * t.fg3m / t.pts END",
    "pct_pts_ft": "CASE WHEN t.pts <> 0 THEN t.ftm / t.pts END",
    "pct_pts_2pt": "CASE WHEN t.pts <> 0 THEN 2 * (t.fgm - t.fg3m) / t.pts END",
}
SEASON_TRENDS_SQL = with_tables(
    f"SELECT season_year, measure, CASE WHEN measure IN ('pace', 'off_rating', 'def_rating') "
    f"THEN {_xavg('v', 4)} ELSE round(avg(v), 4) END AS value, count(v) AS n FROM ("
    + " UNION ALL ".join(f"SELECT g.season_year, '{m}' AS measure, CAST({e} AS DOUBLE) AS v "
                         f"FROM {_REGULAR_TG}" for m, e in _TREND_VALUES.items())
    + ") GROUP BY season_year, measure HAVING count(v) > 100", "team_games_b", "games_b")

SCORING_INFLATION_YOY_SQL = with_tables(f"""
SELECT season_year, ppg, lag(season_year) OVER w AS prev_season, ppg - lag(ppg) OVER w AS delta,
       round(CASE WHEN lag(ppg) OVER w <> 0 THEN 100 * (ppg - lag(ppg) OVER w) / lag(ppg) OVER w END, 3)
       AS pct_change
FROM (SELECT g.season_year, round(avg(t.pts), 3) AS ppg FROM {_REGULAR_TG} AND t.pts IS NOT NULL
      GROUP BY g.season_year)
WINDOW w AS (ORDER BY season_year)""", "team_games_b", "games_b")

TEAM_SEASON_TOTALS_SQL = with_tables(f"""
SELECT t.team_id, g.season_year, count(*) AS games, count(*) FILTER (WHERE t.wl = 'W') AS wins,
       count(*) FILTER (WHERE t.wl = 'L') AS losses, round(avg(t.pts), 3) AS ppg,
       {_xavg("t.off_rating", 3)} AS off_rtg, {_xavg("t.def_rating", 3)} AS def_rtg,
       {_xavg("t.net_rating", 3)} AS net_rtg, {_xavg("t.pace", 3)} AS pace,
       round(CASE WHEN sum(t.fga) FILTER (WHERE t.fgm IS NOT NULL AND t.fg3m IS NOT NULL AND t.fga IS NOT NULL) <> 0
             THEN (sum(t.fgm) FILTER (WHERE t.fgm IS NOT NULL AND t.fg3m IS NOT NULL AND t.fga IS NOT NULL)
                   + 0.5 * sum(t.fg3m) FILTER (WHERE t.fgm IS NOT NULL AND t.fg3m IS NOT NULL AND t.fga IS NOT NULL))
                  / sum(t.fga) FILTER (WHERE t.fgm IS NOT NULL AND t.fg3m IS NOT NULL AND t.fga IS NOT NULL) END, 4)
       AS efg
FROM team_games_b t JOIN games_b g USING (game_id) WHERE g.season_year IS NOT NULL
GROUP BY t.team_id, g.season_year""", "team_games_b", "games_b")

OFF_RATING_LEADERS_SQL = with_tables(f"""
SELECT CAST(row_number() OVER (ORDER BY off_rtg DESC NULLS LAST, team ASC NULLS LAST, team_id) AS INTEGER)
       AS rank, team, off_rtg, games
FROM (SELECT c.team_city || ' ' || c.team_name AS team, a.r AS off_rtg, a.games, a.team_id
      FROM (SELECT t.team_id, {_xavg("t.off_rating", 2)} AS r, count(*) AS games FROM {_REGULAR_TG}
            AND g.season_year = '2024-25' GROUP BY t.team_id HAVING count(*) > 30) a
      JOIN team_current_b c USING (team_id))
QUALIFY rank <= 15""", "team_games_b", "games_b", "team_current_b")

ROLLING_SEASONS_SQL = with_tables("""
SELECT team_id, season_year, games, points,
       round(sum(points) OVER w / sum(games) OVER w, 3) AS rolling_ppg,
       CAST(count(*) OVER w AS INTEGER) AS seasons_used
FROM (SELECT t.team_id, g.season_year, count(*) AS games, sum(t.pts) AS points
      FROM team_games_b t JOIN games_b g USING (game_id)
      WHERE g.season_year IS NOT NULL AND t.pts IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY team_id ORDER BY season_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)""",
    "team_games_b", "games_b")

COLUMN_COVERAGE_BY_SEASON_SQL = with_tables(
    "SELECT season_year, column_name, rows, non_null, round(non_null / rows, 4) AS coverage FROM ("
    + " UNION ALL ".join(
        f"SELECT g.season_year, '{c}' AS column_name, count(*) AS rows, count(t.{c}) AS non_null "
        f"FROM team_games_b t LEFT JOIN games_b g USING (game_id) GROUP BY g.season_year"
        for c in ("pts", "off_rating", "def_rating", "net_rating", "pace", "bench_points"))
    + " UNION ALL SELECT season_year, 'attendance', count(*), count(attendance) FROM games_b "
      "GROUP BY season_year)", "team_games_b", "games_b")

COACH_SUMMARY_SQL = with_tables(f"""
SELECT t.coach_id, count(*) AS games, count(*) FILTER (WHERE t.wl = 'W') AS wins,
       count(DISTINCT t.team_id) AS teams, count(DISTINCT g.season_year) AS seasons,
       {_xavg("t.net_rating", 3)} AS avg_net_rating
FROM team_games_b t LEFT JOIN games_b g USING (game_id) WHERE t.coach_id IS NOT NULL
GROUP BY t.coach_id""", "team_games_b", "games_b")

# The two teams with the most games in the latest season that has decided games.
_BUSIEST = """
busy_games AS (SELECT * FROM games_b WHERE home_score IS NOT NULL AND away_score IS NOT NULL
               AND season_year IS NOT NULL),
busy_season AS (SELECT max(season_year) AS season FROM busy_games),
busy_sides AS (SELECT home_team_id AS team_id FROM busy_games, busy_season WHERE season_year = season
               UNION ALL SELECT away_team_id FROM busy_games, busy_season WHERE season_year = season),
busy AS (SELECT team_id, row_number() OVER (ORDER BY count(*) DESC, team_id ASC NULLS FIRST) AS pick
         FROM busy_sides GROUP BY team_id QUALIFY pick <= 2)"""

def _long(src: str, ids: str, stats, places: int = 4) -> str:
    """Wide -> long: one row per (ids, stat) with the value rounded."""
    return " UNION ALL ".join(
        f"SELECT '{st}' AS stat, {ids}, round(CAST({st} AS DOUBLE), {places}) AS value FROM {src}"
        for st in stats)


COMPARE_TEAMS_SQL = with_tables(
    _long("s", "team_id", ("games", "wins", "ppg", "off_rtg", "def_rtg", "net_rtg", "pace", "fg3a_pg")), "team_games_b", "games_b", extra=_BUSIEST + f""",
s AS (SELECT t.team_id, count(*) AS games, count(*) FILTER (WHERE t.wl = 'W') AS wins,
             avg(t.pts) AS ppg, {_xavg("t.off_rating", 4)} AS off_rtg, {_xavg("t.def_rating", 4)} AS def_rtg,
             {_xavg("t.net_rating", 4)} AS net_rtg, {_xavg("t.pace", 4)} AS pace, avg(t.fg3a) AS fg3a_pg
      FROM team_games_b t JOIN games_b g USING (game_id), busy_season
      WHERE t.team_id IN (SELECT team_id FROM busy) AND g.season_year = busy_season.season
      GROUP BY t.team_id)""")


# ----------------------------------------------------------- period reports

PERIOD_PROFILE_SQL = with_tables("""
SELECT p.team_id, g.season_year, p.period, count(*) AS games, round(avg(p.pts), 3) AS avg_pts,
       round(avg(p.fga), 3) AS avg_fga, round(avg(p.fg3m), 3) AS avg_fg3m,
       round(avg(p.tov), 3) AS avg_tov,
       round(CASE WHEN sum(p.fga) FILTER (WHERE p.fgm IS NOT NULL AND p.fga IS NOT NULL) <> 0
             THEN sum(p.fgm) FILTER (WHERE p.fgm IS NOT NULL AND p.fga IS NOT NULL)
                  / sum(p.fga) FILTER (WHERE p.fgm IS NOT NULL AND p.fga IS NOT NULL) END, 4) AS fg_pct
FROM team_periods_b p JOIN games_b g USING (game_id)
WHERE g.season_year IS NOT NULL AND p.period BETWEEN 1 AND 4
GROUP BY p.team_id, g.season_year, p.period""", "team_periods_b", "games_b")

TEAM_PERIOD_HEATMAP_SQL = with_tables("""
SELECT g.season_year, c.team_abbrev AS team,
       coalesce(round(avg(p.pts) FILTER (WHERE p.period = 1), 1), 0.0) AS q1,
       coalesce(round(avg(p.pts) FILTER (WHERE p.period = 2), 1), 0.0) AS q2,
       coalesce(round(avg(p.pts) FILTER (WHERE p.period = 3), 1), 0.0) AS q3,
       coalesce(round(avg(p.pts) FILTER (WHERE p.period = 4), 1), 0.0) AS q4
FROM team_periods_b p JOIN games_b g USING (game_id) JOIN team_current_b c USING (team_id)
WHERE g.season_year IS NOT NULL GROUP BY g.season_year, c.team_abbrev""",
    "team_periods_b", "games_b", "team_current_b")

BEST_PERIOD_TEAMS_SQL = with_tables("""
SELECT season_year, period, CAST(rank AS INTEGER) AS rank, team, avg_pts, games FROM (
    SELECT g.season_year, p.period, p.team_id, c.team_city || ' ' || c.team_name AS team,
           round(avg(p.pts), 3) AS avg_pts, count(*) AS games,
           row_number() OVER (PARTITION BY g.season_year, p.period ORDER BY round(avg(p.pts), 3)
               DESC NULLS LAST, c.team_city || ' ' || c.team_name ASC NULLS LAST, p.team_id) AS rank
    FROM team_periods_b p JOIN games_b g USING (game_id) JOIN team_current_b c USING (team_id)
    WHERE g.season_year IS NOT NULL AND p.period IN (1, 4)
    GROUP BY g.season_year, p.period, p.team_id, c.team_city || ' ' || c.team_name
    HAVING count(*) > 30)
WHERE rank <= 10""", "team_periods_b", "games_b", "team_current_b")

GAME_PERIOD_SCORES_SQL = with_tables("""
SELECT p.game_id, p.team_id, p.period,
       CASE WHEN p.team_id = g.home_team_id THEN 'home' WHEN p.team_id = g.away_team_id THEN 'away' END
       AS side, p.pts,
       CAST(sum(p.pts) OVER (PARTITION BY p.game_id, p.team_id ORDER BY p.period
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_pts
FROM team_periods_b p LEFT JOIN games_b g USING (game_id)""", "team_periods_b", "games_b")

PERIOD_POINTS_QUANTILES_SQL = with_tables("""
SELECT period, count(*) AS n, CAST(quantile_cont(pts, 0.25) AS DOUBLE) AS p25,
       CAST(quantile_cont(pts, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(pts, 0.75) AS DOUBLE) AS p75
FROM team_periods_b WHERE pts IS NOT NULL GROUP BY period""", "team_periods_b")


# --------------------------------------------------------- schedule reports

_SIDES = """(SELECT game_id, home_team_id AS team_id, away_team_id AS opponent_id,
                    home_score AS team_pts, away_score AS opp_pts, true AS is_home, {cols} FROM {src}
             UNION ALL
             SELECT game_id, away_team_id, home_team_id, away_score, home_score, false, {cols}
             FROM {src})"""


def _sides(src: str, cols: str) -> str:
    return _SIDES.format(src=src, cols=cols)


BACK_TO_BACKS_SQL = with_tables(f"""
SELECT team_id, season_year, count(*) AS games,
       count(*) FILTER (WHERE b2b) AS back_to_backs
FROM (SELECT team_id, season_year,
             date_diff('day', lag(game_date) OVER (PARTITION BY team_id, season_year
                                                   ORDER BY game_date), game_date) = 1 AS b2b
      FROM (SELECT DISTINCT team_id, season_year, game_date FROM {_sides(
          "(SELECT * FROM games_b WHERE game_date IS NOT NULL AND season_year IS NOT NULL)",
          "game_date, season_year")}))
GROUP BY team_id, season_year""", "games_b")

_DECIDED = ("(SELECT * FROM games_b WHERE home_score IS NOT NULL AND away_score IS NOT NULL "
            "AND home_score <> away_score{extra})")

MONTHLY_RECORD_SQL = with_tables(f"""
SELECT team_id, month, count(*) AS games, count(*) FILTER (WHERE team_pts > opp_pts) AS wins,
       count(*) FILTER (WHERE team_pts < opp_pts) AS losses,
       round(count(*) FILTER (WHERE team_pts > opp_pts) / count(*), 4) AS win_pct
FROM (SELECT *, CAST(date_trunc('month', game_date) AS DATE) AS month FROM {_sides(
    _DECIDED.format(extra=" AND game_date IS NOT NULL"), "game_date")})
GROUP BY team_id, month""", "games_b")

TEAM_GAME_LOG_SQL = with_tables(f"""
SELECT team_id, game_id, game_date, season_year, CASE WHEN is_home THEN 'vs' ELSE '@' END AS venue,
       opponent_id, team_pts, opp_pts, result,
       count(*) FILTER (WHERE result = 'W') OVER w AS wins_to_date,
       count(*) FILTER (WHERE result = 'L') OVER w AS losses_to_date
FROM (SELECT *, CASE WHEN team_pts > opp_pts THEN 'W' WHEN team_pts < opp_pts THEN 'L' END AS result
      FROM {_sides("(SELECT * FROM games_b WHERE game_date IS NOT NULL)",
                   "game_date, season_year, game_datetime_est")})
WINDOW w AS (PARTITION BY team_id, season_year ORDER BY game_datetime_est ASC NULLS LAST,
             game_id ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""", "games_b")

SCHEDULE_DENSITY_SQL = with_tables(f"""
WITH s AS (SELECT season_year, team_id,
                  CAST(game_date - CAST((dayofweek(game_date) + 6) % 7 AS INTEGER) AS DATE) AS monday
           FROM {_sides("(SELECT * FROM games_b WHERE game_date IS NOT NULL AND season_year IS NOT NULL)",
                        "game_date, season_year")}),
counts AS (SELECT season_year, team_id, monday, count(*) AS games FROM s GROUP BY ALL),
weeks AS (SELECT season_year, CAST(unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS DATE)
                 AS monday FROM s GROUP BY season_year),
teams AS (SELECT DISTINCT season_year, team_id FROM counts)
SELECT t.season_year, t.team_id, CAST(isoyear(w.monday) AS INTEGER) AS iso_year,
       CAST(week(w.monday) AS INTEGER) AS week, coalesce(c.games, 0) AS games
FROM teams t JOIN weeks w USING (season_year)
LEFT JOIN counts c ON c.season_year = t.season_year AND c.team_id IS NOT DISTINCT FROM t.team_id
                  AND c.monday = w.monday""", "games_b")

COMMON_OPPONENTS_SQL = with_tables(f"""
SELECT opponent_id,
       count(*) FILTER (WHERE team_id = (SELECT team_id FROM busy WHERE pick = 1)) AS a_games,
       count(*) FILTER (WHERE team_id = (SELECT team_id FROM busy WHERE pick = 1)
                        AND team_pts > opp_pts) AS a_wins,
       count(*) FILTER (WHERE team_id = (SELECT team_id FROM busy WHERE pick = 2)) AS b_games,
       count(*) FILTER (WHERE team_id = (SELECT team_id FROM busy WHERE pick = 2)
                        AND team_pts > opp_pts) AS b_wins
FROM {_sides("(SELECT * FROM busy_games WHERE season_year = (SELECT season FROM busy_season))",
             "season_year")}
WHERE team_id IN (SELECT team_id FROM busy) AND opponent_id IS NOT NULL
  AND opponent_id NOT IN (SELECT team_id FROM busy)
GROUP BY opponent_id HAVING a_games > 0 AND b_games > 0""", "games_b", extra=_BUSIEST)

_LATEST_DAY = "(SELECT max(game_date) AS d FROM games_b)"

ON_THIS_DAY_SQL = with_tables(f"""
SELECT CAST(row_number() OVER (ORDER BY game_date DESC NULLS LAST, game_id) AS INTEGER) AS rank,
       game_id, game_date, home_team_id, away_team_id, home_score, away_score, season_year, game_type
FROM games_b, {_LATEST_DAY} x
WHERE home_score IS NOT NULL AND month(game_date) = month(x.d) AND day(game_date) = day(x.d)
QUALIFY rank <= 15""", "games_b")

UPCOMING_GAMES_SQL = with_tables(f"""
SELECT CAST(row_number() OVER (ORDER BY game_datetime_est, game_id) AS INTEGER) AS rank, game_id,
       game_datetime_est, season_year, home_team_id, away_team_id, arena_name
FROM scheduled_b, {_LATEST_DAY} x
WHERE game_datetime_est >= CAST(x.d AS TIMESTAMP) - INTERVAL 1 DAY
QUALIFY rank <= 25""", "scheduled_b", "games_b")

GAME_HEADER_SQL = with_tables("""
SELECT g.game_id, g.game_date, g.season_year, g.season_type,
       h.team_city || ' ' || h.team_name AS home_team, a.team_city || ' ' || a.team_name AS away_team,
       g.home_score, g.away_score, g.arena_name, g.attendance, o.officials
FROM games_b g
LEFT JOIN team_current_b h ON h.team_id = g.home_team_id
LEFT JOIN team_current_b a ON a.team_id = g.away_team_id
LEFT JOIN (SELECT game_id, string_agg(official_name, ', ' ORDER BY official_name) AS officials
           FROM officials_b GROUP BY game_id) o ON o.game_id = g.game_id""",
    "games_b", "team_current_b", "officials_b")

LEAGUE_KPIS_SQL = with_tables("""
SELECT (SELECT count(*) FROM games_b) AS games, (SELECT count(*) FROM players_b) AS players,
       (SELECT count(*) FROM franchises_b) AS franchises, (SELECT count(*) FROM events_b) AS events,
       (SELECT max(game_date) FROM games_b) AS latest_game,
       (SELECT season_year FROM games_b WHERE game_date IS NOT NULL
        ORDER BY game_date DESC, season_year DESC NULLS LAST LIMIT 1) AS current_season""",
    "games_b", "players_b", "franchises_b", "events_b")


# ------------------------------------------------------------ venue reports

ARENA_GAMES_SQL = with_tables("""
SELECT a.arena_id, a.arena_name, a.arena_city, a.arena_state, count(g.game_id) AS games,
       min(g.season_year) AS first_season, max(g.season_year) AS last_season
FROM arenas_b a LEFT JOIN games_b g ON g.arena_id = a.arena_id
GROUP BY a.arena_id, a.arena_name, a.arena_city, a.arena_state""", "arenas_b", "games_b")

_POSITION = ("(CASE WHEN is_guard THEN 'G' ELSE '' END || CASE WHEN is_forward THEN 'F' ELSE '' END "
             "|| CASE WHEN is_center THEN 'C' ELSE '' END)")

PLAYER_BIO_SQL = with_tables(f"""
SELECT person_id,
       CASE WHEN {_strip("coalesce(first_name, '') || ' ' || coalesce(last_name, '')")} = ''
            THEN '(unknown)'
            ELSE {_strip("coalesce(first_name, '') || ' ' || coalesce(last_name, '')")} END AS name,
       {_POSITION} AS position,
       CASE WHEN draft_year IS NULL THEN 'Undrafted'
            ELSE CAST(draft_year AS VARCHAR) || ' R' || coalesce(CAST(draft_round AS VARCHAR), '?')
                 || ' #' || coalesce(CAST(draft_number AS VARCHAR), '?') END AS draft,
       CAST(from_year AS VARCHAR) || '-' || CAST(to_year AS VARCHAR) AS years,
       birth_date, country, height_inches, body_weight_lbs
FROM players_b""", "players_b")

CAREER_BY_SEASON_SQL = with_tables(f"""
WITH a AS (SELECT p.person_id, g.season_year, count(*) AS gp, sum(p.points) AS pts,
                  avg(p.points) AS ppg, avg(p.reb) AS rpg, avg(p.assists) AS apg,
                  {_xavg("p.num_minutes", 4)} AS mpg, {_xavg("p.fg_pct", 4)} AS fg_pct,
                  {_xavg("p.fg3_pct", 4)} AS fg3_pct, {_xavg("p.ft_pct", 4)} AS ft_pct
           FROM player_games_b p JOIN games_b g USING (game_id) WHERE g.season_year IS NOT NULL
           GROUP BY p.person_id, g.season_year)
SELECT person_id, season_year, stat, value FROM ({_long(
    "a", "person_id, season_year",
    ("gp", "pts", "ppg", "rpg", "apg", "mpg", "fg_pct", "fg3_pct", "ft_pct"))})""",
    "player_games_b", "games_b")

CAREER_TOTALS_SQL = with_tables("""
SELECT p.person_id, count(p.num_minutes) AS gp, coalesce(sum(p.points), 0) AS points,
       coalesce(sum(p.reb), 0) AS rebounds, coalesce(sum(p.assists), 0) AS assists,
       coalesce(sum(p.steals), 0) AS steals, coalesce(sum(p.blocks), 0) AS blocks,
       sum(p.fgm) AS fgm, sum(p.fga) AS fga, sum(p.fg3m) AS fg3m, sum(p.fg3a) AS fg3a,
       sum(p.ftm) AS ftm, sum(p.fta) AS fta,
       round(CASE WHEN sum(p.fga) <> 0 THEN sum(p.fgm) / sum(p.fga) END, 4) AS fg_pct,
       count(DISTINCT g.season_year) AS seasons
FROM player_games_b p LEFT JOIN games_b g USING (game_id) GROUP BY p.person_id""",
    "player_games_b", "games_b")

TOP_SINGLE_GAMES_SQL = with_tables("""
SELECT CAST(row_number() OVER (ORDER BY p.points DESC, p.game_id, p.person_id) AS INTEGER) AS rank,
       p.person_id, p.game_id, pl.first_name || ' ' || pl.last_name AS player, g.game_date, p.points,
       CAST(p.fgm AS VARCHAR) || '-' || CAST(p.fga AS VARCHAR) AS fg,
       CAST(p.fg3m AS VARCHAR) || '-' || CAST(p.fg3a AS VARCHAR) AS fg3,
       CAST(p.ftm AS VARCHAR) || '-' || CAST(p.fta AS VARCHAR) AS ft
FROM player_games_b p JOIN players_b pl USING (person_id) LEFT JOIN games_b g USING (game_id)
WHERE p.points IS NOT NULL QUALIFY rank <= 25""", "player_games_b", "players_b", "games_b")

COMPARE_PLAYERS_SQL = with_tables(f"""
WITH ids AS (SELECT person_id FROM player_games_b GROUP BY person_id
             ORDER BY sum(points) DESC NULLS LAST, person_id LIMIT 2),
a AS (SELECT person_id, avg(points) AS ppg, avg(reb) AS rpg, avg(assists) AS apg,
             avg(steals) AS spg, avg(blocks) AS bpg, {_xavg("num_minutes", 4)} AS mpg, {_xavg("fg_pct", 4)} AS fg_pct,
             {_xavg("fg3_pct", 4)} AS fg3_pct, {_xavg("ft_pct", 4)} AS ft_pct, count(*) AS gp, sum(points) AS total_pts
      FROM player_games_b WHERE person_id IN (SELECT person_id FROM ids) GROUP BY person_id)
SELECT l.stat, l.person_id, pl.first_name || ' ' || pl.last_name AS player, l.value
FROM ({_long("a", "person_id", ("ppg", "rpg", "apg", "spg", "bpg", "mpg", "fg_pct", "fg3_pct",
                                "ft_pct", "gp", "total_pts"))}) l
LEFT JOIN players_b pl USING (person_id)""", "player_games_b", "players_b")

CAREER_MILESTONES_SQL = with_tables("""
WITH r AS (SELECT p.person_id, p.game_id, g.game_date,
                  CAST(sum(coalesce(p.points, 0)) OVER w AS BIGINT) AS running_points,
                  row_number() OVER w AS seq,
                  ((coalesce(p.points, 0) >= 10)::INT + (coalesce(p.reb, 0) >= 10)::INT
                   + (coalesce(p.assists, 0) >= 10)::INT + (coalesce(p.steals, 0) >= 10)::INT
                   + (coalesce(p.blocks, 0) >= 10)::INT) >= 3 AS td
           FROM player_games_b p JOIN games_b g USING (game_id)
           WINDOW w AS (PARTITION BY p.person_id ORDER BY g.game_date ASC NULLS LAST, p.game_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT person_id, 'points_' || CAST(t AS VARCHAR) AS milestone, game_id, game_date, running_points, seq
      FROM r, (VALUES (10000), (20000), (30000)) v(t) WHERE running_points >= t
      UNION ALL
      SELECT person_id, 'triple_double', game_id, game_date, running_points, seq FROM r WHERE td)
SELECT person_id, milestone, game_id, game_date, running_points FROM m
QUALIFY row_number() OVER (PARTITION BY person_id, milestone ORDER BY seq) = 1""",
    "player_games_b", "games_b")

_SEASON_POINTS = """player_games_b p JOIN games_b g USING (game_id)
    WHERE g.season_year IS NOT NULL AND p.points IS NOT NULL"""

PLAYER_VS_POSITION_SQL = with_tables(f"""
WITH per AS (SELECT p.person_id, g.season_year, {_POSITION.replace('is_', 'pl.is_')} AS position,
                    avg(p.points) AS ppg, count(*) AS gp
             FROM {_SEASON_POINTS.replace('USING (game_id)', 'USING (game_id) JOIN players_b pl USING (person_id)')}
             GROUP BY ALL),
pos AS (SELECT position, season_year, avg(ppg) AS pos_avg FROM per GROUP BY ALL)
SELECT person_id, season_year, position, gp, round(round(ppg, 9), 3) AS ppg,
       round(round(pos_avg, 9), 3) AS pos_avg, round(round(ppg - pos_avg, 9), 3) AS diff
FROM per JOIN pos USING (position, season_year)""", "player_games_b", "games_b", "players_b")

ERA_RELATIVE_SQL = with_tables(f"""
WITH per AS (SELECT p.person_id, g.season_year, avg(p.points) AS ppg FROM {_SEASON_POINTS} GROUP BY ALL),
lg AS (SELECT g.season_year, avg(p.points) AS league FROM {_SEASON_POINTS} GROUP BY ALL)
SELECT person_id, season_year,
       CAST(dense_rank() OVER (PARTITION BY person_id ORDER BY season_year) AS INTEGER) AS career_year,
       round(round(ppg, 9), 3) AS ppg, round(round(league, 9), 3) AS league_ppg,
       round(round(CASE WHEN league <> 0 THEN ppg / league END, 9), 4) AS ratio
FROM per JOIN lg USING (season_year)""", "player_games_b", "games_b")

TEAMMATE_PAIRS_SQL = with_tables("""
WITH a AS (SELECT DISTINCT game_id, team_id, person_id FROM player_games_b WHERE num_minutes IS NOT NULL)
SELECT x.person_id AS person_a, y.person_id AS person_b, count(DISTINCT x.game_id) AS games,
       min(x.game_id) AS first_game, max(x.game_id) AS last_game
FROM a x JOIN a y ON x.game_id = y.game_id AND x.team_id = y.team_id AND x.person_id < y.person_id
GROUP BY x.person_id, y.person_id HAVING count(DISTINCT x.game_id) >= 1""", "player_games_b")

SEASON_RANKS_SQL = with_tables("""
SELECT season_year, person_id, points, games,
       CAST(rank() OVER (PARTITION BY season_year ORDER BY points DESC) AS INTEGER) AS pts_rank
FROM (SELECT g.season_year, p.person_id, sum(p.points) AS points, count(p.points) AS games
      FROM player_games_b p JOIN games_b g USING (game_id) WHERE g.season_year IS NOT NULL
      GROUP BY ALL HAVING count(p.points) >= 1)""", "player_games_b", "games_b")

APPROX_ACTIVE_PLAYERS_SQL = with_tables("""
SELECT g.season_year, count(DISTINCT p.person_id) AS players_approx, count(*) AS rows
FROM player_games_b p JOIN games_b g USING (game_id)
WHERE g.season_year IS NOT NULL AND p.num_minutes IS NOT NULL GROUP BY g.season_year""",
    "player_games_b", "games_b")

TEAM_CONTRIBUTIONS_SQL = with_tables(f"""
WITH per AS (SELECT p.team_id, g.season_year, p.person_id, pl.first_name || ' ' || pl.last_name AS player,
                    sum(p.points) AS pts, {_xsum("p.num_minutes", 2)} AS minutes, count(*) AS gp
             FROM player_games_b p JOIN games_b g USING (game_id) JOIN players_b pl USING (person_id)
             WHERE g.season_year IS NOT NULL GROUP BY ALL HAVING sum(p.points) > 0)
SELECT team_id, season_year, person_id, player, pts, minutes, gp,
       round(pts / sum(pts) OVER (PARTITION BY team_id, season_year), 4) AS share
FROM per""", "player_games_b", "games_b", "players_b")

PLAYER_BOX_BY_GAME_SQL = with_tables("""
SELECT p.game_id, p.person_id, p.team_id,
       CASE WHEN p.is_home THEN 'home' WHEN NOT p.is_home THEN 'away' END AS side,
       pl.first_name || ' ' || pl.last_name AS player,
       CAST(row_number() OVER (PARTITION BY p.game_id, p.team_id ORDER BY p.starting_position IS NULL,
            p.num_minutes DESC NULLS LAST, p.person_id) AS INTEGER) AS line_order,
       p.num_minutes, p.points, p.reb, p.assists, p.plus_minus
FROM player_games_b p LEFT JOIN players_b pl USING (person_id)""", "player_games_b", "players_b")

IRON_MAN_SHARE_SQL = with_tables("""
SELECT season_year, round(count(*) FILTER (WHERE gp >= 75) / count(*), 4) AS pct_75plus,
       count(*) AS players
FROM (SELECT g.season_year, p.person_id, count(*) AS gp
      FROM player_games_b p JOIN games_b g USING (game_id)
      WHERE g.season_type = 'Regular' AND g.season_year IS NOT NULL GROUP BY ALL)
GROUP BY season_year HAVING count(*) > 100""", "player_games_b", "games_b")

DUPLICATE_PLAYER_NAMES_SQL = f"""
SELECT name_key, count(DISTINCT person_id) AS persons, list_sort(list(DISTINCT person_id)) AS person_ids
FROM (SELECT lower({_strip("regexp_replace(first_name || ' ' || last_name, '\\s+', ' ', 'g')")})
             AS name_key, person_id FROM players)
WHERE name_key IS NOT NULL GROUP BY name_key HAVING count(DISTINCT person_id) >= 2"""


# ------------------------------------------------------------ event reports

_EVENT_BROWSER_COLUMNS = ("period", "clock", "team_tri_code", "player_name", "action_type",
                          "description", "score_home", "score_away")
_EXPORT_COLUMNS = ("period", "clock", "team_id", "person_id", "action_type", "description",
                   "score_home", "score_away")
_SHOT_COLUMNS = ("person_id", "team_id", "period", "is_field_goal", "shot_value", "shot_distance",
                 "shot_result", "x_legacy", "y_legacy")

ACTION_DISTRIBUTION_SQL = with_events("""
SELECT CAST(row_number() OVER (ORDER BY events DESC, action_type ASC NULLS LAST) AS INTEGER) AS rank,
       action_type, events
FROM (SELECT action_type, count(*) AS events FROM events_b GROUP BY action_type)
QUALIFY rank <= 15""", ("action_type",))

MARGIN_TIMELINE_SQL = with_events("""
WITH r AS (SELECT game_id, action_number, period, seconds_elapsed, score_home, score_away,
                  score_home - score_away AS margin, sign(score_home - score_away) AS sgn
           FROM events_b WHERE score_home IS NOT NULL AND score_away IS NOT NULL)
SELECT game_id, action_number, period, seconds_elapsed, score_home, score_away, margin,
       coalesce(sgn <> 0 AND sgn <> last(CASE WHEN sgn <> 0 THEN sgn END IGNORE NULLS) OVER (
           PARTITION BY game_id ORDER BY action_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           false) AS lead_change
FROM r""", ("period", "seconds_elapsed", "score_home", "score_away"))

SCORING_RUNS_SQL = with_events("""
WITH r AS (SELECT game_id, action_number,
                  score_home - lag(score_home) OVER (PARTITION BY game_id ORDER BY action_number) AS hr,
                  score_away - lag(score_away) OVER (PARTITION BY game_id ORDER BY action_number) AS ar
           FROM events_b),
s AS (SELECT game_id, action_number,
             CASE WHEN hr > 0 AND NOT coalesce(ar > 0, false) THEN 'home'
                  WHEN ar > 0 AND NOT coalesce(hr > 0, false) THEN 'away' END AS side,
             CASE WHEN hr > 0 AND NOT coalesce(ar > 0, false) THEN hr ELSE ar END AS pts
      FROM r),
f AS (SELECT *, CASE WHEN side IS DISTINCT FROM lag(side) OVER (PARTITION BY game_id ORDER BY action_number)
                    THEN 1 ELSE 0 END AS start
      FROM s WHERE side IS NOT NULL),
n AS (SELECT *, sum(start) OVER (PARTITION BY game_id ORDER BY action_number
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f)
SELECT game_id, min(action_number) AS start_action, max(action_number) AS end_action, side,
       CAST(sum(pts) AS INTEGER) AS points, count(*) AS events
FROM n GROUP BY game_id, run, side HAVING sum(pts) >= 8""", ("score_home", "score_away"))

EMPIRICAL_WIN_PROBABILITY_SQL = with_events("""
SELECT CAST(floor(e.seconds_elapsed / 240) AS BIGINT) AS time_bucket,
       CAST(greatest(-20, least(20, e.score_home - e.score_away)) AS INTEGER) AS margin_bucket,
       count(*) AS events, count(DISTINCT e.game_id) AS games,
       round(avg(CASE WHEN g.home_score > g.away_score THEN 1.0 ELSE 0.0 END), 4) AS home_win_prob
FROM events_b e JOIN games_b g USING (game_id)
WHERE e.score_home - e.score_away IS NOT NULL AND e.seconds_elapsed IS NOT NULL
  AND g.home_score IS NOT NULL AND g.away_score IS NOT NULL AND g.home_score <> g.away_score
GROUP BY ALL""", ("score_home", "score_away", "seconds_elapsed"), "games_b")

CLUTCH_EVENTS_SQL = with_events(f"""
SELECT game_id, action_number, period, seconds_elapsed, team_id, person_id, action_type, margin_before
FROM (SELECT *, period AS p,
             CAST(coalesce(lag(score_home) OVER w, 0) - coalesce(lag(score_away) OVER w, 0) AS INTEGER)
             AS margin_before,
             CASE WHEN row_number() OVER w = 1 THEN 0 END AS first_flag
      FROM events_b WINDOW w AS (PARTITION BY game_id ORDER BY action_number))
WHERE p >= 4 AND {_PERIOD_LEN} - (seconds_elapsed - {_PERIOD_START}) <= 300
  AND abs(margin_before) <= 5""", ("period", "seconds_elapsed", "team_id", "person_id", "action_type", "score_home", "score_away"))

EVENT_SEARCH_SQL = with_events("""
SELECT game_id, action_number, period, clock, team_tri_code, player_name, action_type, description,
       score_home, score_away
FROM events_b ORDER BY game_id, period, action_number LIMIT 500""", _EVENT_BROWSER_COLUMNS)

EXPORT_GAME_EVENTS_SQL = with_events("""
SELECT game_id, action_number, period, clock, team_id, person_id, action_type, description,
       score_home, score_away
FROM events_b WHERE game_id IN (SELECT game_id FROM events_b GROUP BY game_id
                                ORDER BY count(*) DESC, game_id LIMIT 2)""", _EXPORT_COLUMNS)


# ------------------------------------------------------------- shot reports

_SHOTS = f"""(SELECT *, coalesce(shot_result = 'Made', false) AS is_made,
                    41.75 - y_legacy / 10.0 AS court_x, -x_legacy / 10.0 AS court_y,
                    CASE WHEN coalesce(shot_value, 2) = 3 THEN '3pt'
                         WHEN shot_distance IS NULL THEN 'Unknown'
                         WHEN shot_distance < 5 THEN 'Restricted area'
                         WHEN shot_distance < 16 THEN 'Mid-range (short)'
                         ELSE 'Mid-range (long 2)' END AS zone,
                    CASE WHEN shot_result = 'Made' THEN coalesce(shot_value, 2) ELSE 0 END AS pts
             FROM events_b WHERE is_field_goal)"""

SHOT_CHART_POINTS_SQL = with_events(f"""
SELECT game_id, action_number, person_id, team_id, period, court_x, court_y, shot_value,
       shot_distance, is_made FROM {_SHOTS}""", _SHOT_COLUMNS)

SHOT_SUMMARY_SQL = with_events(f"""
SELECT s.person_id, g.season_year, count(*) AS fga, count(*) FILTER (WHERE s.is_made) AS fgm,
       round(count(*) FILTER (WHERE s.is_made) / count(*), 4) AS fg_pct, sum(s.pts) AS points,
       round(sum(s.pts) / count(*), 4) AS pps
FROM {_SHOTS} s LEFT JOIN games_b g USING (game_id) GROUP BY ALL""", _SHOT_COLUMNS, "games_b")

SHOT_DISTANCE_HISTOGRAM_SQL = with_events(f"""
WITH s AS (SELECT * FROM {_SHOTS} WHERE shot_distance IS NOT NULL),
b AS (SELECT min(shot_distance) AS lo, max(shot_distance) AS hi, (max(shot_distance) - min(shot_distance)) / 40 AS w FROM s)
SELECT bin, shot_result, lo + bin * w AS bin_start, count(*) AS shots
FROM (SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((shot_distance - lo) / w), 39) END AS INTEGER)
             AS bin, shot_result, lo, w FROM s, b)
GROUP BY bin, shot_result, lo, w""", _SHOT_COLUMNS)

SHOT_ZONE_BREAKDOWN_SQL = with_events(f"""
SELECT person_id, zone, fga, fgm, round(fgm / fga, 3) AS fg_pct,
       round(fga / sum(fga) OVER (PARTITION BY person_id), 3) AS share_of_fga
FROM (SELECT person_id, zone, count(*) AS fga, count(*) FILTER (WHERE is_made) AS fgm
      FROM {_SHOTS} GROUP BY ALL)""", _SHOT_COLUMNS)

ZONE_VS_LEAGUE_SQL = with_events(f"""
WITH s AS (SELECT x.*, g.season_year FROM {_SHOTS} x JOIN games_b g USING (game_id)
           WHERE g.season_year IS NOT NULL),
lg AS (SELECT season_year, zone, count(*) FILTER (WHERE is_made) / count(*) AS lp FROM s GROUP BY ALL),
per AS (SELECT person_id, season_year, zone, count(*) AS fga, count(*) FILTER (WHERE is_made) AS fgm
        FROM s WHERE person_id IS NOT NULL GROUP BY ALL)
SELECT person_id, season_year, zone, fga, fgm, round(fgm / fga, 4) AS fg_pct, round(lp, 4) AS league_pct,
       round(fgm / fga - lp, 4) AS diff
FROM per JOIN lg USING (season_year, zone)""", _SHOT_COLUMNS, "games_b")

ZONE_BY_SEASON_SQL = with_events(f"""
SELECT season_year, zone, fga, fgm, round(fgm / fga, 4) AS fg_pct,
       round(fga / sum(fga) OVER (PARTITION BY season_year), 4) AS share
FROM (SELECT g.season_year, s.zone, count(*) AS fga, count(*) FILTER (WHERE s.is_made) AS fgm
      FROM {_SHOTS} s LEFT JOIN games_b g USING (game_id) GROUP BY ALL)""", _SHOT_COLUMNS, "games_b")

_LOCATED = f"(SELECT * FROM {_SHOTS} WHERE court_x IS NOT NULL AND court_y IS NOT NULL)"

SHOT_GRID_HEATMAP_SQL = with_events(f"""
SELECT person_id, CAST(floor(court_x / 2.5) AS BIGINT) AS cell_x, CAST(floor(court_y / 2.5) AS BIGINT) AS cell_y,
       count(*) AS shots, round(count(*) FILTER (WHERE is_made) / count(*), 4) AS fg_pct,
       round(avg(pts), 4) AS pps
FROM {_LOCATED} GROUP BY ALL""", _SHOT_COLUMNS)

SHOT_HEXBIN_SQL = with_events(f"""
WITH c AS (SELECT is_made, (2.0 / 3.0 * court_x) / 2 AS q, (-court_x / 3 + sqrt(3) / 3 * court_y) / 2 AS r
           FROM {_LOCATED}),
d AS (SELECT *, -q - r AS s, round(q) AS rq, round(r) AS rr, round(-q - r) AS rs FROM c),
e AS (SELECT *, abs(rq - q) AS dq, abs(rr - r) AS dr, abs(rs - s) AS ds FROM d)
SELECT CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END AS BIGINT) AS hex_q,
       CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -rq - rs ELSE rr END AS BIGINT) AS hex_r,
       count(*) AS shots, count(*) FILTER (WHERE is_made) AS made
FROM e GROUP BY ALL""", _SHOT_COLUMNS)

SHOT_DENSITY_CONTOURS_SQL = with_events(f"""
WITH c AS (SELECT CAST(floor(court_x / 2.5) AS BIGINT) AS cx, CAST(floor(court_y / 2.5) AS BIGINT) AS cy,
                  count(*) AS n FROM {_LOCATED} GROUP BY ALL),
o AS (SELECT * FROM (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy))
SELECT cx + dx AS cell_x, cy + dy AS cell_y,
       CAST(sum(CASE WHEN dx = 0 AND dy = 0 THEN n ELSE 0 END) AS BIGINT) AS shots,
       CAST(sum(n) AS BIGINT) AS smoothed
FROM c, o GROUP BY ALL""", _SHOT_COLUMNS)

THREE_POINT_SPLITS_SQL = with_events("""
WITH who AS (SELECT p.first_name, p.last_name FROM events_b e JOIN players_b p USING (person_id)
             WHERE e.shot_value = 3 AND e.is_field_goal AND p.first_name IS NOT NULL
               AND p.last_name IS NOT NULL
             GROUP BY ALL ORDER BY count(*) DESC, p.first_name, p.last_name LIMIT 1)
SELECT e.shot_result, count(*) AS attempts, round(avg(e.shot_distance), 1) AS avg_dist_ft
FROM events_b e JOIN players_b p USING (person_id), who
WHERE e.shot_value = 3 AND e.is_field_goal AND p.first_name = who.first_name
  AND p.last_name = who.last_name
GROUP BY e.shot_result""", _SHOT_COLUMNS, "players_b")


# ------------------------------------------------------------- odds reports

_CLOSE = """(SELECT * FROM {src} WHERE NOT is_open AND snapshot_date IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY snapshot_date DESC,
                last_fetched DESC NULLS LAST, odds_date DESC) = 1)"""

ODDS_MARGIN_FIT_SQL = with_tables("""
SELECT season_year, count(*) AS games, round(regr_slope(y, x), 6) AS slope,
       round(regr_intercept(y, x), 6) AS intercept, round(corr(x, y), 6) AS r
FROM (SELECT g.season_year, 1 / o.decimal_home AS x, g.home_score - g.away_score AS y
      FROM odds_b o JOIN games_b g USING (game_id)
      WHERE o.is_open AND o.decimal_home > 1 AND g.home_score IS NOT NULL
        AND g.away_score IS NOT NULL AND g.season_year IS NOT NULL)
GROUP BY season_year HAVING count(*) >= 2 AND min(x) <> max(x)""", "odds_b", "games_b")

MAIN_LINE_RESOLUTION_SQL = with_tables("""
SELECT is_preseason, count(*) AS total, count(team1_id) AS team1_resolved,
       count(team2_id) AS team2_resolved,
       count(*) FILTER (WHERE team1_id IS NOT NULL AND team2_id IS NOT NULL) AS both_resolved,
       round(count(*) FILTER (WHERE team1_id IS NOT NULL AND team2_id IS NOT NULL) / count(*), 4)
       AS resolved_share
FROM main_lines_b GROUP BY is_preseason""", "main_lines_b")

MARKET_DIVERSITY_SQL = with_tables("""
SELECT CAST(row_number() OVER (ORDER BY distinct_markets DESC, total_quotes DESC, matchup ASC NULLS LAST)
            AS INTEGER) AS rank, matchup, distinct_markets, total_quotes, first_seen, last_seen
FROM (SELECT matchup, count(DISTINCT market) AS distinct_markets, count(*) AS total_quotes,
             min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
      FROM market_odds_b GROUP BY matchup)
QUALIFY rank <= 25""", "market_odds_b")

MARKET_FREQUENCY_SQL = with_tables("""
SELECT CAST(row_number() OVER (ORDER BY quotes DESC, market ASC NULLS LAST) AS INTEGER) AS rank,
       market, quotes
FROM (SELECT market, count(*) AS quotes FROM market_odds_b GROUP BY market)
QUALIFY rank <= 30""", "market_odds_b")

ODDS_COVERAGE_BY_SEASON_SQL = with_tables("""
SELECT c.season_year, c.games_with_open_line, t.games_in_season,
       round(c.games_with_open_line / t.games_in_season, 4) AS coverage
FROM (SELECT g.season_year, count(DISTINCT o.game_id) AS games_with_open_line
      FROM odds_b o JOIN games_b g USING (game_id) WHERE o.is_open GROUP BY g.season_year) c
LEFT JOIN (SELECT season_year, count(*) AS games_in_season FROM games_b GROUP BY season_year) t
       ON t.season_year IS NOT DISTINCT FROM c.season_year""", "odds_b", "games_b")

CLOSING_LINE_VALUE_SQL = with_tables(f"""
WITH u AS (SELECT * FROM odds_b WHERE decimal_home > 1),
r AS (SELECT o.game_id, g.season_year, 1 / o.decimal_home AS op, 1 / c.decimal_home AS cp
      FROM u o JOIN {_CLOSE.format(src='u')} c USING (game_id) JOIN games_b g USING (game_id)
      WHERE o.is_open)
SELECT game_id, season_year, round(op, 6) AS open_p, round(cp, 6) AS close_p, round(cp - op, 6) AS clv,
       round((rank() OVER (PARTITION BY season_year ORDER BY cp - op) - 1)
             / count(*) OVER (PARTITION BY season_year), 4) AS clv_pct_rank
FROM r""", "odds_b", "games_b")

LINE_MOVEMENT_SQL = with_tables("""
WITH r AS (SELECT game_id, decimal_home,
                  row_number() OVER w AS seq,
                  decimal_home <> lag(decimal_home) OVER w AS moved
           FROM odds_b WHERE decimal_home IS NOT NULL
           WINDOW w AS (PARTITION BY game_id ORDER BY is_open DESC, snapshot_date ASC NULLS LAST,
                        last_fetched ASC NULLS FIRST, odds_date ASC NULLS LAST))
SELECT game_id, count(*) AS snapshots, round(arg_min(decimal_home, seq), 6) AS first_home,
       round(arg_max(decimal_home, seq), 6) AS last_home,
       round(arg_max(decimal_home, seq) - arg_min(decimal_home, seq), 6) AS delta,
       count(*) FILTER (WHERE moved) AS moves
FROM r GROUP BY game_id""", "odds_b")

HOME_DOG_ROI_SQL = with_tables(f"""
SELECT g.season_year, count(*) AS bets, count(*) FILTER (WHERE g.home_score > g.away_score) AS wins,
       {_xsum("CASE WHEN g.home_score > g.away_score THEN c.decimal_home - 1 ELSE -1 END", 4)} AS profit,
       {_xavg("CASE WHEN g.home_score > g.away_score THEN c.decimal_home - 1 ELSE -1 END", 4)} AS roi
FROM {_CLOSE.format(src='odds_b')} c JOIN games_b g USING (game_id)
WHERE c.decimal_home > 1 AND c.decimal_away > 1 AND c.decimal_home > c.decimal_away
  AND c.decimal_home - c.decimal_away > 0
  AND g.home_score IS NOT NULL AND g.away_score IS NOT NULL AND g.home_score <> g.away_score
GROUP BY g.season_year""", "odds_b", "games_b")

_OPEN_RESULTS = """(SELECT o.game_id, o.decimal_home, o.decimal_away, g.season_year, g.game_date,
                          g.home_team_id, g.away_team_id, g.home_score, g.away_score
                   FROM odds_b o JOIN games_b g USING (game_id)
                   WHERE o.is_open AND o.decimal_home > 1 AND o.decimal_away > 1
                     AND g.home_score IS NOT NULL AND g.away_score IS NOT NULL
                     AND g.home_score <> g.away_score AND g.season_year IS NOT NULL)"""

FAVOURITE_RECORD_SQL = with_tables(f"""
SELECT season_year, count(*) AS games,
       count(*) FILTER (WHERE (decimal_home < decimal_away) = (home_score > away_score)) AS favourite_wins,
       round(count(*) FILTER (WHERE (decimal_home < decimal_away) = (home_score > away_score)) / count(*), 4)
       AS favourite_win_pct,
       count(*) FILTER (WHERE decimal_home < decimal_away) AS home_favourite_games
FROM {_OPEN_RESULTS} WHERE decimal_home <> decimal_away GROUP BY season_year""", "odds_b", "games_b")

BIGGEST_UPSETS_SQL = with_tables(f"""
SELECT CAST(row_number() OVER (ORDER BY winner_odds DESC, game_id) AS INTEGER) AS rank, *
FROM (SELECT game_id, season_year, game_date,
             CASE WHEN home_score > away_score THEN home_team_id ELSE away_team_id END AS winner_id,
             CASE WHEN home_score > away_score THEN decimal_home ELSE decimal_away END AS winner_odds,
             CASE WHEN home_score > away_score THEN decimal_away ELSE decimal_home END AS loser_odds,
             CAST(abs(home_score - away_score) AS INTEGER) AS margin
      FROM {_OPEN_RESULTS})
WHERE winner_odds > loser_odds QUALIFY rank <= 25""", "odds_b", "games_b")


# -------------------------------------------------------- officials reports

OFFICIAL_GAME_COUNTS_SQL = with_tables("""
SELECT CAST(row_number() OVER (ORDER BY games DESC, official_name) AS INTEGER) AS rank, official_name, games
FROM (SELECT official_name, count(*) AS games FROM officials_b GROUP BY official_name)
QUALIFY rank <= 25""", "officials_b")

COMMON_CREWS_SQL = with_tables("""
SELECT CAST(row_number() OVER (ORDER BY games DESC, crew) AS INTEGER) AS rank, crew, games
FROM (SELECT crew, count(*) AS games FROM (
          SELECT game_id, string_agg(official_name, ' / ' ORDER BY official_name) AS crew
          FROM officials_b GROUP BY game_id HAVING count(*) = 3) GROUP BY crew)
QUALIFY rank <= 15""", "officials_b")

OFFICIAL_TEAM_AFFINITY_SQL = with_tables(f"""
WITH s AS (SELECT game_id, team_id, team_pts > opp_pts AS win FROM {_sides(
    _DECIDED.format(extra=""), "season_year")}),
rate AS (SELECT team_id, avg(CASE WHEN win THEN 1.0 ELSE 0.0 END) AS rate FROM s GROUP BY team_id),
p AS (SELECT o.official_name, s.team_id, count(*) AS games, count(*) FILTER (WHERE s.win) AS wins
      FROM officials_b o JOIN s USING (game_id) GROUP BY ALL HAVING count(*) >= 10)
SELECT official_name, p.team_id, games, wins, round(wins / games, 4) AS observed,
       round(rate, 4) AS team_rate, round(CASE WHEN rate <> 0 THEN (wins / games) / rate END, 4) AS lift
FROM p JOIN rate ON rate.team_id = p.team_id""", "games_b", "officials_b")


# ----------------------------------------------------------- quality reports

def _orphans(rule: str, child: str, key: str, parent: str, pkey: str) -> str:
    return f"""SELECT '{rule}' AS rule, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{key} IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.{key} IS NOT NULL AND c.{key} NOT IN
                        (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS orphans
FROM {child} c"""


INTEGRITY_REPORT_SQL = with_tables(
    "SELECT rule, child_rows, null_keys, orphans, round(CASE WHEN child_rows > 0 "
    "THEN 100.0 * orphans / child_rows ELSE 0 END, 3) AS orphan_pct FROM ("
    + " UNION ALL ".join([
        _orphans("event_game", "events_b", "game_id", "games_b", "game_id"),
        _orphans("player_game_game", "player_games_b", "game_id", "games_b", "game_id"),
        _orphans("player_game_person", "player_games_b", "person_id", "players_b", "person_id"),
        _orphans("team_game_game", "team_games_b", "game_id", "games_b", "game_id")]) + ")",
    "events_b", "player_games_b", "team_games_b", "games_b", "players_b")

_DAMAGED = "(contains({c}, 'Ã') OR contains({c}, 'Â') OR contains({c}, 'â€') OR contains({c}, chr(160)))"

MOJIBAKE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS rows_scanned, "
    f"count(*) FILTER (WHERE {_DAMAGED.format(c=c)}) AS damaged, "
    f"min({c}) FILTER (WHERE {_DAMAGED.format(c=c)}) AS example FROM {t}"
    for t, c in (("players", "first_name"), ("players", "last_name"), ("players", "school"),
                 ("franchises", "team_city"), ("franchises", "team_name"),
                 ("games", "arena_name"), ("games", "officials")))

SOURCE_COVERAGE_SQL = "WITH " + ", ".join(
    f"k_{t} AS (SELECT DISTINCT {_key('game_id')} AS k FROM {t} WHERE NOT {_overlong('game_id')})"
    for t in ("games", "team_box", "player_box", "play_by_play", "game_odds")) + " " + " UNION ALL ".join(
    f"SELECT 'games' AS left_table, '{t}' AS right_table, "
    f"(SELECT count(*) FROM k_games WHERE k IN (SELECT k FROM k_{t})) AS both, "
    f"(SELECT count(*) FROM k_games WHERE k NOT IN (SELECT k FROM k_{t})) AS only_left, "
    f"(SELECT count(*) FROM k_{t} WHERE k NOT IN (SELECT k FROM k_games)) AS only_right"
    for t in ("team_box", "player_box", "play_by_play", "game_odds"))


# -------------------------------------------------------------- chat reports

CHAT_HISTORY_CONTEXT_SQL = """
SELECT conv_id, turn, role,
       array_to_string(list('[' || coalesce(role, 'unknown') || ': "' || substr(coalesce(text, ''), 1, 200)
                            || '"]') OVER (PARTITION BY conv_id ORDER BY turn ASC NULLS FIRST,
                                           role ASC NULLS FIRST, text ASC NULLS FIRST
                                           ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), chr(10)) AS context
FROM conversations WHERE turn IS NOT NULL"""

_DENY = ("CREATE", "DROP", "ALTER", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REPLACE", "GRANT",
         "REVOKE", "EXEC", "EXECUTE", "LOAD", "IMPORT", "ATTACH", "DETACH")

TEXT_POLICY_SCAN_SQL = f"""
WITH r AS (SELECT conv_id, turn, upper({_strip('text')}) LIKE 'SELECT%' AS starts_select,
                  list_sort(list_filter([{', '.join(repr(w) for w in _DENY)}],
                      lambda w: regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])' || w || '([^\\p{{L}}\\p{{N}}_]|$)')))
                  AS words
           FROM conversations WHERE text IS NOT NULL)
SELECT conv_id, turn, starts_select,
       CASE WHEN len(words) > 0 THEN array_to_string(words, ', ') END AS hits,
       starts_select AND len(words) = 0 AS safe
FROM r"""

STREAM_HOURLY_ACTION_COUNTS_SQL = f"""
SELECT date_trunc('hour', time_actual) AS window_start,
       date_trunc('hour', time_actual) + INTERVAL 1 HOUR AS window_end, action_type,
       count(DISTINCT (game_id, action_number)) AS events
FROM (SELECT {_key('game_id')} AS game_id, action_number, action_type,
             CAST(time_actual AS TIMESTAMP) AS time_actual FROM play_by_play)
WHERE time_actual IS NOT NULL GROUP BY ALL"""

BUILD_WAREHOUSE_SQL = with_tables(" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {cte}" for name, cte in (
        ("build_players", "players_b"), ("build_franchises", "franchises_b"),
        ("team_current", "team_current_b"), ("build_arenas", "arenas_b"), ("build_dates", "dates_b"),
        ("build_games", "games_b"), ("build_game_officials", "officials_b"),
        ("build_scheduled_games", "scheduled_b"), ("build_team_game_stats", "team_games_b"),
        ("build_team_game_periods", "team_periods_b"), ("build_player_game_stats", "player_games_b"),
        ("build_play_by_play", "events_b"), ("build_odds_snapshots", "odds_b"),
        ("build_main_lines", "main_lines_b"), ("build_market_odds", "market_odds_b"))),
    "players_b", "franchises_b", "team_current_b", "arenas_b", "dates_b", "games_b", "officials_b",
    "scheduled_b", "team_games_b", "team_periods_b", "player_games_b", "events_b", "odds_b",
    "main_lines_b", "market_odds_b")

_NOT_WORD = "[^\\p{L}\\p{N}_]"
_RE_QUOTE = "regexp_replace({c}, '([.^$*+?()\\[\\]{{}}|\\\\-])', '\\\\\\1', 'g')"

MESSAGE_ENTITY_TAGS_SQL = with_tables(f"""
WITH m AS (SELECT conv_id, turn, text, lower(text) AS lc FROM conversations WHERE text IS NOT NULL),
ph AS (SELECT 'player' AS entity_type, person_id AS entity_id,
              {_strip("regexp_replace(first_name || ' ' || last_name, '\\s+', ' ', 'g')")} AS entity
       FROM players_b),
dict AS (SELECT entity_type, entity_id, entity, lower(entity) AS phrase FROM ph WHERE entity IS NOT NULL
         UNION ALL SELECT 'team', team_id, team_city || ' ' || team_name, lower(team_name) FROM team_current_b
         UNION ALL SELECT 'team', team_id, team_city || ' ' || team_name, lower(team_city || ' ' || team_name)
                   FROM team_current_b),
cand AS MATERIALIZED (SELECT m.conv_id, m.turn, m.lc, d.entity_type, d.entity_id, d.entity, d.phrase
                      FROM m, dict d
                      WHERE d.phrase IS NOT NULL AND trim(d.phrase) <> '' AND contains(m.lc, d.phrase)),
named AS (SELECT conv_id, turn, entity_type, entity_id, entity FROM cand
          WHERE regexp_matches(lc, '(^|{_NOT_WORD})' || {_RE_QUOTE.format(c="phrase")} || '({_NOT_WORD}|$)')),
acand AS MATERIALIZED (SELECT m.conv_id, m.turn, m.text, t.team_id, t.team_city || ' ' || t.team_name AS entity,
                              t.team_abbrev
                       FROM m, team_current_b t
                       WHERE t.team_abbrev IS NOT NULL AND t.team_abbrev <> '' AND contains(m.text, t.team_abbrev)),
abbr AS (SELECT conv_id, turn, 'team' AS entity_type, team_id AS entity_id, entity FROM acand
         WHERE regexp_matches(text, '(^|{_NOT_WORD})' || {_RE_QUOTE.format(c="team_abbrev")} || '({_NOT_WORD}|$)')),
seasons AS (SELECT conv_id, turn, 'season' AS entity_type, CAST(NULL AS BIGINT) AS entity_id,
                   unnest(regexp_extract_all(text, '(^|{_NOT_WORD})(\\d{{4}}-\\d{{2}})({_NOT_WORD}|$)', 2)) AS entity
            FROM m)
SELECT DISTINCT * FROM (SELECT * FROM named UNION ALL SELECT * FROM abbr UNION ALL SELECT * FROM seasons)""",
    "players_b", "team_current_b")

REJECTED_GAMES_SQL = f"""
SELECT game_id, length(trim(game_id)) AS id_length, game_date, home_team_id, away_team_id,
       home_score, away_score
FROM games WHERE {_overlong('game_id')}"""

# ------------------------------------------------------- across the sources

_DIET_COLUMNS = ("team_id", "is_field_goal", "shot_value", "shot_result", "x_legacy", "y_legacy")

TEAM_SHOT_DIET_SQL = with_events("""
SELECT season_year, team_id, zone, count(*) AS fga, count(*) FILTER (WHERE shot_result = 'Made') AS fgm,
       count(*) FILTER (WHERE shot_result = 'Made') / count(*) AS fg_pct,
       coalesce(sum(worth) FILTER (WHERE shot_result = 'Made'), 0) / count(*) AS points_per_shot,
       count(*) / sum(count(*)) OVER (PARTITION BY season_year, team_id) AS share
FROM (SELECT g.season_year, e.team_id, e.shot_result, CASE WHEN shot_value = 3 THEN 3 ELSE 2 END AS worth,
             CASE WHEN x_legacy IS NULL OR y_legacy IS NULL THEN 'Unknown'
                  WHEN shot_value = 3 AND y_legacy <= 87.5 THEN 'Corner 3'
                  WHEN shot_value = 3 THEN 'Above-break 3'
                  WHEN x_legacy * x_legacy + y_legacy * y_legacy < 2500 THEN 'Restricted area'
                  WHEN x_legacy BETWEEN -80 AND 80 AND y_legacy <= 137.5 THEN 'Paint'
                  ELSE 'Mid-range' END AS zone
      FROM events_b e LEFT JOIN games_b g USING (game_id) WHERE is_field_goal)
GROUP BY season_year, team_id, zone""", _DIET_COLUMNS, "games_b")

SCORE_RECONCILIATION_SQL = with_events("""
SELECT game_id, side, team_id, game_score, event_score, team_score, player_score,
       CAST(len(scores) AS INTEGER) AS sources,
       CASE WHEN len(scores) >= 2 THEN list_max(scores) - list_min(scores) END AS difference
FROM (SELECT s.*, t.pts AS team_score, p.player_score,
             list_filter([game_score, event_score, t.pts, p.player_score], lambda x: x IS NOT NULL) AS scores
      FROM (SELECT game_id, 'home' AS side, home_team_id AS team_id, home_score AS game_score,
                   (SELECT max(score_home) FROM events_b e WHERE e.game_id = g.game_id) AS event_score
            FROM games_b g
            UNION ALL
            SELECT game_id, 'away', away_team_id, away_score,
                   (SELECT max(score_away) FROM events_b e WHERE e.game_id = g.game_id)
            FROM games_b g) s
      LEFT JOIN team_games_b t USING (game_id, team_id)
      LEFT JOIN (SELECT game_id, team_id, CAST(sum(points) AS BIGINT) AS player_score
                 FROM player_games_b GROUP BY ALL) p USING (game_id, team_id))""",
    ("score_home", "score_away"), "games_b", "team_games_b", "player_games_b")

AGAINST_THE_SPREAD_SQL = with_tables("""
SELECT season_year, team_id, count(*) AS lines, count(*) FILTER (WHERE own + spread > other) AS covers,
       count(*) FILTER (WHERE own + spread = other) AS pushes,
       count(*) FILTER (WHERE own + spread < other) AS fails,
       count(*) FILTER (WHERE own + other > over_total) AS overs,
       count(*) FILTER (WHERE own + other < over_total) AS unders
FROM (SELECT season_year, over_total, unnest([
               {'team_id': team1_id, 'own': away_score, 'other': home_score, 'spread': team1_spread},
               {'team_id': team2_id, 'own': home_score, 'other': away_score, 'spread': team2_spread}],
             recursive := true)
      FROM (SELECT * FROM main_lines_b m JOIN games_b g
              ON g.away_team_id = m.team1_id AND g.home_team_id = m.team2_id
             AND g.game_date BETWEEN CAST(m.snapshot_ts AS DATE) AND CAST(m.snapshot_ts AS DATE) + 7
            QUALIFY row_number() OVER (PARTITION BY game_link ORDER BY game_date, game_id) = 1)
      WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND season_year IS NOT NULL)
GROUP BY season_year, team_id""", "main_lines_b", "games_b")

BUILD_POSSESSIONS_SQL = with_events("""
SELECT game_id, CAST(dense_rank() OVER (PARTITION BY game_id ORDER BY start_action) AS INTEGER) AS possession,
       period, team_id, start_action, end_action, shots, points, ended_by
FROM (SELECT game_id, period, team_id, min(action_number) AS start_action, max(action_number) AS end_action,
             count(*) FILTER (WHERE action_type IN ('2pt', '3pt')) AS shots,
             CAST(coalesce(sum(CASE action_type WHEN '3pt' THEN 3 WHEN '2pt' THEN 2 WHEN 'freethrow' THEN 1 END)
                           FILTER (WHERE shot_result = 'Made'), 0) AS BIGINT) AS points,
             arg_max(action_type, action_number) AS ended_by
      FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY action_number)
                      - row_number() OVER (PARTITION BY game_id, period, team_id ORDER BY action_number) AS island
            FROM events_b WHERE team_id IS NOT NULL
             AND action_type IN ('2pt', '3pt', 'freethrow', 'rebound', 'turnover'))
      GROUP BY game_id, period, team_id, island)""", ("period", "team_id", "action_type", "shot_result"))

WIN_PROBABILITY_ADDED_SQL = with_events("""
SELECT season_year, person_id, count(*) AS events, round(CAST(sum(credit) AS DOUBLE), 6) AS wpa
FROM (SELECT season_year, person_id,
             CASE team_id WHEN home_team_id THEN 1 WHEN away_team_id THEN -1 END
             * coalesce(chance - lag(chance) OVER (PARTITION BY game_id ORDER BY action_number), 0) AS credit
      FROM (SELECT *, CAST(avg(home_won) OVER (PARTITION BY floor(seconds_elapsed / 240),
                                               greatest(-20, least(20, margin))) AS DECIMAL(20, 15)) AS chance
            FROM (SELECT e.*, e.score_home - e.score_away AS margin, season_year, home_team_id, away_team_id,
                         CASE WHEN g.home_score > g.away_score THEN 1.0 ELSE 0.0 END AS home_won
                  FROM events_b e JOIN games_b g USING (game_id)
                  WHERE g.home_score <> g.away_score AND e.score_home - e.score_away IS NOT NULL
                    AND seconds_elapsed IS NOT NULL)))
WHERE person_id IS NOT NULL AND credit IS NOT NULL
GROUP BY ALL""", ("seconds_elapsed", "score_home", "score_away", "team_id", "person_id"), "games_b")

PLAYER_TEAM_STAYS_SQL = with_tables("""
SELECT person_id, CAST(row_number() OVER (PARTITION BY person_id ORDER BY first_place) AS INTEGER) AS stay,
       team_id, first_date, last_date, games, played
FROM (SELECT person_id, team_id, min(place) AS first_place, min(game_date) AS first_date,
             max(game_date) AS last_date, count(*) AS games, count(*) FILTER (WHERE num_minutes > 0) AS played
      FROM (SELECT *, place - row_number() OVER (PARTITION BY person_id, team_id ORDER BY place) AS island
            FROM (SELECT p.person_id, p.team_id, p.num_minutes, g.game_date, row_number() OVER (
                             PARTITION BY p.person_id ORDER BY g.game_date, game_id) AS place
                  FROM player_games_b p JOIN games_b g USING (game_id) WHERE g.game_date IS NOT NULL))
      GROUP BY person_id, team_id, island)""", "player_games_b", "games_b")

DAILY_STANDINGS_SQL = with_tables("""
SELECT season_year, standings_date, team_id, conference, wins, losses,
       CAST(rank() OVER (PARTITION BY season_year, standings_date, conference
                         ORDER BY CASE WHEN wins + losses = 0 THEN 0 ELSE wins / (wins + losses) END DESC)
            AS INTEGER) AS place,
       (max(wins - losses) OVER (PARTITION BY season_year, standings_date, conference) - (wins - losses)) / 2
       AS games_behind
FROM (SELECT d.season_year, d.game_date AS standings_date, t.team_id, trim(c.conference) AS conference,
             count(*) FILTER (WHERE r.game_date <= d.game_date AND r.won) AS wins,
             count(*) FILTER (WHERE r.game_date <= d.game_date AND NOT r.won) AS losses
      FROM (SELECT DISTINCT season_year, game_date FROM results) d
      JOIN (SELECT DISTINCT season_year, team_id FROM results) t USING (season_year)
      JOIN results r ON r.season_year = d.season_year AND r.team_id = t.team_id
      LEFT JOIN team_conferences c ON c.team_id = t.team_id
      GROUP BY ALL)""", "games_b", extra="""
results AS (SELECT season_year, game_date, unnest([
                     {'team_id': home_team_id, 'won': home_score > away_score},
                     {'team_id': away_team_id, 'won': home_score < away_score}], recursive := true)
            FROM games_b WHERE season_type = 'Regular' AND season_year IS NOT NULL AND game_date IS NOT NULL
                           AND home_score <> away_score)""")

SETTLE_PLAYER_MARKETS_SQL = with_tables("""
SELECT market, selection, matchup, snapshot_ts, odds, game_id, person_id, actual, outcome,
       CASE WHEN odds IS NULL OR outcome = 'unmatched' THEN NULL WHEN outcome = 'won' THEN odds - 1
            WHEN outcome = 'lost' THEN -1 ELSE 0 END AS profit
FROM (SELECT *, CASE WHEN person_id IS NULL THEN 'unmatched'
                     WHEN actual IS NULL OR actual = line THEN 'void'
                     WHEN (actual > line) = (side = 'Over') THEN 'won' ELSE 'lost' END AS outcome
      FROM (SELECT q.*, p.person_id, CAST(CASE market WHEN 'Player Points' THEN points WHEN 'Player Rebounds' THEN reb
                                                      ELSE assists END AS INTEGER) AS actual
            FROM placed q LEFT JOIN (
                SELECT b.game_id, name, any_value(b.person_id) AS person_id, max(points) AS points, max(reb) AS reb,
                       max(assists) AS assists
                FROM player_games_b b JOIN (
                    SELECT person_id, lower(trim(regexp_replace(first_name || ' ' || last_name, '\\s+', ' ', 'g'))) AS name
                    FROM players_b) USING (person_id)
                GROUP BY b.game_id, name HAVING count(DISTINCT b.person_id) = 1) p
            ON p.game_id = q.game_id AND p.name = q.name))""",
    "market_odds_b", "team_current_b", "games_b", "player_games_b", "players_b", extra="""
teams AS (SELECT team_city || ' ' || team_name AS full_name, min(team_id) AS team_id FROM team_current_b GROUP BY 1),
quotes AS (SELECT *, lower(trim(regexp_replace(regexp_extract(selection, '^(.*) (Over|Under) ', 1), '\\s+', ' ', 'g'))) AS name,
                  regexp_extract(selection, ' (Over|Under) [^ ]+$', 1) AS side,
                  CAST(regexp_extract(selection, '([^ ]+)$', 1) AS DOUBLE) AS line
           FROM market_odds_b WHERE market IN ('Player Points', 'Player Rebounds', 'Player Assists')
             AND regexp_matches(selection, ' (Over|Under) [0-9.]+$')),
placed AS (SELECT *, (SELECT arg_min(g.game_id, (g.game_date, g.game_id))
                      FROM games_b g JOIN teams a ON a.team_id = g.away_team_id JOIN teams h ON h.team_id = g.home_team_id
                      WHERE a.full_name || ' @ ' || h.full_name = q.matchup
                        AND g.game_date BETWEEN CAST(q.snapshot_ts AS DATE) AND CAST(q.snapshot_ts AS DATE) + 7) AS game_id
           FROM quotes q)""")

"""Play-by-play reports: browsing, margins, runs, clutch time, win probability.

Every ordered computation is a window partitioned by game (a game holds a
few hundred events), so the busiest team's games still spread over many
tasks; nothing orders the whole event table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import clock
from courtside.operators.dedup import ascending, descending
from courtside.operators.ranking import top_k
from courtside.plans.common import rounded

# Clutch time: at most this many seconds left in the fourth period or overtime...
CLUTCH_SECONDS_LEFT = 300
# ...with the score this close.
CLUTCH_MARGIN = 5
# Buckets of the empirical win probability: margin clamp and time slice (seconds).
MARGIN_CLAMP = 20
TIME_BUCKET_SECONDS = 240


def _by_game():
    return Window.partitionBy("game_id").orderBy("action_number")


def action_distribution(events: DataFrame, k: int = 15) -> DataFrame:
    """Most frequent action types, top k."""
    counts = events.groupBy("action_type").agg(F.count(F.lit(1)).alias("events"))
    return top_k(counts, [descending("events"), ascending("action_type")], k)


def margin_timeline(events: DataFrame) -> DataFrame:
    """Score margin after every event, with lead changes."""
    rows = events.where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    margin = F.col("score_home") - F.col("score_away")
    rows = rows.select("game_id", "action_number", "period", "seconds_elapsed", "score_home",
                       "score_away", margin.alias("margin"),
                       F.signum(margin).cast("int").alias("sign"))
    earlier = _by_game().rowsBetween(Window.unboundedPreceding, -1)
    prev_sign = F.last(F.when(F.col("sign") != 0, F.col("sign")), ignorenulls=True).over(earlier)
    lead_change = F.coalesce((F.col("sign") != 0) & (F.col("sign") != prev_sign), F.lit(False))
    return rows.select("game_id", "action_number", "period", "seconds_elapsed", "score_home",
                       "score_away", "margin", lead_change.alias("lead_change"))


def scoring_runs(events: DataFrame, min_points: int = 8) -> DataFrame:
    """Unanswered scoring runs: maximal sequences of scoring events by one side.

    Gaps and islands: a scoring event starts a new run when its side differs
    from the previous scoring event's side; a running sum of those starts
    numbers the runs.
    """
    w = _by_game()
    home_rise = F.col("score_home") - F.lag("score_home").over(w)
    away_rise = F.col("score_away") - F.lag("score_away").over(w)
    rows = events.select("game_id", "action_number", home_rise.alias("hr"), away_rise.alias("ar"))
    # A score rises only when both it and the previous one are known.
    home_up = F.coalesce(F.col("hr") > 0, F.lit(False))
    away_up = F.coalesce(F.col("ar") > 0, F.lit(False))
    side = F.when(home_up & ~away_up, "home").when(away_up & ~home_up, "away")
    scoring = rows.select("game_id", "action_number", side.alias("side"),
                          F.when(side == "home", F.col("hr")).otherwise(F.col("ar")).alias("pts"))
    scoring = scoring.where(F.col("side").isNotNull())
    starts = F.coalesce(F.col("side") != F.lag("side").over(w), F.lit(True)).cast("int")
    numbered = scoring.withColumn("start", starts).withColumn(
        "run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = numbered.groupBy("game_id", "run", "side").agg(
        F.min("action_number").alias("start_action"), F.max("action_number").alias("end_action"),
        F.sum("pts").cast("int").alias("points"), F.count(F.lit(1)).alias("events"))
    return runs.where(F.col("points") >= min_points).select(
        "game_id", "start_action", "end_action", "side", "points", "events")


def _in_buckets(events: DataFrame, games: DataFrame) -> DataFrame:
    """Events of decided games with a known score and time, in buckets of time and margin."""
    finals = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                         & (F.col("home_score") != F.col("away_score"))).select(
        *games.columns, (F.col("home_score") > F.col("away_score")).alias("home_won")).drop(
        "home_score", "away_score")
    margin = F.col("score_home") - F.col("score_away")
    rows = events.where(margin.isNotNull() & F.col("seconds_elapsed").isNotNull()).select(
        "*", F.floor(F.col("seconds_elapsed") / TIME_BUCKET_SECONDS).alias("time_bucket"),
        F.greatest(F.lit(-MARGIN_CLAMP), F.least(F.lit(MARGIN_CLAMP), margin)).cast("int").alias("margin_bucket"))
    return rows.join(finals, "game_id")


def _bucket_results(bucketed: DataFrame) -> DataFrame:
    """Events, games and events of home wins (won) per bucket of time and margin."""
    # Events per (bucket, game) first: the distinct game count is then a plain
    # row count, and the second aggregation sees one row per game and bucket.
    per_game = bucketed.groupBy("time_bucket", "margin_bucket", "game_id", "home_won").agg(
        F.count(F.lit(1)).alias("n"))
    return per_game.groupBy("time_bucket", "margin_bucket").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("home_won"), F.col("n")).otherwise(0)).alias("won"))


def empirical_win_probability(events: DataFrame, games: DataFrame) -> DataFrame:
    """How often the home side won, by score margin and elapsed-time bucket."""
    results = _bucket_results(_in_buckets(events, games.select("game_id", "home_score", "away_score")))
    return results.select("time_bucket", "margin_bucket", "events", "games",
                          rounded(F.col("won") / F.col("events"), 4).alias("home_win_prob"))


# Chances are added up as decimals, so that a sum does not depend on the order of events.
CHANCE = "decimal(20,15)"


def win_probability_added(events: DataFrame, games: DataFrame) -> DataFrame:
    """How much each player's events moved their team's chance of winning, per season.

    An event moves the chance from that of the game's event before it to its own; a game's
    first event moves nothing.  The table of chances has at most one row for each margin
    and time slice of the longest game, so it is sent to every task.
    """
    rows = _in_buckets(events, games.select("game_id", "season_year", "home_team_id", "away_team_id",
                                            "home_score", "away_score"))
    chances = _bucket_results(rows).select("time_bucket", "margin_bucket",
                                           (F.col("won") / F.col("events")).cast(CHANCE).alias("chance"))
    rows = rows.join(F.broadcast(chances), ["time_bucket", "margin_bucket"])
    change = F.col("chance") - F.lag("chance").over(_by_game())
    moved = rows.select("season_year", "person_id", "team_id", "home_team_id", "away_team_id",
                        F.coalesce(change, F.lit(0)).alias("change"))
    credit = (F.when(F.col("team_id") == F.col("home_team_id"), F.col("change"))
              .when(F.col("team_id") == F.col("away_team_id"), -F.col("change")))
    return (moved.select("season_year", "person_id", credit.alias("credit"))
            .where(F.col("person_id").isNotNull() & F.col("credit").isNotNull())
            .groupBy("season_year", "person_id")
            .agg(F.count(F.lit(1)).alias("events"), rounded(F.sum("credit"), 6).alias("wpa")))


def clutch_events(events: DataFrame, seconds_left: int = CLUTCH_SECONDS_LEFT,
                  margin: int = CLUTCH_MARGIN) -> DataFrame:
    """Events in the last ``seconds_left`` of the fourth period or overtime with the
    score within ``margin`` before the event (the first event starts from 0-0)."""
    w = _by_game()
    before = (F.lag("score_home", 1, 0).over(w) - F.lag("score_away", 1, 0).over(w))
    rows = events.select("game_id", "action_number", "period", "seconds_elapsed", "team_id",
                         "person_id", "action_type", before.cast("int").alias("margin_before"))
    p = F.col("period")
    left = clock.period_length(p) - (F.col("seconds_elapsed") - clock.period_start(p))
    return rows.where((p >= 4) & (left <= seconds_left) & (F.abs("margin_before") <= margin))


EVENT_BROWSER_COLUMNS = ("game_id", "action_number", "period", "clock", "team_tri_code",
                         "player_name", "action_type", "description", "score_home", "score_away")


def event_filter(events: DataFrame, game_id: str | None = None, period: int | None = None,
                 team_id: int | None = None, person_id: int | None = None,
                 action_types: Sequence[str] | None = None, text: str | None = None) -> DataFrame:
    """Apply only the given criteria (all must hold); ``text`` is a literal,
    case-insensitive substring of the description."""
    cond = F.lit(True)
    for col, value in (("game_id", game_id), ("period", period), ("team_id", team_id),
                       ("person_id", person_id)):
        if value is not None:
            cond = cond & (F.col(col) == value)
    if action_types is not None:
        cond = cond & F.col("action_type").isin(list(action_types))
    if text is not None:
        cond = cond & F.lower(F.col("description")).contains(text.lower())
    return events.where(cond)


def event_search(events: DataFrame, limit: int = 500, **filters) -> DataFrame:
    """Event browser: filtered events in game order, first ``limit`` rows."""
    rows = event_filter(events, **filters).select(*EVENT_BROWSER_COLUMNS)
    return rows.orderBy("game_id", "period", "action_number").limit(limit)


EXPORT_COLUMNS = ("game_id", "action_number", "period", "clock", "team_id", "person_id",
                  "action_type", "description", "score_home", "score_away")


def export_game_events(events: DataFrame, game_ids: Sequence[str], out: str) -> DataFrame:
    """Write the events of chosen games as a CSV folder with a header row and return
    the rows as written (read back with the same schema)."""
    rows = events.where(F.col("game_id").isin(list(game_ids))).select(*EXPORT_COLUMNS)
    schema = rows.schema
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.mode("overwrite").options(header=True, escape='"', **spaces).csv(out)
    spark = events.sparkSession
    return spark.read.schema(schema).options(
        header=True, escape='"', multiLine=True, **spaces).csv(out)

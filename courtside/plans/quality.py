"""Data-quality reports: referential integrity, encoding damage, source overlap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import game_key, is_overlong_key
from courtside.plans.common import rounded

# Marks of text decoded with the wrong code page, and the non-breaking space.
ENCODING_DAMAGE_MARKS = ("Ã", "Â", "â€", "\u00a0")


def orphan_check(rule: str, child: DataFrame, child_key: str, parent: DataFrame,
                 parent_key: str) -> DataFrame:
    """One report row: child rows, NULL keys, and non-NULL keys absent from the parent.

    The child keys left-join the parent's distinct keys (unique, so no fan-out)
    and one aggregation counts all three figures; a NULL parent key cannot hide
    orphans (unlike NOT IN).
    """
    keys = child.select(F.col(child_key).alias("k"))
    parents = (parent.select(F.col(parent_key).alias("k")).where(F.col("k").isNotNull())
               .distinct().withColumn("found", F.lit(True)))
    joined = keys.join(parents, "k", "left")
    out = joined.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count(F.when(F.col("k").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("k").isNotNull() & F.col("found").isNull(), 1)).alias("orphans"))
    pct = F.when(F.col("child_rows") > 0, 100 * F.col("orphans") / F.col("child_rows")).otherwise(0.0)
    return out.select(F.lit(rule).alias("rule"), "child_rows", "null_keys", "orphans",
                      rounded(pct, 3).alias("orphan_pct"))


def integrity_report(events: DataFrame | None, player_games: DataFrame, team_games: DataFrame,
                     games: DataFrame, players: DataFrame) -> DataFrame:
    """Orphan and NULL-key counts per foreign-key rule; reports, never fails.  Without
    ``events`` their rule is left out."""
    checks = [
        *([] if events is None else [orphan_check("event_game", events, "game_id", games, "game_id")]),
        orphan_check("player_game_game", player_games, "game_id", games, "game_id"),
        orphan_check("player_game_person", player_games, "person_id", players, "person_id"),
        orphan_check("team_game_game", team_games, "game_id", games, "game_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def mojibake_report(tables: Mapping[str, DataFrame],
                    columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Per scanned text column: non-null values, damaged values and the smallest example.

    One aggregation per table covers all of its scanned columns.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == table]
        df = tables[table]
        aggs = []
        for c in cols:
            damaged = F.lit(False)
            for mark in ENCODING_DAMAGE_MARKS:
                damaged = damaged | F.col(c).contains(mark)
            aggs += [F.count(c).alias(f"n_{c}"), F.count(F.when(damaged, 1)).alias(f"d_{c}"),
                     F.min(F.when(damaged, F.col(c))).alias(f"e_{c}")]
        agg = df.agg(*aggs)
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("rows_scanned"),
                          F.col(f"d_{c}").alias("damaged"), F.col(f"e_{c}").alias("example"))
                 for c in cols]
        parts.append(agg.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MOJIBAKE_COLUMNS = (("players", "first_name"), ("players", "last_name"), ("players", "school"),
                    ("franchises", "team_city"), ("franchises", "team_name"),
                    ("games", "arena_name"), ("games", "officials"))


def source_coverage(sources: Mapping[str, DataFrame], left: str = "games") -> DataFrame:
    """Overlap of the game-key sets of several sources with one chosen source.

    All sources' distinct keys are tagged and unioned, grouped once per key into
    membership flags, and the pair counts come from a single aggregation.
    """
    names = list(sources)
    tagged = None
    for name in names:
        keys = sources[name].where(~is_overlong_key("game_id")).select(
            game_key("game_id").alias("k"), F.lit(name).alias("src")).distinct()
        tagged = keys if tagged is None else tagged.unionByName(keys)
    member = tagged.groupBy("k").agg(*[F.max(F.col("src") == n).alias(n) for n in names])
    rights = [n for n in names if n != left]
    L = F.col(left)
    counts = member.agg(*[
        agg for r in rights for agg in (
            F.count(F.when(L & F.col(r), 1)).alias(f"both_{r}"),
            F.count(F.when(L & ~F.col(r), 1)).alias(f"left_{r}"),
            F.count(F.when(~L & F.col(r), 1)).alias(f"right_{r}"))])
    pairs = [F.struct(F.lit(r).alias("right_table"), F.col(f"both_{r}").alias("both"),
                      F.col(f"left_{r}").alias("only_left"), F.col(f"right_{r}").alias("only_right"))
             for r in rights]
    return counts.select(F.lit(left).alias("left_table"), F.inline(F.array(*pairs)))


def rejected_games(games: DataFrame) -> DataFrame:
    """Games rows the build sets aside: ids longer than a game key (never truncated)."""
    t = F.trim(F.col("game_id").cast("string"))
    return games.where(is_overlong_key("game_id")).select(
        "game_id", F.length(t).alias("id_length"), "game_date", "home_team_id", "away_team_id",
        "home_score", "away_score")


def score_reconciliation(games: DataFrame, events: DataFrame, team_games: DataFrame,
                         player_games: DataFrame) -> DataFrame:
    """Final score of both sides of every game by four feeds, and how far they disagree."""
    last = events.groupBy("game_id").agg(F.max("score_home").alias("last_home"),
                                         F.max("score_away").alias("last_away"))
    sides = games.join(last, "game_id", "left").select("game_id", F.inline(F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_team_id").alias("team_id"),
                 F.col(f"{side}_score").alias("game_score"), F.col(f"last_{side}").alias("event_score"))
        for side in ("home", "away")))))
    scored = player_games.groupBy("game_id", "team_id").agg(
        F.sum("points").cast("bigint").alias("player_score"))
    rows = (sides.join(team_games.select("game_id", "team_id", F.col("pts").cast("int").alias("team_score")),
                       ["game_id", "team_id"], "left")
            .join(scored, ["game_id", "team_id"], "left"))
    scores = ["game_score", "event_score", "team_score", "player_score"]
    sources = sum((F.col(c).isNotNull().cast("int") for c in scores), F.lit(0))
    return rows.select(
        "game_id", "side", "team_id", *scores, sources.alias("sources"),
        F.when(sources >= 2, F.greatest(*scores) - F.least(*scores)).cast("bigint").alias("difference"))

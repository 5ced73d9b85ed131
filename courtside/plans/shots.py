"""Shot reports: charts, zones, grids, hexagons and histograms.

Shots are the field-goal events of the event fact; ``made`` means the result
text is exactly 'Made'.  All binning is column arithmetic followed by one
aggregation, so a chart's cost is one scan plus a shuffle of per-cell partial
counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import court
from courtside.functions.parse import ratio
from courtside.plans.build import stored
from courtside.plans.common import rounded

# Event columns the shot reports read.
SHOT_COLUMNS = ("person_id", "team_id", "period", "is_field_goal", "shot_value", "shot_distance",
                "shot_result", "x_legacy", "y_legacy")
# Bins of the distance histogram.
HISTOGRAM_BINS = 40


def shots(events: DataFrame) -> DataFrame:
    """Field-goal attempts with ``is_made`` and court-feet coordinates."""
    s = events.where(F.col("is_field_goal"))
    return s.withColumns({
        "is_made": F.coalesce(F.col("shot_result") == "Made", F.lit(False)),
        "court_x": court.court_x(F.col("x_legacy"), F.col("y_legacy")),
        "court_y": court.court_y(F.col("x_legacy"), F.col("y_legacy")),
        "zone": court.shot_zone(F.col("shot_value"), F.col("shot_distance")),
    })


def _points(df_made="is_made"):
    return F.when(F.col(df_made), F.coalesce(F.col("shot_value"), F.lit(2))).otherwise(F.lit(0))


def shot_chart_points(events: DataFrame, person_ids: Sequence[int] | None = None,
                      team_ids: Sequence[int] | None = None,
                      game_ids: Sequence[str] | None = None, period: int | None = None,
                      shot_value: int | None = None, made: bool | None = None,
                      box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Shot locations in court feet; only the given filters apply.

    ``box`` is (xmin, xmax, ymin, ymax) on the court coordinates, inclusive.
    """
    s = shots(events)
    cond = F.lit(True)
    for col, values in (("person_id", person_ids), ("team_id", team_ids), ("game_id", game_ids)):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    if period is not None:
        cond = cond & (F.col("period") == period)
    if shot_value is not None:
        cond = cond & (F.col("shot_value") == shot_value)
    if made is not None:
        cond = cond & (F.col("is_made") == made)
    if box is not None:
        xmin, xmax, ymin, ymax = box
        cond = cond & F.col("court_x").between(xmin, xmax) & F.col("court_y").between(ymin, ymax)
    return s.where(cond).select("game_id", "action_number", "person_id", "team_id", "period",
                                "court_x", "court_y", "shot_value", "shot_distance", "is_made")


def shot_summary(events: DataFrame, games: DataFrame) -> DataFrame:
    """Attempts, makes, percentage, points and points per shot per player and season."""
    s = shots(events).join(games.select("game_id", "season_year"), "game_id", "left")
    agg = s.groupBy("person_id", "season_year").agg(
        F.count(F.lit(1)).alias("fga"), F.count(F.when(F.col("is_made"), 1)).alias("fgm"),
        F.sum(_points()).cast("bigint").alias("points"))
    return agg.select("person_id", "season_year", "fga", "fgm",
                      rounded(F.col("fgm") / F.col("fga"), 4).alias("fg_pct"), "points",
                      rounded(F.col("points") / F.col("fga"), 4).alias("pps"))


def shot_distance_histogram(events: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of shot distance between the smallest and largest distance,
    counted by result.  Events are read once, into the counts of every distance; these
    give the two bounds and then the bins."""
    s = stored(shots(events).where(F.col("shot_distance").isNotNull()).groupBy(
        "shot_distance", "shot_result").agg(F.count(F.lit(1)).alias("n")), "shot-distances")
    lo, hi = s.agg(F.min("shot_distance"), F.max("shot_distance")).first()
    if lo is None:
        return s.select(F.lit(None).cast("int").alias("bin"), "shot_result",
                        F.lit(None).cast("double").alias("bin_start"),
                        F.lit(None).cast("bigint").alias("shots")).limit(0)
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("shot_distance") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    counted = s.groupBy(b.cast("int").alias("bin"), "shot_result").agg(
        F.sum("n").alias("shots"))
    return counted.select("bin", "shot_result",
                          (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"), "shots")


def shot_zone_breakdown(events: DataFrame) -> DataFrame:
    """Per player and zone: attempts, makes, percentage and share of the player's shots."""
    agg = shots(events).groupBy("person_id", "zone").agg(
        F.count(F.lit(1)).alias("fga"), F.count(F.when(F.col("is_made"), 1)).alias("fgm"))
    total = F.sum("fga").over(Window.partitionBy("person_id"))
    return agg.select("person_id", "zone", "fga", "fgm",
                      rounded(F.col("fgm") / F.col("fga"), 3).alias("fg_pct"),
                      rounded(F.col("fga") / total, 3).alias("share_of_fga"))


def zone_vs_league(events: DataFrame, games: DataFrame) -> DataFrame:
    """Player zone accuracy per season against the league's in that zone and season.

    One aggregation per (person, season, zone), shots without a person included;
    the league figures are summed from that aggregate, not from a second scan.
    """
    s = shots(events).join(games.select("game_id", "season_year"), "game_id").where(
        F.col("season_year").isNotNull())
    per = s.groupBy("person_id", "season_year", "zone").agg(
        F.count(F.lit(1)).alias("fga"), F.count(F.when(F.col("is_made"), 1)).alias("fgm"))
    league = per.groupBy("season_year", "zone").agg(
        (F.sum("fgm") / F.sum("fga")).alias("league_raw"))
    out = per.where(F.col("person_id").isNotNull()).join(league, ["season_year", "zone"])
    pct = F.col("fgm") / F.col("fga")
    return out.select("person_id", "season_year", "zone", "fga", "fgm", rounded(pct, 4).alias("fg_pct"),
                      rounded(F.col("league_raw"), 4).alias("league_pct"),
                      rounded(pct - F.col("league_raw"), 4).alias("diff"))


def zone_by_season(events: DataFrame, games: DataFrame) -> DataFrame:
    """League attempts and accuracy per season and zone, with the zone's share."""
    s = shots(events).join(games.select("game_id", "season_year"), "game_id", "left")
    agg = s.groupBy("season_year", "zone").agg(
        F.count(F.lit(1)).alias("fga"), F.count(F.when(F.col("is_made"), 1)).alias("fgm"))
    total = F.sum("fga").over(Window.partitionBy("season_year"))
    return agg.select("season_year", "zone", "fga", "fgm",
                      rounded(F.col("fgm") / F.col("fga"), 4).alias("fg_pct"),
                      rounded(F.col("fga") / total, 4).alias("share"))


def _located(events: DataFrame) -> DataFrame:
    return shots(events).where(F.col("court_x").isNotNull() & F.col("court_y").isNotNull())


def shot_grid_heatmap(events: DataFrame, cell: float = court.GRID_CELL_FEET) -> DataFrame:
    """Square grid per player: shots, accuracy and points per shot per cell."""
    s = _located(events).select(
        "person_id", court.grid_cell(F.col("court_x"), cell).alias("cell_x"),
        court.grid_cell(F.col("court_y"), cell).alias("cell_y"), "is_made",
        _points().alias("pts"))
    agg = s.groupBy("person_id", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("shots"), F.count(F.when(F.col("is_made"), 1)).alias("made"),
        F.avg("pts").alias("pps"))
    return agg.select("person_id", "cell_x", "cell_y", "shots",
                      rounded(F.col("made") / F.col("shots"), 4).alias("fg_pct"),
                      rounded(F.col("pps"), 4).alias("pps"))


def shot_hexbin(events: DataFrame, size: float = court.HEX_SIZE_FEET) -> DataFrame:
    """Shots and makes per hexagon over the whole league."""
    s = _located(events)
    q, r = court.hex_cell(F.col("court_x"), F.col("court_y"), size)
    return s.groupBy(q.alias("hex_q"), r.alias("hex_r")).agg(
        F.count(F.lit(1)).alias("shots"), F.count(F.when(F.col("is_made"), 1)).alias("made"))


def shot_density_contours(events: DataFrame, cell: float = court.GRID_CELL_FEET) -> DataFrame:
    """Grid counts smoothed over each cell's 3x3 neighbourhood.

    Each occupied cell sends its count to itself and its eight neighbours
    (a fixed 9-way explode of the per-cell aggregate), then one aggregation
    sums per target cell.
    """
    cells = _located(events).groupBy(
        court.grid_cell(F.col("court_x"), cell).alias("cx"),
        court.grid_cell(F.col("court_y"), cell).alias("cy")).agg(F.count(F.lit(1)).alias("n"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    spread = cells.select("cx", "cy", "n", F.inline(offsets)).select(
        (F.col("cx") + F.col("dx")).alias("cell_x"), (F.col("cy") + F.col("dy")).alias("cell_y"),
        F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("n")).otherwise(0).alias("own"),
        "n")
    return spread.groupBy("cell_x", "cell_y").agg(
        F.sum("own").cast("bigint").alias("shots"), F.sum("n").cast("bigint").alias("smoothed"))


def three_point_totals(events: DataFrame) -> DataFrame:
    """Every player's three-point attempts by result, with the sum and number of their distances."""
    return events.where((F.col("shot_value") == 3) & F.col("is_field_goal")).groupBy("person_id", "shot_result").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("shot_distance").alias("feet"),
        F.count("shot_distance").alias("measured"))


def three_point_splits(totals: DataFrame, players: DataFrame, first_name: str | None,
                       last_name: str | None) -> DataFrame:
    """A named player's three-point attempts by result with average distance, from
    ``three_point_totals`` (every person of that exact name counts)."""
    who = players.where((F.col("first_name") == first_name) & (F.col("last_name") == last_name))
    return totals.join(who.select("person_id"), "person_id").groupBy("shot_result").agg(
        F.sum("attempts").alias("attempts"),
        rounded(ratio(F.sum("feet"), F.sum("measured")), 1).alias("avg_dist_ft"))


def team_shot_diet(events: DataFrame, games: DataFrame) -> DataFrame:
    """Per season and team, where its shots come from and what they yield.

    Zones come from the distance to the rim in tenths of a foot; a three is a corner
    three where the line runs straight, up to 8.75 feet out from the rim.
    """
    x, y, value = F.col("x_legacy"), F.col("y_legacy"), F.col("shot_value")
    zone = (F.when(x.isNull() | y.isNull(), "Unknown")
            .when(value == 3, F.when(y <= 87.5, "Corner 3").otherwise("Above-break 3"))
            .when(F.hypot(x, y) < 50, "Restricted area")
            .when((F.abs(x) <= 80) & (y <= 137.5), "Paint")
            .otherwise("Mid-range"))
    made = F.col("shot_result") == "Made"
    counts = (events.where("is_field_goal").select("game_id", "team_id", zone.alias("zone"), made.alias("made"),
                                                   F.when(value == 3, 3).otherwise(2).alias("worth"))
              .join(games.select("game_id", "season_year"), "game_id", "left")
              .groupBy("season_year", "team_id", "zone").agg(
                  F.count("*").alias("fga"), F.count_if("made").alias("fgm"),
                  F.coalesce(F.sum(F.when(F.col("made"), F.col("worth"))), F.lit(0)).alias("points")))
    team = Window.partitionBy("season_year", "team_id")
    return counts.select("season_year", "team_id", "zone", "fga", "fgm",
                         (F.col("fgm") / F.col("fga")).alias("fg_pct"),
                         (F.col("points") / F.col("fga")).alias("points_per_shot"),
                         (F.col("fga") / F.sum("fga").over(team)).alias("share"))

"""Players with the most similar statistical profile, by an exact search.

Comparing every player with every other grows with the square of their number.  Here
players are grouped around a few of them.  A first search within a player's own group
bounds how far the wanted neighbours can be; a group that lies farther away than that,
by its distance less its radius, is never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ranking import top_k_per_group
from courtside.plans.build import stored

RATES = ("points", "reb", "assists", "steals", "blocks", "turnovers", "fg3a", "fta")
# Groups that players are dealt into, and members of one that a task holds at a time.
MOST_GROUPS, PART = 256, 4096


def player_profiles(player_games: DataFrame, min_minutes: float = 100) -> DataFrame:
    """person_id and profile: the rates per minute over a career, standardised over all players.

    Players with fewer than ``min_minutes`` in total are left out.
    """
    sums = player_games.where("num_minutes > 0").groupBy("person_id").agg(
        F.sum("num_minutes").alias("minutes"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in RATES])
    rates = stored(sums.where(F.col("minutes") >= min_minutes).select(
        "person_id", *[(F.col(c) / F.col("minutes")).alias(c) for c in RATES]), "player-rates")
    scale = rates.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in RATES for f in (F.mean, F.stddev_pop)]).first()
    return rates.select("person_id", F.array(*[
        (F.col(c) - scale[f"{c}_mean"]) / scale[f"{c}_stddev_pop"] if scale[f"{c}_stddev_pop"] else F.lit(0.0)
        for c in RATES]).alias("profile"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` from every row of ``b``."""
    return np.sqrt(sum((x[:, None] - y) ** 2 for x, y in zip(a.T, b.T)))


def _searched(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest members to each query in each part of the groups that it asks for."""
    both = members.select("group", "part", F.lit(False).alias("asks"), "person_id", "profile").unionByName(
        queries.select("group", "part", F.lit(True).alias("asks"), "person_id", "profile"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []
        for batch in batches:  # the members of a part come before its queries
            for found, rows in batch.groupby(["group", "part"], sort=False):
                if found != key:
                    key, held = found, []
                held.append(rows[~rows["asks"]])
                asking = rows[rows["asks"]]
                if len(asking):
                    held = [pd.concat(held).sort_values("person_id")]
                    ids = held[0]["person_id"].to_numpy()
                    if not len(ids):
                        continue
                    points = np.stack(held[0]["profile"])
                    for i in range(0, len(asking), 512):
                        some = asking.iloc[i:i + 512]
                        away = _distances(np.stack(some["profile"]), points)
                        away[some["person_id"].to_numpy()[:, None] == ids] = np.inf
                        near = np.argsort(away, axis=1, kind="stable")[:, :k]  # ties by person_id
                        yield pd.DataFrame({
                            "person_id": np.repeat(some["person_id"].to_numpy(), near.shape[1]),
                            "similar_person_id": ids[near].ravel(),
                            "distance": np.take_along_axis(away, near, axis=1).ravel()})

    return (both.repartition("group", "part").sortWithinPartitions("group", "part", "asks")
            .mapInPandas(search, "person_id long, similar_person_id long, distance double")
            .where(F.col("distance") < float("inf")))


def similar_players(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other players of every player, ranked by distance, then person_id.

    ``profiles`` holds one row per person_id; its arrays are of one length.
    """
    n = profiles.count()
    centres = profiles.orderBy(F.xxhash64("person_id"), "person_id").limit(min(MOST_GROUPS, -(-n // 100))).collect()
    points = np.array([row["profile"] for row in centres])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(np.stack(batch["profile"]), points)
            yield batch.assign(group=away.argmin(axis=1), away=away.min(axis=1))

    columns = "person_id long, profile array<double>, group int"
    grouped = stored(profiles.select("person_id", "profile").mapInPandas(assign, f"{columns}, away double"),
                     "player-groups")
    groups = {row["group"]: row for row in grouped.groupBy("group").agg(
        F.count(F.lit(1)).alias("size"), F.max("away").alias("radius")).collect()}
    parts = {group: -(-row["size"] // PART) for group, row in groups.items()}
    if not parts:
        return profiles.sparkSession.createDataFrame(
            [], "person_id long, rank int, similar_person_id long, distance double")

    # A large group is held in parts; a query goes to each of them.
    n_parts = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("group"))
    members = grouped.withColumn("part", F.pmod(F.xxhash64("person_id"), n_parts).cast("int"))

    def asked(queries: DataFrame) -> DataFrame:
        return queries.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))

    own = stored(top_k_per_group(_searched(members, asked(grouped), k), ["person_id"],
                                 [F.asc("distance"), F.asc("similar_person_id")], k), "own-group")
    reach = own.where(F.col("rank") == k).select("person_id", F.col("distance").alias("reach"))

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        radius = np.array([groups[i]["radius"] if i in groups else -np.inf for i in range(len(points))])
        for batch in batches:
            # Without k neighbours in the own group nothing is ruled out.
            reach = batch["reach"].fillna(np.inf).to_numpy()[:, None]
            least = _distances(np.stack(batch["profile"]), points) - radius
            wanted = (least <= reach * (1 + 1e-9) + 1e-9) & (radius >= 0)
            wanted[np.arange(len(batch)), batch["group"]] = False
            row, group = np.nonzero(wanted)
            yield batch.iloc[row][["person_id", "profile"]].assign(group=group)

    asking = grouped.join(reach, "person_id", "left").select("person_id", "profile", "group", "reach")
    further = _searched(members, asked(asking.mapInPandas(others, columns)), k)
    return top_k_per_group(own.drop("rank").unionByName(further), ["person_id"],
                           [F.asc("distance"), F.asc("similar_person_id")], k).select(
        "person_id", "rank", "similar_person_id", "distance")

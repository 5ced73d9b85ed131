"""Similar players against a comparison of all pairs, on made-up players."""

import numpy as np
import pytest

from courtside.plans import similarity


def all_pairs(profiles, k):
    ids, points = np.array(sorted(profiles)), np.array([profiles[i] for i in sorted(profiles)])
    found = {}
    for i, point in zip(ids, points):
        away = np.sqrt(((points - point) ** 2).sum(axis=1))
        others = [j for j in np.lexsort((ids, away)) if ids[j] != i][:k]
        found |= {(int(i), rank): (int(ids[j]), round(float(away[j]), 9)) for rank, j in enumerate(others, 1)}
    return found


@pytest.mark.parametrize("players", [1, 7, 900])
def test_search_equals_comparing_all_pairs(spark, players, monkeypatch):
    monkeypatch.setattr(similarity, "PART", 60)
    draw = np.random.default_rng(players)
    centres = draw.normal(size=(6, 8)) * 4
    profiles = {int(i) * 3: (centres[i % 6] + draw.normal(size=8)).tolist() for i in range(players)}
    # A third of the players share one profile, others differ in whole steps only: many ties.
    profiles |= {i: profiles[0] for i in list(profiles)[::3]}
    profiles |= {i: [float(i % 5)] * 8 for i in list(profiles)[1::9]}
    table = spark.createDataFrame(list(profiles.items()), "person_id long, profile array<double>")
    found = similarity.similar_players(table, k=4).collect()
    assert {(r["person_id"], r["rank"]): (r["similar_person_id"], round(r["distance"], 9)) for r in found} == all_pairs(profiles, 4)


def test_profiles_are_standardised_rates_of_regular_players(spark):
    names = ", ".join(f"{c} int" for c in similarity.RATES)
    games = spark.createDataFrame(
        [(1, 60.0, 30, *[6] * 7), (1, 60.0, 30, None, *[6] * 6), (1, None, 99, *[9] * 7), (2, 100.0, 10, *[10] * 7),
         (3, 99.0, 50, *[50] * 7)], f"person_id long, num_minutes double, {names}")
    found = {r["person_id"]: r["profile"] for r in similarity.player_profiles(games).collect()}
    assert found == {1: pytest.approx([1.0, -1.0] + [0.0] * 6, abs=1e-6), 2: pytest.approx([-1.0, 1.0] + [0.0] * 6, abs=1e-6)}
    nobody = similarity.player_profiles(games.where("person_id > 3"))
    assert similarity.similar_players(nobody).collect() == []

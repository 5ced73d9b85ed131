"""Vector codes and hard negatives against brute-force versions, on made-up vectors."""

import random

import numpy as np
import pytest

from courtside.llm import hard_negatives
from courtside.llm.vector_codes import NeighbourLists, compress_vectors

# The names of further columns are ones that the operators use themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, code int, task string, error double"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, None, 0.5) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, with copies, ties, unusable ones and missing labels."""
    draw = random.Random(5)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    out = [(i, [x + draw.uniform(-0.3, 0.3) for x in centres[i % 12]], i % 4) for i in range(400)]
    out += [(400 + i, out[3][1], i % 3) for i in range(60)]
    out += [(460 + i, [float(draw.randint(-1, 1)) for _ in range(8)], None if i % 9 == 0 else i % 5) for i in range(60)]
    return out + [(530, None, 1), (531, [1.0] * 7 + [None], 1), (532, [float("nan")] * 8, 1), (533, [], 1),
                  (534, [float("-inf")] * 8, 2), (535, [0.5] * 4, 2), (536, [3e30] * 8, 1), (None, [0.5] * 8, 1)]


def usable(rows, scale):
    kept = [r for r in rows if r[0] is not None and r[1] and len(r[1]) == 8
            and all(x is not None and np.isfinite(x) for x in r[1])]
    vectors = np.array([r[1] for r in kept], np.float32).astype(float)
    return kept, np.clip(np.floor(vectors * scale), -(1 << 25), 1 << 25).astype(np.int64)


@pytest.mark.parametrize("spread", [3, 1000])
def test_orchard_search_finds_the_nearest_entry_and_the_lower_index_on_ties(spread):
    draw = np.random.default_rng(spread)
    entries, points = (draw.integers(-spread, spread, (n, 5)) for n in (100, 5000))
    found, away = NeighbourLists(entries).nearest(points)
    all_away = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (found == all_away.argmin(axis=1)).all() and (away == all_away.min(axis=1)).all()


def test_vector_codes_match_brute_force(spark, rows):
    codes, codebooks = compress_vectors(table(spark, rows), entries=16, rounds=3)
    kept, whole = usable(rows, 1024)
    parts = np.split(whole, 4, axis=1)
    books = [part[:16].copy() for part in parts]
    for last in (False, False, False, True):
        away = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(parts, books)]
        for part, book, near in zip(parts, books, [a.argmin(axis=1) for a in away]):
            for entry in set() if last else set(near):
                book[entry] = part[near == entry].sum(axis=0) // (near == entry).sum()
    assert (codebooks.entries == np.stack(books)).all()
    found = codes.collect()
    assert len(found) == len(kept)
    errors = sum(a.min(axis=1) for a in away)
    by_label = {label: sum(int(e) for e, r in zip(errors, kept) if r[2] == label) for label in {r[2] for r in kept}}
    assert {r["vec_id"]: (list(r["code"]), r["error"], r["label_error"]) for r in found} == {
        r[0]: ([int(a[i].argmin()) for a in away], int(errors[i]), by_label[r[2]]) for i, r in enumerate(kept)}


def test_vector_codes_of_few_repeated_and_no_vectors(spark):
    codes, codebooks = compress_vectors(table(spark, [(1, [1.0] * 4, 1), (1, [0.0] * 4, 1), (2, [0.0] * 4, None)]))
    assert codebooks.entries.shape == (4, 3, 1)
    assert sorted((r["vec_id"], bytes(r["code"]).hex(), r["error"]) for r in codes.collect()) == [
        (1, "00000000", 0), (1, "01010101", 0), (2, "00000000", 0)]
    codes, codebooks = compress_vectors(table(spark, [(1, None, 1)]))
    assert codes.collect() == [] and codebooks is None
    with pytest.raises(ValueError):
        compress_vectors(table(spark, [(1, [1.0] * 5, 1)]))


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 90), (129, 33, 71), (200, 130, 100), (0, 8, 5)])
def test_strassen_product_is_exact(shape):
    draw, (rows, inner, columns) = np.random.default_rng(3), shape
    for size in (300, 1 << 27):
        a, b = draw.integers(-size, size, (rows, inner)), draw.integers(-size, size, (inner, columns))
        assert (hard_negatives.product(a, b) == a @ b).all()


def brute_negatives(rows, is_anchor):
    kept, whole = usable([r for r in rows if r[2] is not None], 256)
    for a, anchor in enumerate(kept):
        if is_anchor(anchor[0]):
            scores = whole @ whole[a]
            order = sorted(range(len(kept)), key=lambda i: (-scores[i], kept[i][0]))
            for p in [i for i in order if kept[i][2] == anchor[2] and i != a][:5]:
                hard = [i for i in order if kept[i][2] != anchor[2]
                        and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
                for rank, n in enumerate(hard[:3], 1):
                    yield anchor[0], kept[p][0], rank, kept[n][0], int(scores[p]), int(scores[n])


def test_hard_negatives_match_brute_force_in_any_tiles(spark, rows, monkeypatch):
    expected = sorted(brute_negatives(rows, lambda i: i % 10 == 3))
    assert len(expected) > 300
    for group, tile in ((hard_negatives.GROUP, hard_negatives.ROW_TILE), (20, 7)):
        monkeypatch.setattr(hard_negatives, "GROUP", group)
        monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", tile)
        monkeypatch.setattr(hard_negatives, "ROW_TILE", tile)
        found = hard_negatives.mine_hard_negatives(table(spark, rows), "vec_id % 10 = 3")
        assert sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_without_anchors_positives_or_rows(spark):
    for some in ([], [(1, None, 1)], [(1, [1.0, 1.0], 1), (2, [1.0, 1.0], 2)], [(2, [1.0], 1), (4, [1.0], 1)]):
        assert hard_negatives.mine_hard_negatives(table(spark, some), "vec_id % 2 = 1").collect() == []

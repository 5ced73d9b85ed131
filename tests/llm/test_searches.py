"""Searches and de-duplication against brute-force versions."""

import re
from collections import Counter
from itertools import combinations

import numpy as np

from courtside.llm import contamination, licenses, near_duplicates, repeated_spans
from courtside.llm.words import plain_words, sliding_min, window_hashes, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def folded_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rows(df, key="doc_id"):
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


def test_words_and_window_fingerprints():
    text = "Äb-c D9\x0bé X_y"
    assert [w.decode() for w in plain_words(text.encode())] == folded_words(text)
    hashes = word_hashes([b"%d" % (i % 13) for i in range(200)])
    for size in (1, 2, 5, 16, 50):
        found = window_hashes(hashes, size)
        windows = [hashes[i:i + size].tobytes() for i in range(201 - size)]
        assert len(found) == len(windows)
        assert len(set(zip(windows, found.tolist()))) == len(set(windows)) == len(set(found.tolist()))
        assert (sliding_min(hashes, size) == [hashes[i:i + size].min() for i in range(201 - size)]).all()


def test_repeated_spans_match_brute_force(documents, texts):
    words = {i: SPACED.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    found = rows(repeated_spans.remove_repeated_spans(documents))
    removed_any = 0
    for i, listed in words.items():
        gone = set()
        for at in range(len(listed) - 49):
            if first[tuple(listed[at:at + 50])] < i:
                gone.update(range(at, at + 50))
        kept = " ".join(w for at, w in enumerate(listed) if at not in gone)
        removed_any += bool(gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(listed), len(gone)), i
        assert bytes(found[i]["kept_text"]).decode() == kept
    assert removed_any > 20


def test_compaction_joins_pieces_that_always_occur_together(spark):
    # Document 1 is the source of pieces at 0, 10, 15 and 20; 2 and 3 repeat them, 3 without the last two.
    log = [(2, 100, 10, 0), (2, 110, 5, 10), (2, 115, 5, 15), (2, 120, 1, 20), (3, 7, 10, 0), (3, 17, 5, 10), (4, 0, 5, 15),
           (4, 5, 1, 20), (5, 0, 5, 10)]
    pieces = spark.createDataFrame([(d, at, n, (1, source, n)) for d, at, n, source in log],
                                   "doc_id long, start int, size int, piece struct<doc_id:long,start:int,size:int>")
    found = repeated_spans.compact(pieces)
    # The piece at 10 occurs alone in document 5, so only the last two are one path.
    assert sorted(map(tuple, found.collect())) == [
        (2, 100, 10, 1, 0), (2, 110, 5, 1, 10), (2, 115, 6, 1, 15), (3, 7, 10, 1, 0), (3, 17, 5, 1, 10), (4, 0, 6, 1, 15), (5, 0, 5, 1, 10)]


def test_path_heads_of_long_paths(spark):
    links = spark.createDataFrame([(i, i - 1) for i in range(1, 40) if i % 13], "piece long, head long")
    assert {r["piece"]: r["head"] for r in repeated_spans.path_heads(links).collect()} == {
        i: i - i % 13 for i in range(1, 40) if i % 13}


def test_repeated_spans_without_documents(no_documents):
    assert repeated_spans.remove_repeated_spans(no_documents).collect() == []


def brute_contamination(text, items, window=10):
    words, hit, found = folded_words(text), set(), set()
    for item, item_text in items:
        listed = folded_words(item_text)
        size = min(window, len(listed))
        wanted = {tuple(listed[i:i + size]) for i in range(len(listed) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in wanted:
                hit.update(range(at, at + size))
                found.add(item)
    return len(words), len(hit), sorted(map(str, found))


def test_benchmark_hits_match_brute_force(spark, documents, texts, monkeypatch):
    long_text = texts[98]
    items = [(1, long_text[:200]), (2, "same LINE"), (10, texts[5][30:150]), (11, None), (12, "--"),
             (13, "a"), (14, long_text[100:300]), (15, "слова"), (14, long_text[100:300])]
    table = spark.createDataFrame(items, "item_id int, text string")
    for size in (contamination.BYTES_PER_PASS, 150):
        monkeypatch.setattr(contamination, "BYTES_PER_PASS", size)
        found = rows(contamination.benchmark_hits(documents, table))
        for i, text in texts.items():
            hits = found[i]["benchmark_hits"]
            n_hit = sum(s["stop"] - s["start"] for s in hits["spans"])
            assert (hits["n_words"], n_hit, hits["items"]) == brute_contamination(text, items), i


def test_benchmark_hits_without_rows(spark, documents, no_documents):
    empty = spark.createDataFrame([], "item_id int, text string")
    assert contamination.benchmark_hits(no_documents, empty).collect() == []
    assert contamination.benchmark_hits(documents, empty).where("size(benchmark_hits.spans) > 0").count() == 0


def multiset_similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_near_duplicate_groups_match_brute_force(documents, texts):
    shingles = {}
    for i, text in texts.items():
        words = plain_words((text or "").encode())
        if words:
            size = min(5, len(words))
            shingles[i] = Counter(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    group = {i: i for i in texts}
    for a, b in combinations(sorted(shingles), 2):
        if multiset_similarity(shingles[a], shingles[b]) >= 0.8 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = rows(near_duplicates.near_duplicate_groups(documents))
    assert {i: r["group_id"] for i, r in found.items()} == group
    assert len(set(group.values())) < len(group) - 30


def test_signatures_estimate_weighted_jaccard():
    draw = np.random.default_rng(5)
    for size in (4, 60, 400):
        a = Counter(draw.integers(0, size, size * 2).tolist())
        b = a.copy()
        b.update(draw.integers(0, size, size // 3).tolist())
        found = [near_duplicates.signature(
            word_hashes([b"%d" % k for k in c]), np.array(list(c.values())), 4000) for c in (a, b)]
        assert abs(np.mean(found[0] == found[1]) - multiset_similarity(a, b)) < 0.04


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(201, 200)]
    found = rows(near_duplicates.components(spark.createDataFrame(links, "a long, b long")))
    assert {i: r["component"] for i, r in found.items()} == (
        {i: 0 for i in range(51)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200})


def test_texts_of_unwanted_documents_are_dropped_where_they_lie(spark):
    docs = spark.range(100_000).selectExpr("id % 99000 as doc_id", "'x' as text")
    wanted = docs.where("doc_id % 9 = 0").select("doc_id").distinct()
    found = near_duplicates.possible_matches(docs, wanted)
    assert found.columns == docs.columns
    assert found.where("doc_id % 9 = 0").count() == docs.where("doc_id % 9 = 0").count()
    assert found.where("doc_id % 9 > 0").count() < 20_000
    assert near_duplicates.possible_matches(docs, wanted.limit(0)).count() == 0


def test_near_duplicates_without_documents(no_documents):
    assert near_duplicates.near_duplicate_groups(no_documents).collect() == []


# Made-up licence lines, some damaged on purpose.
LICENSED = {
    1: "text\nReleased under the MIT License.", 2: "the mit  LICENSE, mit-license and submit license",
    3: "Licensed under CC BY-NC 4.0.", 4: "under CC BY 4.0 licensed", 5: "General\nPublic License",
    6: "Licensed under the License, Apache version two 2.0", 7: "a license", 8: None, 9: "",
    10: "all rights reserved " * 50, 11: "no part of this work may be reproduced, all rights reserved",
    12: "Licensed under the GNU General Public License version 3",
}


def test_license_scan_matches_brute_force(spark):
    documents = spark.createDataFrame([(i, t, 1) for i, t in LICENSED.items()],
                                      "doc_id int, text string, word int")
    found = rows(licenses.scan_licenses(documents))
    listed = licenses.list_words(documents)
    matches = {}
    for r in licenses.match_notices(listed).join(listed, "row").collect():
        words = folded_words(LICENSED[r["doc_id"]])[r["start"]:r["stop"]]
        wanted = set(licenses.NOTICES[r["notice"]][1].split())
        assert r["words"] == sorted(wanted & set(words))
        assert abs(r["score"] - len(r["words"]) / len(wanted)) < 1e-9
        key = r["doc_id"], r["notice"]
        matches[key] = max(r["score"], matches.get(key, 0))
    expected = {}
    for i, text in LICENSED.items():
        words = folded_words(text)
        places = [(at, label) for phrase, label in licenses.PHRASES for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        assert found[i]["n_words"] == len(words)
        assert sorted((p["word"], p["label"]) for p in found[i]["places"]) == sorted(places)
        assert {label for _, label in places} <= set(found[i]["labels"])
        assert (found[i]["score"] > 0) == bool(found[i]["labels"])
        for notice, (_, text) in enumerate(licenses.NOTICES):
            wanted, length = set(text.split()), -(-len(text.split()) * 5 // 4)
            share = max(len(wanted & set(words[at:at + length])) for at in range(len(words) + 1)) / len(wanted)
            if share >= 0.8:
                expected[i, notice] = share
    assert matches.keys() == expected.keys() and len(expected) > 5
    assert all(abs(matches[k] - v) < 1e-9 for k, v in expected.items())
    assert found[3]["labels"] == ["cc-by-nc"] and found[4]["labels"] == ["cc-by"]
    assert found[11]["labels"] == ["proprietary"] and found[12]["labels"] == ["gpl"]


def license_labels(spark, texts):
    found = rows(licenses.scan_licenses(spark.createDataFrame(
        list(enumerate(texts)), "doc_id int, text string")))
    return [found[i]["labels"] for i in range(len(texts))]


def test_license_notices_may_be_wrapped_but_not_scattered(spark):
    bsd = max((text for label, text in licenses.NOTICES if label == "bsd"), key=len)
    scattered = " ".join(f"{word} {'filler ' * 30}" for word in bsd.split())
    assert license_labels(spark, [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\n',
        " * Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that the following conditions\n * are met:",
        "Permission to use, copy, modify, and/or distribute this software for any\n"
        "purpose with or without fee is hereby granted", scattered]) == [["mit"], ["bsd"], ["isc"], []]


def test_all_rights_reserved_counts_in_a_row_only(spark):
    assert license_labels(spark, ["Text.\nAll rights reserved.", "all seats are reserved, rights too"]
                          ) == [["proprietary"], []]


def test_every_license_of_a_line_is_kept(spark):
    assert license_labels(spark, [
        "Code licensed under the BSD 3 clause license, text licensed under CC BY 4.0",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0."]) == [["bsd", "cc-by"], ["cc-by", "cc-by-nc"]]


def test_license_scan_without_documents(no_documents):
    assert licenses.scan_licenses(no_documents).collect() == []




def test_license_scan_of_a_very_long_text(spark):
    # Made up: notices one after another, far longer than any stretch that is compared.
    every = " ".join(text for _, text in licenses.NOTICES) + " "
    short, long = license_labels(spark, [every * 2, every * 100])
    assert short == long and {"mit", "bsd", "gpl", "isc"} <= set(long)

"""Benchmark passages inside documents, found by Wu-Manber search over words.

A pattern is a window of consecutive benchmark words.  The search looks at the
document through a pattern-sized frame.  The last block of the frame (two words)
is looked up in a shift table: how far the frame can move before that block could
end a pattern.  Only a shift of zero leads to a comparison, of the whole frame
with the patterns that end in that block.  Most positions are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored
from courtside.llm.words import document_bytes, plain_words

# Benchmark text that one pass holds in memory; a larger benchmark takes more passes.
BYTES_PER_PASS = 8 << 20


class PatternSet:
    """Wu-Manber tables of patterns of one length: shifts, and patterns by last block."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = {}

    def add(self, words: tuple, item) -> None:
        for end in range(self.block, self.length + 1):
            block = words[end - self.block:end]
            self.shifts[block] = min(self.shifts.get(block, self.furthest), self.length - end)
        items = self.buckets.setdefault(words[-self.block:], {}).setdefault(words, [])
        if item not in items[-1:]:
            items.append(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list]]:
        """First word and items of every place where a pattern stands."""
        end, total = self.length, len(words)
        shifts, block, furthest = self.shifts, self.block, self.furthest
        while end <= total:
            last = tuple(words[end - block:end])
            shift = shifts.get(last, furthest)
            if not shift:
                items = self.buckets[last].get(tuple(words[end - self.length:end]))
                if items:
                    yield end - self.length, items
                shift = 1
            end += shift


def pattern_sets(items: list[tuple], window: int) -> list[PatternSet]:
    """Tables for (item id, text) pairs; an item shorter than a window is one pattern."""
    sets: dict[int, PatternSet] = {}
    for item, text in items:
        words = plain_words(text)
        length = min(window, len(words))
        if length:
            patterns = sets.setdefault(length, PatternSet(length))
            for start in range(len(words) - length + 1):
                patterns.add(tuple(words[start:start + length]), item)
    return list(sets.values())


def _passes(benchmark: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Benchmark items in portions of about ``size`` bytes, one portion at a time."""
    portion, held = [], 0
    for row in benchmark.toLocalIterator():
        if portion and held + len(row["text"]) > size:
            yield portion
            portion, held = [], 0
        portion.append((str(row["doc_id"]), bytes(row["text"])))
        held += len(row["text"])
    if portion:
        yield portion


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                   hits_col: str = "benchmark_hits") -> DataFrame:
    """Words of every document that stand inside a benchmark passage.

    Adds one column to the documents, with fields n_words, spans (merged, first word
    and word after the last, in order) and items (sorted ids, as text, of the
    benchmark items with a window in the document).  Null and empty texts have no
    words; items without words or id match nothing; repeated items count once; an
    empty benchmark hits nothing.  A column named ``hits_col`` is replaced.
    """
    items = document_bytes(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col)
    hits_type = "n_words long, spans array<struct<start:int,stop:int>>, items array<string>"

    def searched(before: Column, sets: list[PatternSet]) -> Column:
        tables = documents.sparkSession.sparkContext.broadcast(sets)

        @F.pandas_udf(hits_type)
        def scan(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for text, spans, items in zip(texts, before["spans"], before["items"]):
                words, ids = plain_words(text), set(items)
                hits = [(s["start"], s["stop"]) for s in spans]
                for patterns in tables.value:
                    for start, who in patterns.occurrences(words):
                        hits.append((start, start + patterns.length))
                        ids.update(who)
                rows.append((len(words), merged(hits), sorted(ids)))
            return pd.DataFrame(rows, columns=["n_words", "spans", "items"])
        # Marked so that a later filter on the hits does not make Spark search twice.
        return scan.asNondeterministic()(F.col(text_col).cast("binary"), before)

    found = documents.withColumn(hits_col, F.from_json(F.lit('{"n_words":0,"spans":[],"items":[]}'),
                                                       hits_type))
    portions = _passes(items, BYTES_PER_PASS)
    found = found.withColumn(hits_col, searched(F.col(hits_col),
                                                pattern_sets(next(portions, []), window)))
    for portion in portions:
        # Stored in between, so that one portion at a time is in memory.
        found = stored(found, "benchmark-hits").withColumn(hits_col, searched(F.col(hits_col), pattern_sets(portion, window)))
    return found


def merged(hits: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching spans joined, in order."""
    out: list[list[int]] = []
    for start, stop in sorted(hits):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return [{"start": a, "stop": b} for a, b in out]

"""Removal of long word sequences that an earlier document already holds.

The corpus is seen as a De Bruijn graph: every window of ``window`` words is an
edge between its first and its last ``window - 1`` words.  The work has three steps.

Edges that repeat.  Writing down every edge would be larger than the corpus, so
neighbouring windows travel together: each window is filed under its anchor, the
smallest fingerprint of the shorter word sequences inside it, and a run of windows with
one anchor is one *piece*.  Equal windows have equal anchors, so a piece whose anchor has
no other content repeats as a whole.  Where several pieces share an anchor the graph may
branch, and the first copy of each is cut into single windows.  Every repeated piece
knows its source, the place where it starts in the document with the smallest id.

Compaction.  Each piece is joined to the one that follows it in its document.  Two pieces
belong to one nonbranching path if neither ever occurs without the other and their
sources follow each other too.  Pointers to the piece before are then joined to
themselves, which doubles their reach each time, until all pieces know their path's head.

Verification.  A path stands for a long span of words.  The words at its source are
compared with those of every document that repeats it, and only equal ones are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored
from courtside.llm.words import (document_bytes, sliding_min, spaced_words, window_hashes,
                                 word_hashes)


def _windows(text: bytes, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and fingerprint of every window of a text."""
    hashes = word_hashes(spaced_words(text))
    edges = window_hashes(hashes, window)
    if not len(edges):
        return edges, edges
    return sliding_min(window_hashes(hashes, anchor), window - anchor + 1), edges


def _paths(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Runs of windows that share an anchor: (anchor, content, doc_id, start, size)."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row, text in enumerate(batch["text"]):
                anchors, edges = _windows(text, window, anchor)
                if len(edges):
                    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                    parts.append((anchors[starts], np.add.reduceat(edges, starts), starts,
                                  np.diff(starts, append=len(edges)),
                                  np.full(len(starts), row)))
            if parts:
                anchors, content, starts, sizes, rows = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({
                    "anchor": anchors.view(np.int64), "content": content.view(np.int64),
                    "doc_id": batch["doc_id"].to_numpy()[rows], "start": starts, "size": sizes})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").mapInPandas(
        cut, f"anchor long, content long, doc_id {id_type}, start int, size int")


def _branch_windows(docs: DataFrame, branches: DataFrame, window: int, anchor: int) -> DataFrame:
    """Single windows of the listed paths: (anchor, edge, doc_id, start)."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row, (text, runs) in enumerate(zip(batch["text"], batch["runs"])):
                if text is None:
                    continue
                anchors, edges = _windows(text, window, anchor)
                at = np.concatenate([np.arange(r["start"], r["start"] + r["size"]) for r in runs])
                parts.append((anchors[at], edges[at], at, np.full(len(at), row)))
            if parts:
                anchors, edges, at, rows = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({
                    "anchor": anchors.view(np.int64), "edge": edges.view(np.int64),
                    "doc_id": batch["doc_id"].to_numpy()[rows], "start": at})

    runs = branches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(runs, "doc_id", "left")
            .select("doc_id", F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs")
            .mapInPandas(cut, f"anchor long, edge long, doc_id {id_type}, start int"))


def repeated_pieces(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Runs of windows whose words also start in a document with a smaller id.

    Returns doc_id, start, size (in windows) and piece, which names the run by its source:
    doc_id, start and size there.  No window of a document is in two runs.
    """
    place = F.min(F.struct("doc_id", "start")).alias("source")
    paths = stored(_paths(docs, window, anchor), "paths")
    firsts = paths.groupBy("anchor", "content").agg(place, F.max("doc_id").alias("last_doc"))
    branching = (firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
                 .select("anchor", F.lit(True).alias("branches")))
    # Most paths occur once; only repeated or branching ones meet the path table again.
    known = stored(firsts.join(branching, "anchor", "left")
                   .where("branches or source.doc_id < last_doc")
                   .select("anchor", "content", "source", "branches"), "repeated-paths")
    met = stored(paths.join(known, ["anchor", "content"])
                 .select("doc_id", "start", "size", "source", "branches",
                         (F.col("doc_id") > F.col("source.doc_id")).alias("repeated"))
                 .where("repeated or branches"), "met-paths")

    windows = stored(_branch_windows(docs, met.where("not repeated"), window, anchor), "windows")
    # The windows of all first copies: whoever is not the smallest id repeats one.
    sources = stored(windows.groupBy("anchor", "edge").agg(place, F.max("doc_id").alias("last_doc"))
                     .where("source.doc_id < last_doc").drop("last_doc"), "repeated-windows")
    single = (windows.join(sources, ["anchor", "edge"]).where("doc_id > source.doc_id")
              .select("doc_id", "start", F.lit(1).alias("size"), "source"))
    whole = met.where("repeated").select("doc_id", "start", "size", "source")
    # Rows that repeat an id would count its pieces twice.
    return stored(whole.unionByName(single).distinct().select(
        "doc_id", "start", "size", F.struct("source.doc_id", "source.start", "size").alias("piece")), "pieces")


def path_heads(links: DataFrame) -> DataFrame:
    """The first piece of the path of every piece that has one before it.

    ``links`` holds (piece, head) with the piece right before as head, and no cycles.  Every
    round joins the pointers to themselves, so a path of n pieces takes log2(n) rounds.
    """
    while True:
        further = links.select(F.col("piece").alias("reached"), F.col("head").alias("further"))
        links = stored(links.select("piece", "head").join(further, F.col("head") == F.col("reached"), "left").select(
            "piece", F.coalesce("further", "head").alias("head"), F.col("further").isNotNull().alias("moved")), "heads")
        if links.where("moved").isEmpty():
            return links.drop("moved")


def compact(pieces: DataFrame) -> DataFrame:
    """Spans of nonbranching paths: doc_id, start, size (in windows), source_doc, source_start."""
    following = pieces.select("doc_id", "start", F.col("piece").alias("next"))
    pairs = (pieces.select("doc_id", (F.col("start") + F.col("size")).alias("start"), "piece")
             .join(following, ["doc_id", "start"])
             .where("piece.doc_id = next.doc_id and piece.start + piece.size = next.start")
             .groupBy("piece", "next").agg(F.count("*").alias("n")))
    counts = stored(pieces.groupBy("piece").agg(F.count("*").alias("n")), "piece-counts")
    # Neither occurs without the other.
    links = (pairs.join(counts, ["piece", "n"])
             .join(counts.withColumnRenamed("piece", "next"), ["next", "n"])
             .select(F.col("next").alias("piece"), F.col("piece").alias("head")))
    return (pieces.join(path_heads(links), "piece", "left")
            .withColumn("head", F.coalesce("head", "piece"))
            # A path may occur in a document more than once.
            .groupBy("doc_id", "head", (F.col("start") - F.col("piece.start")).alias("shift"))
            .agg(F.min("start").alias("start"), F.sum("size").cast("int").alias("size"))
            .select("doc_id", "start", "size", F.col("head.doc_id").alias("source_doc"),
                    F.col("head.start").alias("source_start")))


def _span_digest(words: list[bytes], start: int, size: int, window: int) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words[start:start + size + window - 1]))


def _source_digests(docs: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """Digest of the words at every source: source_doc, source_start, size, words."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
                words = spaced_words(text)
                found += [(doc_id, p["source_start"], p["size"],
                           _span_digest(words, p["source_start"], p["size"], window)) for p in places]
            yield pd.DataFrame(found, columns=["source_doc", "source_start", "size", "words"])

    # A path occurs as a whole, so a document is asked for no more spans than it has pieces.
    places = (spans.select("source_doc", "source_start", "size").distinct().groupBy("source_doc")
              .agg(F.collect_list(F.struct("source_start", "size")).alias("places")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(places, F.col("doc_id") == F.col("source_doc")).select("doc_id", "text", "places").mapInPandas(
        read, f"source_doc {id_type}, source_start int, size int, words binary").distinct()


def remove_repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 50, anchor: int = 16) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller id.

    Returns doc_id, n_words, n_removed, kept_text (the other words joined by one
    space) per document.  All windows are judged on the input.  Null, empty and
    short texts lose nothing; a row without an id takes part in no comparison.
    Rows that repeat an id must repeat its text, and lose nothing to each other.
    """
    docs = document_bytes(documents, id_col, text_col)
    spans = stored(compact(repeated_pieces(docs, window, anchor)), "repeated-spans")
    runs = (spans.join(_source_digests(docs, spans, window), ["source_doc", "source_start", "size"])
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "words")).alias("runs")))

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["runs"]):
                words = spaced_words(text)
                kept = words
                if found is not None:
                    found = [r for r in found if r["words"] == _span_digest(words, r["start"], r["size"], window)]
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, [r["start"] for r in found], 1)
                    np.add.at(edge, [r["start"] + r["size"] + window - 1 for r in found], -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            counts = pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])
            counts.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield counts

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(runs, "doc_id", "left").mapInPandas(
        strip, f"doc_id {id_type}, n_words long, n_removed long, kept_text binary")

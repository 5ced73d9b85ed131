"""Groups of near-duplicate documents by BagMinHash signatures.

A document is the multiset of its five-word shingles; two documents are near
duplicates when the weighted Jaccard similarity of their multisets is at least
``similarity``.

Signatures: every shingle owns a Poisson process over time and weight, and a
document sees the points below its weight of each shingle.  Weights are split into
doubling intervals whose processes are independent, so a heavy shingle takes
logarithmically many processes, not one for each unit of weight.  Points fall on the
signature's components at random; a component keeps its first point.  Two documents
agree in a component with exactly their weighted Jaccard similarity as probability,
and only points before the last component's first one are ever drawn, whose number
does not depend on the length of the document.

Groups: bands of the signature put similar documents into common buckets.  Pairs are
not listed within a bucket.  Each bucket is first compared with its hub, the member
that shares most buckets with others, which joins copies of one original at once.
Members that are still in different groups afterwards are compared with each other,
unless what each shares with the hub, and with no one, rules the pair out: two copies
edited in different places share nothing but what the hub has too.  Every link counts
only after the multisets themselves have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from courtside.llm.storage import stored
from courtside.llm.words import document_bytes, mixed, plain_words, window_hashes, word_hashes

BANDS, BAND_ROWS = 25, 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 8
# Bits in one bitmap of Spark's bitmap functions.
_PAGE = 32768


def shingle_counts(words: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and how often each occurs; a shorter text is one shingle."""
    hashes = word_hashes(words)
    return np.unique(window_hashes(hashes, min(size, len(hashes))), return_counts=True)


def _points(seeds: np.ndarray, rate: float, limit: float) -> Iterator[tuple]:
    """Points up to ``limit`` of one Poisson process per seed: (seed number, time, random bits)."""
    number, reached, drawn = np.arange(len(seeds)), np.zeros(len(seeds)), 0
    while len(number):
        steps = np.arange(drawn + 1, drawn + 1 + (_BLOCK if drawn else 1)).astype(np.uint64) * _STEP
        bits = mixed(mixed(seeds[number][:, None] + steps))
        gaps = -np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / rate
        gaps[:, 0] += reached
        times = np.cumsum(gaps, axis=1)
        row, column = np.nonzero(times <= limit)
        yield number[row], times[row, column], mixed(bits[row, column] ^ _STEP)
        alive = times[:, -1] <= limit
        number, reached, drawn = number[alive], times[alive, -1], drawn + len(steps)


def signature(shingles: np.ndarray, counts: np.ndarray, size: int = BANDS * BAND_ROWS
              ) -> np.ndarray:
    """Times of the first point of each component, equal where two documents agree."""
    limit = (np.log(size) + 2) / counts.sum()
    while True:
        first = np.full(size, np.inf)
        low, high, octave = 0, 1, 0
        while low < counts.max():
            inside = counts > low
            seeds, weight = mixed(shingles[inside] + np.uint64(octave)), counts[inside]
            for number, times, bits in _points(seeds, float(size * (high - low)), limit):
                level = low + (bits >> np.uint64(40)) * 2.0 ** -24 * (high - low)
                seen = level < weight[number]
                np.minimum.at(first, (bits[seen] & np.uint64(0xFFFFFFFF)) % np.uint64(size),
                              times[seen])
            low, high, octave = high, high * 2, octave + 1
        if np.isfinite(first).all():
            return first
        limit *= 2


def _band_hashes(first: np.ndarray) -> np.ndarray:
    rows = first.view(np.uint64).reshape(BANDS, BAND_ROWS)
    total = np.arange(BANDS).astype(np.uint64)
    for column in rows.T:
        total = mixed(total * _STEP + column)
    return total.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """Digest of the words and band hashes of every document that has words."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, contents, bands = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = plain_words(text)
                if words:
                    ids.append(doc_id)
                    contents.append(xxhash.xxh3_128_digest(b" ".join(words)))
                    bands.append(_band_hashes(signature(*shingle_counts(words))))
            # A batch may hold no words at all.
            if ids:
                yield pd.DataFrame({"doc_id": ids, "content": contents, "bands": bands})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").mapInPandas(
        sign, f"doc_id {id_type}, content binary, bands array<long>")


def possible_matches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ids are wanted, and about one in nine of the others.

    Every wanted id sets one of about eight bits that are kept for each.  The bits are small
    enough to be sent to all tasks, so the texts of other documents are dropped where they lie.
    """
    pages = wanted.count() * 8 // _PAGE + 1
    place = F.pmod(F.xxhash64("doc_id"), F.lit(pages * _PAGE))
    page, bit = F.floor(place / _PAGE).alias("page"), place % _PAGE
    bits = wanted.groupBy(page).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (docs.select("*", page, bit.alias("bit")).join(F.broadcast(bits), "page")
            .where(F.getbit(byte.cast("int"), (F.col("bit") % 8).cast("int")) == 1).select(*docs.columns))


def _multisets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Sorted shingle hashes of the wanted documents; further copies of a shingle count as
    shingles of their own, so that sets of them overlap as the multisets do."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = []
            for text in batch["text"]:
                shingles, counts = shingle_counts(plain_words(text))
                copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                sets.append(np.sort(mixed(np.repeat(shingles, counts)
                                          + copy.astype(np.uint64) * _STEP)).tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # An inner join, as Spark would move a semi-join below the one with the bits.
    ids = wanted.select("doc_id").distinct()
    return possible_matches(docs, wanted).join(ids, "doc_id").select("doc_id", "text").mapInPandas(
        collect, f"doc_id {id_type}, shingles binary").dropDuplicates(["doc_id"])


def _shared_sizes(multisets: DataFrame) -> DataFrame:
    """Size of every multiset, and how much of it any other of them has too."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, shingles in zip(batch["doc_id"], batch["shingles"]):
                yield pd.DataFrame({"shingle": np.frombuffer(shingles, np.int64), "doc_id": doc_id})

    id_type = multisets.schema["doc_id"].dataType.simpleString()
    alone = (multisets.mapInPandas(spread, f"shingle long, doc_id {id_type}")
             .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
             .where("n = 1").groupBy("doc_id").agg(F.count("*").alias("alone")))
    size = F.octet_length("shingles") / 8
    return multisets.select("doc_id", size.alias("size")).join(alone, "doc_id", "left").select(
        "doc_id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))


@F.pandas_udf(LongType())
def _common(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64),
                                         assume_unique=True)) for a, b in zip(left, right)], dtype=int)


def _jaccard(common: Column, size_a: Column, size_b: Column) -> Column:
    return common / (size_a + size_b - common)


def _compared(pairs: DataFrame, multisets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the size of their overlap, common, and their similarity."""
    left = multisets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = multisets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    size = [F.octet_length(side) / 8 for side in ("left", "right")]
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", _common("left", "right").alias("common"), *(
                s.alias(f"size_{side}") for s, side in zip(size, "ab")))
            .select("a", "b", "common", _jaccard(F.col("common"), F.col("size_a"), F.col("size_b"))
                    .alias("similarity")))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): doc_id and component, its smallest id.

    Every node moves to its smallest neighbour and the graph is contracted, until no
    link is left; each round works on distinct links between the remaining nodes.
    """
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    found = None
    while True:
        parents = stored(edges.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("parent")), "parents")
        if found is None:
            found = parents.select(F.col("node").alias("doc_id"), F.col("parent").alias("component"))
        else:
            found = found.join(parents, found["component"] == parents["node"], "left").select(
                "doc_id", F.coalesce("parent", "component").alias("component"))
        found = stored(found, "components")
        edges = stored(
            edges.join(parents, edges["a"] == parents["node"]).select("b", F.col("parent").alias("a"))
            .join(parents, F.col("b") == parents["node"]).select("a", F.col("parent").alias("b"))
            .where("a <> b").distinct(), "contracted-links")
        if edges.isEmpty():
            return found


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = 0.8) -> DataFrame:
    """The group of every document: doc_id and group_id, the smallest id in its group.

    Groups are the connected components of all near-duplicate links.  Documents
    without words (null and empty texts) and rows without an id stay by themselves.
    """
    docs = document_bytes(documents, id_col, text_col)
    signed = stored(_signed(docs), "signatures")
    # Documents with the same words: the smallest id stands for all of them.
    firsts = stored(signed.groupBy("content").agg(F.min("doc_id").alias("first_doc")), "contents")
    same = signed.join(firsts, "content")
    buckets = same.where("doc_id = first_doc").select(
        "doc_id", F.posexplode("bands").alias("band", "value"))
    shared = (buckets.groupBy("band", "value").agg(F.count("*").alias("members")).where("members > 1"))
    buckets = stored(buckets.join(shared, ["band", "value"]), "shared-buckets")

    reach = buckets.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    multisets = stored(_multisets(docs, reach), "multisets")
    hubs = stored(buckets.join(reach, "doc_id").groupBy("band", "value")
                  .agg(F.max(F.struct("reach", "doc_id"))["doc_id"].alias("hub")), "hubs")
    tested = stored(_compared(
        buckets.join(hubs, ["band", "value"]).where("doc_id <> hub")
        .select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), multisets), "hub-pairs")
    links = tested.where(F.col("similarity") >= similarity).select("a", "b")
    groups = components(links)

    # Buckets that still hold several groups: compare their members across groups.
    placed = buckets.join(groups, "doc_id", "left").select(
        "band", "value", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("band", "value").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    split = stored(placed.join(split.select("band", "value"), ["band", "value"]), "split-buckets")
    sizes = stored(_shared_sizes(multisets.join(split.select("doc_id"), "doc_id", "left_semi")),
                   "shared-sizes")
    met = tested.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), "common")
    sized = (split.join(sizes, "doc_id").where(F.col("shared") >= similarity * F.col("size"))
             .join(hubs, ["band", "value"]).join(met, ["hub", "doc_id"], "left")
             # The hub has all of itself in common with itself.
             .withColumn("common", F.coalesce("common", "size")))
    one, other = (sized.select("band", "value", *(F.col(c).alias(f"{c}_{side}") for c in (
        "doc_id", "component", "size", "shared", "common"))) for side in "ab")
    # Two members share what both have of the hub, and beyond it only what others have too.
    most = F.least("shared_a", "shared_b",
                   F.col("common_a") + F.col("shared_b") - F.col("common_b"),
                   F.col("common_b") + F.col("shared_a") - F.col("common_a"))
    pairs = one.join(other, (one["band"] == other["band"]) & (one["value"] == other["value"])
                     & (F.col("component_a") < F.col("component_b"))
                     & (_jaccard(most, F.col("size_a"), F.col("size_b")) >= similarity))
    untested = (pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
                .join(tested, ["a", "b"], "left_anti")
                .join(tested.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti"))
    more = stored(_compared(untested, multisets).where(F.col("similarity") >= similarity)
                  .select("a", "b"), "cross-links")
    groups = groups if more.isEmpty() else components(links.unionByName(more))

    known = same.select("doc_id", "first_doc").join(
        groups.withColumnRenamed("doc_id", "first_doc"), "first_doc", "left").select(
        F.col("doc_id").alias("__id"), F.coalesce("component", "first_doc").alias("group_id"))
    known = known.groupBy("__id").agg(F.min("group_id").alias("group_id"))
    return docs.select("doc_id").join(known, F.col("doc_id") == F.col("__id"), "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))

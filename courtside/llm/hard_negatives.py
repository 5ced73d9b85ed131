"""Hard negatives for contrastive training, from exact integer inner products.

Every anchor meets every row in tiles of integers, multiplied by Strassen's
recursion: seven products of half-size blocks in place of eight, padded with zeros
where a side is odd.  The first pass keeps each anchor's most similar rows of its
own label, the positives.  The second keeps, for each positive, the most similar
rows of other labels whose score lies in a window below the positive's.

Anchors and rows are dealt into groups of bounded size, and one task compares one
group of anchors with one group of rows.  It keeps heaps of a few rows for every
anchor; the heaps of all tasks merge into the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored
from courtside.llm.vectors import finite, scaled, usual_width
from courtside.operators.ranking import top_k_per_group

# Anchors held by a task, and rows that it compares with them.
GROUP = 1 << 16
# Sides of the tiles that are multiplied, and the side that is no longer halved.
ANCHOR_TILE, ROW_TILE, LEAF = 1024, 2048, 32
_LEAST = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices, exact in 64 bits."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        # Doubles hold integers exactly up to 2**53 and multiply much faster.
        small = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * inner < 1 << 53
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if small else a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    both = product(a11 + a22, b11 + b22)
    low, right = product(a21 + a22, b11), product(a11, b12 - b22)
    left, high = product(a22, b21 - b11), product(a11 + a12, b22)
    out = np.empty((len(a), b.shape[1]), np.int64)
    top, side = len(a) // 2, b.shape[1] // 2
    out[:top, :side] = both + left - high + product(a12 - a22, b21 + b22)
    out[:top, side:] = right + high
    out[top:, :side] = low + left
    out[top:, side:] = both - low + right + product(a21 - a11, b11 + b12)
    return out[:rows, :columns]


class Heaps:
    """The ``size`` best (score, id) of every slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        # The score that a newcomer must reach.
        self.bar = np.full(slots, _LEAST)

    def push(self, slot: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        touched = np.zeros(len(self.bar), bool)
        touched[slot] = True
        held = touched[self.slot]
        joined = [np.concatenate((mine[held], new)) for mine, new in
                  ((self.slot, slot), (self.score, score), (self.id, id))]
        order = np.lexsort((joined[2], -joined[1], joined[0]))
        slot, score, id = (x[order] for x in joined)
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = place == self.size - 1
        self.bar[slot[last]] = score[last]
        kept = place < self.size
        self.slot, self.score, self.id = (np.concatenate((mine[~held], new[kept])) for mine, new in
                                          ((self.slot, slot), (self.score, score), (self.id, id)))


class Anchors:
    """The anchors of one task, compared with one batch of rows after the other."""

    def __init__(self, table: pa.Table, scale: int):
        self.id, self.label = (table.column(c).to_numpy() for c in ("id", "label"))
        vectors = table.column("vector").combine_chunks()
        self.scale, self.width = scale, len(vectors[0])
        self.vectors = scaled(vectors, scale, self.width)

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Tile by tile: the first anchor, its and the next anchors' scores, the rows' ids and labels."""
        id, label = (batch.column(c).to_numpy() for c in ("id", "label"))
        turned = scaled(batch.column("vector"), self.scale, self.width).T
        for j in range(0, len(id), ROW_TILE):
            rows = slice(j, j + ROW_TILE)
            for i in range(0, len(self.id), ANCHOR_TILE):
                yield i, product(self.vectors[i:i + ANCHOR_TILE], turned[:, rows]), id[rows], label[rows]


class Positives(Anchors):
    """Finds the ``size`` best other rows of every anchor's label."""

    def __init__(self, table: pa.Table, scale: int, size: int):
        super().__init__(table, scale)
        self.heaps = Heaps(len(self.id), size)

    def compare(self, batch: pa.RecordBatch) -> None:
        for i, scores, id, label in self.scores(batch):
            own = slice(i, i + len(scores))
            a, b = np.nonzero((scores >= self.heaps.bar[own, None]) & (self.label[own, None] == label)
                              & (self.id[own, None] != id))
            self.heaps.push(a + i, scores[a, b], id[b])

    def found(self) -> list[np.ndarray]:
        return [self.id[self.heaps.slot], self.heaps.id, self.heaps.score]


class Negatives(Anchors):
    """Finds, for every positive of every anchor, the ``size`` best rows of other labels
    that score ``low`` to ``high`` hundredths of it."""

    def __init__(self, table: pa.Table, scale: int, size: int, low: int, high: int):
        super().__init__(table, scale)
        lists = table.column("positives").combine_chunks()
        count, flat = np.diff(lists.offsets.to_numpy())[:, None], lists.flatten()
        there = np.arange(count.max()) < count
        self.positive, score = np.zeros((2, *there.shape), np.int64)
        self.positive[there], score[there] = (flat.field(c).to_numpy() for c in ("id", "score"))
        # Scores n with low * score <= 100 * n <= high * score; none where there is no positive.
        self.score, self.most = score, high * score // 100
        self.least = np.where(there, -(-low * score // 100), np.iinfo(np.int64).max)
        self.heaps = Heaps(there.size, size)

    def compare(self, batch: pa.RecordBatch) -> None:
        places = self.score.shape[1]
        for i, scores, id, label in self.scores(batch):
            own = slice(i, i + len(scores))
            bar = np.maximum(self.heaps.bar.reshape(-1, places)[own], self.least[own])
            a, b = np.nonzero((scores >= bar.min(axis=1)[:, None]) & (scores <= self.most[own].max(axis=1)[:, None])
                              & (self.label[own, None] != label))
            score = scores[a, b, None]
            hit, place = np.nonzero((score >= bar[a]) & (score <= self.most[own][a]))
            self.heaps.push((a[hit] + i) * places + place, score[hit, 0], id[b[hit]])

    def found(self) -> list[np.ndarray]:
        at = np.divmod(self.heaps.slot, self.score.shape[1])
        return [self.id[at[0]], self.positive[at], self.score[at], self.heaps.id, self.heaps.score]


def _searched(anchors: DataFrame, rows: DataFrame, groups: tuple[int, int], finder: type[Anchors],
              schema: str, *settings: int) -> DataFrame:
    """What ``finder`` finds for all anchors among all rows.

    Task i * groups[1] + j compares anchor group i with row group j: each anchor is
    sent to one task for every group of rows, and the other way round.
    """
    def group(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = anchors.select("*", F.lit(False).alias("is_row"), group(groups[0]).alias("i"), every(groups[1]).alias("j"))
    dealt = dealt.unionByName(
        rows.select("*", F.lit(True).alias("is_row"), every(groups[0]).alias("i"), group(groups[1]).alias("j")),
        allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = [], None
        for batch in batches:  # a task's anchors come before its rows
            first = batch.num_rows - batch.column("is_row").true_count
            if first:
                held.append(batch.slice(0, first))
            if held and first < batch.num_rows:
                found = found or finder(pa.Table.from_batches(held), *settings)
                found.compare(batch.slice(first))
        if found:
            columns = [c.split()[0] for c in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.found()], columns)

    task = (F.col("i") * groups[1] + F.col("j")).cast("int")
    return (dealt.repartitionById(groups[0] * groups[1], task).sortWithinPartitions("is_row")
            .drop("i", "j").mapInArrow(run, schema))


def mine_hard_negatives(table: DataFrame, is_anchor: Column | str, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                        negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor (a row where the condition holds) and positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  A score is the inner product of floor(scale * x) of both vectors;
    higher scores come first, ties by smaller id.  An anchor's positives are its first
    ``positives`` other rows of the same label, a positive's negatives the first
    ``negatives`` rows of other labels that score ``low`` to ``high`` hundredths of it
    (so a positive with a negative score has none).  Ids and labels are integers.
    Rows take no part if their id or label is null, or their vector is null, empty, of
    unusual length or holds anything but finite numbers.  Rows with equal ids count as
    one row met several times: never as each other's positives.
    """
    width = usual_width(table, vector_col)
    rows = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(F.col(vector_col))
                       & (F.size(vector_col) == width))

    def named(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).alias("vector"))

    anchors = named(rows.where(is_anchor))
    n_anchors, n_rows = anchors.count(), rows.count()
    anchor_groups = max(1, -(-n_anchors // GROUP))
    least = -(-2 * table.sparkSession.sparkContext.defaultParallelism // anchor_groups)
    groups = anchor_groups, max(least, -(-n_rows // GROUP))

    near = stored(top_k_per_group(
        _searched(anchors, named(rows), groups, Positives, "anchor_id long, id long, score long", scale, positives),
        ["anchor_id"], [F.desc("score"), F.asc("id")], positives), "positives")
    lists = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _searched(
        anchors.join(lists, F.col("id") == F.col("anchor_id")).drop("anchor_id"), named(rows), groups, Negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        scale, negatives, low, high)
    return top_k_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")],
                           negatives).select("anchor_id", "positive_id", "rank", "negative_id",
                                             "positive_score", "negative_score")

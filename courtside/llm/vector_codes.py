"""Product codes of vectors, with the nearest codebook entry found by Orchard's search.

Vectors of integers are cut into equal parts, each with a codebook of its own.
A code names the nearest entry of every part.  Codebooks start as the first
vectors and move to the mean of the parts assigned to them, round by round.

Every codebook keeps, for each entry, all entries by their distance from it.  A
search walks the list of the nearest entry found so far and jumps to the list of
any nearer one that it meets.  An entry more than twice as far from the current
one as the point is cannot be nearer, so the walk ends there; entries met before
are not measured again.  The result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored
from courtside.llm.vectors import finite, scaled, usual_width

# List entries looked at in one step, and points that are searched together.
STEP = 8
POINTS = 4096
_FAR = np.iinfo(np.int64).max


class NeighbourLists:
    """A codebook (one integer row per entry) that finds the entry nearest to a point."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.array([((entries - entry) ** 2).sum(axis=1) for entry in entries])
        order = np.argsort(gaps, axis=1, kind="stable")
        end = ((0, 0), (0, STEP))
        self.order = np.pad(order, end)
        self.gaps = np.pad(np.take_along_axis(gaps, order, axis=1), end, constant_values=_FAR)
        self.landmarks = np.arange(0, len(entries), 16)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of every point's nearest entry, the lower index on ties."""
        parts = [self._search(points[i:i + POINTS]) for i in range(0, max(len(points), 1), POINTS)]
        return tuple(map(np.concatenate, zip(*parts)))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        everyone = np.arange(len(points))
        met = np.zeros((len(points), len(self.entries)), bool)
        met[:, self.landmarks] = True
        away = np.stack([((points - self.entries[i]) ** 2).sum(axis=1) for i in self.landmarks], axis=1)
        first = away.argmin(axis=1)
        current, best = self.landmarks[first], away[everyone, first]
        place, active = np.zeros(len(points), np.int64), everyone
        while len(active):
            rows, spots = current[active, None], place[active, None] + np.arange(STEP)
            entry = self.order[rows, spots]
            within = self.gaps[rows, spots] <= 4 * best[active, None]  # squares: twice the distance
            row, spot = np.nonzero(within & ~met[active[:, None], entry])
            who, to = active[row], entry[row, spot]
            met[who, to] = True
            away = np.full(entry.shape, _FAR)
            away[row, spot] = ((points[who] - self.entries[to]) ** 2).sum(axis=1)
            least = away.min(axis=1)
            index = np.where(away == least[:, None], entry, len(self.entries)).min(axis=1)
            nearer = (least < best[active]) | ((least == best[active]) & (index < current[active]))
            jump = active[nearer]
            current[jump], best[jump] = index[nearer], least[nearer]
            place[active] += STEP
            place[jump] = 0
            active = active[nearer | within[:, -1]]
        return current, best


@dataclass
class Codebooks:
    """Entries by part, entry and position; ``scale`` turns vectors into their integers."""
    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _assigned(codebooks: Codebooks, lists: list[NeighbourLists], column: pa.ListArray):
    """For every part: its vectors, and their nearest entries with the squared distances."""
    points = scaled(column, codebooks.scale, codebooks.width)
    for one, part in zip(lists, np.split(points, len(lists), axis=1)):
        yield part, *one.nearest(part)


def first_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int,
                    scale: int) -> Codebooks:
    """The parts of the ``entries`` vectors with the smallest ids."""
    # Ids alone are sorted; only the chosen vectors are read and collected.
    last = vectors.select(id_col).orderBy(id_col).limit(entries).agg(F.max(id_col)).first()[0]
    chosen = (vectors.where(F.col(id_col) <= last).orderBy(id_col, vector_col).limit(entries)
              .select(vector_col).toArrow().column(0).combine_chunks())
    rows = scaled(chosen, scale, len(chosen[0]))
    return Codebooks(np.stack(np.split(rows, parts, axis=1)), scale)


def moved(vectors: DataFrame, vector_col: str, codebooks: Codebooks) -> Codebooks:
    """Codebooks whose entries are the floored means of the parts nearest to them.

    Every task adds up its own vectors, so what is shuffled and collected depends
    on the size of the codebooks alone.
    """
    parts, entries, width = codebooks.entries.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [NeighbourLists(x) for x in shared.value.entries]
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for i, (points, nearest, _) in enumerate(_assigned(shared.value, lists, batch.column(0))):
                np.add.at(sums[i], nearest, points)
                counts[i] += np.bincount(nearest, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    totals = (vectors.select(vector_col).mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
              .groupBy("part", "entry")
              .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")))
    new = codebooks.entries.copy()
    for row in totals.collect():
        new[row["part"], row["entry"]] = np.array(row["sums"], np.int64) // row["n"]
    return Codebooks(new, codebooks.scale)


def encode(vectors: DataFrame, codebooks: Codebooks, id_col: str, vector_col: str,
           label_col: str) -> DataFrame:
    """vec_id, label, code (one byte for each part) and error (squared distance to what
    the code stands for) of every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [NeighbourLists(x) for x in shared.value.entries]
        for batch in batches:
            _, codes, errors = zip(*_assigned(shared.value, lists, batch.column(2)))
            code = np.stack(codes, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in code], pa.binary()),
                 pa.array(np.sum(errors, axis=0))], ["vec_id", "label", "code", "error"])

    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector_col)
    kinds = [named.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    return named.mapInArrow(run, f"vec_id {kinds[0]}, label {kinds[1]}, code binary, error long")


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors, and the codebooks fitted to them.

    The codes have one row per vector: vec_id, label, code, error and label_error,
    the error of all vectors with an equal label (missing labels count as equal).
    Rows take no part if they have no id, or a vector that is null, empty, of
    unusual length or holds anything but finite numbers.  Rows that repeat an id are
    coded each; rows with equal ids enter the first codebooks in order of their vectors.
    With fewer vectors than ``entries`` the codebooks are as short; without vectors the
    result is empty and there are no codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries, so that an index fits a byte")
    width = usual_width(table, vector_col)
    if width % parts:
        raise ValueError(f"vectors of length {width} cannot be cut into {parts} equal parts")
    usable = table.where(F.col(id_col).isNotNull() & finite(F.col(vector_col)) & (F.size(vector_col) == width))
    if usable.isEmpty():
        kinds = [table.schema[c].dataType.simpleString() for c in (id_col, label_col)]
        return table.sparkSession.createDataFrame(
            [], f"vec_id {kinds[0]}, label {kinds[1]}, code binary, error long, label_error long"), None
    codebooks = first_codebooks(usable, id_col, vector_col, parts, entries, scale)
    for _ in range(rounds):
        codebooks = moved(usable, vector_col, codebooks)
    codes = stored(encode(usable, codebooks, id_col, vector_col, label_col), "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label"), codebooks

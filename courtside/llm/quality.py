"""Document quality from rule statistics and an isolation forest.

Fixed rules catch texts that are too short or repeat themselves.  For the rest,
an isolation forest is grown from the rule statistics of all good documents: each tree
cuts the space of all labelled documents at random, and documents unlike the good
ones end in cells that few or no good documents reach, after a short path.  The
path length from which to keep a document is set on all good documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored
from courtside.llm.words import document_bytes, spaced_words

SYMBOLS = b"#*$%&|<>"
_SPACES = bytes([32, *range(9, 14)])
_INNER_BYTES = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but the first
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct", "n_upper", "n_letters")


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside a ``size``-word window that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, reach = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, reach)
            reach = start + size
    return covered


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    def without(drop: bytes) -> int:
        return len(text) - len(text.translate(None, drop))

    words = spaced_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text) - without(_SPACES + _INNER_BYTES), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(set(words)),
            without(_UPPER), without(_LETTERS))


def features(counts: np.ndarray) -> np.ndarray:
    """Rates of the rule counts; small constants keep short texts near the average."""
    words, chars, symbols, dup_lines, repeats, lines, distinct, upper, letters = counts.T
    return np.stack([(chars + 100) / (words + 20), symbols / (words + 20),
                     dup_lines / (lines + 4), repeats / (words + 20),
                     (distinct + 16) / (words + 20), upper / (letters + 100)], axis=1)


@dataclass
class IsolationForest:
    """Complete trees of random cuts: the feature and value cut at each node, by level, and
    the path length of every cell at the bottom."""
    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    least_path: float = 0.0

    @classmethod
    def cut_box(cls, low: np.ndarray, high: np.ndarray, trees: int = 100, depth: int = 10,
                seed: int = 1) -> IsolationForest:
        """Cut the box ``low`` to ``high`` into 2 ** ``depth`` cells in every tree."""
        random = np.random.default_rng(seed)
        size = len(low)
        low, high = (np.broadcast_to(side, (trees, 1, size)) for side in (low, high))
        features, cuts = [], []
        for _ in range(depth):
            at = random.integers(0, size, low.shape[:2])
            chosen = np.arange(size) == at[..., None]
            cut = random.uniform(low[chosen], high[chosen]).reshape(at.shape)
            features.append(at)
            cuts.append(cut)
            under, over = (np.where(chosen, cut[..., None], side) for side in (high, low))
            low = np.stack([low, over], axis=2).reshape(trees, -1, size)
            high = np.stack([under, high], axis=2).reshape(trees, -1, size)
        return cls(np.concatenate(features, axis=1), np.concatenate(cuts, axis=1),
                   np.zeros((trees, 1 << depth)))

    def cells(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree in turn, the cell of every row."""
        at = np.arange(len(rows))
        nodes = self.cut.shape[1]
        for feature, cut in zip(self.feature, self.cut):
            node = np.zeros(len(rows), int)
            while len(node) and node[0] < nodes:  # all rows are on the same level
                node = 2 * node + 1 + (rows[at, feature[node]] >= cut[node])
            yield node - nodes

    def set_paths(self, reached: np.ndarray) -> None:
        """Set the path lengths from the number of good rows in each cell of each tree.

        A path ends at the first node with at most one good row.  At the bottom it grows by
        the mean depth of a random search tree over the cell's rows.
        """
        trees, cells = reached.shape
        depth = cells.bit_length() - 1
        many = np.maximum(reached, 2)
        self.path = depth + np.where(reached > 1, 2 * (np.log(many) + 0.5772 - 1 + 1 / many), 0)
        for level in reversed(range(depth)):
            below = reached.reshape(trees, 1 << level, -1)
            alone = np.broadcast_to(below.sum(axis=2, keepdims=True) <= 1, below.shape)
            self.path[alone.reshape(trees, cells)] = level

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of every row in thousandths; short ones are anomalous."""
        total = np.zeros(len(rows))
        for path, cell in zip(self.path, self.cells(rows)):
            total += path[cell]
        return np.rint(total / len(self.path) * 1000).astype(int)


def _counted(docs: DataFrame, *kept: str) -> DataFrame:
    """The rule counts of every row, beside the ``kept`` columns."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([rule_counts(text) for text in batch["text"]],
                                  columns=COUNTS, index=batch.index)
            yield pd.concat([batch[list(kept)], counts], axis=1)

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.select("text", *kept).mapInPandas(count, ", ".join(
        [f"{c} {types[c]}" for c in kept] + [f"{c} long" for c in COUNTS]))


def _points(rows: pd.DataFrame) -> np.ndarray:
    return features(rows[list(COUNTS)].to_numpy(float))


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", false_drops: float = 0.002) -> IsolationForest | None:
    """Grow a forest from all labelled documents (1 good, 0 bad).

    The cuts need only the range of each feature, so every tree counts all good documents
    in its cells where the documents are.  The least path length kept is the one that
    ``false_drops`` of the good documents fall short of.  Without good documents there is
    no forest.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), (F.col(label_col) == 1).alias("good")).distinct())
    # Counts are much smaller than texts, so they are what meets the labels.
    counted = _counted(document_bytes(documents, id_col, text_col), "doc_id")
    labelled = stored(counted.join(chosen, "doc_id").select("good", *COUNTS), "quality-counts")
    good = labelled.where("good")

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for points in map(_points, batches):
            if len(points):
                yield pd.DataFrame({"feature": range(points.shape[1]), "low": points.min(axis=0),
                                    "high": points.max(axis=0)})

    box = (labelled.mapInPandas(ranges, "feature int, low double, high double").groupBy("feature")
           .agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("feature").toPandas())
    if good.isEmpty():
        return None
    forest = IsolationForest.cut_box(box["low"].to_numpy(), np.nextafter(box["high"].to_numpy(), np.inf))

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached = np.zeros(forest.path.shape, int)
        for points in map(_points, batches):
            for tree, cell in zip(reached, forest.cells(points)):
                tree += np.bincount(cell, minlength=len(tree))
        cells = np.flatnonzero(reached)
        yield pd.DataFrame({"cell": cells, "documents": reached.flat[cells]})

    cells = (good.mapInPandas(reach, "cell long, documents long").groupBy("cell")
             .agg(F.sum("documents").alias("documents")).toPandas())
    reached = np.zeros(forest.path.shape, int)
    reached.flat[cells["cell"].to_numpy()] = cells["documents"].to_numpy()
    forest.set_paths(reached)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for points in map(_points, batches):
            yield pd.DataFrame({"path": forest.paths(points)})

    # Few different lengths, however many documents.
    lengths = (good.mapInPandas(measure, "path long").groupBy("path").agg(F.count(F.lit(1)).alias("documents"))
               .orderBy("path").toPandas())
    up_to = lengths["documents"].cumsum().to_numpy()
    at = np.searchsorted(up_to, int(false_drops * (up_to[-1] - 1)), side="right")
    forest.least_path = lengths["path"].iloc[at] / 1000
    return forest


def judge_quality(documents: DataFrame, forest: IsolationForest | None, id_col: str = "doc_id",
                  text_col: str = "text", least_words: int = 10, most_repeated: int = 20
                  ) -> DataFrame:
    """Rule counts and verdict for every row.

    base_failed: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated five-word windows.  path_length: the forest's mean
    path.  kept: neither the rules nor the forest object; without a forest the rules
    decide.  A null text has no words and fails.
    """
    counted = _counted(document_bytes(documents, id_col, text_col), "doc_id")
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def path_length(*counts: pd.Series) -> pd.Series:
        if shared.value is None:
            return pd.Series(np.full(len(counts[0]), np.nan))
        return pd.Series(shared.value.paths(features(np.stack(counts, axis=1).astype(float))) / 1000)

    least = forest.least_path if forest else 0.0
    failed = ((F.col("n_words") < least_words)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated))
    return (counted.withColumn("base_failed", failed)
            .withColumn("path_length", F.nanvl(path_length(*COUNTS), F.lit(None)))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce(F.col("path_length"), F.lit(least)) >= least)))

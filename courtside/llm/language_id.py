"""Language identification from averaged subword embeddings.

The bytes of a text, folded and cut at word ends, give overlapping sequences of
two to four bytes.  Each hashes to one of ``buckets`` embedding vectors; their
mean goes through a linear softmax.  Embeddings and softmax are trained together
by stochastic gradient descent.  Because everything up to the softmax is linear,
prediction uses one table of class scores per bucket.

Predictions are rejected where they would be guesses: on documents kept out of
training, the rejection level is the highest confidence under which most predictions
were wrong.  A few errors are no evidence; without more, only texts without a letter
are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
# Letters are folded to lower case; other ASCII characters only mark word ends.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32
                  for c in range(256)], np.uint32)


def subwords(text: str, buckets: int) -> np.ndarray:
    """Hash buckets of all two-, three- and four-byte sequences within words."""
    raw = _FOLD[np.frombuffer(f" {text} ".encode(), np.uint8)]
    inner = raw != 32
    pair = (raw[:-1] << np.uint32(8)) | raw[1:]
    triple = (pair[:-1] << np.uint32(8)) | raw[2:]
    four = (triple[:-1] << np.uint32(8)) | raw[3:]
    # A sequence may begin or end with a word end but not hold one inside.
    kept = (pair[inner[:-1] | inner[1:]], triple[inner[1:-1]], four[inner[1:-2] & inner[2:-1]])
    shift = np.uint32(32 - int(buckets).bit_length() + 1)
    return np.concatenate([(x * np.uint32(2654435761) + np.uint32(n * 40503)) * np.uint32(2246822519)
                           >> shift for n, x in enumerate(kept)])


@dataclass
class LanguageModel:
    """Class scores per bucket, and the confidence under which to reject."""
    languages: list[str]
    scores: np.ndarray
    least_confidence: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without a letter."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        return self.choose(self.scores[subwords(text, len(self.scores))].mean(axis=0))

    def choose(self, logits: np.ndarray) -> tuple[str, float]:
        p = np.exp(logits - logits.max())
        best = int(p.argmax())
        return self.languages[best], float(p[best] / p.sum())


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], buckets: int, width: int = 16, steps: int = 24_000,
        rate: float = 0.8, seed: int = 1) -> LanguageModel:
    """Train on texts given as subword buckets, how often each occurs, and the language.

    Every tenth row only sets the rejection level.
    """
    languages = sorted({lang for _, _, lang in rows})
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0), np.float32))
    held, rows = rows[::10], [r for i, r in enumerate(rows) if i % 10] or rows
    random = np.random.default_rng(seed)
    embeddings = (random.random((buckets, width), np.float32) - 0.5) / width
    softmax = np.zeros((width, len(languages)), np.float32)
    labels = [languages.index(lang) for _, _, lang in rows]
    for step in range(steps):
        if step % len(rows) == 0:
            order = random.permutation(len(rows))
        at = order[step % len(rows)]
        ids, counts, _ = rows[at]
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ embeddings[ids]
        logits = mean @ softmax
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[at]] -= 1
        error *= rate * (1 - step / steps)
        back = softmax @ error
        softmax -= np.outer(mean, error)
        embeddings[ids] -= np.outer(share, back) * 10
    model = LanguageModel(languages, embeddings @ softmax)
    model.least_confidence = rejection_level(
        [(p, found == lang) for ids, counts, lang in held
         for found, p in [model.choose(counts / counts.sum() @ model.scores[ids])]])
    return model


def rejection_level(outcomes: list[tuple[float, bool]], evidence: int = 5) -> float:
    """Highest confidence up to which wrong predictions outnumber right ones by ``evidence``."""
    level, wrong = 0.0, 0
    for confidence, right in sorted(outcomes):
        wrong += -1 if right else 1
        if wrong >= evidence:
            level = confidence
    return level


def train(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", sample: int = 6000, buckets: int = 1 << 14) -> LanguageModel:
    """Fit on ``sample`` different labelled texts (all, if fewer), chosen by their hash.

    Repeated texts count once, with the smallest id and its language.  Texts stay with the
    executors, which return only the subwords of those chosen: at most ``buckets`` each.
    """
    labelled = documents.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.xxhash64(text_col).alias("hash"), F.struct(F.col(id_col), F.col(lang_col).alias("lang")).alias("row"),
        F.col(text_col).alias("text"))
    chosen = labelled.groupBy("hash").agg(F.min("row").alias("row")).orderBy("hash").limit(sample).select(
        F.col("hash").alias("chosen"), F.col("row").alias("chosen_row"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, lang, *np.unique(subwords(text, buckets), return_counts=True))
                    for key, lang, text in zip(batch["hash"], batch["lang"], batch["text"]) if _LETTER.search(text)]
            yield pd.DataFrame([(key, lang, ids.astype("<u4").tobytes(), n.astype("<f4").tobytes())
                                for key, lang, ids, n in rows], columns=["hash", "lang", "ids", "counts"])

    # Few rows with short columns: their size is bounded by ``sample``.
    found = labelled.join(F.broadcast(chosen), (F.col("hash") == F.col("chosen")) & F.col("row").eqNullSafe(
        F.col("chosen_row"))).select("hash", "row.lang", "text").mapInPandas(
        count, "hash long, lang string, ids binary, counts binary").dropDuplicates(["hash"])
    return fit([(np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["counts"], "<f4"), r["lang"])
                for r in sorted(found.collect(), key=lambda r: r["hash"])], buckets)


def identify_language(documents: DataFrame, model: LanguageModel,
                      text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (its probability) and rejected to every row.

    Whole texts are read.  A null text or one without a letter is ``und`` with
    score 0, and rejected.  Existing columns of these names are replaced.
    """
    added = ("lang_pred", "score", "rejected")
    kept = documents.drop(*added)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts],
                            columns=["lang_pred", "score"])

    # Marked so that a later filter on the result does not make Spark predict twice.
    found = predict.asNondeterministic()(F.col(text_col))
    return (kept.select("*", found.alias("__found"))
            .select(*(F.col(f"`{c}`") for c in kept.columns), "__found.lang_pred", "__found.score",
                    ((F.col("__found.lang_pred") == UNKNOWN)
                     | (F.col("__found.score") < model.least_confidence)).alias("rejected")))

"""Words of UTF-8 texts and fingerprints of word sequences.

Texts arrive as bytes (Spark's ``cast("binary")``), which Python splits and
folds much faster than strings; a null text has no words.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every ASCII character but letters and digits becomes a space, A-Z become a-z;
# bytes of other characters stay, so they are parts of words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else
              c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def document_bytes(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text as bytes, under fixed names; a null text is empty."""
    return documents.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's decimal text leaves ``fold`` on division by ``folds``."""
    key = F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")
    return F.crc32(key) % folds == fold


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than the space and tab to carriage return."""
    return text.split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(_FOLD).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of every ``size`` consecutive hashes, built by doubling spans."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    total, done, block, span = np.zeros(count, np.uint64), 0, hashes, 1
    while done < size:
        shift = np.uint64(pow(_BASE, span, 1 << 64))
        if size & span:
            total = total * shift + block[done:done + count]
            done += span
        if done < size:
            block = block[:-span] * shift + block[span:]
            span *= 2
    return mixed(total)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, built by doubling spans."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[size - span:size - span + count])

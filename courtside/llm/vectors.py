"""Embedding vectors as exact integers, in batches of Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integers beyond this size become this size, so that sums of squares and of
# products over a thousand components stay exact in 64 bits.
LARGEST = 1 << 25


def finite(vector: Column) -> Column:
    """Whether a vector is there, not empty, and holds finite numbers only."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def usual_width(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of the finite vectors (the smaller on ties); 0 without any."""
    widths = vectors.where(finite(F.col(vector_col))).select(F.size(vector_col).alias("width"))
    return widths.agg(F.mode("width", True)).first()[0] or 0


def scaled(column: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """Rows of floor(scale * x), one for each list of ``width`` numbers."""
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(numbers * scale), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)

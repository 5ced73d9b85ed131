"""Encode texts chunk by chunk, each frequent chunk once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What one remembered chunk costs beside its text and its value.
_ENTRY = 150


class ChunkMemory:
    """Remembers what ``encode`` made of chunks of text, within about ``limit`` bytes.

    ``encode`` takes a list of chunks and returns bytes for each.  When half of the memory
    is full, what was used since the last such time is kept, and the rest is forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 64 << 20,
                 at_once: int = 10_000):
        self.encode, self.limit, self.at_once = encode, limit, at_once
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0  # bytes of the recent ones

    def __call__(self, chunks: list[str]) -> bytes:
        """The joined values of all chunks, looked up or encoded in stretches of ``at_once``."""
        parts = []
        for i in range(0, len(chunks), self.at_once):
            part = chunks[i:i + self.at_once]
            if self.held > self.limit // 2:
                self.older, self.recent, self.held = self.recent, {}, 0
            missing = {c for c in part if c not in self.recent}
            if missing:
                found = {c: self.older[c] for c in missing if c in self.older}
                new = [c for c in missing if c not in found]
                found.update(zip(new, self.encode(new)))
                self.recent.update(found)
                self.held += sum(map(len, found.values())) + sum(map(len, found)) + _ENTRY * len(found)
            parts.append(b"".join(map(self.recent.__getitem__, part)))
        return b"".join(parts)


def portions(batch: pa.RecordBatch, text: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes in its string column ``text``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop

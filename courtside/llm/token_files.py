"""Token ids on disk as Arrow files of equal-length sequences.

Documents are encoded in ascending id order, a separator id ends each, and the
ids are cut into rows of ``length`` ids: a fixed-size list, beside a fixed-size
list of flags that is false only where the last row of a file is padded.  Every
record batch but the last of a file has the same number of rows, so the place of
a sequence follows from its number and a memory-mapped file gives it without
copying.  Files are uncompressed for that reason.

The folder is written by tasks through Arrow's file systems (local and shared
folders, HDFS, S3, GCS).  Each attempt of a task writes under a name of its own,
and the index of documents, stored by Spark, names the files of the attempts that
count; files of lost attempts are never read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.chunks import ChunkMemory, portions
from courtside.llm.storage import new_folder, stored

# A cut before a space that a visible character follows never divides a token of
# the byte-level split, so the chunks between such cuts can be encoded by themselves.
CHUNK = re.compile(r" (?=\S)")
ROWS_PER_BATCH = 256


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system of a path; Spark also writes local folders as file:/folder."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path
                                  else os.path.abspath(path))


class ChunkEncoder:
    """Encodes texts with the tokenizers library, remembering frequent chunks."""

    def __init__(self, tokenizer_json: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype(dtype)
        # Bytes of text that each id stands for: the vocabulary writes a byte as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(self.tokenizer.get_vocab_size() + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            self.sizes[number] = len(token.content.encode())
        self.memory = ChunkMemory(self._encode)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks that follow a cut: encoded as one text, whose ids are dealt out by the
        bytes they stand for."""
        if not chunks:
            return []
        ids = self._ids(" " + " ".join(chunks))
        ends = np.cumsum([len(chunk.encode()) + 1 for chunk in chunks])
        stops = np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right") * self.dtype.itemsize
        data, stops = ids.tobytes(), stops.tolist()
        return [data[start:stop] for start, stop in zip([0, *stops], stops)]

    def _ids(self, text: str) -> np.ndarray:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, self.dtype)

    def encode(self, text: str) -> np.ndarray:
        first, *rest = CHUNK.split(text)
        return np.frombuffer(self._ids(first).tobytes() + self.memory(rest), self.dtype)


@cache
def chunk_encoder(tokenizer_json: str, dtype: str) -> ChunkEncoder:
    """One encoder a worker: what one task has encoded, the next one finds."""
    return ChunkEncoder(tokenizer_json, dtype)


class SequenceWriter:
    """Appends ids to one Arrow file as rows of ``length`` ids with their masks."""

    def __init__(self, path: str, length: int, dtype: str):
        self.length, self.dtype = length, dtype
        self.ids = pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)
        self.mask = pa.list_(pa.bool_(), length)
        self.schema = pa.schema([("ids", self.ids), ("mask", self.mask)])
        system, name = _located(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.sink = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.held: list[np.ndarray] = []
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.count += len(ids)
        if self.count >= ROWS_PER_BATCH * self.length:
            flat = np.concatenate(self.held)
            full = len(flat) // (ROWS_PER_BATCH * self.length) * ROWS_PER_BATCH * self.length
            for at in range(0, full, ROWS_PER_BATCH * self.length):
                self._write(flat[at:at + ROWS_PER_BATCH * self.length])
            self.held, self.count = [flat[full:]], len(flat) - full

    def _write(self, flat: np.ndarray) -> None:
        padded = np.zeros(-(-len(flat) // self.length) * self.length, self.dtype)
        padded[:len(flat)] = flat
        mask = np.arange(len(padded)) < len(flat)
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(padded), type=self.ids),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), type=self.mask)],
            schema=self.schema))

    def close(self) -> None:
        if self.count:
            self._write(np.concatenate(self.held))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file; rows are read where they lie."""

    def __init__(self, path: str):
        system, name = _located(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))
        self.length = self.file.schema.field("ids").type.list_size

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, counted without padding."""
        size = ROWS_PER_BATCH * self.length
        parts = []
        for batch in range(start // size, -(-stop // size)):
            flat = self.file.get_batch(batch).column("ids").flatten().to_numpy()
            parts.append(flat[max(0, start - batch * size):stop - batch * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", folder: str | None = None, end_id: int = 0,
                      length: int = 2048) -> DataFrame:
    """Encode every whole text and write the ids in ascending id order.

    Returns the stored index of documents: doc_id, file, position (first id in the
    file), start (ids of all documents before it) and n_tokens (with the end id).
    A null or empty text has the end id only; rows without an id come first, and
    rows that share one follow each other in any order.
    """
    spark = documents.sparkSession
    folder = folder or new_folder(spark, "token-files")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    from tokenizers import Tokenizer
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab_size()
    dtype = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        path = f"{folder}/part-{number:06d}-{uuid.uuid4().hex}.arrow"
        encoder = writer = None
        position = 0
        for batch in batches:
            if encoder is None:
                encoder, writer = chunk_encoder(shared.value, dtype), SequenceWriter(path, length, dtype)
            for part in portions(batch, 1):
                counts = []
                for text in part.column(1).to_pylist():
                    ids = encoder.encode(text or "")
                    writer.append(ids)
                    writer.append(end)
                    counts.append(len(ids) + 1)
                stops = position + np.cumsum(counts)
                size = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([number] * size, pa.int32()), pa.array([path] * size),
                     pa.array(stops - counts), pa.array(counts, pa.int64())],
                    ["doc_id", "part", "file", "position", "n_tokens"])
                position = int(stops[-1])
        if writer is not None:
            writer.close()

    id_type = documents.schema[id_col].dataType.simpleString()
    index = stored(
        documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, f"doc_id {id_type}, part int, file string, position long, n_tokens long"),
        "token-index")
    # One row for each file: the ids of all files before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return index.join(F.broadcast(files), "part").select(
        "doc_id", "file", "position", (F.col("offset") + F.col("position")).alias("start"), "n_tokens")


def with_ids(batches: Iterator[pd.DataFrame], most: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Rows of an index with their ids, handed on whenever these take ``most`` bytes."""
    path = reader = None
    for batch in batches:
        ids, held, first = [], 0, 0
        for file, position, count in zip(batch["file"], batch["position"], batch["n_tokens"]):
            if file != path:
                path, reader = file, SequenceReader(file)
            ids.append(reader.ids(position, position + count).astype("<u4").tobytes())
            held += len(ids[-1])
            if held >= most:
                yield batch.iloc[first:first + len(ids)].assign(ids=ids)
                ids, held, first = [], 0, first + len(ids)
        if ids:
            yield batch.iloc[first:].assign(ids=ids)


def read_token_files(index: DataFrame) -> DataFrame:
    """The ids of every indexed document, read back from the files: the index's
    columns and ids (binary, unsigned 32-bit little-endian integers)."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInPandas(with_ids, f"{columns}, ids binary")

"""Byte-level BPE through a sentencepiece model built from a rank file.

A rank file lists the byte strings of a vocabulary in merge order.  Written as a
sentencepiece BPE model, with every byte mapped to one printable character, each
piece scored by its negative rank and no normalisation, it merges the same pairs
in the same order.  The model is put together from the vocabulary; nothing is
trained.  Texts are cut by the vocabulary's split pattern, each piece of text is
encoded by itself, and ids are decoded through the model's pieces.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from courtside.llm.chunks import ChunkMemory, portions

# The split pattern published with the vocabulary.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A cut before a space that a visible character follows never divides a match of SPLIT.
CHUNK = regex.compile(r" (?=\S)")

# One printable character for each byte.
_TO_CHAR = {b: chr(0x100 + b) for b in range(256)}
_TO_BYTE = {c: b for b, c in _TO_CHAR.items()}


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a local rank file (base64 token, space, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def _mapped(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHAR)


def bpe_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model whose piece ``rank + 1`` is the token of that rank."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    proto.trainer_spec.vocab_size = len(ranks) + 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.escape_whitespaces = False
    proto.pieces.add(piece="<unk>", score=0.0, type=proto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        proto.pieces.add(piece=_mapped(token), score=-float(rank))
    return proto.SerializeToString()


class Codec:
    """Encodes texts to ids and decodes ids, remembering frequent chunks."""

    def __init__(self, model: bytes, ranks: tuple[int, ...]):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        self.whole = {self.pieces.id_to_piece(i): i for i in range(1, len(ranks) + 1)}
        self.memory = ChunkMemory(lambda chunks: [*map(self._chunk, chunks)])
        self.bytes_of = {r: bytes(_TO_BYTE[c] for c in self.pieces.id_to_piece(i + 1))
                         for i, r in enumerate(ranks)}

    def _chunk(self, text: str) -> bytes:
        ids: list[int] = []
        for part in self.split.findall(text):
            mapped = _mapped(part.encode())
            one = self.whole.get(mapped)
            ids += (one,) if one else self.pieces.encode(mapped)
        return array("i", [self.ranks[i - 1] for i in ids]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        first, *rest = CHUNK.split(text)
        return np.frombuffer(self.memory([first, *(" " + chunk for chunk in rest)]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@cache
def codec_of(model: bytes, ranks: tuple[int, ...]) -> Codec:
    """One codec a worker: what one task has encoded, the next one finds."""
    return Codec(model, ranks)


def encode_and_decode(documents: DataFrame, ranks_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the bytes they decode to.

    Returns doc_id, ids (array<int>) and decoded (binary), one row per input row;
    a null or empty text has no ids.  Special tokens are ordinary text.
    """
    ranks = read_ranks(ranks_path)
    shared = documents.sparkSession.sparkContext.broadcast(
        (bpe_model(ranks), tuple(sorted(ranks.values()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(*shared.value)
        for batch in batches:
            for part in portions(batch, 1):
                ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                     pa.array(map(codec.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    id_type = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {id_type}, ids array<int>, decoded binary")

"""Sentencepiece ids that know which bytes of the source they stand for.

A text is normalised first: at every place the longest rule of the model's compiled
character map applies, spaces become visible and, where the model says so, repeated
ones go.  Beside the normalised text stands, for each of its bytes, the place in the
source that it came from.  The pieces found in the normalised text are projected
through these places to spans of source bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from courtside.llm.chunks import portions

SPACE = "▁"  # the visible space of sentencepiece
# Long texts are encoded in stretches that end with a word, to bound the memory it takes.
STRETCH = re.compile(f".{{1,50000}}{SPACE}*[^{SPACE}]*", re.DOTALL)


def character_rules(compiled: bytes) -> dict[str, str]:
    """The replacements in a compiled character map.

    The map holds the size of a double-array trie, the trie, and the replacements,
    each ended by a zero byte.  A cell of the trie has the byte that leads to it in its
    low 8 bits, a flag (bit 8) that a key ends here, and the distance to its children.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    cells, texts = np.frombuffer(compiled[4:4 + size], np.uint32), compiled[4 + size:]
    steps, rules = np.arange(1, 256), {}

    def children(at: int) -> int:
        cell = int(cells[at])
        return at ^ (cell >> 10 << (8 if cell & 1 << 9 else 0))

    open_cells = [(b"", 0)]
    while open_cells:
        key, at = open_cells.pop()
        base = children(at)
        if key and cells[at] >> 8 & 1:
            start = int(cells[base]) & (1 << 31) - 1
            rules[key.decode()] = texts[start:texts.index(b"\0", start)].decode()
        inside = steps[(base ^ steps) < len(cells)]
        led = cells[base ^ inside] & np.uint32(1 << 31 | 255)
        open_cells += [(key + bytes([step]), base ^ int(step)) for step in inside[led == inside]]
    return rules


class Normaliser:
    """Normalises texts by a model's rules and keeps the source place of every byte."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec, self.space_last = proto.normalizer_spec, proto.trainer_spec.treat_whitespace_as_suffix
        # Symbols defined by the user of the model stay as they are.
        self.rules = character_rules(self.spec.precompiled_charsmap) | {
            p.piece: p.piece for p in proto.pieces if p.type == p.USER_DEFINED}
        self.longest: dict[str, int] = {}
        for key in self.rules:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))
        self.first = re.compile(f"[{re.escape(''.join(self.longest))}]") if self.rules else None

    def _replaced(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text after all rules, and the source place of its bytes and of its end."""
        parts, places = [], []
        done = place = 0  # as characters and as bytes

        def keep(stop: int) -> None:
            nonlocal place
            parts.append(text[done:stop].encode())
            # The later bytes of a character stand at its first one.
            own = np.arange(len(parts[-1]), dtype=np.int32)
            later = np.frombuffer(parts[-1], np.uint8) & 0xC0 == 0x80
            places.append(place + np.maximum.accumulate(np.where(later, 0, own)))
            place += len(parts[-1])

        while self.first and (found := self.first.search(text, done)):
            at = found.start()
            key = next((text[at:at + n] for n in range(self.longest[text[at]], 0, -1)
                        if text[at:at + n] in self.rules), None)
            keep(at if key else at + 1)
            done = at + 1
            if key:
                parts.append(self.rules[key].encode())
                places.append(np.full(len(parts[-1]), place, np.int32))
                place, done = place + len(key.encode()), at + len(key)
        keep(len(text))
        return b"".join(parts), np.concatenate((*places, [np.int32(place)]))

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte of each of its bytes and of its end."""
        raw, places = self._replaced(text)
        if self.spec.remove_extra_whitespaces:
            space = np.frombuffer(raw, np.uint8) == 32
            kept = ~(space & np.concatenate(([True], space[:-1])))
            raw = np.frombuffer(raw, np.uint8)[kept].tobytes()
            places = places[np.concatenate((kept, [True]))]
            raw = re.sub(f"(?: |{SPACE})+\\Z".encode(), b"", raw)
            places = places[:len(raw) + 1]
        if not raw:
            return "", places[-1:]
        if self.spec.add_dummy_prefix:
            raw = raw + b" " if self.space_last else b" " + raw
            places = np.concatenate((places, places[-1:]) if self.space_last else (places[:1], places))
        if not self.spec.escape_whitespaces:
            return raw.decode(), places
        width = np.where(np.frombuffer(raw, np.uint8) == 32, len(SPACE.encode()), 1)
        return raw.decode().replace(" ", SPACE), np.repeat(places, np.append(width, 1))


class PieceEncoder:
    """Encodes texts to ids with source spans, and decodes ids."""

    def __init__(self, model: bytes):
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalise = Normaliser(model)
        # Pieces that go on after a space would reach from one stretch into the next.
        self.divisible = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.escape_whitespaces = False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end id, and the first source byte of each and the one after its last."""
        normal, places = self.normalise(text)
        stretches = STRETCH.findall(normal) if self.divisible else [normal]
        ids = np.concatenate([np.zeros(0, np.int32),
                              *self.pieces.encode(stretches, return_type="numpy", num_threads=1)])
        lengths = self.lengths[ids]
        if (ids == self.pieces.unk_id()).any():  # an unknown piece may be of any length
            lengths = np.array([p.end - p.begin for stretch in stretches for p in
                                self.pieces.encode(stretch, return_type="proto").pieces])
        ends = np.cumsum(lengths)
        size = len(text.encode())
        return (np.concatenate(([self.whole.bos_id()], ids, [self.whole.eos_id()])),
                np.concatenate(([0], places[ends - lengths], [size])),
                np.concatenate(([0], places[ends], [size])))


@cache
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder a worker: what one task has encoded, the next one finds."""
    return PieceEncoder(model)


def encode_pieces(documents: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Ids of every whole text, the source bytes of each, and the text that they decode to.

    Returns doc_id, ids, starts, ends (array<int>) and decoded, one row per input row.
    Piece i stands for source bytes starts[i] to ends[i] (exclusive); of a character
    that is spelled out in several byte pieces, the last one stands for it all.  Begin
    and end ids are included, and are all that a null or empty text has.
    """
    with open(model_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            for part in portions(batch, 1):
                coded = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *(len(ids) for ids, _, _ in coded)]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(column).astype(np.int32))
                         for column in zip(*coded)]
                decoded = pa.array([encoder.whole.decode(ids.tolist()) for ids, _, _ in coded], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *lists, decoded],
                                                 ["doc_id", "ids", "starts", "ends", "decoded"])

    id_type = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {id_type}, ids array<int>, starts array<int>, ends array<int>, decoded string")

"""SentencePiece ids of whole texts, and texts from ids.

A byte-pair model gives every prefix of a text one last token.  A table of
those tokens is filled from left to right: an automaton finds the pieces that
end at a position, and the one that the prefix before it accepts as a
neighbour is the last token there.  Two tokens are neighbours if merging their
joint characters gives the two of them again.  The ids are then read off the
table from its end.

No piece reaches over the end of a word, so texts are cut into words first, and
a worker keeps the ids of the words that it has met.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import ship_package

SPACE = "▁"
_LETTER, _MARK = r"[^\W_¹²³]", rf"(?:[^\w{SPACE}]|[_¹²³])"
#: Ways to cut a text into words, the finest first; spaces go with what follows them.
WORDS = [re.compile(f"{SPACE}*(?:{_LETTER}+|{_MARK}+)|{SPACE}+"), re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")]
#: Words and pairs kept per worker; later ones are worked out each time.
MAX_KEPT = 1_000_000
#: Texts encoded at a time.
ROWS = 256


class PieceEncoder(dict):
    """Packed ids by word, for a byte-pair model with byte fallback."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes = {model.id_to_piece(i): i for i in every if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no ids for single bytes")
        own = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in own}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.words = next((w for w in WORDS if all(map(w.fullmatch, self.ids))), None)
        if self.words is None:
            raise ValueError("the model has pieces that go on after a space")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.ends = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.ends.add_word(piece, piece)
        self.ends.make_automaton()

    def merged(self, text: str) -> list[str]:
        """What merging neighbours leaves of a short text: the best score first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            found = [(self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, k = max(found)
            if score == -np.inf:
                break
            parts[-k : 2 - k] = [parts[-k] + parts[1 - k]]
        return parts

    def neighbours(self, left: str, right: str) -> bool:
        known = self.merged(left + right) == [left, right]
        if len(self.pairs) < MAX_KEPT:
            self.pairs[left, right] = known
        return known

    def tokens(self, word: str) -> list[str]:
        """The tokens of a word; a character without a piece stands alone."""
        last, pairs = [""] * (len(word) + 1), self.pairs
        for end, piece in self.ends.iter(word):
            if last[end + 1]:
                continue
            start = end + 1 - len(piece)
            if start:
                before = last[start] or word[start - 1]
                known = pairs.get((before, piece))
                if not (self.neighbours(before, piece) if known is None else known):
                    continue
            last[end + 1] = piece
        found, end = [], len(word)
        while end:
            found.append(last[end] or word[end - 1])
            end -= len(found[-1])
        return found[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = []
        for token in self.tokens(word):
            known = self.ids.get(token)
            ids += [known] if known is not None else [self.bytes[f"<0x{b:02X}>"] for b in token.encode()]
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) < MAX_KEPT and len(word) <= 100:
            self[word] = packed
        return packed

    def packed(self, text: str | None) -> bytes:
        """The ids as little-endian 32-bit integers; no text gives none."""
        return b"".join(map(self.__getitem__, self.words.findall(self.model.normalize(text)))) if text else b""


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per model file and worker, so that tasks share its words."""
    return PieceEncoder(path)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text, and the text ``decoded`` from them again.

    ``path`` names a SentencePiece model file that every executor can open.
    A null or empty text has no ids and decodes to an empty text.  Repeated rows
    stay, whatever their ids; other columns are not read.  Each row is worked out
    on its own, so nothing is shuffled, and a task holds ``ROWS`` texts at a time.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                packed = [encoder.packed(text) for text in rows.column(1).to_pylist()]
                flat = np.frombuffer(b"".join(packed), dtype="<i4")
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                decoded = [encoder.model.decode(flat[a:b].tolist()) if b > a else "" for a, b in zip(offsets, offsets[1:])]
                yield pa.record_batch(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")

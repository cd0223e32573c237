"""Encoding text into SentencePiece vocabulary ids, and back, exactly.

An Aho-Corasick automaton over all pieces reports, at each character, every
piece that ends there.  One pass over these matches relaxes the best score of
each position, so the best segmentation (Viterbi) needs no second scan.

Texts are cut before a word mark that follows another character wherever the
vocabulary has no piece across such a point; each part is then segmented on its
own and remembered, with the same result as for the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

MARK = "▁"
_REMEMBERED = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log probabilities, and the ids of the 256 byte
    pieces.  ``digest`` names the content, so that tasks can share what they learn."""

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]
    size: int
    digest: str = ""


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.  Models that store log probabilities are used as
    they are.  Merge-based models store only minus the rank of a piece; its
    probability is then taken as falling with the rank (Zipf's law).
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("the vocabulary has no byte pieces, so it cannot hold every text")
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                    or model.is_unused(i))]
    scores = [model.get_score(i) for i in plain]
    if all(s == round(s) for s in scores):
        scores = [-log(2 - s) for s in scores]
    pieces = [(model.id_to_piece(i), i, s) for i, s in zip(plain, scores, strict=True)]
    return Vocabulary(pieces, byte_ids, len(ids), hashlib.sha256(repr(pieces).encode()).hexdigest())


class Segmenter(dict):
    """Best segmentation of text parts, kept as little-endian int32 ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, number, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), number, score))
        self.automaton.make_automaton()
        self.single = {p for p, _, _ in vocabulary.pieces if len(p) == 1}
        self.byte_ids = vocabulary.byte_ids
        self.byte_score = min(s for _, _, s in vocabulary.pieces) - 10
        text = [p for p, _, _ in vocabulary.pieces]
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in text):
            self.parts = re.compile(r"(?s).+")
        elif any("\n" in p for p in text):
            self.parts = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
        else:
            self.parts = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")

    def segment(self, part: str) -> list[int]:
        """Ids of the best segmentation; of equal ones, the one found with the
        longest last piece."""
        best = [0.0] + [float("-inf")] * len(part)
        back: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (len(part) + 1)
        filled = 0

        def fall_back(to: int) -> None:
            """Positions whose character is no piece are reached through its bytes."""
            nonlocal filled
            while filled < to:
                char = part[filled]
                if char not in self.single:
                    score = best[filled] + self.byte_score
                    if score > best[filled + 1]:
                        best[filled + 1] = score
                        back[filled + 1] = filled, tuple(self.byte_ids[b] for b in char.encode())
                filled += 1

        for end, (length, number, score) in self.automaton.iter(part):
            if end > filled:
                fall_back(end)
            score += best[end + 1 - length]
            if score > best[end + 1]:
                best[end + 1] = score
                back[end + 1] = end + 1 - length, (number,)
        fall_back(len(part))
        ids, at = [], len(part)
        while at:
            at, found = back[at]
            ids += reversed(found)
        return ids[::-1]

    def __missing__(self, part: str) -> bytes:
        found = np.array(self.segment(part), "<i4").tobytes()
        # frequent parts come early, so they are among those that stay
        if len(part) < 64 and len(self) < _REMEMBERED:
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as int32 bytes.  A word mark that the text itself holds
        goes through its bytes, so that it is not read back as a space."""
        if MARK in text:
            literal = np.array([self.byte_ids[b] for b in MARK.encode()], "<i4").tobytes()
            first, *rest = text.split(MARK)
            return self.encode(first) + b"".join(literal + self._encode_marked(r) for r in rest)
        return self._encode_marked(" " + text) if text else b""

    def _encode_marked(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.parts.findall(text.replace(" ", MARK))))


_segmenters: dict[str, Segmenter] = {}


def shared_segmenter(vocabulary: Vocabulary) -> Segmenter:
    """The segmenter of this process, with the parts that earlier tasks segmented."""
    if vocabulary.digest not in _segmenters:
        _segmenters.clear()
        _segmenters[vocabulary.digest] = Segmenter(vocabulary)
    return _segmenters[vocabulary.digest]


class Decoder:
    """Ids back to text."""

    def __init__(self, vocabulary: Vocabulary):
        self.table = [b""] * vocabulary.size
        for piece, number, _ in vocabulary.pieces:
            self.table[number] = piece.replace(MARK, " ").encode()
        for value, number in enumerate(vocabulary.byte_ids):
            self.table[number] = bytes([value])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts in front goes."""
        text = b"".join(map(self.table.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def _with_columns(docs: DataFrame, added: dict[str, str]) -> tuple[list[str], str]:
    kept = [f for f in docs.schema if f.name not in added]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"{k} {v}" for k, v in added.items()])
    return [f.name for f in kept], schema


def encode(docs: DataFrame, model_file: str | None = None, column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the vocabulary ids of each whole text.

    Null and empty texts get an empty list; a column of that name is replaced.
    """
    vocabulary = load_vocabulary(model_file)
    names, schema = _with_columns(docs, {"token_ids": "array<int>"})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = shared_segmenter(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [segmenter.encode(t.as_py() or "") for t in part.column(column)]
                offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, names), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                    [*names, "token_ids"])

    return docs.mapInArrow(rows, schema)


def decode(docs: DataFrame, model_file: str | None = None, column: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of its ids (empty for null or no ids)."""
    vocabulary = load_vocabulary(model_file)
    names, schema = _with_columns(docs, {"decoded": "string"})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [decoder.decode(i.values.to_numpy().tolist() if i.is_valid else [])
                         for i in part.column(column)]
                yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(texts, pa.string())],
                                                 [*names, "decoded"])

    return docs.mapInArrow(rows, schema)
